"""Tables whose files are named by a list: changes, stops midway, and runs at the same time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from session_analytics.sources.snapshot_table import SnapshotTable, TableChanged

SCHEMA = StructType().add("id", "long").add("name", "string")


def rows(spark, ids, name="a"):
    return spark.createDataFrame([(i, name) for i in ids], SCHEMA).repartition(1)


def ids(table):
    return sorted(r.id for r in table.read().collect())


@pytest.fixture()
def table(spark, scratch):
    made = SnapshotTable(spark, f"{scratch}/t", SCHEMA)
    for k in range(0, 12, 3):
        made.append(rows(spark, range(k, k + 3)))
    return made


def test_an_empty_table(spark, scratch):
    empty = SnapshotTable(spark, f"{scratch}/e", SCHEMA)
    assert empty.read().count() == 0 and empty.compact() == 0 and empty.replace(where=F.lit(True)) == 0


def test_replace_rewrites_only_files_with_matches(spark, table):
    before = table.files()
    assert table.replace(keys=rows(spark, [4, 99]).select("id"), rows=rows(spark, [100])) == 1
    assert ids(table) == [0, 1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 100]
    assert len(set(before) & set(table.files())) == 3
    assert table.replace(where=F.col("id") > 9) == 2 and ids(table)[-1] == 9
    assert ids(SnapshotTable(spark, table.path, SCHEMA)) == ids(table)
    version = table.version()
    assert table.replace(where=F.col("id") > 9) == 0 and table.version() == version


def test_compaction_keeps_rows_and_removes_small_files(table):
    before = ids(table)
    assert table.compact() == 1 and ids(table) == before
    assert table.replaced() == []
    version = table.version()
    assert table.compact() == 1 and table.version() == version


def test_a_stop_before_the_swap_changes_nothing(spark, table, monkeypatch):
    before, files = ids(table), table.files()
    monkeypatch.setattr(SnapshotTable, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
    for change in (table.compact, lambda: table.replace(where=F.col("id") == 1), lambda: table.append(rows(spark, [50]))):
        with pytest.raises(KeyboardInterrupt):
            change()
    monkeypatch.undo()
    assert ids(table) == before and table.files() == files
    assert len(table.replaced()) == 3
    assert table.compact() == 1 and ids(table) == before


def test_of_two_changes_at_once_one_fails(spark, table):
    other = SnapshotTable(spark, table.path, SCHEMA)
    version = table.version()
    other.append(rows(spark, [70]))
    with pytest.raises(TableChanged):
        table._swap(version, [], table._written(rows(spark, [71])))
    assert 70 in ids(table) and 71 not in ids(table)


def test_files_of_earlier_runs_stay_for_their_owner(spark, table):
    later = SnapshotTable(spark, table.path, SCHEMA)
    small = later.files()
    later.compact()
    assert later.replaced() == sorted(small)
