"""Jaccard join of texts on their word n-grams, as a blocked product of the text by n-gram matrix.

Rows are distinct n-gram sets, columns n-grams, rare ones first. Two sets that overlap enough
share columns among the first of each; how many that takes follows from their sizes and the
threshold. So only these columns are multiplied. What two sets have in common there is added up,
and pairs that stay below the bound that their sizes give are left out. The others are counted in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.llm.keys import row_key, small_batches, written
from session_analytics.llm.links import distinct_sets, grouped, linked_roots, set_totals
from session_analytics.llm.shingles import COUNTED_SHIFT, LEVELS, hash_sets, leading

WIDTH = 5
PERCENT = 75
# Linked sets share leading columns: at least one for each SHARE n-grams of the smaller set. More would take more columns.
SHARE = 20
# N-grams in this many texts count as frequent. The list only orders columns; beyond the most frequent ones they stay in hash order.
FREQUENT = 20
MOST_FREQUENT = 1 << 18
# Python workers keep the memory of their largest tally for as long as they live.
_TALLY_AT_ONCE = 1 << 19


def _packed(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as gaps, byte by byte of all gaps, which compresses well on the way."""
    return np.diff(ascending, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(gaps, dtype=np.uint32)


def frequent_ngrams(texts: DataFrame, text: str, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Counted hash bits and levels of the most frequent n-grams of all texts, ascending by hash."""
    blocks = max(256, 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def tally(batches):
        held, size = [], 0

        def flush():
            keys = np.concatenate(held)
            held.clear()
            keys >>= COUNTED_SHIFT
            keys, counts = np.unique(keys, return_counts=True)
            block, rest = (keys % np.uint64(blocks)).astype(np.int64), (keys // np.uint64(blocks)).astype("<u4")
            order = np.argsort(block, kind="stable")
            ends = np.cumsum(np.bincount(block, minlength=blocks))
            rest, counts = rest[order], counts[order].astype("<u4")
            runs = list(zip([0, *ends[:-1]], ends))
            columns = [pa.array([pack(x[a:b]) for a, b in runs], pa.binary()) for x, pack in ((rest, _packed), (counts, np.ndarray.tobytes))]
            return pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), *columns], ["block", "keys", "counts"])

        for batch in batches:
            for _, hashes in hash_sets(batch.column(0), width):
                held.append(hashes)
                size += len(hashes)
                if size >= _TALLY_AT_ONCE:
                    yield flush()
                    size = 0
        if size:
            yield flush()

    def total(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpacked(x) for x in table["keys"].to_pylist()])
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4")
        keys, which = np.unique(keys, return_inverse=True)
        n = np.bincount(which, weights=counts, minlength=len(keys)).astype(np.int64)
        keep = n >= FREQUENT
        return pa.table({"counted": keys[keep].astype(np.int64) * blocks + table["block"][0].as_py(), "n": n[keep]})

    counts = texts.select(text).mapInArrow(tally, "block int, keys binary, counts binary").groupBy("block").applyInArrow(total, "counted long, n long")
    top = counts.orderBy(F.desc("n"), "counted").limit(MOST_FREQUENT).toPandas().sort_values("counted")
    levels = np.minimum(1 + np.log2(top["n"].to_numpy() / FREQUENT) * 2, LEVELS - 1) if len(top) else np.empty(0)
    return top["counted"].to_numpy().astype(np.uint64), levels.astype(np.uint64)


def memberships(texts: DataFrame, row_id: str, text: str, width: int = WIDTH) -> DataFrame:
    """Each text's row id, `key`, number `n` of distinct n-grams, and two fingerprints of their set."""
    names = ["n", "one", "two"]

    @F.arrow_udf("struct<n:long,one:long,two:long>")
    def totals(column: pa.Array) -> pa.Array:
        parts = [set_totals(bounds, hashes) for bounds, hashes in hash_sets(column, width)]
        rows = np.concatenate(parts) if parts else np.empty((0, 3), np.uint64)
        return pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(rows.T)], names)

    return texts.select(F.col(row_id).alias("id"), row_key(row_id, text).alias("key"), totals(text).alias("s")).select("id", "key", "s.*")


def leading_columns(texts: DataFrame, text: str, frequent: tuple, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(bucket, one) for the first columns of every set, of which linked sets share a part at least (see `SHARE`). `one` is the set's first fingerprint."""

    def lead(batches):
        for batch in batches:
            for bounds, hashes in hash_sets(batch.column(0), width):
                n, ones = np.diff(bounds), set_totals(bounds, hashes)[:, 1]
                # Of equal sets in one run, one is enough.
                once = np.zeros(len(n), bool)
                once[np.unique(ones, return_index=True)[1]] = True
                first = np.where(once, n - (percent * n + 99) // 100 + (n + SHARE - 1) // SHARE, 0)
                of = np.repeat(np.arange(len(n)), first)
                yield pa.RecordBatch.from_pydict({"bucket": leading(bounds, hashes, first, frequent).view(np.int64), "one": ones[of].view(np.int64)})

    return texts.select(text).mapInArrow(lead, "bucket long, one long")


def similar_groups(texts: DataFrame, row_id: str, text: str, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """For each row: its id, `key`, number of n-grams, `root` (a number of its group) and `group`, the least id among all texts linked to it, directly or not.

    Texts link when their n-gram sets have a Jaccard similarity of `percent` hundredths or more.
    Null and blank texts have no n-grams and link with nothing; each is its own group. Rows
    without an id take part, but lend their groups no id. Repeated rows share a result.
    """
    with small_batches(texts.sparkSession):
        rows = written(memberships(texts, row_id, text, width), "ngram-sets")
        sets = distinct_sets(rows)
        columns = leading_columns(texts, text, frequent_ngrams(texts, text, width), width, percent)
        # A column that one set alone has makes no link.
        columns = columns.repartition("bucket").distinct()
        column = Window.partitionBy("bucket")
        shared = columns.withColumn("low", F.min("one").over(column)).withColumn("high", F.max("one").over(column)).where("low != high")
        entries = written(shared.join(sets.select("one", "node", "n"), "one").select("bucket", "node", "n"), "shared-ngrams")
        # The smaller of two linked sets has `percent` hundredths of the larger one's n-grams at least. A common passage alone rarely reaches that.
        enough = entries.groupBy("node", "n").count().where(100 * SHARE * F.col("count") >= percent * F.col("n")).select("node")
        entries = written(entries.join(enough, "node").select("bucket", "node"), "leading-ngrams")
        return grouped(rows, sets, linked_roots(entries, sets, texts, row_id, text, width, percent))
