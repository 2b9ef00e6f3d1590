"""Groups of texts whose n-gram sets overlap enough, from buckets in which linked texts meet.

To compare everything in a bucket would take the square of its size, so texts first meet a few
chosen ones of their buckets. Where a bucket's texts still stand apart after that, they are compared
in full, block by block: a block's set by n-gram matrix times itself counts all overlaps in it.
Near copies share most of their buckets, so buckets with a member in common are compared together.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.llm.keys import broadcast_if_small, row_key, written
from session_analytics.llm.shingles import hash_sets, mixed
from session_analytics.operators.components import components

# Times that texts meet chosen ones of their buckets, and how many of these each text is compared with.
TURNS = 2
CHOSEN = 4
# Sets, and n-grams of all of them, that are compared at once; and columns of their matrix.
_CELL_SETS = 1024
_CELL_NGRAMS = 1 << 20
_COLUMNS = 4096


def set_totals(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each set of n-grams: its size and two 64-bit fingerprints."""
    total = lambda x: np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(x), dtype=np.uint64)))[bounds])
    return np.column_stack((np.diff(bounds).astype(np.uint64), total(hashes), total(~hashes)))


def distinct_sets(rows: DataFrame, *others: str) -> DataFrame:
    """One row for each distinct set of the rows (`id`, `key`, `n`, `one`, `two`), numbered by `node`, with the least id that has it."""
    sets = rows.where("n > 0").groupBy("one", "two", "n").agg(F.min("id").alias("least"), F.min("key").alias("key"), *[F.min(c).alias(c) for c in others])
    return written(sets.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")


def _chosen(entries: DataFrame, roots: DataFrame | None, turn: int) -> DataFrame:
    """Pairs (a, b) of each text with the chosen ones of its buckets, most often shared first; with `roots`, only pairs of different groups."""
    mask = F.xxhash64("bucket", F.lit(turn))
    # The least number under a mask is as good as drawn by lot, and the mask gives it back.
    heads = entries.groupBy("bucket").agg(F.min(F.col("node").bitwiseXOR(mask)).alias("drawn"), F.min("node").alias("low"), F.max("node").alias("high"))
    heads = heads.where("low < high").select("bucket", F.col("drawn").bitwiseXOR(mask).alias("head"))
    met = entries.join(heads, "bucket").where("node != head").groupBy("node", "head").agg(F.count("*").alias("times"))
    if roots is not None:
        met = _apart(met, "node", "head", roots)
    best = Window.partitionBy("node").orderBy(F.desc("times"), "head")
    met = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= CHOSEN)
    return met.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()


def _apart(pairs: DataFrame, one: str, other: str, roots: DataFrame) -> DataFrame:
    """Pairs whose two sides aren't in one group yet."""
    of = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    joined = pairs.join(of(one), one, "left").join(of(other), other, "left")
    return joined.where(F.coalesce(f"root_{one}", one) != F.coalesce(f"root_{other}", other)).select(*pairs.columns)


def _ngrams(nodes: DataFrame, sets: DataFrame, texts: DataFrame, row_id: str, text: str, width: int) -> DataFrame:
    """(node, ngrams) of the given sets. Only their texts are read again, one for each set; where that row is repeated, so is the set."""

    def ngrams(batches):
        for batch in batches:
            at = 0
            for bounds, hashes in hash_sets(batch.column("text"), width):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(at, len(lists)), lists], ["node", "ngrams"])
                at += len(lists)

    wanted = written(sets.join(nodes, "node").select("node", "key"), "wanted-sets")
    found = texts.select(row_key(row_id, text).alias("key"), F.col(text).alias("text")).join(broadcast_if_small(wanted), "key")
    return found.select("node", "text").mapInArrow(ngrams, "node long, ngrams array<long>")


def _trees(links: Iterable[tuple[int, int]]) -> dict[str, pa.Array]:
    """Links (a, b) that connect the same nodes as the given ones, by union-find: one for each node but the least of a tree."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if parent[x] != x]
    return {"a": pa.array([root(x) for x in nodes], pa.int64()), "b": pa.array(nodes, pa.int64())}


def _links_in_cells(percent: int):
    """Compares all sets of a cell at once: the product of their set by n-gram matrix with itself counts what they share.

    Of the links found, those are returned that connect the same sets.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell, node, root = (table[c].to_numpy() for c in ("cell", "node", "root"))
        lists = table["ngrams"].combine_chunks()
        ends, values = np.asarray(lists.offsets), lists.values.to_numpy()
        starts = np.append(np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))), len(cell))
        found = [np.empty((0, 2), np.int64)]
        for first, stop in zip(starts, starts[1:]):
            n = np.diff(ends[first : stop + 1])
            _, column, times = np.unique(values[ends[first] : ends[stop]], return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(stop - first), n)[times[column] > 1]
            column = (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
            common = np.zeros((stop - first,) * 2, np.float64)
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for low in range(0, int((times > 1).sum()), _COLUMNS):
                at = slice(*np.searchsorted(column, (low, low + _COLUMNS)))
                has = np.zeros((stop - first, min(_COLUMNS, int((times > 1).sum()) - low)), np.float32)
                has[row[at], column[at] - low] = 1
                common += has @ has.T
            linked = np.triu(100 * common >= percent * (n[:, None] + n - common), 1)
            one, other = np.nonzero(linked & (root[first:stop, None] != root[first:stop]))
            found.append(np.column_stack((node[first + one], node[first + other])))
        return pa.table(_trees(np.concatenate(found).tolist()))

    return compare


def mixed_cells(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """(cell, node, n, root) such that all nodes of a bucket that holds several groups are in one cell.

    A bucket's cell is its least member by hash. Near copies differ in few of their buckets, so most of these
    fall into one cell, which has each node once.
    """
    rows = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    buckets = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min(F.xxhash64("node")).alias("cell"))
    return rows.join(buckets.where("low != high").select("bucket", "cell"), "bucket").select("cell", "node", "n", "root").distinct()


def _remaining_links(entries: DataFrame, roots: DataFrame, ngrams: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all different groups with a link in one bucket. Large cells are cut into squares, and no pairs are made but links."""
    rows = written(mixed_cells(entries, roots), "mixed-cells")
    slices = F.ceil(F.greatest(F.count("*") / _CELL_SETS, F.sum("n") / _CELL_NGRAMS)).alias("slices")
    cells = written(rows.groupBy("cell").agg(slices, F.sum("n").alias("ngrams")), "cell-sizes")
    packs = max(1, (cells.agg(F.sum(F.col("ngrams") * F.col("slices"))).first()[0] or 0) // _CELL_NGRAMS)
    rows = rows.join(cells.drop("ngrams"), "cell").withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    rows = rows.withColumn("turn", F.explode(F.expr("sequence(0, slices - 1)")))
    rows = rows.select("node", "root", F.xxhash64("cell", F.least("slice", "turn"), F.greatest("slice", "turn")).alias("cell"))
    rows = rows.join(ngrams, "node").withColumn("pack", F.pmod("cell", F.lit(packs)))
    return rows.groupBy("pack").applyInArrow(_links_in_cells(percent), "a long, b long")


def _may_link(percent: int, one: str, other: str) -> Column:
    """Whether two sets can reach the threshold, by their sizes `n` and the numbers of n-grams that only they have, `own`."""
    n, own = ([F.col(f"{c}{side}") for side in (one, other)] for c in ("n", "own"))
    most = F.least(n[0] - own[0], n[1] - own[1])
    return 100 * most >= percent * (n[0] + n[1] - most)


def _confirmed(pairs: DataFrame, sizes: DataFrame, ngrams: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full n-gram sets reach the threshold."""
    sized = lambda side: sizes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("own").alias(f"own_{side}"))
    pairs = written(pairs.join(sized("a"), "a").join(sized("b"), "b").where(_may_link(percent, "_a", "_b")), "pairs-to-confirm")
    side = lambda name: ngrams.select(F.col("node").alias(name), F.col("ngrams").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    linked = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
    return linked.select("a", "b")


def forest(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes as the given ones: each task joins its own by union-find and returns one for each node."""

    def join(batches):
        pairs = (pair for batch in batches for pair in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()))
        yield pa.RecordBatch.from_pydict(_trees(pairs))

    return links.mapInArrow(join, "a long, b long")


def linked_roots(entries: DataFrame, sets: DataFrame, texts: DataFrame, row_id: str, text: str, width: int, percent: int) -> DataFrame:
    """(node, root) of all sets that link with another, directly or not. `entries` (bucket, node) says which sets meet."""
    # Texts with many n-grams of their own link with nothing. In a large family of copies, that saves comparing all pairs.
    nodes = entries.select("node").distinct()
    each = _ngrams(nodes, sets, texts, row_id, text, width).select("node", F.explode("ngrams").alias("ngram"))
    own = each.groupBy("ngram").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    sizes = sets.join(nodes, "node").join(own, "node", "left").select("node", "n", F.coalesce("own", F.lit(0)).alias("own"))
    sizes = written(sizes.where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")), "sizes")
    entries = written(entries.join(sizes, "node"), "entries")
    ngrams = written(_ngrams(sizes.select("node"), sets, texts, row_id, text, width), "ngrams")
    if ngrams.count() > sizes.count():
        ngrams = written(ngrams.dropDuplicates(["node"]), "ngrams-once")

    roots, links = None, None
    for turn in range(TURNS + 1):
        if turn < TURNS:
            found = forest(_confirmed(_chosen(entries, roots, turn), sizes, ngrams, percent))
        else:
            # These are trees already. Another step in Python would take a second worker beside each task's own.
            found = _remaining_links(entries, roots, ngrams, percent)
        found = written(found, "links")
        links = found if links is None else links.unionByName(found)
        roots = components(links)
    return roots


def grouped(rows: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows with their `root`, and `group`: the least id of all linked rows. Rows with an empty set are their own group."""
    named = sets.join(roots, "node", "left").select("one", "two", "n", "least", F.coalesce("root", "node").alias("root"))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("group")), "root").select("one", "two", "n", "root", "group")
    found = rows.select("id", "key", "one", "two", "n").join(named, ["one", "two", "n"], "left")
    return found.select("id", "key", "root", "n", F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("id")).alias("group"))
