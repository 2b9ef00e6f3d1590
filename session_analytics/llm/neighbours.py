"""Approximate nearest neighbours by inner product: a hierarchical navigable small-world graph for each shard.

Vectors are dealt to shards of `SHARD_ROWS` by hash. A shard's graph is kept as flat arrays
of neighbour numbers, one for each layer, together with its vectors, as one row of a table.
Blocks of queries are searched in every shard, and the best of all shards are merged.
The longest vectors of a shard stand beside its graph and are compared with every query:
they have large inner products with many queries, but lie far from all other vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.llm.keys import stored

SHARD_ROWS = 8192
QUERIES_AT_ONCE = 512
QUERIES_IN_BLOCK = 4096
LINKS = 24
BREADTH = 96
BUILD_BREADTH = 48
# Vectors of each shard that stand beside its graph.
LONGEST = 64
_EXPANDED = 4


def _ranked(ids: np.ndarray, near: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-near, axis=1, kind="stable")[:, :size]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for many queries at once: (node numbers, nearness), nearest first; -1 pads."""
    n = len(queries)
    seen = np.zeros((n, len(vectors) + 1), bool)
    rows = np.arange(n)[:, None]
    seen[rows, entries] = True
    near = np.where(entries >= 0, np.einsum("qed,qd->qe", vectors[entries], queries), -np.inf)
    ids, done = entries, np.isneginf(near)
    while True:
        rank = np.where(done, -np.inf, near)
        pick = np.argsort(-rank, axis=1, kind="stable")[:, :_EXPANDED]
        fresh = np.take_along_axis(rank, pick, 1) > -np.inf
        live = np.flatnonzero(fresh.any(axis=1))
        if not len(live):
            return _ranked(ids, near, breadth)
        np.put_along_axis(done, pick, True, 1)
        nodes = np.where(fresh[live], np.take_along_axis(ids[live], pick[live], 1), -1)
        around = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(live), -1)
        around = np.sort(around, axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        around[seen[live[:, None], around]] = -1
        seen[live[:, None], around] = True
        found = np.where(around >= 0, np.einsum("qed,qd->qe", vectors[around], queries[live]), -np.inf)
        width = max(breadth, ids.shape[1])
        pad = width - ids.shape[1]
        if pad:
            ids, near, done = (np.pad(x, ((0, 0), (0, pad)), constant_values=v) for x, v in ((ids, -1), (near, -np.inf), (done, True)))
        both = np.concatenate((near[live], found), axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :width]
        merged = lambda old, new: np.take_along_axis(np.concatenate((old, new), axis=1), order, 1)
        ids[live], done[live], near[live] = merged(ids[live], around), merged(done[live], np.isneginf(found)), np.take_along_axis(both, order, 1)


def raised(exact: np.ndarray) -> np.ndarray:
    """Vectors as graph nodes, with three more components: one that makes all equally long, then two that `_facing` swaps.

    The first is taken less the longest length, which changes no distance and keeps it small. The product of
    a node with another one facing it is minus half their squared distance; with a query, padded with zeros,
    it is their inner product on a common scale.
    """
    scaled = exact / np.abs(exact).max()
    squares = (scaled**2).sum(axis=1)
    most = squares.max()
    extra = squares / (np.sqrt(most) + np.sqrt(np.maximum(most - squares, 0)))
    return np.column_stack((scaled, extra, -(squares + extra**2) / 2, np.ones(len(exact)))).astype(np.float32)


def _facing(nodes: np.ndarray) -> np.ndarray:
    return np.concatenate((nodes[:, :-2], nodes[:, :-3:-1]), axis=1)


def _spread(vectors: np.ndarray, nodes: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Of each node's candidates, nearest first, those nearer to the node than to any chosen before; then the nearest others."""
    near = np.where(ids >= 0, np.einsum("ned,nd->ne", vectors[ids], _facing(vectors[nodes])), -np.inf)
    ids, near = _ranked(ids, near, ids.shape[1])
    among = np.einsum("ned,nfd->nef", vectors[ids], _facing(vectors[ids].reshape(-1, vectors.shape[1])).reshape(*ids.shape, -1))
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        blocked = (np.where(chosen, among[:, k], -np.inf).max(axis=1) > near[:, k]) | (ids[:, k] < 0)
        chosen[:, k] = ~blocked & (chosen.sum(axis=1) < most)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, order, 1)


def build(vectors: np.ndarray, links: int = LINKS, breadth: int = BUILD_BREADTH) -> list[np.ndarray]:
    """Layers of the graph over `raised` vectors, top first: arrays of shape (vectors, links) with node numbers, -1 where there is none.

    Each node is in the lowest layer and, with falling odds, in those above. Nodes join a layer in
    growing batches, each finding its neighbours through the layers built so far.
    """
    n = len(vectors)
    level = np.minimum(-np.log(np.random.default_rng(7).random(n)) / math.log(links), 8).astype(int)
    layers: list[np.ndarray] = []
    for height in range(level.max(), -1, -1):
        members = np.flatnonzero(level >= height)
        members = members[np.argsort(-level[members], kind="stable")]
        layer = np.full((n + 1, links), -1, np.int64)
        at = 0
        while at < len(members):
            new = members[at : at + min(max(links * 2, at // 2), QUERIES_AT_ONCE)]
            facing = _facing(vectors[new])
            mates = np.where(np.eye(len(new), dtype=bool), -np.inf, facing @ vectors[new].T)
            order = np.argsort(-mates, axis=1, kind="stable")[:, : min(links, len(new) - 1)]
            found = new[order]
            if at:
                start = entries(vectors, layers, facing) if layers else np.full((len(new), 1), members[0])
                found = np.concatenate((_walk(vectors, layer, facing, start, breadth)[0], found), axis=1)
            if found.shape[1]:
                own = _spread(vectors, new, found, links)
                layer[new, : own.shape[1]] = own
                _link_back(vectors, layer, new, own, links)
            at += len(new)
        layers.append(layer)
    return layers


def _link_back(vectors: np.ndarray, layer: np.ndarray, new: np.ndarray, own: np.ndarray, links: int) -> None:
    """Offer each new node to the neighbours it chose; a full neighbour keeps the best spread of old and new."""
    to, by = own.ravel(), np.repeat(new, own.shape[1])
    to, by = to[to >= 0], by[to >= 0]
    order = np.argsort(to, kind="stable")
    to, by = to[order], by[order]
    nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
    for turn in range(0, counts.max(), links):
        left = counts > turn
        offered = np.full((left.sum(), links), -1)
        for k in range(links):
            has = counts[left] > turn + k
            offered[has, k] = by[first[left][has] + turn + k]
        joint = np.sort(np.concatenate((layer[nodes[left]], offered), axis=1), axis=1)
        joint[:, 1:][joint[:, 1:] == joint[:, :-1]] = -1
        layer[nodes[left]] = _spread(vectors, nodes[left], joint, links)


def entries(vectors: np.ndarray, upper: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Nodes near each query in the lowest of the upper layers, reached from the top."""
    start = np.full((len(queries), 1), int(np.flatnonzero((upper[0] >= 0).any(axis=1))[0]) if (upper[0] >= 0).any() else 0)
    for layer in upper:
        start = _walk(vectors, layer, queries, start, 8)[0]
    return start


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """Node numbers nearest to each query, nearest first; -1 pads."""
    out = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        block = queries[at : at + QUERIES_AT_ONCE]
        start = entries(vectors, layers[:-1] or layers, block)
        out.append(_walk(vectors, layers[-1], block, start, breadth)[0])
    return np.concatenate(out)


def usable(rows: DataFrame, row_id: str, vector: str) -> DataFrame:
    """(id, vector) of rows with an id and a vector that isn't null, zero or broken by null or non-finite components."""
    of = rows.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return of.where(finite & F.exists("vector", lambda x: x != 0)).distinct()


def _in_graph(rows: int) -> int:
    """How many of a shard's vectors, shortest first, are in its graph."""
    return max(1, rows - LONGEST)


def nearest(rows: DataFrame, queries: DataFrame, row_id: str, vector: str, k: int) -> DataFrame:
    """The k rows with the largest inner product for each query: `query_id`, `rank` from 1, `id`, `score`.

    A query's own row takes no part; ties go to the smaller id. All vectors must have one length.
    Empty inputs give no rows.
    """
    # Of equal vectors, only the k + 1 with the least ids can be among the k nearest of any query.
    equal = Window.partitionBy("vector").orderBy("id")
    base = stored(usable(rows, row_id, vector).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy"))
    shards = max(1, -(-base.count() // SHARD_ROWS))

    def index(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        exact, node, copies = np.unique(np.stack(table["vector"].to_numpy()), axis=0, return_inverse=True, return_counts=True)
        # Equal vectors are one node; copies would link to each other alone. A row of `ids` names those of a node, the least first.
        ids = np.full((len(exact), k + 1), -1)
        order = np.argsort(node.ravel(), kind="stable")
        at = np.arange(len(order)) - np.repeat(np.cumsum(copies) - copies, copies)
        has = np.zeros(ids.shape, bool)
        ids[node.ravel()[order], at], has[node.ravel()[order], at] = table["id"].to_numpy()[order], True
        order = np.argsort(((exact / np.abs(exact).max()) ** 2).sum(axis=1), kind="stable")
        ids, has, exact = ids[order], has[order], exact[order]
        layers = np.stack(build(raised(exact[: _in_graph(len(exact))]))).astype("<i4")
        return pa.table({"shard": table["shard"][:1], "ids": [ids.tobytes()], "has": [has.tobytes()], "vectors": [exact.tobytes()], "links": [layers.tobytes()]})

    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    graphs = stored(base.withColumn("shard", shard).groupBy("shard").applyInArrow(index, "shard int, ids binary, has binary, vectors binary, links binary"))

    asked = usable(queries, row_id, vector)
    blocks = max(1, -(-asked.count() // QUERIES_IN_BLOCK))
    asked = asked.groupBy(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
    asked = asked.select("asked", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def look(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids, has, exact, links = (np.frombuffer(batch[c][row].as_py(), t) for c, t in (("ids", "<i8"), ("has", bool), ("vectors", "<f8"), ("links", "<i4")))
                ids, has = ids.reshape(-1, k + 1), has.reshape(-1, k + 1)
                exact = exact.reshape(len(ids), -1)
                inner = _in_graph(len(ids))
                asked_ = batch["asked"][row].values
                names, wanted = asked_.field("id").to_numpy(), np.stack(asked_.field("vector").to_numpy(zero_copy_only=False))
                facing = np.pad(wanted / np.abs(wanted).max(axis=1, keepdims=True), ((0, 0), (0, 3))).astype(np.float32)
                found = search(raised(exact[:inner]), list(links.reshape(-1, inner + 1, LINKS)), facing)
                found = np.concatenate((found, np.broadcast_to(np.arange(inner, len(ids)), (len(found), len(ids) - inner))), axis=1)
                score = np.where(found >= 0, np.einsum("qed,qd->qe", exact[found], wanted), -np.inf)
                order = np.lexsort((ids[found, 0], -score), axis=1)[:, : k + 1]
                score, found = np.take_along_axis(score, order, 1), np.take_along_axis(found, order, 1)
                score = np.where(has[found] & (ids[found] != names[:, None, None]), score[:, :, None], -np.inf).reshape(len(names), -1)
                found = ids[found].reshape(len(names), -1)
                order = np.lexsort((found, -score), axis=1)[:, :k]
                score, found = np.take_along_axis(score, order, 1), np.take_along_axis(found, order, 1)
                keep = score > -np.inf
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(names, keep.sum(axis=1)), "id": found[keep], "score": score[keep]})

    joined = graphs.join(asked, "shard").select("ids", "has", "vectors", "links", "asked")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return joined.mapInArrow(look, "query_id long, id long, score double").distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
