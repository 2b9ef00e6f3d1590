"""Near copies found by SuperMinHash signatures, confirmed on full sets and grouped by union-find.

A signature has one least rank for each of its places. Every n-gram of a text ranks all places by
a random permutation of its own: its first place gets a rank from 0 to 1, the next one from 1 to 2,
and so on. Ranks within a text thus depend on each other, which varies less than independent ones,
and once every place has a rank below the next step, the remaining steps can change nothing.

Signatures are cut into bands. Texts that agree in a band share a bucket, and what shares a bucket is
compared by its full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from session_analytics.llm.keys import row_key, small_batches, written
from session_analytics.llm.links import distinct_sets, grouped, linked_roots, set_totals
from session_analytics.llm.shingles import hash_sets, mixed

WIDTH = 5
PERCENT = 85
# Texts linked at 85 % agree in none of these bands once in 2 million pairs.
BANDS = 20
BAND_PLACES = 4
_AT_ONCE = 1 << 16
_RANK = np.uint64(56)
_STEP = 0x9E3779B97F4A7C15


def signatures(bounds: np.ndarray, hashes: np.ndarray, places: int) -> np.ndarray:
    """SuperMinHash signatures, one row for each set hashes[bounds[i]:bounds[i + 1]]: the step in the upper 8 bits, then the rank within it."""
    out = np.full((len(bounds) - 1, places), np.iinfo(np.uint64).max)
    row = np.repeat(np.arange(len(out)), np.diff(bounds))
    for at in range(0, len(hashes), _AT_ONCE):
        own, of = hashes[at : at + _AT_ONCE], row[at : at + _AT_ONCE]
        turn = np.tile(np.arange(places, dtype=np.uint8), (len(own), 1))
        for step in range(places):
            drawn = mixed(own + np.uint64((step + 1) * _STEP % (1 << 64)))
            pick = step + ((drawn >> np.uint64(32)) * np.uint64(places - step) >> np.uint64(32)).astype(np.int64)
            each = np.arange(len(own))
            place = turn[each, pick].astype(np.int64)
            turn[each, pick] = turn[:, step]
            rank = mixed(drawn ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(8)
            np.minimum.at(out.reshape(-1), of * places + place, (np.uint64(step) << _RANK) | rank)
            open_ = out[of[0] : of[-1] + 1].max(axis=1) >= np.uint64(step + 1) << _RANK
            left = open_[of - of[0]]
            if not left.any():
                break
            own, of, turn = own[left], of[left], turn[left]
    return out


def _signed(text: Column, width: int) -> Column:
    """A text's number of n-grams, two fingerprints of their set, and a number for each band."""
    names = ["n", "one", "two", *(f"band{b}" for b in range(BANDS))]

    @F.arrow_udf("struct<" + ",".join(f"{c}:long" for c in names) + ">")
    def signed(column: pa.Array) -> pa.Array:
        parts = []
        for bounds, hashes in hash_sets(column, width):
            bands = signatures(bounds, hashes, BANDS * BAND_PLACES).reshape(-1, BANDS, BAND_PLACES)
            joint = np.zeros(bands.shape[:2], np.uint64)
            for k in range(BAND_PLACES):
                joint = mixed(joint * np.uint64(3) + bands[:, :, k])
            parts.append(np.column_stack((set_totals(bounds, hashes), joint)))
        rows = np.concatenate(parts) if parts else np.empty((0, len(names)), np.uint64)
        return pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(rows.T)], names)

    return signed(text)


def near_copies(texts: DataFrame, row_id: str, text: str, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """For each row: `id`, its number `n` of distinct n-grams, and `group`, the least id among all texts linked to it, directly or not.

    Texts link when their n-gram sets have a Jaccard similarity of `percent` hundredths or more, at least 85.
    Null and blank texts have no n-grams and link with nothing; each is its own group. Repeated rows share
    a result. Rows without an id take part, but lend their groups no id. An empty table gives no rows.
    """
    if percent < PERCENT:
        raise ValueError(f"the bands find links of {PERCENT} % or more")
    with small_batches(texts.sparkSession):
        rows = texts.select(F.col(row_id).alias("id"), row_key(row_id, text).alias("key"), _signed(F.col(text), width).alias("s")).select("id", "key", "s.*")
        rows = written(rows, "signatures")
        bands = [f"band{b}" for b in range(BANDS)]
        sets = distinct_sets(rows, *bands)
        buckets = F.explode(F.array(*[F.xxhash64(F.lit(k), b) for k, b in enumerate(bands)]))
        entries = sets.select("node", buckets.alias("bucket"))
        common = entries.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
        entries = written(entries.join(common, "bucket", "left_semi"), "common-buckets")
        return grouped(rows, sets, linked_roots(entries, sets, texts, row_id, text, width, percent)).select("id", "n", "group")
