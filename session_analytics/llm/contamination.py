"""Benchmark passages in training text, found through a positional inverted index.

The index holds postings (term, text, position) of those benchmark terms that are rarest
in the training texts. An item's phrase windows each name their two rarest terms; postings
whose position less the term's place in the item agree mark a place where the item may
stand. Only there are the words themselves compared. Near such a place, terms that agree
within `SLOP` words make a proximity match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from session_analytics.llm.keys import broadcast_if_small, row_key, stored

WINDOW = 13
RAREST = 2
SLOP = 8
NEAR_TERMS = 3

_ITEM = "struct<id: string, content: bigint>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters and characters outside ASCII; null for null."""
    return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def phrases(items: DataFrame, item_id: str, text: str, window: int = WINDOW) -> DataFrame:
    """Benchmark items as word arrays with their window width; items without words are left out.

    `item` is never null: it holds the item's id or, where there is none, a hash of its words.
    """
    said = items.select(F.col(item_id).cast("string").alias("id"), words(F.translate(text, _UPPER, _LOWER)).alias("words"))
    item = F.struct("id", F.when(F.col("id").isNull(), F.xxhash64("words")).alias("content"))
    out = said.where(F.size("words") > 0).select(item.alias("item"), "words").distinct()
    return out.withColumn("width", F.least(F.lit(window), F.size("words")))


def postings(texts: DataFrame, row_id: str, text: str, terms: DataFrame) -> DataFrame:
    """(key, term, position) of the given terms wherever they stand in the texts, A to Z lowered."""
    said = texts.select(row_key(row_id, text).alias("key"), F.posexplode(words(F.translate(text, _UPPER, _LOWER))).alias("position", "term"))
    return said.join(broadcast_if_small(terms), "term")


def anchors(items: DataFrame, texts: DataFrame, text: str) -> DataFrame:
    """(term, item, place): the rarest terms of every window of every item, by count in the texts."""
    spelled = items.select("item", "words", "width", F.posexplode("words").alias("place", "term"))
    terms = broadcast_if_small(stored(spelled.select("term").distinct()))
    counts = texts.select(F.explode(words(F.translate(text, _UPPER, _LOWER))).alias("term")).join(terms, "term").groupBy("term").agg(F.count("*").alias("n"))
    ranked = spelled.join(counts, "term").groupBy("item", "words", "width").agg(F.sort_array(F.collect_list(F.struct("place", "n", "term"))).alias("held"))
    # Windows with a term that no text holds can't occur; `held` then lacks its place.
    start = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    inside = lambda i: F.filter("held", lambda h: (h["place"] >= i) & (h["place"] < i + F.col("width")))
    by_count = lambda found: F.array_sort(F.transform(found, lambda h: F.struct(h["n"], h["place"], h["term"])))
    rarest = F.transform(start, lambda i: F.when(F.size(inside(i)) == F.col("width"), F.slice(by_count(inside(i)), 1, RAREST)).otherwise(F.slice(by_count(inside(i)), 1, 0)))
    return ranked.select("item", "words", "width", F.explode(F.array_distinct(F.flatten(rarest))).alias("a")).select("a.term", "item", "a.place", "words", "width")


def occurrences(texts: DataFrame, items: DataFrame, row_id: str, text: str) -> DataFrame:
    """Items found in each text: `key`, `hits` (word positions inside any occurring window), `items` and `near_items`.

    `items` come from `phrases`. Texts without matches have no row. `near_items` are those with
    at least `NEAR_TERMS` different rare terms within `SLOP` words of their places, and all of `items`.
    """
    rare = stored(anchors(items, texts, text))
    agreed = (
        postings(texts, row_id, text, rare.select("term", "item", "place"))
        .groupBy("key", "item", (F.col("position") - F.col("place")).alias("offset"))
        .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set(F.xxhash64("term")).alias("terms"))
    )
    agreed = stored(agreed)
    zones = F.explode(F.array(F.floor(F.col("offset") / SLOP), F.floor(F.col("offset") / SLOP) + 1))
    near = agreed.select("key", "item", F.explode("terms").alias("term"), "offset").select("key", "item", "term", zones.alias("zone")).distinct()
    near = near.groupBy("key", "item", "zone").count().where(F.col("count") >= NEAR_TERMS)
    near = near.groupBy("key").agg(F.collect_set("item").alias("near_items"))
    # Windows of two words or more have two rarest terms, so one agreeing term isn't enough.
    places = agreed.join(broadcast_if_small(items), "item").where((F.col("first") < F.col("last")) | (F.size("words") == 1))
    places = places.groupBy("key").agg(F.collect_list(F.struct("item", "offset", "words", "width")).alias("places"))
    said = texts.select(row_key(row_id, text).alias("key"), F.col(text).alias("text")).join(places, "key").withColumn("said", words(F.translate("text", _UPPER, _LOWER)))

    def matched(p):
        starts = F.sequence(F.lit(0), F.size(p["words"]) - p["width"])
        same = lambda i: (p["offset"] + i >= 0) & (F.slice("said", F.greatest(p["offset"] + i, F.lit(0)) + 1, p["width"]) == F.slice(p["words"], i + 1, p["width"]))
        hits = F.transform(F.filter(starts, same), lambda i: F.sequence(p["offset"] + i, p["offset"] + i + p["width"] - 1))
        return F.struct(p["item"].alias("item"), F.array_distinct(F.flatten(hits)).alias("hits"))

    found = said.select("key", F.filter(F.transform("places", matched), lambda m: F.size(m["hits"]) > 0).alias("found")).distinct()
    exact = found.select(
        "key",
        F.array_distinct(F.flatten(F.transform("found", lambda m: m["hits"]))).alias("hits"),
        F.array_sort(F.array_distinct(F.transform("found", lambda m: m["item"]))).alias("items"),
    )
    none = lambda kind: F.expr(f"cast(array() as array<{kind}>)")
    both = exact.join(near, "key", "full").select("key", *[F.coalesce(c, none(k)).alias(c) for c, k in (("hits", "int"), ("items", _ITEM), ("near_items", _ITEM))])
    return both.withColumn("near_items", F.array_union("near_items", "items"))


def report(texts: DataFrame, benchmark: DataFrame, row_id: str, text: str, item_id: str, item_text: str) -> DataFrame:
    """For each text: `key`, row id, words in all and in benchmark windows, items found and whether it's contaminated.

    A text is contaminated if a twentieth of its words or more stand in benchmark windows. Null
    texts have no words. An item without an id counts, but isn't in the digest of ids.
    """
    found = occurrences(texts, phrases(benchmark, item_id, item_text), row_id, text)
    rows = texts.select(row_id, row_key(row_id, text).alias("key"), F.coalesce(F.size(words(F.col(text))), F.lit(0)).alias("n_words"))
    rows = rows.withColumn("n_words", F.greatest("n_words", F.lit(0)).cast("long")).join(found, "key", "left")
    count = lambda c: F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)).cast("long")
    return rows.select(
        "key",
        row_id,
        "n_words",
        count("hits").alias("n_hit"),
        count("items").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items.id", ","), F.lit("")), 256).alias("items_sha256"),
        ((count("hits") > 0) & (20 * count("hits") >= F.col("n_words"))).alias("contaminated"),
        count("near_items").alias("n_near_items"),
    )
