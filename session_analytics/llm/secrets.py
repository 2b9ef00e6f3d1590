"""Credentials in text, with weak candidates reported only beside their other parts.

Strong patterns stand alone. A credential often comes in parts: an identifier, a secret
and an endpoint. A weak candidate for one part counts only if complementary parts lie
within `REACH` code points of it, from the end of one to the start of the other. That
interval join is a window over the parts of each text, in order of position, so no pairs
are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.llm.keys import broadcast_if_small, row_key, stored

REACH = 200
MASK = "[secret]"

# Strong kinds, in order: pattern, number of the group whose length counts, least length.
STRONG = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
}
# Weak kinds in the same form.
WEAK = {
    "account": (r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 3),
    "opaque": (r"(?<![A-Za-z0-9+/])((?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])", 1, 40),
    "endpoint": (r"""((?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+)""", 1, 10),
}
KINDS = [*STRONG, *WEAK]
IDENTIFIERS, SECRETS = ["access", "account"], ["assign", "hex", "opaque"]


def _pieces(text: Column, kind: str) -> Column:
    """The text cut after each match: gap before it, the match, and its counted part, from left to right."""
    pattern, group, _ = (STRONG | WEAK)[kind]
    # Gaps are part of the matches, so that lengths add up to positions; the last match is the rest of the text.
    cut = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    lengths = lambda of: F.transform(F.regexp_extract_all(text, cut, F.lit(of)), lambda x: F.length(x))
    parts = F.arrays_zip(lengths(1).alias("gap"), lengths(2).alias("size"), lengths(2 + group).alias("counted"))
    return F.when(text.rlike(pattern), F.transform(parts, lambda p: F.struct(F.lit(kind).alias("kind"), p["gap"].alias("gap"), p["size"].alias("size"), p["counted"].alias("counted"))))


def secret_spans(texts: DataFrame, row_id: str, text: str, reach: int = REACH) -> DataFrame:
    """Spans found in each text: `key` (see `row_key`), `kind`, `start` and `end` in code points, end exclusive.

    Null and empty texts have none. Repeated rows share their spans.
    """
    rows = texts.select(row_key(row_id, text).alias("key"), F.col(text).alias("text"))
    alone = "|".join(f"(?:{p})" for k, (p, _, _) in (STRONG | WEAK).items() if k != "endpoint")
    rows = rows.where(F.col("text").rlike(alone))
    kinds = F.filter(F.array(*[_pieces(F.col("text"), k) for k in KINDS]), lambda p: p.isNotNull())
    pieces = rows.select("key", F.explode(kinds).alias("pieces")).select("key", F.posexplode("pieces").alias("at", "piece")).select("key", "at", "piece.*").distinct()
    upto = Window.partitionBy("key", "kind").orderBy("at")
    least = F.create_map(*[F.lit(x) for k, (_, _, n) in (STRONG | WEAK).items() for x in (k, n)])
    parts = (
        pieces.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
        .where((F.col("size") > 0) & (F.col("counted") >= least[F.col("kind")]))
        .select("key", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )
    before = Window.partitionBy("key").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("key").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # An opaque value given as an account is the identifier itself, not a secret beside it.
    named = (F.col("kind") == "opaque") & F.coalesce(F.max(F.when(F.col("kind") == "account", F.col("end"))).over(before) > F.col("start"), F.lit(False))
    role = F.when(F.col("kind").isin(IDENTIFIERS) | named, "identifier").when(F.col("kind").isin(SECRETS), "secret").otherwise("endpoint")

    def near(role: str) -> Column:
        last = F.max(F.when(F.col("role") == role, F.col("end"))).over(before)
        following = F.min(F.when(F.col("role") == role, F.col("start"))).over(after)
        return (F.col("start") - last <= reach) | (following - F.col("end") <= reach)

    linked = (
        parts.withColumn("role", role)
        .withColumn("with_identifier", near("identifier"))
        .withColumn("with_secret", near("secret"))
        .where(
            F.col("kind").isin(list(STRONG))
            | F.when(F.col("role") == "identifier", F.col("with_secret"))
            .when(F.col("role") == "secret", F.col("with_identifier"))
            .otherwise(F.col("with_identifier") & F.col("with_secret"))
        )
    )
    return linked.select("key", "kind", "start", "end")


def redacted(texts: DataFrame, row_id: str, text: str, mask: str = MASK) -> DataFrame:
    """The same rows and columns with every span of a secret replaced by `mask`; other texts stay as they are."""
    before = Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = secret_spans(texts, row_id, text).withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
    cuts = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "done"))).alias("cuts"))
    cuts = broadcast_if_small(stored(cuts))
    whole = F.struct(*[F.col(c) for c in texts.columns])
    joined = texts.select(row_key(row_id, text).alias("key"), F.col(text).alias("text"), whole.alias("row")).join(cuts, "key", "left")
    kept = F.transform("cuts", lambda c: F.when(c["start"] >= c["done"], F.concat(F.substring("text", c["done"] + 1, c["start"] - c["done"]), F.lit(mask))).otherwise(""))
    rest = F.substring("text", F.array_max(F.transform("cuts", lambda c: c["end"])) + 1, F.length("text"))
    clean = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), rest))
    return joined.withColumn("clean", clean).select(*[F.col("clean").alias(c) if c == text else F.col("row")[c].alias(c) for c in texts.columns])
