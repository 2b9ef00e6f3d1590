"""Chat formatting: each dialogue rendered once from the view of every participant.

The participant becomes the assistant and all others become named users. Masks mark the
assistant's words, the only ones a model trains on. Long dialogues come in parts of
`TURNS` turn numbers. Where many turns share a number or have none, as among rows without
a dialogue, parts are cut after `ROWS` turns, so no task holds a whole dialogue. Each part opens with
the dialogue's first system turn, unless it has it anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from session_analytics.llm.keys import broadcast_if_small, stored

TURNS = 256
ROWS = 512
NOBODY = "unknown"


def in_parts(rows: DataFrame, turns_in_part: int, most: int) -> DataFrame:
    """The rows with their `part`, counted from 0 in each dialogue: a range of turn numbers, or a piece of one with over `most` rows."""
    columns = [*rows.columns, "part"]
    rows = rows.withColumn("place", F.struct("dialogue", F.floor(F.col("turn") / turns_in_part).alias("range")))
    lower = Window.partitionBy("place.dialogue").orderBy(F.col("place.range").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("place").agg(F.ceil(F.count("*") / most).alias("pieces"))
    ranges = ranges.withColumn("first", F.coalesce(F.sum("pieces").over(lower), F.lit(0)))
    # Most ranges are one part of the same number; only the others are looked up.
    moved = stored(ranges.where((F.col("pieces") > 1) | ~F.col("place.range").eqNullSafe(F.col("first"))))
    rows = rows.join(broadcast_if_small(moved), "place", "left")
    whole = rows.where("pieces is null or pieces = 1").withColumn("part", F.coalesce("first", "place.range")).select(columns)
    if moved.where("pieces > 1").isEmpty():
        return whole
    # Rows are numbered within slices of their order, then by the slices before. The tie lets equal rows fall into several slices.
    order = ["turn", "speaker", "said"]
    crowded = rows.where("pieces > 1").withColumn("tie", F.monotonically_increasing_id())
    sliced = stored(crowded.repartitionByRange("place", *order, "tie").withColumn("slice", F.spark_partition_id()))
    earlier = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(sliced.groupBy("place", "slice").count().select("place", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    at = F.row_number().over(Window.partitionBy("place", "slice").orderBy(*order)) - 1
    numbered = sliced.withColumn("at", at).join(broadcast_if_small(before), ["place", "slice"])
    return whole.unionByName(numbered.withColumn("part", F.col("first") + F.floor((F.col("before") + F.col("at")) / most)).select(columns))


def perspectives(turns: DataFrame, dialogue: str, turn: str, speaker: str, text: str, turns_in_part: int = TURNS, rows_in_part: int = ROWS) -> DataFrame:
    """One row for each dialogue, participant and part: rendered `text`, `masks` and number of turns.

    Masks are code point ranges of the text, end exclusive, one for each of the participant's turns.
    System turns stay system turns and take no view of their own. A null speaker is `unknown`,
    a null text empty. Turns with equal numbers go by speaker, then text; null numbers come last.
    """
    rows = turns.select(
        F.col(dialogue).alias("dialogue"),
        F.col(turn).alias("turn"),
        F.coalesce(speaker, F.lit(NOBODY)).alias("speaker"),
        F.coalesce(text, F.lit("")).alias("said"),
    )
    views = rows.where("speaker != 'system'").select(F.col("dialogue").alias("of"), F.col("speaker").alias("assistant")).distinct()
    parts = in_parts(rows, turns_in_part, rows_in_part).groupBy("dialogue", "part").agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "speaker", "said"))).alias("turns")
    )
    place = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "speaker", "said")
    opening = rows.where("speaker = 'system'").groupBy(F.col("dialogue").alias("opened")).agg(F.min(place).alias("opening"))
    parts = parts.join(opening, F.col("dialogue").eqNullSafe(F.col("opened")), "left")
    # The first part that holds the opening turn, or turns before it, is left as it is.
    lacks = F.col("opening") < F.col("turns")[0]
    parts = parts.select("dialogue", "part", F.when(lacks, F.concat(F.array("opening"), "turns")).otherwise(F.col("turns")).alias("turns"))
    seen = parts.join(views, F.col("dialogue").eqNullSafe(F.col("of")))
    own = lambda t: t["speaker"] == F.col("assistant")
    title = lambda t: F.when(own(t), "assistant").when(t["speaker"] == "system", "system").otherwise(F.concat(F.lit("user "), t["speaker"]))
    shown = F.transform("turns", lambda t: F.struct(own(t).alias("own"), F.concat(F.lit("<|"), title(t), F.lit("|>\n")).alias("head"), F.concat(t["said"], F.lit("\n")).alias("body")))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("masks"))

    def mark(done, t):
        body = done["at"] + F.length(t["head"])
        end = body + F.length(t["body"])
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(done["masks"], F.array(F.struct(body.alias("start"), end.alias("end"))))).otherwise(done["masks"]).alias("masks"))

    return seen.withColumn("shown", shown).select(
        F.col("dialogue").alias(dialogue),
        F.col("assistant").alias("participant"),
        "part",
        F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("shown", start, mark)["masks"].alias("masks"),
        F.size("turns").alias("n_turns"),
    )
