"""The corpus pipeline: raw documents in, token ids of clean, distinct, decontaminated text out.

STAGES lists the steps in order. Each takes (spark, docs, folder of the tables) and returns
the documents that it keeps, in the same columns; the last returns token ids. `run` writes
what a stage returns to the shared work folder, and the next one reads that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from session_analytics.llm import bpe, contamination, jaccard, language, secrets
from session_analytics.llm.jobs import vocabulary_path
from session_analytics.llm.keys import broadcast_if_small, row_key, stored
from session_analytics.session import work_path
from session_analytics.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter."""
    model = language.train(docs, "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identified(F.col("text"), model)["lang"] != language.UNKNOWN)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least id, and one of rows equal in id and text."""
    groups = jaccard.similar_groups(docs, "doc_id", "text")
    rows = groups.groupBy("key").agg(F.first("n").alias("n"), F.first("root").alias("root"), F.count("*").alias("times"))
    chosen = rows.where("n > 0").groupBy("root").agg(F.min("key").alias("chosen"))
    rows = rows.join(chosen, "root", "left").withColumn("stays", (F.col("n") == 0) | (F.col("key") == F.col("chosen")))
    # Most documents are neither dropped nor repeated; they pass without a shuffle.
    rows = stored(rows.where("not stays or times > 1").select(F.col("key").alias("_key"), "stays"))
    is_row = F.col("_key") == row_key("doc_id", "text")
    once = docs.join(broadcast_if_small(rows.where("stays")), is_row, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(broadcast_if_small(rows), is_row, "left_anti").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    found = contamination.report(docs, read_table(spark, folder, "benchmark"), "doc_id", "text", "item_id", "text")
    bad = stored(found.where("contaminated").select(F.col("key").alias("_key")).distinct())
    return docs.join(broadcast_if_small(bad), F.col("_key") == row_key("doc_id", "text"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask; every document stays."""
    return secrets.redacted(docs, "doc_id", "text")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as in token shards, and whether decoding gives its text back."""
    path = vocabulary_path()
    coded = docs.select("doc_id", "text", bpe.encoded(F.col("text"), path).alias("ids"))
    back = bpe.decoded(F.col("ids"), path) == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), "ids", back.alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
