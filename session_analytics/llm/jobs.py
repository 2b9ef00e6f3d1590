"""The jobs over the corpus tables: each applies one operation to a whole table and returns its report.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from session_analytics.llm import bpe, chat, contamination, jaccard, language, licenses, minhash, neighbours, secrets, vector_codes, warc, wrappers
from session_analytics.llm.keys import row_key, written
from session_analytics.session import work_path
from session_analytics.sources.tables import read_table


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document: counts and ends of exact phrases, and all labels found."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", licenses.license_scan(F.col("text")).alias("scan")).select("doc_id", "scan.*")
    exact = F.filter("found", lambda d: d["exact"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda d: d["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda d: d["word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda d: d["word"])).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda d: d["certainty"])), F.lit(0.0)).alias("score"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, read the archive back and report each page's record."""
    path = work_path(spark, "warc")
    warc.write_archive(read_table(spark, folder, "pages"), path, "page_id", "url", "html")
    records = warc.read_archive(spark, path)
    return records.select(
        F.col("row").alias("page_id"),
        F.col("length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
        "complete",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document, decode the ids again and report digests of both."""
    path = vocabulary_path()
    docs = read_table(spark, folder, "documents").select("doc_id", bpe.encoded(F.col("text"), path).alias("ids"))
    docs = docs.withColumn("decoded", bpe.decoded(F.col("ids"), path))
    return docs.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model fitted on three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = language.train(docs.where(~held_out), "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language.identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"), "found.languages")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and which ones."""
    docs = read_table(spark, folder, "documents")
    return contamination.report(docs, read_table(spark, folder, "benchmark"), "doc_id", "text", "item_id", "text").drop("key")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document, with digests of the strong ones' places."""
    docs = read_table(spark, folder, "documents")
    order = F.create_map(*[F.lit(x) for k, kind in enumerate(secrets.KINDS) for x in (kind, k)])
    spans = secrets.secret_spans(docs, "doc_id", "text").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", order[F.col("kind")].alias("rank"), "kind", "end"))).alias("spans"))
    found = docs.select("doc_id", row_key("doc_id", "text").alias("key")).join(spans, "key", "left")
    found = found.withColumn("spans", F.coalesce("spans", F.expr("cast(array() as array<struct<start:bigint,rank:int,kind:string,end:bigint>>)")))
    strong = F.filter("spans", lambda s: s["kind"].isin(list(secrets.STRONG)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, secrets.STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text, once for each participant."""
    return chat.perspectives(read_table(spark, folder, "conversations"), "conv_id", "turn", "role", "text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word n-grams overlap by three quarters or more."""
    groups = jaccard.similar_groups(read_table(spark, folder, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("group").alias("component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector id."""
    rows = read_table(spark, folder, "embeddings")
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), "vec_id", "embedding", 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without what surrounds it."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return wrappers.main_text(pages, "url", "html").select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every embedding, with its error and that of all embeddings of its label."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit(rows, "vec_id", "embedding")
    codes = written(vector_codes.encoded(rows, "embedding", books).drop("embedding"), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are near copies of each other, and which one of each group to keep."""
    groups = minhash.near_copies(read_table(spark, folder, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("group").alias("component_id"), F.col("id").eqNullSafe(F.col("group")).alias("kept"))
