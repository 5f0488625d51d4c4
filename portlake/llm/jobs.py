"""Jobs that apply each corpus operator to a whole table.

Every job reads ``<tables_dir>/<name>.parquet`` and returns one DataFrame; the
operators behind them work on any DataFrame with the named columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.llm import (credentials, decontamination, language, licenses, near_duplicates, neighbours, packing,
                          passages, periodic, suffixes, toxicity, warc, whitening)
from portlake.session import run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's part of the corpus, from the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(fold(4) != 2))
    return language.identify_languages(docs, model) \
        .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.train_toxicity_model(docs, read(spark, tables_dir, "labels").where(fold(5) != 0))
    return toxicity.score_toxicity(docs, model) \
        .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of up to 1024 tokens.

    The vocabulary file defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read(spark, tables_dir, "documents"), path).drop("ids")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of every document that look like credentials."""
    return credentials.scan_secrets(read(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return decontamination.find_contamination(read(spark, tables_dir, "documents"),
                                              read(spark, tables_dir, "benchmark"))


#: Payloads shorter than this are archived each time they are met.
REVISIT_BYTES = 100
_PAGE_ID = "urn:page:"


def page_records(pages: DataFrame) -> DataFrame:
    """A web archive record per page; a repeated payload refers to its first page."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload")) \
        .withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    first = pages.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest") \
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    name = lambda c: F.concat(F.lit(f"<{_PAGE_ID}"), F.col(c), F.lit(">"))
    return pages.join(first, "payload_digest", "left").select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        F.when(revisit, name("first_id")).alias("refers_to"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and check every stored payload.

    Size and digest are taken from the payload where the archive holds it, and
    from the record's headers where it refers to an earlier page.
    """
    folder = run_dir(spark, "web-archive")
    warc.write_warc(page_records(read(spark, tables_dir, "pages")), folder)
    number = lambda c: F.regexp_extract(c, "[0-9-]+", 0).cast("long")
    return warc.read_warc(spark, folder).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, less the passages of 13 words or more that earlier ones hold."""
    return passages.remove_repeated_passages(read(spark, tables_dir, "documents")).drop("kept_text")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, less every string of 100 bytes or more that occurred before."""
    return suffixes.remove_repeated_strings(read(spark, tables_dir, "documents")).drop("kept")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document: three-word shingles, linked from 85 per cent overlap."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), size=3, percent=85) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document, and what stays without them.

    A run has at least 24 words and three periods.  ``start``, ``length`` and ``period``
    describe the one with the most periods (``exponent_milli``, in thousandths).
    """
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    return periodic.collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight widest axes of all embeddings, scaled to unit variance.

    Entries are first rounded down to 1/1024, which makes copies of nearly equal vectors
    alike, and raised by 100,000.
    """
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    whole = F.transform("x", lambda c: F.floor(c * 1024) + 100_000)
    usable = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return whitening.whiten(vectors.where(usable).select("vec_id", whole.alias("x")), "vec_id", "x", components=8)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))
