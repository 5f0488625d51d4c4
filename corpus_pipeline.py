"""Turn a folder of web documents into packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next begins, so a stage can be run again alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from portlake.llm import credentials, decontamination, language, near_duplicates, packing
from portlake.llm.jobs import read
from portlake.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be recognised; the rest go."""
    return language.keep_identified(docs, language.train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return credentials.remove_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 1024 tokens, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


#: Documents that Spark hands to Python at a time.  Python workers stay for all stages and keep
#: the memory of their largest batch.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``."""
    folder, docs = run_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return docs
