"""Cleans the documents of a corpus and turns them into token ids, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the last return the
columns of ``documents``. ``run`` writes every stage to the work folder and reads it back, so a lost
executor repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import byte_bpe, decontamination, language, near_duplicates, secrets
from ledgerloom.session import stored


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents written in a language, known or not: those without a letter go."""
    written = (F.col("predicted.lang") != language.UNKNOWN) | F.col("predicted.score").isNull()
    return language.identify(docs).where(written).drop("predicted")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks the secrets inside the texts; every document stays."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Returns ``doc_id``, ``n_tokens`` and ``ids`` of every text."""
    found = byte_bpe.encode(docs.select("doc_id", "text"), byte_bpe.load_ranks(byte_bpe.default_ranks_path()))
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", in_a_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret masking", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
