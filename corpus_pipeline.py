"""From raw documents to token ids: filtering, deduplication, decontamination and encoding.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a later failure never repeats it.
Stages that drop documents decide by ``doc_id``; rows without an id stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality
from ledgermatch.session import materialize


#: Documents that share this percentage of their shingles are near-duplicates.
NEAR_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``rejected`` (doc_id), which is stored first so that its size is known."""
    return docs.join(materialize(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(
        docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return _without(docs, quality.judge_quality(docs).filter(~F.col("kept")))


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document holds, and documents that this leaves without words."""
    # The other columns travel in one, so that none can be taken for the counts of lines.
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others")
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others), line_dedup.build_index(docs))
    kept = kept.filter((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(" \t\n\v\f\r")) != ""))
    return kept.select("doc_id", "text", "others.*").withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return _without(docs, near_dedup.group_near_duplicates(docs, NEAR_PERCENT).filter(~F.col("kept")))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the table ``benchmark``."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(docs, items).filter("contaminated"))


def token_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, checked by decoding them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, path)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near dedup", near_deduplication),
    ("decontamination", benchmark_decontamination),
    ("encoding", token_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
