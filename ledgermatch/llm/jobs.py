"""The operators applied to the stored tables ``documents``, ``benchmark``, ``pages`` and ``embeddings``.

Each job takes a session and the folder that holds the tables, and returns the
rows of its table with what was found, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import (byte_bpe, decontamination, languages, licenses, line_dedup, near_dedup, quality, secrets,
                             token_counts, vector_dedup, warc, whitening)
from ledgermatch.session import materialize, work_root

TOKEN_LIMIT = 4096
COUNTING_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined_digest(strings: Column) -> Column:
    return F.sha2(F.concat_ws(",", strings), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _joined_digest(F.col("item_ids")).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials: counts by kind and all places."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"))
    kind = lambda name: F.filter("spans", lambda s: s.startswith(f"{name}:"))
    base = F.filter("spans", lambda s: F.substring_index(s, ":", 1).isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *(F.size(kind(name)).cast("long").alias(f"n_{name}") for name in secrets.BASE_KINDS),
                        _joined_digest(base).alias("base_sha256"), F.concat_ws(",", "spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    return near_dedup.group_near_duplicates(_table(spark, data_dir, "documents"), threshold=85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they pass the context limit."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer(COUNTING_MODEL))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), _tokenizer(BYTE_RANKS))


def license_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document; the score is the best match, 1 for a whole phrase."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    exact = F.filter("places", lambda p: p["exact"])
    labels = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))))
    starts = F.transform(exact, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(documents, line_dedup.build_index(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and reads every record back."""
    folder = f"{work_root(spark)}/ledgermatch/archives"
    index = materialize(warc.write_archives(_table(spark, data_dir, "pages"), folder), "archive-index")
    return warc.read_records(index, folder, payloads=False).drop("payload")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept, by its own rules and its host's record."""
    judged = quality.judge_quality(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "soft_failed", "host_failed")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a fifth of the documents, by a hash of the id, is held out from learning."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = languages.fit_languages(documents.filter(~held_out))
    return (languages.identify_languages(documents, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each embedding belongs to among those of its label, and which one to keep."""
    return vector_dedup.group_vectors(_table(spark, data_dir, "embeddings"), similarity=0.98)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the four leading directions of all, whitened."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"), n_components=4, steps_per_unit=256)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
