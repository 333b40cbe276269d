"""Queries that run each corpus operator on a source's `documents`, with one row per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from swapflow.llm.credentials import BASE_PATTERNS, OPAQUE_PATTERN, with_secrets
from swapflow.llm.decontamination import with_contamination
from swapflow.llm.documents import read_table
from swapflow.llm.language import train_language_model, with_language
from swapflow.llm.lines import drop_similar_lines
from swapflow.llm.mixing import MixConfig, plan_mix
from swapflow.llm.near_duplicates import with_duplicate_clusters
from swapflow.llm.ngram_scoring import score_documents
from swapflow.llm.quality import learn_quality_rules, with_quality_verdict
from swapflow.llm.sharding import document_bytes, write_shards
from swapflow.llm.token_files import EncodingConfig, read_documents, write_token_files
from swapflow.storage.scratch import create_scratch_folder

MIX_CONFIG = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
SHARD_BYTES = 8 * 2**20


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each text's statistics and whether it passes the rules learned from `labels`."""
    docs = read_table(spark, source, "documents")
    rules = learn_quality_rules(docs, read_table(spark, source, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = with_quality_verdict(docs, rules)
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""

    def filter_secrets(field: str, value: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", spans)

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")

    base_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != OPAQUE_PATTERN.name
    )
    return with_secrets(
        read_table(spark, source, "documents"), "doc_id", "source"
    ).select(
        "doc_id",
        *[count_secrets("kind", pattern.name) for pattern in BASE_PATTERNS],
        sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *[
            count_secrets("verdict", verdict)
            for verdict in ("live", "copied", "placeholder")
        ],
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIX_CONFIG`."""
    plan = plan_mix(read_table(spark, source, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    clustered = with_duplicate_clusters(read_table(spark, source, "documents"))
    return clustered.select(
        "doc_id", "class_id", "class_size", col("is_first").alias("kept")
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each text's language, holding out one of five folds from training."""
    docs = read_table(spark, source, "documents")
    held_out = _assign_fold(5).eqNullSafe(0)
    predictions = with_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def ngram_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each text's log10 probability, holding out one of seven folds from training."""
    return score_documents(
        read_table(spark, source, "documents"), _assign_fold(7) != 2
    ).select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove near duplicates of earlier lines and report the removed line numbers for each text."""
    return drop_similar_lines(read_table(spark, source, "documents")).select(
        "doc_id",
        "text",
        size("removed_lines").cast("bigint").alias("n_removed"),
        concat_ws(",", col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
    )


def contamination(spark: SparkSession, source: str) -> DataFrame:
    """Measure each text's overlap with `benchmark` and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, source, table) for table in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("bigint").alias("n_near_items"),
    )


def hash_shards(spark: SparkSession, source: str) -> DataFrame:
    """Write shards of at most `SHARD_BYTES` and return each document's shard and size."""
    path = f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded = write_shards(read_table(spark, source, "documents"), path, SHARD_BYTES)
    return sharded.select("doc_id", "shard", document_bytes().alias("n_bytes"))


def token_ids(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    encoding = EncodingConfig(tokenizer_path, end_id=1, word_by_word=True)
    path = create_scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, source, "documents"), path, encoding)
    checksum = crc32("ids").alias("ids_crc32")
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", checksum)
