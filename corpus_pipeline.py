"""Corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
is the data folder. All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from afterbell.execution import stage
from afterbell.llm import boilerplate, quality
from afterbell.llm.decontamination import leaks
from afterbell.llm.expressions import WORD_PATTERN
from afterbell.llm.near_duplicates import groups
from afterbell.llm.queries import WORD_TOKENIZER, table
from afterbell.llm.tokens import bpe
from afterbell.llm.tokens.vocabulary import Vocabulary


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-source boilerplate lines, drop texts with no words, and recompute ``n_chars``.

    Articles mirrored by many sources are left intact for the next stage, which keeps one copy.
    Line removal would delete every copy, or leave fragments too different to be deduplicated.
    """
    cleaned = boilerplate.remove_boilerplate(docs, spare_mirrors=True)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", length("text").cast("long"))
    return cleaned.filter(col("text").rlike(WORD_PATTERN))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity of five-word shingles).

    Texts with no words and rows with a null id are never matched, so they are always kept.
    """
    return groups.keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null texts are kept."""
    return leaks.keep_clean(docs, table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids (none for null text) and decoded-text SHA-256."""
    decoded = bpe.round_trip(docs, Vocabulary.load(WORD_TOKENIZER))
    return decoded.select(
        "doc_id", "n_tokens", "ids", sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
