"""Predefined queries, each applying one operator to a full table in a data directory.

They return counts and digests, which are small enough to store and compare across runs. Call the
operators directly to get the underlying texts, token IDs, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from afterbell.execution import new_scratch_path
from afterbell.llm import boilerplate, quality
from afterbell.llm.decontamination import leaks
from afterbell.llm.near_duplicates import groups
from afterbell.llm.pii.kinds import PII_KINDS
from afterbell.llm.pii.spans import find_personal_data
from afterbell.llm.tokens import bpe, counts, shards
from afterbell.llm.tokens.vocabulary import Vocabulary
from afterbell.llm.warc import archives

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_ID = 1
CONTEXT_TOKENS = 512


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = table(spark, data_dir, "documents")
    return bpe.round_trip(docs, Vocabulary.load(WORD_TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset, length and CRC-32."""
    path = new_scratch_path(spark, "token-shards")
    docs = table(spark, data_dir, "documents")
    shards.write_shards(docs, Vocabulary.load(WORD_TOKENIZER), path, EOS_ID)
    return shards.read_shards(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 85% Jaccard similarity over three-word shingles."""
    settings = groups.DedupSettings(shingle_words=3, similarity=0.85)
    return groups.find_duplicate_groups(table(spark, data_dir, "documents"), settings)


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC and read back each page's payload size, digest and record type.

    Response records are hashed from the payload that was read; revisits use the stored digest.
    """
    path = new_scratch_path(spark, "web-archives")
    archives.write_archives(table(spark, data_dir, "pages"), path)
    return archives.read_archives(spark, path).select(
        archives.page_of("record_id").alias("page_id"),
        "payload_bytes",
        coalesce(sha1("payload"), "payload_sha1").alias("payload_digest"),
        "record_type",
        archives.page_of("refers_to").alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing one edit per ten characters."""
    docs = table(spark, data_dir, "documents")
    return leaks.find_leaks(docs, table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it fails a base rule, and its overall result."""
    base_rule_names = lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess_quality(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = table(spark, data_dir, "documents")
    counts_df = counts.count_tokens(docs, Vocabulary.load(BYTE_TOKENIZER))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and count the removed lines per document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    cleaned_df = boilerplate.remove_boilerplate(docs, removed_as="n_removed_lines")
    return cleaned_df.select("doc_id", "n_removed_lines", "text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, base span digest and full span list."""

    def serialize_spans(spans: Column) -> Column:
        triples = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", triples)

    def count_spans(kind_name: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind_name)
        return size(matching_spans).cast("long").alias(f"n_{kind_name}")

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.base),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
