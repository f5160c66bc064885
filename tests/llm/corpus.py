"""Synthetic texts and DataFrame helpers for the corpus tests."""

import random

import pyarrow.parquet as pq

_SYLLABLES = "an be co da el fi go ha in jo ka lu mo ne or pi qu ra si tu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "a" * 3001,
    "ab" * 700 + " " + "=" * 333,
    "Don't, we'll  say\n\n  I'M 12.50 o'clock's  ",
    "x <|endoftext|> y<|endoftext|><|startoftext|>z <|ENDOFTEXT|> <|endoftext",
    "a\u00a0 \u2028 b\x85 c\u3000\n d\x1c e\u180e f\x00g",
    "e\u0301 \u0301 a<\u0338 İstanbul ΣΑΣ straße ǅ ½ ٣",
    "你好，世界。 😀👍🏽 é è ß",
]


def random_sentence(seed, words=80):
    """Generate a sentence of random words. Different seeds give dissimilar sentences."""
    rng = random.Random(seed)
    return " ".join(
        (
            "".join(rng.choices(_SYLLABLES, k=3))
            if position % 5
            else rng.choice(["the", "of", "and"])
        )
        for position in range(words)
    )


def documents(spark, texts, sources=None):
    """Build a multi-partition documents DataFrame with sequential ids starting at 0."""
    rows = zip(range(len(texts)), texts, sources or [None] * len(texts), strict=True)
    return make_documents_df(spark, list(rows))


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text, source) tuples."""
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(3)


def load_sample_texts(data_dir, table="documents"):
    """Read the text column of a table in the data directory."""
    return pq.read_table(f"{data_dir}/{table}.parquet")["text"].to_pylist()


def column(df, name, order_by="doc_id"):
    """Collect one column as a list, sorted by the `order_by` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]
