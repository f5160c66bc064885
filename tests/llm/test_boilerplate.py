"""Tests for boilerplate removal, which uses a line's distinct site count, not its frequency."""

from pyspark.sql.functions import col, explode, lit, sequence

from afterbell.llm import boilerplate, queries, statements
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import column, documents, random_sentence, make_documents_df

ROWS = [
    (1, "Footer\nfirst\n\nOn two sites\nFooter", "a"),
    (2, "second\n  Footer\r\n\nOn two sites", "b"),
    (3, "Footer", "c"),
    (4, "\n".join(["Own menu"] * 300), "c"),
    (5, "On two sites\nFooter\n\n", None),
    (6, "On two sites", ""),
    (7, None, "a"),
    (8, "", "b"),
    (9, "Footer\ntwice", "a"),
    (9, "Footer\ntwice", "a"),
    (9, "same id\nFooter", "a"),
    (None, "no id\nFooter", "a"),
]


def test_removes_only_lines_meeting_site_threshold(spark):
    cleaned = boilerplate.remove_boilerplate(
        make_documents_df(spark, ROWS), 3, removed_as="removed"
    )
    assert cleaned.orderBy("doc_id", "text").select("text", "removed").collect() == [
        ("no id", 1),
        ("first\n\nOn two sites", 2),
        ("second\n\nOn two sites", 1),
        ("", 1),
        (ROWS[3][1], 0),
        ("On two sites\n\n", 1),
        ("On two sites", 0),
        (None, 0),
        ("", 0),
        ("same id", 1),
        ("twice", 1),
        ("twice", 1),
    ]


def test_default_threshold_is_five_sites(spark):
    texts = [f"{random_sentence(n)}\nOn four sites" for n in range(4)] + [
        random_sentence(4)
    ]
    docs = documents(
        spark, [f"{text}\nAll rights reserved." for text in texts], list("abcde")
    )
    assert column(boilerplate.remove_boilerplate(docs), "text") == texts


def test_spare_mirrors_keeps_articles_and_removes_footers(spark):
    texts = [f"{random_sentence(0)}\nvia {site}" for site in range(3)] + [
        random_sentence(n) for n in range(1, 7)
    ]
    docs = documents(spark, [f"{text}\nFooter" for text in texts], list("abcdefghi"))
    assert (
        column(boilerplate.remove_boilerplate(docs, 3, spare_mirrors=True), "text")
        == texts
    )


def test_spare_mirrors_removes_mirrored_lines_from_unrelated_documents(spark):
    passage = random_sentence(1, 10)
    copies = [f"{random_sentence(0)}\n{passage}\nFooter"] * 12
    unrelated = [
        f"{random_sentence(2)}\nFooter",
        f"{passage}\n{random_sentence(3)}\nFooter",
    ]
    docs = documents(spark, copies + unrelated, list("abcdefghijklmn"))
    cleaned = boilerplate.remove_boilerplate(docs, 10, spare_mirrors=True)
    assert column(cleaned, "text") == [*copies, random_sentence(2), random_sentence(3)]


def test_spare_mirrors_keeps_near_duplicate_copies(spark):
    lead = random_sentence(1, 30)
    copies = [f"{lead}\n{random_sentence(0, 400)}"] * 4 + [
        f"{lead}\n{random_sentence(0, 400)} extra"
    ]
    others = [random_sentence(2, 400), random_sentence(0, 300)]
    docs = documents(
        spark, copies + [f"{lead}\n{text}" for text in others], list("abcdefg")
    )
    cleaned = boilerplate.remove_boilerplate(docs, 3, spare_mirrors=True)
    assert column(cleaned, "text") == copies + others


def test_counts_near_threshold_are_exact_with_low_precision_sketch(spark):
    docs = (
        spark.range(180, 220)
        .union(spark.range(3000, 3001))
        .select(col("id").alias("doc_id"), col("id").cast("string").alias("text"))
        .withColumn("source", explode(sequence(lit(1), col("doc_id"))))
    )
    lines = boilerplate.explode_line_occurrences(docs.union(docs))
    *borderline, outlier = (
        boilerplate.count_sites_per_line(lines, 200, lg_k=6).orderBy("count").collect()
    )
    assert [(row.n_sites, row.is_exact) for row in borderline] == [
        (n, True) for n in range(180, 220)
    ]
    assert not outlier.is_exact and 1500 < outlier.n_sites < 6000


def test_handles_document_with_many_lines(spark):
    unique_lines = [f"line {number}" for number in range(50_000)]
    docs = make_documents_df(
        spark, [(1, "\nad\n".join(unique_lines), "a"), (2, "ad", "b")]
    )
    assert boilerplate.remove_boilerplate(docs, 2).orderBy(
        "doc_id"
    ).first().text == "\n".join(unique_lines)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(statements.TEXTS_WITHOUT_BOILERPLATE)
        .to_arrow_table()
    )
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_rows(
        queries.texts_without_boilerplate(spark, sample_dir).toArrow(), expected
    )
