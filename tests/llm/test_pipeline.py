"""Tests that each corpus pipeline stage is applied correctly, regardless of extra input columns."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from afterbell.execution import stage
from tests.llm.corpus import column, documents, random_sentence, make_documents_df

BENCHMARK_ITEM = random_sentence(99, 30)
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "row _row _places line place site count node root group kept ids verdict digest".split()


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_filters_expected_documents(spark, folder):
    texts = [f"{random_sentence(seed)}\nAll rights reserved" for seed in range(10)]
    texts += [random_sentence(10)] * 10
    texts += [
        f"{random_sentence(3)} extra",
        f"{random_sentence(11)} {BENCHMARK_ITEM}",
        None,
        "",
        "spam " * 50,
    ]
    docs_df = documents(spark, texts, [f"site{i % 10}" for i in range(len(texts))])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["n_chars", *CONFLICTING_COLUMNS], lit(0).cast("long"))
    )

    stage_outputs, schema = {}, docs_df.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = stage_outputs[name] = stage(transform(spark, docs_df, folder), name)
    assert {name: column(df, "doc_id") for name, df in stage_outputs.items()} == {
        "quality_rules": [*range(22)],
        "line_dedup": [*range(22)],
        "near_dedup": [*range(11), 21],
        "decontamination": [*range(11)],
        "bpe_encoding": [*range(11)],
    }
    expected_texts = [random_sentence(seed) for seed in range(11)]
    assert column(stage_outputs["decontamination"], "text") == expected_texts
    assert column(stage_outputs["decontamination"], "n_chars") == [
        len(text) for text in expected_texts
    ]


def test_all_stages_handle_null_rows(spark, folder):
    docs_df = make_documents_df(spark, [(None, None, None)] * 2).withColumn(
        "lang", col("source")
    )
    counts = [
        transform(spark, docs_df, folder).count()
        for _, transform in corpus_pipeline.STAGES
    ]
    assert counts == [0, 0, 2, 2, 2]


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
