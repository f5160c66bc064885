"""Tests for quality metrics against a pure-Python reference and filter results against labels."""

import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from afterbell.llm import quality, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, random_sentence

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "# ", "a\n", "\r\n"], k=size)) for size in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 8,
        "x " * 9,
        "y " * 100_000,
        f"{random_sentence(1, 50_000)}\n" * 2,
    ]
    actual = (
        quality.assess_quality(documents(spark, texts))
        .orderBy("doc_id")
        .select(METRIC_COLUMNS)
        .collect()
    )
    assert actual == [reference_metrics(text or "") for text in texts]


def test_each_rule_flags_only_its_target_defect(spark):
    lines = [random_sentence(seed, 6) for seed in range(10)]
    # Each failing text is deliberately corrupted to violate exactly one rule.
    cases = [
        (random_sentence(1), []),
        (random_sentence(1, 20), []),
        (random_sentence(1, 19), ["too_short"]),
        (None, ["too_short"]),
        (
            f"{random_sentence(1, 15)} x {random_sentence(2, 68)} y {random_sentence(1, 15)}",
            [],
        ),
        (
            f"{random_sentence(1, 15)} x {random_sentence(2, 67)} y {random_sentence(1, 15)}",
            ["repeated_passages"],
        ),
        (random_sentence(1).replace("i", "i" * 40), ["word_length"]),
        (random_sentence(1).replace("i", "#"), ["symbols"]),
        (random_sentence(1).upper(), ["capitals"]),
        (re.sub(r"\b(the|of|and)\b", "zzz", random_sentence(1)), ["stop_words"]),
        (
            "\n".join(f"{random_sentence(n, 9)}\nbuy it\nbuy it" for n in range(10)),
            ["repeated_lines"],
        ),
        ("\n".join(f"the word{i}" for i in range(20)), ["short_lines"]),
        ("\n".join(f"- {line}" for line in lines), ["bullet_lines"]),
        ("\n".join(f"{line}..." for line in lines), ["ellipsis_lines"]),
    ]
    docs_df = documents(spark, [text for text, _ in cases])
    assert column(quality.assess_quality(docs_df), "failed_rules") == [
        failed_rules for _, failed_rules in cases
    ]
    assert column(quality.filter_by_quality(docs_df), "doc_id") == [0, 1, 4]


def test_stop_word_rule_skips_languages_without_stop_word_list(spark):
    text = " ".join(f"sana{i}" for i in range(30))
    docs_df = spark.createDataFrame(
        [(0, text, "fi"), (1, text, "en"), (2, text, None)],
        "doc_id long, text string, lang string",
    )
    assert column(quality.assess_quality(docs_df), "kept") == [True, False, False]


def test_custom_rules_override_defaults(spark):
    rules = [quality.QualityRule("too_long", "n_words", at_most=2)]
    quality_df = quality.assess_quality(documents(spark, ["a b", "a b c"]), rules)
    assert column(quality_df, "kept") == [True, False]


def test_quality_results_match_labels_without_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    quality_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    labeled_df = quality_df.join(queries.table(spark, sample_dir, "labels"), "doc_id")
    rates_df = (
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
