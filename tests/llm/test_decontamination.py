"""Tests for approximate matching against a reference dynamic-programming edit distance."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm import queries
from afterbell.llm.decontamination import leaks
from afterbell.llm.decontamination.edit_search import PassageSearch, min_edit_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    random_sentence,
    make_documents_df,
    load_sample_texts,
)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@st.composite
def passages_and_texts(draw):
    noise = st.text("abé😀", max_size=3)
    passages = draw(
        st.lists(st.text("abé😀", min_size=20, max_size=120), min_size=1, max_size=3)
    )
    texts = []
    for text in passages:
        for _ in range(draw(st.integers(0, 8))):
            pos = draw(st.integers(0, len(text)))
            text = text[:pos] + draw(noise) + text[pos + draw(st.integers(0, 2)) :]
        texts.append(draw(noise) + text + draw(noise))
    return passages, texts


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=90))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("percent", [0, 2, 10, 30])
@settings(deadline=None)
@given(case=passages_and_texts())
def test_search_returns_exactly_the_matches_within_max_edit_distance(percent, case):
    passages, texts = case
    expected = {
        (text_idx, passage_idx, edits)
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := reference_edit_distance(passage, text))
        <= len(passage) * percent // 100
    }
    assert sorted(PassageSearch(passages, percent / 100).search(texts)) == sorted(
        expected
    )


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_detects_injected_items_without_false_positives(spark, block_chars):
    item = random_sentence(1)[:99] + "."
    first_line = random_sentence(2, 15)
    second_line = random_sentence(3, 15)
    items = [
        (5, item),
        (4, item),
        (6, f"{first_line}\n{second_line}"),
        (7, "the"),
        (8, None),
    ]

    # Deliberately corrupt the item with evenly spaced typos.
    def with_typos(count):
        return "".join(
            "#" if i % 9 == 4 and i < 9 * count else c for i, c in enumerate(item)
        )

    cases = [
        (f"{random_sentence(4, 100_000)} {item}", (1, 4, 0)),
        (item.upper().replace(" ", " \n "), (1, 4, 0)),
        (f"{random_sentence(5)} {with_typos(10)}", (1, 4, 10)),
        (f"{random_sentence(5)} {with_typos(11)}", (0, None, None)),
        (f"{with_typos(1)} {second_line}", (2, 6, 0)),
        (f"{second_line} {item} {item}", (2, 4, 0)),
        (item[:50], (0, None, None)),
        (item[50:], (0, None, None)),
        *((text, (0, None, None)) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, [text for text, _ in cases])
    leak_settings = leaks.LeakSettings(block_chars=block_chars)
    actual = sorted(
        leaks.find_leaks(docs, benchmark(spark, *items), leak_settings).collect()
    )
    assert [row[2:] for row in actual] == [expected for _, expected in cases]


def test_detects_long_item_in_edited_and_partial_quotes(spark):
    item = random_sentence(1, 30_000)
    # Deliberately corrupt the item with one typo every twelve characters.
    edited = "".join("#" if i % 12 == 0 else char for i, char in enumerate(item))
    texts = [
        edited,
        f"{random_sentence(2)} {item[70_001:70_601]} {random_sentence(3)}",
        item[:150],
        random_sentence(4, 30_000),
    ]
    leaks_df = leaks.find_leaks(documents(spark, texts), benchmark(spark, (1, item)))
    assert column(leaks_df, "n_items") == [1, 1, 0, 0]


def test_filters_rows_independently_with_duplicate_or_null_ids(spark):
    rows = [
        (doc_id, text, None)
        for doc_id in (1, 1, None)
        for text in (random_sentence(1), "clean")
    ]
    clean_df = leaks.keep_clean(
        make_documents_df(spark, rows), benchmark(spark, (None, random_sentence(1)))
    )
    assert [row.text for row in clean_df.collect()] == ["clean"] * 3
    assert (
        leaks.keep_clean(make_documents_df(spark, rows), benchmark(spark)).count() == 6
    )


@pytest.mark.parametrize("apply", [leaks.find_leaks, leaks.keep_clean])
def test_plan_has_single_scan_and_no_shuffle_with_many_blocks(
    spark, sample_dir, capsys, apply
):
    docs, items = (
        queries.table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    apply(docs, items, leaks.LeakSettings(block_chars=5000)).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_match_late_in_large_batch_maps_to_correct_row(spark):
    texts = ["z" * 1_500_000] * 3 + [random_sentence(1), "clean"]
    leaks_df = leaks.find_leaks(
        documents(spark, texts).coalesce(1), benchmark(spark, (1, random_sentence(1)))
    )
    assert column(leaks_df, "n_items") == [0, 0, 0, 1, 0]


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [item.lower() for item in load_sample_texts(sample_dir, "benchmark")]
    texts = column(queries.table(spark, sample_dir, "documents"), "text")
    expected = {
        i for i, text in enumerate(texts) if any(item in text.lower() for item in items)
    }
    flags = column(queries.benchmark_leaks(spark, sample_dir), "contaminated")
    assert expected and {i for i, flag in enumerate(flags) if flag} == expected
