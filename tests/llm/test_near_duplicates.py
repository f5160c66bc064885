"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from afterbell.llm import queries, statements
from afterbell.llm.batches import align_batches_by_key
from afterbell.llm.near_duplicates import sketches
from afterbell.llm.near_duplicates.groups import DedupSettings, find_duplicate_groups
from afterbell.llm.near_duplicates.linking import merge_within_tiles
from afterbell.llm.near_duplicates.shingles import ShingleSets
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    make_documents_df,
)


def shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, settings):
    shingle_sets = [shingles(text, settings.shingle_words) for text in texts]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(settings.similarity)) * len(
            left | right
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text, seed, edits):
    words, rng = text.split(), random.Random(seed)
    for edit in range(edits):
        words[rng.randrange(len(words))] = f"w{seed}x{edit}"
    return " ".join(words)


def make_edge_case_corpus():
    tokens = [f"n{number}" for number in range(200)]
    chain = [" ".join(tokens[start : start + 60]) for start in range(0, 90, 3)]
    # These pairs share 17 and 16 of 20 shingles: exactly at and just below the 85% threshold.
    sizes = [("a", 22), ("a", 19), ("b", 22), ("b", 18)]
    borderline = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes
    ]
    variants = [
        apply_random_edits(random_sentence(1, 120), seed, edits=seed % 5)
        for seed in range(90)
    ]
    shared_passage = [
        f"{random_sentence(2, 100)} {random_sentence(seed, 12)}"
        for seed in range(10, 50)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one",
        "one two three",
        "É a",
        "é a",
        "",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *borderline,
        *variants,
        *shared_passage,
        *short_texts,
        *[random_sentence(3)] * 150,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [DedupSettings(), DedupSettings(3, 0.85, block_documents=8, block_bytes=4000)],
    ids=["defaults", "tiny blocks"],
)
def test_groups_match_brute_force(spark, settings):
    texts = make_edge_case_corpus()
    assert sorted(
        find_duplicate_groups(documents(spark, texts), settings).collect()
    ) == brute_force_clusters(texts, settings)


def test_handles_null_ids_duplicate_rows_and_long_texts(spark):
    long_text = random_sentence(5, 200_000)
    rows = [
        (None, random_sentence(1), None),
        *[(7, random_sentence(1), None)] * 2,
        (9, random_sentence(1), None),
    ]
    rows += [
        (-4, apply_random_edits(long_text, 1, edits=500), None),
        (3, long_text, None),
    ]
    actual = (
        find_duplicate_groups(make_documents_df(spark, rows))
        .drop("n_shingles")
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [
        (None, None, True),
        (-4, -4, True),
        (3, -4, False),
        (7, 7, True),
        (7, 7, True),
        (9, 7, False),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(statements.NEAR_DUPLICATE_GROUPS)
        .to_arrow_table()
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir).toArrow(), expected
    )


def test_merging_similar_rows_takes_one_comparison_per_row():
    comparison_counts = []

    def always_match(left, right):
        comparison_counts.append(len(left))
        return np.ones(len(left), bool)

    roots = merge_within_tiles(np.repeat([5, 9], 1000), np.arange(2000), always_match)
    assert roots.tolist() == [0] * 1000 + [1000] * 1000
    assert sum(comparison_counts) == 1998


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    def compute_distances(n_shared, n_unique):
        words = (
            [f"{pair}-{n}" for n in range(n_shared + 2 * n_unique)]
            for pair in range(500)
        )
        texts = [
            " ".join(side)
            for pair in words
            for side in (pair[n_unique:], pair[:-n_unique])
        ]
        bitmaps = sketches.compute_odd_sketches(
            sketches.compute_minhashes(ShingleSets(pa.array(texts), 1))
        )
        return sketches.hamming_distance(bitmaps[::2], bitmaps[1::2])

    threshold_distances = compute_distances(170, 15)
    assert (
        threshold_distances.max()
        <= sketches.max_hamming_distance(0.85, 1e-6)
        < compute_distances(120, 40).min()
    )
    assert (
        threshold_distances > sketches.max_hamming_distance(0.85, 0.1)
    ).mean() < 0.15


def test_lsh_params_use_widest_bands_within_false_negative_rate():
    assert sketches.choose_lsh_params(0.85, 1e-6) == (44, 8)
    with pytest.raises(ValueError, match="cannot find"):
        sketches.choose_lsh_params(0.01, 1e-6)


@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_aligned_batches_never_split_a_key(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    groups = [
        batch["key"].to_pylist() for batch in align_batches_by_key(batches, "key")
    ]
    assert sum(groups, []) == sorted(keys)
    assert all(groups) and sum(len(set(group)) for group in groups) == len(set(keys))
