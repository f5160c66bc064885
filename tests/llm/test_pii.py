"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from afterbell.llm import queries
from afterbell.llm.pii.model import LabelModel
from afterbell.llm.pii.spans import (
    classify,
    find_personal_data,
    extract_candidates,
    redact,
    train,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, random_sentence


def is_luhn_valid(digits):
    products = (int(digit) * (1 + i % 2) for i, digit in enumerate(digits[::-1]))
    return sum(product // 10 + product % 10 for product in products) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda span, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span, digits: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span, digits: 10 <= len(digits) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts):
    return column(find_personal_data(documents(spark, texts)), "spans")


def test_base_spans_match_reference_detectors(spark):
    rng = random.Random(0)
    fragments = ["a@b.cd", "1.2.3.4", "4111 1111-1111 1111", "+1 (202) 555-0100", "256"]
    fragments += "@._- +07😀\n"
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000000000001.2.3.4 99999999999.1.1.1",
        "+30569309025904",
    ]
    texts += ["1 " * 100_000, "a@b" + ".c" * 100_000, "😀 x@y.zz " * 5000]
    actual = [
        [span[:3] for span in spans if span.is_base]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]


def test_labeler_votes_add_spans_and_reject_false_positives(spark):
    cases = {
        "Please call (202) 555-0143 today": [("local_phone", "(202) 555-0143")],
        "Please call +1 (202) 555-0143 today": [("phone", "+1 (202) 555-0143")],
        "Signed by Dr. Maria Garcia today": [("person", "Maria Garcia")],
        "My ssn is 123-45-6789.": [("national_id", "123-45-6789")],
        "Bank: GB82 WEST 1234 5698 7654 32": [
            ("bank_account", "GB82 WEST 1234 5698 7654 32")
        ],
        "She was born on 12.03.1984": [("birth_date", "12.03.1984")],
        "He lives at 12 Maple Street now": [("address", "12 Maple Street")],
        "mail jo [at] example [dot] com": [
            ("spelled_email", "jo [at] example [dot] com")
        ],
        'token = "0a1b2c3d4e5f6a7b8c9d0e1f"': [("secret", "0a1b2c3d4e5f6a7b8c9d0e1f")],
        "Released 2021-05-04 under the General Public License": [],
        "Order 1234 567 8901 and item 000-12-3456": [],
        random_sentence(1): [],
    }
    for text, spans in zip(cases, detect_spans(spark, list(cases)), strict=True):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == cases[
            text
        ]


def test_classifier_learns_context_feature_not_covered_by_labelers(spark):
    unknown_names = [f"Zo{word}" for word in random_sentence(1, 60).split()]
    texts = [
        f"kudos {first_name} {last_name} thanks"
        for first_name in ("Maria", "John")
        for last_name in unknown_names
    ]
    texts += [f"visit {name} University soon" for name in unknown_names]
    held_out = extract_candidates(
        documents(spark, ["kudos Qux Wibble thanks", "visit Qux Wibble soon"])
    )
    spans = column(
        classify(held_out, train(extract_candidates(documents(spark, texts)))), "spans"
    )
    assert [len(doc_spans) for doc_spans in spans] == [1, 0]


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "😀 write to a@b.cd, or 1.2.3.4\n": "😀 write to <EMAIL>, or <IP>\n",
        "a@b.cd": "<EMAIL>",
        "root@10.0.0.1 is one span": "<EMAIL> is one span",
        "+1 202 555 0100x@y.zz overlap": "<PHONE><EMAIL> overlap",
        "My ssn is 123-45-6789.": "My ssn is <NATIONAL_ID>.",
        "é x@y.zz " * 5000: "é <EMAIL> " * 5000,
        **{text: text for text in ["999.1.1.1", *EDGE_CASE_TEXTS]},
    }
    docs = documents(spark, list(cases)).withColumn("spans", lit(7))
    redacted = redact(docs, train(extract_candidates(docs)))
    assert redacted.dtypes == docs.dtypes
    assert column(redacted, "text") == list(cases.values())


def test_label_model_recovers_reliabilities_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.65])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = true_labels * np.where(rng.random((20_000, 3)) < reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    rows = [(0, row) for row in votes.tolist()]
    model = LabelModel.fit(spark.createDataFrame(rows, "kind int, votes array<int>"))
    assert model.reliabilities[0] == pytest.approx(reliabilities, abs=0.03)
    assert model.priors[0] == pytest.approx(0.3, abs=0.03)


def test_handles_empty_input_and_null_ids(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    null_id_docs = documents(spark, ["a@b.c"] * 2).withColumn(
        "doc_id", lit(None).cast("long")
    )
    assert [len(row.spans) for row in find_personal_data(null_id_docs).collect()] == [
        1,
        1,
    ]


def test_query_hashes_base_spans_without_python_udf_or_shuffle(
    spark, sample_dir, capsys
):
    result = queries.personal_data_spans(spark, sample_dir)
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    texts = column(queries.table(spark, sample_dir, "documents"), "text")
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        expected_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(expected_spans or "token =" in text.lower())
