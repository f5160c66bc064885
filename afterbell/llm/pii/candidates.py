"""Candidate span extraction and labeler voting, computed per row without a shuffle."""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    flatten,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from afterbell.llm.expressions import let, prefix_scan
from afterbell.llm.pii.kinds import (
    PII_KINDS,
    PiiKind,
    any_word_pattern,
    vote_by_patterns,
)

LABELERS = ("regex", "gazetteer", "context")
NUM_HASHED_FEATURES = 2**13
_CHARS_BEFORE, _CHARS_AFTER = 32, 16


def candidates(text: Column) -> Column:
    """Return an array of the candidate spans in a text, across all PII kinds.

    Each span has a ``start`` and an exclusive ``end`` in code points, the index of its ``kind``,
    the labelers' ``votes`` (1, -1, or 0 to abstain) and hashed ``features`` for the classifier.
    """
    prefilters = list(dict.fromkeys(kind.needs for kind in PII_KINDS))
    prefilter_matches = array(
        *(text.rlike(pattern) if pattern else lit(True) for pattern in prefilters)
    )

    def find_all_spans(prefilter_matches: Column) -> Column:
        spans_by_kind = (
            when(
                prefilter_matches[prefilters.index(kind.needs)],
                _find_candidate_spans(text, kind_index, kind),
            )
            for kind_index, kind in enumerate(PII_KINDS)
        )
        return flatten(F.filter(array(*spans_by_kind), lambda spans: spans.isNotNull()))

    return let(prefilter_matches, find_all_spans)


def _find_candidate_spans(text: Column, kind_index: int, kind: PiiKind) -> Column:
    """Return the candidate spans of one kind, or null if there are none.

    Spark does not return match offsets, so they are derived from the lengths of the matches and
    of the gaps between them. The gaps also provide each match's context.
    """

    def build_candidates(spans: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            spans, lambda span, i: length(gaps[i]) + length(span)
        )

        def build_candidate(end: Column, i: Column) -> Column:
            left_context = lower(right(gaps[i], lit(_CHARS_BEFORE)))
            right_context = lower(left(gaps[i + 1], lit(_CHARS_AFTER)))
            return struct(
                (end - length(spans[i])).alias("start"),
                lit(kind_index).alias("kind"),
                end.alias("end"),
                _labeler_votes(kind, spans[i], left_context).alias("votes"),
                _hash_features(kind, spans[i], left_context, right_context).alias(
                    "features"
                ),
            )

        return transform(prefix_scan(segment_lengths, operator.add), build_candidate)

    def annotate_matches(spans: Column) -> Column:
        annotated = let(
            split(text, kind.pattern), lambda gaps: build_candidates(spans, gaps)
        )
        return when(size(spans) > 0, annotated)

    return let(regexp_extract_all(text, lit(kind.pattern), 0), annotate_matches)


def _labeler_votes(kind: PiiKind, span: Column, left_context: Column) -> Column:
    votes = (
        kind.well_formed(span),
        vote_by_patterns(lower(span), kind.known, kind.excluded),
        vote_by_patterns(
            left_context,
            any_word_pattern(kind.cues),
            rf"{any_word_pattern(kind.counter_cues)}(?: no| number)?\W*$",
        ),
    )
    return array(*(coalesce(2 * vote.cast("int") - 1, lit(0)) for vote in votes))


def _hash_features(
    kind: PiiKind, span: Column, left_context: Column, right_context: Column
) -> Column:
    shape = regexp_replace(regexp_replace(span, r"\p{L}+", "a"), "[0-9]", "9")
    features = {
        "kind": lit(""),
        "shape": shape,
        "opening": regexp_extract(lower(span), r"\p{L}+|[0-9]{1,3}", 0),
        "word_before": regexp_extract(left_context, r"(\p{L}+)\P{L}*$", 1),
        "marks_before": regexp_extract(left_context, r"[^\p{L}0-9]*$", 0),
        "word_after": regexp_extract(right_context, r"\p{L}+", 0),
    }
    feature_indices = (
        pmod(F.hash(lit(f"{kind.name} {name}"), value), lit(NUM_HASHED_FEATURES))
        for name, value in features.items()
    )
    return array(*feature_indices)
