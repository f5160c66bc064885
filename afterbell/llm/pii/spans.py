"""Per-document PII detection and redaction. Texts are read once; only span counts are shuffled."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from afterbell.execution import stage
from afterbell.llm.expressions import let, text_or_empty, prefix_scan
from afterbell.llm.pii.candidates import LABELERS, candidates
from afterbell.llm.pii.kinds import PII_KINDS
from afterbell.llm.pii.model import MAX_TRAINING_SPANS, SpanClassifier


def extract_candidates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``candidates`` in each row's full ``text``, computed only once."""
    candidates_df = docs.select(
        "doc_id", candidates(text_or_empty("text")).alias("candidates")
    )
    return stage(candidates_df, "candidate-spans")


def train(
    candidates_df: DataFrame, max_training_spans: int = MAX_TRAINING_SPANS
) -> SpanClassifier:
    """Fit the label model on all candidates and the classifier on up to ``max_training_spans``."""
    return SpanClassifier.fit(
        candidates_df.select(inline("candidates")), max_training_spans
    )


def classify(
    candidates_df: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each row, ordered by start and then by kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``is_base`` and a
    ``probability``. Well-formed emails, IP addresses, card numbers and international phone numbers
    are base spans and are always reported. Other kinds are reported if their probability exceeds
    ``threshold``, unless they overlap a base span or an earlier accepted span.
    """
    spans = _select_spans(col("candidates"), classifier, threshold)
    return candidates_df.select("doc_id", spans.alias("spans"))


def find_personal_data(
    docs: DataFrame,
    threshold: float = 0.5,
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> DataFrame:
    """Train on a corpus and :func:`classify` it.

    Null and empty texts have no spans. Each input row produces one output row, including duplicate
    rows and rows with a null id. If there are no candidates, the model keeps its initial estimates.
    """
    candidates_df = extract_candidates(docs)
    return classify(candidates_df, train(candidates_df, max_training_spans), threshold)


def redact(
    docs: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Replace each PII span with a tag such as ``<EMAIL>``, preserving all rows and columns.

    The spans are the same as in :func:`classify`. Base spans may overlap; all their characters are
    removed, and a span fully covered by earlier ones gets no tag. Null texts stay null. This is a
    single projection, so it also works on streaming DataFrames.
    """
    text = col("text")
    spans = _select_spans(candidates(text), classifier, threshold)
    return docs.withColumn(
        "text",
        when(text.isNotNull(), let(spans, partial(_replace_spans_with_tags, text))),
    )


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace each span in the text with the tag for its kind.

    Indexing a string by code point takes linear time, so the text is split into characters once.
    """

    def build_redacted_text(lookups: Column) -> Column:
        def get_gap_chars(end: Column, num_preceding_spans: Column) -> Column:
            start = coalesce(get(lookups["covered"], num_preceding_spans - 1), lit(0))
            positions = when(start < end, sequence(start, end - 1))
            return transform(positions, lambda position: lookups["symbols"][position])

        def concat_gap_and_tag(span: Column, i: Column) -> Column:
            is_covered = (span["end"] <= get(lookups["covered"], i - 1)).eqNullSafe(
                True
            )
            tag = when(~is_covered, concat(lit("<"), upper(span["kind"]), lit(">")))
            return concat_ws("", get_gap_chars(span["start"], i), tag)

        trailing_chars = get_gap_chars(length(text), size(spans))
        return concat_ws("", transform(spans, concat_gap_and_tag), trailing_chars)

    lookups = struct(
        split(text, "").alias("symbols"),
        prefix_scan(spans["end"], greatest).alias("covered"),
    )
    return when(size(spans) > 0, let(lookups, build_redacted_text)).otherwise(text)


def _select_spans(
    candidate_spans: Column, classifier: SpanClassifier, threshold: float
) -> Column:
    base_kinds = [kind_index for kind_index, kind in enumerate(PII_KINDS) if kind.base]
    kind_names = array(*(lit(kind.name) for kind in PII_KINDS))

    def score_span(span: Column) -> Column:
        span = span.withField("probability", classifier.probability(span))
        return span.withField("is_base", span["kind"].isin(base_kinds))

    def is_accepted(span: Column) -> Column:
        is_well_formed = span["votes"][LABELERS.index("regex")] > 0
        return when(span["is_base"], is_well_formed).otherwise(
            span["probability"] > threshold
        )

    def to_output_struct(span: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("start", "end", "is_base", "probability")
        )
        return struct(kind_names[span["kind"]].alias("kind"), *fields)

    sorted_spans = sort_array(
        F.filter(transform(candidate_spans, score_span), is_accepted)
    )
    return transform(let(sorted_spans, _drop_overlapping_spans), to_output_struct)


def _drop_overlapping_spans(spans: Column) -> Column:
    base_starts = transform(spans, lambda span: when(span["is_base"], span["start"]))
    boundaries = struct(
        prefix_scan(spans["end"], greatest).alias("covered"),
        reverse(prefix_scan(reverse(base_starts), least)).alias("next_base"),
    )

    def filter_overlaps(boundaries: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            overlaps = (get(boundaries["covered"], i - 1) > span["start"]) | (
                boundaries["next_base"][i] < span["end"]
            )
            return span["is_base"] | ~overlaps.eqNullSafe(True)

        return F.filter(spans, should_keep)

    return let(boundaries, filter_overlaps)
