"""Text quality rules: a table of thresholds compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from afterbell.llm.expressions import WORD_PATTERN, let, text_or_empty

REPEAT_WINDOW = 8
_SYMBOL = "[#*$%&|<>]"
_BULLET_LINE = r"^\s*[-*•‣▪●]"

# The most frequent function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric, or on its ratio to the metric named by ``per``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, metrics: Column) -> Column:
        """Return whether the value is out of bounds. Null metrics and zero denominators pass."""
        value = metrics[self.measure]
        if self.per is not None:
            value = try_divide(value, metrics[self.per])
        return ((value < lit(self.at_least)) | (value > lit(self.at_most))).eqNullSafe(
            True
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", at_least=3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def assess_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return ``doc_id``, metrics over the full ``text``, ``failed_rules`` and ``kept`` per row.

    Words are delimited by ASCII whitespace, and lines without a word are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a repeated 8-gram. ``n_stop_words`` is null, and its rule passes, when the optional
    ``lang`` column names a language with no stop word list. Null or empty text has zero counts and
    fails ``too_short``. Rows are evaluated independently, so duplicates and null IDs are preserved.
    """
    return docs.select("doc_id", _evaluate_rules(docs, rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their original columns."""
    return docs.filter(_evaluate_rules(docs, rules)["kept"])


def _evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule]) -> Column:
    text = text_or_empty("text")
    language = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    parts = struct(
        text,
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        coalesce(language.isin(*STOP_WORDS), lit(True)).alias("has_stop_words"),
    )

    def compute_metrics(parts: Column) -> Column:
        return struct(
            *(fn(parts).cast("long").alias(name) for name, fn in _MEASURES.items())
        )

    def apply_rules(metrics: Column) -> Column:
        names = F.array(*(when(rule.broken(metrics), rule.name) for rule in rules))
        failed = F.filter(names.cast("array<string>"), lambda name: name.isNotNull())
        return metrics.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return let(let(parts, compute_metrics), apply_rules)


def _count_matching(array: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(array, predicate))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_stop_words(parts: Column) -> Column:
    stop_words = {word for words in STOP_WORDS.values() for word in words.split()}
    variants = sorted(
        {case(word) for word in stop_words for case in (str, str.title, str.upper)}
    )
    n_matches = _count_matching(parts["words"], lambda word: word.isin(variants))
    return when(parts["has_stop_words"], n_matches)


def _count_duplicates(array: Column) -> Column:
    return size(array) - size(array_distinct(array))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Most texts have no repeats, so n-gram strings are only built if a cheap hash check finds one.
    """

    def build_window(start: Column) -> Column:
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window)
    n_covered = let(let(sort_array(windows), _repeated_starts), _count_covered_words)
    return when(let(_window_hashes(words), _count_duplicates) > 0, n_covered).otherwise(
        0
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining the hashes of its two halves."""

    def combine_halves(half_size: int, hashes: Column) -> Column:
        count = greatest(size(hashes) - half_size, lit(0))
        left = F.slice(hashes, 1, count)
        right = F.slice(hashes, half_size + 1, count)
        return zip_with(
            left, right, lambda a, b: shiftright(a, half_size).bitwiseXOR(b)
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for half_size in (1, 2, 4):
        hashes = let(hashes, partial(combine_halves, half_size))
    return hashes


def _repeated_starts(sorted_windows: Column) -> Column:
    """Return the sorted start positions of the windows whose text occurs more than once."""

    def has_duplicate(window: Column, i: Column) -> Column:
        return window["text"].isin(
            *(get(sorted_windows, i + step)["text"] for step in (-1, 1))
        )

    return sort_array(F.filter(sorted_windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)


_MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda doc: size(doc["words"]),
    "word_chars": lambda doc: length(array_join(doc["words"], "")),
    "n_symbols": lambda doc: regexp_count(doc["text"], lit(_SYMBOL)),
    "n_capitals": lambda doc: regexp_count(doc["text"], lit(r"\p{Lu}")),
    "n_stop_words": _count_stop_words,
    "n_repeat_words": lambda doc: _count_repeated_words(doc["words"]),
    "n_lines": lambda doc: size(doc["lines"]),
    "n_dup_lines": lambda doc: _count_duplicates(doc["lines"]),
    "n_bullet_lines": lambda doc: _count_matching(
        doc["lines"], lambda line: line.rlike(_BULLET_LINE)
    ),
    "n_ellipsis_lines": lambda doc: _count_matching(doc["lines"], _ends_with_ellipsis),
}
