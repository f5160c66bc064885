"""Detect benchmark contamination in a corpus. Documents are scanned once and never shuffled.

The benchmark is staged to shared storage in blocks that tasks read directly. It is neither
collected nor broadcast, so it can be of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_min, arrow_udf, length, size
from pyspark.sql.pandas.types import from_arrow_type

from afterbell.execution import stage
from afterbell.llm import task_files
from afterbell.llm.batches import slice_batches
from afterbell.llm.decontamination.edit_search import PassageSearch, even_split_bounds
from afterbell.llm.expressions import text_or_empty

_MATCHES_TYPE = pa.list_(pa.struct({"edits": pa.int64(), "item_id": pa.int64()}))


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for detecting benchmark leaks.

    A passage matches with up to ``error_rate`` edits per character, after normalizing case and
    whitespace. Each benchmark item is searched as a passage, except items shorter than
    ``min_item_chars``, which could match any text by chance. Each of its lines with at least
    ``min_line_chars`` is also searched, because upstream cleaning may have removed the other lines.

    A passage of at least twice ``excerpt_chars`` is split evenly into excerpts of at least
    ``excerpt_chars``. This detects partial quotes and keeps verification linear in item length. No
    matches are lost: if a passage is within its edit limit, so is at least one of its excerpts.

    A task searches one block of about ``block_chars`` at a time, which bounds memory without
    affecting results. With multiple blocks, each index is rebuilt for every batch of documents, so
    fewer blocks are faster.
    """

    error_rate: float = 0.1
    min_item_chars: int = 16
    min_line_chars: int = 64
    excerpt_chars: int = 256
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        sizes = (
            self.min_item_chars,
            self.min_line_chars,
            self.excerpt_chars,
            self.block_chars,
        )
        if not 0 <= self.error_rate < 0.5 or min(sizes) < 1:
            raise ValueError(f"out of range: {self}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count (``n_items``).

    ``item_id`` and ``edits`` describe the closest match, with ties broken by lowest id; both are
    null for clean rows. Benchmark items are deduplicated by text, keeping the lowest id. Null and
    empty texts never match on either side. Duplicate rows and rows with a null id each get their
    own result.
    """
    best_match = array_min("matches")
    return docs.select("doc_id", _matches(benchmark, settings).alias("matches")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size(array_distinct("matches.item_id")).cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        best_match["edits"].alias("edits"),
    )


def keep_clean(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    return docs.where(size(_matches(benchmark, settings)) == 0)


def _matches(benchmark: DataFrame, settings: LeakSettings) -> Column:
    """Return an unordered array of ``(edits, item_id)`` for the passages found in ``text``."""
    items = benchmark.groupBy(text_or_empty("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    (total_chars,) = items.agg(F.sum(length("text") + 1)).first()
    n_blocks = math.ceil((total_chars or 1) / settings.block_chars)
    block_uris = stage(items.repartition(n_blocks), "benchmark-blocks").inputFiles()

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        load_block = lru_cache(maxsize=1)(partial(_BenchmarkBlock, settings))
        for texts in batches:
            matches_by_row = [set() for _ in range(len(texts))]
            for uri in block_uris:
                for row_idx, edits, item_id in load_block(uri).search(texts):
                    matches_by_row[row_idx].add((edits, item_id))
            yield pa.array(map(list, matches_by_row), _MATCHES_TYPE)

    return find_matches(text_or_empty("text"))


class _BenchmarkBlock:
    """Search index over the benchmark items in one staged file."""

    def __init__(self, settings: LeakSettings, uri: str) -> None:
        with task_files.open_input(uri) as file:
            items = ParquetFile(file).read(use_threads=False).to_pydict()
        passages_per_item = [_passages(text, settings) for text in items["text"]]
        ids_with_passages = zip(items["item_id"], passages_per_item, strict=True)
        self._item_ids = [
            item_id for item_id, passages in ids_with_passages for _ in passages
        ]
        passages = list(chain(*passages_per_item))
        self._search = (
            PassageSearch(passages, settings.error_rate) if passages else None
        )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int | None]]:
        """Yield ``(text index, edit distance, item id)`` for each passage found."""
        if self._search is None:
            return
        row_offset = 0
        for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
            normalized = [_normalize_text(text) for text in batch["text"].to_pylist()]
            for row_idx, passage_idx, edits in self._search.search(normalized):
                yield row_offset + row_idx, edits, self._item_ids[passage_idx]
            row_offset += batch.num_rows


def _normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())


def _passages(item_text: str, settings: LeakSettings) -> set[str]:
    full_text = _normalize_text(item_text)
    lines = map(_normalize_text, item_text.split("\n"))
    if len(full_text) < settings.min_item_chars:
        return set()
    long_lines = {line for line in lines if len(line) >= settings.min_line_chars}
    return {
        excerpt
        for text in {full_text, *long_lines}
        for excerpt in _split_into_excerpts(text, settings)
    }


def _split_into_excerpts(passage: str, settings: LeakSettings) -> list[str]:
    bounds = even_split_bounds(
        len(passage), max(len(passage) // settings.excerpt_chars, 1)
    )
    return [passage[start:end] for start, end in pairwise(bounds)]
