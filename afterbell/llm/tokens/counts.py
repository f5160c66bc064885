"""Count tokens per document, without materializing token IDs or shuffling."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from afterbell.llm.batches import Batches, slice_batches, lengths_to_offsets
from afterbell.llm.expressions import select_id_and_text
from afterbell.llm.tokens.chunks import ChunkMapper
from afterbell.llm.tokens.rank_merge import RankMerger
from afterbell.llm.tokens.vocabulary import PreTokenizer, Vocabulary


def _count_chunks(
    split: PreTokenizer, merger: RankMerger, chunks: list[str]
) -> list[int]:
    pieces_by_chunk = [split(chunk) for chunk in chunks]
    pieces = [piece for chunk_pieces in pieces_by_chunk for piece in chunk_pieces]
    word_indices = [i for i, piece in enumerate(pieces) if isinstance(piece, str)]
    token_counts = np.ones(len(pieces), np.int64)
    token_counts[word_indices] = merger.count([pieces[i] for i in word_indices])
    piece_offsets = lengths_to_offsets(np.fromiter(map(len, pieces_by_chunk), np.int64))
    return np.diff(lengths_to_offsets(token_counts)[piece_offsets]).tolist()


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``.

    The counts match the tokenizers library with no special tokens added. A special token that
    appears literally in the text counts as one token. Null and empty texts count as zero. Every
    input row produces one output row, including duplicates and rows with a null ``doc_id``.
    """

    def count_batches(batches: Batches) -> Batches:
        count_fn = partial(
            _count_chunks, vocabulary.pre_tokenizer(), RankMerger(vocabulary)
        )
        mapper = ChunkMapper(vocabulary, count_fn, pa.int64())
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": mapper.summed(batch["text"]),
                }
            )

    text_df = select_id_and_text(docs)
    return text_df.mapInArrow(count_batches, "doc_id long, n_bytes long, n_tokens long")
