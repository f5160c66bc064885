"""Store a corpus in compact shards, as a single stream of token IDs ordered by ``doc_id``.

Token IDs are replaced by their corpus-wide frequency rank, so most fit in one byte. The output
directory contains the shards and an ``index`` table, which is written last and records each shard's
start offset in the stream.
"""

from array import array
from functools import partial
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers.models import Model

from afterbell.execution import get_shuffle_partitions
from afterbell.files import Folder
from afterbell.llm import task_files
from afterbell.llm.batches import Batches, slice_batches, pack_binary, unpack_binary
from afterbell.llm.expressions import select_id_and_text
from afterbell.llm.tokens.chunks import ChunkMapper
from afterbell.llm.tokens.shard_format import Block, ShardWriter, read_blocks
from afterbell.llm.tokens.vocabulary import PreTokenizer, Vocabulary


def write_shards(
    docs: DataFrame, vocabulary: Vocabulary, path: str, end_id: int
) -> None:
    """Encode each full ``text`` with the tokenizers library, append ``end_id`` and write shards.

    Null or empty text produces only the EOS token ``end_id``. Every row is written: null ``doc_id``
    values sort first, and ties are broken deterministically. ``path`` must be new or empty.
    """
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")
    folder = Folder(docs.sparkSession, path)
    folder.create()
    id_type = "H" if vocabulary.size <= 2**16 else "I"
    text_df = select_id_and_text(docs)
    tokenize = partial(_tokenize, vocabulary, end_id, id_type)
    ids_df = text_df.mapInArrow(tokenize, "doc_id long, ids binary")
    ids_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write = partial(
            _write_shard, folder.uri, _rank_ids_by_frequency(ids_df, id_type), id_type
        )
        sort_keys = col("doc_id"), xxhash64("ids")
        sorted_df = ids_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards_df = sorted_df.mapInArrow(
            write, "number int, name string, n_tokens long"
        )
        # An unpartitioned window is safe here because there is only one row per shard.
        start_offset = F.sum("n_tokens").over(Window.orderBy("number")) - col(
            "n_tokens"
        )
        shards_df.withColumn("start", start_offset).write.parquet(folder / "index")
    finally:
        ids_df.unpersist()


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and packed ``ids``.

    The IDs are little-endian unsigned 32-bit integers and include the EOS token. A corrupt shard
    fails the job.
    """
    folder = Folder(spark, path)
    index_df = spark.read.parquet(folder / "index")
    return index_df.repartitionByRange(
        get_shuffle_partitions(spark), "number"
    ).mapInArrow(
        partial(_read_shards, folder.uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _encode_chunks(
    split: PreTokenizer, model: Model, id_type: str, chunks: list[str]
) -> list[bytes]:
    def encode_chunk(chunk: str) -> bytes:
        ids = array(id_type)
        for piece in split(chunk):
            ids.extend(
                [piece] if isinstance(piece, int) else map(get_id, tokenize(piece))
            )
        return ids.tobytes()

    tokenize = model.tokenize
    get_id = attrgetter("id")
    return list(map(encode_chunk, chunks))


def _tokenize(
    vocabulary: Vocabulary, end_id: int, id_type: str, batches: Batches
) -> Batches:
    tokenizer = vocabulary.library()
    encode_fn = partial(
        _encode_chunks, PreTokenizer(vocabulary, tokenizer), tokenizer.model, id_type
    )
    mapper = ChunkMapper(vocabulary, encode_fn, pa.binary())
    for batch in slice_batches(batches, "text"):
        ids, offsets = unpack_binary(mapper.joined(batch["text"]), id_type)
        packed = pack_binary(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})


def _rank_ids_by_frequency(ids_df: DataFrame, id_type: str) -> np.ndarray:
    """Return the distinct token IDs, sorted by descending frequency and then by ID.

    The result is collected to the driver, but its size is bounded by the vocabulary.
    """

    def count_ids(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts = np.bincount(
                unpack_binary(batch["ids"], id_type)[0], minlength=len(totals)
            )
            totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partition_counts_df = ids_df.select("ids").mapInArrow(
        count_ids, "id long, uses long"
    )
    frequencies = (
        partition_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return frequencies.sort_by([("uses", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _write_shard(
    uri: str, ids_by_rank: np.ndarray, id_type: str, batches: Batches
) -> Batches:
    slices = slice_batches(batches, "ids")
    if (first_batch := next(slices, None)) is None:
        return
    file_name = task_files.partition_file_name(".ids")
    n_tokens = 0
    with task_files.published(uri, file_name) as file:
        writer = ShardWriter(file, ids_by_rank)
        for batch in chain([first_batch], slices):
            block = Block(batch["doc_id"], *unpack_binary(batch["ids"], id_type))
            writer.write(block)
            n_tokens += len(block.ids)
    partition_id = pa.array([task_files.get_partition_id()], pa.int32())
    yield pa.record_batch(
        {"number": partition_id, "name": [file_name], "n_tokens": [n_tokens]}
    )


def _read_shards(uri: str, batches: Batches) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stream_offset = shard["start"]
        with task_files.open_input(f"{uri}/{shard['name']}") as file:
            for doc_ids, ids, offsets in read_blocks(file):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": stream_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack_binary(ids, offsets),
                    }
                )
                stream_offset += len(ids)
        if stream_offset != shard["start"] + shard["n_tokens"]:
            raise ValueError(
                f"{shard['name']} does not hold the tokens that the index lists"
            )
