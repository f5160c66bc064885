"""Near-duplicate detection in three steps, each shuffling less data than the previous one.

1. Compute LSH band keys and an odd sketch for each text, and deduplicate identical shingle sets.
2. Filter the candidate pairs in each LSH bucket by sketch distance, and connect the remaining
   pairs into candidate clusters.
3. Shuffle only the texts of clustered documents, once, and verify links with exact Jaccard
   similarity on the full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from afterbell.execution import broadcast_if_small, stage
from afterbell.llm.batches import Batches, slice_batches, pack_binary, unpack_binary
from afterbell.llm.expressions import select_id_and_text
from afterbell.llm.near_duplicates import sketches
from afterbell.llm.near_duplicates.linking import PairPredicate, find_linked_components
from afterbell.llm.near_duplicates.shingles import ShingleSets
from afterbell.operators.skew import salted_join

_SIGNATURE_SCHEMA = """
    doc_id long, n_shingles long, n_bytes long, digest binary, bands array<long>, sketch binary
"""
# Small enough that a batch's shingles stay in the CPU cache across all MinHash permutations.
_SIGNATURE_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class DedupSettings:
    """Similarity criteria and block sizes for near-duplicate detection.

    ``miss`` bounds the false negative probability for a pair exactly at the similarity threshold,
    separately for the LSH bands and for the sketches. The probability drops steeply above the
    threshold. The block sizes never affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss: float = 1e-6
    block_documents: int = 512
    block_bytes: int = 2**22

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"out of range: {self}")


def find_duplicate_groups(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents are linked if the Jaccard similarity of their full shingle sets meets the
    threshold. ``component_id`` is the smallest id in the connected component, and that document is
    the one kept. Null texts and texts without words are never linked. Rows with a null id are not
    linked either, and are kept with a null component. Rows that share an id are treated as copies
    of one document.
    """
    texts = select_id_and_text(docs)
    signatures = stage(
        texts.mapInArrow(partial(_compute_signatures, settings), _SIGNATURE_SCHEMA),
        "signatures",
    )
    is_linkable = col("digest").isNotNull() & col("doc_id").isNotNull()
    unique_signatures = stage(
        _deduplicate_signatures(signatures.filter(is_linkable)), "distinct-sets"
    )

    most_bits = sketches.max_hamming_distance(settings.similarity, settings.miss)
    clusters = _find_candidate_clusters(unique_signatures, settings, most_bits)
    roots = _verify_clusters(clusters, texts, settings, most_bits)

    components = unique_signatures.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("component_id")
    )
    doc_digests = signatures.select("doc_id", "n_shingles", "digest")
    linked = salted_join(
        doc_digests.filter(is_linkable),
        components,
        ["digest"],
        spread_by=["doc_id"],
        census=unique_signatures,
    )
    unlinkable = doc_digests.filter(~is_linkable).withColumn(
        "component_id", col("doc_id")
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return linked.unionByName(unlinkable).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def keep_one_per_group(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept, with all their columns."""
    keep_flags = (
        find_duplicate_groups(docs, settings)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
    )
    duplicate_ids = broadcast_if_small(keep_flags.filter(~col("kept")).select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(settings: DedupSettings, batches: Batches) -> Batches:
    num_bands, band_width = sketches.choose_lsh_params(
        settings.similarity, settings.miss
    )
    for batch in slice_batches(batches, "text", _SIGNATURE_BATCH_BYTES):
        shingle_sets = ShingleSets(batch["text"], settings.shingle_words)
        minhashes = sketches.compute_minhashes(shingle_sets)
        band_keys = sketches.compute_band_keys(minhashes, num_bands, band_width)
        bitmaps = sketches.compute_odd_sketches(minhashes)
        row_offsets = np.arange(batch.num_rows + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "digest": pa.array(shingle_sets.digests(), pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    row_offsets * num_bands, band_keys.ravel()
                ),
                "sketch": pack_binary(bitmaps.ravel(), row_offsets * bitmaps.shape[1]),
            }
        )


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest id and its row ``count``."""
    return signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        count("*").alias("count"),
        F.max("n_bytes").alias("n_bytes"),
        any_value("bands").alias("bands"),
        any_value("sketch").alias("sketch"),
    )


def _find_candidate_clusters(
    unique_signatures: DataFrame, settings: DedupSettings, most_bits: int
) -> DataFrame:
    """Cluster signatures into a ``group`` by LSH bucket and sketch distance; omit singletons."""
    buckets = unique_signatures.select(
        explode("bands").alias("group"), "node", lit(1).alias("weight")
    )
    payloads = unique_signatures.select("node", "sketch")
    roots = find_linked_components(
        buckets,
        payloads,
        partial(_make_sketch_predicate, most_bits),
        settings.block_documents,
    )
    members = roots.select(col("root").alias("group"), explode(array("node", "root")))
    return (
        members.toDF("group", "node")
        .distinct()
        .join(unique_signatures.drop("bands"), "node")
    )


def _verify_clusters(
    clusters: DataFrame, texts: DataFrame, settings: DedupSettings, most_bits: int
) -> DataFrame:
    """Find the connected components within candidate clusters using exact Jaccard similarity."""
    min_weight = max(settings.block_bytes // settings.block_documents, 1)
    weight = least(greatest("n_bytes", lit(min_weight)), lit(settings.block_bytes))
    members = stage(
        clusters.select("group", "node", weight.alias("weight"), "sketch"), "clusters"
    )
    member_ids = broadcast_if_small(members.select("node"))
    member_texts = texts.withColumnRenamed("doc_id", "node").join(
        member_ids, "node", "left_semi"
    )
    payloads = members.select("node", "sketch").join(member_texts, "node")
    predicate_factory = partial(_make_jaccard_predicate, settings, most_bits)
    return find_linked_components(
        members.drop("sketch"), payloads, predicate_factory, settings.block_bytes
    )


def _make_sketch_predicate(most_bits: int, batch: pa.RecordBatch) -> PairPredicate:
    bitmaps = unpack_binary(batch["sketch"], "<u8")[0].reshape(batch.num_rows, -1)
    return (
        lambda left, right: sketches.hamming_distance(bitmaps[left], bitmaps[right])
        <= most_bits
    )


def _make_jaccard_predicate(
    settings: DedupSettings, most_bits: int, batch: pa.RecordBatch
) -> PairPredicate:
    sketch_predicate = _make_sketch_predicate(most_bits, batch)
    shingle_sets = ShingleSets(batch["text"], settings.shingle_words)
    threshold = Fraction(settings.similarity).limit_denominator()

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = sketch_predicate(left, right) & (shingle_sets.sizes[right] > 0)
        mask[mask] = shingle_sets.reach(left[mask], right[mask], threshold)
        return mask

    return is_similar
