"""Connected components under a pairwise predicate, without enumerating all pairs in a group.

Groups of any size are split into blocks that fit in a task. A task never compares members that are
already connected, and emits only links that merge two components. The number of comparisons is
therefore linear even for a group of a million similar members. Members that are still disconnected
are then compared with the rest of their group, block by block, so no link is missed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from afterbell.execution import materialize, get_shuffle_partitions
from afterbell.llm.batches import (
    Batches,
    slice_batches,
    align_batches_by_key,
    run_start_mask,
)
from afterbell.operators.components import find_connected_components
from afterbell.operators.skew import salted_join

# A predicate says which pairs of row indices are linked. A factory builds one per payload batch.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
PairPredicateFactory = Callable[[pa.RecordBatch], PairPredicate]


def find_linked_components(
    members: DataFrame,
    payloads: DataFrame,
    prepare: PairPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component.

    Roots themselves get no row. ``members`` has one row per ``node`` and ``group``, with the node's
    ``weight``. ``payloads`` has one row per node with the columns that the predicate reads; the
    largest column must come last.
    """
    group_stats = materialize(
        members.groupBy("group")
        .agg(count("*").alias("count"), F.sum("weight").alias("group_weight"))
        .filter(col("count") > 1)
    )
    group_members = materialize(
        salted_join(
            members, group_stats, ["group"], spread_by=["node"], census=group_stats
        )
    )
    roots = find_connected_components(
        _find_links(_build_block_tiles(group_members, block_weight), payloads, prepare)
    )
    large_group_members = group_members.filter(col("group_weight") > block_weight)
    if large_group_members.isEmpty():
        return roots
    labelled = large_group_members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    tiles = materialize(
        _build_cross_component_tiles(materialize(labelled), group_stats, block_weight)
    )
    if tiles.isEmpty():
        return roots
    return find_connected_components(
        roots.unionByName(_find_links(tiles, payloads, prepare))
    )


def _num_blocks(weight: Column, block_weight: int) -> Column:
    return ceil(weight / block_weight)


def _build_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build one tile per block.

    Large groups are hash-partitioned twice so that their blocks overlap and can be connected.
    """
    num_blocks = _num_blocks(col("group_weight"), block_weight)
    replicated = members.withColumn(
        "deal", explode(sequence(lit(1), least(num_blocks, lit(2))))
    )
    block = pmod(xxhash64("group", "deal", "node"), num_blocks)
    return replicated.select(
        xxhash64("group", "deal", block).alias("tile"),
        block.alias("block"),
        "node",
        col("node").alias("root"),
    )


def _build_cross_component_tiles(
    members: DataFrame, group_stats: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles that pair members outside a group's main component with all other members.

    The main component is the one with the largest total weight. Members outside it get the lowest
    block numbers. Two blocks of the main component are never paired.
    """
    component_weights = members.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    disconnected_groups = (
        component_weights.groupBy("group")
        .agg(
            F.max(struct("weight", "root"))["root"].alias("heaviest"),
            _num_blocks(F.max("weight"), block_weight).alias("main_blocks"),
            _num_blocks(F.sum("weight") - F.max("weight"), block_weight).alias(
                "stray_blocks"
            ),
        )
        .filter(col("stray_blocks") > 0)
    )
    is_minor = col("root") != col("heaviest")
    minor_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    node_hash = xxhash64("group", "node")
    block = when(is_minor, pmod(node_hash, minor_blocks)).otherwise(
        minor_blocks + pmod(node_hash, main_blocks)
    )
    partners = sequence(
        lit(0), when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks) - 1
    )
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return (
        salted_join(
            members,
            disconnected_groups,
            ["group"],
            spread_by=["node"],
            census=group_stats,
        )
        .select(
            "group",
            "node",
            "root",
            block.alias("block"),
            explode(partners).alias("partner"),
        )
        .filter(col("block") != col("partner"))
        .select(tile.alias("tile"), "block", "node", "root")
    )


def _find_links(
    tiles: DataFrame, payloads: DataFrame, prepare: PairPredicateFactory
) -> DataFrame:
    tile_payloads = tiles.join(payloads, "node")
    # Use a fixed partition count because a tile's cost depends on its comparisons, not its bytes.
    partitioned = tile_payloads.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "block", "root").mapInArrow(
        partial(_link_tiles, prepare, payloads.columns[-1]), "node long, root long"
    )


def _link_tiles(
    prepare: PairPredicateFactory, largest: str, batches: Batches
) -> Batches:
    for batch in align_batches_by_key(slice_batches(batches, largest), "tile"):
        roots = batch["root"].to_numpy()
        labels = merge_within_tiles(batch["tile"].to_numpy(), roots, prepare(batch))
        # Link to the smallest root so that tiles mostly agree, leaving little to reconcile later.
        min_roots = roots.copy()
        np.minimum.at(min_roots, labels, roots)
        links = pa.record_batch({"node": roots, "root": min_roots[labels]})
        yield links.filter(min_roots[labels] != roots)


def merge_within_tiles(
    tiles: np.ndarray, roots: np.ndarray, is_linked: PairPredicate
) -> np.ndarray:
    """Label each row with the index of a representative row of its component within its tile.

    Adjacent rows with the same root start out connected. All tiles are processed in lockstep: each
    compares its first pending row with the later ones, and finishes once they are all connected.
    """
    row_indices = np.arange(len(tiles))
    labels = np.maximum.accumulate(
        np.where(run_start_mask(tiles) | run_start_mask(roots), row_indices, 0)
    )
    pending = row_indices
    while len(pending):
        is_pivot = run_start_mask(tiles[pending])
        pivots = pending[is_pivot][is_pivot.cumsum() - 1]
        is_disconnected = labels[pending] != labels[pivots]
        left = pivots[is_disconnected]
        right = pending[is_disconnected]
        is_match = is_linked(left, right)
        if is_match.any():
            label_map = row_indices.copy()
            label_map[labels[right[is_match]]] = labels[left[is_match]]
            labels = label_map[labels]
        is_unfinished = np.zeros(len(row_indices), bool)
        is_unfinished[left[labels[left] != labels[right]]] = True
        pending = pending[is_unfinished[pivots] & ~is_pivot]
    return labels
