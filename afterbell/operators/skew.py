"""Salted and broadcast joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from afterbell.execution import MAX_BROADCAST_ROWS, materialize, get_shuffle_partitions

# Salt only the most frequent keys to bound the broadcast size. This is sufficient because any
# other key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
_ROWS_PER_SALT = 128
_SALTS, _SALT = "_salts", "_salt"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys to spread their rows across tasks.

    ``lookup`` should have few rows per key, and ``how`` must not preserve its unmatched rows. The
    salt is a hash of the ``spread_by`` columns. ``census`` optionally supplies a precomputed row
    ``count`` per key; it only determines which keys are salted and never affects the result.
    """
    join_keys = list(join_keys)
    if census is None:
        census = df.groupBy(*join_keys).count()
    max_salts = lit(4 * get_shuffle_partitions(df.sparkSession))
    hot_keys = broadcast(
        census.orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *join_keys,
            least(ceil(col("count") / _ROWS_PER_SALT), max_salts).alias(_SALTS),
        )
    )
    num_salts = coalesce(_SALTS, lit(1))
    row_salt = pmod(xxhash64(*spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df = (
        df.join(hot_keys, join_keys, "left").withColumn(_SALT, row_salt).drop(_SALTS)
    )
    replicated_lookup = (
        lookup.join(hot_keys, join_keys, "left")
        .withColumn(_SALT, all_salts)
        .drop(_SALTS)
    )
    return salted_df.join(replicated_lookup, [*join_keys, _SALT], how).drop(_SALT)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if the row count of ``lookup`` allows, otherwise :func:`salted_join`."""
    lookup = materialize(lookup)
    if lookup.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, spread_by=spread_by, how=how)
