"""Pack return histories into one row per ticker and partition the rows into tiles."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from afterbell.execution import materialize
from afterbell.functions.indicators import daily_return
from afterbell.operators.comovement.kernels import (
    MIN_COMMON_DAYS,
    TileKernel,
    make_grouped_kernel,
)

# With fifty years of returns, the matrices for a tile of this size use about 400 MB.
TILE_TICKERS = 512


@dataclass(frozen=True)
class ReturnHistories:
    """Materialized return histories, one row per ticker, and their row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, packed_returns: DataFrame) -> Self:
        """Materialize and count the packed return histories."""
        rows = materialize(packed_returns)
        return cls(rows, rows.count())

    def blocks(self, at_least: int = 1) -> int:
        """Return the number of ticker blocks needed for a block to fit one side of a tile."""
        return max(math.ceil(self.count / TILE_TICKERS), at_least)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Collect each ticker's daily returns (``moves``) and their ``days`` into parallel arrays.

    Array length is bounded by the number of trading days. Tickers with too few returns to be
    correlated are dropped.
    """
    collected = collect_list(struct("day", "move"))
    return (
        prices.select(
            "ticker", unix_date("date").alias("day"), daily_return().alias("move")
        )
        .dropna()
        .groupBy("ticker")
        .agg(collected["day"].alias("days"), collected["move"].alias("moves"))
        .filter(size("days") >= MIN_COMMON_DAYS)
    )


def drop_constant_histories(packed_returns: DataFrame) -> DataFrame:
    """Drop histories whose returns are all equal."""
    return packed_returns.filter(array_min("moves") < array_max("moves"))


def _ticker_block_id(n_blocks: int) -> Column:
    """Hash-partition tickers evenly into ``n_blocks`` blocks."""
    return pmod(xxhash64("ticker"), lit(n_blocks)).cast("int")


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


@dataclass(frozen=True)
class Tiles:
    """The left and right histories of each tile, keyed by ``tile_row`` and ``tile_column``."""

    left: DataFrame
    right: DataFrame

    @classmethod
    def triangle(cls, histories: ReturnHistories) -> Self:
        """Build upper-triangular tiles, so that each ticker pair falls in exactly one tile.

        Enough tiles are created to use every core.
        """
        n_cores = histories.rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = histories.blocks(at_least=math.isqrt(2 * n_cores))
        df = histories.rows
        block = _ticker_block_id(n_blocks)
        return cls(
            df.withColumns(
                {"tile_row": block, "tile_column": _explode_range(block, n_blocks - 1)}
            ),
            df.withColumns(
                {"tile_row": _explode_range(0, block), "tile_column": block}
            ),
        )

    def apply(self, kernel: TileKernel, schema: str) -> DataFrame:
        """Run ``kernel`` on the left and right sides of every tile."""
        both_sides = self.left.withColumn("on_left", lit(True)).unionByName(
            self.right.withColumn("on_left", lit(False))
        )
        return both_sides.groupBy("tile_row", "tile_column").applyInArrow(
            make_grouped_kernel(kernel), schema
        )
