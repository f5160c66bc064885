"""Exact pairwise correlations of daily returns, and clusters of strongly correlated tickers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from afterbell.execution import materialize
from afterbell.functions.numeric import or_zero
from afterbell.operators.comovement import kernels
from afterbell.operators.comovement.tiles import ReturnHistories, Tiles, daily_returns
from afterbell.operators.components import find_connected_components


def compute_correlations(prices: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each ticker pair with at least 60 common return dates."""
    tiles = Tiles.triangle(ReturnHistories.of(daily_returns(prices)))
    schema = "ticker string, peer string, n_days bigint, correlation double"
    return tiles.apply(kernels.pairs, schema).select(
        least("ticker", "peer").alias("ticker_a"),
        greatest("ticker", "peer").alias("ticker_b"),
        "n_days",
        "correlation",
    )


def clusters(prices: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Cluster tickers into connected components, linking pairs with correlation >= ``threshold``."""
    tiles = Tiles.triangle(ReturnHistories.of(daily_returns(prices)))
    schema = "ticker string, root string, n_links bigint"
    tile_links = materialize(
        tiles.apply(partial(kernels.links, threshold=threshold), schema)
    )
    roots = find_connected_components(tile_links.select("ticker", "root")).toDF(
        "ticker", "root"
    )
    non_root_counts = roots.groupBy(col("root").alias("cluster_id")).count()
    return (
        prices.select("ticker")
        .unionByName(roots, allowMissingColumns=True)
        .unionByName(tile_links.drop("root"), allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            coalesce(F.min("root"), "ticker").alias("cluster_id"),
            or_zero(F.sum("n_links")).alias("n_links"),
        )
        .join(non_root_counts, "cluster_id", "left")
        .select(
            "ticker",
            "cluster_id",
            (or_zero("count") + 1).alias("cluster_size"),
            "n_links",
        )
    )
