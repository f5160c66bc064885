"""Top-k search for each ticker's most correlated peers.

The search is exact at any scale. Pairs exist only as cells of a tile's correlation matrix, and each
tile emits just the top k per ticker. With four-digit tickers, twenty ticker blocks cover the
largest possible market.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from afterbell.operators.comovement import kernels, tiles
from afterbell.operators.comovement.tiles import ReturnHistories, Tiles

_CANDIDATES_SCHEMA = "ticker string, peer string, correlation double"


def find_correlated_peers(prices: DataFrame, top: int = 5) -> DataFrame:
    """Return up to ``top`` peers per ticker, ranked by exact correlation in descending order."""
    histories = ReturnHistories.of(
        tiles.drop_constant_histories(tiles.daily_returns(prices))
    )
    rank_window = Window.partitionBy("ticker").orderBy(desc("correlation"), "peer")
    return (
        Tiles.triangle(histories)
        .apply(partial(kernels.best_peers, top=top), _CANDIDATES_SCHEMA)
        .select(
            "ticker",
            row_number().over(rank_window).alias("place"),
            "peer",
            "correlation",
        )
        .filter(col("place") <= top)
    )
