"""Rankings and screens over feature rows.

Each date is screened independently, so a screen accepts one or many daily snapshots. The input has
one row per date and ticker. For top-N screens, Spark applies the limit within each partition
before the shuffle. Ties are always broken by ascending ticker.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from afterbell.functions.numeric import shares_to_lots

Screen = Callable[..., DataFrame]

_REQUIRED_FEATURES: dict[Screen, Sequence[str]] = {}
_RANKED_INVESTORS = ("foreign", "trust")


def _requires_features(*features: str) -> Callable[[Screen], Screen]:
    def decorator(screen: Screen) -> Screen:
        _REQUIRED_FEATURES[screen] = features
        return screen

    return decorator


def get_required_features(*screens: Screen) -> list[str]:
    """Return the distinct snapshot features required by the given screens."""
    return list(
        dict.fromkeys(name for screen in screens for name in _REQUIRED_FEATURES[screen])
    )


def _rank_rows(
    df: DataFrame, *order_by: Column, top: int | None = None, within: Sequence[str] = ()
) -> DataFrame:
    rank_window = Window.partitionBy("date", *within).orderBy(*order_by, "ticker")
    ranked = df.withColumn("place", row_number().over(rank_window))
    return ranked if top is None else ranked.filter(col("place") <= top)


def _two_sided_sort_order(value_col: str, descending_side: str) -> list[Column]:
    """Sort descending for ``descending_side`` and ascending for the other, with nulls last in both."""
    descending_key = when(col("side") == descending_side, col(value_col))
    return [descending_key.desc_nulls_last(), asc_nulls_last(value_col)]


@_requires_features("close", "ret_1", "volume_z")
def top_movers(snapshot: DataFrame, top: int = 5) -> DataFrame:
    """Return each day's biggest gainers and losers."""
    candidates = snapshot.withColumn("side", explode(lit(["gainer", "loser"])))
    movers = _rank_rows(
        candidates, *_two_sided_sort_order("ret_1", "gainer"), top=top, within=["side"]
    )
    return movers.select(
        "date", "side", "place", "ticker", "close", "ret_1", "volume_z"
    )


@_requires_features("close", "ret_1", "volume_z")
def volume_anomalies(snapshot: DataFrame, min_z: float = 2.0) -> DataFrame:
    """Return all tickers whose volume z-score exceeds ``min_z``."""
    anomalies = _rank_rows(snapshot.filter(col("volume_z") > min_z), desc("volume_z"))
    return anomalies.select("date", "place", "ticker", "close", "ret_1", "volume_z")


@_requires_features("close", "range_pos")
def near_52_week_extremes(
    snapshot: DataFrame, low: float = 0.02, high: float = 0.98
) -> DataFrame:
    """Return all tickers near their 52-week high or low."""
    range_pos = col("range_pos")
    side = when(range_pos >= high, "high").when(range_pos <= low, "low")
    candidates = snapshot.withColumn("side", side).filter(col("side").isNotNull())
    ranked = _rank_rows(
        candidates, *_two_sided_sort_order("range_pos", "high"), within=["side"]
    )
    return ranked.select("date", "side", "place", "ticker", "close", "range_pos")


@_requires_features(
    *(
        f"{investor}_{metric}"
        for investor in _RANKED_INVESTORS
        for metric in ("net", "day_volume", "streak")
    )
)
def top_institutional_flows(snapshot: DataFrame, top: int = 5) -> DataFrame:
    """Return the largest net buys and net sells by foreign investors and by investment trusts."""

    def build_flow_struct(investor: str) -> Column:
        net_shares = col(f"{investor}_net")
        return struct(
            lit(investor).alias("investor"),
            net_shares.alias("net_shares"),
            shares_to_lots(net_shares).alias("net_lots"),
            try_divide(net_shares, f"{investor}_day_volume").alias("volume_share"),
            col(f"{investor}_streak").alias("streak"),
        )

    candidates = (
        snapshot.select(
            "date", "ticker", inline(array(*map(build_flow_struct, _RANKED_INVESTORS)))
        )
        .filter(col("net_shares").isNotNull())
        .withColumn("side", explode(lit(["buy", "sell"])))
    )
    group_cols = ["investor", "side"]
    return _rank_rows(
        candidates,
        *_two_sided_sort_order("net_shares", "buy"),
        top=top,
        within=group_cols,
    ).select(
        "date",
        *group_cols,
        "place",
        "ticker",
        "net_shares",
        "net_lots",
        "volume_share",
        "streak",
    )


@_requires_features("foreign_net", "trust_net")
def joint_buying(snapshot: DataFrame, top: int = 8) -> DataFrame:
    """Return the top tickers with net buying by both foreign investors and investment trusts."""
    candidates = snapshot.filter((col("foreign_net") > 0) & (col("trust_net") > 0))
    return _rank_rows(candidates, desc("foreign_net"), top=top).select(
        "date", "place", "ticker", "foreign_net", "trust_net"
    )


@_requires_features("foreign_streak", "trust_streak")
def active_flow_streaks(snapshot: DataFrame, min_days: int = 3) -> DataFrame:
    """Return all tickers with a foreign or trust buying or selling streak of at least ``min_days``."""
    longest_streak = greatest(F.abs("foreign_streak"), F.abs("trust_streak"))
    return _rank_rows(
        snapshot.filter(longest_streak >= min_days), desc("foreign_streak")
    ).select("date", "place", "ticker", "foreign_streak", "trust_streak")


@_requires_features("close", "ret_20", "ret_60", "momentum_score", "rsi14")
def momentum_ranking(snapshot: DataFrame, top: int = 10) -> DataFrame:
    """Return the top tickers by blended return; those with short histories use the returns available."""
    scored = snapshot.filter(col("momentum_score").isNotNull())
    return _rank_rows(scored, desc("momentum_score"), top=top).select(
        "date",
        "place",
        "ticker",
        "close",
        "ret_20",
        "ret_60",
        "momentum_score",
        "rsi14",
    )


@_requires_features(
    "close", "rsi14", "above_sma20", "dist_sma20", "mean_reversion_score"
)
def mean_reversion_candidates(
    snapshot: DataFrame, top: int = 10, rsi_max: float = 35
) -> DataFrame:
    """Return oversold tickers, ranked by how far they are below their 20-bar moving average."""
    oversold = snapshot.filter((col("rsi14") < rsi_max) & ~col("above_sma20"))
    return _rank_rows(oversold, desc("mean_reversion_score"), top=top).select(
        "date",
        "place",
        "ticker",
        "close",
        "rsi14",
        "dist_sma20",
        "mean_reversion_score",
    )


MARKET_SCREENS = (
    top_movers,
    volume_anomalies,
    near_52_week_extremes,
    top_institutional_flows,
    joint_buying,
    active_flow_streaks,
    momentum_ranking,
    mean_reversion_candidates,
)

WATCHLIST_FEATURES = (
    "close",
    "ret_1",
    "ret_20",
    "rsi14",
    "above_sma20",
    "momentum_score",
    "foreign_streak",
)
