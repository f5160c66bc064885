"""User-defined ticker lists: the universe, the watchlist and index memberships."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, every, explode, lit, when

from afterbell.functions.text import is_ticker, require_ticker

UNIVERSE = "universe"
WATCHLIST = "watchlist"

STATIC_TYPE = "static"
INDEX_TYPE = "index_constituents"
WATCHLIST_TYPE = "watchlist"


def create_tickers_df(spark: SparkSession, tickers: Iterable[str]) -> DataFrame:
    """Create a DataFrame of user-supplied tickers, raising ``ValueError`` if any is malformed."""
    valid_tickers = sorted({require_ticker(ticker) for ticker in tickers})
    ticker_array = lit(valid_tickers).cast("array<string>")
    return spark.range(0, 1, numPartitions=1).select(
        explode(ticker_array).alias("ticker")
    )


def get_list_members(lists: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct tickers in the given list."""
    return (
        lists.filter(col("list_name") == list_name).select("ticker").dropna().distinct()
    )


def get_tracked_tickers(lists: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return distinct tickers in the universe, watchlist or holdings, with a flag per list."""
    list_name = col("list_name")
    flags = (
        bool_or(list_name.eqNullSafe(name)).alias(name)
        for name in (UNIVERSE, WATCHLIST)
    )
    return (
        lists.filter(list_name.isin(UNIVERSE, WATCHLIST) & col("ticker").isNotNull())
        .unionByName(holdings, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(*flags)
    )


def validate(lists: DataFrame) -> DataFrame:
    """Return a validation status per list. A row with a null ticker only declares its list."""
    list_type = col("list_type")
    entries = lists.groupBy("list_name", "ticker").agg(
        F.min(list_type).alias("least_type"),
        F.max(list_type).alias("greatest_type"),
        every(list_type.isNotNull()).alias("typed"),
    )
    ticker = col("ticker")
    has_consistent_type = every("typed") & (
        F.min("least_type") == F.max("greatest_type")
    )
    status = (
        when(
            list_type.isNull()
            | ~list_type.isin(STATIC_TYPE, INDEX_TYPE, WATCHLIST_TYPE),
            "unknown_type",
        )
        .when(col("n_invalid") > 0, "bad_ticker")
        .when((list_type == STATIC_TYPE) & (col("n_valid") == 0), "empty")
        .otherwise("ok")
    )
    return (
        entries.groupBy("list_name")
        .agg(
            when(has_consistent_type, F.min("least_type")).alias("list_type"),
            count_if(is_ticker(ticker)).alias("n_valid"),
            count_if(ticker.isNotNull() & ~is_ticker(ticker)).alias("n_invalid"),
        )
        .withColumn("verdict", status)
    )
