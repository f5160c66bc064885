"""Predict the tickers that a headline mentions, using learned word-to-ticker aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    sort_array,
    struct,
)

from afterbell.execution import broadcast_if_small
from afterbell.functions.text import words

_MIN_STORIES = 3
_MIN_SHARE = 0.6


def learn_ticker_aliases(scored_stories: DataFrame) -> DataFrame:
    """Map words such as company names to the ticker they co-occur with in most stories.

    Only single-ticker stories are used, because the others are ambiguous.
    """
    distinct_tickers = array_distinct(array_compact("tickers"))
    word = explode(array_distinct(words(col("headline"))))
    top_ticker = F.max(struct("count", "ticker"))
    return (
        scored_stories.filter(array_size(distinct_tickers) == 1)
        .select(get(distinct_tickers, 0).alias("ticker"), word.alias("word"))
        .groupBy("word", "ticker")
        .count()
        .groupBy("word")
        .agg(top_ticker.alias("favourite"), F.sum("count").alias("uses"))
        .filter(col("favourite.count") >= _MIN_STORIES)
        .filter(col("favourite.count") >= _MIN_SHARE * col("uses"))
        .select("word", "favourite.ticker")
    )


def predict_tickers(aliases: DataFrame, stories: DataFrame) -> DataFrame:
    """Add ``predicted_tickers``: the sorted tickers whose aliases occur in the headline."""
    matches = (
        stories.select("url", explode(words(col("headline"))).alias("word"))
        .join(broadcast_if_small(aliases), "word")
        .groupBy("url")
        .agg(sort_array(collect_set("ticker")).alias("predicted_tickers"))
    )
    return stories.join(matches, "url", "left").withColumn(
        "predicted_tickers", coalesce("predicted_tickers", array())
    )
