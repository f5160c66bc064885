"""Exact distinct counts of ticker overlap, using bitmaps to avoid a many-to-many join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
)

from afterbell.execution import broadcast_if_small, materialize
from afterbell.functions.numeric import or_zero


def count_distinct_partners(
    owners: DataFrame, partners: DataFrame, count_col: str
) -> DataFrame:
    """Count, for each owner, the distinct partners that share at least one of its tickers.

    Both DataFrames have an integer id and a ``ticker``. Owners with no overlap are omitted.

    A direct join would pair every story about a popular ticker with every portfolio that holds it.
    Instead, an owner's most popular (lead) ticker contributes only its precomputed count. Partners
    of its other tickers are merged as 64-bit bitmasks, excluding those already counted.
    """
    (owner_col,) = set(owners.columns) - {"ticker"}
    (partner_col,) = set(partners.columns) - {"ticker"}
    partner_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(partner_col, 64).cast("int")
    )
    bitmasks = materialize(
        partners.groupBy("ticker", shiftright(partner_col, 6).alias("word")).agg(
            bit_or(partner_bit).alias("mask")
        )
    )
    ticker_counts = bitmasks.groupBy("ticker").agg(
        F.sum(bit_count("mask")).alias(count_col)
    )
    lead_ticker = F.max(struct(count_col, "ticker")).over(
        Window.partitionBy(owner_col)
    )["ticker"]
    owners_with_lead = owners.join(
        broadcast_if_small(ticker_counts), "ticker"
    ).withColumn("lead", lead_ticker)

    uncounted_mask = col("mask").bitwiseAND(bitwise_not(or_zero("lead_mask")))
    additional_counts = (
        owners_with_lead.filter(col("ticker") != col("lead"))
        .join(bitmasks, "ticker")
        .groupBy(owner_col, "lead", "word")
        .agg(bit_or("mask").alias("mask"))
        .join(bitmasks.toDF("lead", "word", "lead_mask"), ["lead", "word"], "left")
        .select(owner_col, bit_count(uncounted_mask).alias(count_col))
    )
    lead_counts = owners_with_lead.filter(col("ticker") == col("lead")).select(
        owner_col, count_col
    )
    return (
        lead_counts.union(additional_counts)
        .groupBy(owner_col)
        .agg(F.sum(count_col).alias(count_col))
    )
