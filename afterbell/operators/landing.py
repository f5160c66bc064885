"""Ingestion metrics for landed vendor records: restatements, coverage and validation failures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from afterbell.functions.instants import utc_day
from afterbell.functions.numeric import count_true
from afterbell.market import INVESTOR_TYPES
from afterbell.operators.ordered import MAX, MAX_GROUP_ROWS, OrderedGroups
from afterbell.schemas import BAR_KEY, FLOW_VALUE_COLUMNS
from afterbell.sources import vendor

# 2^14 buckets give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LG_CONFIG_K = 14


def flow_restatements(
    landed: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each fetch that changed a day's flows, with the deltas from the previous fetch."""
    records = vendor.get_valid_records(landed)
    versions = OrderedGroups.of(
        vendor.aggregate_flows_by_fetch(records),
        BAR_KEY,
        ["fetch_id"],
        census=records,
        max_group_rows=max_group_rows,
    ).preceding("previous", MAX, struct("fetch_id", *FLOW_VALUE_COLUMNS))
    changes = {
        f"{investor}_change": col(flow_col) - col("previous")[flow_col]
        for investor, flow_col in zip(INVESTOR_TYPES, FLOW_VALUE_COLUMNS, strict=True)
    }
    return (
        versions.rows.withColumns(
            {"previous_fetch_id": col("previous.fetch_id"), **changes}
        )
        .filter(count_true(*(col(change) != 0 for change in changes)) > 0)
        .select(*BAR_KEY, "fetch_id", "previous_fetch_id", *changes)
    )


def _hll_sketch(*columns: str) -> Column:
    """Build an HLL sketch of non-null value combinations, hashed so that empty strings count."""
    all_non_null = count_true(*(isnull(column) for column in columns)) == 0
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _HLL_LG_CONFIG_K)


def estimate_coverage(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Count records and estimate distinct tickers and ticker-days per dataset and fetch date.

    The 'all' period merges the daily sketches, so the records are read only once.
    """
    daily_sketches = (
        vendor.select_common_fields(landed)
        .groupBy("dataset", utc_day("fetched_at").alias("day"))
        .agg(
            count("*").alias("n_records"),
            _hll_sketch("stock_id").alias("tickers"),
            _hll_sketch("stock_id", "date").alias("ticker_days"),
        )
    )
    return (
        daily_sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("dataset", "period")
        .agg(
            F.sum("n_records").alias("n_records"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("n_tickers"),
            hll_sketch_estimate(hll_union_agg("ticker_days")).alias("n_ticker_days"),
        )
    )


def count_failures(quarantine: DataFrame) -> DataFrame:
    """Count quarantined records per dataset and failed check."""
    checks = ["bad_ticker", "bad_date"]
    counts = quarantine.groupBy("dataset").agg(*(count_if(c).alias(c) for c in checks))
    return counts.unpivot("dataset", checks, "check", "n_records")
