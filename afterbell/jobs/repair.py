"""Backfill missing closes in the stored prices from exchange responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, trunc, when

from afterbell.execution import materialize
from afterbell.operators import archive, coverage
from afterbell.schemas import BAR_KEY
from afterbell.sources import exchange
from afterbell.store.warehouse import ARCHIVE, PRICES, Warehouse

# A rebuild prefers the source that sorts last, so this must sort after the feed being repaired.
SOURCE_NAME = "xchg_repair"


@dataclass(frozen=True)
class RepairResult:
    """Each missing close with its repair status, and the published list of months to fetch."""

    holes: DataFrame
    requests: DataFrame


def repair_prices(payloads: DataFrame, warehouse: Warehouse) -> RepairResult:
    """Backfill gaps with the exchange's close and volume, and list the months with no response.

    A gap's status is 'filled', 'no_quote' (its month has an accepted response but no quote for it)
    or 'to_fetch'. The close is also used as the adjusted close; open, high and low are unchanged.
    The archive is written first, so a run that fails between writes finds the same gaps on retry.
    """
    prices_table = warehouse[PRICES]
    month = trunc("date", "month")
    quotes = materialize(exchange.extract_quotes(payloads))
    latest_quotes = exchange.get_latest_quotes(quotes).withColumn(
        "adj_close", col("close")
    )
    quote_months = quotes.select(
        "ticker", trunc("month_start", "month").alias("month_start")
    )
    fetched_months = quote_months.distinct().withColumn("answered", lit(True))
    status = when(col("close").isNotNull(), "filled").when(col("answered"), "no_quote")
    gaps = materialize(
        coverage.find_missing_closes(prices_table.read())
        .select(*BAR_KEY, "had_bar", "open", "high", "low", month.alias("month_start"))
        .join(latest_quotes, list(BAR_KEY), "left")
        .join(fetched_months, ["ticker", "month_start"], "left")
        .withColumn("status", status.otherwise("to_fetch"))
    )
    filled_bars = gaps.filter(col("status") == "filled").select(PRICES.schema.names)
    warehouse[ARCHIVE].upsert(
        archive.to_archive_rows(SOURCE_NAME, {"prices": filled_bars})
    )
    prices_table.upsert(filled_bars)

    request_key = ("ticker", "month_start")
    pending_by_month = gaps.filter(col("status") == "to_fetch").groupBy(*request_key)
    requests = pending_by_month.agg(count("*").alias("n_holes"))
    updated_prices = prices_table.read().select(
        *BAR_KEY, "close", "adj_close", "volume"
    )
    return RepairResult(
        gaps.select(*BAR_KEY, "had_bar", "status").join(
            updated_prices, list(BAR_KEY), "left"
        ),
        warehouse.publish("exchange_requests", requests, request_key),
    )
