"""Ingest coverage: fetch status, gap detection and incremental fetch planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from afterbell.functions import series
from afterbell.functions.instants import date_literal
from afterbell.functions.text import is_ticker
from afterbell.operators import calendar, intervals
from afterbell.sources import vendor

FETCH_KEY = ["ticker", "dataset"]


def _filter_successful_fetches(fetch_log: DataFrame) -> DataFrame:
    return fetch_log.filter(col("status") == "ok")


def _build_fetch_keys(tickers: DataFrame) -> DataFrame:
    """Return one row per valid ticker and dataset; at most 20,000, as tickers have four digits."""
    datasets = lit([dataset.name for dataset in vendor.DATASETS])
    valid_tickers = tickers.filter(is_ticker(col("ticker"))).select("ticker").distinct()
    return valid_tickers.withColumn("dataset", explode(datasets))


def build_fetch_plan(
    tickers: DataFrame,
    fetch_log: DataFrame,
    start: date,
    end: date,
    *,
    force: bool = False,
    source: str = vendor.SOURCE_NAME,
) -> DataFrame:
    """Return the date range to fetch per ticker and dataset, resuming after its high-water mark.

    The mark is the latest end date of any successful fetch, even an empty one. Earlier gaps are not
    backfilled; :func:`find_missing_ranges` finds them and ``force`` refetches everything.
    """
    high_water_marks = (
        _filter_successful_fetches(fetch_log)
        .filter((col("source") == source) & lit(not force))
        .groupBy(*FETCH_KEY)
        .agg(F.max("end_date").alias("mark"))
    )
    needs_fetch = col("mark").isNull() | (col("mark") < end)
    return (
        _build_fetch_keys(tickers)
        .join(high_water_marks, FETCH_KEY, "left")
        .withColumns(
            {
                "skipped": ~needs_fetch,
                "fetch_start": when(
                    needs_fetch, greatest(date_add("mark", 1), date_literal(start))
                ),
                "fetch_end": when(needs_fetch, date_literal(end)),
            }
        )
    )


def find_missing_ranges(
    tickers: DataFrame,
    fetch_log: DataFrame,
    start: date,
    end: date,
    source: str = vendor.SOURCE_NAME,
) -> DataFrame:
    """Find the calendar date ranges that no successful fetch covers, per ticker and dataset."""
    fetches = _filter_successful_fetches(fetch_log).filter(col("source") == source)
    fetched_ranges = fetches.withColumnsRenamed(
        {"start_date": "first_day", "end_date": "last_day"}
    )
    return intervals.find_uncovered_ranges(
        _build_fetch_keys(tickers), fetched_ranges, start, end
    )


def ingest_status(fetch_log: DataFrame) -> DataFrame:
    """Return the date range and row count of successful fetches per source, dataset and ticker."""
    return (
        _filter_successful_fetches(fetch_log)
        .groupBy("source", "dataset", "ticker")
        .agg(
            F.min("start_date").alias("first_date"),
            F.max("end_date").alias("last_date"),
            F.sum("rows").alias("n_rows"),
        )
    )


def data_health(fetch_log: DataFrame, as_of: date | None) -> DataFrame:
    """Report how many days each dataset's latest successful fetch lags behind ``as_of``."""
    stale_days = datediff("as_of", "last_date")
    return (
        _filter_successful_fetches(fetch_log)
        .groupBy("dataset")
        .agg(
            date_literal(as_of).alias("as_of"),
            F.max("end_date").alias("last_date"),
            F.sum("rows").alias("n_rows"),
        )
        .withColumns({"stale_days": stale_days, "stale": stale_days > 0})
    )


def find_calendar_gaps(prices: DataFrame, flows: DataFrame) -> DataFrame:
    """Find ranges of trading days that lack prices or flows between a ticker's first and last bar.

    Gaps are detected as jumps in ``day_no`` between existing rows, which avoids generating a row
    for every expected day.
    """
    days = broadcast(calendar.number_trading_days(prices))
    observed_days = (
        prices.select("ticker", "date", lit(True).alias("is_bar"))
        .union(flows.select("ticker", "date", lit(False)))
        .join(days, "date")
    )
    day_no, is_bar = col("day_no"), col("is_bar")
    first_bar = col("first_bar")
    last_bar = col("last_bar")
    # Flow rows sort before same-day bars, so the last bar's window includes all flows up to its day.
    ticker_window = Window.partitionBy("ticker").orderBy("day_no", "is_bar")
    full_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    in_range_days = observed_days.withColumns(
        {
            "first_bar": F.min(when(is_bar, day_no)).over(full_window),
            "last_bar": F.max(when(is_bar, day_no)).over(full_window),
            "bar_before": F.max(when(is_bar, day_no)).over(preceding_window),
            "flow_before": F.max(when(~is_bar, day_no)).over(preceding_window),
        }
    ).filter(day_no.between(first_bar, last_bar))

    def gap_struct(dataset: str, start: Column, end: Column) -> Column:
        return struct(
            lit(dataset).alias("dataset"), start.alias("start"), end.alias("end")
        )

    flow_gap_start = greatest(col("flow_before") + 1, first_bar)
    flow_gap_end = when(~is_bar, day_no - 1).when(day_no == last_bar, day_no)
    candidate_gaps = array(
        gap_struct("prices", col("bar_before") + 1, when(is_bar, day_no - 1)),
        gap_struct("flows", flow_gap_start, flow_gap_end),
    )
    return (
        in_range_days.select("ticker", inline(candidate_gaps))
        .withColumn("n_days", col("end") - col("start") + 1)
        .filter(col("n_days") > 0)
        .join(days.toDF("gap_start", "start"), "start")
        .join(days.toDF("gap_end", "end"), "end")
        .select(*FETCH_KEY, "gap_start", "gap_end", "n_days")
    )


def find_missing_closes(prices: DataFrame) -> DataFrame:
    """Find trading days with no close in each ticker's history; ``had_bar`` marks null closes."""
    days = calendar.TradingDayIndex(prices)
    day_no = col("day_no")
    missing_day_nos = (
        days.number(prices.select("ticker", "date"))
        .withColumn("first_missing", series.earlier(day_no) + 1)
        .filter(col("first_missing") < day_no)
        .select(
            "ticker", explode(sequence("first_missing", day_no - 1)).alias("missing")
        )
    )
    missing_bars = days.date_of(missing_day_nos, "missing", "date").drop("missing")
    null_closes = prices.filter(col("close").isNull()).withColumn("had_bar", lit(True))
    return null_closes.unionByName(
        missing_bars.withColumn("had_bar", lit(False)), allowMissingColumns=True
    )
