"""Daily briefing: the base report plus market breadth, trust flows and data quality checks.

Gap detection and validation scan the universe's full history. The base report omits them so that
its cost does not grow with the history.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count_if, lit

from afterbell.execution import run_in_parallel, materialize
from afterbell.functions.numeric import or_zero
from afterbell.jobs.report import ReportBuilder, Report, resolve_report_date
from afterbell.operators import breadth, coverage, reconciliation
from afterbell.sources import lists
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import FLOWS, PRICES, Warehouse


def write_briefing(
    data: MarketData,
    warehouse: Warehouse,
    on: date | None = None,
    portfolio_id: int | None = None,
) -> Report:
    """Write the briefing for the last trading day on or before ``on``, ignoring later rows."""
    as_of = resolve_report_date(warehouse, on)
    prices, flows = (warehouse[spec].read_days(None, as_of) for spec in (PRICES, FLOWS))
    universe = lists.get_list_members(data.ticker_lists, lists.UNIVERSE)
    universe_prices = prices.join(universe, "ticker", "left_semi")
    builder, closes = run_in_parallel(
        warehouse.spark,
        [
            lambda: ReportBuilder(data, warehouse, as_of),
            lambda: materialize(
                reconciliation.reconcile_latest_closes(
                    universe_prices, data.exchange_months
                )
            ),
        ],
    )
    gaps = coverage.find_calendar_gaps(prices, flows).join(
        universe, "ticker", "left_semi"
    )
    breadth_aggs = (
        or_zero(F.sum(name)).alias(name)
        for name in ("advancers", "decliners", "unchanged")
    )
    status = col("status")
    return builder.publish(
        portfolio_id,
        breadth=breadth.compute_daily_breadth(universe_prices, as_of).agg(
            *breadth_aggs
        ),
        trust_flows=builder.top_flows.filter(col("investor") == "trust"),
        gaps=gaps.groupBy(*coverage.FETCH_KEY).agg(F.sum("n_days").alias("n_days")),
        validation=closes.agg(
            *(count_if(status == s).alias(s) for s in reconciliation.STATUSES)
        ),
        mismatches=closes.filter(status.isin(*reconciliation.MISMATCH_STATUSES)),
    )


def build_briefing_summary(briefing: Report) -> DataFrame:
    """Summarize the briefing-only sections in long format, one ``item`` and ``value`` per row."""
    sections = briefing.sections

    def unpivot_counts(section_name: str, *columns: str) -> DataFrame:
        unpivoted = sections[section_name].unpivot([], list(columns), "item", "value")
        return unpivoted.select(lit(section_name), "item", col("value").cast("double"))

    section_dfs = [
        unpivot_counts("breadth", "advancers", "decliners"),
        unpivot_counts("validation", *reconciliation.STATUSES),
        sections["trust_flows"].select(
            concat(lit("trust_"), "side"), "ticker", "net_shares"
        ),
        sections["gaps"].select(
            lit("gap"), concat_ws("/", *coverage.FETCH_KEY), "n_days"
        ),
        sections["mismatches"].select(
            lit("mismatch"), "ticker", col("primary_close") - col("secondary_close")
        ),
    ]
    summary = reduce(DataFrame.union, section_dfs).toDF("section", "item", "value")
    return summary.select(lit(briefing.as_of).alias("report_date"), "*")
