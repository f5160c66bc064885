"""Warehouse table definitions: schemas, primary keys and partitioning."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64, year
from pyspark.sql.types import ArrayType

from afterbell import schemas
from afterbell.files import Folder
from afterbell.functions.instants import utc_day
from afterbell.operators import archive
from afterbell.schemas import (
    BAR_KEY,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from afterbell.sources.tables import MarketData
from afterbell.store.table import NoSuchTableError, Table, TableSpec

Partitioner = Callable[[], dict[str, Column]]

_NUM_TICKER_BUCKETS = 8
_SECTIONS = "sections"


def partition_by_year(column: str = "date") -> Partitioner:
    """Partition by year, for tables that are overwritten in full."""
    return lambda: {"year": year(column)}


def partition_by_month(column: str = "date") -> Partitioner:
    """Partition by year and month, so that a daily load rewrites only the current month."""
    return lambda: {"year": year(column), "month": trunc(column, "month")}


def by_ticker_group() -> dict[str, Column]:
    """Partition by ticker hash bucket, for tables with few rows per ticker."""
    return {"ticker_group": pmod(xxhash64("ticker"), lit(_NUM_TICKER_BUCKETS))}


def _partition_by_source_dataset_year() -> dict[str, Column]:
    return {"source": col("source"), "dataset": col("dataset"), "year": year("date")}


def _partition_by_fetch_month() -> dict[str, Column]:
    return {"month": trunc(utc_day("fetched_at"), "month")}


PRICES = TableSpec("prices", schemas.PRICES, BAR_KEY, partition_by_month())

FLOWS = TableSpec("institutional_flows", schemas.FLOWS, BAR_KEY, partition_by_month())

CANONICAL_SPECS = {"prices": PRICES, "flows": FLOWS}

LATEST_BARS = TableSpec(
    "latest_bars",
    build_schema(ticker=STRING, date=DATE, close=DOUBLE, prices_version=BIGINT),
    ("ticker",),
)

ARCHIVE = TableSpec(
    "raw_archive",
    schemas.ARCHIVE,
    archive.ARCHIVE_KEY,
    _partition_by_source_dataset_year,
    seed_by_key=True,
)

INGEST_LOG = TableSpec(
    "ingest_log",
    schemas.INGEST_LOG,
    ("source", "dataset", "ticker", "start_date", "end_date"),
    partition_by_month("end_date"),
)

QUARANTINE = TableSpec(
    "quarantine",
    build_schema(
        dataset=STRING,
        record_id=BIGINT,
        fetch_id=BIGINT,
        stock_id=STRING,
        date_text=STRING,
        bad_ticker=BOOLEAN,
        bad_date=BOOLEAN,
        fetched_at=TIMESTAMP,
    ),
    ("dataset", "record_id"),
    _partition_by_fetch_month,
)

POSITIONS = TableSpec(
    "positions",
    build_schema(
        portfolio_id=BIGINT,
        ticker=STRING,
        qty=BIGINT,
        avg_cost=DOUBLE,
        opened_at=DATE,
        closed_at=DATE,
    ),
    ("portfolio_id", "ticker"),
)

REPORT_REGISTRY = TableSpec(
    "daily_reports",
    build_schema(report_date=DATE, regime=STRING, markdown_path=STRING),
    ("report_date",),
)

_PERFORMANCE_FIELDS = dict.fromkeys(
    ("cagr", "sharpe", "max_drawdown", "win_rate", "turnover", "total_costs"), DOUBLE
)

RUN_RESULTS = TableSpec(
    "run_results",
    build_schema(run_id=BIGINT, n_days=BIGINT, **_PERFORMANCE_FIELDS),
    ("run_id",),
)

INDEX_RESULTS = TableSpec(
    "index_results",
    build_schema(
        strategy=STRING, list_name=STRING, n_periods=BIGINT, **_PERFORMANCE_FIELDS
    ),
    ("strategy", "list_name"),
)

RESEARCH_RUNS = TableSpec(
    "research_runs",
    build_schema(
        name=STRING,
        version=STRING,
        hypothesis=STRING,
        universe=STRING,
        data_version=STRING,
        first_date=DATE,
        last_date=DATE,
        run_at=TIMESTAMP,
    ),
    ("name", "run_at"),
)

MONTHLY_REVIEW = TableSpec(
    "monthly_review",
    build_schema(
        review_date=DATE,
        screen=STRING,
        ticker=STRING,
        place=INT,
        score=DOUBLE,
        previous_place=INT,
    ),
    ("review_date", "screen", "ticker"),
    lambda: {"review_date": col("review_date")},
    tiny_partitions=True,
)

BAR_JOURNAL = TableSpec(
    "bar_journal",
    build_schema(
        ticker=STRING, date=DATE, close=DOUBLE, adj_close=DOUBLE, landed_at=TIMESTAMP
    ),
    BAR_KEY,
    partition_by_month(),
)

LATEST_INDICATORS = TableSpec(
    "latest_indicators",
    build_schema(
        ticker=STRING,
        date=DATE,
        n_bars=BIGINT,
        close=DOUBLE,
        sma20=DOUBLE,
        rsi14=DOUBLE,
        drawdown=DOUBLE,
    ),
    ("ticker",),
    by_ticker_group,
)

# news_id determines fetched_at, but including the timestamp in the key enables partition pruning.
SIGHTINGS = TableSpec(
    "news_sightings",
    build_schema(news_id=BIGINT, fetched_at=TIMESTAMP, story_id=STRING),
    ("news_id", "fetched_at"),
    _partition_by_fetch_month,
)

STORIES = TableSpec(
    "news_stories",
    build_schema(
        url=STRING,
        story_id=STRING,
        news_id=BIGINT,
        published_at=TIMESTAMP,
        fetched_at=TIMESTAMP,
        source=STRING,
        headline=STRING,
        tickers=ArrayType(STRING),
        category=STRING,
        impact_score=INT,
    ),
    ("story_id",),
    _partition_by_fetch_month,
    rows_move=True,
)

# The news stream writes alerts immediately; escalations add the affected tickers and portfolios.
ALERTS = TableSpec(
    "news_alerts",
    build_schema(
        url=STRING,
        news_id=BIGINT,
        fetched_at=TIMESTAMP,
        headline=STRING,
        category=STRING,
        impact_score=INT,
    ),
    ("url",),
    _partition_by_fetch_month,
    rows_move=True,
)

ESCALATIONS = TableSpec(
    "news_escalations",
    build_schema(
        news_id=BIGINT,
        url=STRING,
        headline=STRING,
        category=STRING,
        impact_score=INT,
        tracked_tickers=STRING,
        n_portfolios=BIGINT,
    ),
    ("url",),
)

MODEL_CALLS = TableSpec(
    "model_calls", build_schema(url=STRING, day=DATE, cost=DOUBLE), ("url",)
)

HEADLINE_SCORES = TableSpec(
    "headline_scores",
    build_schema(
        url=STRING,
        news_id=BIGINT,
        day=DATE,
        cost=DOUBLE,
        scored_by=STRING,
        category=STRING,
        impact_score=INT,
        tickers=ArrayType(STRING),
        rationale=STRING,
    ),
    ("url",),
)

_SEED_READERS: dict[str, Callable[[MarketData], DataFrame]] = {
    PRICES.name: lambda data: data.prices,
    FLOWS.name: lambda data: data.flows,
    ARCHIVE.name: lambda data: archive.deduplicate_export(data.raw_archive),
    INGEST_LOG.name: lambda data: data.ingest_log,
}


@dataclass(frozen=True)
class Sections:
    """Several tables stored as one; each row's ``section`` names the struct column it populates."""

    rows: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.rows.columns:
            raise NoSuchTableError(f"there is no section {name!r}")
        return self.rows.filter(col("section") == name).select(f"{name}.*")


class Warehouse:
    """The root folder where jobs store their tables, reports and models.

    With a ``seed``, the prices, flows, archive and ingest log tables are initialized from the
    tables of the same names in that data folder instead of starting empty.
    """

    def __init__(
        self, spark: SparkSession, root: str, seed: MarketData | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._seed = seed

    def __getitem__(self, spec: TableSpec) -> Table:
        data, path = self._seed, self.root / spec.name
        if data is not None and spec.name in _SEED_READERS and data.has(spec.name):
            return Table(
                self.spark, path, spec, seed=lambda: _SEED_READERS[spec.name](data)
            )
        return Table(self.spark, path, spec)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table, such as 'feature_panel', or a section, such as
        'reports/2026-06-12/top_movers'. Raises ``NoSuchTableError`` if neither exists.
        """
        folder, _, section = name.rpartition("/")
        if not self.root.has(name) and self.root.has(f"{folder}/{_SECTIONS}"):
            return Sections(self.read(f"{folder}/{_SECTIONS}"))[section]
        return Table.open(self.spark, self.root / name).read()

    def publish_sections(
        self, folder: str, sections: Mapping[str, DataFrame]
    ) -> Sections:
        """Atomically overwrite all sections under ``folder`` in a single job."""
        tagged_dfs = (
            df.selectExpr(f"'{name}' AS section", f"struct(*) AS {name}")
            for name, df in sections.items()
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
        return Sections(
            self.publish(f"{folder}/{_SECTIONS}", combined_df, ("section",))
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        key: tuple[str, ...],
        partitioner: Partitioner = dict,
    ) -> DataFrame:
        """Overwrite a derived table with the schema and rows of ``df``, and read it back."""
        return self[TableSpec(name, df.schema, key, partitioner)].replace(df)
