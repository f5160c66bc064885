"""Per-file statistics for landed vendor data, so an ingest reads only new or in-range files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct, when
from pyspark.sql.types import ArrayType

from afterbell.functions.text import is_ticker, iso_date
from afterbell.schemas import BIGINT, DATE, STRING, build_schema
from afterbell.sources import vendor
from afterbell.sources.tables import MarketData, read_raw_records
from afterbell.store.seen_files import FileTracker, collect_paths
from afterbell.store.warehouse import Warehouse

_FILE_STATS_COLUMNS = {
    "first_date": DATE,
    "last_date": DATE,
    "faults": ArrayType(build_schema(ticker=STRING, record_id=BIGINT)),
}


class LandingIndex:
    """Index of a dataset's files, with each file's date range and tickers with invalid dates."""

    def __init__(
        self, data: MarketData, dataset: vendor.Dataset, warehouse: Warehouse
    ) -> None:
        self.dataset = dataset
        self._spark = data.spark
        self._path = data.landing_path(f"vendor_{dataset.name}")
        self._files = FileTracker(
            warehouse, f"landed_{dataset.name}_files", self._path, **_FILE_STATS_COLUMNS
        )

    def refresh(self) -> None:
        """Validate and index the files that have landed since the last refresh."""
        new_files = self._files.new()
        if paths := collect_paths(new_files):
            file_stats = _compute_file_stats(self._read(paths, checked=False))
            self._files.remember(new_files.join(file_stats, "uri", "left"))

    def faults(self) -> DataFrame:
        """Return the lowest ``record_id`` with an invalid date for each ``ticker`` in each file."""
        dataset = lit(self.dataset.name).alias("dataset")
        return self._files.known().select(inline("faults"), dataset)

    def records(self, start: date, end: date) -> DataFrame:
        """Read all records from files whose date range overlaps ``start`` to ``end``, inclusive."""
        overlaps = (col("last_date") >= start) & (col("first_date") <= end)
        return self._read(
            collect_paths(self._files.known().filter(overlaps)), checked=True
        )

    def _read(self, paths: list[str], *, checked: bool) -> DataFrame:
        schema = self.dataset.landed_schema
        return read_raw_records(self._spark, self._path, schema, paths, checked=checked)


def _compute_file_stats(records: DataFrame) -> DataFrame:
    parsed_date = iso_date(col("date"))
    ticker = col("stock_id").alias("ticker")
    invalid_record = when(col("record_id").isNotNull(), struct("ticker", "record_id"))
    return (
        records.select(
            col("_metadata.file_path").alias("uri"), ticker, "date", "record_id"
        )
        .filter(is_ticker(col("ticker")))
        .groupBy("uri", "ticker")
        .agg(
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
            F.min(when(parsed_date.isNull(), col("record_id"))).alias("record_id"),
        )
        .groupBy("uri")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            collect_list(invalid_record).alias("faults"),
        )
    )
