"""Read the input tables of a data folder with their declared schemas."""

import re
from collections.abc import Sequence
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from afterbell import schemas
from afterbell.files import Folder


def _read_common_parquet_schema(
    spark: SparkSession, paths: Sequence[str], **options: str
) -> StructType:
    """Return the schema shared by all files. By default Spark infers it from an arbitrary one."""
    sampled_schema = spark.read.options(**options).parquet(*paths).schema
    try:
        merged_schema = (
            spark.read.options(mergeSchema=True, **options).parquet(*paths).schema
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise schemas.SchemaError(
            f"{paths[0]}: the files disagree about a type"
        ) from error
    if extra_columns := set(merged_schema.names) - set(sampled_schema.names):
        raise schemas.SchemaError(
            f"{paths[0]}: only some files have {sorted(extra_columns)}"
        )
    return sampled_schema


def _resolve_source_fields(
    source_schema: StructType, schema: StructType, path: str
) -> list[StructField]:
    fields = {field.name.lower(): field for field in source_schema}
    if missing := [name for name in schema.names if name not in fields]:
        raise schemas.SchemaError(f"{path}: the fields {missing} are missing")
    return [fields[name] for name in schema.names]


def validate_parquet_schema(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> None:
    """Raise ``SchemaError`` unless the files share a schema with the declared fields and types."""
    source_fields = _resolve_source_fields(
        _read_common_parquet_schema(spark, paths, **options), schema, paths[0]
    )
    for actual, expected in zip(source_fields, schema, strict=True):
        if actual.dataType.simpleString() != expected.dataType.simpleString():
            raise schemas.SchemaError(
                f"{paths[0]}: {actual.simpleString()} is not {expected.dataType}"
            )


def read_raw_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files: Sequence[str] | None = None,
    *,
    checked: bool = False,
) -> DataFrame:
    """Read raw external records as Parquet, or as JSON Lines if ``path`` ends in ``.json``.

    Applying the schema without validation would read a renamed field as nulls, which would then
    overwrite valid rows. A declared field that is missing (matched case-insensitively) or has a
    different type therefore raises ``SchemaError``. JSON types cannot be validated up front, so a
    malformed line fails the job instead. Extra fields are ignored.

    If ``files`` is given, only those files under ``path`` are read. Set ``checked`` to skip
    rereading the footers of Parquet files that have already been validated.
    """
    paths, options = [path], {}
    if files is not None and not files:
        return schemas.empty_df(spark, schema)
    if files and Folder(spark, path).exists():
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
        options = {"basePath": path}
    if not path.rstrip("/").endswith(".json"):
        if not checked:
            validate_parquet_schema(spark, paths, schema, **options)
        return spark.read.load(paths, "parquet", schema, **options).select(schema.names)
    source_fields = _resolve_source_fields(
        spark.read.load(paths, "json", **options).schema, schema, path
    )
    read_schema = StructType(
        [
            StructField(field.name, schema[field.name.lower()].dataType)
            for field in source_fields
        ]
    )
    return spark.read.load(
        paths, "json", read_schema, mode="FAILFAST", **options
    ).select(schema.names)


class MarketData:
    """Read-only access to a folder with one ``<table>.parquet`` file or subfolder per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, folder)

    def has(self, table: str) -> bool:
        """Return whether the table exists in the folder."""
        return self._folder.has(f"{table}.parquet")

    def _stored(self, table: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self._folder / f"{table}.parquet")
        return df.select(schema.names)

    def landing_path(self, table: str) -> str:
        """Return the path to a raw table's files."""
        suffix = "json" if self._folder.has(f"{table}.json") else "parquet"
        return self._folder / f"{table}.{suffix}"

    def _landed(self, table: str, schema: StructType) -> DataFrame:
        return read_raw_records(self.spark, self.landing_path(table), schema)

    @cached_property
    def prices(self) -> DataFrame:
        """Daily bars, one per ticker and date."""
        return self._stored("prices", schemas.PRICES)

    @cached_property
    def flows(self) -> DataFrame:
        """Signed net shares of the three investor types, one row per ticker and date."""
        return self._stored("institutional_flows", schemas.FLOWS)

    @cached_property
    def raw_archive(self) -> DataFrame:
        """Flat export of the audit archive, where the highest ``row_id`` per key is current."""
        return self._stored("raw_archive", schemas.ARCHIVE_EXPORT)

    @cached_property
    def ingest_log(self) -> DataFrame:
        """Ingestion log, one row per fetch."""
        return self._stored("ingest_log", schemas.INGEST_LOG)

    @cached_property
    def ticker_lists(self) -> DataFrame:
        """Entries of the universe, the watchlist and the index lists."""
        return self._stored("ticker_lists", schemas.TICKER_LISTS)

    @cached_property
    def holdings(self) -> DataFrame:
        """Positions from holdings files, one row per portfolio and ticker."""
        return self._stored("holdings", schemas.HOLDINGS)

    @cached_property
    def trades(self) -> DataFrame:
        """The trade ledgers of strategy runs."""
        return self._stored("trades", schemas.TRADES)

    @cached_property
    def vendor_prices(self) -> DataFrame:
        """The vendor's raw and adjusted price records."""
        return self._landed("vendor_prices", schemas.VENDOR_PRICES)

    @cached_property
    def vendor_flows(self) -> DataFrame:
        """The vendor's buy and sell records per investor."""
        return self._landed("vendor_flows", schemas.VENDOR_FLOWS)

    @property
    def vendor_records(self) -> dict[str, DataFrame]:
        """The vendor's records, keyed by dataset name."""
        return {"prices": self.vendor_prices, "flows": self.vendor_flows}

    @cached_property
    def exchange_months(self) -> DataFrame:
        """The exchange's JSON responses, one per request for a ticker and month."""
        return self._landed("exchange_months", schemas.EXCHANGE_MONTHS)

    @cached_property
    def dividends(self) -> DataFrame:
        """Dividend announcements and their corrections."""
        return self._landed("dividends", schemas.DIVIDENDS)

    @cached_property
    def news(self) -> DataFrame:
        """Polled news records, one row per headline and poll."""
        return self._landed("news", schemas.NEWS)

    @cached_property
    def company_accounts(self) -> DataFrame:
        """Quarterly financial statements, one row per filing."""
        return self._landed("company_accounts", schemas.COMPANY_ACCOUNTS)

    @cached_property
    def model_replies(self) -> DataFrame:
        """Recorded LLM responses, one row per call for a news record."""
        return self._landed("model_replies", schemas.MODEL_REPLIES)
