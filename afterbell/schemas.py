"""Input table schemas and validation against schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when columns or types do not match the declared schema."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can recognise as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def assert_schema(df: DataFrame, expected: StructType, label: str) -> DataFrame:
    """Return ``df`` if its column names, order and types match, else raise ``SchemaError``.

    Nullability is ignored. Only metadata is compared, so no Spark job is triggered.
    """
    actual_str = df.schema.simpleString()
    expected_str = expected.simpleString()
    if actual_str != expected_str:
        raise SchemaError(f"{label}: expected {expected_str}, found {actual_str}")
    return df


_PRICE_VALUE_TYPES = {
    "open": DOUBLE,
    "high": DOUBLE,
    "low": DOUBLE,
    "close": DOUBLE,
    "adj_close": DOUBLE,
    "volume": BIGINT,
}
_FLOW_VALUE_TYPES = {
    "foreign_net_shares": BIGINT,
    "trust_net_shares": BIGINT,
    "dealer_net_shares": BIGINT,
}

BAR_KEY = ("ticker", "date")
PRICE_VALUE_COLUMNS = tuple(_PRICE_VALUE_TYPES)
FLOW_VALUE_COLUMNS = tuple(_FLOW_VALUE_TYPES)

PRICES = build_schema(ticker=STRING, date=DATE, **_PRICE_VALUE_TYPES)

FLOWS = build_schema(ticker=STRING, date=DATE, **_FLOW_VALUE_TYPES)

ARCHIVE = build_schema(
    source=STRING,
    dataset=STRING,
    ticker=STRING,
    date=DATE,
    **_PRICE_VALUE_TYPES,
    **_FLOW_VALUE_TYPES,
)

ARCHIVE_EXPORT = StructType([StructField("row_id", BIGINT), *ARCHIVE])

INGEST_LOG = build_schema(
    source=STRING,
    dataset=STRING,
    ticker=STRING,
    start_date=DATE,
    end_date=DATE,
    rows=INT,
    status=STRING,
    message=STRING,
    fetched_at=TIMESTAMP,
)

VENDOR_PRICES = build_schema(
    record_id=BIGINT,
    fetch_id=BIGINT,
    fetched_at=TIMESTAMP,
    series=STRING,
    date=STRING,
    stock_id=STRING,
    trading_volume=BIGINT,
    trading_money=BIGINT,
    open=DOUBLE,
    max=DOUBLE,
    min=DOUBLE,
    close=DOUBLE,
    spread=DOUBLE,
    trading_turnover=BIGINT,
)

VENDOR_FLOWS = build_schema(
    record_id=BIGINT,
    fetch_id=BIGINT,
    fetched_at=TIMESTAMP,
    date=STRING,
    stock_id=STRING,
    name=STRING,
    buy=BIGINT,
    sell=BIGINT,
)

EXCHANGE_MONTHS = build_schema(
    payload_id=BIGINT,
    ticker=STRING,
    month_start=DATE,
    fetched_at=TIMESTAMP,
    body=STRING,
)

DIVIDENDS = build_schema(
    record_id=BIGINT,
    ticker=STRING,
    ex_date=DATE,
    cash_dividend=DOUBLE,
    stock_ratio=DOUBLE,
)

TICKER_LISTS = build_schema(
    list_name=STRING, list_type=STRING, ticker=STRING, valid_from=DATE, valid_to=DATE
)

HOLDINGS = build_schema(portfolio_id=BIGINT, ticker=STRING, qty=BIGINT, avg_cost=DOUBLE)

TRADES = build_schema(
    trade_id=BIGINT,
    run_id=BIGINT,
    ticker=STRING,
    trade_date=DATE,
    side=STRING,
    qty=BIGINT,
    price=DOUBLE,
)

NEWS = build_schema(
    news_id=BIGINT,
    published_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
    source=STRING,
    headline=STRING,
    url=STRING,
    tickers=ArrayType(STRING),
    category=STRING,
    impact_score=ByteType(),
    filter_rationale=STRING,
)

COMPANY_ACCOUNTS = build_schema(
    filing_id=BIGINT,
    ticker=STRING,
    period_end=DATE,
    published_on=DATE,
    earnings=DOUBLE,
    book_value=DOUBLE,
    shares_outstanding=BIGINT,
)

MODEL_REPLIES = build_schema(
    reply_id=BIGINT, news_id=BIGINT, input_tokens=INT, output_tokens=INT, body=STRING
)
