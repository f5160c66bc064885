"""Parse the exchange's monthly JSON responses, used to reconcile stored closing prices."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    json_array_length,
    lit,
    md5,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from afterbell.execution import repartition_for_compute
from afterbell.functions import text
from afterbell.functions.numeric import or_zero
from afterbell.operators import calendar
from afterbell.operators.keyed import latest_per_key
from afterbell.schemas import BAR_KEY

# Row layout of a response's "data" array: the cell count and the indexes of the cells we read.
_EXPECTED_CELL_COUNT = 9
_DATE_INDEX = 0
_VOLUME_INDEX = 1
_CLOSE_INDEX = 6

_BODY_SCHEMA = "array<struct<stat: string, fields: string, data: string>>"
_ROWS_SCHEMA = "array<array<string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_body(body: Column) -> Column:
    """Parse a body into a struct of JSON strings, or null unless it is exactly one JSON object.

    The JSON parser stops after the first value. Wrapping the body in a two-element array forces
    it to continue, so trailing garbage is detected. The second element is a sentinel holding the
    body's hash. A body cannot contain its own hash, so trailing garbage cannot mimic the sentinel.
    """
    body_hash = md5(body)
    wrapped = concat(lit("["), body, lit(',{"stat":"'), body_hash, lit('"}]'))
    pair = from_json(wrapped, _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    return when((size(pair) == 2) & (get(pair, 1)["stat"] == body_hash), get(pair, 0))


def _extract_cells(cells: Column) -> Column:
    return struct(
        text.strip(get(cells, _DATE_INDEX)).alias("date"),
        text.number_text(get(cells, _CLOSE_INDEX)).alias("close"),
        text.number_text(get(cells, _VOLUME_INDEX)).alias("volume"),
    )


def _parse_cells(used: Column) -> Column:
    return struct(
        text.era_date(used["date"]).alias("date"),
        text.decimal_number(used["close"]).alias("close"),
        text.whole_number(coalesce(used["volume"], lit("0"))).alias("volume"),
    )


def _days(rows: Column) -> Column:
    """Parse the rows that have a close into daily quotes; unparseable values become null."""
    with_close = F.filter(
        transform(rows, _extract_cells), lambda used: used["close"].isNotNull()
    )
    return transform(with_close, _parse_cells)


def _is_unparseable(day: Column) -> Column:
    return day["date"].isNull() | day["close"].isNull() | day["volume"].isNull()


def _length(array: Column) -> Column:
    return or_zero(array_size(array))


def _validate_payloads(payloads: DataFrame) -> DataFrame:
    """Parse and validate payloads, adding ``answer``, ``rows``, ``days`` and ``verdict``."""
    response, rows = col("answer"), col("rows")
    status = (
        when(response.isNull(), "not_json")
        .when(response["stat"] != "OK", "refused")
        .when(response["data"].isNull() | (array_size(rows) == 0), "empty")
        .when(exists(rows, lambda cells: _length(cells) <= _CLOSE_INDEX), "short_row")
        .when(rows.isNull() | exists("days", _is_unparseable), "bad_value")
        .otherwise("ok")
    )
    # Parsing costs far more than shuffling the text, so deduplicate and repartition first.
    deduplicated = payloads.select(
        "payload_id", "ticker", "month_start", "body"
    ).distinct()
    return (
        repartition_for_compute(deduplicated, "payload_id")
        .withColumn("answer", _parse_body(col("body")))
        .withColumn("rows", from_json(response["data"], _ROWS_SCHEMA))
        .withColumn("days", _days(rows))
        .withColumn("verdict", status)
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload's validation status and flag drift from the nine-column layout."""
    rows = col("rows")
    is_successful = ~col("verdict").isin("not_json", "refused")
    header_mismatch = (
        or_zero(json_array_length("answer.fields")) != _EXPECTED_CELL_COUNT
    )
    row_mismatch = (
        _length(F.filter(rows, lambda cells: _length(cells) != _EXPECTED_CELL_COUNT))
        > 0
    )
    return _validate_payloads(payloads).select(
        "payload_id",
        "ticker",
        "month_start",
        "verdict",
        when(is_successful, _length(rows)).alias("n_rows"),
        when(is_successful, header_mismatch | row_mismatch).alias("layout_changed"),
    )


def extract_quotes(payloads: DataFrame) -> DataFrame:
    """Explode valid payloads into quotes, with a ``recency`` column for deduplication.

    Among quotes for the same ticker and date, the highest ``recency`` takes precedence.
    One invalid row rejects its whole payload. A valid payload without closes yields one row with
    a null date, to record that the month was requested from the exchange.
    """
    days = col("days")
    placeholder = F.array(lit(None))
    valid_quotes = when(
        col("verdict").isin("ok", "empty"),
        when(_length(days) > 0, days).otherwise(placeholder),
    )
    return (
        _validate_payloads(payloads)
        .select("*", posexplode(valid_quotes).alias("position", "day"))
        .select(
            "ticker",
            "month_start",
            "day.*",
            struct("payload_id", "position").alias("recency"),
        )
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate :func:`extract_quotes` output to the latest quote per ticker and date."""
    latest = latest_per_key(quotes.dropna(subset="date"), BAR_KEY, "recency")
    return latest.select(*BAR_KEY, "close", "volume")


def closes(
    payloads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the latest close and volume per ticker and date, in an optional inclusive range."""
    return get_latest_quotes(calendar.between(extract_quotes(payloads), start, end))
