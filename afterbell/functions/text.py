"""Strict parsers for tickers, dates, numbers and words in source string columns."""

import re
from datetime import MAXYEAR

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    when,
)

# Source formats. Only ASCII digits are accepted, and year 0 is invalid.
_TICKER = "[0-9]{4}"
_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ROC_DATE = "[0-9]{1,9}/[0-9]{1,9}/[0-9]{1,9}"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
# The exchange uses ROC years (offset from 1911) and these placeholders for missing numbers.
_ROC_YEAR_OFFSET = 1911
_MISSING_NUMBERS = ("", "-", "--")


def _matches(text: Column, pattern: str) -> Column:
    # Unlike "$", "\z" does not match before a trailing newline.
    return text.rlike(rf"\A{pattern}\z")


def require_ticker(ticker: str) -> str:
    """Return a ticker that a user named, or raise ``ValueError`` if it is not four digits."""
    if not re.fullmatch(_TICKER, ticker):
        raise ValueError(f"ticker {ticker!r} is not four digits")
    return ticker


def is_ticker(text: Column) -> Column:
    """Check whether ``text`` is exactly four ASCII digits; false for null."""
    return text.isNotNull() & _matches(text, _TICKER)


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string as a date; null if malformed or not a valid date."""
    return when(_matches(text, _ISO_DATE), text.try_cast("date"))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase Unicode words without punctuation; empty array for null."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"(?U)\w+"), 0)


def era_date(text: Column) -> Column:
    """Parse an exchange ROC date such as '113/01/02' (2024-01-02); null if invalid."""
    parts = (substring_index(substring_index(text, "/", n), "/", -1) for n in (1, 2, 3))
    roc_year, month, day = (part.try_cast("int") for part in parts)
    date_str = concat_ws("-", roc_year + _ROC_YEAR_OFFSET, month, day)
    in_range = roc_year <= MAXYEAR - _ROC_YEAR_OFFSET
    return when(_matches(text, _ROC_DATE) & in_range, date_str.try_cast("date"))


def number_text(cell: Column) -> Column:
    """Strip padding and commas from a formatted number; null for a missing-value placeholder."""
    cleaned = replace(strip(cell), lit(","))
    return when(~cleaned.isin(*_MISSING_NUMBERS), cleaned)


def decimal_number(text: Column) -> Column:
    """Parse a plain, optionally signed decimal as a double; null otherwise, e.g. for '1e3'."""
    return when(_matches(text, _DECIMAL), text.cast("double"))


def whole_number(text: Column) -> Column:
    """Truncate a plain decimal to a long without float rounding; null if invalid or too large."""
    return when(
        _matches(text, _DECIMAL), text.try_cast("decimal(38,18)").try_cast("long")
    )
