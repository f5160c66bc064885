"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by the empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty("text"))


def row_key() -> Column:
    """Return a join key for a document row that also works with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser may inline a named column into a filter or into the lambda of a higher-order
    array function. It never inlines the lambda's own argument.
    """
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``merge`` function.

    Appending to an accumulator would copy it once per element. Updating all elements at once and
    doubling the stride on each pass takes only a logarithmic number of passes.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda x, i: when(i < stride, x).otherwise(merge(totals[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(array) + 1)))
        return aggregate(exponents, array, scan_step)

    return let(values, scan)
