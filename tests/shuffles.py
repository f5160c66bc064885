"""Helpers for inspecting shuffles in physical plans, including DataFrames a job only writes."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
_STDOUT_LOCK = Lock()


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def shuffle_keys(plan: str) -> list[str]:
    """Return each shuffle's partition keys, such as 'ticker, date', in reverse execution order.

    Shuffles under a cached DataFrame are excluded because reading the cache does not rerun them.
    """
    while cache_match := re.search(r"^(.*)InMemoryRelation .*\n", plan, re.MULTILINE):
        subtree_pattern = (
            rf"\A(?:[ :+-]{{{len(cache_match[1]) + 1}}}.*\n|.*== \w+ Plan ==\n)*"
        )
        plan = plan[: cache_match.start()] + re.sub(
            subtree_pattern, "", plan[cache_match.end() :]
        )
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each table written within the context, keyed by table name."""
    plans, original_save = {}, DataFrameWriter.save

    def capture_plan_and_save(writer, path, *args, **options):
        plans[path.split("/")[-2]] = get_query_plan(writer._df)
        original_save(writer, path, *args, **options)

    with patch.object(DataFrameWriter, "save", capture_plan_and_save):
        yield plans


@contextmanager
def planned_as_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables. Broadcast hints still apply."""
    spark.conf.set(_BROADCAST_LIMIT, -1)
    try:
        yield
    finally:
        spark.conf.unset(_BROADCAST_LIMIT)
