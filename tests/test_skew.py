import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from afterbell.operators.skew import lookup_join, salted_join
from tests.builders import values


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") > 10, col("id") % 500)
    return spark.range(6000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(0, 400, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    expected_df = rows.join(lookup_df, "key", how)
    actual_df = lookup_join(
        rows, lookup_df, ["key"], spread_by=["id"], how=how, max_broadcast_rows=0
    )
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(6000).withColumn("key", col("id") % 1)
    joined_df = salted_join(
        skewed_df, session.range(9).toDF("key"), ["key"], spread_by=["id"]
    )
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 6000 / 3
    )
