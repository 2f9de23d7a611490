"""One title holds a third of all rows: joins must split it over several tasks."""

import pytest
from pyspark.sql import functions as F
from snaplake.operators.responses import triage_lookups
from snaplake.schemas import COUNTERS

ROWS = 60_000
# Small rows stand for large tables: no broadcasts, and partitions of some kilobytes count as large.
SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def ids(spark):
    before = {name: spark.conf.get(name, None) for name in SMALL_LIMITS}
    for name, value in SMALL_LIMITS.items():
        spark.conf.set(name, value)
    yield spark.range(0, ROWS, 1, 8)
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed(df):
    """The number of rows, and the plan as it was run."""
    n = len(df.collect())
    return n, df._jdf.queryExecution().executedPlan().toString()


def mostly_one_title():
    return F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000)


def test_triage_splits_a_hot_title(ids):
    lookups = ids.select(
        mostly_one_title().alias("mal_id"), F.date_from_unix_date((F.col("id") % 2).cast("int")).alias("snapshot_date"),
        F.col("id").cast("int").alias("attempt"), F.when(F.col("id") % 5 == 0, 200).otherwise(429).alias("http_status"),
        F.timestamp_seconds("id").alias("fetched_at"), F.struct(F.array(F.lit(1)).alias("scores")).alias("data"),
    )
    n, plan = executed(triage_lookups(lookups))
    assert n == ROWS
    assert "skew=true" in plan
