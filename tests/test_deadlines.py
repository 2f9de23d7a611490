import datetime as dt
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from snaplake.plans import streams
from snaplake.schemas import STAT_LOOKUPS
from snaplake.session import new_work_dir
from snaplake.streaming.deadlines import COUNTED, follow_lookups, follower, key_outcomes
from tests.oracle import assert_same, data_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_key_ends_as_in_the_batch_query(spark, folder):
    root = data_dir(folder)
    assert assert_same(streams.lookup_deadlines(spark, root), streams.LOOKUP_DEADLINES_SQL, root)


def test_order_of_arrival_and_restarts_change_nothing(spark):
    root = data_dir("odd")
    work = new_work_dir(spark, "test-deadlines")
    lookups = spark.read.schema(STAT_LOOKUPS).parquet(f"{root}/stat_lookups.parquet")
    # The latest answers arrive first, each part after a restart.
    for part in reversed(lookups.randomSplit([1.0, 1.0, 1.0], seed=5)):
        part.orderBy("fetched_at", ascending=False).write.mode("append").parquet(f"{work}/in/stat_lookups.parquet")
        follow_lookups(spark, f"{work}/in", f"{work}/reports", f"{work}/checkpoint")
    follow_lookups(spark, f"{work}/in", f"{work}/reports", f"{work}/checkpoint")
    assert_same(key_outcomes(spark, f"{work}/reports", ended=True), streams.LOOKUP_DEADLINES_SQL, root)


def test_a_key_is_given_up_without_a_further_answer_and_corrected_by_a_late_one(spark):
    work = new_work_dir(spark, "test-deadlines")
    now = dt.datetime.now(dt.timezone.utc)
    day = now.date()

    def arrive(*rows):
        # answers made up for the test
        answers = [(mal_id, day, attempt, status, at, None) for mal_id, attempt, status, at in rows]
        spark.createDataFrame([dict(zip(["mal_id", "snapshot_date", "attempt", "http_status", "fetched_at", "data"], a)) for a in answers],
                              STAT_LOOKUPS).coalesce(1).write.mode("append").parquet(f"{work}/in/stat_lookups.parquet")
        follow_lookups(spark, f"{work}/in", f"{work}/reports", f"{work}/checkpoint", patience_hours=patience / 3600)
        return {row[1]: row[3] for row in spark_rows(key_outcomes(spark, f"{work}/reports"))}

    patience = 3600
    old = now - dt.timedelta(hours=2)
    assert arrive((1, 1, 429, now), (2, 1, 429, now - dt.timedelta(minutes=59, seconds=50)))[1] == "waiting"
    time.sleep(11)
    told = arrive((3, 1, 200, old))
    assert told == {1: "waiting", 2: "given_up", 3: "answered"}
    assert arrive((2, 2, 200, now - dt.timedelta(minutes=30)))[2] == "answered"


def test_titles_of_a_day_share_few_states(spark):
    work = new_work_dir(spark, "test-deadlines")
    # answers made up for the test
    (
        spark.range(3000).select(
            F.col("id").alias("mal_id"), F.lit(dt.date(2026, 4, 1)).alias("snapshot_date"), F.lit(1).alias("attempt"),
            F.when(F.col("id") % 3 == 0, 429).otherwise(200).alias("http_status"),
            F.timestamp_seconds(1_775_000_000 + F.col("id")).alias("fetched_at"),
        ).write.parquet(f"{work}/in/stat_lookups.parquet")
    )
    query = follow_lookups(spark, f"{work}/in", f"{work}/reports", f"{work}/checkpoint")
    states = sum(store["numRowsTotal"] for progress in query.recentProgress for store in progress["stateOperators"])
    assert 0 < states <= 128
    told = key_outcomes(spark, f"{work}/reports").groupBy("outcome").count().collect()
    assert dict(map(tuple, told)) == {"given_up": 1000, "answered": 2000}


def test_a_timer_reports_only_titles_whose_time_has_run_out():
    class Held:
        """A group's state on a clock that the test sets."""

        exists = hasTimedOut = False

        def getCurrentProcessingTimeMs(self):
            return self.now

        def update(self, value):
            self.get, self.exists = value, True

        def remove(self):
            self.exists = False

        def setTimeoutDuration(self, milliseconds):
            self.ends = self.now + milliseconds

    state, step = Held(), follower(patience=10_000_000, keep=60_000_000)

    def at(now, *answers):
        state.now, state.hasTimedOut = now, not answers
        frames = [pd.DataFrame([(*answer, 1)], columns=COUNTED) for answer in answers]
        return {row.mal_id: row.outcome for told in step((None, 0), iter(frames), state) for row in told.itertuples()}

    # Times are in microseconds, those of the clock in milliseconds.
    first = at(1_001_000, (1, 1_000_000_000, 1, 429), (2, 1_000_000_000, 1, 200), (3, 1_000_500_000, 1, 500))
    assert first == {1: "waiting", 2: "answered", 3: "waiting"}
    assert 1_010_000 <= state.ends < 1_010_500
    assert at(state.ends) == {1: "given_up"}
    assert at(state.ends) == {3: "given_up"}
    assert at(1_030_000, (1, 1_005_000_000, 2, 200)) == {1: "answered"}
    assert at(1_080_000) == {} and state.exists
    assert at(1_091_000) == {} and not state.exists
