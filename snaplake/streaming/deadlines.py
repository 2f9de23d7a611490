"""Follow every requested title until its statistics arrive or its time runs out.

The titles of a day are followed in groups, each with a state and a timer of its own, as a state for
each title would cost far more time than its few answers. The state holds a title's answers up to the
moment that settles it, so it stays small and does not depend on the order of arrival: an answer that
arrives late but was fetched in time still counts, and corrects an earlier report. The timer runs on the
clock, not on further answers, so a title that nobody asks for again is reported too.

Every micro-batch writes its reports to its own ``batch_id`` partition, which a replay replaces; the
newest report of a key counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snaplake.functions.responses import STATUS_OK
from snaplake.sources.transports import ship_with_tasks
from snaplake.streaming.sources import stream_table

ANSWERED, GIVEN_UP, WAITING = "answered", "given_up", "waiting"
KEY = ["snapshot_date", "mal_id"]
ANSWER = ["at", "attempt", "status"]
ANSWER_COUNTS = "snapshot_date date, mal_id long, at long, attempt int, status int, n long"
COUNTED = ["mal_id", *ANSWER, "n"]
HELD = [*COUNTED, "due", "reported"]
STATE = "held binary"  # rows of HELD, each value in 8 bytes
GROUPS_PER_DAY = 128  # must stay the same for a checkpoint
NEVER = 2**63 - 1
REPORTS = "snapshot_date date, mal_id long, asked_at long, outcome string, settled_at long, failures long, last_status int"


def standings(answers: pd.DataFrame, patience: int) -> pd.DataFrame:
    """Where each title stands: asked_at, answered, settled_at, failures, last_status, by mal_id.

    ``answers`` counts the answers (``n``) by mal_id, time, attempt and status, in this order; times
    and ``patience`` are in microseconds. Without a success in time, a title settles when its patience ends.
    """
    title = answers["mal_id"]
    asked_at = answers.groupby("mal_id")["at"].min()
    deadline = asked_at + patience
    in_time = answers[(answers["status"] == STATUS_OK) & (answers["at"] <= title.map(deadline))]
    success = in_time.groupby("mal_id")["at"].min().reindex(deadline.index, fill_value=NEVER)
    answered = success < NEVER
    settled_at = success.where(answered, deadline)
    before = answers[answers["at"] < title.map(settled_at)].groupby("mal_id")
    return pd.DataFrame({
        "asked_at": asked_at, "answered": answered, "settled_at": settled_at,
        "failures": before["n"].sum().reindex(deadline.index, fill_value=0),
        "last_status": before["status"].last().reindex(deadline.index, fill_value=STATUS_OK).mask(answered, STATUS_OK),
    })


def count_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal answers of a batch as one row with their number, so that copies don't travel."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by([*KEY, *ANSWER]).aggregate([([], "count_all")])
        yield from counted.rename_columns([*KEY, *ANSWER, "n"]).to_batches()


def follower(patience: int, keep: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The step that takes a group's new answers, or its timer, and reports where its titles stand.

    Only titles with new answers, and those whose time has run out, are looked at. ``patience`` and
    ``keep`` are in microseconds; a settled title's answers are dropped after ``keep``.
    """

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs() * 1000
        stored = np.frombuffer(state.get[0] if state.exists else b"", "int64")
        held = pd.DataFrame(stored.reshape(-1, len(HELD)), columns=HELD)
        arrived = [] if state.hasTimedOut else [frame[COUNTED] for frame in frames]
        again = held["mal_id"].isin(pd.concat([held["mal_id"][:0], *(frame["mal_id"] for frame in arrived)]))
        over = ~again & (held["due"] <= now)
        answers = pd.concat([held.loc[again | over & (held["reported"] == 0), COUNTED], *arrived])
        answers = answers.groupby(COUNTED[:-1], as_index=False, dropna=False)["n"].sum()
        stand = standings(answers, patience)
        waiting = ~stand["answered"] & (stand["settled_at"] > now)
        # Later answers can't matter any more: an earlier first request only moves the end forward.
        kept = answers[answers["at"] <= answers["mal_id"].map(stand["settled_at"])]
        due = stand["settled_at"].where(waiting, now + keep)
        kept = kept.assign(due=kept["mal_id"].map(due), reported=kept["mal_id"].map((~waiting).astype("int64")))
        held = pd.concat([held[~again & ~over], kept])
        if held.empty:
            state.remove()
        else:
            state.update((held[HELD].to_numpy("int64").tobytes(),))
            state.setTimeoutDuration(max(1, int(held["due"].min() - now) // 1000 + 1))
        if len(stand):
            outcome = np.where(stand["answered"], ANSWERED, np.where(waiting, WAITING, GIVEN_UP))
            told = stand.reset_index().assign(snapshot_date=key[0], outcome=outcome)
            yield told[[*KEY, "asked_at", "outcome", "settled_at", "failures", "last_status"]]

    return follow


def follow_lookups(
    spark: SparkSession,
    tables_folder: str,
    reports: str,
    checkpoint: str,
    patience_hours: float = 12,
    keep_days: float = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Follow the lookup answers that arrive, and report under ``reports`` where their keys and those
    whose time has run out stand. A key's answers should all arrive within ``keep_days``.

    With ``every`` (such as "1 minute") the stream keeps running and is returned at once. Without it,
    one batch takes in all that has arrived since the last run, and looks at the timers.
    """
    lookups = stream_table(spark, tables_folder, "stat_lookups").select(
        *KEY, F.unix_micros("fetched_at").alias("at"), "attempt", F.col("http_status").alias("status")
    )
    step = follower(int(patience_hours * 3_600_000_000), int(keep_days * 86_400_000_000))
    counted = lookups.mapInArrow(count_answers, ANSWER_COUNTS)
    grouped = counted.withColumn("part", F.pmod(F.hash("mal_id"), F.lit(GROUPS_PER_DAY)))
    followed = grouped.groupBy("snapshot_date", "part").applyInPandasWithState(
        step, REPORTS, STATE, "update", GroupStateTimeout.ProcessingTimeTimeout
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(reports)
        )

    writer = followed.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    # Timers always ask for another batch, so a run until nothing is left to do would never end.
    query = writer.trigger(once=True).start()
    query.awaitTermination()
    return query


def key_outcomes(spark: SparkSession, reports: str, ended: bool = False) -> DataFrame:
    """The newest report of each key. With ``ended`` no more answers are to come, and keys that
    still wait count as given up."""
    told = spark.read.schema(f"{REPORTS}, batch_id int").parquet(reports)
    facts = ["asked_at", "outcome", "settled_at", "failures", "last_status"]
    newest = told.groupBy(*KEY).agg(F.max_by(F.struct(*facts), "batch_id").alias("r")).select(*KEY, "r.*")
    outcome = F.when(F.col("outcome") == WAITING, GIVEN_UP).otherwise(F.col("outcome")) if ended else F.col("outcome")
    return newest.select(
        *KEY, F.timestamp_micros("asked_at").alias("asked_at"), outcome.alias("outcome"),
        F.timestamp_micros("settled_at").alias("settled_at"), "failures", "last_status",
    )


ship_with_tasks(__name__)
