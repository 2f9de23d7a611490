"""Trends across snapshot days: audience growth, the catalogue-wide score histogram, status moves.

All three start from one row per title and day (the latest successful lookup of the day, or the
title's last record in the day's files), so per-title windows hold at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaplake.functions.ordering import int_part, packed_order, ts_part
from snaplake.functions.responses import STATUS_OK
from snaplake.operators.catalog import with_presence
from snaplake.operators.ranking import with_previous


def audience_growth(consolidated: DataFrame) -> DataFrame:
    """Per title and day with a successful lookup: total audience, the previous such day and its
    total, and the change (NULL on a title's first day or when a total is NULL)."""
    by_title = Window.partitionBy("mal_id").orderBy("snapshot_date")
    days = consolidated.select("mal_id", "snapshot_date", "total")
    return days.select(
        "mal_id",
        "snapshot_date",
        "total",
        F.lag("snapshot_date").over(by_title).alias("previous_date"),
        F.lag("total").over(by_title).alias("previous_total"),
    ).withColumn("change", F.col("total") - F.col("previous_total"))


def score_histogram_daily(consolidated: DataFrame) -> DataFrame:
    """Per day and score bucket: titles with votes in it and their summed votes."""
    buckets = consolidated.select("snapshot_date", "mal_id", F.explode("scores").alias("b"))
    per_title = (
        buckets.where(F.col("b.score").isNotNull())
        .groupBy("snapshot_date", F.col("b.score").alias("score"), "mal_id")
        .agg(F.sum(F.col("b.votes").cast("long")).alias("votes"))
    )
    return per_title.groupBy("snapshot_date", "score").agg(
        F.count("mal_id").alias("titles"), F.sum("votes").alias("votes")
    )


def status_transitions(snapshot: DataFrame) -> DataFrame:
    """Titles whose status differs between consecutive snapshot days (NULL counts as a value),
    each day's status taken from the title's last record in that day's files.

    One pass: per title, its listed days in order with the previous day's status; a row counts
    when the previous listed day is the data's previous day and the status changed.
    """
    last = packed_order(int_part(F.col("page")), int_part(F.col("pos")))
    per_day = snapshot.groupBy("snapshot_date", "mal_id").agg(F.max_by("status", last).alias("status"))
    by_title = Window.partitionBy("mal_id").orderBy("snapshot_date")
    listed = with_presence(
        per_day.withColumn("previous_status", F.lag("status").over(by_title))
    )
    moved = listed.where(
        F.col("listed_before").isNotNull()
        & (F.col("listed_before") == F.col("day_before"))
        & ~F.col("status").eqNullSafe(F.col("previous_status"))
    )
    return moved.select(
        "snapshot_date", F.col("day_before").alias("previous_date"), "mal_id", "previous_status", "status"
    )


def score_history_gaps(score_history: DataFrame) -> DataFrame:
    """Bucket states whose votes are lower than the bucket's previous state (by load_date, then
    votes), with both states: a retracted or corrupted vote count.

    The previous state comes from a distributed lag, so a title with a huge history is spread.
    """
    states = score_history.select("anime_id", "score", "votes", "percentage", "load_date")
    paired = with_previous(
        states, ["anime_id", "score"], "load_date", [F.col("votes"), F.col("percentage")], ["votes", "load_date"]
    )
    return paired.where(F.col("votes") < F.col("previous_votes")).select(
        "anime_id", "score", "previous_load_date", "previous_votes", "load_date", "votes"
    )


def audience_drops(lookups: DataFrame) -> DataFrame:
    """Per title and day, a total audience below that of the title's previous day with a total.

    A day's total is that of its latest successful response; days without one are skipped.
    """
    latest = packed_order(ts_part(F.col("fetched_at")), int_part(F.col("attempt")), int_part(F.col("data.total")))
    totals = (
        lookups.where(F.col("http_status") == STATUS_OK)
        .groupBy("mal_id", "snapshot_date").agg(F.max_by("data.total", latest).alias("total"))
        .where("total IS NOT NULL")
    )
    fall = (F.col("previous_total").cast("long") - F.col("total")).alias("fall")
    return audience_growth(totals).where("total < previous_total").select(
        "snapshot_date", "mal_id", "previous_date", "total", "previous_total", fall
    )


def stale_titles(listed: DataFrame, lookups: DataFrame, latest_day: Column, days: int) -> DataFrame:
    """Listed titles without a successful lookup in the last ``days`` days before ``latest_day``."""
    titles = listed.groupBy("mal_id").agg(F.max("snapshot_date").alias("last_listed"))
    answered = (
        lookups.where(F.col("http_status") == STATUS_OK)
        .groupBy("mal_id").agg(F.max("snapshot_date").alias("last_success"))
    )
    aged = titles.join(answered, "mal_id", "left").withColumn("days_old", F.datediff(latest_day, "last_success"))
    return aged.where(F.col("days_old").isNull() | (F.col("days_old") > days))
