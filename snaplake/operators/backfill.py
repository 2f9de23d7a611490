"""Rebuilding the three history tables from raw snapshots.

Loading raw days one by one into the insert-only histories keeps, per key, the first sighting.
That equals one aggregation over all days: per key, the minimum of the load time (and for titles,
the record of the earliest day, last in (page, pos) order that day). So a backfill is a single
partial hash/sort aggregate per table instead of a day-by-day loop, and the result does not depend
on the order the days are read in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.dates import iso_date_ok, parse_iso_date, start_of_day, utc_wall_clock
from snaplake.functions.ordering import date_part, descending, int_part, packed_order
from snaplake.operators.history import first_seen_candidates
from snaplake.schemas import COUNTER_HISTORY, COUNTERS, SCORE_HISTORY, TITLE_HISTORY, TITLE_HISTORY_KEY


@dataclass
class Backfill:
    rows: DataFrame
    quarantined: DataFrame


def backfill_titles(snapshot: DataFrame) -> Backfill:
    """Title history from snapshot rows of all days (load_date = the day at 00:00)."""
    checks = {
        "not_null:id": F.col("mal_id").isNull(),
        "not_null:title": F.col("title").isNull(),
        "not_null:airing": F.col("airing").isNull(),
        "bad_date:aired_from": ~iso_date_ok(F.col("aired_from")),
        "bad_date:aired_to": ~iso_date_ok(F.col("aired_to")),
    }
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]), lambda x: x.isNotNull()
    )
    checked = snapshot.withColumn("_reasons", reasons)
    valid = checked.where(F.size("_reasons") == 0).select(
        F.col("mal_id").alias("id"),
        "title",
        "status",
        "rating",
        "score",
        F.col("favorites").cast("long").alias("favorites"),
        start_of_day(F.col("snapshot_date")).alias("load_date"),
        "airing",
        parse_iso_date(F.col("aired_from")).alias("aired_from"),
        parse_iso_date(F.col("aired_to")).alias("aired_to"),
        "snapshot_date",
        "page",
        "pos",
    )
    earliest_then_last = packed_order(
        date_part(F.col("snapshot_date")),
        descending(int_part(F.col("page"))),
        descending(int_part(F.col("pos"))),
    )
    rows = first_seen_candidates(
        valid.withColumn("_order", earliest_then_last).drop("snapshot_date", "page", "pos"),
        TITLE_HISTORY_KEY,
        order=F.col("_order"),
    ).drop("_order")
    held = checked.where(F.size("_reasons") > 0).select(
        "snapshot_date", "page", "pos", "mal_id", F.col("_reasons").alias("reasons")
    )
    return Backfill(rows.select(*TITLE_HISTORY.fieldNames()), held)


def backfill_counters(stats: DataFrame) -> Backfill:
    """Counter history from statistics snapshot rows: each distinct counter state with the UTC
    wall-clock time it was first fetched; rows with a NULL counter are held back."""
    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in COUNTERS]) == 1
    candidates = stats.where(~any_null).select(
        F.col("mal_id").alias("anime_id"), *COUNTERS, utc_wall_clock(F.col("fetched_at")).alias("load_date")
    )
    rows = first_seen_candidates(candidates, ["anime_id"] + COUNTERS)
    held = stats.where(any_null).select("snapshot_date", "mal_id", "fetched_at", F.lit("null_counter").alias("reason"))
    return Backfill(rows.select(*COUNTER_HISTORY.fieldNames()), held)


def backfill_scores(stats: DataFrame) -> Backfill:
    """Score history from the bucket elements of statistics snapshot rows; elements with a NULL
    member are held back."""
    elements = stats.select(
        "snapshot_date", "mal_id", "fetched_at", F.explode("scores").alias("b")
    ).select(
        "snapshot_date", "mal_id", "fetched_at", "b.score", "b.votes", "b.percentage"
    )
    any_null = F.col("score").isNull() | F.col("votes").isNull() | F.col("percentage").isNull()
    candidates = elements.where(~any_null).select(
        F.col("mal_id").alias("anime_id"), "score", "votes", "percentage",
        utc_wall_clock(F.col("fetched_at")).alias("load_date"),
    )
    rows = first_seen_candidates(candidates, ["anime_id", "score", "votes", "percentage"])
    held = elements.where(any_null).withColumn("reason", F.lit("null_member"))
    return Backfill(rows.select(*SCORE_HISTORY.fieldNames()), held)
