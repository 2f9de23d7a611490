"""The three lake tables of one raw day, stamped with one run time.

* titles: one row per (partition_path, mal_id), the record last in (page, pos) order winning;
* counters: one row per statistics document, counters widened to bigint, buckets dropped;
* buckets: one row per histogram bucket of each document.

``update_time`` is the run time in epoch milliseconds and ``partition_path`` the day as unpadded
``Y/M/D`` text; both are the same for every row of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.dates import date_partition_text
from snaplake.functions.ordering import int_part, packed_order
from snaplake.schemas import COUNTERS, RAW_TITLE_COLUMNS

LAKE_KEY = "mal_id"
LAKE_PARTITION = "partition_path"
LAKE_PRECOMBINE = "update_time"


def run_millis(day: Column) -> Column:
    """Default run time of a day's load: the next day at 00:00 UTC, in epoch milliseconds."""
    return (F.unix_date(day).cast("long") + F.lit(1)) * F.lit(86_400_000)


def stamp(df: DataFrame, day: Column, update_time: Column) -> DataFrame:
    """Add the run stamp and the day's partition path."""
    return df.withColumns(
        {LAKE_PRECOMBINE: update_time.cast("long"), LAKE_PARTITION: date_partition_text(day)}
    )


def file_order() -> Column:
    """Ordering of snapshot rows by their position in the day's files."""
    return packed_order(int_part(F.col("page")), int_part(F.col("pos")))


def lake_titles(snapshot: DataFrame, update_time: Column | None = None) -> DataFrame:
    """Title rows of the days in ``snapshot`` upserted on mal_id within each day's partition."""
    stamped = stamp(snapshot, F.col("snapshot_date"), update_time if update_time is not None else run_millis(F.col("snapshot_date")))
    columns = RAW_TITLE_COLUMNS + [LAKE_PRECOMBINE, LAKE_PARTITION]
    record = F.struct(*[F.col(c) for c in columns])
    winners = stamped.groupBy(LAKE_PARTITION, LAKE_KEY).agg(F.max_by(record, file_order()).alias("_rec"))
    return winners.select(*[F.col(f"_rec.{c}").alias(c) for c in columns])


def lake_stats(stats: DataFrame, update_time: Column | None = None) -> DataFrame:
    """One counter row per statistics document (no deduplication), counters as bigint."""
    day = F.col("snapshot_date")
    stamped = stamp(stats, day, update_time if update_time is not None else run_millis(day))
    return stamped.select(
        "mal_id", *[F.col(c).cast("long").alias(c) for c in COUNTERS], LAKE_PRECOMBINE, LAKE_PARTITION
    )


def lake_scores(stats: DataFrame, update_time: Column | None = None) -> DataFrame:
    """One row per histogram bucket of each document; empty or NULL arrays give none."""
    day = F.col("snapshot_date")
    stamped = stamp(stats, day, update_time if update_time is not None else run_millis(day))
    exploded = stamped.select("mal_id", F.explode("scores").alias("b"), LAKE_PRECOMBINE, LAKE_PARTITION)
    return exploded.select(
        "mal_id",
        F.col("b.score").cast("long").alias("score"),
        F.col("b.votes").cast("long").alias("votes"),
        F.col("b.percentage").alias("percentage"),
        LAKE_PRECOMBINE,
        LAKE_PARTITION,
    )
