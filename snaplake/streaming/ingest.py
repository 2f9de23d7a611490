"""Streaming ingest and run monitoring.

* ``catalog_snapshot_stream``: catalogue page responses -> raw title snapshot rows landed as JSON
  by day. Per (snapshot_date, page) only the first successful response to arrive is used; the
  landed rows themselves are the deduplication state (read back for the batch's days only, with
  partition pruning), so a replayed micro-batch lands nothing twice.
* ``fetch_outcome_stream``: running counts of attempts and distinct keys per source, day and
  outcome. Each micro-batch writes its per-key counts into its own ``batch_id`` partition
  (replays overwrite their own partition); the running summary is an aggregate over that table.
  ``compact_key_counts`` folds the batches so far into one table, after which summaries read it
  plus the newer batches only. No watermark: late rows update their day's counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.responses import STATUS_OK, outcome_of
from snaplake.operators import catalog
from snaplake.schemas import TITLE_SNAPSHOT
from snaplake.session import path_exists
from snaplake.sources import raw_json
from snaplake.streaming.sources import drain, stream_table


def _landed_pages(spark: SparkSession, landing: str, days: list) -> DataFrame | None:
    if not days or not path_exists(spark, landing):
        return None
    landed = raw_json.read_raw_snapshot(spark, landing)
    wanted = F.lit(False)
    for d in days:
        wanted = wanted | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return landed.where(wanted).select("snapshot_date", "page").distinct()


def catalog_snapshot_stream(
    spark: SparkSession,
    pages_folder: str,
    landing: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Land snapshot rows of arriving page responses under ``landing/year=/month=/day=``.

    The first successful response for a page counts, even if none of its titles could be landed.
    Which pages have been answered is noted last, in a table beside ``quarantine``. A replayed batch
    replaces its own quarantined titles and lands only pages that it had not landed before.
    """
    answered = f"{quarantine.rstrip('/')}_answered"

    def replace_batch(df: DataFrame, batch_id: int, path: str) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("http_status") == STATUS_OK)
        first = catalog.final_page_responses(ok).persist()
        try:
            days = [r[0] for r in first.select("snapshot_date").distinct().collect()]
            fresh = first
            if path_exists(spark, answered):
                known = spark.read.schema("snapshot_date date, page int, batch_id int").parquet(answered)
                fresh = first.join(known.where(F.col("batch_id") != batch_id), ["snapshot_date", "page"], "left_anti")
            snapshot = catalog.title_snapshot(fresh)
            replace_batch(snapshot.quarantined, batch_id, quarantine)
            landed = _landed_pages(spark, landing, days)
            rows = snapshot.rows if landed is None else snapshot.rows.join(landed, ["snapshot_date", "page"], "left_anti")
            rows = raw_json.with_day_partitions(rows)
            (
                rows.write.mode("append")
                .option("ignoreNullFields", "false")
                .options(**raw_json.JSON_OPTIONS)
                .partitionBy(*raw_json.PARTITIONS)
                .json(landing)
            )
            replace_batch(fresh.select("snapshot_date", "page"), batch_id, answered)
        finally:
            first.unpersist()

    stream = stream_table(spark, pages_folder, "catalog_pages", max_files_per_trigger)
    drain(stream, on_batch, checkpoint)


def landed_snapshot(spark: SparkSession, landing: str) -> DataFrame:
    """The rows landed by :func:`catalog_snapshot_stream`."""
    return raw_json.read_raw_snapshot(spark, landing).select(*TITLE_SNAPSHOT.fieldNames())


def _attempt_keys(df: DataFrame, source: str, key: str) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        "snapshot_date",
        outcome_of(F.col("http_status")).alias("outcome"),
        F.col(key).cast("long").alias("key"),
    )


def fetch_outcome_stream(
    spark: SparkSession,
    tables_folder: str,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-key attempt counts of arriving page and lookup responses under ``state``."""
    pages = _attempt_keys(stream_table(spark, tables_folder, "catalog_pages", max_files_per_trigger), "pages", "page")
    lookups = _attempt_keys(stream_table(spark, tables_folder, "stat_lookups", max_files_per_trigger), "lookups", "mal_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source", "snapshot_date", "outcome", "key").agg(
            F.count(F.lit(1)).cast("long").alias("attempts")
        )
        (
            counts.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(state)
        )

    drain(pages.unionByName(lookups), on_batch, checkpoint)


KEY_COUNTS_SCHEMA = "source string, snapshot_date date, outcome string, key bigint, attempts bigint, batch_id int"


def _compacted_through(spark: SparkSession, state: str) -> int | None:
    """The last batch folded into the newest compaction of ``state``, if any."""
    root = f"{state.rstrip('/')}_compacted"
    if not path_exists(spark, root):
        return None
    ends = spark.read.parquet(root).select(F.max("through").alias("t")).first().t
    return None if ends is None else int(ends)


def current_key_counts(spark: SparkSession, state: str) -> DataFrame:
    """Per-key attempt counts so far: the newest compaction plus the batches after it (older
    batch folders are skipped by partition pruning, never deleted)."""
    through = _compacted_through(spark, state)
    batches = spark.read.schema(KEY_COUNTS_SCHEMA).parquet(state).drop("batch_id")
    if through is None:
        return batches
    batches = spark.read.schema(KEY_COUNTS_SCHEMA).parquet(state).where(
        F.col("batch_id") > F.lit(through)
    ).drop("batch_id")
    compacted = (
        spark.read.parquet(f"{state.rstrip('/')}_compacted")
        .where(F.col("through") == F.lit(through))
        .drop("through")
    )
    return compacted.unionByName(batches)


def compact_key_counts(spark: SparkSession, state: str) -> int:
    """Fold every batch so far into one per-key count table (a new ``through=<batch>``
    partition of ``<state>_compacted``) and return the last batch folded in."""
    last = spark.read.schema(KEY_COUNTS_SCHEMA).parquet(state).select(F.max("batch_id")).first()[0]
    if last is None:
        return -1
    folded = current_key_counts(spark, state).groupBy("source", "snapshot_date", "outcome", "key").agg(
        F.sum("attempts").cast("long").alias("attempts")
    )
    (
        folded.withColumn("through", F.lit(int(last)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("through")
        .parquet(f"{state.rstrip('/')}_compacted")
    )
    return int(last)


def outcome_summary(spark: SparkSession, state: str) -> DataFrame:
    """Attempts and distinct keys per source, day and outcome from the per-key counts."""
    per_key = current_key_counts(spark, state).groupBy("source", "snapshot_date", "outcome", "key").agg(
        F.sum("attempts").alias("attempts")
    )
    return per_key.groupBy("source", "snapshot_date", "outcome").agg(
        F.sum("attempts").cast("long").alias("attempts"), F.count("key").alias("keys")
    )
