"""Ingest jobs: fetched responses to the raw landing zone, and raw snapshots to warehouse staging.

* ``ingest_catalog``: catalogue pages -> daily title snapshot as JSON by day; NULL-``aired``
  elements and pages whose final answer is not 200 are written to their own folders.
* ``ingest_stats``: statistics lookups -> daily statistics snapshot as JSON by day, every key.
* ``stage_titles`` / ``stage_stats``: one day's snapshot appended to warehouse staging with one
  load time for the batch.

Every run writes to folders it is given; the ``(spark, tables_dir)`` entry points use a fresh
folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json_values import INT_MAX, INT_MIN
from snaplake.functions.responses import STATUS_OK
from snaplake.operators import catalog
from snaplake.operators.nested import to_json_text
from snaplake.operators.responses import lookup_outcomes, stats_snapshot
from snaplake.plans.catalog import TITLE_SNAPSHOT_SQL
from snaplake.plans.fetch import INGEST_STATS_SQL
from snaplake.schemas import COUNTERS, STAT_LOOKUPS, STATS_SNAPSHOT, TITLE_SNAPSHOT, TITLE_STAGING
from snaplake.session import new_work_dir, path_exists, run_together
from snaplake.sources import paged, raw_json
from snaplake.sources.lookup import LOOKUP_SCHEMA, lookup_enrich, parse_lookup_responses
from snaplake.sources import warehouse as wh_tables
from snaplake.sources.tables import read_table
from snaplake.sources.warehouse import Warehouse

WRITE_RAW_SNAPSHOT_SQL = f"""
SELECT CAST(year(snapshot_date) AS INTEGER) AS year, CAST(month(snapshot_date) AS INTEGER) AS month,
       CAST(day(snapshot_date) AS INTEGER) AS day,
       'year=' || year(snapshot_date) || '/month=' || month(snapshot_date) || '/day=' || day(snapshot_date) AS relpath,
       count(*) AS rows
FROM ({TITLE_SNAPSHOT_SQL}) GROUP BY snapshot_date"""

STAGE_TITLES_SQL = f"""
SELECT mal_id AS id, title, status, rating, score, CAST(favorites AS INTEGER) AS favorites,
       CAST(snapshot_date + 1 AS TIMESTAMP) + INTERVAL 4 HOUR AS load_date,
       airing, aired_from, aired_to
FROM ({TITLE_SNAPSHOT_SQL})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM catalog_pages)"""

STAGE_STATS_SQL = f"""
SELECT mal_id AS anime_id,
       CAST(to_json({{'watching': watching, 'completed': completed, 'on_hold': on_hold,
                      'dropped': dropped, 'plan_to_watch': plan_to_watch, 'total': total,
                      'scores': scores}}) AS VARCHAR) AS scores,
       CAST(snapshot_date + 1 AS TIMESTAMP) + INTERVAL 5 HOUR AS load_date
FROM ({INGEST_STATS_SQL})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stat_lookups)"""

LOOKUP_OUTCOMES_SQL = """
WITH first AS (
  SELECT * FROM catalog_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, page ORDER BY attempt, fetched_at) = 1
),
keys AS (SELECT DISTINCT snapshot_date, t.mal_id AS mal_id FROM (SELECT snapshot_date, unnest(data) AS t FROM first)),
last AS (SELECT snapshot_date, mal_id, http_status FROM stat_lookups
         QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id
                                    ORDER BY fetched_at DESC, attempt DESC, http_status DESC) = 1),
done AS (SELECT * FROM stat_lookups WHERE http_status = 200
         QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id ORDER BY fetched_at, attempt) = 1)
SELECT k.snapshot_date, k.mal_id,
       CASE WHEN d.mal_id IS NOT NULL THEN 'landed' WHEN l.http_status != 429 THEN 'failed' ELSE 'unfinished' END AS outcome,
       d.fetched_at, d.data.watching, d.data.completed, d.data.on_hold, d.data.dropped, d.data.plan_to_watch, d.data.total,
       d.data.scores
FROM keys k LEFT JOIN done d ON d.snapshot_date = k.snapshot_date AND d.mal_id = k.mal_id
LEFT JOIN last l ON l.snapshot_date = k.snapshot_date AND l.mal_id = k.mal_id"""


@dataclass
class IngestResult:
    """Report of the days written, the folders of held-back rows, and (for runs against the API)
    the landed responses in the fetch-table shape, ready for the lake build."""

    days: DataFrame
    quarantine_path: str | None = None
    rejected_path: str | None = None
    responses: DataFrame | None = None


def _days(df: DataFrame) -> list[dt.date]:
    """The distinct snapshot days of the input (one row per calendar day)."""
    return [r[0] for r in df.select("snapshot_date").distinct().collect()]


def ingest_catalog_job(pages: DataFrame, raw_root: str, held_root: str) -> IngestResult:
    """Land the title snapshot of every day in ``pages`` under ``raw_root``.

    Each day present in the input is replaced (a day whose pages yield no titles is written as an
    empty array); other days stay. NULL-``aired`` elements go to ``held_root/quarantine`` and
    pages that never succeeded to ``held_root/rejected_pages``.
    """
    quarantine = f"{held_root}/quarantine"
    rejected = f"{held_root}/rejected_pages"
    snapshot = catalog.title_snapshot(pages).persist()
    try:
        days, _, _ = run_together(
            lambda: raw_json.write_raw_snapshot(snapshot.rows, raw_root, days=_days(pages), cache=False),
            lambda: snapshot.quarantined.write.mode("append").parquet(quarantine),
            lambda: catalog.rejected_pages(pages).write.mode("append").parquet(rejected),
        )
    finally:
        snapshot.unpersist()
    return IngestResult(days, quarantine, rejected)


def ingest_stats_job(lookups: DataFrame, raw_root: str) -> IngestResult:
    """Land one statistics document per successful lookup, every key, by snapshot day."""
    days = raw_json.write_raw_snapshot(stats_snapshot(lookups), raw_root, days=_days(lookups))
    return IngestResult(days)


def load_time(day: Column, hours: int) -> Column:
    """Wall-clock load time without zone: the day after ``day`` at ``hours``:00."""
    return F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours))


def stage_titles_rows(snapshot_day: DataFrame, load_date: Column) -> DataFrame:
    """A day's snapshot rows shaped for title staging (favorites narrowed to int, or fail)."""
    favorites = F.col("favorites")
    narrowed = F.when(
        favorites.isNull() | favorites.between(INT_MIN, INT_MAX), favorites.cast("int")
    ).otherwise(F.raise_error(F.lit("favorites outside the int range")).cast("int"))
    return snapshot_day.select(
        F.col("mal_id").alias("id"),
        "title",
        "status",
        "rating",
        "score",
        narrowed.alias("favorites"),
        load_date.alias("load_date"),
        "airing",
        "aired_from",
        "aired_to",
    )


def stage_stats_rows(stats_day: DataFrame, load_date: Column) -> DataFrame:
    """A day's statistics documents as JSON text of the whole data object (NULLs written)."""
    return stats_day.select(
        F.col("mal_id").alias("anime_id"),
        to_json_text(COUNTERS + ["scores"]).alias("scores"),
        load_date.alias("load_date"),
    )


def stage_titles_job(wh: Warehouse, snapshot_day: DataFrame, load_date: Column) -> DataFrame:
    """Append one day's titles to title staging in one write; returns the appended batch."""
    batch = wh.materialize(stage_titles_rows(snapshot_day, load_date), "title_staging")
    wh.append(batch, wh_tables.TITLE_STAGING)
    return batch


def stage_stats_job(wh: Warehouse, stats_day: DataFrame, load_date: Column) -> DataFrame:
    """Append one day's statistics documents to statistics staging; returns the batch."""
    batch = wh.materialize(stage_stats_rows(stats_day, load_date), "stat_staging")
    wh.append(batch, wh_tables.STAT_STAGING)
    return batch


def ingest_catalog_from_api(
    spark: SparkSession,
    work_root: str,
    day: dt.date,
    transport: str = "http",
    max_pages: int | None = None,
    rate: float = 2.0,
    partitions: int = 8,
) -> IngestResult:
    """The whole catalogue ingest: fetch every page (or the first ``max_pages``) through the paged
    source, land the responses once, then build and land the day's title snapshot.

    Responses go to ``work_root/responses/snapshot_date=...``; the snapshot to ``work_root/raw``.
    """
    paged.register(spark)
    reader = (
        spark.read.format("paged_catalog")
        .option("transport", transport)
        .option("snapshot_date", day.isoformat())
        .option("rate", str(rate))
        .option("partitions", str(partitions))
    )
    if max_pages is not None:
        reader = reader.option("max_pages", str(max_pages))
    responses = f"{work_root}/responses"
    (
        reader.load().write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date").parquet(responses)
    )
    landed = spark.read.parquet(responses).where(F.col("snapshot_date") == F.lit(day))
    pages = paged.parse_page_responses(landed.select(*paged.RESPONSE_FIELDS))
    result = ingest_catalog_job(pages, f"{work_root}/raw", work_root)
    result.responses = pages
    return result


def land_in_waves(keys: DataFrame, ask: Callable[[DataFrame], DataFrame], path: str, wave_keys: int) -> None:
    """Ask for ``keys`` (column ``key``) in waves of about ``wave_keys``, each landed before the next.

    ``ask`` turns keys into responses (key, http_status, ...). Keys with a successful response
    under ``path`` are not asked again, so a run that stopped goes on where it was.
    """
    pending = keys.select("key").distinct()
    if path_exists(keys.sparkSession, path):
        landed = keys.sparkSession.read.parquet(path).where(F.col("http_status") == STATUS_OK)
        pending = pending.join(landed.select("key"), "key", "left_anti")
    waves = -(-pending.count() // wave_keys) or 1
    for wave in range(waves):
        in_wave = F.pmod(F.xxhash64("key"), F.lit(waves)) == wave
        ask(pending.where(in_wave)).write.mode("append").parquet(path)


def finish_lookups(keys: DataFrame, lookups: DataFrame, work_root: str, wave_keys: int = 10_000_000) -> DataFrame:
    """Land the recorded answers for ``keys`` (snapshot_date, mal_id) day by day and in waves, and
    account for every key (see :func:`~snaplake.operators.responses.lookup_outcomes`).

    The account is kept under ``work_root/outcomes``, by outcome and day. After a stop, the same
    call asks only for what has not landed.
    """
    spark = keys.sparkSession
    answers = spark.createDataFrame([], STAT_LOOKUPS)
    for day in _days(keys.where("snapshot_date IS NOT NULL")):
        of_day = F.col("snapshot_date") == F.lit(day)
        recorded = lookups.where(of_day).withColumnRenamed("mal_id", "key")
        path = f"{work_root}/answers/{day}"
        land_in_waves(
            keys.where(of_day).select(F.col("mal_id").alias("key")),
            lambda asked: recorded.join(asked, "key", "left_semi"), path, wave_keys,
        )
        answers = answers.unionByName(spark.read.parquet(path).withColumnRenamed("key", "mal_id"))
    outcomes = lookup_outcomes(keys, answers)
    folder = f"{work_root}/outcomes"
    outcomes.hint("rebalance", "outcome", "snapshot_date").write.mode("overwrite").partitionBy(
        "outcome", "snapshot_date"
    ).parquet(folder)
    return spark.read.schema(outcomes.schema).parquet(folder).select(*outcomes.columns)


def ingest_stats_from_api(
    spark: SparkSession,
    snapshot_root: str,
    work_root: str,
    day: dt.date,
    transport: str = "http",
    rate: float = 2.0,
    partitions: int = 8,
    wave_keys: int = 1_000,
) -> IngestResult:
    """The whole statistics ingest: look up every key of the day's landed title snapshot (no
    sample), then land one document per successful lookup.

    Responses are landed in waves of ``wave_keys`` keys. After a stop, the same call asks only for
    the keys that have no document yet.
    """
    snapshot = raw_json.read_snapshot_day(spark, snapshot_root, day)
    responses = f"{work_root}/responses/snapshot_date={day.isoformat()}"
    land_in_waves(
        snapshot.select(F.col("mal_id").cast("long").alias("key")),
        lambda asked: lookup_enrich(asked, "key", transport=transport, rate=rate, partitions=partitions),
        responses, wave_keys,
    )
    landed = parse_lookup_responses(spark.read.schema(LOOKUP_SCHEMA).parquet(responses), day)
    result = ingest_stats_job(landed, f"{work_root}/raw")
    result.responses = landed
    return result


def resume_stats_ingest(
    spark: SparkSession,
    pending: DataFrame,
    work_root: str,
    day: dt.date,
    transport: str = "http",
    rate: float = 2.0,
    partitions: int = 8,
) -> IngestResult:
    """Resume a stopped statistics ingest: look up only the ``pending`` keys of ``day`` (see
    ``pending_lookups``), append their responses and successful documents to what the day
    already landed; every other landed file stays as it is."""
    keys = pending.where(F.col("snapshot_date") == F.lit(day)).select("mal_id")
    fetched = lookup_enrich(keys, transport=transport, rate=rate, partitions=partitions)
    responses = f"{work_root}/responses/snapshot_date={day.isoformat()}"
    fetched.write.mode("append").parquet(responses)
    landed = spark.read.schema(LOOKUP_SCHEMA).parquet(responses)
    resumed = landed.join(keys.withColumnRenamed("mal_id", "key"), "key", "left_semi")
    documents = stats_snapshot(parse_lookup_responses(resumed, day))
    return IngestResult(raw_json.write_raw_snapshot(documents, f"{work_root}/raw", append=True))


# ---------------------------------------------------------------------------------------------
# Entry points over a table folder.


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the title snapshot of every day and return the landed rows."""
    work = new_work_dir(spark, "ingest_catalog")
    ingest_catalog_job(read_table(spark, tables_dir, "catalog_pages"), f"{work}/raw", work)
    return raw_json.read_raw_snapshot(spark, f"{work}/raw").select(*TITLE_SNAPSHOT.fieldNames())


def ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the statistics snapshot of every day and return the landed rows."""
    work = new_work_dir(spark, "ingest_stats")
    ingest_stats_job(read_table(spark, tables_dir, "stat_lookups"), f"{work}/raw")
    landed = raw_json.read_raw_snapshot(spark, f"{work}/raw", STATS_SNAPSHOT)
    return landed.select(*STATS_SNAPSHOT.fieldNames())


def recorded_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the recorded answers for every catalogue key; how each key's lookup ended."""
    keys = catalog.snapshot_keys(read_table(spark, tables_dir, "catalog_pages"))
    return finish_lookups(keys, read_table(spark, tables_dir, "stat_lookups"), new_work_dir(spark, "recorded_outcomes"))


def write_raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the title snapshot rows of every day; one report row per written day."""
    work = new_work_dir(spark, "write_raw_snapshot")
    rows = catalog.title_snapshot(read_table(spark, tables_dir, "catalog_pages")).rows
    return raw_json.write_raw_snapshot(rows, f"{work}/raw")


def stage_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the latest day's titles into a new warehouse; returns the appended rows."""
    pages = read_table(spark, tables_dir, "catalog_pages")
    day = catalog.day_of(pages)
    rows = catalog.title_snapshot(pages).rows.where(F.col("snapshot_date") == day)
    wh = Warehouse(spark, new_work_dir(spark, "stage_titles"))
    wh.create()
    stage_titles_job(wh, rows, load_time(day, 4))
    return wh.read(wh_tables.TITLE_STAGING).select(*TITLE_STAGING.fieldNames())


def stage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the latest day's statistics documents into a new warehouse; returns them."""
    lookups = read_table(spark, tables_dir, "stat_lookups")
    day = catalog.day_of(lookups)
    rows = stats_snapshot(lookups).where(F.col("snapshot_date") == day)
    wh = Warehouse(spark, new_work_dir(spark, "stage_stats"))
    wh.create()
    stage_stats_job(wh, rows, load_time(day, 5))
    return wh.read(wh_tables.STAT_STAGING)
