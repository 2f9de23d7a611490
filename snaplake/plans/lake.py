"""Lake jobs: one raw day into the titles, counters and buckets tables.

``build_lake`` stamps all three tables from one run time, writes titles as an upsert on mal_id
within the day's partition and counters and buckets as plain inserts, each write replacing its
whole table, and reports the rows handed to each write (counted while writing, no extra pass).
``lake_titles_all_days`` loads every day in date order in append mode: the real upsert.
``commit_lake_days`` makes each day visible in all three tables at once and keeps earlier versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import catalog, lake
from snaplake.operators.responses import stats_snapshot
from snaplake.plans.catalog import TITLE_SNAPSHOT_SQL
from snaplake.plans.fetch import INGEST_STATS_SQL
from snaplake.schemas import RAW_TITLE_COLUMNS
from snaplake.session import new_work_dir, run_together
from snaplake.sources.commits import CommitLog
from snaplake.sources.lake import write_keyed_table
from snaplake.sources.tables import read_table

_STAMPS = """
       CAST(epoch_ms(CAST(snapshot_date + 1 AS TIMESTAMP)) AS BIGINT) AS update_time,
       year(snapshot_date) || '/' || month(snapshot_date) || '/' || day(snapshot_date) AS partition_path"""

_TITLE_COLUMNS = "mal_id, title, status, rating, score, favorites, airing, aired_from, aired_to"

LAKE_TITLES_SQL = f"""
SELECT {_TITLE_COLUMNS}, {_STAMPS}
FROM ({TITLE_SNAPSHOT_SQL})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM catalog_pages)
QUALIFY row_number() OVER (PARTITION BY mal_id ORDER BY page DESC, pos DESC) = 1"""

LAKE_TITLES_ALL_DAYS_SQL = f"""
SELECT {_TITLE_COLUMNS}, {_STAMPS}
FROM ({TITLE_SNAPSHOT_SQL})
QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id ORDER BY page DESC, pos DESC) = 1"""

LAKE_STATS_SQL = f"""
SELECT mal_id, CAST(watching AS BIGINT) AS watching, CAST(completed AS BIGINT) AS completed,
       CAST(on_hold AS BIGINT) AS on_hold, CAST(dropped AS BIGINT) AS dropped,
       CAST(plan_to_watch AS BIGINT) AS plan_to_watch, CAST(total AS BIGINT) AS total, {_STAMPS}
FROM ({INGEST_STATS_SQL})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stat_lookups)"""

LAKE_SCORES_SQL = f"""
SELECT mal_id, CAST(b.score AS BIGINT) AS score, CAST(b.votes AS BIGINT) AS votes,
       b.percentage AS percentage, {_STAMPS}
FROM (SELECT mal_id, snapshot_date, unnest(scores) AS b FROM ({INGEST_STATS_SQL})
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM stat_lookups))"""

BUILD_LAKE_SQL = f"""
WITH d AS (SELECT max(snapshot_date) AS d FROM catalog_pages),
st AS (SELECT * FROM ({INGEST_STATS_SQL}) WHERE snapshot_date = (SELECT d FROM d))
SELECT 'all_anime' AS table_name, count(*) AS rows_in
FROM ({TITLE_SNAPSHOT_SQL}) WHERE snapshot_date = (SELECT d FROM d)
UNION ALL SELECT 'anime_stats', count(*) FROM st
UNION ALL SELECT 'anime_scores', count(*) FROM (SELECT unnest(scores) FROM st)"""


COMMIT_LAKE_DAYS_SQL = f"""
WITH rows AS (
  SELECT 'all_anime' AS table_name, snapshot_date FROM (SELECT DISTINCT snapshot_date, mal_id FROM ({TITLE_SNAPSHOT_SQL}))
  UNION ALL SELECT 'anime_stats', snapshot_date FROM ({INGEST_STATS_SQL})
  UNION ALL SELECT 'anime_scores', snapshot_date FROM (SELECT snapshot_date, unnest(scores) FROM ({INGEST_STATS_SQL}))
),
days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS version
         FROM (SELECT snapshot_date FROM catalog_pages UNION SELECT snapshot_date FROM stat_lookups)),
added AS (SELECT version, table_name, snapshot_date, count(r.snapshot_date) AS rows_added
          FROM days CROSS JOIN (VALUES ('all_anime'), ('anime_stats'), ('anime_scores')) t(table_name)
          LEFT JOIN rows r USING (snapshot_date, table_name) GROUP BY ALL)
SELECT CAST(version AS INTEGER) AS version, table_name, snapshot_date, rows_added,
       CAST(sum(rows_added) OVER (PARTITION BY table_name ORDER BY version) AS BIGINT) AS rows_total
FROM added"""


def latest_day(df: DataFrame) -> dt.date | None:
    """The latest snapshot day of a table (one scalar)."""
    return df.agg(F.max("snapshot_date")).first()[0]


def build_lake_job(
    pages: DataFrame,
    lookups: DataFrame,
    lake_root: str,
    day: dt.date,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Load ``day`` into the three lake tables under ``lake_root``; rows handed to each write.

    ``run_time`` (UTC) defaults to the next day at 00:00; all three tables get its epoch
    milliseconds as ``update_time``. The three writes are independent and run as concurrent
    jobs; a failed write raises after the others finished.
    """
    if run_time is None:
        run_time = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    millis = F.lit(int(run_time.timestamp() * 1000))
    the_day = F.col("snapshot_date") == F.lit(day)
    titles = lake.stamp(catalog.title_snapshot(pages.where(the_day)).rows, F.col("snapshot_date"), millis)
    stats = stats_snapshot(lookups.where(the_day)).persist()
    try:
        rows_titles, rows_stats, rows_scores = run_together(
            lambda: write_keyed_table(
                titles.select(*lake_title_columns(), "page", "pos"),
                f"{lake_root}/all_anime",
                key=[lake.LAKE_KEY],
                partition=lake.LAKE_PARTITION,
                order=lake.file_order(),
                operation="upsert",
                mode="overwrite",
                helper_columns=["page", "pos"],
            ),
            lambda: write_keyed_table(
                lake.lake_stats(stats, millis), f"{lake_root}/anime_stats", [lake.LAKE_KEY],
                lake.LAKE_PARTITION, F.col(lake.LAKE_PRECOMBINE), operation="insert", mode="overwrite",
            ),
            lambda: write_keyed_table(
                lake.lake_scores(stats, millis), f"{lake_root}/anime_scores", [lake.LAKE_KEY],
                lake.LAKE_PARTITION, F.col(lake.LAKE_PRECOMBINE), operation="insert", mode="overwrite",
            ),
        )
    finally:
        stats.unpersist()
    return pages.sparkSession.createDataFrame(
        [("all_anime", rows_titles), ("anime_stats", rows_stats), ("anime_scores", rows_scores)],
        "table_name string, rows_in bigint",
    )


def lake_title_columns() -> list[str]:
    """Stored columns of the lake titles table."""
    return RAW_TITLE_COLUMNS + [lake.LAKE_PRECOMBINE, lake.LAKE_PARTITION]


def load_titles_by_day(pages: DataFrame, table_path: str, days: list[dt.date]) -> None:
    """Upsert each day's titles into the lake titles table in append mode, in date order; each
    day's run time is the next day at 00:00 UTC."""
    snapshot = catalog.title_snapshot(pages).rows
    for day in sorted(days):
        rows = lake.stamp(
            snapshot.where(F.col("snapshot_date") == F.lit(day)), F.col("snapshot_date"),
            lake.run_millis(F.col("snapshot_date")),
        )
        write_keyed_table(
            rows.select(*lake_title_columns(), "page", "pos"),
            table_path,
            key=[lake.LAKE_KEY],
            partition=lake.LAKE_PARTITION,
            order=lake.file_order(),
            operation="upsert",
            mode="append",
            helper_columns=["page", "pos"],
        )


LAKE_TABLES = ("all_anime", "anime_stats", "anime_scores")


def commit_days_job(pages: DataFrame, lookups: DataFrame, lake_root: str) -> DataFrame:
    """Load every raw day that the lake lacks, in date order, one commit for all three tables.

    Each day's rows are written to folders of their own, and a commit then names all three. If a write
    fails, this raises and readers see nothing of the day; a repeated run goes on with it. Returns one
    row per version and table: the day, the rows it added and the rows that its readers find.
    """
    spark = pages.sparkSession
    log = CommitLog(spark, f"{lake_root}/_commits")
    found = pages.select("snapshot_date").union(lookups.select("snapshot_date")).distinct().collect()
    loaded = log.tables().get("days", [])
    for day in sorted(row.snapshot_date for row in found if str(row.snapshot_date) not in loaded):
        the_day = F.col("snapshot_date") == F.lit(day)
        folder = f"{lake_root}/days/{day}-{uuid.uuid4().hex[:12]}"
        stats = stats_snapshot(lookups.where(the_day)).persist()
        tables = {
            "all_anime": lake.lake_titles(catalog.title_snapshot(pages.where(the_day)).rows),
            "anime_stats": lake.lake_stats(stats),
            "anime_scores": lake.lake_scores(stats),
        }
        try:
            run_together(*[partial(rows.write.parquet, f"{folder}/{name}") for name, rows in tables.items()])
        finally:
            stats.unpersist()
        log.add({name: f"{folder}/{name}" for name in LAKE_TABLES} | {"days": str(day)})
    return lake_versions(spark, lake_root)


def read_lake(spark: SparkSession, lake_root: str, table: str, version: int | None = None) -> DataFrame:
    """A lake table as of a version of the lake, by default the latest one."""
    return spark.read.parquet(*CommitLog(spark, f"{lake_root}/_commits").tables(version)[table])


def lake_versions(spark: SparkSession, lake_root: str) -> DataFrame:
    """What each version of the lake added to each table, and what its readers find there."""
    log = CommitLog(spark, f"{lake_root}/_commits")
    last = log.tables()
    days = F.regexp_extract(F.col("_metadata.file_path"), r"/days/([^/]+)/", 1)
    sizes = {}
    for name in LAKE_TABLES if last else []:
        counts = spark.read.parquet(*last[name]).groupBy(days.alias("folder")).count().collect()
        sizes[name] = {row.folder: row["count"] for row in counts}
    rows = []
    for version in range(1, log.latest() + 1):
        tables = log.tables(version)
        for name in LAKE_TABLES:
            seen = [sizes[name].get(path.split("/")[-2], 0) for path in tables[name]]
            rows.append((version, name, dt.date.fromisoformat(tables["days"][-1]), seen[-1], sum(seen)))
    return spark.createDataFrame(rows, "version int, table_name string, snapshot_date date, rows_added long, rows_total long")


# ---------------------------------------------------------------------------------------------
# Entry points over a table folder.


def lake_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake title rows of the latest day."""
    pages = read_table(spark, tables_dir, "catalog_pages")
    day = latest_day(pages)
    rows = catalog.title_snapshot(pages.where(F.col("snapshot_date") == F.lit(day))).rows
    return lake.lake_titles(rows)


def lake_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake counter rows of the latest day."""
    lookups = read_table(spark, tables_dir, "stat_lookups")
    day = latest_day(lookups)
    return lake.lake_stats(stats_snapshot(lookups.where(F.col("snapshot_date") == F.lit(day))))


def lake_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake bucket rows of the latest day."""
    lookups = read_table(spark, tables_dir, "stat_lookups")
    day = latest_day(lookups)
    return lake.lake_scores(stats_snapshot(lookups.where(F.col("snapshot_date") == F.lit(day))))


def build_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest raw day into the three lake tables; rows handed to each write."""
    pages = read_table(spark, tables_dir, "catalog_pages")
    lookups = read_table(spark, tables_dir, "stat_lookups")
    return build_lake_job(pages, lookups, new_work_dir(spark, "build_lake"), latest_day(pages))


def commit_lake_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all raw days into the lake, one version each; returns the log of versions."""
    pages, lookups = (read_table(spark, tables_dir, name) for name in ("catalog_pages", "stat_lookups"))
    return commit_days_job(pages, lookups, new_work_dir(spark, "commit_lake_days"))


def lake_titles_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day into the lake titles table in append mode; returns the table."""
    pages = read_table(spark, tables_dir, "catalog_pages")
    days = [r[0] for r in pages.select("snapshot_date").distinct().collect()]
    path = f"{new_work_dir(spark, 'lake_titles_all_days')}/all_anime"
    load_titles_by_day(pages, path, days)
    return spark.read.parquet(path).select(*lake_title_columns())
