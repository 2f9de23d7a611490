"""Trend jobs over a table folder: audience growth, daily score histogram, status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators import catalog, sketches, trends
from snaplake.operators.responses import consolidate_lookups
from snaplake.plans.catalog import TITLE_SNAPSHOT_SQL
from snaplake.plans.fetch import CONSOLIDATE_LOOKUPS_SQL
from snaplake.session import new_work_dir, path_exists
from snaplake.sources.tables import read_table

AUDIENCE_GROWTH_SQL = f"""
SELECT mal_id, snapshot_date, total,
       lag(snapshot_date) OVER w AS previous_date, lag(total) OVER w AS previous_total,
       total - lag(total) OVER w AS change
FROM ({CONSOLIDATE_LOOKUPS_SQL})
WINDOW w AS (PARTITION BY mal_id ORDER BY snapshot_date)"""

SCORE_HISTOGRAM_DAILY_SQL = f"""
SELECT snapshot_date, b.score AS score, count(DISTINCT mal_id) AS titles,
       sum(CAST(b.votes AS BIGINT)) AS votes
FROM (SELECT snapshot_date, mal_id, unnest(scores) AS b FROM ({CONSOLIDATE_LOOKUPS_SQL}))
WHERE b.score IS NOT NULL
GROUP BY snapshot_date, b.score"""

STATUS_TRANSITIONS_SQL = f"""
WITH per_day AS (
  SELECT snapshot_date, mal_id, status FROM ({TITLE_SNAPSHOT_SQL})
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id ORDER BY page DESC, pos DESC) = 1
),
days AS (
  SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
  FROM (SELECT DISTINCT snapshot_date FROM per_day)
)
SELECT days.d AS snapshot_date, days.p AS previous_date, n.mal_id,
       o.status AS previous_status, n.status AS status
FROM days
JOIN per_day n ON n.snapshot_date = days.d
JOIN per_day o ON o.snapshot_date = days.p AND o.mal_id = n.mal_id
WHERE n.status IS DISTINCT FROM o.status"""


SCORE_HISTORY_GAPS_SQL = """
SELECT anime_id, score, previous_load_date, previous_votes, load_date, votes FROM (
  SELECT anime_id, score, votes, load_date,
         lag(votes) OVER w AS previous_votes, lag(load_date) OVER w AS previous_load_date
  FROM score_history
  WINDOW w AS (PARTITION BY anime_id, score ORDER BY load_date ASC NULLS LAST, votes, percentage)
) WHERE votes < previous_votes"""


def score_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket states whose votes fell below the bucket's previous state."""
    return trends.score_history_gaps(read_table(spark, tables_dir, "score_history"))


def audience_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each title's total audience."""
    return trends.audience_growth(consolidate_lookups(read_table(spark, tables_dir, "stat_lookups")))


def score_histogram_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue-wide votes per score bucket and day."""
    return trends.score_histogram_daily(consolidate_lookups(read_table(spark, tables_dir, "stat_lookups")))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose airing status changed between consecutive snapshot days."""
    pages = read_table(spark, tables_dir, "catalog_pages")
    return trends.status_transitions(catalog.title_snapshot(pages).rows)


AUDIENCE_DROPS_SQL = """
SELECT snapshot_date, mal_id, previous_date, total, previous_total, CAST(previous_total AS BIGINT) - total AS fall
FROM (SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(total) OVER w AS previous_total
      FROM (SELECT mal_id, snapshot_date, data.total AS total
            FROM (SELECT * FROM stat_lookups UNION ALL SELECT * FROM stat_rechecks) WHERE http_status = 200
            QUALIFY row_number() OVER (PARTITION BY mal_id, snapshot_date
                                       ORDER BY fetched_at DESC, attempt DESC, data.total DESC NULLS LAST) = 1)
      WHERE total IS NOT NULL
      WINDOW w AS (PARTITION BY mal_id ORDER BY snapshot_date))
WHERE total < previous_total"""

STALE_TITLES_SQL = """
WITH lookups AS (SELECT mal_id, snapshot_date, http_status FROM stat_lookups
                 UNION ALL SELECT mal_id, snapshot_date, http_status FROM stat_rechecks),
latest AS (SELECT max(d) AS d FROM (SELECT max(snapshot_date) AS d FROM lookups
                                    UNION ALL SELECT max(snapshot_date) FROM catalog_pages)),
first AS (SELECT * FROM catalog_pages WHERE http_status = 200
          QUALIFY row_number() OVER (PARTITION BY snapshot_date, page ORDER BY attempt, fetched_at) = 1),
listed AS (SELECT t.mal_id AS mal_id, max(snapshot_date) AS last_listed
           FROM (SELECT snapshot_date, unnest(data) AS t FROM first) GROUP BY t.mal_id),
answered AS (SELECT mal_id, max(snapshot_date) AS last_success FROM lookups WHERE http_status = 200 GROUP BY mal_id)
SELECT mal_id, last_listed, last_success, CAST((SELECT d FROM latest) - last_success AS INTEGER) AS days_old
FROM listed LEFT JOIN answered USING (mal_id)
WHERE last_success IS NULL OR (SELECT d FROM latest) - last_success > 7"""


def _all_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_lookups").unionByName(read_table(spark, tables_dir, "stat_rechecks"))


def audience_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose total audience fell, to spot purges at the source and corrupted counters."""
    return trends.audience_drops(_all_lookups(spark, tables_dir))


def stale_titles(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Listed titles whose statistics are older than ``days`` days, to be looked up again first."""
    pages, lookups = read_table(spark, tables_dir, "catalog_pages"), _all_lookups(spark, tables_dir)
    seen = pages.select("snapshot_date").union(lookups.select("snapshot_date"))
    return trends.stale_titles(catalog.snapshot_keys(pages), lookups, catalog.day_of(seen), days)


def add_run_summaries(lookups: DataFrame, folder: str) -> DataFrame:
    """Store a summary of each run that ``folder`` lacks; returns all summaries."""
    spark = lookups.sparkSession
    summaries = sketches.run_summaries(lookups)
    if path_exists(spark, folder):
        stored = [row.snapshot_date for row in spark.read.parquet(folder).select("snapshot_date").collect()]
        summaries = sketches.run_summaries(lookups.where(~F.col("snapshot_date").isin(stored)))
    summaries.coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def distinct_titles_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many titles were answered over any range of statistics runs, from stored summaries."""
    summaries = add_run_summaries(_all_lookups(spark, tables_dir), new_work_dir(spark, "run-summaries"))
    return sketches.distinct_titles_by_range(summaries)
