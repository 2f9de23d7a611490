"""Fetch-monitoring jobs over ``catalog_pages`` and ``stat_lookups`` of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.responses import REJECTED
from snaplake.operators import catalog, responses, sketches
from snaplake.session import new_work_dir
from snaplake.sources.tables import read_table

_OUTCOME = "CASE WHEN http_status = 200 THEN 'ok' WHEN http_status = 429 THEN 'retry' ELSE 'rejected' END"

TRIAGE_PAGE_RESPONSES_SQL = f"""
SELECT snapshot_date, page, attempt, http_status, fetched_at, {_OUTCOME} AS outcome,
       CASE WHEN http_status = 200 THEN CAST(len(data) AS INTEGER) END AS n_titles,
       bool_or(http_status = 200) OVER (PARTITION BY snapshot_date, page) AS settled
FROM catalog_pages"""

TRIAGE_LOOKUP_RESPONSES_SQL = f"""
SELECT mal_id, snapshot_date, attempt, http_status, fetched_at, {_OUTCOME} AS outcome,
       CASE WHEN http_status = 200 THEN CAST(len(data.scores) AS INTEGER) END AS n_buckets,
       bool_or(http_status = 200) OVER (PARTITION BY snapshot_date, mal_id) AS settled
FROM stat_lookups"""

FETCH_OUTCOME_COUNTS_SQL = f"""
SELECT source, snapshot_date, outcome, count(*) AS attempts, count(DISTINCT key) AS keys
FROM (
  SELECT 'pages' AS source, snapshot_date, {_OUTCOME} AS outcome, CAST(page AS BIGINT) AS key
  FROM catalog_pages
  UNION ALL
  SELECT 'lookups', snapshot_date, {_OUTCOME}, mal_id FROM stat_lookups
) GROUP BY source, snapshot_date, outcome"""

LATE_FETCH_REPORT_SQL = """
SELECT source, snapshot_date, days_late, count(*) AS responses
FROM (
  SELECT 'pages' AS source, snapshot_date,
         CAST(CAST(timezone('UTC', fetched_at) AS DATE) - snapshot_date AS INTEGER) AS days_late
  FROM catalog_pages WHERE http_status = 200
  UNION ALL
  SELECT 'lookups', snapshot_date,
         CAST(CAST(timezone('UTC', fetched_at) AS DATE) - snapshot_date AS INTEGER)
  FROM stat_lookups WHERE http_status = 200
) WHERE days_late >= 1
GROUP BY source, snapshot_date, days_late"""

INGEST_STATS_SQL = """
SELECT snapshot_date, mal_id, fetched_at, data.watching, data.completed, data.on_hold,
       data.dropped, data.plan_to_watch, data.total, data.scores
FROM (SELECT DISTINCT * FROM stat_lookups WHERE http_status = 200)"""

FLATTEN_STATS_SQL = """
SELECT mal_id, snapshot_date, attempt, fetched_at, data.watching, data.completed, data.on_hold,
       data.dropped, data.plan_to_watch, data.total, data.scores
FROM stat_lookups WHERE http_status = 200"""

CONSOLIDATE_LOOKUPS_SQL = """
WITH best AS (
  SELECT * FROM (SELECT DISTINCT * FROM stat_lookups WHERE http_status = 200)
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id
                             ORDER BY fetched_at DESC, attempt DESC) = 1
),
tries AS (
  SELECT snapshot_date, mal_id, CAST(count(*) AS INTEGER) AS attempts
  FROM stat_lookups GROUP BY snapshot_date, mal_id
)
SELECT b.snapshot_date, b.mal_id, b.fetched_at, t.attempts, b.data.watching, b.data.completed,
       b.data.on_hold, b.data.dropped, b.data.plan_to_watch, b.data.total, b.data.scores
FROM best b JOIN tries t ON t.snapshot_date = b.snapshot_date AND t.mal_id = b.mal_id"""

FREQUENT_LOOKUP_KEYS_SQL = """
WITH per_key AS (SELECT snapshot_date, mal_id, count(*) AS n FROM stat_lookups GROUP BY ALL),
per_day AS (SELECT snapshot_date, count(*) AS n FROM stat_lookups GROUP BY ALL)
SELECT k.snapshot_date, k.mal_id, k.n / d.n AS share
FROM per_key k JOIN per_day d ON d.snapshot_date = k.snapshot_date
WHERE k.n / d.n >= 0.01"""


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_pages")


def _lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_lookups")


def keep_rejected(triaged: DataFrame, path: str) -> DataFrame:
    """Write the rejected responses to their own folder (so failures are reported, not dropped)
    and return every triaged row."""
    triaged.where(F.col("outcome") == REJECTED).write.mode("append").parquet(path)
    return triaged


def triage_page_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page response sorted into ok, retry or rejected; rejected ones also kept apart."""
    triaged = responses.triage_pages(_pages(spark, tables_dir))
    return keep_rejected(triaged, f"{new_work_dir(spark, 'triage_page_responses')}/rejected")


def triage_lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup response sorted into ok, retry or rejected; rejected ones also kept apart."""
    triaged = responses.triage_lookups(_lookups(spark, tables_dir))
    return keep_rejected(triaged, f"{new_work_dir(spark, 'triage_lookup_responses')}/rejected")


def fetch_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and distinct keys per source, day and outcome."""
    return responses.fetch_outcome_counts(_pages(spark, tables_dir), _lookups(spark, tables_dir))


def late_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses that arrived after their snapshot day."""
    return responses.late_fetch_report(_pages(spark, tables_dir), _lookups(spark, tables_dir))


def stats_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw statistics snapshot of every day."""
    return responses.stats_snapshot(_lookups(spark, tables_dir))


def flatten_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful lookups flattened to one wide row each."""
    return responses.flatten_lookups(_lookups(spark, tables_dir))


def consolidate_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One statistics document per key and day, the latest success winning."""
    return responses.consolidate_lookups(_lookups(spark, tables_dir))


def approx_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of audience totals per day."""
    return sketches.approx_total_quantiles(_lookups(spark, tables_dir))


def frequent_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of a day's lookup rows."""
    return sketches.frequent_lookup_keys(_lookups(spark, tables_dir))


def successful_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue as fetched: each day's pages with the response that counts, titles whole."""
    return catalog.final_page_responses(_pages(spark, tables_dir))


def catalogue_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One statistics document per catalogue key and day."""
    keys = catalog.title_snapshot(_pages(spark, tables_dir)).shaped.select("snapshot_date", "mal_id")
    return responses.catalogue_documents(keys, _lookups(spark, tables_dir))


def fetch_rounds(spark: SparkSession, tables_dir: str, max_rounds: int = 5) -> DataFrame:
    """Every requested page and key with its document as JSON, or why it has none after
    ``max_rounds`` rounds of requests."""
    pages, lookups = _pages(spark, tables_dir), _lookups(spark, tables_dir)
    return responses.merge_rounds(
        responses.answers_by_round(pages, "pages", "page", F.to_json(F.struct("pagination", "data")), max_rounds),
        responses.answers_by_round(lookups, "lookups", "mal_id", F.to_json(F.struct("data")), max_rounds),
    )
