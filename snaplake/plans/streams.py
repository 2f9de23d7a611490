"""Streaming jobs over a table folder, each run until everything available is processed.

The entry points read the folder's history tables in place, stream its input tables into a new
warehouse under the session's checkpoint folder, and return the rows the stream added (or landed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake import schemas
from snaplake.plans.backfill import BACKFILL_COUNTER_HISTORY_SQL, BACKFILL_SCORE_HISTORY_SQL
from snaplake.operators.catalog import plan_page_requests
from snaplake.plans.catalog import PLAN_PAGE_REQUESTS_SQL
from snaplake.session import new_work_dir
from snaplake.sources import warehouse as wh_tables
from snaplake.sources.tables import read_table
from snaplake.sources.warehouse import Warehouse
from snaplake.streaming import deadlines, history, ingest, pages

STREAM_LOOKUPS_TO_COUNTER_HISTORY_SQL = f"""
SELECT * FROM ({BACKFILL_COUNTER_HISTORY_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM counter_history h WHERE h.anime_id = b.anime_id
  AND h.watching = b.watching AND h.completed = b.completed AND h.on_hold = b.on_hold
  AND h.dropped = b.dropped AND h.plan_to_watch = b.plan_to_watch AND h.total = b.total)"""

STREAM_LOOKUPS_TO_SCORE_HISTORY_SQL = f"""
SELECT * FROM ({BACKFILL_SCORE_HISTORY_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM score_history h WHERE h.anime_id = b.anime_id
  AND h.score = b.score AND h.votes = b.votes AND h.percentage = b.percentage)"""

LOOKUP_DEADLINES_SQL = """
WITH asked AS (
  SELECT snapshot_date, mal_id, min(fetched_at) AS asked_at FROM stat_lookups GROUP BY ALL
),
ended AS (
  SELECT a.snapshot_date, a.mal_id, a.asked_at,
         min(CASE WHEN l.http_status = 200 AND l.fetched_at <= a.asked_at + INTERVAL 12 HOUR
                  THEN l.fetched_at END) AS answered_at
  FROM asked a JOIN stat_lookups l ON l.snapshot_date = a.snapshot_date AND l.mal_id = a.mal_id
  GROUP BY ALL
),
earlier AS (
  SELECT l.* FROM stat_lookups l JOIN ended e ON l.snapshot_date = e.snapshot_date AND l.mal_id = e.mal_id
  WHERE l.fetched_at < coalesce(e.answered_at, e.asked_at + INTERVAL 12 HOUR)
),
failures AS (SELECT snapshot_date, mal_id, count(*) AS n FROM earlier GROUP BY ALL),
latest AS (
  SELECT snapshot_date, mal_id, http_status FROM earlier
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id
                             ORDER BY fetched_at DESC, attempt DESC, http_status DESC) = 1
)
SELECT e.snapshot_date, e.mal_id, e.asked_at,
       CASE WHEN e.answered_at IS NULL THEN 'given_up' ELSE 'answered' END AS outcome,
       coalesce(e.answered_at, e.asked_at + INTERVAL 12 HOUR) AS settled_at,
       coalesce(f.n, 0) AS failures,
       CASE WHEN e.answered_at IS NULL THEN l.http_status ELSE 200 END AS last_status
FROM ended e
LEFT JOIN failures f ON f.snapshot_date = e.snapshot_date AND f.mal_id = e.mal_id
LEFT JOIN latest l ON l.snapshot_date = e.snapshot_date AND l.mal_id = e.mal_id"""


PAGES_READ_SQL = f"""
WITH plan AS ({PLAN_PAGE_REQUESTS_SQL}),
answers AS (
  SELECT snapshot_date, page, http_status, data,
         row_number() OVER (PARTITION BY snapshot_date, page ORDER BY attempt, fetched_at) AS n
  FROM (SELECT DISTINCT * FROM catalog_pages)
),
first_ok AS (
  SELECT snapshot_date, page, n, coalesce(len(data), 0) AS titles FROM answers WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, page ORDER BY n) = 1
),
last AS (
  SELECT snapshot_date, page, n, http_status FROM answers
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, page ORDER BY n DESC) = 1
)
SELECT p.snapshot_date, p.page,
       CASE WHEN f.n IS NOT NULL THEN 'landed' WHEN l.http_status <> 429 THEN 'failed'
            ELSE 'unfinished' END AS outcome,
       CAST(coalesce(f.n, l.n, 0) AS INTEGER) AS requests, CAST(f.titles AS INTEGER) AS titles
FROM plan p
LEFT JOIN first_ok f ON f.snapshot_date = p.snapshot_date AND f.page = p.page
LEFT JOIN last l ON l.snapshot_date = p.snapshot_date AND l.page = p.page"""

# The day stands first, so that a day's pages stay together in a table sorted by URL.
DAY_PAGE_URL = "https://api.example.net/v4/anime?day={day}&sfw=true&page=%d"
ROW_GROUP_BYTES = 8 << 20


def _added(wh: Warehouse, spark: SparkSession, tables_dir: str, table, name: str, key) -> DataFrame:
    before = read_table(spark, tables_dir, name).select(*key)
    after = wh.read(table)
    return after.join(before, key, "left_anti").select(*after.columns)


def promote_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream title staging into title history; rows added."""
    work = new_work_dir(spark, "promote_on_arrival")
    wh = Warehouse(spark, f"{work}/warehouse")
    wh.seed(tables_dir, [wh_tables.TITLE_STAGING, wh_tables.TITLE_HISTORY])
    history.promote_titles_on_arrival(wh, f"{work}/checkpoint")
    return _added(wh, spark, tables_dir, wh_tables.TITLE_HISTORY, "title_history", schemas.TITLE_HISTORY_KEY)


def promote_stats_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream statistics staging into counter history; rows added."""
    work = new_work_dir(spark, "promote_stats_on_arrival")
    wh = Warehouse(spark, f"{work}/warehouse")
    wh.seed(tables_dir, [wh_tables.STAT_STAGING, wh_tables.COUNTER_HISTORY])
    history.promote_stats_on_arrival(wh, f"{work}/checkpoint")
    return _added(wh, spark, tables_dir, wh_tables.COUNTER_HISTORY, "counter_history", schemas.COUNTER_HISTORY_KEY)


def stream_lookups_to_counter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream statistics responses into counter history; rows added."""
    work = new_work_dir(spark, "stream_lookups_to_counter_history")
    wh = Warehouse(spark, f"{work}/warehouse")
    wh.seed(tables_dir, [wh_tables.COUNTER_HISTORY])
    history.lookups_to_counter_history(wh, tables_dir, f"{work}/checkpoint")
    return _added(wh, spark, tables_dir, wh_tables.COUNTER_HISTORY, "counter_history", schemas.COUNTER_HISTORY_KEY)


def stream_lookups_to_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream statistics responses into score history; rows added."""
    work = new_work_dir(spark, "stream_lookups_to_score_history")
    wh = Warehouse(spark, f"{work}/warehouse")
    wh.seed(tables_dir, [wh_tables.SCORE_HISTORY])
    history.lookups_to_score_history(wh, tables_dir, f"{work}/checkpoint")
    return _added(wh, spark, tables_dir, wh_tables.SCORE_HISTORY, "score_history", schemas.SCORE_HISTORY_KEY)


def stream_catalog_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream page responses into the raw title snapshot; the landed rows."""
    work = new_work_dir(spark, "stream_catalog_snapshot")
    ingest.catalog_snapshot_stream(
        spark, tables_dir, f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint"
    )
    return ingest.landed_snapshot(spark, f"{work}/raw")


def stream_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream page and lookup responses into running outcome counts; the final counts."""
    work = new_work_dir(spark, "stream_fetch_outcomes")
    ingest.fetch_outcome_stream(spark, tables_dir, f"{work}/key_counts", f"{work}/checkpoint")
    return ingest.outcome_summary(spark, f"{work}/key_counts")


def lookup_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream statistics responses and follow each requested title until it is answered or its
    twelve hours are over; how every key ended."""
    work = new_work_dir(spark, "lookup_deadlines")
    deadlines.follow_lookups(spark, tables_dir, f"{work}/reports", f"{work}/checkpoint")
    return deadlines.key_outcomes(spark, f"{work}/reports", ended=True)


def pages_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the recorded page answers as a stream of pages; how each planned page ended."""
    work = new_work_dir(spark, "pages_read")
    recorded = read_table(spark, tables_dir, "catalog_pages")
    answers = pages.recorded_answers(recorded, DAY_PAGE_URL)
    answers.write.option("parquet.block.size", str(ROW_GROUP_BYTES)).parquet(f"{work}/recorded")
    plan = plan_page_requests(recorded)
    # Recorded answers end by themselves and need no pacing.
    pages.read_pages(
        spark, plan, f"{work}/answers", f"{work}/checkpoint", url_template=DAY_PAGE_URL,
        transport=f"replayed:{work}/recorded", rate=0, max_requests=2**31, most_batches=8,
    )
    return pages.page_outcomes(spark, plan, f"{work}/answers")
