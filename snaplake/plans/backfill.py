"""Backfill jobs: rebuild the three history tables, and the report, straight from raw snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import backfill, catalog
from snaplake.operators.report import history_growth
from snaplake.operators.responses import ok_documents
from snaplake.plans.catalog import TITLE_SNAPSHOT_SQL
from snaplake.plans.fetch import INGEST_STATS_SQL
from snaplake.plans.report import stats_and_scores_sql
from snaplake.plans.warehouse import promote_titles_job, refresh_report, sql_iso_date, sql_iso_date_ok
from snaplake.schemas import (
    COUNTER_HISTORY_KEY,
    COUNTER_HISTORY_TABLE,
    SCORE_HISTORY_KEY,
    SCORE_HISTORY_TABLE,
    TITLE_HISTORY_KEY,
    TITLE_HISTORY_TABLE,
)
from snaplake.session import new_work_dir, run_together
from snaplake.sources import warehouse as wh_tables
from snaplake.sources.tables import read_table
from snaplake.sources.warehouse import Warehouse

BACKFILL_TITLE_HISTORY_SQL = f"""
SELECT mal_id AS id, title, status, rating, score, CAST(favorites AS BIGINT) AS favorites,
       CAST(snapshot_date AS TIMESTAMP) AS load_date, airing,
       {sql_iso_date('aired_from')} AS aired_from, {sql_iso_date('aired_to')} AS aired_to
FROM ({TITLE_SNAPSHOT_SQL})
WHERE mal_id IS NOT NULL AND title IS NOT NULL AND airing IS NOT NULL
  AND {sql_iso_date_ok('aired_from')} AND {sql_iso_date_ok('aired_to')}
QUALIFY row_number() OVER (PARTITION BY mal_id, title, airing
                           ORDER BY snapshot_date, page DESC, pos DESC) = 1"""

BACKFILL_COUNTER_HISTORY_SQL = f"""
SELECT mal_id AS anime_id, watching, completed, on_hold, dropped, plan_to_watch, total,
       min(timezone('UTC', fetched_at)) AS load_date
FROM ({INGEST_STATS_SQL})
WHERE watching IS NOT NULL AND completed IS NOT NULL AND on_hold IS NOT NULL
  AND dropped IS NOT NULL AND plan_to_watch IS NOT NULL AND total IS NOT NULL
GROUP BY mal_id, watching, completed, on_hold, dropped, plan_to_watch, total"""

BACKFILL_SCORE_HISTORY_SQL = f"""
SELECT mal_id AS anime_id, b.score AS score, b.votes AS votes, b.percentage AS percentage,
       min(timezone('UTC', fetched_at)) AS load_date
FROM (SELECT mal_id, fetched_at, unnest(scores) AS b FROM ({INGEST_STATS_SQL}))
WHERE b.score IS NOT NULL AND b.votes IS NOT NULL AND b.percentage IS NOT NULL
GROUP BY mal_id, b.score, b.votes, b.percentage"""

REPORT_FROM_RAW_SQL = (
    f"WITH th AS ({BACKFILL_TITLE_HISTORY_SQL}), ch AS ({BACKFILL_COUNTER_HISTORY_SQL}), "
    f"sh AS ({BACKFILL_SCORE_HISTORY_SQL})" + stats_and_scores_sql(score="sh", title="th", counter="ch")
)



def _sql_gained(rebuilt: str, stored: str, key: list[str]) -> str:
    return f"SELECT * FROM ({rebuilt}) n WHERE NOT EXISTS (SELECT 1 FROM {stored} h WHERE {' AND '.join(f'h.{c} = n.{c}' for c in key)})"


CATCH_UP_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(load_date AS DATE) AS load_day, count(*) AS rows_added, count(DISTINCT {key[0]}) AS titles "
    f"FROM ({_sql_gained(rebuilt, stored, key)}) GROUP BY 1, 2"
    for name, rebuilt, stored, key in [
        (TITLE_HISTORY_TABLE, BACKFILL_TITLE_HISTORY_SQL, "title_history", TITLE_HISTORY_KEY),
        (COUNTER_HISTORY_TABLE, BACKFILL_COUNTER_HISTORY_SQL, "counter_history", COUNTER_HISTORY_KEY),
        (SCORE_HISTORY_TABLE, BACKFILL_SCORE_HISTORY_SQL, "score_history", SCORE_HISTORY_KEY),
    ]
)


@dataclass
class RebuiltHistories:
    titles: DataFrame
    counters: DataFrame
    scores: DataFrame


def backfill_histories_job(pages: DataFrame, lookups: DataFrame, wh: Warehouse) -> RebuiltHistories:
    """Rebuild the three history tables of ``wh`` from raw responses (replacing them) and write
    the held-back rows to quarantine. First sightings do not change with copies of a response,
    so the lookups are read without deduplication, each rebuild pruning to the columns it needs;
    the three rebuilds run as concurrent jobs."""
    titles = backfill.backfill_titles(catalog.title_snapshot(pages).rows)
    documents = ok_documents(lookups)

    def rebuild(built: backfill.Backfill, table: tuple[str, str]):
        def run() -> None:
            wh.replace(built.rows, table)
            wh.quarantine(built.quarantined, table)

        return run

    run_together(
        rebuild(titles, wh_tables.TITLE_HISTORY),
        rebuild(backfill.backfill_counters(documents), wh_tables.COUNTER_HISTORY),
        rebuild(backfill.backfill_scores(documents), wh_tables.SCORE_HISTORY),
    )
    return RebuiltHistories(
        wh.read(wh_tables.TITLE_HISTORY), wh.read(wh_tables.COUNTER_HISTORY), wh.read(wh_tables.SCORE_HISTORY)
    )


def gain(wh: Warehouse, built: backfill.Backfill, table: tuple[str, str]) -> DataFrame:
    """Append the rebuilt rows whose keys the history lacks; returns them."""
    seen, key = wh.commits(table).latest(), wh_tables.HISTORY_KEYS[table]
    wh.quarantine(built.quarantined, table)
    return wh.add_rows(wh.store_rows(built.rows.join(wh.read(table).select(*key), key, "left_anti"), table), table, seen)


def catch_up_job(pages: DataFrame, lookups: DataFrame, wh: Warehouse) -> DataFrame:
    """Append to the histories of ``wh`` what the raw responses hold beyond them, and store the
    report anew. Returns rows and titles gained per table and load day.

    Stored rows never change, so a run that stopped between two tables is completed by the next.
    """
    documents = ok_documents(lookups)
    titles = backfill.backfill_titles(catalog.title_snapshot(pages).rows)
    gained = run_together(
        lambda: gain(wh, titles, wh_tables.TITLE_HISTORY),
        lambda: gain(wh, backfill.backfill_counters(documents), wh_tables.COUNTER_HISTORY),
        lambda: gain(wh, backfill.backfill_scores(documents), wh_tables.SCORE_HISTORY),
    )
    refresh_report(wh)
    return history_growth(*gained).withColumnRenamed("rows", "rows_added")


def promote_side_by_side_job(pages: DataFrame, wh: Warehouse) -> DataFrame:
    """Promote staged titles and, at the same time, add the titles of the raw pages to title history.
    Returns all rows that the history gains; no key among them is stored twice."""
    seen = wh.commits(wh_tables.TITLE_HISTORY).latest()
    raw = backfill.backfill_titles(catalog.title_snapshot(pages).rows)
    run_together(lambda: promote_titles_job(wh), lambda: gain(wh, raw, wh_tables.TITLE_HISTORY))
    return wh.spark.read.schema(wh_tables.TABLES[wh_tables.TITLE_HISTORY]).parquet(*wh.commits(wh_tables.TITLE_HISTORY).added("rows", seen))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "catalog_pages"), read_table(spark, tables_dir, "stat_lookups")


def backfill_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title history rebuilt from every raw catalogue day (written to a new warehouse)."""
    pages, _ = _inputs(spark, tables_dir)
    built = backfill.backfill_titles(catalog.title_snapshot(pages).rows)
    wh = Warehouse(spark, new_work_dir(spark, "backfill_title_history"))
    wh.replace(built.rows, wh_tables.TITLE_HISTORY)
    wh.quarantine(built.quarantined, wh_tables.TITLE_HISTORY)
    return wh.read(wh_tables.TITLE_HISTORY)


def backfill_counter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter history rebuilt from every successful lookup (written to a new warehouse)."""
    _, lookups = _inputs(spark, tables_dir)
    built = backfill.backfill_counters(ok_documents(lookups))
    wh = Warehouse(spark, new_work_dir(spark, "backfill_counter_history"))
    wh.replace(built.rows, wh_tables.COUNTER_HISTORY)
    wh.quarantine(built.quarantined, wh_tables.COUNTER_HISTORY)
    return wh.read(wh_tables.COUNTER_HISTORY)


def backfill_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score history rebuilt from every successful lookup (written to a new warehouse)."""
    _, lookups = _inputs(spark, tables_dir)
    built = backfill.backfill_scores(ok_documents(lookups))
    wh = Warehouse(spark, new_work_dir(spark, "backfill_score_history"))
    wh.replace(built.rows, wh_tables.SCORE_HISTORY)
    wh.quarantine(built.quarantined, wh_tables.SCORE_HISTORY)
    return wh.read(wh_tables.SCORE_HISTORY)


def report_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report rebuilt from raw responses: backfill, store, pivot and join."""
    pages, lookups = _inputs(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "report_from_raw"))
    backfill_histories_job(pages, lookups, wh)
    return refresh_report(wh)



def catch_up_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the folder's histories up to date from its raw responses; what each table gained."""
    wh = Warehouse(spark, new_work_dir(spark, "catch_up_warehouse"))
    wh.seed(tables_dir, [wh_tables.TITLE_HISTORY, wh_tables.COUNTER_HISTORY, wh_tables.SCORE_HISTORY])
    return catch_up_job(*_inputs(spark, tables_dir), wh)


def promote_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let the staged titles and the raw pages enter title history at the same time."""
    wh = Warehouse(spark, new_work_dir(spark, "promote_side_by_side"))
    wh.seed(tables_dir, [wh_tables.TITLE_STAGING, wh_tables.TITLE_HISTORY])
    return promote_side_by_side_job(read_table(spark, tables_dir, "catalog_pages"), wh)
