"""Title jobs over a table folder: timelines, premiere seasons and published scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.operators import titles
from snaplake.operators.responses import consolidate_lookups
from snaplake.plans.catalog import LATEST_TITLES_SQL, TITLE_SNAPSHOT_SQL, latest_titles, title_snapshot_rows
from snaplake.plans.fetch import CONSOLIDATE_LOOKUPS_SQL
from snaplake.plans.warehouse import sql_iso_date
from snaplake.sources.tables import read_table

TITLE_TIMELINE_SQL = f"""
WITH daily AS (
  SELECT *, (title, status, rating, airing, aired_from, aired_to) AS details FROM ({TITLE_SNAPSHOT_SQL})
  QUALIFY row_number() OVER (PARTITION BY mal_id, snapshot_date ORDER BY page DESC, pos DESC) = 1
),
changes AS (
  SELECT *, row_number() OVER w = 1 OR details IS DISTINCT FROM lag(details) OVER w AS starts FROM daily
  WINDOW w AS (PARTITION BY mal_id ORDER BY snapshot_date)
),
periods AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mal_id ORDER BY snapshot_date) AS period FROM changes)
SELECT mal_id, any_value(title) AS title, any_value(status) AS status, any_value(rating) AS rating,
       any_value(airing) AS airing, any_value(aired_from) AS aired_from, any_value(aired_to) AS aired_to,
       min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY mal_id ORDER BY period) - 1 AS valid_to,
       CAST(count(*) AS INTEGER) AS days_listed
FROM periods GROUP BY mal_id, period"""

_LATEST_DOCUMENTS = f"""
SELECT * FROM ({CONSOLIDATE_LOOKUPS_SQL})
QUALIFY row_number() OVER (PARTITION BY mal_id ORDER BY snapshot_date DESC) = 1"""

PREMIERE_QUARTERS_SQL = f"""
SELECT CAST(year(premiere) AS INTEGER) AS year, CAST(quarter(premiere) AS INTEGER) AS quarter, count(*) AS titles,
       count(score) AS scored, avg(score) AS mean_score, CAST(sum(coalesce(total, 0)) AS BIGINT) AS audience
FROM (SELECT mal_id, score, {sql_iso_date('aired_from')} AS premiere FROM ({LATEST_TITLES_SQL}))
LEFT JOIN (SELECT mal_id, total FROM ({_LATEST_DOCUMENTS})) USING (mal_id)
GROUP BY 1, 2"""

PUBLISHED_SCORE_CHECK_SQL = f"""
WITH voted AS (
  SELECT mal_id, snapshot_date, CAST(sum(b.votes) AS BIGINT) AS votes,
         sum(CAST(b.score AS BIGINT) * b.votes) / sum(b.votes) AS mean_vote
  FROM (SELECT mal_id, snapshot_date, unnest(scores) AS b FROM ({_LATEST_DOCUMENTS}))
  WHERE b.score IS NOT NULL AND b.votes IS NOT NULL GROUP BY mal_id, snapshot_date HAVING sum(b.votes) > 0
)
SELECT t.mal_id, title, score AS published_score, snapshot_date, votes, mean_vote, score - mean_vote AS difference
FROM ({LATEST_TITLES_SQL}) t JOIN voted v ON t.mal_id = v.mal_id WHERE score IS NOT NULL"""


def title_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods over which each title's catalogue details stayed the same."""
    return titles.title_timeline(title_snapshot_rows(spark, tables_dir))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.latest_documents(consolidate_lookups(read_table(spark, tables_dir, "stat_lookups")))


def premiere_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premiere seasons compared by titles, scores and audience."""
    return titles.premiere_quarters(latest_titles(spark, tables_dir), _documents(spark, tables_dir))


def published_score_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published scores that the votes don't explain stand out by their difference."""
    return titles.published_score_check(latest_titles(spark, tables_dir), _documents(spark, tables_dir))


TITLE_RANKING_SQL = f"""
WITH last AS (SELECT * FROM ({TITLE_SNAPSHOT_SQL})
              QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id ORDER BY page DESC, pos DESC) = 1),
days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before FROM (SELECT DISTINCT snapshot_date FROM last)),
ranked AS (SELECT snapshot_date, mal_id, title, score, rank() OVER (PARTITION BY snapshot_date ORDER BY score DESC) AS rank
           FROM last WHERE score IS NOT NULL AND NOT isnan(score))
SELECT r.snapshot_date, r.mal_id, r.title, r.score, r.rank, p.rank AS previous_rank, p.rank - r.rank AS climbed
FROM ranked r JOIN days d ON d.snapshot_date = r.snapshot_date
LEFT JOIN ranked p ON p.snapshot_date = d.day_before AND p.mal_id IS NOT DISTINCT FROM r.mal_id"""


def title_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scored titles ranked on every day, with their rise or fall since the day before."""
    return titles.rank_titles(title_snapshot_rows(spark, tables_dir))
