"""Catalogue jobs over a table folder holding ``catalog_pages`` (and ``stat_lookups``).

Each ``(spark, tables_dir)`` function reads the tables and returns the result; the ``*_SQL``
constants state the same results in plain SQL over tables of those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.responses import STATUS_OK
from snaplake.operators import catalog, sketches
from snaplake.operators.nested import select_fields
from snaplake.schemas import TITLE_ELEMENT, TITLE_FIELDS
from snaplake.sources.tables import read_table

# The daily title snapshot: the lowest-attempt 200 response per page, one row per element,
# elements with a NULL aired left out.
TITLE_SNAPSHOT_SQL = """
SELECT snapshot_date, page, CAST(pos AS INTEGER) AS pos, t.mal_id, t.title, t.status, t.rating,
       t.score, t.favorites, t.airing, t.aired."from" AS aired_from, t.aired."to" AS aired_to
FROM (
  SELECT snapshot_date, page, unnest(range(len(data))) AS pos, unnest(data) AS t
  FROM (SELECT * FROM catalog_pages WHERE http_status = 200
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, page
                                   ORDER BY attempt, fetched_at) = 1)
) WHERE t.aired IS NOT NULL"""

INGEST_CATALOG_SQL = TITLE_SNAPSHOT_SQL

SELECT_TITLE_FIELDS_SQL = """
SELECT t.mal_id, t.title, t.status, t.rating, t.score, t.favorites, t.airing,
       t.aired."from" AS aired_from, t.aired."to" AS aired_to
FROM (SELECT unnest(data) AS t FROM catalog_pages WHERE http_status = 200)"""

EXPLODE_PAGES_SQL = """
SELECT snapshot_date, page, attempt, fetched_at, CAST(pos AS INTEGER) AS pos, t.mal_id, t.url,
       t.title, t.status, t.rating, t.score, t.favorites, t.airing, t.aired, t.synopsis
FROM (SELECT snapshot_date, page, attempt, fetched_at,
             unnest(range(len(data))) AS pos, unnest(data) AS t
      FROM catalog_pages WHERE http_status = 200)"""

LATEST_TITLES_SQL = f"""
WITH snap AS ({TITLE_SNAPSHOT_SQL}),
last AS (
  SELECT * FROM snap
  QUALIFY row_number() OVER (PARTITION BY mal_id ORDER BY snapshot_date DESC, page DESC, pos DESC) = 1
),
span AS (
  SELECT mal_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
         CAST(count(DISTINCT snapshot_date) AS INTEGER) AS days_seen
  FROM snap GROUP BY mal_id
)
SELECT l.mal_id, l.title, l.status, l.rating, l.score, l.favorites, l.airing, l.aired_from,
       l.aired_to, s.first_seen, s.last_seen, s.days_seen
FROM last l JOIN span s ON s.mal_id = l.mal_id"""

CATALOG_ADDS_AND_DROPS_SQL = f"""
WITH snap AS ({TITLE_SNAPSHOT_SQL}),
present AS (SELECT DISTINCT snapshot_date, mal_id FROM snap),
days AS (
  SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
  FROM (SELECT DISTINCT snapshot_date FROM snap)
)
SELECT days.d AS snapshot_date, days.p AS previous_date, x.mal_id, 'added' AS change
FROM days JOIN present x ON x.snapshot_date = days.d
WHERE days.p IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present y WHERE y.snapshot_date = days.p AND y.mal_id = x.mal_id)
UNION ALL
SELECT days.d, days.p, x.mal_id, 'dropped'
FROM days JOIN present x ON x.snapshot_date = days.p
WHERE NOT EXISTS (SELECT 1 FROM present y WHERE y.snapshot_date = days.d AND y.mal_id = x.mal_id)"""

DUPLICATE_CATALOG_ENTRIES_SQL = f"""
WITH snap AS ({TITLE_SNAPSHOT_SQL})
SELECT snapshot_date, mal_id, CAST(count(*) AS INTEGER) AS copies, min(page) AS first_page,
       max(page) AS last_page,
       count(DISTINCT (title, status, rating, score, favorites, airing, aired_from, aired_to)) = 1
         AS same_values
FROM snap GROUP BY snapshot_date, mal_id HAVING count(*) >= 2"""

FIRST_N_KEYS_SQL = f"""
WITH snap AS ({TITLE_SNAPSHOT_SQL})
SELECT CAST(rank AS INTEGER) AS rank, mal_id FROM (
  SELECT row_number() OVER (ORDER BY page, pos) AS rank, mal_id FROM snap
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM catalog_pages)
) WHERE rank <= 100"""

LIMIT_PAGES_SQL = f"""
WITH snap AS ({TITLE_SNAPSHOT_SQL})
SELECT * FROM snap WHERE page BETWEEN 1 AND 2"""

PLAN_PAGE_REQUESTS_SQL = """
WITH n AS (
  SELECT snapshot_date, pagination.last_visible_page AS n FROM catalog_pages
  WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY fetched_at, page, attempt) = 1
)
SELECT snapshot_date, CAST(p AS INTEGER) AS page,
       printf('https://api.example.net/v4/anime?page=%d&sfw=true', p) AS url
FROM (SELECT snapshot_date, unnest(range(1, n + 1)) AS p FROM n WHERE n >= 1)"""

PAGE_COUNT_CHECK_SQL = """
WITH claimed AS (
  SELECT snapshot_date, max(pagination.last_visible_page) AS claimed FROM catalog_pages
  WHERE http_status = 200 GROUP BY snapshot_date
),
expected AS (
  SELECT snapshot_date, CAST(unnest(range(1, claimed + 1)) AS INTEGER) AS page, claimed
  FROM claimed WHERE claimed >= 1
),
last AS (
  SELECT snapshot_date, page, http_status FROM catalog_pages
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, page
                             ORDER BY attempt DESC, fetched_at DESC) = 1
)
SELECT e.snapshot_date, e.page, e.claimed, l.http_status AS last_status
FROM expected e LEFT JOIN last l ON l.snapshot_date = e.snapshot_date AND l.page = e.page
WHERE NOT EXISTS (SELECT 1 FROM catalog_pages c WHERE c.http_status = 200
                  AND c.snapshot_date = e.snapshot_date AND c.page = e.page)"""

PENDING_LOOKUPS_SQL = """
WITH first AS (
  SELECT * FROM catalog_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, page ORDER BY attempt, fetched_at) = 1
),
keys AS (SELECT DISTINCT snapshot_date, t.mal_id AS mal_id
         FROM (SELECT snapshot_date, unnest(data) AS t FROM first)),
last AS (
  SELECT snapshot_date, mal_id, http_status FROM stat_lookups
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, mal_id
                             ORDER BY fetched_at DESC, attempt DESC, http_status DESC) = 1
)
SELECT k.snapshot_date, k.mal_id, l.http_status AS last_status
FROM keys k LEFT JOIN last l ON l.snapshot_date = k.snapshot_date AND l.mal_id = k.mal_id
WHERE NOT EXISTS (SELECT 1 FROM stat_lookups o WHERE o.http_status = 200
                  AND o.snapshot_date = k.snapshot_date AND o.mal_id = k.mal_id)"""


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_pages")


def title_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily title snapshot of every day (quarantined elements left out)."""
    return catalog.title_snapshot(_pages(spark, tables_dir)).rows


def select_title_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow-listed fields of every element of every successful page (duplicates kept)."""
    pages = _pages(spark, tables_dir).where(F.col("http_status") == STATUS_OK)
    elements = pages.select(F.explode("data").alias("e"))
    fields = TITLE_FIELDS + ["season"]  # a listed field the API does not send is skipped
    return elements.select(*select_fields(F.col("e"), TITLE_ELEMENT, fields))


def explode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every successful page with its position, all fields kept."""
    pages = _pages(spark, tables_dir).where(F.col("http_status") == STATUS_OK)
    elements = catalog.page_elements(pages, ["snapshot_date", "page", "attempt", "fetched_at"])
    return elements.select(
        "snapshot_date", "page", "attempt", "fetched_at", "pos", *[f"e.{f.name}" for f in TITLE_ELEMENT.fields]
    )


def latest_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's most recent snapshot record with its first and last listing days."""
    return catalog.latest_titles(title_snapshot_rows(spark, tables_dir))


def catalog_adds_and_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that joined or left the catalogue between consecutive snapshot days."""
    return catalog.catalog_adds_and_drops(title_snapshot_rows(spark, tables_dir))


def duplicate_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles listed more than once in a day's catalogue."""
    return catalog.duplicate_catalog_entries(title_snapshot_rows(spark, tables_dir))


def first_n_keys(spark: SparkSession, tables_dir: str, day=None, n: int = 100) -> DataFrame:
    """The first n keys of a day's snapshot (default: the latest day) in file order."""
    pages = _pages(spark, tables_dir)
    rows = catalog.title_snapshot(pages).rows
    return catalog.first_n_keys(rows, catalog.day_of(pages, day), n)


def limit_pages(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Snapshot rows of pages 1..n only; later pages are never read."""
    return catalog.title_snapshot(catalog.limit_pages(_pages(spark, tables_dir), n)).rows


def plan_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request URL per page 1..N for each day."""
    return catalog.plan_page_requests(_pages(spark, tables_dir))


def page_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages within the claimed page count that never succeeded."""
    return catalog.page_count_check(_pages(spark, tables_dir))


def pending_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot keys of each day still lacking a successful statistics lookup."""
    return catalog.pending_lookups(
        _pages(spark, tables_dir), read_table(spark, tables_dir, "stat_lookups")
    )


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per day in the catalogue and in successful lookups."""
    return sketches.approx_distinct_titles(
        title_snapshot_rows(spark, tables_dir), read_table(spark, tables_dir, "stat_lookups")
    )
