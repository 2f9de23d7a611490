"""Warehouse jobs: stage, check, promote into history, refresh the report, clear staging.

Job functions take a :class:`~snaplake.sources.warehouse.Warehouse`. Every promotion first writes
its batch of new rows to its own folder, checks the required columns on that batch as a separate
action, appends it to the history table, and writes quarantined rows with their reasons. A rerun
on the same staging adds nothing, since the history table itself is the deduplication state.

The ``(spark, tables_dir)`` entry points copy the folder's staging and history tables into a new
warehouse under the session's checkpoint folder and run the job there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake import schemas
from snaplake.operators import report as report_ops
from snaplake.operators import staged_json
from snaplake.operators import warehouse as ops
from snaplake.operators.history import ConstraintViolation
from snaplake.plans.catalog import LATEST_TITLES_SQL, latest_titles
from snaplake.plans.report import stats_and_scores_sql
from snaplake.session import new_work_dir, run_together
from snaplake.sources import warehouse as wh_tables
from snaplake.sources.tables import read_table
from snaplake.sources.warehouse import Warehouse, register_catalog

# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect), used as independent checks.

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def sql_iso_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_ISO_DATE}') "
        f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def sql_iso_date_ok(col: str) -> str:
    return f"({col} IS NULL OR ({sql_iso_date(col)}) IS NOT NULL)"


_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _sql_int(doc: str, path: str) -> str:
    rounded = f"round(TRY_CAST(json_extract_string({doc}, '{path}') AS DECIMAL(38,18)), 0)"
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN {_NUMBER} "
        f"AND {rounded} BETWEEN -2147483648 AND 2147483647 THEN CAST({rounded} AS INTEGER) END"
    )


def _sql_double(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN {_NUMBER} "
        f"THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END"
    )


_COUNTER_LIST = ", ".join(schemas.COUNTERS)
_PARSED_COUNTERS = (
    "SELECT anime_id, load_date, "
    + ", ".join(
        f"CASE WHEN json_valid(scores) THEN {_sql_int('scores', '$.' + c)} END AS {c}"
        for c in schemas.COUNTERS
    )
    + ", json_valid(scores) IS NOT TRUE AS bad_json FROM stat_staging"
)

PARSE_STAGED_COUNTERS_SQL = f"""
SELECT anime_id, load_date, {_COUNTER_LIST},
       list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in schemas.COUNTERS)}],
                   lambda x: x IS NOT NULL) AS bad
FROM ({_PARSED_COUNTERS})"""

_STAGED_ELEMENTS = """
SELECT anime_id, load_date, unnest(range(len(arr))) AS pos, unnest(arr) AS el
FROM (SELECT anime_id, load_date, CAST(json_extract(scores, '$.scores') AS JSON[]) AS arr
      FROM stat_staging
      WHERE json_valid(scores) AND json_type(scores, '$.scores') = 'ARRAY')"""

EXPLODE_STAGED_SCORES_SQL = f"""
SELECT anime_id, load_date, CAST(pos AS INTEGER) AS pos,
       {_sql_int('el', '$.score')} AS score, {_sql_int('el', '$.votes')} AS votes,
       {_sql_double('el', '$.percentage')} AS percentage
FROM ({_STAGED_ELEMENTS})"""



def _sql_whole(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS INTEGER) END"
    )


_STAGED_OBJECTS = """
SELECT * FROM stat_staging WHERE CASE WHEN json_valid(scores) THEN json_type(scores) = 'OBJECT' END"""

PARSE_JSON_RECORDS_SQL = f"""
SELECT anime_id, load_date, {", ".join(f"{_sql_whole('scores', '$.' + c)} AS {c}" for c in schemas.COUNTERS)},
       CASE WHEN json_type(scores, '$.scores') = 'ARRAY' THEN list_transform(
         CAST(json_extract(scores, '$.scores') AS JSON[]), lambda b: CASE WHEN json_type(b) = 'OBJECT' THEN
           {{'score': {_sql_whole('b', '$.score')}, 'votes': {_sql_whole('b', '$.votes')},
            'percentage': {_sql_double('b', '$.percentage')}}} END) END AS scores
FROM ({_STAGED_OBJECTS})"""

JSON_STRUCTURE_SQL = f"""
WITH found AS (
  SELECT regexp_replace(substr(t.fullkey, 3), '\\[\\d+\\]', '[]', 'g') AS path, t.type AS json
  FROM ({_STAGED_OBJECTS}) s, json_tree(s.scores) t WHERE t.fullkey != '$'
),
kinds AS (
  SELECT path, CASE WHEN json IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bigint' WHEN json = 'DOUBLE' THEN 'double'
                    WHEN json = 'VARCHAR' THEN 'string' WHEN json = 'OBJECT' THEN 'struct'
                    WHEN json != 'NULL' THEN lower(json) END AS kind FROM found
),
listed AS (SELECT path, list_sort(list(DISTINCT kind) FILTER (kind IS NOT NULL)) AS kinds, count(kind) AS filled,
                  count(*) - count(kind) AS nulls FROM kinds GROUP BY path)
SELECT path, CASE WHEN kinds = ['bigint', 'double'] THEN 'double' WHEN len(kinds) > 1 THEN 'string' ELSE kinds[1] END AS type,
       coalesce(len(kinds) > 1 AND kinds != ['bigint', 'double'], false) AS mixed, filled, nulls
FROM listed"""

PARSE_AIRED_DATES_SQL = f"""
SELECT id, load_date, aired_from AS aired_from_text, aired_to AS aired_to_text,
       {sql_iso_date('aired_from')} AS aired_from, {sql_iso_date('aired_to')} AS aired_to,
       {sql_iso_date_ok('aired_from')} AS from_ok, {sql_iso_date_ok('aired_to')} AS to_ok
FROM title_staging"""

_PROMOTE_TITLES = f"""
WITH valid AS (
  SELECT id, title, status, rating, score, CAST(favorites AS BIGINT) AS favorites, load_date,
         airing, {sql_iso_date('aired_from')} AS aired_from, {sql_iso_date('aired_to')} AS aired_to
  FROM title_staging
  WHERE id IS NOT NULL AND title IS NOT NULL AND airing IS NOT NULL
    AND {sql_iso_date_ok('aired_from')} AND {sql_iso_date_ok('aired_to')}
),
first AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY id, title, airing
    ORDER BY load_date NULLS FIRST, status NULLS FIRST, rating NULLS FIRST, score NULLS FIRST,
             favorites NULLS FIRST, aired_from NULLS FIRST, aired_to NULLS FIRST) = 1
)
SELECT id, title, status, rating, score, favorites, load_date, airing, aired_from, aired_to
FROM first f
WHERE NOT EXISTS (SELECT 1 FROM title_history h
                  WHERE h.id = f.id AND h.title = f.title AND h.airing = f.airing)"""

PROMOTE_TITLES_SQL = _PROMOTE_TITLES

_PROMOTE_STATS = f"""
WITH valid AS (
  SELECT * FROM ({_PARSED_COUNTERS})
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in schemas.COUNTERS)}
),
first AS (SELECT anime_id, {_COUNTER_LIST}, min(load_date) AS load_date FROM valid
          GROUP BY anime_id, {_COUNTER_LIST})
SELECT anime_id, {_COUNTER_LIST}, load_date FROM first f
WHERE NOT EXISTS (SELECT 1 FROM counter_history h WHERE h.anime_id = f.anime_id AND
                  {" AND ".join(f"h.{c} = f.{c}" for c in schemas.COUNTERS)})"""

PROMOTE_STATS_SQL = _PROMOTE_STATS

_PROMOTE_SCORES = f"""
WITH valid AS (
  SELECT * FROM ({EXPLODE_STAGED_SCORES_SQL})
  WHERE score IS NOT NULL AND votes IS NOT NULL AND percentage IS NOT NULL
),
first AS (SELECT anime_id, score, votes, percentage, min(load_date) AS load_date FROM valid
          GROUP BY anime_id, score, votes, percentage)
SELECT anime_id, score, votes, percentage, load_date FROM first f
WHERE NOT EXISTS (SELECT 1 FROM score_history h WHERE h.anime_id = f.anime_id
                  AND h.score = f.score AND h.votes = f.votes AND h.percentage = f.percentage)"""

PROMOTE_SCORES_SQL = _PROMOTE_SCORES

LOAD_WAREHOUSE_SQL = f"""
SELECT 'anime_stats' AS table_name, count(*) AS rows_added FROM ({_PROMOTE_STATS})
UNION ALL
SELECT 'anime_scores', count(*) FROM ({_PROMOTE_SCORES})"""

CONSTRAINT_REPORT_SQL = f"""
WITH title_rules AS (
  SELECT unnest(list_filter([
    CASE WHEN id IS NULL THEN 'not_null:id' END,
    CASE WHEN title IS NULL THEN 'not_null:title' END,
    CASE WHEN airing IS NULL THEN 'not_null:airing' END,
    CASE WHEN NOT {sql_iso_date_ok('aired_from')} THEN 'bad_date:aired_from' END,
    CASE WHEN NOT {sql_iso_date_ok('aired_to')} THEN 'bad_date:aired_to' END], lambda x: x IS NOT NULL)) AS rule
  FROM title_staging
),
stat_rules AS (
  SELECT unnest(CASE WHEN bad_json THEN ['bad_json'] ELSE list_filter([
    {", ".join(f"CASE WHEN {c} IS NULL THEN 'bad_value:{c}' END" for c in schemas.COUNTERS)}
  ], lambda x: x IS NOT NULL) END) AS rule
  FROM ({_PARSED_COUNTERS})
),
score_doc_rules AS (
  SELECT CASE WHEN json_valid(scores) IS NOT TRUE THEN 'bad_json' ELSE 'bad_scores' END AS rule
  FROM stat_staging
  WHERE json_valid(scores) IS NOT TRUE OR json_type(scores, '$.scores') IS DISTINCT FROM 'ARRAY'
),
score_element_rules AS (
  SELECT unnest(list_filter([
    CASE WHEN score IS NULL THEN 'bad_value:score' END,
    CASE WHEN votes IS NULL THEN 'bad_value:votes' END,
    CASE WHEN percentage IS NULL THEN 'bad_value:percentage' END], lambda x: x IS NOT NULL)) AS rule
  FROM ({EXPLODE_STAGED_SCORES_SQL})
)
SELECT 'all_anime' AS target, rule, count(*) AS violations FROM title_rules GROUP BY rule
UNION ALL SELECT 'anime_stats', rule, count(*) FROM stat_rules GROUP BY rule
UNION ALL SELECT 'anime_scores', rule, count(*) FROM score_doc_rules GROUP BY rule
UNION ALL SELECT 'anime_scores', rule, count(*) FROM score_element_rules GROUP BY rule"""

CLEAR_STAGING_SQL = """
SELECT 'anime_stage.all_anime' AS table_name, count(*) AS rows_removed FROM title_staging"""


# The report over the histories after one promotion of staging.
WAREHOUSE_REFRESH_SQL = (
    f"WITH th AS (SELECT * FROM title_history UNION ALL SELECT * FROM ({_PROMOTE_TITLES})), "
    f"ch AS (SELECT * FROM counter_history UNION ALL SELECT * FROM ({_PROMOTE_STATS})), "
    f"sh AS (SELECT * FROM score_history UNION ALL SELECT * FROM ({_PROMOTE_SCORES}))"
    + stats_and_scores_sql(score="sh", title="th", counter="ch")
)


# The report before and after one promotion of staging, as row counts.
REFRESH_REPORT_CHANGES_SQL = f"""
WITH old AS ({stats_and_scores_sql()}), new AS ({WAREHOUSE_REFRESH_SQL}),
counted AS (SELECT * EXCLUDE n, sum(n) AS n FROM (SELECT *, -1 AS n FROM old UNION ALL SELECT *, 1 FROM new) GROUP BY ALL)
SELECT CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, * EXCLUDE (n, i)
FROM (SELECT *, unnest(range(CAST(abs(n) AS BIGINT))) AS i FROM counted WHERE n != 0)"""


PURGE_UNSUITABLE_TITLES_SQL = f"WITH gone AS (SELECT DISTINCT mal_id FROM ({LATEST_TITLES_SQL}) WHERE rating = 'Rx - Hentai') " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (g.mal_id IS NOT NULL) AS rows_removed, "
    f"count(DISTINCT g.mal_id) AS titles_removed, count(*) FILTER (g.mal_id IS NULL) AS rows_left "
    f"FROM {rows} t LEFT JOIN gone g ON g.mal_id = t.{key}"
    for name, rows, key in [
        ("anime_stage.all_anime", "title_staging", "id"), ("anime_stage.anime_stats_scores", "stat_staging", "anime_id"),
        ("anime.all_anime", "title_history", "id"), ("anime.anime_stats", "counter_history", "anime_id"),
        ("anime.anime_scores", "score_history", "anime_id"), ("anime.anime_stats_and_scores", f"({stats_and_scores_sql()})", "anime_id"),
    ]
)


# ---------------------------------------------------------------------------------------------
# Jobs on a warehouse.

# Batches of up to so many rows have their ids broadcast.
SMALL_BATCH = 1_000_000


def _promote(
    wh: Warehouse,
    promotion: ops.Promotion,
    target: tuple[str, str],
    required: list[str],
    seen: int,
    strict: bool = False,
) -> DataFrame:
    """Store the new rows (checking them) while failures are held back, then add them to the history,
    less what others added after commit ``seen``. The parsed staging is cached for the two writes.

    Keys are unique by construction (one row per key), so only required columns are checked.
    With ``strict`` a batch holding any failing staging row is refused whole before anything is
    written, as a database constraint would refuse the insert.
    """
    promotion = promotion.persist()
    try:
        if strict and not promotion.quarantined.isEmpty():
            raise ConstraintViolation(f"staging rows fail the rules of {target[0]}.{target[1]}")
        held = promotion.quarantined.withColumn("held_at", F.current_timestamp())
        stored, _ = run_together(
            lambda: wh.store_rows(promotion.rows, target, required),
            lambda: wh.quarantine(held, target),
        )
    finally:
        promotion.unpersist()
    return wh.add_rows(stored, target, seen)


def touched_history(wh: Warehouse, table: tuple[str, str], staged: DataFrame, id_col: str) -> DataFrame:
    """The history rows that can hold keys of staged rows.

    The ids of a small batch are broadcast, so that the history is filtered where it lies and only
    rows of these titles are moved. ``staged`` has up to ``SMALL_BATCH`` rows then, all counted.
    """
    history, own_id = wh.read(table), wh_tables.HISTORY_KEYS[table][0]
    if staged.count() > SMALL_BATCH:
        return history
    return history.join(F.broadcast(staged.select(F.col(id_col).alias(own_id))), own_id, "left_semi")


def promote_titles_job(wh: Warehouse, strict: bool = False, staged: DataFrame | None = None) -> DataFrame:
    """Append unseen (id, title, airing) keys from title staging (or ``staged`` rows of it) to
    title history."""
    seen = wh.commits(wh_tables.TITLE_HISTORY).latest()
    staged = wh.read(wh_tables.TITLE_STAGING) if staged is None else staged
    promotion = ops.promote_titles(staged, touched_history(wh, wh_tables.TITLE_HISTORY, staged, "id"))
    return _promote(wh, promotion, wh_tables.TITLE_HISTORY, schemas.TITLE_HISTORY_REQUIRED, seen, strict)


def promote_stats_job(wh: Warehouse, strict: bool = False) -> DataFrame:
    """Append unseen counter states from statistics staging to counter history."""
    seen = wh.commits(wh_tables.COUNTER_HISTORY).latest()
    staged = wh.read(wh_tables.STAT_STAGING)
    promotion = ops.promote_stats(staged, touched_history(wh, wh_tables.COUNTER_HISTORY, staged, "anime_id"))
    return _promote(wh, promotion, wh_tables.COUNTER_HISTORY, schemas.COUNTER_HISTORY_REQUIRED, seen, strict)


def promote_scores_job(wh: Warehouse, strict: bool = False) -> DataFrame:
    """Append unseen bucket states from statistics staging to score history."""
    seen = wh.commits(wh_tables.SCORE_HISTORY).latest()
    staged = wh.read(wh_tables.STAT_STAGING)
    promotion = ops.promote_scores(staged, touched_history(wh, wh_tables.SCORE_HISTORY, staged, "anime_id"))
    return _promote(wh, promotion, wh_tables.SCORE_HISTORY, schemas.SCORE_HISTORY_REQUIRED, seen, strict)


def load_warehouse_job(wh: Warehouse) -> DataFrame:
    """Promote statistics into counter history, then score history; report rows added."""
    added_stats = promote_stats_job(wh).count()
    added_scores = promote_scores_job(wh).count()
    return wh.spark.createDataFrame(
        [("anime_stats", added_stats), ("anime_scores", added_scores)],
        "table_name string, rows_added bigint",
    )


def refresh_report(wh: Warehouse, grain: str = "entity") -> DataFrame:
    """Recompute the report from the warehouse's history tables and replace the stored report
    (clustered by anime_id and load_date, see :meth:`Warehouse.store_report`)."""
    covered = wh.history_commits()
    fresh = report_ops.stats_and_scores(
        wh.read(wh_tables.SCORE_HISTORY), wh.read(wh_tables.TITLE_HISTORY),
        wh.read(wh_tables.COUNTER_HISTORY), grain,
    )
    return wh.store_report(fresh, covered)


def refresh_changes_job(wh: Warehouse) -> DataFrame:
    """Renew the stored report only for titles whose histories grew since it was stored; returns the
    report rows that this adds and removes.

    Rows of other titles are taken over as they are. A report row that occurs n times more than
    before gives n rows with ``change`` 'added', one that occurs n times less n rows 'removed'.
    Without a stored report, everything counts as added.
    """
    covered, now = wh.covered(), wh.history_commits()
    histories = [wh_tables.SCORE_HISTORY, wh_tables.TITLE_HISTORY, wh_tables.COUNTER_HISTORY]
    if covered is None:
        before = wh.spark.createDataFrame([], schemas.REPORT)
        refresh_report(wh)
        return report_ops.report_changes(before, wh.read(wh_tables.REPORT))
    grown = wh.spark.createDataFrame([], "anime_id long")
    for table in histories:
        folders = wh.commits(table).added("rows", covered[table[1]])
        if folders:
            ids = wh.spark.read.schema(wh_tables.TABLES[table]).parquet(*folders)
            grown = grown.union(ids.select(wh_tables.HISTORY_KEYS[table][0]))
    grown = wh.materialize(grown.distinct(), "grown-titles")
    if grown.isEmpty():
        nothing = wh.spark.createDataFrame([], schemas.REPORT)
        return report_ops.report_changes(nothing, nothing)
    if grown.count() <= SMALL_BATCH:
        grown = F.broadcast(grown)

    def of_grown(rows: DataFrame, id_col: str = "anime_id") -> DataFrame:
        return rows.join(grown.withColumnRenamed("anime_id", id_col), id_col, "left_semi")

    scores, titles, counters = (of_grown(wh.read(table), wh_tables.HISTORY_KEYS[table][0]) for table in histories)
    renewed = wh.materialize(report_ops.stats_and_scores(scores, titles, counters), "renewed-report-rows")
    stored = wh.read(wh_tables.REPORT)
    changes = wh.materialize(report_ops.report_changes(of_grown(stored), renewed), "report-changes")
    wh.store_report(stored.join(grown, "anime_id", "left_anti").unionByName(renewed), now)
    return changes


def clear_staging_job(wh: Warehouse) -> DataFrame:
    """Empty title staging (statistics staging is left alone); report the rows removed."""
    staged = wh.read_files(wh_tables.TITLE_STAGING)
    removed = staged.count()
    wh.clear(wh_tables.TITLE_STAGING, staged)
    return wh.spark.createDataFrame(
        [("anime_stage.all_anime", removed)], "table_name string, rows_removed bigint"
    )


def warehouse_refresh_job(wh: Warehouse) -> DataFrame:
    """Promote titles, counters and buckets (independent tables, run as concurrent jobs), rebuild
    the report, then clear the promoted files of title staging. Rows staged meanwhile stay."""
    staged = wh.read_files(wh_tables.TITLE_STAGING)
    run_together(
        lambda: promote_titles_job(wh, staged=staged.drop("_file")),
        lambda: promote_stats_job(wh),
        lambda: promote_scores_job(wh),
    )
    report = refresh_report(wh)
    wh.clear(wh_tables.TITLE_STAGING, staged)
    return report


def lookup_report(
    wh: Warehouse, anime_id: int | None = None, day: dt.date | None = None, title: str | None = None
) -> DataFrame:
    """Stored report rows for (anime_id, day), or for an exact title.

    Defaults: the smallest anime_id in the report and its load_date, looked up first so that
    every lookup is a literal filter that reaches the Parquet scan (min/max and bloom-filter
    skipping of row groups).
    """
    stored = wh.read(wh_tables.REPORT)
    if title is not None:
        return stored.where(F.col("anime_title") == F.lit(title))
    if anime_id is None:
        first = stored.groupBy().agg(F.min("anime_id").alias("a")).first().a
        if first is None:
            return stored.limit(0)
        anime_id = first
        day = stored.where(F.col("anime_id") == F.lit(first)).agg(F.min("load_date")).first()[0]
    return stored.where(
        (F.col("anime_id") == F.lit(anime_id).cast("long")) & (F.col("load_date") == F.lit(day).cast("date"))
    )


def init_warehouse_job(wh: Warehouse, reset: bool = False, register: bool = True) -> DataFrame:
    """Create the namespaces, tables, comments and the report table; with ``reset`` every table is
    recreated empty. Returns (namespace, table_name, location, columns) per table."""
    wh.create(reset=reset)
    if register:
        register_catalog(wh, reset=reset)
    rows = [
        (db, name, wh.path((db, name)), len(schema.fields))
        for (db, name), schema in wh_tables.TABLES.items()
    ]
    return wh.spark.createDataFrame(rows, "namespace string, table_name string, location string, columns int")


# ---------------------------------------------------------------------------------------------
# Entry points over a table folder.


def _seeded(spark: SparkSession, tables_dir: str, name: str, tables=None) -> Warehouse:
    wh = Warehouse(spark, new_work_dir(spark, name))
    wh.seed(tables_dir, tables)
    return wh


def parse_staged_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six counters of every staged statistics document, with failed names."""
    return ops.parse_staged_counters(read_table(spark, tables_dir, "stat_staging"))


def explode_staged_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bucket element of every staged statistics document."""
    return ops.explode_staged_scores(read_table(spark, tables_dir, "stat_staging"))


def _hold_unreadable(staging: DataFrame, name: str) -> DataFrame:
    """Staged statistics as typed documents; records without a JSON object go to quarantine."""
    records = staged_json.parse_json_records(staging)
    held = records.where(~F.col("readable")).select("anime_id", "load_date", F.lit("no_json_object").alias("reason"))
    Warehouse(staging.sparkSession, new_work_dir(staging.sparkSession, name)).quarantine(held, wh_tables.STAT_STAGING)
    return records.where("readable").drop("readable")


def parse_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged statistics as whole typed documents, unreadable records set aside."""
    return _hold_unreadable(read_table(spark, tables_dir, "stat_staging"), "parse_json_records")


def json_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the staged statistics text holds, path by path, so that drifting types show."""
    staging = read_table(spark, tables_dir, "stat_staging")
    _hold_unreadable(staging, "json_structure")
    return staged_json.json_structure(staging.select("scores"))


def parse_aired_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged aired text converted to dates, with validity flags."""
    return ops.parse_aired_dates(read_table(spark, tables_dir, "title_staging"))


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows that would break a history rule, per target and rule."""
    return ops.constraint_report(
        read_table(spark, tables_dir, "title_staging"), read_table(spark, tables_dir, "stat_staging")
    )


def promote_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows title history gains from title staging."""
    wh = _seeded(spark, tables_dir, "promote_titles", [wh_tables.TITLE_STAGING, wh_tables.TITLE_HISTORY])
    return promote_titles_job(wh)


def promote_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows counter history gains from statistics staging."""
    wh = _seeded(spark, tables_dir, "promote_stats", [wh_tables.STAT_STAGING, wh_tables.COUNTER_HISTORY])
    return promote_stats_job(wh)


def promote_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows score history gains from statistics staging."""
    wh = _seeded(spark, tables_dir, "promote_scores", [wh_tables.STAT_STAGING, wh_tables.SCORE_HISTORY])
    return promote_scores_job(wh)


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote staged statistics into both history tables; rows added per table."""
    wh = _seeded(
        spark, tables_dir, "load_warehouse",
        [wh_tables.STAT_STAGING, wh_tables.COUNTER_HISTORY, wh_tables.SCORE_HISTORY],
    )
    return load_warehouse_job(wh)


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole warehouse run; returns the refreshed report."""
    return warehouse_refresh_job(
        _seeded(spark, tables_dir, "warehouse_refresh", list(wh_tables.SEED_NAMES) + [wh_tables.REPORT])
    )


def clear_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty title staging; returns the rows removed."""
    wh = _seeded(spark, tables_dir, "clear_staging", [wh_tables.TITLE_STAGING, wh_tables.STAT_STAGING])
    return clear_staging_job(wh)


def refresh_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote what is staged, renew the stored report for the titles concerned, and tell what that
    changed in it."""
    wh = _seeded(spark, tables_dir, "refresh_report_changes")
    refresh_report(wh)
    run_together(lambda: promote_titles_job(wh), lambda: promote_stats_job(wh), lambda: promote_scores_job(wh))
    return refresh_changes_job(wh)


def purge_titles_job(wh: Warehouse, latest: DataFrame, ratings: tuple[str, ...] = ("Rx - Hentai",)) -> DataFrame:
    """Remove titles whose latest rating (``latest``: mal_id, rating) is one of ``ratings`` from staging,
    histories and the stored report; rows and titles removed, and rows left, per table.

    The report comes last: a run that stopped halfway is completed by the next.
    """
    ids = wh.materialize(latest.where(F.col("rating").isin(*ratings)).select("mal_id").distinct(), "unsuitable")
    tables = [*wh_tables.SEED_NAMES, wh_tables.REPORT]
    rows = [(".".join(table), *wh.remove_titles(ids, table)) for table in tables]
    return wh.spark.createDataFrame(rows, "table_name string, rows_removed long, titles_removed long, rows_left long")


def purge_unsuitable_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report, then remove titles that the catalogue now rates as unsuitable for work."""
    wh = _seeded(spark, tables_dir, "purge_unsuitable_titles")
    refresh_report(wh)
    return purge_titles_job(wh, latest_titles(spark, tables_dir))


def report_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report from the folder's history tables, then look up its first title and day."""
    wh = _seeded(
        spark, tables_dir, "report_lookup",
        [wh_tables.TITLE_HISTORY, wh_tables.COUNTER_HISTORY, wh_tables.SCORE_HISTORY],
    )
    refresh_report(wh)
    return lookup_report(wh)


def init_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a warehouse from scratch, register it in the catalog, load the folder's staging and
    history tables into it, and list each table with its row count."""
    wh = Warehouse(spark, new_work_dir(spark, "init_warehouse"))
    created = init_warehouse_job(wh, reset=True)
    wh.seed(tables_dir)
    counts = [
        (db, name, wh.read((db, name)).count()) for (db, name) in wh_tables.TABLES
    ]
    rows = spark.createDataFrame(counts, "namespace string, table_name string, rows bigint")
    return created.join(rows, ["namespace", "table_name"])
