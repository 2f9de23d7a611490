import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaplake.plans import backfill, ingest, lake
from snaplake.session import new_work_dir
from snaplake.sources import raw_json
from snaplake.schemas import TITLE_SNAPSHOT
from tests.oracle import assert_same, data_dir

CASES = [
    ("ingest_catalog", ingest.ingest_catalog, ingest.TITLE_SNAPSHOT_SQL),
    ("ingest_stats", ingest.ingest_stats, ingest.INGEST_STATS_SQL),
    ("write_raw_snapshot", ingest.write_raw_snapshot, ingest.WRITE_RAW_SNAPSHOT_SQL),
    ("stage_titles", ingest.stage_titles, ingest.STAGE_TITLES_SQL),
    ("stage_stats", ingest.stage_stats, ingest.STAGE_STATS_SQL),
    ("lake_titles", lake.lake_titles, lake.LAKE_TITLES_SQL),
    ("lake_stats", lake.lake_stats, lake.LAKE_STATS_SQL),
    ("lake_scores", lake.lake_scores, lake.LAKE_SCORES_SQL),
    ("build_lake", lake.build_lake, lake.BUILD_LAKE_SQL),
    ("lake_titles_all_days", lake.lake_titles_all_days, lake.LAKE_TITLES_ALL_DAYS_SQL),
    ("backfill_title_history", backfill.backfill_title_history, backfill.BACKFILL_TITLE_HISTORY_SQL),
    ("backfill_counter_history", backfill.backfill_counter_history, backfill.BACKFILL_COUNTER_HISTORY_SQL),
    ("backfill_score_history", backfill.backfill_score_history, backfill.BACKFILL_SCORE_HISTORY_SQL),
    ("report_from_raw", backfill.report_from_raw, backfill.REPORT_FROM_RAW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_stats_documents_parse_back(spark, folder):
    root = data_dir(folder)
    staged = ingest.stage_stats(spark, root)
    schema = "watching int, completed int, on_hold int, dropped int, plan_to_watch int, total int, scores array<struct<score:int,votes:int,percentage:double>>"
    parsed = staged.select("anime_id", F.from_json("scores", schema).alias("d"), "load_date").select(
        "anime_id", "d.*", "load_date"
    )
    sql = """SELECT mal_id AS anime_id, watching, completed, on_hold, dropped, plan_to_watch, total, scores,
                    CAST(snapshot_date + 1 AS TIMESTAMP) + INTERVAL 5 HOUR AS load_date
             FROM (SELECT DISTINCT * FROM stat_lookups WHERE http_status = 200),
                  LATERAL (SELECT data.watching, data.completed, data.on_hold, data.dropped,
                                  data.plan_to_watch, data.total, data.scores)
             WHERE snapshot_date = (SELECT max(snapshot_date) FROM stat_lookups)"""
    assert_same(parsed, sql, root)


def _day_rows(spark, day, titles):
    # made-up snapshot rows for the test
    rows = [(day, 1, i, 100 + i, t, "Finished Airing", None, None, None, False, None, None)
            for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, TITLE_SNAPSHOT)


def test_raw_snapshot_replaces_only_written_days(spark):
    root = new_work_dir(spark, "test-raw") + "/raw"
    d1, d2 = dt.date(2022, 3, 4), dt.date(2022, 3, 5)
    raw_json.write_raw_snapshot(_day_rows(spark, d1, ["a", "b"]), root)
    raw_json.write_raw_snapshot(_day_rows(spark, d2, ["c"]), root)
    report = raw_json.write_raw_snapshot(_day_rows(spark, d2, ["Ｕnicode ☆ – x ", "e"]), root).collect()
    assert [(r.relpath, r.rows) for r in report] == [("year=2022/month=3/day=5", 2)]
    back = raw_json.read_raw_snapshot(spark, root)
    assert sorted(r.title for r in back.collect()) == ["a", "b", "e", "Ｕnicode ☆ – x "]
    day1 = raw_json.read_snapshot_day(spark, root, d1)
    assert sorted(r.title for r in day1.collect()) == ["a", "b"]
    empty = raw_json.write_raw_snapshot(_day_rows(spark, d1, []), root, days=[d1]).collect()
    assert [(r.relpath, r.rows) for r in empty] == [("year=2022/month=3/day=4", 0)]
    assert raw_json.read_snapshot_day(spark, root, d1).count() == 0
    assert raw_json.read_snapshot_day(spark, root, dt.date(2021, 1, 1)).count() == 0


def test_read_snapshot_day_prunes_partitions(spark):
    from tests.plans import formatted_plan

    root = new_work_dir(spark, "test-prune") + "/raw"
    raw_json.write_raw_snapshot(_day_rows(spark, dt.date(2022, 3, 4), ["a"]), root)
    plan = formatted_plan(raw_json.read_snapshot_day(spark, root, dt.date(2022, 3, 4)))
    assert "PartitionFilters: [isnotnull(year" in plan


def test_lake_upsert_replaces_stored_key_and_keeps_other_days(spark):
    from snaplake.sources.lake import write_keyed_table

    path = new_work_dir(spark, "test-upsert") + "/t"
    schema = "mal_id long, title string, update_time long, partition_path string"
    first = spark.createDataFrame([(1, "a", 1, "2022/3/4"), (1, "b", 2, "2022/3/4"), (2, "x", 1, "2022/3/5")], schema)
    n = write_keyed_table(first, path, ["mal_id"], "partition_path", F.col("update_time"), "upsert", "append")
    assert n == 3
    got = {(r.partition_path, r.mal_id): r.title for r in spark.read.parquet(path).collect()}
    assert got == {("2022/3/4", 1): "b", ("2022/3/5", 2): "x"}
    again = spark.createDataFrame([(1, "c", 3, "2022/3/4"), (3, "y", 3, "2022/3/4")], schema)
    write_keyed_table(again, path, ["mal_id"], "partition_path", F.col("update_time"), "upsert", "append")
    got = {(r.partition_path, r.mal_id): r.title for r in spark.read.parquet(path).collect()}
    assert got == {("2022/3/4", 1): "c", ("2022/3/4", 3): "y", ("2022/3/5", 2): "x"}
    write_keyed_table(again, path, ["mal_id"], "partition_path", F.col("update_time"), "insert", "overwrite")
    assert spark.read.parquet(path).count() == 2


def test_raw_json_writes_nulls_explicitly(spark):
    import glob

    root = new_work_dir(spark, "test-nulls") + "/raw"
    raw_json.write_raw_snapshot(_day_rows(spark, dt.date(2022, 3, 4), ["a"]), root)
    local = root[len("file:"):] if root.startswith("file:") else root
    text = "".join(open(p).read() for p in glob.glob(f"{local}/year=2022/month=3/day=4/*.json"))
    assert '"rating":null' in text and '"aired_to":null' in text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_catalog_holds_back_null_aired_and_reports_failed_pages(spark, folder):
    from snaplake.plans.ingest import ingest_catalog_job
    from snaplake.sources.tables import read_table
    from tests.oracle import duck_rows

    root = data_dir(folder)
    work = new_work_dir(spark, "test-ingest-held")
    result = ingest_catalog_job(read_table(spark, root, "catalog_pages"), f"{work}/raw", work)
    _, held = duck_rows(root, """
        SELECT count(*) FROM (
          SELECT unnest(data) AS t FROM catalog_pages WHERE http_status = 200
          QUALIFY row_number() OVER (PARTITION BY snapshot_date, page ORDER BY attempt, fetched_at) = 1
        ) WHERE t.aired IS NULL""")
    _, failed = duck_rows(root, """
        SELECT count(*) FROM (SELECT snapshot_date, page FROM catalog_pages GROUP BY ALL
                              HAVING NOT bool_or(http_status = 200))""")
    assert spark.read.parquet(result.quarantine_path).count() == held[0][0]
    assert spark.read.parquet(result.rejected_path).count() == failed[0][0]
