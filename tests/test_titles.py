import pytest

from snaplake.operators.staged_json import json_structure, parse_json_records
from snaplake.plans import backfill, ingest, titles, warehouse
from snaplake.schemas import STAT_STAGING
from snaplake.session import new_work_dir
from snaplake.sources.raw_json import write_raw_snapshot
from tests.oracle import assert_same, data_dir

CASES = [
    (titles.title_timeline, titles.TITLE_TIMELINE_SQL),
    (titles.premiere_quarters, titles.PREMIERE_QUARTERS_SQL),
    (titles.published_score_check, titles.PUBLISHED_SCORE_CHECK_SQL),
    (warehouse.parse_json_records, warehouse.PARSE_JSON_RECORDS_SQL),
    (warehouse.json_structure, warehouse.JSON_STRUCTURE_SQL),
    (ingest.recorded_outcomes, ingest.LOOKUP_OUTCOMES_SQL),
    (backfill.catch_up_warehouse, backfill.CATCH_UP_SQL),
    (titles.title_ranking, titles.TITLE_RANKING_SQL),
    (warehouse.purge_unsuitable_titles, warehouse.PURGE_UNSUITABLE_TITLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_its_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_text_that_is_held_back_is_not_counted(spark):
    # Made up: not a number, a repeated member, a list, no JSON, nothing; only the last two are objects.
    texts = ['{"total": NaN}', '{"total": 1, "total": 2}', "[1]", "{", None, '{"total": 3}', '{"total": null, "x": {"y": 1.0}}']
    staging = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], STAT_STAGING)
    assert [r.anime_id for r in parse_json_records(staging).where("readable").collect()] == [5, 6]
    found = {r.path: (r.type, r.filled, r.nulls) for r in json_structure(staging.select("scores")).collect()}
    assert found == {"total": ("bigint", 1, 1), "x": ("struct", 1, 0), "x.y": ("double", 1, 0)}


def test_a_raw_day_is_not_written_in_one_file_per_task(spark):
    rows = spark.range(400).selectExpr("id AS mal_id", "date_add(DATE'2026-04-20', CAST(id % 2 AS int)) AS snapshot_date").repartition(40)
    root = new_work_dir(spark, "test-raw-files")
    write_raw_snapshot(rows, root)
    landed = spark.read.json(root)
    assert landed.count() == 400 and len(landed.inputFiles()) <= 4


def test_purging_again_removes_nothing(spark):
    root = data_dir("sf0.01")
    wh = warehouse._seeded(spark, root, "test-purge")
    warehouse.refresh_report(wh)
    latest = warehouse.latest_titles(spark, root)
    first = warehouse.purge_titles_job(wh, latest, ("R - 17+ (violence & profanity)", "Rx - Hentai")).collect()
    again = warehouse.purge_titles_job(wh, latest, ("R - 17+ (violence & profanity)", "Rx - Hentai")).collect()
    assert min(r.rows_removed for r in first) > 0
    assert [(r.rows_removed, r.rows_left) for r in again] == [(0, r.rows_left) for r in first]
