"""Jobs give the same results whatever the session time zone."""

import pytest

from snaplake.plans import backfill, fetch, ingest, lake
from tests.oracle import assert_same, data_dir

CASES = [
    (fetch.late_fetch_report, fetch.LATE_FETCH_REPORT_SQL),
    (backfill.backfill_counter_history, backfill.BACKFILL_COUNTER_HISTORY_SQL),
    (lake.build_lake, lake.BUILD_LAKE_SQL),
    (lake.lake_titles, lake.LAKE_TITLES_SQL),
    (ingest.stage_titles, ingest.STAGE_TITLES_SQL),
]


@pytest.fixture
def new_york_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_the_session_time_zone(new_york_session, job, sql):
    root = data_dir("sf0.01")
    assert_same(job(new_york_session, root), sql, root)
