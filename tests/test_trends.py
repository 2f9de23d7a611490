import pytest

from snaplake.plans import trends
from tests.oracle import assert_same, data_dir

CASES = [
    ("audience_growth", trends.audience_growth, trends.AUDIENCE_GROWTH_SQL),
    ("score_histogram_daily", trends.score_histogram_daily, trends.SCORE_HISTOGRAM_DAILY_SQL),
    ("status_transitions", trends.status_transitions, trends.STATUS_TRANSITIONS_SQL),
    ("audience_drops", trends.audience_drops, trends.AUDIENCE_DROPS_SQL),
    ("stale_titles", trends.stale_titles, trends.STALE_TITLES_SQL),
    ("score_history_gaps", trends.score_history_gaps, trends.SCORE_HISTORY_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_trend_jobs_match_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)
