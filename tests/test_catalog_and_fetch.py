import pytest
from pyspark.sql import functions as F

from snaplake.plans import catalog, fetch
from tests.oracle import assert_same, data_dir, duck_rows
from tests.plans import formatted_plan

CASES = [
    ("ingest_catalog", catalog.title_snapshot_rows, catalog.INGEST_CATALOG_SQL),
    ("select_title_fields", catalog.select_title_fields, catalog.SELECT_TITLE_FIELDS_SQL),
    ("explode_pages", catalog.explode_pages, catalog.EXPLODE_PAGES_SQL),
    ("latest_titles", catalog.latest_titles, catalog.LATEST_TITLES_SQL),
    ("catalog_adds_and_drops", catalog.catalog_adds_and_drops, catalog.CATALOG_ADDS_AND_DROPS_SQL),
    ("duplicate_catalog_entries", catalog.duplicate_catalog_entries, catalog.DUPLICATE_CATALOG_ENTRIES_SQL),
    ("first_n_keys", catalog.first_n_keys, catalog.FIRST_N_KEYS_SQL),
    ("limit_pages", catalog.limit_pages, catalog.LIMIT_PAGES_SQL),
    ("plan_page_requests", catalog.plan_page_requests, catalog.PLAN_PAGE_REQUESTS_SQL),
    ("page_count_check", catalog.page_count_check, catalog.PAGE_COUNT_CHECK_SQL),
    ("pending_lookups", catalog.pending_lookups, catalog.PENDING_LOOKUPS_SQL),
    ("triage_page_responses", fetch.triage_page_responses, fetch.TRIAGE_PAGE_RESPONSES_SQL),
    ("triage_lookup_responses", fetch.triage_lookup_responses, fetch.TRIAGE_LOOKUP_RESPONSES_SQL),
    ("fetch_outcome_counts", fetch.fetch_outcome_counts, fetch.FETCH_OUTCOME_COUNTS_SQL),
    ("late_fetch_report", fetch.late_fetch_report, fetch.LATE_FETCH_REPORT_SQL),
    ("ingest_stats", fetch.stats_snapshot_rows, fetch.INGEST_STATS_SQL),
    ("flatten_stats", fetch.flatten_stats, fetch.FLATTEN_STATS_SQL),
    ("consolidate_lookups", fetch.consolidate_lookups, fetch.CONSOLIDATE_LOOKUPS_SQL),
    ("frequent_lookup_keys", fetch.frequent_lookup_keys, fetch.FREQUENT_LOOKUP_KEYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_jobs_match_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_titles_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact_sql = f"""
    SELECT 'catalog' AS source, snapshot_date, count(DISTINCT mal_id) FROM ({catalog.TITLE_SNAPSHOT_SQL}) GROUP BY ALL
    UNION ALL
    SELECT 'lookups', snapshot_date, count(DISTINCT mal_id) FROM stat_lookups WHERE http_status = 200 GROUP BY ALL"""
    _, rows = duck_rows(root, exact_sql)
    exact = {(s, d): n for s, d, n in rows}
    got = {(r.source, r.snapshot_date.isoformat()): r.approx_titles
           for r in catalog.approx_distinct_titles(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_total_quantiles_rank_bound(spark, folder):
    root = data_dir(folder)
    _, rows = duck_rows(root, """
        SELECT snapshot_date, list(data.total ORDER BY data.total) FROM
        (SELECT DISTINCT * FROM stat_lookups WHERE http_status = 200 AND data.total IS NOT NULL)
        GROUP BY ALL""")
    totals = {d: t for d, t in rows}
    got = fetch.approx_total_quantiles(spark, root).collect()
    assert {r.snapshot_date.isoformat() for r in got} == set(totals)
    for r in got:
        values = totals[r.snapshot_date.isoformat()]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n


def test_flatten_rejects_colliding_names(spark):
    from snaplake.operators.nested import flatten_struct

    df = spark.createDataFrame([((1, (2,)), 3)], "s struct<a_b: int, a: struct<b: int>>, x int")
    with pytest.raises(ValueError):
        flatten_struct(df, "s")
    nested = spark.createDataFrame([((((1,),), [1]),)], "d struct<a: struct<b: struct<c: int>>, x: array<int>>")
    row = flatten_struct(nested, "d").collect()[0]
    assert row.asDict() == {"a_b_c": 1, "x": [1]}


def test_limit_pages_filter_reaches_scan(spark):
    root = data_dir("sf0.01")
    plan = formatted_plan(catalog.limit_pages(spark, root))
    assert "GreaterThanOrEqual(page,1), LessThanOrEqual(page,2)" in plan


def test_first_n_keys_zero_and_prefix(spark):
    root = data_dir("sf0.01")
    assert catalog.first_n_keys(spark, root, n=0).count() == 0
    top = [r.mal_id for r in catalog.first_n_keys(spark, root, n=7).orderBy("rank").collect()]
    full = [r.mal_id for r in catalog.first_n_keys(spark, root, n=30).orderBy("rank").collect()]
    assert top == full[:7]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetch_results_cover_every_day_with_documents(spark, folder):
    root = data_dir(folder)
    rounds = fetch.fetch_rounds(spark, root, max_rounds=3)
    for source, table, key in (("pages", "catalog_pages", "page"), ("lookups", "stat_lookups", "mal_id")):
        answers = {}
        for day, k, attempt, status in spark.read.parquet(f"{root}/{table}.parquet").select("snapshot_date", key, "attempt", "http_status").collect():
            if attempt <= 3:
                answers.setdefault((day, k), []).append((attempt, status))
        found = {(r.snapshot_date, r.key): r for r in rounds.where(F.col("source") == source).collect()}
        assert found.keys() == answers.keys()
        for k, tried in answers.items():
            first = min((attempt for attempt, status in tried if status == 200), default=None)
            assert found[k].round == first and (found[k].document is None) == (first is None)
            assert (found[k].state == "done") == (first is not None)
    documents = fetch.catalogue_documents(spark, root)
    assert documents.groupBy("snapshot_date", "mal_id").count().where("count > 1").isEmpty()
    assert documents.select("snapshot_date").distinct().count() > 1
    assert fetch.successful_pages(spark, root).select("snapshot_date").distinct().count() > 1
