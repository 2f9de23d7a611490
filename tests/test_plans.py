"""Plan checks: the read-only jobs keep the physical plan one would want on large tables."""

import pytest

from snaplake.plans import catalog, warehouse
from tests.oracle import data_dir
from tests.plans import formatted_plan


@pytest.fixture
def large_table_planning(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_day_pairs_are_broadcast_even_without_size_estimates(spark, large_table_planning):
    plan = formatted_plan(catalog.catalog_adds_and_drops(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_title_snapshot_never_reads_long_text(spark):
    plan = formatted_plan(catalog.title_snapshot_rows(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("synopsis" not in line and "url" not in line for line in scans)


def test_promotion_reads_only_history_keys_and_parses_once(spark, large_table_planning):
    from snaplake.operators import warehouse as ops

    root = data_dir("sf0.01")
    staging = spark.read.parquet(f"{root}/stat_staging.parquet")
    history = spark.read.parquet(f"{root}/counter_history.parquet")
    plan = formatted_plan(ops.promote_stats(staging, history).rows)
    assert "LeftAnti" in plan and "partial_min" in plan
    history_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "watching" in line]
    assert history_scan and all("load_date" not in line for line in history_scan)
    assert plan.count("parseJson") == 1


def test_constraint_report_parses_each_document_once(spark, large_table_planning):
    plan = formatted_plan(warehouse.constraint_report(spark, data_dir("sf0.01")))
    assert plan.count("parseJson") == 1


def test_report_lookups_push_their_filters_to_the_scan(spark):
    from snaplake.session import new_work_dir
    from snaplake.sources import warehouse as wh_tables
    from snaplake.sources.warehouse import Warehouse

    wh = Warehouse(spark, new_work_dir(spark, "test-lookup-pushdown"))
    wh.seed(data_dir("sf0.01"), [wh_tables.TITLE_HISTORY, wh_tables.COUNTER_HISTORY, wh_tables.SCORE_HISTORY])
    warehouse.refresh_report(wh)
    by_id = formatted_plan(warehouse.lookup_report(wh))
    by_title = formatted_plan(warehouse.lookup_report(wh, title="x"))
    assert "PushedFilters: [IsNotNull(anime_id), IsNotNull(load_date), EqualTo(anime_id," in by_id
    assert "EqualTo(anime_title,x)" in by_title
