import datetime as dt

import pytest

from snaplake.plans import catalog, fetch, streams, warehouse
from tests.oracle import assert_same, data_dir

CASES = [
    ("promote_on_arrival", streams.promote_on_arrival, warehouse.PROMOTE_TITLES_SQL),
    ("promote_stats_on_arrival", streams.promote_stats_on_arrival, warehouse.PROMOTE_STATS_SQL),
    ("stream_lookups_to_counter_history", streams.stream_lookups_to_counter_history, streams.STREAM_LOOKUPS_TO_COUNTER_HISTORY_SQL),
    ("stream_lookups_to_score_history", streams.stream_lookups_to_score_history, streams.STREAM_LOOKUPS_TO_SCORE_HISTORY_SQL),
    ("stream_catalog_snapshot", streams.stream_catalog_snapshot, catalog.TITLE_SNAPSHOT_SQL),
    ("stream_fetch_outcomes", streams.stream_fetch_outcomes, fetch.FETCH_OUTCOME_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_streams_equal_batch(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


def test_restart_and_replay_add_nothing(spark):
    from pyspark.sql import functions as F

    from snaplake.session import new_work_dir
    from snaplake.sources import warehouse as wh_tables
    from snaplake.sources.warehouse import Warehouse
    from snaplake.streaming import history

    root = data_dir("sf0.01")
    work = new_work_dir(spark, "test-stream-restart")
    wh = Warehouse(spark, f"{work}/wh")
    wh.seed(root, [wh_tables.TITLE_HISTORY])
    staging = spark.read.parquet(f"{root}/title_staging.parquet")
    loads = sorted(r[0] for r in staging.select("load_date").distinct().collect())
    # land the first load, drain, then land the second load and drain again from the checkpoint
    staging.where(F.col("load_date") == loads[0]).write.mode("append").parquet(wh.path(wh_tables.TITLE_STAGING))
    history.promote_titles_on_arrival(wh, f"{work}/cp", clear_staging=True)
    after_first = wh.read(wh_tables.TITLE_HISTORY).count()
    history.promote_titles_on_arrival(wh, f"{work}/cp", clear_staging=False)
    assert wh.read(wh_tables.TITLE_HISTORY).count() == after_first
    staging.where(F.col("load_date") != loads[0]).write.mode("append").parquet(wh.path(wh_tables.TITLE_STAGING))
    history.promote_titles_on_arrival(wh, f"{work}/cp", clear_staging=True)
    final = wh.read(wh_tables.TITLE_HISTORY)
    assert final.count() == final.select(*["id", "title", "airing"]).distinct().count()
    expected = spark.read.parquet(f"{root}/title_history.parquet").count() + warehouse.promote_titles(spark, root).count()
    assert final.count() == expected
    assert wh.read(wh_tables.TITLE_STAGING).count() == 0
    # a fresh checkpoint replays every file; the history table absorbs it
    history.promote_titles_on_arrival(wh, f"{work}/cp2", clear_staging=False)
    assert wh.read(wh_tables.TITLE_HISTORY).count() == expected


def test_rows_staged_during_a_refresh_stay_staged(spark):
    from snaplake.session import new_work_dir
    from snaplake.sources import warehouse as wh_tables
    from snaplake.sources.warehouse import Warehouse

    wh = Warehouse(spark, new_work_dir(spark, "test-late-rows"))
    wh.create()
    def stage(title_id):
        row = (title_id, "a title", None, None, 1.0, 1, dt.datetime(2026, 4, 1), True, None, None)
        wh.append(spark.createDataFrame([row], wh_tables.TABLES[wh_tables.TITLE_STAGING]), wh_tables.TITLE_STAGING)

    stage(1)
    read = wh.read_files(wh_tables.TITLE_STAGING)
    stage(2)
    wh.clear(wh_tables.TITLE_STAGING, read)
    assert [r.id for r in wh.read(wh_tables.TITLE_STAGING).collect()] == [2]


def test_a_page_counts_as_answered_even_if_all_its_titles_are_held_back(spark):
    from snaplake.schemas import CATALOG_PAGES
    from snaplake.session import new_work_dir
    from snaplake.streaming import ingest as stream_ingest

    work = new_work_dir(spark, "test-answered")
    answer = """DATE'2026-04-20' AS snapshot_date, 1 AS page, {} AS attempt, 200 AS http_status, timestamp'2026-04-20' AS fetched_at,
        from_json('{{"pagination":null,"data":[{{"mal_id":5,"aired":{}}}]}}', '{}') AS body"""
    shape = f"pagination {CATALOG_PAGES['pagination'].dataType.simpleString()}, data {CATALOG_PAGES['data'].dataType.simpleString()}"
    for attempt, aired in ((1, "null"), (2, '{"from":"2020-01-01"}')):  # made up: only the first lacks dates
        page = spark.sql("SELECT " + answer.format(attempt, aired, shape)).select("*", "body.*").drop("body")
        page.write.mode("append").parquet(f"{work}/in/catalog_pages.parquet")
        stream_ingest.catalog_snapshot_stream(spark, f"{work}/in", f"{work}/raw", f"{work}/held", f"{work}/cp")
    assert spark.read.parquet(f"{work}/held").count() == 1
    assert not spark.read.text(f"{work}/raw", recursiveFileLookup=True).where("length(value) > 2").count()


def test_compacted_outcome_counts_give_the_same_summary(spark):
    from snaplake.session import new_work_dir
    from snaplake.streaming import ingest as stream_ingest

    root = data_dir("sf0.01")
    work = new_work_dir(spark, "test-compact")
    stream_ingest.fetch_outcome_stream(spark, root, f"{work}/state", f"{work}/cp", max_files_per_trigger=1)
    before = sorted(map(tuple, stream_ingest.outcome_summary(spark, f"{work}/state").collect()))
    through = stream_ingest.compact_key_counts(spark, f"{work}/state")
    assert through >= 0
    after = sorted(map(tuple, stream_ingest.outcome_summary(spark, f"{work}/state").collect()))
    assert after == before
    assert_same(stream_ingest.outcome_summary(spark, f"{work}/state"), fetch.FETCH_OUTCOME_COUNTS_SQL, root)


def test_lookup_stream_restart_adds_nothing_twice(spark):
    from pyspark.sql import functions as F

    from snaplake.schemas import COUNTER_HISTORY_KEY
    from snaplake.session import new_work_dir
    from snaplake.sources import warehouse as wh_tables
    from snaplake.sources.warehouse import Warehouse
    from snaplake.streaming import history

    root = data_dir("sf0.01")
    work = new_work_dir(spark, "test-lookup-restart")
    wh = Warehouse(spark, f"{work}/wh")
    wh.seed(root, [wh_tables.COUNTER_HISTORY])
    lookups = spark.read.parquet(f"{root}/stat_lookups.parquet")
    days = sorted(r[0] for r in lookups.select("snapshot_date").distinct().collect())
    landing = f"{work}/landing"
    lookups.where(F.col("snapshot_date") <= days[4]).write.mode("append").parquet(f"{landing}/stat_lookups.parquet")
    history.lookups_to_counter_history(wh, landing, f"{work}/cp")
    first = wh.read(wh_tables.COUNTER_HISTORY).count()
    history.lookups_to_counter_history(wh, landing, f"{work}/cp")
    assert wh.read(wh_tables.COUNTER_HISTORY).count() == first
    lookups.where(F.col("snapshot_date") > days[4]).write.mode("append").parquet(f"{landing}/stat_lookups.parquet")
    history.lookups_to_counter_history(wh, landing, f"{work}/cp")
    final = wh.read(wh_tables.COUNTER_HISTORY)
    assert final.count() == final.select(*COUNTER_HISTORY_KEY).distinct().count()
    expected = spark.read.parquet(f"{root}/counter_history.parquet").count() + streams.stream_lookups_to_counter_history(spark, root).count()
    assert final.count() == expected
