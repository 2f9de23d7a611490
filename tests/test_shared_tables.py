"""Several writers and readers of the same tables: history commits, the renewed report, lake versions."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaplake import schemas
from snaplake.plans import backfill, lake, trends, warehouse
from snaplake.session import new_work_dir
from snaplake.sources import warehouse as wh_tables
from snaplake.sources.tables import read_table
from snaplake.sources.warehouse import Warehouse
from snaplake.streaming import history
from tests.oracle import assert_same, data_dir


def rows_of(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_changes_and_lake_versions_match_sql(spark, folder):
    root = data_dir(folder)
    assert_same(warehouse.refresh_report_changes(spark, root), warehouse.REFRESH_REPORT_CHANGES_SQL, root)
    assert_same(lake.commit_lake_days(spark, root), lake.COMMIT_LAKE_DAYS_SQL, root)


def made_up_loads(spark, rng, day):
    """Rows for the three histories, made up for the test."""
    when = dt.datetime(2026, 5, day)
    titles = [(i, f"t{rng.randint(0, 2)}", None, None, 1.0, 1, when, rng.random() < 0.5, None, None) for i in range(8)]
    counters = [(i, *[rng.randint(0, 2)] * 6, when) for i in range(8)]
    scores = [(i, rng.randint(1, 10), rng.randint(1, 9), 1.0, when) for i in range(8)]
    for table, rows in zip((wh_tables.TITLE_HISTORY, wh_tables.COUNTER_HISTORY, wh_tables.SCORE_HISTORY), (titles, counters, scores)):
        yield table, spark.createDataFrame(rng.sample(rows, rng.randint(0, 4)), wh_tables.TABLES[table])


def test_a_renewed_report_equals_a_full_refresh_after_any_loads(spark):
    rng = random.Random(6)
    wh = Warehouse(spark, new_work_dir(spark, "test-renewed"))
    wh.create()
    report = Counter()
    for day in range(1, 6):
        for table, rows in made_up_loads(spark, rng, day):
            seen, key = wh.commits(table).latest(), wh_tables.HISTORY_KEYS[table]
            wh.add_rows(wh.store_rows(rows.join(wh.read(table).select(*key), key, "left_anti"), table), table, seen)
        for row in warehouse.refresh_changes_job(wh).collect():
            report[tuple(row)[1:]] += 1 if row.change == "added" else -1
        full = warehouse.report_ops.stats_and_scores(*map(wh.read, (wh_tables.SCORE_HISTORY, wh_tables.TITLE_HISTORY, wh_tables.COUNTER_HISTORY)))
        assert Counter(map(tuple, full.collect())) == Counter(map(tuple, wh.read(wh_tables.REPORT).collect())) == +report
        assert min(report.values(), default=0) >= 0
    assert warehouse.refresh_changes_job(wh).isEmpty()


def test_only_titles_that_grew_are_recomputed(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-grown"))
    wh.create()
    when = dt.datetime(2026, 5, 1)
    for i in (1, 2):
        wh.append(spark.createDataFrame([(i, "t", None, None, 1.0, 1, when, True, None, None)], schemas.TITLE_HISTORY), wh_tables.TITLE_HISTORY)
        wh.append(spark.createDataFrame([(i, 1, 1, 1, 1, 1, 5, when)], schemas.COUNTER_HISTORY), wh_tables.COUNTER_HISTORY)
        wh.append(spark.createDataFrame([(i, 3, 4, 1.0, when)], schemas.SCORE_HISTORY), wh_tables.SCORE_HISTORY)
    # A stored row that no refresh would compute shows whether its title is left alone.
    marked = warehouse.refresh_report(wh).withColumn("anime_title", F.lit("kept"))
    wh.store_report(wh.materialize(marked, "marked"), wh.history_commits())
    wh.append(spark.createDataFrame([(2, 3, 9, 1.0, dt.datetime(2026, 5, 2))], schemas.SCORE_HISTORY), wh_tables.SCORE_HISTORY)
    changes = warehouse.refresh_changes_job(wh)
    assert {(r.change, r.anime_id) for r in changes.collect()} == {("added", 2), ("removed", 2)}
    assert {(r.anime_id, r.anime_title, r["3"]) for r in wh.read(wh_tables.REPORT).collect()} == {(1, "kept", 4), (2, "t", 9)}


def test_a_writer_leaves_out_keys_that_another_stored_first(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-second-writer"))
    wh.create()
    batch = lambda *ids: spark.createDataFrame([(i, 1, 1, 1.0, dt.datetime(2026, 5, i)) for i in ids], schemas.SCORE_HISTORY)
    first, second = (wh.store_rows(batch(*ids), wh_tables.SCORE_HISTORY) for ids in ((1, 2), (2, 3)))
    assert wh.read(wh_tables.SCORE_HISTORY).isEmpty()
    assert wh.add_rows(first, wh_tables.SCORE_HISTORY, 0).count() == 2
    assert [r.anime_id for r in wh.add_rows(second, wh_tables.SCORE_HISTORY, 0).collect()] == [3]
    assert sorted(r.anime_id for r in wh.read(wh_tables.SCORE_HISTORY).collect()) == [1, 2, 3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_side_by_side_writers_store_each_title_version_once(spark, folder):
    root = data_dir(folder)
    wh = Warehouse(spark, new_work_dir(spark, "test-side-by-side"))
    wh.seed(root, [wh_tables.TITLE_STAGING, wh_tables.TITLE_HISTORY])
    pages = read_table(spark, root, "catalog_pages")
    added = backfill.promote_side_by_side_job(pages, wh).collect()
    key = lambda row: (row.id, row.title, row.airing)
    stored = {key(r) for r in spark.read.parquet(f"{root}/title_history.parquet").collect()}
    alone = [warehouse.promote_titles(spark, root).collect(), backfill.backfill_title_history(spark, root).collect()]
    possible = [{key(r): r for r in rows if key(r) not in stored} for rows in alone]
    assert len({key(r) for r in added}) == len(added)
    assert {key(r) for r in added} == possible[0].keys() | possible[1].keys()
    assert all(r in (possible[0].get(key(r)), possible[1].get(key(r))) for r in added)
    size = wh.read(wh_tables.TITLE_HISTORY).count()
    warehouse.promote_titles_job(wh)
    assert wh.read(wh_tables.TITLE_HISTORY).count() == size


def test_a_small_batch_does_not_move_the_history(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-small-batch"))
    wh.seed(data_dir("sf0.01"), [wh_tables.COUNTER_HISTORY])
    staged = spark.createDataFrame([(3,), (None,)], "anime_id long")
    near = warehouse.touched_history(wh, wh_tables.COUNTER_HISTORY, staged, "anime_id")
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_a_day_that_fails_to_load_is_not_visible(spark, monkeypatch):
    root = data_dir("sf0.001")
    pages, lookups = read_table(spark, root, "catalog_pages"), read_table(spark, root, "stat_lookups")
    folder = new_work_dir(spark, "test-lake-days")
    first = min(r.snapshot_date for r in pages.select("snapshot_date").distinct().collect())
    early = lambda df: df.where(F.col("snapshot_date") <= F.lit(first))
    lake.commit_days_job(early(pages), early(lookups), folder)
    before = {name: lake.read_lake(spark, folder, name).count() for name in lake.LAKE_TABLES}
    good = lake.lake.lake_scores
    monkeypatch.setattr(lake.lake, "lake_scores", lambda stats: good(stats).withColumn("votes", F.raise_error(F.lit("halfway")).cast("long")))
    with pytest.raises(Exception, match="halfway"):
        lake.commit_days_job(pages, lookups, folder)
    assert before == {name: lake.read_lake(spark, folder, name).count() for name in lake.LAKE_TABLES}
    monkeypatch.undo()
    assert_same(lake.commit_days_job(pages, lookups, folder), lake.COMMIT_LAKE_DAYS_SQL, root)
    assert before == {name: lake.read_lake(spark, folder, name, 1).count() for name in lake.LAKE_TABLES}


def test_distinct_titles_of_ranges_are_close_and_stay(spark):
    root = data_dir("sf0.01")
    lookups = trends._all_lookups(spark, root)
    answered = {}
    for row in lookups.where("http_status = 200").select("snapshot_date", "mal_id").distinct().collect():
        answered.setdefault(row.snapshot_date, set()).add(row.mal_id)
    days = sorted(answered)
    found = {(r.first_day, r.last_day): r for r in trends.distinct_titles_by_range(spark, root).collect()}
    assert len(found) == len(days) * (len(days) + 1) // 2
    for (first, last), row in found.items():
        between = [day for day in days if first <= day <= last]
        exact = len(set().union(*map(answered.get, between)))
        assert row.runs == len(between) and abs(row.approx_titles - exact) <= 0.05 * exact
    folder = new_work_dir(spark, "test-summaries")
    trends.add_run_summaries(lookups.where(F.col("snapshot_date") < F.lit(days[-1])), folder)
    summaries = trends.add_run_summaries(lookups, folder)
    assert summaries.count() == len(days)
    assert rows_of(trends.sketches.distinct_titles_by_range(summaries)) == Counter(map(str, found.values()))


def test_a_replayed_batch_holds_back_nothing_twice_and_staging_is_cleared_at_the_end(spark, monkeypatch):
    root = data_dir("odd")
    work = new_work_dir(spark, "test-replay")
    wh = Warehouse(spark, f"{work}/wh")
    wh.seed(root, [wh_tables.TITLE_STAGING, wh_tables.TITLE_HISTORY])
    staged = wh.read(wh_tables.TITLE_STAGING).count()
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "add_rows", lambda *args: 1 / 0)  # stops after rows were held back
        with pytest.raises(Exception):
            history.promote_titles_on_arrival(wh, f"{work}/checkpoint")
    held = wh.quarantined(wh_tables.TITLE_HISTORY).count()
    assert held > 0 and wh.read(wh_tables.TITLE_STAGING).count() == staged
    history.promote_titles_on_arrival(wh, f"{work}/checkpoint")
    assert wh.quarantined(wh_tables.TITLE_HISTORY).count() == held
    assert wh.read(wh_tables.TITLE_STAGING).isEmpty()
