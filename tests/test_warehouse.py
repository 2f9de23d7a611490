import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaplake import schemas
from snaplake.plans import warehouse
from snaplake.session import new_work_dir
from snaplake.sources import warehouse as wh_tables
from snaplake.sources.warehouse import Warehouse
from tests.oracle import data_dir


def test_rerun_adds_nothing_and_staging_is_cleared(spark):
    root = data_dir("sf0.01")
    wh = Warehouse(spark, new_work_dir(spark, "test-refresh"))
    wh.seed(root)
    stat_rows = wh.read(wh_tables.STAT_STAGING).count()
    first = sorted(map(tuple, warehouse.warehouse_refresh_job(wh).collect()), key=str)
    assert wh.read(wh_tables.TITLE_STAGING).count() == 0
    assert wh.read(wh_tables.STAT_STAGING).count() == stat_rows
    sizes = {t: wh.read(t).count() for t in (wh_tables.TITLE_HISTORY, wh_tables.COUNTER_HISTORY, wh_tables.SCORE_HISTORY)}
    second = sorted(map(tuple, warehouse.warehouse_refresh_job(wh).collect()), key=str)
    assert first == second
    assert sizes == {t: wh.read(t).count() for t in sizes}
    again = {r.table_name: r.rows_added for r in warehouse.load_warehouse_job(wh).collect()}
    assert again == {"anime_stats": 0, "anime_scores": 0}


def test_quarantine_keeps_failed_staging_rows(spark):
    root = data_dir("odd")
    wh = Warehouse(spark, new_work_dir(spark, "test-quarantine"))
    wh.seed(root)
    warehouse.promote_titles_job(wh)
    held = wh.quarantined(wh_tables.TITLE_HISTORY)
    assert held.count() > 0
    assert held.where("size(reasons) = 0").count() == 0


def test_report_lookup_by_title_reads_stored_rows(spark):
    root = data_dir("sf0.01")
    wh = Warehouse(spark, new_work_dir(spark, "test-lookup"))
    wh.seed(root)
    stored = warehouse.refresh_report(wh)
    title = stored.orderBy("anime_id").first().anime_title
    got = warehouse.lookup_report(wh, title=title)
    assert got.count() == stored.where(stored.anime_title == title).count() > 0


def test_init_warehouse_registers_tables(spark):
    root = data_dir("sf0.001")
    listing = warehouse.init_warehouse(spark, root)
    assert listing.count() == 6
    assert spark.catalog.tableExists("anime.anime_scores")
    comment = [r for r in spark.sql("DESCRIBE TABLE anime.anime_stats").collect() if r.col_name == "watching"][0]
    assert comment.comment.startswith("List entries")


def test_batch_with_null_in_required_column_is_refused(spark):
    from snaplake.operators.history import ConstraintViolation

    wh = Warehouse(spark, new_work_dir(spark, "test-required"))
    wh.create()
    bad = spark.createDataFrame([(1, None, False), (2, "B", True)], "id long, title string, airing boolean")
    with pytest.raises(ConstraintViolation):
        wh.materialize(bad, "all_anime", ["id", "title", "airing"])
    assert wh.read(wh_tables.TITLE_HISTORY).count() == 0


def test_stored_report_splits_a_hot_title_over_several_files(spark):
    from pyspark.sql import functions as F

    from snaplake import schemas

    wh = Warehouse(spark, new_work_dir(spark, "test-hot-report"))
    # one made-up title fanning out to many report rows on one day
    hot = spark.range(20000).select(
        F.lit(7).cast("long").alias("anime_id"),
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("anime_title"),
        *[F.col("id").cast("int").alias(c) if c == "total" else F.lit(1).alias(c) for c in schemas.COUNTERS],
        *[F.lit(None).cast("int").alias(str(k)) for k in range(1, 11)],
        F.lit("2026-04-20").cast("date").alias("load_date"),
    )
    # partitions stay at their planned size, as they would with data far above the coalescing target
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = wh.store_report(hot)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = stored.select(F.input_file_name()).distinct().count()
    assert stored.count() == 20000 and files > 1


def test_strict_promotion_refuses_a_batch_with_a_failing_row(spark):
    from snaplake.operators.history import ConstraintViolation

    root = data_dir("odd")
    wh = Warehouse(spark, new_work_dir(spark, "test-strict"))
    wh.seed(root, [wh_tables.TITLE_STAGING, wh_tables.TITLE_HISTORY])
    before = wh.read(wh_tables.TITLE_HISTORY).count()
    with pytest.raises(ConstraintViolation):
        warehouse.promote_titles_job(wh, strict=True)
    assert wh.read(wh_tables.TITLE_HISTORY).count() == before


def test_staged_document_without_key_is_held_back(spark):
    from snaplake import schemas
    from snaplake.operators import warehouse as ops

    # made-up staged statistics documents for the test
    doc = '{"watching": 1, "completed": 2, "on_hold": 0, "dropped": 0, "plan_to_watch": 1, "total": 4, "scores": [{"score": 9, "votes": 1, "percentage": 100.0}]}'
    staging = spark.createDataFrame(
        [(None, doc, dt.datetime(2026, 4, 29)), (5, doc, dt.datetime(2026, 4, 29))], schemas.STAT_STAGING
    )
    for promote, history in ((ops.promote_stats, schemas.COUNTER_HISTORY), (ops.promote_scores, schemas.SCORE_HISTORY)):
        promotion = promote(staging, spark.createDataFrame([], history))
        assert [r.anime_id for r in promotion.rows.collect()] == [5]
        held = promotion.quarantined.collect()
        assert len(held) == 1 and "not_null:anime_id" in held[0].reasons


def test_title_lookup_is_exact_about_case_blanks_and_unicode(spark):
    from pyspark.sql import functions as F

    from snaplake import schemas

    wh = Warehouse(spark, new_work_dir(spark, "test-exact-title"))
    # made-up report rows whose titles differ only in case, a trailing blank or a Unicode mark
    titles = ["Gintama", "GINTAMA", "Gintama ", "Gintama☆"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "anime_id long, anime_title string").select(
        "anime_id", "anime_title",
        *[F.lit(1).alias(c) for c in schemas.COUNTERS],
        *[F.lit(None).cast("int").alias(str(k)) for k in range(1, 11)],
        F.lit("2026-04-20").cast("date").alias("load_date"),
    )
    wh.store_report(rows)
    for title in titles:
        got = warehouse.lookup_report(wh, title=title).collect()
        assert [r.anime_title for r in got] == [title]
    assert warehouse.lookup_report(wh, title="gintama").count() == 0


def test_a_refresh_that_fails_leaves_the_stored_report(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-report"))
    wh.create()
    row = spark.range(1).select(*[F.lit(1).cast(f.dataType).alias(f.name) if f.name != "load_date" else F.lit("2026-04-20").cast("date").alias(f.name) for f in schemas.REPORT])
    wh.store_report(row)
    with pytest.raises(Exception, match="halfway"):
        wh.store_report(row.withColumn("anime_title", F.raise_error(F.lit("halfway")).cast("string")))
    assert wh.read(wh_tables.REPORT).count() == 1
    wh.store_report(row.union(row))
    assert wh.read(wh_tables.REPORT).count() == 2
