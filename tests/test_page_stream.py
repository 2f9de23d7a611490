import datetime as dt

import pytest

from snaplake.operators.catalog import plan_page_requests
from snaplake.plans import streams
from snaplake.schemas import CATALOG_PAGES
from snaplake.session import new_work_dir
from snaplake.sources.page_stream import PagedCatalogStreamReader
from snaplake.sources.tables import read_table
from snaplake.streaming import pages
from tests.oracle import assert_same, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_planned_page_is_accounted_for(spark, folder):
    root = data_dir(folder)
    assert assert_same(streams.pages_read(spark, root), streams.PAGES_READ_SQL, root)


def test_a_stopped_read_goes_on_at_the_next_page(spark):
    root = data_dir("odd")
    work = new_work_dir(spark, "test-page-stream")
    recorded = read_table(spark, root, "catalog_pages")
    pages.recorded_answers(recorded, streams.DAY_PAGE_URL).write.parquet(f"{work}/recorded")
    plan = plan_page_requests(recorded)
    planned = plan.count()
    size = max(1, planned // 4)

    def read(batches=None):
        pages.read_pages(
            spark, plan, f"{work}/answers", f"{work}/checkpoint", batches, url_template=streams.DAY_PAGE_URL,
            transport=f"replayed:{work}/recorded", rate=0, max_requests=1000, pages_per_batch=size,
        )

    read(batches=1)
    first = spark.read.parquet(f"{work}/answers").select("snapshot_date", "page").distinct().count()
    assert 0 < first < planned
    read(batches=1)
    read()
    read()
    assert_same(pages.page_outcomes(spark, plan, f"{work}/answers"), streams.PAGES_READ_SQL, root)
    landed = pages.landed_pages(spark, f"{work}/answers")
    assert landed.count() == landed.select("snapshot_date", "page").distinct().count()


def test_offsets_count_pages_over_days():
    reader = PagedCatalogStreamReader({"page_counts": '{"2026-04-02": 3, "2026-04-01": 2}', "pages_per_batch": "4", "partitions": "2"})
    assert [reader.planned(n) for n in range(5)] == [
        ("2026-04-01", 1), ("2026-04-01", 2), ("2026-04-02", 1), ("2026-04-02", 2), ("2026-04-02", 3)
    ]
    assert reader.latestOffset() == {"pages": 4}
    assert [(p.first, p.end) for p in reader.partitions({"pages": 0}, {"pages": 4})] == [(0, 2), (2, 4)]
    assert reader.latestOffset() == {"pages": 5}
    assert reader.partitions({"pages": 5}, {"pages": 5}) == []


def test_a_long_plan_takes_larger_batches_instead_of_more():
    options = {"page_counts": '{"2026-04-01": 1000000}', "most_batches": "8", "rate": "0"}
    reader = PagedCatalogStreamReader(options)
    assert reader.latestOffset() == {"pages": 125_000}
    spans = reader.partitions({"pages": 0}, {"pages": 125_000})
    assert [span.first for span in spans] == [0, *(span.end for span in spans[:-1])] and spans[-1].end == 125_000
    assert max(span.end - span.first for span in spans) <= 5000
    # Tasks share the rate, so a paced read has no more of them.
    assert len(PagedCatalogStreamReader({**options, "rate": "2"}).partitions({"pages": 0}, {"pages": 125_000})) == 8


def test_a_plan_far_longer_than_its_answers(spark, tmp_path):
    day, at = dt.date(2026, 4, 1), dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)
    # answers made up for the test
    rows = [(day, 1, 1, 200, at, (60_000, True), []), (day, 2, 1, 429, at, None, None), (day, 2, 1, 429, at, None, None),
            (day, 2, 2, 200, at, (60_000, True), None), (day, 7, 1, 429, at, None, None), (day, 59_999, 1, 500, at, None, None)]
    spark.createDataFrame(rows, CATALOG_PAGES).coalesce(1).write.parquet(f"{tmp_path}/in")
    (part,) = (tmp_path / "in").glob("*.parquet")
    (tmp_path / "tables").mkdir()
    (tmp_path / "tables/catalog_pages.parquet").symlink_to(part)
    result = streams.pages_read(spark, f"{tmp_path}/tables")
    assert assert_same(result, streams.PAGES_READ_SQL, f"{tmp_path}/tables") == 60_000
