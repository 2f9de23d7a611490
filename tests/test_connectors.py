import json

import pytest

from snaplake.plans import ingest
from snaplake.session import new_work_dir
from snaplake.sources import lookup, paged
from snaplake.sources.transports import HttpTransport, RecordedTransport

PAGE_URL = "https://api.example.net/v4/anime?page=%d&sfw=true"
STATS_URL = "https://api.example.net/v4/anime/%d/statistics"


def _page_body(last, ids):
    # made-up catalogue page for the test
    return json.dumps({
        "pagination": {"last_visible_page": last, "has_next_page": True},
        "data": [{"mal_id": i, "title": f"Title {i}", "airing": False,
                  "aired": {"from": "1998-04-03T00:00:00+00:00", "to": None}}
                 for i in ids],
    })


@pytest.fixture(scope="module")
def recorded_pages(spark):
    rows = [
        (PAGE_URL % 1, 1, 429, None),
        (PAGE_URL % 1, 2, 200, _page_body(3, [1, 2])),
        (PAGE_URL % 2, 1, 200, _page_body(3, [3])),
        (PAGE_URL % 3, 1, 500, None),
    ]
    path = new_work_dir(spark, "test-recorded-pages")
    spark.createDataFrame(rows, "url string, attempt int, http_status int, body string").write.parquet(path)
    paged.register(spark)
    return path


def _read(spark, path, **options):
    reader = spark.read.format("paged_catalog").option("transport", f"recorded:{path}")
    reader = reader.option("snapshot_date", "2026-04-20").option("rate", "100000").option("partitions", "2")
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def test_paged_source_counts_pages_and_retries_rate_limits(spark, recorded_pages):
    rows = sorted((r.page, r.attempt, r.http_status) for r in _read(spark, recorded_pages).collect())
    assert rows == [(1, 1, 429), (1, 2, 200), (2, 1, 200), (3, 1, 500)]
    parsed = paged.parse_page_responses(_read(spark, recorded_pages)).where("http_status = 200")
    ids = sorted(e.mal_id for r in parsed.collect() for e in r.data)
    assert ids == [1, 2, 3]


def test_paged_source_page_cap(spark, recorded_pages):
    assert {r.page for r in _read(spark, recorded_pages, max_pages=2).collect()} == {1, 2}
    assert _read(spark, recorded_pages, max_pages=0).count() == 0


@pytest.fixture(scope="module")
def recorded_stats(spark):
    # made-up statistics responses for the test
    doc = json.dumps({"data": {"watching": 1, "completed": 2, "on_hold": 0, "dropped": 0,
                               "plan_to_watch": 1, "total": 4,
                               "scores": [{"score": 9, "votes": 1, "percentage": 100.0}]}})
    rows = [
        (STATS_URL % 1, 1, 200, doc),
        (STATS_URL % 2, 1, 429, None),
        (STATS_URL % 2, 2, 200, doc),
        (STATS_URL % 97, 1, 404, None),
    ]
    path = new_work_dir(spark, "test-recorded-stats")
    spark.createDataFrame(rows, "url string, attempt int, http_status int, body string").write.parquet(path)
    return path


def test_lookup_enrich_looks_up_every_key_and_stamps_it(spark, recorded_stats):
    keys = spark.createDataFrame([(1,), (2,), (2,), (97,), (None,)], "mal_id long")
    fetched = lookup.lookup_enrich(keys, transport=f"recorded:{recorded_stats}", rate=100000, partitions=3)
    rows = sorted((r.key, r.attempt, r.http_status) for r in fetched.collect())
    assert rows == [(1, 1, 200), (2, 1, 429), (2, 1, 429), (2, 2, 200), (2, 2, 200), (97, 1, 404)]
    parsed = lookup.parse_lookup_responses(fetched, "2026-04-20").where("http_status = 200")
    assert {r.data.total for r in parsed.collect()} == {4}


def test_fetch_in_rounds_stops_when_nothing_is_rate_limited(spark, recorded_stats):
    work = new_work_dir(spark, "test-rounds")
    keys = spark.createDataFrame([(1,), (2,), (97,)], "key long")

    def land(responses, number):
        responses.write.parquet(f"{work}/round={number}")
        return spark.read.schema(lookup.LOOKUP_SCHEMA).parquet(f"{work}/round={number}")

    fetch_round = lookup.single_attempts(STATS_URL, f"recorded:{recorded_stats}", 100000, 2)
    rounds = lookup.fetch_in_rounds(keys, fetch_round, land, max_rounds=5)
    assert len(rounds) == 2
    assert sorted((r.key, r.http_status) for r in rounds[0].collect()) == [(1, 200), (2, 429), (97, 404)]
    assert [(r.key, r.http_status) for r in rounds[1].collect()] == [(2, 200)]


def test_recorded_transport_repeats_last_answer():
    class Fake(RecordedTransport):
        def prefetch(self, urls):
            for url in urls:
                self.answers.setdefault(url, [])

    t = Fake("unused")
    t.answers["u"] = [(429, None), (200, "{}")]
    assert t.get("u", 1) == (429, None)
    assert t.get("u", 5) == (200, "{}")
    assert t.get("missing", 1).status == 404


def test_catalog_and_stats_ingest_end_to_end(spark, recorded_pages):
    import datetime as dt

    from snaplake.plans import ingest
    from snaplake.sources import raw_json

    work = new_work_dir(spark, "test-api-ingest")
    day = dt.date(2026, 4, 20)
    result = ingest.ingest_catalog_from_api(
        spark, f"{work}/catalog", day, transport=f"recorded:{recorded_pages}", rate=100000, partitions=2
    )
    assert [(r.relpath, r.rows) for r in result.days.collect()] == [("year=2026/month=4/day=20", 3)]
    rejected = spark.read.parquet(result.rejected_path).collect()
    assert [(r.page, r.last_status) for r in rejected] == [(3, 500)]
    # made-up statistics answers for the three landed titles
    doc = json.dumps({"data": {"watching": 1, "completed": 1, "on_hold": 1, "dropped": 1,
                               "plan_to_watch": 1, "total": 5, "scores": []}})
    rows = [(STATS_URL % 1, 1, 200, doc), (STATS_URL % 2, 1, 429, None), (STATS_URL % 2, 2, 200, doc),
            (STATS_URL % 3, 1, 404, None)]
    recorded = new_work_dir(spark, "test-api-stats")
    spark.createDataFrame(rows, "url string, attempt int, http_status int, body string").write.parquet(recorded)
    stats = ingest.ingest_stats_from_api(
        spark, f"{work}/catalog/raw", f"{work}/stats", day, transport=f"recorded:{recorded}", rate=100000, partitions=2
    )
    assert [r.rows for r in stats.days.collect()] == [2]
    from snaplake.schemas import STATS_SNAPSHOT

    landed = raw_json.read_raw_snapshot(spark, f"{work}/stats/raw", STATS_SNAPSHOT)
    assert sorted(r.mal_id for r in landed.collect()) == [1, 2]


def test_inferred_read_finds_the_fields(spark, recorded_pages):
    import datetime as dt

    from snaplake.plans import ingest
    from snaplake.sources import raw_json

    work = new_work_dir(spark, "test-infer")
    ingest.ingest_catalog_from_api(
        spark, work, dt.date(2026, 4, 20), transport=f"recorded:{recorded_pages}", rate=100000
    )
    inferred = raw_json.read_raw_snapshot(spark, f"{work}/raw", infer=True)
    assert {"mal_id", "title", "aired_from", "year", "month", "day"} <= set(inferred.columns)


def test_resume_fetches_only_pending_keys_and_keeps_landed_files(spark, recorded_stats):
    import datetime as dt

    from snaplake.plans import ingest
    from snaplake.schemas import STATS_SNAPSHOT
    from snaplake.sources import raw_json

    work = new_work_dir(spark, "test-resume")
    day = dt.date(2026, 4, 20)
    keys = spark.createDataFrame([(day, 1), (day, 2)], "snapshot_date date, mal_id long")
    first = keys.where("mal_id = 1")
    ingest.resume_stats_ingest(spark, first, work, day, transport=f"recorded:{recorded_stats}", rate=100000)
    landed = raw_json.read_raw_snapshot(spark, f"{work}/raw", STATS_SNAPSHOT)
    assert [r.mal_id for r in landed.collect()] == [1]
    pending = keys.where("mal_id = 2")
    ingest.resume_stats_ingest(spark, pending, work, day, transport=f"recorded:{recorded_stats}", rate=100000)
    landed = raw_json.read_raw_snapshot(spark, f"{work}/raw", STATS_SNAPSHOT)
    assert sorted(r.mal_id for r in landed.collect()) == [1, 2]


def test_daily_run_from_api_to_report(spark, recorded_pages):
    import datetime as dt

    from pyspark.sql import functions as F

    from snaplake.plans import ingest, lake, warehouse
    from snaplake.schemas import STATS_SNAPSHOT
    from snaplake.sources import raw_json
    from snaplake.sources.warehouse import Warehouse

    day = dt.date(2026, 4, 20)
    work = new_work_dir(spark, "test-daily-run")
    # made-up statistics answers for the titles on the recorded pages
    doc = json.dumps({"data": {"watching": 1, "completed": 2, "on_hold": 0, "dropped": 0,
                               "plan_to_watch": 1, "total": 4,
                               "scores": [{"score": 9, "votes": 3, "percentage": 100.0}]}})
    rows = [(STATS_URL % k, 1, 200, doc) for k in (1, 2, 3)]
    recorded = new_work_dir(spark, "test-daily-stats")
    spark.createDataFrame(rows, "url string, attempt int, http_status int, body string").write.parquet(recorded)

    catalog = ingest.ingest_catalog_from_api(
        spark, f"{work}/catalog", day, transport=f"recorded:{recorded_pages}", rate=100000
    )
    lookups = ingest.ingest_stats_from_api(
        spark, f"{work}/catalog/raw", f"{work}/stats", day, transport=f"recorded:{recorded}", rate=100000
    )
    counts = lake.build_lake_job(catalog.responses, lookups.responses, f"{work}/lake", day).collect()
    assert {r.table_name: r.rows_in for r in counts} == {"all_anime": 3, "anime_stats": 3, "anime_scores": 3}
    wh = Warehouse(spark, f"{work}/warehouse")
    wh.create()
    ingest.stage_titles_job(wh, raw_json.read_snapshot_day(spark, f"{work}/catalog/raw", day), ingest.load_time(F.lit(day), 4))
    stats = raw_json.read_snapshot_day(spark, f"{work}/stats/raw", day, STATS_SNAPSHOT)
    ingest.stage_stats_job(wh, stats, ingest.load_time(F.lit(day), 5))
    report = warehouse.warehouse_refresh_job(wh).orderBy("anime_id").collect()
    assert [(r.anime_id, r.anime_title, r.total, r["9"]) for r in report] == [
        (1, "Title 1", 4, 3), (2, "Title 2", 4, 3), (3, "Title 3", 4, 3)
    ]


def test_stopped_waves_go_on_with_what_is_missing(spark):
    keys = spark.range(40).withColumnRenamed("id", "key")
    path = f"{new_work_dir(spark, 'test-waves')}/answers"
    asked = []

    def ask(wave):
        if len(asked) == 2:
            raise ConnectionError("stopped")
        asked.append({row.key for row in wave.collect()})
        return wave.selectExpr("key", "IF(key = 7, 429, 200) AS http_status")

    with pytest.raises(ConnectionError):
        ingest.land_in_waves(keys, ask, path, 10)
    landed = set.union(*asked) - {7}
    assert 0 < len(landed) < 40
    asked.clear()
    ingest.land_in_waves(keys, ask, path, 40)
    assert asked == [set(range(40)) - landed]


def test_refused_connection_is_tried_again():
    assert HttpTransport(timeout=1).get("http://127.0.0.1:1/", 1).status == 429
