import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplake.functions.dates import ISO_DATE_TEXT, iso_date_ok, parse_iso_date
from snaplake.functions.json_values import json_int, json_member, parse_document
from snaplake.functions.ordering import descending, int_part, packed_order, wall_clock_part
from snaplake.operators import backfill
from snaplake.operators.history import insert_if_absent
from snaplake.operators.responses import stats_snapshot
from snaplake.schemas import COUNTER_HISTORY, COUNTER_HISTORY_KEY, SCORE_HISTORY, TITLE_HISTORY
from tests.oracle import data_dir


def reference_int(text):
    """The integer rule in plain Python, for comparison."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
        return None
    rounded = Decimal(value).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return int(rounded) if -(2**31) <= rounded <= 2**31 - 1 else None


FIXED = ["12", "2.5", "-2.5", '"12"', "true", "false", "null", "3000000000", "2147483647",
         "-2147483648", "2147483648", "12.4999", "0.5", "-0.5", "1e3", "[1]", "{}"]


def _ints(spark, texts):
    docs = [(json.dumps({"w": None}).replace("null", t) if t is not None else None,) for t in texts]
    df = spark.createDataFrame(docs, "doc string")
    out = df.select(json_int(json_member(parse_document(F.col("doc")), "w")).alias("v"))
    return [r.v for r in out.collect()]


def test_integer_rule_fixed_cases(spark):
    assert _ints(spark, FIXED) == [reference_int(t) for t in FIXED]
    assert _ints(spark, ["2.5", "-2.5", '"12"', "true", "3000000000"]) == [3, -3, None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.decimals(min_value=-3_000_000_000, max_value=3_000_000_000, allow_nan=False, places=3).map(str),
), min_size=1, max_size=20))
def test_integer_rule_matches_reference(spark, texts):
    assert _ints(spark, texts) == [reference_int(t) for t in texts]


def reference_date(text):
    if text is None or not re.match(ISO_DATE_TEXT, text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


DATE_TEXTS = ["1998-04-03T23:30:00-05:00", "1998-04-03", "2026-13-45", "2026-02-30", "TBA", "1998",
              "", "unknown", "2026-04-05T00:00:00+00:00", "2026-04-05T10:00Z", None, " 2026-04-05"]


def test_date_rule(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "t string")
    rows = df.select(parse_iso_date(F.col("t")).alias("d"), iso_date_ok(F.col("t")).alias("ok")).collect()
    assert [r.d for r in rows] == [reference_date(t) for t in DATE_TEXTS]
    assert [r.ok for r in rows] == [t is None or reference_date(t) is not None for t in DATE_TEXTS]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2200, 1, 1))),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.integers(min_value=0, max_value=1000),
), min_size=2, max_size=30))
def test_packed_order_sorts_like_the_tuple(spark, rows):
    df = spark.createDataFrame(rows, "ts timestamp_ntz, v int, p int")
    packed = df.select(
        "ts", "v", "p",
        packed_order(wall_clock_part(F.col("ts")), int_part(F.col("v")), descending(int_part(F.col("p")))).alias("k"),
    ).collect()
    by_packed = [(r.ts, r.v, r.p) for r in sorted(packed, key=lambda r: r.k)]

    def tuple_key(r):
        return (r[0] is not None, r[0] or dt.datetime.min, r[1], -r[2])

    assert [tuple_key(r) for r in by_packed] == sorted(tuple_key(r) for r in by_packed)


D1, D2 = dt.datetime(2022, 10, 11, 8), dt.datetime(2022, 10, 12, 8)


def _golden_tables(spark):
    # made-up titles, counters and buckets for the test (two load days)
    titles = spark.createDataFrame(
        [(1, "Alpha", False), (2, "Beta", True), (2, "Beta", False), (3, "Gamma", False)],
        "id long, title string, airing boolean",
    ).select(*[F.col(c) if c in ("id", "title", "airing") else F.lit(None).cast(TITLE_HISTORY[c].dataType).alias(c)
               for c in TITLE_HISTORY.fieldNames()])
    counters = spark.createDataFrame(
        [(1, 10, D1), (1, 12, D2), (2, 7, D1), (3, 5, D1), (4, 1, D1)], "anime_id long, total int, load_date timestamp_ntz"
    ).select("anime_id", *[F.col("total") if c == "total" else F.lit(0).alias(c) for c in
                           ["watching", "completed", "on_hold", "dropped", "plan_to_watch", "total"]], "load_date")
    scores = spark.createDataFrame(
        [(1, 9, 1, 25.0, D1), (1, 10, 3, 75.0, D1), (1, 9, 2, 40.0, D2), (1, 10, 3, 60.0, D2),
         (2, 5, 4, 100.0, D1), (3, 1, 2, 100.0, D2), (4, 7, 1, 100.0, D1)],
        SCORE_HISTORY,
    )
    return scores, titles, counters


def _cells(row):
    return {k: row[str(k)] for k in range(1, 11) if row[str(k)] is not None}


def _counter_rows(spark, rows):
    return spark.createDataFrame(rows, COUNTER_HISTORY)


def test_first_seen_keeps_values_not_dates(spark):
    a, b = (1, 1, 1, 1, 1, 1), (2, 1, 1, 1, 1, 1)
    days = [dt.datetime(2026, 4, d) for d in (1, 2, 3)]
    history = _counter_rows(spark, [])
    for state, day in zip((a, b, a), days):
        batch = _counter_rows(spark, [(7, *state, day)])
        added = insert_if_absent(batch, history, COUNTER_HISTORY_KEY)
        history = history.unionByName(spark.createDataFrame(added.collect(), COUNTER_HISTORY))
    assert sorted(r.load_date for r in history.collect()) == days[:2]
    again = insert_if_absent(_counter_rows(spark, [(7, *a, days[2])]), history, COUNTER_HISTORY_KEY)
    assert again.count() == 0


def test_loading_days_one_by_one_equals_backfill(spark):
    root = data_dir("sf0.01")
    lookups = spark.read.parquet(f"{root}/stat_lookups.parquet")
    stats = stats_snapshot(lookups)
    all_at_once = backfill.backfill_counters(stats).rows
    history = spark.createDataFrame([], COUNTER_HISTORY)
    days = sorted(r[0] for r in stats.select("snapshot_date").distinct().collect())
    for day in reversed(days):
        day_rows = backfill.backfill_counters(stats.where(F.col("snapshot_date") == day)).rows
        kept = history.join(day_rows.select(*COUNTER_HISTORY_KEY), COUNTER_HISTORY_KEY, "left_anti")
        history = spark.createDataFrame(
            kept.unionByName(
                day_rows.join(history.select(*COUNTER_HISTORY_KEY, F.col("load_date").alias("_old")), COUNTER_HISTORY_KEY, "left")
                .select(*COUNTER_HISTORY_KEY, F.least("load_date", "_old").alias("load_date"))
            ).collect(),
            COUNTER_HISTORY,
        )
    got = sorted(tuple(r) for r in history.collect())
    assert got == sorted(tuple(r) for r in all_at_once.collect())


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_ranks_and_previous_rows_match_window_functions(spark, coalesce):
    from pyspark.sql.window import Window

    from snaplake.operators.ranking import rank_within, with_previous

    # made-up rows: many keys, key 1 with most rows, some without a time or a key, and another column
    rows = spark.range(20_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 97 = 0 THEN NULL ELSE id % 700 END AS k",
        "CASE WHEN id % 31 != 0 THEN timestamp_ntz'2026-03-01' + make_dt_interval(cast(id % 40 AS int), cast(id % 7 AS int)) END AS at",
        "id AS tie", "concat('row ', id) AS other",
    ).repartition(16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        window = Window.partitionBy("k").orderBy(F.col("at").asc_nulls_last(), "tie")
        ranked = rank_within(rows, "k", "at", [F.col("tie")])
        expected = rows.withColumn("rank", F.row_number().over(window))
        assert ranked.count() == 20_000 and ranked.exceptAll(expected).isEmpty()
        keyed = rows.where("k IS NOT NULL")
        previous = with_previous(keyed, "k", "at", [F.col("tie")], ["other"])
        assert previous.exceptAll(keyed.withColumn("previous_other", F.lag("other").over(window))).isEmpty()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
