"""Approximate and heavy-hitter summaries of the fetch tables.

Sketches are mergeable aggregates (HyperLogLog++, the Greenwald-Khanna quantile summary), so each
task summarises its rows and only the small summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaplake.functions.responses import STATUS_OK

# Relative standard deviation of the distinct-count sketch; a 5% bound is five deviations away.
DISTINCT_RSD = 0.01
# Stored sketches have 2**SKETCH_BITS registers: a relative standard deviation of about 0.8%.
SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_titles(snapshot: DataFrame, lookups: DataFrame) -> DataFrame:
    """Estimated distinct titles per day in the catalogue snapshot and in successful lookups."""
    rows = snapshot.select(F.lit("catalog").alias("source"), "snapshot_date", "mal_id").unionByName(
        lookups.where(F.col("http_status") == STATUS_OK).select(
            F.lit("lookups").alias("source"), "snapshot_date", "mal_id"
        )
    )
    return rows.groupBy("source", "snapshot_date").agg(
        F.approx_count_distinct("mal_id", DISTINCT_RSD).cast("double").alias("approx_titles")
    )


def approx_total_quantiles(lookups: DataFrame) -> DataFrame:
    """Per day: exact count n of successful documents with a total, and approximate p50 / p90.

    Identical rows count once; the deduplication aggregates map-side before the shuffle.
    """
    ok = (
        lookups.where((F.col("http_status") == STATUS_OK) & F.col("data.total").isNotNull())
        .dropDuplicates()
    )
    summary = ok.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("data.total", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return summary.select(
        "snapshot_date",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def frequent_lookup_keys(lookups: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys whose share of a day's lookup rows is at least ``min_share`` (exact counts).

    Per-key and per-day counts are partial hash aggregates. The per-day totals (one row per
    calendar day, a bound independent of the data) are broadcast, so joining them on the day
    alone never gathers a whole day's keys in one task.
    """
    per_key = lookups.groupBy("snapshot_date", "mal_id").agg(F.count(F.lit(1)).alias("rows"))
    per_day = lookups.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("day_rows"))
    shares = per_key.join(F.broadcast(per_day), "snapshot_date").select(
        "snapshot_date", "mal_id", (F.col("rows") / F.col("day_rows")).alias("share")
    )
    return shares.where(F.col("share") >= F.lit(min_share))


def run_summaries(lookups: DataFrame) -> DataFrame:
    """One row per run (snapshot_date): a sketch of the titles answered in it, a few kilobytes each."""
    answered = lookups.where(F.col("http_status") == STATUS_OK)
    return answered.groupBy("snapshot_date").agg(F.hll_sketch_agg("mal_id", SKETCH_BITS).alias("titles"))


def distinct_titles_by_range(summaries: DataFrame) -> DataFrame:
    """Estimated distinct titles answered from each run to each later one, and in each run.

    Reads only the summaries: from each first run on, the sketches are merged day by day.
    """
    days = F.array(*[F.lit(row.snapshot_date) for row in summaries.select("snapshot_date").collect()]).cast("array<date>")
    starts = F.explode(F.filter(days, lambda day: day <= F.col("snapshot_date"))).alias("first_day")
    so_far = Window.partitionBy("first_day").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.select("*", starts).select(
        "first_day",
        F.col("snapshot_date").alias("last_day"),
        F.count(F.lit(1)).over(so_far).cast("int").alias("runs"),
        F.hll_sketch_estimate(F.hll_union_agg("titles").over(so_far)).cast("double").alias("approx_titles"),
    )
