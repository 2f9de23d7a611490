"""Titles over time and against their audience: timelines, premiere seasons, published scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaplake.functions.dates import parse_iso_date
from snaplake.functions.ordering import int_part, packed_order

# What makes a new period; score and favourites move daily and don't count.
DETAILS = ["title", "status", "rating", "airing", "aired_from", "aired_to"]


def title_timeline(snapshot: DataFrame) -> DataFrame:
    """One row per period over which a title's details stayed the same, returns included.

    A period ends the day before the next one starts; days that don't list the title end nothing.
    Windows see one row per title and day.
    """
    last = packed_order(int_part(F.col("page")), int_part(F.col("pos")))
    daily = snapshot.groupBy("mal_id", "snapshot_date").agg(F.max_by(F.struct(*DETAILS), last).alias("details"))
    by_day = Window.partitionBy("mal_id").orderBy("snapshot_date")
    before = F.lag("details").over(by_day)
    starts = F.when(before.isNull() | ~F.col("details").eqNullSafe(before), 1).otherwise(0)
    numbered = daily.withColumn("starts", starts).withColumn("period", F.sum("starts").over(by_day))
    periods = numbered.groupBy("mal_id", "period").agg(
        F.first("details").alias("details"), F.min("snapshot_date").alias("valid_from"),
        F.count(F.lit(1)).cast("int").alias("days_listed"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("mal_id").orderBy("period"))
    return periods.withColumn("valid_to", F.date_sub(following, 1)).select(
        "mal_id", "details.*", "valid_from", "valid_to", "days_listed"
    )


def latest_documents(consolidated: DataFrame) -> DataFrame:
    """Each title's statistics of its latest day with a successful lookup."""
    document = F.struct("snapshot_date", "total", "scores")
    return consolidated.groupBy("mal_id").agg(F.max_by(document, "snapshot_date").alias("d")).select("mal_id", "d.*")


def premiere_quarters(titles: DataFrame, documents: DataFrame) -> DataFrame:
    """Titles, mean score and audience per premiere quarter; titles without a valid premiere date
    share one row with NULL year and quarter."""
    premiere = parse_iso_date(F.col("aired_from"))
    known = titles.select("mal_id", "score", premiere.alias("premiere"))
    return (
        known.join(documents.select("mal_id", "total"), "mal_id", "left")
        .groupBy(F.year("premiere").alias("year"), F.quarter("premiere").alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("titles"), F.count("score").alias("scored"), F.avg("score").alias("mean_score"),
            F.sum(F.coalesce("total", F.lit(0)).cast("long")).alias("audience"),
        )
    )


def published_score_check(titles: DataFrame, documents: DataFrame) -> DataFrame:
    """Each title's published score beside the mean of its votes, and the difference."""

    def total(value) -> Column:
        return F.aggregate(F.filter("scores", counts), F.lit(0).cast("long"), lambda sum_, b: sum_ + value(b))

    def counts(bucket) -> Column:
        return bucket["score"].isNotNull() & bucket["votes"].isNotNull()

    voted = documents.select(
        "mal_id", "snapshot_date", total(lambda b: b["votes"].cast("long")).alias("votes"),
        total(lambda b: b["votes"].cast("long") * b["score"]).alias("points"),
    ).where("votes > 0")
    published = titles.where("score IS NOT NULL").select("mal_id", "title", F.col("score").alias("published_score"))
    return published.join(voted, "mal_id").withColumn("mean_vote", F.col("points") / F.col("votes")).select(
        "mal_id", "title", "published_score", "snapshot_date", "votes", "mean_vote",
        (F.col("published_score") - F.col("mean_vote")).alias("difference"),
    )


def rank_titles(snapshot: DataFrame) -> DataFrame:
    """The rank of each scored title on each day, and how it changed since the day before.

    Of a title's rows of one day the last in (page, pos) order counts. Equal scores share a rank. Titles
    are counted per score first, so a running total over a day's distinct scores gives all its ranks.
    """
    last = F.max_by(F.struct("title", "score"), F.struct("page", "pos")).alias("t")
    titles = snapshot.groupBy("snapshot_date", "mal_id").agg(last).select("snapshot_date", "mal_id", "t.*")
    scored = titles.where(F.col("score").isNotNull() & ~F.isnan("score"))
    higher = Window.partitionBy("snapshot_date").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = scored.groupBy("snapshot_date", "score").agg(F.count(F.lit(1)).alias("n")).select(
        "snapshot_date", "score", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("rank")
    )
    ranked = scored.join(ranks, ["snapshot_date", "score"])
    days = snapshot.select("snapshot_date").distinct()
    following = days.select(
        F.col("snapshot_date").alias("day"), F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("next_day")
    )
    before = ranked.join(F.broadcast(following), F.col("snapshot_date") == F.col("day")).select(
        "next_day", F.col("mal_id").alias("ranked_id"), F.col("rank").alias("previous_rank")
    )
    same = (F.col("snapshot_date") == F.col("next_day")) & F.col("mal_id").eqNullSafe(F.col("ranked_id"))
    return ranked.join(before, same, "left").select(
        "snapshot_date", "mal_id", "title", "score", "rank", "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("climbed")
    )
