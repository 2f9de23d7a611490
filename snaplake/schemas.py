"""Schemas, keys and required columns of every dataset the jobs read or write.

Schemas are explicit so that no job pays for (or depends on) schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six audience counters of a statistics document, in document order.
COUNTERS = ["watching", "completed", "on_hold", "dropped", "plan_to_watch", "total"]

# Histogram buckets that become report columns "1".."10".
SCORE_BUCKETS = list(range(1, 11))

# Fields kept from each catalogue title element (the ingest allow-list, in order).
TITLE_FIELDS = ["mal_id", "title", "status", "rating", "score", "favorites", "airing", "aired"]

# The raw title columns after `aired` is lifted into two text columns.
RAW_TITLE_COLUMNS = [
    "mal_id", "title", "status", "rating", "score", "favorites", "airing", "aired_from", "aired_to",
]

AIRED = T.StructType([T.StructField("from", T.StringType()), T.StructField("to", T.StringType())])

TITLE_ELEMENT = T.StructType([
    T.StructField("mal_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("airing", T.BooleanType()),
    T.StructField("aired", AIRED),
    T.StructField("synopsis", T.StringType()),
])

PAGINATION = T.StructType([
    T.StructField("last_visible_page", T.IntegerType()),
    T.StructField("has_next_page", T.BooleanType()),
])

# One row per catalogue page fetch attempt.
CATALOG_PAGES = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pagination", PAGINATION),
    T.StructField("data", T.ArrayType(TITLE_ELEMENT)),
])

BUCKET = T.StructType([
    T.StructField("score", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("percentage", T.DoubleType()),
])

STATS_DOCUMENT = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in COUNTERS]
    + [T.StructField("scores", T.ArrayType(BUCKET))]
)

# One row per statistics lookup attempt.
STAT_LOOKUPS = T.StructType([
    T.StructField("mal_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", STATS_DOCUMENT),
])

# The daily raw title snapshot (one row per listed title; file order is (page, pos)).
TITLE_SNAPSHOT = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("mal_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("airing", T.BooleanType()),
    T.StructField("aired_from", T.StringType()),
    T.StructField("aired_to", T.StringType()),
])

# The daily raw statistics snapshot (one row per successful lookup).
STATS_SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("mal_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in COUNTERS]
    + [T.StructField("scores", T.ArrayType(BUCKET))]
)

# Warehouse staging: titles as appended, no constraints.
TITLE_STAGING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("favorites", T.IntegerType()),
    T.StructField("load_date", T.TimestampNTZType()),
    T.StructField("airing", T.BooleanType()),
    T.StructField("aired_from", T.StringType()),
    T.StructField("aired_to", T.StringType()),
])

# Warehouse staging: statistics documents as JSON text of the whole data object.
STAT_STAGING = T.StructType([
    T.StructField("anime_id", T.LongType()),
    T.StructField("scores", T.StringType()),
    T.StructField("load_date", T.TimestampNTZType()),
])

TITLE_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("load_date", T.TimestampNTZType()),
    T.StructField("airing", T.BooleanType()),
    T.StructField("aired_from", T.DateType()),
    T.StructField("aired_to", T.DateType()),
])

COUNTER_HISTORY = T.StructType(
    [T.StructField("anime_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in COUNTERS]
    + [T.StructField("load_date", T.TimestampNTZType())]
)

SCORE_HISTORY = T.StructType([
    T.StructField("anime_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("percentage", T.DoubleType()),
    T.StructField("load_date", T.TimestampNTZType()),
])

REPORT = T.StructType(
    [T.StructField("anime_id", T.LongType()), T.StructField("anime_title", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in COUNTERS]
    + [T.StructField(str(k), T.IntegerType()) for k in SCORE_BUCKETS]
    + [T.StructField("load_date", T.DateType())]
)

# Keys of the insert-only history tables: load_date is never part of a key, so a row means
# "first seen with these values".
TITLE_HISTORY_KEY = ["id", "title", "airing"]
COUNTER_HISTORY_KEY = ["anime_id"] + COUNTERS
SCORE_HISTORY_KEY = ["anime_id", "score", "votes", "percentage"]

# Columns the history tables require to be present (NOT NULL).
TITLE_HISTORY_REQUIRED = ["id", "title", "airing"]
COUNTER_HISTORY_REQUIRED = ["anime_id"] + COUNTERS
SCORE_HISTORY_REQUIRED = ["anime_id", "score", "votes", "percentage"]

# Table names of the warehouse, by role.
STAGE_DB = "anime_stage"
HISTORY_DB = "anime"
TITLE_STAGING_TABLE = "all_anime"
STAT_STAGING_TABLE = "anime_stats_scores"
TITLE_HISTORY_TABLE = "all_anime"
COUNTER_HISTORY_TABLE = "anime_stats"
SCORE_HISTORY_TABLE = "anime_scores"
REPORT_TABLE = "anime_stats_and_scores"

# Descriptions stored as table and column comments when the warehouse is created.
TABLE_COMMENTS = {
    (HISTORY_DB, TITLE_HISTORY_TABLE): "Title versions: one row for each id, spelling and airing state, as first seen",
    (HISTORY_DB, COUNTER_HISTORY_TABLE): "Audience counters, one row per distinct counter state of a title",
    (HISTORY_DB, SCORE_HISTORY_TABLE): "Score histogram buckets, one row per distinct bucket state",
    (HISTORY_DB, REPORT_TABLE): "Titles with first-day counters and latest votes per score bucket",
    (STAGE_DB, TITLE_STAGING_TABLE): "Titles as received, before promotion to history",
    (STAGE_DB, STAT_STAGING_TABLE): "Statistics documents as JSON text, before promotion to history",
}

_FIRST_SEEN = "When a load first brought this state; later loads that repeat it change nothing"

# Column comments; status and rating list the values that the source API sends.
COLUMN_COMMENTS = {
    (HISTORY_DB, TITLE_HISTORY_TABLE): {
        "id": "Catalogue key, equal to anime_id elsewhere",
        "title": "Name exactly as listed, blanks and case included",
        "status": "Finished Airing, Currently Airing or Not yet aired",
        "rating": (
            "G - All Ages, PG - Children, PG-13 - Teens 13 or older, "
            "R - 17+ (violence & profanity), R+ - Mild Nudity or Rx - Hentai"
        ),
        "score": "Mean score published with this version",
        "favorites": "How many lists of favourites had it at the time",
        "load_date": _FIRST_SEEN,
    },
    (HISTORY_DB, COUNTER_HISTORY_TABLE): {
        "anime_id": "Catalogue key of the title",
        "watching": "List entries in progress",
        "completed": "List entries seen to the end",
        "on_hold": "List entries paused",
        "dropped": "List entries given up",
        "plan_to_watch": "List entries not begun",
        "total": "All list entries, as the source counts them",
        "load_date": _FIRST_SEEN,
    },
    (HISTORY_DB, SCORE_HISTORY_TABLE): {
        "anime_id": "Catalogue key of the title",
        "score": "Histogram bucket, 1 to 10",
        "votes": "Votes in the bucket",
        "percentage": "The bucket's share of the title's votes, from 0 to 100",
        "load_date": _FIRST_SEEN,
    },
}


def ddl(schema: T.StructType) -> str:
    """Schema as a Spark DDL column list."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
