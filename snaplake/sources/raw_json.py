"""The raw landing zone: JSON snapshots under ``root/year=Y/month=M/day=D/`` (unpadded).

Writes are JSON Lines with NULL fields written out, one folder per snapshot day, replacing only
the days written (dynamic partition overwrite). Reads accept both JSON Lines files and files
holding one JSON array on one line, always with an explicit schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.schemas import TITLE_SNAPSHOT

PARTITIONS = ["year", "month", "day"]

REPORT_SCHEMA = "year int, month int, day int, relpath string, rows bigint"

# Timestamps keep their microseconds in the JSON text.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def day_relpath(day: dt.date) -> str:
    """Unpadded partition path of a day (2026-04-05 gives ``year=2026/month=4/day=5``)."""
    return f"year={day.year}/month={day.month}/day={day.day}"


def with_day_partitions(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Add integer year, month and day columns from a date column."""
    day = F.col(date_col)
    return df.withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    )


def write_raw_snapshot(
    df: DataFrame,
    root: str,
    date_col: str = "snapshot_date",
    days: list[dt.date] | None = None,
    append: bool = False,
    cache: bool = True,
) -> DataFrame:
    """Land rows as JSON by day and return one report row per written day.

    ``days`` lists the days this write covers (default: the days present in ``df``). A listed day
    without rows is written as an empty JSON array, so a rerun that finds nothing still replaces
    that day. Days not listed are left as they are. With ``append`` the rows are added to the
    days' existing files instead (a resumed run), and nothing is replaced. Per-day row counts are
    one small aggregate over the input, which is cached for the count and the write unless
    ``cache`` is False (the caller already cached it).
    """
    spark = df.sparkSession
    rows = with_day_partitions(df, date_col)
    if cache:
        rows = rows.persist()
    try:
        counts = {
            r[date_col]: r["rows"]
            for r in rows.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows")).collect()
        }
        if counts:
            (
                # A day's rows come together, so that it gets few files, and a large day is split again.
                rows.hint("rebalance", *PARTITIONS).write.mode("append" if append else "overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("ignoreNullFields", "false")
                .options(**JSON_OPTIONS)
                .partitionBy(*PARTITIONS)
                .json(root)
            )
    finally:
        if cache:
            rows.unpersist()
    written = sorted(set(counts) | set(days or []))
    for day in written:
        if day not in counts and not append:
            write_empty_day(spark, root, day)
    report = [
        (d.year, d.month, d.day, day_relpath(d), int(counts.get(d, 0))) for d in written
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def write_empty_day(spark: SparkSession, root: str, day: dt.date) -> None:
    """Replace one day's folder with a single file holding an empty JSON array."""
    path = f"{root.rstrip('/')}/{day_relpath(day)}"
    spark.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(path)


def snapshot_read_schema(schema: T.StructType = TITLE_SNAPSHOT) -> T.StructType:
    """A record schema extended with the integer partition columns."""
    return T.StructType(
        list(schema.fields) + [T.StructField(p, T.IntegerType()) for p in PARTITIONS]
    )


def read_raw_snapshot(
    spark: SparkSession, root: str, schema: T.StructType = TITLE_SNAPSHOT, infer: bool = False
) -> DataFrame:
    """Read a landing folder into typed rows plus year, month, day from the folder names.

    A line holding one JSON array yields one row per element; ``[]`` yields none. Unknown fields
    are ignored and missing fields read as NULL. The schema is given, never inferred, unless
    ``infer`` asks for a scan that infers it (an extra pass over the data; for exploration).
    """
    if infer:
        return spark.read.options(**JSON_OPTIONS).option("basePath", root).json(root)
    return (
        spark.read.schema(snapshot_read_schema(schema))
        .options(**JSON_OPTIONS)
        .option("basePath", root)
        .option("recursiveFileLookup", "false")
        .json(root)
    )


def read_snapshot_day(
    spark: SparkSession, root: str, day: dt.date, schema: T.StructType = TITLE_SNAPSHOT
) -> DataFrame:
    """One day of a landing folder; the partition filter prunes every other day's files."""
    df = read_raw_snapshot(spark, root, schema)
    selected = df.where(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    )
    return selected.select(*schema.fieldNames())
