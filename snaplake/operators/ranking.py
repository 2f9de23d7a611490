"""Ranking rows within a key whose rows spread over many days.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sorts every row of a key in one task. When a
key can hold a large share of the rows, number them within each of its days instead, and add the
number of rows that the key has on earlier days. Only one row per key and day takes part in the
running total. Everything follows from the rows themselves, however they are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_within(
    df: DataFrame, key: str | list[str], time: str, ties: list[Column], name: str = "rank"
) -> DataFrame:
    """``df`` with ``name`` = 1-based row number of each row within its key by ``time`` (a
    timestamp without zone, NULL last), then ``ties``.

    Rows equal in all of these get distinct, arbitrary consecutive numbers, as with ``row_number``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    # Rows without a time count as a day after all others.
    dated = df.withColumn("_day", F.coalesce(F.unix_date(F.to_date(time)), F.lit(2**31 - 1)))
    in_day = Window.partitionBy(*keys, "_day").orderBy(F.col(time).asc_nulls_last(), *ties)
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        dated.groupBy(*keys, "_day")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_day").alias("_key__day"), "_before")
    )
    same = F.lit(True)
    for k in [*keys, "_day"]:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    ranked = dated.withColumn("_in_day", F.row_number().over(in_day)).join(days, same)
    return ranked.withColumn(name, (F.col("_before") + F.col("_in_day")).cast("int")).select(*df.columns, name)


def with_previous(
    df: DataFrame, key: str | list[str], time: str, ties: list[Column], columns: list[str]
) -> DataFrame:
    """``df`` with ``previous_<c>`` for each of ``columns``: the value of the row before it in
    its key by ``time``, then ``ties`` (NULL for a key's first row).

    Rows are ranked within the key (see :func:`rank_within`), and each rank is joined to the rank
    before it, a one-to-one equi-join on (key, rank) that spreads a hot key over many tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranked = rank_within(df, keys, time, ties, "_rank")
    previous = ranked.select(
        *keys,
        (F.col("_rank") + F.lit(1)).alias("_rank"),
        *[F.col(c).alias(f"previous_{c}") for c in columns],
    )
    return ranked.join(previous, [*keys, "_rank"], "left").drop("_rank")
