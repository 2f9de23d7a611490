"""Keyed-table rules: first-seen inserts, latest-wins upserts and required-column checks.

* **first seen** (insert if absent): one candidate per key, the earliest ``load_date`` winning,
  then a left anti-join against the stored keys. Stored rows never change and replays add
  nothing. When the only non-key column is ``load_date`` the per-key pick is a ``min`` hash
  aggregate; otherwise a ``min_by`` over a struct.
* **latest wins** (upsert): one row per (partition, key) by the greatest ordering, replacing
  stored rows with the same (partition, key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A batch breaks a required-column or key rule; nothing was written."""


def first_seen_candidates(
    candidates: DataFrame, key: list[str], order: Column | None = None
) -> DataFrame:
    """One row per key: values of the row that ``order`` ranks lowest (default: earliest
    load_date, remaining columns breaking ties so the pick is repeatable)."""
    others = [c for c in candidates.columns if c not in key]
    if others == ["load_date"] and order is None:
        return candidates.groupBy(*key).agg(F.min("load_date").alias("load_date")).select(
            *candidates.columns
        )
    if order is None:
        record = F.struct(F.col("load_date"), *[F.col(c) for c in others if c != "load_date"])
        picked = candidates.groupBy(*key).agg(F.min(record).alias("_rec"))
    else:
        record = F.struct(*[F.col(c) for c in others])
        picked = candidates.groupBy(*key).agg(F.min_by(record, order).alias("_rec"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_rec.{c}").alias(c) for c in candidates.columns])


def insert_if_absent(
    candidates: DataFrame, stored: DataFrame, key: list[str], order: Column | None = None
) -> DataFrame:
    """Rows to append: one per key of the candidates whose key is not stored yet.

    Only the stored table's key columns are read.
    """
    batch = first_seen_candidates(candidates, key, order)
    return batch.join(stored.select(*key), key, "left_anti")


def upsert_latest(
    batch: DataFrame,
    stored: DataFrame | None,
    key: list[str],
    partition: str,
    order: Column,
) -> DataFrame:
    """The rows of the partitions the batch touches after a latest-wins upsert.

    Within the batch the row with the greatest ``order`` wins per (partition, key); it replaces a
    stored row with the same (partition, key); other stored rows of those partitions stay.
    """
    cols = batch.columns
    record = F.struct(*[F.col(c) for c in cols])
    winners = batch.groupBy(partition, *key).agg(F.max_by(record, order).alias("_rec")).select("_rec.*")
    if stored is None:
        return winners.select(*cols)
    # The partitions a batch touches are few (one per day loaded): broadcast them, so selecting
    # the stored rows of those partitions never hashes a whole partition into one task.
    touched = F.broadcast(winners.select(partition).distinct())
    kept = (
        stored.join(touched, partition, "left_semi")
        .join(winners.select(partition, *key), [partition, *key], "left_anti")
        .select(*cols)
    )
    return winners.select(*cols).unionByName(kept)


def null_counts(df: DataFrame, required: list[str]) -> dict[str, int]:
    """Rows with NULL in each required column (one aggregate)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).collect()[0]
    return {c: int(row[c]) for c in required}


def check_required(df: DataFrame, required: list[str], key: list[str] | None = None) -> None:
    """Raise :class:`ConstraintViolation` if a required column holds NULL or a key repeats."""
    nulls = {c: n for c, n in null_counts(df, required).items() if n}
    if nulls:
        raise ConstraintViolation(f"NULL in required columns: {nulls}")
    if key:
        repeated = df.groupBy(*key).count().where("count > 1").limit(1).count()
        if repeated:
            raise ConstraintViolation(f"key {key} repeats within the batch")

