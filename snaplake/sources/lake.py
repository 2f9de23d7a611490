"""Keyed, partitioned lake tables on plain Parquet.

``write_keyed_table`` writes a batch with a record key, a partition column, a save mode and an
operation:

* ``insert``: every row as given (duplicate keys allowed);
* ``upsert``: one row per (partition, key), the greatest ``order`` winning within the batch, and
  incoming rows replacing stored rows with the same (partition, key).

With ``mode="overwrite"`` the whole table is replaced, earlier partitions included. With
``mode="append"`` other partitions stay; an upsert first writes the merged contents of the touched
partitions to a batch folder of its own, then replaces exactly those partitions from that folder,
so the table is never overwritten while it is being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.operators.history import upsert_latest
from snaplake.session import path_exists, remove_run_folder

OPERATIONS = ("insert", "upsert")
MODES = ("overwrite", "append")


def write_keyed_table(
    df: DataFrame,
    path: str,
    key: list[str],
    partition: str,
    order: Column,
    operation: str = "upsert",
    mode: str = "overwrite",
    helper_columns: list[str] | None = None,
) -> int:
    """Write a batch and return the number of rows handed to the write (before deduplication).

    ``order`` ranks rows of one (partition, key) for an upsert; ``helper_columns`` are columns it
    needs that are not stored.
    """
    if operation not in OPERATIONS or mode not in MODES:
        raise ValueError(f"operation must be one of {OPERATIONS} and mode one of {MODES}")
    spark = df.sparkSession
    helpers = helper_columns or []
    observation = Observation(f"rows_in_{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    stored_cols = [c for c in df.columns if c not in helpers]
    if operation == "insert":
        writer = observed.select(*stored_cols).write.mode(mode).partitionBy(partition)
        writer.option("partitionOverwriteMode", "static").parquet(path)
        return int(observation.get["rows"])
    batch = observed.withColumn("_order", order).drop(*helpers)
    if mode == "overwrite" or not path_exists(spark, path):
        merged = upsert_latest(batch, None, key, partition, F.col("_order")).drop("_order")
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(partition)
            .parquet(path)
        )
        return int(observation.get["rows"])
    schema = merged_schema(df, helpers)
    stored = spark.read.schema(schema).parquet(path).select(*stored_cols)
    order_type = batch.schema["_order"].dataType
    merged = upsert_latest(
        batch, stored.withColumn("_order", F.lit(None).cast(order_type)), key, partition, F.col("_order")
    ).drop("_order")
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_upsert_{name}_{uuid.uuid4().hex[:12]}"
    merged.write.partitionBy(partition).parquet(staging)
    (
        spark.read.schema(schema).parquet(staging).select(*stored_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    remove_run_folder(spark, staging)
    return int(observation.get["rows"])


def merged_schema(df: DataFrame, helpers: list[str]) -> T.StructType:
    """Schema of the stored table: the batch columns without the helper columns."""
    return T.StructType([f for f in df.schema.fields if f.name not in helpers])
