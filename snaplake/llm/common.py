"""Helpers shared by the corpus operators: tables kept for one run and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.session import checkpoint_root, new_work_dir, remove_run_folder

BROADCAST_ROWS = 200_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, its lineage cut."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


class Scratch:
    """Tables that one run of an operator keeps in the shared checkpoint folder.

    A saved table survives lost executors, and as it is read like any other table, joins with it
    can still be split where a key is hot (a cached aggregate would keep its partitioning).
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = new_work_dir(spark, name)
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table of this run and read it back."""
        path = f"{self.folder}/{self.saved}"
        self.saved += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Store the result on its own, then remove this run's tables."""
        result = checkpointed(result)
        remove_run_folder(self.spark, self.folder)
        return result


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (narrow and cheap to count) marked for broadcast if it has at most ``rows`` rows.

    Larger tables are left as they are, for a shuffled join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``; columns stay as they are.

    ``dropped`` has one column of ids. NULL ids are never dropped.
    """
    gone = small_side(dropped.select(F.col(dropped.columns[0]).alias("_dropped_id")))
    return docs.join(gone, docs[id_col] == gone["_dropped_id"], "left_anti")
