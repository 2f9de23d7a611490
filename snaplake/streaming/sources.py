"""Streaming reads of table folders, and running a stream to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snaplake.session import is_folder
from snaplake.sources.tables import INPUT_SCHEMAS


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file-source stream over the table ``<name>.parquet`` of ``folder``.

    When ``<folder>/<name>.parquet`` is a folder (a table Spark wrote or keeps appending to), every
    file landing in it is streamed; otherwise files named ``<name>.parquet`` landing directly in
    ``folder`` are.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-source stream over the Parquet files landing in one table folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def drain(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    Progress is checkpointed, so a restart from the same checkpoint skips files already
    processed; ``on_batch`` must make a replayed batch add nothing.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name or query.id} failed: {error}")
