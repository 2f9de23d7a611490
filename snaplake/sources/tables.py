"""Folders of Parquet tables: reading the input tables and keeping the warehouse tables.

Input tables live as ``<folder>/<name>.parquet``. Every read applies the known schema, so column
pruning and filter pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snaplake import schemas

# Known schemas of the tables a job can read from an input folder.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "catalog_pages": schemas.CATALOG_PAGES,
    "stat_lookups": schemas.STAT_LOOKUPS,
    "stat_rechecks": schemas.STAT_LOOKUPS,
    "title_staging": schemas.TITLE_STAGING,
    "stat_staging": schemas.STAT_STAGING,
    "title_history": schemas.TITLE_HISTORY,
    "counter_history": schemas.COUNTER_HISTORY,
    "score_history": schemas.SCORE_HISTORY,
}


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its known schema."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table folder, with a schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with the schema."""
    return spark.createDataFrame([], schema)
