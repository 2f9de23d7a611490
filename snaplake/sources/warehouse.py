"""The warehouse as folders of Parquet tables under one root.

Layout: ``<root>/<namespace>/<table>/`` for the staging tables (``anime_stage``), the insert-only
history tables and the stored report (``anime``), plus ``<root>/_quarantine/<target table>/`` for
rows held back from a table and ``<root>/_batches/`` for materialized batches.

Writes follow three rules:

* history tables are only appended to. New rows lie in a folder of their own within the table's
  and count once a commit names it, so writers may work at the same time: who comes second looks
  for its keys in what the first one added, and leaves those out;
* staging is cleared file by file: files that a job has read are noted as done and no longer read,
  so rows that land meanwhile stay;
* the report is replaced as a whole: a new version is written beside the stored one, which is read
  until the new one is complete. It notes which commits of the histories it covers. Of the versions
  that one :class:`Warehouse` object stored, the last two stay; others are removed by hand.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake import schemas
from snaplake.operators.history import ConstraintViolation
from snaplake.session import path_exists, remove_run_folder
from snaplake.sources.commits import CommitLog
from snaplake.sources.tables import table_path

TABLES: dict[tuple[str, str], T.StructType] = {
    (schemas.STAGE_DB, schemas.TITLE_STAGING_TABLE): schemas.TITLE_STAGING,
    (schemas.STAGE_DB, schemas.STAT_STAGING_TABLE): schemas.STAT_STAGING,
    (schemas.HISTORY_DB, schemas.TITLE_HISTORY_TABLE): schemas.TITLE_HISTORY,
    (schemas.HISTORY_DB, schemas.COUNTER_HISTORY_TABLE): schemas.COUNTER_HISTORY,
    (schemas.HISTORY_DB, schemas.SCORE_HISTORY_TABLE): schemas.SCORE_HISTORY,
    (schemas.HISTORY_DB, schemas.REPORT_TABLE): schemas.REPORT,
}

TITLE_STAGING = (schemas.STAGE_DB, schemas.TITLE_STAGING_TABLE)
STAT_STAGING = (schemas.STAGE_DB, schemas.STAT_STAGING_TABLE)
TITLE_HISTORY = (schemas.HISTORY_DB, schemas.TITLE_HISTORY_TABLE)
COUNTER_HISTORY = (schemas.HISTORY_DB, schemas.COUNTER_HISTORY_TABLE)
SCORE_HISTORY = (schemas.HISTORY_DB, schemas.SCORE_HISTORY_TABLE)
REPORT = (schemas.HISTORY_DB, schemas.REPORT_TABLE)

# Parquet options of the stored report: a bloom filter on the title for exact-title lookups.
REPORT_WRITER_OPTIONS = {"parquet.bloom.filter.enabled#anime_title": "true"}

_VERSION = "version string, stored_at long, covered map<string,int>"

# The insert-only tables, and what may be in them only once.
HISTORY_KEYS = {
    TITLE_HISTORY: schemas.TITLE_HISTORY_KEY,
    COUNTER_HISTORY: schemas.COUNTER_HISTORY_KEY,
    SCORE_HISTORY: schemas.SCORE_HISTORY_KEY,
}

# The input-folder table that seeds each warehouse table.
SEED_NAMES = {
    TITLE_STAGING: "title_staging",
    STAT_STAGING: "stat_staging",
    TITLE_HISTORY: "title_history",
    COUNTER_HISTORY: "counter_history",
    SCORE_HISTORY: "score_history",
}


@dataclass
class Warehouse:
    """Path-addressed warehouse tables under ``root``.

    ``given`` has tables that lie elsewhere and are read in place, as (folder, name); what is added
    to them goes under ``root``.
    """

    spark: SparkSession
    root: str
    given: dict[tuple[str, str], tuple[str, str]] = field(default_factory=dict)
    _reports: list[str] = field(default_factory=list, repr=False)

    def path(self, table: tuple[str, str]) -> str:
        db, name = table
        if table == REPORT and path_exists(self.spark, self._versions):
            versions = self.spark.read.schema(_VERSION).parquet(self._versions)
            return self._version_path(versions.agg(F.max_by("version", "stored_at")).first()[0])
        return f"{self.root.rstrip('/')}/{db}/{name}"

    @property
    def _versions(self) -> str:
        """The list of complete reports."""
        return f"{self.root.rstrip('/')}/_report_versions"

    def _version_path(self, version: str) -> str:
        return f"{self.root.rstrip('/')}/_reports/{version}"

    def read(self, table: tuple[str, str]) -> DataFrame:
        return self.read_files(table).drop("_file")

    def read_files(self, table: tuple[str, str]) -> DataFrame:
        """The table's rows, each with the file it lies in (``_file``), less the files cleared.

        The files are listed now: rows that land later are not in this DataFrame.
        """
        paths = [self.path(table)] + ([table_path(*self.given[table])] if table in self.given else [])
        if table in HISTORY_KEYS:
            paths += self.commits(table).tables().get("rows", [])
        rows = self.spark.read.schema(TABLES[table]).parquet(*paths)
        rows = rows.select("*", F.col("_metadata.file_path").alias("_file"))
        if not path_exists(self.spark, self._cleared(table)):
            return rows
        cleared = self.spark.read.schema("_file string").parquet(self._cleared(table))
        return rows.join(cleared, "_file", "left_anti")

    def remove_titles(self, ids: DataFrame, table: tuple[str, str]) -> tuple[int, int, int]:
        """Remove all rows of the titles in ``ids`` (one column) from a table; the numbers of rows
        removed, of titles among them and of rows left. Tables given from elsewhere stay as they are
        there and are read from here from now on."""
        id_col = next(name for name in TABLES[table].fieldNames() if name in ("id", "anime_id"))
        marked = self.read(table).join(ids.toDF(id_col).withColumn("_gone", F.lit(True)), id_col, "left")
        rows = self.materialize(marked.select(*[f"`{c}`" for c in TABLES[table].fieldNames()], "_gone"), "marked")
        gone = F.col("_gone").isNotNull()
        removed, titles, left = rows.agg(
            F.count_if(gone), F.count_distinct(F.when(gone, F.col(id_col))), F.count_if(~gone)
        ).first()
        if removed:
            kept = rows.where(~gone).drop("_gone")
            if table == REPORT:
                self.store_report(kept, self.history_commits())
            else:
                self.given.pop(table, None)
                self.replace(kept, table)
        return removed, titles, left

    def clear(self, table: tuple[str, str], read: DataFrame) -> None:
        """Stop reading the files that ``read`` (of :meth:`read_files`) came from."""
        read.select("_file").distinct().coalesce(1).write.mode("append").parquet(self._cleared(table))

    def note_promoted(self, table: tuple[str, str], read: DataFrame, batch: str) -> None:
        """Remember the files that a stream's batch came from, for :meth:`clear_promoted`."""
        path = f"{self._promoted(table)}/{batch}"
        read.select("_file").distinct().coalesce(1).write.mode("overwrite").parquet(path)

    def clear_promoted(self, table: tuple[str, str]) -> None:
        """Stop reading the files of all batches that were noted."""
        if path_exists(self.spark, self._promoted(table)):
            reader = self.spark.read.schema("_file string").option("recursiveFileLookup", "true")
            unread = self.read_files(table).select("_file").distinct()
            self.clear(table, reader.parquet(self._promoted(table)).join(unread, "_file", "left_semi"))

    def _promoted(self, table: tuple[str, str]) -> str:
        return f"{self.root.rstrip('/')}/_promoted/{table[0]}.{table[1]}"

    def _cleared(self, table: tuple[str, str]) -> str:
        return f"{self.root.rstrip('/')}/_cleared/{table[0]}.{table[1]}"

    def commits(self, table: tuple[str, str]) -> CommitLog:
        """The log of what was added to a history table."""
        return CommitLog(self.spark, f"{self.root.rstrip('/')}/_commits/{table[0]}.{table[1]}")

    def append(self, df: DataFrame, table: tuple[str, str]) -> None:
        """Add rows as they are."""
        if table in HISTORY_KEYS:
            self.commits(table).add({"rows": self.store_rows(df, table)})
        else:
            df.select(*TABLES[table].fieldNames()).write.mode("append").parquet(self.path(table))

    def store_rows(self, df: DataFrame, table: tuple[str, str], required: list[str] | None = None) -> str:
        """Write rows for a history table to a new folder, which :meth:`add_rows` makes part of it.
        ``required`` as in :meth:`materialize`."""
        path = f"{self.path(table)}/load-{uuid.uuid4().hex}"
        self._write_checked(df.select(*TABLES[table].fieldNames()), path, required)
        return path

    def add_rows(self, stored: str, table: tuple[str, str], seen: int) -> DataFrame:
        """Make a folder of :meth:`store_rows` part of a history table; returns the rows added.

        The rows' keys must be distinct and not in the table as of its commit ``seen``. If others
        have added rows since, those of their keys are left out here.
        """
        log, schema = self.commits(table), TABLES[table]
        rows = self.spark.read.schema(schema).parquet(stored)
        while not log.try_commit(seen + 1, {"rows": [*log.tables(seen).get("rows", []), stored]}):
            newer = log.added("rows", seen)
            seen = log.latest()
            mine, stored = stored, self.store_rows(self.without_keys(rows, newer, table), table)
            rows = self.spark.read.schema(schema).parquet(stored)
            remove_run_folder(self.spark, mine)
        return rows

    def without_keys(self, rows: DataFrame, folders: list[str], table: tuple[str, str]) -> DataFrame:
        """``rows`` less those whose key is among the rows in ``folders``."""
        if not folders:
            return rows
        key = HISTORY_KEYS[table]
        return rows.join(self.spark.read.schema(TABLES[table]).parquet(*folders).select(*key), key, "left_anti")

    def replace(self, df: DataFrame, table: tuple[str, str]) -> None:
        df.select(*TABLES[table].fieldNames()).write.mode("overwrite").parquet(self.path(table))
        log = self.commits(table) if table in HISTORY_KEYS else None
        while log and log.tables().get("rows") and not log.try_commit(log.latest() + 1, {"rows": []}):
            pass

    def covered(self) -> dict[str, int] | None:
        """The last commit of each history that the stored report covers; None if there is no report."""
        if not path_exists(self.spark, self._versions):
            return None
        versions = self.spark.read.schema(_VERSION).parquet(self._versions)
        return versions.agg(F.max_by("covered", "stored_at")).first()[0]

    def history_commits(self) -> dict[str, int]:
        """The last commit of each history table."""
        return {table[1]: self.commits(table).latest() for table in HISTORY_KEYS}

    def store_report(self, report: DataFrame, covered: dict[str, int] | None = None) -> DataFrame:
        """Replace the stored report with ``report``, clustered for point lookups.

        Rows are range-partitioned and sorted by (anime_id, load_date), so Parquet min/max
        statistics skip files and row groups for lookups by id and day; a bloom filter on
        ``anime_title`` lets lookups by exact title skip row groups too. A hash of the whole row
        is the last range key, so one title with a huge fan-out is split over several partitions
        instead of filling one. The stored report stays as it is until the next call.

        ``covered`` is what :meth:`history_commits` gave before the histories were read.
        """
        # Finding the ranges takes a look at all rows first, so they are computed once and stored.
        report = self.materialize(report, "report-rows")
        row_hash = F.xxhash64(*[F.col(c) for c in report.columns]).alias("_row_hash")
        clustered = (
            report.withColumn("_row_hash", row_hash)
            .repartitionByRange("anime_id", "load_date", "_row_hash")
            .sortWithinPartitions("anime_id", "load_date")
            .drop("_row_hash")
        )
        version = uuid.uuid4().hex
        clustered.select(*schemas.REPORT.fieldNames()).write.options(**REPORT_WRITER_OPTIONS).parquet(self._version_path(version))
        stored = self.spark.createDataFrame([(version, time.time_ns(), covered)], _VERSION)
        stored.coalesce(1).write.mode("append").parquet(self._versions)
        self._repoint_catalog(self._version_path(version))
        self._reports.append(version)
        for old in self._reports[:-2]:
            remove_run_folder(self.spark, self._version_path(old))
        del self._reports[:-2]
        return self.read(REPORT)

    def _repoint_catalog(self, path: str) -> None:
        """Let the catalogue's entry of this warehouse's report, if there is one, show ``path``."""
        name = ".".join(REPORT)
        if self.spark.catalog.tableExists(name):
            entry = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
            if entry and self.root.rstrip("/") in entry["data_type"]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")

    def materialize(self, df: DataFrame, name: str, required: list[str] | None = None) -> DataFrame:
        """Write a batch to its own folder and read it back, cutting the lineage.

        With ``required``, NULLs in those columns are counted while the batch is written (no
        extra pass) and :class:`ConstraintViolation` is raised before anyone uses the batch.
        """
        path = f"{self.root.rstrip('/')}/_batches/{name}-{uuid.uuid4().hex[:12]}"
        self._write_checked(df, path, required)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write_checked(self, df: DataFrame, path: str, required: list[str] | None) -> None:
        if required:
            observation = Observation(f"nulls_{uuid.uuid4().hex[:8]}")
            df = df.observe(
                observation, *[F.count_if(F.col(c).isNull()).alias(c) for c in required]
            )
        df.write.parquet(path)
        if required:
            nulls = {c: n for c, n in observation.get.items() if n}
            if nulls:
                raise ConstraintViolation(f"NULL in required columns: {nulls}")

    def quarantine(self, df: DataFrame, table: tuple[str, str], batch: str | None = None) -> None:
        """Keep rows held back from ``table`` (the target they were meant for), with reasons.

        Each call has a folder of its own, so promotions can run at the same time. With the name of a
        ``batch``, a repeated call replaces what the same batch left before.
        """
        path = f"{self.root.rstrip('/')}/_quarantine/{table[0]}.{table[1]}/{batch or uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)

    def quarantined(self, table: tuple[str, str]) -> DataFrame:
        folder = f"{self.root.rstrip('/')}/_quarantine/{table[0]}.{table[1]}"
        return self.spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(folder)

    def create(self, reset: bool = False) -> None:
        """Create every table empty. Existing tables are kept unless ``reset`` is set."""
        for table, schema in TABLES.items():
            if reset or not self._exists(table):
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(table))

    def seed(self, tables_dir: str, tables: list[tuple[str, str]] | None = None) -> None:
        """Take staging and history tables from a folder of ``<name>.parquet`` tables (all of them
        by default), without copying them. The report starts empty."""
        for table in tables or TABLES:
            if table in SEED_NAMES:
                self.given[table] = (tables_dir, SEED_NAMES[table])
            self.spark.createDataFrame([], TABLES[table]).write.mode("overwrite").parquet(self.path(table))

    def _exists(self, table: tuple[str, str]) -> bool:
        return path_exists(self.spark, self.path(table))


def register_catalog(wh: Warehouse, reset: bool = False) -> list[tuple[str, str, str]]:
    """Register the warehouse tables with comments in the session catalog as external tables.

    Namespaces are created when missing; with ``reset`` the table entries are dropped first
    (external tables: the catalog entry goes, the files stay). Returns (namespace, table, location).
    """
    spark = wh.spark
    created = []
    for db in (schemas.STAGE_DB, schemas.HISTORY_DB):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.root.rstrip('/')}/{db}'")
    for table, schema in TABLES.items():
        db, name = table
        comments = schemas.COLUMN_COMMENTS.get(table, {})
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            + (f" COMMENT '{_quote(comments[f.name])}'" if f.name in comments else "")
            for f in schema.fields
        )
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
        comment = _quote(schemas.TABLE_COMMENTS.get(table, ""))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {db}.{name} ({cols}) USING parquet OPTIONS (recursiveFileLookup 'true') "
            f"LOCATION '{wh.path(table)}' COMMENT '{comment}'"
        )
        created.append((db, name, wh.path(table)))
    return created


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
