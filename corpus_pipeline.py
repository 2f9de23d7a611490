"""Prepares a text corpus for training: good documents only, without copies or near copies, packed.

Every stage takes (spark, docs, tables_dir) and returns what is left of ``docs`` with its columns;
the last one returns the packed pieces. Between stages the documents are stored, so a stage can
start again without those before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import exact_dedup, jobs, quality, simhash, window_packing
from snaplake.llm.common import Scratch, without
from snaplake.session import new_work_dir
from snaplake.sources.tables import read_table

KEY = "_row_key"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text: the longest as written, then the one with the smallest id."""

    def copies(rows: DataFrame) -> DataFrame:
        return exact_dedup.exact_duplicates(rows, KEY).where("group_size > 1").select("doc_id", "keep_id")

    return _first_of_groups(docs, copies, -F.char_length(F.coalesce("text", F.lit(""))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _first_of_groups(docs, lambda rows: simhash.near_duplicates(rows, KEY).select("doc_id", "component_id"))


def _first_of_groups(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], *order: Column) -> DataFrame:
    """``docs`` less all rows but the first of each group, by ``order``, then by id, NULL last.

    Ids may repeat or be NULL, so each row gets a key of its own, stored with it. ``grouped`` takes
    these rows and returns keys and their groups; rows without a group stay.
    """
    scratch = Scratch(docs.sparkSession, "keyed-documents")
    rows = scratch.save(docs.withColumn(KEY, F.monotonically_increasing_id()))
    rank = F.struct(*order, F.isnull("doc_id"), "doc_id", KEY).alias("rank")
    members = scratch.save(rows.select(KEY, rank).join(grouped(rows).toDF(KEY, "group"), KEY))
    first = members.groupBy("group").agg(F.min("rank").alias("rank")).select(f"rank.{KEY}")
    dropped = scratch.save(members.select(KEY).join(first, KEY, "left_anti"))
    return without(rows, dropped, KEY).drop(KEY)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into token sequences."""
    definition = jobs.tokenizer_file(jobs.WORD_BPE).decode()
    return window_packing.pack_windows(docs, definition, jobs.END_ID, jobs.SEQUENCE)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
