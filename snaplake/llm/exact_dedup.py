"""Exact duplicates by an extendible-hash index of the distinct texts.

Texts are compared without white space. Each document is reduced to a few numbers: a 64-bit key, a
digest and its length. Keys that occur once need no more work. For the rest, the texts themselves
are grouped, byte by byte, so that texts that only share a key stay apart as links of a chain.

The index holds one entry for each distinct text. A directory maps the leading bits of a key to a
bucket and doubles until no bucket is over its capacity; sparse neighbours share one bucket. Each
bucket is owned by one task, which writes its entries, sorted, to the run's shared folder. Documents
find their entry through the directory: it names the bucket, and the bucket has the chain of their
key. Copies are counted before any shuffle, so that a text with a third of all rows is one entry like
others.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from snaplake.llm.common import Scratch, small_side

WHITE_SPACE = " \t\n\x0b\f\r"
MAX_DEPTH = 24


def normalised(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_entries: int | None = None,
    key: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the one with the most code points before normalising stays, then the one with
    the smallest id. NULL and blank texts are equal to each other. Ids should be distinct integers;
    rows that repeat an id are judged as rows of their own. An empty table gives an empty result.
    ``bucket_entries`` is the capacity of a bucket; by default, each owner task gets about eight.
    ``key`` turns a normalised text into its 64-bit key; a weak one costs time, not correctness.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"), normalised(F.col("text")).alias("text")
    ).withColumn("key", key(F.col("text")))
    rows = scratch.save(texts.select("doc_id", "chars", "key", F.sha2("text", 256).alias("digest")))
    # Longest first, then smallest id, in one number: such an aggregate needs no sorting.
    order = F.col("chars").cast("decimal(11,0)") * F.lit(Decimal(10**20)) - F.col("doc_id")
    stays = [F.count("*").alias("group_size"), F.max_by("doc_id", order).alias("keep_id")]

    entries = scratch.save(rows.groupBy("key", "digest").agg(*stays))
    repeated = small_side(entries.where("group_size > 1").select("key").distinct())
    if bucket_entries is None:
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_entries = entries.count() // (8 * tasks) + 1
    cells, depth = directory(entries, bucket_entries)
    cells = small_side(scratch.save(cells))

    def placed(keyed: DataFrame) -> DataFrame:
        return keyed.withColumn("cell", _cell(depth)).join(cells, "cell").drop("cell")

    compared = placed(texts.join(repeated, "key", "left_semi")).groupBy("bucket", "key", "text").agg(*stays)
    chained = placed(entries.where("group_size = 1")).unionByName(
        compared.where("group_size > 1").select("bucket", "key", F.sha2("text", 256).alias("digest"), "group_size", "keep_id")
    )
    index = scratch.save(chained.repartition("bucket").sortWithinPartitions("bucket", "key", "digest"))

    found = placed(rows).join(index, ["bucket", "key", "digest"])
    return scratch.finish(found.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    ))


def directory(keys: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """(cell, bucket) for every value of the leading bits of a key, and how many bits these are.

    The number of cells doubles until none has more than ``bucket_entries`` rows of ``keys`` (or
    is as fine as it gets), so it stays in proportion to the number of full buckets. A bucket is the
    widest run of cells with a common prefix that is within the capacity.
    """
    depth = 0
    while True:
        cells = keys.groupBy(_cell(depth).alias("cell")).agg(F.count("*").alias("n"))
        fullest, total = cells.agg(F.max("n"), F.sum("n")).first()
        if (fullest or 0) <= bucket_entries or depth == MAX_DEPTH:
            break
        depth = min(MAX_DEPTH, max(depth + 1, (total // bucket_entries).bit_length()))
    bucket = F.concat_ws("/", F.lit(depth), "cell")
    for bits in range(depth - 1, -1, -1):
        prefix = F.shiftright("cell", depth - bits)
        fits = F.sum("n").over(W.partitionBy(prefix)) <= bucket_entries
        cells = cells.withColumn(f"fits{bits}", fits)
        bucket = F.when(F.col(f"fits{bits}"), F.concat_ws("/", F.lit(bits), prefix)).otherwise(bucket)
    return cells.select("cell", bucket.alias("bucket")), depth


def _cell(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
