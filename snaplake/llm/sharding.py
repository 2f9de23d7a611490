"""Shards of nearly equal size by histogram sort.

Documents are ordered by a hash of their text, then by id, so that equal texts stand together. The
boundaries between shards are found by counting: each round adds up the exact bytes between probe
keys over all rows, and only the cells in which a boundary must lie are probed again, more finely.
When every boundary is close enough, rows go to their shard in one exchange.

A group of equal texts stays in one shard, unless it is large enough to make shards uneven; then
the search goes on inside the group, over document ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from snaplake.llm.common import Scratch

ROW_BYTES = 16
PROBE_BITS = 10
LOWEST = -(2**63)


@dataclass(frozen=True)
class Boundary:
    """Rows from this (place, doc_id) on belong to later shards."""

    place: int
    doc_id: int = LOWEST


def size_of(text: Column) -> Column:
    """What a document counts for: its UTF-8 bytes (NULL: none) and a fixed amount for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def place_of(text: Column) -> Column:
    """Where a text stands in the order, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 1)


def balanced_shards(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.001
) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0), slot (gapless from 0).

    Sizes of shards differ by about one document at most, or by half a group of equal texts if that
    is under a tenth of a shard; ``tolerance``, as a share of a shard, is where the search for a
    boundary may stop. NULL texts count as empty ones. Ids should be distinct integers. With fewer
    documents than shards some shards stay empty; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.col("text")
    rows = scratch.save(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id", size_of(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        place_of(text).alias("place"),
    ))
    placed = rows.withColumn("shard", shard_of(boundaries(rows, shards, tolerance), F.col("place"), F.col("doc_id")))

    # A shard is numbered in pieces of bounded size, each from where the one before it ends.
    pieces = rows.count() // (shards * 100_000) + 8
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("doc_id", "place"), F.lit(pieces)))
    before = F.sum("n").over(W.partitionBy("shard").orderBy("piece")) - F.col("n")
    starts = placed.groupBy("shard", "piece").agg(F.count("*").alias("n")).select("shard", "piece", before.alias("start"))
    within = F.row_number().over(W.partitionBy("shard", "piece").orderBy("place", "doc_id")) - 1
    numbered = placed.withColumn("within", within).join(F.broadcast(starts), ["shard", "piece"])
    return scratch.finish(numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot")
    ))


def write_shards(docs: DataFrame, path: str, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole documents, all columns, as Parquet with a folder ``shard=N`` for each shard.

    The documents are read once to find the boundaries and once to be moved.
    """
    text, doc_id = F.col(text_col), F.col(id_col)
    keys = docs.select(doc_id.alias("doc_id"), size_of(text).alias("size"), place_of(text).alias("place"))
    found = boundaries(keys, shards)
    shard = shard_of(found, place_of(text), doc_id)
    spread = F.pmod(F.xxhash64(doc_id), F.lit(8))
    docs.withColumn("shard", shard).repartition("shard", spread).write.partitionBy("shard").parquet(path)


def shard_of(found: list[Boundary], place: Column, doc_id: Column) -> Column:
    """The number of boundaries at or before a row."""
    shard = F.lit(0)
    for at in found:
        shard = shard + F.when((place > at.place) | ((place == at.place) & (doc_id >= at.doc_id)), 1).otherwise(0)
    return shard.cast("int")


def boundaries(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[Boundary]:
    """The ``shards`` - 1 boundaries that split ``rows`` (doc_id, size, place) evenly by size."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    wanted = {k: k * share for k in range(1, shards)}
    found = {}
    hot: dict[int, dict[int, float]] = {}
    for k, (place, below, group) in _search(rows, F.col("place"), wanted, tolerance * share).items():
        if group > share / 10:
            hot.setdefault(place, {})[k] = wanted[k] - below
        else:
            found[k] = Boundary(min(place + _past(wanted[k] - below, group), 2**63 - 1))
    for place, inside in hot.items():
        # Shifted so that ids sort as unsigned numbers.
        ids = F.col("doc_id").bitwiseXOR(F.lit(LOWEST))
        for k, (at, below, last) in _search(rows.where(F.col("place") == place), ids, inside, tolerance * share).items():
            at += _past(inside[k] - below, last)
            found[k] = Boundary(place, at + LOWEST) if at < 2**64 else Boundary(place + 1)
    return [found[k] for k in sorted(found)]


def _past(missing: float, size: int) -> bool:
    """Whether a boundary lies better after rows of this size than before them."""
    return size > 0 and missing > size / 2


def _search(rows: DataFrame, key: Column, wanted: dict[int, float], near: float) -> dict[int, tuple[int, int, int]]:
    """For each wanted number of bytes, (key, bytes below it, bytes of the rows that have it).

    ``key`` is an unsigned 64-bit number. Where a probe is within ``near`` of what is wanted, the
    probe is the key and the last number is 0. Otherwise it is the key that the boundary falls on.
    At most ``len(wanted)`` * 2**PROBE_BITS sums reach the driver in a round.
    """
    found, shift = {}, 64
    open_cells = {k: (0, 0) for k in wanted}  # cell of 2**shift keys, and the bytes below it
    while open_cells:
        inside = rows
        if shift < 64:
            inside = rows.where(F.shiftrightunsigned(key, shift).isin(sorted({cell for cell, _ in open_cells.values()})))
        finer = max(0, shift - PROBE_BITS)
        probes = inside.groupBy(F.shiftrightunsigned(key, finer).alias("cell")).agg(
            F.sum("size").alias("size"), F.min(key).alias("first"), F.max(key).alias("last")
        )
        cells: dict[int, list[tuple[int, int, int, int]]] = {}
        for cell, size, first, last in probes.collect():
            cell %= 2**64
            cells.setdefault(cell >> (shift - finer), []).append((cell, size, first % 2**64, last % 2**64))
        still_open = {}
        for k, (coarse, below) in open_cells.items():
            for cell, size, first, last in sorted(cells.get(coarse, [])):
                if below + size < wanted[k] - near:
                    below += size
                elif abs(wanted[k] - below) <= near:
                    found[k] = (cell << finer, below, 0)
                    break
                elif abs(wanted[k] - below - size) <= near:
                    found[k] = ((cell + 1) << finer, below + size, 0)
                    break
                elif first == last:
                    found[k] = (first, below, size)
                    break
                else:
                    still_open[k] = (cell, below)
                    break
            else:  # nothing left to split: all rows lie below
                found[k] = (2**63 - 1, below, 0)
        open_cells, shift = still_open, finer
    return found
