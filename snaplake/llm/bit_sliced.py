"""Exact top-k search by inner product over a bit-sliced index.

Vectors become integers, and an index block holds, for each component and each binary digit, one
bitmap over the block's rows. A query's scores are then sums of bitmaps: each binary digit of a
query component adds the component's slices, shifted, with carries passed on by bitwise logic over
all rows at once. The result is a bit-sliced score. Its slices are read from the most significant
one down to split rows into those surely among the best, those surely not, and those still tied;
ties at the boundary go to the smallest ids.

Each block of rows has a task of its own, which builds the block's slices once. All queries pass by
in blocks, and at most k rows of the block are returned for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from snaplake.llm.common import Scratch

BLOCK_ROWS = 8_192
BLOCK_QUERIES = 512
LARGEST = 2.0**62  # differences of smaller whole components fit 64 bits


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL, and all its components finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole(component: Column, scale: int) -> Column:
    """floor(scale * component); an error if that is ``LARGEST`` or more in size."""
    scaled = component.cast("double") * scale
    return F.when(F.abs(scaled) < LARGEST, F.floor(scaled)).otherwise(
        F.raise_error(F.concat(F.lit("vector component too large for an exact score: "), component.cast("string"))).cast("long")
    )


class Slices:
    """The bitmaps of one block of integer vectors, a bit per row."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.low = int(vectors.min(initial=0))
        raised = (vectors - self.low).astype(np.uint64)
        self.digits = max(1, int(raised.max(initial=0)).bit_length())
        self.words = -(-len(vectors) // 64)
        self.top = (1 << self.digits) - 1
        filled = np.zeros((self.words * 64, vectors.shape[1]), dtype=np.uint64)
        filled[: len(vectors)] = raised
        bitmaps = np.stack([self._packed((filled >> np.uint64(j)) & np.uint64(1)) for j in range(self.digits)], axis=1)
        self.signed = np.stack([bitmaps, ~bitmaps])  # for positive and for negative query components
        self.rows = self._packed((np.arange(self.words * 64) < len(vectors))[:, None])[0]

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        """Rows of bits, one per column of ``bits``, in 64-bit words."""
        return np.packbits(np.ascontiguousarray(bits.T, dtype=np.uint8), axis=1, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of all rows' scores, least significant first, and what must be added to them."""
        size = np.abs(query)
        negative = (query < 0).astype(int)
        addends: dict[int, list[np.ndarray]] = {}
        for b in range(int(size.max(initial=0)).bit_length()):
            at = np.flatnonzero((size >> b) & 1)
            if len(at):
                for j in range(self.digits):
                    addends.setdefault(b + j, []).append(self.signed[negative[at], at, j])
        out, place = [], 0
        while addends:
            stack = np.concatenate(addends.pop(place, [np.zeros((1, self.words), dtype=np.uint64)]))
            while len(stack) > 1:
                third = len(stack) // 3 or 1
                a, b = stack[:third], stack[third : 2 * third]
                c = stack[2 * third : 3 * third] if len(stack) > 2 else np.zeros_like(a)
                odd = a ^ b
                addends.setdefault(place + 1, []).append((a & b) | (odd & c))
                stack = np.concatenate([odd ^ c, stack[3 * third :]])
            out.append(stack[0])
            place += 1
        # Python numbers, as these can be beyond 64 bits.
        return out, self.low * sum(query.tolist()) - self.top * sum(size[query < 0].tolist())

    def best(self, query: np.ndarray, k: int, without: int | None = None) -> list[tuple[int, int]]:
        """The (row, score) of the k highest scores, ties to the first rows; ``without`` is left out."""
        slices, added = self.scores(query)
        sure, tied = np.zeros_like(self.rows), self.rows.copy()
        if without is not None:
            tied[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        for digit in reversed(slices):
            higher = tied & digit
            n = int(np.bitwise_count(sure | higher).sum())
            if n > k:
                tied = higher
            else:
                sure |= higher
                tied &= ~digit
        rows = _rows(sure)
        rows = np.concatenate([rows, _rows(tied)[: k - len(rows)]])
        totals = [added] * len(rows)
        for place, digit in enumerate(slices):
            bits = (digit[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
            totals = [total + (int(bit) << place) for total, bit in zip(totals, bits)]
        return list(zip(rows.tolist(), totals))


def _rows(bitmap: np.ndarray) -> np.ndarray:
    """The numbers of the bits that are set, in order."""
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return words[at] * 64 + bit


def nearest(
    vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k best rows for each query: query_id, rank (from 1), vec_id, score.

    ``queries`` is a condition over ``vec_id`` that tells which rows are queries; each is compared
    with all rows but itself. A component x counts as floor(scale * x), a score is the inner product
    of these integers, and ties go to the smaller id. Vectors that are NULL, or have a component
    that is NULL or not finite, take no part. A component whose integer has 2**62 or more in size, or
    a score among the best that doesn't fit 64 bits, is an error. A shorter vector counts as filled up
    with zeros. Ids should be distinct integers. With k or fewer other rows all are
    returned; a single row or an empty table gives no result.
    """
    scratch = Scratch(vectors.sparkSession, "top-k")
    rows = scratch.save(
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
        .where(usable(F.col("vector"))).select("vec_id", F.transform("vector", lambda x: whole(x, scale)).alias("vector"))
    )
    asking = rows.where(queries)
    width, low, high = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width = width or 0
    kind = np.int32 if -(2**31) <= (low or 0) and (high or 0) < 2**31 else np.int64
    row_blocks, query_blocks = rows.count() // BLOCK_ROWS + 1, asking.count() // BLOCK_QUERIES + 1
    blocks = _in_blocks(rows, row_blocks, width, kind).withColumn("turn", F.lit(0))
    asked = _in_blocks(asking, query_blocks, width, kind).withColumn("turn", F.col("block") + 1)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    # A block's rows come first, then the queries.
    meetings = blocks.unionByName(asked).repartitionById(row_blocks, F.col("block")).sortWithinPartitions("block", "turn")

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            for block, turn, ids, matrix in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(ids, dtype=np.int64)
                vectors = np.frombuffer(matrix, dtype=kind).reshape(len(ids), width).astype(np.int64)
                if turn == 0:
                    at, row_ids, slices = block, ids, Slices(vectors)
                    own = {vec_id: row for row, vec_id in enumerate(ids.tolist())}
                elif block == at:  # else no row fell into the queries' block
                    found = []
                    for query_id, query in zip(ids.tolist(), vectors):
                        best = slices.best(query, k, own.get(query_id))
                        found += [(query_id, int(row_ids[row]), score) for row, score in best]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"]
                    )

    met = meetings.select("block", "turn", "ids", "matrix").mapInArrow(answers, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scratch.finish(met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _in_blocks(rows: DataFrame, blocks: int, width: int, kind: type) -> DataFrame:
    """The rows in about equal blocks: block, ids and vectors as matrices of ``kind``, ordered by id."""

    def stacked(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        matrix = np.zeros((len(group), width), dtype=kind)
        for line, vector in zip(matrix, group["vector"].to_pylist()):
            line[: len(vector)] = vector
        ids = group["vec_id"].to_numpy().astype(np.int64)
        return pa.table({"block": pa.array([group["block"][0].as_py()], pa.int32()), "ids": [ids.tobytes()], "matrix": [matrix.tobytes()]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    return rows.withColumn("block", block).groupBy("block").applyInArrow(stacked, "block int, ids binary, matrix binary")
