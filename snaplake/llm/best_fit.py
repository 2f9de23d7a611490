"""Packed token matrices by best-fit-decreasing.

Documents become token ids, each closed by an end id, and are packed into rows of fixed length.
Longer documents are split into full rows and a rest; nothing is dropped. The rests are placed from
the longest to the shortest, each into the fullest row that still has room, found with a segment
tree over free capacities. Each task packs its own documents in groups of bounded size, so nothing
is shuffled and memory doesn't grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.word_tokens import word_tokens

SCHEMA = "row_id long, ids binary, cu_seqlens array<int>, resets array<int>, doc_ids array<long>, doc_starts array<long>"
GROUP_TOKENS = 2_000_000

Segment = tuple[int, int, np.ndarray]  # document id, where the segment starts in it, ids


class Capacities:
    """Open rows by free capacity, with a search for the least capacity that is enough."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)  # rows below each node of the tree
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The (row, capacity) with the least capacity of at least ``size``, no longer open."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: what is larger lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.rows[capacity].pop(), capacity

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += change
            node >>= 1


def best_fit(segments: Iterable[Segment], length: int) -> list[list[Segment]]:
    """Rows of segments that hold at most ``length`` ids together."""
    rows: list[list[Segment]] = []
    free = Capacities(length)
    for segment in sorted(segments, key=lambda s: -len(s[2])):
        found = free.take(len(segment[2]))
        if found is None:
            found = len(rows), length
            rows.append([])
        row, capacity = found
        rows[row].append(segment)
        free.put(row, capacity - len(segment[2]))
    return rows


def split(doc_id: int, ids: np.ndarray, length: int) -> Iterator[Segment]:
    """A document's ids in segments of ``length``, the last one shorter."""
    for start in range(0, len(ids), length):
        yield doc_id, start, ids[start : start + length]


def pack_rows(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of the packed matrix.

    * ``row_id``: unique, not gapless;
    * ``ids``: ``length`` little-endian unsigned 32-bit ids, filled up with ``end_id``;
    * ``cu_seqlens``: where segments end, from 0 on, as attention kernels take them;
    * ``resets``: the columns where position ids start again from 0, the filling's own included;
    * ``doc_ids``, ``doc_starts``: each segment's document, and how many of its ids come before.

    ``tokenizer`` is the text of a ``tokenizers`` definition (see :mod:`.word_tokens`). Every
    document ends with ``end_id``, so an empty or NULL text is one id. Repeated rows are packed as
    often as they come; an empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition.value)
        next_id = TaskContext.get().partitionId() << 40
        for group in _groups(batches, words, end_id, length):
            for i in range(0, len(group), 1000):
                rows = group[i : i + 1000]
                yield _batch(rows, next_id, end_id, length)
                next_id += len(rows)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(packed, SCHEMA)


def _groups(batches: Iterator[pa.RecordBatch], words, end_id: int, length: int) -> Iterator[list[list[Segment]]]:
    """Packed rows of the documents that come in, a bounded number of ids at a time."""
    segments, held = [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode_all(batch.column(1))):
            ids = np.append(ids, np.uint32(end_id))
            segments += split(doc_id, ids, length)
            held += len(ids)
            if held >= GROUP_TOKENS:
                yield best_fit(segments, length)
                segments, held = [], 0
    if segments:
        yield best_fit(segments, length)


def _batch(rows: list[list[Segment]], first_id: int, end_id: int, length: int) -> pa.RecordBatch:
    matrix = np.full((len(rows), length), end_id, dtype="<u4")
    ends, resets = [], []
    for line, row in zip(matrix, rows):
        at = np.cumsum([0, *(len(ids) for _, _, ids in row)]).tolist()
        line[: at[-1]] = np.concatenate([ids for _, _, ids in row])
        ends.append(at)
        resets.append(at if at[-1] < length else at[:-1])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(range(first_id, first_id + len(rows)), pa.int64()),
            pa.array([line.tobytes() for line in matrix], pa.binary()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array(resets, pa.list_(pa.int32())),
            pa.array([[doc_id for doc_id, _, _ in row] for row in rows], pa.list_(pa.int64())),
            pa.array([[start for _, start, _ in row] for row in rows], pa.list_(pa.int64())),
        ],
        names=["row_id", "ids", "cu_seqlens", "resets", "doc_ids", "doc_starts"],
    )
