"""Ranked lexical search over bit-sliced Bloom signatures, with exact results.

Each document has a Bloom signature of its terms. Documents of about equal length form a block, whose
signatures are stored bit by bit: one bitmap over the block's documents for each bit. The documents
that may hold a term are then the AND of a few bitmaps. A term that occurs 2, 4, 8 ... times in a
document also enters its signature once for each of these steps, so the bitmaps tell about how often
it occurs, never too low. Summed with the terms' weights, they bound each document's score from above.

The documents with the highest bounds are scored first. Their exact scores tell what the k-th best
document reaches at least; every document whose bound is not below that is then scored exactly.

A score is that of BM25 in whole numbers, with k1 = 0.8 and b = 0.75 (see :func:`contribution`).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from xxhash import xxh64_intdigest

from snaplake.llm.common import Scratch, small_side

BITS_PER_KEY = 12
PROBES = 3
BLOCK_DOCS = 512
BLOCK_BITS = 1 << 25  # a block of long documents has fewer of them
BUFFER_TERMS = 1_000_000
ITEMS_AT_ONCE = 1000
FIRST_SCORED = 50  # documents for each item, or k if that is more
LAST = 2**63  # where a NULL id stands

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_FOLDED = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32 for byte in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; none for NULL."""
    return (text or b"").translate(_FOLDED).split()


def contribution(count, length_factor):
    """What a term adds to a score for each unit of its weight; grows with ``count``."""
    return 1_000_000_000 * count // (1000 * count + 8 * length_factor)


def length_factor(length, docs: int, terms: int):
    """100 for a document of average length."""
    return 25 + 75 * length * docs // max(terms, 1)


def weight(docs: int, holding: int) -> int:
    """How much a term tells that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


@dataclass
class Block:
    """Signatures of documents of about equal length, bit by bit."""

    keys: np.ndarray  # one for each document
    lengths: np.ndarray
    slices: np.ndarray  # a bitmap over the documents for each bit
    steps: int  # how often the most frequent term entered a signature

    @classmethod
    def of(cls, keys: list[int], counts: list[Counter]) -> Block:
        """A block of the documents with these keys and term counts."""
        sizes = [len(c) for c in counts]
        hashes = np.fromiter((xxh64_intdigest(term) for c in counts for term in c), np.uint64, sum(sizes))
        times = np.fromiter((n for c in counts for n in c.values()), np.int64, sum(sizes))
        docs = np.repeat(np.arange(len(counts)), sizes)
        steps = int(times.max(initial=0)).bit_length()
        entries = np.bincount(docs, weights=np.frexp(times)[1], minlength=1).max(initial=0)
        bits = np.zeros((int(BITS_PER_KEY * entries) + 64, -(-len(counts) // 8) * 8), dtype=np.uint8)
        for step in range(steps):
            often = times >> step > 0
            for places in _places(hashes[often], step, len(bits)):
                bits[places, docs[often]] = 1
        return cls(np.array(keys, dtype=np.int64), np.array([c.total() for c in counts]), np.packbits(bits, axis=1, bitorder="little"), steps)

    def at_most(self, hashes: np.ndarray, factor: int) -> np.ndarray:
        """For each term and document, a bound of the term's :func:`contribution`; ``factor`` is the
        least length factor of the block's documents."""
        total = np.zeros((len(hashes), len(self.keys)))
        left = np.arange(len(hashes))
        for step in range(self.steps):
            held = np.bitwise_and.reduce([self.slices[places] for places in _places(hashes[left], step, len(self.slices))])
            some = held.any(axis=1)
            left, held = left[some], held[some]
            more = contribution(2 ** (step + 1) - 1, factor) - contribution(2**step - 1, factor)
            total[left] += float(more) * np.unpackbits(held, axis=1, count=len(self.keys), bitorder="little")
        return total


def _places(hashes: np.ndarray, step: int, size: int) -> list[np.ndarray]:
    """Where terms that occur 2**step times or more have their bits."""
    start, stride = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
    return [(start + np.uint64(PROBES * step + i) * stride) % np.uint64(size) for i in range(PROBES)]


class Items:
    """A set of queries: their terms by number, and how often each item has them."""

    def __init__(self, texts: list[bytes | None]) -> None:
        counts = [Counter(terms_of(text)) for text in texts]
        self.terms = {term: n for n, term in enumerate(sorted(set().union(*counts)))}
        self.of_item = [(np.array([self.terms[t] for t in c], dtype=np.int64), np.array([*c.values()], dtype=np.int64)) for c in counts]
        self.hashes = np.fromiter(map(xxh64_intdigest, self.terms), np.uint64, len(self.terms))

    def weigh(self, docs: int, terms: int, holding: dict[int, int]) -> None:
        """Set the corpus's numbers: documents and terms in all, and the documents that have each term."""
        self.docs, self.length = docs, terms
        weights = np.array([weight(docs, holding.get(n, 0)) for n in range(len(self.terms))], dtype=np.int64)
        self.of_item = [(terms, times * weights[terms]) for terms, times in self.of_item]
        self.of_term: list[list[tuple[int, int]]] = [[] for _ in self.terms]
        for item, (terms, weighted) in enumerate(self.of_item):
            for term, value in zip(terms.tolist(), weighted.tolist()):
                self.of_term[term].append((item, value))

    def bounds(self, block: Block) -> np.ndarray:
        """For each item and document of a block, a number that the score doesn't exceed."""
        most = block.at_most(self.hashes, length_factor(int(block.lengths.min()), self.docs, self.length))
        return np.array([weighted.astype(float) @ most[terms] for terms, weighted in self.of_item])

    def scores(self, text: bytes | None) -> dict[int, int]:
        """A document's exact score for each item that shares a term with it."""
        found: dict[int, int] = {}
        terms = terms_of(text)
        factor = length_factor(len(terms), self.docs, self.length)
        for term, count in Counter(terms).items():
            if term in self.terms:
                value = contribution(count, factor)
                for item, weighted in self.of_term[self.terms[term]]:
                    found[item] = found.get(item, 0) + weighted * value
        return found


class Best:
    """The ``k`` highest entries for each item, beginning at a least value for each."""

    def __init__(self, k: int, least: list[int]) -> None:
        self.k, self.least = k, least
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in least]

    def add(self, item: int, value: int, key: int) -> None:
        """Of equal values, the higher key counts as better."""
        if value >= self.least[item]:
            heap = self.heaps[item]
            if len(heap) < self.k:
                heappush(heap, (value, key))
            else:
                heappushpop(heap, (value, key))
                self.least[item] = max(self.least[item], heap[0][0])

    def rows(self) -> list[tuple[int, int, int]]:
        return [(item, key, value) for item, heap in enumerate(self.heaps) for value, key in heap]


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank (from 1), doc_id, score.

    ``queries`` has the column ``item_col`` and texts in ``text_col``; a term that repeats in a query
    counts each time. Only scores above 0 count, and equal ones are ranked by id, NULL last. NULL and
    empty texts have no terms: such documents are never found, such queries find nothing, and the
    average length leaves them out. Repeated rows are documents and queries of their own; queries that
    share an id are told apart only by their rows. Empty tables give an empty result.

    Queries are taken a thousand or so at a time, each time with a signature index of their own run.
    """
    scratch = Scratch(docs.sparkSession, "bloom-rank")
    doc_id, text = F.col(id_col).cast("long"), F.col(text_col).cast("binary")
    docs = docs.select(F.xxhash64(doc_id, text).alias("key"), doc_id.alias("doc_id"), text.alias("text"))
    queries = queries.select(F.col(item_col).cast("long").alias("item_id"), text.alias("text"))
    parts = queries.count() // ITEMS_AT_ONCE + 1
    results = []
    for part in range(parts):
        asked = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _rank(docs, Items([row.text for row in asked]), len(asked), k, scratch)
        names = docs.sparkSession.createDataFrame([(n, row.item_id) for n, row in enumerate(asked)], "item int, item_id long")
        results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    everything = results[0]
    for more in results[1:]:
        everything = everything.union(more)
    return scratch.finish(everything)


def _rank(docs: DataFrame, items: Items, n_items: int, k: int, scratch: Scratch) -> DataFrame:
    """item (its number), rank, doc_id and score of the best documents."""
    context = docs.sparkSession.sparkContext
    index = scratch.save(_index(docs, context.broadcast(items.terms)))
    total, length = index.agg(F.sum("docs"), F.sum("terms")).first()
    holding = index.where("term IS NOT NULL").groupBy("term").agg(F.sum("holding").alias("n"))
    items.weigh(total or 0, length or 0, {row.term: row.n for row in holding.collect()})
    shared = context.broadcast(items)
    blocks = index.where("keys IS NOT NULL").select("keys", "lengths", "slices", "steps")

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(max(k, FIRST_SCORED), [1] * n_items)
        for block in _blocks(batches):
            bounds = shared.value.bounds(block)
            for item, at in zip(*np.nonzero(bounds >= np.array(best.least)[:, None])):
                best.add(item, int(bounds[item, at]), int(block.keys[at]))
        yield _rows(best.rows(), ["item", "key", "bound"])

    by_bound = W.partitionBy("item").orderBy(F.desc("bound"), "key")
    first = blocks.mapInArrow(highest, "item int, key long, bound long").withColumn("n", F.row_number().over(by_bound))
    first = scratch.save(first.where(F.col("n") <= max(k, FIRST_SCORED)).select("key").distinct())
    reached = scratch.save(_scored(docs, first, shared, k, [1] * n_items))
    by_score = W.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reached.withColumn("rank", F.row_number().over(by_score))
    least = [1] * n_items
    for row in ranked.where(F.col("rank") == k).select("item", "score").collect():
        least[row.item] = row.score

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            among = (shared.value.bounds(block) >= np.array(least)[:, None]).any(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(block.keys[among])], names=["key"])

    candidates = scratch.save(blocks.mapInArrow(possible, "key long").distinct())
    best = _scored(docs, candidates, shared, k, least).withColumn("rank", F.row_number().over(by_score))
    return scratch.save(best.where(F.col("rank") <= k).select("item", "rank", "doc_id", "score"))


def _index(docs: DataFrame, terms) -> DataFrame:
    """Blocks of signatures, with the number of documents that have terms and of their terms; then, for
    each of ``terms`` by number, how many documents have it. All of this once for each task."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holding = terms.value, Counter()
        held, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = Counter(terms_of(text.as_py()))
                if counts:
                    holding.update([known[term] for term in counts if term in known])
                    held.append((counts.total(), key, counts))
                    size += held[-1][0]
                if size >= BUFFER_TERMS:
                    yield from map(_block_row, _in_blocks(held))
                    held, size = [], 0
        yield from map(_block_row, _in_blocks(held))
        none = [None] * len(holding)
        yield _index_batch([none, none, none, none, none, none, [*holding], [*holding.values()]])

    return docs.select("key", "text").mapInArrow(indexed, ", ".join(f"{name} {kind}" for name, kind, _ in _INDEX))


_INDEX = [
    ("keys", "binary", pa.binary()), ("lengths", "binary", pa.binary()), ("slices", "binary", pa.binary()), ("steps", "int", pa.int32()),
    ("docs", "long", pa.int64()), ("terms", "long", pa.int64()), ("term", "int", pa.int32()), ("holding", "long", pa.int64()),
]


def _index_batch(columns: list[list]) -> pa.RecordBatch:
    arrays = [pa.array(column, kind) for column, (_, _, kind) in zip(columns, _INDEX)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _, _ in _INDEX])


def _in_blocks(docs: list[tuple[int, int, Counter]]) -> Iterator[Block]:
    """Blocks of documents of about equal length."""
    docs.sort(key=lambda doc: doc[:2], reverse=True)
    start = 0
    while start < len(docs):
        # The first one is the longest, and its terms set the size of all signatures.
        size = min(BLOCK_DOCS, max(8, BLOCK_BITS // (BITS_PER_KEY * docs[start][0])))
        block = docs[start : start + size]
        yield Block.of([key for _, key, _ in block], [counts for _, _, counts in block])
        start += size


def _block_row(block: Block) -> pa.RecordBatch:
    data = [block.keys.tobytes(), block.lengths.astype(np.int64).tobytes(), block.slices.tobytes(), block.steps]
    return _index_batch([[value] for value in [*data, len(block.keys), int(block.lengths.sum()), None, None]])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The stored blocks that come in."""
    for batch in batches:
        for keys, lengths, slices, steps in zip(*batch.columns):
            keys = np.frombuffer(keys.as_buffer(), dtype=np.int64)
            bitmaps = np.frombuffer(slices.as_buffer(), dtype=np.uint8).reshape(-1, -(-len(keys) // 8))
            yield Block(keys, np.frombuffer(lengths.as_buffer(), dtype=np.int64), bitmaps, steps.as_py())


def _scored(docs: DataFrame, wanted: DataFrame, items, k: int, least: list[int]) -> DataFrame:
    """Exact scores (item, doc_id, score) of the documents whose keys are ``wanted``: for each item the
    ``k`` best of each task, none below ``least``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k, list(least))
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for item, score in items.value.scores(text.as_py()).items():
                    best.add(item, score, -LAST if doc_id is None else -doc_id)
        yield _rows([(item, None if key == -LAST else -key, score) for item, key, score in best.rows()], ["item", "doc_id", "score"])

    matching = docs.join(small_side(wanted), "key", "left_semi").select("doc_id", "text")
    return matching.mapInArrow(scored, "item int, doc_id long, score long")


def _rows(rows: list[tuple[int, int, int]], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], names=names)
