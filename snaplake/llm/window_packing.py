"""Order-preserving packing: documents stay in order, and dynamic programming chooses the cuts.

The token ids of successive documents form one stream, which is cut into sequences. Cuts lie at the
ends of documents (free) or sentences (a small penalty); only in sentences that are very long are
there cuts within (a larger one). A sequence is padded to the full length, unless its length is a
power of two. The cheapest cuts minimise padding plus penalties.

For padded sequences the best previous cut is the least of a sliding window, which a monotone queue
keeps at hand; for powers of two there is one candidate each. Each task packs the documents that it
reads, in stretches of bounded size: the last sequence of a stretch begins the next one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.word_tokens import WordTokens, word_tokens

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
STRETCH_TOKENS = 1_000_000
# Costs in padding tokens.
SENTENCE_CUT = 4
FORCED_CUT = 16
NEW_SEQUENCE = 8
LONGEST_GAP = 64  # of ids without a cut


def best_cuts(ends: list[int], penalties: list[int], length: int) -> list[int]:
    """The chosen ones of ``ends`` (increasing; the last is always chosen), as numbers into it.

    ``penalties`` has the cost of a cut at each end. No two ends in a row may be more than
    ``length`` apart, the first from 0 included.
    """
    places = np.array([0, *ends])
    earliest = np.searchsorted(places, places[1:] - length).tolist()
    unpadded, until = _power_of_two_before(places, length)
    cost, previous = [0], [0]
    reach = [0]  # cost + place
    window = deque([0])  # cuts, increasing in reach
    after = 0
    for j, (place, penalty, first, upto) in enumerate(zip(ends, penalties, earliest, until), 1):
        while window[0] < first:
            window.popleft()
        back = window[0]
        best = reach[back] + length - place
        if after != upto:
            for i in unpadded[after:upto]:
                if cost[i] < best:
                    best, back = cost[i], i
            after = upto
        best += penalty + NEW_SEQUENCE
        cost.append(best)
        previous.append(back)
        best += place
        while window and reach[window[-1]] >= best:
            window.pop()
        window.append(j)
        reach.append(best)
    cuts, j = [], len(ends)
    while j:
        cuts.append(j - 1)
        j = previous[j]
    return cuts[::-1]


def _power_of_two_before(places: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """For each place but the first, the places that lie a power of two up to ``length`` before it,
    nearest first, as numbers into ``places``: all in one list, and where each one's part ends."""
    number = np.full(places[-1] + 1, -1)
    number[places] = np.arange(len(places))
    powers = 1 << np.arange(length.bit_length())
    before = places[1:, None] - powers
    found = np.where(before >= 0, number[np.maximum(before, 0)], -1)
    return found[found >= 0].tolist(), np.cumsum((found >= 0).sum(axis=1)).tolist()


def padding(used: int, length: int) -> int:
    """Padding of a sequence with ``used`` ids: none for a power of two."""
    return 0 if used & (used - 1) == 0 else length - used


def _last_sequences(start: int, end: int, length: int) -> list[int]:
    """Ends of the sequences for the end of a stream: one, or powers of two if that is cheaper."""
    rest, ends = end - start, []
    if padding(rest, length) <= rest.bit_count() * (FORCED_CUT + NEW_SEQUENCE):
        return [end]
    while rest:
        start += 1 << (rest.bit_length() - 1)
        rest = end - start
        ends.append(start)
    return ends


class Stream:
    """Documents waiting to be cut into sequences, with the places where cuts may lie."""

    def __init__(self, length: int, sentence_ends: np.ndarray) -> None:
        self.length, self.sentence_ends = length, sentence_ends
        self.docs: list[tuple[int, np.ndarray, int]] = []  # id, token ids, where they start
        self.size = 0
        self.done = 0  # ids already in sequences

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, self.size))
        self.size += len(ids)

    def cut(self, last: bool) -> Iterator[tuple[int, int]]:
        """(start, end) of sequences; unless it is the ``last`` time, what follows them stays."""
        ends, penalties = self._places()
        chosen = [ends[i] + self.done for i in best_cuts(ends, penalties, self.length)]
        start = chosen[-2] if len(chosen) > 1 else self.done
        chosen[-1:] = _last_sequences(start, chosen[-1], self.length) if last else []
        for end in chosen:
            yield self.done, end
            self.done = end

    def _places(self) -> tuple[list[int], list[int]]:
        """Where cuts may lie, counted from the last sequence's end, and what they cost."""
        natural, closing = [], []
        for _, ids, start in self.docs:
            natural += [np.flatnonzero(self.sentence_ends[ids[:-1]]) + (start + 1 - self.done), [start + len(ids) - self.done]]
            closing.append(start + len(ids) - self.done)
        ends = np.concatenate(natural)
        ends = ends[ends > 0]
        before = np.concatenate([[0], ends[:-1]])
        steps = (ends - before - 1) // LONGEST_GAP + 1  # the last one leads to the end itself
        last = np.cumsum(steps) - 1
        step = np.arange(last[-1] + 1) - np.repeat(last - steps, steps)
        places = np.repeat(before, steps) + step * LONGEST_GAP
        penalties = np.full(len(places), FORCED_CUT)
        places[last] = ends
        penalties[last] = np.where(np.isin(ends, closing), 0, SENTENCE_CUT)
        return places.tolist(), penalties.tolist()

    def pieces(self, start: int, end: int) -> Iterator[tuple[int, int, int, int, int, int]]:
        """(doc_id, start, length, crc32, doc_tokens, offset) of what lies in a sequence."""
        first = bisect_right(self.docs, start, key=lambda doc: doc[2]) - 1
        for doc_id, ids, at in self.docs[first:]:
            if at >= end:
                break
            own = ids[max(0, start - at) : end - at]
            yield doc_id, max(0, start - at), len(own), crc32(own.tobytes()), len(ids), max(0, at - start)

    def forget(self) -> None:
        """Drop the documents that lie in sequences as a whole."""
        self.docs = [doc for doc in self.docs if doc[2] + len(doc[1]) > self.done]


def pack_windows(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it starts in it, its length and a checksum of its ids,
    the document's number of ids, the sequence that holds it and its offset there.

    Sequences have at most ``length`` ids; documents follow each other in the order they are read,
    task by task. Each document is closed by ``end_id``, so an empty or NULL text is one id.
    ``tokenizer`` is the text of a ``tokenizers`` definition (see :mod:`.word_tokens`). sequence_id
    is unique, not gapless. Repeated rows are packed as often as they come; an empty table gives no
    rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(definition.value)
        stream = Stream(length, sentence_ends(words))
        number = TaskContext.get().partitionId() << 40
        for last in _filled(stream, batches, words, end_id):
            rows = []
            for start, end in stream.cut(last):
                for doc_id, at, size, check, tokens, offset in stream.pieces(start, end):
                    rows.append((doc_id, at, size, check, tokens, number, offset))
                number += 1
            stream.forget()
            names = [column.split()[0] for column in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 7, names=names)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(packed, SCHEMA)


def _filled(stream: Stream, batches: Iterator[pa.RecordBatch], words: WordTokens, end_id: int) -> Iterator[bool]:
    """Adds documents; yields False when a stretch is full, and True at the end, if any are left."""
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode_all(batch.column(1))):
            stream.add(doc_id, np.append(ids, np.uint32(end_id)))
            if stream.size - stream.done >= STRETCH_TOKENS:
                yield False
    if stream.size > stream.done:
        yield True


def sentence_ends(words: WordTokens) -> np.ndarray:
    """For each token id, whether it closes a sentence."""
    vocabulary = words.tokenizer.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends[[i for token, i in vocabulary.items() if token.removesuffix("</w>") in (".", "!", "?")]] = True
    return ends
