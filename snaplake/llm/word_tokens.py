"""Token ids of whole texts from a ``tokenizers`` definition whose tokens never span blanks.

Texts repeat their words, so a batch of texts is split into words as a whole, and each different
word is encoded once. Plain words are merged together, column by column; each worker keeps the ids
of the other pieces it has seen.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KNOWN_WORDS = 400_000  # twice this many are kept
LONGEST_KNOWN = 64
BATCH_BYTES = 4_000_000  # of texts that are split together

# Lower-case Latin letters, which normalising leaves as they are, and a mark behind one.
PLAIN = "^[a-zß-öø-ÿ]+$"
MARK_BEHIND = r"([a-zß-öø-ÿ])([!-/:-@\[-`{-~])"
LONGEST_PLAIN = 32  # bytes
NO_MERGE = 2**31 - 1

# Byte-level vocabularies write bytes as characters; those without a printable one are moved up.
_MOVED = {byte: 289 + i for i, byte in enumerate([*range(127, 161), 173])}


class Merges:
    """The merges of a byte-level vocabulary with word ends, made in many words at once."""

    def __init__(self, model: dict) -> None:
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.made = np.array([vocabulary[a.removesuffix(end) + b] for a, b in merges], dtype=np.int32)
        names = [chr(byte).translate(_MOVED) + mark for mark in ("", end) for byte in range(256)]
        self.single = np.array([vocabulary.get(name, 0) for name in names], dtype=np.int32)  # a word's last byte: + 256
        self.first_ranks = self.rank(self.single[:, None], self.single)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When two neighbours are merged, the earliest first, or NO_MERGE."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], np.int32(NO_MERGE))

    def merge(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of one length, one after another, and each word's number of ids.

        ``words`` has a row of bytes for each. A step makes the earliest merge of every word, the
        leftmost if it occurs twice; words without one are finished.
        """
        found, sizes = np.full(words.shape, -1, dtype=np.int32), np.empty(len(words), dtype=np.int64)
        symbols = words.astype(np.int32)
        symbols[:, -1] += 256
        ids, unfinished = self.single[symbols], np.arange(len(words))
        ranks = np.full(words.shape, NO_MERGE, dtype=np.int32)  # of each id with the next one
        ranks[:, :-1] = self.first_ranks[symbols[:, :-1], symbols[:, 1:]]
        for width in range(words.shape[1], 0, -1):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            more = best != NO_MERGE
            found[unfinished[~more], :width], sizes[unfinished[~more]] = ids[~more], width
            ids, ranks, at, best, unfinished = ids[more], ranks[more], at[more], best[more], unfinished[more]
            if not len(at):
                break
            rows = np.arange(len(at))
            ids[rows, at] = self.made[best]
            stay = np.ones(ids.shape, dtype=bool)
            stay[rows, at + 1] = False
            ids = ids[stay].reshape(len(at), width - 1)
            # The merged pair's rank goes; those of the new id with its neighbours are new.
            ranks[rows, at] = ranks[rows, at + 1]
            ranks = ranks[stay].reshape(len(at), width - 1)
            for left in (at - 1, at):
                inside = (left >= 0) & (left < width - 2)
                row, left = rows[inside], left[inside]
                ranks[row, left] = self.rank(ids[row, left], ids[row, left + 1])
        return found[found >= 0], sizes


class WordTokens(dict):
    """Maps a piece of text without blanks to its ids as little-endian unsigned 32-bit integers.

    When it is full, its words are set aside, and those that occur again come back.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        self.merges = Merges(json.loads(definition)["model"])
        self.set_aside: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.set_aside.get(piece)
        if ids is None:
            ids = self._encoded(piece)
        if len(self) >= KNOWN_WORDS:
            self.set_aside = dict(self)
            self.clear()
        if len(piece) <= LONGEST_KNOWN:
            self[piece] = ids
        return ids

    def _encoded(self, piece: str) -> bytes:
        """Latin words without combining marks go straight to the vocabulary's merges: lower-casing is
        all that normalising does to them. Marks behind a word are encoded on their own."""
        if piece.isalpha():
            if piece.isascii():
                word = piece.lower()
                return self[word] if word != piece else _as_bytes(self.merge(piece))
            if max(piece) < "ɐ" and "İ" not in piece:
                return _as_bytes(self.merge(piece.lower().encode().decode("latin-1").translate(_MOVED)))
        else:
            bare = piece.rstrip(punctuation)
            if bare != piece and bare[-1:].isalnum() and bare[-1] != "İ":  # lower-cased, it ends in a mark
                return self[bare] + self[piece[len(bare) :]]
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, as the tokenizer gives them; none for NULL."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as :meth:`encode` gives them."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        batch = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        starts = np.flatnonzero(np.diff(batch, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_batch(texts[start:end])

    def _encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        lower = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " ")
        pieces = pc.split_pattern(pc.replace_substring_regex(lower, MARK_BEHIND, r"\1 \2"), " ")
        words = pieces.flatten().dictionary_encode()
        ids, starts, sizes = self._encode_words(words.dictionary)
        word = words.indices.to_numpy()
        lengths = sizes[word]
        ends = np.cumsum(lengths)
        found = ids[np.arange(ends[-1]) + np.repeat(starts[word] - ends + lengths, lengths)]
        return np.split(found, ends[np.cumsum(pc.list_value_length(pieces).to_numpy())[:-1] - 1])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words in any order, where each word's ids start there, and their number."""
        lengths = pc.binary_length(words).to_numpy()
        plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False) & (lengths <= LONGEST_PLAIN)
        others = [self[word] for word in words.filter(pa.array(~plain)).to_pylist()]
        found, order = [np.frombuffer(b"".join(others), dtype="<u4")], [np.flatnonzero(~plain)]
        counts = [np.array([len(ids) // 4 for ids in others], dtype=np.int64)]
        content = np.frombuffer(b"".join(words.cast(pa.binary()).to_numpy(zero_copy_only=False)), dtype=np.uint8)
        places = np.cumsum(lengths, dtype=np.int64) - lengths
        for length in np.unique(lengths[plain]):
            same = np.flatnonzero(plain & (lengths == length))
            ids, sizes = self.merges.merge(content[places[same][:, None] + np.arange(length)])
            found.append(ids.astype("<u4"))
            counts.append(sizes)
            order.append(same)
        starts, sizes = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        order, counts = np.concatenate(order), np.concatenate(counts)
        sizes[order], starts[order] = counts, np.cumsum(counts) - counts
        return np.concatenate(found), starts, sizes


def _as_bytes(tokens: list) -> bytes:
    return array("I", [token.id for token in tokens]).tobytes()


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """The worker's one tokenizer for a definition.

    Only for tokenizers that lower-case A-Z, drop white space and keep punctuation apart from
    letters and digits.
    """
    return WordTokens(definition)
