"""Exact BPE encoding by backtracking over the longest token matches, for vocabularies with word ends.

An Aho-Corasick automaton finds the longest token that begins at each place of a word. Tokens are
taken from left to right. A token may follow another only if merging both as one text would give
just these two; where none may, the last one is taken back and replaced by a shorter one. Each
beginning of a word has one valid encoding, so no place is tried twice and the time is linear.

Decoding copies the tokens' texts out of one table by their offsets.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KNOWN_PIECES = 400_000  # twice this many are kept
LONGEST_KNOWN = 64
KNOWN_PAIRS = 2_000_000
FINAL = 0x1000  # added to a word's last character

# Byte-level vocabularies write a byte as the character of that number, but use characters from 256
# on for those that can't be printed.
_TO_BYTES = {256 + i: byte for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class PairRules(dict):
    """Whether two tokens may stand side by side, as left * 2**32 + right; filled as pairs come up.

    Tokens are numbered in the order in which merges make them, single characters first.
    """

    def __init__(self, halves: list[tuple[int, int] | None]) -> None:
        self.halves = halves
        self.merged = {pair: token for token, pair in enumerate(halves) if pair}

    def __missing__(self, pair: int) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        self[pair] = found = self._compatible(pair >> 32, pair & 0xFFFFFFFF)
        return found

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the merges on both sides of the border, latest first. If two neighbours that stood
        there would have been merged before either went into a larger token, the pair can't occur."""
        left_until = right_until = len(self.halves)
        while True:
            across = self.merged.get((left, right))
            # Of equal merges that overlap, the first one in the text is made.
            if across is not None and across < left_until and across <= right_until:
                return False
            later = left if left > right else right
            if self.halves[later] is None:
                return True
            if left > right:
                left_until, left = left, self.halves[left][1]
            else:
                right_until, right = right, self.halves[right][0]


class Known(dict):
    """What ``make`` gave for the keys asked for. When it is full, its entries are set aside, and
    those that are asked for again come back."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        self.make = make
        self.set_aside: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.set_aside.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= KNOWN_PIECES:
            self.set_aside = dict(self)
            self.clear()
        if len(key) <= LONGEST_KNOWN:
            self[key] = value
        return value


class WordBpe:
    """Encodes and decodes texts. The ids of words, and of pieces between blanks, are kept.

    ``definition`` is the text of a ``tokenizers`` definition whose words are written as byte
    characters with an end mark, and whose tokens never span blanks.
    """

    def __init__(self, definition: str) -> None:
        self.known_words = Known(self.merge)
        self.known_pieces = Known(lambda piece: b"".join(map(self.known_words.__getitem__, self._split(piece))))
        self.library = Tokenizer.from_str(definition)
        content = json.loads(definition)
        model = content["model"]
        end = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = [a.removesuffix(end) + b for a, b in merges]
        single = sorted(model["vocab"].keys() - set(made), key=model["vocab"].get)
        names = [*single, *made]
        number = {name: i for i, name in enumerate(names)}
        if len(number) != len(names):
            raise ValueError("two merges make the same token")
        self.pairs = PairRules([None] * len(single) + [(number[a], number[b]) for a, b in merges])
        keys = [(_marked if name.endswith(end) else str)(name.removesuffix(end).translate(_TO_BYTES)) for name in names]
        self.length = [len(key) for key in keys]
        self.reach = max(self.length)
        self.automaton = ahocorasick.Automaton()
        for token, key in enumerate(keys):
            self.automaton.add_word(key, token)
        # The longest token that a token begins with, or -1.
        known = {key: token for token, key in enumerate(keys)}
        self.shorter = [next((known[key[:n]] for n in range(len(key) - 1, 0, -1) if key[:n] in known), -1) for key in keys]
        self.automaton.make_automaton()
        self.id_bytes = [model["vocab"][name].to_bytes(4, "little") for name in names]

        self.words = regex.compile(_find_pattern(content["pre_tokenizer"]))
        self.added = {token["content"]: token["id"].to_bytes(4, "little") for token in content["added_tokens"]}
        self.added_names = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        texts = {i: name for name, i in model["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}
        parts = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.texts = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.offsets = np.cumsum([0, *map(len, parts)])

    def merge(self, word: str) -> bytes:
        """The ids of one word, whose characters are its bytes."""
        text, pairs = _marked(word), self.pairs
        taken = [token for _, token in self.automaton.iter_long(text)]
        for i in range(1, len(taken)):
            if not pairs[taken[i - 1] << 32 | taken[i]]:
                taken = self._backtrack(text, taken[:i], taken[i])
                break
        return b"".join([self.id_bytes[token] for token in taken])

    def _backtrack(self, text: str, taken: list[int], token: int) -> list[int]:
        """All tokens of a word that begins with ``taken``, where ``token`` is the longest one next."""
        length, shorter, pairs = self.length, self.shorter, self.pairs
        closed = set()  # places from which there is no way on
        at = sum([length[before] for before in taken])
        while True:
            before = taken[-1] << 32 if taken else -1
            while token >= 0 and (at + length[token] in closed or (taken and not pairs[before | token])):
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at += length[token]
                if at == len(text):
                    return taken
                _, token = next(self.automaton.iter_long(text[at : at + self.reach]))
            else:
                closed.add(at)
                token = taken.pop()
                at -= length[token]
                token = shorter[token]

    def _split(self, piece: str) -> list[str]:
        """The words of a piece, each with its bytes as characters."""
        if piece.isascii():
            return self.words.findall(piece.lower())
        if max(piece) < "ɐ" and "İ" not in piece:
            # Latin letters without combining marks: lower-casing is all that normalising does.
            return [word.encode().decode("latin-1") for word in self.words.findall(piece.lower())]
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(piece))
        return [word.translate(_TO_BYTES) for word, _ in found]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as the ``tokenizers`` library gives them."""
        parts = self.added_names.split(text) if self.added_names else [text]
        found = []
        for i, part in enumerate(parts):
            found += [self.added[part]] if i % 2 else map(self.known_pieces.__getitem__, part.replace("\n", " ").split(" "))
        return np.frombuffer(b"".join(found), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts with blanks between them, in UTF-8."""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ids) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.texts[places[:-1]].tobytes()


def _marked(word: str) -> str:
    """A word whose last character is marked as such."""
    return word[:-1] + chr(ord(word[-1]) + FINAL)


def _find_pattern(splitter: dict) -> str:
    """The pattern of the words that a pre-tokenizer keeps."""
    return next(part["pattern"]["Regex"] for part in splitter["pretokenizers"] if part["type"] == "Split")


@lru_cache(maxsize=2)
def word_bpe(definition: str) -> WordBpe:
    """The worker's one encoder for a definition."""
    return WordBpe(definition)


def encode_words(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and, if wanted, ids.

    ids are little-endian unsigned 32-bit integers, and ids_sha256 is their digest; decoded_sha256
    is that of the text that decoding them gives. Names of added tokens in a text become these
    tokens. NULL texts count as empty and have no ids. Each row is encoded on its own, so repeated
    rows and ids are kept; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                data = ids.tobytes()
                rows.append((len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest(), data))
            counts, digests, decoded, data = zip(*rows) if rows else [()] * 4
            arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(data, pa.binary())] * with_ids, names=columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(encoded, schema)
