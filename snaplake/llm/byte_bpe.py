"""Byte-level BPE by a sentencepiece model that is written straight from a rank vocabulary.

Every byte is mapped to a character of its own, so a piece of the vocabulary is a string whose
characters are its bytes. A piece's score is its negative rank: sentencepiece then merges the pairs
that byte-level BPE would, in the same order. The model has no normalisation and is built in memory.

A split pattern cuts texts into pre-tokens, which are encoded one by one. Decoding maps the pieces
of the ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

FIRST_CHAR = 0x4E00  # 256 characters from here on stand for the bytes
KNOWN_CHUNKS = 400_000
LONGEST_KNOWN = 64
NORMAL, UNKNOWN, BPE = 1, 2, 2


def _field(number: int, value: bytes | int | float | str) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def read_ranks(vocabulary: bytes) -> list[bytes]:
    """The pieces of a rank file (lines of base64 and rank), by rank. Ranks must be 0, 1, 2, ..."""
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, vocabulary.splitlines())}
    return [ranks[rank] for rank in range(len(ranks))]


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised BPE model whose ids are the ranks; the unknown piece comes after them."""
    entries = [_field(1, as_chars(piece)) + _field(2, float(-rank)) + _field(3, NORMAL) for rank, piece in enumerate(pieces)]
    entries.append(_field(1, "<unk>") + _field(2, 0.0) + _field(3, UNKNOWN))
    trainer = _field(3, BPE)
    identity = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, entry) for entry in entries) + _field(2, trainer) + _field(3, identity)


def as_chars(data: bytes) -> str:
    """Bytes as the characters that stand for them."""
    return data.decode("latin-1").translate(_TO_CHARS)


_TO_CHARS = {byte: FIRST_CHAR + byte for byte in range(256)}


class ByteBpe(dict):
    """Encodes texts; as a dict, maps a chunk that begins with a blank to its ids (4 bytes each)."""

    def __init__(self, vocabulary: bytes, pattern: str) -> None:
        self.pieces = read_ranks(vocabulary)
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(self.pieces))
        self.pattern = regex.compile(pattern)

    def _encode(self, text: str) -> bytes:
        # One by one: for a list of texts, sentencepiece would start threads each time.
        ids = [i for part in self.pattern.findall(text) for i in self.model.encode(as_chars(part.encode()))]
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self._encode(" " + chunk)
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        if len(chunk) <= LONGEST_KNOWN:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.

        Single blanks between other characters always begin a pre-token, so the chunks that they
        set apart can be encoded on their own. Texts with other blanks are encoded as a whole.
        """
        if _UNEVEN_BLANKS.search(text):
            return np.frombuffer(self._encode(text), dtype="<u4")
        first, *rest = text.split(" ")
        return np.frombuffer(self._encode(first) + b"".join(map(self.__getitem__, rest)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


# A blank that has white space beside it, or ends the text.
_UNEVEN_BLANKS = regex.compile(r"\s \s*| \s| $")


@lru_cache(maxsize=2)
def byte_bpe(vocabulary: bytes, pattern: str) -> ByteBpe:
    """The worker's one tokenizer for a vocabulary."""
    return ByteBpe(vocabulary, pattern)


def encode_texts(
    docs: DataFrame, vocabulary: bytes, pattern: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and, if wanted, ids.

    ``vocabulary`` is the content of a rank file, ``pattern`` its split pattern. ids are
    little-endian unsigned 32-bit integers, and ids_sha256 is their digest; decoded_sha256 is that of
    the bytes that decoding them gives. NULL texts count as empty and have no ids. Each row is
    encoded on its own, so repeated rows and ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(shared.value, pattern)
        for batch in batches:
            counts, digests, decoded, all_ids = [], [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                if with_ids:
                    all_ids.append(ids.tobytes())
            arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(all_ids, pa.binary())] * with_ids, names=columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(encoded, schema)
