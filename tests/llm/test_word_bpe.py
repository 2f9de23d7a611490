"""The backtracking encoder against the library whose definition it reads, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from snaplake.llm import jobs, word_bpe

ALPHABET = "aaaabbcdefghst''  \n\t.,!<|>0123ÄößİǅΣςσ中文日本語😀é\u0301\x1c\x85ﬁſK"
TEXTS = [
    "", None, "one two, THREE don't", "a" * 20_000, "thethethe" * 3_000, "!?" * 2_000, "<|endoftext|> and <|startoftext|>x",
    "ÉTÉ été e\u0301te\u0301", " \n\t ", "Ã© é Ã©", "I'll we've 'S",
]


@pytest.fixture(scope="module")
def definition():
    return jobs.tokenizer_file(jobs.WORD_BPE).decode()


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def test_ids_and_decoded_texts_are_those_of_the_library(spark, definition):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(ALPHABET, k=rng.randint(1, 40))) for _ in range(3_000)] + TEXTS[2:3]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, ids int")
    library = Tokenizer.from_str(definition)
    found = {row.doc_id: row for row in word_bpe.encode_words(docs.repartition(3), definition).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids, decoded = expected(library, text)
        assert np.frombuffer(found[i].ids, dtype="<u4").tolist() == ids and found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(found[i].ids).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert word_bpe.encode_words(docs.limit(0), definition).isEmpty()
    assert "ids" not in word_bpe.encode_words(docs, definition, with_ids=False).columns


def test_tokens_may_stand_side_by_side_only_if_merging_keeps_them_apart(definition):
    bpe = word_bpe.WordBpe(definition)
    merges = {pair: token for token, pair in enumerate(bpe.pairs.halves) if pair}

    def merged(tokens):
        """All merges of a list of tokens, the earliest first."""
        while True:
            ranks = [merges.get(pair, len(bpe.length)) for pair in zip(tokens, tokens[1:])]
            if not ranks or min(ranks) == len(bpe.length):
                return tokens
            at = ranks.index(min(ranks))
            tokens = [*tokens[:at], ranks[at], *tokens[at + 2 :]]

    def single(token):
        pair = bpe.pairs.halves[token]
        return [token] if pair is None else single(pair[0]) + single(pair[1])

    rng = random.Random(5)
    pairs = [(rng.randrange(3_000), rng.randrange(3_000)) for _ in range(20_000)] + [(t, t) for t in range(3_000)]
    for left, right in pairs:
        assert bpe.pairs[left << 32 | right] == (merged(single(left) + single(right)) == [left, right])
