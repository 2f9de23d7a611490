"""Ranked search against a plain ranking of all documents, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from snaplake.llm import bloom_rank

LONG = " ".join(f"w{i % 700} the" for i in range(40_000))


def plain_terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def plain_ranking(docs, items, k=10):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    for item, text in items:
        wanted, scores = Counter(plain_terms(text)), []
        for doc_id, c in counts:
            m = 100 - 75 + (75 * c.total() * n) // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
                for t, times in wanted.items()
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        yield from ((item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "THE", "of", "été", "ÉTÉ", "a-b", "x1", "1", "中文"] + [f"w{i}" for i in range(600)]
    docs = [(i, " ".join(rng.choices(words, weights=[30] * 9 + [1] * 600, k=rng.randint(1, 120)))) for i in range(1500)]
    odd = [None, "", " ., ", LONG, LONG, "w1 w2 w3 w4 w5", "the\0of"] + ["w1 w2 w3 w4 w5 w6"] * 40
    docs += [(5000 + i, text) for i, text in enumerate(odd)]
    return docs + [docs[7], (None, "w9 w9 w8")]


def test_the_best_documents_are_those_of_a_plain_ranking(spark, texts):
    items = [(1, "w1 w2 w3 w4 w5"), (2, "The of w9 W9 w9 w8"), (3, "ÉTÉ, x1"), (4, None), (5, "unknown"), (6, LONG), (7, texts[3][1]), (7, "w8"), (None, "w7 w7")]
    docs = spark.createDataFrame([(*row, 1, "taken") for row in texts], "doc_id long, text string, score long, key string").repartition(5)
    asked = spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, rank int")
    found = bloom_rank.rank_documents(docs, asked).collect()
    order = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted(map(tuple, found), key=order) == sorted(plain_ranking(texts, items), key=order)


def test_empty_tables_find_nothing(spark, texts):
    docs = spark.createDataFrame(texts[:5], "doc_id long, text string")
    asked = docs.withColumnRenamed("doc_id", "item_id")
    assert bloom_rank.rank_documents(docs.limit(0), asked).isEmpty()
    assert bloom_rank.rank_documents(docs, asked.limit(0)).isEmpty()


def test_bounds_are_never_too_low_and_leave_documents_out(texts):
    items = bloom_rank.Items([b"w1 w2 w3 w4 w5", b"the the of"])
    counts = [Counter(bloom_rank.terms_of((text or "").encode())) for _, text in texts]
    full = [(c.total(), n, c) for n, c in enumerate(counts) if c]
    holding = Counter(items.terms[t] for _, _, c in full for t in c if t in items.terms)
    items.weigh(len(full), sum(n for n, _, _ in full), holding)
    left_out = 0
    for block in bloom_rank._in_blocks(full):
        bounds = items.bounds(block)
        for at, n in enumerate(block.keys):
            exact = items.scores((texts[n][1] or "").encode())
            assert all(bounds[item, at] >= exact.get(item, 0) for item in (0, 1))
        left_out += int(np.sum(bounds[0] < 1))
    assert left_out > 500
