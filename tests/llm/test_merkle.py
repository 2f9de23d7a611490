"""The Merkle manifest against a plain version of itself, on small made-up rows."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from snaplake.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of nodes, and each node's way to it as [(digests before, digests after)]."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at // 2 * 2 : at // 2 * 2 + 2]
            ways[i].append((run[: at % 2], run[at % 2 + 1 :]))
        nodes, places = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [at // 2 for at in places]
    return nodes[0], ways


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf_of(row) for row in groups[g]]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    for g, up in zip(names, above):
        for row, way in zip(groups[g], trees[g][1]):
            found = list(row)
            if row[3] is not None and row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                found[3] += 1
            folded, siblings = leaf_of(found), []
            for before, after in way + up:
                siblings += before + after
                folded = h(*before, folded, *after)
            yield (row[0], leaf_of(row), trees[g][0], root, h(*siblings), folded, folded == root)


ROWS = [(i, f"s{i % 3}", ["en", "de", None, "", "zh-中"][i * i % 5], None if i % 11 == 0 else i * 3, "é" * (i % 4) or None) for i in range(150)]
ODD = [(200, None, "alone", 1, "x" * 300_000), (7, "s1", "en", 21, "again"), (None, None, None, None, None)] + [ROWS[14]] * 2


@pytest.mark.parametrize("levels", [1, 3, 12])
@pytest.mark.parametrize("rows", [ROWS + ODD, ODD[:1]])
def test_proofs_and_versions_equal_those_of_a_plain_tree(spark, levels, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string, digest string, position int"
    docs = spark.createDataFrame([(*row, "taken", 0) for row in rows], schema).repartition(5)
    suspect = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    now = {"n_chars": F.when(suspect, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    got = merkle.manifest(docs, FIELDS, now, levels=levels).collect()
    order = lambda row: tuple(map(str, row))
    assert sorted((tuple(row)[:-1] for row in got), key=order) == sorted(plain_manifest(rows), key=order)
    assert all((row.copies is None) == row.verified for row in got)
    assert all(row.copies[-1] == row.folded_root for row in got if row.copies)


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.manifest(docs, FIELDS).isEmpty()
