"""Corpus operators over documents: each against a plain version of itself, on small made-up rows."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaplake.llm import best_fit, byte_bpe, exact_dedup, jobs, licenses, quality, sharding, simhash, window_packing, word_tokens

LONG = " ".join(f"word{i % 977} of{i % 31}." for i in range(30_000))
TEXTS = [
    "one two three four five", "one two three four five", " one two\nthree four five ", "One two three four five", None, "", " \n\t",
    LONG, LONG + " end", "ÄÖ ß 中文 😀 don't  stop   \n\n now", "x", "a b", "CC BY-NC 4.0, all rights reserved.", "cc by cc by",
    "Licensed under the Apache License, Version 2.0. GNU Lesser General Public License.", "SPDX-License-Identifier: MIT",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "taken", 0.5) for i, text in enumerate(TEXTS)]
    # Columns named like the operators' own must not matter.
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, score double").repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_keep_the_longest_of_equal_texts(docs, weak):
    options = {"key": lambda text: F.length(text).cast("long") % 3, "bucket_entries": 2} if weak else {}
    found = by_id(exact_dedup.exact_duplicates(docs, **options))
    plain = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for text in TEXTS]
    for i, text in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == text]
        keep = max(group, key=lambda j: (len(TEXTS[j] or ""), -j))
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), i == keep)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("capacity", [1, 3, 40, 1000])
def test_the_directory_gives_each_key_one_bucket_within_its_capacity(spark, capacity):
    keys = [hash_ * 0x9E3779B97F4A7C15 % 2**64 for hash_ in range(300)] + [7, 8, 2**63, 2**64 - 1]
    signed = [(key - 2**64 if key >= 2**63 else key,) for key in keys]
    cells, depth = exact_dedup.directory(spark.createDataFrame(signed, "key long"), capacity)
    bucket_of = {row.cell: row.bucket for row in cells.collect()}
    buckets = {}
    for key in keys:
        buckets.setdefault(bucket_of[key >> (64 - depth) if depth else 0], []).append(key)
    for name, members in buckets.items():
        bits, prefix = map(int, name.split("/"))
        assert {key >> (64 - bits) if bits else 0 for key in members} == {prefix}
        assert len(members) <= capacity or depth == exact_dedup.MAX_DEPTH
        # Not split further than needed: its twin would not fit beside it.
        if bits:
            assert sum(key >> (65 - bits) == prefix >> 1 for key in keys) > capacity


def test_documents_are_found_only_in_the_buckets_that_the_directory_names(docs, monkeypatch):
    right, calls, last = exact_dedup._cell, [], None

    def cell(depth):
        calls.append(depth)
        return F.lit(0).cast("long") if len(calls) == last else right(depth)

    monkeypatch.setattr(exact_dedup, "_cell", cell)
    assert exact_dedup.exact_duplicates(docs, bucket_entries=2).count() == len(TEXTS)
    # Now send the documents, which are placed last, to the first bucket only.
    last = 2 * len(calls)
    assert exact_dedup.exact_duplicates(docs, bucket_entries=2).count() < len(TEXTS)


def test_near_duplicates_link_close_fingerprints(docs):
    found = by_id(simhash.near_duplicates(docs))
    codes = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    reach = list(range(len(codes)))
    for _ in codes:
        reach = [min(reach[j] for j, other in enumerate(codes) if (code ^ other).bit_count() <= 2) for code in codes]
    assert [found[i].fingerprint for i in range(len(codes))] == [f"{code:016x}" for code in codes]
    assert [found[i].component_id for i in range(len(codes))] == reach


def test_pigeonhole_finds_all_close_pairs_for_every_distance(spark):
    random = np.random.default_rng(1)
    base = random.integers(0, 2**63, 20)
    codes = sorted({int(b) ^ int(sum(1 << int(x) for x in random.integers(0, 63, n % 4))) for b in base for n in range(12)})
    table = spark.createDataFrame([(i, code) for i, code in enumerate(codes)], "first_id long, code long")
    for distance in (0, 1, 2, 3):
        got = {tuple(sorted(pair)) for pair in simhash.links_within(table, distance).collect()}
        assert got == {(i, j) for j in range(len(codes)) for i in range(j) if (codes[i] ^ codes[j]).bit_count() <= distance}


def test_licence_phrases_are_counted_and_covered_names_dropped(docs):
    found = by_id(licenses.scan_licenses(docs))
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        at = [(j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(words)) if words[j : j + len(phrase.split())] == phrase.split()]
        starts = [j for j, _ in at]
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert found[14].labels == "apache-2.0,gpl,lgpl" and found[14].base_labels == "gpl"
    assert (found[15].labels, found[15].score) == ("mit", 1.0) and found[0].labels == ""
    assert len(licenses.rules()) > 200


def test_every_licence_rule_compiles(spark):
    patterns = spark.createDataFrame([(rule["pattern"],) for rule in licenses.rules()], "pattern string")
    assert patterns.where(F.regexp_like(F.lit(" x#0 "), F.col("pattern"))).count() == 0


def wordings(phrase):
    """The shortest texts that a phrase of the licence rules stands for, one for each choice of words."""
    words = [re.sub(r".\?|\[(.).*?\]", r"\1", word) for word in phrase.split() if not word.endswith("?")]
    return [" ".join(choice) for choice in product(*(word.strip("()").split("|") for word in words))]


def test_texts_of_every_licence_rule_are_looked_at(spark):
    phrases = [frame.format(name) for _, _, names in licenses.NAMES for name in names for _, frame in licenses.FRAMES]
    phrases += [*licenses.PHRASES, *(phrase for _, _, phrase in licenses.OTHER_PHRASES)]
    texts = [(text.title().replace(" ", " - "),) for phrase in phrases for text in wordings(phrase)]
    assert spark.createDataFrame(texts, "text string").where(~F.col("text").rlike(licenses.GATE)).collect() == []


def test_every_licence_is_found_by_each_of_its_names(spark):
    assert [name for _, keyword, names in licenses.NAMES for name in names for text in wordings(name) if keyword not in text] == []
    named = [(label, text) for label, _, names in licenses.NAMES for name in names for text in wordings(f"released under {name}")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(named)], "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs))
    assert [(label, text) for i, (label, text) in enumerate(named) if label not in found[i].labels.split(",")] == []


def test_creative_commons_licences_are_found(spark):
    texts = {
        "Licensed under Creative Commons Attribution 4.0": "cc-by",
        "under the Creative Commons Attribution-Share Alike License": "cc-by-sa",
        "under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        "House of Commons, all rights reserved": "reserved",
    }
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs))
    assert [found[i].labels for i in range(len(texts))] == [*texts.values()]


def test_shards_are_even_even_if_a_third_of_all_texts_are_equal(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'same' ELSE repeat(cast(id AS string), 30) END AS text")
    placed = sharding.balanced_shards(rows, 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 500 and placed["size"].sum() == sizes.sum()
    assert all(sorted(group) == list(range(len(group))) for _, group in placed.groupby("shard").slot)


def test_shards_of_odd_texts(docs):
    placed = by_id(sharding.balanced_shards(docs, 3))
    assert [placed[i].size for i in range(len(TEXTS))] == [16 + len((text or "").encode()) for text in TEXTS]
    assert [placed[i].text_crc32 for i in range(len(TEXTS))] == [zlib.crc32((text or "").encode()) for text in TEXTS]
    assert placed[0].shard == placed[1].shard


def test_byte_bpe_gives_the_ids_of_tiktoken_and_decodes_to_the_text(docs):
    ranks = jobs.tokenizer_file(jobs.RANKS)
    pairs = (line.split() for line in ranks.splitlines())
    expected = tiktoken.Encoding("test", pat_str=jobs.SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
    found = by_id(byte_bpe.encode_texts(docs, ranks, jobs.SPLIT_PATTERN))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, dtype="<u4").tolist() == expected.encode_ordinary(text or "")
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def word_ids():
    definition = jobs.tokenizer_file(jobs.WORD_BPE).decode()
    tokenizer = Tokenizer.from_str(definition)
    return definition, [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in TEXTS]


def test_words_have_the_ids_that_the_tokenizer_gives(word_ids):
    definition, _ = word_ids
    words = word_tokens.WordTokens(definition)
    for text in ["İ, ÉTÉ. été; don't", "e\u0301te\u0301 ªb ß µ Ǆ ŉ", "x\xad \x7f¡ ÿÿ 12ab, (a).", "\u0250b ñandú! ÑANDÚ"]:
        assert words.encode(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_are_merged_together(word_ids, monkeypatch):
    words = word_tokens.WordTokens(word_ids[0])
    merge, alone = words.merge, []
    monkeypatch.setattr(words, "merge", lambda word: alone.append(word) or merge(word))
    random = np.random.default_rng(4)
    made_up = ["".join(random.choice([*"aaabeéehinnoßrstütt"], random.integers(1, 40))) for _ in range(5000)]
    text = ", ".join([*made_up, "a" * 30, "the" * 10, "The"])
    assert words.encode(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    # Only very long ones are merged one by one.
    assert all(len(word.encode()) > word_tokens.LONGEST_PLAIN for word in alone)


def test_texts_have_their_own_ids_wherever_batches_end(word_ids, monkeypatch):
    definition, expected = word_ids
    words = word_tokens.WordTokens(definition)
    for size in (1, 40, 10**9):
        monkeypatch.setattr(word_tokens, "BATCH_BYTES", size)
        found = words.encode_all(pa.array(["before", *TEXTS, None])[1:])
        assert [ids.tolist() for ids in found] == [ids[:-1] for ids in expected] + [[]]
    assert [*words.encode_all(pa.array([], pa.string()))] == []


def test_packed_rows_hold_every_document_once(docs, word_ids):
    definition, expected = word_ids
    got = {i: [] for i in range(len(TEXTS))}
    for row in best_fit.pack_rows(docs, definition, 1, 512).collect():
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert len(ids) == 512 and (ids[row.cu_seqlens[-1] :] == 1).all()
        for start, end, doc_id, before in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_starts):
            assert start in row.resets
            got[doc_id].append((before, ids[start:end].tolist()))
    assert [[i for _, part in sorted(got[d]) for i in part] for d in got] == expected


def test_packed_windows_hold_every_document_once_with_little_padding(docs, word_ids):
    definition, expected = word_ids
    pieces = window_packing.pack_windows(docs, definition, 1, 512).toPandas().sort_values(["doc_id", "start"])
    for doc_id, group in pieces.groupby("doc_id"):
        ids = np.array(expected[doc_id], dtype="<u4")
        assert group.length.sum() == len(ids) and (group.doc_tokens == len(ids)).all()
        assert [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in group.itertuples()] == group.ids_crc32.tolist()
    used = pieces.groupby("sequence_id").length.sum()
    assert set(pieces.doc_id) == set(range(len(TEXTS))) and used.max() <= 512
    assert sum(window_packing.padding(int(n), 512) for n in used) < 0.05 * used.sum()


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(2)
    for _ in range(50):
        ends = np.cumsum(random.integers(1, 6, 9)).tolist()
        penalties = random.integers(0, 5, 9).tolist()

        def cost(cuts):
            starts = [0, *(ends[c] for c in cuts)]
            sizes = [b - a for a, b in zip(starts, starts[1:])]
            if max(sizes) > 8:
                return float("inf")
            return sum(window_packing.padding(n, 8) + penalties[c] + window_packing.NEW_SEQUENCE for n, c in zip(sizes, cuts))

        every = [[i for i in range(8) if mask >> i & 1] + [8] for mask in range(256)]
        assert cost(window_packing.best_cuts(ends, penalties, 8)) == min(map(cost, every))


def test_quality_is_learned_from_labels_that_are_not_held_out(spark):
    # Made-up texts: good ones are sentences, bad ones shout.
    text = "CASE WHEN id % 4 = 0 THEN concat('BUY!! N', id, '!! NOW!!') ELSE concat('the n', id, ' was sold there.') END"
    docs = spark.range(400).selectExpr("id AS doc_id", f"{text} AS text").union(spark.sql("SELECT 1000L, CAST(NULL AS string)"))
    labels = spark.range(400).selectExpr("id AS doc_id", "CAST(id % 4 != 0 AS int) AS quality")
    found = quality.score_quality(docs, labels).toPandas().set_index("doc_id")
    held = found[found.held_out & (found.index < 400)]
    assert len(held) > 50 and ((held.index % 4 != 0) == held.predicted).mean() > 0.95
    assert found.score.between(0, 1).all()
    assert [zlib.crc32(str(i).encode()) % 4 == 2 for i in found.index] == found.held_out.tolist()


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    definition = jobs.tokenizer_file(jobs.WORD_BPE).decode()
    labels = none.selectExpr("doc_id", "1 AS quality")
    for result in (
        exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), licenses.scan_licenses(none), sharding.balanced_shards(none),
        best_fit.pack_rows(none, definition, 1), window_packing.pack_windows(none, definition, 1), quality.score_quality(none, labels),
    ):
        assert result.isEmpty()


def test_repeated_rows_are_kept(docs):
    twice = docs.union(docs)
    assert Counter(row.doc_id for row in exact_dedup.exact_duplicates(twice).collect()) == Counter([*range(len(TEXTS))] * 2)
    assert sharding.balanced_shards(twice, 3).count() == 2 * len(TEXTS)
