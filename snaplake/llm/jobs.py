"""Jobs that apply the corpus operators to the tables of a folder: (spark, tables_dir) -> DataFrame.

``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html) are read from ``<tables_dir>/<name>.parquet``. Token jobs read public
vocabularies from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm import (
    best_fit, bit_sliced, bloom_rank, byte_bpe, exact_dedup, licenses, merkle, quality, sharding, simhash, window_packing, word_bpe,
)
from snaplake.llm.url_filter import Rule, judge_urls
from snaplake.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_BPE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE = 2048
SHARDS = 40
URL_RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """The content of a vocabulary file; a few megabytes."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, as the labelled ones tell."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return bit_sliced.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by ``URL_RULES`` and the links between pages."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def packed_rows(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as a matrix of token ids, packed by best fit."""
    definition = tokenizer_file(WORD_BPE, tokenizer_dir).decode()
    return best_fit.pack_rows(read_table(spark, tables_dir, "documents"), definition, END_ID, SEQUENCE)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def byte_bpe_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and a digest of what they decode to."""
    ranks = tokenizer_file(RANKS, tokenizer_dir)
    return byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), ranks, SPLIT_PATTERN, with_ids=False)


def packed_windows(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, in order, as pieces of token sequences."""
    definition = tokenizer_file(WORD_BPE, tokenizer_dir).decode()
    return window_packing.pack_windows(read_table(spark, tables_dir, "documents"), definition, END_ID, SEQUENCE)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 40 shards of about equal bytes. Their number is fixed: no document
    has a place in a larger set of shards (grown_shard)."""
    placed = sharding.balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def word_bpe_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's word BPE ids, and a digest of what they decode to."""
    definition = tokenizer_file(WORD_BPE, tokenizer_dir).decode()
    return word_bpe.encode_words(read_table(spark, tables_dir, "documents"), definition, with_ids=False)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents in a Merkle manifest, and which of them a miscounted length gives away.

    One document in seven or so is checked with an ``n_chars`` that is too high by one.
    """
    suspect = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    miscounted = F.when(suspect, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    docs = read_table(spark, tables_dir, "documents")
    return merkle.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": miscounted}, with_copies=False)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find texts that hold its passages."""
    return bloom_rank.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
