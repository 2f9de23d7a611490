"""Near duplicates by SimHash fingerprints, linked by the generalised pigeonhole principle.

A fingerprint has 64 bits; a bit is 1 if more than half of the document's shingle hashes have it
set. To find all pairs within ``distance`` bits, the bits are grouped into m partitions, and each
partition i gets its own threshold t_i. If the thresholds add up to distance - m + 1, every such
pair is within t_i bits in at least one partition i (with t_i = -1 a partition is left out): else
it would differ in at least the sum of all t_i + 1, which is distance + 1.

Correlated bits go into the same partition. The thresholds come from dynamic programming over the
candidates that each choice would bring, estimated from bit statistics of all fingerprints. Equal
fingerprints are handled once, so groups of copies bring no pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.common import Scratch
from snaplake.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: bytes, words: int = 3) -> int:
    """The fingerprint of a UTF-8 text over its shingles of ``words`` words, repeats included.

    A-Z count as a-z. A text with fewer words is one shingle; without words it has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(word) + 1 for word in found))
    spans = zip([0, *ends], ends[words - 1 :]) if len(found) > words else [(0, len(joined) + 1)]
    hashes = [xxhash.xxh64_intdigest(joined[start : end - 1], SEED) for start, end in spans]
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 100_000):
        rows = np.array(hashes[i : i + 100_000], dtype=">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """Fingerprints of a text column as signed 64-bit integers; NULL counts as empty."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py() or b"", words) for t in texts), pa.int64())

    return of_texts(text.cast("binary"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; component_id is the
    smallest id that can be reached over links, a document's own included. NULL, empty and blank
    texts have fingerprint 0 and are linked like others. Ids should be distinct integers. An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.save(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), words).alias("code")))
    codes = scratch.save(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(links_within(codes, distance), scratch)
    of_code = scratch.save(
        codes.join(components, codes["first_id"] == components["node"], "left")
        .select("code", F.coalesce("component", "first_id").alias("component_id"))
    )
    return scratch.finish(rows.join(of_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    ))


def links_within(codes: DataFrame, distance: int) -> DataFrame:
    """Pairs (first_id, other_id) of rows of ``codes`` whose codes differ in 1 to ``distance`` bits.

    ``codes`` has distinct 64-bit ``code`` values and their ``first_id``. A pair may come twice.
    """
    parts = plan(*bit_statistics(codes), distance)
    used = [(part, bits, t) for part, (bits, t) in enumerate(parts) if t >= 0]
    stored = F.explode(F.flatten(F.array(*(_near_values(part, bits, 0) for part, bits, _ in used))))
    probes = F.explode(F.flatten(F.array(*(_near_values(*x) for x in used))))
    known = codes.select("first_id", "code", stored.alias("at")).select("first_id", "code", "at.*")
    asked = codes.select(F.col("first_id").alias("other_id"), F.col("code").alias("other"), probes.alias("at"))
    asked = asked.select("other_id", "other", "at.*")
    close = (known["code"] < asked["other"]) & (F.bit_count(known["code"].bitwiseXOR(asked["other"])) <= distance)
    met = (known["part"] == asked["part"]) & (known["value"] == asked["value"])
    return known.join(asked, met & close).select("first_id", "other_id")


def _near_values(part: int, bits: list[int], threshold: int) -> Column:
    """An array of (part, value): all values of these bits within ``threshold`` of the code's own."""
    own = F.col("code").bitwiseAND(_mask(bits))
    flips = F.array(*(_mask(flip) for n in range(threshold + 1) for flip in combinations(bits, n)))
    return F.transform(flips, lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("value")))


def plan(both: np.ndarray, n: float, distance: int) -> list[tuple[list[int], int]]:
    """The partitions of the 64 bits, each with its threshold (-1: not looked at).

    ``both`` is the share of the ``n`` codes that have two bits set, for all pairs of bits. Tries
    one to distance + 2 partitions and takes the cheapest, by candidates and probes expected.
    """
    plans = []
    for m in range(1, distance + 3):
        groups = correlated_groups(both, m)
        # best[s]: lowest cost of the groups so far whose thresholds add up to s, and these.
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            alike = np.cumsum(differing_bits(both, bits, distance))
            probes = np.cumsum([comb(len(bits), k) for k in range(distance + 1)])
            costs = {-1: 0.0} | {t: n * (n * alike[t] + 1 + probes[t]) for t in range(distance + 1)}
            choices = [(s + t, cost + costs[t], [*ts, t]) for s, (cost, ts) in best.items() for t in costs]
            best = {}
            for s, cost, ts in choices:
                if s not in best or cost < best[s][0]:
                    best[s] = (cost, ts)
        cost, thresholds = best[distance - m + 1]
        plans.append((cost, list(zip(groups, thresholds))))
    return min(plans, key=lambda p: p[0])[1]


def correlated_groups(both: np.ndarray, m: int) -> list[list[int]]:
    """The 64 bits in m groups of about equal size, grown from a bit by its most correlated ones."""
    share = np.diag(both)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(m, 0, -1):
        group = [max(free, key=lambda b: (sum(alike[b, c] for c in free), -b))]
        free.remove(group[0])
        for _ in range((len(free) + 1) // left - 1):
            group.append(max(free, key=lambda b: (sum(alike[b, c] for c in group), -b)))
            free.remove(group[-1])
        groups.append(group)
    return groups


def differing_bits(both: np.ndarray, bits: list[int], most: int) -> np.ndarray:
    """Estimated share of pairs of codes that differ in 0, 1, ... ``most`` of these bits.

    Takes each bit to depend on the one before it, whose joint frequencies are known.
    """
    first = both[bits[0], bits[0]]
    equal, other = np.zeros(most + 1), np.zeros(most + 1)  # by differences, as the last bit agrees or not
    equal[0] = first**2 + (1 - first) ** 2
    if most:
        other[1] = 1 - equal[0]
    for a, b in zip(bits, bits[1:]):
        p11 = both[a, b]
        p10, p01 = both[a, a] - p11, both[b, b] - p11
        p00 = 1 - p11 - p10 - p01
        both_equal, then_differ = p11**2 + p10**2 + p01**2 + p00**2, 2 * (p11 * p10 + p01 * p00)
        then_equal, both_differ = 2 * (p11 * p01 + p10 * p00), 2 * (p11 * p00 + p10 * p01)
        was_equal, was_other = max(both_equal + then_differ, 1e-12), max(then_equal + both_differ, 1e-12)
        shifted = lambda x: np.append(0, x[:-1])
        equal, other = (
            equal * both_equal / was_equal + other * then_equal / was_other,
            shifted(equal) * then_differ / was_equal + shifted(other) * both_differ / was_other,
        )
    return equal + other


def bit_statistics(codes: DataFrame) -> tuple[np.ndarray, int]:
    """The share of codes that have bits a and b set, as a 64 x 64 matrix, and the number of codes.

    Each task adds up its own codes; 4,097 sums reach the driver, whatever the input's size.
    """

    def counted(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            set_bits = ((values[:, None] >> np.arange(BITS)) & 1).astype(np.float64)
            both += set_bits.T @ set_bits
            n += len(values)
        sums = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(sums)), "n": sums})

    sums = codes.select("code").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS**2 + 1)
    for cell, n in sums.collect():
        out[cell] = n
    return out[:-1].reshape(BITS, BITS) / max(out[-1], 1), int(out[-1])


def _mask(bits: tuple[int, ...] | list[int]) -> Column:
    """A 64-bit number with these bits set."""
    number = sum(1 << b for b in bits)
    return F.lit(number - (1 << BITS) if number >> (BITS - 1) else number).cast("long")
