"""Connected components of a graph given as links, for graphs larger than any one machine.

Links are rewritten in turns of two steps until nothing changes: each node hands its larger
neighbours to its smallest one, then each node and its smaller neighbours all link to the smallest.
What remains are stars around each component's smallest node. Minima are aggregated before the
shuffle and joined back from a stored table, so a node with a large share of all links is split
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.common import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """One row (node, component) per node that occurs in ``links``, a table kept in ``scratch``.

    ``links`` has two columns of one orderable type; direction and repetition don't matter, and
    rows with a NULL or the same node twice link nothing (the latter's node is left out unless
    other links have it). ``component`` is the smallest node that can be reached.
    """
    a, b = (links[c] for c in links.columns)
    stars = scratch.save(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (F.col("high") > F.col("low")))
        .distinct()
    )
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars, scratch), scratch)
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return scratch.save(stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots))


def _fingerprint(stars: DataFrame) -> tuple:
    """Tells two sets of links apart: their number and two sums over their hashes."""
    code = F.xxhash64("high", "low")
    return tuple(stars.agg(F.count("*"), F.bit_xor(code), F.sum(code.cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = scratch.save(
        links.select(F.col("high").alias("node"), F.col("low").alias("other"))
        .union(links.select("low", "low"))
        .groupBy("node").agg(F.min("other").alias("lowest"))
    )
    return scratch.save(
        links.join(lowest, links["low"] == lowest["node"]).select("high", F.col("lowest").alias("low")).distinct()
    )


def _small_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = scratch.save(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest")))
    moved = links.join(lowest, links["high"] == lowest["node"]).where(F.col("low") > F.col("lowest"))
    return scratch.save(moved.select(F.col("low").alias("high"), F.col("lowest").alias("low")).union(lowest).distinct())
