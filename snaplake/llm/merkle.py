"""A Merkle manifest of a dataset: digests of all rows in hash trees, a proof for each row, and
versions of the trees for rows that were changed.

Rows are the leaves. Each group of rows has a tree of its own, and the groups' roots form one more
tree above them. A tree is built in aligned blocks of bounded size: a task takes a block up to its
own root, and the blocks' roots are the nodes of the next round. No task ever sees more than a block.

Trees are persistent: a changed row gives a new version that copies only the row's ancestors and
shares all other nodes. The copies start within the row's block and go on above it, where a block's
way to the root is kept once for all of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from snaplake.llm.common import Scratch, small_side

LEVELS = 12  # of a block, which has 2**LEVELS nodes
NODE = "group string, position long, total long, digest string"
PATH = "group string, position long, path array<string>, subroot string"

Ways = Iterator[tuple[dict, list[str], str]]


def digest_of(columns: list[Column]) -> Column:
    """SHA-256 of a row, lowercase hex. Each value counts as its UTF-8 length, a colon and its text;
    NULL as a dash."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def join_digests(digests: str) -> str:
    """The digest of a node from its children's digests, one after the other."""
    return sha256(digests.encode()).hexdigest()


class Block:
    """The nodes above a run of neighbouring nodes, level by level. They are never changed.

    ``total`` is the number of nodes of which these are a part. If they are all, the block ends with
    one node; else it has ``levels`` levels above them.
    """

    def __init__(self, digests: list[str], total: int, levels: int = LEVELS) -> None:
        self.levels = [digests]
        while len(self.levels[-1]) > 1 or (total > 1 << levels and len(self.levels) <= levels):
            below = self.levels[-1]
            self.levels.append([join_digests("".join(below[i : i + 2])) for i in range(0, len(below), 2)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> list[str]:
        """The siblings on the way from a node to the block's root: '<' or '>' for the side on which
        they stand and their digest, or nothing for a node without a sibling."""
        steps = []
        for level in self.levels[:-1]:
            beside = at ^ 1
            steps.append(("<" if beside < at else ">") + level[beside] if beside < len(level) else "")
            at >>= 1
        return steps


def copied_ancestors(digest: str, path: list[str]) -> Iterator[str]:
    """The nodes of a new version: what a changed node's ancestors become, from below to the root."""
    for step in path:
        digest = join_digests(step[1:] + digest if step.startswith("<") else digest + step[1:])
        yield digest


def manifest(
    docs: DataFrame,
    columns: list[str],
    changed: dict[str, Column] | None = None,
    group_col: str = "lang",
    id_col: str = "doc_id",
    with_copies: bool = True,
    levels: int = LEVELS,
) -> DataFrame:
    """One row per row of ``docs``: its digest, the roots above it, and what became of it.

    * ``doc_id``, ``leaf``: the row's id and its digest over ``columns``;
    * ``subroot``, ``root``: the root of its group's tree and that of all groups;
    * ``proof_sha256``: the digest of the siblings' digests on the way to the root, from below;
    * ``folded_root``: the root that the row as it is now leads to, with the siblings as they were;
    * ``verified``: whether that is still ``root``;
    * ``copies``, if wanted: the nodes that the row's version doesn't share, NULL if it is unchanged.

    ``changed`` maps columns to what they hold now, as expressions over ``docs``. Leaves are ordered
    by id, NULL first, and groups by their UTF-8 bytes, NULL first and a group of its own. Rows that
    share an id are ordered by digest, so equal rows have leaves of their own. A single row is its own
    root; an empty table gives an empty result. A task holds blocks of 2**``levels`` rows.
    """
    scratch = Scratch(docs.sparkSession, "merkle")
    now = [(changed or {}).get(name, F.col(name)) for name in columns]
    is_changed = F.lit(False)
    for name, value in (changed or {}).items():
        is_changed = is_changed | ~value.eqNullSafe(F.col(name))
    leaves = scratch.save(docs.select(
        # Sorts like the group itself, and is never NULL.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("group"),
        F.col(id_col).cast("long").alias("doc_id"),
        digest_of([F.col(name) for name in columns]).alias("digest"),
        F.when(is_changed, digest_of(now)).alias("now"),
    ))
    trees = _climb(_numbered(leaves, ["doc_id", "digest"], scratch), levels, scratch)
    groups = trees[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), "digest")
    top = _climb(_numbered(groups, ["name"], scratch), levels, scratch)
    found = top[-1].first()
    root = found.digest if found else ""

    start = top[-1].select("group", "position", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"))
    named = _descend(top, start, _group_paths, PATH, levels, scratch)

    proofs = partial(_proofs, root=root, with_copies=with_copies)
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return scratch.finish(_descend(trees, named, proofs, schema + ", copies array<string>" * with_copies, levels, scratch))


def _numbered(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with each one's position in its group and the group's size, by ``order``.

    Rows are sorted over ranges that cut through large groups. Each range's share of a group is
    counted, and the shares before it are added: one number per range and group.
    """
    placed = scratch.save(
        rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    part = F.shiftright("place", 33)
    shares = placed.groupBy("group", part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    group = W.partitionBy("group")
    shares = scratch.save(shares.select(
        F.col("group").alias("of"), "part", F.sum("n").over(group).alias("total"),
        (F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
    ))
    joined = placed.join(small_side(shares), (placed["group"] == shares["of"]) & (part == shares["part"]))
    return scratch.save(joined.select(*rows.columns, (F.col("place") + F.col("shift")).alias("position"), "total"))


def _block(levels: int) -> Column:
    return F.shiftright("position", levels).alias("block")


def _climb(nodes: DataFrame, levels: int, scratch: Scratch) -> list[DataFrame]:
    """``nodes``, then the roots of their blocks, and so on up to one node for each group."""
    rounds = [nodes]
    while len(rounds) == 1 or (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        blocks = rounds[-1].groupBy("group", _block(levels))
        rounds.append(scratch.save(blocks.applyInArrow(lambda nodes: _block_root(nodes, levels), NODE)))
    return rounds


def _opened(nodes: pa.Table, levels: int) -> tuple[dict, Block]:
    """The columns of a block's nodes in order, and the nodes above them."""
    columns = nodes.sort_by("position").to_pydict()
    return columns, Block(columns["digest"], columns["total"][0], levels)


def _block_root(nodes: pa.Table, levels: int) -> pa.Table:
    columns, block = _opened(nodes, levels)
    return _table(
        {"group": pa.string(), "position": pa.int64(), "total": pa.int64(), "digest": pa.string()},
        [(columns["group"][0], columns["position"][0] >> levels, -(-columns["total"][0] >> levels), block.root)],
    )


def _descend(
    rounds: list[DataFrame], above: DataFrame, finish: Callable[..., pa.Table], schema: str, levels: int, scratch: Scratch
) -> DataFrame:
    """What ``finish`` makes of each block of the lowest nodes and its way to the root.

    ``above`` has that way for the highest nodes: group, position, path, subroot.
    """
    for nodes in reversed(rounds[1:-1]):
        above = scratch.save(_beside(nodes, above, levels).applyInArrow(_with_levels(_inner_paths, levels), PATH))
    return _beside(rounds[0], above, levels).applyInArrow(_with_levels(finish, levels), schema)


def _with_levels(make: Callable[..., pa.Table], levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda nodes, above: make(_ways(nodes, above, levels))


def _beside(nodes: DataFrame, above: DataFrame, levels: int):
    return nodes.groupBy("group", _block(levels)).cogroup(above.groupBy("group", "position"))


def _ways(nodes: pa.Table, above: pa.Table, levels: int) -> Ways:
    """Each node, its path to the highest root, and the root of its group."""
    columns, block = _opened(nodes, levels)
    path, subroot = above["path"][0].as_py(), above["subroot"][0].as_py()
    for i, values in enumerate(zip(*columns.values())):
        yield dict(zip(columns, values)), block.path(i) + path, subroot


_PATH = {"group": pa.string(), "position": pa.int64(), "path": pa.list_(pa.string()), "subroot": pa.string()}


def _inner_paths(ways: Ways) -> pa.Table:
    return _table(_PATH, [(node["group"], node["position"], path, subroot) for node, path, subroot in ways])


def _group_paths(ways: Ways) -> pa.Table:
    """The way up from the one highest node of each group."""
    return _table(_PATH, [(node["name"], 0, path, node["digest"]) for node, path, _ in ways])


def _proofs(ways: Ways, root: str, with_copies: bool) -> pa.Table:
    rows = []
    for node, path, subroot in ways:
        copies = list(copied_ancestors(node["now"] or node["digest"], path))
        folded = copies[-1] if copies else node["now"] or node["digest"]
        proof = join_digests("".join([step[1:] for step in path]))
        row = (node["doc_id"], node["digest"], subroot, root, proof, folded, folded == root)
        rows.append(row + (copies if node["now"] else None,) * with_copies)
    text = pa.string()
    kinds = {"doc_id": pa.int64(), "leaf": text, "subroot": text, "root": text, "proof_sha256": text, "folded_root": text, "verified": pa.bool_()}
    return _table(kinds | {"copies": pa.list_(text)} if with_copies else kinds, rows)


def _table(kinds: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds))
