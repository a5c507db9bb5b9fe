"""A hash tree over a dataset that proves every row and shows which rows were changed.

Each part of the dataset (here: each language) has a tree over its rows in key order, and the roots
of the parts form one more tree.  Every two consecutive nodes have their hash as parent; a last odd node has a
parent of its own.  Trees are built in aligned blocks of 4096 nodes, one small group each, and the roots of
the blocks are the nodes of the next level of blocks, until one is left.

Within a block the tree is persistent: changing a leaf makes a new version, which copies only the leaf's
ancestors and shares all other nodes.  The changed block roots then continue in the levels above
along the siblings found there, so that a version never costs more than one path.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.functions.ids import assign_ids
from shopline.session import stored

# A block has 2^12 nodes.
BLOCK_LEVELS = 12
SALTS = 256
DIGEST = 64


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class PersistentTree:
    """A hash tree whose versions share all nodes that a change leaves alone.

    Nodes are numbered and never change: `digests` holds their hashes and `children` their one or two
    children (none for a leaf).  `root` is the first version; `change` adds further ones.  The tree is as high as its
    leaves need, or `height` levels, where single nodes have parents of their own.
    """

    def __init__(self, leaves: list[str], height: int | None = None):
        self.digests, self.children = list(leaves), [()] * len(leaves)
        level, self.height = list(range(len(leaves))), 0
        while len(level) > 1 or self.height < (height or 0):
            level = [self._add(tuple(level[i : i + 2])) for i in range(0, len(level), 2)]
            self.height += 1
        self.root = level[0]

    def _add(self, children: tuple[int, ...]) -> int:
        self.digests.append(digest(*(self.digests[c] for c in children)))
        self.children.append(children)
        return len(self.digests) - 1

    def path(self, leaf: int, root: int | None = None) -> list[int]:
        """Nodes from the root of a version down to a leaf."""
        nodes = [self.root if root is None else root]
        for level in reversed(range(self.height)):
            nodes.append(self.children[nodes[-1]][leaf >> level & 1])
        return nodes

    def siblings(self, leaf: int) -> list[str]:
        """Hashes beside the path from a leaf to the root, lowest first; empty where a node has none."""
        nodes = self.path(leaf)
        return ["".join(self.digests[c] for c in self.children[parent] if c != node)
                for parent, node in zip(nodes[-2::-1], nodes[:0:-1])]

    def change(self, leaf: int, new: str, root: int | None = None) -> int:
        """The root of a new version of `root` with another hash at a leaf."""
        nodes = self.path(leaf, root)
        self.digests.append(new)
        self.children.append(())
        copy = len(self.digests) - 1
        for parent, node in zip(nodes[-2::-1], nodes[:0:-1]):
            copy = self._add(tuple(copy if c == node else c for c in self.children[parent]))
        return copy


def continue_version(changed: str, place: int, siblings: str, sides: str) -> str:
    """The root of the version in which the node at `place` has the hash `changed`.

    `sides` has a character for each level above the node: 1 if there is a sibling, whose hash is next in `siblings`.
    """
    at = 0
    for side in sides:
        if side == "1":
            sibling, at = siblings[at : at + DIGEST], at + DIGEST
            changed = digest(sibling, changed) if place & 1 else digest(changed, sibling)
        else:
            changed = digest(changed)
        place >>= 1
    return changed


def _continued(changed: str, place: str, siblings: str, sides: str) -> Column:
    """`continue_version` on columns; null where nothing was changed."""
    @F.pandas_udf("string")
    def run(changed: pd.Series, place: pd.Series, siblings: pd.Series, sides: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else continue_version(c, p, s, n)
                          for c, p, s, n in zip(changed, place, siblings, sides)], dtype=object)

    return run(changed, place, siblings, sides)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Paths within aligned blocks of 2^levels nodes: each node's siblings, and its block's root before and after its change."""

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        # Where a tree has several blocks, they are all equally high.
        tree = PersistentTree(frame["digest"].tolist(), levels if frame["nodes"].iloc[0] > 1 << levels else None)
        beside = [tree.siblings(i) for i in range(len(frame))]
        changed = [None if new is None else tree.digests[tree.change(i, new)] for i, new in enumerate(frame["changed"])]
        return frame.drop(columns=["changed"]).assign(
            root=tree.digests[tree.root], changed_root=changed, siblings=["".join(b) for b in beside],
            sides=["".join("1" if s else "0" for s in b) for b in beside])

    nodes = nodes.select("tree", "id", "place", "nodes", "digest", "changed")
    return nodes.groupBy("tree", F.shiftright("place", levels)).applyInPandas(
        build, "tree string, id string, place long, nodes long, digest string, root string, changed_root string, siblings string, sides string")


def prove(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The path of every leaf to the root of its tree, and the root that follows from its change.

    `leaves` has tree (not null), id (text that is carried along), place (0, 1, ... within the tree), nodes (how many the tree has), digest and changed
    (another hash for the leaf, or null).  Returns tree, id, place, digest, root, changed_root, siblings (hashes beside the path,
    joined, lowest first) and sides (see `continue_version`).
    """
    found = stored(_blocks(leaves, levels), "tree-paths")
    most, height = found.agg(F.max("nodes")).first()[0] or 0, levels
    while most > 1 << height:
        block = found.withColumn("block", F.shiftright("place", height))
        above = block.groupBy("tree", F.col("block").alias("place")).agg(
            F.ceil(F.max("nodes") / (1 << height)).alias("nodes"), F.first("root").alias("digest"))
        above = above.withColumns({"id": F.lit(None).cast("string"), "changed": F.lit(None).cast("string")})
        upper = _blocks(above, levels).select("tree", F.col("place").alias("block"), *[
            F.col(c).alias(f"upper_{c}") for c in ("root", "siblings", "sides")])
        found = stored(block.join(upper, ["tree", "block"]).select(
            "tree", "id", "place", "nodes", "digest", F.col("upper_root").alias("root"),
            _continued("changed_root", "block", "upper_siblings", "upper_sides").alias("changed_root"),
            F.concat("siblings", "upper_siblings").alias("siblings"), F.concat("sides", "upper_sides").alias("sides")), "tree-paths")
        height += levels
    return found.drop("nodes")


def row_digest(*columns: Column) -> Column:
    """Hash of a row: each value as its length in UTF-8 bytes, a colon and the value, or `-` if null."""
    text = lambda c: c.cast("string")
    cell = lambda c: F.coalesce(F.concat(text(F.octet_length(text(c))), F.lit(":"), text(c)), F.lit("-"))
    return F.sha2(F.concat(*map(cell, columns)), 256)


def join_trees(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Add the columns of `trees`, one row per tree, to rows with tree and place.

    Most rows may be in one tree, so each tree is dealt out SALTS times and its rows are spread over these copies.
    """
    salted = trees.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod("place", F.lit(SALTS)).cast("int")).join(salted, ["tree", "salt"]).drop("salt")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add place (from 0, by the columns `order` after the tree) and nodes (rows in the tree) to rows with a tree."""
    placed = assign_ids(rows, ["tree", *order], "place", 0)
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("nodes"))
    return join_trees(placed, trees).withColumn("place", F.col("place") - F.col("first")).drop("first")


def manifest(docs: DataFrame, tampered: Column, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proof of every document, checked against a copy of the table in which some documents were changed.

    `docs` has doc_id, source, lang, n_chars and text, each of which may be null; other columns are ignored.  Where
    `tampered` holds, the checked copy has one more in n_chars (a null stays).  Every language has a tree over its documents
    by doc_id, equal ones by their hash; documents without a language have the first tree.  Returns doc_id, leaf, subroot
    (of the language), root, proof_sha256 (hash of all siblings from leaf to root), folded_root (the root that
    follows from the row in the checked copy) and verified (whether it is the true one).  An empty table gives an empty result.
    """
    row = lambda chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), chars, F.col("text"))
    leaves = stored(docs.select(
        "doc_id", F.col("doc_id").cast("string").alias("id"), F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree"), row(F.col("n_chars")).alias("digest"),
        F.when(tampered, row(F.col("n_chars") + 1)).alias("changed")), "row-hashes")
    leaves = numbered(leaves, ["doc_id", "digest"]).drop("doc_id")
    paths = prove(leaves, levels)

    parts = paths.groupBy(F.col("tree").alias("id")).agg(F.first("root").alias("digest"))
    parts = numbered(parts.withColumn("tree", F.lit("")), ["id"]).withColumn("changed", F.lit(None).cast("string"))
    top = prove(parts, levels).select(F.col("id").alias("tree"), *[
        F.col(c).alias(f"top_{c}") for c in ("place", "root", "siblings", "sides")])

    # A changed row continues from the version of its language's tree, any other row is checked from its own hash.
    changed = F.col("changed_root").isNotNull()
    rows = join_trees(paths, top).withColumns({
        "all_siblings": F.concat("siblings", "top_siblings"),
        "from_": F.coalesce("changed_root", "digest"),
        "place_": F.when(changed, F.col("top_place")).otherwise(F.expr("place + shiftleft(top_place, length(sides))")),
        "sides_": F.when(changed, F.col("top_sides")).otherwise(F.concat("sides", "top_sides"))})
    rows = rows.withColumn("siblings_", F.when(changed, F.col("top_siblings")).otherwise(F.col("all_siblings")))
    return rows.select(
        F.col("id").cast("long").alias("doc_id"), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("top_root").alias("root"), F.sha2("all_siblings", 256).alias("proof_sha256"),
        _continued("from_", "place_", "siblings_", "sides_").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
