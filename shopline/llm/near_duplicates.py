"""Near-duplicate documents by an exact Jaccard join on five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least `threshold_pct` percent; linked documents form components.  The join is a
sparse product of the document-by-shingle incidence matrix with its transpose,
cut down to blocks that can hold a link:

1. Each set is ordered by a global order, rare shingles first, and only its
   first n - ceil(t n) + 1 + n/20 shingles are indexed: two sets that reach the
   threshold t always share more than a twentieth of the smaller size among them.
   Sets that share fewer indexed shingles with all others together drop out.
2. Sets that share an indexed shingle join the block of the earliest
   document with that shingle (its hub).  Every possible link lies inside a block, and
   a document enters few blocks, so no list of pairs is ever written.
3. Each member is compared with its hub.  Members that link to the hub are
   connected already; only the others are multiplied against the block.  Pairs
   whose sizes rule the threshold out are skipped.  A small block is one group that
   does both, so its sets are sent once.  A large one is cut into tiles of bounded size on both
   sides, and each tile of unlinked members is multiplied against each tile of the block.

Equal sets are handled once and share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopline.llm.components import connected_components
from shopline.llm.text import chunks, shingle_hashes, shingle_sets, word_hashes
from shopline.session import stored

# Cells of the table of shingle frequencies (one byte each when sent to the tasks).
FREQUENCY_BITS = 18
# A tile holds about so many sets and bytes of shingles at most.
TILE_DOCUMENTS = 4096
TILE_BYTES = 64 << 20
# Blocks of at most so many members and shingles are compared in one group.
SMALL_BLOCK = 256
SMALL_SHINGLES = 2_000_000
# One in so many shingles is indexed beyond the least that finds every link.
SPARE = 20


def _frequency_cells(docs: DataFrame) -> np.ndarray:
    """How common shingles are, counted over all documents in a table of hashed cells.

    The table only decides the order in which shingles are indexed, so cells
    shared by several shingles cost time, never a link.  Its size is fixed.
    """
    parts, width = 64, (1 << FREQUENCY_BITS) // 64

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for frame in frames:
            for _, group in chunks(frame["text"]):
                words, counts = word_hashes(group)
                # Runs across two texts are counted too: a few in thousands, harmless for an order.
                cells += np.bincount((shingle_hashes(words) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64),
                                     minlength=len(cells))
        yield pd.DataFrame({"part": range(parts), "cells": [c.tobytes() for c in cells.reshape(parts, width)]})

    def add(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, dtype=np.int64) for c in frame["cells"])
        return pd.DataFrame({"part": [key[0]], "cells": [total.tobytes()]})

    schema = "part int, cells binary"
    rows = docs.select("text").mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    cells = np.zeros((parts, width), dtype=np.int64)
    for row in rows:
        cells[row["part"]] = np.frombuffer(row["cells"], dtype=np.int64)
    return np.minimum(np.log2(cells.ravel() + 1.0) * 6, 255).astype(np.uint8)


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document: set size and a 64-bit hash of the whole set (null for an empty set)."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = list(shingle_sets(frame["text"]))
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"),
                "n_shingles": [len(s) for s in sets],
                "set_id": pd.array([set_id(s) if len(s) else None for s in sets], dtype="Int64"),
            })

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, n_shingles long, set_id long")


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a sorted shingle set."""
    return int(shingle_hashes(np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles),
                                        (shingles * shingles).sum(dtype=np.uint64)])).view(np.int64)[0])


def _indexed(docs: DataFrame, order: np.ndarray, threshold_pct: int) -> DataFrame:
    """The rare end of every set: rows (shingle, set_id).  Repeats of a set within a task are left out."""
    cells = docs.sparkSession.sparkContext.broadcast(order)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for frame in frames:
            shingles, owners = [], []
            for own in shingle_sets(frame["text"]):
                if not len(own) or (key := set_id(own)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                keep = len(own) - -(-threshold_pct * len(own) // 100) + 1 + len(own) // SPARE
                rank = cells.value[own >> np.uint64(64 - FREQUENCY_BITS)]
                shingles.append(own[np.argsort(rank, kind="stable")[:keep]])
                owners.append(np.full(len(shingles[-1]), key, dtype=np.int64))
            if shingles:
                yield pd.DataFrame({"shingle": np.concatenate(shingles).view(np.int64), "set_id": np.concatenate(owners)})

    return docs.select("text").mapInPandas(index, "shingle long, set_id long")


def _in_several_sets(index: DataFrame) -> DataFrame:
    """The rows (shingle, set_id) whose shingle is in more than one set."""
    columns = index.groupBy("shingle").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b")
    return index.join(columns.select("shingle"), "shingle")


def _sets(docs: DataFrame) -> DataFrame:
    """Rows (set_id, shingles): each distinct set as packed 64-bit hashes."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = list(shingle_sets(frame["text"]))
            yield pd.DataFrame({"set_id": [set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]})

    return docs.select("text").mapInPandas(pack, "set_id long, shingles binary")


def reaches(overlap, n_a, n_b, threshold_pct: int):
    """Whether sets of these sizes and this overlap have the wanted Jaccard similarity."""
    return 100 * overlap >= threshold_pct * (n_a + n_b - overlap)


def block_links(sets: list[np.ndarray], ids: np.ndarray, linked: np.ndarray, probes: list[np.ndarray],
                probe_ids: np.ndarray, hub: int, threshold_pct: int) -> list[tuple[int, int]]:
    """Links of `probes` with the sets of one tile, as a forest: at most one link per joined pair of parts.

    `linked` marks sets that link to `hub` already; a link to any of them is
    reported as a link to the hub.  Overlaps are one row of the sparse product
    at a time: the tile's column lists of the probe's shingles are summed up.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    rows = np.repeat(np.arange(len(sets)), sizes)[order]
    columns, first, counts = np.unique(shingles[order], return_index=True, return_counts=True)
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.get(x, x) != x:
            x = parent[x]
        return x

    found = []
    for probe, own in zip(probes, probe_ids):
        at = np.minimum(np.searchsorted(columns, probe), len(columns) - 1)
        at = at[columns[at] == probe]
        many = counts[at]
        entries = np.repeat(first[at] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        overlap = np.bincount(rows[entries], minlength=len(sets))
        hits = np.flatnonzero(reaches(overlap, len(probe), sizes, threshold_pct) & (ids != own))
        for other in {hub if linked[h] else int(ids[h]) for h in hits}:
            a, b = root(int(own)), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((int(own), other))
    return found


def similar_sets(x: np.ndarray, y: np.ndarray, threshold_pct: int) -> bool:
    """Whether two shingle sets have the wanted Jaccard similarity."""
    possible = 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y))
    return bool(possible and reaches(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), threshold_pct))


def small_block_links(sets: list[np.ndarray], ids: np.ndarray, hub: int, threshold_pct: int) -> list[tuple[int, int]]:
    """Links within one block that holds its hub: those with the hub, then those of the other members."""
    at = int(np.flatnonzero(ids == hub)[0])
    linked = np.array([similar_sets(s, sets[at], threshold_pct) for s in sets])
    others = np.flatnonzero(~linked)
    found = [(int(i), hub) for i in ids[linked] if i != hub]
    if len(ids) > 2 and len(others):
        found += block_links(sets, ids, linked, [sets[i] for i in others], ids[others], hub, threshold_pct)
    return found


def tile_pairs(members: DataFrame) -> DataFrame:
    """Groups (hub_id, tile, probe_tile) in which every unlinked member meets every member of its block once.

    `members` has hub_id, set_id, linked and n_bytes.  Both sides of a group are a tile: the rows with `probe`
    are unlinked members, the others are members of either kind.  Blocks whose members all link to the hub need no group.
    """
    open_ = lambda x: F.when(~F.col("linked"), x)
    tiles = lambda n, size: F.ceil(F.greatest(n / TILE_DOCUMENTS, size / TILE_BYTES)).cast("int")
    sizes = (members.groupBy("hub_id")
             .agg(F.count("*").alias("n"), tiles(F.count("*"), F.sum("n_bytes")).alias("tiles"),
                  tiles(F.count(open_(F.lit(1))), F.sum(open_(F.col("n_bytes")))).alias("probe_tiles"))
             .where("probe_tiles > 0 and n > 1").drop("n"))
    block = members.join(sizes, "hub_id")
    side = lambda rows, own, other, probe: (
        rows.withColumn(own, F.pmod("set_id", f"{own}s").cast("int"))
        .withColumn(other, F.explode(F.expr(f"sequence(0, {other}s - 1)")))
        .select("hub_id", "tile", "probe_tile", "set_id", "linked", F.lit(probe).alias("probe")))
    return side(block, "tile", "probe_tile", False).union(side(block.where("not linked"), "probe_tile", "tile", True))


def _large_block_links(blocks: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Links (a, b) within blocks of any size; `sets` holds the shingles of their members and hubs."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar_sets(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), threshold_pct)
                          for x, y in zip(a, b)], dtype=bool)

    hub_sets = sets.select(F.col("set_id").alias("hub_id"), F.col("shingles").alias("hub_shingles"))
    members = stored(blocks.join(sets, "set_id").join(hub_sets, "hub_id")
                          .select("hub_id", "set_id", similar("shingles", "hub_shingles").alias("linked"),
                                  F.length("shingles").alias("n_bytes")), "block-members")

    # Members that do not link to the hub are compared with all the others.
    tiled = tile_pairs(members).join(sets, "set_id")

    def multiply(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        unpack = lambda rows: [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        base, probes = frame[~frame["probe"]], frame[frame["probe"]]
        links = [] if base.empty or probes.empty else block_links(
            unpack(base), base["set_id"].to_numpy(), base["linked"].to_numpy(), unpack(probes),
            probes["set_id"].to_numpy(), int(key[0]), threshold_pct)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (tiled.groupBy("hub_id", "tile", "probe_tile").applyInPandas(multiply, "a long, b long")
            .union(members.where("linked").select("hub_id", "set_id")))


def near_duplicates(docs: DataFrame, threshold_pct: int = 75) -> DataFrame:
    """Near-duplicate component of every document.

    `docs` needs doc_id (unique) and text; other columns are ignored.  Returns doc_id,
    n_shingles (distinct five-word shingles) and component_id, the smallest doc_id
    reachable through links.  Null, empty or blank texts have no shingles and
    link with nothing; a text of one to four words is a single shingle.  Rows
    without a doc_id come back with a null component.  An empty table gives an empty result.
    """
    signatures = stored(_signatures(docs), "signatures")
    known = signatures.where("set_id is not null and doc_id is not null")
    first = known.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"))
    index = _indexed(docs.where("doc_id is not null"), _frequency_cells(docs), threshold_pct)
    shared = stored(_in_several_sets(index).distinct(), "shared-shingles")
    for _ in range(2):
        # A set that links to a smaller one of size t n still shares this many of the indexed shingles.
        enough = (shared.groupBy("set_id").agg(F.count("*").alias("k")).join(first, "set_id")
                  .where(F.col("k") > F.floor(F.col("n") * threshold_pct / (100 * SPARE))).select("set_id"))
        shared = stored(_in_several_sets(shared.join(enough, "set_id", "left_semi")), "shared-shingles")
    entries = shared.join(first, "set_id")
    hubs = entries.groupBy("shingle").agg(F.min_by("set_id", "first_id").alias("hub_id"))
    # A pair shares at least `need` indexed shingles.  Each side may leave its smallest blocks as long as they
    # hold less than half of that, and the pair still meets in a block; this drops most chance meetings.
    own = entries.join(hubs, "shingle").where("set_id <> hub_id").groupBy("hub_id", "set_id", "n").agg(F.count("*").alias("k"))
    smallest_first = Window.partitionBy("set_id").orderBy("k", "hub_id")
    need = F.floor(F.col("n") * threshold_pct / (100 * SPARE)) + 1
    blocks = stored(own.withColumn("left", F.sum("k").over(smallest_first)).where(F.col("left") * 2 > need - 1)
                    .select("hub_id", "set_id", "n"), "blocks")

    wanted = blocks.select("set_id").union(blocks.select("hub_id")).distinct().join(first, "set_id")
    sets = stored(_sets(docs.join(wanted.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")), "sets")

    is_small = (F.count("*") <= SMALL_BLOCK) & (F.sum("n") <= SMALL_SHINGLES)
    sizes, blocks = blocks.groupBy("hub_id").agg(is_small.alias("small")), blocks.drop("n")
    large = stored(blocks.join(sizes.where("not small"), "hub_id", "left_semi"), "large-blocks")
    small_hubs = sizes.where("small").select("hub_id")
    small = blocks.join(small_hubs, "hub_id").union(small_hubs.select("hub_id", F.col("hub_id").alias("set_id")))

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        links = small_block_links([np.frombuffer(s, np.uint64) for s in frame["shingles"]],
                                  frame["set_id"].to_numpy(), int(key[0]), threshold_pct)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = small.join(sets, "set_id").groupBy("hub_id").applyInPandas(compare, "a long, b long")
    in_large = stored(large.select("set_id").union(large.select("hub_id")).distinct(), "sets-of-large-blocks")
    large_sets = stored(sets.join(in_large, "set_id", "left_semi"), "large-block-sets")
    links = links.union(_large_block_links(large, large_sets, threshold_pct))
    as_docs = (links.join(first.select(F.col("set_id").alias("a"), F.col("first_id").alias("x")), "a")
               .join(first.select(F.col("set_id").alias("b"), F.col("first_id").alias("y")), "b")
               .select(F.col("x").alias("a"), F.col("y").alias("b")))
    roots = connected_components(as_docs)
    classes = (first.join(roots, F.col("first_id") == F.col("node"), "left")
               .select("set_id", F.coalesce("root", "first_id").alias("component_id")))
    return (signatures.where("set_id is not null").join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", "component_id")
            .union(signatures.where("set_id is null").select("doc_id", "n_shingles", "doc_id")))
