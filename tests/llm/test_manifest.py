"""The dataset manifest against a plain recomputation of all trees.  All rows are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopline.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    cells = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])
    return sha(*cells)


def paths(leaves):
    """Root and the siblings of every leaf."""
    siblings, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for i, place in enumerate(at):
            siblings[i] += [level[place ^ 1]] if place ^ 1 < len(level) else [""]
            at[i] = place >> 1
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], siblings


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[2], []).append(row)
    found = {lang: paths([leaf(r) for r in own]) for lang, own in trees.items()}
    root, tops = paths([r for r, _ in found.values()])
    return sorted((str(row[0]), leaf(row), found[lang][0], root, sha(*beside, *top))
                  for (lang, own), top in zip(trees.items(), tops) for row, beside in zip(own, found[lang][1]))


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_matches_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    rows = [(i, rng.choice(["web", None]), rng.choice(["de", "en", "en", "en", "é", "", None]), rng.choice([None, 5, 12]),
             rng.choice(["", None, "text é 漢", "x" * 5000]), "other") for i in range(37)]
    rows += [(None, None, None, None, None, None), rows[0], rows[0], (99, None, "zz", 1, "alone", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.manifest(docs, F.col("doc_id") % 3 == 0, levels).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows)
    chars = {r[0]: r[3] for r in rows}
    for r in got:
        changed = r.doc_id is not None and r.doc_id % 3 == 0 and chars[r.doc_id] is not None
        assert r.verified == (not changed) == (r.folded_root == r.root)
    # The root over a really changed table is the one that the single change leads to.
    target = next(r for r in got if not r.verified and r.doc_id)
    changed = [(*r[:3], r[3] + 1, *r[4:]) if r[0] == target.doc_id else r for r in rows]
    assert expected(changed)[0][3] == target.folded_root


def test_manifest_of_an_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_versions_share_untouched_nodes():
    tree = manifest.PersistentTree([sha(str(i)) for i in range(1000)])
    before = len(tree.digests)
    first = tree.change(500, sha("new"))
    second = tree.change(3, sha("newer"), first)
    assert len(tree.digests) - before == 2 * (tree.height + 1)
    again = manifest.PersistentTree([sha({3: "newer", 500: "new"}.get(i, str(i))) for i in range(1000)])
    assert tree.digests[second] == again.digests[again.root] != tree.digests[tree.root]
