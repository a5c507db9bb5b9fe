"""Repeated passages against a plain comparison of all windows.  All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from shopline import session
from shopline.llm import repeated_passages

WORDS = "ka lo mi ta re su no pe di fa Ka gu".split()


def expected(rows, window):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for doc_id, words in split:
        for n in range(len(words) - window + 1):
            key = tuple(words[n : n + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = set()
        for n in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[n : n + window])] < doc_id:
                gone.update(range(n, n + window))
        kept = [w for n, w in enumerate(words) if n not in gone]
        out.append((str(doc_id), len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("common,shard", [(20_000, 60_000), (20_000, 40), (3, 40)])
def test_kept_words_match_a_plain_comparison(spark, monkeypatch, common, shard):
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", common)
    monkeypatch.setattr(repeated_passages, "SHARD_SEGMENTS", shard)
    rng = random.Random(shard)
    sentence = lambda n: " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))
    passages = [sentence(n) for n in (12, 13, 14, 30, 60)]
    texts = [None, "", " \t\n", "one two", "ha " * 50, "ha " * 70, passages[4], passages[4], passages[4].upper()]
    for i in range(60):
        parts = [sentence(rng.randrange(20)), rng.choice(passages), sentence(rng.randrange(9)), rng.choice(passages), "漢字 é"]
        texts.append(rng.choice([" ", "\n", "  \x0b"]).join(parts))
    rng.shuffle(texts)
    rows = [(i * 3 - 20, t) for i, t in enumerate(texts)]
    rows += [rows[9], (rows[10][0], passages[3] + " x"), (None, passages[4]), (None, None)]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, words string").repartition(3)
    got = repeated_passages.kept_words(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == expected(rows, 13)


def test_only_the_repeated_windows_stay_on_disk(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda spark: scratch)
    docs = spark.createDataFrame([(i, 0, "a b c d e f g h i j k l m n") for i in range(3)], "doc_id long, version long, text string")
    found = repeated_passages.repeated_windows(docs)
    assert sorted({r.doc_id for r in found.collect()}) == [1, 2]
    assert [name.rsplit("-", 1)[0] for name in os.listdir(scratch)] == ["repeated-windows"]


def test_kept_words_of_an_empty_table(spark):
    assert repeated_passages.kept_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_finds_the_first_owner_of_every_run():
    rng = np.random.default_rng(2)
    lengths = rng.integers(5, 30, 200)
    words = rng.integers(0, 3, lengths.sum()).astype(np.uint64)
    owners = rng.permutation(200)
    index = repeated_passages.FMIndex(words, lengths, owners, 5)
    text, starts = index.text.tolist(), []
    first, count = {}, {}
    for own, begin, length in zip(owners.tolist(), index.starts.tolist(), lengths.tolist()):
        for n in range(begin, begin + length - 4):
            key = tuple(text[n : n + 5])
            starts.append(n)
            first[key], count[key] = min(first.get(key, 999), own), count.get(key, 0) + 1
    got = index.first_owners(np.array(starts), 5)
    for n, owner in zip(starts, got.tolist()):
        key = tuple(text[n : n + 5])
        assert owner == first[key] or count[key] == 1
