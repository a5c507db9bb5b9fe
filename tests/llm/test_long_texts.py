"""Very long and varied texts end quickly and keep their results.  All texts are made up for these tests."""

from __future__ import annotations

import random
import time

import numpy as np

from shopline.llm import language_id, line_dedup, toxicity


def test_trigram_sums_do_not_depend_on_slices_and_blocks(monkeypatch):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abc é漢字語 .") for _ in range(rng.randrange(90))) for _ in range(40)] + [None, "", "..."]
    want, totals = language_id.bundle(texts)
    monkeypatch.setattr(language_id, "SLICE", 7)
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 100)
    again, counts = language_id.bundle(texts)
    assert np.allclose(want, again) and totals.tolist() == counts.tolist() and totals[-3:].tolist() == [0, 0, 0]


def test_long_texts_are_cut_without_changing_their_language():
    sums, totals = language_id.bundle(["the quick brown fox " * 100, "the quick brown fox " * 100_000])
    unit = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    assert unit[0] @ unit[1] > 0.9999 and 999 < totals[1] / totals[0] < 1001


def test_many_exception_phrases_excuse_only_what_they_cover():
    model = toxicity.ToxicityModel({toxicity.fold(w): 1.0 for w in ("trash", "scum")})
    start = time.time()
    many, mixed, clean = model.densities(["trash can " * 50_000, "trash can trash pond scum scum", "fine"])
    assert many == clean == 0 and np.isclose(mixed, np.log1p(2000 / 230)) and time.time() - start < 20


def test_dropping_lines_of_a_document_of_repeats(spark):
    lines = [f"line number {i} of many words" for i in range(40_000)]
    rows = [(1, "\n".join(lines), 5), (2, "own\n" + "\n".join(lines) + "\n", 6), (3, None, 7), (None, lines[0], 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated long")
    start = time.time()
    got = {r.doc_id: (r.text, r.repeated) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[2] == ("own\n", 6) and got[3] == (None, 7) and got[None] == (lines[0], 8) and time.time() - start < 60
