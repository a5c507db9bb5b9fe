"""Text jobs against brute-force versions, the tokenizer libraries and held-out rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shopline.llm import (byte_bpe, language_id, line_dedup, near_duplicates, nearest, packing, preferences, quality,
                          sampling, toxicity, winnowing)

WORDS = "ka lo mi ta re su no pe di fa gu ho ji vu wa xe yo zi".split()
SCHEMA = "doc_id long, text string, n long"


def docs(spark, texts, start=1):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts, start)], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize("small_block,tile", [(near_duplicates.SMALL_BLOCK, near_duplicates.TILE_DOCUMENTS),
                                              (1, near_duplicates.TILE_DOCUMENTS), (1, 2)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, small_block, tile):
    rng = random.Random(3)
    base = [sentence(rng, 80) for _ in range(12)]
    texts = [None, "", "  \t", "one two", "One  TWO", "one two three four five"]
    for text in base:
        for changes in (0, 1, 2, 3, 4):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [base[0]] * 3
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:  # labels spread until nothing changes
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    want = {i + 1: (len(s), r + 1) for i, (s, r) in enumerate(zip(sets, root))}
    monkeypatch.setattr(near_duplicates, "SMALL_BLOCK", small_block)
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", tile)
    got = near_duplicates.near_duplicates(docs(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want and len(got) == len(texts)
    assert near_duplicates.near_duplicates(docs(spark, [])).count() == 0


@pytest.mark.parametrize("limit,value", [("TILE_DOCUMENTS", 50), ("TILE_BYTES", 50 * 800)])
def test_large_blocks_are_compared_in_bounded_groups(spark, monkeypatch, limit, value):
    monkeypatch.setattr(near_duplicates, limit, value)
    rows = [(1, i, i % 3 == 0, 800) for i in range(600)] + [(2, i, True, 800) for i in range(90)]
    members = spark.createDataFrame(rows, "hub_id long, set_id long, linked boolean, n_bytes int")
    pairs, groups = [], near_duplicates.tile_pairs(members).toPandas().groupby(["hub_id", "tile", "probe_tile"])
    for (hub, _, _), group in groups:
        probes, base = group[group.probe].set_id, group[~group.probe].set_id
        assert hub == 1 and len(probes) <= 100 and len(base) <= 100
        pairs += [(a, b) for a in probes for b in base]
    assert sorted(pairs) == [(a, b) for a in range(600) if a % 3 for b in range(600)]


def _word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(5)
    lines = [sentence(rng, n) for n in (3, 4, 5, 6, 9, 17, 30) for _ in range(2)]
    for line in list(lines):
        for kind in range(4):
            words = line.split()
            at = rng.randrange(len(words))
            words[at : at + (kind != 1)] = [["new"], ["more", words[at]], [], ["new", "two"]][kind][: 2 if kind != 1 else 1]
            lines.append(" ".join(words))
    lines += ["", "", lines[0], lines[5].upper()]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)] + [None, ""]
    seen, want = [], set()
    for doc, text in enumerate(texts, 1):
        for number, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            if not words:
                continue
            if any(words == w or min(len(words), len(w)) >= 4 and _word_edits(words, w) <= 1 for w in seen):
                want.add((doc, number))
            seen.append(words)
    table = docs(spark, texts)
    assert {tuple(r) for r in line_dedup.repeated_lines(table).collect()} == want
    cleaned = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table).collect()}
    for doc, text in enumerate(texts, 1):
        kept = None if text is None else "\n".join(s for i, s in enumerate(text.split("\n")) if (doc, i) not in want)
        assert cleaned[doc] == kept
    assert line_dedup.repeated_lines(docs(spark, [])).count() == 0


def odd_texts():
    rng = random.Random(7)
    letters = " \n\t'abcDST12 .,éÜ漢́\x0b\x1f\x00Σσ㎏ﬁ"
    return ["", "it's we'LL  \n\n x ", "<|endoftext|>", "a" * 3000, "ab" * 900 + " " * 700] + [
        "".join(rng.choice(letters) for _ in range(60)) for _ in range(400)]


def test_byte_bpe_equals_tiktoken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.ByteBPE(path)
    for text, ids in zip(odd_texts(), own.encode(odd_texts())):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_packing_places_every_piece_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = odd_texts()
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in packing.WordTokenizer(path).encode(texts)] == want
    rows = packing.pack(docs(spark, [*texts, None]), path, size=256).toPandas()
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: len(w) + 1 for i, w in enumerate([*want, []], 1)}
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    free = []  # best fit, longest first
    for length in sorted(rows.length, reverse=True):
        best = min((room for room in free if room >= length), default=None)
        free.append(256 - length if best is None else free.pop(free.index(best)) - length)
    assert rows.sequence_id.nunique() <= len(free)
    assert packing.pack(docs(spark, []), path).count() == 0


def test_packing_plan_may_use_a_filling_less_often_than_it_could():
    lengths = [60, 60, 51, 35, 34, 27, 27, 22, 22, 18, 18, 13, 13]
    plan = packing.plan_sequences(np.bincount(lengths, minlength=101), 100)
    assert sorted(n for filling, times in plan for n in filling * times) == sorted(lengths)
    assert all(sum(filling) <= 100 for filling, _ in plan) and sum(times for _, times in plan) == 4


def test_packing_plan_of_many_short_pieces():
    counts = np.zeros(4097, dtype=int)
    counts[[3, 4, 5, 7]] = 3001
    plan = packing.plan_sequences(counts)
    used = np.zeros_like(counts)
    for filling, times in plan:
        assert sum(filling) <= 4096
        np.add.at(used, list(filling), times)
    assert (used == counts).all() and sum(times for _, times in plan) == packing.lower_bound(counts, 4096)


def test_packing_places_thousands_of_short_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join("a" * n) for n in (2, 3, 4, 6) for _ in range(3001)]
    rows = packing.pack(docs(spark, texts), path).toPandas()
    assert len(rows) == len(texts) and rows.length.sum() == sum(len(t.split()) + 1 for t in texts)
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 4096)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 4096


def test_short_pieces_fit_into_fewer_long_ones():
    assert packing.dominates((100, 50), (50, *[4] * 25)) and not packing.dominates((99, 50), (50, *[4] * 25))
    assert packing.dominates((9, 8), (5, 4, 4, 4)) and not packing.dominates((9, 8), (6, 6, 5))


def test_winnowing_follows_its_definition(spark):
    rng = random.Random(11)
    text = sentence(rng, 60) + "zz" * 40
    marks = winnowing.winnow(text, gram=5, window=7)
    hashes = [int(winnowing.winnow(text[i : i + 5], 5, 1)[0, 0]) for i in range(len(text) - 4)]
    want = []
    for i in range(len(hashes) - 6):
        at = min(range(i, i + 7), key=lambda j: (hashes[j], -j))
        if (hashes[at], at) not in want:
            want.append((hashes[at], at))
    assert [tuple(m) for m in marks.tolist()] == want
    texts = ["abcd", None, "x", text, text]
    got = {r["doc_id"]: r for r in winnowing.compare_with_edited(docs(spark, texts)).collect()}
    assert len(got) == 5 and got[4]["fingerprint"] == got[5]["fingerprint"] and got[4]["near_next"] == 1
    assert got[1]["n_chars"] == 4 and got[2]["n_chars"] == 0 and winnowing.compare_with_edited(docs(spark, [])).count() == 0


def test_short_texts_stay_alike_to_their_half_edited_copy():
    rng = random.Random(17)
    for length in range(30, 180):
        text, other = sentence(rng, 60)[:length], sentence(rng, 60)
        edited = text[: length - length // 2] + other[: length // 2]
        assert winnowing.likeness(winnowing.winnow(text), winnowing.winnow(edited)) > 0


def test_nearest_is_exact_with_factor_one(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, size=(900, 1))
    vectors[10:20] = vectors[10]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(table, table.where("vec_id % 20 = 0"), k=5, factor=1.0).collect()
    kept = vectors.astype(np.float32).astype(float)
    for query in range(0, 900, 20):
        scores = kept @ kept[query]
        scores[query] = -np.inf
        found = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert np.allclose(scores[found], np.sort(scores)[::-1][:5])
    assert len(got) == 45 * 5


def test_nearest_gives_equal_vectors_by_id_and_repeated_rows_once(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 1000)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 64)).astype(np.float32)
    same = rng.choice(3000, 700, replace=False)
    vectors[same] = vectors[same[0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:400], "vec_id long, embedding array<float>")
    got = {}
    for row in nearest.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    # Each distinct vector is scored once, so that equal vectors tie exactly.
    kinds, kind = np.unique(vectors.astype(float), axis=0, return_inverse=True)
    for query in range(0, 3000, 20):
        scores = (kinds @ vectors[query].astype(float))[kind.ravel()]
        order = np.lexsort((np.arange(3000), -scores))
        assert got[query] == order[order != query][:20].tolist()
    assert nearest.nearest(table.limit(0), table.limit(0)).isEmpty()


def test_learned_models_on_held_out_texts(spark):
    rng = random.Random(13)
    tongues = {"aa": "ka ta sa na".split(), "bb": "oru eru uru iru".split()}
    rows = []
    for i in range(240):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choice(tongues[lang]) for _ in range(3)) for _ in range(30)]
        toxic = int(i % 5 == 0)
        if toxic:
            words[3] = words[9] = rng.choice(["grubble", "grubb1e", "GRUBBLE", "grubblest"])
        rows.append((i, " ".join(words), lang, toxic, 0 if toxic else 1 + i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, grade int")
    train, held = table.where("doc_id < 180"), table.where("doc_id >= 180")
    found = language_id.identify(held, *language_id.learn_profiles(train)).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    scored = toxicity.score_toxicity(held, toxicity.learn_toxicity(train)).collect()
    assert all((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored)
    graded = quality.grade_documents(held, quality.learn_quality(train, grades=3)).collect()
    assert np.mean([abs(r["expected_grade"] - r["grade"]) < 0.5 for r in graded]) > 0.8
    odd = docs(spark, [None, "", "12 34", "x"])
    assert [r["lang_pred"] for r in language_id.identify(odd, *language_id.learn_profiles(train)).collect()][:3] == ["und"] * 3
    assert language_id.learn_profiles(train.where("false"))[0] == []


@pytest.mark.parametrize("text", [None, "the same text"])
def test_samples_stay_bounded_when_texts_repeat(spark, text):
    rows = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 3 > 0 THEN concat('text ', id) END AS text")
    rows = rows.fillna({"text": text}) if text else rows
    picked = [r["text"] for r in sampling.sample_rows(rows, 6000, 600).collect()]
    assert 500 < len(picked) < 700 and 150 < picked.count(text) < 250
    assert sampling.sample_rows(rows, 6000, 6000).count() == 6000


def test_exception_phrases_excuse_their_terms():
    model = toxicity.ToxicityModel({toxicity.fold("trash"): 5.0}, ("trash can",))
    plain, excused, inside = model.densities(["you tr@sh", "the trash can", "untrashed"])
    assert plain > 0 and excused == 0 and inside == 0


def test_turns_without_a_conversation_stay_apart(spark):
    turns = [(1, 1, "assistant", "yes"), (None, 0, "user", "a"), (1, 0, "user", "hi"), (None, 1, "user", "b"), (None, 0, "user", "a")]
    rows = preferences.conversations_as_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = sorted((r["conv_id"] or 0, [t["text"] for t in r["turns"]]) for r in rows.collect())
    assert got == [(0, ["a"]), (0, ["a"]), (0, ["b"]), (1, ["hi", "yes"])]


@pytest.mark.parametrize("rejected,shared,trained", [
    ([("user", "hi"), ("assistant", "no")], 1, 1), ([("user", "hi"), ("assistant", "yes")], 2, 0), ([], 0, 0), (None, 0, 0)])
def test_preferences_share_the_longest_common_start(spark, rejected, shared, trained):
    turns = "array<struct<role: string, text: string>>"
    pairs = spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yes")], rejected)],
                                  f"pair_id long, chosen {turns}, rejected {turns}")
    row = preferences.format_preferences(pairs).first()
    assert row["shared_turns"] == shared and sum(s["train"] for s in row["rejected"]) == trained
    whole = row["prompt"] + "".join(s["text"] for s in row["chosen"])
    assert whole == "<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>\n"
