"""The corpus pipeline on small tables with odd rows. All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, toxicity string, score string, lang_pred string, line string, document string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("ka lo mi ta re su no pe".split()) for _ in range(3)) for _ in range(n))


def write_tables(spark, folder, texts, lang):
    rows = [(i, text, lang, "own", "own", "own", "own", "own") for i, text in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("grubble" in (text or ""))) for i, text in texts if i]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("lang", ["aa", None])
def test_stages_reject_only_what_they_should(spark, tmp_path, lang):
    rng = random.Random(3)
    texts = [(i, f"{sentence(rng, 30)}\n{sentence(rng, 30)}") for i in range(1, 41)]
    texts += [(i, f"{sentence(rng, 12)} grubble {sentence(rng, 12)}") for i in range(41, 81)]
    texts += [(81, None), (82, ""), (83, "12 34 !"), (84, "\n".join(texts[0][1].split("\n")[::-1])),
              (5, texts[4][1]), (6, sentence(rng, 9)), (None, sentence(rng, 30))]
    write_tables(spark, str(tmp_path), texts, lang)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.schema.simpleString() == docs.schema.simpleString()
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(sorted((r["doc_id"] or 0) for r in docs.select("doc_id").collect()))
    clean = sorted([0, 5, 6, *range(1, 41)])
    assert kept[0] == clean + [81, 82, 83, 84]
    assert kept[1] == kept[2] == kept[3] == clean + [84]
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert rows[84]["text"] == "" and rows[1]["text"] == texts[0][1]
    assert {r[c] for r in rows.values() for c in ("toxicity", "score", "lang_pred", "line", "document")} == {"own"}


def test_unseen_scripts_are_removed_and_short_clean_texts_stay(spark):
    rng = random.Random(5)
    english = """the shop opens at nine and closes late in the evening
        all rights reserved by the owner of this page
        we sell bread and milk and fruit from the farms near the town
        please read the terms before you order anything from us""".split()
    write = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n))
    clean = [" ".join(rng.choice(english) for _ in range(60)) for _ in range(200)]
    short = ["All rights reserved.", "Bread and milk", "The shop", "please order"]
    scripts = ["абвгдежзиклмнопрстуфхцчшщыэюя", "αβγδεζηθικλμνξοπρστυφχψω", [chr(0xAC00 + 37 * i) for i in range(250)]]
    long_unseen = [write(letters, n) for letters in scripts for n in (12, 80) for _ in range(50)]
    short_unseen = [write(letters, 1) for letters in scripts for _ in range(50)]
    texts = [(t, "en") for t in clean] + [(t, None) for t in short + long_unseen + short_unseen]
    docs = spark.createDataFrame(texts, "text string, lang string")
    kept = {r["text"] for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()}
    assert kept >= {*clean, *short} and not kept & set(long_unseen)
    assert len(kept & set(short_unseen)) <= len(short_unseen) // 10


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], None)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
