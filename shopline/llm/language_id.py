"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  The vectors of three letters in a row are
rotated by their place and multiplied into one vector for the trigram, and a text is the sum of its trigram
vectors.  A language is the sum over the texts labelled with it; a text gets the language whose vector has the
largest cosine with its own, after what all languages have in common was taken out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
# Texts in a script that no profile knows score up to about 0.13 by chance, at any length.
LEAST_SCORE = 0.15
# Clean texts with fewer letters than this score lower, down to the level that nine in ten unknown texts stay below.
FULL_LETTERS = 40
LEAST_SCORE_SHORT = 0.07
BLOCK_CHARS = 1 << 19
# Trigrams whose vectors are held at the same time.
SLICE = 1 << 12


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint32)


@lru_cache(maxsize=4096)
def letter_vector(letter: int) -> np.ndarray:
    """The fixed random vector of a code point; 0 stands for the gap between words."""
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def blocks(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about BLOCK_CHARS characters together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text) if isinstance(text, str) else 0
        if i > start and size + length > BLOCK_CHARS:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def trigrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trigram counts (texts by trigrams) and the vectors of these trigrams, up to SLICE trigrams at a time.

    Texts are lower-cased, and anything between two letters is one gap.  A text with a letter has
    at least one trigram, since it starts and ends with a gap.
    """
    spaced = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in spaced])
    letters = _letters()[points]
    keep = (letters > 0) | np.concatenate([[True], letters[:-1] > 0]) | np.diff(owner, prepend=-1).astype(bool)
    letters, owner = letters[keep], owner[keep]
    alphabet, codes = np.unique(letters, return_inverse=True)
    size = len(alphabet)
    keys = (codes[:-2] * size + codes[1:-1]) * size + codes[2:]
    inside = (owner[:-2] == owner[2:]) & ((letters[:-2] > 0) | (letters[1:-1] > 0) | (letters[2:] > 0))
    keys, owner = keys[inside], owner[:-2][inside]
    if size**3 <= 1 << 22:
        present = np.flatnonzero(np.bincount(keys, minlength=1))
        column = np.zeros(size**3, dtype=np.int64)
        column[present] = np.arange(len(present))
        column = column[keys]
    else:
        present, column = np.unique(keys, return_inverse=True)
    table = np.stack([letter_vector(int(a)) for a in alphabet])
    for first in range(0, len(present), SLICE):
        some = present[first : first + SLICE]
        own = slice(None) if len(present) <= SLICE else (column >= first) & (column < first + SLICE)
        counts = np.bincount(owner[own] * len(some) + column[own] - first, minlength=len(texts) * len(some))
        vectors = (np.roll(table, 2, axis=1)[some // size**2] * np.roll(table, 1, axis=1)[some // size % size]
                   * table[some % size])
        yield counts.reshape(len(texts), len(some)).astype(np.float32), vectors.astype(np.float32)


def bundle(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the trigram vectors of each text, and the number of its trigrams.

    A text longer than BLOCK_CHARS is cut, which loses the trigrams across the cuts; memory does not grow with it.
    """
    pieces = [(i, t[a : a + BLOCK_CHARS]) for i, t in enumerate(texts) if isinstance(t, str)
              for a in range(0, len(t), BLOCK_CHARS)]
    sums, totals = np.zeros((len(texts), DIMENSIONS)), np.zeros(len(texts))
    for start, end in blocks([piece for _, piece in pieces]):
        owner = [i for i, _ in pieces[start:end]]  # two pieces of a text are never in one block
        for counts, vectors in trigrams([piece for _, piece in pieces[start:end]]):
            sums[owner] += counts @ vectors
            totals[owner] += counts.sum(axis=1)
    return sums, totals


def learn_profiles(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Unit profile of every language in the columns text and lang, over all rows with a lang.

    One vector per language reaches the driver, and ISO 639 has fewer than 8,200 of them.
    """

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            langs, (own, totals) = frame["lang"].to_numpy(), bundle(frame["text"].tolist())
            own /= np.maximum(totals, 1)[:, None]  # every text counts alike, however long it is
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + own[langs == lang].sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [s.tolist() for s in sums.values()]})

    parts = labelled.where("lang is not null and text is not null").select("text", "lang").mapInPandas(
        add_up, "lang string, profile array<double>")
    rows = (parts.select("lang", F.posexplode("profile").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("profile"))
            .select("lang", "profile.x").orderBy("lang").collect())
    profiles = np.array([r["x"] for r in rows]).reshape(len(rows), DIMENSIONS)
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
    return [r["lang"] for r in rows], profiles


def is_known_language(text: Column, score: Column) -> Column:
    """Whether the score of `identify` is above chance: at least LEAST_SCORE, and less for texts under FULL_LETTERS letters.

    The bound falls in proportion to the letters, but not below LEAST_SCORE_SHORT.
    """
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return score >= F.greatest(F.lit(LEAST_SCORE_SHORT), F.least(F.lit(1.0), letters / FULL_LETTERS) * LEAST_SCORE)


def identify(docs: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """Add lang_pred and score (the cosine, from 0 to 1) to every document.

    A text that is null or has no letter gets UNKNOWN with score 0, as does every text when no language was learned.
    """
    common = profiles.mean(axis=0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    own = profiles - common
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)
    names = np.array([*languages, UNKNOWN], dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def compare(text: pd.Series) -> pd.DataFrame:
        texts = text.tolist()
        if not languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": np.zeros(len(texts))})
        unit, totals = bundle(texts)
        unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
        choice = ((unit - common) @ own.T).argmax(axis=1)
        cosine = np.clip((unit * profiles[choice]).sum(axis=1), 0, 1)
        return pd.DataFrame({"lang_pred": names[np.where(totals > 0, choice, len(languages))],
                             "score": np.where(totals > 0, cosine, 0)})

    return docs.withColumn("found_", compare("text")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")], "found_.lang_pred", "found_.score")
