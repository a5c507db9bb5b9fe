"""Toxicity scores from a weighted lexicon, robust to disguised spelling.

Texts and lexicon are folded alike: lower case, look-alike letters of other scripts to Latin
ones, digits and signs to the letters they stand for.  An Aho-Corasick automaton then finds
all word beginnings of the lexicon and all exception phrases in one pass; a term inside an exception
phrase does not count.  The summed weights, set against the length of the text, give the score.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.sampling import sample_rows

# Cyrillic and Greek letters that look like Latin ones, and characters used in place of letters.
# The letter i is folded to l, because 1, ! and | stand for either.
LOOKALIKES = str.maketrans("авсеԁһіјкӏмոорԛѕтԝхуαεικνορτυχ0134578@$!|i", "abcedhljklmnopqstwxyaelkvoptuxoleastbaslll")

# Harmless phrases with words that are often insults.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "pond scum", "sore loser rule", "pathetic fallacy")

PREFIX_LETTERS = range(4, 9)
SAMPLE_TEXTS = 20_000


def fold(text: str) -> str:
    """The spelling that texts and lexicon are compared in."""
    return text.lower().translate(LOOKALIKES)


def word_beginnings(text: str) -> set[str]:
    """All words of a folded text and their beginnings of a few letters."""
    words = {w.strip(".,;:?\"'()[]") for w in set(text.split())}
    return {w[:n] for w in words for n in (*PREFIX_LETTERS, len(w)) if len(w) >= max(n, PREFIX_LETTERS[0])}


@dataclass(frozen=True)
class ToxicityModel:
    """Folded terms with weights, folded exception phrases, and the curve from density to probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    base: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in map(fold, self.exceptions):
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found

    def densities(self, texts: Iterable[str | None]) -> np.ndarray:
        """Logarithmic weight of the terms found per thousand characters; 0 without any."""
        automaton = self.automaton()
        return np.array([self._density(automaton, fold(t)) if isinstance(t, str) and t else 0.0 for t in texts])

    def _density(self, automaton: ahocorasick.Automaton, text: str) -> float:
        if not self.weights:
            return 0.0
        excused, hits = [], []
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalnum():
                continue
            (excused if weight is None else hits).append((start, end, weight))
        # A hit is excused if a phrase that starts no later ends no earlier.
        excused.sort()
        starts, reach = [a for a, _, _ in excused], [-1, *accumulate((b for _, b, _ in excused), max)]
        total = sum(w for s, e, w in hits if reach[bisect_right(starts, s)] < e)
        return float(np.log1p(1000 * total / (len(text) + 200)))

    def probabilities(self, densities: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * densities, -30, 30)))


def choose_terms(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Terms that tell toxic texts apart, with the log odds as weight.

    `counts` holds each term with the toxic and clean texts it is in.  A term must be far commoner in toxic texts
    than chance allows, given how many terms there are; of terms that begin alike, the most telling one stays.
    """
    counts = [c for c in counts if c[1] > 2]
    share = toxic / max(toxic + clean, 1)
    ranked = []
    for term, t, c in counts:
        evidence = t * np.log(t / ((t + c) * share)) + (c * np.log(c / ((t + c) * (1 - share))) if c else 0.0)
        odds = np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))
        if odds > 2 and evidence > np.log(len(counts)) + 3:
            ranked.append((evidence, len(term), term, float(odds)))
    chosen: dict[str, float] = {}
    for _, _, term, odds in sorted(ranked, reverse=True):
        if not any(term.startswith(other) or other.startswith(term) for other in chosen):
            chosen[term] = odds
    return chosen


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a logistic curve, with a weak pull towards zero."""
    design, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 0.05 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


def learn_toxicity(labelled: DataFrame, exceptions: Sequence[str] = EXCEPTIONS,
                   sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn lexicon and curve from rows with doc_id, text and toxic (0 or 1).

    At most about `sample_texts` texts are used, picked by a hash of doc_id and text.  Without toxic texts the
    lexicon is empty and every score is low.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("doc_id", "text", F.col("toxic").cast("int"))
    totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    sample = sample_rows(labelled, sum(totals.values()), sample_texts).select("text", "toxic")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean, texts = Counter(), Counter(), [0, 0]
        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                (toxic if label else clean).update(word_beginnings(fold(text)))
                texts[1 if label else 0] += 1
        terms = list(toxic.keys() | clean.keys()) + [""]
        toxic[""], clean[""] = texts[1], texts[0]
        yield pd.DataFrame({"term": terms, "t": [toxic[w] for w in terms], "c": [clean[w] for w in terms]})

    terms = (sample.mapInPandas(count, "term string, t long, c long").groupBy("term")
             .agg(F.sum("t").alias("t"), F.sum("c").alias("c")).where("t > 2 and t > c or term = ''").collect())
    toxic, clean = next(((r["t"], r["c"]) for r in terms if not r["term"]), (0, 0))
    weights = choose_terms([tuple(r) for r in terms if r["term"]], toxic, clean)
    model = ToxicityModel(weights, tuple(exceptions))

    @F.pandas_udf("double")
    def density(text: pd.Series) -> pd.Series:
        return pd.Series(model.densities(text))

    points = sample.select(density("text").alias("x"), "toxic").toPandas()
    slope, base = _fit_curve(points["x"].to_numpy(float), points["toxic"].to_numpy(float)) if len(points) else (1.0, -2.0)
    return ToxicityModel(weights, tuple(exceptions), slope, base)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) to every document, in place of any column of that name.

    A null or empty text gets the score of a text without terms.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(model.densities(text)))

    return docs.withColumn("toxicity", score("text"))
