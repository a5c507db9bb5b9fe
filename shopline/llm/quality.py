"""Quality grades of texts by ordinal regression on hashed text features.

One set of weights gives a text a single value; ordered thresholds cut the line of values into
grades (a cumulative logit model).  The model gives the expected grade and the probability of the
top grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.llm.sampling import sample_rows
from shopline.llm.text import chunks, word_hashes

FEATURES = 1 << 16
SAMPLE_TEXTS = 10_000
# Letters become a or A and digits 0, so that a word's hash tells its shape.
SHAPES = bytes(97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
               for b in range(256))


def features(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, feature numbers and values: the square roots of the shares of its words, word shapes and repeats.

    Feature 0 marks a text without words, feature 1 the words that repeat the one before.
    """
    for _, group in chunks(texts):
        words, counts = word_hashes(group)
        # Shapes keep capitals apart, which word hashes fold: 0x01 stands for a capital.
        shapes, _ = word_hashes([t.translate(SHAPES).replace(b"A", b"\x01") for t in group])
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            if start == end:
                yield np.zeros(1, np.int64), np.ones(1)
                continue
            own = words[start:end]
            keys = np.concatenate([own % np.uint64(FEATURES - 2) + np.uint64(2),
                                   (shapes[start:end] >> np.uint64(20)) % np.uint64(FEATURES - 2) + np.uint64(2),
                                   np.ones(int((own[1:] == own[:-1]).sum()), np.uint64)])
            index, count = np.unique(keys.astype(np.int64), return_counts=True)
            yield index, np.sqrt(count / len(own))


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the rising thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, values: np.ndarray) -> np.ndarray:
        """Probability of each grade (columns) for text values (rows)."""
        up_to = 1 / (1 + np.exp(-np.clip(self.thresholds - values[:, None], -30, 30)))
        return np.diff(np.pad(up_to, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1))), axis=1)


def fit_ordinal(index: np.ndarray, value: np.ndarray, owner: np.ndarray, grade: np.ndarray, grades: int,
                steps: int = 300, decay: float = 1e-4) -> QualityModel:
    """Maximum likelihood fit by Adam on sparse features; thresholds stay ordered through positive gaps."""
    n = max(len(grade), 1)
    params = np.zeros(FEATURES + grades - 1)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, raw = params[:FEATURES], params[FEATURES:]
        gaps = np.exp(raw[1:])
        cuts = np.concatenate([[-np.inf], raw[0] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        line = np.bincount(owner, value * weights[index], minlength=len(grade))
        above, below = (1 / (1 + np.exp(-np.clip(cuts[grade + k] - line, -30, 30))) for k in (1, 0))
        p = np.maximum(above - below, 1e-9)
        up, down = above * (1 - above) / p, below * (1 - below) / p
        slope = np.zeros_like(params)
        slope[:FEATURES] = -np.bincount(index, value * (up - down)[owner], minlength=FEATURES) / n - decay * weights
        by_cut = np.bincount(grade, up, grades)[: grades - 1] - np.bincount(grade, down, grades)[1:]
        slope[FEATURES] = by_cut.sum() / n
        slope[FEATURES + 1 :] = np.cumsum(by_cut[::-1])[::-1][1:] * gaps / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params = params + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    raw = params[FEATURES:]
    return QualityModel(params[:FEATURES], raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))]))


def learn_quality(rated: DataFrame, grades: int, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit the model on rows with doc_id, text and grade (0 up to grades - 1).

    At most about `sample_texts` rows are used, picked by a hash of doc_id and text; rows without a grade are left out.
    """
    rated = rated.where(F.col("grade").between(0, grades - 1)).select("doc_id", "text", F.col("grade").cast("int"))
    sample = sample_rows(rated, rated.count(), sample_texts).select("text", "grade")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()) for i, v in features(frame["text"])]
            yield pd.DataFrame(rows, columns=["index", "value"]).assign(grade=frame["grade"].to_numpy())

    rows = sample.mapInPandas(extract, "index binary, value binary, grade int").toPandas()
    index = np.frombuffer(b"".join(rows["index"]), np.int32)
    value = np.frombuffer(b"".join(rows["value"]), np.float32).astype(float)
    owner = np.repeat(np.arange(len(rows)), [len(i) // 4 for i in rows["index"]])
    return fit_ordinal(index, value, owner, rows["grade"].to_numpy(np.int64), grades)


def grade_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Add expected_grade, top_probability and selected (top_probability is at least `least`) to every document.

    A null or empty text is graded by the feature for texts without words.
    """

    @F.pandas_udf("expected_grade double, top_probability double")
    def grade(text: pd.Series) -> pd.DataFrame:
        line = np.array([value @ model.weights[index] for index, value in features(text.tolist())])
        p = model.grade_probabilities(line)
        return pd.DataFrame({"expected_grade": p @ np.arange(p.shape[1]), "top_probability": p[:, -1]})

    return (docs.withColumn("graded_", grade("text"))
            .withColumn("expected_grade", F.col("graded_.expected_grade"))
            .withColumn("top_probability", F.col("graded_.top_probability"))
            .withColumn("selected", F.col("top_probability") >= least).drop("graded_"))


def grade_of(quality: Column, toxic: Column) -> Column:
    """Three grades from two yes-or-no ratings: 0 harmful, 1 harmless but poor, 2 good; null without a rating."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)
