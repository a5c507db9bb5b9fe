"""Document fingerprints by winnowing, for finding texts that share passages.

All runs of GRAM code points are hashed with a rolling hash and the smallest hash of every
WINDOW consecutive runs is kept with its position (the rightmost one of equal hashes).
Texts that share GRAM + WINDOW - 1 code points in a row always share a fingerprint; both are
small, so that this holds for half of a short text too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.text import inverse_powers, mix, powers

GRAM = 8
WINDOW = 8
_BEFORE_ALL = -(1 << 63)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Chosen hashes with positions, in text order: rows of two unsigned 32-bit numbers.

    A text shorter than `gram` is one run; an empty text has no fingerprint.
    """
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(letters):
        return np.empty((0, 2), np.uint32)
    gram = min(gram, len(letters))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers(len(letters))[: len(letters)])])
    n = len(letters) - gram + 1
    hashes = mix((sums[gram:] - sums[:n]) * inverse_powers(n)[:n] + np.uint64(gram)) >> np.uint64(32)
    # Hash above, inverted position below: the minimum is the rightmost smallest hash.
    least = hashes << np.uint64(32) | (np.uint64(0xFFFFFFFF) - np.arange(n, dtype=np.uint64))
    width, window = 1, min(window, n)
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = least[np.flatnonzero(np.diff(least, prepend=~least[:1]))]
    return np.stack([chosen >> np.uint64(32), np.uint64(0xFFFFFFFF) - (chosen & np.uint64(0xFFFFFFFF))],
                    axis=1).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of the hashes of two fingerprints; 1 when both are empty."""
    x, y = np.unique(a[:, 0]), np.unique(b[:, 0])
    both = len(np.intersect1d(x, y, assume_unique=True))
    union = len(x) + len(y) - both
    return both / union if union else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """Deal the documents out in doc_id order, so that each one's successor follows it in its partition.

    Documents are cut into many ranges of doc_id.  The first document of a range is copied behind the
    last one of the range before (of the last range for the very first), marked `ahead`; so
    one shuffle of the texts does, and no range grows beyond its share.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(_BEFORE_ALL)).alias("key"))
    cuts = np.array(docs.approxQuantile("key", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges)), dtype=np.float64)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy().astype(np.float64), side="right").astype(np.int32))

    ranged = docs.withColumn("range", range_of("key"))
    firsts = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.min("key")).collect())  # one row per range
    behind = [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)]
    heads = spark.createDataFrame(behind, "key long, behind int")
    copies = F.array_compact(F.array(F.struct("range", F.lit(False).alias("ahead")),
                                     F.when(F.col("behind").isNotNull(),
                                            F.struct(F.col("behind").alias("range"), F.lit(True).alias("ahead")))))
    return (ranged.join(F.broadcast(heads), "key", "left")
            .select("doc_id", "key", "text", F.inline(copies))
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "range")
            .sortWithinPartitions("range", "ahead", "key", "text"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has its last half (rounded down) replaced by the beginning of the next document in
    doc_id order; the first document follows the last.  `docs` needs doc_id and text; a null text counts
    as empty, a null doc_id comes first, equal doc_ids are ordered by text.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (hex of the chosen hashes and positions), near_edited
    and near_next (likeness to the edited copy and to the next document).
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            out = []
            for where, doc_id, text, ahead in zip(frame["range"], frame["doc_id"], frame["text"], frame["ahead"]):
                if last is not None and last[0] == where and last[3]:
                    continue  # a repeated first document of the next range
                own = winnow(text)
                if last is not None and last[0] == where:
                    _, before_id, before, _, marks = last
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    edited_marks = winnow(edited)
                    out.append((before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(),
                                marks.tobytes().hex(), edited_marks.tobytes().hex(), likeness(marks, edited_marks),
                                likeness(marks, own)))
                last = (where, doc_id, text, ahead, own)
            columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    # An id column with nulls would reach pandas as floats; text keeps every digit.
    return (with_next(docs).select("range", F.col("doc_id").cast("string"), "text", "ahead")
            .mapInPandas(lambda frames: compare(f.assign(doc_id=[None if pd.isna(i) else int(i) for i in f["doc_id"]])
                                                for f in frames),
                         "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double"))
