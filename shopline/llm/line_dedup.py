"""Line de-duplication across documents with a deletion-neighbourhood join.

A line repeats another when both have the same words or when one word was
replaced, added or dropped.  Such lines give the same hash once the right word is deleted,
so every line is written out with each of its words deleted in turn and equal
variants are joined; which word was deleted tells whether the edit distance is
really one.  A line is removed when an earlier line (by doc_id, then line
number) repeats it, whether or not that earlier line stays itself.

Two lines that are one word apart share their beginning or their end.  Only lines
that share one with a different line are written out with their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.text import chunks, inverse_powers, mix, powers, word_hashes
from shopline.session import stored

# Shorter lines only match lines with the same words: one word is too large a part of them.
MIN_WORDS = 4
_LENGTH = np.uint64(0xC2B2AE3D27D4EB4F)


class HashedLines:
    """Word hashes of many lines, with sums from which line and variant hashes follow."""

    def __init__(self, group: list[bytes]):
        words, self.counts = word_hashes(group)
        self.line = np.repeat(np.arange(len(group)), self.counts)
        self.start = np.cumsum(self.counts) - self.counts
        self.place = np.arange(len(words)) - self.start[self.line]
        self.terms = words * powers(int(self.counts.max(initial=0)) + 1)[self.place]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.terms, dtype=np.uint64)])
        self.totals = self.sums[self.start + self.counts] - self.sums[self.start]

    def whole(self) -> np.ndarray:
        """One hash per line over all its words in order."""
        return mix(self.totals + self.counts.astype(np.uint64) * _LENGTH).view(np.int64)

    def shortened(self) -> np.ndarray:
        """One hash per word: that of its line without the word, equal to `whole` of such a line."""
        before = self.sums[:-1] - self.sums[self.start[self.line]]
        after = self.totals[self.line] - before - self.terms
        return mix(before + after * inverse_powers(2)[1] + (self.counts[self.line] - 1).astype(np.uint64) * _LENGTH).view(np.int64)

    def ends(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and of the last `words` words of each line that has as many."""
        lines = np.flatnonzero(self.counts >= words)
        start, stop = self.start[lines], self.start[lines] + self.counts[lines]
        tail = np.zeros(len(lines), np.uint64)
        weights = powers(words + 1)
        raw = self.terms * inverse_powers(int(self.counts.max(initial=0)) + 1)[self.place]
        for k in range(words):
            tail += raw[stop - words + k] * weights[k]
        head = self.sums[start + words] - self.sums[start]
        size = np.uint64(2 * words * int(_LENGTH) % (1 << 64))
        keys = np.stack([mix(head + size), mix(tail + size + np.uint64(1))], axis=1).view(np.int64)
        return lines, keys


def end_keys(lines: HashedLines) -> list[list[int]]:
    """Keys of which lines one word apart share at least one.

    Half of the shorter line is untouched by the edit.  The keys cover
    the largest power of two of words within that half, for the line as the longer
    and as the shorter one of the two.
    """
    keys: list[list[int]] = [[] for _ in lines.counts]
    halves = np.maximum(lines.counts, 2) // 2
    shorter = np.maximum(lines.counts - 1, 2) // 2
    power = lambda n: 1 << (np.frexp(n.astype(float))[1] - 1)
    own, less = power(halves), power(shorter)
    for words in np.unique(np.concatenate([own, less])) if len(own) else ():
        at, both = lines.ends(int(words))
        use = ((own[at] == words) | (less[at] == words)) & (lines.counts[at] >= MIN_WORDS)
        for line, pair in zip(at[use].tolist(), both[use].tolist()):
            keys[line].extend(pair)
    return keys


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has words: position, hash of its words, and its end keys."""

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t.split("\n") if isinstance(t, str) else [] for t in frame["text"]]
            counts = [len(t) for t in texts]
            doc_ids = np.repeat(frame["doc_id"].to_numpy(np.int64), counts)
            numbers = np.concatenate([np.arange(n) for n in counts]) if counts else np.empty(0, np.int64)
            for first, group in chunks([line for text in texts for line in text]):
                hashed = HashedLines(group)
                some = hashed.counts > 0
                at = slice(first, first + len(group))
                keys = end_keys(hashed)
                yield pd.DataFrame({
                    "doc_id": doc_ids[at][some], "line_no": numbers[at][some], "line": hashed.whole()[some],
                    "keys": pd.Series([keys[i] for i in np.flatnonzero(some)], dtype=object)})

    return docs.select("doc_id", "text").mapInPandas(split, "doc_id long, line_no long, line long, keys array<long>")


def _variants(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Variants of the wanted lines: (variant, deleted, line), where deleted is -1 for the line itself."""

    def delete(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # Of rows that share a doc_id, one may have fewer lines than the other.
            lines = [line for text, own in zip(frame["text"], map(set, frame["numbers"]))
                     for n, line in enumerate(text.split("\n")) if n in own]
            for _, group in chunks(lines):
                hashed = HashedLines(group)
                whole = hashed.whole()
                yield pd.DataFrame({
                    "variant": np.concatenate([whole, hashed.shortened()]),
                    "deleted": np.concatenate([np.full(len(whole), -1), hashed.place]),
                    "line": np.concatenate([whole, whole[hashed.line]])})

    numbers = wanted.groupBy("doc_id").agg(F.collect_list("line_no").alias("numbers"))
    return (docs.select("doc_id", "text").join(numbers, "doc_id").select("text", "numbers")
            .mapInPandas(delete, "variant long, deleted long, line long"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Positions (doc_id, line_no) of lines that repeat an earlier line.

    `docs` needs doc_id and text; rows without either have no lines.  Rows that share a doc_id count as one
    document: a line stays if the line with its number is new in any of them.
    Lines are split at line feeds and numbered from 0; words are separated by ASCII white
    space and compared without regard to the case of A-Z.  Lines without words never repeat.
    """
    docs = docs.where("doc_id is not null and text is not null")
    lines = stored(_lines(docs), "lines")
    position = F.struct("doc_id", "line_no")
    first = lines.groupBy("line").agg(F.min(position).alias("first"), F.max("keys").alias("keys"))
    first = stored(first, "distinct-lines")
    ends = first.select("line", F.explode("keys").alias("key"))
    shared = ends.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("key")
    near = ends.join(shared, "key").select("line").distinct().join(first, "line").select("line", "first")
    near = stored(near, "near-lines")

    variants = stored(_variants(docs, near.select("first.*")).distinct(), "variants")
    meets = (variants.groupBy("variant").agg(F.min("line").alias("a"), F.max("line").alias("b"))
             .where("a < b").select("variant"))
    met = stored(variants.join(meets, "variant").join(near, "line"), "met-variants")
    # One word replaced: the same place was deleted in both.  One word added: only one of them was shortened.
    same_place = met.groupBy("variant", "deleted").agg(F.min("first").alias("earliest"))
    by_kind = same_place.groupBy("variant").agg(
        F.min(F.when(F.col("deleted") < 0, F.col("earliest"))).alias("whole"),
        F.min(F.when(F.col("deleted") >= 0, F.col("earliest"))).alias("shortened"))
    beaten = (
        met.join(same_place, ["variant", "deleted"]).join(by_kind, "variant")
        .withColumn("other", F.when(F.col("deleted") < 0, F.col("shortened")).otherwise(F.col("whole")))
        .where("earliest < first or other < first").select("line").distinct().withColumn("beaten", F.lit(True)))
    kept = first.join(beaten, "line", "left_anti").select("first.*")
    return lines.select("doc_id", "line_no").join(kept, ["doc_id", "line_no"], "left_anti")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that repeat an earlier line; all columns and rows are kept.

    A document may end up with an empty text; null texts stay null.
    """
    repeated = repeated_lines(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set(F.col("line_no").cast("int")).alias("repeated"))
    numbers = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
    # The one-element array binds the lines, so that the text is split once and not for every line.
    kept = F.transform(F.array(F.split("document.text", "\n")), lambda lines: F.array_join(
        F.transform(numbers(lines), lambda i: F.get(lines, i)), "\n"))[0]
    text = F.when(F.col("repeated").isNull(), F.col("document.text")).otherwise(kept)
    rows = docs.select(F.struct("*").alias("document")).join(repeated, F.col("document.doc_id") == F.col("id"), "left")
    return rows.select(F.col("document").withField("text", text).alias("document")).select("document.*")
