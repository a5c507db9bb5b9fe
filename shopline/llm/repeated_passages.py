"""Passages that repeat word for word across documents, found with compressed full-text indexes.

A passage is a window of words in a row.  To bring equal windows together, each window belongs to its anchor: of the
short word runs within it, the one with the smallest hash.  Neighbouring windows with the same anchor form a
segment, and equal windows are always in segments with equal anchors.  So:

1. Anchors that occur in a single document are dropped, which leaves the segments that may repeat.
2. Equal segments are counted once, with the first document that has them: they are repeats in every later one.
3. Distinct segments are dealt to shards by anchor.  Each shard has an FM-index (Burrows-Wheeler transform in a wavelet
   matrix), against which its segments are matched by backward search; where a match reaches the length of a
   window, the interval of the index holds all its occurrences and thus the first document with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.text import chunks, inverse_powers, mix, powers, word_hashes
from shopline.session import discard, stored

WINDOW = 13
ANCHOR_WORDS = 6
SHARD_SEGMENTS = 60_000
# The windows of an anchor with more distinct segments than this are dealt out one by one.
COMMON_ANCHOR = 20_000


class WaveletMatrix:
    """A sequence of symbols as one bit vector per bit of a symbol, which counts symbols in any prefix."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in reversed(range(max(int(size - 1).bit_length(), 1))):
            bits = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, ones, int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        # Where the occurrences of each symbol begin below the last level.
        self.first = np.zeros(size, np.int64)
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.first[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        at = ends
        for shift, packed, ones, zeros in self.levels:
            block = at >> 6
            before = ones[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbols >> shift & 1, zeros + before, at - before)
        return at - self.first[symbols]


class FMIndex:
    """Full-text index of word sequences, for matches of up to `longest` words.

    `words` are the word hashes of all sequences, `lengths` their lengths and `owners` a number for each.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray, longest: int):
        ends = np.cumsum(lengths + 1) - 1
        self.starts = ends - lengths
        inside = np.ones(len(words) + len(lengths), bool)
        inside[ends] = False
        vocabulary, codes = np.unique(words, return_inverse=True)
        self.text = np.zeros(len(inside), np.int64)  # 0 ends a sequence
        self.text[inside] = codes + 1
        # Suffixes in the order of their first words: each pass doubles how many words count.
        order, rank, depth = None, self.text, 1
        while depth <= longest or order is None:
            later = np.zeros_like(rank)
            later[:-depth] = rank[depth:]
            key = rank * (int(rank.max(initial=0)) + 1) + later
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(key)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) > 0)
            depth *= 2
        size = len(vocabulary) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=size))])
        self.before = WaveletMatrix(self.text[order - 1], size)
        self.owners = np.repeat(owners, lengths + 1)[order]

    def first_owners(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The smallest owner of an occurrence of each run of `length` words, given where the runs start in `text`.

        A search goes backwards through its run and ends early once the match has no other occurrence; such
        runs get the largest number.
        """
        found = np.full(len(starts), np.iinfo(np.int64).max)
        active = np.arange(len(starts))
        words = self.text[starts + length - 1]
        low, high = self.smaller[words], self.smaller[words + 1]
        for step in reversed(range(length - 1)):
            several = high - low > 1
            active, low, high = active[several], low[several], high[several]
            words = self.text[starts[active] + step]
            base = self.smaller[words]
            low, high = base + self.before.rank(words, low), base + self.before.rank(words, high)
        if len(active):
            intervals, own = np.unique(low, return_inverse=True)
            ends = np.empty_like(intervals)
            ends[own] = high
            cuts = np.stack([intervals, ends], axis=1).ravel()
            owners = np.append(self.owners, np.iinfo(np.int64).max)
            found[active] = np.minimum.reduceat(owners, cuts)[::2][own]
        return found


def segments(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor and hash of all words for each segment of a text."""
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(len(words))[: len(words)])])
    run = lambda start, end: mix((sums[end] - sums[start]) * inverse_powers(len(words) + 1)[start])
    places = np.arange(len(words) - anchor + 1)
    anchors = run(places, places + anchor)
    least = anchors >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    width, wanted = 1, window - anchor + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(np.append(start, len(at)))
    return start, count, anchors[at[start]].view(np.int64), run(start, start + count + window - 1).view(np.int64)


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """Rows (anchor, doc_id): the distinct anchors of every document."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy(np.int64)
            for first, group in chunks(frame["text"]):
                words, counts = word_hashes(group, fold_case=False)
                own = [np.unique(segments(w, window, ANCHOR_WORDS)[2]) for w in np.split(words, np.cumsum(counts)[:-1])]
                yield pd.DataFrame({"anchor": np.concatenate(own),
                                    "doc_id": np.repeat(ids[first : first + len(own)], [len(a) for a in own])})

    return docs.select("doc_id", "text").mapInPandas(find, "anchor long, doc_id long")


def _occurrences(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Segments with the anchors that `wanted` lists for each doc_id: where they are, and their words where a task meets them first.

    Documents come in the order of doc_id, so the first document with a segment always brings its words.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[tuple[int, int]] = set()
        for frame in frames:
            for first, group in chunks(frame["text"]):
                words, counts = word_hashes(group, fold_case=False)
                rows = []
                for i, own in enumerate(np.split(words, np.cumsum(counts)[:-1])):
                    doc_id, version, anchors = (frame[c].iat[first + i] for c in ("doc_id", "version", "anchors"))
                    found = segments(own, window, ANCHOR_WORDS)
                    some = np.isin(found[2], np.asarray(anchors))
                    text = group[i].split()
                    for start, count, anchor, segment in zip(*(f[some].tolist() for f in found)):
                        key, passage = (anchor, segment), None
                        if key not in seen:
                            if len(seen) > 500_000:
                                seen.clear()
                            seen.add(key)
                            passage = b" ".join(text[start : start + count + window - 1])
                        rows.append((doc_id, version, start, count, anchor, segment, passage))
                yield pd.DataFrame(rows, columns=["doc_id", "version", "start", "windows", "anchor", "segment", "words"])

    return (docs.join(wanted, "doc_id").sortWithinPartitions("doc_id").mapInPandas(
        cut, "doc_id long, version long, start int, windows int, anchor long, segment long, words binary"))


def _index_shards(passages: DataFrame, window: int) -> DataFrame:
    """For each passage (anchor, segment, first, words): which of its windows an earlier document has, as bits."""
    shards = max(1, -(-passages.count() // SHARD_SEGMENTS))

    def match(frame: pd.DataFrame) -> pd.DataFrame:
        words, lengths = word_hashes(frame["words"].tolist(), fold_case=False)
        owners = frame["first"].to_numpy(np.int64)
        index = FMIndex(words, lengths, owners, window)
        windows = lengths - window + 1
        row = np.repeat(np.arange(len(frame)), windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier = index.first_owners(index.starts[row] + place, window) < owners[row]
        bits = np.bincount(row, weights=earlier * 2.0**place, minlength=len(frame)).astype(np.int64)
        return frame[["anchor", "segment"]].assign(earlier=bits)[bits > 0]

    return passages.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(
        match, "anchor long, segment long, earlier long")


def _compare_windows(passages: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """The same as `_index_shards` for passages whose anchors are too common for one shard: each window finds its first document.

    Also returns the stored windows, which the caller discards.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words, lengths = word_hashes(frame["words"].tolist(), fold_case=False)
            windows = lengths - window + 1
            row = np.repeat(np.arange(len(frame)), windows)
            place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = (np.cumsum(lengths) - lengths)[row] + place
            total = np.zeros(len(row), np.uint64)
            for n in range(window):
                total += words[start + n] * powers(window)[n]
            yield frame[["anchor", "segment", "first"]].iloc[row].assign(place=place, hash=mix(total).view(np.int64))

    windows = stored(passages.mapInPandas(split, "anchor long, segment long, first long, place int, hash long"), "windows")
    least = windows.groupBy("hash").agg(F.min("first").alias("least"))
    return (windows.join(least, "hash").where("least < first").groupBy("anchor", "segment")
            .agg(F.sum(F.expr("shiftleft(1L, place)")).alias("earlier"))), windows


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that start in a document with a smaller doc_id too: (doc_id, version, start, windows).

    `docs` needs doc_id, version (tells rows with the same doc_id apart) and text, none of them null.  Bit n of `windows`
    stands for the window that starts n words after `start`.
    """
    anchors = stored(_anchors(docs, window), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    wanted = anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    wanted = stored(wanted, "shared-anchors")
    discard(anchors)
    found = stored(_occurrences(docs, wanted, window), "segments")
    discard(wanted)

    first = stored(found.groupBy("anchor", "segment").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "first-segments")
    passages = (found.where("words is not null").join(first, ["anchor", "segment"]).where("doc_id = first")
                .dropDuplicates(["anchor", "segment", "doc_id"])  # the keys of the join, so no second shuffle
                .select("anchor", "segment", "first", "words"))
    passages = stored(passages, "passages")
    common = passages.groupBy("anchor").count().where(F.col("count") > COMMON_ANCHOR).select("anchor")
    compared, split = _compare_windows(passages.join(common, "anchor", "left_semi"), window)
    earlier = stored(_index_shards(passages.join(common, "anchor", "left_anti"), window).union(compared), "earlier-windows")
    discard(split)
    discard(passages)
    # Stored, so that the join below meets two shuffled tables and Spark can split a segment that most documents have.
    outcome = stored(first.join(earlier, ["anchor", "segment"], "left").where("first < last or earlier > 0"), "repeated-segments")
    windows = (found.drop("words").join(outcome, ["anchor", "segment"])
               .withColumn("windows", F.when(F.col("doc_id") > F.col("first"), F.expr("shiftleft(1L, windows) - 1"))
                           .otherwise(F.coalesce("earlier", F.lit(0))))
               .where("windows > 0").select("doc_id", "version", "start", "windows"))
    windows = stored(windows, "repeated-windows")
    for table in (found, first, earlier, outcome):  # many times as large as the windows
        discard(table)
    return windows


def kept_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of every document without the passages that an earlier document has.

    A word goes if a window of `window` words around it also starts in a document with a smaller doc_id.  Words are
    separated by ASCII white space and compared as they are.  `docs` needs doc_id and text; null texts have no words, and
    rows without a doc_id are neither compared nor shortened.  Returns doc_id, n_words, n_removed and kept_sha256 (of the
    kept words joined by single spaces).
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    repeated = (repeated_windows(docs.where("doc_id is not null"), window).distinct()
                .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("repeats")))

    def drop(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, repeats in zip(frame["doc_id"], frame["text"], frame["repeats"]):
                words = text.encode("utf-8", "surrogatepass").split()
                total = len(words)
                if repeats is not None and len(repeats):
                    change = np.zeros(total + 1, np.int64)
                    for repeat in repeats:
                        places = [repeat["start"] + n for n in range(repeat["windows"].bit_length()) if repeat["windows"] >> n & 1]
                        np.add.at(change, places, 1)
                        np.add.at(change, [p + window for p in places], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                rows.append((doc_id, total, total - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])

    # An id column with nulls would reach pandas as floats; text keeps every digit.
    return (docs.join(repeated, ["doc_id", "version"], "left").select(F.col("doc_id").cast("string"), "text", "repeats")
            .mapInPandas(drop, "doc_id string, n_words long, n_removed long, kept_sha256 string")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
