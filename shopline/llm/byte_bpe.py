"""Byte-level BPE encoding and decoding of whole texts with a rank file.

Texts are split by PATTERN and every distinct piece is encoded once per task.  New pieces are sorted
by length into padded matrices of token ids; in every pass each row merges its leftmost pair of lowest
rank and moves the rest of the row up, and finished rows leave the matrix.  Ranks of pairs come from
a hash table held in two arrays.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.llm.parts import encode_parts, gather

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
LONGEST_ROW = 512
ROWS = 1 << 14
# A worker remembers at most so many pieces: about 50 MB.
KNOWN_PIECES = 250_000
WIDE_SPACE = regex.compile(r"\s\s").search
# White space in ASCII beside the space and the line feed.
RARE_SPACE = "\t\r\v\f\x1c\x1d\x1e\x1f"


class ByteBPE:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(token) for token in tokens.values()]
        self.letters = np.frombuffer(b"".join(tokens[rank] for rank in sorted(tokens)), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        pairs = {(self.ranks[t[:i]], self.ranks[t[i:]]): rank for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = pairs
        self._build(np.array([a << 32 | b for a, b in pairs], dtype=np.int64), np.array(list(pairs.values()), np.int32))

    def _build(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Fill an open-addressing table of at most a quarter load."""
        self.bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NO_PAIR, np.int32)
        slots, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slots[left]] < 0
            self.keys[slots[left[free]]] = keys[left[free]]
            placed = self.keys[slots[left]] == keys[left]
            self.values[slots[left[placed]]] = ranks[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, NO_PAIR where there is none."""
        keys = a.astype(np.int64) << 32 | b.astype(np.int64)
        slots = self._slot(keys)
        found = self.keys[slots]
        out = self.values[slots]
        left = np.flatnonzero((found != keys) & (found >= 0))
        while len(left):
            slots[left] = (slots[left] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[left]]
            out[left] = self.values[slots[left]]
            left = left[(found != keys[left]) & (found >= 0)]
        out[(a < 0) | (b < 0) | (self.keys[slots] != keys)] = NO_PAIR
        return out

    def _merge_rows(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
        """Encode pieces of similar length together; yields their places, id counts and packed ids as they finish."""
        width = max(map(len, pieces))
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        lengths = np.array([len(p) for p in pieces])
        ids[np.arange(width + 1) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        pairs = np.full((len(pieces), width + 1), NO_PAIR, np.int32)
        pairs[:, :-1] = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width)
        own, columns = np.arange(len(pieces)), np.arange(width + 1)
        while len(own):
            at = pairs.argmin(axis=1)
            best = pairs[np.arange(len(own)), at]
            done = best == NO_PAIR
            if done.any():
                yield own[done], lengths[done], ids[done][columns < lengths[done][:, None]].astype("<u4").tobytes()
                ids, pairs, own, lengths, at, best = (x[~done] for x in (ids, pairs, own, lengths, at, best))
                if not len(own):
                    return
                width = int(lengths.max())
                ids, pairs, columns = ids[:, : width + 1], pairs[:, : width + 1], columns[: width + 1]
            rows = np.arange(len(own))
            ids[rows, at] = best
            later = np.minimum(columns + (columns > at[:, None]), width)
            ids = np.take_along_axis(ids, later, axis=1)
            pairs = np.take_along_axis(pairs, later, axis=1)
            lengths = lengths - 1
            pairs[rows, at] = self.pair_ranks(ids[rows, at], ids[rows, at + 1])
            left = at > 0
            pairs[rows[left], at[left] - 1] = self.pair_ranks(ids[rows[left], at[left] - 1], ids[rows[left], at[left]])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, with a heap instead of a pass over the row per merge."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda i, j: self.pairs.get((ids[i], ids[j])) if j < len(ids) else None
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(i, i + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = r, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and (r := rank(x, y)) is not None:
                    heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Encode distinct pieces of the split pattern, those of similar length together."""
        data = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        for i in np.flatnonzero(lengths > LONGEST_ROW).tolist():
            self.known[pieces[i]] = self._merge_long(data[i])
        order = np.argsort(lengths, kind="stable")[: np.count_nonzero(lengths <= LONGEST_ROW)]
        widths = -(-lengths[order] // 4)
        for group in np.split(order, np.flatnonzero(np.diff(widths)) + 1):
            for i in range(0, len(group), ROWS):
                part = group[i : i + ROWS].tolist()
                for rows, counts, ids in self._merge_rows([data[n] for n in part]):
                    ends = np.cumsum(counts * 4).tolist()
                    self.known.update(zip([pieces[part[row]] for row in rows.tolist()],
                                          map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def _marked(self, text: str) -> str:
        """The text with a zero character between parts that are split on their own.

        A single space always opens a piece and a single line feed is one, so the text may be cut there; a text with
        longer white space is cut by the pattern itself.
        """
        plain = text.isascii() and not any(c in text for c in RARE_SPACE)
        wide = any(pair in text for pair in ("  ", "\n\n", " \n", "\n ")) if plain else WIDE_SPACE(text)
        return "\0".join(self.split(text)) if wide else text.replace(" ", "\0 ").replace("\n", "\0\n\0")

    def _pieces(self, part: str) -> Sequence[str]:
        """The pieces of a part.  A word of ASCII letters is one, and a comma or full stop after it another."""
        word = part[1:] if part[:1] == " " else part
        if word.isascii():
            if word.isalpha():
                return (part,)
            if word[-1:] in (",", ".") and word[:-1].isalpha():
                return part[:-1], part[-1]
        return self.split(part)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        known = self.known
        new = [part for part in parts if part not in known]
        if len(known) + len(new) > KNOWN_PIECES:
            self.forget()
            known, new = self.known, parts
        cut = list(map(self._pieces, new))
        self._learn_pieces(list(set(chain.from_iterable(cut)).difference(known)))
        for part, pieces in zip(new, cut):
            if len(pieces) != 1:
                known[part] = b"".join([known[piece] for piece in pieces])
        return [known[part] for part in parts]

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        New parts of many texts are learned together, so that matrices have many rows.
        """
        zero = [i for i, text in enumerate(texts) if "\0" in text]
        if not zero:
            return encode_parts(texts, self._marked, "\0", self._encode_parts)
        # Texts that hold the mark themselves are encoded one by one.
        ids = list(self.encode(["" if "\0" in text else text for text in texts]))
        for i in zero:
            ids[i] = b"".join(self._encode_parts(self.split(texts[i])))
        return iter(ids)

    def forget(self) -> None:
        """Drop the known pieces, whose memory an idle worker would keep."""
        self.known = {}

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        return gather(self.letters, self.starts[tokens], self.sizes[tokens]).tobytes()


@lru_cache(maxsize=1)
def load(path: str) -> ByteBPE:
    """One encoder per worker process."""
    return ByteBPE(path)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Add `ids` (binary, little-endian unsigned 32-bit token ids) to rows with a text; a null text is empty.

    `ranks` is a rank file that every executor can read.  Special tokens are ordinary text.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(load(ranks).encode(texts.fillna("").tolist())), dtype=object)
        load(ranks).forget()

    return docs.withColumn("ids", encode("text"))


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 and decoded_sha256 (lowercase hex).
    """

    @F.pandas_udf("string")
    def decoded_sha256(ids: pd.Series) -> pd.Series:
        bpe = load(ranks)
        return ids.map(lambda i: hashlib.sha256(bpe.decode(i)).hexdigest())

    return encode_documents(docs.select("doc_id", "text"), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        decoded_sha256("ids").alias("decoded_sha256"))
