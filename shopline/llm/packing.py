"""Packing tokenised documents into as few sequences of a fixed length as possible.

How many pieces have each length is all that a packing depends on, and that table never has more rows
than a sequence has tokens.  So the plan is made from the table by bin completion, as a list of
fillings with the number of sequences that use each; the pieces then find their places in
parallel, by their rank among the pieces of the same length.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopline.llm.parts import encode_parts
from shopline.session import stored

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# A worker remembers at most so many words: about 50 MB.
KNOWN_WORDS = 250_000
# Ends a word in the byte ranks; no letter has this byte.
END = b"\x01"
LONG_WORD = 200
# Pieces of one length are ranked in so many groups, so that a very common length is no single task.
RANK_GROUPS = 256
# Fillings that are compared at each step of the plan.
CANDIDATES = 24
# Up to so many pieces, every way of placing them in another filling is tried.
SEARCHED = 16


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else the next free letter from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of texts by a lower-casing word-level BPE file, with known words looked up.

    No token of such a file spans a space, so a text is cut at its spaces and line feeds and
    each distinct word is encoded once.  Words of letters alone need no splitting; the same vocabulary as byte ranks, with
    END after each word, encodes them several times faster.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        self.encoder.encode_special_tokens = True  # their strings in a text are ordinary text
        letters, special = _letter_bytes(), {t.content for t in self.encoder.get_added_tokens_decoder().values()}
        ids = {bytes(letters[c] for c in token.removesuffix("</w>")) + END * token.endswith("</w>"): i
               for token, i in self.encoder.get_vocab(with_added_tokens=False).items() if token not in special}
        # Single bytes come first, then those that end a word; the others merge in the order of their ids.
        tokens = sorted(ids, key=lambda t: (len(t) > 1, len(t) != 2 or not t.endswith(END), ids[t]))
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x01]+\x01", special_tokens={},
                                       mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
        self.ids = np.array([ids[token] for token in tokens], dtype="<u4")
        self.ends = np.array([token.endswith(END) for token in tokens])
        self.forget()

    def _learn(self, parts: list[str]) -> None:
        """Encode parts that were not seen yet."""
        marked = [p for p in parts if p[-1] in ".," and p[:-1].isalpha()]
        rest = [p for p in parts if p.isalpha()]
        words = list({p[:-1] for p in marked if p[:-1] not in self.known}.union(rest))
        plain = [w for w in words if len(w) <= LONG_WORD and w == w.lower() and (w.isascii() or unicodedata.is_normalized("NFC", w))]
        for i in range(0, len(plain), 4096):
            group = plain[i : i + 4096]
            ranks = np.array(self.words.encode_ordinary("\x01".join(group) + "\x01"))
            data, cuts = self.ids[ranks].tobytes(), ((np.flatnonzero(self.ends[ranks]) + 1) * 4).tolist()
            self.known.update((word, data[a:b]) for word, a, b in zip(group, [0, *cuts], cuts))
        others = [p for p in (*words, *parts, ".", ",") if p not in self.known and (p in ".," or p[-1] not in ".," or not p[:-1].isalpha())]
        for part, code in zip(others, self.encoder.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = np.array(code.ids, dtype="<u4").tobytes()
        for part in marked:
            self.known[part] = self.known[part[:-1]] + self.known[part[-1]]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        new = [p for p in parts if p not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.forget()
            new = parts
        self._learn([p for p in new if p])
        return [self.known[p] for p in parts]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed little-endian unsigned 32-bit ids of each text."""
        # The capital sigma is the one letter whose lower case depends on its neighbours.
        return encode_parts(texts, lambda t: (t if "Σ" in t else t.lower()).replace("\n", " "), " ", self._encode_parts)

    def forget(self) -> None:
        """Drop the known words, whose memory an idle worker would keep."""
        self.known = {"": b""}


@lru_cache(maxsize=1)
def load(path: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most `size` tokens: (doc_id, piece, start, length, ids_crc32).

    A document is its token ids and the end id; only one longer than `size` is cut.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for frame in frames:
            out = []
            for doc_id, ids in zip(frame["doc_id"], load(tokenizer).encode(frame["text"].tolist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
        load(tokenizer).forget()

    # An id column with nulls would reach pandas as floats; text keeps every digit.
    return (docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def lower_bound(counts: np.ndarray, size: int) -> int:
    """Sequences that any packing needs: all tokens, or one for each piece over half a sequence."""
    lengths = np.arange(len(counts))
    return max(-(-int((lengths * counts).sum()) // size), int(counts[lengths * 2 > size].sum()))


def dominates(filling: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether the pieces of `other` fit into those of `filling`, several into one if need be.

    Then any packing that uses `other` can use `filling` instead: the pieces swap places.  Equal pieces swap first.  For more
    than SEARCHED others only the best fit is tried, so a filling of thousands of short pieces costs little; a
    fit that this misses merely leaves one more filling to choose from.
    """
    def place(i: int, rooms: tuple[int, ...]) -> bool:
        return i == len(pieces) or any(
            place(i + 1, (*rooms[:k], room - pieces[i], *rooms[k + 1 :]))
            for k, room in enumerate(rooms) if room >= pieces[i] and room not in rooms[:k])

    if sum(other) > sum(filling):
        return False
    own, others = Counter(filling), Counter(other)
    own, others = own - others, others - own
    if others.total() > SEARCHED:
        return _best_fit(own, others)
    pieces = sorted(others.elements(), reverse=True)
    # More rooms of one length than there are pieces are never needed.
    return place(0, tuple(room for room, n in own.items() for _ in range(min(n, len(pieces)))))


def _best_fit(rooms: Counter[int], pieces: Counter[int]) -> bool:
    """Whether all pieces find a place if each, the largest first, takes the smallest room that holds it."""
    rooms = Counter(rooms)
    for length, left in sorted(pieces.items(), reverse=True):
        while left:
            room = min((r for r, n in rooms.items() if n and r >= length), default=0)
            if not room:
                return False
            each = min(room // length, left)
            times = min(rooms[room], left // each)
            rooms[room] -= times
            rooms[room - each * length] += times
            left -= each * times
    return True


def completions(counts: np.ndarray, size: int, branches: int) -> list[tuple[tuple[int, ...], int]]:
    """The best fillings around the largest piece left, each with the tokens it leaves free.

    Every other length is tried as the next piece, followed by the largest ones that still fit.  The best
    CANDIDATES of these are compared, and those that a better one dominates are left out before the list is cut.
    """
    largest = int(np.flatnonzero(counts)[-1])
    left = counts.copy()
    left[largest] -= 1
    lengths = np.arange(len(counts))
    fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # the largest length left up to each number
    room = size - largest
    second = np.flatnonzero(left[: room + 1])
    if not len(second):
        return [((largest,), room)]
    chosen, free = [second], room - second
    for _ in range(6):
        more = fits[free]
        # A length is used again only if enough pieces have it.
        used = sum((c == more).astype(int) for c in chosen)
        more = np.where(left[more] > used, more, 0)
        chosen.append(more)
        free = free - more
    best: dict[tuple[int, ...], int] = {}
    for i in np.lexsort((-second, sum((c > 0).astype(int) for c in chosen), free))[:CANDIDATES]:
        filling, room = _fill([largest, *(int(c[i]) for c in chosen if c[i])], counts, int(free[i]))
        best.setdefault(filling, room)
    kept: list[tuple[tuple[int, ...], int]] = []
    for filling, room in sorted(best.items(), key=lambda option: (option[1], len(option[0]))):
        # The largest piece is in all of them and stays where it is.
        if not any(dominates(other[1:], filling[1:]) for other, _ in kept):
            kept.append((filling, room))
            if len(kept) == branches:
                break
    return kept


def _fill(filling: list[int], counts: np.ndarray, free: int) -> tuple[tuple[int, ...], int]:
    """Add the largest pieces that fit until none does."""
    left = counts.copy()
    for length in filling:
        left[length] -= 1
    while len(fitting := np.flatnonzero(left[: free + 1])):
        length = int(fitting[-1])
        times = min(int(left[length]), free // length)
        filling += [length] * times
        left[length] -= times
        free -= length * times
    return tuple(sorted(filling, reverse=True)), free


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS, branches: int = 3,
                   nodes: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences use each, found by bin completion.

    `counts[n]` pieces have n tokens.  The search goes depth first, best fit first, so its first full packing
    is the best-fit one.  It goes back to the latest choices, drops a branch as soon as its free tokens rule out fewer
    sequences than the best packing so far, and ends when that meets the lower bound or after
    `nodes` fillings beyond the first packing.  A filling is used for as many sequences as its lengths allow, or,
    on another branch, once.  Pieces left that were reached before with no more sequences are not tried again.
    """
    counts = np.asarray(counts, dtype=np.int64)
    total, bound = int((np.arange(len(counts)) * counts).sum()), lower_bound(counts, size)
    best: tuple[int, tuple | None] = (1 << 62, None)
    reached: dict[bytes, int] = {}
    # (counts before the last filling, sequences so far, free tokens so far, path as a linked list)
    open_nodes: list[tuple] = [(counts, 0, 0, None)]
    while open_nodes and best[0] > bound:
        if best[1] is not None:
            nodes -= 1
            if nodes < 0:
                break
        before, used, wasted, path = open_nodes.pop()
        if -(-(total + wasted) // size) >= best[0]:
            continue
        left = before.copy()
        if path:
            np.subtract.at(left, list(path[0]), path[1])
        state = hashlib.blake2b(left.tobytes(), digest_size=16).digest()
        if reached.get(state, used + 1) <= used:
            continue
        reached[state] = used
        if not left.any():
            if used < best[0]:
                best = (used, path)
            continue
        for filling, free in reversed(completions(left, size, branches)):
            lengths, each = np.unique(filling, return_counts=True)
            times = int((left[lengths] // each).min())
            for uses in sorted({1, times}):
                open_nodes.append((left, used + uses, wasted + free * uses, (filling, uses, path)))
    plan, path = [], best[1]
    while path:
        filling, times, path = path
        plan.append((filling, times))
    return plan[::-1]


def _places(plan: list[tuple[tuple[int, ...], int]], size: int) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length: first rank (with the length above it), first sequence, uses a sequence, offset."""
    rank = np.zeros(size + 1, dtype=np.int64)
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in dict.fromkeys(filling):
            each = filling.count(length)
            rows.append((length << 48 | int(rank[length]), sequence, each, offset))
            rank[length] += each * times
            offset += each * length
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in a sequence of at most `size` tokens.

    `docs` needs doc_id and text; a null text is empty and takes one token, rows with a null or repeated
    doc_id are placed like any other.  `tokenizer` is a file that every executor can read.  Returns one row per piece:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset (without gaps from 0).
    """
    pieces = stored(token_pieces(docs, tokenizer, size), "pieces")
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    pieces = pieces.withColumn("group_", group)
    sizes = pieces.groupBy("length", "group_").count()  # at most `size` times RANK_GROUPS rows
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    starts, sequences, uses, offsets = _places(plan_sequences(counts, size), size)

    before = Window.partitionBy("length").orderBy("group_").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "group_", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before_"))
    within = Window.partitionBy("length", "group_").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("rank_", F.row_number().over(within) - 1).join(sizes, ["length", "group_"])
              .withColumn("rank_", F.col("rank_") + F.col("before_")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 48) | rank.to_numpy()
        run = np.searchsorted(starts, key, side="right") - 1
        turn = key - starts[run]
        return pd.DataFrame({"sequence_id": sequences[run] + turn // uses[run],
                             "offset": offsets[run] + turn % uses[run] * length.to_numpy()})

    return ranked.withColumn("place_", place("length", "rank_")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place_.sequence_id", "place_.offset")
