"""Vectorised word and shingle hashing shared by the text jobs.

Words are runs of bytes other than ASCII white space (0x20, 0x09-0x0D) with A-Z
folded to a-z.  Texts are hashed a few megabytes at a time, so memory
does not depend on how many texts an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD_ORDER = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                        0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2^64, kept and extended on demand."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        """At least the first `n` powers."""
        if len(self.known) < n:
            steps = np.full(max(n, 2 * len(self.known), 64), self.base, dtype=np.uint64)
            steps[0] = 1
            self.known = np.cumprod(steps, dtype=np.uint64)
        return self.known


powers, inverse_powers = _Powers(_BASE), _Powers(pow(_BASE, -1, 1 << 64))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """UTF-8 texts in groups of about CHUNK_BYTES, each with the position of its first text."""
    first, size, group = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and size + len(data) > CHUNK_BYTES:
            yield first, group
            first, size, group = i, 0, []
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def word_hashes(group: list[bytes], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, in order, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in group])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    if fold_case:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    at = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    return mix(np.add.reduceat(letters * powers(int(lengths.max()))[place], at)), counts


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    if len(words) < 5:
        return mix((words * _WORD_ORDER[: len(words)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(words)))
    n = len(words) - 4
    total = words[:n] * _WORD_ORDER[0]
    for k in range(1, 5):
        total = total + words[k : k + n] * _WORD_ORDER[k]
    return mix(total)


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct five-word shingle hashes of each text; empty without words."""
    for _, group in chunks(texts):
        words, counts = word_hashes(group)
        for own in np.split(words, np.cumsum(counts)[:-1]):
            yield np.unique(shingle_hashes(own))
