"""Encoding texts part by part, with every distinct part encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_CHARS = 1 << 20


def _groups(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """Consecutive texts of about GROUP_CHARS characters together; a longer text is a group of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > GROUP_CHARS:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of `data` with these starts and lengths, one after another."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def encode_parts(texts: Sequence[str], mark: Callable[[str], str], separator: str,
                 encode: Callable[[list[str]], list[bytes]]) -> Iterator[bytes]:
    """The joined codes of the parts of each text, which `separator` divides once `mark` was applied.

    `encode` turns distinct parts into packed 32-bit numbers.  Memory follows GROUP_CHARS, or the longest text.
    """
    for group in _groups(texts):
        parts = pc.split_pattern(pa.array(map(mark, group), pa.large_string()), separator)
        ends = parts.offsets.to_numpy()
        coded = parts.flatten().dictionary_encode()
        codes = encode(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        data, starts = np.frombuffer(b"".join(codes), "<u4"), np.cumsum(lengths) - lengths
        own = coded.indices.to_numpy()
        ids = gather(data, starts[own], lengths[own]).tobytes()
        cuts = (np.concatenate([[0], np.cumsum(lengths[own])])[ends] * 4).tolist()
        yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))
