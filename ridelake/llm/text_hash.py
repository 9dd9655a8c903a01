"""Vectorised hashing of words, lines and byte strings in batches of texts.

A batch's UTF-8 bytes are hashed once as a running polynomial modulo 2^64;
the hash of any stretch of bytes is then a difference of two prefixes, so
words, lines and n-grams cost the same few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}
#: One random odd number for each byte value.
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same with A-Z read as a-z.
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]
#: Numbers for a second hash that is independent of the first.
_OTHERS = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


#: Powers are kept for texts of up to about this many bytes; longer ones are rare.
_KEPT = 1 << 21


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) >= n:
        return _powers["up"][:n], _powers["down"][:n]
    found = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(max(n, _KEPT), base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps, out=steps))
    if n <= _KEPT:
        _powers.update(up=found[0], down=found[1])
    return found[0][:n], found[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def runs(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


@dataclass
class Texts:
    """Consecutive texts as one array of bytes; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray
    first: int = 0
    lower: bool = False
    _cache: dict = field(default_factory=dict)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def _sums(self, values: np.ndarray) -> np.ndarray:
        up, _ = _power(len(self.data) + 1)
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * up[:-1], out=out[1:])
        return out

    @cached_property
    def prefix(self) -> np.ndarray:
        return self._sums(_LOWERED if self.lower else _BYTES)

    @cached_property
    def other_prefix(self) -> np.ndarray:
        return self._sums(_OTHERS)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, other: bool = False) -> np.ndarray:
        """The hash of each stretch of bytes from starts[i] to ends[i].

        ``other`` asks for a second, independent hash, which tells A-Z from a-z.
        """
        prefix = self.other_prefix if other else self.prefix
        return mix((prefix[ends] - prefix[starts]) * _power(len(self.data) + 1)[1][starts])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words: runs of bytes other than space and 0x09-0x0D."""
        inside = ~_SPACE[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text i has the words word_bounds[i] to word_bounds[i + 1]."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines between line feeds, and the text of each."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.bounds[:-1], feeds + 1])
        text = np.concatenate([np.arange(len(self)), np.searchsorted(self.bounds, feeds, "right") - 1])
        order = np.lexsort((starts, text))
        starts, text = starts[order], text[order]
        ends = np.append(starts[1:] - 1, len(self.data))
        last = np.append(text[1:] != text[:-1], True)
        ends[last] = self.bounds[1:][text[last]]
        return starts, ends, text

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[self.bounds])


def batches(texts: pa.Array, lower: bool = False, size: int = 1 << 20) -> Iterator[Texts]:
    """The texts, NULL read as empty, in batches of about ``size`` bytes.

    A text is never cut: one longer than ``size`` is a batch of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        j = min(j, i + 20_000, len(texts))
        yield Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i, lower)
        i = j
