"""Packed arrays: what vectorised tasks hand to each other in binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(arrays: list[np.ndarray], kinds: list[type]) -> bytes:
    raw = b"".join(np.ascontiguousarray(a, k).tobytes() for a, k in zip(arrays, kinds, strict=True))
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(column: pa.ChunkedArray | pa.Array, kinds: list[type]) -> list[np.ndarray]:
    """The arrays of all packed values of a column, each put end to end."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    width = sum(np.dtype(k).itemsize for k in kinds)
    for value in column:
        data = value.as_py()
        if data is None:
            continue
        size = int.from_bytes(data[:8], "little")
        raw, at = pa.decompress(data[8:], size, "zstd", asbytes=True), 0
        for part, k in zip(parts, kinds, strict=True):
            part.append(np.frombuffer(raw, k, size // width, at))
            at += part[-1].nbytes
    return [np.concatenate(p) for p in parts]


def deal(key: np.ndarray, count: int, arrays: list[np.ndarray], kinds: list[type]) -> dict[int, bytes]:
    """The arrays packed for each bucket ``key % count``."""
    bucket = (key % np.asarray(count, key.dtype)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(count + 1))
    return {b: pack([a[order[cuts[b] : cuts[b + 1]]] for a in arrays], kinds) for b in range(count) if cuts[b + 1] > cuts[b]}
