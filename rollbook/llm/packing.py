"""Many 64-bit numbers in one binary value.

A row for each of billions of pairs costs far more time and disk than the
numbers in it. Bytes of the same place are kept together, so sorted keys and
small counts shrink well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """The values' bytes without those that are zero in all of them, compressed. The first two numbers say how many are left."""
    values = np.ascontiguousarray(values)
    places, highest = values.view(np.uint8).reshape(-1, 8), int(values.view(np.uint64).max(initial=0))
    planes = np.empty(((highest.bit_length() + 7) // 8, len(values)), np.uint8)
    for place, plane in enumerate(planes):
        plane[:] = places[:, place]
    head = len(planes).to_bytes(1, "little") + len(values).to_bytes(8, "little")
    return head + (pa.compress(planes, "zstd", asbytes=True) if planes.size else b"")


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    width, size = packed[0], int.from_bytes(packed[1:9], "little")
    values = np.zeros(size, np.uint64)
    if width and size:
        places = values.view(np.uint8).reshape(-1, 8)
        planes = np.frombuffer(pa.decompress(memoryview(packed)[9:], width * size, "zstd"), np.uint8).reshape(width, size)
        for place, plane in enumerate(planes):
            places[:, place] = plane
    return values.view(kind)


def share_of(keys: np.ndarray, shares: int) -> np.ndarray:
    """Which of `shares` ranges of all 64-bit hashes each key falls into."""
    return ((keys >> np.uint64(40)) * np.uint64(shares) >> np.uint64(24)).astype(np.int64)


def share_bounds(keys: np.ndarray, shares: int) -> list[tuple[int, int, int]]:
    """The ranges that sorted keys fall into, each with the first and last place of its keys."""
    found, starts = np.unique(share_of(keys, shares), return_index=True)
    return list(zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]))
