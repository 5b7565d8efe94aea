"""CRC-32C (Castagnoli) checksums of many byte strings at once, with numpy.

A checksum is linear: blocks of equal length are looked up byte by byte and added with exclusive or, then the
blocks of a string are chained by shifting the checksum so far over a block's length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BLOCK = 256
_POLYNOMIAL = 0x82F63B78  # CRC-32C, bits reversed
_MASK_DELTA = 0xA282EAD8  # added by the record format after rotating a checksum


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds by its distance from a block's end; what a block does to each byte of a checksum."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    place = np.empty((_BLOCK, 256), np.uint32)
    place[-1] = one
    for i in range(_BLOCK - 2, -1, -1):
        place[i] = (place[i + 1] >> 8) ^ one[place[i + 1] & 0xFF]
    return place, place[:4].copy()


def crc32c(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of consecutive byte strings in ``data`` (uint8)."""
    place, over = _tables()
    blocks = -(-lengths // _BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    starts = first[1:] * _BLOCK - lengths  # zeros before a string leave its checksum as it is
    padded = np.zeros(first[-1] * _BLOCK, np.uint8)
    ends = np.cumsum(lengths)
    unit = next(u for u in (4, 2, 1) if not (lengths % u).any())  # bytes moved at once
    padded.view(f"u{unit}")[np.repeat((starts - (ends - lengths)) // unit, lengths // unit) + np.arange(len(data) // unit)] = data.view(f"u{unit}")
    for i in range(4):
        padded[starts[lengths > i] + i] ^= 0xFF
    columns = np.ascontiguousarray(padded.reshape(-1, _BLOCK).T)
    sums = np.zeros(first[-1], np.uint32)
    for values, column in zip(place, columns, strict=True):
        sums ^= values[column]
    out = np.zeros(len(lengths), np.uint32)
    order = np.argsort(-blocks, kind="stable")
    active = np.searchsorted(-blocks[order], -np.arange(blocks.max(initial=0)), side="left")
    for step, n in enumerate(active):
        now = order[:n]
        old = out[now]
        out[now] = sums[first[now] + step] ^ over[0][old & 0xFF] ^ over[1][(old >> 8) & 0xFF] ^ over[2][(old >> 16) & 0xFF] ^ over[3][old >> 24]
    unused = np.uint32(0xFFFFFFFF) >> (8 * np.minimum(lengths, 3)).astype(np.uint32)  # what is left of the first value after a short string
    return out ^ np.where(lengths < 4, unused, np.uint32(0)) ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums rotated and shifted, so that data holding checksums can be checked as well."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(_MASK_DELTA)
