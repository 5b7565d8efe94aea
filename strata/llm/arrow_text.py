"""Vectorised text handling for Arrow batches inside Spark tasks.

Tasks receive Arrow record batches from ``mapInArrow``.  The helpers here cut them into pieces of
bounded text size and split whole pieces into words with numpy, so the cost per word is a few array
operations instead of Python calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Text handled at once, in bytes; a longer single text is handled alone.
PIECE_BYTES = 500_000

_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 0
_BASE = 0x9E3779B97F4A7C15 | 1


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece holds about ``size`` bytes of ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def joined_text(texts: pa.Array) -> tuple[str, np.ndarray]:
    """All texts in one string, and where each begins in it (with the end of the last); null is empty."""
    texts = pc.fill_null(texts, "")
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])
    return "".join(texts.to_pylist()), bounds


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    out = np.zeros(0x110000, np.uint8)
    text = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\s+", _SPACE)):
        for m in regex.finditer(pattern, text):
            for a, b in _code_ranges(m.start(), m.end()):
                out[a:b] = kind
    return out


def _code_ranges(start: int, end: int) -> list[tuple[int, int]]:
    """Positions in a text of all code points but the surrogates, as code points."""
    gap = 0xD800
    parts = [(start, min(end, gap)), (max(start, gap) + 0x800, end + 0x800)]
    return [(a, b) for a, b in parts if a < b]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, x, np.uint64)])) for x in (base, inverse))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, from one running sum over all values."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(PIECE_BYTES.bit_length(), len(values).bit_length()))  # one size for all but very long texts
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_pair_words(text: str, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into the words that byte-level BPE encodes separately.

    The words are the matches of the public pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    in each text, found from runs of equal character class.  Returns the start of every word in
    ``text`` (with the end of the last), a hash of every word, and the number of words before each text
    (with their total).
    """
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(code)
    if not n:
        return np.zeros(1, np.int64), np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    kind = np.concatenate([_classes()[code], np.full(4, 9, np.uint8)])  # padded: looks ahead need no checks
    code_ahead = np.concatenate([code, np.zeros(4, np.uint32)])
    first = np.zeros(n + 5, bool)
    first[bounds] = True
    start = np.zeros(n + 5, bool)
    start[1:n] = kind[1:n] != kind[: n - 1]
    start |= first
    # The last white space before other text stands alone; a blank joins the word after it.
    last = np.flatnonzero((kind[:n] == _SPACE) & (kind[1 : n + 1] != _SPACE) & ~first[1 : n + 1])
    start[last] = True
    start[last[code[last] == 32] + 1] = False
    # An apostrophe that begins a word takes the ending after it: 's 't 'm 'd 're 've 'll.
    quote = np.flatnonzero((code == 39) & start[:n])
    quote = quote[~first[quote + 1]]
    one, two = code_ahead[quote + 1], code_ahead[quote + 2]
    short = quote[np.isin(one, [ord(c) for c in "stmd"])]
    long = quote[((two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))) & ~first[quote + 2]]
    start[short + 1] = False
    start[short + 2] = True
    start[long + 1] = False
    start[long + 3] = True
    starts = np.flatnonzero(start[:n])
    edges = np.append(starts, n)
    return edges, span_hashes(code, starts, edges[1:]), np.searchsorted(starts, bounds)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number equal hashes alike: the number of each, the distinct hashes, and where each occurs first."""
    codes, unique = pd.factorize(hashes)
    where = np.empty(len(unique), np.int64)
    where[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, unique, where


def ragged(lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Indices into concatenated lists of the given lengths that spell out the picked lists in order."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    size = lengths[picks]
    ends = np.cumsum(size)
    return np.repeat(offsets[picks] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def plain_words(texts: pa.Array, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of letters and numbers in lower-cased texts, and the text that each is in.

    After the words come their first ``n`` characters, hashed apart from words, for each ``n`` in ``beginnings``.
    """
    joined, bounds = joined_text(pc.utf8_lower(texts))
    code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kind = _classes()[code]
    inside = np.concatenate([[False], (kind == _LETTER) | (kind == _NUMBER), [False]])
    first = np.zeros(len(code) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    hashes, owner = span_hashes(code, starts, ends), np.searchsorted(bounds, starts, side="right") - 1
    if not beginnings:
        return hashes, owner
    long = [ends - starts >= n for n in beginnings]
    parts = [mixed(span_hashes(code, starts[at], starts[at] + n) + np.uint64(n)) for n, at in zip(beginnings, long, strict=True)]
    return np.concatenate([hashes, *parts]), np.concatenate([owner, *(owner[at] for at in long)])
