"""Reading byte-level BPE vocabularies in the ``tokenizers`` JSON format, and splitting texts for them."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strata.llm.arrow_text import byte_pair_words, joined_text, mixed

#: Stands for the rest of a special string, which has no tokens of its own.
NOTHING = np.uint64(0)


@dataclass(frozen=True)
class Vocabulary:
    """``merges`` gives the rank of each pair of symbols; ``specials`` the id of each special string."""

    merges: dict[tuple[str, str], int]
    specials: dict[str, int]

    @classmethod
    def parse(cls, text: str) -> Vocabulary:
        """Read the JSON text; only plain byte-level BPE is accepted."""
        data = json.loads(text)
        steps = data.get("pre_tokenizer") or {}
        if data["model"]["type"] != "BPE" or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or data.get("normalizer"):
            raise ValueError("expected a byte-level BPE vocabulary without normalisation or an added blank")
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"])
        return cls({p: i for i, p in enumerate(pairs)}, {t["content"]: t["id"] for t in data["added_tokens"]})


def byte_symbols() -> list[str]:
    """The printable character that byte-level BPE writes for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def special_hash(number: int) -> np.uint64:
    """The hash that stands for a special token."""
    with np.errstate(over="ignore"):
        return mixed(np.array([number + 1], np.uint64))[0]


def vocabulary_words(texts: pa.Array, specials: dict[str, int]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words, as :func:`byte_pair_words` does, with special strings as words of their own.

    Returns the joined text, the word starts, the word hashes and the number of words before each text.  The
    first word of a special string has its :func:`special_hash`, the others :data:`NOTHING`.
    """
    joined, bounds = joined_text(texts)
    spans = []
    if any(s in joined for s in specials):
        longest_first = "|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
        for i in range(len(bounds) - 1):
            spans += [(m.start(), m.end(), specials[m[0]]) for m in re.compile(longest_first).finditer(joined, bounds[i], bounds[i + 1])]
    edges, hashes, ends = byte_pair_words(joined, np.union1d(bounds, np.array([x for s in spans for x in s[:2]], np.int64)) if spans else bounds)
    if spans:
        for start, end, number in spans:
            a, b = np.searchsorted(edges, [start, end])
            hashes[a:b] = NOTHING
            hashes[a] = special_hash(number)
        ends = np.searchsorted(edges[:-1], bounds)
    return joined, edges, hashes, ends
