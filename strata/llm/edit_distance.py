"""Edit distance between short texts."""

from __future__ import annotations

from os.path import commonprefix


def edit_distance(a: str, b: str) -> int:
    """Fewest insertions, deletions and replacements of characters that turn ``a`` into ``b``.

    What both begin and end with is set aside; for the rest, a column of the usual table is kept as bits that say where
    neighbouring cells rise or fall (Myers' bit-vector method), so a column costs a few integer operations.
    """
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    rises, falls, distance = full, 0, len(a)
    for c in b:
        equal = places.get(c, 0)
        across = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | (~(across | rises) & full), rises & across
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1 | 1) & full, down << 1 & full
        across = equal | falls
        rises, falls = down | (~(across | up) & full), up & across
    return distance


def replaced_length(a: list[str], b: list[str]) -> int:
    """What turning the words of ``a`` into those of ``b`` one by one costs at most: a quick upper bound of their edit distance."""
    if len(a) != len(b):
        return sum(map(len, a + b)) + len(a) + len(b)
    return sum(max(len(x), len(y)) for x, y in zip(a, b, strict=True) if x != y)
