"""Computed columns: using one more than once inside an expression, and naming helpers."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def unused(base: str, names: Iterable[str]) -> str:
    """``base``, made longer until no name equals it; Spark ignores the case of names."""
    taken = {n.lower() for n in names}
    while base.lower() in taken:
        base += "_"
    return base
