"""Column expression helpers for operators written in pure Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's regex whitespace class matches only the ASCII space, tab, and line and page breaks.
NON_SPACE = r"\S"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    If inlined in a lambda, it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``. Unlike ``sequence``, this never counts down."""
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array())


def between(items: Column, start: Column, stop: Column) -> Column:
    """Slice ``items`` to the zero-based index range ``[start, stop)``."""
    return F.slice(items, start + 1, stop - start)
