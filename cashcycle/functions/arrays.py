"""Helpers for expressions over arrays of lines and cells."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    explode,
    from_json,
    get,
    lit,
    transform,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order functions, so a value
    referenced in a lambda would otherwise be recomputed for every element.
    """
    return get(transform(array(value), func), 0)


def index_of(values: Column, target: Column | str) -> Column:
    """Return the first 0-based index of ``target``, or -1 if absent (``F.get`` then gives null)."""
    return array_position(values, target).cast("int") - 1


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a projected column in a generator so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the expressions it references, which
    doubles the cost of parsing. A filter on a generator's output is not pushed down.
    """
    return explode(array(value))


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array from one JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
