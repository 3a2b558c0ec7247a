"""Spark SQL identifier and literal helpers for expressions generated from a schema or a model."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unused_column_name(*names: str) -> str:
    """Return a temporary column name that is not a prefix of any of the given names."""
    candidate = "_spare"
    while any(name.lower().startswith(candidate) for name in names):
        candidate += "_"
    return candidate


def double(value: float | None) -> str:
    """Format a number or ``None`` as a SQL double literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def widen_count(count_sql: str) -> str:
    """Cast a count to decimal so that its product with another count is exact and cannot overflow."""
    return f"CAST({count_sql} AS DECIMAL(19, 0))"


def balanced_sum(terms: Sequence[str]) -> str:
    """Build a pairwise SQL sum, which keeps the expression tree shallow even with hundreds of terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def array_of(elements: Iterable[object], element_type: str) -> Column:
    """Build an array column from SQL expressions or integers, preserving the element type even when empty."""
    return expr(
        f"CAST(array({', '.join(map(str, elements))}) AS array<{element_type}>)"
    )
