"""Helpers for named SQL expressions.

A feature table has hundreds of columns, and building each from ``Column`` operators costs dozens
of calls into the JVM. Large column groups are therefore declared as ``{column name: SQL text}``,
which costs one call per column and lets a feature set select its columns by name.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Formulas = dict[str, str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal with full precision."""
    return f"double('{float(value)!r}')"


def finite_or_null(expr: str) -> str:
    """Return SQL that evaluates to ``expr``, or to null where it is NaN or infinite."""
    return f"CASE WHEN abs({expr}) < double('Infinity') THEN {expr} END"


def as_columns(formulas: Mapping[str, str]) -> list[Column]:
    """Convert formulas to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{formula} AS {quoted(name)}") for name, formula in formulas.items()
    ]


def as_mapping(formulas: Mapping[str, str]) -> dict[str, Column]:
    """Convert formulas to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(formula) for name, formula in formulas.items()}


def as_vector(columns: Iterable[str]) -> Column:
    """Assemble the named numeric columns into one ``array<double>`` column."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal, sent to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
