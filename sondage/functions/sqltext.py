"""Writing Spark SQL expression text safely: literals and identifiers.

Expressions built as text are parsed once by Spark (one ``expr`` call) instead of being
assembled node by node from Python, which keeps plans with hundreds of expressions cheap to build.
"""

from __future__ import annotations


def sql_string(value: str | None) -> str:
    """A Spark SQL string literal (or NULL)."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float) -> str:
    """An exact double literal: the shortest decimal text of the value, cast once."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"
