"""Strict and lenient parsers for text exported by the form server, as SQL expression text.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Each builder takes the SQL text of the raw value and returns the SQL text of the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondage.functions.sqltext import ident, sql_string

EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_SHAPE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_DIGITS = "'^[+-]?[0-9]+$'"
_PLAIN_DECIMAL = "'^[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)$'"

_NUMBER = "'^[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def blank_to_null_sql(raw: str) -> str:
    """Empty strings and NULL both mean 'no answer'."""
    return f"CASE WHEN {raw} <> '' THEN {raw} END"


def _strict(raw: str, parsed: str, what: str, name: str) -> str:
    """``parsed``, or a job failure when a non-empty ``raw`` value did not parse."""
    message = sql_string(f"cannot parse {name} as {what}: '")
    return (
        f"CASE WHEN {raw} IS NOT NULL AND {raw} <> '' AND ({parsed}) IS NULL "
        f"THEN raise_error(concat({message}, {raw}, '\\'')) ELSE {parsed} END"
    )


def strict_timestamp_sql(raw: str, name: str) -> str:
    """yyyy-MM-dd HH:mm:ss as timestamp_ntz; NULL or '' give NULL, anything else fails.

    The shape check leaves only text ``to_timestamp_ntz`` can read; impossible dates such as
    2024-02-30 come back NULL (or fail under ANSI mode) and are rejected either way.
    """
    shaped = f"CASE WHEN {raw} RLIKE {_TIMESTAMP_SHAPE} THEN {raw} END"
    return _strict(raw, f"to_timestamp_ntz({shaped}, '{EXPORT_TIMESTAMP_FORMAT}')", "timestamp", name)


def strict_long_sql(raw: str, name: str) -> str:
    """Digits as a 64-bit integer; NULL or '' give NULL, anything else fails."""
    return _strict(raw, f"CASE WHEN {raw} RLIKE {_DIGITS} THEN try_cast({raw} AS BIGINT) END", "integer", name)


def strict_double_sql(raw: str, name: str) -> str:
    """Decimal text, with an exponent or without, as a double; NULL or '' give NULL, anything else fails."""
    return _strict(raw, f"CASE WHEN {raw} RLIKE {_NUMBER} THEN try_cast({raw} AS DOUBLE) END", "number", name)


def integer_answer_sql(raw: str) -> str:
    """An integer question's text: optional sign plus digits after trimming, else NULL."""
    return f"CASE WHEN trim({raw}) RLIKE {_DIGITS} THEN try_cast(trim({raw}) AS BIGINT) END"


def decimal_answer_sql(raw: str) -> str:
    """A decimal question's text: a trimmed plain decimal ('-99', '123456.50'), else NULL."""
    return f"CASE WHEN trim({raw}) RLIKE {_PLAIN_DECIMAL} THEN try_cast(trim({raw}) AS DOUBLE) END"


def strict_long(column: str) -> Column:
    """:func:`strict_long_sql` over a named column."""
    return F.expr(strict_long_sql(ident(column), column))


def strict_timestamp(column: str) -> Column:
    """:func:`strict_timestamp_sql` over a named column."""
    return F.expr(strict_timestamp_sql(ident(column), column))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` (or its text), whatever the session's
    or the Python process's time zone."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")
