"""Multi-select answers: space-separated choice names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def answer_tokens(c: Column) -> Column:
    """Distinct non-empty whitespace-separated tokens; NULL stays NULL, '' gives []."""
    return F.array_distinct(F.filter(F.split(c, r"\s+"), lambda t: t != F.lit("")))


def has_choice(c: Column, choice: str) -> Column:
    """1 when ``choice`` is one of the tokens (exact, case-sensitive), else 0; NULL stays NULL."""
    return F.array_contains(F.split(c, r"\s+"), F.lit(choice)).cast("int")
