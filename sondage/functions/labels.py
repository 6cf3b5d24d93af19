"""Per-language labels stored as list<struct<language, label>>."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGLISH = "English (en)"


def label_in(labels: Column, language: str, fallback: Column) -> Column:
    """The label in ``language``, else the English one, else ``fallback``."""

    def pick(lang: str) -> Column:
        hits = F.filter(labels, lambda e: e["language"] == F.lit(lang))
        return F.try_element_at(hits, F.lit(1))["label"]

    return F.coalesce(pick(language), pick(ENGLISH), fallback)
