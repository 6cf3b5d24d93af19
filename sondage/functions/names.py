"""Column-name rules for form-server exports.

These run on schema metadata in the driver (names, not rows), so they are plain Python.
"""

from __future__ import annotations

import re
import unicodedata

# Question types whose version-suffixed export columns are merged into one variable.
MERGED_QUESTION_TYPES = ("calculate", "integer", "text", "decimal")

SLUG_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789_")

# What follows a variable's name in its columns: any last part, or only a letter and a digit.
ANY_SUFFIX = r"_[^_]*$"
VERSION_SUFFIX = r"_[a-z][0-9]$"

TABLE_NAME_PATTERN = re.compile(r"[a-z_][a-z0-9_]*")


def is_question(type_str: str | None) -> bool:
    """A form row is a question when its type starts with 'select' or is a merged type."""
    if type_str is None:
        return False
    return type_str.startswith("select") or type_str in MERGED_QUESTION_TYPES


def variable_of(name: str, suffix: str = ANY_SUFFIX) -> str:
    """The variable that a column with a suffix belongs to; '' for a name without one."""
    found = re.search(suffix, name)
    return name[: found.start()] if found else ""


def slugify(name: str) -> str:
    """The name in lower-case ASCII: letters lose their accents, whatever else can't stay becomes '_'."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    parts = "".join(c if c in SLUG_CHARACTERS else " " for c in "".join(letters).lower()).split(" ")
    return "_".join(p for p in parts if p).strip("_")


def slug_map(names: list[str]) -> dict[str, str]:
    """Slug of every name; raises naming the raw columns when slugs collide or are empty."""
    slugs = {n: slugify(n) for n in names}
    empty = [n for n, s in slugs.items() if not s]
    by_slug: dict[str, list[str]] = {}
    for n, s in slugs.items():
        by_slug.setdefault(s, []).append(n)
    clashes = {s: ns for s, ns in by_slug.items() if s and len(ns) > 1}
    if empty or clashes:
        parts = []
        if empty:
            parts.append(f"empty slug for columns {empty}")
        for s, ns in clashes.items():
            parts.append(f"columns {ns} all slug to '{s}'")
        raise ValueError("cannot slug export columns: " + "; ".join(parts))
    return slugs


def check_table_name(name: str) -> str:
    """Reject a table name that does not fully match ^[a-z_][a-z0-9_]*$."""
    if not isinstance(name, str) or TABLE_NAME_PATTERN.fullmatch(name) is None:
        raise ValueError(f"Invalid table name: {name!r}")
    return name
