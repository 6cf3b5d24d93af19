"""The question merge on random export layouts and definitions (made up for the test)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sondage.functions.names import MERGED_QUESTION_TYPES
from sondage.operators import cleaning
from sondage.operators.cleaning import FormField

BASES = ["age", "hh_size", "spend", "note_x", "visit"]
SUFFIXES = ["a1", "b2", "z9"]
TYPES = ["integer", "decimal", "select_one x", "text", "date", "note", None]


def merge_by_hand(columns, values, fields):
    """The merge rules written out directly."""
    def base(n):
        return n.rsplit("_", 1)[0] if "_" in n else ""

    bases = {base(f.name) for f in fields if f.type and (f.type.startswith("select") or f.type in MERGED_QUESTION_TYPES)} - {""}
    groups = {}
    for c in columns:
        if base(c) in bases:
            groups.setdefault(base(c), []).append(c)
    members = {c for cs in groups.values() for c in cs}
    out = {}
    for c in columns:
        if c in members:
            continue
        out[c] = values[c]
    for b, cs in groups.items():
        out[b] = next((values[c] for c in cs if values[c] not in (None, "")), None)
    return out


@st.composite
def layouts(draw):
    names = draw(st.lists(st.sampled_from([f"{b}_{s}" for b in BASES for s in SUFFIXES] + BASES), min_size=1, max_size=8, unique=True))
    values = {n: draw(st.sampled_from([None, "", "1", "x"])) for n in names}
    fields = [FormField(i + 1, draw(st.sampled_from(TYPES)), draw(st.sampled_from(names + ["other_q1"])))
              for i in range(draw(st.integers(1, 4)))]
    return names, values, fields


@settings(max_examples=25, deadline=None)
@given(layouts())
def test_merge_matches_the_rules(spark, layout):
    names, values, fields = layout
    df = spark.createDataFrame([tuple(values[n] for n in names)], ", ".join(f"`{n}` string" for n in names))
    got = cleaning.coalesce_duplicates(df, fields).collect()[0].asDict()
    assert got == merge_by_hand(names, values, fields)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=30))
def test_slugs_are_clean_and_stable(name):
    import re

    from sondage.functions.names import slugify

    slug = slugify(name)
    assert re.fullmatch(r"([a-z0-9][a-z0-9_]*[a-z0-9]|[a-z0-9])?", slug)
    assert slugify(slug) == slug
