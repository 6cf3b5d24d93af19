"""Cleaning form-server exports: merge version-suffixed questions, drop notes, slug names,
parse the standard columns, type integer and decimal questions and add English aliases.

Work happens on the schema in the driver; the rows see a single ``select`` of built-in
expressions, so cleaning is one narrow, codegen'd stage with no shuffle. Columns are first renamed
by position, because Spark resolves names case-insensitively while the merge rules are
case-sensitive; each output column is SQL expression text over those positions, parsed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sondage.functions import names as N
from sondage.functions.sqltext import sql_string
from sondage.functions.parse import (
    blank_to_null_sql,
    decimal_answer_sql,
    integer_answer_sql,
    strict_double_sql,
    strict_long_sql,
    strict_timestamp_sql,
)

LANDING_COLUMNS = ("seq", "form_id", "is_deleted", "export_mode", "exported_at")
TIMESTAMP_COLUMNS = ("date_de_creation", "date_de_modification")
ID_COLUMN = "id_du_formulaire"
GPS_COLUMNS = ("latitude", "longitude", "altitude", "precision")
STANDARD_COLUMNS = (ID_COLUMN, "version_du_formulaire", *TIMESTAMP_COLUMNS, "cree_par", *GPS_COLUMNS)
ALIASES = (
    ("created_at", "date_de_creation"),
    ("updated_at", "date_de_modification"),
    ("created_by", "cree_par"),
    ("id", ID_COLUMN),
    ("form_version", "version_du_formulaire"),
)


@dataclass(frozen=True)
class FormField:
    position: int
    type: str | None
    name: str


def form_definitions(form_fields: DataFrame) -> dict[int, list[FormField]]:
    """Every form's latest definition, in sheet order, from one small collect."""
    out: dict[int, list[FormField]] = {}
    for r in form_fields.select("form_id", "position", "type", "name").collect():
        out.setdefault(r["form_id"], []).append(FormField(r["position"], r["type"], r["name"]))
    return {f: sorted(rows, key=lambda x: x.position) for f, rows in out.items()}


def form_definition(form_fields: DataFrame, form_id: int) -> list[FormField]:
    """The rows of one form's latest definition, in sheet order (a small driver-side list)."""
    rows = form_fields.where(F.col("form_id") == F.lit(form_id)).select("position", "type", "name").collect()
    return [FormField(r["position"], r["type"], r["name"]) for r in sorted(rows, key=lambda r: r["position"])]


class Frame:
    """Ordered (name, SQL expression text) pairs over a positionally renamed DataFrame."""

    def __init__(self, df: DataFrame, cols: list[tuple[str, str]], types: dict[str, object]):
        self.df = df
        self.cols = cols
        self.types = types

    @classmethod
    def of(cls, df: DataFrame) -> "Frame":
        raw = df.columns
        safe = df.toDF(*[f"_c{i}" for i in range(len(raw))])
        types = {n: f.dataType for n, f in zip(raw, df.schema.fields)}
        return cls(safe, [(n, f"`_c{i}`") for i, n in enumerate(raw)], types)

    def names(self) -> list[str]:
        return [n for n, _ in self.cols]

    def expr(self, name: str) -> str:
        for n, e in self.cols:
            if n == name:
                return e
        raise KeyError(f"export has no column {name!r}")

    def with_cols(self, cols: list[tuple[str, str]], types: dict[str, object] | None = None) -> "Frame":
        return Frame(self.df, cols, self.types if types is None else types)

    def to_df(self) -> DataFrame:
        return self.df.select(*[F.expr(e).alias(n) for n, e in self.cols])


class MergedColumn(NamedTuple):
    """An export column, the variable it is folded into, and its turn among the variable's columns."""

    source: str
    variable: str
    priority: int


def merged_columns(columns: list[str], fields: list[FormField], suffix: str = N.ANY_SUFFIX) -> list[MergedColumn]:
    """Which of ``columns``, in table order, are versions of a question of the form.

    ``suffix`` tells what sets versions of one question apart. Columns of versions that the form no
    longer lists count too.
    """
    asked = {N.variable_of(f.name, suffix) for f in fields if N.is_question(f.type)}
    turn: Counter[str] = Counter()
    out = []
    for source in columns:
        variable = N.variable_of(source, suffix)
        if variable and variable in asked and source not in LANDING_COLUMNS:
            turn[variable] += 1
            out.append(MergedColumn(source, variable, turn[variable]))
    return out


def merge_questions(fr: Frame, fields: list[FormField], suffix: str = N.ANY_SUFFIX) -> Frame:
    folded = merged_columns(fr.names(), fields, suffix)
    members = {m.source for m in folded}
    answers: dict[str, list[str]] = {}
    for m in folded:
        answers.setdefault(m.variable, []).append(blank_to_null_sql(fr.expr(m.source)))
    merged = {v: f"coalesce({', '.join(parts)})" for v, parts in answers.items()}
    out: list[tuple[str, str]] = []
    placed = set()
    for n, e in fr.cols:
        if n in members:
            continue
        if n in merged:
            out.append((n, merged[n]))
            placed.add(n)
        else:
            out.append((n, e))
    out += [(b, merged[b]) for b in merged if b not in placed]
    types = dict(fr.types)
    types.update({b: StringType() for b in merged})
    return fr.with_cols(out, types)


def drop_note_columns(fr: Frame, pattern: str = "note") -> Frame:
    return fr.with_cols([(n, e) for n, e in fr.cols if pattern not in n])


def slug_names(fr: Frame) -> Frame:
    mapping = N.slug_map(fr.names())
    types = {mapping[n]: t for n, t in fr.types.items() if n in mapping}
    return fr.with_cols([(mapping[n], e) for n, e in fr.cols], types)


def parse_standard(fr: Frame) -> Frame:
    out = []
    types = dict(fr.types)
    for n, e in fr.cols:
        if n in TIMESTAMP_COLUMNS:
            out.append((n, strict_timestamp_sql(e, n)))
        elif n == ID_COLUMN:
            out.append((n, strict_long_sql(e, n)))
        elif n in GPS_COLUMNS:
            out.append((n, strict_double_sql(e, n)))
        else:
            out.append((n, e))
    return fr.with_cols(out, types)


def _typed_targets(fields: list[FormField], wanted: str) -> set[str]:
    out = set()
    for f in fields:
        if f.type == wanted:
            b = N.variable_of(f.name)
            out.add(N.slugify(b if b else f.name))
    return out


def type_answers(fr: Frame, fields: list[FormField], passthrough=LANDING_COLUMNS) -> Frame:
    """Integer and decimal questions to numbers; every other text column with '' as NULL."""
    ints, decs = _typed_targets(fields, "integer"), _typed_targets(fields, "decimal")
    out = []
    for n, e in fr.cols:
        if n in passthrough or n in TIMESTAMP_COLUMNS or n == ID_COLUMN or n in GPS_COLUMNS:
            out.append((n, e))
        elif n in ints:
            out.append((n, integer_answer_sql(e)))
        elif n in decs:
            out.append((n, decimal_answer_sql(e)))
        elif isinstance(fr.types.get(n), StringType):
            out.append((n, blank_to_null_sql(e)))
        else:
            out.append((n, e))
    return fr.with_cols(out)


def add_aliases(fr: Frame) -> Frame:
    present = set(fr.names())
    missing = [src for _, src in ALIASES if src not in present]
    if missing:
        raise KeyError(f"export lacks standard columns {missing}")
    by_name = dict(fr.cols)
    return fr.with_cols(fr.cols + [(alias, by_name[src]) for alias, src in ALIASES])


def coalesce_duplicates(df: DataFrame, fields: list[FormField], suffix: str = N.ANY_SUFFIX) -> DataFrame:
    """Fold each question's version-suffixed columns into one column named without the suffix,
    holding the first non-empty value in table column order; sources are dropped.

    With ``names.VERSION_SUFFIX`` only a letter and a digit make a version, so ``hh_size`` and
    ``hh_age`` stay apart."""
    return merge_questions(Frame.of(df), fields, suffix).to_df()


def answers_lost_in_merge(df: DataFrame, definitions: dict[int, list[FormField]], suffix: str = N.ANY_SUFFIX) -> DataFrame:
    """Answers that merging each form's question columns discards although they differ from the one kept.

    ``df`` has lines of any forms of ``definitions`` (others have no questions to merge) with all their export columns. Returns the landing columns and ``id_du_formulaire`` of each line
    with ``lost``, a list of ``(variable, kept_column, kept_answer, lost_column, lost_answer)``. Texts are compared exactly; empty ones are no answers.
    """
    asked: dict[tuple[str, tuple[str, ...]], list[int]] = {}
    for form_id, fields in definitions.items():
        columns: dict[str, list[str]] = {}
        for m in merged_columns(df.columns, fields, suffix):
            columns.setdefault(m.variable, []).append(m.source)
        for variable, sources in columns.items():
            if len(sources) > 1:
                asked.setdefault((variable, tuple(sources)), []).append(form_id)
    frame, lost = Frame.of(df), []
    for (variable, sources), forms in asked.items():
        given = ", ".join(f"struct({sql_string(c)} AS name, {frame.expr(c)} AS answer)" for c in sources)
        pairs = (
            f"transform(slice(given, 2, size(given)), g -> struct({sql_string(variable)} AS variable, given[0].name AS kept_column, "
            "given[0].answer AS kept_answer, g.name AS lost_column, g.answer AS lost_answer))"
        )
        # the list of given answers is named by passing it through transform
        of_line = f"flatten(transform(array(filter(array({given}), g -> g.answer <> '')), given -> filter({pairs}, l -> l.lost_answer <> l.kept_answer)))"
        lost.append(f"CASE WHEN {frame.expr('form_id')} IN ({', '.join(map(str, forms))}) THEN {of_line} ELSE array() END")
    kind = "array<struct<variable: string, kept_column: string, kept_answer: string, lost_column: string, lost_answer: string>>"
    kept = [(c, frame.expr(c)) for c in (*LANDING_COLUMNS, ID_COLUMN)]
    return frame.with_cols([*kept, ("lost", f"CAST(concat({', '.join(lost) or 'array()'}) AS {kind})")]).to_df()


def drop_notes(df: DataFrame, pattern: str = "note") -> DataFrame:
    """Drop every column whose raw name contains ``pattern`` (case-sensitive substring)."""
    return drop_note_columns(Frame.of(df), pattern).to_df()


def slugify_columns(df: DataFrame) -> DataFrame:
    """Rename columns to slugs; fails naming the raw columns on a collision or an empty slug."""
    return slug_names(Frame.of(df)).to_df()


def cast_standard(df: DataFrame) -> DataFrame:
    """Parse the two dates, the submission id and the four GPS numbers; fail on bad text."""
    return parse_standard(Frame.of(df)).to_df()


def canonical_aliases(df: DataFrame) -> DataFrame:
    """Add created_at, updated_at, created_by, id and form_version as exact copies."""
    return add_aliases(Frame.of(df)).to_df()


def clean_submissions(df: DataFrame, fields: list[FormField], note_pattern: str = "note") -> DataFrame:
    """Merge, drop notes, slug, parse standard columns, type answers and add aliases."""
    fr = merge_questions(Frame.of(df), fields)
    fr = drop_note_columns(fr, note_pattern)
    fr = slug_names(fr)
    fr = parse_standard(fr)
    fr = type_answers(fr, fields)
    fr = add_aliases(fr)
    return fr.to_df()


def submission_columns(df: DataFrame) -> list[str]:
    """Cleaned columns that belong to the submission table (landing metadata excluded)."""
    return [c for c in df.columns if c not in LANDING_COLUMNS]


def _clean_frame(fr: Frame, fields: list[FormField], note_pattern: str) -> Frame:
    fr = merge_questions(fr, fields)
    fr = drop_note_columns(fr, note_pattern)
    fr = slug_names(fr)
    fr = parse_standard(fr)
    fr = type_answers(fr, fields)
    return add_aliases(fr)


def clean_by_form(df: DataFrame, definitions: dict[int, list[FormField]], note_pattern: str = "note") -> DataFrame:
    """Lines of many forms, each cleaned with its own definition, in one scan and one projection.

    Forms sharing a definition share one cleaning; every output column is a ``CASE`` on the form
    over those cleanings, NULL for forms whose cleaning lacks the column. A column that forms type
    differently is text. Lines of forms without a definition have no questions to merge or type, and
    are cleaned like the others otherwise.
    """
    base = Frame.of(df)
    seen = [r[0] for r in df.select("form_id").distinct().collect()]  # a row for each form
    definitions = {f: [] for f in seen if f is not None} | definitions
    groups: dict[tuple[FormField, ...], list[int]] = {}
    for form_id, fields in sorted(definitions.items()):
        groups.setdefault(tuple(fields), []).append(form_id)
    cleaned = [(forms, _clean_frame(base, list(fields), note_pattern)) for fields, forms in groups.items()]
    form = base.expr("form_id")
    main = max(cleaned, key=lambda c: len(c[0]))[1].names()
    extra = sorted({n for _, fr in cleaned for n in fr.names()} - set(main))
    landing = [n for n in main if n in LANDING_COLUMNS]
    order = landing + extra + [n for n in main if n not in LANDING_COLUMNS]
    types = [dict(fr.to_df().dtypes) for _, fr in cleaned]
    out = []
    for n in order:
        if n in LANDING_COLUMNS:
            out.append((n, base.expr(n)))
            continue
        as_text = len({t[n] for t in types if n in t}) > 1
        arms = " ".join(
            f"WHEN {form} IN ({', '.join(str(int(f)) for f in forms)}) THEN {f'CAST({fr.expr(n)} AS STRING)' if as_text else fr.expr(n)}"
            for forms, fr in cleaned
            if n in fr.names()
        )
        out.append((n, f"CASE {arms} END"))
    return base.df.select(*[F.expr(e).alias(n) for n, e in out])
