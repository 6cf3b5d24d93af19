"""Cleaning rules on small exports made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import Row

from sondage.functions.names import check_table_name, slugify
from sondage.operators import cleaning
from sondage.operators.cleaning import FormField


def frame(spark, rows: list[dict]):
    """All-text frame; form_id, when present, is a long."""
    names = list(rows[0])
    ddl = ", ".join(f"`{n}` {'long' if n == 'form_id' else 'string'}" for n in names)
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ddl)


def fields(*rows):
    return [FormField(i + 1, t, n) for i, (t, n) in enumerate(rows)]


def merged(spark, data: dict, form):
    return cleaning.coalesce_duplicates(frame(spark, [data]), form).collect()[0].asDict()


def test_first_non_empty_value_wins_in_column_order(spark):
    form = fields(("integer", "age_a1"))
    assert merged(spark, {"age_a1": None, "age_b2": "7"}, form)["age"] == "7"
    assert merged(spark, {"age_a1": "5", "age_b2": "7"}, form)["age"] == "5"
    assert merged(spark, {"age_a1": "", "age_b2": "7"}, form)["age"] == "7"


def test_columns_of_older_versions_join_the_group(spark):
    out = merged(spark, {"age_z9": "3"}, fields(("integer", "age_a1")))
    assert out == {"age": "3"}


def test_existing_base_column_is_overwritten_in_place(spark):
    df = spark.createDataFrame([Row(age="1", x="k", age_a1=None)], "age string, x string, age_a1 string")
    out = cleaning.coalesce_duplicates(df, fields(("integer", "age_a1")))
    assert out.columns == ["age", "x"]
    assert out.collect()[0]["age"] is None


def test_unsuffixed_and_non_question_columns_are_untouched(spark):
    form = fields(("integer", "age"), ("date", "visit_a1"), ("date", "visit_b2"), (None, "check_z9"))
    out = merged(spark, {"age": "4", "visit_a1": "a", "visit_b2": "b", "check_z9": "c"}, form)
    assert out == {"age": "4", "visit_a1": "a", "visit_b2": "b", "check_z9": "c"}


def test_note_substring_is_case_sensitive(spark):
    df = spark.createDataFrame([Row(notebook="1", denoted="2", Note="3", keep="4")])
    assert cleaning.drop_notes(df).columns == ["Note", "keep"]


@pytest.mark.parametrize(
    "raw, slug",
    [("Créé par", "cree_par"), ("a _b", "a__b"), ("Cœur", "c_ur"), ("__x__", "x"), ("Note enquêteur", "note_enqueteur")],
)
def test_slugs(raw, slug):
    assert slugify(raw) == slug
    assert slugify(slug) == slug


def test_slug_collisions_and_empty_slugs_are_named(spark):
    df = spark.createDataFrame([("1", "2")], ["Âge", "age"])
    with pytest.raises(ValueError, match="Âge"):
        cleaning.slugify_columns(df)
    with pytest.raises(ValueError, match="empty slug"):
        cleaning.slugify_columns(spark.createDataFrame([("1",)], ["%%"]))


def test_table_names_must_fully_match():
    assert check_table_name("submissions_4821") == "submissions_4821"
    for bad in ["Submissions", "1abc", "a-b", "ok\n", ""]:
        with pytest.raises(ValueError):
            check_table_name(bad)


# Standard export columns of one made-up submission, shared by the parsing tests.
STANDARD = {
    "id_du_formulaire": "42", "version_du_formulaire": "2024.01", "date_de_creation": "2024-01-02 03:04:05",
    "date_de_modification": "", "cree_par": "enq_1", "latitude": "1.5", "longitude": "", "altitude": None,
    "precision": "3",
}


def test_standard_columns_parse_and_blank_is_null(spark):
    out = cleaning.cast_standard(frame(spark, [STANDARD])).collect()[0]
    assert out["id_du_formulaire"] == 42 and out["latitude"] == 1.5 and out["longitude"] is None
    assert out["date_de_creation"] == dt.datetime(2024, 1, 2, 3, 4, 5) and out["date_de_modification"] is None


@pytest.mark.parametrize("column, bad", [("date_de_creation", "2024/01/02"), ("id_du_formulaire", "12.0"), ("latitude", "north")])
def test_unparsable_standard_values_fail_the_job(spark, column, bad):
    df = frame(spark, [{**STANDARD, column: bad}])
    with pytest.raises(Exception, match="cannot parse"):
        cleaning.cast_standard(df).collect()


def test_integer_and_decimal_answers(spark):
    form = fields(("integer", "hh_size_a1"), ("decimal", "spend_a1"))
    rows = [
        {**STANDARD, "hh_size_a1": h, "spend_a1": s}
        for h, s in [(" 12 ", "123456.50"), ("4.0", "1 250 000"), ("-99", "NSP"), ("99", "-99"), ("", "")]
    ]
    out = cleaning.clean_submissions(frame(spark, rows), form).collect()
    assert [(r["hh_size"], r["spend"]) for r in out] == [(12, 123456.5), (None, None), (-99, None), (99, -99.0), (None, None)]
    assert out[0]["id"] == 42 and out[0]["created_by"] == "enq_1" and out[0]["form_version"] == "2024.01"


def test_clean_keeps_exact_text_but_blank_is_null(spark):
    form = fields(("select_one location", "location_a1"))
    df = frame(spark, [{**STANDARD, "location_a1": " Urban "}, {**STANDARD, "location_a1": ""}])
    assert [r["location"] for r in cleaning.clean_submissions(df, form).collect()] == [" Urban ", None]


def test_forms_are_cleaned_with_their_own_definition(spark):
    defs = {1: fields(("select_one d", "decision_maker_b2")), 2: fields(("text", "comments_a1"))}
    df = frame(spark, [{**STANDARD, "form_id": 1, "decision_maker_b2": "self"}, {**STANDARD, "form_id": 2, "decision_maker_b2": "joint"}])
    out = {r["form_id"]: r.asDict() for r in cleaning.clean_by_form(df, defs).collect()}
    assert out[1]["decision_maker"] == "self" and out[1]["decision_maker_b2"] is None
    assert out[2]["decision_maker"] is None and out[2]["decision_maker_b2"] == "joint"
