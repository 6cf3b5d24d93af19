"""Text that can't be read fails the job instead of turning into other values."""

import datetime as dt
import time

import pytest

from sondage.functions.names import VERSION_SUFFIX, slugify
from sondage.operators.cleaning import FormField, clean_by_form, coalesce_duplicates, merged_columns
from sondage.operators.models import tree_nodes
from sondage.operators.sync import filter_modified_since
from sondage.functions.parse import strict_double_sql


def test_numbers_with_type_letters_are_no_numbers(spark):
    good = spark.createDataFrame([("1.5e-3",), ("",), (None,), ("-7",)], "x string")
    assert [r[0] for r in good.selectExpr(strict_double_sql("x", "x")).collect()] == [0.0015, None, None, -7.0]
    for text in ("1d", "2f", "NaN", "1 2"):
        with pytest.raises(Exception, match="cannot parse x"):
            spark.createDataFrame([(text,)], "x string").selectExpr(strict_double_sql("x", "x")).collect()


def test_unreadable_model_document_is_named(spark):
    docs = spark.createDataFrame([(7, "v1", "cart_urban.json", "{broken")], "doc_id long, version string, file_name string, body string")
    with pytest.raises(Exception, match="model document 7"):
        tree_nodes(docs).collect()


def test_cursor_day_does_not_depend_on_the_process_time_zone(spark, monkeypatch):
    rows = spark.sql("select timestamp_ntz'2024-04-19 01:00:00' as updated_at union all select timestamp_ntz'2024-04-18 23:00:00'")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert filter_modified_since(rows, dt.datetime(2024, 4, 19, 22)).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_questions_merge_by_the_given_suffix(spark):
    fields = [FormField(k, "text", n) for k, n in enumerate(("hh_size", "hh_age", "spend_b2"))]
    assert [tuple(m) for m in merged_columns(["hh_size", "x", "hh_age"], fields)] == [("hh_size", "hh", 1), ("hh_age", "hh", 2)]
    row = spark.createDataFrame([("4", "", "", "9")], "hh_size string, hh_age string, spend_a1 string, spend_b2 string")
    assert coalesce_duplicates(row, fields, VERSION_SUFFIX).collect()[0].asDict() == {"hh_size": "4", "hh_age": "", "spend": "9"}
    assert [slugify(x) for x in ("Créé par", " Note  enquêteur!", "a_ b", "œ")] == ["cree_par", "note_enqueteur", "a__b", ""]


def test_forms_without_definition_or_with_other_types_are_kept(spark):
    standard = {"id_du_formulaire": "1", "version_du_formulaire": "v", "date_de_creation": None, "date_de_modification": None, "cree_par": "x",
                "latitude": None, "longitude": None, "altitude": None, "precision": None}
    rows = [(k, *standard.values(), "12") for k in (1, 2, 3)]
    lines = spark.createDataFrame(rows, "form_id long, " + ", ".join(f"{c} string" for c in standard) + ", room_a1 string")
    out = clean_by_form(lines, {1: [FormField(1, "integer", "room_a1")], 2: [FormField(1, "text", "room_a1")]}).collect()
    assert {(r.form_id, r.room, r.room_a1) for r in out} == {(1, "12", None), (2, "12", None), (3, None, "12")}
