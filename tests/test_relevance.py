"""Form conditions select the rows that the form would, and keep unknown apart from false."""

import pytest

from sondage.functions.relevance import condition, condition_funnel, relevance_predicate

NAN = float("nan")
# answers made up for the test
ROWS = [
    (1, "yes", "radio  phone", 5.0), (2, "yes", "radio phones", 4.9), (3, "yes", " phone", NAN), (4, None, None, None),
    (5, "no", "selected(x)", 7.0), (6, "Yes", "", 0.0), (7, "it's", "phone\tradio", -1.0), (8, "12", "x", 12.0),
]


@pytest.fixture(scope="module")
def answers(spark):
    return spark.createDataFrame(ROWS, "id int, consent string, assets string, km double")


@pytest.mark.parametrize(
    ("text", "true", "unknown"),
    [
        ("${consent} = 'yes'", [1, 2, 3], [4]),
        ("${consent} != 'yes'", [5, 6, 7, 8], [4]),
        ("selected(${assets}, 'phone')", [1, 3, 7], [4]),
        ("${consent} = 'yes' and not (selected( ${assets} , \"radio\" ))", [3], [4]),
        ("${assets} = 'selected(x)' or ${assets}=''", [5, 6], [4]),
        ("${km} >= 5", [1, 5, 8], [3, 4]),
        ("not(${km} >= 5)", [2, 6, 7], [3, 4]),
        ("${km} >= 5 or ${consent} = 'yes'", [1, 2, 3, 5, 8], [4]),
        ("${km} < 5 and ${consent} = 'no'", [], [4]),
        ("${consent} = \"it's\" or ${km} = -1", [7], [3, 4]),
        ("${consent} > 11", [8], [1, 2, 3, 4, 5, 6, 7]),
        ("${km} = '12'", [8], [3, 4]),
        ("${consent} = 'no' or ${consent} = 'yes' and ${km} = 5", [1, 5], [3, 4]),
        ("(${consent} = 'no' or ${consent} = 'yes') and ${km} = 5", [1], [3, 4]),
    ],
)
def test_conditions(answers, text, true, unknown):
    found = {r.id: r.holds for r in answers.select("id", condition(text, answers.schema).alias("holds")).collect()}
    assert ([k for k, v in found.items() if v], [k for k, v in found.items() if v is None]) == (true, unknown)
    assert [r.id for r in answers.where(relevance_predicate(text, answers.schema)).collect()] == true


@pytest.mark.parametrize(
    ("text", "named"),
    [
        ("count-selected(${assets}) > 2", r"count-selected\(\)"), ("${asset} = 'x'", "'asset'"), ("${km} >", "its end"), ("${km} = 5 5", "'5'"), ("", "its end"),
        ("${km}", "true or false"), ("(${km} = 5", r"'\)'"), ("${km} = 5 & 1", "& 1"), ("'a' and 'b'", "'a'"), ("consent = 'yes'", "'consent'"), ("(${km} = 1) = 2", "compares"),
    ],
)
def test_faults_are_named(answers, text, named):
    with pytest.raises(ValueError, match=named):
        condition(text, answers.schema)


def test_funnel(answers):
    steps = ["${consent} = 'yes'", "selected(${assets}, 'phone')", "${km} >= 5"]
    assert [tuple(r) for r in condition_funnel(answers, steps).orderBy("step").collect()] == [(1, 3, 1, 3), (2, 3, 1, 2), (3, 3, 2, 1)]
    assert [tuple(r) for r in condition_funnel(answers.limit(0), steps[:1]).collect()] == [(1, 0, 0, 0)]
    assert condition_funnel(answers, []).collect() == []
