"""Plan shapes: built-in expressions only, no shuffle where none is needed, one scan per table."""

import pytest

from sondage.plans import audits, history, profiling, submissions, tables, typing

PYTHON_OPERATORS = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        typing.type_respondents, typing.segment_distribution, audits.decision_path, audits.validate_config,
        audits.respondent_quality_flags, submissions.clean_submissions, submissions.sync_submissions,
        submissions.change_counts, history.submission_versions, profiling.distinct_values,
    ],
)
def test_no_python_in_plans(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS)


@pytest.mark.parametrize(
    "job", [submissions.clean_submissions, typing.type_respondents, audits.decision_path, audits.respondent_quality_flags]
)
def test_row_level_jobs_do_not_shuffle(spark, sf0001, job):
    assert "Exchange" not in plan_of(job(spark, sf0001))


def test_value_counts_scan_respondents_once(spark, sf0001):
    assert plan_of(profiling.distinct_values(spark, sf0001)).count("respondents.parquet") == 1


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(submissions.clean_submissions(spark, sf0001))
    assert "PushedFilters: [IsNotNull(form_id), EqualTo(form_id,4821)]" in plan
    lean = plan_of(submissions.split_deleted(spark, sf0001))
    assert "comments_a1" not in lean.split("ReadSchema:")[1].split("\n")[0]


def test_all_forms_are_shuffled_by_submission_only(spark, sf0001):
    """Otherwise a large form would be one task where nothing can be broadcast."""
    plan = plan_of(tables.synced_all_forms(spark, sf0001))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_histories_shuffle_digests_of_answers(spark, sf0001):
    plan = plan_of(history.submission_versions(spark, sf0001))
    assert "sha2(" in plan and "Exchange" in plan
    assert not any("comments" in line for line in plan.splitlines() if "Exchange" in line or "Window" in line)
