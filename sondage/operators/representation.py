"""How well field submissions represent the survey behind the segments: drift of answers, and weights that undo differences."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sondage.functions.sqltext import ident
from sondage.functions.tokens import answer_tokens
from sondage.sources.tables import store

RANGES = 200


def _answers(df: DataFrame, variables: list[str], numeric: set[str], multiple: set[str], *keys: Column) -> DataFrame:
    """How often each answer was given: ``(keys..., variable, number, text, n)``, one of number and text being set."""
    cells = []
    for v in variables:
        c = F.col(ident(v))
        number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
        if v in numeric:
            number = c.cast("double")
            number = F.when(~F.isnan(number), number)
        else:
            text = F.array_join(F.array_sort(answer_tokens(c)), " ") if v in multiple else c.cast("string")
            text = F.when(~text.rlike(r"^\s*$"), text)
        cells.append(F.struct(F.lit(v).alias("variable"), number.alias("number"), text.alias("text")))
    given = df.select(*keys, F.inline(F.array(*cells))).where("number is not null or text is not null")
    names = [c for c in given.columns if c not in ("variable", "number", "text")]
    return given.groupBy(*names, "variable", "number", "text").agg(F.count("*").alias("n"))


def _running(counts: DataFrame, by: list[str], bounds: DataFrame) -> DataFrame:
    """Adds ``upto``, the sum of ``n`` over numbers of the same ``by`` that are at most the row's, and ``below``, that over smaller ones.

    Sums run within ranges of numbers, so that no task orders all values of a variable. ``bounds`` only balances the ranges.
    """
    ranged = counts.join(F.broadcast(bounds), "variable").withColumn("range", F.expr("size(filter(bounds, b -> b < number))")).drop("bounds")
    inside = Window.partitionBy(*by, "range").orderBy("number")
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*by, "range").agg(F.sum("n").alias("own")).select(*by, "range", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("earlier"))
    upto = F.col("earlier") + F.col("within")
    return ranged.withColumn("within", F.sum("n").over(inside)).join(ranges, [*by, "range"]).select(
        *counts.columns, upto.alias("upto"), (upto - F.col("n")).alias("below")
    )


def answer_drift(field: DataFrame, survey: DataFrame, variables: list[str], multiple: set[str], month: Column) -> DataFrame:
    """Distance between the field's answers of each month and all of the survey's, per variable.

    For numbers it is the largest difference between the shares of answers up to any value, for text half the sum of the
    differences between each value's shares. The answers to questions in ``multiple`` are sets of words. NULL, NaN and blank text are
    no answers; without any on one side the distance is NULL. ``month`` may be NULL.

    Only values that occur in a month are looked at: a distribution function has its extremes there or just below, and the
    survey's other values add what is left of its share.
    """
    numeric = {f.name for f in survey.schema.fields if isinstance(f.dataType, NumericType)}
    # the month travels in a struct, as a NULL would not join
    in_field = store(_answers(field, variables, numeric, multiple, F.struct(month.alias("month")).alias("period")), "field-answers")
    in_survey = store(_answers(survey, variables, numeric, multiple), "survey-answers")
    spark = field.sparkSession
    periods = field.select(F.struct(month.alias("month")).alias("period")).distinct()
    names = spark.createDataFrame([(v,) for v in variables], "variable string")
    totals = periods.join(names).join(in_survey.groupBy("variable").agg(F.sum("n").alias("n_survey")), "variable", "left").join(
        in_field.groupBy("period", "variable").agg(F.sum("n").alias("n_field")), ["period", "variable"], "left"
    ).fillna(0)  # a row for each month and variable

    share = lambda n, total: F.try_divide(F.col(n), F.col(total))
    text = in_field.where("text is not null").join(in_survey.select("variable", "text", F.col("n").alias("n_same")), ["variable", "text"], "left")
    text = text.fillna(0, ["n_same"]).join(totals, ["period", "variable"])
    p, q = share("n", "n_field"), share("n_same", "n_survey")
    text = text.groupBy("period", "variable").agg(((F.lit(1) + F.sum(F.abs(p - q) - q)) / 2).alias("distance"))

    values = in_field.select("variable", "number", F.lit(0).cast("long").alias("n")).unionByName(in_survey.select("variable", "number", "n"))
    values = values.where("number is not null").groupBy("variable", "number").agg(F.sum("n").alias("n"))
    cuts = ", ".join(str(k / RANGES) for k in range(1, RANGES))
    bounds = values.groupBy("variable").agg(F.expr(f"array_distinct(percentile_approx(number, array({cuts}), 1000))").alias("bounds"))
    there = _running(values, ["variable"], bounds).select("variable", "number", F.col("upto").alias("survey_upto"), F.col("below").alias("survey_below"))
    numbers = _running(in_field.where("number is not null").drop("text"), ["period", "variable"], bounds)
    numbers = numbers.join(there, ["variable", "number"]).join(totals, ["period", "variable"])
    apart = [F.abs(share(side, "n_field") - share(f"survey_{side}", "n_survey")) for side in ("upto", "below")]
    numbers = numbers.groupBy("period", "variable").agg(F.max(F.greatest(*apart)).alias("distance"))

    out = totals.join(text.unionByName(numbers), ["period", "variable"], "left")
    distance = F.when((F.col("n_field") > 0) & (F.col("n_survey") > 0), F.least(F.greatest("distance", F.lit(0.0)), F.lit(1.0)))
    return out.select("period.month", "variable", "n_field", "n_survey", distance.alias("distance"))


def raked_shares(sample: DataFrame, survey: DataFrame, groups: list[str], margins: list[str], rounds: int = 50) -> DataFrame:
    """Each group's share of the sample, as it is and weighted so that its ``margins`` match the survey's.

    In every round the weights are adjusted to one margin after another: they are multiplied by the value's share among survey rows whose
    answer occurs in the sample, and divided by its current share. Rows without an answer keep their weight; values that the
    survey lacks get weight 0.

    Rows with equal groups and answers always have equal weights, so only their counts are adjusted. The margins are closed questions:
    there is a count for each combination of their answers, however many rows there are.
    """
    spark = sample.sparkSession
    cells = sample.groupBy(*groups, *margins).agg(F.count("*").alias("n")).collect()
    targets = []
    for m in margins:
        occurring = sample.select(m).where(F.col(m).isNotNull()).distinct()
        counts = {r[m]: r.n for r in survey.join(occurring, m, "left_semi").groupBy(m).agg(F.count("*").alias("n")).collect()}
        total = sum(counts.values())
        targets.append((m, {value: n / total for value, n in counts.items()}))
    weights = [float(c.n) for c in cells]
    for _ in range(rounds):
        for m, wanted in targets:
            current: dict[str, float] = defaultdict(float)
            for c, w in zip(cells, weights):
                current[c[m]] += w
            answered = sum(w for value, w in current.items() if value is not None)
            factor = {value: wanted.get(value, 0.0) * answered / w if w else 0.0 for value, w in current.items()}
            weights = [w if c[m] is None else w * factor[c[m]] for c, w in zip(cells, weights)]
    n, weight = defaultdict(int), defaultdict(float)
    for c, w in zip(cells, weights):
        key = tuple(c[g] for g in groups)
        n[key] += c.n
        weight[key] += w
    rows, all_weight = sum(n.values()), sum(weight.values())
    shares = [(*key, n[key], n[key] / rows, weight[key] / all_weight if all_weight else None) for key in n]
    kinds = dict(sample.dtypes)
    return spark.createDataFrame(shares, ", ".join([*(f"{ident(g)} {kinds[g]}" for g in groups), "n long, raw_share double, weighted_share double"]))
