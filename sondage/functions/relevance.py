"""Form conditions as Spark predicates.

A condition such as ``${consent} = 'yes' and not(selected(${assets}, 'phone'))`` is read into its parts and written as SQL.
``${name}`` is the answer to a question. Answers are compared with ``=``, ``!=``, ``<``, ``<=``, ``>`` and ``>=``, as numbers where one side
is a number, else as exact text. Conditions are joined by ``and`` and ``or``, and turned round by ``not(...)``. A comparison with a missing answer (NULL or NaN)
is unknown, and unknown spreads as NULL does in SQL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from sondage.functions.sqltext import ident, sql_double, sql_string

_TOKEN = re.compile(
    r"\s*(?:\$\{(?P<question>[^{}]*)\}|(?P<text>'[^']*'|\"[^\"]*\")|(?P<number>-?(?:\d+\.?\d*|\.\d+))"
    r"|(?P<name>[A-Za-z_][\w.-]*)|(?P<sign><=|>=|!=|[=<>(),]))"
)


@dataclass(frozen=True)
class _Value:
    """SQL text and what it holds: 'text', 'number' or 'truth'."""

    sql: str
    kind: str


class _Reader:
    """Reads one condition from left to right; ``or`` binds loosest, then ``and``, then comparisons."""

    def __init__(self, condition: str, schema: StructType):
        self.condition, self.schema, self.parts, at = condition, schema, [], 0
        while condition[at:].strip():
            found = _TOKEN.match(condition, at)
            if not found:
                raise self.error(f"cannot be read from {condition[at:].strip()!r} on")
            self.parts.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def error(self, what: str) -> ValueError:
        return ValueError(f"form condition {self.condition!r} {what}")

    def take(self, *wanted: str) -> str | None:
        """The next part if it is one of ``wanted`` signs or words."""
        if self.parts and self.parts[0][0] in ("sign", "name") and self.parts[0][1] in wanted:
            return self.parts.pop(0)[1]
        return None

    def expect(self, sign: str) -> None:
        if not self.take(sign):
            raise self.error(f"lacks {sign!r} before {self.parts[0][1] if self.parts else 'its end'!r}")

    def truth(self, value: _Value) -> str:
        if value.kind != "truth":
            raise self.error(f"uses {value.sql} as if it were true or false")
        return value.sql

    def joined(self, words: tuple[str, ...] = ("or", "and")) -> _Value:
        def part() -> _Value:
            return self.joined(words[1:]) if words[1:] else self.comparison()

        value = part()
        while self.take(words[0]):
            value = _Value(f"({self.truth(value)} {words[0].upper()} {self.truth(part())})", "truth")
        return value

    def comparison(self) -> _Value:
        left = self.operand()
        sign = self.take("=", "!=", "<", "<=", ">", ">=")
        if not sign:
            return left
        right = self.operand()
        if "truth" in (left.kind, right.kind):
            raise self.error("compares a condition")
        sides = [left.sql, right.sql]
        if left.kind != right.kind:
            sides = [v.sql if v.kind == "number" else f"TRY_CAST({v.sql} AS DOUBLE)" for v in (left, right)]
        return _Value(f"({sides[0]} {sign} {sides[1]})", "truth")

    def operand(self) -> _Value:
        if self.take("("):
            value = self.joined()
            self.expect(")")
            return value
        kind, part = self.parts.pop(0) if self.parts else ("", "its end")
        if kind == "text":
            return _Value(sql_string(part[1:-1]), "text")
        if kind == "number":
            return _Value(sql_double(float(part)), "number")
        if kind == "question":
            return self.answer(part.strip())
        if kind == "name" and self.take("("):
            return self.function(part)
        raise self.error(f"has {part!r} where an answer or a value belongs")

    def answer(self, name: str) -> _Value:
        if name not in self.schema.names:
            raise self.error(f"asks for the unknown question {name!r}")
        kind = self.schema[name].dataType
        if isinstance(kind, NumericType):
            return _Value(f"NULLIF(CAST({ident(name)} AS DOUBLE), DOUBLE('NaN'))", "number")
        return _Value(ident(name), "truth") if isinstance(kind, BooleanType) else _Value(f"CAST({ident(name)} AS STRING)", "text")

    def function(self, name: str) -> _Value:
        if name == "not":
            value = _Value(f"(NOT {self.truth(self.joined())})", "truth")
        elif name == "selected":
            answer = self.operand()
            self.expect(",")
            choice = self.operand()
            value = _Value(f"ARRAY_CONTAINS(FILTER(SPLIT(CAST({answer.sql} AS STRING), '\\\\s+'), t -> t <> ''), CAST({choice.sql} AS STRING))", "truth")
        else:
            raise self.error(f"uses the unknown function {name}()")
        self.expect(")")
        return value


def condition(text: str, schema: StructType) -> Column:
    """The condition as a Column over rows of ``schema``: true, false, or NULL where it is unknown.

    Fails with ``ValueError`` on a condition that can't be read, and names an unknown function or question.
    """
    reader = _Reader(text, schema)
    value = reader.truth(reader.joined())
    if reader.parts:
        raise reader.error(f"goes on with {reader.parts[0][1]!r} after its end")
    return F.expr(value)


def relevance_predicate(text: str, schema: StructType) -> Column:
    """:func:`condition`, false where it is unknown."""
    return F.coalesce(condition(text, schema), F.lit(False))


def condition_funnel(rows: DataFrame, conditions: list[str]) -> DataFrame:
    """Who passes each condition, and who remains after it and all before: ``(step, n_pass, n_unknown, n_remaining)``, in one scan."""
    tests = [condition(c, rows.schema) for c in conditions]
    results = F.array(*tests) if tests else F.expr("cast(array() as array<boolean>)")
    steps = rows.select(results.alias("results")).select("results", F.posexplode("results").alias("at", "passed"))
    remaining = F.expr("coalesce(forall(slice(results, 1, at + 1), r -> r), false)")
    counts = steps.groupBy("at").agg(
        F.count_if("passed").alias("n_pass"), F.count_if(F.col("passed").isNull()).alias("n_unknown"), F.count_if(remaining).alias("n_remaining")
    )
    every = rows.sparkSession.range(len(tests)).select(F.col("id").cast("int").alias("at"))  # steps without rows count 0
    return every.join(counts, "at", "left").fillna(0).select((F.col("at") + 1).alias("step"), "n_pass", "n_unknown", "n_remaining")
