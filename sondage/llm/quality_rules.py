"""Rules on the shape of a text: length, symbols, stop words, repeated lines and repeated words.

The rules are a table of shares, compiled with the counts they need into one projection of Spark's own
functions; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.spans import quoted

#: Frequent short words of English, French, Spanish, German, Italian, Portuguese and Dutch.
STOP_WORDS = (
    "the of and to in is that it for on with as was by be this are at from or an not "
    "de la le les et des du en un une que qui dans pour par sur au est "
    "el los las y del se con una para al lo es "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine "
    "il di che per non sono della o os da do em um uma não het een van dat op te zijn"
).split()


@dataclass(frozen=True)
class Rule:
    """``part`` must be at least ``least`` and at most ``most`` per cent of ``whole``; both are counts or SQL on counts."""

    name: str
    part: str
    whole: str
    least: int | None = None
    most: int | None = None

    def broken(self) -> str:
        tests = [f"100 * ({self.part}) < {self.least} * ({self.whole})"] if self.least is not None else []
        tests += [f"100 * ({self.part}) > {self.most} * ({self.whole})"] if self.most is not None else []
        return f"if({' or '.join(tests)}, {quoted(self.name)}, null)"


#: The first two are the minimum that any text must meet.
BASE_RULES = (
    Rule("few_words", "n_words", "10", least=100),
    Rule("repeated_words", "n_repeat_words", "n_words", most=20),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", "n_words", most=15),
    # One more than found, as a few words may do without. Other scripts than the Latin one have more bytes a character.
    Rule("stop_words", "n_stop_words + 1", "if(2 * word_bytes > 3 * word_chars, 0, n_words)", least=4),
    Rule("repeated_lines", "n_dup_lines", "n_full_lines", most=50),
)

_SPACE = quoted(r"[\x20\x09-\x0D]+")


def quality_rules(
    docs: DataFrame, text_column: str = "text", base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES, window: int = 5
) -> DataFrame:
    """``row`` (a struct of all columns of ``docs`` but the text), ``text``, the counts, ``base_failed``, ``broken`` and ``kept``.

    ``n_repeat_words`` counts the words inside runs of ``window`` words that occur twice or more in the text. ``broken``
    names the rules that a text breaks; ``kept`` is true if there are none. Null, empty and blank texts have no words and
    are not kept. Every row is returned, repeated ones too.
    """
    text = F.col(text_column).cast("string")
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_column])
    words = docs.select(rest.alias("row"), text.alias("text"), F.coalesce(text, F.lit("")).alias("t")).selectExpr(
        "row", "text", "t", f"array_remove(split(t, {_SPACE}), '') as w", r"filter(split(t, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]') as l"
    )
    run = ", ".join(f"v[i + {k}]" for k in range(window))
    # an array of one binds v, so that the words are not split again for each window
    hashes = f"transform(array(w), v -> if(size(v) < {window}, cast(array() as array<bigint>), transform(sequence(0, size(v) - {window}), i -> xxhash64({run}))))[0]"
    windows = words.selectExpr("*", f"{hashes} as h")
    # sorted by hash, equal windows are neighbours; sorted by place, each adds the words that the one before lacks
    places = (
        "transform(array(sort_array(transform(h, (x, i) -> struct(x, i)))), s -> sort_array(transform(filter(s, (e, k) -> "
        "(k > 0 and s[greatest(k - 1, 0)].x = e.x) or (k + 1 < size(s) and s[least(k + 1, size(s) - 1)].x = e.x)), e -> e.i)))[0]"
    )
    covered = f"transform(array({places}), p -> aggregate(p, named_struct('n', 0L, 'from', 0), (a, i) -> named_struct('n', a.n + i + {window} - greatest(i, a.from), 'from', i + {window}), a -> a.n))[0]"
    stops = ", ".join(quoted(w) for w in dict.fromkeys(STOP_WORDS))
    counts = windows.selectExpr(
        "row", "text",
        "cast(size(w) as long) as n_words",
        "cast(length(array_join(w, '')) as long) as word_chars", "cast(octet_length(array_join(w, '')) as long) as word_bytes",
        "cast(size(split(t, '[#*$%&|<>]')) - 1 as long) as n_symbols",
        "cast(size(l) as long) as n_full_lines",
        "cast(size(l) - size(array_distinct(l)) as long) as n_dup_lines",
        f"cast(size(filter(w, x -> x in ({stops}))) as long) as n_stop_words",
        f"if(size(array_distinct(h)) = size(h), 0L, {covered}) as n_repeat_words",
    )

    def any_broken(table: tuple[Rule, ...]) -> str:
        return f"array_compact(array({', '.join(r.broken() for r in table)}))"

    return counts.selectExpr("*", f"size({any_broken(base)}) > 0 as base_failed", f"{any_broken(base + rules)} as broken").selectExpr(
        "*", "size(broken) = 0 as kept"
    )
