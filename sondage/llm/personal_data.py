"""Personal data in texts: patterns propose, checksums confirm, nearby words set the score.

Everything is one projection of Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.spans import quoted, spans

_DIGITS = "regexp_replace(hit, '[^0-9]', '')"
#: From the right, every second digit is doubled, less 9 if it has two digits; the sum ends in 0.
_LUHN = (
    f"aggregate(split(reverse({_DIGITS}), ''), named_struct('sum', 0, 'odd', true), (a, d) -> named_struct('sum', "
    "a.sum + case when d = '' then 0 when a.odd then int(d) else int(d) * 2 - if(int(d) > 4, 9, 0) end, 'odd', a.odd = (d = '')), a -> a.sum % 10 = 0)"
)
#: The first four characters go last, letters count 10 to 35, and the number leaves 1 when divided by 97.
_MOD_97 = (
    "aggregate(split(concat(substring(replace(hit, ' ', ''), 5), left(replace(hit, ' ', ''), 4)), ''), 0, (a, c) -> case when c = '' then a "
    "when c between '0' and '9' then (a * 10 + int(c)) % 97 else (a * 100 + ascii(c) - 55) % 97 end, a -> a = 1)"
)


@dataclass(frozen=True)
class Kind:
    """``context`` words near a match raise its score from ``score`` by 0.3; below ``least`` it is dropped."""

    name: str
    pattern: str
    condition: str
    marker: str | None
    score: float
    context: tuple[str, ...]
    least: float = 0.0


_LOCAL = "A-Za-z0-9._%+-"
KINDS = (
    # a name is tried from its first character only, unless the match before ends inside it
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++", "true", "contains(text, '@')", 0.9, ("mail", "contact", "write")),
    Kind("ip", r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "forall(split(hit, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(right(p, 3)) <= 255)", None, 0.6, ("ip", "address", "server", "host")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", f"length({_DIGITS}) <= 19 and {_LUHN}", None, 0.6, ("card", "visa", "credit", "payment", "carte", "tarjeta", "karte")),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) between 9 and 15", "contains(text, '+')", 0.6, ("phone", "call", "tel", "mobile", "fax")),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?\b", f"length(replace(hit, ' ', '')) between 15 and 34 and {_MOD_97}", None, 0.7, ("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind("social_security", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "left(hit, 3) not in ('000', '666') and left(hit, 1) <> '9'", None, 0.3, ("ssn", "social security"), least=0.5),
)


def personal_data(docs: DataFrame, text_column: str = "text", kinds: tuple[Kind, ...] = KINDS, nearby: int = 40) -> DataFrame:
    """``row`` (a struct of all columns of ``docs`` but the text) and its ``findings``.

    ``findings`` are ``(kind, start, stop, score)`` structs, kinds in the order of ``kinds``, then by start; positions count
    characters from 0. Context words are looked for in the ``nearby`` characters before a match. Null and empty texts
    have no findings. Every row is returned, repeated ones too.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_column])
    listed = []
    for k in kinds:
        words = quoted("(?i)(" + "|".join(k.context) + ")")
        before = f"substring(text, greatest(s.start - {nearby}, 0) + 1, least(s.start, {nearby}))"
        scored = f"named_struct('kind', '{k.name}', 'start', s.start, 'stop', s.stop, 'score', {k.score}D + if({before} rlike {words}, 0.3D, 0D))"
        one = f"transform({spans('text', k.pattern, k.condition, k.marker)}, s -> {scored})"
        listed.append(f"filter({one}, f -> f.score >= {k.least}D)" if k.least else one)
    return docs.select(rest.alias("row"), text.alias("text")).select("row", F.expr(f"concat({', '.join(listed)})").alias("findings"))
