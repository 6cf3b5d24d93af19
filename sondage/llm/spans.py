"""Where a regular expression matches in a text, with Spark's own functions.

Spark returns the text of matches but not their place. Here each match is taken together with the gap
before it; the lengths of gaps and matches add up to positions, counted in characters (code points).
"""

from __future__ import annotations


def quoted(text: str) -> str:
    """``text`` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def spans(text: str, pattern: str, condition: str, marker: str | None = None) -> str:
    """SQL for the ``(start, stop, hit)`` structs of all matches of ``pattern`` in column ``text``.

    Matches are the leftmost ones that don't overlap. Those for which ``condition`` on ``hit`` fails are
    left out; the search goes on after them. ``marker``, a cheaper SQL test that holds for every text
    with a match, spares the others the search. The end of each match anchors the next search, so a
    text is read once.
    """
    whole = quoted(rf"(?s)\G(.*?)({pattern})")
    found = f"zip_with(regexp_extract_all({text}, {whole}, 1), regexp_extract_all({text}, {whole}, 2), (gap, hit) -> named_struct('gap', length(gap), 'hit', hit))"
    kind = "array<struct<start:int,stop:int,hit:string>>"
    placed = (
        f"aggregate({found}, named_struct('at', 0, 'spans', cast(array() as {kind})), "
        "(sum, x) -> named_struct('at', sum.at + x.gap + length(x.hit), 'spans', concat(sum.spans, array(named_struct("
        "'start', sum.at + x.gap, 'stop', sum.at + x.gap + length(x.hit), 'hit', x.hit)))), sum -> sum.spans)"
    )
    test = marker or f"{text} rlike {quoted(pattern)}"
    return f"case when {test} then filter({placed}, s -> {condition.replace('hit', 's.hit')}) else cast(array() as {kind}) end"
