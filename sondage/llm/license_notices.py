"""Licence notices in texts, by the words that two neighbours form.

A text, its paragraphs, lines and sentences are compared with templates by the Dice coefficient of their word
pairs: twice the pairs in common over the pairs of both. Templates are short notices, the headers meant for source
files, and licence texts, whole and by paragraph. A passage whose number of pairs is too far from a template's can't
reach the threshold with it, nor can one with too few pairs that any template has, so most passages meet no template.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.spans import quoted

LEAST_WORDS = 12  # a shorter paragraph of a licence text is a heading or a blank to fill in
_GPL = (
    "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version. "
)
_GPL_REST = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. "
    "You should have received a copy of the GNU General Public License along with this program"
)

#: Wordings of notices and file headers by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
        "express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "MIT": ("Released under the MIT License.", "This project is licensed under the terms of the MIT license."),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license."),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _GPL.format(";", 2),
        _GPL.format(";", 2) + _GPL_REST + "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3.",
        _GPL.format(":", 3),
        _GPL.format(":", 3) + _GPL_REST + ". If not, see <https://www.gnu.org/licenses/>.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}


def _template_pairs(wording: str) -> frozenset[str]:
    words = "".join(c.lower() if c.isalnum() else " " for c in wording).split()
    return frozenset(f"{a} {b}" for a, b in zip(words, words[1:]))


def _alike(a: frozenset[str], b: frozenset[str]) -> bool:
    return 0.5 < len(a) / len(b) < 2 and 2 * len(a & b) >= 0.7 * (len(a) + len(b))


def _with_texts(notices: dict[str, tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    """The notices, and the licence texts beside this module, whole and by paragraph.

    A paragraph much like a paragraph or sentence of another licence doesn't tell which one it is, so it is left out.
    """
    found, paragraphs, parts = {name: list(known) for name, known in notices.items()}, [], []
    for file in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        found.setdefault(file.stem, []).append(text)
        for paragraph in re.split(r"\n\s*\n", text):
            if len(re.findall(r"\w+", paragraph)) >= LEAST_WORDS:
                paragraphs.append((file.stem, paragraph, _template_pairs(paragraph)))
            parts += [(file.stem, pairs) for x in {paragraph, *re.split(r"(?<=[.!?])\s+", paragraph)} if (pairs := _template_pairs(x))]
    for name, paragraph, pairs in paragraphs:
        if not any(other != name and _alike(pairs, part) for other, part in parts):
            found[name].append(paragraph)
    found["BSD-2-Clause"] = [re.sub(r"\n3\. .*?\n\n", "\n", found["BSD-3-Clause"][len(notices["BSD-3-Clause"])], flags=re.S)]  # lacks the third clause
    return {name: tuple(known) for name, known in found.items()}


TEMPLATES = _with_texts(NOTICES)


def _pairs(words: str) -> str:
    """SQL for the distinct neighbouring pairs of an array of words."""
    return f"array_distinct(transform(slice({words}, 1, greatest(size({words}) - 1, 0)), (w, k) -> concat(w, ' ', {words}[k + 1])))"


def _words(text: str) -> str:
    return f"filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}]+'), w -> w <> '')"


def license_notices(
    docs: DataFrame, text_column: str = "text", percent: int = 70, templates: dict[str, tuple[str, ...]] = TEMPLATES
) -> DataFrame:
    """``row`` (a struct of all columns of ``docs`` but the text) and its ``notices``.

    ``notices`` are ``(license, dice, passage)`` structs, one for each passage (the whole text, a paragraph, line or
    sentence) that reaches ``percent`` per cent with some template: the best one, on a tie the first by name. Of passages that overlap, only the one
    with most word pairs in common with its template is a notice, on a tie the one with the higher ``dice``. Case and punctuation don't count. Null and empty
    texts have no notices. Every row is returned, repeated ones too.
    """
    known = []
    texts = [(name, t) for name in sorted(templates) for t in templates[name]]
    for name, wording in texts:
        known.append((name, sorted(_template_pairs(wording))))
    low = min(len(p) for _, p in known) * percent / (200 - percent)
    high = max(len(p) for _, p in known) * (200 - percent) / percent
    dice = []
    for name, pairs in known:
        n, listed = len(pairs), f"split({quoted(','.join(pairs))}, ',')"
        within = f"size(p) between {n * percent / (200 - percent)} and {n * (200 - percent) / percent}"
        dice.append(f"if({within}, named_struct('dice', 2D * size(array_intersect(p, {listed})) / (size(p) + {n}), 'license', {quoted(name)}, 'shared', size(array_intersect(p, {listed}))), null)")
    best = f"aggregate(array({', '.join(dice)}), cast(null as struct<dice:double,license:string,shared:int>), (a, b) -> if(b.dice > coalesce(a.dice, 0D), b, a))"
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_column])
    paragraphs = r"split(text, '\\n[ \\t\\r]*\\n')"
    sentences = rf"flatten(transform({paragraphs}, x -> split(x, '(?<=[.!?])(?<! v\\.)\\s+')))"
    passages = rf"array_distinct(concat(array(text), {paragraphs}, split(text, '\\n'), {sentences}))"
    near = f"filter(transform({passages}, x -> named_struct('passage', x, 'w', {_words('x')})), x -> size(x.w) - 1 >= {low})"
    paired = f"filter(transform({near}, x -> named_struct('passage', x.passage, 'p', {_pairs('x.w')})), x -> size(x.p) between {low} and {high})"
    listed = ", ".join(map(quoted, sorted({p for _, pairs in known for p in pairs})))
    likely = f"filter({paired}, x -> size(filter(x.p, y -> y in ({listed}))) >= size(x.p) * {percent / (200 - percent)} - 0.001)"
    scored = f"transform({likely}, x -> named_struct('passage', x.passage, 'best', transform(array(x.p), p -> {best})[0]))"
    reached = (
        f"transform(filter({scored}, s -> 100 * s.best.dice >= {percent}), s -> named_struct('license', s.best.license, 'dice', s.best.dice, "
        "'passage', s.passage, 'rank', struct(s.best.shared, s.best.dice, length(s.passage), -instr(text, s.passage)), 'at', instr(text, s.passage)))"
    )
    # all are bound to one name, so that each can be held against the others
    hidden = "exists(every, m -> m.rank > n.rank and m.at < n.at + length(n.passage) and n.at < m.at + length(m.passage))"
    chosen = f"transform(array({reached}), every -> transform(filter(every, n -> not {hidden}), n -> named_struct('license', n.license, 'dice', n.dice, 'passage', n.passage)))[0]"
    return docs.select(rest.alias("row"), text.alias("text")).select("row", F.expr(chosen).alias("notices"))
