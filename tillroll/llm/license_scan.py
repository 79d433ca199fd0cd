"""Find license texts in documents by patience alignment with license templates.

Words that occur once in both the text and the template are anchors; the longest run of
anchors in the same order is kept, and the gaps between them are aligned the same way.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.sources.tables import read_table

WORD = re.compile(r"[a-z0-9]+")
TITLE = re.compile(r"(Apache License|GNU [A-Z ]*GENERAL PUBLIC LICENSE|Creative Commons Attribution\S* 4\.0)(?:\s+(Version [\d.]+))?")

# Quotes « » enclose the words that tell a license from its sisters: they must all be found, with nothing between them.
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
       "AGPL-3.0": ("Affero ", "3")}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# How notices name each license, after "licensed under".
NAMES = {
    "Apache-2.0": ["the «Apache License», «Version 2.0»", "the «Apache License 2.0»", "the «Apache 2.0» License"],
    "MIT": ["the «MIT License»"],
    "BSD-2-Clause": ["the «BSD 2-Clause» License", "the «2-Clause BSD» License", "the «Simplified BSD» License"],
    "BSD-3-Clause": ["the «BSD 3-Clause» License", "the «3-Clause BSD» License", "the «New BSD» License"],
    "ISC": ["the «ISC License»"],
} | {
    name: [f"the «GNU {kind}General Public License», «version {version}»", f"the «GNU {kind}General Public License v{version}»",
           f"the «{name[:-4]} version {version}»", f"the «{name[:-4]}v{version}»", f"the «{name}»"]
    for name, (kind, version) in GNU.items()
} | {
    f"CC-{short}-4.0": [f"«CC {short} 4.0»", f"a «Creative Commons {long} 4.0» International License"]
    for short, long in CREATIVE_COMMONS.items()
}
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
    THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
# Whole texts of short licenses, and the notices that the long ones ask for in each file.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, «sublicense», and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be «included in all» copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": BSD.format(""),
    "BSD-3-Clause": BSD.format("""3. Neither the name of the copyright holder nor the names of its contributors may be used to
        «endorse or promote» products derived from this software without specific prior written permission. """),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice «appear in all» copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
        IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the «Apache License», «Version 2.0» (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
} | {
    name: f"""is free software: you can redistribute it and/or modify it under the terms of the «GNU {kind}General Public
        License» as published by the Free Software Foundation, either «version {version}» of the License, or (at your
        option) any later version."""
    for name, (kind, version) in GNU.items()
}
# A short notice, the text, and the other short notices of each license.
TEMPLATES = {name: [f"Licensed under {names[0]}", *([TEXTS[name]] if name in TEXTS else []),
                    *[f"{verb} under {x}" for verb in ("Licensed", "Released", "Distributed") for x in names]]
             for name, names in NAMES.items()}


def long_texts() -> dict[str, str]:
    """Whole texts of the long licenses, their titles marked.

    AGPL-3.0 and the Creative Commons sisters share most of their terms with GPL-3.0 and
    CC-BY-4.0, and are found by those under their own titles.
    """
    folder = files(__package__) / "licenses"
    texts = {name: (folder / f"{name}.txt").read_text("utf-8")
             for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC-BY-4.0")}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    for short, long in CREATIVE_COMMONS.items():
        texts[f"CC-{short}-4.0"] = texts["CC-BY-4.0"].replace("Attribution 4.0", f"{long} 4.0")
    return {name: TITLE.sub(lambda m: " ".join(f"«{x}»" for x in m.groups() if x), text, count=1)
            for name, text in texts.items()}


def patience(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, ascending in both, by patience alignment."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {w: i for i, w in enumerate(text[a:a_end], a) if here[w] == 1 and there[w] == 1}
        anchors = _longest_ascending([(place[w], j) for j, w in enumerate(template[b:b_end], b) if w in place])
        if anchors:
            pairs += anchors
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _longest_ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of pairs, given by rising second place, whose first places rise too."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (first, _) in enumerate(pairs):
        pile = bisect_left(tops, first)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(first)
            piles.append(i)
        else:
            tops[pile], piles[pile] = first, i
    found, i = [], piles[-1] if piles else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


class Template(NamedTuple):
    """A template's words, how often each occurs, the words to align at least, and the stretches to find whole."""

    name: str
    words: list[str]
    counts: Counter
    least: int
    marks: list[tuple[int, int]]
    marked: frozenset[str]


class Match(NamedTuple):
    """First and last word of a license in a text, how many words are aligned, and their share of the template."""

    first: int
    last: int
    aligned: int
    share: float
    name: str


def outermost(matches: set[Match]) -> list[Match]:
    """Matches that do not lie inside a fuller one of another license, such as a sister."""
    kept, around = [], []
    for own in sorted(matches, key=lambda m: (m.first, -m.last, -m.aligned, -m.share)):
        around = [m for m in around if m.last >= own.first]
        if not any(m.last >= own.last and m.name != own.name and m[2:4] > own[2:4] for m in around):
            kept.append(own)
        around.append(own)
    return kept


class LicenseScanner:
    """Templates prepared for scanning many texts."""

    def __init__(self, templates: dict[str, list[str]], coverage: float):
        self.templates = []
        for name, text in dict.fromkeys((name, text) for name, texts in templates.items() for text in texts):
            words, marks = [], []
            for i, part in enumerate(re.split("[«»]", text.lower())):
                start = len(words)
                words += WORD.findall(part)
                if i % 2:
                    marks.append((start, len(words)))
            marked = frozenset(w for start, end in marks for w in words[start:end])
            self.templates.append(Template(name, words, Counter(words), max(1, ceil(len(words) * coverage - 1e-9)), marks, marked))

    def _windows(self, words: list[str], template: Template) -> list[tuple[int, int]]:
        """Stretches a quarter longer than the template that share enough words with it.

        Of neighbouring stretches, a sixteenth of the template apart at most, the one that shares most.
        """
        counts, size = template.counts, len(template.words)
        span, apart = size + max(2, size // 4), max(1, size // 16)
        hits = [i for i, w in enumerate(words) if w in counts]
        inside: Counter = Counter()
        windows: dict[int, tuple[int, int, int]] = {}
        first = shared = 0
        for at in hits:
            inside[words[at]] += 1
            shared += inside[words[at]] <= counts[words[at]]
            while at - hits[first] >= span:
                gone = words[hits[first]]
                shared -= inside[gone] <= counts[gone]
                inside[gone] -= 1
                first += 1
            if shared >= template.least and shared > windows.get(at // apart, (0,))[0]:
                windows[at // apart] = shared, hits[first], at + 1
        return [(start, end) for _, start, end in windows.values()]

    def matches(self, words: list[str]) -> set[Match]:
        """Every place where enough of a template is aligned, its marked words without a gap."""
        present, found = set(words), set()
        for template in self.templates:
            if len(words) < template.least or not template.marked <= present:
                continue
            for start, end in self._windows(words, template):
                pairs = patience(words[start:end], template.words)
                place = {j: i for i, j in pairs}
                if len(pairs) >= template.least and all(
                        a in place and place.get(j) == place[a] + j - a for a, b in template.marks for j in range(a, b)):
                    found.add(Match(start + pairs[0][0], start + pairs[-1][0], len(pairs), len(pairs) / len(template.words),
                                    template.name))
        return found

    def scan(self, text: str | None) -> list[dict]:
        """Each license found: its name, best coverage, and the first and last character of that match."""
        lowered = (text or "").lower()
        best: dict[str, Match] = {}
        for own in outermost(self.matches(WORD.findall(lowered))):
            rank = lambda m: (m.share, m.aligned, -m.first, -m.last)
            if own.name not in best or rank(own) > rank(best[own.name]):
                best[own.name] = own
        if not best:
            return []
        places = [m.span() for m in WORD.finditer(lowered)]
        return [{"license": name, "coverage": own.share, "start": places[own.first][0], "end": places[own.last][1]}
                for name, own in sorted(best.items())]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licenses that every whole text declares.

    Returns one row per input row: ``doc_id`` and ``licenses``, sorted by name, each with
    its ``coverage`` (the aligned share of the template's words, at least the parameter) and
    the characters ``start`` to ``end`` of the best match; of equal matches, the longer
    template's, then the first. A match inside a fuller one of another license is left out.
    Words that a template encloses in « » must be found without a gap. Null and empty texts
    have none. Repeated rows each get their answer, null ids stay null, and other columns
    are ignored.
    """
    templates = templates or {name: [*TEMPLATES[name], *([long[name]] if name in long else [])]
                              for long in [long_texts()] for name in TEMPLATES}
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        scanner = LicenseScanner(templates, coverage)
        for batch in batches:
            found = [scanner.scan(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "licenses"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("body"))
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {id_kind}, licenses array<struct<license:string, coverage:double, start:long, end:long>>")


def scan_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Licenses declared in all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
