"""Licence scans: exact set-similarity join of document passages with licence templates.

A passage is a run of as many words as a template has; it matches when it holds
a given share of the template's distinct words. Template words are ordered by
the number of documents that hold them. A match must hold one of a template's
rarest words (its prefix), so only those join, and only passages around them
and inside the document are verified. Some words, such as a version number,
must or must not stand in it. Everything is built-in Spark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.session import ensure_checkpoint_dir

#: Labels of phrases that count wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Template(NamedTuple):
    """A notice; a passage also needs all words of ``needs`` and none of ``bars``, which tell it from its neighbours."""

    label: str
    text: str
    needs: str = ""
    bars: str = ""


_AS_IS_BSD = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_NAMES = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_GPL = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
    Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} General
    Public License for more details. You should have received a copy of the GNU {kind} General Public License along with
    this program. If not, see <https://www.gnu.org/licenses/>."""


def _gnu() -> list[Template]:
    """The short and the full notice of each GNU licence and version."""
    out, kinds = [], {"gpl": "", "lgpl": "lesser", "agpl": "affero"}
    for label, version in (("gpl", "2"), ("gpl", "3"), ("lgpl", "2 1"), ("lgpl", "3"), ("agpl", "3")):
        kind = kinds[label]
        needs, bars = f"gnu {kind} {version}", " ".join(x for x in kinds.values() if x != kind)
        line = f"this work is licensed under the gnu {kind} general public license version {version}"
        name = f"{label}-{version.replace(' ', '.')}"
        out += [Template(name, text, needs, bars) for text in (line, _GPL.format(kind=kind, version=version))]
    return out


def _creative_commons() -> list[Template]:
    """Each licence by its short and by its full name."""
    out, names = [], {"sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
    for terms in ([], ["sa"], ["nc"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
        label, full = "-".join(["cc-by", *terms]), " ".join(names[x] for x in terms)
        others = [x for x in names if x not in terms]
        short = " ".join(terms)
        out.append(Template(label, f"licensed under cc by {short} 4 0", f"cc by {short}", " ".join(others)))
        line = f"licensed under a creative commons attribution {full} 4 0 international license"
        out.append(Template(label, line, f"creative commons attribution {full}", " ".join(names[x] for x in others)))
    return out


#: Usual licence lines, and the standard notices in full.
TEMPLATES = [
    Template("apache-2", "licensed under the apache license version 2 0", "apache 2"),
    Template("apache-2", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""", "apache 2"),
    Template("bsd", "released under the bsd license", "bsd license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    Template("bsd", _BSD + _AS_IS_BSD, "redistribution"),
    Template("bsd", _BSD + _BSD_NAMES + _AS_IS_BSD, "redistribution"),
    *_creative_commons(),
    *_gnu(),
    Template("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""", "fee"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""", "charge"),
    Template("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla 2"),
    Template("mpl-2", """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""", "mozilla 2"),
    Template("public-domain", "this work has been released into the public domain", "public domain"),
    Template("public-domain", """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""", "public domain"),
]
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def template_words(text: str) -> list[str]:
    return re.findall(WORD, text.translate(str.maketrans(_UPPER, _LOWER)))


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(x) for x in values])


def _places(words: Column, phrase: list[str], label: str) -> Column:
    """Where the phrase begins, as (place, label)."""
    here = lambda i: _all([F.get(words, i + k) == F.lit(word) for k, word in enumerate(phrase)])
    starts = F.filter(F.sequence(F.lit(0), F.size(words)), here)
    return F.transform(starts, lambda i: F.struct(i.cast("long").alias("place"), F.lit(label).alias("label")))


def _any(tests: list[Column]) -> Column:
    return ~_all([~test for test in tests])


def _all(tests: list[Column]) -> Column:
    held = tests[0]
    for test in tests[1:]:
        held = held & test
    return held


_MATCHES = "array<struct<label: string, place: long, end: long, containment: double>>"


def _merged(passages: Column) -> Column:
    """Join overlapping passages of one label; they come sorted by label and place."""

    def add(out: Column, x: Column) -> Column:
        last = F.get(out, F.size(out) - 1)
        end, share = F.greatest(last["end"], x["end"]), F.greatest(last["containment"], x["containment"])
        both = F.struct(x["label"].alias("label"), last["place"].alias("place"), end.alias("end"), share.alias("containment"))
        overlap = (last["label"] == x["label"]) & (x["place"] < last["end"])
        return F.when(overlap, F.concat(F.slice(out, 1, F.size(out) - 1), F.array(both))).otherwise(F.concat(out, F.array(x))).cast(_MATCHES)

    return F.aggregate(passages, F.array().cast(_MATCHES), add)


def scan_licences(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: Sequence[Template] = TEMPLATES,
    containment: float = 0.8,
) -> DataFrame:
    """Find phrases and template passages in every document.

    One row per input row: doc_id, n_words, places (array of place, label: the
    first word of each phrase, from 0), matches (array of label, place, end,
    containment: every passage that matches a template, from word ``place`` to
    before word ``end``). Overlapping passages of one label are one match with
    the highest containment of them. Null and empty texts have no words. Equal
    rows give equal results. Other columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = documents.select(
        F.col("doc_id"), F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words")
    )
    sets = [sorted(set(template_words(x.text))) for x in templates]
    vocabulary = sorted({word for held in sets for word in held})
    counted = words.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word")).groupBy("word").count()
    counts = dict(counted.collect())  # at most one row per template word
    prefixes, tests = [], []
    for template, held in zip(templates, sets):
        needed, needs = math.ceil(containment * len(held) - 1e-9), template.needs.split()
        rare = sorted(held, key=lambda word: (counts.get(word, 0), word))[: len(held) - needed + 1]
        length = len(template_words(template.text))
        prefixes += [(word, template.label, held, needs, template.bars.split(), rare, length) for word in rare]
        tests.append((held, needs, needed))
    anchors = sorted({x[0] for x in prefixes})
    # A document that lacks too many words of every template as a whole has no passage either.
    possible = F.exists(
        F.array(F.array_intersect("words", _strings(vocabulary))),
        lambda found: _any([
            (F.size(F.array_intersect(found, _strings(held))) >= needed) & _all([F.lit(True), *[F.array_contains(found, x) for x in needs]])
            for held, needs, needed in tests
        ]),
    )
    places = F.array_sort(F.concat(*[_places(F.col("words"), text.split(), label) for text, label in phrases.items()]))
    marked = words.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        places.alias("places"),
        F.when(F.arrays_overlap("words", _strings(anchors)) & possible, F.col("words")).alias("words"),
    ).checkpoint()

    index = documents.sparkSession.createDataFrame(
        prefixes, "word string, label string, held array<string>, needs array<string>, bars array<string>, rare array<string>, length int"
    )
    # Passages that hold a rare word and lie inside the document; a shorter document is one passage.
    last = F.greatest(F.size("words") - F.col("length"), F.lit(0))
    spots = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains("rare", F.get("words", i)))
    around = lambda i: F.sequence(F.least(F.greatest(i - F.col("length") + 1, F.lit(0)), last), F.least(i, last))

    def passage(start: Column) -> Column:
        held = F.slice("words", start + 1, F.col("length"))
        share = F.size(F.array_intersect(held, F.col("held"))) / F.size("held")
        told = (F.size(F.array_except(F.col("needs"), held)) == 0) & ~F.arrays_overlap(held, F.col("bars"))
        return F.struct(
            "label",
            start.cast("long").alias("place"),
            F.least(start + F.col("length"), F.size("words")).cast("long").alias("end"),
            F.when(share >= containment - 1e-9, F.when(told, share)).alias("containment"),
        )

    passages = F.transform(F.array_distinct(F.flatten(F.transform(spots, around))), passage)
    found = (
        marked.where("words is not null")
        .select("row", "words", F.explode(F.array_intersect("words", _strings(anchors))).alias("word"))
        .join(F.broadcast(index), "word")
        # A document meets a template once, by the rarest word they share.
        .where(F.get(F.array_intersect("rare", "words"), F.lit(0)) == F.col("word"))
        .select("row", F.filter(passages, lambda x: x["containment"].isNotNull()).alias("found"))
        .where(F.size("found") > 0)
        .groupBy("row").agg(_merged(F.array_sort(F.flatten(F.collect_list("found")))).alias("matches"))
    )
    return marked.drop("words").join(found, "row", "left").select(
        "doc_id", "n_words", "places", F.coalesce("matches", F.array().cast(_MATCHES)).alias("matches")
    )
