"""Licence notices in documents, found by the Dice coefficient over word bigrams.

The lines, sentences and whole text of a document are normalised (lower case,
letters and digits only) and compared with licence templates: twice the shared
distinct bigrams over the sum of both counts.  A coefficient of ``t`` needs
bigram counts within a factor (2 - t) / t of each other, which prunes the
templates of each passage.  It also needs more than a set share of the template's
bigrams, so a passage without any word of a small anchor set cannot match; most
documents are ruled out by that alone.  All of it is column expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names under which notices cite common licences.
NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
NOTICES = ["Licensed under {}", "Licensed under the {}", "Released under the {}",
           "This work is licensed under the {}"]
# Texts that projects put into their files.
TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either version 3
        of the License, or (at your option) any later version. This program is distributed in the hope
        that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
}
TEXTS |= {i: TEXTS["GPL-3.0"].replace("GNU General", name).replace("version 3", version) for i, name, version in [
    ("AGPL-3.0", "GNU Affero General", "version 3"), ("GPL-2.0", "GNU General", "version 2"),
    ("LGPL-2.1", "GNU Lesser General", "version 2.1"), ("LGPL-3.0", "GNU Lesser General", "version 3")]}

# Whole licences in the folder licence_texts.
WHOLE = ["Apache-2.0", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0",
         "MIT", "MPL-2.0"]
# Licences that differ from one of these in their name and a few clauses: id, the other, pattern, replacement.
VARIANTS = [
    ("AGPL-3.0", "GPL-3.0", r"GNU General", "GNU Affero General"),
    ("BSD-2-Clause", "BSD-3-Clause", r"(?s)\W+(3\.\s+)?Neither the name.*?written permission\.", ""),
    ("CC-BY-4.0", "CC-BY-SA-4.0", r"-ShareAlike", ""),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", r"-ShareAlike", "-NonCommercial"),
    ("CC-BY-ND-4.0", "CC-BY-SA-4.0", r"-ShareAlike", "-NoDerivatives"),
]
PHRASE_WORDS = 3
PHRASES = 8

FUNCTION_WORDS = {"a", "and", "any", "as", "at", "be", "by", "for", "in", "is", "it", "of", "on", "or", "that",
                  "the", "this", "to", "under", "with"}


def templates() -> list[tuple[str, str]]:
    """Licence id and text of every template."""
    short = [(i, notice.format(name)) for i, name in NAMES.items() for notice in NOTICES]
    return short + list(TEXTS.items())


def whole_licences() -> list[tuple[str, str]]:
    """Licence id and full text of every licence."""
    folder = files("seqforge.llm") / "licence_texts"
    texts = {i: (folder / f"{i}.txt").read_text("utf-8") for i in WHOLE}
    return [*texts.items(), *((i, re.sub(old, new, texts[base])) for i, base, old, new in VARIANTS)]


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _bigrams(text: str) -> list[str]:
    words = _words(text)
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:], strict=False)))


def anchor_words(texts: list[str], threshold: float) -> list[str]:
    """Words of which every passage that matches one of the texts holds at least one.

    A match shares at least t / (2 - t) of a template's bigrams, so it meets any
    set of bigrams larger than the rest.  Long words are taken first, as they are
    rare, and function words only if nothing else is left.
    """
    chosen: set[str] = set()
    for text in texts:
        open_bigrams = {b for b in _bigrams(text) if not chosen & set(b.split())}
        spare = len(_bigrams(text)) * threshold / (2 - threshold)
        for word in sorted(set(_words(text)), key=lambda w: (w in FUNCTION_WORDS, -len(w), w)):
            if len(open_bigrams) < spare:
                break
            chosen.add(word)
            open_bigrams = {b for b in open_bigrams if word not in b.split()}
    return sorted(chosen)


def phrases(text: str) -> dict[str, int]:
    """Phrases that a text holds once, one from each eighth of it, and the words before each."""
    words = _words(text)
    places = defaultdict(list)
    for i in range(len(words) - PHRASE_WORDS + 1):
        places[" ".join(words[i:i + PHRASE_WORDS])].append(i)
    best: dict[int, tuple] = {}
    for phrase, found in places.items():
        if len(found) == 1:
            rank = (sum(len(w) for w in phrase.split() if w not in FUNCTION_WORDS), phrase, found[0])
            part = found[0] * PHRASES // len(words)
            best[part] = max(best.get(part, rank), rank)
    return {phrase: place for _, phrase, place in best.values()}


def _any_of(texts: list[str], gap: str) -> str:
    """A pattern for any of the texts that reads each shared beginning once."""
    tree: dict = {}
    for text in texts:
        node = tree
        for letter in text:
            node = node.setdefault(letter, {})

    def pattern(node: dict) -> str:
        branches = [(gap if letter == " " else letter) + pattern(rest) for letter, rest in node.items()]
        return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})" if branches else ""

    return f"(?<![a-z0-9]){pattern(tree)}(?![a-z0-9])"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _pairs(words: Column) -> Column:
    """Distinct bigrams of an array of words."""
    joined = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                        lambda a, b: F.concat_ws(" ", a, b))
    # zip_with pads the shorter side with null: the last item is a word without follower.
    return F.filter(F.array_distinct(joined), lambda b: F.contains(b, F.lit(" ")))


def _window_matches(text: Column, known: list[tuple[str, str]], places: dict[str, list[tuple[int, int]]],
                    threshold: float) -> Column:
    """Matches of windows of the text, each as long as its template.

    Where windows of several licences cover the same words, the one that shares most bigrams stays.
    """
    table = F.array(*(F.struct(F.lit(i).alias("licence"), F.lit(len(_words(t))).alias("length"),
                               F.split(F.lit("|".join(_bigrams(t))), r"\|").alias("bigrams")) for i, t in known))
    # Template and offset of each phrase, as text: a literal that is read once.
    lookup = F.create_map(*(F.lit(x) for phrase, found in places.items()
                            for x in (phrase, " ".join(f"{t}:{offset}" for t, offset in found))))
    known_phrase = _any_of(list(places), " ")

    def starts(words: Column) -> Column:
        at = F.transform(words, lambda w, i: F.struct(
            i.alias("at"), F.array_join(F.slice(words, i + 1, PHRASE_WORDS), " ").alias("phrase")))
        at = F.filter(at, lambda x: F.rlike(x["phrase"], F.lit(known_phrase)))
        return F.array_distinct(F.flatten(F.transform(at, lambda x: F.transform(
            F.split(F.element_at(lookup, x["phrase"]), " "), lambda p: F.struct(
                F.split_part(p, F.lit(":"), F.lit(1)).cast("int").alias("template"),
                (x["at"] - F.split_part(p, F.lit(":"), F.lit(2)).cast("int")).alias("start"))))))

    def score(words: Column, s: Column) -> Column:
        template = F.get(table, s["template"])
        first = F.greatest(s["start"], F.lit(0))
        end = F.least(s["start"] + template["length"], F.size(words))
        return _let(_pairs(F.slice(words, first + 1, end - first)), lambda pairs: _let(
            F.size(F.array_intersect(template["bigrams"], pairs)), lambda shared: F.struct(
                (-shared).alias("less"),
                (-2.0 * shared / (F.size(template["bigrams"]) + F.size(pairs))).alias("minus"),
                template["licence"].alias("licence"), first.alias("first"), end.alias("end"))))

    def matches(tokens: Column) -> Column:
        scored = _let(F.transform(tokens, lambda t: F.lower(F.regexp_replace(t, "[^A-Za-z0-9]+", ""))),
                      lambda words: F.transform(starts(words), lambda s: score(words, s)))
        good = F.array_distinct(F.filter(scored, lambda m: m["minus"] <= -threshold))
        best = _let(good, lambda every: F.filter(every, lambda a: ~F.exists(every, lambda b: (
            (b["licence"] != a["licence"]) & (b < a)
            & (2 * b["first"] <= a["first"] + a["end"]) & (a["first"] + a["end"] < 2 * b["end"])))))
        return F.transform(best, lambda m: F.struct(
            m["minus"].alias("minus"), m["licence"].alias("licence"),
            F.rtrim(F.array_join(F.slice(tokens, m["first"] + 1, m["end"] - m["first"]), "")).alias("passage")))

    return _let(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+[^A-Za-z0-9]*"), F.lit(0)), matches)


def scan_licences(docs: DataFrame, threshold: float = 0.8, licences: list[tuple[str, str]] | None = None,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` and licence it mentions.

    Columns: ``doc_id``, ``licence``, ``dice`` (at least ``threshold``, the best of its
    passages) and ``passage`` (of equally good ones, the first in order).  A passage counts for the
    template it fits best, ties to the first id.  Null and empty texts, and passages of fewer than two words, match nothing.
    Whole texts are read; there is no shuffle and no join.
    """
    known = templates() if licences is None else licences
    known = [(i, t) for i, t in known if _bigrams(t)]
    anchors = anchor_words([t for _, t in known], threshold) or ["licence"]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    has_anchor = lambda t: F.rlike(t, F.lit(f"(?<![a-z0-9])(?:{'|'.join(anchors)})(?![a-z0-9])"))
    whole = known + (whole_licences() if licences is None else [])
    places = defaultdict(list)
    for number, (_, template) in enumerate(whole):
        for phrase, offset in phrases(template).items():
            places[phrase].append((number, offset))
    has_phrase = F.rlike(F.lower("text"), F.lit(_any_of(list(places), "[^a-z0-9]+"))) if places else F.lit(False)
    candidates = rows.where(has_anchor(F.lower("text")) | has_phrase)

    passages = F.array_distinct(F.concat(
        F.split("text", r"\n"), F.split("text", r"(?<=[.!?])\s+|\n"), F.array("text")))
    normal = lambda p: F.trim(F.regexp_replace(F.lower(p), r"[^a-z0-9]+", " "))
    passages = F.filter(F.transform(passages, lambda p: F.struct(p.alias("passage"), normal(p).alias("normal"))),
                        lambda p: has_anchor(p["normal"]))

    found = candidates.select("doc_id", F.transform(passages, lambda p: F.struct(
        p["passage"].alias("passage"), _pairs(F.split(p["normal"], " ")).alias("bigrams"))).alias("passages"),
        F.when(has_phrase, _window_matches(F.col("text"), whole, places, threshold)).alias("windows"))
    table = F.array(*(F.struct(F.lit(i).alias("licence"), F.array(*map(F.lit, _bigrams(t))).alias("bigrams"))
                      for i, t in known))
    factor = (2 - threshold) / threshold

    def best(p: Column) -> Column:
        count = F.size(p["bigrams"])
        near = F.filter(table, lambda t: (count <= F.size(t["bigrams"]) * factor)
                        & (F.size(t["bigrams"]) <= count * factor))
        scored = F.transform(near, lambda t: F.struct(
            (-2.0 * F.size(F.array_intersect(t["bigrams"], p["bigrams"]))
             / (F.size(t["bigrams"]) + count)).alias("minus"), t["licence"].alias("licence"),
            p["passage"].alias("passage")))
        return F.array_min(scored)

    alone = F.filter(F.transform("passages", best), lambda m: m["minus"] <= -threshold)
    matches = found.select("doc_id", F.when(F.col("windows").isNull(), alone).otherwise(
        F.concat(alone, "windows")).alias("matches"))
    ids = F.array_distinct(F.transform("matches", lambda m: m["licence"]))
    one = F.transform(ids, lambda i: F.array_min(F.filter("matches", lambda m: m["licence"] == i)))
    return matches.select("doc_id", F.explode(one).alias("m")).select(
        "doc_id", F.col("m.licence").alias("licence"), (-F.col("m.minus")).alias("dice"),
        F.col("m.passage").alias("passage"))
