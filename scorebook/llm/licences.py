"""Find licence texts, file headers and notices in texts.

A text is taken as its words in lower case, whatever stands between them, so line ends, comment marks and
sentence ends don't matter. Runs of its words are compared with known wordings, from one-line notices to full
licence texts, by the Dice coefficient of their word bigrams. For each wording:

* the bigrams of the text that also are in the wording are its hits;
* a run can only reach the threshold if enough hits lie close together, which rules out nearly all texts;
* otherwise runs from hit to hit are compared, up to the longest that can reach the threshold.

Where runs overlap, the one that shares most bigrams stays, so a full text wins over a notice inside it.

All of it is column expressions within a row: nothing is shuffled, and texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices and file headers, as (SPDX identifier, wording). Full texts are in ``licence_texts``.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]

#: A wording of more bigrams than this has only every second, third, ... hit tried as an end of a run.
FINE = 64
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def _gnu_header(name: str, program: str, version: str) -> str:
    return (
        f"{program} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
        f"published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
        f"later version."
    )


def _gnu_warranty(name: str, program: str) -> str:
    return (
        f" {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )


def known_wordings() -> list[tuple[str, str]]:
    """Notices, file headers and full texts, as (SPDX identifier, wording)."""
    headers = []
    for licence, name, program, version in [
        ("GPL-2.0", "General Public License", "This program", "2"),
        ("GPL-3.0", "General Public License", "This program", "3"),
        ("LGPL-2.1", "Lesser General Public License", "This library", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "This library", "3"),
        ("AGPL-3.0", "Affero General Public License", "This program", "3"),
    ]:
        header = _gnu_header(name, program, version)
        headers += [(licence, header), (licence, header + _gnu_warranty(name, program))]
    texts = [entry for entry in files(__package__).joinpath("licence_texts").iterdir() if entry.name.endswith(".txt")]
    full = [(text.name.removesuffix(".txt"), text.read_text(encoding="utf-8")) for text in texts]
    return [*NOTICES, *headers, *sorted(full)]


def words_of(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def bigrams_of(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def licence_notices(
    documents: DataFrame, threshold: float = 0.8, notices: list[tuple[str, str]] | None = None
) -> DataFrame:
    """One row for each row of ``documents (doc_id, text)``: ``doc_id, licence, score, notices``.

    ``notices`` lists the passages with a likeness of ``threshold`` or more, in text order, each with the
    licence it is most like (ties go to the first in the alphabet), ``score`` and ``passage``. They don't
    overlap. ``licence`` and ``score`` are of the best of them; a text without any, or a null one, has null,
    0 and an empty list. ``notices`` as an argument replaces the known wordings.
    """
    known = [(name, words_of(wording)) for name, wording in notices or known_wordings()]
    known = [(name, words) for name, words in known if len(words) > 1]
    bigram = lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))
    words = documents.select("doc_id", "text", F.split(F.lower("text"), BETWEEN_WORDS).alias("words"))
    pairs = words.withColumn("pairs", F.transform("words", lambda word, i: F.struct(i.alias("at"), bigram(word, i).alias("bigram"))))
    every = sorted({bigram for _, words in known for bigram in bigrams_of(words)})
    hits = pairs.withColumn("hits", _those_in("pairs", every))
    own = hits.withColumn("known", F.array(*[_hits_of(name, words, threshold) for name, words in known])).drop("hits")
    likely = own.withColumn("known", F.filter("known", lambda one: F.size(one["hits"]) >= one["least"]))
    runs = likely.withColumn("runs", F.flatten(F.transform("known", lambda one: _runs(one, threshold))))
    found = runs.select("text", "doc_id", _apart(F.col("runs")).alias("found"))
    found = found.select("doc_id", F.when(F.size("found") > 0, _with_passages(F.col("found"))).alias("notices"))
    empty = F.array().cast("array<struct<score: double, licence: string, passage: string>>")
    scanned = found.select("doc_id", F.coalesce("notices", empty).alias("notices"))
    least = F.array_min(F.transform("notices", lambda n: F.struct((-n["score"]).alias("less"), n["licence"].alias("licence"))))
    return scanned.select(
        "doc_id", least["licence"].alias("licence"), F.coalesce(-least["less"], F.lit(0.0)).alias("score"), "notices"
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _those_in(pairs: str, bigrams: list[str]) -> Column:
    """The ``pairs`` whose bigram is one of ``bigrams``. As SQL text, thousands of them are quick to plan."""
    listed = ", ".join(f"'{bigram}'" for bigram in bigrams)
    return F.expr(f"filter({pairs}, pair -> pair.bigram IN ({listed}))")


def _hits_of(licence: str, words: list[str], threshold: float) -> Column:
    """The ``hits`` that are in a wording, none if too few; with its size and that of the runs to compare."""
    own, ratio = bigrams_of(words), threshold / (2 - threshold)
    numbers = {
        "bigrams": len(own), "size": len(words) - 1, "least": ceil(len(own) * ratio - 1e-9),
        "longest": int((len(words) - 1) / ratio + 1e-9), "step": 1 + len(own) // FINE,
    }
    hits = F.when(F.size("hits") >= numbers["least"], _those_in("hits", own))
    return F.struct(F.lit(licence).alias("licence"), *[F.lit(n).alias(name) for name, n in numbers.items()], hits.alias("hits"))


def _runs(known: Column, threshold: float) -> Column:
    """Runs of the column ``words`` that are like one wording, without overlaps."""
    hits, least, longest, step = known["hits"], known["least"], known["longest"], known["step"]
    place = lambda i: F.get(hits, i)["at"]
    close = lambda i: place(i + least - 1) - place(i) < longest
    starts = F.filter(F.sequence(F.lit(0), F.size(hits) - least, step), close)

    def best_from(start: Column) -> Column:
        first = place(start)
        ends = F.sequence(start + least - 1, F.least(F.size(hits) - 1, start + longest - 1), step)

        def likeness(end: Column) -> Column:
            length = place(end) - first + 1
            score = 2.0 * F.least(end - start + 1, known["size"]) / (length + known["size"])
            return F.struct(F.when(length <= longest, score).otherwise(0.0).alias("score"), start.alias("start"), end.alias("end"))

        return F.array_max(F.transform(ends, likeness))

    # in text order, a run replaces the one before if they overlap and it is better
    candidate = "struct<score: double, start: int, end: int>"
    nothing = F.struct(F.array().cast(f"array<{candidate}>").alias("kept"), F.lit(None).cast(candidate).alias("now"))

    def next_run(state: Column, run: Column) -> Column:
        now = state["now"]
        apart = now.isNotNull() & (run["start"] > now["end"])
        better = now.isNull() | apart | (run["score"] > now["score"])
        kept = F.when(apart, F.concat(state["kept"], F.array(now))).otherwise(state["kept"])
        return F.struct(kept.alias("kept"), F.when(better, run).otherwise(now).alias("now"))

    def compared(run: Column) -> Column:
        first, last = place(run["start"]), place(run["end"])
        bigrams = F.size(F.array_distinct(F.slice("pairs", first + 1, last - first + 1)["bigram"]))
        shared = F.size(F.array_distinct(F.slice(hits, run["start"] + 1, run["end"] - run["start"] + 1)["bigram"]))
        return F.struct(
            (-shared).alias("less"), (-2.0 * shared / (bigrams + known["bigrams"])).alias("worse"),
            known["licence"].alias("licence"), first.alias("first"), last.alias("last"),
        )

    chosen = F.aggregate(
        F.transform(starts, best_from), nothing, next_run, lambda state: F.concat(state["kept"], F.array(state["now"]))
    )
    chosen = F.filter(chosen, lambda run: run.isNotNull())
    return F.filter(F.transform(chosen, compared), lambda run: -run["worse"] >= threshold)


def _apart(runs: Column) -> Column:
    """The ``runs`` in text order without those that overlap one that shares more bigrams with its wording."""
    overlap = lambda a, b: (a["first"] <= b["last"] + 1) & (b["first"] <= a["last"] + 1)
    kept = F.aggregate(
        F.array_sort(runs),
        F.array().cast("array<struct<less: int, worse: double, licence: string, first: int, last: int>>"),
        lambda kept, run: F.when(F.exists(kept, lambda other: overlap(run, other)), kept).otherwise(F.concat(kept, F.array(run))),
    )
    back = lambda run: F.struct(run["first"].alias("first"), run["last"].alias("last"), (-run["worse"]).alias("score"), run["licence"].alias("licence"))
    return F.array_sort(F.transform(kept, back))


def _with_passages(found: Column) -> Column:
    """Runs with their part of the column ``text``. Each word is cut out with what follows it."""
    word = r"[\p{L}\p{M}\p{N}]+"
    pieces = F.regexp_extract_all("text", F.lit(f"^{BETWEEN_WORDS}|{word}({BETWEEN_WORDS})?"), F.lit(0))

    def passage(pieces: Column, run: Column) -> Column:
        return F.regexp_replace(F.array_join(F.slice(pieces, run["first"] + 1, run["last"] - run["first"] + 2), ""), r"\s+$", "")

    return _let(
        pieces,
        lambda pieces: F.transform(
            found, lambda run: F.struct(run["score"].alias("score"), run["licence"].alias("licence"), passage(pieces, run).alias("passage"))
        ),
    )
