"""Licence notices in texts, found by patience alignment with notice templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.bags import bag_reader
from marketpanel.llm.words import Words

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
_BSD_CONDITIONS = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote products] "
    "derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal {} the Software without restriction"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


_VERBS = ("Licensed", "Released", "Distributed", "Available")


def _named(*names: str) -> tuple[str, ...]:
    """Short notices that give a licence by name."""
    return tuple(f"{verb} under the {name}" for name in names for verb in _VERBS)


def _short(name: str) -> tuple[str, ...]:
    return tuple(f"{verb} under [{name}]" for verb in _VERBS)


def _gnu(name: str, version: str) -> tuple[str, ...]:
    named = f"the [GNU {name} Public License]"
    return (
        f"This work is licensed under {named}, [version {version}].",
        *_named(f"[GNU {name} Public License], [version {version}]", f"[GNU {name} Public License] [v{version}]"),
        f"it under the terms of {named} as published by the Free Software Foundation, either [version {version}] of the License",
        f"it under the terms of {named}, [version {version}], as published by the Free Software Foundation",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    spellings = {
        "NC": ("NonCommercial", "Non-Commercial"),
        "SA": ("ShareAlike", "Share-Alike"),
        "ND": ("NoDerivatives", "NoDerivs", "No-Derivatives"),
    }
    places = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    notices = {}
    for terms in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
        short = "-".join(("BY", *terms))
        names = ["-".join(("Attribution", *words)) for words in product(*(spellings[term] for term in terms))]
        for version, place in places.items():
            long = [f"licensed under a Creative Commons [{name} {version}] {place} License." for name in names]
            notices[f"CC-{short}-{version}"] = (*_short(f"CC {short} {version}"), *(f"This work is {x}" for x in long), *long)
    return notices


# Common wordings of licence notices, by SPDX identifier. Words in square brackets tell a
# licence from its neighbours. "BSD" is a notice whose conditions do not say which BSD licence it is.
NOTICES = {
    "0BSD": (f"{_ISC}. [THE SOFTWARE IS PROVIDED]",),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "Apache-2.0": (
        *_named("[Apache License], [Version 2.0]", "[Apache License 2.0]"),
        *_short("Apache 2.0"),
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    "BSD": (_BSD, *_named("[BSD License]")),
    "BSD-2-Clause": (f"{_BSD_CONDITIONS[:-13]}[distribution. THIS SOFTWARE IS PROVIDED]", *_named("[BSD 2-Clause] License")),
    "BSD-3-Clause": (f"{_BSD_CONDITIONS} 3. {_NO_ENDORSEMENT}", *_named("[BSD 3-Clause] License")),
    "BSD-4-Clause": (
        f"{_BSD_CONDITIONS} 3. All [advertising materials] mentioning features or use of this software must display the following "
        f"acknowledgement: This product includes software developed by the copyright holder. 4. {_NO_ENDORSEMENT}",
    ),
    "BSL-1.0": _named("[Boost Software License], [Version 1.0]", "[Boost Software License 1.0]"),
    **_creative_commons(),
    "CC0-1.0": (
        "has waived all copyright and [related or neighboring rights] to this work",
        *_named("[CC0 1.0]", "[Creative Commons Zero]"),
        *_short("CC0"),
    ),
    "EPL-1.0": _named("terms of the [Eclipse Public License] [v1.0]", "[Eclipse Public License], [Version 1.0]", "[Eclipse Public License 1.0]"),
    "EPL-2.0": _named("terms of the [Eclipse Public License] [v2.0]", "[Eclipse Public License], [Version 2.0]", "[Eclipse Public License 2.0]")
    + _named("terms of the [Eclipse Public License 2.0]"),
    "GPL-1.0": _gnu("General", "1"),
    "GPL-2.0": _gnu("General", "2"),
    "GPL-3.0": _gnu("General", "3"),
    "ISC": (f"{_ISC}, [provided that] the above copyright notice and this permission notice appear in all copies", *_named("[ISC License]")),
    "LGPL-2.0": (*_gnu("Library General", "2"), *_gnu("Lesser General", "2")),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "MIT": (*_named("[MIT License]"), *_short("MIT"), _MIT.format("[in]")),
    "MPL-1.1": (
        "The contents of this file are subject to the [Mozilla Public License] [Version 1.1]",
        *_named("[Mozilla Public License], [version 1.1]"),
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License], [v. 2.0].",
        *_named("[Mozilla Public License], [version 2.0]", "[Mozilla Public License 2.0]"),
    ),
    "NCSA": (_MIT.format("[with]"),),
    "Unlicense": ("This is free and [unencumbered software] released into the public domain", *_named("[Unlicense]")),
}
# A line in source files that names the licence by its identifier.
NOTICES = {name: (f"SPDX-License-Identifier: [{name}]", *texts) for name, texts in NOTICES.items()}
# How many words may be inserted in a notice for each of its words that follows them.
INSERTED_PER_WORD = 25


def patience_alignment(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of equal words in ``a`` and ``b``, in the order of both.

    Equal words at both ends are taken first. Among words unique to each side, the
    longest run in the same order gives anchors, and the gaps between anchors are
    aligned in the same way, until a gap has no unique word in common.
    """
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        lo, hi, low, high = gaps.pop()
        while lo < hi and low < high and a[lo] == b[low]:
            found.append((lo, low))
            lo, low = lo + 1, low + 1
        while lo < hi and low < high and a[hi - 1] == b[high - 1]:
            hi, high = hi - 1, high - 1
            found.append((hi, high))
        uses, others = Counter(a[lo:hi]), Counter(b[low:high])
        place = {word: k for k, word in enumerate(a[lo:hi], lo) if uses[word] == 1}
        pairs = [(place[word], k) for k, word in enumerate(b[low:high], low) if others[word] == 1 and word in place]
        tails, ends, before = [], [], []
        for k, (at, _) in enumerate(pairs):
            length = bisect_left(tails, at)
            tails[length:] = [at, *tails[length + 1 :]]
            ends[length:] = [k, *ends[length + 1 :]]
            before.append(ends[length - 1] if length else None)
        k = ends[-1] if ends else None
        while k is not None:
            at, other = pairs[k]
            found.append((at, other))
            gaps.append((at + 1, hi, other + 1, high))
            hi, high = at, other
            k = before[k]
        if pairs:
            gaps.append((lo, hi, low, high))
    return sorted(found)


def _closest(text: list[int], template: list[int], joined: set[int]) -> list[tuple[int, int]]:
    """The alignment of a template with the beginning of a text, however many words are inserted.

    Shorter beginnings come first. A longer one must add a template word for every ``INSERTED_PER_WORD`` words, so that a notice does
    not reach into the next one or gather words that stand far apart.
    Places in ``joined`` must have the word after them directly after them in the text too.
    """
    best, reach, more = [], len(template), 0
    while True:
        pairs = patience_alignment(text[: len(template) + more], template)
        at = {b: a for a, b in pairs}
        end = pairs[-1][0] + 1 if pairs else 0
        gain = len(pairs) - len(best)
        if gain > 0 and end - reach <= INSERTED_PER_WORD * gain and all(at.get(k, -2) + 1 == at.get(k + 1) for k in joined):
            best, reach = pairs, max(reach, end)
        missing = len(template) - len(best)
        if not missing or len(template) + more >= min(len(text), reach + INSERTED_PER_WORD * missing):
            return best
        more = max(1, 2 * more)


class NoticeFinder:
    """Finds every match of each template in each text of a chunk.

    Words of a template in square brackets must all match, with nothing between them.
    """

    def __init__(self, notices: dict[str, tuple[str, ...]], least_coverage: float):
        self.names = [name for name, texts in notices.items() for _ in texts]
        parts = [re.split(r"[\[\]]", text) for texts in notices.values() for text in texts]
        chunks = bag_reader().chunks(pa.array([part for text in parts for part in text], pa.string()))
        words = iter([w.hashes[lo:hi] for w in chunks for lo, hi in zip(w.first[:-1], w.first[1:], strict=True)])
        self.templates, self.telling = [], []
        for text in parts:
            own = [next(words) for _ in text]
            ends = np.cumsum([len(w) for w in own]).tolist()
            self.templates.append(np.concatenate(own))
            self.telling.append([range(ends[k - 1], ends[k]) for k in range(1, len(own), 2)])
        self.known = np.unique(np.concatenate(self.templates))
        self.uses = np.zeros((len(self.known), len(self.templates)), np.float32)
        for k, template in enumerate(self.templates):
            np.add.at(self.uses[:, k], np.searchsorted(self.known, template), 1)
        self.least = np.array([least_coverage * len(t) - 1e-6 for t in self.templates])

    def find(self, words: Words) -> list[list[dict]]:
        found = [[] for _ in words.counts]
        place = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        hit = np.flatnonzero(self.known[place] == words.hashes)
        present = np.zeros((len(found), len(self.known)), np.float32)
        present[np.searchsorted(words.first, hit, "right") - 1, place[hit]] = 1
        # A template cannot be covered further than by the words that the text has at all.
        for text, k in np.argwhere(present @ self.uses >= self.least).tolist():
            first, end = int(words.first[text]), int(words.first[text + 1])
            for match in self._matches(words.hashes[first:end], k):
                found[text].append((*([first + x for x in places] for places in match), k))
        return [[self._notice(words, text, *match) for match in self._apart(matches)] for text, matches in enumerate(found)]

    def _notice(self, words: Words, text: int, n: int, lo: int, hi: int, k: int) -> dict:
        begin, data = words.text_bounds[text], words.data
        chars = [np.count_nonzero((data[begin:x] & 0xC0) != 0x80) for x in (words.starts[lo], words.ends[hi])]
        return {"license": self.names[k], "coverage": n / len(self.templates[k]), "begin": chars[0], "end": chars[1]}

    def _apart(self, matches: list[tuple[list[int], list[int], int]]) -> list[tuple[int, int, int, int]]:
        """Matches that share no words with better ones: those with more words in common, in a shorter stretch.

        Where words tell a licence from others, only these count, so one phrase can introduce several licences.
        """
        kept, used = [], set()
        for places, telling, k in sorted(matches, key=lambda m: (-len(m[0]), m[0][-1] - m[0][0], self.names[m[2]], m[0][0])):
            if used.isdisjoint(telling):
                used.update(places)
                kept.append((places[0], places[-1], len(places), k))
        return [(n, lo, hi, k) for lo, hi, n, k in sorted(kept)]

    def _anchors(self, text: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Places in the text and the template at least one of which belongs to each match."""
        template = self.templates[k]
        if self.telling[k]:
            run = self.telling[k][0]
            at = np.arange(max(0, len(text) - len(run) + 1))
            for step, j in enumerate(run):
                at = at[text[at + step] == template[j]]
            return [(x, run[0]) for x in at.tolist()]
        rarity = sorted((n, j) for j, n in enumerate(np.count_nonzero(text == w) for w in template) if n)
        # A match may lack some template words, so one more of the rarest than that are tried.
        tries = int(len(template) - self.least[k]) + 1
        return [(x, j) for _, j in rarity[:tries] for x in np.flatnonzero(text == template[j]).tolist()]

    def _matches(self, text: np.ndarray, k: int) -> Iterator[tuple[list[int], list[int]]]:
        """For each stretch of the text that covers the template, the places of the words in common, and of the telling ones.

        The stretch around an anchor may reach up to the anchors beside it, which belong to other notices.
        """
        template = self.templates[k].tolist()
        needed = {j for run in self.telling[k] for j in run}
        joined = {j for run in self.telling[k] for j in run[:-1]}
        anchors, taken = self._anchors(text, k), set()
        for place, (at, j) in enumerate(anchors):
            if at in taken:
                continue
            low = anchors[place - 1][0] + 1 if place and anchors[place - 1][1] == j else 0
            high = anchors[place + 1][0] if place + 1 < len(anchors) and anchors[place + 1][1] == j else len(text)
            left = _closest(text[low:at][::-1].tolist(), template[:j][::-1], {j - 2 - x for x in joined if x < j})
            right = _closest(text[at:high].tolist(), template[j:], {x - j for x in joined if x >= j})
            match = sorted([(at - 1 - x, j - 1 - y) for x, y in left] + [(at + x, j + y) for x, y in right])
            if len(match) >= self.least[k] and needed <= {y for _, y in match}:
                places = [x for x, _ in match]
                yield places, [x for x, y in match if y in needed] or places
                if len(match) == len(template):
                    taken.update(x for x, _ in match)


def license_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, tuple[str, ...]] = NOTICES,
    least_coverage: float = 0.9,
) -> DataFrame:
    """One row per document: ``id_col`` and ``notices``, the licence notices in its whole text.

    Each notice has its ``license``, the ``coverage`` (the share of the template's words that
    the text has in the same order), and ``begin`` and ``end`` in characters. Words are compared
    without case and punctuation. Every stretch of the text that covers at least
    ``least_coverage`` of a template counts, with up to ``INSERTED_PER_WORD`` words inserted for each word that follows them;
    of overlapping notices, the one with the most words in common does. Null texts have no notices.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, reader = NoticeFinder(notices, least_coverage), bag_reader()
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [one for words in reader.chunks(batch.column(1)) for one in finder.find(words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "notices"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, notices array<struct<license string, coverage double, begin long, end long>>"
    return texts.mapInArrow(read, schema).withColumnRenamed("id", id_col)
