"""Finding licences in texts: fixed phrases, and templates with optional and replaceable parts.

A template is compiled into an automaton over words. Its mandatory wording has
to match word for word; parts between ``<<beginOptional>>`` and
``<<endOptional>>`` may be missing, and ``<<var>>`` stands for any number of words,
such as the names of copyright holders, whatever pattern the markup gives for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
MARKUP = re.compile(r"<<(beginOptional|endOptional|var)[^>]*>>")

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices and full texts of common licences.
NOTICE = "<<beginOptional>>this work is<<endOptional>> <<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>> under "
WARRANTY = """
THIS SOFTWARE IS PROVIDED BY <<var;name="holders">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL <<var;name="holders">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>>
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
GPL_NOTICE = """
is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version VERSION of the License, or (at your option) any later version.
"""
TEMPLATES = [
    ("mit", NOTICE + "the mit license"),
    ("apache-2", NOTICE + "the apache license version 2 <<beginOptional>>0<<endOptional>>"),
    ("gpl-3", NOTICE + "the gnu general public license <<beginOptional>>version<<endOptional>> 3"),
    ("gpl-2", NOTICE + "the gnu general public license <<beginOptional>>version<<endOptional>> 2"),
    ("cc-by-nc", NOTICE + "cc by nc <<beginOptional>>4 0<<endOptional>>"),
    ("cc-by-sa", NOTICE + "cc by sa <<beginOptional>>4 0<<endOptional>>"),
    (
        "mit",
        """
<<beginOptional>>Copyright <<var;name="holder">><<endOptional>>
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
substantial portions of the Software.
""",
    ),
    (
        "isc",
        """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
""",
    ),
    (
        "apache-2",
        """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at <<var;name="address">> Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied.
""",
    ),
    ("gpl-2", GPL_NOTICE.replace("VERSION", "2")),
    ("gpl-3", GPL_NOTICE.replace("VERSION", "3")),
    (
        "mpl-2",
        """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
""",
    ),
    ("bsd-2", BSD_CONDITIONS + WARRANTY),
    (
        "bsd-3",
        BSD_CONDITIONS
        + """<<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder">> nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission."""
        + WARRANTY,
    ),
]


def words_of(text: str) -> list[bytes]:
    """Words with A-Z in lower case; letters of other scripts belong to words as they are."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER))


class Template:
    """An automaton whose states are places between the words of a template."""

    def __init__(self, label: str, text: str):
        self.label = label
        # The word that leads out of each state; none does where a replaceable part is.
        self.step: list[bytes | None] = []
        # States reached from a state without reading a word.
        self.skip: dict[int, list[int]] = {}
        # States in which any word can be read without leaving them.
        self.stay: set[int] = set()
        opened: list[int] = []
        runs: list[list[bytes]] = [[]]
        at = 0
        for mark in [*MARKUP.finditer(text), None]:
            literal = words_of(text[at : mark.start() if mark else len(text)])
            self.step += literal
            if not opened:
                runs[-1] += literal
            if mark is None:
                break
            at = mark.end()
            runs.append([])
            if mark[1] == "beginOptional":
                opened.append(len(self.step))
            elif mark[1] == "endOptional":
                self.skip.setdefault(opened.pop(), []).append(len(self.step))
            else:
                self.stay.add(len(self.step))
                self.skip.setdefault(len(self.step), []).append(len(self.step) + 1)
                self.step.append(None)
        self.accept = len(self.step)
        # A replaceable part at the very end has nothing to end it.
        self.stay.discard(self.accept - 1)
        # The longest run of mandatory words; a text without it can't match.
        self.anchor = b" " + b" ".join(max(runs, key=lambda r: len(b" ".join(r)))) + b" "

    def enter(self, states: dict[int, int], state: int, start: int) -> None:
        """Notes that a match that began at word ``start`` is in ``state``, or in those reached from it for free.

        Of several, the longest counts; only a replaceable part begins as late as it can.
        """
        known = states.get(state)
        if known is None or (start > known if state in self.stay else start < known):
            states[state] = start
            for free in self.skip.get(state, ()):
                self.enter(states, free, start)

    def matches(self, words: list[bytes], joined: bytes) -> list[tuple[int, int]]:
        """Spans of words, none within another. ``joined`` holds the words between single spaces.

        All matches are followed at once, in a single pass over the words.
        """
        if self.anchor not in joined:
            return []
        ends: dict[int, int] = {}
        states: dict[int, int] = {}
        for i, word in enumerate(words):
            self.enter(states, 0, i)
            after: dict[int, int] = {}
            for state, start in states.items():
                if state in self.stay:
                    self.enter(after, state, start)
                if state < self.accept and self.step[state] == word:
                    self.enter(after, state + 1, start)
            states = after
            if self.accept in states:
                ends[states[self.accept]] = i + 1
        found, done = [], 0
        for start, end in sorted(ends.items()):
            if start >= done:
                found.append((start, end))
                done = end
        return found


def places(joined: bytes, phrase: bytes) -> list[int]:
    """Words at which ``phrase`` begins; both have single spaces around all words."""
    found, at, words, counted = [], joined.find(phrase), 0, 0
    while at >= 0:
        words += joined.count(b" ", counted, at)
        counted = at
        found.append(words)
        at = joined.find(phrase, at + 1)
    return found


def scan(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Licences in every row of ``docs(doc_id, text)``; null text counts as empty.

    Repeated rows are scanned alike, no rows give none, and other columns are ignored.
    Returns n_words; for ``phrases``: n_base (places), first_word and last_word
    (where the first and the last of them begin, null if none) and base_labels;
    with the templates: labels, and score, the share of the words that lie in
    licence wording. Labels are distinct, sorted and joined by commas.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [Template(label, text) for label, text in templates]
        sought = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]
        # Every match has one of these words.
        rare = {max(a.split(), key=len) for a in [p for p, _ in sought] + [t.anchor for t in compiled]}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                words = words_of(text.as_py() or "")
                base, labels, inside = [], set(), set()
                if not rare.isdisjoint(words):
                    joined = b" " + b" ".join(words) + b" "
                    for phrase, label in sought:
                        for at in places(joined, phrase):
                            base.append((at, label))
                            inside.update(range(at, at + phrase.count(b" ") - 1))
                    for template in compiled:
                        for start, end in template.matches(words, joined):
                            labels.add(template.label)
                            inside.update(range(start, end))
                starts, own = [at for at, _ in base], {label for _, label in base}
                rows.append(
                    (
                        doc_id.as_py(),
                        len(words),
                        len(base),
                        min(starts, default=None),
                        max(starts, default=None),
                        ",".join(sorted(own)),
                        ",".join(sorted(own | labels)),
                        len(inside) / max(1, len(words)),
                    )
                )
            if rows:
                kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
                names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
    )
