"""Licence scans by template markup.

A template is the wording of a licence or notice. ``[[words]]`` may be left out,
``{{n}}`` stands for up to n words of any kind (names, years); all other words
must stand as written, in order and with nothing between them. Templates compile
into one token automaton, whose states are sets of places in templates. Case,
punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from postflow.llm.words import plain_words

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
"""Names of licences; each place counts."""

NOTICES = {
    "gpl-3.0": "gnu general public license [[as published by the free software foundation]] [[either]] version 3 [[or any later version]]",
    "gpl-2.0": "gnu general public license [[as published by the free software foundation]] [[either]] version 2 [[or any later version]]",
    "lgpl": "gnu lesser general public license",
    "apache-2.0": "licensed under the apache license version 2 0",
    "cc-by-4.0": "licensed under [[a]] [[creative commons]] cc by 4 0",
    "cc-by-nc-4.0": "licensed under [[a]] [[creative commons]] cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under [[a]] [[creative commons]] cc by sa 4 0",
    "mit-notice": "released under the mit license",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so "
        "subject to the following conditions the above copyright notice and this permission notice [[including the next paragraph]] "
        "shall be included in all copies or substantial portions of the software"
    ),
    "bsd-text": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and "
        "the following disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd-3-clause": (
        "neither the name of {{12}} nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission"
    ),
    "isc-text": (
        "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "zlib-text": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and "
        "redistribute it freely subject to the following restrictions"
    ),
    "apache-2.0-text": (
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license "
        "to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work and such "
        "derivative works in source or object form"
    ),
    "agpl": "gnu affero general public license",
    "mpl-2.0": "mozilla public license [[v]] [[version]] 2 0",
    "cc0-1.0": "cc0 1 0",
    "cc0-waiver": "waived all copyright and related or neighboring rights to",
    "unlicense": (
        "free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or "
        "distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and "
        "by any means"
    ),
    "all-rights-reserved": "copyright {{12}} all rights reserved",
}
"""Licence notices and texts, beyond the bare names."""

PART = re.compile(r"\[\[(.*?)\]\]|\{\{(\d+)\}\}|([^\[\{]+)")

FOUND = "n_words long, names array<string>, starts array<int>, ends array<int>"


@dataclass
class TemplateAutomaton:
    """``moves``: per place, the places that each word leads to. ``any_word``: the place that any word leads to.
    ``free``: the places reached without a word. ``accepts``: the template that is complete at a place."""

    moves: list[dict[bytes, int]]
    any_word: dict[int, int]
    free: dict[int, list[int]]
    accepts: dict[int, str]
    begins: dict[bytes, set[int]]

    @classmethod
    def compile(cls, templates: Mapping[str, str]) -> TemplateAutomaton:
        """Raises ValueError for a template that doesn't begin with a word that must stand."""
        own = cls([], {}, {}, {}, {})
        for name, template in templates.items():
            place = own._place()
            begin = place
            for optional, number, words in PART.findall(template):
                before = place
                if number:
                    for _ in range(int(number)):
                        own.free.setdefault(place, [])
                        own.any_word[place] = own._place()
                        place = own.any_word[place]
                    for skipped in range(before, place):
                        own.free[skipped].append(place)
                    continue
                for word in plain_words(optional or words):
                    own.moves[place][word] = own._place()
                    place = own.moves[place][word]
                if optional:
                    own.free.setdefault(before, []).append(place)
            if not own.moves[begin] or begin in own.free:
                raise ValueError(f"template {name} must begin with a fixed word")
            own.accepts[place] = name
            for word, following in own.moves[begin].items():
                own.begins.setdefault(word, set()).update(own._reach({following}))
        return own

    def _place(self) -> int:
        self.moves.append({})
        return len(self.moves) - 1

    def _reach(self, places: set[int]) -> set[int]:
        """The places and all that lie behind them without a word."""
        waiting, found = list(places), set(places)
        while waiting:
            for place in self.free.get(waiting.pop(), ()):
                if place not in found:
                    found.add(place)
                    waiting.append(place)
        return found

    def find(self, words: list[bytes]) -> Iterator[tuple[str, int, int]]:
        """Each template that stands in the text: its name, first word, and the word after its last. The longest end counts."""
        for start, word in enumerate(words):
            if word not in self.begins:
                continue
            places, end, found = self.begins[word], start + 1, {}
            while places:
                for place in places:
                    if place in self.accepts:
                        found[self.accepts[place]] = end
                if end == len(words):
                    break
                word = words[end]
                ahead = {self.moves[p][word] for p in places if word in self.moves[p]} | {self.any_word[p] for p in places if p in self.any_word}
                places = self._reach(ahead)
                end += 1
            for name, last in found.items():
                yield name, start, last


def licenses(text: Column, templates: Mapping[str, str]) -> Column:
    """What templates stand in a text: ``n_words``, and ``names``, ``starts`` and ``ends`` of all places, in words from 0.

    NULL and empty texts have no words.
    """
    automaton = TemplateAutomaton.compile(templates)

    @pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = plain_words(text)
            found = list(automaton.find(words))
            rows.append((len(words), *(list(column) for column in zip(*found))) if found else (len(words), [], [], []))
        return pd.DataFrame(rows, columns=["n_words", "names", "starts", "ends"])

    return scan(text)
