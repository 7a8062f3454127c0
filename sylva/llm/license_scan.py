"""Licence wording in texts, found with a generalised suffix automaton.

The automaton accepts every run of words that occurs in any template. Reading a text word by word, it
gives the matching statistics: the longest run ending at each word that some template has.
Short templates (phrases) count wherever they stand whole. For long ones (notices), maximal matches
of ``LONG`` words or more are chained while they advance in both the text and the template, so reworded
or interrupted notices are still recognised by the share of the template that a chain covers. A notice is reported
wherever it stands; where the places of different notices overlap, the best covered one counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sylva.llm.license_templates import NOTICES, PHRASES
from sylva.llm.text import words_of

#: Least words of a match worth chaining, most words between chained matches, least share for a label.
LONG, GAP, ENOUGH = 5, 30, 0.5


@dataclass
class Templates:
    """A suffix automaton over several word sequences, with the places where its runs end."""

    labels: list[str] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    phrase: list[bool] = field(default_factory=list)
    step: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[dict[int, set[int]]] = field(default_factory=lambda: [{}])  #: by template, the places where the state's runs end
    phrases: list[list[int]] = field(default_factory=list)  #: phrases that end where the state's runs do

    def _state(self, length: int, step: dict[bytes, int], link: int) -> int:
        for column, value in ((self.length, length), (self.step, step), (self.link, link), (self.ends, {})):
            column.append(value)
        return len(self.length) - 1

    def _split(self, parent: int, word: bytes, child: int) -> int:
        """The state for the runs of ``child`` that fit behind ``parent``, made if need be."""
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1, dict(self.step[child]), self.link[child])
        self.link[child] = copy
        while parent >= 0 and self.step[parent].get(word) == child:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def add(self, label: str, words: list[bytes], phrase: bool) -> None:
        template, last = len(self.labels), 0
        self.labels.append(label)
        self.sizes.append(len(words))
        self.phrase.append(phrase)
        for place, word in enumerate(words, 1):
            if word in self.step[last]:
                last = self._split(last, word, self.step[last][word])
            else:
                new, parent = self._state(self.length[last] + 1, {}, 0), last
                while parent >= 0 and word not in self.step[parent]:
                    self.step[parent][word] = new
                    parent = self.link[parent]
                if parent >= 0:
                    self.link[new] = self._split(parent, word, self.step[parent][word])
                last = new
            self.ends[last].setdefault(template, set()).add(place)

    def finish(self) -> Templates:
        """Pass ends on to the shorter runs and phrases on to the longer ones."""
        by_length = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in reversed(by_length):
            for template, places in self.ends[state].items():
                self.ends[self.link[state]].setdefault(template, set()).update(places)
        self.phrases = [[] for _ in self.length]
        for state in by_length:
            own = [t for t, places in self.ends[state].items() if self.phrase[t] and self.sizes[t] in places and self.length[self.link[state]] < self.sizes[t] <= self.length[state]]
            self.phrases[state] = self.phrases[self.link[state]] + own
        return self


def compile_templates(phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Templates:
    """``phrases`` maps wording to label, ``notices`` label to wording."""
    found = Templates()
    for wording, label in phrases.items():
        found.add(label, words_of(wording), True)
    for label, wording in notices.items():
        found.add(label, words_of(wording), False)
    return found.finish()


def _chains(matches: Iterable[tuple[int, int, set[int]]], size: int) -> Iterator[tuple[float, int, int]]:
    """For each chain, the share of a template of ``size`` words that it covers, and the words (from, to) that cover it.

    A match is its length, its end in the text and its possible ends in the template.
    """
    covered = begin = end = done = 0
    for length, at, places in matches:
        # the earliest place that adds most
        fresh, place = max(((min(length, p - done), -p) for p in places), default=(0, 0))
        if not covered or fresh <= 0 or at - length - end > GAP:
            if covered:
                yield min(1.0, covered / size), begin, end
            covered, begin, fresh, place = 0, at - length, length, -min(places)
        covered, end, done = covered + fresh, at, -place
    if covered:
        yield min(1.0, covered / size), begin, end


def scan(text: str | None, templates: Templates) -> dict:
    """The licences of one text; see :func:`licenses`."""
    words = words_of(text)
    known, step, link, length = templates.step[0], templates.step, templates.link, templates.length
    places: list[tuple[int, int]] = []
    matches: dict[int, list[tuple[int, int, set[int]]]] = {}
    state = matched = 0
    before = -1

    def close() -> None:
        """Note the maximal match that ended at word ``before``."""
        if matched >= LONG:
            for template, ends in templates.ends[state].items():
                if not templates.phrase[template]:
                    matches.setdefault(template, []).append((matched, before + 1, ends))

    for at, word in [x for x in enumerate(words) if x[1] in known]:
        if at != before + 1:
            close()
            state = matched = 0
        elif word not in step[state]:
            close()
            while word not in step[state]:
                state = link[state]
                matched = length[state]
        state, matched, before = step[state][word], matched + 1, at
        for phrase in templates.phrases[state]:
            if matched >= templates.sizes[phrase]:
                places.append((at + 1 - templates.sizes[phrase], phrase))
    close()

    found = [(share, -begin, end, templates.labels[t]) for t, m in matches.items() for share, begin, end in _chains(m, templates.sizes[t]) if share >= ENOUGH]
    spans: list[dict] = []
    for share, begin, end, label in sorted(found, reverse=True):
        if all(end <= s["begin"] or s["end"] <= -begin for s in spans):
            spans.append({"label": label, "begin": -begin, "end": end, "share": share})
    spans.sort(key=lambda s: s["begin"])
    return {"n_words": len(words), "places": [{"label": templates.labels[p], "word": at} for at, p in sorted(places)], "notices": spans}


SCHEMA = "n_words long, places array<struct<label:string,word:long>>, notices array<struct<label:string,begin:long,end:long,share:double>>"


def licenses(text: Column | str, templates: Templates) -> Column:
    """A struct of ``n_words``, the ``places`` of phrases and the spans of ``notices``, in order.

    Words count from 0; a span ends before ``end``. Null and empty texts have no words and no licences.
    """
    kind = pa.struct([
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))),
    ])

    @F.arrow_udf(SCHEMA)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((scan(x.as_py(), templates) for x in texts), kind)

    return of.asNondeterministic()(text)
