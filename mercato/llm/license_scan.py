"""Licence notices in texts, by matching statistics of a suffix automaton.

One automaton holds every run of words that occurs in any licence template.  A
text is read word by word; after each word the automaton knows the longest run
up to it that each template has.  Long runs are chained in template order into
spans, whose share of the template tells how much of the notice is there.  Where
notices resemble each other, the span with the largest share stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Names of the GNU licences with their versions.  Words in brackets decide: a notice
#: counts only where they stand together and unbroken, as its relatives lack just them.
_GNU = [
    ("gpl-3", "[gnu general]", "[3]"), ("gpl-2", "[gnu general]", "[2]"),
    ("lgpl-3", "gnu [lesser] general", "[3]"), ("lgpl-2.1", "gnu [lesser] general", "[2 1]"),
    ("agpl-3", "gnu [affero] general", "[3]"),
]
_GNU_GRANT = "you can redistribute it and or modify it under the terms of the {name} public license"
_GNU_NOTICES = [
    "this work is licensed under the {name} public license version {version}",
    f"this program is free software {_GNU_GRANT} as published by the free software foundation either version {{version}} of the license",
    f"{_GNU_GRANT} as published by the free software foundation either version {{version}} of the license",
    f"{_GNU_GRANT} version {{version}} as published by the free software foundation",
]

#: Creative Commons licences by the terms in their names.
_CC = [
    ("cc-by", "[attribution {number}]"), ("cc-by-sa", "[attribution sharealike {number}]"),
    ("cc-by-nd", "[attribution noderivatives {number}]"), ("cc-by-nc", "[attribution noncommercial {number}]"),
    ("cc-by-nc-sa", "[attribution noncommercial sharealike {number}]"),
    ("cc-by-nc-nd", "[attribution noncommercial noderivatives {number}]"),
]

#: Notices of common licences, as authors put them into files.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance "
                 "with the license you may obtain a copy of the license at"),
    *[(label, notice.format(name=name, version=version)) for label, name, version in _GNU for notice in _GNU_NOTICES],
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    *[(label, f"licensed under a creative commons {terms.format(number=number)} 0 {scope} license")
      for label, terms in _CC for number, scope in (("4", "international"), ("3", "unported"))],
]

#: Shortest run of words that counts as a match, most words between chained
#: matches, and the share of a template that a span must cover to be reported.
MIN_MATCH, MAX_GAP, MIN_COVERAGE = 3, 8, 0.7

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def license_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class SuffixAutomaton:
    """All runs of words of several sequences; ``places`` tells where each state's runs end."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        for number, sequence in enumerate(sequences):
            last = 0
            for end, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                self.places[last][number] = end
        # a run that ends a longer run ends at the same places; the first place stays
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            above = self.places[self.link[state]]
            for number, end in self.places[state].items():
                above[number] = min(end, above.get(number, end))

    def _state(self, size: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(0)
        self.places.append({})
        return len(self.size) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run that ``state`` followed by ``word`` names, on its own."""
        target = self.next[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._state(self.size[state] + 1, dict(self.next[target]))
        self.link[copy], self.link[target] = self.link[target], copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.size[last] + 1, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = self._split(state, word) if state >= 0 else 0
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of the longest known run up to every word."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield end, length, state

    def runs(self, state: int, length: int, shortest: int) -> dict[int, tuple[int, int]]:
        """Per sequence, length and place of the longest run that ends the run of ``length`` words at ``state``."""
        found: dict[int, tuple[int, int]] = {}
        while length >= shortest:
            for number, at in self.places[state].items():
                found.setdefault(number, (length, at))
            state = self.link[state]
            length = self.size[state]
        return found


class LicenseMatcher:
    """Finds phrases and template spans in texts."""

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]]):
        self.ids: dict[bytes, int] = {}
        self.phrases = [(label, self._number(text)) for label, text in phrases]
        self.templates = [(label, self._number(text)) for label, text in templates]
        self.deciding = [self._deciding(text) for _, text in templates]
        self.automaton = SuffixAutomaton([words for _, words in self.phrases + self.templates])

    def _number(self, text: str) -> list[int]:
        return [self.ids.setdefault(word, len(self.ids) + 1) for word in license_words(text)]

    @staticmethod
    def _deciding(text: str) -> list[tuple[int, int]]:
        """First word and end of every part in brackets."""
        ends = list(accumulate(len(license_words(part)) for part in re.split(r"[\[\]]", text)))
        return list(zip(ends[::2], ends[1::2]))

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int]], list[dict]]:
        """Words in the text, places of phrases (label, first word), and spans of templates."""
        words = license_words(text)
        ids = np.fromiter(map(self.ids.get, words, [0] * len(words)), np.int32, len(words))
        # only stretches of words that templates have can match
        known = np.flatnonzero(np.diff(np.concatenate(([0], ids != 0, [0]))))
        places, spans = [], []
        for first, end in zip(known[::2].tolist(), known[1::2].tolist()):
            if end - first >= MIN_MATCH:
                self._stretch(ids[first:end].tolist(), first, places, spans)
        return len(words), places, self._chained(spans)

    def _stretch(self, ids: list[int], first: int, places: list, spans: list) -> None:
        before: dict[int, tuple[int, int]] = {}
        for end, length, state in [*self.automaton.matches(ids), (len(ids) + 1, 0, 0)]:
            runs = self.automaton.runs(state, length, MIN_MATCH)
            # a template's run is complete where the next word does not lengthen it
            spans += [
                (number - len(self.phrases), first + end - 1 - size, size, at - size)
                for number, (size, at) in before.items()
                if number >= len(self.phrases) and runs.get(number, (0, 0))[0] != size + 1
            ]
            before = runs
            for label, phrase in self.phrases:
                if length >= max(len(phrase), MIN_MATCH) and ids[end - len(phrase):end] == phrase:
                    places.append((label, first + end - len(phrase)))

    def _chained(self, matches: list[tuple[int, int, int, int]]) -> list[dict]:
        """Join matches of one template that follow each other in the text and in the template."""
        spans: list[dict] = []
        near: list[dict] = []
        for number, start, length, at in sorted(matches):
            near = [s for s in near if s["template"] == number and start - s["end"] <= MAX_GAP]
            fitting = [s for s in near if at >= s["at"] and start >= s["end"]]
            if fitting:
                last = max(fitting, key=lambda s: s["words"])
                last["end"], last["at"], last["words"] = start + length, at + length, last["words"] + length
                last["runs"].append((at, at + length))
            else:
                near.append({"template": number, "start": start, "end": start + length, "at": at + length, "words": length, "runs": [(at, at + length)]})
                spans.append(near[-1])
        found = []
        for span in spans:
            label, words = self.templates[span["template"]]
            decided = all(any(a <= first and end <= b for a, b in span["runs"]) for first, end in self.deciding[span["template"]])
            if decided and span["words"] >= MIN_COVERAGE * len(words):
                found.append({
                    "label": label, "start": span["start"], "end": span["end"], "coverage": span["words"] / len(words)
                })
        return self._best(found)

    @staticmethod
    def _best(spans: list[dict]) -> list[dict]:
        """Leave out spans most of whose words lie in a span that covers its template better."""
        kept: list[dict] = []
        held: dict[int, float] = {}
        for span in sorted(spans, key=lambda s: -s["coverage"]):
            words = range(span["start"], span["end"])
            if 2 * sum(held.get(word, 0) > span["coverage"] for word in words) <= len(words):
                kept.append(span)
                for word in words:
                    held.setdefault(word, span["coverage"])
        return sorted(kept, key=lambda s: s["start"])


@lru_cache(maxsize=1)
def default_matcher() -> LicenseMatcher:
    return LicenseMatcher(PHRASES, TEMPLATES)


SPAN = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]))


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and covered template spans of every text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrases`` (array of
    label and first word), ``spans`` (array of label, first word, end, share of the
    template covered).  NULL texts are empty, repeated rows are scanned one by one,
    extra columns are ignored, and an empty table gives no rows.
    """
    place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = default_matcher()
        for batch in batches:
            counts, places, spans = [], [], []
            for text in batch.column(1):
                n, found, covered = matcher.scan(text.as_py())
                counts.append(n)
                places.append([{"label": label, "start": start} for label, start in found])
                spans.append(covered)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, place), pa.array(spans, SPAN)],
                ["doc_id", "n_words", "phrases", "spans"],
            )

    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("body")).mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)[id_col]}, n_words bigint, phrases array<struct<label:string,start:bigint>>, "
        "spans array<struct<label:string,start:bigint,end:bigint,coverage:double>>",
    )


def license_summary(scanned: DataFrame) -> DataFrame:
    """Counts and labels per text, from the result of :func:`scan_licenses`."""
    return scanned.selectExpr(
        "doc_id", "n_words", "CAST(size(phrases) AS bigint) AS n_base",
        "array_min(phrases.start) AS first_word", "array_max(phrases.start) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(phrases.label, spans.label)), ',') AS labels",
        "CASE WHEN size(phrases) > 0 THEN 1D ELSE coalesce(array_max(spans.coverage), 0D) END AS score",
    )
