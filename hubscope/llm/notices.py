"""Licence notices in texts, also when they are slightly misspelt.

A notice is a short phrase with a number of edits that it tolerates. A phrase cut into one seed more than it tolerates
edits keeps at least one seed intact, so an automaton over all seeds finds every place where a notice may stand. There
the ``regex`` library matches the phrase with bounded errors, which settles the edits and the span.

Texts are compared by their words: ASCII letters in lower case, digits and all characters beyond ASCII; anything else
separates words.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A phrase in lower-case words, the licence it names, and how many character edits it tolerates."""

    label: str
    phrase: str
    edits: int = 0


#: Short phrases that name a licence by themselves.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

#: Longer wordings, which may hold typing errors. Licences with similar wordings all stand here, so that the closest wins.
WORDINGS = (
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("apache-2", "licensed under the apache license version 2 0", 3),
    Notice("gpl-2", "licensed under the gnu general public license version 2", 4),
    Notice("gpl-3", "licensed under the gnu general public license version 3", 4),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license", 6),
    Notice("cc-by", "licensed under cc by 4 0", 1),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", 1),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", 1),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 1),
    Notice("cc-by-nc-sa", "licensed under cc by nc sa 4 0", 1),
)

MATCH = "label string, first_word long, last_word long, edits int, exact boolean, similarity double, text string"

_WORD_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


def spaced_words(text: str) -> tuple[int, str]:
    """The number of words, and the words with one space around each."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    return len(words), f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "


class NoticeFinder:
    """Searches texts for notices."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.patterns = [regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.phrase)}){{e<={n.edits}}}(?= )") for n in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, n in enumerate(notices):
            # A phrase that tolerates nothing is its own seed, with the spaces around it.
            whole = n.phrase if n.edits else f" {n.phrase} "
            borders = [len(whole) * k // (n.edits + 1) for k in range(n.edits + 2)]
            for a, b in zip(borders, borders[1:], strict=False):
                seeds.setdefault(whole[a:b], []).append((i, a))
        self.automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.automaton.add_word(seed, (len(seed), places))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, int, int]]:
        """Begin, end, edits and number of every notice in spaced words, by begin."""
        found, begins = [], {}
        for last, (length, places) in self.automaton.iter(text):
            for i, offset in places:
                notice, begin = self.notices[i], last + 1 - length - offset
                if notice.edits:
                    begins.setdefault(i, []).append(begin)
                else:
                    found.append((begin + 1, begin + 1 + len(notice.phrase), 0, i))
        close = []
        for i, own in begins.items():
            notice, first = self.notices[i], None
            for begin in sorted(own):
                # Seeds of one place suggest begins that differ by no more than the edits on both sides.
                if first is not None and begin - first <= 2 * notice.edits:
                    continue
                first = begin
                a = max(0, text.rfind(" ", 0, max(1, begin - notice.edits + 1)))
                b = text.find(" ", begin + len(notice.phrase) + 3 * notice.edits) + 1
                if m := self.patterns[i].search(text, a, b or len(text)):
                    close.append((*m.span(), sum(m.fuzzy_counts), i))
        # Where wordings of several licences fit the same place, the one with the fewest edits counts.
        taken: list[tuple[int, int]] = []
        for a, b, edits, i in sorted(close, key=lambda x: (x[2], x[0] - x[1], x[0], x[3])):
            at = bisect(taken, (a, b))
            if (at == 0 or taken[at - 1][1] <= a) and (at == len(taken) or b <= taken[at][0]):
                taken.insert(at, (a, b))
                found.append((a, b, edits, i))
        return sorted(found)

    def matches(self, text: str) -> tuple[int, list[dict]]:
        """The number of words of a text, and every notice in it."""
        count, text = spaced_words(text)
        out, word, at = [], -1, 0
        for a, b, edits, i in self.spans(text):
            word, at = word + text.count(" ", at, a), a
            notice = self.notices[i]
            out.append({"label": notice.label, "first_word": word, "last_word": word + text.count(" ", a, b), "edits": edits, "exact": not notice.edits,
                        "similarity": 1 - edits / len(notice.phrase), "text": text[a:b]})
        return count, out


@cache
def finder(notices: tuple[Notice, ...]) -> NoticeFinder:
    """The finder of this worker process for some notices."""
    return NoticeFinder(notices)


def find_notices(documents: DataFrame, notices: tuple[Notice, ...] = PHRASES + WORDINGS) -> DataFrame:
    """Find licence notices in every whole text.

    Returns a row per row of ``documents``: ``doc_id``, ``n_words`` and ``matches`` in text order. A match has the licence
    as ``label``, its first and last word (counted from 0), ``edits``, whether its notice tolerates none (``exact``),
    ``similarity`` (the share of characters without an edit) and its ``text``. Every place of an exact notice is reported;
    of other notices that overlap, only the closest.

    A null text counts as empty and has no words and no matches. Repeated rows are each reported, other columns are
    ignored, and an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = finder(notices)
        for batch in batches:
            rows = [own.matches(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], match)],
                                  names=["doc_id", "n_words", "matches"])

    match = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32()), ("exact", pa.bool_()),
                                ("similarity", pa.float64()), ("text", pa.string())]))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, n_words long, matches array<struct<{MATCH.replace(' ', ':').replace(',:', ',')}>>")


def notice_digest(found: DataFrame) -> DataFrame:
    """One flat row per document of ``find_notices``: counts and labels of exact notices, and all labels."""
    labels = "array_join(array_sort(array_distinct(transform({}, m -> m.label))), ',')"
    exact = found.withColumn("exact", F.expr("filter(matches, m -> m.exact)"))
    return exact.selectExpr(
        "doc_id", "n_words", "CAST(size(exact) AS LONG) AS n_base",
        "array_min(transform(exact, m -> m.first_word)) AS first_word", "array_max(transform(exact, m -> m.first_word)) AS last_word",
        f"{labels.format('exact')} AS base_labels", f"{labels.format('matches')} AS labels",
        "coalesce(array_max(transform(matches, m -> m.similarity)), 0D) AS score")
