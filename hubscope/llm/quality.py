"""Quality filtering with learned decision lists over text statistics.

Statistics of every whole text are computed in one pass. From the labelled ones a decision list is
learned by sequential covering: a rule grows by adding the threshold that separates low quality best,
loses conditions that do not help on rows set aside, and its covered rows leave before the next rule
grows. The rules become one ordered Spark ``CASE`` expression that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hubscope.llm.samples import bounded_sample
from hubscope.llm.stored import stored
from hubscope.llm.textarrays import TextSlice, first_of_each, mix, runs, span_hashes, text_slices, texts_of, window_hashes, words

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Labelled rows that a decision list is learned from.
MAX_LABELLED = 20_000
MAX_RULES = 12
MAX_CONDITIONS = 3
#: A rule must be right about this share of the set-aside rows it covers, so that clean texts stay.
MIN_PRECISION = 0.9
THRESHOLDS = 32

#: Characters measured at a time; each takes many times its size while its words are counted.
MEASURED_CHARS = 1 << 18

#: Characters that mark leftovers of markup and code.
SYMBOLS = "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks",
          "n_distinct", "n_lines"]

#: The measures that rules may test, as SQL over the counts.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "line_words": "n_words / greatest(n_lines, 1)",
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.concatenate([[0], np.cumsum(flags)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal item of the same text stands elsewhere, and whether it stands earlier."""
    key = mix(hashes + mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    anywhere, earlier = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] |= same
    anywhere[order[:-1]] |= same
    return anywhere, earlier


def text_counts(piece: TextSlice) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for each text of a slice."""
    codes, offsets, count = piece.codes, piece.offsets, len(piece)
    tokens = words(piece)
    hashes = span_hashes(codes, tokens.start, tokens.end)
    borders = first_of_each(tokens.doc, count)
    covered = np.zeros(len(hashes) + 1, np.int64)
    windows = window_hashes(hashes, REPEAT_WORDS)
    if len(windows):
        inside = np.flatnonzero(tokens.doc[:len(windows)] == tokens.doc[REPEAT_WORDS - 1:])
        twice = inside[_repeats(tokens.doc[inside], windows[inside])[0]]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + REPEAT_WORDS, -1)
    lines = runs(codes != 0x0A, offsets)
    full = np.searchsorted(tokens.start, lines.end) > np.searchsorted(tokens.start, lines.start)
    line_doc = lines.doc[full]
    again = _repeats(line_doc, span_hashes(codes, lines.start[full], lines.end[full]))[1]
    known = _repeats(tokens.doc, hashes)[1]
    symbols = np.zeros(0x80, bool)
    symbols[[ord(x) for x in SYMBOLS]] = True
    upper = (codes >= 0x41) & (codes <= 0x5A)
    digit = (codes >= 0x30) & (codes <= 0x39)
    lower = (codes >= 0x61) & (codes <= 0x7A)
    return [np.diff(borders), np.bincount(tokens.doc, tokens.end - tokens.start, count).astype(np.int64),
            _per_text(symbols[np.minimum(codes, 0x7F)], offsets), np.bincount(line_doc[again], minlength=count),
            _per_text(np.cumsum(covered)[:-1] > 0, borders), _per_text(upper, offsets), _per_text(digit, offsets),
            _per_text((codes > 0x20) & (codes < 0x7F) & ~upper & ~digit & ~lower, offsets),
            _per_text(~known, borders), np.bincount(line_doc, minlength=count)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(texts_of(batch), MEASURED_CHARS):
            yield pa.record_batch([batch.column(0).slice(piece.first, len(piece)),
                                   *(pa.array(x.astype(np.int64)) for x in text_counts(piece))],
                                  names=["key", *COUNTS])


def _statistics(rows: DataFrame) -> DataFrame:
    """``key`` of any type and the columns of ``COUNTS`` for rows of ``key`` and ``text``, which may also be a field of ``key``."""
    return rows.mapInArrow(_measured, StructType([rows.schema["key"], *(StructField(x, LongType()) for x in COUNTS)]))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of ``COUNTS`` for every row; a null text counts as empty."""
    return _statistics(documents.select(F.col("doc_id").cast("long").alias("key"), "text")).withColumnRenamed("key", "doc_id")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        value = rows[self.measure].to_numpy()
        return value > self.threshold if self.above else value <= self.threshold

    def sql(self) -> str:
        return f"({MEASURES[self.measure]}) {'>' if self.above else '<='} {self.threshold!r}D"


def _gain(good: int, bad: int, old_good: int, old_bad: int) -> float:
    if not good:
        return 0.0
    return good * (np.log2(good / (good + bad)) - np.log2(old_good / (old_good + old_bad)))


def _grow(rows: pd.DataFrame, low: np.ndarray) -> list[Condition]:
    rule: list[Condition] = []
    inside = np.ones(len(rows), bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~low).any():
        found, most = None, 1e-9
        for measure in MEASURES:
            values = rows[measure].to_numpy()
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0, 1, THRESHOLDS + 1)[:-1])):
                for above in (True, False):
                    taken = inside & ((values > threshold) == above)
                    gain = _gain((taken & low).sum(), (taken & ~low).sum(), (inside & low).sum(), (inside & ~low).sum())
                    if gain > most:
                        found, most = Condition(measure, above, float(threshold)), gain
        if found is None:
            break
        rule.append(found)
        inside &= found.holds(rows)
    return rule


def _worth(rule: list[Condition], rows: pd.DataFrame, low: np.ndarray) -> tuple[float, float]:
    """Right minus wrong among the covered rows as a share, and the precision."""
    inside = np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)
    right, wrong = (inside & low).sum(), (inside & ~low).sum()
    return ((right - wrong) / max(1, right + wrong), right / max(1, right + wrong))


def learn_rules(rows: pd.DataFrame, low: np.ndarray) -> list[list[Condition]]:
    """Learn rules for low quality from measured rows; without labels of both kinds there are none."""
    apart = np.arange(len(rows)) % 3 == 2
    growing, pruning = rows[~apart].reset_index(drop=True), rows[apart].reset_index(drop=True)
    low_growing, low_pruning = low[~apart], low[apart]
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES and low_growing.any() and not low_growing.all():
        rule = _grow(growing, low_growing)
        while len(rule) > 1 and _worth(rule[:-1], pruning, low_pruning)[0] >= _worth(rule, pruning, low_pruning)[0]:
            rule = rule[:-1]
        if not rule or _worth(rule, pruning, low_pruning)[1] < MIN_PRECISION:
            break
        rules.append(rule)
        for_growing = ~np.logical_and.reduce([c.holds(growing) for c in rule])
        for_pruning = ~np.logical_and.reduce([c.holds(pruning) for c in rule])
        growing, low_growing = growing[for_growing].reset_index(drop=True), low_growing[for_growing]
        pruning, low_pruning = pruning[for_pruning].reset_index(drop=True), low_pruning[for_pruning]
    return rules


def decision(rules: list[list[Condition]]) -> Column:
    """True for texts to keep: the first rule that holds rejects a text, and no rule keeps it."""
    if not rules:
        return F.lit(True)
    return F.expr("CASE " + " ".join(f"WHEN {' AND '.join(c.sql() for c in r)} THEN false" for r in rules)
                  + " ELSE true END")


def _learned_rules(counts: DataFrame, labels: DataFrame, max_labelled: int) -> list[list[Condition]]:
    """Rules from the measured texts in ``counts`` that ``labels`` knows."""
    marked = (counts.join(labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")),
                          "doc_id").selectExpr("doc_id", "quality", *(f"CAST({sql} AS double) {k}" for k, sql in MEASURES.items())))
    known = bounded_sample(marked, "doc_id", max_labelled).toPandas().sort_values(["doc_id", *MEASURES], ignore_index=True)
    return learn_rules(known[list(MEASURES)], known["quality"].to_numpy() == 0)


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge_quality(documents: DataFrame, labels: DataFrame, *, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Statistics and verdicts for every row of ``documents`` (``doc_id``, ``text``; more is ignored).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 low, null unknown). ``base_failed`` marks texts
    with fewer than 20 words or with over 30 % of their words in repeated eight-word windows. ``kept`` is
    false for those, and otherwise what the learned rules say. Null and empty texts fail; without labels
    the base rule decides alone. Repeated rows each get a verdict.
    """
    counts = stored(text_statistics(documents), "counts")
    rules = _learned_rules(counts, labels, max_labelled)
    return counts.withColumn("base_failed", _base_failed()).withColumn("kept", ~F.col("base_failed") & decision(rules))


def without_low_quality(documents: DataFrame, labels: DataFrame, *, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``documents`` whose own text is good enough, with all their columns.

    The rules are those of ``judge_quality``. The labels to learn from are chosen first and travel to the texts.
    """
    chosen = bounded_sample(labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality").distinct(), "doc_id", max_labelled)
    known = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    rules = _learned_rules(stored(text_statistics(known), "counts"), chosen, max_labelled)
    judged = _statistics(documents.select(F.struct("*").alias("key")))
    return judged.filter(~_base_failed() & decision(rules)).select("key.*")
