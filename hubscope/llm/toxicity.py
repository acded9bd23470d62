"""Toxic passages as maximum-scoring segments of token log-odds.

Words and word beginnings that occur mostly in toxic documents get the log-odds of a document being toxic, shrunk by a
Dirichlet prior; every other word scores below zero. A toxic passage is a segment of words whose score cannot be raised by
changing its borders, and one linear scan finds them all. The scores that chance would reach grow with the length of a text,
so all passages of a text together are judged by an extreme-value distribution fitted on harmless texts, before they become
a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubscope.llm.samples import bounded_sample
from hubscope.llm.stored import stored
from hubscope.llm.textarrays import TextSlice, Tokens, first_of_each, found_in, letter_words, mix, span_hashes, text_slices, texts_of

#: Labelled documents that the scores are learned from.
MAX_LABELLED = 20_000
#: Word beginnings of these lengths are features besides whole words, for stems with changing endings.
PREFIXES = (4, 5, 6, 7, 8)
#: A feature must occur in this share of the toxic documents, which bounds how many there can be.
MIN_SHARE = 0.004
MIN_TOXIC_DOCUMENTS = 3
#: Of the documents with a feature, the share that must be toxic. Words of a text that was copied with and without insults
#: stay below it.
MIN_PURITY = 0.8
PRIOR_DOCUMENTS = 1.0
#: What a word without a feature adds to a passage.
OTHER_WORDS = -0.05
TOXIC_FROM = 0.3


def _feature_hashes(codes: np.ndarray, tokens: Tokens, length: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers that have the feature, and its hashes: a beginning of ``length``, or the whole word for None."""
    if length is None:
        return np.arange(len(tokens.start)), span_hashes(codes, tokens.start, tokens.end)
    at = np.flatnonzero(tokens.end - tokens.start >= length)
    return at, mix(span_hashes(codes, tokens.start[at], tokens.start[at] + length) + np.uint64(length))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that have a feature, summed within slices of the batch."""
    for batch in batches:
        for piece in text_slices(batch.column(1)):
            codes, tokens = letter_words(piece)
            label = batch.column(0).slice(piece.first, len(piece)).to_numpy(zero_copy_only=False).astype(np.int64)
            doc, feature = [], []
            for length in (None, *PREFIXES):
                at, hashes = _feature_hashes(codes, tokens, length)
                doc.append(tokens.doc[at])
                feature.append(hashes)
            doc, feature = np.concatenate(doc), np.concatenate(feature)
            order = np.lexsort((doc, feature))
            doc, feature = doc[order], feature[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1])
            doc, feature = doc[new], feature[new]
            start = np.flatnonzero(np.concatenate([[True], feature[1:] != feature[:-1]])) if len(feature) else np.zeros(0, np.int64)
            toxic = np.add.reduceat(label[doc], start) if len(start) else start
            yield pa.record_batch([pa.array(feature[start].view(np.int64)), pa.array(toxic),
                                   pa.array(np.diff(np.append(start, len(feature))) - toxic)],
                                  names=["feature", "toxic", "clean"])


@dataclass
class ToxicityModel:
    """Scores of features (sorted by hash), the score of other words, and the calibration."""

    features: np.ndarray
    scores: np.ndarray
    stems: np.ndarray
    other: float
    decay: float = 1.0
    chance: float = 1e-4
    slope: float = 1.0
    offset: float = 0.0

    def word_scores(self, piece: TextSlice) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """All words of the slice, the numbers of those with a feature, and the highest score of each."""
        codes, tokens = letter_words(piece)
        best = np.full(len(tokens.start), -np.inf)
        at, hashes = _feature_hashes(codes, tokens, None)
        where, known = found_in(hashes, self.features)
        best[at[known]] = self.scores[where[known]]
        at, hashes = _feature_hashes(codes, tokens, PREFIXES[0])
        likely = at[found_in(hashes, self.stems)[1]]
        some = Tokens(tokens.doc[likely], tokens.start[likely], tokens.end[likely])
        for length in PREFIXES:
            at, hashes = _feature_hashes(codes, some, length)
            where, known = found_in(hashes, self.features)
            best[likely[at[known]]] = np.maximum(best[likely[at[known]]], self.scores[where[known]])
        marked = np.flatnonzero(best > -np.inf)
        return tokens, marked, best[marked]


def maximal_segments(position: np.ndarray, score: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) in one pass.

    Only words with a positive score are given; each word between them adds ``other``, which is below
    zero. Segments wait on a stack: a new one joins back to the last one that began lower and ended lower
    than it, and everything between, as long as there is such a one.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # the last number: where the search goes on
    total, before = 0.0, -1
    for place, value in zip(position.tolist(), score.tolist(), strict=True):
        left = total + other * (place - before - 1)
        right = left + value
        total, before = right, place
        first, k = place, len(stack) - 1
        while k >= 0:
            if stack[k][2] >= left:
                k = stack[k][4]
            elif stack[k][3] >= right:
                break
            else:
                first, left, following = stack[k][0], stack[k][2], stack[k][4]
                del stack[k:]
                k = following
        stack.append((first, place, left, right, k))
    return [(a, b, right - left) for a, b, left, right, _ in stack]


def _passages(model: ToxicityModel, piece: TextSlice):
    """Words of each text, and its segments as character ranges with scores."""
    tokens, marked, scores = model.word_scores(piece)
    borders = first_of_each(tokens.doc, len(piece))
    at = np.searchsorted(marked, borders)
    found = [[] for _ in range(len(piece))]
    for i in np.flatnonzero(np.diff(at)):
        segments = maximal_segments(marked[at[i]:at[i + 1]] - borders[i], scores[at[i]:at[i + 1]], model.other)
        found[i] = [(int(tokens.start[borders[i] + a] - piece.offsets[i]), int(tokens.end[borders[i] + b] - piece.offsets[i]), s)
                    for a, b, s in segments]
    return np.diff(borders), found


def _surprise(scores: list[float], length: int, decay: float, chance: float) -> float:
    """Minus the logarithm of the chance that a harmless text of this length has passages with such scores.

    For the r best passages together, with the sum x of their scores on a common scale, that chance is close to
    exp(-x) * x ** (r - 1) / (r! * (r - 1)!). The number r that is least likely counts.
    """
    most, total, factorials = 0.0, 0.0, 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        total += decay * score - math.log(chance * max(length, 1))
        factorials += math.log(r) + math.log(max(r - 1, 1))
        most = max(most, total - (r - 1) * math.log(max(total, 1.0)) + factorials)
    return most


def _segment_scores(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                length, found = _passages(model, piece)
                yield pa.record_batch([batch.column(0).slice(piece.first, len(piece)), pa.array(length),
                                       pa.array([[s for *_, s in f] for f in found], pa.list_(pa.float64()))], names=["toxic", "length", "scores"])
    return run


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Texts with their label ``toxic`` for up to about ``most`` of the ``labels``, stored once.

    The labels are chosen before any text is read; they are few enough to travel to the texts.
    """
    chosen = bounded_sample(labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id", most)
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")


def learn_toxicity(labelled: DataFrame, *, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit feature scores and calibration on labelled texts (``doc_id``, ``text``, ``toxic`` 0 or 1).

    Only a sample of ``max_labelled`` rows is used. Without toxic or without harmless texts the model
    finds nothing and gives every text the overall share of toxic ones.
    """
    rows = bounded_sample(labelled.filter("toxic in (0, 1)"), "doc_id", max_labelled).select(F.col("toxic").cast("int"), "text")
    sizes = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = (toxic + 0.5) / (toxic + clean + 1)
    none = np.zeros(0, np.uint64)
    model = ToxicityModel(none, np.zeros(0), none, OTHER_WORDS, offset=float(np.log(share / (1 - share))))
    if not toxic or not clean:
        return model
    counts = stored(rows.mapInArrow(_counted, "feature long, toxic long, clean long").groupBy("feature")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                    .filter(F.col("toxic") >= max(MIN_TOXIC_DOCUMENTS, MIN_SHARE * toxic)), "features")
    # Among so many features, chance alone must not be likely to give one such a share of toxic documents.
    purity, base = "(toxic / (toxic + clean))", toxic / (toxic + clean)
    evidence = (f"(toxic * ln({purity} / {base}) + IF(clean = 0, 0, clean * ln(greatest(1 - {purity}, 1e-9) / {1 - base})))")
    odds = f"ln((toxic + {PRIOR_DOCUMENTS * base}) / (clean + {PRIOR_DOCUMENTS * (1 - base)}))"
    found = (counts.filter(f"{purity} >= {MIN_PURITY} AND {evidence} > {math.log(counts.count() + 1)}")
             .selectExpr("feature", f"{odds} AS odds").filter("odds > 0").toPandas())
    hashes = found["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model.features, model.scores = hashes[order], found["odds"].to_numpy(float)[order]
    model.stems = np.unique(np.concatenate([none, *(
        x.column("stem").to_numpy().view(np.uint64) for x in [_stems(rows, model.features)])]))
    seen = rows.mapInArrow(_segment_scores(model), "toxic int, length long, scores array<double>").toPandas()
    label, length = seen["toxic"].to_numpy(float), seen["length"].to_numpy(float)
    chance_scores = np.concatenate([np.zeros(0), *seen["scores"][label == 0]])
    if len(chance_scores):
        model.decay = float(1 / max(chance_scores.mean(), 1.0))
    model.chance = float(max(len(chance_scores), 0.5) / max(length[label == 0].sum(), 1))
    x = np.array([_surprise(s, n, model.decay, model.chance) for s, n in zip(seen["scores"], length, strict=True)])
    slope, offset = 0.0, model.offset
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = p * (1 - p)
        hessian = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [((label - p) * x).sum() - 1e-3 * slope, (label - p).sum()])
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-6:
            break
    model.slope, model.offset = float(slope), float(offset)
    return model


def _stems(rows: DataFrame, features: np.ndarray) -> pa.Table:
    """Hashes of the shortest beginnings of all words that carry a feature; others need no further look-up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                codes, tokens = letter_words(piece)
                marked = np.zeros(len(tokens.start), bool)
                for length in PREFIXES:
                    at, hashes = _feature_hashes(codes, tokens, length)
                    marked[at[found_in(hashes, features)[1]]] = True
                some = Tokens(tokens.doc[marked], tokens.start[marked], tokens.end[marked])
                stems = np.unique(_feature_hashes(codes, some, PREFIXES[0])[1])
                yield pa.record_batch([pa.array(stems.view(np.int64))], names=["stem"])
    return rows.mapInArrow(run, "stem long").distinct().toArrow()


def _scored(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``key`` of any type, ``score`` and ``passages`` for rows of ``key`` and ``text``, which may also be a field of ``key``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for piece in text_slices(texts_of(batch)):
                length, found = _passages(model, piece)
                x = np.array([model.slope * _surprise([s for *_, s in f], n, model.decay, model.chance) + model.offset
                              for f, n in zip(found, length.tolist(), strict=True)])
                yield pa.record_batch([
                    batch.column(0).slice(piece.first, len(piece)), pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30)))),
                    pa.array([[dict(start=a, end=b, score=s) for a, b, s in f] for f in found], kind)],
                    names=["key", "score", "passages"])
    passages = StructType.fromDDL("score double, passages array<struct<start: long, end: long, score: double>>")
    return rows.mapInArrow(run, StructType([rows.schema["key"], *passages]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``documents`` (``doc_id``, ``text``; more is ignored).

    Returns ``doc_id``, ``score`` (0 to 1, the chance that the text is toxic), ``predicted`` (1 from a
    score of 0.3 on) and ``passages``, the toxic segments as ``start``, ``end`` (characters) and
    ``score``. Null and empty texts have no passage and get the score of a text without any. Repeated rows
    are each scored.
    """
    return (_scored(documents.select(F.col("doc_id").cast("long").alias("key"), "text"), model)
            .select(F.col("key").alias("doc_id"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents`` whose own text is not toxic, with all their columns."""
    return _scored(documents.select(F.struct("*").alias("key")), model).filter(F.col("score") < TOXIC_FROM).select("key.*")
