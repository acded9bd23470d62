"""Language identification with character language models and interpolated Kneser-Ney smoothing.

For every language, a model of four-character sequences gives each character a probability from the three
before it. Sequences that were never seen fall back to shorter ones, weighted by how many different
characters a context allows. A text belongs to the language whose model needs the fewest bits per
character. Models are sorted arrays of packed sequences, so a lookup is a binary search. They keep every
sequence, however rare, and lie in the shared folder in parts that a worker loads as it needs them.
"""

from __future__ import annotations

import uuid
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubscope.llm.stored import new_folder, stored
from hubscope.llm.textarrays import TextSlice, found_in, letter_table, text_slices

ORDER = 4
#: Values in one file of a model, on average.
PART_VALUES = 2_000_000
#: Bytes of a model that a worker holds in memory; it reads other parts again when it needs them.
MAX_HELD_BYTES = 256 << 20
#: Distinct sequences that a task gathers before it passes them on.
MAX_GATHERED = 2_000_000
#: A text is doubtful if it needs more bits per character than this many standard deviations above the
#: mean of training texts of its language.
DOUBT_DEVIATIONS = 4.0
UNKNOWN = "und"
#: Characters of a text that count as independent evidence for the confidence.
EVIDENCE = 25.0

_U = np.uint64


def letter_sequences(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and packed four-character sequences, one for each letter and each end of a word.

    Letters are in lower case; everything between two words counts as one space, and so do the borders of
    a text. Each character takes 16 bits, the last one the lowest.
    """
    folded = letter_table()[piece.codes]
    folded = np.where(folded > 0xFFFF, (folded & 0xFFFF) | 0x8000, folded).astype(np.uint64)
    letter = folded > 0
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    borders = piece.offsets[:-1][piece.offsets[:-1] < len(keep)]
    keep[borders] = letter[borders]
    at = np.flatnonzero(keep)
    doc = np.searchsorted(piece.offsets, at, side="right") - 1
    chars = np.where(letter[at], folded[at], _U(0x20))
    packed = chars.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(chars), 0x20, np.uint64)
        earlier[back:] = np.where(doc[back:] == doc[:-back], chars[:-back], _U(0x20))
        packed |= earlier << _U(16 * back)
    return doc, packed


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (language, sequence), summed over the texts of a task as far as memory allows."""
    names: list[str] = []
    keys, counts, waiting = [], [], 0

    def summed():
        both = pd.DataFrame({"lang": np.concatenate([k[0] for k in keys]), "gram": np.concatenate([k[1] for k in keys]),
                             "n": np.concatenate(counts)}).groupby(["lang", "gram"], sort=False)["n"].sum().reset_index()
        return both

    def batch_of(both):
        return pa.record_batch([pa.array(np.array(names, object)[both["lang"]], pa.string()), pa.array(both["gram"].to_numpy()),
                                pa.array(both["n"].to_numpy())], names=["lang", "gram", "n"])

    for batch in batches:
        langs = batch.column(0).to_pylist()
        for piece in text_slices(batch.column(1)):
            doc, packed = letter_sequences(piece)
            own = langs[piece.first:piece.first + len(piece)]
            names += [x for x in dict.fromkeys(own) if x not in names]
            code = np.array([names.index(x) for x in own])[doc]
            for lang in np.unique(code):
                gram, n = np.unique(packed[code == lang], return_counts=True)
                keys.append((np.full(len(gram), lang), gram.view(np.int64)))
                counts.append(n)
                waiting += len(gram)
            if waiting > MAX_GATHERED:
                both = summed()
                if len(both) > MAX_GATHERED // 2:
                    yield batch_of(both)
                    keys, counts, waiting = [], [], 0
                else:
                    keys, counts, waiting = [(both["lang"].to_numpy(), both["gram"].to_numpy())], [both["n"].to_numpy()], len(both)
    if keys:
        yield batch_of(summed())


@dataclass(frozen=True)
class ModelPart:
    """A file of sorted sequences, each with a value per language; ``first`` is the smallest of them."""

    first: int
    path: str
    rows: int


_held: OrderedDict[str, tuple[np.ndarray, np.ndarray]] = OrderedDict()


def _loaded(part: ModelPart) -> tuple[np.ndarray, np.ndarray]:
    """Sequences and values of a part; a worker remembers those it used last."""
    if part.path not in _held:
        store, path = fs.FileSystem.from_uri(part.path)
        with store.open_input_stream(path) as source:
            data = source.read()
        _held[part.path] = np.frombuffer(data, np.int64, part.rows), np.frombuffer(data, float, offset=8 * part.rows).reshape(part.rows, -1)
        while len(_held) > 1 and sum(x.nbytes + y.nbytes for x, y in _held.values()) > MAX_HELD_BYTES:
            _held.popitem(last=False)
    _held.move_to_end(part.path)
    return _held[part.path]


@dataclass
class LanguageModel:
    """``direct[k]`` and ``fallback[k]``: the parts, in order, that hold the sequences of k + 1 characters or their contexts."""

    languages: list[str]
    direct: list[list[ModelPart]]
    fallback: list[list[ModelPart]]
    limit: np.ndarray

    def _values(self, parts: list[ModelPart], keys: np.ndarray, missing: float) -> np.ndarray:
        out = np.full((len(keys), len(self.languages)), missing)
        keys = keys.view(np.int64)
        holder = np.searchsorted(np.array([p.first for p in parts[1:]], np.int64), keys, side="right")
        for i in np.unique(holder) if parts else ():
            rows = np.flatnonzero(holder == i)
            known_keys, values = _loaded(parts[i])
            at, known = found_in(keys[rows], known_keys)
            out[rows[known]] = values[at[known]]
        return out

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last character of each sequence."""
        chance = np.full((len(packed), len(self.languages)), 1.0 / 0x10000)
        for k in range(ORDER):
            gram = packed if k + 1 == ORDER else packed & _U((1 << 16 * (k + 1)) - 1)
            chance *= self._values(self.fallback[k], gram >> _U(16), 1.0)
            chance += self._values(self.direct[k], gram, 0.0)
        return -np.log2(chance)

    def text_bits(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Characters of each text, and the mean bits per character for each language."""
        doc, packed = letter_sequences(piece)
        distinct, which = np.unique(packed, return_inverse=True)
        bits = self.bits(distinct)
        size = np.bincount(doc, minlength=len(piece))
        total = np.stack([np.bincount(doc, bits[which, i], len(piece)) for i in range(len(self.languages))], axis=1)
        return size, total / np.maximum(size, 1)[:, None]


def _smoothed(counts: DataFrame) -> DataFrame:
    """Values of all sequences and contexts: table ``2 * k`` is ``direct[k]`` of the model, the next one ``fallback[k]``."""
    tables = []
    for k in reversed(range(ORDER)):
        rates = (counts.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
                 .selectExpr("lang", "greatest(0.1D, least(0.9D, once / greatest(once + 2 * twice, 1))) AS discount"))
        seen = counts.withColumn("context", F.shiftrightunsigned("gram", 16)).join(F.broadcast(rates), "lang")
        total = F.sum("n").over(Window.partitionBy("lang", "context"))
        tables.append(seen.select(F.lit(2 * k).alias("part_of"), "lang", "gram", ((F.col("n") - F.col("discount")) / total).alias("value")))
        tables.append(seen.groupBy("lang", "context").agg((F.first("discount") * F.count("*") / F.sum("n")).alias("value"))
                      .select(F.lit(2 * k + 1).alias("part_of"), "lang", F.col("context").alias("gram"), "value"))
        if k:
            # A shorter sequence counts by the different characters that come before it.
            counts = stored(counts.groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 16 * k) - 1)).alias("gram"))
                            .agg(F.count("*").alias("n")), "sequences")
    return reduce(DataFrame.unionByName, tables)


def _parts_written(folder: str, languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not sum(map(len, rows)):
            return
        rows = pa.Table.from_batches(rows)
        part_of, gram, value = (rows.column(x).to_numpy() for x in ("part_of", "gram", "value"))
        lang = pc.index_in(rows.column("lang"), pa.array(languages)).to_numpy()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for table in np.unique(part_of):
            own = part_of == table
            keys, at = np.unique(gram[own], return_inverse=True)
            values = np.full((len(keys), len(languages)), float(table % 2))
            values[at, lang[own]] = value[own]
            name = uuid.uuid4().hex
            with store.open_output_stream(f"{root}/{name}") as sink:
                sink.write(keys.tobytes())
                sink.write(values.tobytes())
            yield pa.record_batch([pa.array([table], pa.int32()), pa.array(keys[:1]), pa.array([name]), pa.array([len(keys)], pa.int64())],
                                  names=["part_of", "first", "name", "rows"])
    return run


def learn_languages(texts: DataFrame, *, part_values: int = PART_VALUES) -> LanguageModel:
    """Count the sequences of all ``texts`` (``lang``, ``text``; rows without either are left out) and smooth them.

    The model keeps every sequence, in files of about ``part_values`` values below the shared folder.
    """
    known = texts.select("lang", "text").filter("lang is not null and text is not null")
    counts = stored(known.mapInArrow(_gathered, "lang string, gram long, n long").groupBy("lang", "gram")
                    .agg(F.sum("n").alias("n")), "sequences")
    languages = sorted(row["lang"] for row in counts.select("lang").distinct().collect())
    index = {x: i for i, x in enumerate(languages)}
    model = LanguageModel(languages, [[] for _ in range(ORDER)], [[] for _ in range(ORDER)], np.full(len(languages), np.inf))
    if languages:
        values, folder = stored(_smoothed(counts), "smoothed"), new_folder(texts.sparkSession, "language-model")
        parts = values.repartitionByRange(-(-values.count() * (len(languages) + 1) // part_values), "part_of", "gram").mapInArrow(
            _parts_written(folder, languages), "part_of int, first long, name string, rows long")
        for row in sorted(parts.collect()):
            (model.fallback if row["part_of"] % 2 else model.direct)[row["part_of"] // 2].append(
                ModelPart(row["first"], f"{folder}/{row['name']}", row["rows"]))
        spread = known.mapInArrow(_spread(model), "lang string, bits double").groupBy("lang").agg(
            F.avg("bits").alias("mean"), F.stddev_pop("bits").alias("deviation")).collect()
        for row in spread:
            if row["lang"] in index and row["mean"] is not None:
                model.limit[index[row["lang"]]] = row["mean"] + DOUBT_DEVIATIONS * max(row["deviation"], 0.05)
    return model


def _spread(model: LanguageModel):
    """Bits per character of all training texts under the model of their own language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                size, bits = model.text_bits(piece)
                langs = batch.column(0).slice(piece.first, len(piece))
                own = np.array([model.languages.index(x) if x in model.languages else -1 for x in langs.to_pylist()])
                good = (size > 0) & (own >= 0)
                yield pa.record_batch([langs.filter(pa.array(good)), pa.array(bits[np.flatnonzero(good), own[good]])],
                                      names=["lang", "bits"])
    return run


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text of ``documents`` (``doc_id``, ``text``; more is ignored).

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1, the confidence) and ``doubtful`` (true if the text
    fits its language worse than training texts do). A null text, a text without letters and every text of
    a model without languages are ``und`` with a score of 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                ids = batch.column(0).slice(piece.first, len(piece))
                if not model.languages:
                    none = len(piece)
                    yield pa.record_batch([ids, pa.array([UNKNOWN] * none), pa.array([0.0] * none), pa.array([True] * none)],
                                          names=["doc_id", "lang_pred", "score", "doubtful"])
                    continue
                size, bits = model.text_bits(piece)
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(best)), best]
                evidence = np.minimum(size, EVIDENCE)[:, None]
                score = np.where(size > 0, 1 / np.exp2(-(bits - least[:, None]) * evidence).sum(axis=1), 0.0)
                names = np.where(size > 0, np.array(model.languages, object)[best], UNKNOWN)
                yield pa.record_batch([ids, pa.array(names, pa.string()), pa.array(score),
                                       pa.array((size == 0) | (least > model.limit[best]))],
                                      names=["doc_id", "lang_pred", "score", "doubtful"])
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double, doubtful boolean"))
