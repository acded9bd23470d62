"""SentencePiece encoding and decoding as a max-plus scan over boundary states.

A byte-pair model has exactly one valid segmentation of a text: the one in which every two neighbours are
the pieces that merging them alone would give. With weight 0 for such a pair and minus infinity for any
other, encoding is a best-path search, and it can be cut anywhere. A chunk of text is a matrix from the
pieces that may cross its left border to those that may cross its right one. The matrices of all chunks are
independent; combining them from left to right settles which piece crosses each border, and every chunk then
finds its own pieces from there.

No piece ever spans two characters that stand side by side in no piece of the vocabulary, so texts are first
cut there. Those parts repeat throughout a corpus and are encoded once per worker.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.llm.textarrays import found_in, runs, span_hashes, text_slices

CHUNK = 256
MAX_REMEMBERED = 2_000_000

SPACE = "\u2581"
#: Characters with a place of their own in the table of pairs.
COMMON = 1024

Span = tuple[int, int]


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback, ready for scans."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        m = self.processor
        plain = [i for i in range(m.vocab_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.ids = {m.id_to_piece(i): i for i in plain}
        self.score = {m.id_to_piece(i): m.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids), default=1)
        pairs = {(ord(p[k]) << 21) | ord(p[k + 1]) for p in self.ids for k in range(len(p) - 1)}
        self.inner_pairs = np.array(sorted(pairs), np.uint64)
        # The same as a table for the characters of most texts, whose look-up costs less than a search.
        self.common = np.full(0x110000, COMMON - 1, np.uint16)
        self.common[:COMMON - 2] = np.arange(COMMON - 2)
        self.common[ord(SPACE)] = COMMON - 2
        pairs = np.array([(self.common[p >> 21], self.common[p & 0x1FFFFF]) for p in pairs], np.int64).reshape(-1, 2)
        self.common_pairs = np.zeros((COMMON, COMMON), bool)
        self.common_pairs[pairs[:, 0], pairs[:, 1]] = True
        self.fits: dict[tuple[str, str], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.flat = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def merged(self, text: str) -> list[str]:
        """Merge a short string pair by pair, the best-scored pair first and the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def weight(self, left: str, right: str) -> bool:
        """Whether two pieces may stand side by side; an empty ``left`` is the begin of the text."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > MAX_REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def reached(self, text: str, state: Span, stop: int) -> dict[int, str]:
        """The last piece of the one valid path to each position before or at ``stop``, from a crossing piece."""
        first = state[1]
        last = {first: text[slice(*state)]}
        score, fits, longest = self.score, self.fits, self.longest
        for end in range(first + 1, stop + 1):
            for begin in range(max(first, end - longest), end):
                piece = text[begin:end]
                if (piece in score or end - begin == 1) and begin in last:
                    left = last[begin]
                    fit = fits.get((left, piece))
                    if self.weight(left, piece) if fit is None else fit:
                        last[end] = piece
                        break
        return last

    def crossing(self, text: str, border: int) -> list[Span]:
        """All pieces that may cover the character before ``border``; at the end of the text they end there."""
        if border == 0:
            return [(0, 0)]
        last = border == len(text)
        return [(a, b) for a in range(max(0, border - self.longest), border)
                for b in range(border, border + 1 if last else min(len(text), a + self.longest) + 1)
                if b - a == 1 or text[a:b] in self.score]

    def scan(self, text: str) -> list[str]:
        """The pieces of a text, chunk by chunk."""
        if len(text) <= CHUNK:  # one chunk: its only states are the begin and the end of the text
            last, out, at = self.reached(text, (0, 0), len(text)), [], len(text)
            while at:
                out.append(last[at])
                at -= len(last[at])
            return out[::-1]
        borders = [*range(0, max(1, len(text) - CHUNK // 2), CHUNK), len(text)]
        states = [self.crossing(text, b) for b in borders]
        paths, matrices = [], []
        for k in range(len(borders) - 1):
            own = [self.reached(text, s, borders[k + 1] - 1) for s in states[k]]
            paths.append(own)
            matrices.append(np.array([[a in path and a >= s[1] and self.weight(path[a], text[a:b]) for a, b in states[k + 1]]
                                      for s, path in zip(states[k], own, strict=True)]).reshape(len(own), -1))
        possible = [np.ones(1, bool)]
        for matrix in matrices:
            possible.append((possible[-1][:, None] & matrix).any(axis=0))
        out, state = [], int(np.argmax(possible[-1]))
        for k in reversed(range(len(matrices))):
            a, b = states[k + 1][state]
            out.append(text[a:b])
            state = int(np.argmax(possible[k] & matrices[k][:, state]))
            first = states[k][state][1]
            while a > first:
                piece = paths[k][state][a]
                out.append(piece)
                a -= len(piece)
        return out[::-1]

    def piece_ids(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character outside the vocabulary becomes its bytes."""
        out = []
        for piece in pieces:
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.processor.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the borders between them."""
        normal = self.processor.normalize(texts) if texts else []
        piece = next(text_slices(pa.array(normal, pa.string()), max(1, sum(map(len, normal)))), None)
        if piece is None or not len(piece.codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        codes, short = piece.codes, self.common[piece.codes]
        cut = np.zeros(len(codes), bool)
        cut[1:] = ~self.common_pairs[short[:-1], short[1:]]
        rare = np.flatnonzero((short[:-1] == COMMON - 1) | (short[1:] == COMMON - 1))
        wide = (codes[rare].astype(np.uint64) << np.uint64(21)) | codes[rare + 1]
        cut[rare + 1] = ~found_in(wide, self.inner_pairs)[1]
        parts = runs(np.ones(len(codes), bool), piece.offsets, cut)
        distinct, example, which = np.unique(span_hashes(piece.codes, parts.start, parts.end), return_index=True, return_inverse=True)
        new = ~found_in(distinct, self.keys)[1]
        if len(self.keys) + new.sum() > MAX_REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            at = example[new]
            found = [self.piece_ids(self.scan(piece.codes[a:b].tobytes().decode("utf-32-le", "replace")))
                     for a, b in zip(parts.start[at].tolist(), parts.end[at].tolist(), strict=True)]
            count = np.fromiter(map(len, found), np.int64, len(found))
            order = np.argsort(keys := np.concatenate([self.keys, distinct[new]]))
            self.first = np.concatenate([self.first, len(self.flat) + np.cumsum(count) - count])[order]
            self.count = np.concatenate([self.count, count])[order]
            self.keys, self.flat = keys[order], np.concatenate([self.flat, np.fromiter((i for f in found for i in f), np.uint32)])
        place = found_in(distinct, self.keys)[0][which]
        count = self.count[place]
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        borders = np.concatenate([[0], np.cumsum(np.bincount(parts.doc, count, len(piece)).astype(np.int64))])
        return self.flat[np.repeat(self.first[place], count) + step], borders


@cache
def piece_model(path: str) -> PieceModel:
    """The model of this worker process for a model file."""
    return PieceModel(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the piece ids of every whole text as ``ids``; null and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                texts = [x or "" for x in batch.column(1).slice(piece.first, len(piece)).to_pylist()]
                ids, borders = piece_model(model).encode(texts)
                yield pa.record_batch([batch.column(0).slice(piece.first, len(piece)), pa.ListArray.from_arrays(
                    pa.array(borders.astype(np.int32)), pa.array(ids.astype(np.int32)))], names=["doc_id", "ids"])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the ``text`` that the piece ids in ``ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                ids = [x or [] for x in batch.column(1).slice(low, 256).to_pylist()]
                yield pa.record_batch([batch.column(0).slice(low, 256), pa.array(piece_model(model).processor.decode(ids), pa.string())],
                                      names=["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoding_digests(documents: DataFrame, model: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id``, ``n_pieces``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and
    ``restored`` (whether decoding gives the text back).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                texts = [x or "" for x in batch.column(1).slice(piece.first, len(piece)).to_pylist()]
                ids, borders = piece_model(model).encode(texts)
                raw, at = ids.astype("<u4"), borders.tolist()
                own = [raw[a:b] for a, b in zip(at, at[1:], strict=False)]
                back = piece_model(model).processor.decode([x.tolist() for x in own])
                yield pa.record_batch([batch.column(0).slice(piece.first, len(piece)), pa.array(np.diff(borders)),
                                       pa.array([zlib.crc32(x) for x in own], pa.int64()),
                                       pa.array([a == b for a, b in zip(texts, back, strict=True)])],
                                      names=["doc_id", "n_pieces", "ids_crc32", "restored"])
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_pieces long, ids_crc32 long, restored boolean"))
