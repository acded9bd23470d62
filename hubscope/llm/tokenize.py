"""Token ids of whole texts, with every distinct piece of text encoded once per worker.

A byte-pair tokenizer first cuts a text into pieces (words, digits, punctuation) and then encodes each
piece alone. Corpora repeat their pieces endlessly, so texts are cut here at borders where the tokenizer
would cut as well, the tokenizer encodes the pieces it has not seen, and the ids of each text are
gathered from those of its pieces. The tokenizer's added tokens, such as ``<|endoftext|>``, are pieces of
their own wherever a text holds them.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hubscope.llm.textarrays import TextSlice, found_in, runs, span_hashes

#: Pieces that a worker remembers; it starts anew beyond them, which bounds its memory.
MAX_REMEMBERED = 2_000_000

#: Plain words that are encoded in one call of the tokenizer.
WORDS_A_CALL = 64

_LETTER, _DIGIT, _MARK, _SPACE, _UNSURE, _ADDED = range(1, 7)


@cache
def _kinds() -> np.ndarray:
    """Kinds of code points: ASCII ones and plain Latin letters by class, all others unsure.

    An unsure character may combine with its neighbours or be a space or a symbol, so no border is drawn
    beside it.
    """
    out = np.full(0x110000, _UNSURE, np.uint8)
    out[0x21:0x7F] = _MARK
    for low, high in ((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x12F), (0x134, 0x148)):
        out[low:high + 1] = _LETTER
    out[0x30:0x3A] = _DIGIT
    out[[0x20, 0x09, 0x0A, 0x0D]] = _SPACE
    return out


class PieceEncoder:
    """Encodes slices of texts with one tokenizer file and remembers the ids of pieces."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in added if t]
        size = self.tokenizer.get_vocab_size()
        self.closes_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum())), count

    def _encoded_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain words, many to a call: each of them ends with the only id that closes a word."""
        ids, _ = self._encoded([" ".join(texts[i:i + WORDS_A_CALL]) for i in range(0, len(texts), WORDS_A_CALL)])
        ends = np.flatnonzero(self.closes_word[ids]) + 1
        if len(ends) != len(texts):
            return self._encoded(texts)
        return ids, np.diff(ends, prepend=0)

    def _learn(self, keys: np.ndarray, texts: list[str], plain: np.ndarray) -> None:
        order = np.argsort(~plain, kind="stable")
        keys, texts, words = keys[order], [texts[i] for i in order.tolist()], int(plain.sum())
        word_ids, word_count = self._encoded_words(texts[:words])
        other_ids, other_count = self._encoded(texts[words:])
        ids, count = np.concatenate([word_ids, other_ids]), np.concatenate([word_count, other_count])
        first = len(self.ids) + np.cumsum(count) - count
        order = np.argsort(merged := np.concatenate([self.keys, keys]))
        self.keys = merged[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _added_tokens(self, piece: TextSlice) -> list[tuple[int, int]]:
        """Start and end of every added token in the texts; of those that overlap, the first and then the longest."""
        found = []
        for token in self.added:
            at = np.flatnonzero(piece.codes[:max(0, len(piece.codes) - len(token) + 1)] == token[0])
            for k in range(1, len(token)):
                at = at[piece.codes[at + k] == token[k]]
            text = np.searchsorted(piece.offsets, at, side="right")
            at = at[text == np.searchsorted(piece.offsets, at + len(token) - 1, side="right")]
            found += [(a, a + len(token)) for a in at.tolist()]
        out, last = [], 0
        for start, end in sorted(found, key=lambda x: (x[0], -x[1])):
            if start >= last:
                out.append((start, end))
                last = end
        return out

    def encode(self, piece: TextSlice, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each closed by ``end_id``, and the borders between them."""
        kind = _kinds()[piece.codes]
        added = self._added_tokens(piece)
        for start, end in added:
            kind[start:end] = _ADDED
        cut = np.zeros(len(kind) + 1, bool)
        # A single apostrophe stays with the letters after it, for endings such as 's.
        cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] != _UNSURE) & (kind[:-1] != _UNSURE)
        quote = np.flatnonzero((piece.codes[:-1] == 0x27) & (kind[1:] == _LETTER)) if len(kind) else np.zeros(0, np.int64)
        cut[quote + 1] = False
        cut[[x for borders in added for x in borders]] = True
        parts = runs(kind != _SPACE, piece.offsets, cut[:-1])
        # Capitals count as their small letters, as they do for the tokenizer.
        capital = (kind == _LETTER) & ((piece.codes <= 0x5A) | ((piece.codes >= 0xC0) & (piece.codes <= 0xDE)))
        codes = np.where(capital, piece.codes + np.uint32(32), piece.codes)
        hashes = span_hashes(codes, parts.start, parts.end)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~found_in(distinct, self.keys)[1]
        if new.any():
            if len(self.keys) + new.sum() > MAX_REMEMBERED:
                self._forget()
                new[:] = True
            at = example[new]
            start, end = parts.start[at], parts.end[at]
            others = np.concatenate([[0], np.cumsum(kind != _LETTER)])
            self._learn(distinct[new], [codes[a:b].tobytes().decode("utf-32-le", "replace")
                                        for a, b in zip(start.tolist(), end.tolist(), strict=True)],
                        others[end] == others[start])
        place = found_in(distinct, self.keys)[0][which]
        count = self.count[place]
        # Each text ends with one more id, placed after those of its pieces.
        before = np.cumsum(count) - count + parts.doc
        per_text = np.bincount(parts.doc, count, len(piece)).astype(np.int64) + 1
        borders = np.concatenate([[0], np.cumsum(per_text)])
        out = np.full(borders[-1], end_id, np.uint32)
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        out[np.repeat(before, count) + step] = self.ids[np.repeat(self.first[place], count) + step]
        return out, borders


@cache
def encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process for a tokenizer file."""
    return PieceEncoder(path)


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_lists(ids: np.ndarray, borders: np.ndarray) -> pa.Array:
    """Ids as one Arrow list per text."""
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids.astype(np.int32)))
