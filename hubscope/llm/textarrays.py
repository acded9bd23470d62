"""Whole-batch text kernels: texts as one array of code points, tokens as arrays of positions and hashes.

Several corpus operators need the words of every document. Splitting each text into Python strings
costs far more than the work done on them, so these helpers handle all texts of an Arrow batch at
once and keep only numbers: a token is its document, its start, its end and a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

#: Texts are handled in slices of about this many characters, which bounds the memory of a task.
SLICE_CHARS = 1 << 20

_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(_SEGMENT + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CHAR_HASH = mix(np.arange(1, 0x110001, dtype=np.uint64) * _U(_BASE))
_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64))


@dataclass
class TextSlice:
    """Consecutive texts of a batch: ``codes[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    codes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Tokens:
    """Tokens in text order: document number within the slice, start and end position in ``codes``."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_slices(texts: pa.Array | pa.ChunkedArray, slice_chars: int = SLICE_CHARS) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole texts; a null counts as empty, a giant text stands alone."""
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    begin = 0
    while begin < len(texts):
        sums = np.cumsum(lengths[begin:begin + 65536])
        end = begin + max(1, int(np.searchsorted(sums, slice_chars, side="right")))
        # Only the texts of this slice become Python strings.
        strings = (x or "" for x in texts.slice(begin, end - begin).to_pylist())
        codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        yield TextSlice(begin, codes, np.concatenate([[0], sums[:end - begin]]))
        begin = end


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch of ``key`` and ``text``. Where ``key`` is a whole row, its own text is used, so that none is sent twice."""
    return batch.column("text") if "text" in batch.schema.names else batch.column("key").field("text")


def runs(inside: np.ndarray, offsets: np.ndarray, cut: np.ndarray | None = None) -> Tokens:
    """Maximal runs of characters marked ``inside`` that cross no text border; ``cut`` marks further run starts."""
    if not len(inside):
        none = np.zeros(0, dtype=np.int64)
        return Tokens(none, none, none)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    if cut is not None:
        starts |= cut & inside
    borders = offsets[:-1][offsets[:-1] < len(inside)]
    starts[borders] |= inside[borders]
    start = np.flatnonzero(starts)
    stops = ~inside | starts
    stops[borders] = True
    stop = np.append(np.flatnonzero(stops), len(inside))
    end = stop[np.searchsorted(stop, start, side="right")] if len(start) else start
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Tokens(doc, start, end)


def words(piece: TextSlice) -> Tokens:
    """Words: maximal runs of characters other than the ASCII white space of ``WORD_SPACES``."""
    codes = piece.codes
    return runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)), piece.offsets)


def fold_ascii(codes: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other character as it is."""
    return np.where((codes >= 0x41) & (codes <= 0x5A), codes + np.uint32(32), codes)


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings ``codes[start:end]``, equal for equal strings wherever they stand.

    A polynomial hash from running sums: the sum over a span, divided by the power at its start. The
    sums are kept only at span borders, so memory beyond the codes is bounded by the segment size.
    """
    at_start, at_end = np.zeros(len(start), np.uint64), np.zeros(len(end), np.uint64)
    inverse = np.zeros(len(start), np.uint64)
    total, scale, unscale = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    by_end = np.argsort(end, kind="stable") if len(end) and np.any(np.diff(end) < 0) else None
    by_start = np.argsort(start, kind="stable") if len(start) and np.any(np.diff(start) < 0) else None
    sorted_end = end if by_end is None else end[by_end]
    sorted_start = start if by_start is None else start[by_start]
    for low in range(0, len(codes) + 1, _SEGMENT):
        part = codes[low:low + _SEGMENT]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_CHAR_HASH[part] * _POWERS[:len(part)], out=sums[1:])
        sums = sums * scale + total
        for borders, order, into in ((sorted_start, by_start, at_start), (sorted_end, by_end, at_end)):
            a, b = np.searchsorted(borders, [low, low + _SEGMENT])
            where = slice(a, b) if order is None else order[a:b]
            into[where] = sums[borders[a:b] - low]
            if into is at_start:
                inverse[where] = _INVERSES[borders[a:b] - low] * unscale
        total = sums[-1:]
        scale, unscale = scale * _POWERS[_SEGMENT], unscale * _INVERSES[_SEGMENT]
    return mix((at_end - at_start) * inverse + (end - start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive token hashes; shorter input gives none."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _U(_BASE) + hashes[k:k + count]
    return mix(total)


def first_of_each(doc: np.ndarray, count: int) -> np.ndarray:
    """Borders of each document's tokens in token arrays: document ``i`` owns ``[out[i], out[i + 1])``."""
    return np.searchsorted(doc, np.arange(count + 1))


@cache
def letter_table() -> np.ndarray:
    """Lower-case form of every code point that is a letter, and 0 for all other code points."""
    out = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            out[code] = ord(lower) if len(lower) == 1 else code
    return out


def letter_words(piece: TextSlice) -> tuple[np.ndarray, Tokens]:
    """The codes with letters in lower case and all else 0, and the maximal runs of letters in them."""
    folded = letter_table()[piece.codes]
    return folded, runs(folded > 0, piece.offsets)


def found_in(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each key in a sorted array, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys
