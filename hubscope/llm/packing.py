"""Packing of tokenized documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed from the longest to the shortest, each into the open window with
the least room that still holds it, which a segment tree over the remaining room finds in a few steps.
Documents longer than a window are first cut into full windows and a rest.

Documents are dealt out to groups by a hash of their content, and each group packs its own windows. A
group is small enough for one task and large enough to leave hardly any padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.llm.stored import stored
from hubscope.llm.textarrays import text_slices
from hubscope.llm.tokenize import encoder

WINDOW = 4096
END_ID = 2
#: Pieces that one task packs, on average.
GROUP_PIECES = 10_000


class OpenWindows:
    """Windows by their remaining room, with the tightest fit found through a segment tree."""

    def __init__(self, window: int):
        self.leaves = 1 << (window + 1).bit_length()
        self.any = bytearray(2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, number: int, room: int) -> None:
        self.at[room].append(number)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, and that room."""
        node = length + self.leaves
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        number = self.at[room].pop()
        if not self.at[room]:
            self.any[node] = 0
            node >>= 1
            while node and not (self.any[2 * node] or self.any[2 * node + 1]):
                self.any[node] = 0
                node >>= 1
        return number, room


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window number and offset for each piece, given from the longest to the shortest, and the window count."""
    free, count = OpenWindows(window), 0
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = free.take(length)
        if found is None:
            found, count = (count, window), count + 1
        number[i], offset[i] = found[0], window - found[1]
        if found[1] > length:
            free.put(found[0], found[1] - length)
    return number, offset, count


def _cut(tokenizer: str, window: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                ids, borders = encoder(tokenizer).encode(piece, end_id)
                total = np.diff(borders)
                parts = -(-total // window)
                doc = np.repeat(np.arange(len(piece)), parts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
                length = np.minimum(window, total[doc] - start)
                begin = (borders[doc] + start).tolist()
                raw = ids.astype("<u4")
                checks = [zlib.crc32(raw[a:a + n]) for a, n in zip(begin, length.tolist(), strict=True)]
                yield pa.record_batch([
                    batch.column(0).slice(piece.first, len(piece)).take(pa.array(doc)), pa.array(start), pa.array(length),
                    pa.array(checks, pa.int64()), pa.array(total[doc])],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _packed(window: int):
    def run(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group = keys[0].as_py()
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"),
                               ("ids_crc32", "ascending")])
        number, offset, _ = best_fit(table.column("length").to_numpy(), window)
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array((group << 32) + number)) \
            .append_column("offset", pa.array(offset))
    return run


def pack_documents(documents: DataFrame, tokenizer: str, *, window: int = WINDOW, end_id: int = END_ID,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every token of ``documents`` (``doc_id``, ``text``; more is ignored) in a sequence.

    A document is its token ids and then ``end_id``; a null or empty text is that id alone. Returns one row
    per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Pieces fill a sequence from 0
    without gaps. Full windows are sequences of their own; only rests need packing. Repeated rows are
    packed as often as they occur.
    """
    pieces = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut(tokenizer, window, end_id),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    full, rests = pieces.filter(F.col("length") == window), pieces.filter(F.col("length") < window)
    groups = max(1, -(-rests.count() // group_pieces))
    packed = (rests.withColumn("group", F.pmod(F.xxhash64("doc_id", "ids_crc32", "start"), F.lit(groups)))
              .groupBy("group").applyInArrow(
                  _packed(window), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                   "sequence_id long, offset long"))
    # A full window needs no partner: it is numbered where it lies, beyond the numbers of all groups.
    return packed.unionByName(full.withColumn("sequence_id", F.lit(groups << 32) + F.monotonically_increasing_id())
                              .withColumn("offset", F.lit(0).cast("long")))


def pack_texts(documents: DataFrame, tokenizer: str, *, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``token_ids`` and the number of ``tokens`` before padding.

    A sequence is padded with ``end_id`` to the window length, unless its number of tokens is a power of
    two, which trainers take as it is.
    """
    places = pack_documents(documents, tokenizer, window=window, end_id=end_id)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                found, borders = encoder(tokenizer).encode(piece, end_id)
                for i in range(len(piece)):
                    own = found[borders[i]:borders[i + 1]]
                    starts = range(0, len(own), window)
                    yield pa.record_batch([
                        pa.array([batch.column(0)[piece.first + i].as_py()] * len(starts), pa.int64()),
                        pa.array(list(starts), pa.int64()),
                        pa.array([zlib.crc32(own[a:a + window].astype("<u4")) for a in starts], pa.int64()),
                        pa.array([own[a:a + window].astype(np.int32) for a in starts], pa.list_(pa.int32()))],
                        names=["doc_id", "start", "ids_crc32", "ids"])

    parts = (documents.select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(ids, "doc_id long, start long, ids_crc32 long, ids array<int>")
             .dropDuplicates(["doc_id", "start", "ids_crc32"]))
    filled = (places.join(parts, ["doc_id", "start", "ids_crc32"]).groupBy("sequence_id")
              .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"]))
                   .alias("ids")).withColumn("tokens", F.size("ids")))
    exact = F.col("tokens").bitwiseAND(F.col("tokens") - 1) == 0
    return filled.select("sequence_id", "tokens", F.when(exact, F.col("ids")).otherwise(
        F.concat("ids", F.array_repeat(F.lit(end_id), F.lit(window) - F.col("tokens")))).alias("token_ids"))
