"""Token ids as Arrow files of equal-length sequences.

The ids of all documents, in the order of their ids, form one long row that is cut into sequences of equal
length. Every task writes its stretch of documents as one Arrow file: fixed-size lists of ids and of mask
bits, so that a trainer maps the file into memory and reads any sequence without copying or decoding. A
second small file beside it says where each document begins. The last sequence of a file is filled up, and
its mask tells ids from filling.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.llm.textarrays import text_slices
from hubscope.llm.tokenize import encoder

SEQUENCE = 2048
END_ID = 1
#: Sequences of one record batch.
BATCH_SEQUENCES = 256


class _SequenceWriter:
    """Writes ids to an Arrow file as full sequences and keeps the rest until more come."""

    def __init__(self, store: fs.FileSystem, path: str, sequence: int, kind: np.dtype):
        self.sequence, self.kind, self.total = sequence, kind, 0
        self.rest = [np.zeros(0, kind)]
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), sequence)), ("mask", pa.list_(pa.bool_(), sequence))])
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.file.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(ids), self.sequence),
                                               pa.FixedSizeListArray.from_arrays(pa.array(mask), self.sequence)], schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.rest.append(ids.astype(self.kind))
        self.total += len(ids)
        chunk = self.sequence * BATCH_SEQUENCES
        if sum(map(len, self.rest)) >= chunk:
            ids = np.concatenate(self.rest)
            for at in range(0, len(ids) - chunk + 1, chunk):
                self._write(ids[at:at + chunk], chunk)
            self.rest = [ids[len(ids) - len(ids) % chunk:]]

    def close(self) -> None:
        ids = np.concatenate(self.rest)
        if len(ids):
            full = np.zeros(-(-len(ids) // self.sequence) * self.sequence, self.kind)
            full[:len(ids)] = ids
            self._write(full, len(ids))
        self.file.close()
        self.sink.close()


def _written(folder: str, tokenizer: str, sequence: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, index = TaskContext.get().partitionId(), None, None
        store, root = fs.FileSystem.from_uri(folder)
        attempt = uuid.uuid4().hex
        draft, name = f"{root}/draft-{attempt}", f"{root}/part-{part:06d}"
        places = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                if writer is None:
                    code = encoder(tokenizer)
                    kind = np.dtype(np.uint16 if max(len(code.closes_word) - 1, end_id) < 1 << 16 else np.uint32)
                    store.create_dir(root, recursive=True)
                    writer = _SequenceWriter(store, f"{draft}.ids", sequence, kind)
                    sink = store.open_output_stream(f"{draft}.documents")
                    index = pa.ipc.new_file(sink, places)
                ids, borders = encoder(tokenizer).encode(piece, end_id)
                index.write_batch(pa.record_batch([batch.column(0).slice(piece.first, len(piece)),
                                                   pa.array(writer.total + borders[:-1]), pa.array(np.diff(borders))], schema=places))
                writer.add(ids)
        if writer is not None:
            writer.close()
            index.close()
            sink.close()
            # Only finished files get their names, so a task that is lost or runs twice leaves no half file.
            store.move(f"{draft}.ids", f"{name}.ids.arrow")
            store.move(f"{draft}.documents", f"{name}.documents.arrow")
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([writer.total], pa.int64())], names=["part", "tokens"])
    return run


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, *, sequence: int = SEQUENCE,
                      end_id: int = END_ID) -> list[tuple[int, int]]:
    """Encode ``documents`` (``doc_id``, ``text``) and write them to ``folder`` by ascending ``doc_id``.

    Each document is its ids and then ``end_id``; a null or empty text is that id alone. Rows that repeat an
    id follow each other by their text. Returns the files as (number, ids in it), the one thing a reader
    needs besides the folder. The folder is an address that every task can write to.
    """
    parts = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
             .sortWithinPartitions("doc_id", "text")
             .mapInArrow(_written(folder, tokenizer, sequence, end_id), "part int, tokens long").collect())
    return sorted((r["part"], r["tokens"]) for r in parts)


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                name = f"{root}/part-{part:06d}"
                with store.open_input_file(f"{name}.documents.arrow") as source:
                    places = pa.ipc.open_file(source).read_all()
                start, size = (places.column(k).to_numpy() for k in ("start", "n_tokens"))
                checks = np.zeros(len(start), np.int64)
                with store.open_input_file(f"{name}.ids.arrow") as source:
                    file, low = pa.ipc.open_file(source), 0
                    for k in range(file.num_record_batches):
                        ids = file.get_batch(k).column(0).flatten().to_numpy().astype("<u4")
                        high = low + len(ids)
                        first = int(np.searchsorted(start + size, low, side="right"))
                        for i in range(first, int(np.searchsorted(start, high))):
                            own = ids[max(start[i] - low, 0):min(start[i] + size[i], high) - low]
                            checks[i] = zlib.crc32(own, int(checks[i]))
                        low = high
                yield pa.record_batch([places.column("doc_id").combine_chunks(), pa.array(start + before), pa.array(size),
                                       pa.array(checks)], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_files(spark: SparkSession, folder: str, parts: list[tuple[int, int]]) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    rows, before = [], 0
    for part, tokens in parts:
        rows.append((part, before))
        before += tokens
    return (spark.createDataFrame(rows, "part int, before long").repartition(max(1, len(rows)))
            .mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))
