"""Which tokens of two tokenizers stand for the same bytes of a text, across a whole corpus.

A byte-level tokenizer (A) and a SentencePiece model (B) cut the same text at different places. Where both end a
token, a group ends: its A tokens and B tokens cover the same bytes. Models can be compared or distilled token by
token once it is known which ids usually share a group.

Both tokenizers always end a token before a space that follows other text. A text is therefore a sequence of parts
that are aligned on their own, and a corpus repeats its parts endlessly, so every worker aligns each part once.

A range of a long text may begin and end inside a part. It gives a fragment: the open text before its first border,
the groups closed inside, and the open text after its last border. Joining two fragments closes what their open ends
make together. That operation is associative, so the ranges of one long text are worked on by different tasks and
joined in a tree.

Every occurrence of an A token and a B token in one group is a link. How many documents link a pair of ids is counted
over the corpus, and every document is then described by the counts of its links.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hubscope.llm.stored import stored

#: Characters of a text that one task works on at a time; longer texts are dealt out in ranges.
RANGE_CHARS = 1 << 16
#: Fragments that are joined at once.
FAN_IN = 16
#: Characters of text whose documents share one table of pairs.
BLOCK_CHARS = 1 << 24
#: Parts that are encoded in one call of the tokenizers.
PARTS_A_CALL = 64
#: Distinct parts that a worker remembers; it starts anew beyond them, which bounds its memory.
MAX_REMEMBERED = 500_000

SPACE = "▁"
#: Stands for a part whose tokens do not give its bytes back.
UNMATCHED = "!"

SUMMARY = "block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
FRAGMENT = "row string, doc_id long, place long, prefix string, groups string, suffix string"


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Fragment(NamedTuple):
    """A range of a text: open text, closed groups, open text. ``groups`` is None while no border is known."""

    prefix: str
    groups: str | None
    suffix: str


class Aligner:
    """Aligns texts under two tokenizer files and remembers their parts.

    Groups are written as ``a1,a2|b1;a3|b2``: the ids of A, those of B, and a semicolon between groups.
    """

    def __init__(self, bytes_path: str, pieces_path: str):
        self.a = Tokenizer.from_file(bytes_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        of_char = _byte_of_char()
        vocabulary = self.a.get_vocab(False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(of_char[c] for c in token if c in of_char)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_length, self.b_length = (np.array([*map(len, x)], np.int64) for x in (self.a_bytes, self.b_bytes))
        self.written = [f"{i}{end}" for i in range(max(len(self.a_bytes), len(pieces))) for end in (",", "|", ";", "")]
        self.lone_space = self.b.piece_to_id(SPACE)
        # No border is drawn behind a character that some piece joins with a space after it.
        joined = {p[k - 1] for p in pieces for k in range(1, len(p)) if p[k] == SPACE and p[k - 1] != SPACE}
        self.border = re.compile(rf"(?s)(?<=[^\s{SPACE}{re.escape(''.join(sorted(joined)))}])(?= .)")
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory."""
        self.number: dict[str, int] = {}
        self.texts: list[str] = []
        self.pair_number: dict[int, int] = {}
        self.size, self.link = np.zeros((0, 4), np.int64), np.zeros(0, np.int32)
        self.link_first = np.zeros(0, np.int64)

    def _encoded(self, parts: list[str]) -> tuple[list[int], list[int]] | None:
        """Ids of parts that stand side by side in a text, or None if they do not give its bytes back."""
        text = "".join(parts)
        a = self.a.encode(text, add_special_tokens=False).ids
        b = self.b.encode(text[1:], num_threads=1) if text[1:] else [self.lone_space]
        raw = text.encode("utf-8", "surrogatepass")
        same = b"".join([self.a_bytes[i] for i in a]) == raw == b"".join([self.b_bytes[i] for i in b])
        return (a, b) if same else None

    def learn(self, parts: Iterable[str]) -> None:
        """Align parts that are not known yet; each begins with a space, which B adds by itself."""
        new = [p for p in dict.fromkeys(parts) if p not in self.number]
        # Parts that end in white space end a text, where A may cut them otherwise.
        inner, calls = [p for p in new if not p[-1].isspace()], [[p] for p in new if p[-1].isspace()]
        calls += [inner[i:i + PARTS_A_CALL] for i in range(0, len(inner), PARTS_A_CALL)]
        matched, unmatched, a_ids, b_ids = [], [], [], []
        while calls:
            own = calls.pop()
            found = self._encoded(own)
            if found:
                matched += own
                a_ids += found[0]
                b_ids += found[1]
            elif len(own) > 1:
                calls += [own[:len(own) // 2], own[len(own) // 2:]]
            else:
                unmatched += own
        a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        part_end = np.cumsum(np.fromiter((len(p.encode()) for p in matched), np.int64, len(matched)))
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group, part = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end), np.searchsorted(part_end, ends)
        # Each id is written with what follows it: a comma, or what ends its side, its group or its part.
        n_a, n_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)
        written = np.zeros(len(a) + len(b), np.int64)
        after = np.zeros(len(a), np.int64)
        after[last_a - 1] = 1
        written[np.arange(len(a)) + (last_b - n_b)[a_group]] = 4 * a + after
        after = np.zeros(len(b), np.int64)
        after[last_b - 1] = 2 + np.append(part[1:] != part[:-1], True)[:len(part)]
        written[np.arange(len(b)) + last_a[b_group]] = 4 * b + after
        borders = np.cumsum([0, *np.bincount(part, n_a + n_b, len(matched)).astype(np.int64).tolist()]).tolist()
        strings = [self.written[i] for i in written.tolist()]
        texts = ["".join(strings[i:j]) for i, j in zip(borders, borders[1:], strict=False)]
        self._remember(matched, texts, a, a_group, b, b_group, part)
        none = np.zeros(0, np.int64)
        self._remember(unmatched, [UNMATCHED] * len(unmatched), none, none, none, none, none)

    def learn_groups(self, groups: Iterable[str]) -> None:
        """Remember written groups under their own text."""
        new = [g for g in dict.fromkeys(groups) if g not in self.number]
        sides = [[[int(i) for i in side.split(",")] for side in g.split("|")] if g != UNMATCHED else [[], []] for g in new]
        flat = [(np.array([i for x in sides for i in x[k]], np.int64), np.repeat(np.arange(len(new)), [len(x[k]) for x in sides])) for k in (0, 1)]
        known = np.flatnonzero([g != UNMATCHED for g in new])
        place = np.zeros(len(new), np.int64)
        place[known] = np.arange(len(known))
        (a, a_group), (b, b_group) = flat
        self._remember(new, new, a, place[a_group], b, place[b_group], known)

    def _remember(self, names: list[str], texts: list[str], a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, part: np.ndarray) -> None:
        """Add parts: ids with the groups they are in, and the part of each group."""
        n_a, n_b = np.bincount(a_group, minlength=len(part)), np.bincount(b_group, minlength=len(part))
        n_links = n_a * n_b
        group = np.repeat(np.arange(len(part)), n_links)
        step = np.arange(len(group)) - np.repeat(np.cumsum(n_links) - n_links, n_links)
        pair = (a[(np.cumsum(n_a) - n_a)[group] + step // n_b[group]] << 32) | b[(np.cumsum(n_b) - n_b)[group] + step % n_b[group]]
        distinct, which = np.unique(pair, return_inverse=True)
        number = np.array([self.pair_number.setdefault(x, len(self.pair_number)) for x in distinct.tolist()], np.int32)
        size = np.column_stack([np.bincount(part, x, len(names)).astype(np.int64) for x in (n_a, n_b, np.ones(len(part)), n_links)])
        self.number.update(zip(names, range(len(self.texts), len(self.texts) + len(names)), strict=True))
        self.texts += texts
        self.link_first = np.concatenate([self.link_first, len(self.link) + np.cumsum(size[:, 3]) - size[:, 3]])
        self.size, self.link = np.concatenate([self.size, size]), np.concatenate([self.link, number[which]])

    def aligned(self, text: str) -> str:
        """The groups of a text that begins with a space and ends at a border; an empty one has none."""
        if not text:
            return ""
        parts = self.border.split(text)
        self.learn(parts)
        return ";".join(self.texts[self.number[p]] for p in parts)

    def fragment(self, text: str) -> Fragment:
        """What a range of a text says by itself."""
        first, *rest = self.border.split(text)
        if not rest:
            return Fragment(first, None, "")
        return Fragment(first, self.aligned("".join(rest[:-1])), rest[-1])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two ranges that stand side by side."""
        if left.groups is None:
            return Fragment(left.prefix + right.prefix, right.groups, right.suffix) if right.groups is not None else self.fragment(left.prefix + right.prefix)
        if right.groups is None:
            tail = self.fragment(left.suffix + right.prefix)
            if tail.groups is None:
                return Fragment(left.prefix, left.groups, tail.prefix)
            return Fragment(left.prefix, ";".join(filter(None, [left.groups, self.aligned(tail.prefix), tail.groups])), tail.suffix)
        return Fragment(left.prefix, ";".join(filter(None, [left.groups, self.aligned(left.suffix + right.prefix), right.groups])), right.suffix)

    def closed(self, whole: Fragment) -> str:
        """The groups of a whole text from its fragment."""
        return ";".join(filter(None, [self.aligned(whole.prefix), whole.groups, self.aligned(whole.suffix)]))

    def summary(self, entries: list[int]) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Counts of A tokens, B tokens, groups and links, the digest, and the distinct pairs with their counts."""
        at = np.array(entries, np.int64)
        if not len(at) or not self.size[at, 2].all():
            none = np.zeros(0, np.int32)
            return 0, 0, 0, 0, "", none, none
        count = self.size[at, 3]
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        pairs, times = np.unique(self.link[np.repeat(self.link_first[at], count) + step], return_counts=True)
        digest = hashlib.sha256(";".join([self.texts[i] for i in entries]).encode()).hexdigest()
        return (*self.size[at].sum(axis=0).tolist(), digest, pairs, times.astype(np.int32))


@cache
def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """The aligner of this worker process for two tokenizer files."""
    return Aligner(bytes_path, pieces_path)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    borders = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)]).astype(np.int32)))


def _summaries(paths: tuple[str, str], written: bool):
    """Summarise texts, or whole texts given as fragments (``written``).

    Documents come in blocks with one numbering of pairs. A row without ``groups_sha256`` closes each block: it tells how
    many documents hold each pair (``times``), and which ids the pairs are (``pairs``, an A id and a B id in turn).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block, chars = aligner(*paths), 0, 0
        holders = np.zeros(0, np.int64)

        def closing() -> pa.RecordBatch:
            held = np.flatnonzero(holders)
            ids = np.array(list(own.pair_number), np.int64)[held]
            row = [[name], [None], *[[0]] * 4, [None]]
            return pa.record_batch([*(pa.array(x, t) for x, t in zip(row, types, strict=True)), _lists([np.column_stack([held, ids >> 32, ids & 0xFFFFFFFF]).ravel()]), _lists([holders[held]])], names=names)

        names = [x.split()[0] for x in SUMMARY.split(", ")]
        types = [pa.string(), *[pa.int64()] * 5, pa.string()]
        name = f"{written}-{TaskContext.get().partitionId()}-{block}"
        for batch in batches:
            for low in range(0, len(batch), 512):
                texts = batch.column(1).slice(low, 512).to_pylist()
                if written:
                    texts = [own.closed(Fragment(*x)) for x in zip(*(c.slice(low, 512).to_pylist() for c in batch.columns[1:]), strict=True)]
                    parts = [t.split(";") if t else [] for t in texts]
                    own.learn_groups(p for x in parts for p in x)
                else:
                    parts = [own.border.split(f" {t}") if t else [] for t in texts]
                    own.learn(p for x in parts for p in x)
                rows = [own.summary([own.number[p] for p in x]) for x in parts]
                holders = np.concatenate([holders, np.zeros(len(own.pair_number) - len(holders), np.int64)])
                holders += np.bincount(np.concatenate([r[5] for r in rows]), minlength=len(holders))
                columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types[2:])]
                yield pa.record_batch([pa.array([name] * len(rows)), batch.column(0).slice(low, 512), *columns, _lists([r[5] for r in rows]), _lists([r[6] for r in rows])], names=names)
                chars += sum(len(t or "") for t in texts)
                if chars > BLOCK_CHARS or len(own.texts) > MAX_REMEMBERED:
                    yield closing()
                    if len(own.texts) > MAX_REMEMBERED:
                        own.forget()
                    block, chars, holders = block + 1, 0, np.zeros(0, np.int64)
                    name = f"{written}-{TaskContext.get().partitionId()}-{block}"
        if chars:
            yield closing()
    return run


def _long_texts(documents: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """``doc_id`` and the fragment of every text longer than a range, joined from its ranges in a tree."""
    spark = documents.sparkSession

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                row, text = row + 1, f" {text}"
                own = [text[a:a + RANGE_CHARS] for a in range(0, len(text), RANGE_CHARS)]
                yield pa.record_batch([pa.array([f"{TaskContext.get().partitionId()}-{row}"] * len(own)), pa.array([doc_id] * len(own), pa.int64()),
                                       pa.array(range(len(own)), pa.int64()), pa.array(own, pa.string())], names=["row", "doc_id", "place", "text"])

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(3).to_pylist()):
                found = aligner(*paths).fragment(text)
                yield pa.record_batch([*batch.slice(i, 1).columns[:3], *(pa.array([x], pa.string()) for x in found)], names=names)

    def joined(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["place"])
        whole = reduce(aligner(*paths).join, [Fragment(r["prefix"], r["groups"], r["suffix"]) for r in rows])
        return pa.table([pa.array([x], t) for x, t in zip([rows[0]["row"], rows[0]["doc_id"], rows[0]["place"] // FAN_IN, *whole], types, strict=True)], names=names)

    names, types = [x.split()[0] for x in FRAGMENT.split(", ")], [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 3]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = (documents.filter(F.length("text") > RANGE_CHARS).mapInArrow(ranges, "row string, doc_id long, place long, text string")
           .repartition(tasks, "row", "place").mapInArrow(fragments, FRAGMENT))
    out = stored(out, "fragments")
    places = (out.agg(F.max("place")).first()[0] or 0) + 1
    while places > 1:
        out = out.groupBy("row", F.expr(f"place div {FAN_IN}")).applyInArrow(joined, FRAGMENT)
        places = -(-places // FAN_IN)
    # Stored again, so that no task runs two Python steps with a memory of their own.
    return stored(out.select("doc_id", "prefix", "groups", "suffix"), "long-texts")


def align_documents(documents: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Align every whole text under two tokenizers and weigh its links by how many documents share them.

    ``bytes_path`` names a byte-level tokenizer (A), ``pieces_path`` a SentencePiece model that puts a space before a text
    (B); A gets that space as well. Special tokens inside a text are plain text.

    Returns a row per row of ``documents``: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair has the highest count among all pairs of its A id, ties included), ``count_sum`` (over the links, the
    documents of the corpus that hold the link's pair) and ``groups_sha256`` (of the groups as ``Aligner`` writes them).

    A null or empty text, or one that either tokenizer does not give back byte for byte, has no tokens: zeros and an
    empty digest. Repeated rows each count as a document. Other columns are ignored; an empty table gives an empty one.
    """
    paths = (os.fspath(bytes_path), os.fspath(pieces_path))
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    short = documents.filter(F.coalesce(F.length("text"), F.lit(0)) <= RANGE_CHARS).mapInArrow(_summaries(paths, False), SUMMARY)
    long = _long_texts(documents, paths).mapInArrow(_summaries(paths, True), SUMMARY)
    rows = stored(short.unionByName(long), "alignments")

    held = (rows.filter("groups_sha256 IS NULL")
            .select("block", F.explode(F.expr("transform(times, (n, i) -> struct(pairs[3 * i] AS pair, pairs[3 * i + 1] AS a, pairs[3 * i + 2] AS b, n))")).alias("x"))
            .select("block", "x.*"))
    counts = held.groupBy("a", "b").agg(F.sum("n").alias("documents"))
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = stored(counts.join(best, "a").select("a", "b", "documents", F.expr("documents = most").alias("best")), "pair-counts")
    weights = held.join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "pair", "documents", "best")

    def weigh(own: pa.Table, weights: pa.Table) -> pa.Table:
        pair = weights["pair"].to_numpy()
        size = int(pair.max(initial=-1)) + 1
        documents, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        documents[pair], best[pair] = weights["documents"].to_numpy(), weights["best"].to_numpy()
        lists = own["pairs"].combine_chunks()
        length = np.diff(lists.offsets.to_numpy())
        doc = np.repeat(np.arange(len(own)), length)
        pairs, times = lists.flatten().to_numpy(), own["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        sums = [np.zeros(len(own), np.int64) for _ in range(2)]
        for total, weight in zip(sums, (best, documents), strict=True):
            np.add.at(total, doc, times * weight[pairs])
        return pa.table([*(own[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), *map(pa.array, sums), own["groups_sha256"]],
                        names=[x.split()[0] for x in RESULT.split(", ")])

    return rows.filter("groups_sha256 IS NOT NULL").groupBy("block").cogroup(weights.groupBy("of_block")).applyInArrow(weigh, RESULT)
