"""Near-duplicate documents by one-permutation MinHash with densified bins and star-shaped candidates.

A document is the set of its distinct four-word shingles. One hash of each shingle names a bin and a
value; a bin keeps its smallest value, and an empty bin borrows from a filled one in an order that is
fixed for the bin and random across bins (optimal densification), so that two signatures agree in a bin
with a probability equal to the similarity of the sets. Bins are grouped into bands, and documents that
agree in a whole band meet in a bucket.

A bucket proposes one link from each member to its smallest member, never all pairs. Every proposal is
confirmed on the full sets. Members that the first links leave apart are compared once more across the
groups found so far, through the rarest shingles they share, so that a bucket loses no link between
different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.llm.components import connected_components
from hubscope.llm.stored import stored
from hubscope.llm.textarrays import (TextSlice, first_of_each, fold_ascii, mix, span_hashes, text_slices,
                                     window_hashes, words)

SHINGLE_WORDS = 4
BANDS = 25
BAND_BINS = 5
#: Two documents are linked from this many hundredths of shared shingles on.
MIN_PERCENT = 80

#: 64-bit words of parities that are compared before two sets are.
PARITY_WORDS = 8

_SEED = 7
_SECOND_SEED = 0x5851F42D4C957F2D
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(piece: TextSlice, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted by text and hash: the text numbers and the hashes.

    A text with fewer words than a shingle has its whole word sequence as the only shingle; a text
    without words has none.
    """
    codes = fold_ascii(piece.codes)
    tokens = words(TextSlice(piece.first, codes, piece.offsets))
    hashes = span_hashes(codes, tokens.start, tokens.end)
    borders = first_of_each(tokens.doc, len(piece))
    whole = window_hashes(hashes, size)
    inside = tokens.doc[:len(whole)] == tokens.doc[size - 1:] if len(whole) else np.zeros(0, bool)
    short = np.flatnonzero((np.diff(borders) > 0) & (np.diff(borders) < size))
    doc = np.concatenate([tokens.doc[:len(whole)][inside], short])
    value = np.concatenate([whole[inside], np.array(
        [window_hashes(hashes[borders[i]:borders[i + 1]], borders[i + 1] - borders[i])[0] for i in short],
        dtype=np.uint64)])
    order = np.argsort((doc.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]


def signatures(doc: np.ndarray, value: np.ndarray, count: int, bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each of ``count`` sets; rows of empty sets are all zero."""
    spread = mix(value + np.uint64(_SEED))
    cell = doc * bins + ((spread >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    out = np.full(count * bins, _NONE, np.uint64)
    np.minimum.at(out, cell, spread)
    filled = (out != _NONE).reshape(count, bins)
    out = np.where(out == _NONE, np.uint64(0), out).reshape(count, bins)
    lenders = np.array([np.random.default_rng([_SEED, b]).permutation(bins) for b in range(bins)])
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for turn in range(bins):
        if not len(row):
            break
        lender = lenders[column, turn]
        found = filled[row, lender]
        out[row[found], column[found]] = out[row[found], lender[found]]
        row, column = row[~found], column[~found]
    return out


def _fingerprints(bands: int, band_bins: int, size: int):
    weights = mix(np.arange(1, bands * band_bins + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                doc, value = shingle_sets(piece, size)
                borders = first_of_each(doc, len(piece))
                totals = np.concatenate([[0], np.cumsum(value)]).astype(np.uint64)
                others = np.concatenate([[0], np.cumsum(mix(value ^ np.uint64(_SECOND_SEED)))]).astype(np.uint64)
                grid = signatures(doc, value, len(piece), bands * band_bins) * weights
                keys = mix(grid.reshape(len(piece), bands, band_bins).sum(axis=2, dtype=np.uint64)
                           + np.arange(bands, dtype=np.uint64))
                yield pa.record_batch([
                    batch.column(0).slice(piece.first, len(piece)),
                    pa.array(np.diff(borders)),
                    pa.array((totals[borders[1:]] - totals[borders[:-1]]).view(np.int64)),
                    pa.array((others[borders[1:]] - others[borders[:-1]]).view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), bands)
                    .cast(pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                doc, value = shingle_sets(piece, size)
                borders = pa.array(first_of_each(doc, len(piece)).astype(np.int32))
                yield pa.record_batch([batch.column(0).slice(piece.first, len(piece)),
                                       pa.ListArray.from_arrays(borders, pa.array(value.view(np.int64)))],
                                      names=["id", "shingles"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * shared >= min_percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def pairs_across_groups(apart: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that may be similar enough; no pair that is gets lost.

    ``apart`` holds ``id`` and ``group``. All sets are put in one order: first the shingles that no second
    group has, then the others from the rarest on. The first shingle that two sets share bounds what they
    can share from there on, so similar sets share one near their beginnings, where shingles are rare.
    Only those beginnings are joined. One side of the join leaves out the largest group of each shingle,
    so a large group never meets itself.

    Each set also has a bit for every remainder of its shingles, set if an odd number of them has it. Where the bits of two
    sets differ, at least one of the sets has a shingle of its own, so the join passes over pairs with too many such bits.
    """
    odd = [F.expr(f"aggregate(filter(shingles, s -> (s & {PARITY_WORDS - 1}) = {w}), 0L, (bits, s) -> bits ^ shiftleft(1L, CAST(shiftright(s, 8) & 63 AS INT)))")
           .alias(f"odd{w}") for w in range(PARITY_WORDS)]
    listed = sets.join(apart, "id").select("id", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = listed.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    ordered = (listed.join(shared, "shingle").groupBy("id", "group", "n")
               .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
               .withColumn("before", F.col("n") - F.size("common")))
    wanted = F.floor(F.col("n") * (100 - min_percent) / 100).cast("int") + 1 - F.col("before")
    begin = stored(ordered.select("id", "group", "n", "before", F.posexplode(F.slice("common", 1, F.greatest(wanted, F.lit(0)))))
                   .select("id", "group", "n", (F.col("before") + F.col("pos")).alias("place"), "col.shingle")
                   .join(sets.select("id", *odd), "id"), "beginnings")

    largest = (begin.groupBy("shingle", "group").agg(F.count("*").alias("members"))
               .groupBy("shingle").agg(F.max(F.struct("members", "group")).alias("most"), F.count("*").alias("groups"))
               .filter("groups > 1").select("shingle", F.col("most.group").alias("largest")))
    one = begin.join(largest, "shingle").filter("group <> largest").alias("one")
    other = begin.alias("other")
    differing = " + ".join(f"bit_count(one.odd{w} ^ other.odd{w})" for w in range(PARITY_WORDS))
    can_share = F.least(F.expr("one.n - one.place"), F.expr("other.n - other.place"))
    return (one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.group") != F.col("other.group"))
                     & ((100 + min_percent) * can_share >= min_percent * F.expr("one.n + other.n"))
                     & F.expr(f"{100 + min_percent} * ({differing}) <= {100 - min_percent} * (one.n + other.n)"))
            .select(F.greatest("one.id", "other.id").alias("a"), F.least("one.id", "other.id").alias("b")).distinct())


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, bands: int = BANDS, band_bins: int = BAND_BINS,
                    min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept`` (true
    for that document). Null and wordless texts have no shingles and stay alone. Rows that repeat an id
    each get a row; further columns of the input are ignored.

    Documents with equal sets are represented by one of them from the start, so a text that a third of
    all rows repeat costs one comparison.
    """
    source = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    marks = stored(source.mapInArrow(
        _fingerprints(bands, band_bins, shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "fingerprints")
    key = ["set_a", "set_b", "n_shingles"]
    classes = stored(marks.filter("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")), "classes")

    placed = classes.select("class_id", F.explode("bands").alias("band"))
    hubs = placed.groupBy("band").agg(F.min("class_id").alias("hub"), F.count("*").alias("members")).filter("members > 1")
    buckets = stored(placed.join(hubs, "band"), "buckets")

    wanted = buckets.select(F.col("class_id").alias("id")).distinct()
    sets = stored(source.filter("doc_id is not null").join(wanted, source.doc_id == wanted.id, "left_semi")
                  .dropDuplicates(["doc_id"]).mapInArrow(_sets(shingle_words), "id long, shingles array<long>"), "sets")

    stars = buckets.filter("class_id <> hub").select(F.col("class_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = stored(_confirmed(stars, sets, min_percent), "links")
    groups = connected_components(links)

    # Where a bucket still holds several groups, its members are compared across them.
    grouped = buckets.join(groups, buckets.class_id == groups.node, "left").select(
        "band", F.col("class_id").alias("id"), F.coalesce("component", "class_id").alias("group"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    apart = grouped.join(mixed, "band", "left_semi").select("id", "group").distinct()
    more = stored(_confirmed(pairs_across_groups(stored(apart, "apart"), sets, min_percent), sets, min_percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    labelled = classes.join(groups, classes.class_id == groups.node, "left").select(
        *key, F.coalesce("component", "class_id").alias("component_id"))
    return (marks.drop("bands").join(labelled, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
