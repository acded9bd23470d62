"""Near-duplicate embeddings by Euclidean locality-sensitive hashing and exact cosine checks.

Vectors of length one that point almost the same way lie close together. Random projections, cut into
steps of equal width (p-stable hashing), give close vectors equal steps; several projections make a
bucket, and several tables of buckets make it unlikely that a close pair never meets. Vectors of a bucket
are then compared exactly, in double precision.

Links are counted and joined into trees where they are found, so a dense group of copies is never
written out pair by pair. Equal vectors stand for each other from the start, and a large bucket is dealt
out to many tasks as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.llm.components import connected_components
from hubscope.llm.stored import stored
from hubscope.llm.textarrays import mix

MIN_COSINE = 0.95
TABLES = 20
#: Projections of a bucket, and the width of their steps. At a cosine of 0.95 two vectors share a bucket
#: with a chance of 0.2, so 20 tables find 98.8 % of such pairs and practically all closer ones.
PROJECTIONS = 12
STEP = 2.0
#: Vectors of one bucket that are compared with each other or with another block in one go.
BLOCK = 2_000
SHARD_ROWS = 20_000
_PAIRS = 1 << 17


def _hashed(tables: int, projections: int, step: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            size = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0))
            keys: list[np.ndarray | None] = [None] * len(batch)
            for width in np.unique(size[size > 0]).tolist():
                rows = np.flatnonzero(size == width)
                flat = pc.list_flatten(vectors.take(pa.array(rows))).to_numpy(zero_copy_only=False).astype(float)
                x = flat.reshape(len(rows), width)
                length = np.linalg.norm(np.where(np.isfinite(x), x, 0), axis=1)
                good = np.isfinite(x).all(axis=1) & (length > 0) & np.isfinite(length)
                x, rows = x[good] / length[good, None], rows[good]
                rng = np.random.default_rng([seed, width])
                lines = rng.normal(size=(width, tables * projections))
                steps = np.floor((x @ lines + rng.uniform(0, step, tables * projections)) / step).astype(np.int64)
                weight = mix(np.arange(1, tables * projections + 1, dtype=np.uint64)) | np.uint64(1)
                sums = (steps.view(np.uint64) * weight).reshape(len(rows), tables, projections).sum(axis=2, dtype=np.uint64)
                found = mix(sums + np.arange(tables, dtype=np.uint64) + np.uint64(width << 20)).view(np.int64)
                for row, own in zip(rows.tolist(), found, strict=True):
                    keys[row] = own
            yield pa.record_batch([batch.column(0), vectors, pa.array(keys, pa.list_(pa.int64()))],
                                  names=["vec_id", "vector", "keys"])
    return run


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of linked items; ``parent`` points every item at the smallest one of its tree."""
    while len(a):
        roots_a, roots_b = parent[a], parent[b]
        apart = roots_a != roots_b
        a, b, roots_a, roots_b = a[apart], b[apart], roots_a[apart], roots_b[apart]
        np.minimum.at(parent, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _compared(min_cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending"), ("class_id", "ascending")])
        column = {k: table.column(k).to_numpy() for k in ("bucket", "low", "high", "part", "turn", "class_id", "copies")}
        keys = np.stack(table.column("keys").to_numpy())
        sizes = pc.list_value_length(table.column("vector")).to_numpy()
        flat = pc.list_flatten(table.column("vector").combine_chunks()).to_numpy(zero_copy_only=False)
        begin = np.cumsum(sizes) - sizes
        ids, own = np.unique(column["class_id"], return_inverse=True)
        parent, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        new = np.ones(len(own), bool)
        new[1:] = np.logical_or.reduce([column[k][1:] != column[k][:-1] for k in ("bucket", "low", "high")])
        ends = np.append(np.flatnonzero(new), len(own))
        end = ends[np.searchsorted(ends, np.arange(len(own)), side="right")]
        partners = end - np.arange(len(own)) - 1
        totals = np.cumsum(partners)
        row = 0
        while row < len(own):
            stop = max(row + 1, int(np.searchsorted(totals, (totals[row - 1] if row else 0) + _PAIRS, side="right")))
            count = partners[row:stop]
            a = np.repeat(np.arange(row, stop), count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            row = stop
            fit = (sizes[a] == sizes[b]) & ((column["low"][a] == column["high"][a]) | (column["part"][a] != column["part"][b]))
            # A pair that shares several buckets counts in the first table that has it.
            a, b = a[fit], b[fit]
            if not len(a):
                continue
            first = (keys[a] == keys[b]).argmax(axis=1) == column["turn"][a]
            a, b = a[first], b[first]
            near = np.zeros(len(a), bool)
            for width in np.unique(sizes[a]).tolist():
                at = np.flatnonzero(sizes[a] == width)
                x = flat[begin[a[at]][:, None] + np.arange(width)].astype(float)
                y = flat[begin[b[at]][:, None] + np.arange(width)].astype(float)
                near[at] = (x * y).sum(axis=1) >= min_cosine * np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            a, b = a[near], b[near]
            links += np.bincount(own[a], column["copies"][b], len(ids)).astype(np.int64)
            links += np.bincount(own[b], column["copies"][a], len(ids)).astype(np.int64)
            _joined(parent, own[a], own[b])
        some = links > 0
        return pa.table({"class_id": ids[some], "links": links[some], "root": ids[parent][some]})
    return run


def near_vectors(embeddings: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding",
                 min_cosine: float = MIN_COSINE, tables: int = TABLES, projections: int = PROJECTIONS,
                 step: float = STEP, seed: int = 5) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (true for that row). Vectors that are null, empty or
    zero, or hold a null or non-finite component, link with nothing, and neither do vectors of different
    sizes. Rows that repeat an id with an equal vector count as copies.
    """
    source = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    kind = source.schema["vector"].dataType.simpleString()
    marks = stored(source.mapInArrow(_hashed(tables, projections, step, seed),
                                     f"vec_id long, vector {kind}, keys array<long>"), "vectors")
    classes = stored(marks.filter("keys is not null").groupBy("vector").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("keys").alias("keys")), "classes")
    placed = classes.select("class_id", F.posexplode("keys").alias("turn", "bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    # A bucket of several blocks is compared as pairs of blocks, each in a task of its own choosing.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    members = stored(placed.join(shared, "bucket").withColumn("blocks", blocks)
                     .withColumn("part", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .select("class_id", "turn", "bucket", "part", F.least("part", "other").alias("low"),
                             F.greatest("part", "other").alias("high")), "buckets")
    shards = max(1, -(-members.count() // SHARD_ROWS))
    compared = (members.join(classes, "class_id")
                .withColumn("shard", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(shards)))
                .groupBy("shard").applyInArrow(_compared(min_cosine), "class_id long, links long, root long"))
    compared = stored(compared, "links")
    groups = connected_components(compared.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    labelled = (classes.join(compared.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
                .join(groups, F.col("class_id") == F.col("node"), "left")
                .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "class_id").alias("component_id")))
    linked = marks.filter("keys is not null").join(labelled, "vector").select("vec_id", "n_links", "component_id")
    alone = marks.filter("keys is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
