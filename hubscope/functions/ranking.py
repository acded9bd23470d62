"""Ranks within groups that may be arbitrarily large.

``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends a whole group to one task, and
without ``PARTITION BY`` it sends the whole table to one task. That is fine when a limit
bounds the output (Spark then applies the limit on the map side before the shuffle), but
not for a full ranking of a group that may hold a third of all rows.

``rank_rows`` therefore works in two ways:

* with a positive ``limit`` it uses ``row_number`` and a filter, which Spark plans as a
  partial top-k per map task followed by a final top-k per group;
* without a limit it sorts globally with range partitioning, which spreads a hot group
  over many tasks, numbers rows by their partition offset plus their position inside the
  partition, and subtracts each group's first number, found with a grouped ``min``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubscope.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _as_sort(c: Column | str) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def rank_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
              rank_col: str = "rank", limit: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` numbering rows within ``by`` groups in ``order``.

    ``order`` must be a total order within each group (end it with a unique key); the
    rank is then deterministic. With ``limit`` > 0 only ranks up to ``limit`` are kept.
    """
    order = [_as_sort(c) for c in order]
    if limit is not None and limit > 0:
        if not by:
            top = df.orderBy(*order).limit(limit)
            # At most ``limit`` rows remain, so a single-partition window is bounded.
            return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= limit)
    return _rank_all(df, list(by), order, rank_col)


def _rank_all(df: DataFrame, by: list[str], order: list[Column], rank_col: str) -> DataFrame:
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + order
    indexed = (df.repartitionByRange(parts, *keys)
                 .sortWithinPartitions(*keys)
                 .withColumn("_rank_pid", F.spark_partition_id())
                 .withColumn("_rank_mid", F.monotonically_increasing_id()))
    indexed = cut_lineage(indexed)

    # One row per partition: how many rows it holds. Bounded by the partition count.
    sizes = dict(indexed.groupBy("_rank_pid").count().collect())
    bases, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        bases.append(running)
        running += sizes.get(pid, 0)
    base = (F.element_at(F.array(*[F.lit(b).cast("bigint") for b in bases]), F.col("_rank_pid") + 1)
            if bases else F.lit(0).cast("bigint"))
    local = F.col("_rank_mid") - F.shiftleft(F.col("_rank_pid").cast("bigint"), _ROW_BITS)
    numbered = indexed.withColumn("_rank_gid", base + local).drop("_rank_pid", "_rank_mid")

    if not by:
        return numbered.withColumn(rank_col, (F.col("_rank_gid") + 1).cast("int")).drop("_rank_gid")

    starts = numbered.groupBy(*by).agg(F.min("_rank_gid").alias("_rank_start"))
    starts = starts.select(*[F.col(c).alias(f"_rank_key_{i}") for i, c in enumerate(by)], "_rank_start")
    cond = [numbered[c].eqNullSafe(starts[f"_rank_key_{i}"]) for i, c in enumerate(by)]
    joined = numbered.join(starts, on=cond, how="inner")
    return (joined.withColumn(rank_col, (F.col("_rank_gid") - F.col("_rank_start") + 1).cast("int"))
                  .drop("_rank_gid", "_rank_start", *[f"_rank_key_{i}" for i in range(len(by))]))
