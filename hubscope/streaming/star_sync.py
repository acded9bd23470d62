"""Streaming catalog sync: as archived star pages arrive, normalize, upsert, re-index and tally.

State lives in tables, not in the stream: batch ``n`` reads the snapshot and postings of
the last committed batch before ``n`` (or the initial catalog), and writes a complete new
snapshot, postings, rejects and per-service tally under ``batches/<n>``; a commit marker
is written last. A replayed batch rewrites the same folders from the same inputs, and a
restart resumes after the last batch the stream checkpoint committed. Upserts compare the
change stamp kept in the snapshot, so the final fields and totals do not depend on how
the pages are split into batches (only the ids given to new stars do).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.plans.maintenance import sync_catalog
from hubscope.sources.archive import normalize_stars


def _last_commit_before(spark: SparkSession, work: str, batch_id: int) -> int | None:
    try:
        # One tiny marker row per committed batch.
        rows = (spark.read.parquet(f"{work}/commits").filter(F.col("batch_id") < batch_id)
                     .agg(F.max("batch_id")).first())
    except AnalysisException:
        return None
    return rows[0] if rows else None


def run_star_sync(spark: SparkSession, stream: DataFrame, stars: DataFrame, star_tags: DataFrame,
                  tags: DataFrame, work: str, as_of, available_now: bool = True) -> DataFrame:
    """Run the sync over ``stream`` and return (service, created, updated, errors, total)
    over all committed batches; ``total`` counts live stars in the latest snapshot."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        prev_id = _last_commit_before(spark, work, batch_id)
        if prev_id is None:
            prev, postings = stars, None
        else:
            prev = spark.read.parquet(f"{work}/batches/{prev_id}/stars")
            postings = spark.read.parquet(f"{work}/batches/{prev_id}/postings")
        incoming = normalize_stars(batch.filter(F.col("entity") == "starred"), as_of)
        tally = sync_catalog(spark, prev, star_tags, tags, incoming, as_of, f"{work}/batches/{batch_id}", postings)
        tally.write.mode("overwrite").parquet(f"{work}/batches/{batch_id}/tally")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            f"{work}/commits/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    writer.start().awaitTermination()
    return star_sync_totals(spark, work, stars)


def star_sync_totals(spark: SparkSession, work: str, stars: DataFrame) -> DataFrame:
    """Summed tallies of the committed batches with the latest snapshot's live totals."""
    try:
        committed = [r[0] for r in spark.read.parquet(f"{work}/commits").select("batch_id").collect()]
    except AnalysisException:
        committed = []
    zero = F.lit(0).cast("bigint")
    if not committed:
        totals = stars.groupBy("service").agg(F.count_if(F.col("deleted_at").isNull()).alias("total"))
        return totals.select("service", zero.alias("created"), zero.alias("updated"), zero.alias("errors"), "total")
    tallies = spark.read.parquet(*[f"{work}/batches/{b}/tally" for b in committed])
    sums = tallies.groupBy("service").agg(F.sum("created").alias("created"), F.sum("updated").alias("updated"),
                                          F.sum("errors").alias("errors"))
    latest = spark.read.parquet(f"{work}/batches/{max(committed)}/stars")
    totals = latest.groupBy("service").agg(F.count_if(F.col("deleted_at").isNull()).alias("total"))
    out = totals.join(sums, "service", "full")
    return out.select("service", *[F.coalesce(c, zero).alias(c) for c in ("created", "updated", "errors", "total")])
