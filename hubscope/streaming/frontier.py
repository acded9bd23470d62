"""The crawl frontier as a stream: repositories are offered to the crawler as listings arrive, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_crawl_frontier(spark: SparkSession, listings: DataFrame, visited: DataFrame, work: str, available_now: bool = True) -> DataFrame:
    """Offer every listed repository that was never visited; returns (full_name, first_listed) of all offers so far.

    ``listings`` is a stream with ``repo`` and ``fetched_at``, ``visited`` a stored table (full_name) of lower-cased names.
    The stream remembers which names it offered, so ``<work>/offers`` gets each name once, whatever the batches and also
    after a restart. A second query keeps the earliest listing time of each batch, since an earlier one may arrive late.
    """
    candidates = (listings.select(F.lower("repo").alias("full_name"), "fetched_at").filter(F.col("full_name").isNotNull())
                          .join(visited, "full_name", "left_anti"))

    def keep_times(batch: DataFrame, batch_id: int) -> None:
        earliest = batch.groupBy("full_name").agg(F.min("fetched_at").alias("fetched_at"))
        earliest.write.mode("overwrite").parquet(f"{work}/listed/batch_id={batch_id}")

    def started(writer, name: str):
        timed = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return timed.option("checkpointLocation", f"{work}/checkpoints/{name}").start()

    offers = candidates.select("full_name").dropDuplicates(["full_name"])
    queries = [started(offers.writeStream.format("parquet").outputMode("append").option("path", f"{work}/offers"), "offers"),
               started(candidates.writeStream.foreachBatch(keep_times), "listed")]
    for query in queries:
        query.awaitTermination()
    listed = spark.read.schema("full_name string, fetched_at timestamp").parquet(f"{work}/listed")
    times = listed.groupBy("full_name").agg(F.min("fetched_at").alias("first_listed"))
    return spark.read.schema("full_name string").parquet(f"{work}/offers").join(times, "full_name", "left")
