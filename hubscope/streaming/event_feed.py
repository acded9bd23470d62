"""Continuous activity feed from archived received-events pages.

Events with a time go through a watermark on ``occurred_at`` and
``dropDuplicatesWithinWatermark`` on (receiver, event_id), so an event repeated by
overlapping polls appears once, from its first arrival, and state older than the allowed
lateness is dropped. The feed is appended to a Parquet table through a checkpointed file
sink, which makes restarts exactly-once. A second query over the same source writes the
events without a usable time and the unparsable pages, per batch, to their own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.sources.archive import event_rows, normalize_event_columns, reject_rows

FEED_COLUMNS = ["receiver", "event_id", "who", "what", "which", "url", "occurred_at"]


def run_event_feed(spark: SparkSession, stream: DataFrame, work: str, as_of, lateness: str = "400 days",
                   available_now: bool = True) -> DataFrame:
    """Run the feed over ``stream``; returns the feed table as written."""
    pages = stream.filter(F.col("entity") == "events")
    events = normalize_event_columns(event_rows(pages), as_of)
    feed = (events.filter("has_time").select(*FEED_COLUMNS)
                  .withWatermark("occurred_at", lateness)
                  .dropDuplicatesWithinWatermark(["receiver", "event_id"]))

    def side_outputs(batch: DataFrame, batch_id: int) -> None:
        page_rows = batch.filter(F.col("entity") == "events")
        untimed = normalize_event_columns(event_rows(page_rows), as_of).filter(~F.col("has_time"))
        untimed.write.mode("overwrite").parquet(f"{work}/errors/batch_id={batch_id}")
        reject_rows(page_rows).write.mode("overwrite").parquet(f"{work}/rejects/batch_id={batch_id}")

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")

    feed_query = trigger(feed.writeStream.format("parquet").outputMode("append")
                             .option("path", f"{work}/feed")
                             .option("checkpointLocation", f"{work}/checkpoints/feed")).start()
    side_query = trigger(pages.writeStream.foreachBatch(side_outputs)
                              .option("checkpointLocation", f"{work}/checkpoints/side")).start()
    feed_query.awaitTermination()
    side_query.awaitTermination()
    return spark.read.parquet(f"{work}/feed").select(*FEED_COLUMNS)
