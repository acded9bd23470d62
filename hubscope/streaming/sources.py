"""Stored tables as streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hubscope.sources.schemas import table_schema


def table_stream(spark: SparkSession, table: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream of its files, oldest first.

    The table may be a folder of part files or a single file. A plain path of a stream must be a folder; a pattern that
    only this table matches may be either.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = table.rstrip("/")
    return reader.parquet(f"{table[:-1]}[{table[-1]}]")


def archive_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived replies (``responses`` schema) as a stream."""
    return table_stream(spark, table, table_schema("responses"), max_files_per_trigger)
