"""Reading and writing the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hubscope.sources.schemas import TABLES, table_schema


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(table_schema(name))
    return reader.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a snapshot as Parquet, replacing what was at ``path``.

    Callers never write to a path that the same job is reading.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
