"""Stored tables that change key by key while others read them.

Every change is written to folders of its own and listed once it is complete. A reader sees the changes that were complete
when it began, so a result stays readable after later changes, and a writer that dies leaves nothing that anyone reads.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedStore:
    """Rows that belong to keys, where a change replaces all rows of the keys it names.

    A key may have any number of rows, also none. Its entry in ``keys`` may carry further columns, such as a digest of
    what its rows were made from. One writer at a time; any number of readers.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def _changes(self, version: str | None = None) -> list[str]:
        """Names of the changes that make up a version, from the last one that replaced everything."""
        try:
            done = sorted(map(tuple, self.spark.read.parquet(f"{self.path}/finished").collect()))
        except AnalysisException:  # nothing was stored yet
            return []
        done = [x for x in done if version is None or x[0] <= version]
        start = max((i for i, (_, whole) in enumerate(done) if whole), default=0)
        return [name for name, _ in done[start:]]

    def version(self) -> str | None:
        """The latest complete version; None before the first."""
        return next(reversed(self._changes()), None)

    def _read(self, part: str, changes: list[str]) -> DataFrame:
        folders = [f"{self.path}/{part}/change={c}" for c in changes]
        return self.spark.read.option("basePath", f"{self.path}/{part}").parquet(*folders)

    def keys(self, version: str | None = None) -> DataFrame:
        """The current entry of every key that was ever named since everything was replaced."""
        entries = self._read("keys", self._changes(version))
        columns = [c for c in entries.columns if c not in (self.key, "change")]
        latest = entries.groupBy(self.key).agg(F.max_by(F.struct("change", *columns), "change").alias("_latest"))
        return latest.select(self.key, *[F.col(f"_latest.{c}") for c in columns])

    def read(self, version: str | None = None) -> DataFrame:
        """All current rows of a version, the latest if none is named."""
        changes = self._changes(version)
        rows = self._read("rows", changes)
        if len(changes) > 1:
            latest = self._read("keys", changes).groupBy(self.key).agg(F.max("change").alias("change"))
            rows = rows.join(latest, [self.key, "change"])
        return rows.drop("change")

    def replace(self, rows: DataFrame, keys: DataFrame, everything: bool = False) -> str:
        """Replace the rows of ``keys``, or the whole table, by ``rows``; returns the new version."""
        number = int((self.version() or "0").split("-")[0]) + 1
        name = f"{number:09d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/rows/change={name}")
        keys.write.parquet(f"{self.path}/keys/change={name}")
        done = self.spark.createDataFrame([(name, everything)], "name string, whole boolean")
        done.coalesce(1).write.mode("append").parquet(f"{self.path}/finished")
        return name
