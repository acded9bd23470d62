"""Bounded samples of labelled rows for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, chosen by a hash of ``key``.

    The choice does not depend on how the table is stored, and the rows stay distributed.
    """
    total = rows.count()
    if total <= most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key, F.lit(11)), F.lit(1 << 30)) < int((1 << 30) * most / total))
