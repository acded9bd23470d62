"""Crawl bookkeeping: an exact visited set of request keys and the frontier beyond it.

The visited set is a de-duplicated key column, not a probabilistic filter; membership is
an anti join, so candidates may also be a streaming DataFrame (stream-static join).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _skipped(key: Column, prefix: str, stop_patterns: Sequence[str]) -> Column:
    test = ~key.startswith(prefix)
    for p in stop_patterns:
        test = test | key.contains(p)
    return F.coalesce(test, F.lit(True))


def accepted_keys(keys: DataFrame, prefix: str, remove: str, stop_patterns: Sequence[str],
                  key_col: str = "key", keep: Sequence[str] = ()) -> DataFrame:
    """(key): keys with the prefix and no stop pattern, every ``remove`` deleted (repeats and ``keep`` columns kept)."""
    key = F.col(key_col)
    kept = keys.filter(~_skipped(key, prefix, stop_patterns))
    cleaned = F.replace(key, F.lit(remove), F.lit("")) if remove else key
    return kept.select(cleaned.alias("key"), *keep)


def visited_keys(keys: DataFrame, prefix: str, remove: str, stop_patterns: Sequence[str],
                 key_col: str = "key") -> DataFrame:
    """One row of counts: existing keys, skipped ones, accepted ones and distinct accepted keys."""
    key = F.col(key_col)
    skipped = _skipped(key, prefix, stop_patterns)
    cleaned = F.replace(key, F.lit(remove), F.lit("")) if remove else key
    return keys.agg(F.count("*").alias("existing"), F.count_if(skipped).alias("skipped"),
                    F.count_if(~skipped).alias("accepted"),
                    F.countDistinct(F.when(~skipped, cleaned)).alias("distinct_keys"))


def pending_requests(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """(request_url): distinct candidates not in the visited set (exact strings)."""
    seen = visited.select(F.col("key").alias("request_url")).distinct()
    return candidates.select("request_url").distinct().join(seen, "request_url", "left_anti")


def first_days(days: DataFrame) -> DataFrame:
    """(key, day): the first day of each key."""
    return days.groupBy("key").agg(F.min("day").alias("day"))


def newly_visited(days: DataFrame, visited: DataFrame) -> DataFrame:
    """(key, day): keys that ``visited`` lacks or has only from a later day, with their first day."""
    known = first_days(visited).select("key", F.col("day").alias("_known"))
    return (first_days(days).join(known, "key", "left").filter(F.col("_known").isNull() | (F.col("day") < F.col("_known")))
                            .select("key", "day"))


def crawl_history(days: DataFrame, visited: DataFrame) -> DataFrame:
    """(day, keys, new_keys, visited) for each day of ``days`` (key, day): how much of a day's crawling was new.

    ``visited`` holds (key, day) rows of all crawls so far; the first day of a key is the one on which it was new.
    """
    crawled = days.groupBy("day").agg(F.countDistinct("key").alias("keys"))
    new = first_days(visited).groupBy("day").agg(F.count("*").alias("new_keys"))
    both = crawled.join(new, "day", "full").withColumn("new_keys", F.coalesce("new_keys", F.lit(0).cast("bigint")))
    # One row per calendar day, so a single window task is bounded.
    total = F.sum("new_keys").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("visited", total).filter(F.col("keys").isNotNull()).select("day", "keys", "new_keys", "visited")


def repository_keys(keys: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """(full_name): lower-cased ``owner/name`` of keys under a repository prefix, distinct with the ``keep`` columns."""
    pattern = "^" + re.escape(prefix) + r"([^/?#]+/[^/?#]+)"
    cut = F.lower(F.regexp_extract(F.col("key"), pattern, 1))
    return keys.select(cut.alias("full_name"), *keep).filter(F.col("full_name") != "").distinct()


def unvisited_repositories(candidates: DataFrame, visited: DataFrame) -> DataFrame:
    """(full_name): lower-cased candidate names not in the visited repository set."""
    names = candidates.select(F.lower("full_name").alias("full_name"))
    if not candidates.isStreaming:
        names = names.distinct()
    return names.join(visited, "full_name", "left_anti")
