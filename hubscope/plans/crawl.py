"""Crawl bookkeeping and archive profiling jobs over ``responses`` and ``repos``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.functions.time import utc_day
from hubscope.operators import crawl as K
from hubscope.operators.reshape import leaf_path_patterns
from hubscope.session import kept_path
from hubscope.sources.tables import read_table

API_PREFIX = "https://api.code.example.com/"
REPO_PREFIX = API_PREFIX + "repos/"
STOP_PATTERNS = ["/readme", "?page=5"]
REMOVE = "?page=1"


def _keys(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "responses").select(F.col("request_url").alias("key"))


def visited_keys_job(spark: SparkSession, tables: str) -> DataFrame:
    return K.visited_keys(_keys(spark, tables), API_PREFIX, REMOVE, STOP_PATTERNS)


def dated_keys(spark: SparkSession, tables: str) -> DataFrame:
    """(key, day): every archived request with the UTC day on which it was fetched."""
    replies = read_table(spark, tables, "responses")
    return replies.select(F.col("request_url").alias("key"), utc_day("fetched_at").alias("day"))


def add_visited(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """Add (key, day) rows to the visited set stored at ``path`` and return the set.

    Only keys that the set lacks, or knows from a later day, are appended. Adding the same days again adds nothing, and the
    order in which days arrive does not matter.
    """
    def stored() -> DataFrame:
        return spark.read.schema("key string, day date").parquet(path)
    try:
        known = stored()
    except AnalysisException:  # the first crawl
        known = spark.createDataFrame([], "key string, day date")
    K.newly_visited(days, known).write.mode("append").parquet(path)
    return stored()


def crawl_history_job(spark: SparkSession, tables: str) -> DataFrame:
    days = K.accepted_keys(dated_keys(spark, tables), API_PREFIX, REMOVE, STOP_PATTERNS, keep=["day"]).distinct()
    return K.crawl_history(days, add_visited(spark, kept_path(spark, "visited_keys", tables), days))


def visited_repositories(spark: SparkSession, keys: DataFrame, path: str) -> DataFrame:
    """(full_name): add the repositories among ``keys`` (key, day) to the set stored at ``path`` and return it."""
    names = K.repository_keys(K.accepted_keys(keys, REPO_PREFIX, "", [], keep=["day"]), REPO_PREFIX, keep=["day"])
    return add_visited(spark, path, names.withColumnRenamed("full_name", "key")).select(F.col("key").alias("full_name")).distinct()


def crawl_frontier(spark: SparkSession, keys: DataFrame, candidates: DataFrame, path: str) -> DataFrame:
    """Candidates that no crawl so far visited; the visited set at ``path`` grows from run to run."""
    return K.unvisited_repositories(candidates, visited_repositories(spark, keys, path))


def crawl_frontier_job(spark: SparkSession, tables: str) -> DataFrame:
    return crawl_frontier(spark, dated_keys(spark, tables), read_table(spark, tables, "repos"), kept_path(spark, "visited_repositories", tables))


def leaf_path_patterns_job(spark: SparkSession, tables: str) -> DataFrame:
    return leaf_path_patterns(read_table(spark, tables, "responses"))


VISITED_KEYS_SQL = """
WITH k AS (SELECT request_url AS key,
                  NOT starts_with(request_url, 'https://api.code.example.com/') OR contains(request_url, '/readme')
                  OR contains(request_url, '?page=5') AS skipped FROM responses)
SELECT count(*) AS existing, count(*) FILTER (WHERE skipped) AS skipped, count(*) FILTER (WHERE NOT skipped) AS accepted,
       count(DISTINCT CASE WHEN NOT skipped THEN replace(key, '?page=1', '') END) AS distinct_keys
FROM k
"""

CRAWL_FRONTIER_SQL = """
WITH visited AS (
  SELECT DISTINCT lower(regexp_extract(request_url, '^https://api\\.code\\.example\\.com/repos/([^/?#]+/[^/?#]+)', 1)) AS n
  FROM responses WHERE starts_with(request_url, 'https://api.code.example.com/repos/')
)
SELECT DISTINCT lower(full_name) AS full_name FROM repos
WHERE lower(full_name) NOT IN (SELECT n FROM visited WHERE n <> '')
"""

CRAWL_HISTORY_SQL = """
WITH k AS (SELECT DISTINCT replace(request_url, '?page=1', '') AS key, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day FROM responses
           WHERE starts_with(request_url, 'https://api.code.example.com/') AND NOT contains(request_url, '/readme')
             AND NOT contains(request_url, '?page=5')),
f AS (SELECT key, min(day) AS day FROM k GROUP BY key),
n AS (SELECT day, count(*) AS new_keys FROM f GROUP BY day),
d AS (SELECT day, count(*) AS keys FROM k GROUP BY day)
SELECT day, keys, coalesce(new_keys, 0) AS new_keys,
       CAST(sum(coalesce(new_keys, 0)) OVER (ORDER BY day) AS BIGINT) AS visited
FROM d LEFT JOIN n USING (day)
"""
