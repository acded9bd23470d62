"""Streaming jobs over the reply archive of a tables folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from hubscope.plans.archive import NORMALIZE_EVENTS_SQL
from hubscope.plans.crawl import dated_keys, visited_repositories
from hubscope.plans.maintenance import STAR_CATALOG_SYNC_SQL
from hubscope.session import kept_path, output_path
from hubscope.sources.schemas import table_schema
from hubscope.sources.tables import read_table, table_path
from hubscope.streaming.event_feed import run_event_feed
from hubscope.streaming.frontier import run_crawl_frontier
from hubscope.streaming.sources import archive_stream, table_stream
from hubscope.streaming.star_sync import run_star_sync

AS_OF = "2026-07-01T00:00:00Z"


def _work(spark: SparkSession, job: str, tables: str) -> str:
    # A stream's checkpoint belongs to one source, so its folder is keyed by the source.
    return output_path(spark, job, hashlib.sha1(os.path.abspath(tables).encode()).hexdigest()[:16])


def stream_star_sync_job(spark: SparkSession, tables: str) -> DataFrame:
    stream = archive_stream(spark, table_path(tables, "responses"))
    stars, bridge, tags = (read_table(spark, tables, n) for n in ("stars", "star_tags", "tags"))
    return run_star_sync(spark, stream, stars, bridge, tags, _work(spark, "stream_star_sync", tables), AS_OF)


def stream_event_feed_job(spark: SparkSession, tables: str) -> DataFrame:
    stream = archive_stream(spark, table_path(tables, "responses"))
    return run_event_feed(spark, stream, _work(spark, "stream_event_feed", tables), AS_OF)


def stream_crawl_frontier_job(spark: SparkSession, tables: str) -> DataFrame:
    """Store the visited repositories, then offer the unvisited ones among listed stars and subscriptions."""
    work = kept_path(spark, "stream_crawl_frontier", tables)
    visited = visited_repositories(spark, dated_keys(spark, tables), f"{work}/visited")
    listings = table_stream(spark, table_path(tables, "user_repos"), table_schema("user_repos"))
    return run_crawl_frontier(spark, listings, visited, work)


# The streamed sync ends where the one-batch sync over the same replies does.
STREAM_STAR_SYNC_SQL = STAR_CATALOG_SYNC_SQL

# Each timed event once per receiver; repeats of an event carry the same fields.
STREAM_EVENT_FEED_SQL = "SELECT DISTINCT * FROM ({})".format(
    NORMALIZE_EVENTS_SQL.replace("FROM x\n", "FROM x WHERE created_at IS NOT NULL\n"))

STREAM_CRAWL_FRONTIER_SQL = """
WITH visited AS (
  SELECT lower(regexp_extract(request_url, '^https://api\\.code\\.example\\.com/repos/([^/?#]+/[^/?#]+)', 1)) AS n
  FROM responses WHERE starts_with(request_url, 'https://api.code.example.com/repos/'))
SELECT lower(repo) AS full_name, min(fetched_at) AS first_listed FROM user_repos
WHERE lower(repo) NOT IN (SELECT n FROM visited) GROUP BY 1
"""
