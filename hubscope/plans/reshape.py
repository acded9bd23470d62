"""Path projections over archived replies: tree listings, event pages and repository lookups.

Each job parses the accepted bodies of one entity with its declared schema, then reshapes
the typed record by dotted paths. Every reply row is kept; nothing is de-duplicated, since
a projection is one row out per row in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.operators.reshape import flatten_paths, project_blocks, project_paths
from hubscope.sources import schemas as S
from hubscope.sources.archive import parse_bodies
from hubscope.sources.tables import read_table

KEEP = ("request_url", "fetched_at")

# Columns of each event page: ids, actors, repositories and kinds in page order; the
# payload action is not in the declared event schema, so it comes out NULL.
EVENT_PATHS = {"event_ids": "doc.id", "actors": "doc.actor.login", "repos": "doc.repo.name",
               "kinds": "doc.type", "actions": "doc.payload.action"}

# Tree listings flattened: the tree's commit, its entry paths and sizes, the truncation flag.
TREE_PATHS = ["sha", "tree.path", "tree.size", "truncated"]

# Repository lookups as blocks: the id alone, an owner record, the counters, and an
# ``ids`` record where the repository id wins over the owner id under the shared key.
REPO_BLOCKS = {"repo_id": ["id"], "owner": ["owner.login", "owner.id", "owner.type"],
               "counts": ["stargazers_count", "forks_count", "open_issues_count"],
               "ids": ["owner.id", "id"]}


def typed_replies(responses: DataFrame, entity: str, schema: str) -> DataFrame:
    """(request_url, fetched_at, doc): replies of ``entity`` whose body fits ``schema``."""
    parsed = parse_bodies(responses.filter(F.col("entity") == entity))
    typed = parsed.select(*KEEP, F.try_variant_get("doc", "$", schema).alias("doc"))
    return typed.filter(F.col("doc").isNotNull())


def project_paths_job(spark: SparkSession, tables: str) -> DataFrame:
    events = typed_replies(read_table(spark, tables, "responses"), "events", f"array<{S.EVENT_ELEMENT}>")
    return project_paths(events, EVENT_PATHS, keep=KEEP)


def flatten_paths_job(spark: SparkSession, tables: str) -> DataFrame:
    trees = typed_replies(read_table(spark, tables, "responses"), "tree", S.TREE_BODY)
    return flatten_paths(trees.select(*KEEP, "doc.*"), TREE_PATHS, keep=KEEP)


def project_blocks_job(spark: SparkSession, tables: str) -> DataFrame:
    repos = typed_replies(read_table(spark, tables, "responses"), "repo", S.REPO_ELEMENT)
    return project_blocks(repos.select(*KEEP, "doc.*"), REPO_BLOCKS, keep=KEEP)
