"""Yearly group-project activity jobs over ``projects``, ``commits`` and ``merge_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.operators import activity as G
from hubscope.session import run_path
from hubscope.sources.tables import read_table

YEAR = 2024
TOP_N = 10


def _tables(spark: SparkSession, tables: str):
    return (read_table(spark, tables, "projects"), read_table(spark, tables, "commits"),
            read_table(spark, tables, "merge_requests"))


def filter_commits_job(spark: SparkSession, tables: str) -> DataFrame:
    c = G.counted_commits(read_table(spark, tables, "commits"), YEAR)
    return c.select("project_id", "commit_id", "title", "message", "author", "created_at")


def filter_merge_requests_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.merge_requests_in_year(read_table(spark, tables, "merge_requests"),
                                    read_table(spark, tables, "projects"), YEAR)


def filter_review_comments_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.review_comments(read_table(spark, tables, "merge_requests"))


def merge_request_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the year's merge requests as JSON documents and return them as written."""
    documents = G.merge_request_documents(read_table(spark, tables, "merge_requests"), read_table(spark, tables, "projects"), YEAR)
    path = run_path(spark, "merge_request_documents")
    documents.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(documents.schema).json(path)


def author_commit_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.author_commit_counts(read_table(spark, tables, "commits"), YEAR)


def mr_comment_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.mr_comment_counts(read_table(spark, tables, "merge_requests"), enabled=True)


def project_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.project_summary(*_tables(spark, tables), YEAR)


def group_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.group_summary(*_tables(spark, tables), YEAR).drop("projects_with_commits")


def raw_activity_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.raw_activity_counts(*_tables(spark, tables), YEAR)


def top_project_contributors_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.top_project_contributors(read_table(spark, tables, "commits"), YEAR, TOP_N)


def top_group_contributors_job(spark: SparkSession, tables: str) -> DataFrame:
    return G.top_group_contributors(read_table(spark, tables, "commits"), read_table(spark, tables, "projects"),
                                    YEAR, TOP_N)


def write_group_activity_report(projects: DataFrame, commits: DataFrame, merge_requests: DataFrame,
                                year: int, path: str, n: int = TOP_N) -> DataFrame:
    """Write the yearly report as nested JSON documents and return one row per group.

    ``<path>/projects``: one document per project with its totals, its top ``n``
    contributors and its merge requests of the year with their counted comments.
    ``<path>/groups``: one document per group with the group totals and top ``n``.
    ``<path>/pages``: the project documents of projects with at least one counted
    commit, which is what the report pages show.
    Nested lists are built per project or per group with ``collect_list`` of rows
    already cut to the top ``n`` or to one project's merge requests.
    """
    summary = G.project_summary(projects, commits, merge_requests, year)
    top_p = G.top_project_contributors(commits, year, n)
    top_g = G.top_group_contributors(commits, projects, year, n)
    mrs = G.merge_requests_in_year(merge_requests, projects, year).join(
        merge_requests.select("mr_id", G.comment_count(F.col("notes")).alias("comments"),
                              G.counted_comments(F.col("notes")).alias("review_comments")), "mr_id")

    top_p_docs = top_p.groupBy("project_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "author", "commits"))).alias("top10"))
    mr_docs = mrs.groupBy("project_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", "mr_id", "iid", "title", "state", "created_at", "url", "comments", "review_comments"))).alias("mr_list"))
    project_docs = (summary.join(top_p_docs, "project_id", "left").join(mr_docs, "project_id", "left")
                           .join(projects.select("project_id", "group_name", "web_url"), "project_id"))
    project_docs = project_docs.select(
        "project_id", "group_id", "group_name", "name", "web_url",
        F.struct("commits", "authors", "merge_requests", "comments").alias("totals"),
        F.coalesce("top10", F.array()).alias("top10"), F.coalesce("mr_list", F.array()).alias("merge_requests"))
    project_docs.write.mode("overwrite").json(f"{path}/projects")
    project_docs.filter(F.col("totals.commits") > 0).write.mode("overwrite").json(f"{path}/pages")

    groups = G.group_summary(projects, commits, merge_requests, year, summary=summary)
    names = projects.groupBy("group_id").agg(F.min("group_name").alias("group_name"))
    top_g_docs = top_g.groupBy("group_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "author", "commits"))).alias("top10"))
    group_rows = groups.join(names, "group_id")
    group_docs = group_rows.join(top_g_docs, "group_id", "left").select(
        "group_id", "group_name",
        F.struct("projects", "projects_with_commits", "commits", "authors", "merge_requests", "comments").alias("totals"),
        F.coalesce("top10", F.array()).alias("top10"))
    group_docs.write.mode("overwrite").json(f"{path}/groups")

    written = group_docs.sparkSession.read.schema(group_docs.schema).json(f"{path}/groups")
    return written.select("group_id", "group_name", "totals.projects", "totals.projects_with_commits",
                          "totals.commits", "totals.authors", "totals.merge_requests", "totals.comments")


def group_activity_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return write_group_activity_report(*_tables(spark, tables), YEAR, run_path(spark, "group_activity_report"))


# --- the same results stated in SQL ---------------------------------------------------

_COUNTED = """
counted AS (
  SELECT DISTINCT ON (project_id, commit_id) project_id, commit_id, title, message, author, created_at
  FROM commits
  WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND NOT starts_with(coalesce(title, ''), 'Merge branch')
)"""

_SYSTEM = """(regexp_matches(n.body, '^Added [0-9]+ commit') OR starts_with(n.body, 'Status changed to')
              OR starts_with(n.body, 'mentioned in') OR starts_with(n.body, 'Reassigned to'))"""

_NOTES = f"""
notes AS (
  SELECT mr_id, CAST(pos - 1 AS INTEGER) AS pos, n.author AS author, n.body AS note,
         coalesce({_SYSTEM}, false) AS system
  FROM (SELECT mr_id, unnest(notes) AS n, generate_subscripts(notes, 1) AS pos FROM merge_requests)
)"""

_MRS_2024 = """
mrs AS (
  SELECT * FROM merge_requests
  WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)"""

FILTER_COMMITS_SQL = f"WITH {_COUNTED} SELECT * FROM counted"

FILTER_MERGE_REQUESTS_SQL = f"""
WITH {_MRS_2024}
SELECT m.mr_id, m.project_id, m.iid, m.title, m.state, m.created_at,
       p.web_url || '/merge_requests/' || CAST(m.iid AS VARCHAR) AS url,
       CAST(row_number() OVER (PARTITION BY m.project_id ORDER BY m.created_at DESC, m.mr_id) AS INTEGER) AS rank
FROM mrs m LEFT JOIN projects p ON p.project_id = m.project_id
"""

FILTER_REVIEW_COMMENTS_SQL = f"WITH {_NOTES} SELECT mr_id, pos, author, note FROM notes WHERE NOT system"

AUTHOR_COMMIT_COUNTS_SQL = f"""
WITH {_COUNTED} SELECT project_id, author, count(*) AS commits FROM counted GROUP BY 1, 2
"""

MR_COMMENT_COUNTS_SQL = f"""
WITH {_NOTES},
c AS (SELECT mr_id, count(*) AS comments FROM notes WHERE NOT system GROUP BY 1)
SELECT m.mr_id, coalesce(c.comments, 0) AS comments, coalesce(c.comments, 0) > 0 AS has_comments
FROM merge_requests m LEFT JOIN c ON c.mr_id = m.mr_id
"""

_PROJECT_SUMMARY = f"""
{_COUNTED}, {_MRS_2024}, {_NOTES},
pc AS (SELECT project_id, count(*) AS commits, count(DISTINCT author) AS authors FROM counted GROUP BY 1),
pm AS (SELECT project_id, count(*) AS merge_requests FROM mrs GROUP BY 1),
pn AS (SELECT m.project_id, count(*) AS comments FROM mrs m JOIN notes n ON n.mr_id = m.mr_id
       WHERE NOT n.system GROUP BY 1),
summary AS (
  SELECT p.project_id, p.group_id, p.name, coalesce(pc.commits, 0) AS commits, coalesce(pc.authors, 0) AS authors,
         coalesce(pm.merge_requests, 0) AS merge_requests, coalesce(pn.comments, 0) AS comments
  FROM projects p LEFT JOIN pc ON pc.project_id = p.project_id LEFT JOIN pm ON pm.project_id = p.project_id
  LEFT JOIN pn ON pn.project_id = p.project_id
)"""

PROJECT_SUMMARY_SQL = f"WITH {_PROJECT_SUMMARY} SELECT * FROM summary"

_GROUP_SUMMARY = f"""
{_PROJECT_SUMMARY},
ga AS (SELECT p.group_id, count(DISTINCT c.author) AS authors
       FROM counted c JOIN projects p ON p.project_id = c.project_id GROUP BY 1),
groups AS (
  SELECT s.group_id, count(*) AS projects, CAST(sum(s.commits) AS BIGINT) AS commits,
         coalesce(max(ga.authors), 0) AS authors, CAST(sum(s.merge_requests) AS BIGINT) AS merge_requests,
         CAST(sum(s.comments) AS BIGINT) AS comments, count(*) FILTER (WHERE s.commits > 0) AS projects_with_commits
  FROM summary s LEFT JOIN ga ON ga.group_id = s.group_id GROUP BY 1
)"""

GROUP_SUMMARY_SQL = f"""
WITH {_GROUP_SUMMARY}
SELECT group_id, projects, commits, authors, merge_requests, comments FROM groups
"""

GROUP_ACTIVITY_REPORT_SQL = f"""
WITH {_GROUP_SUMMARY},
names AS (SELECT group_id, min(group_name) AS group_name FROM projects GROUP BY 1)
SELECT g.group_id, n.group_name, g.projects, g.projects_with_commits, g.commits, g.authors, g.merge_requests,
       g.comments
FROM groups g JOIN names n ON n.group_id = g.group_id
"""

RAW_ACTIVITY_COUNTS_SQL = """
WITH c AS (SELECT project_id, count(DISTINCT commit_id) AS commits FROM commits
           WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
             AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1),
m AS (SELECT project_id, count(*) AS merge_requests FROM merge_requests GROUP BY 1)
SELECT p.project_id, coalesce(c.commits, 0) AS commits, coalesce(m.merge_requests, 0) AS merge_requests
FROM projects p LEFT JOIN c ON c.project_id = p.project_id LEFT JOIN m ON m.project_id = p.project_id
"""

TOP_PROJECT_CONTRIBUTORS_SQL = f"""
WITH {_COUNTED},
a AS (SELECT project_id, author, count(*) AS commits FROM counted GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY commits DESC, author) AS rank FROM a)
SELECT project_id, CAST(rank AS INTEGER) AS rank, author, commits FROM r WHERE rank <= 10
"""

TOP_GROUP_CONTRIBUTORS_SQL = f"""
WITH {_COUNTED},
a AS (SELECT p.group_id, c.author, count(*) AS commits FROM counted c JOIN projects p ON p.project_id = c.project_id
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY commits DESC, author) AS rank FROM a)
SELECT group_id, CAST(rank AS INTEGER) AS rank, author, commits FROM r WHERE rank <= 10
"""

MERGE_REQUEST_DOCUMENTS_SQL = """
WITH m AS (
  SELECT m.*, p.web_url, list_filter(coalesce(notes, []), lambda n: NOT coalesce(
      regexp_matches(n.body, '^Added [0-9]+ commit') OR starts_with(n.body, 'Status changed to')
      OR starts_with(n.body, 'mentioned in') OR starts_with(n.body, 'Reassigned to'), false)) AS kept
  FROM merge_requests m LEFT JOIN projects p USING (project_id) WHERE year(m.created_at AT TIME ZONE 'UTC') = 2024)
SELECT mr_id, project_id, title, description, web_url || '/merge_requests/' || iid AS url, CAST(len(kept) AS BIGINT) AS comment_count,
       list_transform(kept, lambda n: {'author': n.author, 'note': n.body}) AS comments
FROM m
"""
