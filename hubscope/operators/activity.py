"""Yearly activity of group projects: commits, merge requests and review comments.

Counted commits are those of one UTC year whose title does not start with
``Merge branch`` (exact case), each (project, commit) once. Review comments are the
notes of a merge request minus system notes. Counting notes is done with higher-order
functions on each merge request's own ``notes`` array, so it needs no explode and no
shuffle. Per-project facts are aggregated first and joined to ``projects`` afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscope.functions.ranking import rank_rows
from hubscope.functions.time import in_year

MERGE_PREFIX = "Merge branch"
# System notes a host adds to a merge request: commits pushed, state changes, mentions
# and reassignments. Matching is exact case and anchored at the start of the note.
SYSTEM_NOTE_PATTERN = r"^Added [0-9]+ commit"
SYSTEM_NOTE_PREFIXES = ("Status changed to", "mentioned in", "Reassigned to")


def counted_commits(commits: DataFrame, year: int) -> DataFrame:
    """Commits of ``year`` that are not branch merges, one row per (project_id, commit_id)."""
    kept = commits.filter(in_year("created_at", year)).filter(
        ~F.coalesce(F.col("title"), F.lit("")).startswith(MERGE_PREFIX))
    return kept.dropDuplicates(["project_id", "commit_id"])


def is_system_note(body: Column) -> Column:
    """True for a system note; NULL bodies are not system notes."""
    test = body.rlike(SYSTEM_NOTE_PATTERN)
    for prefix in SYSTEM_NOTE_PREFIXES:
        test = test | body.startswith(prefix)
    return F.coalesce(test, F.lit(False))


def review_comments(merge_requests: DataFrame) -> DataFrame:
    """(mr_id, pos, author, note): each note that is not a system note, with its 0-based position."""
    notes = merge_requests.select("mr_id", F.posexplode("notes").alias("pos", "n"))
    return (notes.filter(~is_system_note(F.col("n.body")))
                 .select("mr_id", F.col("pos").cast("int").alias("pos"), F.col("n.author").alias("author"),
                         F.col("n.body").alias("note")))


def comment_count(notes: Column) -> Column:
    """Number of review comments in a notes array, computed in place."""
    kept = F.filter(notes, lambda n: ~is_system_note(n["body"]))
    return F.coalesce(F.size(kept), F.lit(0)).cast("bigint")


def counted_comments(notes: Column) -> Column:
    """The review comments of a notes array as (author, note), in its order."""
    kept = F.filter(notes, lambda n: ~is_system_note(n["body"]))
    return F.coalesce(F.transform(kept, lambda n: F.struct(n["author"].alias("author"), n["body"].alias("note"))), F.array())


def mr_comment_counts(merge_requests: DataFrame, enabled: bool = True) -> DataFrame:
    """(mr_id, comments, has_comments); all zero when counting is disabled."""
    comments = comment_count(F.col("notes")) if enabled else F.lit(0).cast("bigint")
    out = merge_requests.select("mr_id", comments.alias("comments"))
    return out.withColumn("has_comments", F.col("comments") > 0)


def merge_requests_in_year(merge_requests: DataFrame, projects: DataFrame, year: int) -> DataFrame:
    """Merge requests created in ``year`` (any state) with their web url and their rank
    within the project, newest first (ties by mr_id)."""
    mrs = merge_requests.filter(in_year("created_at", year))
    urls = projects.select("project_id", "web_url")
    mrs = mrs.join(urls, "project_id", "left").withColumn(
        "url", F.concat(F.col("web_url"), F.lit("/merge_requests/"), F.col("iid").cast("string")))
    ranked = rank_rows(mrs, ["project_id"], [F.col("created_at").desc(), F.col("mr_id").asc()])
    return ranked.select("mr_id", "project_id", "iid", "title", "state", "created_at", "url", "rank")


def merge_request_documents(merge_requests: DataFrame, projects: DataFrame, year: int) -> DataFrame:
    """Each merge request created in ``year`` with its url, texts and review comments in their listed order."""
    urls = projects.select("project_id", "web_url")
    comments = counted_comments(F.col("notes"))
    return (merge_requests.filter(in_year("created_at", year)).join(urls, "project_id", "left").select(
        "mr_id", "project_id", "title", "description",
        F.concat(F.col("web_url"), F.lit("/merge_requests/"), F.col("iid").cast("string")).alias("url"),
        F.size(comments).cast("bigint").alias("comment_count"), comments.alias("comments")))


def author_commit_counts(commits: DataFrame, year: int) -> DataFrame:
    """(project_id, author, commits): counted commits per project and exact author name."""
    return (counted_commits(commits, year).groupBy("project_id", "author")
            .agg(F.count("*").alias("commits")))


def project_summary(projects: DataFrame, commits: DataFrame, merge_requests: DataFrame, year: int) -> DataFrame:
    """Per project: counted commits, distinct authors, merge requests of the year and their
    review comments (a comment counts in its merge request's year). Zeros where idle."""
    per_commit = counted_commits(commits, year).groupBy("project_id").agg(
        F.count("*").alias("commits"), F.countDistinct("author").alias("authors"))
    per_mr = (merge_requests.filter(in_year("created_at", year))
              .groupBy("project_id").agg(F.count("*").alias("merge_requests"),
                                         F.sum(comment_count(F.col("notes"))).alias("comments")))
    zero = F.lit(0).cast("bigint")
    out = projects.select("project_id", "group_id", "name").join(per_commit, "project_id", "left").join(
        per_mr, "project_id", "left")
    return out.select("project_id", "group_id", "name",
                      *[F.coalesce(c, zero).alias(c) for c in ("commits", "authors", "merge_requests", "comments")])


def group_summary(projects: DataFrame, commits: DataFrame, merge_requests: DataFrame, year: int,
                  summary: DataFrame | None = None) -> DataFrame:
    """Per group: projects, summed project counts, and authors counted once across the group."""
    summary = summary if summary is not None else project_summary(projects, commits, merge_requests, year)
    sums = summary.groupBy("group_id").agg(
        F.count("*").alias("projects"), F.sum("commits").alias("commits"),
        F.sum("merge_requests").alias("merge_requests"), F.sum("comments").alias("comments"),
        F.count_if(F.col("commits") > 0).alias("projects_with_commits"))
    pairs = counted_commits(commits, year).select("project_id", "author").distinct()
    authors = (pairs.join(projects.select("project_id", "group_id"), "project_id")
                    .groupBy("group_id").agg(F.countDistinct("author").alias("authors")))
    out = sums.join(authors, "group_id", "left")
    return out.select("group_id", "projects", "commits", F.coalesce("authors", F.lit(0).cast("bigint")).alias("authors"),
                      "merge_requests", "comments", "projects_with_commits")


def raw_activity_counts(projects: DataFrame, commits: DataFrame, merge_requests: DataFrame, year: int) -> DataFrame:
    """Per project: distinct commits of ``year`` including merges, and merge requests of all years."""
    per_commit = (commits.filter(in_year("created_at", year)).groupBy("project_id")
                  .agg(F.countDistinct("commit_id").alias("commits")))
    per_mr = merge_requests.groupBy("project_id").agg(F.count("*").alias("merge_requests"))
    zero = F.lit(0).cast("bigint")
    out = projects.select("project_id").join(per_commit, "project_id", "left").join(per_mr, "project_id", "left")
    return out.select("project_id", F.coalesce("commits", zero).alias("commits"),
                      F.coalesce("merge_requests", zero).alias("merge_requests"))


def top_project_contributors(commits: DataFrame, year: int, n: int = 10) -> DataFrame:
    """The ``n`` authors with most counted commits per project (ties by author)."""
    counts = author_commit_counts(commits, year)
    ranked = rank_rows(counts, ["project_id"], [F.col("commits").desc(), F.col("author").asc()], limit=n)
    return ranked.select("project_id", "rank", "author", "commits")


def top_group_contributors(commits: DataFrame, projects: DataFrame, year: int, n: int = 10) -> DataFrame:
    """The ``n`` authors with most counted commits across each group's projects, as true sums."""
    counts = author_commit_counts(commits, year).join(projects.select("project_id", "group_id"), "project_id")
    per_group = counts.groupBy("group_id", "author").agg(F.sum("commits").alias("commits"))
    ranked = rank_rows(per_group, ["group_id"], [F.col("commits").desc(), F.col("author").asc()], limit=n)
    return ranked.select("group_id", "rank", "author", "commits")


def resolve_groups(projects: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve group names (column ``group_name``) to exactly one group id.

    Returns (resolved: group_name, group_id) and (rejects: group_name, reason) where the
    reason is ``no such group`` or ``ambiguous``.
    """
    groups = projects.groupBy("group_name").agg(F.countDistinct("group_id").alias("n"),
                                                F.min("group_id").alias("group_id"))
    looked = names.select("group_name").distinct().join(groups, "group_name", "left")
    resolved = looked.filter(F.col("n") == 1).select("group_name", "group_id")
    rejects = looked.filter(F.coalesce(F.col("n"), F.lit(0)) != 1).select(
        "group_name", F.when(F.col("n").isNull(), F.lit("no such group")).otherwise(F.lit("ambiguous")).alias("reason"))
    return resolved, rejects


def group_projects(projects: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(group_name, group_id, project_id) for every project of each uniquely resolved name,
    and the rejected names with their reason."""
    resolved, rejects = resolve_groups(projects, names)
    rows = resolved.join(projects.select("group_id", "project_id"), "group_id")
    return rows.select("group_name", "group_id", "project_id"), rejects
