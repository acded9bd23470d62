"""Jobs that turn the archive of raw API replies (``responses``) into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.sources import archive as R
from hubscope.session import run_path
from hubscope.sources.tables import read_table, write_table

AS_OF = "2026-07-01T00:00:00Z"


def _responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "responses")


def ingest_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    responses = _responses(spark, tables)
    rejects = R.reject_rows(responses.filter(F.col("entity").isin("repo", "repo_list")))
    write_table(rejects.select("request_url", "entity", "reason").unionByName(
        R.repo_element_rejects(responses).select("request_url", "entity", "reason")),
        run_path(spark, "ingest_repos", "rejects"))
    repos = R.ingest_repos(responses)
    return repos.select("repo_id", "full_name", "owner_login", "language", "stargazers_count", "fork", "created_at")


def ingest_starred_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_starred(_responses(spark, tables))


def ingest_users_job(spark: SparkSession, tables: str) -> DataFrame:
    users = R.ingest_users(_responses(spark, tables))
    return users.select("user_id", "login", "type", "name", "followers_count", "created_at")


def ingest_follows_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_follows(_responses(spark, tables))


def ingest_memberships_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_memberships(_responses(spark, tables))


def ingest_topics_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_topics(_responses(spark, tables))


def ingest_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_languages(_responses(spark, tables))


def ingest_tree_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_tree(_responses(spark, tables))


def ingest_readmes_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_readmes(_responses(spark, tables))


def ingest_branch_heads_job(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_branch_heads(_responses(spark, tables))


def ingest_project_activity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Commit rows are returned; note rows and rejected pages are written beside them."""
    responses = _responses(spark, tables)
    base = run_path(spark, "ingest_project_activity")
    write_table(R.ingest_mr_notes(responses), f"{base}/mr_notes")
    write_table(R.reject_rows(responses.filter(F.col("entity").isin("project_commits", "mr_notes"))),
                f"{base}/rejects")
    commits = R.ingest_project_commits(responses)
    write_table(commits, f"{base}/commits")
    return commits.select("project_id", "commit_id", "title", "author", "created_at")


def normalize_stars_job(spark: SparkSession, tables: str) -> DataFrame:
    stars = R.normalize_stars(_responses(spark, tables), AS_OF)
    return stars.select("request_url", "fetched_at", "pos", "service", "remote_id", "full_name", "url", "language",
                        "stargazers", "starred_at", "error")


def normalize_events_job(spark: SparkSession, tables: str) -> DataFrame:
    events = R.normalize_events(_responses(spark, tables), AS_OF)
    return events.select("receiver", "event_id", "who", "what", "which", "url", "occurred_at")


# Keyed entities of the archive and the columns that identify one record.
ARCHIVE_KEYS = {"repo": ["id"], "user": ["id"], "branch": ["repo_id", "branch"]}


def ingest_api_archive(responses: DataFrame, path: str) -> DataFrame:
    """Parse every archived reply into one typed table per entity under ``path``.

    Exact repeat rows count once. A body that is not JSON, or has the wrong shape for
    its entity, goes to ``<path>/rejects`` with its reason. Keyed entities (repository
    and user by id, branch head by repository and branch) keep the latest fetch.
    Returns per entity: fetched, parsed and rejected distinct rows and the records
    written. Rerunning over the same archive rewrites the same tables.
    """
    rows = responses.dropDuplicates()
    rejects = R.reject_rows(rows)
    write_table(rejects.select("request_url", "fetched_at", "entity", "reason"), f"{path}/rejects")

    fetched = rows.groupBy("entity").agg(F.count("*").alias("fetched"))
    rejected = rejects.groupBy("entity").agg(F.count("*").alias("rejected"))

    tables = {
        "repo": R.ingest_repos(rows.filter(F.col("entity") == "repo")),
        "repo_list": R.body_elements(rows, ["repo_list"], R.ARRAY, R.S.REPO_ELEMENT).select(
            "request_url", "fetched_at", "pos", *R.repo_row()),
        "user": R.ingest_users(rows, allow_lists=True),
        "topics": R.body_elements(rows, ["topics"], R.OBJECT, R.S.TOPICS_BODY).select(
            "request_url", "fetched_at", "repo_id", F.col("e.names").alias("names")),
        "languages": R.body_elements(rows, ["languages"], R.OBJECT, R.S.LANGUAGES_BODY).select(
            "request_url", "fetched_at", "repo_id", F.col("e").alias("languages")),
        "tree": R.body_elements(rows, ["tree"], R.OBJECT, R.S.TREE_BODY).select(
            "request_url", "fetched_at", "repo_id", F.col("e.sha").alias("sha"), F.col("e.tree").alias("tree")),
        "readme": R.body_elements(rows, ["readme"], R.OBJECT, R.S.README_BODY).select(
            "request_url", "fetched_at", "repo_id", "e.*"),
        "branch": R.ingest_branch_heads(rows),
        "followers": R.body_elements(rows, ["followers"], R.ARRAY, R.S.ACCOUNT_ELEMENT).select(
            "request_url", "fetched_at", "owner", "pos", "e.*"),
        "following": R.body_elements(rows, ["following"], R.ARRAY, R.S.ACCOUNT_ELEMENT).select(
            "request_url", "fetched_at", "owner", "pos", "e.*"),
        "starred": R.normalize_stars(rows, AS_OF),
        "events": R.event_rows(rows),
        "project_commits": R.body_elements(rows, ["project_commits"], R.ARRAY, R.S.PROJECT_COMMIT_ELEMENT).select(
            "request_url", "fetched_at", "pos", "e.*"),
        "mr_notes": R.body_elements(rows, ["mr_notes"], R.ARRAY, R.S.MR_NOTE_ELEMENT).select(
            "request_url", "fetched_at", "pos", F.col("e.author.name").alias("author"), F.col("e.body").alias("body")),
    }
    spark = responses.sparkSession
    counts = []
    for entity, table in tables.items():
        target = f"{path}/{entity}"
        write_table(table, target)
        written = spark.read.parquet(target).select(F.lit(entity).alias("entity"))
        counts.append(written)
    records = counts[0]
    for c in counts[1:]:
        records = records.unionByName(c)
    records = records.groupBy("entity").agg(F.count("*").alias("records"))
    zero = F.lit(0).cast("bigint")
    out = fetched.join(rejected, "entity", "left").join(records, "entity", "left")
    return out.select("entity", "fetched", (F.col("fetched") - F.coalesce("rejected", zero)).alias("parsed"),
                      F.coalesce("rejected", zero).alias("rejected"), F.coalesce("records", zero).alias("records"))


def ingest_api_archive_job(spark: SparkSession, tables: str) -> DataFrame:
    return ingest_api_archive(_responses(spark, tables), run_path(spark, "ingest_api_archive"))


# --- the same results stated in SQL ---------------------------------------------------

def _elements(entity: str, shape: str) -> str:
    """DuckDB rows (request_url, fetched_at, owner, repo_id, branch, service, pos, e) of accepted bodies."""
    if shape == "array":
        cond, elems = "json_type(body) = 'ARRAY'", "CAST(body AS JSON[])"
    elif shape == "object":
        cond, elems = "json_type(body) = 'OBJECT'", "[CAST(body AS JSON)]"
    else:
        cond = "json_type(body) IN ('ARRAY', 'OBJECT')"
        elems = "CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON[]) ELSE [CAST(body AS JSON)] END"
    return f"""
    (SELECT request_url, fetched_at, owner, repo_id, branch, service, entity,
            CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos, unnest(l) AS e
     FROM (SELECT *, {elems} AS l FROM responses
           WHERE entity = '{entity}' AND json_valid(body) AND {cond}))"""


INGEST_TOPICS_SQL = f"""
WITH el AS {_elements('topics', 'object')},
latest AS (SELECT repo_id, arg_max(e, (fetched_at, request_url)) AS e FROM el WHERE repo_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT repo_id, t AS topic
FROM (SELECT repo_id, unnest(CAST(json_extract(e, '$.names') AS VARCHAR[])) AS t FROM latest) WHERE t IS NOT NULL
"""

INGEST_LANGUAGES_SQL = f"""
WITH el AS {_elements('languages', 'object')},
latest AS (SELECT repo_id, arg_max(e, (fetched_at, request_url)) AS e FROM el WHERE repo_id IS NOT NULL GROUP BY 1)
SELECT repo_id, k AS language, CAST(json_extract(e, '$."' || k || '"') AS BIGINT) AS bytes
FROM (SELECT repo_id, e, unnest(json_keys(e)) AS k FROM latest)
"""

INGEST_TREE_SQL = f"""
WITH el AS {_elements('tree', 'object')},
latest AS (SELECT repo_id, arg_max(e, (fetched_at, request_url)) AS e FROM el WHERE repo_id IS NOT NULL GROUP BY 1),
entries AS (
  SELECT repo_id, CAST(json_extract(e, '$.tree') AS JSON[]) AS l FROM latest
)
SELECT repo_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos,
       json_extract_string(unnest(l), '$.path') AS path, json_extract_string(unnest(l), '$.type') AS type,
       json_extract_string(unnest(l), '$.sha') AS sha, CAST(json_extract(unnest(l), '$.size') AS BIGINT) AS size
FROM entries
"""

INGEST_BRANCH_HEADS_SQL = f"""
WITH el AS {_elements('branch', 'object')}
SELECT repo_id, b AS branch, arg_max(json_extract_string(e, '$.commit.sha'), (fetched_at, request_url)) AS sha
FROM (SELECT *, coalesce(nullif(branch, ''), 'master') AS b FROM el WHERE repo_id IS NOT NULL)
GROUP BY 1, 2
"""

INGEST_PROJECT_ACTIVITY_SQL = f"""
WITH el AS {_elements('project_commits', 'array')},
x AS (
  SELECT TRY_CAST(nullif(regexp_extract(request_url, '/projects/([0-9]+)', 1), '') AS BIGINT) AS project_id,
         json_extract_string(e, '$.id') AS commit_id, json_extract_string(e, '$.title') AS title,
         json_extract_string(e, '$.author_name') AS author,
         TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS created_at, fetched_at, request_url, pos
  FROM el
)
SELECT project_id, commit_id, arg_max(title, (fetched_at, request_url, pos)) AS title,
       arg_max(author, (fetched_at, request_url, pos)) AS author,
       arg_max(created_at, (fetched_at, request_url, pos)) AS created_at
FROM x WHERE project_id IS NOT NULL AND commit_id IS NOT NULL
GROUP BY 1, 2
"""

INGEST_READMES_SQL = f"""
WITH el AS {_elements('readme', 'object')},
latest AS (SELECT repo_id, arg_max(e, (fetched_at, request_url)) AS e FROM el WHERE repo_id IS NOT NULL GROUP BY 1)
SELECT repo_id, json_extract_string(e, '$.sha') AS sha,
       try(decode(from_base64(regexp_replace(json_extract_string(e, '$.content'), '\\s+', '', 'g')))) AS text
FROM latest
"""

INGEST_FOLLOWS_SQL = f"""
WITH el AS (SELECT * FROM {_elements('followers', 'array')} UNION ALL SELECT * FROM {_elements('following', 'array')}),
x AS (SELECT entity, owner, json_extract_string(e, '$.login') AS login FROM el)
SELECT DISTINCT CASE WHEN entity = 'followers' THEN login ELSE owner END AS follower,
                CASE WHEN entity = 'followers' THEN owner ELSE login END AS followee
FROM x WHERE login IS NOT NULL AND owner IS NOT NULL
"""

INGEST_USERS_SQL = f"""
WITH el AS {_elements('user', 'object')},
x AS (SELECT TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS user_id, e, fetched_at, request_url FROM el)
SELECT user_id,
       arg_max(json_extract_string(e, '$.login'), (fetched_at, request_url)) AS login,
       arg_max(json_extract_string(e, '$.type'), (fetched_at, request_url)) AS type,
       arg_max(json_extract_string(e, '$.name'), (fetched_at, request_url)) AS name,
       arg_max(TRY_CAST(json_extract(e, '$.followers') AS BIGINT), (fetched_at, request_url)) AS followers_count,
       arg_max(TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ), (fetched_at, request_url)) AS created_at
FROM x WHERE user_id IS NOT NULL GROUP BY 1
"""

INGEST_REPOS_SQL = f"""
WITH el AS (SELECT * FROM {_elements('repo', 'either')} UNION ALL SELECT * FROM {_elements('repo_list', 'array')}),
x AS (SELECT TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS repo_id, e, (fetched_at, request_url, pos) AS o FROM el),
latest AS (SELECT repo_id, arg_max(e, o) AS e FROM x WHERE repo_id IS NOT NULL GROUP BY 1)
SELECT repo_id, json_extract_string(e, '$.full_name') AS full_name, json_extract_string(e, '$.owner.login') AS owner_login,
       json_extract_string(e, '$.language') AS language,
       TRY_CAST(json_extract(e, '$.stargazers_count') AS BIGINT) AS stargazers_count,
       TRY_CAST(json_extract(e, '$.fork') AS BOOLEAN) AS fork,
       TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS created_at
FROM latest
"""

INGEST_STARRED_SQL = f"""
WITH el AS {_elements('starred', 'array')},
x AS (
  SELECT service, owner AS login, fetched_at, request_url, pos,
         CASE WHEN service = 'github' THEN TRY_CAST(json_extract(e, '$.repo.id') AS BIGINT)
              ELSE TRY_CAST(json_extract(e, '$.id') AS BIGINT) END AS repo_id,
         CASE WHEN service = 'github' THEN json_extract_string(e, '$.repo.full_name')
              ELSE json_extract_string(e, '$.name_with_namespace') END AS repo,
         CASE WHEN service = 'github' THEN TRY_CAST(json_extract_string(e, '$.starred_at') AS TIMESTAMPTZ) END
           AS starred_at
  FROM el
)
SELECT service, login, repo_id, arg_max(repo, (fetched_at, request_url, pos)) AS repo,
       arg_max(starred_at, (fetched_at, request_url, pos)) AS starred_at
FROM x WHERE repo_id IS NOT NULL GROUP BY 1, 2, 3
"""

def _events_sql(with_fetch: bool) -> str:
    """Normalized events; ``with_fetch`` also keeps each row's request_url, fetched_at and pos."""
    fetch = "request_url, fetched_at, pos, " if with_fetch else ""
    return f"""
WITH el AS {_elements('events', 'array')},
x AS (
  SELECT owner AS receiver, request_url, fetched_at, pos, json_extract_string(e, '$.id') AS event_id,
         json_extract_string(e, '$.type') AS type,
         json_extract_string(e, '$.actor.login') AS actor, json_extract_string(e, '$.repo.name') AS repo_name,
         TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS created_at
  FROM el
)
SELECT receiver, {fetch}event_id, coalesce(actor, 'somebody') AS who,
       coalesce(CASE type WHEN 'CreateEvent' THEN 'created' WHEN 'DeleteEvent' THEN 'deleted'
                WHEN 'ForkEvent' THEN 'forked' WHEN 'IssueCommentEvent' THEN 'commented on an issue on'
                WHEN 'IssuesEvent' THEN 'opened an issue on' WHEN 'MemberEvent' THEN 'added someone to'
                WHEN 'PublicEvent' THEN 'made public' WHEN 'PullRequestEvent' THEN 'opened a pull request on'
                WHEN 'PushEvent' THEN 'pushed to' WHEN 'ReleaseEvent' THEN 'released' WHEN 'WatchEvent' THEN 'starred'
                END, 'did something with') AS what,
       coalesce(repo_name, 'some repository') AS which, coalesce('https://github.com/' || repo_name, '') AS url,
       coalesce(created_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS occurred_at
FROM x
"""


NORMALIZE_EVENTS_SQL = _events_sql(False)
NORMALIZED_EVENT_FETCHES_SQL = _events_sql(True)

NORMALIZE_STARS_SQL = f"""
WITH el AS {_elements('starred', 'array')},
x AS (
  SELECT request_url, fetched_at, pos, service,
         CASE WHEN service = 'github' THEN TRY_CAST(json_extract(e, '$.repo.id') AS BIGINT)
              ELSE TRY_CAST(json_extract(e, '$.id') AS BIGINT) END AS id,
         CASE WHEN service = 'github' THEN json_extract_string(e, '$.repo.full_name')
              ELSE json_extract_string(e, '$.name_with_namespace') END AS full_name,
         CASE WHEN service = 'github' THEN json_extract_string(e, '$.repo.clone_url')
              ELSE json_extract_string(e, '$.http_url_to_repo') END AS url,
         CASE WHEN service = 'github' THEN json_extract_string(e, '$.repo.language') END AS language,
         CASE WHEN service = 'github' THEN TRY_CAST(json_extract(e, '$.repo.stargazers_count') AS BIGINT)
              ELSE TRY_CAST(json_extract(e, '$.star_count') AS BIGINT) END AS stargazers,
         CASE WHEN service = 'github' THEN TRY_CAST(json_extract_string(e, '$.starred_at') AS TIMESTAMPTZ) END
           AS starred_at
  FROM el
)
SELECT request_url, fetched_at, pos, service, CAST(id AS VARCHAR) AS remote_id, full_name, url, language,
       coalesce(stargazers, 0) AS stargazers, coalesce(starred_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS starred_at,
       CASE WHEN id IS NULL THEN 'missing id' END AS error
FROM x
"""
