"""Repository discovery jobs over ``repos``, ``users`` and the reply archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.operators import discovery as D
from hubscope.plans.archive import NORMALIZED_EVENT_FETCHES_SQL
from hubscope.sources import archive as R
from hubscope.sources.tables import read_table

WANTED_LANGUAGES = ["Go", "rust", "Python"]
TREE_PATHS = ["README.md", "LICENSE", "go.mod", "package.json", "Dockerfile"]
CREATED_RANGES = [("2020-01-01", "2020-12-31"), ("2020-07-01", "2021-06-30"), ("2024-01-01", "2024-01-31")]
WINDOW_START, WINDOW_STEP, AS_OF = "2014-01-01", "month", "2026-07-01T00:00:00Z"
TRENDING_AS_OF = "2026-06-01T00:00:00Z"
FEED_PAGE, FEED_COUNT, FEED_PER_PAGE = 2, 2, 30
TOP_PER_LANGUAGE = 100


def validate_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.validate_repos(read_table(spark, tables, "repos"))


def filter_wanted_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    repos = read_table(spark, tables, "repos")
    langs = R.body_elements(read_table(spark, tables, "responses"), ["languages"], R.OBJECT, R.S.LANGUAGES_BODY)
    langs = langs.filter(F.col("repo_id").isNotNull()).select("repo_id", F.explode(F.map_keys("e")).alias("language"))
    return D.filter_wanted_languages(repos, langs, WANTED_LANGUAGES).select("repo_id", "full_name", "language")


def find_tree_paths_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.find_tree_paths(R.ingest_tree(read_table(spark, tables, "responses")), TREE_PATHS)


def repos_created_in_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.repos_created_in(read_table(spark, tables, "repos"), CREATED_RANGES, None, "stars", "desc")


def creation_windows_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.creation_windows(read_table(spark, tables, "repos"), WINDOW_START, WINDOW_STEP, AS_OF)


def trending_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.trending_repos(read_table(spark, tables, "repos"), TRENDING_AS_OF, None, 7, 30)


def top_repos_by_language_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.top_repos_by_language(read_table(spark, tables, "repos"), TOP_PER_LANGUAGE, keep_forks=False)


def event_feed_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    events = R.normalize_events(read_table(spark, tables, "responses"), AS_OF)
    return D.event_feed_pages(events, FEED_PAGE, FEED_COUNT, FEED_PER_PAGE)


def recently_updated_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.recently_updated_repos(read_table(spark, tables, "repos"), 1, 100)


def starred_repo_updates_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.starred_repo_updates(read_table(spark, tables, "user_repos"), read_table(spark, tables, "repos"), 1, 100)


def fingerprint_records_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.fingerprint_records(read_table(spark, tables, "repos"))


def attach_owners_job(spark: SparkSession, tables: str) -> DataFrame:
    return D.attach_owners(read_table(spark, tables, "repos"), read_table(spark, tables, "users"),
                           R.fetched_profiles(read_table(spark, tables, "responses")))


# --- the same results stated in SQL ---------------------------------------------------

VALIDATE_REPOS_SQL = """
WITH m AS (
  SELECT repo_id, list_filter([
    CASE WHEN repo_id IS NULL THEN 'ID' END, CASE WHEN name IS NULL THEN 'Name' END,
    CASE WHEN language IS NULL THEN 'Language' END, CASE WHEN clone_url IS NULL THEN 'CloneURL' END,
    CASE WHEN owner_id IS NULL AND owner_login IS NULL THEN 'Owner' WHEN owner_login IS NULL THEN 'Owner.Login' END,
    CASE WHEN fork IS NULL THEN 'Fork' END], lambda x: x IS NOT NULL) AS missing
  FROM repos
)
SELECT repo_id, len(missing) = 0 AS valid, missing FROM m
"""

FILTER_WANTED_LANGUAGES_SQL = """
WITH langs AS (
  SELECT DISTINCT repo_id FROM (SELECT repo_id, unnest(json_keys(body)) AS k FROM responses
                                WHERE entity = 'languages' AND repo_id IS NOT NULL AND json_valid(body)
                                  AND json_type(body) = 'OBJECT')
  WHERE lower(k) IN ('go', 'rust', 'python')
)
SELECT r.repo_id, r.full_name, r.language FROM repos r
WHERE r.language IN ('Go', 'rust', 'Python') OR r.repo_id IN (SELECT repo_id FROM langs)
"""

TRENDING_REPOS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, repo_id, full_name, stargazers_count FROM (
  SELECT *, row_number() OVER (ORDER BY stargazers_count DESC, repo_id) AS rank FROM repos
  WHERE CAST(timezone('UTC', created_at) AS DATE) > DATE '2026-05-25'
) WHERE rank <= 30
"""

REPOS_CREATED_IN_SQL = """
WITH ranges(lo, hi) AS (VALUES (DATE '2020-01-01', DATE '2020-12-31'), (DATE '2020-07-01', DATE '2021-06-30'),
                               (DATE '2024-01-01', DATE '2024-01-31'))
SELECT g.lo AS range_start,
       CAST(row_number() OVER (PARTITION BY g.lo ORDER BY r.stargazers_count DESC, r.repo_id) AS INTEGER) AS rank,
       r.repo_id, r.stargazers_count
FROM repos r JOIN ranges g ON CAST(timezone('UTC', r.created_at) AS DATE) BETWEEN g.lo AND g.hi
"""

_VALID = """(repo_id IS NOT NULL AND name IS NOT NULL AND language IS NOT NULL AND clone_url IS NOT NULL
             AND owner_login IS NOT NULL AND fork IS NOT NULL)"""

TOP_REPOS_BY_LANGUAGE_SQL = f"""
SELECT language, CAST(rank AS INTEGER) AS rank, repo_id, stargazers_count FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY stargazers_count DESC, repo_id) AS rank
  FROM repos WHERE {_VALID} AND NOT fork
) WHERE rank <= 100
"""

RECENTLY_UPDATED_REPOS_SQL = """
SELECT owner_login, CAST(position AS INTEGER) AS position, repo_id, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_login ORDER BY updated_at DESC, repo_id) AS position
  FROM repos WHERE owner_login IS NOT NULL
) WHERE position <= 100
"""

STARRED_REPO_UPDATES_SQL = """
SELECT login, CAST(position AS INTEGER) AS position, repo_id, updated_at FROM (
  SELECT login, repo_id, updated_at,
         row_number() OVER (PARTITION BY login ORDER BY updated_at DESC, repo_id) AS position
  FROM (SELECT DISTINCT login, repo FROM user_repos WHERE relation = 'starred') u JOIN repos r ON r.full_name = u.repo
) WHERE position <= 100
"""

FIND_TREE_PATHS_SQL = """
WITH t AS (
  SELECT repo_id, arg_max(body, (fetched_at, request_url)) AS body FROM responses
  WHERE entity = 'tree' AND repo_id IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' GROUP BY 1
),
e AS (
  SELECT repo_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos, unnest(l) AS x
  FROM (SELECT repo_id, CAST(json_extract(body, '$.tree') AS JSON[]) AS l FROM t)
),
p AS (
  SELECT repo_id, json_extract_string(x, '$.path') AS path, pos, json_extract_string(x, '$.sha') AS sha,
         CAST(json_extract(x, '$.size') AS BIGINT) AS size FROM e
)
SELECT repo_id, path, min(pos) AS pos, arg_min(sha, pos) AS sha, arg_min(size, pos) AS size FROM p
WHERE path IN ('README.md', 'LICENSE', 'go.mod', 'package.json', 'Dockerfile') GROUP BY 1, 2
"""

ATTACH_OWNERS_SQL = """
WITH f AS (
  SELECT login, arg_max(id, (fetched_at, request_url, pos)) AS user_id FROM (
    SELECT json_extract_string(e, '$.login') AS login, TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS id,
           fetched_at, request_url, pos
    FROM (SELECT fetched_at, request_url,
                 CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON[]) ELSE [CAST(body AS JSON)] END AS l,
                 generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS e
          FROM responses WHERE entity = 'user' AND json_valid(body) AND json_type(body) IN ('ARRAY', 'OBJECT'))
  ) WHERE login IS NOT NULL GROUP BY 1
)
SELECT r.repo_id, r.owner_login, coalesce(u.user_id, f.user_id) AS owner_id,
       CASE WHEN u.user_id IS NOT NULL THEN 'stored' ELSE 'fetched' END AS owner_source
FROM repos r LEFT JOIN users u ON u.login = r.owner_login LEFT JOIN f ON f.login = r.owner_login
WHERE u.user_id IS NOT NULL OR f.user_id IS NOT NULL
"""

# Consecutive monthly windows from 2014-01-01: each ends on the same day number one month
# later (rolled forward past the month's end) and the next starts the day after.
MONTH_WINDOWS_SQL = """
WITH RECURSIVE w(s, e) AS (
  SELECT DATE '2014-01-01',
         CAST(CAST(date_trunc('month', DATE '2014-01-01') AS DATE) + INTERVAL 1 MONTH AS DATE) + CAST(day(DATE '2014-01-01') - 1 AS INTEGER)
  UNION ALL
  SELECT e + 1, CAST(CAST(date_trunc('month', e + 1) AS DATE) + INTERVAL 1 MONTH AS DATE) + CAST(day(e + 1) - 1 AS INTEGER)
  FROM w WHERE e + 1 <= DATE '2026-07-01'
)
SELECT s, e FROM w
"""

CREATION_WINDOWS_SQL = f"""
WITH w AS ({MONTH_WINDOWS_SQL})
SELECT r.repo_id, w.s AS window_start, w.e AS window_end
FROM repos r JOIN w ON CAST(timezone('UTC', r.created_at) AS DATE) BETWEEN w.s AND w.e
"""


def event_feed_pages_sql(page: int, count: int, per_page: int) -> str:
    """Pages ``page`` to ``page + count - 1`` of each receiver's normalized events."""
    return f"""
WITH ev AS ({NORMALIZED_EVENT_FETCHES_SQL}),
first AS (
  SELECT receiver, event_id, what, occurred_at FROM (
    SELECT *, row_number() OVER (PARTITION BY receiver, event_id ORDER BY fetched_at, request_url, pos) AS rn FROM ev)
  WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY receiver ORDER BY occurred_at DESC, event_id) AS position FROM first
)
SELECT receiver, CAST(ceil(position / {per_page}) AS INTEGER) AS page, CAST(position AS INTEGER) AS position,
       event_id, what, occurred_at
FROM ranked
WHERE position > {(page - 1) * per_page} AND position <= {(page + count - 1) * per_page}
"""


EVENT_FEED_PAGES_SQL = event_feed_pages_sql(FEED_PAGE, FEED_COUNT, FEED_PER_PAGE)
