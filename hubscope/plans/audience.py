"""Audience jobs over ``user_repos``, ``users``, ``follows`` and ``contributions``.

Each job has a SQL statement beside it that states the same result over the stored
tables; the tests run both and compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.operators import audience as A
from hubscope.operators.overlap import overlap_histogram
from hubscope.sources.tables import read_table

AS_OF = "2026-07-01T00:00:00Z"
CORRELATION_LIMIT = 51


def daily_stars_job(spark: SparkSession, tables: str) -> DataFrame:
    return A.daily_stars(read_table(spark, tables, "user_repos"))


def cumulative_stars_job(spark: SparkSession, tables: str) -> DataFrame:
    return A.cumulative_stars(read_table(spark, tables, "user_repos"))


def star_sparkline_job(spark: SparkSession, tables: str) -> DataFrame:
    return A.star_sparkline(read_table(spark, tables, "user_repos"), AS_OF)


def correlated_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    ur, contrib = read_table(spark, tables, "user_repos"), read_table(spark, tables, "contributions")
    return A.all_correlated_repos(ur, contrib, [A.STARRED, A.SUBSCRIBED], CORRELATION_LIMIT)


def correlation_histogram_job(spark: SparkSession, tables: str) -> DataFrame:
    ur = read_table(spark, tables, "user_repos")
    return overlap_histogram(ur, [A.STARRED, A.SUBSCRIBED])


def shared_followers_job(spark: SparkSession, tables: str) -> DataFrame:
    return A.shared_followers(read_table(spark, tables, "user_repos"), read_table(spark, tables, "users"),
                              read_table(spark, tables, "follows"))


def committer_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return A.committer_totals(read_table(spark, tables, "user_repos"), read_table(spark, tables, "users"),
                              read_table(spark, tables, "contributions"))


def cohort_attributes_job(spark: SparkSession, tables: str) -> DataFrame:
    return A.cohort_attributes(read_table(spark, tables, "user_repos"), read_table(spark, tables, "users"),
                               read_table(spark, tables, "follows"), read_table(spark, tables, "contributions"),
                               AS_OF)


def approx_audience_size_job(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_audience_size(read_table(spark, tables, "user_repos"))


def follower_counts_from_edges_job(spark: SparkSession, tables: str) -> DataFrame:
    return A.follower_counts_from_edges(read_table(spark, tables, "follows"), read_table(spark, tables, "users"))


# --- the same results stated in SQL ---------------------------------------------------

_TIMED_STARS = """
timed AS (
  SELECT repo AS target_repo, login, min(starred_at) AS starred_at
  FROM user_repos WHERE relation = 'starred' GROUP BY repo, login
  HAVING min(starred_at) IS NOT NULL
)"""

DAILY_STARS_SQL = f"""
WITH {_TIMED_STARS}
SELECT target_repo, CAST(timezone('UTC', starred_at) AS DATE) AS day, count(*) AS stars
FROM timed GROUP BY 1, 2
"""

CUMULATIVE_STARS_SQL = f"""
WITH {_TIMED_STARS},
daily AS (
  SELECT target_repo, CAST(timezone('UTC', starred_at) AS DATE) AS day, count(*) AS new_stars
  FROM timed GROUP BY 1, 2
)
SELECT target_repo, day, new_stars,
       CAST(sum(new_stars) OVER (PARTITION BY target_repo ORDER BY day) AS BIGINT) AS cumulative_stars
FROM daily
"""

STAR_SPARKLINE_SQL = f"""
WITH {_TIMED_STARS},
daily AS (
  SELECT target_repo, CAST(timezone('UTC', starred_at) AS DATE) AS day, count(*) AS stars
  FROM timed GROUP BY 1, 2
),
firsts AS (
  SELECT target_repo, min(starred_at) AS t0 FROM timed GROUP BY 1
  HAVING min(starred_at) < TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
steps AS (
  SELECT target_repo, CAST(timezone('UTC', s) AS DATE) AS day
  FROM firsts, unnest(generate_series(t0, TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 1 MICROSECOND,
                                      INTERVAL 1 DAY)) AS g(s)
)
SELECT s.target_repo, s.day, coalesce(d.stars, 0) AS stars
FROM steps s LEFT JOIN daily d ON s.target_repo = d.target_repo AND s.day = d.day
"""

_AUDIENCE = """
aud AS (SELECT DISTINCT repo AS target_repo, login FROM user_repos WHERE relation = 'starred')"""

CORRELATED_REPOS_SQL = f"""
WITH {_AUDIENCE},
rel AS (SELECT DISTINCT login, repo, relation FROM user_repos),
counts AS (
  SELECT a.target_repo, r.relation, r.repo, count(*) AS count
  FROM aud a JOIN rel r ON a.login = r.login GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target_repo, relation ORDER BY count DESC, repo) AS rank
  FROM counts
),
totals AS (
  SELECT repo, count(DISTINCT login) AS committers, sum(coalesce(commits, 0)) AS commits,
         sum(coalesce(additions, 0)) AS additions, sum(coalesce(deletions, 0)) AS deletions
  FROM contributions GROUP BY repo
)
SELECT r.target_repo, r.relation, CAST(r.rank AS INTEGER) AS rank, r.repo, 'https://github.com/' || r.repo AS url,
       r.count, CAST(coalesce(t.committers, 0) AS BIGINT) AS committers,
       CAST(coalesce(t.commits, 0) AS BIGINT) AS commits, CAST(coalesce(t.additions, 0) AS BIGINT) AS additions,
       CAST(coalesce(t.deletions, 0) AS BIGINT) AS deletions
FROM ranked r LEFT JOIN totals t ON r.repo = t.repo
WHERE r.rank <= 51 AND r.relation IN ('starred', 'subscribed')
"""

CORRELATION_HISTOGRAM_SQL = f"""
WITH {_AUDIENCE},
rel AS (SELECT DISTINCT login, repo, relation FROM user_repos WHERE relation IN ('starred', 'subscribed')),
counts AS (
  SELECT a.target_repo, r.relation, r.repo, count(*) AS count
  FROM aud a JOIN rel r ON a.login = r.login GROUP BY 1, 2, 3
)
SELECT target_repo, relation, count AS correlation, count(*) AS repos FROM counts GROUP BY 1, 2, 3
"""

SHARED_FOLLOWERS_SQL = f"""
WITH {_AUDIENCE},
edges AS (SELECT DISTINCT follower, followee FROM follows),
triples AS (
  SELECT a.target_repo, a.login, e.follower FROM aud a JOIN edges e ON e.followee = a.login
),
n AS (SELECT target_repo, follower, count(*) AS n FROM triples GROUP BY 1, 2),
shared AS (
  SELECT t.target_repo, t.login, count(*) AS shared
  FROM triples t JOIN n ON t.target_repo = n.target_repo AND t.follower = n.follower
  WHERE n.n > 1 GROUP BY 1, 2
)
SELECT a.target_repo, a.login, u.name, 'https://github.com/' || a.login AS url, u.avatar_url, u.company,
       u.location, u.followers_count, coalesce(s.shared, 0) AS shared
FROM aud a LEFT JOIN shared s ON a.target_repo = s.target_repo AND a.login = s.login
LEFT JOIN users u ON u.login = a.login
"""

COMMITTER_TOTALS_SQL = f"""
WITH {_AUDIENCE},
totals AS (
  SELECT login, CAST(sum(coalesce(commits, 0)) AS BIGINT) AS commits,
         CAST(sum(coalesce(additions, 0)) AS BIGINT) AS additions,
         CAST(sum(coalesce(deletions, 0)) AS BIGINT) AS deletions
  FROM contributions GROUP BY login
)
SELECT a.target_repo,
       CAST(row_number() OVER (PARTITION BY a.target_repo ORDER BY t.commits DESC, a.login) AS INTEGER) AS rank,
       a.login, u.email, t.commits, t.additions, t.deletions
FROM aud a JOIN totals t ON a.login = t.login LEFT JOIN users u ON u.login = a.login
WHERE t.commits > 0
"""

COHORT_ATTRIBUTES_SQL = f"""
WITH {_TIMED_STARS},
per_star AS (
  SELECT s.target_repo, CAST(timezone('UTC', s.starred_at) AS DATE) AS day,
         coalesce(CAST(floor(epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00' - u.created_at) / 86400000000.0)
                       AS BIGINT), 0) AS age,
         coalesce(f.followers, 0) AS followers, coalesce(c.commits, 0) AS commits
  FROM timed s
  LEFT JOIN users u ON u.login = s.login
  LEFT JOIN (SELECT followee AS login, count(*) AS followers
             FROM (SELECT DISTINCT follower, followee FROM follows) GROUP BY 1) f ON f.login = s.login
  LEFT JOIN (SELECT login, sum(commits) AS commits FROM contributions GROUP BY 1) c ON c.login = s.login
),
daily AS (
  SELECT target_repo, day, count(*) AS n, sum(age) AS age, sum(followers) AS followers, sum(commits) AS commits
  FROM per_star GROUP BY 1, 2
),
offs AS (
  SELECT *, day - min(day) OVER (PARTITION BY target_repo) AS off FROM daily
),
cohorts AS (
  SELECT *, max(CASE WHEN off % 7 = 0 THEN day END)
              OVER (PARTITION BY target_repo ORDER BY day ROWS UNBOUNDED PRECEDING) AS cohort
  FROM offs
)
SELECT target_repo, cohort AS day, CAST(sum(n) AS BIGINT) AS new_stars,
       sum(age) / sum(n) AS avg_age_days, sum(followers) / sum(n) AS avg_followers,
       sum(commits) / sum(n) AS avg_commits
FROM cohorts GROUP BY 1, 2
"""

FOLLOWER_COUNTS_FROM_EDGES_SQL = """
WITH edges AS (SELECT DISTINCT follower, followee FROM follows),
ins AS (SELECT followee AS login, count(*) AS followers FROM edges GROUP BY 1),
outs AS (SELECT follower AS login, count(*) AS following FROM edges GROUP BY 1),
logins AS (SELECT login FROM ins UNION SELECT login FROM outs UNION SELECT login FROM users)
SELECT l.login, coalesce(i.followers, 0) AS followers, coalesce(o.following, 0) AS following,
       u.followers_count AS stated_followers, u.following_count AS stated_following
FROM logins l LEFT JOIN ins i ON i.login = l.login LEFT JOIN outs o ON o.login = l.login
LEFT JOIN users u ON u.login = l.login
"""
