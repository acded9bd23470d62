"""Jobs over everything that the archive holds about repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubscope.operators import profiles as P
from hubscope.plans.archive import INGEST_BRANCH_HEADS_SQL, INGEST_READMES_SQL, _elements
from hubscope.sources.tables import read_table


def repo_dossiers_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.repo_dossiers(read_table(spark, tables, "repos"), read_table(spark, tables, "responses"))


def repo_history_job(spark: SparkSession, tables: str) -> DataFrame:
    return P.repo_history(read_table(spark, tables, "responses"))


def _latest(entity: str) -> str:
    return f"(SELECT repo_id, arg_max(e, (fetched_at, request_url)) AS e FROM {_elements(entity, 'object')} WHERE repo_id IS NOT NULL GROUP BY 1)"


REPO_DOSSIERS_SQL = f"""
WITH t AS (SELECT repo_id, list_sort(list_distinct(list_filter(coalesce(CAST(json_extract(e, '$.names') AS VARCHAR[]), []), lambda x: x IS NOT NULL))) AS topics
           FROM {_latest('topics')}),
l AS (SELECT repo_id, e FROM {_latest('languages')}),
lk AS (SELECT repo_id, k, CAST(json_extract(e, '$."' || k || '"') AS BIGINT) AS n FROM (SELECT repo_id, e, unnest(json_keys(e)) AS k FROM l)),
lm AS (SELECT repo_id, first(k ORDER BY n DESC, k) AS main_language, sum(n) AS code_bytes FROM lk GROUP BY 1),
f AS (SELECT repo_id, len(list_filter(coalesce(CAST(json_extract(e, '$.tree') AS JSON[]), []), lambda x: json_extract_string(x, '$.type') = 'blob')) AS files
      FROM {_latest('tree')}),
r AS ({INGEST_READMES_SQL}),
b AS ({INGEST_BRANCH_HEADS_SQL})
SELECT p.repo_id, p.full_name, t.topics, lm.main_language,
       CAST(CASE WHEN l.repo_id IS NOT NULL THEN coalesce(lm.code_bytes, 0) END AS BIGINT) AS code_bytes,
       CAST(f.files AS BIGINT) AS files, r.text AS readme, b.sha AS head_sha
FROM repos p LEFT JOIN t USING (repo_id) LEFT JOIN l USING (repo_id) LEFT JOIN lm USING (repo_id) LEFT JOIN f USING (repo_id)
LEFT JOIN r USING (repo_id) LEFT JOIN b ON b.repo_id = p.repo_id AND b.branch = p.default_branch
"""

REPO_HISTORY_SQL = f"""
WITH el AS (SELECT * FROM {_elements('repo', 'either')} UNION ALL SELECT * FROM {_elements('repo_list', 'array')}),
o AS (SELECT repo_id, fetched_at, arg_max(e, (request_url, pos)) AS e
      FROM (SELECT TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS repo_id, e, fetched_at, request_url, pos FROM el) WHERE repo_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT repo_id, fetched_at, {{'full_name': json_extract_string(e, '$.full_name'), 'owner_login': json_extract_string(e, '$.owner.login'),
             'language': json_extract_string(e, '$.language'), 'stargazers_count': TRY_CAST(json_extract(e, '$.stargazers_count') AS BIGINT),
             'fork': TRY_CAST(json_extract(e, '$.fork') AS BOOLEAN)}} AS state FROM o),
c AS (SELECT *, CASE WHEN state IS NOT DISTINCT FROM lag(state) OVER w AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS starts FROM s
      WINDOW w AS (PARTITION BY repo_id ORDER BY fetched_at)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY repo_id ORDER BY fetched_at) AS run FROM c),
p AS (SELECT repo_id, run, min(fetched_at) AS valid_from, any_value(state) AS state, count(*) AS observations FROM g GROUP BY 1, 2)
SELECT repo_id, valid_from, lead(valid_from) OVER (PARTITION BY repo_id ORDER BY run) AS valid_to, state.full_name, state.owner_login, state.language,
       state.stargazers_count, state.fork, observations
FROM p
"""
