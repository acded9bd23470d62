"""Search-index jobs over the star catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubscope.operators import search as X
from hubscope.operators.maintenance import upsert_stars
from hubscope.plans.maintenance import AS_OF, incoming_stars
from hubscope.session import kept_path, run_path
from hubscope.sources.keyed import KeyedStore
from hubscope.sources.tables import read_table, write_table


def _catalog(spark: SparkSession, tables: str):
    return (read_table(spark, tables, "stars"), read_table(spark, tables, "star_tags"),
            read_table(spark, tables, "tags"))


def build_search_index_job(spark: SparkSession, tables: str) -> DataFrame:
    return X.build_search_index(*_catalog(spark, tables))


def _index(spark: SparkSession, tables: str) -> KeyedStore:
    """The search index that is kept for a folder of tables."""
    return KeyedStore(spark, kept_path(spark, "search_index", tables), "star_id")


def search_catalog(spark: SparkSession, tables: str, queries: DataFrame, n: int = 10) -> DataFrame:
    """Answer ``queries`` from the stored index, after rebuilding the postings of stars that changed since the last run."""
    stars, bridge, tags = _catalog(spark, tables)
    index = _index(spark, tables)
    X.refresh_index(index, stars, bridge, tags)
    return X.search_stars(index.read(), stars, queries, n)


def refresh_search_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sync the catalog from archived star listings and list the postings that the sync changed in the stored index."""
    stars, bridge, tags = _catalog(spark, tables)
    index = _index(spark, tables)
    X.refresh_index(index, stars, bridge, tags)
    before = index.version()
    path = run_path(spark, "refresh_search_index", "stars")
    write_table(upsert_stars(stars, incoming_stars(read_table(spark, tables, "responses")), AS_OF), path)
    synced = spark.read.parquet(path)
    X.refresh_index(index, synced, bridge, tags)
    changes = X.posting_changes(index.read(before), index.read())
    return changes.join(synced.select("star_id", "service", "remote_id"), "star_id").select(
        "service", "remote_id", "field", "term", "old_tf", "old_len", "new_tf", "new_len")


STOP_LIST = "[" + ", ".join(f"'{w}'" for w in X.STOP_WORDS) + "]"

POSTINGS_SQL = f"""
WITH s AS (SELECT * FROM stars WHERE deleted_at IS NULL),
f AS (
  SELECT star_id, 'full_name' AS field, regexp_extract_all(lower(full_name), '\\p{{L}}+') AS tokens FROM s
  UNION ALL SELECT star_id, 'name', regexp_extract_all(lower(name), '\\p{{L}}+') FROM s
  UNION ALL SELECT star_id, 'description',
    list_filter(regexp_extract_all(lower(description), '\\p{{L}}+'), lambda t: NOT list_contains({STOP_LIST}, t)) FROM s
),
tok AS (SELECT star_id, field, CAST(len(tokens) AS BIGINT) AS field_len, unnest(tokens) AS term FROM f
        WHERE len(tokens) > 0),
text_postings AS (SELECT term, star_id, field, count(*) AS tf, field_len FROM tok GROUP BY term, star_id, field, field_len),
lang AS (SELECT lower(language) AS term, star_id, 'language' AS field, CAST(1 AS BIGINT) AS tf,
                CAST(1 AS BIGINT) AS field_len FROM s WHERE language IS NOT NULL AND language <> ''),
tagged AS (SELECT b.star_id, lower(t.name) AS term FROM star_tags b
           JOIN tags t ON t.tag_id = b.tag_id AND t.deleted_at IS NULL JOIN s ON s.star_id = b.star_id),
tag_len AS (SELECT star_id, count(*) AS field_len FROM tagged GROUP BY 1),
tag_postings AS (SELECT g.term, g.star_id, 'tags' AS field, count(*) AS tf, any_value(l.field_len) AS field_len
                 FROM tagged g JOIN tag_len l ON l.star_id = g.star_id GROUP BY g.term, g.star_id)
SELECT term, star_id, field, tf, field_len FROM text_postings
UNION ALL SELECT * FROM lang
UNION ALL SELECT * FROM tag_postings
"""

BUILD_SEARCH_INDEX_SQL = f"WITH postings AS ({POSTINGS_SQL}) SELECT term, star_id, field, tf, field_len FROM postings"


def search_sql(queries_sql: str, n: int = 10) -> str:
    """SQL for the top ``n`` hits of each query of ``queries_sql`` (one column ``query``)."""
    return f"""
WITH postings AS ({POSTINGS_SQL}),
q AS (SELECT DISTINCT query FROM ({queries_sql})),
qt AS (SELECT query, list_distinct(list_filter(regexp_extract_all(lower(query), '\\p{{L}}+'),
                                               lambda t: NOT list_contains({STOP_LIST}, t))) AS terms FROM q),
terms AS (SELECT query, len(terms) AS n_terms, unnest(terms) AS term FROM qt),
n AS (SELECT count(*) AS n FROM stars WHERE deleted_at IS NULL),
df AS (SELECT term, count(DISTINCT star_id) AS df FROM postings GROUP BY 1),
scored AS (
  SELECT t.query, p.star_id, t.n_terms, p.term,
         sqrt(p.tf / p.field_len) * pow(1 + ln((SELECT n FROM n) / (d.df + 1)), 2) AS w
  FROM terms t JOIN postings p ON p.term = t.term JOIN df d ON d.term = t.term
),
per_star AS (
  SELECT query, star_id, round(count(DISTINCT term) / any_value(n_terms) * sum(w), 6) AS score
  FROM scored GROUP BY query, star_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY score DESC, star_id) AS rank FROM per_star)
SELECT r.query, CAST(r.rank AS INTEGER) AS rank, r.star_id, s.full_name, r.score
FROM ranked r JOIN stars s ON s.star_id = r.star_id WHERE r.rank <= {n}
"""
