"""Keyword, regex and file-type jobs over repository trees and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hubscope.operators import text as T
from hubscope.plans.archive import INGEST_TREE_SQL
from hubscope.sources import archive as R
from hubscope.sources.tables import read_table

# Keyword dictionary for tree paths: (group, keyword), literal and exact case.
PATH_KEYWORDS = [
    ("src", "src"),
    ("vendor", "vendor"),
    ("vendor", "node_modules"),
    ("vendor", "third_party"),
    ("go", ".go"),
    ("docs", "docs"),
    ("docs", ".md"),
]
IGNORE_GROUP = "vendor"
CHOSEN_GROUPS = ["src", "go", "docs"]

# Description tags: (group, regex), matched ignoring case.
DESCRIPTION_RULES = [
    ("experimental", "experimental|not ready"),
    ("framework", "framework"),
    ("fork", "fork of"),
    ("non_english", "[\u3040-\u30ff\u0400-\u04ff]"),
]

# Path segments that mark vendored code, and extensions of documentation files.
VENDOR_SEGMENTS = ["vendor", "node_modules", "third_party"]
DOC_EXTENSIONS = ["md", "rst", "txt", "adoc"]

# File types by exact file name, by extension (case ignored), then by path prefix.
TYPE_BY_NAME = {"Makefile": "build", "Dockerfile": "container", "go.mod": "manifest",
                "package.json": "manifest", "LICENSE": "license"}
TYPE_BY_EXTENSION = {"go": "source", "py": "source", "ts": "source", "js": "source", "c": "source",
                     "md": "doc", "rst": "doc", "svg": "image"}
TYPE_BY_PREFIX = [("test/", "test")]


def _tree(spark: SparkSession, tables: str) -> DataFrame:
    return R.ingest_tree(read_table(spark, tables, "responses"))


def keyword_matches_job(spark: SparkSession, tables: str) -> DataFrame:
    return T.keyword_matches(_tree(spark, tables), ["repo_id", "pos"], "path", PATH_KEYWORDS)


def scan_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    return T.scan_rules(_tree(spark, tables), ["repo_id", "pos"], "path", PATH_KEYWORDS, IGNORE_GROUP, CHOSEN_GROUPS)


def drop_ignored_job(spark: SparkSession, tables: str) -> DataFrame:
    kept = T.drop_ignored(_tree(spark, tables), ["repo_id", "pos"], "path", PATH_KEYWORDS, [IGNORE_GROUP])
    return kept.select("repo_id", "pos", "path")


def regex_tags_job(spark: SparkSession, tables: str) -> DataFrame:
    return T.tag_rows(read_table(spark, tables, "repos"), "repo_id", "description", DESCRIPTION_RULES)


def flag_vendored_paths_job(spark: SparkSession, tables: str) -> DataFrame:
    return T.flag_vendored_paths(_tree(spark, tables), VENDOR_SEGMENTS, DOC_EXTENSIONS)


def classify_file_types_job(spark: SparkSession, tables: str) -> DataFrame:
    return T.classify_file_types(_tree(spark, tables), TYPE_BY_NAME, TYPE_BY_EXTENSION, TYPE_BY_PREFIX)


# --- the same results stated in SQL ---------------------------------------------------

_TREE = f"tree AS ({INGEST_TREE_SQL})"

_RULES = """
rules("group", keyword) AS (VALUES ('src', 'src'), ('vendor', 'vendor'), ('vendor', 'node_modules'),
  ('vendor', 'third_party'), ('go', '.go'), ('docs', 'docs'), ('docs', '.md'))"""

_MATCHES = f"""
{_TREE}, {_RULES},
matches AS (
  SELECT repo_id, pos, "group", keyword, CAST(i - 1 AS INTEGER) AS start, CAST(i - 1 + length(keyword) AS INTEGER) AS "end"
  FROM (SELECT t.repo_id, t.pos, t.path, r."group", r.keyword,
               unnest(range(1, length(t.path) - length(r.keyword) + 2)) AS i
        FROM tree t, rules r WHERE t.path IS NOT NULL)
  WHERE substring(path, i, length(keyword)) = keyword
)"""

KEYWORD_MATCHES_SQL = f"WITH {_MATCHES} SELECT * FROM matches"

SCAN_RULES_SQL = f"""
WITH {_MATCHES},
stops AS (SELECT repo_id, pos, min(("end", start, "group")) AS s FROM matches WHERE "group" = 'vendor' GROUP BY 1, 2)
SELECT m.repo_id, m.pos, m."group", m.keyword, m.start, m."end"
FROM matches m LEFT JOIN stops s ON s.repo_id = m.repo_id AND s.pos = m.pos
WHERE m."group" IN ('src', 'go', 'docs') AND (s.s IS NULL OR (m."end", m.start, m."group") < s.s)
"""

DROP_IGNORED_SQL = f"""
WITH {_TREE}
SELECT repo_id, pos, path FROM tree
WHERE NOT coalesce(contains(path, 'vendor') OR contains(path, 'node_modules') OR contains(path, 'third_party'), false)
"""

REGEX_TAGS_SQL = """
SELECT repo_id, list_sort(list_distinct(list_filter([
  CASE WHEN regexp_matches(description, 'experimental|not ready', 'i') THEN 'experimental' END,
  CASE WHEN regexp_matches(description, 'framework', 'i') THEN 'framework' END,
  CASE WHEN regexp_matches(description, 'fork of', 'i') THEN 'fork' END,
  CASE WHEN regexp_matches(description, '[\\x{3040}-\\x{30ff}\\x{0400}-\\x{04ff}]', 'i') THEN 'non_english' END
], lambda x: x IS NOT NULL))) AS tags
FROM repos WHERE description IS NOT NULL
"""

_EXT = """CASE WHEN contains(string_split(path, '/')[-1], '.') THEN lower(string_split(string_split(path, '/')[-1], '.')[-1]) END"""

FLAG_VENDORED_PATHS_SQL = f"""
WITH {_TREE}
SELECT repo_id, count(*) AS files,
       count(*) FILTER (WHERE list_has_any(string_split(path, '/'), ['vendor', 'node_modules', 'third_party'])) AS vendored,
       count(*) FILTER (WHERE {_EXT} IN ('md', 'rst', 'txt', 'adoc')) AS docs
FROM tree GROUP BY 1
"""

CLASSIFY_FILE_TYPES_SQL = f"""
WITH {_TREE},
typed AS (
  SELECT repo_id, coalesce(
    CASE string_split(path, '/')[-1] WHEN 'Makefile' THEN 'build' WHEN 'Dockerfile' THEN 'container'
      WHEN 'go.mod' THEN 'manifest' WHEN 'package.json' THEN 'manifest' WHEN 'LICENSE' THEN 'license' END,
    CASE {_EXT} WHEN 'go' THEN 'source' WHEN 'py' THEN 'source' WHEN 'ts' THEN 'source' WHEN 'js' THEN 'source'
      WHEN 'c' THEN 'source' WHEN 'md' THEN 'doc' WHEN 'rst' THEN 'doc' WHEN 'svg' THEN 'image' END,
    CASE WHEN starts_with(path, 'test/') THEN 'test' END, 'other') AS type
  FROM tree
)
SELECT repo_id, type, count(*) AS files FROM typed GROUP BY 1, 2
"""
