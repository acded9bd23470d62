"""Keyword rules, regex tags and file classification over text columns.

Keyword rules are rows ``(group, keyword)``; regex rules are ``(group, pattern)``. Rule
tables are parameters small enough to live in the plan, so every test except the
keyword scan compiles to JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscope.functions.keywords import keyword_occurrences

# Up to this many keywords a containment test is an OR of ``contains`` expressions;
# beyond it the keyword scan finds the documents to drop.
MAX_INLINE_KEYWORDS = 256


def keyword_matches(docs: DataFrame, key_cols: Sequence[str], text_col: str,
                    rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Every occurrence of every rule keyword: key columns, group, keyword, start, end."""
    return keyword_occurrences(docs, key_cols, text_col, rules)


def scan_rules(docs: DataFrame, key_cols: Sequence[str], text_col: str, rules: Sequence[tuple[str, str]],
               ignore_group: str, chosen_groups: Sequence[str]) -> DataFrame:
    """Matches of the chosen groups that come before a document's first match of the
    ignore group, ordering matches by end, then start, then group."""
    matches = keyword_matches(docs, key_cols, text_col, rules)
    order = F.struct("end", "start", "group")
    first_ignore = (matches.filter(F.col("group") == ignore_group).groupBy(*key_cols)
                           .agg(F.min(order).alias("_stop")))
    kept = matches.filter(F.col("group").isin(list(chosen_groups))).join(first_ignore, list(key_cols), "left")
    kept = kept.filter(F.col("_stop").isNull() | (order < F.col("_stop")))
    return kept.select(*key_cols, "group", "keyword", "start", "end")


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    test = F.lit(False)
    for k in keywords:
        test = test | text.contains(k)
    return F.coalesce(test, F.lit(False))


def drop_ignored(docs: DataFrame, key_cols: Sequence[str], text_col: str, rules: Sequence[tuple[str, str]],
                 ignore_groups: Sequence[str]) -> DataFrame:
    """Documents that contain no keyword of the ignore groups (exact-case substrings)."""
    keywords = sorted({k for g, k in rules if g in ignore_groups and k})
    if len(keywords) <= MAX_INLINE_KEYWORDS:
        return docs.filter(~contains_any(F.col(text_col), keywords))
    hits = keyword_matches(docs, key_cols, text_col, [(g, k) for g, k in rules if g in ignore_groups])
    return docs.join(hits.select(*key_cols).distinct(), list(key_cols), "left_anti")


def regex_tags(docs: DataFrame, text_col: str, rules: Sequence[tuple[str, str]], mode: str | None = None) -> Column:
    """Sorted distinct groups whose pattern matches ``text_col`` ignoring case (Unicode)."""
    hits = [F.when(F.col(text_col).rlike("(?iu)" + pattern), F.lit(group)) for group, pattern in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits)))) if hits else F.array().cast("array<string>")


def tag_rows(docs: DataFrame, key: str, text_col: str, rules: Sequence[tuple[str, str]],
             mode: str | None = None) -> DataFrame:
    """(key, tags) for rows with non-NULL text; ``mode`` 'keep' keeps only tagged rows and
    'drop' only untagged ones."""
    rows = docs.filter(F.col(text_col).isNotNull()).select(key, regex_tags(docs, text_col, rules).alias("tags"))
    if mode == "keep":
        rows = rows.filter(F.size("tags") > 0)
    elif mode == "drop":
        rows = rows.filter(F.size("tags") == 0)
    return rows


# --- file paths -------------------------------------------------------------------------

def last_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the last path segment; NULL without a dot."""
    name = last_segment(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def flag_vendored_paths(tree: DataFrame, vendor_segments: Sequence[str], doc_extensions: Sequence[str]) -> DataFrame:
    """(repo_id, files, vendored, docs) per repository.

    Vendored: a whole path segment equals one of ``vendor_segments`` (exact case).
    Documentation: the extension is one of ``doc_extensions`` (case ignored).
    """
    segs = F.array(*[F.lit(s) for s in vendor_segments])
    vendored = F.arrays_overlap(F.split("path", "/"), segs)
    docs = extension(F.col("path")).isin([e.lower() for e in doc_extensions])
    return tree.groupBy("repo_id").agg(F.count("*").alias("files"),
                                       F.count_if(F.coalesce(vendored, F.lit(False))).alias("vendored"),
                                       F.count_if(F.coalesce(docs, F.lit(False))).alias("docs"))


def file_type(path: Column, names: dict[str, str], extensions: dict[str, str],
              prefixes: Sequence[tuple[str, str]], default: str = "other") -> Column:
    """Type from the exact file name, else the extension (case ignored), else the first
    matching path prefix, else ``default``."""
    by_name = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    by_ext = F.create_map(*[F.lit(x) for kv in extensions.items() for x in kv])
    by_prefix = F.lit(None).cast("string")
    for prefix, kind in reversed(list(prefixes)):
        by_prefix = F.when(path.startswith(prefix), F.lit(kind)).otherwise(by_prefix)
    return F.coalesce(F.try_element_at(by_name, last_segment(path)),
                      F.try_element_at(by_ext, extension(path)), by_prefix, F.lit(default))


def classify_file_types(tree: DataFrame, names: dict[str, str], extensions: dict[str, str],
                        prefixes: Sequence[tuple[str, str]]) -> DataFrame:
    """(repo_id, type, files): entries per repository and file type."""
    typed = tree.select("repo_id", file_type(F.col("path"), names, extensions, prefixes).alias("type"))
    return typed.groupBy("repo_id", "type").agg(F.count("*").alias("files"))
