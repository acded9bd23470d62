"""Reshaping archived JSON: projections by dotted paths, and profiles of the leaf paths
found in reply bodies.

A dotted path such as ``tree.path`` is resolved against the declared schema once, into a
single column expression: a struct step reads a field, a map step looks up a key, and an
array step maps the rest of the path over the elements (``transform``), flattening
nested arrays. So a path through any array always gives an array, in element order, and
a path that names no field gives NULL. All of it stays inside one ``select``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from hubscope.session import cut_lineage



def _path_type(dtype: DataType, parts: Sequence[str]) -> DataType | None:
    """The type of the value at ``parts`` below ``dtype``, or None when no field matches."""
    if not parts:
        return dtype
    if isinstance(dtype, ArrayType):
        inner = _path_type(dtype.elementType, parts)
        if inner is None:
            return None
        return inner if isinstance(inner, ArrayType) else ArrayType(inner)
    if isinstance(dtype, StructType):
        field = next((f for f in dtype.fields if f.name == parts[0]), None)
        return None if field is None else _path_type(field.dataType, parts[1:])
    if isinstance(dtype, MapType):
        return _path_type(dtype.valueType, parts[1:])
    return None


def _path_expr(col: Column, dtype: DataType, parts: Sequence[str]) -> Column:
    if not parts:
        return col
    if isinstance(dtype, ArrayType):
        inner = _path_type(dtype.elementType, parts)
        if not isinstance(inner, ArrayType):
            return F.transform(col, lambda x: _path_expr(x, dtype.elementType, parts))
        # An element without the inner array adds nothing, rather than voiding the rest.
        empty = F.array().cast(inner)
        return F.flatten(F.transform(col, lambda x: F.coalesce(_path_expr(x, dtype.elementType, parts), empty)))
    if isinstance(dtype, StructType):
        field = next(f for f in dtype.fields if f.name == parts[0])
        return _path_expr(col.getField(parts[0]), field.dataType, parts[1:])
    return _path_expr(F.element_at(col, F.lit(parts[0])), dtype.valueType, parts[1:])


def path_column(df: DataFrame, path: str) -> Column:
    """The value at a dotted ``path`` of ``df``'s columns; NULL when the path names no field."""
    parts = path.split(".")
    field = next((f for f in df.schema.fields if f.name == parts[0]), None)
    dtype = None if field is None else _path_type(field.dataType, parts[1:])
    if dtype is None:
        return F.lit(None).cast(StringType())
    return _path_expr(F.col(f"`{parts[0]}`"), field.dataType, parts[1:])


def project_paths(df: DataFrame, paths: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one column per ``{alias: path}``, in the mapping's order."""
    return df.select(*keep, *[path_column(df, path).alias(alias) for alias, path in paths.items()])


def flatten_paths(df: DataFrame, paths: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one column per path, named after the dotted path itself
    (refer to it downstream with backquotes)."""
    return df.select(*keep, *[path_column(df, path).alias(path) for path in paths])


def _block(df: DataFrame, paths: Sequence[str]) -> Column:
    """A struct keyed by each path's last segment; when several paths share a key, the
    last one whose value is present wins."""
    by_key: dict[str, list[Column]] = {}
    types: dict[str, set] = {}
    for path in paths:
        key = path.split(".")[-1]
        by_key.setdefault(key, []).append(path_column(df, path))
        field = next((f for f in df.schema.fields if f.name == path.split(".")[0]), None)
        types.setdefault(key, set()).add(None if field is None else
                                         _path_type(field.dataType, path.split(".")[1:]))
    fields = []
    for key, cols in by_key.items():
        if len(cols) > 1 and len({t for t in types[key] if t is not None}) > 1:
            cols = [c.cast("string") for c in cols]
        fields.append((F.coalesce(*reversed(cols)) if len(cols) > 1 else cols[0]).alias(key))
    return F.struct(*fields)


def project_blocks(df: DataFrame, blocks: Mapping[str, Sequence[str]], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one column per ``{attr: paths}``: a single path gives its
    value, several give a sub-record keyed by each path's last segment."""
    cols = [(path_column(df, paths[0]) if len(paths) == 1 else _block(df, paths)).alias(attr)
            for attr, paths in blocks.items()]
    return df.select(*keep, *cols)


def leaf_path_patterns(responses: DataFrame) -> DataFrame:
    """(entity, path, bodies): distinct leaf paths of the parseable bodies per entity.

    A leaf is a scalar or null, or an empty object or array. Object keys join with '.'
    and every array step is written ``[*]``. ``bodies`` counts the distinct
    (request_url, fetched_at) rows holding the path. The walk descends one nesting level
    per step; each level is checkpointed, and the loop ends when no container is left.
    """
    level = (responses.select("entity", "request_url", "fetched_at", F.try_parse_json("body").alias("v"))
                      .filter(F.col("v").isNotNull())
                      .select("entity", "request_url", "fetched_at", F.lit(None).cast("string").alias("path"), "v"))
    leaves = []
    while True:
        typed = level.select("entity", "request_url", "fetched_at", "path",
                             F.try_variant_get("v", "$", "map<string,variant>").alias("m"),
                             F.try_variant_get("v", "$", "array<variant>").alias("a"))
        leaf = typed.filter((F.col("m").isNull() & F.col("a").isNull()) | (F.size("m") == 0) | (F.size("a") == 0))
        leaves.append(leaf.select("entity", "request_url", "fetched_at", F.coalesce("path", F.lit("")).alias("path"))
                          .distinct())
        from_objects = typed.filter(F.size("m") > 0).select(
            "entity", "request_url", "fetched_at", "path", F.explode("m").alias("k", "v"))
        from_objects = from_objects.select(
            "entity", "request_url", "fetched_at",
            F.when(F.col("path").isNull(), F.col("k")).otherwise(F.concat("path", F.lit("."), "k")).alias("path"), "v")
        from_arrays = typed.filter(F.size("a") > 0).select(
            "entity", "request_url", "fetched_at",
            F.concat(F.coalesce("path", F.lit("")), F.lit("[*]")).alias("path"), F.explode("a").alias("v"))
        level = cut_lineage(from_objects.unionByName(from_arrays))
        if level.isEmpty():
            break
    found = leaves[0]
    for more in leaves[1:]:
        found = found.unionByName(more)
    return (found.groupBy("entity", "path")
                 .agg(F.countDistinct("request_url", "fetched_at").alias("bodies")))
