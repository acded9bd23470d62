"""Path projections against a plain-Python resolver, on built rows and on archived replies."""

import json

import pytest
from pyspark.sql import types as T

from hubscope.operators.reshape import flatten_paths, project_blocks, project_paths
from hubscope.plans import reshape as R
from hubscope.sources.tables import read_table
from tests.conftest import data_dir

LEAF = T.StructType([T.StructField("c", T.LongType()), T.StructField("d", T.StringType())])
SCHEMA = T.StructType([
    T.StructField("k", T.LongType()),
    T.StructField("s", T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.LongType())])),
    T.StructField("a", T.ArrayType(T.StructType([T.StructField("b", T.ArrayType(LEAF)),
                                                  T.StructField("z", T.StringType())]))),
    T.StructField("m", T.MapType(T.StringType(), T.LongType())),
])

ROWS = [
    (1, ("p", 5), [([(1, "u"), (2, "v")], "q"), ([(3, None)], None)], {"w": 7}),
    (2, None, [(None, "r"), ([], "s"), ([(4, "t")], "t")], None),  # a NULL inner array among present ones
    (3, ("", None), None, {}),
    (4, (None, 9), [], {"w": None}),
]

PATHS = {"sx": "s.x", "sy": "s.y", "az": "a.z", "abc": "a.b.c", "abd": "a.b.d", "mw": "m.w",
         "missing": "s.nope", "deep_missing": "a.b.nope", "whole": "s"}


def _resolve(value, dtype, parts):
    """The value at ``parts``: fields followed, arrays mapped, nested arrays flattened."""
    if not parts:
        return value
    if isinstance(dtype, T.ArrayType):
        if value is None:
            return None
        inner = dtype.elementType
        out = []
        nested = _is_array_below(inner, parts)
        for v in value:
            r = _resolve(v, inner, parts)
            if nested:
                out.extend(r or [])
            else:
                out.append(r)
        return out
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        names = [f.name for f in dtype.fields]
        i = names.index(parts[0])
        return _resolve(value[i], dtype.fields[i].dataType, parts[1:])
    return _resolve(value.get(parts[0]), dtype.valueType, parts[1:])


def _is_array_below(dtype, parts):
    if not parts:
        return isinstance(dtype, T.ArrayType)
    if isinstance(dtype, T.ArrayType):
        return True
    if isinstance(dtype, T.StructType):
        return _is_array_below(next(f.dataType for f in dtype.fields if f.name == parts[0]), parts[1:])
    return _is_array_below(dtype.valueType, parts[1:])


def _expected(row, path):
    parts = path.split(".")
    field = next((f for f in SCHEMA.fields if f.name == parts[0]), None)
    try:
        return _resolve(row[SCHEMA.names.index(parts[0])], field.dataType, parts[1:])
    except (ValueError, StopIteration, AttributeError):
        return None


def _plain(v):
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def test_project_paths_match_resolver(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["k"]: r for r in project_paths(df, PATHS, keep=["k"]).collect()}
    for row in ROWS:
        for alias, path in PATHS.items():
            want = None if "nope" in path else _expected(row, path)
            assert _plain(got[row[0]][alias]) == _plain(want), (row[0], path)


def test_paths_through_arrays_are_always_arrays(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = project_paths(df, {"az": "a.z", "abc": "a.b.c"}, keep=["k"])
    types = {f.name: f.dataType for f in out.schema.fields}
    assert types["az"] == T.ArrayType(T.StringType())
    assert types["abc"] == T.ArrayType(T.LongType())
    by_key = {r.k: r for r in out.collect()}
    assert by_key[1].abc == [1, 2, 3] and by_key[2].abc == [4] and by_key[4].abc == []
    assert by_key[3].abc is None


def test_flatten_paths_names_columns_after_paths(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = flatten_paths(df, ["s.x", "a.b.d"], keep=["k"])
    assert out.columns == ["k", "s.x", "a.b.d"]
    assert {r["k"]: r["a.b.d"] for r in out.collect()}[1] == ["u", "v", None]


def test_project_blocks_last_present_value_wins(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    blocks = {"key": ["k"], "pair": ["s.x", "s.y"], "clash": ["s.y", "m.w"]}
    got = {r.key: r for r in project_blocks(df, blocks).collect()}
    assert got[1].pair.x == "p" and got[1].pair.y == 5
    # ``w`` and ``y`` differ, so there is no clash: both keys are kept.
    assert set(project_blocks(df, blocks).schema["clash"].dataType.names) == {"y", "w"}
    clash = {r.key: r.c.y for r in project_blocks(df, {"key": ["k"], "c": ["s.y", "m.y"]}).collect()}
    assert clash[1] == 5
    ids = T.StructType([T.StructField("id", T.LongType())])
    two = spark.createDataFrame([(1, (10,), (20,)), (2, (11,), None), (3, None, (None,)), (4, None, None)],
                                T.StructType([T.StructField("key", T.LongType()), T.StructField("p", ids),
                                              T.StructField("q", ids)]))
    same = {r.key: r.c.id for r in project_blocks(two, {"key": ["key"], "c": ["p.id", "q.id"]}).collect()}
    assert same == {1: 20, 2: 11, 3: None, 4: None}


def _bodies(spark, folder, entity):
    responses = read_table(spark, data_dir(folder), "responses").filter(f"entity = '{entity}'")
    return [(r.request_url, r.fetched_at, r.body) for r in responses.collect()]


def _load(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_paths_match_json(spark, folder):
    got = {(r.request_url, r.fetched_at): r for r in R.project_paths_job(spark, data_dir(folder)).collect()}
    for url, at, body in _bodies(spark, folder, "events"):
        doc = _load(body)
        if (url, at) not in got:
            assert not isinstance(doc, list) or any(not isinstance(e, dict) for e in doc)
            continue
        row = got[(url, at)]
        assert row.actors == [(e.get("actor") or {}).get("login") for e in doc]
        assert row.repos == [(e.get("repo") or {}).get("name") for e in doc]
        assert row.kinds == [e.get("type") for e in doc]
        assert row.actions is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tree_and_repo_paths_match_json(spark, folder):
    trees = {(r.request_url, r.fetched_at): r for r in R.flatten_paths_job(spark, data_dir(folder)).collect()}
    for url, at, body in _bodies(spark, folder, "tree"):
        doc = _load(body)
        if (url, at) in trees and isinstance(doc.get("tree"), list):
            assert trees[(url, at)]["tree.path"] == [t.get("path") for t in doc["tree"]]
            assert trees[(url, at)]["sha"] == doc.get("sha")
    repos = {(r.request_url, r.fetched_at): r for r in R.project_blocks_job(spark, data_dir(folder)).collect()}
    for url, at, body in _bodies(spark, folder, "repo"):
        doc = _load(body)
        if (url, at) in repos and isinstance(doc, dict):
            row = repos[(url, at)]
            assert row.repo_id == doc.get("id")
            assert row.owner.login == (doc.get("owner") or {}).get("login")
            want_id = doc.get("id") if doc.get("id") is not None else (doc.get("owner") or {}).get("id")
            assert row.ids.id == want_id
