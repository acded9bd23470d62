"""Jobs without a SQL statement, against plain-Python versions over the collected rows."""

import base64
import binascii
import json
import re

import pytest
from pyspark.sql import functions as F
from hubscope.plans import archive as AR
from hubscope.plans import audience as AU
from hubscope.plans import crawl as CR
from hubscope.plans import discovery as DI
from hubscope.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = ["odd", "sf0.001"]


def _rows(spark, folder, entity=None):
    df = read_table(spark, data_dir(folder), "responses")
    if entity:
        df = df.filter(F.col("entity") == entity)
    return df.collect()


def _load(body):
    try:
        return json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None


def _decode(content):
    if not isinstance(content, str):
        return None
    try:
        return base64.b64decode(re.sub(r"\s+", "", content), validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_readmes_match_python_decoding(spark, folder):
    latest = {}
    for r in _rows(spark, folder, "readme"):
        doc = _load(r.body)
        if r.repo_id is None or not isinstance(doc, dict):
            continue
        key = (r.fetched_at, r.request_url)
        if r.repo_id not in latest or key > latest[r.repo_id][0]:
            latest[r.repo_id] = (key, doc)
    want = {rid: (doc.get("sha"), _decode(doc.get("content"))) for rid, (_, doc) in latest.items()}
    got = {r.repo_id: (r.sha, r.text) for r in AR.ingest_readmes_job(spark, data_dir(folder)).collect()}
    assert got == want
    assert any(t for _, t in want.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_project_commits_match_python_parsing(spark, folder):
    latest = {}
    for r in _rows(spark, folder, "project_commits"):
        doc = _load(r.body)
        m = re.search(r"/projects/([0-9]+)", r.request_url)
        if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc) or not m:
            continue
        for pos, e in enumerate(doc):
            if e.get("id") is None:
                continue
            key = (int(m.group(1)), str(e["id"]))
            order = (r.fetched_at, r.request_url, pos)
            if key not in latest or order > latest[key][0]:
                latest[key] = (order, e)
    want = {k: (e.get("title"), e.get("author_name")) for k, (_, e) in latest.items()}
    got = {(r.project_id, r.commit_id): (r.title, r.author)
           for r in AR.ingest_project_activity_job(spark, data_dir(folder)).collect()}
    assert got == want


def _leaves(value, path=None):
    if isinstance(value, dict) and value:
        for k, v in value.items():
            yield from _leaves(v, k if path is None else f"{path}.{k}")
    elif isinstance(value, list) and value:
        for v in value:
            yield from _leaves(v, (path or "") + "[*]")
    else:
        yield path or ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_leaf_paths_match_python_walk(spark, folder):
    bodies = {}
    for r in _rows(spark, folder):
        doc = _load(r.body)
        if doc is None and r.body.strip() != "null":
            continue
        for path in set(_leaves(doc)):
            bodies.setdefault((r.entity, path), set()).add((r.request_url, r.fetched_at))
    want = {k: len(v) for k, v in bodies.items()}
    got = {(r.entity, r.path): r.bodies for r in CR.leaf_path_patterns_job(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repository_fingerprints_tell_rows_apart(spark, folder):
    repos = read_table(spark, data_dir(folder), "repos")
    out = DI.fingerprint_records_job(spark, data_dir(folder))
    assert out.count() == repos.count()
    assert out.select("digest").distinct().count() == repos.distinct().count()
    assert out.filter(~F.col("digest").rlike("^[0-9a-f]{40}$")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_audience_sizes_are_close(spark, folder):
    ur = read_table(spark, data_dir(folder), "user_repos")
    exact = ur.groupBy("repo", "relation").agg(F.countDistinct("login").alias("exact"))
    both = AU.approx_audience_size_job(spark, data_dir(folder)).join(exact, ["repo", "relation"], "full")
    rows = both.collect()
    assert all(r.users is not None and r.exact is not None for r in rows)
    ok = [abs(r.users - r.exact) <= (0.05 * r.exact if r.exact > 1000 else 5) for r in rows]
    assert sum(ok) >= 0.95 * len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_tallies_add_up(spark, folder):
    distinct = {}
    for r in _rows(spark, folder):
        distinct.setdefault(r.entity, set()).add(tuple(r))
    invalid = {e: sum(1 for row in rows if _load(row[-1]) is None) for e, rows in distinct.items()}
    got = {r.entity: r for r in AR.ingest_api_archive_job(spark, data_dir(folder)).collect()}
    for entity, row in got.items():
        assert row.fetched == len(distinct[entity])
        assert row.parsed + row.rejected == row.fetched
        assert row.rejected >= invalid[entity]
