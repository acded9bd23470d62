"""Label changes and membership edges against plain-Python versions, on rows built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import types as T
from hubscope.sources import archive as R
from hubscope.sources.schemas import table_schema

AS_OF = "2026-07-01T00:00:00Z"
LABELS = [("id-a", "alpha", None, True, 3), ("id-b", "beta", "b", True, 1), ("id-c", "gamma", None, False, 2),
          ("id-d", "delta", "", True, 0)]
CHANGES = [
    ("01", "create", None, "omega", "new", True),
    ("02", "create", None, "omega", "again", False),     # second claim on a name
    ("03", "create", None, "alpha", None, True),         # name already held
    ("04", "create", None, None, None, True),            # no name
    ("05", "modify", "id-a", "ALPHA", "renamed", False),
    ("06", "modify", "id-b", "gamma", None, True),       # held by another label
    ("07", "modify", "id-c", "omega", None, True),       # claimed by a create
    ("08", "modify", "id-zz", "ghost", None, True),      # unknown id
    ("09", "modify", "id-c", "zeta", "z", True),
    ("10", "modify", "id-d", "zeta", None, True),        # a later claim on zeta
    ("11", "activate", None, "alpha", None, True),       # after the modify of id-a: wins on active
    ("12", "activate", None, "nope", None, True),
    ("13", "activate", None, "delta", None, False),
    ("00", "activate", None, "beta", None, False),
    ("14", "modify", "id-c", "zeta", "z2", False),       # same label again: the last one wins
]
LABEL_SCHEMA = "label_id string, name string, description string, active boolean, total bigint"
CHANGE_SCHEMA = "seq string, kind string, label_id string, name string, description string, active boolean"


def _brute(labels, changes):
    snap = {r[0]: dict(zip(["label_id", "name", "description", "active", "total"], r)) for r in labels}
    holder = {r[1]: r[0] for r in labels}
    outcomes, created, claims = {}, {}, {}
    for seq, kind, lid, name, desc, active in sorted(changes):
        if kind == "create":
            outcomes[seq] = ("invalid" if name is None else
                             "taken" if name in holder or name in created else "created")
            if outcomes[seq] == "created":
                created[name] = (desc, active)
    for seq, kind, lid, name, desc, active in sorted(changes):
        if kind == "modify":
            if lid not in snap:
                outcomes[seq] = "unknown"
            elif name is None:
                outcomes[seq] = "invalid"
            elif (holder.get(name, lid) != lid or name in created or claims.setdefault(name, lid) != lid):
                outcomes[seq] = "taken"
            else:
                outcomes[seq] = "ok"
        elif kind == "activate":
            outcomes[seq] = "ok" if name in holder else "unknown"
    for seq, kind, lid, name, desc, active in sorted(changes):
        if outcomes[seq] != "ok":
            continue
        target = snap[lid] if kind == "modify" else snap[holder[name]]
        if kind == "modify":
            target.update(name=name, description=desc, active=active)
        else:
            target["active"] = active
    out = {(v["name"], v["description"], v["active"], v["total"]) for v in snap.values()}
    out |= {(n, d, bool(a), 0) for n, (d, a) in created.items()}
    return outcomes, out


def _reply(url, entity, owner, name, repo_id, body):
    at = dt.datetime(2024, 5, 1)
    return (url, at, "github", entity, owner, name, None, repo_id, body)


def test_membership_edges_from_listings(spark):
    members = json.dumps([{"login": "ann", "id": 1}, {"login": "bob", "id": 2}, {"login": None, "id": 9}])
    contributors = json.dumps([{"login": "ann", "id": 1}, {"login": "cy", "id": 3}])
    rows = [
        _reply("u1", "members", "acme", None, None, members),
        _reply("u1b", "members", "acme", None, None, members),            # the same listing fetched again
        _reply("u2", "contributors", "acme", "tool", 7, contributors),
        _reply("u3", "contributors", "acme", "tool", 7, '[{"login": "dee"'),  # truncated, made up for the test
        _reply("u4", "followers", "acme", None, None, members),           # another entity
    ]
    schema = table_schema("responses")
    responses = spark.createDataFrame(rows, schema)
    got = {tuple(r) for r in R.ingest_memberships(responses).collect()}
    assert got == {("member", "acme", None, None, "ann", 1), ("member", "acme", None, None, "bob", 2),
                   ("contributor", "acme", "tool", 7, "ann", 1), ("contributor", "acme", "tool", 7, "cy", 3)}
