"""Free-text names resolved to stars. All rows are made up for the test."""

import datetime as dt

from hubscope.operators.catalog import resolve_names


def test_names_meet_stars_without_sending_either_side_to_every_task(spark):
    stars = spark.createDataFrame([(1, "a/One", "One", None), (2, "b/one", "one", None), (3, "c/ONE", "ONE", None), (4, "d/gone", "x", dt.datetime(2024, 1, 1))],
                                  "star_id long, full_name string, name string, deleted_at timestamp")
    probes = spark.createDataFrame([("a/One",), ("One",), ("oNe",), ("A/ONE",), ("/on",), ("x",), (None,), ("One",)], "probe string")
    got = resolve_names(stars, probes)
    want = {("a/One", 1, 1, "unique"), ("One", 2, 1, "unique"), ("A/ONE", 3, 1, "unique"), ("x", None, None, "none"), (None, None, None, "none"),
            *(("oNe", 4, i, "ambiguous") for i in (1, 2, 3)), *(("/on", 5, i, "ambiguous") for i in (1, 2, 3))}
    assert got.count() == len(want) and set(map(tuple, got.collect())) == want
    assert got._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin [tier") >= 2
