"""What jobs keep between runs: stored indexes, visited sets, profiles and offers. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hubscope.operators.search import build_search_index, posting_changes, refresh_index
from hubscope.plans.crawl import add_visited
from hubscope.plans.search import refresh_search_index_job
from hubscope.sources.keyed import KeyedStore
from hubscope.streaming.frontier import run_crawl_frontier
from hubscope.streaming.sources import table_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_store_replaces_keys_and_keeps_old_versions_readable(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), "k")
    assert store.version() is None

    def table(*values):
        return spark.createDataFrame(list(values), "k int, v string")

    def keys(*values):
        return spark.createDataFrame([(v,) for v in values], "k int")
    store.replace(table((1, "a"), (1, "b"), (2, "c")), keys(1, 2), everything=True)
    first = store.read()
    second = store.replace(table((1, "d"), (3, "e")), keys(1, 2, 3))
    store.replace(table((4, "f")), keys(4), everything=True)
    assert rows(first) == [(1, "a"), (1, "b"), (2, "c")]
    assert rows(store.read(second)) == [(1, "d"), (3, "e")]
    assert rows(store.read()) == [(4, "f")] and rows(store.keys()) == [(4,)]


def test_the_visited_set_grows_and_days_may_repeat_or_come_late(spark, tmp_path):
    path, day = str(tmp_path / "visited"), [dt.date(2024, 1, n) for n in range(1, 5)]

    def add(*pairs):
        return {r.key: r.day for r in add_visited(spark, path, spark.createDataFrame(list(pairs), "key string, day date")).groupBy("key").agg(F.min("day").alias("day")).collect()}
    assert add(("a", day[1]), ("b", day[2]), ("a", day[2])) == {"a": day[1], "b": day[2]}
    files = spark.read.parquet(path).count()
    assert add(("a", day[1]), ("b", day[2])) == {"a": day[1], "b": day[2]} and spark.read.parquet(path).count() == files
    assert add(("b", day[0]), ("A", day[3])) == {"a": day[1], "b": day[0], "A": day[3]}


@pytest.mark.parametrize("files_at_once", [1, 5])
def test_offers_do_not_depend_on_batches_and_survive_restarts(spark, tmp_path, files_at_once):
    time = [dt.datetime(2024, 1, n) for n in range(1, 6)]
    listed = [("X/a", 3), ("x/A", 1), ("x/b", 2), ("x/seen", 1), ("x/c", 4), ("X/B", 1)]
    table, visited = str(tmp_path / "listings.parquet"), spark.createDataFrame([("x/seen",)], "full_name string")

    def arrive(part):
        for name, day in part:
            spark.createDataFrame([(name, time[day])], "repo string, fetched_at timestamp").coalesce(1).write.mode("append").parquet(table)
        stream = table_stream(spark, table, spark.read.parquet(table).schema, files_at_once)
        return rows(run_crawl_frontier(spark, stream, visited, str(tmp_path / "work")).selectExpr("full_name", "day(first_listed)"))
    assert arrive(listed[:3]) == [("x/a", 2), ("x/b", 3)]
    assert arrive(listed[3:]) == [("x/a", 2), ("x/b", 2), ("x/c", 5)]
    assert arrive([]) == [("x/a", 2), ("x/b", 2), ("x/c", 5)]
    assert spark.read.parquet(str(tmp_path / "work/offers")).count() == 3
