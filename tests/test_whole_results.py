"""Results that must be whole: repeated runs, clashing names, broken replies, exact times."""

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from hubscope.functions.time import parse_rfc3339
from hubscope.plans.activity import write_group_activity_report
from hubscope.plans.archive import ingest_api_archive
from hubscope.plans.discovery import STARRED_REPO_UPDATES_SQL, starred_repo_updates_job
from hubscope.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import compare


def test_incomplete_times_do_not_parse(spark):
    texts = ["2020-01-02T03:04:05Z", "2020-01-02T03:04:05.5+01:00", "2024", "12:30", "2020-01-02", "", None, "2020-13-02T03:04:05Z"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", F.unix_millis(parse_rfc3339("t"))).collect()
    assert dict(map(tuple, rows)) == {0: 1577934245000, 1: 1577930645500} | dict.fromkeys(range(2, 8))


def test_broken_star_pages_are_rejected(spark, tmp_path):
    # Made-up replies, one of them cut off.
    responses = read_table(spark, data_dir("sf0.001"), "responses")
    good = responses.filter("entity = 'starred'").limit(1)
    both = good.unionByName(good.withColumn("body", F.lit('[{"id": 1')).withColumn("request_url", F.lit("u")))
    row = ingest_api_archive(both, str(tmp_path)).first()
    assert (row.fetched, row.parsed, row.rejected) == (2, 1, 1)


def test_reports_hold_the_comments(spark, tmp_path):
    tables = [read_table(spark, data_dir("sf0.001"), n) for n in ("projects", "commits", "merge_requests")]
    write_group_activity_report(*tables, 2024, str(tmp_path))
    requests = [m for f in glob.glob(f"{tmp_path}/projects/*.json") for line in open(f) for m in json.loads(line)["merge_requests"]]
    assert requests and all(m["comments"] == len(m["review_comments"]) for m in requests)
    assert any(m["comments"] for m in requests)


def test_starred_repositories_by_update(spark):
    compare(starred_repo_updates_job(spark, data_dir("sf0.001")), STARRED_REPO_UPDATES_SQL, data_dir("sf0.001"))
