"""Jobs that learn from who follows whom and who starred what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscope.operators import influence as I
from hubscope.operators import recommend as R
from hubscope.session import run_path
from hubscope.sources.tables import read_table, write_table


def follow_influence_job(spark: SparkSession, tables: str) -> DataFrame:
    return I.follow_influence(read_table(spark, tables, "follows"))


def recommend(user_repos: DataFrame, path: str, most: int = 10) -> DataFrame:
    """Write recommendations for every login with two or more stars under ``path`` and return them.

    The last star of each login is held out. ``<path>/hits`` tells for how many logins it was recommended, beside the same
    count for the most popular repositories that a login has not starred. The tables between stay beside them.
    """
    spark = user_repos.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        # Compressed tables take far less room than checkpoints.
        write_table(rows, f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    order = kept(R.star_order(user_repos).withColumn("held", F.expr("stars > 1 AND place = 1")), "order")
    popular = kept(R.popular_repos(order.filter("NOT held")), "popular")
    popularity = R.Popularity.of(popular)
    lists = kept(R.star_lists(order, popular), "lists")
    related = kept(R.related_repos(lists, popularity), "related")
    # Logins with a single star are learned from, but nothing of theirs is held out.
    best = kept(R.best_repos(lists.filter("tested"), related, popularity, most), "best")
    counts = [("recommended", R.hits(best, "best")), ("popular", R.hits(best, "popular"))]
    write_table(spark.createDataFrame(counts, "ranking string, hits long"), f"{path}/hits")
    return kept(R.named(best, popular), "recommendations")


def recommend_repos_job(spark: SparkSession, tables: str) -> DataFrame:
    return recommend(read_table(spark, tables, "user_repos"), run_path(spark, "recommend_repos"))
