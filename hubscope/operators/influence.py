"""Influence in the follow network: a user counts for more if those who follow them count for more.

The score s of a user v is the stationary chance of a walk that, with probability ``DAMPING``, goes from a user to one of
those they follow, and else jumps to any user. From users who follow nobody the walk always jumps:

    s(v) = (1 - d) / N + d * (sum over followers u of s(u) / out(u) + D / N)

with D the summed score of users who follow nobody.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.session import cut_lineage

DAMPING = 0.85
#: Followed users that travel in one row; a user who follows very many fills several rows.
FOLLOWED_A_ROW = 1000


def follow_influence(follows: DataFrame, relative_error: float = 1e-3) -> DataFrame:
    """(login, followers, score) of every login that follows or is followed, each score within ``relative_error``.

    The network is stored once, with numbers for logins and the followed users of each follower packed into lists; every
    round joins only the scores to it. A login that follows itself gives no edge, but counts as a user.

    Rounds stop once no score changed by more than a share c of itself. Walks that are still to come then add at most c
    times (their typical length + 1) to any score, and after log(N) / -log(d) steps a walk carries less than a single jump
    to one user. So c is the wanted error over that many steps.
    """
    pairs = follows.select("follower", "followee").distinct()
    users = cut_lineage(pairs.select(F.explode(F.array("follower", "followee")).alias("login")).distinct()
                             .withColumn("id", F.monotonically_increasing_id()))
    numbers = [users.select(F.col("login").alias(c), F.col("id").alias(f"{c}_id")) for c in ("follower", "followee")]
    edges = pairs.filter("follower <> followee").join(numbers[0], "follower").join(numbers[1], "followee")
    out = edges.groupBy("follower_id").agg(F.count("*").alias("out"))
    parts = F.pmod(F.xxhash64("followee_id"), F.ceil(F.col("out") / FOLLOWED_A_ROW))
    packed = cut_lineage(edges.join(out, "follower_id").groupBy("follower_id", parts.alias("part")).agg(F.collect_list("followee_id").alias("to")))
    followers = edges.groupBy(F.col("followee_id").alias("id")).agg(F.count("*").alias("followers"))
    state = cut_lineage(users.select("id").join(out.withColumnRenamed("follower_id", "id"), "id", "left").withColumn("score", F.lit(1.0)))
    count = state.count()
    if not count:
        return users.select("login", F.lit(0).cast("bigint").alias("followers"), F.lit(0.0).alias("score"))
    tolerance = relative_error / (10 + math.log(count) / -math.log(DAMPING))
    # Scores are kept N times as large, so that they stay near 1 in networks of any size.
    idle, change = state.agg(F.sum(F.when(F.col("out").isNull(), F.col("score")))).first()[0] or 0.0, 1.0
    while change > tolerance:
        given = (state.filter("out IS NOT NULL").select(F.col("id").alias("follower_id"), (F.col("score") / F.col("out")).alias("share"))
                      .join(packed, "follower_id").select(F.explode("to").alias("id"), "share").groupBy("id").agg(F.sum("share").alias("given")))
        score = F.lit(1 - DAMPING + DAMPING * idle / count) + DAMPING * F.coalesce("given", F.lit(0.0))
        state = cut_lineage(state.join(given, "id", "left").select("id", "out", score.alias("score"), (F.abs(score - F.col("score")) / score).alias("change")))
        idle, change = state.agg(F.sum(F.when(F.col("out").isNull(), F.col("score"))), F.max("change")).first()
        idle = idle or 0.0
    return (users.join(state.select("id", "score"), "id").join(followers, "id", "left")
                 .select("login", F.coalesce("followers", F.lit(0).cast("bigint")).alias("followers"), (F.col("score") / count).alias("score")))
