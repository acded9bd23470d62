"""Follow-graph paths.

The shortest chain of follow edges from a start login to an end login, the
lexicographically least one among equally short chains (comparing logins element by
element), shown as ``a -> b -> c``.

The search runs backwards from each distinct end, one level per step: the frontier
(nodes at distance d from their end) joins the edges into it, nodes already reached are
removed with an anti join, and each newly reached node keeps the smallest next login.
Choosing the smallest next login at every step gives the least sequence, because the
rest of the chain from that login is already the least one. Each level is checkpointed
once, so the plan holds at most ``max_depth`` checkpointed levels and nothing is written
twice; the loop stops when a level is empty or at ``max_depth``. Every pair is then answered by one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.session import cut_lineage

ARROW = " -> "


def reach_ends(follows: DataFrame, ends: DataFrame, max_depth: int = 6) -> DataFrame:
    """(end, node, hops, path): every node that reaches an end within ``max_depth`` edges."""
    edges = follows.select("follower", "followee").distinct()
    frontier = cut_lineage(ends.select("end").distinct().select(
        "end", F.col("end").alias("node"), F.lit(0).alias("hops"), F.col("end").alias("path")))
    # Each level is written once; the reached set is the union of the written levels.
    levels = [frontier]
    for depth in range(1, max_depth + 1):
        reached = _union(levels)
        step = frontier.join(edges, frontier["node"] == edges["followee"]).select(
            "end", F.col("follower").alias("node"), F.col("followee").alias("next"), F.col("path").alias("rest"))
        step = step.join(reached.select("end", "node"), ["end", "node"], "left_anti")
        best = step.groupBy("end", "node").agg(F.min(F.struct("next", "rest")).alias("b"))
        level = best.select("end", "node", F.lit(depth).alias("hops"),
                            F.concat("node", F.lit(ARROW), "b.rest").alias("path"))
        level = cut_lineage(level)
        if level.isEmpty():
            break
        levels.append(level)
        frontier = level
    return _union(levels)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def follow_paths(follows: DataFrame, pairs: DataFrame, max_depth: int = 6) -> DataFrame:
    """(start, end, path, hops) for each distinct (start, end) pair; NULL path and hops
    when no chain of at most ``max_depth`` edges exists, and ``start`` alone with 0 hops
    when start equals end."""
    reached = reach_ends(follows, pairs.select("end"), max_depth)
    p = pairs.select("start", "end").distinct()
    hit = reached.select("end", F.col("node").alias("start"), "path", F.col("hops").cast("int").alias("hops"))
    return p.join(hit, ["start", "end"], "left").select("start", "end", "path", "hops")
