"""Repositories that a user may want to star next, learned from the order in which others starred theirs.

Stars that one user gives shortly after each other are related. For a repository a, the chance that b is starred near it is
estimated from those neighbours and smoothed towards the popularity of b, which carries the estimate where neighbours are
few. A user's recommendations follow from the repositories they starred last.

The work grows with the number of stars: each star meets a few stars beside it, each user the few repositories most related
to their latest stars and as many popular ones as their own stars could hide. Users and repositories are never paired off.

Repositories are numbered from the most popular one on, and only lists of these numbers are moved. Such a number also tells
how many stars its repository has, since the numbers with equal stars follow each other. Names return with the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubscope.functions.ranking import rank_rows
from hubscope.operators.overlap import flat_lists, spread

#: Stars after a star that count as its neighbours.
NEAR = 3
#: Related repositories kept for each repository.
RELATED = 30
#: A user's latest stars that recommendations are made from.
LATEST = 20
#: Neighbours that popularity counts for when a repository's own are few.
PRIOR = 200.0


def star_order(user_repos: DataFrame) -> DataFrame:
    """(login, repo, place, stars): each login's starred repositories, the one starred last at place 1.

    A star without a time counts as the earliest; equal times are ordered by name.
    """
    # Dealt by login once, for the repeats as well as for the order.
    stars = user_repos.filter(F.col("relation") == "starred").select("login", "repo", "starred_at").repartition("login")
    pairs = stars.groupBy("login", "repo").agg(F.max("starred_at").alias("at"))
    # A login has a row per repository here, so even the busiest one fits a window task that may spill.
    own = Window.partitionBy("login")
    place = F.row_number().over(own.orderBy(F.col("at").desc_nulls_last(), "repo"))
    return pairs.select("login", "repo", place.alias("place"), F.count("*").over(own).alias("stars"))


def popular_repos(order: DataFrame) -> DataFrame:
    """(repo, stars, position): the repositories of ``order``, the one with most stars at position 1."""
    repos = order.groupBy("repo").agg(F.count("*").alias("stars"))
    return rank_rows(repos, [], [F.col("stars").desc(), F.col("repo").asc()], rank_col="position")


def star_lists(order: DataFrame, popular: DataFrame) -> DataFrame:
    """(user, login, tested, held, repos, latest): a number for each login of ``order`` (login, repo, place, held), whether a
    star of it is held out, that repository's position if it has one, the positions of all others from the latest star on,
    and how many of these are its latest stars."""
    known = F.filter("all", lambda x: ~x["held"])
    return (order.join(popular.select("repo", "position"), "repo", "left")
                 .groupBy("login").agg(F.sort_array(F.collect_list(F.struct("place", "position", "held"))).alias("all"))
                 .select(F.monotonically_increasing_id().alias("user"), "login", F.exists("all", lambda x: x["held"]).alias("tested"),
                         F.get(F.filter("all", lambda x: x["held"]), 0)["position"].alias("held"),
                         F.transform(known, lambda x: x["position"]).alias("repos"),
                         F.size(F.filter(known, lambda x: x["place"] <= LATEST + 1)).alias("latest")))


@dataclass(frozen=True)
class Popularity:
    """How many stars the repository at a position has: ``stars`` from position ``first`` on. There are far fewer different
    numbers of stars than repositories."""
    first: np.ndarray
    stars: np.ndarray
    repos: int
    total: int

    @staticmethod
    def of(popular: DataFrame) -> Popularity:
        steps = popular.groupBy("stars").agg(F.min("position").alias("first"), F.count("*").alias("repos")).orderBy("first").collect()
        return Popularity(np.array([r.first for r in steps], "int64"), np.array([r.stars for r in steps], "int64"),
                          sum(r.repos for r in steps), sum(r.repos * r.stars for r in steps))

    def share(self, positions: np.ndarray) -> np.ndarray:
        """The share of all stars that each of these repositories has."""
        return self.stars[np.searchsorted(self.first, positions, "right") - 1] / self.total

    def weight(self, other: np.ndarray, near: np.ndarray, support: np.ndarray) -> np.ndarray:
        """How strongly ``other`` is related to a repository with ``support`` neighbours. What popularity explains is left out."""
        return (near - support * self.share(other)) / (support + PRIOR)


def _places(groups: np.ndarray) -> np.ndarray:
    """The place of each row in its group, from 0; rows of a group follow each other."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.arange(0)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))


def _lists(groups: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """The values of groups 0 to ``n`` - 1 as lists; rows are in the order of their groups."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.bincount(groups, minlength=n))].astype("int32"), values.astype("int32"))


def _most_related(repo: np.ndarray, other: np.ndarray, near: np.ndarray, support: np.ndarray, popularity: Popularity) -> pa.Table:
    """(repo, support, others, near): the most related ones of each repository."""
    weight = popularity.weight(other, near, support)
    by = np.lexsort([other, -weight, repo])
    by = by[weight[by] > 0]
    by = by[_places(repo[by]) < RELATED]
    repos, first, group = np.unique(repo[by], return_index=True, return_inverse=True)
    return pa.table({"repo": repos.astype("int32"), "support": support[by][first].astype("int64"),
                     "others": _lists(group, other[by], len(repos)), "near": _lists(group, near[by], len(repos))})


def related_repos(lists: DataFrame, popularity: Popularity) -> DataFrame:
    """(repo, support, others, near): for each position the most related ones, and how often they are neighbours."""
    parts = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    beside = F.transform("repos", lambda x, i: F.struct(x.alias("repo"), F.array_remove(
        F.slice("repos", F.greatest(i - NEAR, F.lit(0)) + 1, F.least(i, F.lit(NEAR)) + 1 + NEAR), x).alias("others")))
    stars = lists.select(F.explode(beside).alias("x")).select("x.*")
    # The repositories with more than one part's share of all stars come first. Their neighbours are dealt out instead.
    crowded = int((popularity.stars * parts > popularity.total).sum())
    crowded = int(popularity.first[crowded]) - 1 if crowded < len(popularity.first) else popularity.repos
    supports = dict(stars.filter(F.col("repo") <= crowded).groupBy("repo").agg(F.sum(F.size("others"))).collect())
    known = np.array([supports.get(i, 0) for i in range(crowded + 1)], "int64")

    def count(sent: pa.Table) -> pa.Table:
        others, n = flat_lists(sent["others"])
        pairs, near = np.unique(np.repeat(sent["repo"].to_numpy().astype("int64") << 32, n) | others, return_counts=True)
        repo = pairs >> 32
        _, group = np.unique(repo, return_inverse=True)
        support = np.where(repo <= crowded, known[np.minimum(repo, crowded)], np.bincount(group, near)[group] if len(group) else 0)
        return _most_related(repo, pairs & 0xFFFFFFFF, near, support, popularity)

    def merge(found: pa.Table) -> pa.Table:
        others, n = flat_lists(found["others"])
        return _most_related(np.repeat(found["repo"].to_numpy(), n), others, flat_lists(found["near"])[0], np.repeat(found["support"].to_numpy(), n), popularity)

    columns = "repo int, support bigint, others array<int>, near array<int>"
    usual = stars.filter(F.col("repo") > crowded).withColumn("part", F.col("repo") % parts)
    dealt = (stars.filter(F.col("repo") <= crowded).select("repo", F.explode("others").alias("other"))
                  .select("repo", F.array("other").alias("others"), (F.col("other") % parts).alias("part")))
    return (usual.groupBy("part").applyInArrow(count, columns)
                 .unionByName(dealt.groupBy("part").applyInArrow(count, columns).groupBy("repo").applyInArrow(merge, columns)))


def best_repos(lists: DataFrame, related: DataFrame, popularity: Popularity, most: int = 10) -> DataFrame:
    """(login, held, best, popular): up to ``most`` positions for every login of ``lists``, best first, and as many of the most
    popular ones, without those that it has starred. There are fewer than ``most`` only if no more exist."""
    parts = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = lists.select(F.col("user").alias("fan"), F.explode(F.slice("repos", 1, F.col("latest"))).alias("repo"))
    suited = latest.join(related, "repo").select((F.col("fan") % parts).alias("part"), "fan", "support", "others", "near")

    def choose(suited: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("user")
        users, (repos, n) = np.arange(len(own)), flat_lists(own["repos"])
        starred = np.repeat(users << 32, n) | repos
        others, found = flat_lists(suited["others"])
        user = np.repeat(np.searchsorted(own["user"].to_numpy(), suited["fan"].to_numpy()), found)
        weight = popularity.weight(others, flat_lists(suited["near"])[0], np.repeat(suited["support"].to_numpy(), found))
        # Among so many popular ones, enough are left when the user's own are taken out.
        enough = np.minimum(n + most, popularity.repos)
        popular = np.repeat(users << 32, enough) | spread(np.ones(len(users), "int64"), enough)
        popular = popular[~np.isin(popular, starred)]
        popular = popular[_places(popular >> 32) < most]
        pairs, place = np.unique(np.r_[user << 32 | others, popular], return_inverse=True)
        score = np.bincount(place, np.r_[weight, np.zeros(len(popular))], len(pairs)) / LATEST + popularity.share(pairs & 0xFFFFFFFF)
        new = ~np.isin(pairs, starred)
        pairs, score = pairs[new], score[new]
        best = pairs[np.lexsort([pairs & 0xFFFFFFFF, -score, pairs >> 32])]
        best = best[_places(best >> 32) < most]
        return pa.table({"login": own["login"], "held": own["held"], "best": _lists(best >> 32, best & 0xFFFFFFFF, len(own)),
                         "popular": _lists(popular >> 32, popular & 0xFFFFFFFF, len(own))})

    own = lists.select((F.col("user") % parts).alias("part"), *[F.col(c).alias(c) for c in ("user", "login", "held", "repos")])
    return (suited.groupBy("part").cogroup(own.groupBy("part"))
                  .applyInArrow(choose, "login string, held int, best array<int>, popular array<int>"))


def named(best: DataFrame, popular: DataFrame) -> DataFrame:
    """(login, rank, repo): the repositories at the positions ``best``."""
    return (best.select("login", F.posexplode("best").alias("rank", "position")).join(popular.select("position", "repo"), "position")
                .select("login", (F.col("rank") + 1).alias("rank"), "repo"))


def hits(best: DataFrame, ranking: str) -> int:
    """Logins whose held-out repository is in their ``ranking``."""
    return best.filter(F.array_contains(ranking, F.col("held"))).count()
