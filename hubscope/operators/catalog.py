"""The starred-repository catalog: stars, tags and the bridge between them.

Reads skip soft-deleted stars (``deleted_at`` set). ``match`` is an optional pattern on
``full_name`` used as ``LIKE '%match%'`` ignoring case, so ``%`` and ``_`` inside it
are wildcards; an empty match keeps everything. Full orderings are returned as an
explicit ``rank`` computed by ``rank_rows``, which never gathers the table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscope.functions.ranking import rank_rows
from hubscope.session import cut_lineage


def live(stars: DataFrame) -> DataFrame:
    return stars.filter(F.col("deleted_at").isNull())


def live_tags(tags: DataFrame) -> DataFrame:
    return tags.filter(F.col("deleted_at").isNull())


def name_matches(match: str | None, col: str = "full_name") -> Column:
    """``col LIKE '%match%'`` ignoring case, with backslashes in ``match`` taken literally."""
    if not match:
        return F.lit(True)
    pattern = "%" + match.replace("\\", "\\\\") + "%"
    return F.col(col).ilike(pattern)


def _by_name(df: DataFrame) -> DataFrame:
    return rank_rows(df, [], [F.col("full_name").asc(), F.col("star_id").asc()])


def find_stars(stars: DataFrame, match: str | None = None, ids: list[int] | None = None) -> DataFrame:
    """Live stars whose full name matches, optionally only the given ids, ranked by full name."""
    rows = live(stars).filter(name_matches(match))
    if ids is not None:
        rows = rows.filter(F.col("star_id").isin(list(ids)))
    return _by_name(rows).select("rank", "star_id", "service", "full_name", "language")


def stars_by_language(stars: DataFrame, language: str, match: str | None = None) -> DataFrame:
    """Live stars of one language, compared ignoring case; NULL and empty never match."""
    rows = live(stars).filter(name_matches(match)).filter(
        (F.lower("language") == F.lower(F.lit(language))) & (F.col("language") != ""))
    return _by_name(rows).select("rank", "star_id", "full_name", "language")


def stars_by_tag(stars: DataFrame, star_tags: DataFrame, tags: DataFrame, probes: DataFrame,
                 match: str | None = None) -> DataFrame:
    """(tag, star_id, full_name): live stars carrying the live tag named by each probe
    (column ``tag``), names compared ignoring case."""
    found = probes.select("tag").distinct().join(
        live_tags(tags).select("tag_id", "name"), F.lower(F.col("tag")) == F.lower(F.col("name"))).select("tag", "tag_id")
    rows = found.join(star_tags, "tag_id").join(live(stars).filter(name_matches(match)), "star_id")
    return rows.select("tag", "star_id", "full_name")


def untagged_stars(stars: DataFrame, star_tags: DataFrame, match: str | None = None) -> DataFrame:
    """Live stars without any bridge row (a row to a deleted tag still counts), by full name."""
    rows = live(stars).filter(name_matches(match)).join(star_tags.select("star_id"), "star_id", "left_anti")
    return _by_name(rows).select("rank", "star_id", "full_name")


def stars_by_language_tag(stars: DataFrame, star_tags: DataFrame, tags: DataFrame, language: str, tag: str,
                          mode: str = "and", include_untagged: bool = False,
                          match: str | None = None) -> DataFrame:
    """(mode, star_id, full_name): live stars with the language AND/OR the tag, each once.

    Only stars with at least one bridge row are candidates unless ``include_untagged``.
    """
    # Live tag names are unique ignoring case, so this side has at most one row.
    wanted = F.broadcast(live_tags(tags).filter(F.lower("name") == F.lower(F.lit(tag)))
                         .select("tag_id", F.lit(True).alias("hit")))
    flags = (star_tags.join(wanted, "tag_id", "left").groupBy("star_id")
                      .agg(F.coalesce(F.bool_or("hit"), F.lit(False)).alias("has_tag")))
    how = "left" if include_untagged else "inner"
    rows = live(stars).filter(name_matches(match)).join(flags, "star_id", how)
    has_tag = F.coalesce(F.col("has_tag"), F.lit(False))
    lang = F.coalesce(F.lower("language") == F.lower(F.lit(language)), F.lit(False))
    keep = (lang & has_tag) if mode == "and" else (lang | has_tag)
    return rows.filter(keep).select(F.lit(mode).alias("mode"), "star_id", "full_name")


def star_tag_names(star_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """(star_id, tags): sorted distinct live tag names per star that has any."""
    return (star_tags.join(live_tags(tags).select("tag_id", "name"), "tag_id")
                     .groupBy("star_id").agg(F.sort_array(F.collect_set("name")).alias("tags")))


def stars_with_tags(stars: DataFrame, star_tags: DataFrame, tags: DataFrame, probe_tag: str) -> DataFrame:
    """(star_id, tags, has_probe) for every star, deleted ones too."""
    names = star_tag_names(star_tags, tags)
    rows = stars.select("star_id").join(names, "star_id", "left")
    tag_list = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return rows.select("star_id", tag_list.alias("tags"),
                       F.array_contains(tag_list, F.lit(probe_tag)).alias("has_probe"))


def tag_star_counts(tags: DataFrame, star_tags: DataFrame) -> DataFrame:
    """(rank, tag_id, name, stars): every live tag by name with its bridge rows, zero included."""
    counts = star_tags.groupBy("tag_id").agg(F.count("*").alias("stars"))
    rows = live_tags(tags).join(counts, "tag_id", "left").withColumn(
        "stars", F.coalesce("stars", F.lit(0).cast("bigint")))
    return rank_rows(rows, [], [F.col("name").asc(), F.col("tag_id").asc()]).select("rank", "tag_id", "name", "stars")


def distinct_languages(stars: DataFrame) -> DataFrame:
    """(rank, language): distinct non-empty languages of live stars, case kept, binary order."""
    langs = live(stars).filter(F.col("language").isNotNull() & (F.col("language") != "")).select("language").distinct()
    return rank_rows(langs, [], [F.col("language").asc()]).select("rank", "language")


# --- resolving free-text names to stars -------------------------------------------------

def _substrings(text: Column, lengths: list[int]) -> Column:
    """Distinct substrings of ``text`` whose length is one of ``lengths``."""
    def of_length(k: int) -> Column:
        return F.when(F.length(text) >= k, F.transform(F.sequence(F.lit(1), F.length(text) - k + 1), lambda i: F.substring(text, i, F.lit(k))))

    per_len = [F.coalesce(of_length(k), F.array().cast("array<string>")) for k in lengths]
    return F.array_distinct(F.flatten(F.array(*per_len)))


def resolve_names(stars: DataFrame, probes: DataFrame) -> DataFrame:
    """(probe, tier, star_id, status): each probe's hits in the first tier that has any.

    Tiers over live stars: 1 full_name equal, 2 name equal, 3 and 4 the same ignoring
    case, 5 full_name contains the probe ignoring case, 6 name contains it. Status is
    ``none`` (one row, NULL star and tier), ``unique`` or ``ambiguous``.

    For tiers 1 to 4, every name is listed under its tier, with the number of stars that
    bear it. Each probe first picks its tier from these numbers, then meets the stars of
    that tier only. Both sides may be large, so neither is ever sent whole to every task.
    Tiers 5 and 6 run only for probes left without a hit: every substring of a star's
    lower-cased name whose length equals some leftover probe's length is joined to the
    lower-cased probes, which is an exact containment test expressed as an equi-join
    instead of a nested loop.
    """
    def keys(*columns: Column) -> Column:
        return F.explode(F.array(*(F.struct(F.lit(i).alias("tier"), c.alias("key")) for i, c in enumerate(columns, 1)))).alias("k")

    stars_live = live(stars).select("star_id", "full_name", "name")
    p = probes.select("probe").distinct()
    named = (stars_live.select("star_id", keys(F.col("full_name"), F.col("name"), F.lower("full_name"), F.lower("name")))
                       .select("k.tier", "k.key", "star_id").distinct())
    sizes = named.groupBy("tier", "key").agg(F.count("*").alias("n"))
    asked = p.select("probe", keys(F.col("probe"), F.col("probe"), F.lower("probe"), F.lower("probe"))).select("probe", "k.*")
    best = (asked.join(sizes.hint("merge"), ["tier", "key"]).groupBy("probe")
                 .agg(F.min(F.struct("tier", "key", "n")).alias("best")).select("probe", "best.*"))
    exact = best.join(named.hint("merge"), ["tier", "key"]).select("probe", "tier", "star_id", "n")

    leftover = cut_lineage(p.join(best.select("probe").hint("merge"), "probe", "left_anti").withColumn("lp", F.lower("probe")))
    # Without any leftover probe, the empty text stands in, which then meets nothing.
    lengths = sorted(r[0] for r in leftover.select(F.length("lp")).distinct().collect() if r[0] is not None) or [0]
    hits = None
    for tier, col in ((5, "full_name"), (6, "name")):
        subs = stars_live.select("star_id", F.explode(_substrings(F.lower(col), lengths)).alias("sub"))
        h = leftover.join(subs, leftover["lp"] == subs["sub"]).select("probe", F.lit(tier).alias("tier"), "star_id")
        hits = h if hits is None else hits.unionByName(h)
    chosen = hits.join(hits.groupBy("probe").agg(F.min("tier").alias("tier")), ["probe", "tier"]).distinct()
    within = (leftover.select("probe").join(chosen, "probe", "left")
                      .join(chosen.groupBy("probe").agg(F.count("*").alias("n")), "probe", "left"))

    status = (F.when(F.col("n").isNull(), F.lit("none"))
               .when(F.col("n") == 1, F.lit("unique")).otherwise(F.lit("ambiguous")))
    return exact.unionByName(within).select("probe", F.col("tier").cast("int").alias("tier"), "star_id", status.alias("status"))
