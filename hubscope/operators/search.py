"""Full-text search over the star catalog.

Postings ``(term, star_id, field, tf, field_len)`` come from per-field analyzers: names
split into lower-cased letter runs, descriptions the same minus English stop words,
language and tag names kept whole. Search joins the query terms to the postings and to
per-term document frequencies and scores each (query, star) with a grouped sum, then
keeps the top ``n`` per query with a map-side limited window.

Score = (matched terms / query terms) * sum over matched (term, field) postings of
sqrt(tf / field_len) * idf^2, idf = 1 + ln(N / (df + 1)), rounded to 6 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscope.functions.ranking import rank_rows
from hubscope.operators.catalog import live, live_tags
from hubscope.session import cut_lineage
from hubscope.sources.keyed import KeyedStore

# English stop words removed from descriptions and queries.
STOP_WORDS = ("a an and are as at be but by for if in into is it no not of on or such that the their "
              "then there these they this to was will with").split()

LETTER_RUNS = r"\p{L}+"


def letter_runs(text: Column) -> Column:
    """Maximal runs of letters, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUNS), 0)


def without_stop_words(tokens: Column) -> Column:
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, t))


def _postings(tokens: DataFrame) -> DataFrame:
    """(star_id, field, tokens) -> postings with tf and field_len."""
    exploded = tokens.select("star_id", "field", F.size("tokens").alias("field_len"),
                             F.explode("tokens").alias("term"))
    return (exploded.groupBy("term", "star_id", "field", "field_len").agg(F.count("*").alias("tf"))
                    .select("term", "star_id", "field", "tf", F.col("field_len").cast("bigint").alias("field_len")))


def build_search_index(stars: DataFrame, star_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Postings for the live stars and their live tags."""
    s = live(stars)
    text_fields = s.select("star_id", F.lit("full_name").alias("field"), letter_runs(F.col("full_name")).alias("tokens")) \
        .unionByName(s.select("star_id", F.lit("name").alias("field"), letter_runs(F.col("name")).alias("tokens"))) \
        .unionByName(s.select("star_id", F.lit("description").alias("field"),
                              without_stop_words(letter_runs(F.col("description"))).alias("tokens")))
    text_fields = text_fields.filter(F.size("tokens") > 0)
    language = (s.filter(F.col("language").isNotNull() & (F.col("language") != ""))
                 .select(F.lower("language").alias("term"), "star_id", F.lit("language").alias("field"),
                         F.lit(1).cast("bigint").alias("tf"), F.lit(1).cast("bigint").alias("field_len")))
    tagged = (star_tags.join(live_tags(tags).select("tag_id", "name"), "tag_id")
                       .join(s.select("star_id"), "star_id")
                       .select("star_id", F.lower("name").alias("term")))
    tag_len = tagged.groupBy("star_id").agg(F.count("*").alias("field_len"))
    tag_postings = (tagged.groupBy("term", "star_id").agg(F.count("*").alias("tf")).join(tag_len, "star_id")
                          .select("term", "star_id", F.lit("tags").alias("field"), "tf", "field_len"))
    return _postings(text_fields).unionByName(language).unionByName(tag_postings)


def refresh_postings(postings: DataFrame, stars: DataFrame, star_tags: DataFrame, tags: DataFrame,
                     changed: DataFrame) -> DataFrame:
    """Postings with those of the ``changed`` star ids (column ``star_id``) rebuilt."""
    ids = changed.select("star_id").distinct()
    kept = postings.join(ids, "star_id", "left_anti").select("term", "star_id", "field", "tf", "field_len")
    fresh = build_search_index(stars.join(ids, "star_id", "left_semi"), star_tags.join(ids, "star_id", "left_semi"),
                               tags)
    return kept.unionByName(fresh)


def star_digests(stars: DataFrame, star_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """(star_id, digest) of everything that the postings of a live star are made from."""
    names = (star_tags.join(live_tags(tags).select("tag_id", F.lower("name").alias("_tag")), "tag_id")
                      .groupBy("star_id").agg(F.sort_array(F.collect_list("_tag")).alias("_tags")))
    source = F.to_json(F.struct("full_name", "name", "description", "language", "_tags"))
    return live(stars).join(names, "star_id", "left").select("star_id", F.sha2(source, 256).alias("digest"))


def refresh_index(store: KeyedStore, stars: DataFrame, star_tags: DataFrame, tags: DataFrame) -> None:
    """Bring a stored index in line with the catalog by rebuilding the postings of changed stars only.

    The store remembers a digest for each star; stars that are new, changed or gone are found by comparing digests.
    """
    digests = star_digests(stars, star_tags, tags)
    if store.version() is None:
        store.replace(build_search_index(stars, star_tags, tags), digests, everything=True)
        return
    known = store.keys().select("star_id", F.col("digest").alias("_known"))
    changed = cut_lineage(digests.join(known, "star_id", "full").filter(~F.col("digest").eqNullSafe(F.col("_known")))
                                 .select("star_id", "digest"))
    if not changed.isEmpty():
        store.replace(build_search_index(stars.join(changed, "star_id", "left_semi"), star_tags, tags), changed)


def posting_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(star_id, field, term, old_tf, old_len, new_tf, new_len) of the postings that differ between two indexes."""
    old, new = (df.select("star_id", "field", "term", F.col("tf").alias(f"{name}_tf"), F.col("field_len").alias(f"{name}_len"))
                for df, name in ((before, "old"), (after, "new")))
    same = F.col("old_tf").eqNullSafe(F.col("new_tf")) & F.col("old_len").eqNullSafe(F.col("new_len"))
    return old.join(new, ["star_id", "field", "term"], "full").filter(~same)


def query_terms(queries: DataFrame) -> DataFrame:
    """(query, term, n_terms): distinct analyzed terms of each query text."""
    terms = F.array_distinct(without_stop_words(letter_runs(F.col("query"))))
    q = queries.select("query").distinct().select("query", terms.alias("terms"))
    return q.select("query", F.size("terms").alias("n_terms"), F.explode("terms").alias("term"))


def search_stars(postings: DataFrame, stars: DataFrame, queries: DataFrame, n: int = 10) -> DataFrame:
    """(query, rank, star_id, full_name, score): the top ``n`` live stars per query that
    hold any query term, by score then star id."""
    total = live(stars).count()
    terms = query_terms(queries)
    wanted = terms.select("term").distinct()
    hits = postings.join(wanted, "term", "left_semi")
    df = hits.groupBy("term").agg(F.countDistinct("star_id").alias("df"))
    idf = F.lit(1.0) + F.log(F.lit(float(total)) / (F.col("df") + 1))
    weights = df.select("term", (idf * idf).alias("idf2"))
    scored = (terms.join(hits, "term").join(weights, "term")
                   .withColumn("w", F.sqrt(F.col("tf") / F.col("field_len")) * F.col("idf2")))
    per_star = scored.groupBy("query", "star_id", "n_terms").agg(
        F.sum("w").alias("w"), F.countDistinct("term").alias("matched"))
    per_star = per_star.select("query", "star_id",
                               F.round(F.col("matched") / F.col("n_terms") * F.col("w"), 6).alias("score"))
    top = rank_rows(per_star, ["query"], [F.col("score").desc(), F.col("star_id").asc()], limit=n)
    names = stars.select("star_id", "full_name")
    return top.join(names, "star_id").select("query", "rank", "star_id", "full_name", "score")
