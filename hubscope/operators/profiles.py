"""What the archive says about a repository: all it holds at once, and how it changed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubscope.sources import schemas as S
from hubscope.sources.archive import ARRAY, EITHER, body_elements, decoded_text, parse_bodies, repo_row

#: Kinds of replies that a dossier is made from.
DOSSIER_ENTITIES = ("topics", "languages", "tree", "readme", "branch")
#: What makes two observations of a repository the same state.
STATE = ("full_name", "owner_login", "language", "stargazers_count", "fork")


def _read_as(entity: str, schema: str) -> Column:
    """The body of a reply of one kind; NULL for other kinds and unusable bodies."""
    return F.when(F.col("entity") == entity, F.try_variant_get("doc", "$", schema))


def _facts(responses: DataFrame) -> DataFrame:
    """One small row per usable reply: what a dossier needs of it, instead of its body."""
    replies = parse_bodies(responses.filter(F.col("entity").isin(*DOSSIER_ENTITIES) & F.col("repo_id").isNotNull()))
    read = replies.select(
        "repo_id", "entity", F.coalesce(F.nullif("branch", F.lit("")), F.lit("master")).alias("branch"), "fetched_at", "request_url",
        _read_as("topics", S.TOPICS_BODY).alias("t"), _read_as("languages", S.LANGUAGES_BODY).alias("l"),
        _read_as("tree", S.TREE_BODY).alias("f"), _read_as("readme", S.README_BODY).alias("r"), _read_as("branch", S.BRANCH_BODY).alias("b"))
    usable = read.filter("t IS NOT NULL OR l IS NOT NULL OR f IS NOT NULL OR r IS NOT NULL OR b IS NOT NULL")
    names = F.array_sort(F.array_compact(F.array_distinct("t.names")))
    by_bytes = F.array_sort(F.transform(F.map_entries("l"), lambda x: F.struct((-F.coalesce(x["value"], F.lit(0))).alias("less"), x["key"].alias("name"))))
    total = F.aggregate(F.map_values("l"), F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    blobs = F.size(F.filter("f.tree", lambda x: x["type"] == "blob"))
    return usable.select(
        "repo_id", "entity", F.when(F.col("entity") == "branch", F.col("branch")).alias("branch"), "fetched_at", "request_url",
        F.when(F.col("t").isNotNull(), F.coalesce(names, F.array().cast("array<string>"))).alias("topics"),
        F.try_element_at(by_bytes, F.lit(1))["name"].alias("main_language"), F.when(F.col("l").isNotNull(), total).alias("code_bytes"),
        F.when(F.col("f").isNotNull(), F.coalesce(F.when(F.col("f.tree").isNotNull(), blobs), F.lit(0)).cast("bigint")).alias("files"),
        decoded_text("r.content").alias("readme"), F.col("b.commit.sha").alias("sha"))


def repo_dossiers(repos: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per repository with its topics, main language, code bytes, files, README and latest commit.

    The archive is read once: of each kind of reply the latest usable one counts, and bodies are reduced to what is needed
    before they are compared across tasks. Columns of a kind that was never archived are NULL; a reply that lists nothing
    gives an empty list or zero.
    """
    facts = ["topics", "main_language", "code_bytes", "files", "readme", "sha"]
    latest = (_facts(responses).groupBy("repo_id", "entity", "branch")
              .agg(F.max_by(F.struct(*facts), F.struct("fetched_at", "request_url")).alias("x")).select("repo_id", "entity", "branch", "x.*"))
    known = repos.select("repo_id", "full_name", "default_branch").join(latest, "repo_id", "left")

    def of(entity: str, column: str) -> Column:
        return F.max(F.when(F.col("entity") == entity, F.col(column)))
    return known.groupBy("repo_id", "full_name").agg(
        of("topics", "topics").alias("topics"), of("languages", "main_language").alias("main_language"), of("languages", "code_bytes").alias("code_bytes"),
        of("tree", "files").alias("files"), of("readme", "readme").alias("readme"),
        F.max(F.when(F.col("branch") == F.col("default_branch"), F.col("sha"))).alias("head_sha"))


def repo_history(responses: DataFrame) -> DataFrame:
    """The states of every repository over time, from all archived lookups and listings.

    Neighbouring observations that agree in ``STATE`` form one state, valid from its first fetch to that of the next state.
    A state that comes back later is a new row. Of several observations at the same time, that of the larger request URL
    counts, then that of the larger position, so repeated replies change nothing.
    """
    listed = [body_elements(responses.filter(F.col("entity") == entity), [entity], shape, S.REPO_ELEMENT)
              for entity, shape in (("repo", EITHER), ("repo_list", ARRAY))]
    rows = listed[0].unionByName(listed[1]).filter(F.col("e.id").isNotNull()).select("request_url", "fetched_at", "pos", *repo_row())
    seen = (rows.groupBy("repo_id", "fetched_at").agg(F.max_by(F.struct(*STATE), F.struct("request_url", "pos")).alias("state")))
    # A repository has one row per fetch time here, so even the most fetched one fits a window task that may spill.
    by_time = Window.partitionBy("repo_id").orderBy("fetched_at")
    numbered = seen.select("repo_id", "fetched_at", "state", F.row_number().over(by_time).alias("number"),
                           F.lag("state").over(by_time).alias("before"), F.count("*").over(Window.partitionBy("repo_id")).alias("total"))
    starts = numbered.filter((F.col("number") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "repo_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"), "state.*",
        (F.coalesce(F.lead("number").over(by_time), F.col("total") + 1) - F.col("number")).cast("bigint").alias("observations"))
