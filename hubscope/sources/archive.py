"""The archive of raw API replies (``responses``) turned into typed tables.

Every reply body is parsed once into a VARIANT with ``try_parse_json``; a body that is
not JSON gives NULL. ``try_variant_get`` then reads it with a declared element schema.
That call also checks the shape: an object read as an array (or the reverse) gives
NULL, and a field of the wrong type becomes NULL without losing the record. Keyed
entities keep the element of the latest fetch, ties broken by the larger request URL and
then the larger position in the body, with one grouped ``max_by`` (partial aggregation,
so a key fetched very often is combined on the map side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscope.functions.time import parse_rfc3339, ts_lit
from hubscope.sources import schemas as S

# Reply shapes: a JSON object, a JSON array of elements, or either of the two.
OBJECT, ARRAY, EITHER = "object", "array", "either"

# Expected body shape and element schema of each entity in the archive.
ENTITY_SHAPES: dict[str, tuple[str, str]] = {
    "repo": (EITHER, S.REPO_ELEMENT),
    "repo_list": (ARRAY, S.REPO_ELEMENT),
    "user": (EITHER, S.USER_ELEMENT),
    "topics": (OBJECT, S.TOPICS_BODY),
    "languages": (OBJECT, S.LANGUAGES_BODY),
    "tree": (OBJECT, S.TREE_BODY),
    "readme": (OBJECT, S.README_BODY),
    "branch": (OBJECT, S.BRANCH_BODY),
    "followers": (ARRAY, S.ACCOUNT_ELEMENT),
    "following": (ARRAY, S.ACCOUNT_ELEMENT),
    # The elements differ between services; any array will do.
    "starred": (ARRAY, "variant"),
    "events": (ARRAY, S.EVENT_ELEMENT),
    "project_commits": (ARRAY, S.PROJECT_COMMIT_ELEMENT),
    "mr_notes": (ARRAY, S.MR_NOTE_ELEMENT),
}

LATEST = ("fetched_at", "request_url", "pos")


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``doc``, the body parsed as VARIANT (NULL when it is not JSON)."""
    return responses.withColumn("doc", F.try_parse_json("body"))


def _elements_expr(shape: str, schema: str) -> Column:
    obj = F.try_variant_get(F.col("doc"), "$", schema)
    arr = F.try_variant_get(F.col("doc"), "$", f"array<{schema}>")
    single = F.when(obj.isNotNull(), F.array(obj))
    if shape == OBJECT:
        return single
    if shape == ARRAY:
        return arr
    return F.coalesce(arr, single)


def body_elements(responses: DataFrame, entities: Sequence[str], shape: str, schema: str,
                  keep: Sequence[str] = ("request_url", "fetched_at", "service", "entity", "owner",
                                         "name", "branch", "repo_id")) -> DataFrame:
    """One row per element of the accepted bodies of ``entities``: ``keep`` columns,
    ``pos`` (0-based position in the body) and the typed element ``e``.

    Bodies that are not JSON or have the wrong shape yield nothing; ``reject_rows`` lists them.
    """
    rows = parse_bodies(responses.filter(F.col("entity").isin(*entities)))
    rows = rows.select(*keep, _elements_expr(shape, schema).alias("_elems"))
    return rows.select(*keep, F.posexplode("_elems").alias("pos", "e"))


def reject_rows(responses: DataFrame, shapes: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Archived rows whose body cannot be used: (request_url, fetched_at, entity, reason)."""
    shapes = shapes or ENTITY_SHAPES
    parsed = parse_bodies(responses.filter(F.col("entity").isin(*shapes)))
    accepted = F.lit(None).cast("boolean")
    for entity, (shape, schema) in shapes.items():
        accepted = F.when(F.col("entity") == entity, _elements_expr(shape, schema).isNotNull()).otherwise(accepted)
    reason = (F.when(F.col("doc").isNull(), F.lit("invalid json"))
               .when(~accepted, F.lit("wrong shape")))
    return (parsed.select("request_url", "fetched_at", "entity", reason.alias("reason"))
                  .filter(F.col("reason").isNotNull()))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LATEST) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order``."""
    values = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, "_latest.*")


# --- repositories -----------------------------------------------------------------------

def repo_row(e: str = "e") -> list[Column]:
    """The stored repository columns from a parsed repository element."""
    return [
        F.col(f"{e}.id").alias("repo_id"),
        F.col(f"{e}.owner.id").alias("owner_id"),
        F.col(f"{e}.owner.login").alias("owner_login"),
        F.col(f"{e}.owner.type").alias("owner_type"),
        F.col(f"{e}.name").alias("name"),
        F.col(f"{e}.full_name").alias("full_name"),
        F.col(f"{e}.description").alias("description"),
        F.col(f"{e}.homepage").alias("homepage"),
        F.col(f"{e}.language").alias("language"),
        F.col(f"{e}.default_branch").alias("default_branch"),
        F.col(f"{e}.clone_url").alias("clone_url"),
        F.col(f"{e}.html_url").alias("html_url"),
        F.col(f"{e}.stargazers_count").alias("stargazers_count"),
        F.col(f"{e}.forks_count").alias("forks_count"),
        F.col(f"{e}.open_issues_count").alias("open_issues_count"),
        F.col(f"{e}.size").alias("size_kb"),
        F.col(f"{e}.fork").alias("fork"),
        F.col(f"{e}.has_issues").alias("has_issues"),
        F.col(f"{e}.has_wiki").alias("has_wiki"),
        parse_rfc3339(f"{e}.created_at").alias("created_at"),
        parse_rfc3339(f"{e}.updated_at").alias("updated_at"),
        parse_rfc3339(f"{e}.pushed_at").alias("pushed_at"),
    ]


def ingest_repos(responses: DataFrame) -> DataFrame:
    """One stored-shape row per repository id from single lookups and owner listings."""
    elems = body_elements(responses.filter(F.col("entity") == "repo"), ["repo"], EITHER, S.REPO_ELEMENT).unionByName(
        body_elements(responses.filter(F.col("entity") == "repo_list"), ["repo_list"], ARRAY, S.REPO_ELEMENT))
    rows = elems.filter(F.col("e.id").isNotNull()).select("request_url", "fetched_at", "pos", *repo_row())
    return latest_per_key(rows, ["repo_id"]).drop(*LATEST)


def repo_element_rejects(responses: DataFrame) -> DataFrame:
    """Repository elements without an id, with the reply they came from."""
    elems = body_elements(responses, ["repo", "repo_list"], EITHER, S.REPO_ELEMENT)
    return (elems.filter(F.col("e.id").isNull())
                 .select("request_url", "fetched_at", "entity", "pos", F.lit("missing id").alias("reason")))


# --- users and follows ------------------------------------------------------------------

def ingest_users(responses: DataFrame, allow_lists: bool = False) -> DataFrame:
    """User and organization profiles, latest fetch per user id."""
    elems = body_elements(responses, ["user"], EITHER if allow_lists else OBJECT, S.USER_ELEMENT)
    rows = elems.filter(F.col("e.id").isNotNull()).select(
        "request_url", "fetched_at", "pos",
        F.col("e.id").alias("user_id"), F.col("e.login").alias("login"), F.col("e.type").alias("type"),
        F.col("e.name").alias("name"), F.col("e.email").alias("email"), F.col("e.company").alias("company"),
        F.col("e.location").alias("location"), F.col("e.bio").alias("bio"), F.col("e.blog").alias("blog"),
        F.col("e.hireable").alias("hireable"), F.col("e.avatar_url").alias("avatar_url"),
        F.col("e.html_url").alias("html_url"), F.col("e.followers").alias("followers_count"),
        F.col("e.following").alias("following_count"), F.col("e.public_repos").alias("public_repos"),
        parse_rfc3339("e.created_at").alias("created_at"), parse_rfc3339("e.updated_at").alias("updated_at"))
    return latest_per_key(rows, ["user_id"]).drop(*LATEST)


def ingest_follows(responses: DataFrame) -> DataFrame:
    """Directed edges (follower, followee) from follower and following listings.

    A followers page of ``owner`` lists accounts that follow ``owner``; a following page
    lists accounts that ``owner`` follows. The owner is kept in every edge.
    """
    elems = body_elements(responses, ["followers", "following"], ARRAY, S.ACCOUNT_ELEMENT,
                          keep=("entity", "owner"))
    listed = F.col("e.login")
    edges = elems.filter(listed.isNotNull() & F.col("owner").isNotNull()).select(
        F.when(F.col("entity") == "followers", listed).otherwise(F.col("owner")).alias("follower"),
        F.when(F.col("entity") == "followers", F.col("owner")).otherwise(listed).alias("followee"))
    return edges.distinct()


def ingest_memberships(responses: DataFrame) -> DataFrame:
    """(kind, owner, name, repo_id, login, user_id): membership edges from archived listings.

    A ``contributors`` reply of repository ``owner/name`` gives 'contributor' edges; a
    ``members`` reply of organization ``owner`` gives 'member' edges (name and repo_id
    NULL). Each edge is kept once.
    """
    elems = body_elements(responses, ["contributors", "members"], ARRAY, S.ACCOUNT_ELEMENT,
                          keep=("entity", "owner", "name", "repo_id"))
    is_repo = F.col("entity") == "contributors"
    edges = elems.filter(F.col("e.login").isNotNull() & F.col("owner").isNotNull()).select(
        F.when(is_repo, F.lit("contributor")).otherwise(F.lit("member")).alias("kind"), "owner",
        F.when(is_repo, F.col("name")).alias("name"), F.when(is_repo, F.col("repo_id")).alias("repo_id"),
        F.col("e.login").alias("login"), F.col("e.id").alias("user_id"))
    return edges.distinct()


# --- per-repository replies -------------------------------------------------------------

def _latest_object(responses: DataFrame, entity: str, schema: str,
                   keys: Sequence[str] = ("repo_id",)) -> DataFrame:
    elems = body_elements(responses, [entity], OBJECT, schema)
    elems = elems.filter(F.col("repo_id").isNotNull())
    return latest_per_key(elems.select(*keys, *LATEST, "e"), list(keys))


def ingest_topics(responses: DataFrame) -> DataFrame:
    """(repo_id, topic), one row per distinct topic of the latest topics reply."""
    latest = _latest_object(responses, "topics", S.TOPICS_BODY)
    return (latest.select("repo_id", F.explode(F.array_distinct("e.names")).alias("topic"))
                  .filter(F.col("topic").isNotNull()))


def ingest_languages(responses: DataFrame) -> DataFrame:
    """(repo_id, language, bytes) from the latest languages reply."""
    latest = _latest_object(responses, "languages", S.LANGUAGES_BODY)
    return latest.select("repo_id", F.explode("e").alias("language", "bytes"))


def ingest_tree(responses: DataFrame) -> DataFrame:
    """(repo_id, pos, path, type, sha, size), one row per entry of the latest tree reply."""
    latest = _latest_object(responses, "tree", S.TREE_BODY)
    entries = latest.select("repo_id", F.posexplode("e.tree").alias("pos", "t"))
    return entries.select("repo_id", F.col("pos").cast("int").alias("pos"), "t.path", "t.type", "t.sha", "t.size")


def decoded_text(content: str) -> Column:
    """Text from line-wrapped base64; NULL when it is not base64 or its bytes are not UTF-8."""
    raw = F.try_to_binary(F.regexp_replace(content, r"\s+", ""), F.lit("base64"))
    return F.try_validate_utf8(raw.cast("string"))


def ingest_readmes(responses: DataFrame) -> DataFrame:
    """(repo_id, sha, text): README content decoded from line-wrapped base64 as UTF-8.

    Content that is not base64, or bytes that are not UTF-8, give NULL text.
    """
    latest = _latest_object(responses, "readme", S.README_BODY)
    return latest.select("repo_id", F.col("e.sha").alias("sha"), decoded_text("e.content").alias("text"))


def ingest_branch_heads(responses: DataFrame) -> DataFrame:
    """(repo_id, branch, sha) of the latest reply per repository and branch.

    An empty or missing branch means ``master``.
    """
    elems = body_elements(responses, ["branch"], OBJECT, S.BRANCH_BODY)
    rows = elems.filter(F.col("repo_id").isNotNull()).select(
        "repo_id", F.coalesce(F.nullif(F.col("branch"), F.lit("")), F.lit("master")).alias("branch"),
        *LATEST, F.col("e.commit.sha").alias("sha"))
    return latest_per_key(rows, ["repo_id", "branch"]).drop(*LATEST)


# --- starred listings -------------------------------------------------------------------

def _starred_elements(responses: DataFrame) -> DataFrame:
    github = body_elements(responses.filter(F.col("service") == "github"), ["starred"], ARRAY,
                           S.GITHUB_STAR_ELEMENT)
    github = github.select(
        "request_url", "fetched_at", "pos", "service", F.col("owner").alias("login"),
        F.col("e.repo.id").alias("id"), F.col("e.repo.name").alias("name"),
        F.col("e.repo.full_name").alias("full_name"), F.col("e.repo.description").alias("description"),
        F.col("e.repo.homepage").alias("homepage"), F.col("e.repo.clone_url").alias("url"),
        F.col("e.repo.language").alias("language"), F.col("e.repo.stargazers_count").alias("stargazers"),
        parse_rfc3339("e.starred_at").alias("starred_at"))
    gitlab = body_elements(responses.filter(F.col("service") == "gitlab"), ["starred"], ARRAY,
                           S.GITLAB_STAR_ELEMENT)
    gitlab = gitlab.select(
        "request_url", "fetched_at", "pos", "service", F.col("owner").alias("login"),
        F.col("e.id").alias("id"), F.col("e.name").alias("name"),
        F.col("e.name_with_namespace").alias("full_name"), F.col("e.description").alias("description"),
        F.col("e.web_url").alias("homepage"), F.col("e.http_url_to_repo").alias("url"),
        F.lit(None).cast("string").alias("language"), F.col("e.star_count").alias("stargazers"),
        F.lit(None).cast("timestamp").alias("starred_at"))
    return github.unionByName(gitlab)


def ingest_starred(responses: DataFrame) -> DataFrame:
    """(service, login, repo_id, repo, starred_at) from star listings of either service.

    Only GitHub listings carry a star time. Elements without a repository id have no key
    and are left to ``normalize_stars``, which reports them.
    """
    rows = _starred_elements(responses).filter(F.col("id").isNotNull()).select(
        "service", "login", F.col("id").alias("repo_id"), F.col("full_name").alias("repo"), "starred_at", *LATEST)
    return latest_per_key(rows, ["service", "login", "repo_id"]).drop(*LATEST)


def normalize_stars(responses: DataFrame, as_of) -> DataFrame:
    """Star listings of both services in the catalog's star shape, one row per element.

    GitHub: the clone URL is the url, a missing count is 0 and a missing star time is
    ``as_of``. GitLab: the namespaced name is the full name, the web URL the homepage,
    language is NULL and the star time is ``as_of``. An element without an id gets
    ``error = 'missing id'``.
    """
    now = ts_lit(as_of)
    rows = _starred_elements(responses)
    is_github = F.col("service") == "github"
    return rows.select(
        "request_url", "fetched_at", F.col("pos").cast("int").alias("pos"), "service",
        F.col("id").cast("string").alias("remote_id"), "name", "full_name", "description", "homepage", "url",
        "language", F.coalesce("stargazers", F.lit(0).cast("bigint")).alias("stargazers"),
        F.when(is_github, F.coalesce("starred_at", now)).otherwise(now).alias("starred_at"),
        F.when(F.col("id").isNull(), F.lit("missing id")).alias("error"))


# --- activity events --------------------------------------------------------------------

# Verb for each event type of the host's activity API; other types use the default verb.
EVENT_VERBS = {
    "CreateEvent": "created",
    "DeleteEvent": "deleted",
    "ForkEvent": "forked",
    "IssueCommentEvent": "commented on an issue on",
    "IssuesEvent": "opened an issue on",
    "MemberEvent": "added someone to",
    "PublicEvent": "made public",
    "PullRequestEvent": "opened a pull request on",
    "PushEvent": "pushed to",
    "ReleaseEvent": "released",
    "WatchEvent": "starred",
}
# Defaults for an event without an actor, a known type or a repository.
DEFAULT_WHO, DEFAULT_WHAT, DEFAULT_WHICH = "somebody", "did something with", "some repository"
REPO_URL_PREFIX = "https://github.com/"


def event_rows(responses: DataFrame) -> DataFrame:
    """Raw event elements of received-events pages with their receiver and parsed time."""
    elems = body_elements(responses, ["events"], ARRAY, S.EVENT_ELEMENT,
                          keep=("request_url", "fetched_at", "owner"))
    return elems.select(
        "request_url", "fetched_at", F.col("pos").cast("int").alias("pos"), F.col("owner").alias("receiver"),
        F.col("e.id").alias("event_id"), F.col("e.type").alias("type"), F.col("e.actor.login").alias("actor"),
        F.col("e.repo.name").alias("repo_name"), parse_rfc3339("e.created_at").alias("created_at"))


def normalize_event_columns(events: DataFrame, as_of) -> DataFrame:
    """who / what / which / url / occurred_at for rows of ``event_rows``."""
    verbs = F.create_map(*[F.lit(x) for kv in EVENT_VERBS.items() for x in kv])
    return events.select(
        "request_url", "fetched_at", "pos", "receiver", "event_id",
        F.coalesce("actor", F.lit(DEFAULT_WHO)).alias("who"),
        F.coalesce(F.try_element_at(verbs, F.col("type")), F.lit(DEFAULT_WHAT)).alias("what"),
        F.coalesce("repo_name", F.lit(DEFAULT_WHICH)).alias("which"),
        F.coalesce(F.concat(F.lit(REPO_URL_PREFIX), "repo_name"), F.lit("")).alias("url"),
        F.coalesce("created_at", ts_lit(as_of)).alias("occurred_at"),
        F.col("created_at").isNotNull().alias("has_time"))


def normalize_events(responses: DataFrame, as_of) -> DataFrame:
    """Activity from received-events pages as who, what, which, url and when."""
    return normalize_event_columns(event_rows(responses), as_of)


# --- group project activity -------------------------------------------------------------

def ingest_project_commits(responses: DataFrame) -> DataFrame:
    """GitLab commits (project_id, commit_id, title, message, author, created_at).

    The project id is the number after ``/projects/`` in the request URL; each commit is
    kept once, from the latest fetch.
    """
    elems = body_elements(responses, ["project_commits"], ARRAY, S.PROJECT_COMMIT_ELEMENT,
                          keep=("request_url", "fetched_at"))
    project = F.regexp_extract("request_url", r"/projects/([0-9]+)", 1)
    rows = elems.filter(F.col("e.id").isNotNull()).select(
        F.nullif(project, F.lit("")).try_cast("bigint").alias("project_id"),
        F.col("e.id").alias("commit_id"), F.col("e.title").alias("title"), F.col("e.message").alias("message"),
        F.col("e.author_name").alias("author"), parse_rfc3339("e.created_at").alias("created_at"), *LATEST)
    rows = rows.filter(F.col("project_id").isNotNull())
    return latest_per_key(rows, ["project_id", "commit_id"]).drop(*LATEST)


def ingest_mr_notes(responses: DataFrame) -> DataFrame:
    """GitLab review notes (mr_id, page, pos, author, note, created_at) from notes pages."""
    elems = body_elements(responses, ["mr_notes"], ARRAY, S.MR_NOTE_ELEMENT, keep=("request_url", "fetched_at"))
    mr = F.regexp_extract("request_url", r"/merge_requests/([0-9]+)/notes", 1)
    page = F.regexp_extract("request_url", r"[?&]page=([0-9]+)", 1)
    rows = elems.select(
        F.nullif(mr, F.lit("")).try_cast("bigint").alias("mr_id"),
        F.coalesce(F.nullif(page, F.lit("")).try_cast("int"), F.lit(1)).alias("page"),
        F.col("pos").cast("int").alias("pos"), F.col("e.author.name").alias("author"),
        F.col("e.body").alias("note"), parse_rfc3339("e.created_at").alias("created_at"), "fetched_at", "request_url")
    rows = rows.filter(F.col("mr_id").isNotNull())
    return latest_per_key(rows, ["mr_id", "page", "pos"], order=("fetched_at", "request_url")).drop(
        "fetched_at", "request_url")


# Columns of ``fetched_profiles``, for callers that have no fetched profiles to add.
PROFILE_COLUMNS = ("login string, user_id bigint, type string, name string, followers_count bigint, "
                   "created_at timestamp")


def fetched_profiles(responses: DataFrame) -> DataFrame:
    """The latest fetched profile per login: (login, user_id, type, name, followers_count, created_at)."""
    elems = body_elements(responses, ["user"], EITHER, S.USER_ELEMENT)
    rows = elems.filter(F.col("e.login").isNotNull()).select(
        F.col("e.login").alias("login"), *LATEST, F.col("e.id").alias("user_id"), F.col("e.type").alias("type"),
        F.col("e.name").alias("name"), F.col("e.followers").alias("followers_count"),
        parse_rfc3339("e.created_at").alias("created_at"))
    return latest_per_key(rows, ["login"]).drop(*LATEST)
