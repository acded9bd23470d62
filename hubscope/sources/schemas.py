"""Declared schemas of the stored tables and of the elements inside archived API replies.

Tables are read with these schemas rather than inferred ones, so a drifting file fails
loudly instead of changing column types under the operators.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLES: dict[str, str] = {
    "user_repos": "login string, repo string, relation string, starred_at timestamp, fetched_at timestamp",
    "users": ("user_id bigint, login string, type string, name string, email string, company string, "
              "location string, bio string, blog string, hireable boolean, avatar_url string, "
              "html_url string, followers_count bigint, following_count bigint, public_repos bigint, "
              "created_at timestamp, updated_at timestamp"),
    "follows": "follower string, followee string",
    "contributions": "login string, repo string, commits bigint, additions bigint, deletions bigint",
    "repos": ("repo_id bigint, owner_id bigint, owner_login string, owner_type string, name string, "
              "full_name string, description string, homepage string, language string, "
              "default_branch string, clone_url string, html_url string, stargazers_count bigint, "
              "forks_count bigint, open_issues_count bigint, size_kb bigint, fork boolean, "
              "has_issues boolean, has_wiki boolean, created_at timestamp, updated_at timestamp, "
              "pushed_at timestamp"),
    "responses": ("request_url string, fetched_at timestamp, service string, entity string, owner string, "
                  "name string, branch string, repo_id bigint, body string"),
    "stars": ("star_id bigint, service string, remote_id string, name string, full_name string, "
              "description string, homepage string, url string, language string, stargazers bigint, "
              "starred_at timestamp, created_at timestamp, updated_at timestamp, deleted_at timestamp"),
    "tags": "tag_id bigint, name string, deleted_at timestamp",
    "star_tags": "star_id bigint, tag_id bigint",
    "repo_labels": "label_id bigint, name string, description string, active boolean, total bigint",
    "label_changes": ("seq bigint, kind string, label_id bigint, name string, description string, "
                      "active boolean"),
    "projects": ("project_id bigint, group_id bigint, group_name string, name string, description string, "
                 "web_url string, created_at timestamp"),
    "commits": ("project_id bigint, commit_id string, title string, message string, author string, "
                "created_at timestamp"),
    "merge_requests": ("mr_id bigint, project_id bigint, iid bigint, title string, description string, "
                       "state string, author string, created_at timestamp, "
                       "notes array<struct<author:string,body:string,created_at:timestamp>>"),
}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLES[name])


# Elements of archived replies, as the host's API returns them. Types are applied with
# try_variant_get, so a field of the wrong type becomes NULL without losing the record.
REPO_ELEMENT = (
    "struct<id:bigint,name:string,full_name:string,"
    "owner:struct<login:string,id:bigint,type:string>,description:string,homepage:string,"
    "language:string,default_branch:string,master_branch:string,clone_url:string,html_url:string,"
    "stargazers_count:bigint,forks_count:bigint,watchers_count:bigint,subscribers_count:bigint,"
    "open_issues_count:bigint,size:bigint,fork:boolean,has_issues:boolean,has_wiki:boolean,"
    "has_downloads:boolean,created_at:string,updated_at:string,pushed_at:string>"
)
USER_ELEMENT = (
    "struct<id:bigint,login:string,type:string,name:string,email:string,company:string,location:string,"
    "bio:string,blog:string,hireable:boolean,avatar_url:string,html_url:string,followers:bigint,"
    "following:bigint,public_repos:bigint,public_gists:bigint,created_at:string,updated_at:string>"
)
GITHUB_STAR_ELEMENT = f"struct<starred_at:string,repo:{REPO_ELEMENT}>"
GITLAB_STAR_ELEMENT = (
    "struct<id:bigint,name:string,name_with_namespace:string,description:string,web_url:string,"
    "http_url_to_repo:string,star_count:bigint>"
)
ACCOUNT_ELEMENT = "struct<login:string,id:bigint>"
TOPICS_BODY = "struct<names:array<string>>"
LANGUAGES_BODY = "map<string,bigint>"
TREE_BODY = "struct<sha:string,tree:array<struct<path:string,type:string,sha:string,size:bigint>>,truncated:boolean>"
README_BODY = "struct<name:string,encoding:string,content:string,sha:string>"
BRANCH_BODY = "struct<name:string,commit:struct<sha:string>>"
EVENT_ELEMENT = (
    "struct<id:string,type:string,actor:struct<login:string>,repo:struct<name:string>,created_at:string>"
)
PROJECT_COMMIT_ELEMENT = (
    "struct<id:string,title:string,message:string,author_name:string,created_at:string>"
)
MR_NOTE_ELEMENT = "struct<author:struct<name:string>,body:string,created_at:string>"
