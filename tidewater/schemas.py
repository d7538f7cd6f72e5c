"""Table layouts: the bronze envelope and the registry of the ten event kinds.

One declarative registry drives both the silver projections and their
table schemas, so the two cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

#: Columns of the bronze table, in order.  ``line`` (the raw text) and
#: ``kind`` (the partition column) are kept physically as well: the raw text
#: decides which copy of a re-delivered event survives, and ``kind`` lets
#: each refinement job read only its own files.
BRONZE_COLUMNS = [
    "id", "type", "actor", "repo", "payload", "org", "ts_created", "ingested_at", "source_file",
]

BRONZE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("actor", T.VariantType()),
    T.StructField("repo", T.VariantType()),
    T.StructField("payload", T.VariantType()),
    T.StructField("org", T.VariantType()),
    T.StructField("ts_created", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("kind", T.StringType()),
])

#: Envelope shared by all typed tables: (column, source variant, JSON path, type).
ENVELOPE = [
    ("user_id", "actor", "$.id", "bigint"),
    ("user_login", "actor", "$.login", "string"),
    ("org_id", "org", "$.id", "bigint"),
    ("org_name", "org", "$.login", "string"),
    ("repo_id", "repo", "$.id", "bigint"),
    ("repo_name", "repo", "$.name", "string"),
]

ENVELOPE_COLUMNS = ["id", "event_time"] + [c for c, _, _, _ in ENVELOPE]


@dataclass(frozen=True)
class EventKind:
    """One typed table: which events feed it and which payload paths it keeps."""

    name: str
    event_type: str
    fields: tuple  # (column, JSON path under payload, SQL type)
    partition_by: tuple = ()

    @property
    def columns(self) -> list[str]:
        return ENVELOPE_COLUMNS + [c for c, _, _ in self.fields]

    @property
    def schema(self) -> T.StructType:
        types = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
                 "timestamp": T.TimestampType(), "boolean": T.BooleanType()}
        fields = [T.StructField("id", T.LongType()), T.StructField("event_time", T.TimestampType())]
        fields += [T.StructField(c, types[t]) for c, _, _, t in ENVELOPE]
        fields += [T.StructField(c, types[t]) for c, _, t in self.fields]
        return T.StructType(fields)


#: The ten typed tables, keyed by short name.
KINDS: dict[str, EventKind] = {k.name: k for k in [
    EventKind("push", "PushEvent", (
        ("branch", "$.ref", "string"),
        ("parent_sha", "$.before", "string"),
        ("commit_sha", "$.head", "string"),
    )),
    EventKind("pr", "PullRequestEvent", (
        ("action", "$.action", "string"),
        ("pr_number", "$.number", "int"),
        ("pr_id", "$.pull_request.id", "bigint"),
        ("source_branch", "$.pull_request.head.ref", "string"),
        ("commit_sha", "$.pull_request.head.sha", "string"),
        ("target_branch", "$.pull_request.base.ref", "string"),
        ("target_base_sha", "$.pull_request.base.sha", "string"),
    ), ("action",)),
    EventKind("pr_review", "PullRequestReviewEvent", (
        ("action", "$.action", "string"),
        ("review_id", "$.review.id", "bigint"),
        ("review_state", "$.review.state", "string"),
        ("submitted_at", "$.review.submitted_at", "timestamp"),
        ("pr_id", "$.pull_request.id", "bigint"),
        ("commit_sha", "$.review.commit_id", "string"),
    ), ("action",)),
    EventKind("create", "CreateEvent", (
        ("ref_name", "$.ref", "string"),
        ("ref_type", "$.ref_type", "string"),
        ("base_branch", "$.master_branch", "string"),
        ("pusher_type", "$.pusher_type", "string"),
    )),
    EventKind("delete", "DeleteEvent", (
        ("ref_name", "$.ref", "string"),
        ("ref_type", "$.ref_type", "string"),
        ("pusher_type", "$.pusher_type", "string"),
    )),
    EventKind("issues", "IssuesEvent", (
        ("action", "$.action", "string"),
        ("issue_id", "$.issue.id", "bigint"),
        ("issue_number", "$.issue.number", "int"),
        ("title", "$.issue.title", "string"),
        ("issue_created_at", "$.issue.created_at", "timestamp"),
        ("issue_closed_at", "$.issue.closed_at", "timestamp"),
        ("issue_state", "$.issue.state", "string"),
        ("comments_count", "$.issue.comments", "int"),
    ), ("action",)),
    EventKind("issue_comment", "IssueCommentEvent", (
        ("action", "$.action", "string"),
        ("comment_id", "$.comment.id", "bigint"),
        ("comment_text", "$.comment.body", "string"),
        ("issue_id", "$.issue.id", "bigint"),
        ("issue_number", "$.issue.number", "int"),
        ("issue_state", "$.issue.state", "string"),
    ), ("action",)),
    EventKind("watch", "WatchEvent", (
        ("action", "$.action", "string"),
    ), ("action",)),
    EventKind("member", "MemberEvent", (
        ("action", "$.action", "string"),
        ("member_id", "$.member.id", "bigint"),
        ("member_login", "$.member.login", "string"),
        ("member_type", "$.member.type", "string"),
    ), ("action",)),
    EventKind("release", "ReleaseEvent", (
        ("action", "$.action", "string"),
        ("release_id", "$.release.id", "bigint"),
        ("tag_name", "$.release.tag_name", "string"),
        ("release_name", "$.release.name", "string"),
        ("target_branch", "$.release.target_commitish", "string"),
        ("published_at", "$.release.published_at", "timestamp"),
        ("is_prerelease", "$.release.prerelease", "boolean"),
    ), ("action",)),
]}

#: Event type name -> kind name, for the ten handled types.
KIND_OF_TYPE = {k.event_type: k.name for k in KINDS.values()}
