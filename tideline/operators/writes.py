"""Validate write requests and convert the accepted ones into commits.

All four request kinds are normalized to a list of edits. Single-file kinds also have a precondition on the file's
current state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import (
    ColumnOrName,
    union_by_name,
    with_columns_evaluated_once,
)
from tideline.functions.text import byte_size, content_hash
from tideline.operators import forks, history, swaps
from tideline.operators.commits import (
    blob_rows,
    chain_commits,
    to_file_changes,
    derive_commit_id,
    with_hash_and_size,
)
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, FILE_KEY, StoreState
from tideline.operators.joins import lookup, semi_join, skew_join, bloom_prefilter
from tideline.operators.links import Histories
from tideline.operators.ordered import aggregate, last_before, scan
from tideline.session import run_concurrently
from tideline.sources.staging import stage, stage_with_count, stage_with_metrics

WRITE_KINDS = ("create", "update", "delete", "commit")
REQUEST_ORDER = ["requested_at", "request_id"]

_ENTRIES = "IF(kind = 'commit', files, array(struct(path, content, kind AS operation)))"
_DEPENDS_ON_STATE = "expected IS NOT NULL OR blob_sha IS NULL"
_ABSENT = "absent"


def _is_upsert(entry: Column) -> Column:
    return ~entry["operation"].eqNullSafe("delete")


def file_state(blob_sha: ColumnOrName) -> Column:
    """Encode a file's hash, or its absence, as a non-null string."""
    return F.coalesce(F.concat(F.lit("sha:"), blob_sha), F.lit(_ABSENT))


def build_write_calls(requests: DataFrame) -> DataFrame:
    """Normalize requests to one row each, replacing contents with their hashes.

    `edits` holds the path, blob_sha and size of the last entry for each path, and is null if the request is invalid.
    Single-file requests also have a `path` and an `expected` precondition to compare with the `file_state`.
    """

    def is_valid_entry(entry: Column) -> Column:
        return (
            entry["path"].isNotNull()
            & (entry["path"] != "")
            & (entry["content"].isNotNull() | ~_is_upsert(entry))
        )

    def to_indexed_edit(entry: Column, index: Column) -> Column:
        content = F.when(_is_upsert(entry), entry["content"])
        edit = F.struct(
            entry["path"].alias("path"),
            content_hash(content).alias("blob_sha"),
            byte_size(content).alias("size"),
        )
        return F.struct(
            entry["path"].alias("path"), index.alias("place"), edit.alias("edit")
        )

    entries = F.expr(_ENTRIES)
    is_valid = (F.size(entries) > 0) & F.forall(entries, is_valid_entry)
    calls = with_columns_evaluated_once(
        requests,
        by_path=F.when(is_valid, F.sort_array(F.transform(entries, to_indexed_edit))),
    )
    expected_state = (
        F.when(F.col("kind") == "create", _ABSENT)
        .when(F.col("kind") == "commit", None)
        .when(F.isnull("sha"), "nothing")
        .otherwise(file_state("sha"))
    )
    return calls.select(
        *REQUEST_ORDER,
        *BRANCH_KEY,
        "kind",
        "message",
        "author_name",
        F.expr("IF(kind = 'commit', NULL, path) AS path"),
        expected_state.alias("expected"),
        F.expr(
            "filter(by_path, (entry, i) -> NOT entry.path <=> get(by_path, i + 1).path).edit AS edits"
        ),
    ).distinct()


def verdict(branch_exists: Column, current_state: Column) -> Column:
    """Return a call's status, given the current `file_state` of its target file."""
    return (
        F.when(F.isnull("edits"), "invalid")
        .when(~branch_exists, "not_found")
        .when(F.isnull("expected") | (F.col("expected") == current_state), "ok")
        .when(F.col("kind") == "create", "already_exists")
        .when(current_state == _ABSENT, "not_found")
        .otherwise("conflict")
    )


def validate_commits(calls: DataFrame, heads: DataFrame) -> DataFrame:
    """Add `status`, `head_seq` and `head_id` to multi-file calls, whose only precondition is that the branch exists."""
    return lookup(calls, heads, BRANCH_KEY).withColumn(
        "status", verdict(F.isnotnull("head_id"), F.lit(None))
    )


def validate_against_store(calls: DataFrame, store: StoreState) -> DataFrame:
    """Validate single-file calls against the stored state, accepting only the earliest passing call per file."""
    calls = stage(calls)
    conflict_key = [*FILE_KEY, "expected"]
    earliest_calls = (
        calls.where("edits IS NOT NULL")
        .groupBy(*conflict_key)
        .agg(F.min_by("request_id", F.struct(*REQUEST_ORDER)).alias("winner"))
    )
    calls_with_state = lookup(
        lookup(calls, store.live_files(calls), FILE_KEY), store.heads(calls), BRANCH_KEY
    )
    validated_calls = lookup(calls_with_state, earliest_calls, conflict_key).withColumn(
        "status", verdict(F.isnotnull("head_id"), file_state("live_sha"))
    )
    status = F.expr("IF(status = 'ok' AND request_id != winner, 'conflict', status)")
    return validated_calls.withColumns(
        {"status": status, "absent": F.when(F.isnull("live_sha"), F.array("path"))}
    )


def validate_in_order(requests: DataFrame, store: StoreState) -> DataFrame:
    """Validate requests of all kinds as if they ran serially, each seeing the writes of earlier accepted requests.

    Multi-file calls do not depend on any file's state, so each file has an independent queue and the queues can be
    replayed in parallel.
    """
    calls = lookup(build_write_calls(requests), store.heads(requests), BRANCH_KEY)
    calls = stage(calls.withColumn("at", F.struct(*REQUEST_ORDER)))
    steps = build_swap_steps(
        calls.where("head_id IS NOT NULL").select(*FILE_KEY, "at", "expected", "edits"),
        BRANCH_KEY,
    )
    steps = lookup(
        steps, store.live_files(_edits(calls).where(_DEPENDS_ON_STATE)), FILE_KEY
    )
    steps = steps.withColumn("initial", file_state("live_sha"))
    steps, long_queue_step_count = stage_with_count(steps, F.col("is_long"))
    return with_call_status(
        calls,
        swaps.play_steps(steps, long_queue_step_count > 0),
        F.isnotnull("head_id"),
    )


def _edits(calls: DataFrame) -> DataFrame:
    return calls.drop("path").selectExpr("*", "inline(edits)").drop("edits")


def build_swap_steps(calls: DataFrame, branch_key: list[str]) -> DataFrame:
    """Convert edits to compare-and-swap steps for `swaps.play_steps`, with one queue per `branch_key` and path.

    An edit is included only if some call deletes its path or has a precondition on it. That call may be on any branch
    that descends from the same stored `branch`.
    """
    edits = _edits(calls)
    steps = edits.withColumns(
        {"queue": F.struct(*branch_key, "path"), "desired": file_state("blob_sha")}
    )
    return swaps.flag_long_queues(
        semi_join(steps, edits.where(_DEPENDS_ON_STATE), FILE_KEY)
    )


def with_call_status(
    calls: DataFrame, replayed_steps: DataFrame, branch_exists: Column
) -> DataFrame:
    """Add each call's `status` and the paths that were `absent` before it ran, based on its replayed steps."""
    prior_states = replayed_steps.groupBy("at").agg(
        F.any_value("before").alias("before"),
        F.collect_list(F.when(F.col("before") == _ABSENT, F.col("queue.path"))).alias(
            "absent"
        ),
    )
    return (
        lookup(calls, prior_states, ["at"])
        .withColumn("status", verdict(branch_exists, F.col("before")))
        .drop("before")
    )


def with_commit_ids(validated_calls: DataFrame) -> DataFrame:
    """Add `commit_id` and edit summary columns, which are null for rejected calls."""
    is_accepted = F.col("status") == "ok"
    is_accepted_single_file = is_accepted & (F.col("kind") != "commit")
    upsert_count = F.size(F.array_compact("edits.blob_sha")).cast("bigint")
    return validated_calls.withColumns(
        {
            "commit_id": F.when(
                is_accepted, derive_commit_id("request", "repo", "request_id")
            ),
            "upserts": F.when(is_accepted, upsert_count),
            "deletes": F.when(is_accepted, F.size("edits") - upsert_count),
            "blob_sha": F.when(is_accepted_single_file, F.get("edits", 0)["blob_sha"]),
            "size": F.when(is_accepted_single_file, F.get("edits", 0)["size"]),
        }
    )


def _chain_accepted_calls(validated_calls: DataFrame) -> DataFrame:
    is_accepted = F.col("status") == "ok"
    chained_calls = chain_commits(
        with_commit_ids(validated_calls),
        REQUEST_ORDER,
        parent_request_id=last_before(F.when(is_accepted, F.col("request_id"))),
    )
    return chained_calls.withColumn(
        "parent_request_id", F.when(is_accepted, F.col("parent_request_id"))
    )


def number_commits(validated_calls: DataFrame) -> DataFrame:
    """Assign commits to accepted calls, chained per branch in request order, and stage the result."""
    return stage(_chain_accepted_calls(validated_calls))


def accepted_edits(numbered_calls: DataFrame) -> DataFrame:
    return numbered_calls.where("status = 'ok'").selectExpr(
        *COMMIT_KEY, "branch", "seq", "inline(edits)"
    )


def multi_file_commits(
    requests: DataFrame, store: StoreState
) -> tuple[DataFrame, DataFrame]:
    """Validate multi-file requests and return them, numbered as in `number_commits`, with their `file_changes` rows.

    These requests have no file preconditions, so stored files are needed only to drop no-op deletes of absent paths.
    Only deleted paths are looked up, and a batch without deletes skips the file lookup.
    """

    def validate_and_number() -> tuple[DataFrame, int]:
        chained_calls = _chain_accepted_calls(
            validate_commits(build_write_calls(requests), store.heads(requests))
        )
        numbered_calls, (count,) = stage_with_metrics(
            chained_calls, F.expr("coalesce(sum(upserts + deletes), 0)")
        )
        return numbered_calls, count

    def find_files_to_delete() -> DataFrame | None:
        deleted_paths = requests.selectExpr(
            *BRANCH_KEY,
            "explode(filter(files, file -> file.operation = 'delete').path) AS path",
        )
        if deleted_paths.isEmpty():
            return None
        return stage(
            semi_join(store.live_files(deleted_paths), deleted_paths, FILE_KEY)
        )

    (numbered_calls, edit_count), stored_files = run_concurrently(
        requests.sparkSession, [validate_and_number, find_files_to_delete]
    )
    edits = accepted_edits(numbered_calls)
    upserts = to_file_changes(edits.where("blob_sha IS NOT NULL"))
    if stored_files is None:
        return numbered_calls, upserts
    candidate_edits = bloom_prefilter(edits, edits.where("blob_sha IS NULL"), FILE_KEY)
    ordered_edits = scan(
        candidate_edits,
        FILE_KEY,
        ["seq"],
        at_most=edit_count,
        was_live=last_before(F.isnotnull("blob_sha")),
    )
    deletions = lookup(ordered_edits.where("blob_sha IS NULL"), stored_files, FILE_KEY)
    return numbered_calls, upserts.union(
        to_file_changes(deletions.where("coalesce(was_live, live_sha IS NOT NULL)"))
    )


def accepted_changes(numbered_calls: DataFrame) -> DataFrame:
    """Build `file_changes` rows for accepted calls, dropping no-op deletes of `absent` paths."""
    edits = numbered_calls.where("status = 'ok'").selectExpr(
        "repo", "commit_id", "absent", "inline(edits)"
    )
    return to_file_changes(
        edits.where(
            "blob_sha IS NOT NULL OR NOT coalesce(array_contains(absent, path), false)"
        )
    )


def uploaded_contents(requests: DataFrame) -> DataFrame:
    """Return the `request_id`, index (`place`) and `content` of every upsert entry with non-null content."""
    entries = requests.selectExpr(
        "request_id", f"posexplode({_ENTRIES}) AS (place, entry)"
    )
    uploads = entries.where(_is_upsert(F.col("entry")) & F.isnotnull("entry.content"))
    return uploads.select("request_id", "place", "entry.content")


def new_blobs(requests: DataFrame, wanted: DataFrame, store: StoreState) -> DataFrame:
    """Return the uploaded blobs whose `blob_sha` is in `wanted` but not yet in the store."""
    return blob_rows(with_hash_and_size(uploaded_contents(requests)), wanted, store)


def count_blob_uses(requests: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return the hash, size, reference count (`uses`) and `already_stored` flag of each distinct uploaded blob."""
    uploads = with_hash_and_size(uploaded_contents(requests)).drop("content").distinct()
    usage_counts = uploads.groupBy("blob_sha", "size").agg(F.count("*").alias("uses"))
    stored_blobs = blobs.selectExpr("blob_sha", "true AS already_stored")
    return usage_counts.join(stored_blobs, "blob_sha", "left").fillna(
        {"already_stored": False}
    )


def apply_changes(
    accepted_calls: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Apply accepted edits and return the live files of the affected branches, with the `effect` on each file."""
    accepted_calls = stage(accepted_calls.select(*BRANCH_KEY, *REQUEST_ORDER, "edits"))
    stored_changes = forks.get_effective_changes(
        accepted_calls,
        histories,
        bloom_prefilter(changes, accepted_calls, ["repo"]),
        "size",
    )
    edits = accepted_calls.select(
        *BRANCH_KEY, F.struct(*REQUEST_ORDER).alias("at"), F.inline("edits")
    )
    version = F.struct("blob_sha", "size")
    latest_version_aggs = [
        F.max_by(version, "seq").alias("old"),
        F.max_by(version, "at").alias("edited"),
    ]
    files = aggregate(
        union_by_name(stored_changes, edits), FILE_KEY, *latest_version_aggs
    ).withColumn("new", F.coalesce("edited", "old"))
    return files.where("new.blob_sha IS NOT NULL").selectExpr(
        *FILE_KEY,
        "new.*",
        """CASE WHEN old.blob_sha IS NULL THEN 'added'
                WHEN old.blob_sha = new.blob_sha THEN 'kept'
                ELSE 'replaced' END AS effect""",
    )


def branch_report(
    new_commits: DataFrame, commits: DataFrame, changes: DataFrame, blobs: DataFrame
) -> DataFrame:
    """Summarize each branch in `new_commits`: new commit count, head, live files and those commits' missing blobs."""
    upserts = stage(
        history.change_log(
            new_commits, bloom_prefilter(changes, new_commits, COMMIT_KEY)
        ).where("blob_sha IS NOT NULL")
    )
    missing_blobs = skew_join(
        upserts,
        bloom_prefilter(blobs, upserts, ["blob_sha"]),
        ["blob_sha"],
        "left_anti",
    )
    branch_history = semi_join(commits, new_commits, BRANCH_KEY)
    changes = bloom_prefilter(changes, new_commits, ["repo"])
    metric_inputs = [
        new_commits.selectExpr(*BRANCH_KEY, "1 AS new_commits"),
        branch_history.select(*BRANCH_KEY, "seq"),
        history.live_files(branch_history, changes, "size").selectExpr(
            *BRANCH_KEY, "1 AS live_files", "size"
        ),
        missing_blobs.select(*BRANCH_KEY, "blob_sha").distinct(),
    ]
    return (
        union_by_name(*metric_inputs)
        .groupBy(*BRANCH_KEY)
        .agg(
            F.expr("count(new_commits) AS new_commits"),
            F.expr("max(seq) AS head_seq"),
            F.expr("count(live_files) AS live_files"),
            F.expr("coalesce(sum(size), 0) AS live_bytes"),
            F.expr("count(blob_sha) AS missing_contents"),
        )
    )


def with_commit_checks(outcomes: DataFrame, histories: Histories) -> DataFrame:
    """Check outcomes against commit history, adding `commit_count` and a `follows_parent` flag."""
    join_key = [*BRANCH_KEY, "commit_id"]
    matched_commits = semi_join(histories.commits, outcomes, join_key).select(
        *join_key, "seq", "parent_id"
    )
    previous_commits = histories.tips().selectExpr(
        *BRANCH_KEY, "seq + 1 AS seq", "commit_id AS previous_id"
    )
    commit_checks = (
        lookup(matched_commits, previous_commits, [*BRANCH_KEY, "seq"])
        .groupBy(*join_key)
        .agg(
            F.expr("count(*) AS commit_count"),
            F.expr("bool_and(parent_id <=> previous_id) AS follows_parent"),
        )
    )
    return lookup(outcomes, commit_checks, join_key).fillna({"commit_count": 0})
