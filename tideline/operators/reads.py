"""Process batches of read requests. Requests must be distinct and have `request_id`, `repo`, `ref` and `path`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import null_unless, union_by_name
from tideline.functions.paths import (
    base_name,
    full_ref,
    leading_segments,
    segment_count,
)
from tideline.operators import history
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, FILE_KEY
from tideline.operators.joins import (
    lookup,
    semi_join,
    anti_join,
    range_join,
    salted_lookup,
    bloom_prefilter,
)
from tideline.operators.links import Histories
from tideline.operators.ordered import first_per_key, min_after, scan, sum_before
from tideline.operators.skew import stage_and_find_hot_keys
from tideline.sources.staging import stage

_DIRECTORY_KEY = [*BRANCH_KEY, "prefix"]
_LISTING_KEY = [*_DIRECTORY_KEY, "at_seq"]


def _status(is_found: Column) -> Column:
    return F.when(is_found, "ok").otherwise("not_found").alias("status")


def list_branches(
    requests: DataFrame, repos: DataFrame, histories: Histories
) -> DataFrame:
    """List each requested repo's branches with their head commits. A repo without branches yields one row of nulls."""
    repo_requests = lookup(
        requests.select("request_id", "repo"),
        repos.selectExpr("repo", "true AS listed"),
        ["repo"],
    )
    repo_requests, hot_keys = stage_and_find_hot_keys(repo_requests, ["repo"])
    return salted_lookup(
        repo_requests, history.branch_heads(histories), ["repo"], hot_keys
    ).select(
        "request_id",
        _status(F.col("listed") | F.isnotnull("branch")),
        "branch",
        F.col("head_id").alias("commit_id"),
    )


def branch_ref(requests: DataFrame, histories: Histories) -> DataFrame:
    """Return the fully qualified ref and head commit of the branch named by each request's `ref`."""
    branch_requests = requests.selectExpr("request_id", "repo", "ref AS branch")
    is_found = F.isnotnull("head_id")
    return lookup(branch_requests, history.branch_heads(histories), BRANCH_KEY).select(
        "request_id",
        _status(is_found),
        F.when(is_found, full_ref("branch")).alias("full_ref"),
        F.col("head_id").alias("commit_id"),
    )


def resolve_refs(
    requests: DataFrame,
    repos: DataFrame,
    tags: DataFrame,
    heads: DataFrame,
    histories: Histories,
) -> DataFrame:
    """Resolve each request's `ref` to a position in history, adding `resolved_as`, `branch`, `seq` and `commit_id`.

    A null ref resolves to the default branch. Branches take precedence over tags, and tags over commit IDs. Tags and
    commit IDs may also resolve to the history of a removed branch.
    """
    heads = lookup(heads, repos.select("repo", "default_branch"), ["repo"]).selectExpr(
        "*",
        "explode(IF(branch = default_branch, array(false, true), array(false))) AS omitted",
    )
    refs = union_by_name(
        heads.selectExpr(
            "repo",
            "omitted",
            "IF(omitted, '', branch) AS name",
            "IF(omitted, 'default', 'branch') AS named",
            "struct(branch, head_seq AS seq, head_id AS commit_id) AS head",
        ),
        tags.selectExpr(
            "repo",
            "false AS omitted",
            "tag AS name",
            "'tag' AS named",
            "commit_id AS tagged",
        ),
    )
    ref_key = ["repo", "omitted", "name"]
    ref_requests = requests.withColumns(
        {"omitted": F.isnull("ref"), "name": F.coalesce("ref", F.lit(""))}
    )
    matched = lookup(ref_requests, first_per_key(refs, ref_key, ["named"]), ref_key)

    commit_locations = history.locate_commits(
        histories, tags.select(*COMMIT_KEY).union(requests.select("repo", "ref"))
    )
    resolved = lookup(
        matched.withColumn("commit_id", F.expr("IF(named IS NULL, ref, tagged)")),
        commit_locations.selectExpr(
            *COMMIT_KEY, "struct(branch, seq, commit_id) AS place"
        ),
        COMMIT_KEY,
    ).withColumn("point", F.coalesce("head", "place"))
    return resolved.selectExpr(
        *requests.columns,
        "IF(point IS NULL, 'not_found', coalesce(named, 'commit')) AS resolved_as",
        "point.*",
    )


def read_files(
    last_changes: DataFrame, content_loader: history.ContentLoader
) -> DataFrame:
    """Read each requested file, given its last change. A missing file is reported in `file_exists`, not as an error."""
    return history.with_content(
        last_changes.select("request_id", "blob_sha"), content_loader
    ).selectExpr(
        "request_id", "blob_sha IS NOT NULL AS file_exists", "blob_sha", "content"
    )


def last_commit(last_changes: DataFrame, histories: Histories) -> DataFrame:
    """Return the latest commit that wrote or deleted each requested file, given its last change."""
    last_changes = stage(
        last_changes.selectExpr(
            "request_id", "repo", "change_branch AS branch", "change_seq AS seq"
        )
    )
    join_key = [*BRANCH_KEY, "seq"]
    commits = lookup(
        last_changes,
        bloom_prefilter(histories.own_rows(), last_changes, join_key),
        join_key,
    )
    return commits.select(
        "request_id",
        _status(F.isnotnull("commit_id")),
        "commit_id",
        "message",
        "author_name",
        "author_email",
        "author_date",
        *(
            F.col("committer")[field].alias(f"committer_{field}")
            for field in ("name", "email", "date")
        ),
        "comment_count",
        "verification.verified",
    )


def list_dir(
    resolved: DataFrame,
    histories: Histories,
    get_entries: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """List the direct children of each resolved request's directory, or the file itself if its path is a file.

    Requests for the same directory at the same position in history share one listing. `get_entries` looks it up and
    follows the same contract as `listings_from_history`.
    """
    prefix_expr = "IF(path != '', concat(path, '/'), '') AS prefix"
    requests = resolved.selectExpr(
        "request_id", *BRANCH_KEY, "seq AS at_seq", prefix_expr
    )
    if histories.links is not None:
        # A branch is identical to its source up to its link, so branches of the same base reuse the base's listings.
        linked = lookup(
            requests, histories.links.select(*BRANCH_KEY, "source", "up_to"), BRANCH_KEY
        )
        requests = linked.withColumn(
            "branch", F.expr("IF(at_seq <= up_to, source, branch)")
        ).select(*requests.columns)
    requests, hot_keys = stage_and_find_hot_keys(requests, _LISTING_KEY)
    entries = stage(get_entries(requests.select(*_LISTING_KEY).dropna().distinct()))
    is_exact_match = F.expr("concat(path, '/') = prefix")
    exact_matches = entries.where(is_exact_match)
    listings = exact_matches.unionByName(
        anti_join(entries.where(~is_exact_match), exact_matches, _LISTING_KEY)
    )
    return salted_lookup(requests, listings, _LISTING_KEY, hot_keys).select(
        "request_id",
        _status(F.isnotnull("type")),
        "type",
        base_name("path").alias("name"),
        "path",
        F.expr("IF(type = 'dir', 0, size) AS size"),
        "blob_sha",
    )


def listings_from_history(
    directories: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """List the entries of distinct directories, given as repo, branch, `at_seq` and `prefix` (with a trailing slash).

    Changes outside those directories are filtered out before the join with history. A subdirectory exists while the
    running count of live files under it is positive, so listing it costs one row regardless of its file count. A file
    is also listed under its own path, to support requests for the file itself.
    """
    depth = F.col("depth")
    dir_changes = changes.withColumn("segments", segment_count("path"))
    dir_changes = dir_changes.selectExpr("*", "explode(sequence(0, segments)) AS depth")
    prefix = F.when(depth == 0, "").otherwise(
        F.concat(leading_segments("path", depth), F.lit("/"))
    )
    dir_changes = semi_join(
        bloom_prefilter(
            dir_changes.withColumn("prefix", prefix), directories, ["repo", "prefix"]
        ),
        directories,
        ["repo", "prefix"],
    )

    commits = history.history_up_to(
        directories,
        bloom_prefilter(
            histories.expanded(directories, with_removed=True), directories, BRANCH_KEY
        ),
    )
    change_log = semi_join(
        history.change_log(commits, dir_changes, "size", "prefix", "depth", "segments"),
        directories,
        _DIRECTORY_KEY,
    )
    entries = history.with_previous_version(
        change_log, [*FILE_KEY, "prefix"], "blob_sha"
    ).select(
        *_DIRECTORY_KEY,
        leading_segments("path", depth + 1).alias("path"),
        F.expr("IF(depth + 1 < segments, 'dir', 'file') AS type"),
        "seq",
        F.expr(
            "int(blob_sha IS NOT NULL) - int(previous.blob_sha IS NOT NULL) AS gained"
        ),
        *null_unless(F.col("type") == "file", "blob_sha", "size"),
    )
    entry_key = [*_DIRECTORY_KEY, "path", "type"]
    events = entries.where("type = 'file' OR gained != 0").groupBy(
        *entry_key, "seq", "blob_sha", "size"
    )
    events = events.agg(F.sum("gained").alias("gained"))
    ranges = scan(
        events, entry_key, ["seq"], held=sum_before("gained"), next_seq=min_after("seq")
    )
    return range_join(
        ranges.where("coalesce(held, 0) + gained > 0").drop("held", "gained"),
        directories,
        _DIRECTORY_KEY,
    )
