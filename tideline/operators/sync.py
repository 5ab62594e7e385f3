"""Sync releases: derive each target path, skip files already stored, and commit new ones with a pointer file."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import ColumnOrName, is_success, union_by_name
from tideline.functions.json_text import compact_json
from tideline.functions.paths import join_path
from tideline.functions.text import replace_first
from tideline.operators import catalogs, payloads
from tideline.operators.catalogs import POLL_COLUMNS, POLL_ORDER
from tideline.operators.commits import (
    NewCommits,
    blob_rows,
    chain_commits,
    to_file_changes,
    derive_commit_id,
    history_rows,
    with_hash_and_size,
)
from tideline.operators.history import BRANCH_KEY, FILE_KEY, StoreState
from tideline.operators.joins import lookup, salted_lookup, skew_join
from tideline.operators.links import Histories
from tideline.operators.skew import stage_and_find_hot_keys
from tideline.session import run_concurrently
from tideline.sources.staging import stage

# Pointer file name and template placeholder, and the message and author used for sync commits.
POINTER_NAME = "latest.json"
PLACEHOLDER = "$filename"
COMMIT_MESSAGE = "feat: commit a new data file published at %s"
AUTHOR = "tideline"

# Error messages for catalogs that yield no valid release.
INVALID_DATE_MESSAGE = (
    'The published date (%s) is invalid. Check if it is in the format or "yyyy-mm-dd"'
)
NO_CSV_MESSAGE = "CSV download link is not found on the data source (%s)"
MULTIPLE_CSV_MESSAGE = (
    "More than one CSV download link are found on the data source (%s): %s"
)

FAILURES = (*catalogs.SOURCE_FAILURES, "download_error", "commit_error")


def has_failed() -> Column:
    return F.col("status").isin(*FAILURES)


def pointer_path() -> Column:
    return join_path("data_dir", F.lit(POINTER_NAME))


def render_pointer(file_name: ColumnOrName) -> Column:
    return replace_first("pointer_template", PLACEHOLDER, file_name)


def with_target(releases: DataFrame) -> DataFrame:
    """Add `file_name` and `path`. Dates are not normalized, so 2025-4-7 and 2025-04-07 map to different files."""
    file_name = F.concat(
        "file_prefix", F.translate("published_date", "-", "_"), F.lit(".csv")
    )
    return releases.withColumns(
        {"file_name": file_name, "path": join_path("data_dir", file_name)}
    )


def poll_sources(polls: DataFrame) -> DataFrame:
    """Extract the source fields needed to sync each poll. Stateless, so it also supports streaming DataFrames."""
    return catalogs.select_source(polls).selectExpr(
        *POLL_COLUMNS,
        "status",
        "download_url",
        "published_date",
        "http_status",
        "error",
        "bad_date",
        "IF(status = 'multiple_csv', csv_links, NULL) AS csv_links",
    )


def latest_sources(polls: DataFrame) -> DataFrame:
    """Return `poll_sources` for the latest poll of each dataset."""
    return poll_sources(catalogs.get_latest_polls(polls))


def releases_per_dataset(datasets: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one release per dataset, with its config, its `latest_sources` row and its target path."""
    return with_target(
        lookup(datasets, sources, ["dataset_id"]).fillna({"status": "no_poll"})
    )


def releases_per_poll(datasets: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one release per poll of a known dataset, with the dataset's config and the target path."""
    return with_target(skew_join(sources, datasets, ["dataset_id"]))


def check_stored(releases: DataFrame, store: StoreState) -> DataFrame:
    """Mark staged releases with status `ok` as `up_to_date` or `new`, based on path existence rather than content."""
    joined = lookup(releases, store.live_files(releases), FILE_KEY)
    return joined.withColumn(
        "status",
        F.expr(
            "CASE WHEN status != 'ok' THEN status WHEN live_sha IS NULL THEN 'new' ELSE 'up_to_date' END"
        ),
    )


def validate_releases(
    releases: DataFrame,
    downloads: DataFrame,
    store: StoreState,
    wait: str | None = payloads.WAIT_INTERVAL,
    order: Sequence[str] = POLL_ORDER,
) -> DataFrame:
    """Compute the final `status` of staged releases as if they were synced sequentially in `order`.

    Releases conflict only when they target the same file, so it is enough to find the first release with a payload for
    each file. Committed releases get that payload's `download_id`. Duplicate polls count once. No content is hashed or
    shuffled, and the result is staged.
    """

    def match_payloads() -> DataFrame:
        candidates = (
            payloads.prefilter_downloads(releases, downloads) if wait else downloads
        )
        return payloads.with_payloads(
            releases.where("poll_id IS NOT NULL"), candidates, wait=wait
        )

    lookups = [
        match_payloads,
        partial(store.live_files, releases),
        partial(store.heads, releases),
    ]
    enriched, live_files, heads = run_concurrently(releases.sparkSession, lookups)
    enriched = union_by_name(enriched, releases.where("poll_id IS NULL")).withColumn(
        "at", F.struct(*order)
    )
    first_matches = (
        enriched.where("download_id IS NOT NULL")
        .groupBy(*FILE_KEY)
        .agg(F.min("at").alias("first_served"))
    )
    with_store_state = lookup(lookup(enriched, live_files, FILE_KEY), heads, BRANCH_KEY)
    status = F.expr("""
        CASE WHEN status != 'ok' THEN status
             WHEN live_sha IS NOT NULL OR (head_id IS NOT NULL AND first_served < at) THEN 'up_to_date'
             WHEN download_id IS NULL THEN 'download_error'
             WHEN head_id IS NULL THEN 'commit_error'
             ELSE 'committed' END""")
    validated = lookup(with_store_state, first_matches, FILE_KEY).withColumn(
        "status", status
    )
    commit_columns = {
        "download_id": F.col("download_id"),
        "pointer": render_pointer("file_name"),
        "message": F.format_string(COMMIT_MESSAGE, "source_url"),
    }
    is_committed = F.col("status") == "committed"
    validated = validated.withColumns(
        {name: F.when(is_committed, value) for name, value in commit_columns.items()}
    )
    return stage(validated.drop("at", "first_served", "live_sha", "pointer_template"))


def _payload_contents(validated: DataFrame, downloads: DataFrame) -> DataFrame:
    return payloads.payload_downloads(
        validated, downloads.select("download_id", "content")
    )


def render_files(validated: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the data file (`pos` 0) and pointer file (`pos` 1) of each committed release, with their contents."""
    committed, hot_keys = stage_and_find_hot_keys(
        validated.where("status = 'committed'"), ["download_id"]
    )
    contents = _payload_contents(committed, downloads)
    data_files = salted_lookup(
        committed, contents, ["download_id"], hot_keys
    ).withColumn("pos", F.lit(0))
    pointers = committed.withColumns(
        {"pos": F.lit(1), "path": pointer_path(), "content": F.col("pointer")}
    )
    columns = ["dataset_id", "pos", *FILE_KEY, "content"]
    return data_files.select(*columns).union(pointers.select(*columns))


def build_release_commits(
    validated: DataFrame,
    downloads: DataFrame,
    store: StoreState,
    order: Sequence[str] = POLL_ORDER,
) -> tuple[DataFrame, NewCommits]:
    """Build one commit per committed release, containing its data file and pointer file.

    Returns `validated` with `blob_sha` and `commit_id` added, along with the new commits. This is the only step that
    reads file contents, and it hashes only those being committed.
    """
    contents = stage(with_hash_and_size(_payload_contents(validated, downloads)))
    commit_id = F.when(
        F.isnotnull("blob_sha"),
        derive_commit_id("sync", "poll_id", "head_id", "path", "blob_sha"),
    )
    validated = lookup(validated, contents.drop("content"), ["download_id"]).withColumn(
        "commit_id", commit_id
    )

    committed = validated.where("status = 'committed'").withColumn(
        "author_name", F.lit(AUTHOR)
    )
    committed = chain_commits(committed, order)
    pointers = with_hash_and_size(
        committed.withColumns({"path": pointer_path(), "content": F.col("pointer")})
    )
    changes = to_file_changes(committed).union(to_file_changes(pointers))
    rows = history_rows(committed, "polled_at")
    return validated, NewCommits(
        partial(blob_rows, union_by_name(contents, pointers), changes, store),
        changes,
        rows,
    )


def get_failed_releases(validated: DataFrame) -> DataFrame:
    """Return failed releases with the failing `step` and a `message` (catalog validation) or `detail` (otherwise)."""

    def to_candidate(link: Column) -> Column:
        return F.struct(
            link["url"].alias("downloadUrl"),
            link["data_last_updated"].alias("publishedDate"),
        )

    status = F.col("status")
    candidates = compact_json(F.transform("csv_links", to_candidate))
    message = (
        F.when(
            status == "invalid_date",
            F.format_string(
                INVALID_DATE_MESSAGE, F.coalesce("bad_date", F.lit("null"))
            ),
        )
        .when(status == "no_csv", F.format_string(NO_CSV_MESSAGE, "source_url"))
        .when(
            status == "multiple_csv",
            F.format_string(MULTIPLE_CSV_MESSAGE, "source_url", candidates),
        )
    )
    response_status = F.coalesce(
        F.concat(F.lit("HTTP "), "http_status"), F.lit("no answer")
    )
    detail = (
        F.when(
            status == "download_error",
            F.format_string("no good download of %s followed the poll", "download_url"),
        )
        .when(
            status == "commit_error",
            F.format_string("%s has no branch %s", "repo", "branch"),
        )
        .when(status != "source_error", None)
        .when(
            is_success("http_status"),
            "the catalog has no readable list of resources that all have a link",
        )
        .otherwise(
            F.concat_ws(
                ": ",
                F.lit("the catalog could not be fetched"),
                response_status,
                "error",
            )
        )
    )
    step = (
        F.when(status == "download_error", "download")
        .when(status == "commit_error", "commit")
        .otherwise("source")
    )
    return validated.where(has_failed()).select(
        "dataset_id",
        "poll_id",
        step.alias("step"),
        "status",
        message.alias("message"),
        detail.alias("detail"),
    )


def find_config_problems(
    datasets: DataFrame, repos: DataFrame, histories: Histories
) -> DataFrame:
    """Return one row per dataset and config problem that would fail its sync or overwrite another dataset's files."""
    joined = lookup(datasets, repos.selectExpr("repo", "true AS has_repo"), ["repo"])
    joined = lookup(
        joined,
        histories.tips().selectExpr(*BRANCH_KEY, "true AS has_branch").distinct(),
        BRANCH_KEY,
    )
    placeholder_count = F.regexp_count(
        "pointer_template", F.lit(re.escape(PLACEHOLDER))
    )
    problems = F.array(
        F.when(F.isnull("has_repo"), "unknown_repo").when(
            F.isnull("has_branch"), "unknown_branch"
        ),
        F.when(placeholder_count == 0, "no_placeholder").when(
            placeholder_count > 1, "extra_placeholder"
        ),
    )
    return union_by_name(
        joined.select(
            "dataset_id", F.explode(F.array_compact(problems)).alias("problem")
        ),
        _find_key_conflicts(datasets, "shared_pointer", [*BRANCH_KEY, "data_dir"]),
        _find_key_conflicts(
            datasets, "shared_files", [*BRANCH_KEY, "data_dir", "file_prefix"]
        ),
    )


def _find_key_conflicts(
    datasets: DataFrame, problem: str, keys: list[str]
) -> DataFrame:
    """Return datasets with duplicate `keys`, each paired with the lowest other `dataset_id` in its group."""
    groups = datasets.groupBy(*keys).agg(
        F.min("dataset_id").alias("lowest"), F.count("*").alias("members")
    )
    duplicates = skew_join(datasets, groups.where("members > 1"), keys).where(
        "dataset_id != lowest"
    )
    symmetric_pairs = duplicates.selectExpr(
        "stack(2, dataset_id, lowest, lowest, dataset_id) AS (dataset_id, other)"
    )
    return symmetric_pairs.groupBy("dataset_id").agg(
        F.lit(problem).alias("problem"), F.min("other").alias("other_dataset_id")
    )
