"""Query announced and stored releases, and maintain the pointer files that consumers use to locate them."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import with_columns_evaluated_once
from tideline.functions.dates import WHITESPACE_PATTERN, parse_date
from tideline.functions.json_text import parse_object, string_value
from tideline.functions.paths import join_path
from tideline.functions.text import content_hash, text_lines
from tideline.operators import catalogs, history, payloads, sync
from tideline.operators.commits import (
    NewCommits,
    blob_rows,
    chain_commits,
    to_file_changes,
    derive_commit_id,
    history_rows,
    with_hash_and_size,
)
from tideline.operators.graphs import connected_components
from tideline.operators.history import BRANCH_KEY, FILE_KEY, ContentLoader, StoreState
from tideline.operators.joins import lookup, semi_join, skew_join
from tideline.operators.links import Histories
from tideline.operators.ordered import (
    first_per_key,
    last_before,
    last_per_key,
    min_after,
    scan,
    sum_before,
)
from tideline.sources.staging import stage

REPAIR_MESSAGE = "fix: point %s to the newest release"

_DATE_SUFFIX_PATTERN = (
    rf"([0-9]{{4}}_[0-9]{{1,2}}_[0-9]{{1,2}}){WHITESPACE_PATTERN}*\.csv\z"
)


def announced_releases(datasets: DataFrame, polls: DataFrame) -> DataFrame:
    """Return one row per known dataset and published date, with its settings, target and `first_seen` timestamp."""
    release_polls = catalogs.get_release_polls(polls, "published_date")
    release_dates = release_polls.groupBy("dataset_id", "published_date").agg(
        F.min("polled_at").alias("first_seen")
    )
    return stage(
        sync.with_target(
            skew_join(release_dates, datasets.drop("pointer_template"), ["dataset_id"])
        )
    )


def target_paths(
    releases: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """Return each announced release's path, whether it is `stored`, and how many datasets target it (`claimed_by`)."""
    dataset_counts = releases.groupBy(*FILE_KEY).agg(F.count("*").alias("claimed_by"))
    return lookup(
        history.with_live_sha(releases, histories, changes), dataset_counts, FILE_KEY
    ).selectExpr(
        "dataset_id",
        "published_date",
        "file_name",
        "path",
        "live_sha IS NOT NULL AS stored",
        "claimed_by",
    )


def silent_revisions(
    datasets: DataFrame,
    polls: DataFrame,
    downloads: DataFrame,
    histories: Histories,
    changes: DataFrame,
) -> DataFrame:
    """Find payloads whose content differs from the stored release with the same published date."""
    release_polls = catalogs.get_release_polls(polls, "download_url", "published_date")
    payload_stats = (
        payloads.with_payloads(release_polls, downloads, ["blob_sha", "size"])
        .where("blob_sha IS NOT NULL")
        .groupBy("dataset_id", "published_date", "blob_sha", "size")
        .agg(F.count("*").alias("poll_count"), F.min("polled_at").alias("first_seen"))
    )
    targets = stage(
        sync.with_target(
            skew_join(payload_stats, datasets.drop("pointer_template"), ["dataset_id"])
        )
    )
    revisions = history.with_live_sha(targets, histories, changes).where(
        "blob_sha != live_sha"
    )
    return revisions.selectExpr(
        "dataset_id",
        "path",
        "blob_sha AS served_sha",
        "live_sha AS stored_sha",
        "size AS served_size",
        "poll_count",
        "first_seen",
    )


def stored_releases(
    datasets: DataFrame, commits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return live files matching each dataset's release naming pattern, with `release_date`, `seq` and `stored_at`.

    The date suffix is stripped from each path, and the remainder is joined to the dataset's directory and file prefix.
    Whitespace before the date may belong to either part, so the join key omits it and a post-join filter checks it.
    """

    def rstrip_whitespace(column: str) -> Column:
        return F.regexp_replace(column, rf"{WHITESPACE_PATTERN}+\z", "")

    release_changes = changes.where(
        F.col("path").endswith(".csv") & F.col("path").rlike(_DATE_SUFFIX_PATTERN)
    )
    files = history.live_files(
        semi_join(commits, datasets, BRANCH_KEY), release_changes, "author_date"
    ).withColumns(
        {
            "release_date": parse_date(
                F.translate(F.regexp_extract("path", _DATE_SUFFIX_PATTERN, 1), "_", "-")
            ),
            "undated": F.regexp_replace("path", _DATE_SUFFIX_PATTERN, ""),
        }
    )
    prefixes = datasets.withColumn(
        "start", join_path("data_dir", "file_prefix")
    ).withColumn("stem", rstrip_whitespace("start"))
    return (
        skew_join(
            files.withColumn("stem", rstrip_whitespace("undated")),
            prefixes,
            [*BRANCH_KEY, "stem"],
        )
        .where("release_date IS NOT NULL AND startswith(undated, start)")
        .selectExpr(
            *datasets.columns,
            "path",
            "release_date",
            "blob_sha",
            "seq",
            "author_date AS stored_at",
        )
    )


def release_history(releases: DataFrame) -> DataFrame:
    """Number each dataset's stored releases by date, and flag unchanged and out-of-order releases."""
    releases = releases.select(
        "dataset_id", "path", "release_date", "blob_sha", "seq", "stored_at"
    )
    # Releases with the same date are sorted by seq, so a lower seq in a following row must come from a later date.
    with_later_seq = scan(
        releases,
        ["dataset_id"],
        ["release_date", "seq"],
        lowest_later_seq=min_after("seq"),
    )
    versions = scan(
        with_later_seq,
        ["dataset_id"],
        ["release_date", "path"],
        earlier=sum_before(F.lit(1)),
        previous=last_before(F.struct("path", "blob_sha")),
    )
    return versions.selectExpr(
        "dataset_id",
        "path",
        "coalesce(earlier, 0) + 1 AS version",
        "release_date",
        "blob_sha",
        "seq",
        "stored_at",
        "blob_sha <=> previous.blob_sha AS same_as_previous",
        "coalesce(lowest_later_seq < seq, false) AS out_of_order",
        "previous.path AS previous_path",
        "previous.blob_sha AS previous_sha",
    )


def line_diffs(versions: DataFrame, content_loader: ContentLoader) -> DataFrame:
    """Count the lines added and removed by each row of `release_history` relative to the previous version.

    Each distinct pair of blobs is compared once. Both blobs are colocated in one partition before they are split, so
    individual lines are never shuffled.
    """
    pair_key = ["old_sha", "new_sha"]
    version_pairs = versions.where("version > 1").selectExpr(
        "dataset_id",
        "path",
        "previous_path",
        "previous_sha AS old_sha",
        "blob_sha AS new_sha",
    )
    version_pairs = stage(version_pairs)
    diff_sides = (
        version_pairs.select(*pair_key)
        .distinct()
        .selectExpr(*pair_key, "stack(2, -1, old_sha, 1, new_sha) AS (sign, blob_sha)")
    )
    contents = (
        history.with_content(diff_sides, content_loader)
        .where("content IS NOT NULL")
        .repartition(*pair_key)
    )
    lines = contents.select(
        *pair_key,
        "sign",
        F.posexplode_outer(text_lines("content")).alias("pos", "line"),
    )
    # `opens` counts first lines. Each blob contributes exactly one, which is null if the blob has no lines.
    line_counts = lines.groupBy(*pair_key, "line").agg(
        F.expr("sum(IF(line IS NULL, 0, sign)) AS surplus"),
        F.expr("count_if(coalesce(pos, 0) = 0) AS opens"),
    )
    diffs = line_counts.groupBy(*pair_key).agg(
        F.expr("sum(greatest(surplus, 0)) AS lines_added"),
        F.expr("sum(greatest(-surplus, 0)) AS lines_removed"),
        F.expr("max(opens) < 2 AS header_changed"),
        F.expr("sum(opens) = 2 AS has_both"),
    )
    return lookup(version_pairs, diffs.where("has_both"), pair_key).drop(
        *pair_key, "has_both"
    )


def read_latest(
    datasets: DataFrame,
    histories: Histories,
    changes: DataFrame,
    content_loader: ContentLoader,
) -> DataFrame:
    """Resolve each dataset's pointer and read the data file it references."""

    def load_content(files: DataFrame) -> DataFrame:
        resolved = history.with_live_sha(stage(files), histories, changes)
        return history.with_content(
            resolved.withColumnRenamed("live_sha", "blob_sha"), content_loader
        )

    pointers = load_content(
        datasets.select(
            "dataset_id", *BRANCH_KEY, "data_dir", sync.pointer_path().alias("path")
        )
    )
    parsed = with_columns_evaluated_once(
        pointers, pointer=parse_object("content", "fileName variant")
    )
    file_name = string_value(F.col("pointer.fileName"))
    data_files = parsed.select(
        "dataset_id",
        *BRANCH_KEY,
        F.isnotnull("blob_sha").alias("has_pointer"),
        file_name.alias("file_name"),
        join_path("data_dir", file_name).alias("path"),
    )
    return load_content(data_files).selectExpr(
        "dataset_id",
        """CASE WHEN NOT has_pointer THEN 'no_pointer'
                WHEN file_name IS NULL THEN 'bad_pointer'
                WHEN blob_sha IS NULL THEN 'missing_file'
                ELSE 'ok' END AS status""",
        "file_name",
        "blob_sha",
        "content",
    )


def plan_pointer_repairs(
    datasets: DataFrame, histories: Histories, changes: DataFrame
) -> DataFrame:
    """For each release directory, return the pointer `content` for its latest release and the required `action`."""
    unique_datasets = first_per_key(
        datasets, [*BRANCH_KEY, "data_dir", "file_prefix"], ["dataset_id"]
    )
    releases = stored_releases(unique_datasets, histories.expanded(datasets), changes)
    releases = releases.withColumn("precedence", F.bitwise_not("dataset_id"))
    latest_releases = last_per_key(
        releases, [*BRANCH_KEY, "data_dir"], ["release_date", "path", "precedence"]
    )
    content = sync.render_pointer(F.expr("substring(path, length(data_dir) + 2)"))
    expected_pointers = latest_releases.select(
        *BRANCH_KEY,
        "data_dir",
        "dataset_id",
        F.col("path").alias("release_path"),
        sync.pointer_path().alias("path"),
        content.alias("content"),
        content_hash(content).alias("new_sha"),
    )
    comparison = history.with_live_sha(
        stage(expected_pointers), histories, changes
    ).withColumnRenamed("live_sha", "old_sha")
    action = F.expr(
        "CASE WHEN old_sha IS NULL THEN 'create' WHEN old_sha = new_sha THEN 'none' ELSE 'update' END"
    )
    return stage(
        lookup(comparison, history.branch_heads(histories), BRANCH_KEY).withColumn(
            "action", action
        )
    )


def build_repair_commits(repairs: DataFrame, store: StoreState) -> NewCommits:
    """Build one commit per pointer to create or update, on top of the head from which its `old_sha` was read."""
    upserts = with_hash_and_size(repairs.where("action != 'none'")).withColumns(
        {
            "commit_id": derive_commit_id("repair", *FILE_KEY, "head_id", "new_sha"),
            "message": F.format_string(REPAIR_MESSAGE, "path"),
            "author_name": F.lit(sync.AUTHOR),
        }
    )
    chained = chain_commits(upserts, ["data_dir"])
    timestamped = chained.withColumn(
        "now", F.expr("convert_timezone('UTC', localtimestamp())")
    )
    return NewCommits(
        partial(blob_rows, upserts, upserts, store),
        to_file_changes(upserts),
        history_rows(timestamped, "now"),
    )


def mirror_groups(
    datasets: DataFrame, polls: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Group the datasets that share a catalog, a CSV link or a payload, directly or transitively.

    Each dataset gets an edge only to the lowest dataset ID with the same trait, which yields the same connected
    components as an edge between every pair.
    """
    sources = catalogs.select_source(polls).selectExpr(
        *catalogs.POLL_COLUMNS, "download_url", "csv_links.url AS links"
    )
    matched_polls = payloads.with_payloads(
        sources, downloads, ["blob_sha", "size", "is_html"]
    )
    poll_traits_expr = """array_append(
        transform(links, link -> struct('link' AS kind, link AS trait)),
        struct('payload' AS kind, IF(size > 0 AND NOT is_html, blob_sha, NULL) AS trait))"""
    poll_traits = (
        matched_polls.selectExpr("dataset_id", f"inline({poll_traits_expr})")
        .dropna()
        .distinct()
    )
    catalog_traits = datasets.selectExpr(
        "dataset_id", "'catalog' AS kind", "source_url AS trait"
    )
    traits = stage(
        skew_join(poll_traits, datasets, ["dataset_id"], "left_semi").unionByName(
            catalog_traits
        )
    )

    trait_roots = traits.groupBy("kind", "trait").agg(
        F.min("dataset_id").alias("root"), F.count("*").alias("holders")
    )
    edges = skew_join(
        traits, trait_roots.where("holders > 1"), ["kind", "trait"]
    ).where("dataset_id != root")
    components = connected_components(edges.withColumnRenamed("dataset_id", "node"))

    non_root_counts = components.groupBy(F.col("root").alias("group_id")).count()
    grouped = lookup(
        datasets, components.withColumnRenamed("node", "dataset_id"), ["dataset_id"]
    )
    return lookup(
        grouped.withColumn("group_id", F.coalesce("root", "dataset_id")),
        non_root_counts,
        ["group_id"],
    ).selectExpr("dataset_id", "group_id", "coalesce(count, 0) + 1 AS group_size")
