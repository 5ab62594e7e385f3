"""Track file and directory changes across commit history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.functions.paths import leading_segments, segment_count
from tideline.operators import forks, history
from tideline.operators.graphs import follow_links
from tideline.operators.history import BRANCH_KEY, COMMIT_KEY, FILE_KEY
from tideline.operators.joins import lookup, semi_join, skew_join, bloom_prefilter
from tideline.operators.links import Histories
from tideline.operators.ordered import (
    OrderedGroups,
    aggregate,
    first_after,
    last_before,
    last_per_key,
    min_after,
    scan,
    sum_before,
)
from tideline.sources.staging import stage

_REPO_FILE_KEY = ["repo", "path"]
_LIVE_SIZE = "IF(blob_sha IS NULL, NULL, coalesce(size, 0))"
_DIRECTORY_TOTALS = ["file_count", "direct_files", "total_bytes"]


def _state_transitions(states: DataFrame) -> OrderedGroups:
    """Keep rows whose `new_sha` differs from the previous hash (`previous.old_sha`) for the same repo and path."""
    file_groups = OrderedGroups.of(
        states.withColumnRenamed("blob_sha", "new_sha"),
        _REPO_FILE_KEY,
        ["seq"],
        distinct=True,
    )
    with_previous = file_groups.measure(
        previous=last_before(F.expr("struct(new_sha AS old_sha)"))
    )
    return with_previous.where("NOT previous.old_sha <=> new_sha")


def file_history(repos: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return file state changes on default branches, each with the `next_seq` at which it is superseded."""
    log = history.change_log(
        history.filter_default_branch(commits, repos),
        changes,
        "commit_id",
        "author_date",
    )
    events = (
        _state_transitions(log.drop("branch"))
        .measure(next_seq=min_after("seq"))
        .rows()
        .select("*", "previous.*")
    )
    action = history.classify_change().alias("action")
    return events.select(
        *_REPO_FILE_KEY,
        "seq",
        "commit_id",
        "author_date",
        action,
        "old_sha",
        "new_sha",
        "next_seq",
    )


def follow_renames(
    repos: DataFrame, commits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Trace each live file on a default branch back through renames to the commit that originally added it.

    A rename is a commit that deletes a blob from exactly one path and adds it at exactly one other. Only additions
    involved in a rename are included in the graph traversal.
    """
    log = history.change_log(
        history.filter_default_branch(commits, repos), changes, "commit_id"
    )
    addition = F.expr(
        "IF(previous.old_sha IS NULL, struct(repo, path, seq, commit_id), NULL)"
    )
    events = (
        _state_transitions(log.drop("branch"))
        .measure(began=last_before(addition))
        .rows()
    )
    adds_and_deletes = events.where(
        "previous.old_sha IS NULL OR new_sha IS NULL"
    ).select(
        *_REPO_FILE_KEY,
        "seq",
        F.coalesce("previous.old_sha", "new_sha").alias("blob_sha"),
        addition.alias("addition"),
        F.expr("IF(new_sha IS NULL, began, NULL) AS undone"),
    )
    adds_and_deletes = stage(adds_and_deletes)

    rename_key = ["repo", "seq", "blob_sha"]
    rename_candidates = (
        semi_join(
            adds_and_deletes, adds_and_deletes.where("undone IS NOT NULL"), rename_key
        )
        .groupBy(*rename_key)
        .agg(
            F.expr("count(addition) = 1 AND count(undone) = 1 AS is_rename"),
            F.max("addition").alias("node"),
            F.max("undone").alias("next"),
        )
    )
    endpoints = rename_candidates.where("is_rename").selectExpr(
        "stack(2, node, next, next, NULL) AS (node, next)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("next").alias("next"), F.count("next").alias("weight")
    )
    origins = follow_links(nodes.withColumn("label", F.col("node")))

    latest = last_per_key(
        adds_and_deletes.selectExpr(*_REPO_FILE_KEY, "seq", "addition AS node"),
        _REPO_FILE_KEY,
        ["seq"],
    )
    lineage = lookup(latest.where("node IS NOT NULL"), origins, ["node"]).withColumn(
        "origin", F.coalesce("label", "node")
    )
    return lineage.selectExpr(
        *_REPO_FILE_KEY,
        "origin.path AS origin_path",
        "origin.seq AS origin_seq",
        "origin.commit_id AS origin_commit_id",
        "coalesce(weight, 0) AS renames",
    )


def tag_diff(
    repos: DataFrame, tags: DataFrame, commits: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the net changes between consecutive tags on each default branch.

    Avoids building snapshots by assigning each commit to the next tag and comparing only the paths it changes.
    """
    mainline = history.filter_default_branch(
        commits, semi_join(repos, tags, ["repo"])
    ).select(*COMMIT_KEY, "seq")
    tag_positions = (
        skew_join(mainline, tags, COMMIT_KEY)
        .groupBy("repo", "tag")
        .agg(F.min("seq").alias("seq"))
    )
    markers = tag_positions.groupBy("repo", "seq").agg(
        F.min("tag").alias("first_tag"), F.max("tag").alias("last_tag")
    )
    timeline = mainline.unionByName(markers, allowMissingColumns=True).withColumn(
        "is_mark", F.isnull("commit_id")
    )
    with_adjacent_tags = scan(
        timeline,
        ["repo"],
        ["seq", "is_mark"],
        previous_tag=last_before("last_tag"),
        mark=first_after(F.expr("IF(is_mark, struct(seq, first_tag AS tag), NULL)")),
    )
    commit_tags = with_adjacent_tags.where(
        "NOT is_mark AND mark IS NOT NULL"
    ).selectExpr(*COMMIT_KEY, "seq AS own_seq", "mark.*", "previous_tag")
    log = skew_join(bloom_prefilter(changes, tags, ["repo"]), commit_tags, COMMIT_KEY)
    last_sha = F.max_by("blob_sha", "own_seq").alias("blob_sha")
    states = aggregate(log, [*_REPO_FILE_KEY, "seq", "tag", "previous_tag"], last_sha)
    changed = (
        _state_transitions(states)
        .rows()
        .where("previous_tag IS NOT NULL")
        .select("*", "previous.*")
    )
    return changed.select(
        "repo",
        "tag",
        "path",
        "previous_tag",
        history.classify_change().alias("change"),
        "old_sha",
        "new_sha",
    )


def directory_summary(histories: Histories, changes: DataFrame) -> DataFrame:
    """Return file counts, total bytes and the last commit for each directory on each branch.

    A linked branch inherits the directory totals at its fork points and adds the deltas from its own commits.
    """
    if histories.links is None:
        summary = _directory_totals(histories.commits, changes)
    else:
        deltas = _directory_deltas(histories, changes)
        summary = forks.totals_at_heads(
            histories, deltas, ["dir_path"], _DIRECTORY_TOTALS, ["commit_id"]
        )
    return summary.where("file_count > 0").selectExpr(
        *BRANCH_KEY, "dir_path", *_DIRECTORY_TOTALS, "commit_id AS last_commit_id"
    )


def _explode_parent_directories(files: DataFrame) -> DataFrame:
    """Explode each row into one row per ancestor `dir_path`, with `directly` marking the immediate parent."""
    parent_depth = segment_count("path") - 1
    return (
        files.withColumn("parent", leading_segments("path", parent_depth))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), parent_depth)))
        .withColumn("dir_path", leading_segments("path", "depth"))
        .where("depth = 0 OR dir_path != ''")
        .withColumn("directly", F.expr("dir_path = parent"))
    )


def _directory_totals(commits: DataFrame, changes: DataFrame) -> DataFrame:
    latest = history.change_log(commits, changes, "size").groupBy(*FILE_KEY)
    latest = latest.agg(
        F.max("seq").alias("seq"), F.expr(f"max_by({_LIVE_SIZE}, seq) AS live_size")
    )
    summary = (
        _explode_parent_directories(latest)
        .groupBy(*BRANCH_KEY, "dir_path")
        .agg(
            F.expr("count(live_size) AS file_count"),
            F.expr("count(live_size) FILTER (WHERE directly) AS direct_files"),
            F.expr("sum(live_size) AS total_bytes"),
            F.max("seq").alias("seq"),
        )
    )
    return skew_join(summary, commits, [*BRANCH_KEY, "seq"])


def _directory_deltas(histories: Histories, changes: DataFrame) -> DataFrame:
    """Compute signed file count and byte deltas for each stored history row and directory it affects."""
    count_delta_sql = "bigint(live_size IS NOT NULL) - bigint(old_size IS NOT NULL)"
    directory_changes = _explode_parent_directories(
        _with_old_and_new_sizes(histories, changes)
    )
    return directory_changes.groupBy(
        *BRANCH_KEY, "living", "dir_path", "seq", "commit_id"
    ).agg(
        F.expr(f"sum({count_delta_sql}) AS file_count"),
        F.expr(f"sum(IF(directly, {count_delta_sql}, 0)) AS direct_files"),
        F.expr("sum(coalesce(live_size, 0) - coalesce(old_size, 0)) AS total_bytes"),
    )


def _with_old_and_new_sizes(histories: Histories, changes: DataFrame) -> DataFrame:
    """Return the changes of all stored history rows with `old_size` and `live_size` (null if the file is absent)."""
    log = history.change_log(
        histories.marked_rows(), changes, "size", "commit_id", "living"
    )
    log = stage(
        history.with_previous_version(
            log.withColumn("live_size", F.expr(_LIVE_SIZE)), FILE_KEY, "live_size"
        )
    )
    fork_points = histories.links.selectExpr(*BRANCH_KEY, "up_to AS seq")
    files_at_forks = stage(
        skew_join(
            log.where("previous IS NULL").select(*FILE_KEY), fork_points, BRANCH_KEY
        )
    )
    change_key = ["repo", "change_branch", "path", "change_seq"]
    sizes = log.select(*FILE_KEY, "seq", "live_size").toDF(
        *change_key, "inherited_size"
    )
    inherited = skew_join(
        history.with_last_change(files_at_forks, histories, changes), sizes, change_key
    )
    return lookup(
        log, inherited.select(*FILE_KEY, "inherited_size"), FILE_KEY
    ).withColumn(
        "old_size", F.expr("IF(previous IS NULL, inherited_size, previous.live_size)")
    )


def repo_growth(repos: DataFrame, commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute month-end file counts and bytes for each default branch as running sums of per-change deltas."""
    mainline = history.filter_default_branch(commits, repos)
    # A plain window is safe here: a repo has one row per calendar month.
    months = (
        mainline.groupBy(
            "repo", F.expr("trunc(date(author_date), 'month') AS month_start")
        )
        .agg(F.count("*").alias("commit_count"), F.max("seq").alias("seq"))
        .withColumn(
            "seq", F.max("seq").over(Window.partitionBy("repo").orderBy("month_start"))
        )
    )
    file_states = history.change_log(mainline, changes, "size").selectExpr(
        *_REPO_FILE_KEY,
        "seq",
        "int(blob_sha IS NOT NULL) AS files",
        "files * coalesce(size, 0) AS bytes",
    )
    deltas = (
        history.with_previous_version(file_states, _REPO_FILE_KEY, "files", "bytes")
        .groupBy("repo", "seq")
        .agg(
            *(
                F.expr(f"sum({name} - coalesce(previous.{name}, 0)) AS {name}")
                for name in ("files", "bytes")
            )
        )
    )
    timeline = deltas.unionByName(months, allowMissingColumns=True).withColumn(
        "is_month", F.isnotnull("month_start")
    )
    totals = scan(
        timeline,
        ["repo"],
        ["seq", "is_month"],
        files=sum_before("files"),
        bytes=sum_before("bytes"),
    )
    return totals.where("is_month").selectExpr(
        "repo",
        "month_start",
        "commit_count",
        "seq",
        "coalesce(files, 0) AS live_files",
        "coalesce(bytes, 0) AS live_bytes",
    )


def compact_history(histories: Histories, changes: DataFrame, cutoff: str) -> DataFrame:
    """Return the change log with each branch compacted into a base snapshot up to its last commit before `cutoff`.

    History shared by linked branches is compacted once and then propagated to them.
    """
    pre_cutoff = histories.marked_rows().where(
        F.col("author_date") < F.lit(cutoff).cast("timestamp_ntz")
    )
    if histories.links is None:
        cutoff_seqs = (
            pre_cutoff.where("living")
            .groupBy(*BRANCH_KEY)
            .agg(F.max("seq").alias("cut"))
        )
        log = history.change_log(
            lookup(histories.commits, cutoff_seqs, BRANCH_KEY), changes, "cut"
        )
    else:
        pre_cutoff = pre_cutoff.selectExpr(*BRANCH_KEY, "seq", "living", "seq AS cut")
        log = _log_with_compacted_bases(
            histories,
            changes,
            forks.totals_at_heads(histories, pre_cutoff, [], [], ["cut"]),
        )
    log = log.selectExpr(
        "*", "greatest(seq, cut) AS new_seq", "coalesce(seq <= cut, false) AS is_base"
    )
    compacted = aggregate(
        log,
        [*FILE_KEY, "new_seq", "is_base"],
        F.max_by("blob_sha", "seq").alias("blob_sha"),
    )
    retained = compacted.where("blob_sha IS NOT NULL OR NOT is_base")
    return retained.selectExpr(
        *BRANCH_KEY, "new_seq AS seq", "path", "blob_sha", "is_base"
    )


def _log_with_compacted_bases(
    histories: Histories, changes: DataFrame, cutoff_seqs: DataFrame
) -> DataFrame:
    """Return each live branch's changes and `cut`, keeping only the latest inherited change per file up to `cut`."""
    cutoff_seqs = stage(cutoff_seqs)
    log = stage(history.change_log(histories.marked_rows(), changes, "living"))
    segments = stage(
        lookup(forks.get_inherited_segments(histories), cutoff_seqs, BRANCH_KEY)
    )
    base_segments = segments.where("cut IS NOT NULL").withColumn(
        "up_to", F.least("up_to", "cut")
    )
    base_files = forks.inherited_files(base_segments, log, histories.links)
    return lookup(
        union_by_name(
            log.where("living"), base_files, forks.inherited_after_cutoff(segments, log)
        ),
        cutoff_seqs,
        BRANCH_KEY,
    )
