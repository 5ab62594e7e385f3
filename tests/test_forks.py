"""Tests that reports on linked branches match those on flattened copies without duplicating history."""

from datetime import datetime
from random import Random

import pytest
from pyspark.sql import DataFrame

from tests.costs import measured
from tests.rows import REPO, make_request
from tests.stores import write_flattened_store
from tests.tables import (
    StoreBuilder,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
)
from tideline.operators import forks, proposals, usage, versions
from tideline.operators.branches import branch_divergence
from tideline.operators.links import Histories
from tideline.operators.writes import apply_changes
from tideline.plans import (
    branches,
    branches_sql,
    history,
    history_sql,
    maintenance,
    maintenance_sql,
    writes,
)
from tideline.sources.staging import stage
from tideline.store.workspace import Workspace

OLD = datetime(2024, 6, 1)
NEW = datetime(2025, 6, 1)
OWNER = REPO.partition("/")[0]
REPORTS = {
    history.directory_summary: history_sql.DIRECTORY_SUMMARY,
    history.walk_ancestry: history_sql.WALK_ANCESTRY,
    history.file_history: history_sql.FILE_HISTORY,
    branches.branch_divergence: branches_sql.BRANCH_DIVERGENCE,
    branches.proposal_diff: branches_sql.PROPOSAL_DIFF,
    maintenance.compact_history: maintenance_sql.COMPACT_HISTORY,
}
OPERATORS = {
    "files": lambda workspace, histories: forks.files_at_heads(
        histories, workspace["file_changes"], "size"
    ),
    "directories": lambda workspace, histories: versions.directory_summary(
        histories, workspace["file_changes"]
    ),
    "divergence": lambda workspace, histories: branch_divergence(
        workspace["repos"], histories
    ),
    "compacted": lambda workspace, histories: versions.compact_history(
        histories, workspace["file_changes"], "2025-01-01"
    ),
    "commits": lambda workspace, histories: histories.living_rows()
    .select("commit_id", "seq")
    .distinct(),
    "preview": lambda workspace, histories: apply_changes(
        make_branch_edits(workspace), histories, workspace["file_changes"]
    ),
    "inventory": lambda workspace, histories: usage.repo_inventory(
        workspace["repos"],
        workspace["repo_tags"],
        histories,
        workspace["file_changes"],
        workspace["blobs"],
    ),
}


def make_branch_edits(workspace: Workspace) -> DataFrame:
    """Build two accepted requests for every third branch of the `tangle` fixture: write `a` and delete `a/b`."""
    edit_expr = (
        "IF(id % 2 = 0, struct('a', sha2('', 256), 0L), struct('a/b', NULL, NULL))"
    )
    return workspace.spark.range(16, numPartitions=1).selectExpr(
        f"'{REPO}' AS repo",
        "concat('b', id div 2 * 3 + 1) AS branch",
        "id AS request_id",
        "id AS requested_at",
        f"array(CAST({edit_expr} AS struct<path: string, blob_sha: string, size: long>)) AS edits",
    )


@pytest.fixture(scope="module")
def many_branches(spark, tmp_path_factory) -> tuple[str, str, str]:
    """Return the input, output and flattened-copy directories of a store with 300 branches of 1,000 commits."""
    store = StoreBuilder()
    store.repo(REPO)
    for i in range(1000):
        files = {f"d{i % 2}/f{i % 10}": str(i)}
        store.commit(REPO, "main", files, author_date=OLD if i < 998 else NEW)
    files = [
        {"path": "d0/f0", "operation": "delete"},
        {"path": "d1/f1", "content": "rewritten"},
    ]
    create_requests = [
        make_request(i, "create", f"b{i}", base_branch="main") for i in range(300)
    ]
    pull_requests = [
        make_request(300 + i, "pull", f"b{i}", issuer=OWNER) for i in range(300)
    ]
    tables = write_tables(
        tmp_path_factory.mktemp("linked"),
        **store.tables(),
        branch_requests=create_requests + pull_requests,
        write_requests=[
            make_request(1, "commit", "b1", files=files),
            make_request(2, "commit", "main", files=files[:1]),
        ],
    )
    out = str(tmp_path_factory.mktemp("saved") / "out")
    branches.create_branches(spark, tables, out)
    writes.commit_files(spark, tables, out)
    return (
        tables,
        out,
        write_flattened_store(
            Workspace(spark, tables, out), tmp_path_factory.mktemp("copied") / "plain"
        ),
    )


@pytest.mark.parametrize("job", REPORTS)
def test_report_shuffle_scales_with_stored_history_and_output_size(
    spark, many_branches, monkeypatch, job
):
    tables, out, flattened_dir = many_branches
    monkeypatch.delattr(Histories, "expanded")
    with measured(spark) as metrics:
        assert_matches_sql(job(spark, tables, out), flattened_dir, REPORTS[job])
    assert metrics.rows_shuffled < 300 * 1000 / 10


def test_multi_branch_preview_aggregates_shared_history_once(
    spark, many_branches, tmp_path
):
    tables, out, _ = many_branches
    requests = [
        make_request(9 + i, "commit", f"b{i}", files=[{"path": "n", "content": ""}])
        for i in range(300)
    ]
    pending_path = (
        f"{write_tables(tmp_path, write_requests=requests)}/write_requests.parquet"
    )
    with measured(spark) as metrics:
        effect_counts_df = (
            writes.apply_changes(spark, tables, out, pending_path)
            .groupBy("effect")
            .count()
        )
        assert_same_rows(effect_counts_df, [("added", 300), ("kept", 300 * 10 - 1)])
    assert metrics.rows_shuffled < 300 * 1000 / 10


@pytest.fixture(scope="module")
def tangle(spark, tmp_path_factory) -> tuple[Workspace, Histories]:
    """Build nested branches as full copies and links, with deleted branches, duplicate commits and unordered dates."""
    rng = Random(0)
    store = StoreBuilder()
    branch_names = ["first"]
    links = []
    store.repo(REPO, "b4")
    store.commit(REPO, "first", {"a": "0"}, author_date=NEW)
    for _ in range(150):
        branch = rng.choice(branch_names[-5:])
        if rng.random() < 0.2:
            head = store.history(REPO, branch)[-1]
            branch_names.append(f"b{len(branch_names)}")
            store.branch(REPO, branch_names[-1], branch)
            links.append(
                (
                    REPO,
                    branch_names[-1],
                    branch,
                    head["seq"],
                    head["commit_id"],
                    len(branch_names) % 3 == 0,
                )
            )
            continue
        paths = rng.sample(
            ["a", "a/b", "a/c", "a/b/c", "d/e", "d//e", "/f"], rng.randint(0, 3)
        )
        files = {path: rng.choice([None, "x" * rng.randint(0, 9)]) for path in paths}
        id_override = (
            {"commit_id": rng.choice(store.commits)["commit_id"]}
            if rng.random() < 0.15
            else {}
        )
        store.commit(
            REPO,
            branch,
            files,
            author_date=OLD if rng.random() < 0.1 else NEW,
            **id_override,
        )

    workspace = Workspace(
        spark, write_tables(tmp_path_factory.mktemp("tangle"), **store.tables())
    )
    schema = "repo string, branch string, source string, up_to long, commit_id string, removed boolean"
    links = stage(spark.createDataFrame(links, schema).coalesce(1))
    commits_df = workspace["commits"].join(
        links.select("branch", "up_to", "removed"), "branch", "left"
    )
    non_inherited_df = commits_df.where("up_to IS NULL OR seq > up_to")
    active_df, detached_df = (
        non_inherited_df.where(f"removed {op} TRUE").drop("up_to", "removed")
        for op in ("IS NOT", "IS")
    )
    return workspace, Histories(stage(active_df), stage(detached_df), links)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_results_match_for_linked_and_flattened_histories(
    tangle, low_limits, name
):
    workspace, linked_histories = tangle
    flattened_df = workspace["commits"].join(
        linked_histories.links.where("removed"), ["repo", "branch"], "left_anti"
    )
    assert_same_rows(
        OPERATORS[name](workspace, linked_histories),
        OPERATORS[name](workspace, Histories(flattened_df)),
    )


@pytest.mark.parametrize(
    ("report", "base"),
    [(proposals.proposal_diff, "b12"), (proposals.competing_proposals, "b4")],
)
def test_proposal_reports_from_merge_bases_match_flattened_histories(
    tangle, monkeypatch, report, base
):
    monkeypatch.setattr(proposals, "BASE_BRANCH", base)
    workspace, linked_histories = tangle
    flattened_df = stage(
        workspace["commits"].join(
            linked_histories.links.where("removed"), ["repo", "branch"], "left_anti"
        )
    )
    pulls_df = workspace["commits"].selectExpr(
        "repo", "branch", f"'{OWNER}' AS issuer", "xxhash64(branch) AS request_id"
    )
    pulls_df = stage(pulls_df.distinct().selectExpr("*", "0 AS requested_at"))
    expected = report(
        pulls_df, Histories(flattened_df), workspace["file_changes"]
    ).collect()
    assert expected
    assert_same_rows(
        report(pulls_df, linked_histories, workspace["file_changes"]), expected
    )
