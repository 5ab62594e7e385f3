"""Tests for branch operations, end-to-end contribution workflows, and reads of the resulting store."""

import pytest

from tests.checks import assert_valid_appended_commits, count_saved_rows
from tests.costs import measured
from tests.one_by_one import SerialStore, read_distinct_requests
from tests.rows import REPO, make_request
from tests.tables import (
    StoreBuilder,
    assert_matches_sql,
    assert_same_rows,
    sha,
    query_rows,
    write_rows,
    write_tables,
)
from tideline import cli
from tideline.operators import swaps
from tideline.operators.links import Histories
from tideline.plans import branches, branches_sql, maintenance, reads, reads_sql, writes
from tideline.sources.output import OutputFolder, WriteConflict
from tideline.store.workspace import Workspace


def live_files(spark, data_dir: str, output_dir: str):
    return reads.snapshot(spark, data_dir, output_dir).select(
        "repo", "branch", "path", "blob_sha"
    )


def get_accepted_requests(data_dir: str, sql: str) -> list[dict]:
    accepted_ids = {row[0] for row in query_rows(data_dir, sql) if row[1] == "ok"}
    return [
        row
        for row in read_distinct_requests(data_dir, "branch")
        if row["request_id"] in accepted_ids
    ]


def test_replay_matches_serial_execution(spark, tables, out):
    serial_store = SerialStore(tables)
    expected = serial_store.replay(
        read_distinct_requests(tables, "branch")
        + read_distinct_requests(tables, "write")
    )
    assert_same_rows(branches.replay_requests(spark, tables, out), expected)

    workspace = Workspace(spark, tables, out)
    assert_same_rows(live_files(spark, tables, out), serial_store.all_files())
    expected_commits = [
        (*branch_key, seq)
        for branch_key, rows in serial_store.branches.items()
        for seq, _ in rows
    ]
    assert_same_rows(
        workspace["commits"].select("repo", "branch", "seq"), expected_commits
    )
    expected_proposals = [
        (row[1], row[5]) for row in expected if row[2:4] == ("pull", "ok")
    ]
    assert_same_rows(
        workspace["proposals"].select("request_id", "commits_ahead"), expected_proposals
    )
    assert_valid_appended_commits(spark, tables, out)


def test_new_branch_inherits_multi_file_commit_from_base(spark, tmp_path):
    store = StoreBuilder()
    store.commit(REPO, "main", {"a.txt": "old"})
    tables = write_tables(
        tmp_path,
        **store.tables(),
        branch_requests=[make_request(2, "create", "draft", base_branch="main")],
        write_requests=[
            make_request(
                1, "commit", "main", files=[{"path": "a.txt", "content": "new"}]
            ),
            make_request(3, "delete", "draft", path="a.txt", sha=sha("old")),
            make_request(4, "delete", "draft", path="a.txt", sha=sha("new")),
        ],
    )
    report = branches.replay_requests(spark, tables).select("request_id", "status")
    assert_same_rows(report, [(1, "ok"), (2, "ok"), (3, "conflict"), (4, "ok")])


def test_contribution_workflow_across_multiple_runs(spark, tmp_path, out):
    store = StoreBuilder()
    store.repo(REPO)
    store.commit(REPO, "main", {"README.md": "hello"})
    store.branch(REPO, "staging", "main")
    store.commit(REPO, "staging", {"draft.md": "soon"})
    files = [
        {"path": "data/new.txt", "content": ""},
        {"path": "form/answers.json", "operation": "delete"},
    ]
    tables = write_tables(
        tmp_path,
        **store.tables(),
        branch_requests=[
            make_request(1, "create", "form", base_branch="staging"),
            make_request(2, "delete", "staging"),
            make_request(5, "create", "review", base_branch="form"),
            make_request(7, "pull", "review", issuer="town", title='Add "answers"'),
            make_request(8, "delete", "form"),
            make_request(9, "create", "form", base_branch="main"),
        ],
        write_requests=[
            make_request(3, "create", "form", path="form/answers.json", content="{}"),
            make_request(
                4,
                "update",
                "form",
                path="form/answers.json",
                content="[]",
                sha=sha("{}"),
            ),
            make_request(6, "commit", "review", files=files),
        ],
        read_requests=[make_request(1, "dir", ref="review")],
    )
    write_rows(
        tmp_path / "first.parquet",
        "branch_requests",
        [make_request(1, "create", "form", base_branch="staging")],
    )
    io_args = ["--input", tables, "--output", out]
    assert (
        cli.main(
            [
                "create_branches",
                *io_args,
                "--requests-path",
                str(tmp_path / "first.parquet"),
            ]
        )
        == 0
    )
    assert cli.main(["replay_requests", *io_args]) == 0

    report = (
        OutputFolder(spark, out)
        .read("replay_requests_report")
        .orderBy("request_id")
        .collect()
    )
    assert [row.status for row in report] == ["ok"] * 9
    assert [row.head_seq for row in report] == [2, None, 3, 4, 4, 5, None, None, 1]
    assert report[6].commits_ahead == 4
    assert_same_rows(
        reads.list_dir(spark, tables, out).select("type", "name"),
        [
            ("dir", "data"),
            ("file", "draft.md"),
            ("file", "README.md"),
        ],
    )
    assert_same_rows(
        live_files(spark, tables, out)
        .where("branch != 'review'")
        .select("branch", "path"),
        [("main", "README.md"), ("form", "README.md")],
    )
    assert maintenance.check_store(spark, tables, out).isEmpty()

    counts_before = count_saved_rows(spark, tables, out)
    assert_same_rows(branches.replay_requests(spark, tables, out), report)
    assert count_saved_rows(spark, tables, out) == counts_before


def test_new_branches_match_base_and_survive_its_deletion(spark, tables, out):
    creates = get_accepted_requests(tables, branches_sql.CREATE_BRANCHES)
    for _ in range(2):
        assert_matches_sql(
            branches.create_branches(spark, tables, out),
            tables,
            branches_sql.CREATE_BRANCHES,
        )
    assert count_saved_rows(spark, tables, out) == {
        "blobs": 0,
        "file_changes": 0,
        "commits": 0,
        "branch_links": len(creates),
    }

    branches.delete_branches(spark, tables, out)
    serial_store = SerialStore(tables)
    serial_store.replay(creates)
    serial_store.replay(
        [
            row
            for row in read_distinct_requests(tables, "branch")
            if row["kind"] == "delete"
        ]
    )
    assert_same_rows(live_files(spark, tables, out), serial_store.all_files())


def test_garbage_collection_preserves_branch_and_tag_contents(spark, tables, out):
    dropped_rows = maintenance.collect_garbage(spark, tables, out).collect()
    serial_store = SerialStore(tables)
    serial_store.replay(get_accepted_requests(tables, branches_sql.DELETE_BRANCHES))
    assert_same_rows(live_files(spark, tables, out), serial_store.all_files())
    assert_matches_sql(
        reads.export_tag_snapshots(spark, tables, out),
        tables,
        reads_sql.EXPORT_TAG_SNAPSHOTS,
    )

    workspace = Workspace(spark, tables, out)
    dropped_keys = {(row.repo, row.item) for row in dropped_rows}
    assert not dropped_keys & {
        (None, row.blob_sha) for row in workspace["blobs"].collect()
    }
    for df in (workspace.readable_commits(), workspace["file_changes"]):
        assert not dropped_keys & set(df.select("repo", "commit_id").collect())


def test_tag_export_is_idempotent_and_readable_per_tag(spark, tables, out):
    reads.export_tag_snapshots(spark, tables, out)
    expected = query_rows(tables, reads_sql.EXPORT_TAG_SNAPSHOTS)
    assert_same_rows(reads.export_tag_snapshots(spark, tables, out), expected)
    tag_key = expected[0][:2]
    assert_same_rows(
        reads.read_exported_tag(spark, out, *tag_key),
        [row for row in expected if row[:2] == tag_key],
    )
    unresolved_tags = query_rows(
        tables, "FROM repo_tags ANTI JOIN commits USING (repo, commit_id)"
    )
    assert_same_rows(OutputFolder(spark, out).read("unresolved_tags"), unresolved_tags)


def test_long_branch_chain_uses_bounded_passes_and_one_link_per_branch(
    spark, tmp_path, out, monkeypatch
):
    store = StoreBuilder()
    depths = range(1, 201)
    passes = []
    store.commit(REPO, "b0", {"a": "0"})
    creates = [
        make_request(10 * n + retry, "create", f"b{n}", base_branch=f"b{n - 1}")
        for n in depths
        for retry in (0, 1)
    ]
    updates = [
        make_request(
            10 * n + offset,
            "update",
            f"b{n}",
            path="a",
            content=str(n),
            sha=sha(str(n - 1)),
        )
        for n in depths
        for offset in (2, 13)
    ]
    tables = write_tables(
        tmp_path, **store.tables(), branch_requests=creates, write_requests=updates
    )
    original_play_steps = swaps.play_steps
    monkeypatch.setattr(
        swaps,
        "play_steps",
        lambda *args: passes.append(1) or original_play_steps(*args),
    )

    serial_store = SerialStore(tables)
    expected = serial_store.replay(
        read_distinct_requests(tables, "branch")
        + read_distinct_requests(tables, "write")
    )
    assert_same_rows(branches.replay_requests(spark, tables, out), expected)
    assert_same_rows(live_files(spark, tables, out), serial_store.all_files())
    assert (
        len(passes) <= 12
        and count_saved_rows(spark, tables, out)["branch_links"] == 200
    )


def test_branching_does_not_copy_long_history(spark, tmp_path, out, monkeypatch):
    store = StoreBuilder()
    for i in range(2000):
        store.commit(REPO, "trunk", {f"f{i % 50}": str(i)})
    creates = [
        make_request(i, "create", f"b{i}", base_branch="trunk") for i in range(500)
    ]
    tables = write_tables(
        tmp_path,
        **store.tables(),
        branch_requests=[
            *creates,
            make_request(500, "delete", "trunk"),
            make_request(501, "delete", "b0"),
        ],
        write_requests=[
            make_request(
                1, "commit", "b1", files=[{"path": "f0", "operation": "delete"}]
            )
        ],
        read_requests=[
            make_request(1, "branch_ref", ref="b2"),
            make_request(2, "file", ref="b1", path="f0"),
            make_request(3, "file", ref="b1", path="f1"),
            make_request(4, "file", ref="c60", path="f1"),
            make_request(5, "last_commit", ref="b2", path="f0"),
        ],
    )
    branches.create_branches(spark, tables, out)
    with monkeypatch.context() as patch:
        patch.delattr(Histories, "expanded")
        assert writes.commit_files(spark, tables, out).first().seq == 2001
        assert maintenance.collect_garbage(spark, tables, out).isEmpty()
        assert reads.branch_ref(spark, tables, out).first().commit_id == "c1999"
        with measured(spark) as metrics:
            assert reads.snapshot(spark, tables, out).count() == 499 * 50 - 1
        assert metrics.rows_shuffled < 499 * 2000 / 20

    workspace = Workspace(spark, tables, out)
    assert [
        workspace.saved(t).count()
        for t in ("commits", "detached_commits", "branch_links")
    ] == [1, 2000, 499]
    files_df = reads.read_files(spark, tables, out).select("request_id", "content")
    assert_same_rows(files_df, [(2, None), (3, "1951"), (4, "51")])
    assert reads.last_commit(spark, tables, out).first().commit_id == "c1950"


def test_branch_deletion_writes_one_tombstone_and_allows_name_reuse(
    spark, tmp_path, out
):
    store = StoreBuilder()
    store.commit(REPO, "main", {"a": "main"})
    store.branch(REPO, "draft", "main")
    store.tag(REPO, "v1", store.commit(REPO, "draft", {"b": "tagged"}))
    store.commit("town/other", "main", {})
    files = [{"path": "c", "content": "new"}]
    tables = write_tables(
        tmp_path,
        **store.tables(),
        branch_requests=[
            make_request(1, "delete", "draft"),
            make_request(2, "create", "draft", base_branch="main"),
        ],
        write_requests=[
            make_request(1, "commit", "main", repo="town/other", files=files),
            make_request(2, "commit", "draft", files=files),
        ],
        read_requests=[make_request(1, "file", ref="v1", path="b")],
    )
    other_repo_workspace = Workspace(spark, tables, out)
    draft_workspace = Workspace(spark, tables, out)
    steps = [
        writes.in_order_steps(
            workspace, workspace["write_requests"].where(f"request_id = {request_id}")
        )
        for request_id, workspace in enumerate(
            (other_repo_workspace, draft_workspace), 1
        )
    ]
    for _ in range(2):
        report = branches.delete_branches(spark, tables, out)
        assert_same_rows(
            report, [(1, "ok", "c2", "draft has been deleted successfully.")]
        )
    output = OutputFolder(spark, out)
    assert (
        output.version,
        output.paths("commits"),
        output.read("branch_removals").count(),
    ) == (1, [], 1)

    other_repo_workspace.output.publish(*steps[0])
    with pytest.raises(WriteConflict):
        draft_workspace.output.publish(*steps[1])
    assert_same_rows(
        branches.create_branches(spark, tables, out),
        [(2, "ok", "refs/heads/draft", "c0", 1)],
    )
    writes.commit_files(spark, tables, out)
    assert_same_rows(
        live_files(spark, tables, out).where("branch = 'draft'").select("path"),
        [("a",), ("c",)],
    )
    assert reads.read_files(spark, tables, out).first().content == "tagged"


def test_proposal_shuffle_for_linked_branches_scales_with_commits_ahead(
    spark, tmp_path, out, monkeypatch
):
    store = StoreBuilder()
    branch_names = [f"b{i}" for i in range(500)]
    for i in range(2000):
        store.commit(REPO, "main", {f"f{i % 50}": str(i)})
    branch_requests = [
        make_request(i, "create", name, base_branch="main")
        for i, name in enumerate(branch_names)
    ]
    branch_requests += [
        make_request(500 + i, "pull", name, issuer="town")
        for i, name in enumerate(branch_names)
    ]
    files = [{"path": "f0", "content": "new"}]
    write_requests = [
        make_request(i, "commit", name, files=files)
        for i, name in enumerate(["b1", "b1", "main"])
    ]
    tables = write_tables(
        tmp_path,
        **store.tables(),
        branch_requests=branch_requests,
        write_requests=write_requests,
    )
    branches.create_branches(spark, tables, out)
    writes.commit_files(spark, tables, out)

    monkeypatch.delattr(Histories, "expanded")
    with measured(spark) as metrics:
        report = branches.propose_changes(spark, tables, out).select(
            "status", "commits_ahead", "paths_touched"
        )
        assert_same_rows(report, [("ok", 2, 1), *[("no_changes", 0, 0)] * 499])
    assert metrics.rows_shuffled < 50 * len(branch_names)


def test_restore_adds_one_commit_preserves_history_and_is_idempotent(
    spark, tmp_path, out
):
    store = StoreBuilder()
    store.repo(REPO)
    store.tag(REPO, "v1", store.commit(REPO, "main", {"same": "0", "changed": "1"}))
    tagged_id = store.commit(REPO, "main", {"changed": "2", "lost": "3"})
    for tag in ("v1.9", "v1.10"):
        store.tag(REPO, tag, tagged_id)
    bad_id = store.commit(
        REPO, "main", {"same": "0", "changed": "bad", "lost": None, "stray": "4"}
    )
    store.branch(REPO, "draft", "main")
    tables = write_tables(
        tmp_path,
        **store.tables(),
        read_requests=[make_request(1, "file", ref=bad_id, path="changed")],
    )

    assert_same_rows(
        branches.restore_branches(spark, tables, out).select(
            "path", "tag", "seq", "change", "new_sha", "size"
        ),
        [
            ("changed", "v1.9", 4, "modified", sha("2"), 1),
            ("lost", "v1.9", 4, "added", sha("3"), 1),
            ("stray", "v1.9", 4, "deleted", None, None),
        ],
    )
    assert branches.restore_branches(spark, tables, out).isEmpty()
    assert count_saved_rows(spark, tables, out) == {
        "blobs": 0,
        "file_changes": 3,
        "commits": 1,
        "branch_links": 0,
    }
    assert_valid_appended_commits(spark, tables, out)
    assert reads.read_files(spark, tables, out).first().content == "bad"
    assert (
        live_files(spark, tables, out).where("path = 'stray'").first().branch == "draft"
    )
