"""Tests that fast-forward merges match merging pull requests sequentially."""

from random import Random

from tests.checks import count_saved_rows
from tests.one_by_one import SerialStore
from tests.rows import REPO, make_request
from tests.tables import StoreBuilder, assert_same_rows, at, sha, write_tables
from tideline.plans import branches, reads
from tideline.store.workspace import Workspace


def test_fork_merge_preserves_files_and_authors_and_is_idempotent(spark, tmp_path, out):
    store = StoreBuilder()
    store.commit(REPO, "main", {"a": "1"})
    store.branch("ann/site", "fix", "main", base_repo=REPO)
    first_commit_id = store.commit(
        "ann/site", "fix", {"a": None, "b": "2"}, author_name="Ann", message="Move a"
    )
    store.branch("ann/site", "more", "fix")
    second_commit_id = store.commit("ann/site", "more", {"c": "3"})
    store.branch(REPO, "rival", "main")
    store.commit(REPO, "rival", {"a": "4"})
    store.commit(REPO, "pages", {"index": "5"})
    head_refs = [
        "ann:fix",
        "town:rival",
        "ann:more",
        "ann:fix",
        "town:pages",
        "bob:fix",
    ]
    requests = [
        make_request(n, "pull", ref.split(":")[1], issuer=ref.split(":")[0])
        for n, ref in enumerate(head_refs)
    ]
    tables = write_tables(tmp_path, **store.tables(), branch_requests=requests * 2)

    for _ in range(2):
        assert_same_rows(
            branches.merge_proposals(spark, tables, out),
            [
                (0, "merged", 1, 2, None, first_commit_id, 2),
                (1, "behind", 0, 0, 1, first_commit_id, 2),
                (2, "merged", 1, 1, None, second_commit_id, 3),
                (3, "no_changes", 0, 0, None, second_commit_id, 3),
                (4, "unrelated", 0, 0, None, second_commit_id, 3),
                (5, "not_found", None, None, None, None, None),
            ],
        )
    workspace = Workspace(spark, tables, out)
    assert count_saved_rows(spark, tables, out) == {
        "blobs": 0,
        "file_changes": 3,
        "commits": 2,
        "branch_links": 0,
    }
    commits_df = workspace.saved("commits").select(
        "seq", "parent_id", "message", "author_name"
    )
    assert_same_rows(
        commits_df, [(2, "c0", "Move a", "Ann"), (3, first_commit_id, "edit", None)]
    )
    files_df = (
        reads.snapshot(spark, tables, out)
        .where("branch = 'main'")
        .select("path", "blob_sha")
    )
    assert_same_rows(files_df, [("b", sha("2")), ("c", sha("3"))])
    assert workspace.output.read("unmerged_proposals").count() == 4


def test_merging_corrupt_histories_matches_serial_reference(spark, tmp_path):
    rng, commits, pull_requests = Random(0), [], []
    for repo in (f"town/r{i}" for i in range(40)):
        # Deliberately corrupt: branches draw from the same few commits, in random order and with duplicates.
        for branch in ("main", *"abcdef"):
            commit_ids = rng.choices(
                "0123456789", k=rng.randint(1, 2 if branch == "main" else 5)
            )
            commits += [
                {
                    "repo": repo,
                    "branch": branch,
                    "seq": 2 * seq,
                    "commit_id": commit_id,
                    "author_date": at(0),
                }
                for seq, commit_id in enumerate(commit_ids)
            ]
        for branch in rng.choices("abcdefg", k=14):
            pull_requests.append(
                make_request(
                    len(pull_requests), "pull", branch, repo=repo, issuer="town"
                )
            )
    tables = write_tables(tmp_path, commits=commits, branch_requests=pull_requests)
    serial_store = SerialStore(tables)
    expected = [(row["request_id"], *serial_store.merge(row)) for row in pull_requests]
    assert_same_rows(branches.merge_proposals(spark, tables), expected)
