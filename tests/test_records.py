"""Test CSV record history against a Python reference that compares full releases, using synthetic data."""

from datetime import date
from itertools import groupby
from random import Random

import pytest

from tests.rows import dataset
from tests.tables import StoreBuilder, assert_same_rows, sha, write_tables
from tideline.plans import releases
from tideline.store.workspace import Workspace


def stored(
    tmp_path, csv_by_dataset: dict[int, list[str]], lost: str | None = None
) -> str:
    builder = StoreBuilder()
    for dataset_id, csv_texts in csv_by_dataset.items():
        files = {
            f"set{dataset_id}/parks_2025_1_{day}.csv": text
            for day, text in enumerate(csv_texts, 1)
        }
        builder.commit("town/data", "main", files)
    tables = builder.tables()
    tables["blobs"] = [
        row for row in tables["blobs"] if lost is None or row["blob_sha"] != sha(lost)
    ]
    return write_tables(tmp_path, **tables, datasets=list(map(dataset, csv_by_dataset)))


def generate_release(rng: Random) -> list[list[str]]:
    header = ["id", *rng.choices("abc", k=rng.randint(1, 3))]
    widths = rng.choices(
        [len(header), len(header) + 1], [9, 1], k=rng.choice([0, 4, 6])
    )
    return [
        header,
        *(
            [rng.choice(["", "k", "K"]), *rng.choices(["", "1"], [1, 4], k=n - 1)]
            for n in widths
        ),
    ]


def compute_expected_runs(
    dataset_id: int, release_tables: list[list[list[str]]]
) -> list[tuple]:
    snapshots = {}
    for version, (header, *rows) in enumerate(release_tables, 1):
        if records := {row[0]: row for row in rows if len(row) == len(header)}:
            snapshots[version] = {
                (key, column): value
                for key, row in records.items()
                for column, value in zip(header, row)
            }
    expected = []
    for cell in set().union(*snapshots.values()):
        runs = [
            (value, next(versions))
            for value, versions in groupby(
                snapshots, lambda version: snapshots[version].get(cell)
            )
        ]
        for (value, start), (next_value, end) in zip(runs, [*runs[1:], (None, None)]):
            status = (
                "current"
                if end is None
                else "removed" if next_value is None else "changed"
            )
            if value is not None:
                valid_to = end and date(2025, 1, end)
                expected.append(
                    (
                        dataset_id,
                        *cell,
                        start,
                        value,
                        date(2025, 1, start),
                        end,
                        valid_to,
                        status,
                    )
                )
    return expected


@pytest.mark.parametrize("limits", [None, "low_limits"])
def test_record_history_matches_full_release_comparison(
    spark, tmp_path, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    rng = Random(0)
    published = {
        dataset_id: [generate_release(rng) for _ in range(14)]
        for dataset_id in range(4)
    }
    csv_by_dataset = {
        key: ["\n".join(map(",".join, rows)) for rows in tables]
        for key, tables in published.items()
    }
    expected = [
        run
        for dataset_id, tables in published.items()
        for run in compute_expected_runs(dataset_id, tables)
    ]
    assert {run[-1] for run in expected} == {"current", "changed", "removed"}
    assert_same_rows(
        releases.record_history(spark, stored(tmp_path, csv_by_dataset)), expected
    )


def test_record_history_saves_skipped_records_and_supports_as_of_reads(
    spark, tmp_path, out
):
    csv_texts = [
        'id,name\n1,old\n1,"a,b"',
        'id\n"open',
        "lost",
        "id,name\nshort",
        "id,size,name\n2,9,\n",
    ]
    tables = stored(tmp_path, {1: csv_texts, 2: ["id\nother"]}, lost="lost")
    first_report = releases.record_history(spark, tables, out).collect()
    assert_same_rows(releases.record_history(spark, tables, out), first_report)

    workspace = Workspace(spark, tables, out)
    assert_same_rows(
        workspace.output.read("passed_over_records").select(
            "version", "reason", "record"
        ),
        [
            (1, "repeated_key", "1,old"),
            (2, "malformed", None),
            (3, "unavailable", None),
            (4, "no_records", None),
        ],
    )
    assert_same_rows(
        releases.dataset_as_of(workspace, 1, 4),
        [("1", "id", "1"), ("1", "name", "a,b")],
    )
    assert_same_rows(
        releases.dataset_as_of(workspace, 1, 5),
        [("2", "id", "2"), ("2", "size", "9"), ("2", "name", "")],
    )
