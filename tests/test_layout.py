"""Tests for sorted, bucketed tables: data skipping on lookups, and lossless compaction and repacking."""

import os
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.costs import measured
from tests.rows import make_request
from tests.stores import build_multi_repo_store
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    sha,
    query_rows,
    write_tables,
)
from tideline.operators import history, joins
from tideline.plans import maintenance, maintenance_sql, reads, reads_sql, writes
from tideline.sources.output import OutputFolder, Write, WriteConflict, replace
from tideline.store import compaction, layout
from tideline.store.compaction import (
    RewriteMismatch,
    compact,
    find_compaction_start,
    merge,
)
from tideline.store.workspace import Workspace

STORE_TABLES = ("repos", "repo_tags", "commits", "file_changes", "blobs")


def add_blobs(output: OutputFolder, numbers: range) -> None:
    """Publish one batch per blob, bypassing Spark so that writing many batches stays fast."""
    for number in numbers:
        row = pa.table(
            {"blob_sha": [sha(str(number))], "size": [number], "content": [str(number)]}
        )
        output.publish(
            [
                Write(
                    "blobs",
                    lambda path, row=row: pq.write_to_dataset(row, path),
                    full=False,
                )
            ]
        )


def read_blob_numbers(spark, out: str) -> list[int]:
    return sorted(row.size for row in OutputFolder(spark, out).read("blobs").collect())


@pytest.mark.parametrize("spread", [0, 2])
def test_part_count_and_write_amplification_grow_logarithmically(spread):
    rng, sizes, rewritten_size = Random(0), [], 0
    for _ in range(10_000):
        sizes.append(rng.lognormvariate(0, spread))
        if sizes_to_merge := sizes[(start := find_compaction_start(sizes)) :]:
            sizes[start:], rewritten_size = [sum(sizes_to_merge)], rewritten_size + sum(
                sizes_to_merge
            )
        assert len(sizes) <= 30
    assert rewritten_size < 9 * sum(sizes)


def test_compaction_bounds_folder_count_across_many_batches(spark, out):
    output = OutputFolder(spark, out)
    for start in range(0, 1000, 50):
        add_blobs(output, range(start, start + 50))
        compact(output)
        assert len(output.paths("blobs")) <= 10
    assert OutputFolder(spark, out).paths("blobs") == output.paths("blobs")
    assert read_blob_numbers(spark, out) == list(range(1000))


@pytest.mark.parametrize("fault", ["stop", "lost row"])
def test_failed_compaction_leaves_output_unchanged(spark, out, monkeypatch, fault):
    def arrange_with_fault(self, df, size, path, only_current):
        df.where("size != 3").write.parquet(path)
        if fault == "stop":
            raise OSError("simulated crash")

    add_blobs(output := OutputFolder(spark, out), range(10))
    with monkeypatch.context() as patch, pytest.raises(
        OSError if fault == "stop" else RewriteMismatch
    ):
        patch.setattr(layout.Layout, "arrange", arrange_with_fault)
        compact(output)
    assert len(os.listdir(out)) == 10 and read_blob_numbers(spark, out) == list(
        range(10)
    )
    compact(output := OutputFolder(spark, out))
    assert len(output.paths("blobs")) == 2 and read_blob_numbers(spark, out) == list(
        range(10)
    )


def test_concurrent_compactions_never_block_writers_duplicate_rows_or_undo_deletes(
    spark, out
):
    add_blobs(OutputFolder(spark, out), range(4))
    writer, *compactors = (OutputFolder(spark, out) for _ in range(5))
    parts = writer.parts("blobs")
    compactors[0].publish([merge(compactors[0], "blobs", parts[1:])])
    add_blobs(writer, range(4, 5))
    compactors[1].publish([merge(compactors[1], "blobs", parts[2:])])
    with pytest.raises(WriteConflict):
        compactors[2].publish([merge(compactors[2], "blobs", parts[:2])])
    assert read_blob_numbers(spark, out) == list(range(5))

    cleanup_writer = OutputFolder(spark, out)
    cleanup_writer.publish(
        [replace("blobs", cleanup_writer.read("blobs").where("size > 2"))]
    )
    compactors[3].publish([merge(compactors[3], "blobs", parts)])
    assert read_blob_numbers(spark, out) == [3, 4]


def test_repack_preserves_rows_and_query_results(spark, tables, out, small_buckets):
    counts_df = maintenance.repack_tables(spark, tables, out)
    assert_same_rows(
        counts_df.select("table_name", "files_before"),
        [(table, 1) for table in STORE_TABLES],
    )
    output_only_workspace = Workspace(spark, f"{out}/nowhere", out)
    for table in STORE_TABLES:
        assert_same_rows(
            output_only_workspace[table], Workspace(spark, tables)[table].distinct()
        )
    assert_matches_sql(
        reads.read_files(spark, tables, out), tables, reads_sql.READ_FILES
    )

    base_paths = {
        table: output_only_workspace.output.paths(table) for table in STORE_TABLES
    }
    inventory = query_rows(tables, maintenance_sql.REPO_INVENTORY)
    assert_same_rows(maintenance.repack_store(spark, tables, out, batches=2), inventory)
    paths_after = {
        table: OutputFolder(spark, out).paths(table) for table in STORE_TABLES
    }
    assert all(
        paths_after[table][:1] == base_paths[table] and len(paths_after[table]) <= 2
        for table in STORE_TABLES
    )
    assert_same_rows(maintenance.repack_store(spark, tables, out, batches=2), inventory)
    assert {
        table: OutputFolder(spark, out).paths(table) for table in STORE_TABLES
    } == paths_after


def test_failed_repack_leaves_store_unchanged(spark, tables, out, monkeypatch):
    monkeypatch.setattr(
        compaction,
        "_holds_each_once",
        lambda written_df, _: "content" not in written_df.columns,
    )
    with pytest.raises(RewriteMismatch, match="blobs"):
        maintenance.repack_tables(spark, tables, out)
    assert os.listdir(out) == []


@pytest.fixture(scope="module")
def repacked(spark, tmp_path_factory) -> Workspace:
    folder = tmp_path_factory.mktemp("wide")
    deletion = [{"path": "set1/7.csv", "operation": "delete"}]
    tables = write_tables(
        folder,
        **build_multi_repo_store(2000),
        read_requests=[make_request(1, "file", repo="town/7", path="set1/3.csv")],
        write_requests=[
            make_request(1, "commit", "main", repo="town/9", files=deletion)
        ],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "BUCKET_BYTES", 2**17)
        maintenance.repack_tables(spark, tables, str(folder / "out"))
    return Workspace(spark, tables, str(folder / "out"))


def test_key_lookup_prunes_input_files(spark, repacked):
    keys_df = spark.sql("SELECT 'town/7' AS repo, ? AS blob_sha", [sha("town/7 3")])
    for table in ("commits", "file_changes", "blobs"):
        pruned_df = repacked.about(keys_df)[table]
        assert (
            len(pruned_df.inputFiles()) <= 3
            and repacked.count_files(table) >= 24
            and not pruned_df.isEmpty()
        )


def test_point_read_and_delete_avoid_full_scan(spark, repacked):
    folders = repacked.data_dir, repacked.output.root
    with measured(spark) as metrics:
        assert reads.read_files(spark, *folders).first().content == "town/7 3"
        assert writes.commit_files(spark, *folders).first().seq == 21
    assert metrics.rows_read < repacked["file_changes"].count() / 2
    assert repacked.reopen()["file_changes"].where("blob_sha IS NULL").count() == 1


def test_saved_changes_are_sorted_and_have_bloom_filters(spark, tmp_path, out):
    files = [{"path": sha(str(i)), "content": ""} for i in range(3000)]
    requests = [make_request(1, "commit", "main", repo="town/0", files=files)]
    writes.commit_files(
        spark,
        write_tables(tmp_path, **build_multi_repo_store(1), write_requests=requests),
        out,
    )
    file = max(
        Path(OutputFolder(spark, out).paths("file_changes")[0]).glob("*.parquet"),
        key=os.path.getsize,
    )
    paths = pq.read_table(file)["path"].to_pylist()
    assert paths == sorted(paths)
    probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'path', ?)"
    excluded = [
        duckdb.execute(probe_sql, [str(file), path]).fetchone()[0]
        for path in (paths[9], f"{paths[9]}x")
    ]
    assert excluded == [False, True]


@pytest.mark.parametrize("bitmap_words", [40, 2**21])
def test_unrequested_blobs_are_not_shuffled_regardless_of_bitmap_saturation(
    spark, tmp_path, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", bitmap_words)
    rng = Random(0)
    rows = [
        {"blob_sha": str(n), "size": n, "content": rng.randbytes(2000).hex()}
        for n in range(4000)
    ]
    for start in range(0, 4000, 1000):
        pq.write_to_dataset(
            pa.Table.from_pylist(rows[start : start + 1000]), tmp_path / "blobs.parquet"
        )
    # Request every 20th blob, plus enough nonexistent keys to saturate a 40-word bitmap.
    keys_df = spark.range(0, 60_000, 20).selectExpr("string(id) AS blob_sha")
    with measured(spark) as metrics:
        results = history.with_content(
            keys_df, Workspace(spark, str(tmp_path)).contents
        ).collect()
    assert sorted(int(row.blob_sha) for row in results if row.content) == list(
        range(0, 4000, 20)
    )
    assert metrics.bytes_shuffled < 1.5 * 200 * 4000
