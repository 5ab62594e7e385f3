"""Tests for the output folder: atomic batches, concurrent writers, upserts and staging."""

import os

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from tests.tables import assert_same_rows
from tideline.sources import output as output_module
from tideline.sources.filesystem import FileSystem
from tideline.sources.output import OutputFolder, WriteConflict, append, replace
from tideline.sources.staging import stage, staging_scope
from tideline.store.keyed import KeyedTable


def ids(spark, out: str, table: str = "t") -> list[int]:
    return sorted(
        row.id for row in OutputFolder(spark, out).read(table, "id long").collect()
    )


def test_append_adds_rows_and_replace_overwrites_them(spark, out):
    output = OutputFolder(spark, out)
    assert ids(spark, out) == []
    output.publish([append("t", spark.range(2))], [append("t", spark.range(2, 3))])
    assert ids(spark, out) == [0, 1, 2]
    output.publish([replace("t", spark.range(7, 8))], [append("t", spark.range(1))])
    assert ids(spark, out) == [0, 7]


def test_failed_batch_leaves_no_partial_output(spark, out):
    with pytest.raises((Py4JError, PySparkException)):
        OutputFolder(spark, out).publish(
            [
                append("t", spark.range(2)),
                append("u", spark.range(1).selectExpr("1 div id AS id")),
            ]
        )
    assert os.listdir(out) == []


def test_writers_conflict_only_on_overlapping_keys(spark, out):
    writer_a, writer_b, writer_c, writer_d = (
        OutputFolder(spark, out) for _ in range(4)
    )
    writer_a.publish([append("t", spark.range(2), exclusive=["id"])])
    writer_b.publish([append("t", spark.range(5, 6), exclusive=["id"])])
    with pytest.raises(WriteConflict):
        writer_c.publish(
            [
                append("t", spark.range(1, 4), exclusive=["id"]),
                append("u", spark.range(1)),
            ]
        )
    with pytest.raises(WriteConflict):
        writer_d.publish([replace("t", spark.range(1))])
    assert (ids(spark, out), ids(spark, out, "u")) == ([0, 1, 5], [])


def test_writer_retries_with_next_batch_number_on_collision(spark, out, monkeypatch):
    original_rename = FileSystem.rename

    def rename_after_concurrent_write(fs, source, target):
        monkeypatch.setattr(FileSystem, "rename", original_rename)
        OutputFolder(spark, out).publish([append("t", spark.range(1))])
        original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename", rename_after_concurrent_write)
    OutputFolder(spark, out).publish([append("t", spark.range(1, 2))])
    assert sorted(os.listdir(out)) == ["batch-000001", "batch-000002"]
    assert ids(spark, out) == [0, 1]


def test_upserts_keep_latest_row_per_key_after_compaction(spark, out):
    table = KeyedTable(
        "t", "id int, version int", keys=("id",), order=("version",), max_parts=2
    )
    output = OutputFolder(spark, out)
    for values in ("(1, 5), (2, 1)", "(1, 3)", "(2, 2)", "(1, 4), (NULL, 1)"):
        output.publish(
            [
                table.upsert(
                    output,
                    spark.sql(f"SELECT * FROM VALUES {values} AS t(id, version)"),
                )
            ]
        )
    assert len(output.paths("t")) == 2
    assert_same_rows(table.read(output), [(1, 5), (2, 2), (None, 1)])


def test_staging_scope_removes_only_its_own_tables(spark, tmp_path):
    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_files = stage(spark.range(3)).inputFiles()
    assert not any(FileSystem(spark, file).exists(file) for file in scoped_files)
    assert outer_df.count() == 3


def test_empty_batches_are_skipped_and_indexed_batches_are_not_listed(
    spark, out, monkeypatch
):
    monkeypatch.setattr(output_module, "BATCHES_PER_INDEX", 3)
    output = OutputFolder(spark, out)
    for i in range(11):
        write = replace if i == 4 else append
        output.publish(
            [append("t", spark.range(0))], [write("t", spark.range(i, i + 1))]
        )

    listed_paths = []
    original_children = FileSystem.children
    monkeypatch.setattr(
        FileSystem,
        "children",
        lambda fs, path: listed_paths.append(path) or original_children(fs, path),
    )
    assert ids(spark, out) == list(range(4, 11))
    assert (output.version, len(listed_paths)) == (11, 4)
