"""Test streaming exact deduplication, including incremental runs, crash recovery and hash collisions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text, table
from tests.tables import assert_same_rows
from tideline.llm.exact_duplicates import (
    ExactDeduplicator,
    drop_exact_duplicates,
    sha256,
)
from tideline.sources.output import OutputFolder


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: F.length(text).cast("string")],
    ids=["sha256", "colliding"],
)
def test_state_persists_across_runs_and_crashes(spark, tmp_path, monkeypatch, digest):
    source_dir = str(tmp_path / "arriving files")
    deduplicator = ExactDeduplicator(
        spark, source_dir, str(tmp_path / "state"), digest=digest
    )
    table(spark, [(5, "Ab"), (2, "aB"), (3, "cd"), (4, "É"), (6, None)]).write.parquet(
        source_dir
    )
    deduplicator.catch_up()

    table(spark, [(1, "AB"), (7, "CD"), (8, "é"), (9, ""), (10, "ef")]).write.mode(
        "append"
    ).parquet(source_dir)
    original_publish = OutputFolder.publish

    def publish_and_crash(output, *batches):
        original_publish(output, *batches)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(OutputFolder, "publish", publish_and_crash)
        deduplicator.catch_up()

    expected_groups = [(1, 2, 5), (3, 7), (4,), (6, 9), (8,), (10,)]
    assert_same_rows(
        deduplicator.catch_up().decisions().drop("digest", "locator"),
        [
            (doc_id, group[-1], len(group), doc_id == group[-1])
            for group in expected_groups
            for doc_id in group
        ],
    )
    assert list((tmp_path / "state" / "checkpoint" / "state").rglob("*.sst"))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(0, 50_000)
    expected = [
        (1, "twice"),
        (None, "no id"),
        (2, "same"),
        (4, long_text.upper()),
        (5, long_text + "."),
    ]
    docs = table(spark, [*expected, (1, "twice"), (None, "SAME"), (3, long_text)])
    assert_same_rows(drop_exact_duplicates(docs), table(spark, expected))


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
