"""Size-tiered compaction of table parts, so that reads open few directories regardless of the store's age.

A part is merged with all newer parts once they total several times its size. Sizes then decrease geometrically from
oldest to newest, so both the part count and write amplification grow only logarithmically.
Compacted data is validated and then published as a regular batch. Compaction does not block writers.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.sources.filesystem import FileSystem
from tideline.sources.output import (
    OutputFolder,
    Part,
    Write,
    WriteConflict,
    read_folders,
)
from tideline.sources.schemas import stored_schema
from tideline.store.layout import LAYOUTS

# Minimum number of parts for a table to be eligible for compaction.
MANY_PARTS = 8

TIER_RATIO = 3


class RewriteMismatch(RuntimeError):
    """Raised when a rewritten table does not match the rows it would replace. The rewrite is not published."""


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first part to compact, or `len(sizes)` if none qualifies. Sizes are oldest first."""
    return next(
        (
            i
            for i, size in enumerate(sizes[:-1])
            if TIER_RATIO * size <= sum(sizes[i + 1 :])
        ),
        len(sizes),
    )


def part_sizes(output: OutputFolder, parts: Sequence[Part]) -> list[int]:
    fs = FileSystem(output.spark, output.root)
    return [fs.size(part.path) for part in parts]


def compact(output: OutputFolder) -> None:
    """Compact eligible parts. Conflicts are ignored because a concurrent merge of the same parts is equivalent."""
    writes = []
    for table in LAYOUTS:
        # Exclude the newest part so that incremental readers that are one part behind can read it on its own.
        if len(candidates := output.parts(table)[:-1]) + 1 >= MANY_PARTS:
            if parts_to_merge := candidates[
                find_compaction_start(part_sizes(output, candidates)) :
            ]:
                writes.append(merge(output, table, parts_to_merge))
    if writes:
        with suppress(WriteConflict):
            output.publish(writes)


def repack(output: OutputFolder, input_paths: Mapping[str, str | None]) -> None:
    """Compact all unmerged parts of each table in `input_paths`, along with any older parts that become eligible.

    A table with an input path is fully rewritten together with its input data. The resulting part is excluded from
    later repacks.
    """
    writes = []
    for table, input_path in input_paths.items():
        parts = [part for part in output.parts(table) if part.first or not part.merged]
        if input_path:
            writes.append(merge(output, table, parts, input_path))
        elif unmerged := [i for i, part in enumerate(parts) if not part.merged]:
            writes.append(
                merge(
                    output,
                    table,
                    parts[
                        min(
                            unmerged[0],
                            find_compaction_start(part_sizes(output, parts)),
                        ) :
                    ],
                )
            )
    if writes:
        output.publish(writes)


def merge(
    output: OutputFolder,
    table: str,
    parts: Sequence[Part],
    input_path: str | None = None,
) -> Write:
    """Build a write that replaces consecutive `parts`, and the input data if given, with one deduplicated part."""
    spark, schema = output.spark, stored_schema(table)
    df, size = read_folders(spark, [part.path for part in parts], schema), sum(
        part_sizes(output, parts)
    )
    if input_path:
        df = df.unionByName(
            spark.read.schema(schema).parquet(input_path).select(*df.columns)
        )
        size += FileSystem(spark, input_path).size(input_path)
    batches = range(
        0 if input_path else parts[0].first, (parts[-1].last if parts else 0) + 1
    )

    def write_and_validate(path: str) -> None:
        layout = LAYOUTS[table]
        layout.arrange(df, size, path, only_current=True)
        expected = layout.current(df) if layout.newest_by else df
        if not _holds_each_once(read_folders(spark, [path], schema), expected):
            raise RewriteMismatch(f"the rewritten {table} differs from the stored one")

    return Write(table, write_and_validate, False, stands_for=batches)


def _holds_each_once(actual: DataFrame, expected: DataFrame) -> bool:
    """Check that `actual` equals the distinct rows of `expected`, using 128-bit digests to avoid shuffling content."""
    hash_inputs = [*actual.columns, *map(F.isnull, actual.columns)]
    digest = [
        F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in ("low", "high")
    ]
    combined = actual.select(*digest, F.lit(True).alias("is_written")).union(
        expected.select(*digest, F.lit(False))
    )
    is_valid = F.expr("count_if(is_written) = 1 AND count(*) > 1 AS is_sound")
    return combined.groupBy("low", "high").agg(is_valid).where("NOT is_sound").isEmpty()
