"""A job's output directory: Parquet tables updated in numbered, atomic batches.

    batch-000001/blobs/                 rows appended to a table
    batch-000002/commits.full/          a full overwrite, superseding the table's earlier parts
    batch-000002/blobs/
    batch-000003/blobs.000001-000002/   the rows from those batches, compacted

Each batch is written to a hidden staging directory and then renamed, so readers never see a partial batch. Published
data is never modified or deleted. The file system must support atomic directory renames, as HDFS and POSIX do.

Batches that would add no rows are skipped. Every `BATCHES_PER_INDEX` batches, an index of the active parts is written
so that opening the directory does not require listing every batch.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.session import run_concurrently
from tideline.sources.filesystem import FileSystem

_FULL_SUFFIX = ".full"
_PART_PATTERN = re.compile(
    rf"/batch-(\d+)/([^/.]+)(?:({re.escape(_FULL_SUFFIX)})|\.(\d+)-(\d+))?$"
)
_PARTS_INDEX_FILE = "_earlier_parts.json"

BATCHES_PER_INDEX = 64


class WriteConflict(RuntimeError):
    """A concurrent writer changed the same rows first. The rejected batch was discarded; rerun the job."""


@dataclass(frozen=True)
class Write:
    """A pending write to one table. Create one with `append` or `replace`.

    `save` writes the files to a given path. A return value of 0 means there were no rows, so nothing is published.
    For a write that supersedes earlier batches without adding data, `stands_for` is the range of batches it replaces.
    """

    table: str
    save: Callable[[str], int | None]
    full: bool
    schema: StructType | None = None
    exclusive: Sequence[str] = ()
    rival_tables: Sequence[str] = ()
    stands_for: range | None = None

    @property
    def folder(self) -> str:
        if self.stands_for:
            return f"{self.table}.{self.stands_for[0]:06d}-{self.stands_for[-1]:06d}"
        return self.table + _FULL_SUFFIX if self.full else self.table


def append(
    table: str,
    rows: DataFrame,
    exclusive: Sequence[str] = (),
    rival_tables: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> Write:
    """Build a write that appends rows. It is rejected if a concurrent writer has appended rows with the same values
    in the `exclusive` key columns to this table or to any of the `rival_tables`.
    """

    def save(path: str) -> int:
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.options(
            **(options or {})
        ).parquet(path)
        return observation.get["rows"]

    return Write(table, save, False, rows.schema, exclusive, rival_tables)


def replace(
    table: str,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> Write:
    """Build a write that overwrites a table. It is rejected if a concurrent writer has modified the table."""
    return Write(
        table,
        rows.write.format(file_format).partitionBy(*partition_by).save,
        full=True,
        schema=rows.schema,
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Recursively read the Parquet files under `folders`, or return an empty DataFrame if `folders` is empty."""
    if not folders:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


@dataclass(frozen=True)
class Part:
    """A directory holding a table's rows for batches `first` through `last`. Batch 0 is the initial input table."""

    table: str
    path: str
    first: int
    last: int
    merged: bool

    @classmethod
    def at(cls, path: str) -> "Part":
        batch, table, full, first, last = _PART_PATTERN.search(path).groups()
        return cls(
            table,
            path,
            0 if full else int(first or batch),
            int(last or batch),
            merged=first is not None,
        )

    @property
    def full(self) -> bool:
        return self.first == 0 and not self.merged

    def covers(self, other: "Part") -> bool:
        return (
            self.table == other.table
            and self.first <= other.first
            and other.last <= self.last
        )

    def straddles(self, other: "Part") -> bool:
        """Return whether the batch ranges overlap with neither covering the other, so the parts cannot both be read."""
        overlaps = (
            self.table == other.table
            and self.first <= other.last
            and other.first <= self.last
        )
        return overlaps and not self.covers(other) and not other.covers(self)


class OutputFolder:
    """A snapshot of the tables under `root`, taken when it is opened and refreshed on each publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self.version = 0
        self._parts: list[Part] = []
        self._schemas: dict[str, StructType] = {}
        self._by_others: list[Part] = []
        self._skip_to_last_index()
        self._catch_up()

    def reopen(self) -> "OutputFolder":
        """Return an up-to-date snapshot. Batches are immutable, so only new ones need to be listed."""
        snapshot = copy(self)
        snapshot._parts, snapshot._schemas, snapshot._by_others = (
            list(self._parts),
            {},
            [],
        )
        snapshot._catch_up()
        return snapshot

    def parts(self, table: str) -> list[Part]:
        """Return a table's active parts, oldest first, or an empty list if it was never written."""
        return sorted(
            (part for part in self._parts if part.table == table),
            key=lambda part: part.last,
        )

    def paths(self, table: str) -> list[str]:
        return [part.path for part in self.parts(table)]

    def was_replaced(self, table: str) -> bool:
        return any(part.first == 0 for part in self.parts(table))

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a published Parquet table. If it was never written but has a known schema, return an empty DataFrame."""
        schema = schema or self._schemas.get(table)
        if parts := self.parts(table):
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            # Only full overwrites use partition directories, so only they need partition discovery.
            return reader.parquet(
                *self.paths(table), recursiveFileLookup=not parts[-1].full
            )
        if schema is None:
            raise FileNotFoundError(f"{self.root} has no table named {table}")
        return empty_table(
            self.spark,
            schema if isinstance(schema, str) else schema.toNullable().toDDL(),
        )

    def bookmark(self, name: str) -> Write:
        """Build a bookmark write recording that a derived table has processed all batches up to the current version."""
        return Write(
            name, self._files.make_folder, False, stands_for=range(self.version + 1)
        )

    def bookmarked(self, name: str) -> int | None:
        """Return the latest batch number bookmarked under `name`, or None if there is no bookmark."""
        return max((part.last for part in self.parts(name)), default=None)

    def append_new(self, table: str, rows: DataFrame, keys: list[str]) -> Write:
        """Build an idempotent append that inserts only the rows whose keys are not already in the table."""
        if self.paths(table):
            rows = rows.join(
                self.read(table, rows.schema).select(keys), keys, "left_anti"
            )
        return append(table, rows, exclusive=keys)

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.publish([replace(table, rows)])
        return self.read(table)

    def publish(self, *batches: Sequence[Write]) -> None:
        """Stage all batches concurrently, then publish them one at a time in the given order."""
        batches_by_dir = {f"_draft-{uuid.uuid4().hex}": batch for batch in batches}
        try:
            for staging_dir, batch in self._write_drafts(batches_by_dir).items():
                self._schemas.update(
                    {write.table: write.schema for write in batches_by_dir[staging_dir]}
                )
                if batch:
                    self._reveal(staging_dir, batch)
        finally:
            for staging_dir in batches_by_dir:
                self._files.remove(f"{self.root}/{staging_dir}")

    def _write_drafts(
        self, batches_by_dir: dict[str, Sequence[Write]]
    ) -> dict[str, list[Write]]:
        """Write each batch to its staging directory and return the writes to publish, keyed by directory."""

        def stage_write(staging_dir: str, write: Write) -> bool:
            if (
                is_empty := write.save(
                    path := f"{self.root}/{staging_dir}/{write.folder}"
                )
                == 0
            ):
                self._files.remove(path)
            return not is_empty

        for staging_dir in batches_by_dir:
            self._files.make_folder(f"{self.root}/{staging_dir}/{staging_dir}.owner")
        actions = [
            partial(stage_write, staging_dir, write)
            for staging_dir, batch in batches_by_dir.items()
            for write in batch
        ]
        has_rows = iter(run_concurrently(self.spark, actions))
        return {
            staging_dir: [write for write in batch if next(has_rows)]
            for staging_dir, batch in batches_by_dir.items()
        }

    def _reveal(self, staging_dir: str, batch: Sequence[Write]) -> None:
        source = f"{self.root}/{staging_dir}"
        while True:
            self._by_others += self._catch_up()
            for write in batch:
                self._refuse_overlap(write, f"{source}/{write.folder}")
            target = self._next_batch()
            if (self.version + 1) % BATCHES_PER_INDEX == 0:
                self._write_index(f"{source}/{_PARTS_INDEX_FILE}")
            self._files.rename(source, target)
            if self._files.exists(f"{target}/{staging_dir}.owner"):
                break
            # A concurrent writer claimed this batch number first, so the rename moved the staging directory
            # inside that batch, where it is still hidden. Move it back and retry.
            self._files.rename(f"{target}/{staging_dir}", source)
        self._record([write.folder for write in batch])

    def _refuse_overlap(self, write: Write, staged_path: str) -> None:
        if write.stands_for:
            if any(
                map(
                    Part.at(f"{self._next_batch()}/{write.folder}").straddles,
                    self._parts,
                )
            ):
                raise WriteConflict(
                    f"another writer has merged some of the same parts of {write.table}"
                )
            return
        tables_to_check = (write.table, *write.rival_tables)
        concurrent_parts = [
            part
            for part in self._by_others
            if part.table in tables_to_check and not part.merged
        ]
        if not concurrent_parts:
            return
        if write.full or any(part.full for part in concurrent_parts):
            raise WriteConflict(f"{write.table} was changed by another writer")
        if write.exclusive:
            key_schema = (
                StructType([write.schema[name] for name in write.exclusive])
                .toNullable()
                .toDDL()
            )
            concurrent_keys = read_folders(
                self.spark, [part.path for part in concurrent_parts], key_schema
            ).distinct()
            if (
                not read_folders(self.spark, [staged_path], key_schema)
                .distinct()
                .intersect(concurrent_keys)
                .isEmpty()
            ):
                raise WriteConflict(
                    f"another writer added {write.table} with the same {', '.join(write.exclusive)}"
                )

    def _write_index(self, path: str) -> None:
        self._files.remove(path)
        self._files.write(
            path,
            json.dumps(
                [part.path.removeprefix(self.root) for part in self._parts]
            ).encode(),
        )

    def _skip_to_last_index(self) -> None:
        def is_missing(index: int) -> bool:
            return not self._files.exists(
                f"{self._batch(index * BATCHES_PER_INDEX)}/{_PARTS_INDEX_FILE}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if (
            last_index := bisect_left(range(upper_bound), True, lo=1, key=is_missing)
            - 1
        ):
            self.version = last_index * BATCHES_PER_INDEX - 1
            relative_paths = json.loads(
                self._files.read(f"{self._next_batch()}/{_PARTS_INDEX_FILE}")
            )
            self._parts = [Part.at(self.root + path) for path in relative_paths]

    def _catch_up(self) -> list[Part]:
        new_parts = []
        while names := self._files.children(self._next_batch()):
            new_parts += self._record(
                [name for name in names if not name.startswith(("_", "."))]
            )
        return new_parts

    def _record(self, folders: list[str]) -> list[Part]:
        new_parts = [Part.at(f"{self._next_batch()}/{folder}") for folder in folders]
        for new_part in new_parts:
            self._parts = [part for part in self._parts if not new_part.covers(part)]
            if not any(part.covers(new_part) for part in self._parts):
                self._parts.append(new_part)
        self.version += 1
        return new_parts

    def _next_batch(self) -> str:
        return self._batch(self.version + 1)

    def _batch(self, batch_number: int) -> str:
        return f"{self.root}/batch-{batch_number:06d}"
