"""Physical table layouts that let selective key lookups read only a few Parquet pages.

Each file is sorted by the table's keys and uses small pages for page-index data skipping. Bloom filters cover the keys
that the sort order does not. A part larger than one bucket is partitioned by a prefix of its key hash. The prefix
length grows with the part, so bucket size stays roughly constant regardless of store size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.functions.digests import pack_hex_columns, unpack_hex_columns
from tideline.operators.joins import split_possible_duplicates
from tideline.operators.ordered import last_per_key
from tideline.sources import output
from tideline.sources.filesystem import FileSystem
from tideline.sources.output import Part, Write
from tideline.sources.schemas import SCHEMAS
from tideline.sources.staging import temporary_path

BUCKET_BYTES = 64 * 2**20

# Maximum number of lookup keys pushed down to Parquet. Larger lookups rely on bucket pruning alone.
MAX_PUSHDOWN_KEYS = 200

# Estimated size of a narrow row (a few names, numbers and digests), used to derive data size from a row count.
_ROW_BYTES = 128
_MAX_BUCKET_BITS = 16
_BITS_FILE = "_bucket_bits"
# Parquet skips pages per value for IN lists up to this length, but uses only the min and max of longer lists.
_VALUES_PER_LIST = 10
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size": 64 * 2**10,
    "parquet.page.row.count.limit": 1000,
    "parquet.dictionary.page.size": 16 * 2**10,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2**19,
}
_BLOOM_OPTIONS = {
    "parquet.bloom.filter.enabled": True,
    "parquet.bloom.filter.candidates.number": 9,
}


@dataclass(frozen=True)
class Layout:
    """A table layout in which rows are sorted by `order` and bucketed by its first `bucket_columns` columns.

    Rows with the same sort key are either duplicates or versions, of which the highest by `newest_by` is current.
    Columns in `digests` are mostly hex strings: they are shuffled as binary and written with a codec suited to hex.
    """

    order: tuple[str, ...]
    bucket_columns: int = 1
    bloom_filters: tuple[str, ...] = ()
    newest_by: str | None = None
    digests: tuple[str, ...] = ()

    @property
    def bucket_keys(self) -> tuple[str, ...]:
        return self.order[: self.bucket_columns]

    @property
    def options(self) -> dict[str, object]:
        per_column = {
            f"{name}#{key}": value
            for key in self.bloom_filters
            for name, value in _BLOOM_OPTIONS.items()
        }
        return {
            **_PARQUET_OPTIONS,
            **per_column,
            **({"compression": "zstd"} if self.digests else {}),
        }

    def current(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Deduplicate rows, keeping the latest version per key if `newest_by` is set."""
        return (
            last_per_key(rows, [*extra_keys, *self.order], [self.newest_by])
            if self.newest_by
            else rows.distinct()
        )

    def current_in_place(self, stored: DataFrame) -> DataFrame:
        """Apply `current` to stored rows with mostly unique keys, shuffling only the possible duplicates."""
        unique_rows, possible_duplicates = split_possible_duplicates(stored, self.order)
        partitioned = pack_hex_columns(
            possible_duplicates, self.digests
        ).repartitionByRange(*self.order)
        return unique_rows.unionByName(
            unpack_hex_columns(self.current(partitioned), self.digests)
        )

    def arrange(
        self, rows: DataFrame, size: int, path: str, only_current: bool = False
    ) -> None:
        """Write `rows` in sorted buckets, given their estimated `size` in bytes.

        Range partitioning balances the tasks, so the bucket of a skewed key is split into non-overlapping files.
        """
        num_partitions = max(1, -(-size // BUCKET_BYTES))
        bits = min((num_partitions - 1).bit_length(), _MAX_BUCKET_BITS)
        rows = rows.withColumn("bucket", _bucket(self.bucket_keys, bits))
        sort_keys = ["bucket", *self.order]
        if bits:
            partitioned = unpack_hex_columns(
                pack_hex_columns(rows, self.digests).repartitionByRange(
                    num_partitions, *sort_keys
                ),
                self.digests,
            )
        else:
            partitioned = rows.coalesce(1)
        if only_current:
            partitioned = self.current(partitioned, "bucket").select(*rows.columns)
        partitioned.sortWithinPartitions(*sort_keys).write.options(
            **self.options
        ).partitionBy("bucket").parquet(path)
        if bits:
            FileSystem(rows.sparkSession, path).write(
                f"{path}/{_BITS_FILE}", str(bits).encode()
            )


_HISTORY_LAYOUT = Layout(("repo", "branch", "seq"), bloom_filters=("commit_id",))
_HEADS_LAYOUT = Layout(("repo", "branch", "era"), newest_by="seq")

LAYOUTS = {
    "repos": Layout(("repo",)),
    "repo_tags": Layout(("repo", "tag")),
    "commits": _HISTORY_LAYOUT,
    "detached_commits": _HISTORY_LAYOUT,
    "branch_links": Layout(("repo", "branch")),
    "branch_removals": Layout(("repo", "branch")),
    "file_changes": Layout(
        ("repo", "path", "commit_id"), bloom_filters=("path", "commit_id")
    ),
    "blobs": Layout(("blob_sha",)),
    "request_outcomes": Layout(("request_id", "source")),
    "failed_polls": Layout(("poll_id",)),
    "branch_heads": _HEADS_LAYOUT,
    "live_paths": Layout(("repo", "path", "branch", "era"), 2, newest_by="seq"),
    "stored_hashes": Layout(("blob_sha",)),
    "indexed_heads": _HEADS_LAYOUT,
    "store_index": Layout(
        ("repo", "parent_path", "path", "branch", "era", "type", "from_seq"),
        2,
        newest_by="to_seq",
        digests=("commit_id", "blob_sha"),
    ),
    "record_history": Layout(
        ("dataset_id", "from_version", "record_key", "column_name")
    ),
}


def append(
    table: str,
    rows: DataFrame | Callable[[], DataFrame],
    exclusive: Sequence[str] = (),
    rival_tables: Sequence[str] = (),
) -> Write:
    """Build an `output.append` in the table's layout. Rows are shuffled into buckets only if they exceed one bucket.

    If planning `rows` requires lookups, pass a callable so that it runs concurrently with the other writes.
    """

    def save(path: str) -> int:
        layout = LAYOUTS[table]
        df = rows if isinstance(rows, DataFrame) else rows()
        row_count = output.append(
            table, df.sortWithinPartitions(*layout.order), options=layout.options
        ).save(path)
        fs = FileSystem(df.sparkSession, path)
        if (size := fs.size(path)) > BUCKET_BYTES:
            fs.rename(path, unbucketed_path := f"{path}-loose")
            layout.arrange(
                df.sparkSession.read.schema(df.schema).parquet(unbucketed_path),
                size,
                path,
            )
            fs.remove(unbucketed_path)
        return row_count

    return Write(table, save, False, _schema(table), exclusive, rival_tables)


def rewrite(table: str, rows: DataFrame, version: int) -> Write:
    """Build a write that replaces a table's data up to batch `version` with one part. Later batches are preserved."""

    def save(path: str) -> None:
        spark = rows.sparkSession
        rows.write.parquet(unbucketed_path := temporary_path(spark, "loose"))
        size = FileSystem(spark, unbucketed_path).size(unbucketed_path)
        LAYOUTS[table].arrange(
            spark.read.schema(rows.schema).parquet(unbucketed_path), size, path
        )

    return Write(table, save, False, _schema(table), stands_for=range(version + 1))


def write_from_staged(
    table: str,
    rows: DataFrame,
    version: int | None = None,
    rival_tables: Sequence[str] = (),
) -> Write:
    """Like `append` (or `rewrite`, given a `version`), with no temporary copy, for narrow rows cheap to reread."""

    def save(path: str) -> int | None:
        row_count = rows.count()
        LAYOUTS[table].arrange(rows, row_count * _ROW_BYTES, path)
        return row_count if version is None else None

    batches = None if version is None else range(version + 1)
    return Write(
        table,
        save,
        False,
        _schema(table),
        rival_tables=rival_tables,
        stands_for=batches,
    )


class KeyFilter:
    """Narrows table scans to a job's lookup keys using bucket pruning and predicate pushdown."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._buckets: dict[tuple[str, ...], list[int]] = {}

    def folders(self, spark: SparkSession, part: Part) -> list[str]:
        """Return the directories of a part that may contain the lookup keys. Pruned directories are never listed."""
        fs = FileSystem(spark, part.path)
        layout = LAYOUTS.get(part.table)
        has_bucket_keys = layout is not None and set(layout.bucket_keys) <= set(
            self._rows.columns
        )
        if not has_bucket_keys or not fs.exists(
            bits_file := f"{part.path}/{_BITS_FILE}"
        ):
            return [part.path]
        if layout.bucket_keys not in self._buckets:
            hash_prefixes = self._rows.select(
                _bucket(layout.bucket_keys, _MAX_BUCKET_BITS)
            ).distinct()
            self._buckets[layout.bucket_keys] = [
                row[0] for row in hash_prefixes.collect()
            ]
        bits = int(fs.read(bits_file))
        buckets = {
            bucket >> _MAX_BUCKET_BITS - bits
            for bucket in self._buckets[layout.bucket_keys]
        }
        if 2 * len(buckets) > 2**bits:
            return [part.path]
        return list(
            filter(
                fs.exists,
                (f"{part.path}/bucket={bucket}" for bucket in sorted(buckets)),
            )
        )

    def filter(self, table: DataFrame) -> DataFrame:
        """Filter `table` on each column it shares with the lookup keys, if there are few enough keys to push down."""
        common_columns = [name for name in self._rows.columns if name in table.columns]
        for name in common_columns if common_columns and self._few is not None else ():
            values = sorted({row[name] for row in self._few} - {None})
            chunks = (
                values[i : i + _VALUES_PER_LIST]
                for i in range(0, len(values), _VALUES_PER_LIST)
            )
            table = table.where(
                reduce(or_, map(F.col(name).isin, chunks), F.lit(False))
            )
        return table

    @cached_property
    def _few(self) -> list[Row] | None:
        key_rows = self._rows.take(MAX_PUSHDOWN_KEYS + 1)
        return key_rows if len(key_rows) <= MAX_PUSHDOWN_KEYS else None


@cache
def _schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def _bucket(keys: Sequence[str], bits: int) -> Column:
    return F.expr(
        f"int(shiftrightunsigned(xxhash64({', '.join(keys)}), {64 - _MAX_BUCKET_BITS})) >> {_MAX_BUCKET_BITS - bits}"
    )
