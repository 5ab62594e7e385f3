"""Skew-resistant joins and prefilters for large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import union_by_name
from tideline.operators.skew import HotKeys
from tideline.sources.staging import stage, stage_with_count

# Maximum number of 64-bit words in a key bitmap, regardless of key count: about 80 MB on an executor.
BITMAP_WORDS = 2**21

# Range join bin sizes, as powers of two. Each range uses the smallest size that is at least its length.
_BLOCK_BITS = (6, 12, 18, 24, 30, 63)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark skips skew optimization when a join shares its shuffle with an aggregate or another join on the same keys.
    Adding a hash of the keys as a join key forces a dedicated shuffle without changing the result. Key columns must
    have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    joined = left.withColumn("_key", key_hash).join(
        right.withColumn("_key", key_hash), ["_key", *keys], how
    )
    return joined.drop("_key")


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `rows` to `table`. Unmatched rows get nulls in the added columns."""
    return skew_join(rows, table, keys, "left")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `other`."""
    return skew_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `other`."""
    return skew_join(rows, other.select(*keys).distinct(), keys, "left_anti")


def bloom_prefilter(
    table: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table at scan time to the rows that may match `other`, ahead of the actual join.

    The keys are broadcast as a fixed-size Bloom filter. The false positive rate is about 1% at ten million distinct
    keys and a third at fifty million, with no false negatives. `other` is read again, so stage it first. A table small
    enough for Spark to broadcast does not benefit from the filter and is returned unchanged.
    """
    return (
        table
        if _is_small(table)
        else _probe_bloom_filter(table, other, keys, "left_semi")
    )


def prefilter_and_stage(
    table: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `bloom_prefilter`, but stage the filtered rows so that downstream steps share one scan of a large table."""
    return (
        table
        if _is_small(table)
        else stage(_probe_bloom_filter(table, other, keys, "left_semi"))
    )


def with_places(scan: DataFrame) -> DataFrame:
    """Add each row's position (file path hash and row index) to a Parquet scan, for `prefilter_wide_rows`."""
    return scan.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )


def prefilter_wide_rows(
    table: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `bloom_prefilter`, but exact at any key count, for rows too wide to tolerate false positives.

    `table` needs the position columns from `with_places`. A join on just the keys finds the positions of matching
    rows, which are broadcast as an exact bitmap. If the bitmap would exceed `BITMAP_WORDS`, the files are read in
    batches, with each file in exactly one batch.
    """
    if _is_small(table):
        return table.drop("_file", "_row")
    mask = "shiftleft(1L, int(_row & 63))"
    matches = semi_join(
        bloom_prefilter(table.select(*keys, "_file", "_row"), other, keys), other, keys
    )
    words = matches.groupBy(F.expr("_file AS _in"), F.expr("_row >> 6 AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    words, word_count = stage_with_count(words, F.lit(True))
    num_batches = 1 + word_count // BITMAP_WORDS

    def filter_batch(batch: int) -> DataFrame:
        bitmap = F.broadcast(words.where(F.pmod("_in", num_batches) == batch))
        is_set = F.expr(f"_file = _in AND _row >> 6 = _word AND _bits & {mask} != 0")
        return (
            table.where(F.pmod("_file", num_batches) == batch)
            .join(bitmap, is_set, "left_semi")
            .drop("_file", "_row")
        )

    return (
        filter_batch(0)
        if num_batches == 1
        else union_by_name(*(stage(filter_batch(i)) for i in range(num_batches)))
    )


def anti_join_wide_rows(
    table: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join wide rows when few of them match. `table` is read twice, and only likely matches are shuffled."""
    false_positives = anti_join(
        _probe_bloom_filter(table, other, keys, "left_semi"), other, keys
    )
    return _probe_bloom_filter(table, other, keys, "left_anti").unionByName(
        false_positives
    )


def split_possible_duplicates(
    table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows with known unique keys from possible duplicates. Only hashes are shuffled, so `table` is reread."""
    hashed = table.withColumn("_hash", F.xxhash64(*keys))
    repeated = stage(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    unique, candidates = (
        _probe_bloom_filter(hashed, repeated, ["_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique.drop("_hash"), candidates.drop("_hash")


def _is_small(table: DataFrame) -> bool:
    broadcast_threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        <= broadcast_threshold
    )


def _probe_bloom_filter(
    table: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {BITMAP_WORDS}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bitmap = other.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return table.join(
        F.broadcast(bitmap),
        F.expr(f"{word_index} = _word AND (~_bits & ({mask})) = 0"),
        how,
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], busy: HotKeys | None
) -> DataFrame:
    """Like `lookup`, but salt the hot keys of `rows`, given in `busy`. Use when matches are numerous or large.

    AQE detects skew from join input sizes, so it misses a hot key whose narrow rows each expand to a whole file or
    listing. Salting distributes those rows across tasks and replicates only their matches to each task.
    """
    if busy is None:
        return lookup(rows, table, keys)
    num_salts = F.when(busy.condition, busy.tasks).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted, replicated, [*keys, "_salt"]).drop("_salt")


def range_join(ranges: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join points to ranges where `seq <= at_seq < next_seq`. A null `next_seq` means the range is open-ended.

    Joining on the keys alone would compare every point in a long history with every range in it. Instead, each range
    is assigned to the one or two bins it overlaps, using a bin size close to its length, and each point probes only
    its own bin at each size.
    """
    length = F.try_subtract("next_seq", "seq")
    bin_bits = F.coalesce(
        *(F.when(length <= 2**bits, bits) for bits in _BLOCK_BITS[:-1]),
        F.lit(_BLOCK_BITS[-1]),
    )
    binned_ranges = ranges.withColumn("_bits", bin_bits).withColumn(
        "_block",
        F.expr(
            "explode(sequence(shiftright(seq, _bits), shiftright(coalesce(next_seq - 1, 0), _bits)))"
        ),
    )
    binned_points = points.withColumn(
        "_bits", F.explode(F.lit(list(_BLOCK_BITS)))
    ).withColumn("_block", F.expr("shiftright(at_seq, _bits)"))
    return (
        skew_join(binned_ranges, binned_points, [*keys, "_bits", "_block"])
        .where("seq <= at_seq AND (next_seq IS NULL OR at_seq < next_seq)")
        .drop("_bits", "_block")
    )
