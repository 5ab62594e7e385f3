"""Utilities for processing Arrow batches of complete texts within Spark tasks, in size-limited slices."""

import ctypes
import string
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tideline.session import is_local
from tideline.sources.shipping import ship_package

SLICE_BYTES = 3 * 2**19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Memory budget for each worker process's word cache, enough for close to a million distinct words.
MEMO_BYTES = 32 * 2**20


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def wrap_arrow_task(
    spark: SparkSession, compute: Callable[[Iterator], Iterator]
) -> Callable[[Iterator], Iterator]:
    """Wrap an Arrow batch function to run on executors with low memory use and release memory when it finishes.

    Unless the session sets a batch size, this lowers Spark's 64 MB default, as each task holds several batch copies.
    """

    def run_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Share one allocator so that Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from compute(batches)
        release_memory()

    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 9 // 10)
    return run_task


def release_memory() -> None:
    """Release freed memory to the OS. Idle workers would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors to release heap allocated by earlier shuffles.

    Python workers share an executor's memory limit with its JVM, which does not release unused heap on its own.
    """
    if not is_local(spark):
        num_cores = spark.sparkContext.defaultParallelism
        spark.range(num_cores, numPartitions=num_cores).selectExpr(
            "reflect('java.lang.System', 'gc')"
        ).collect()


def map_batches(
    column: Column, result_type: str, compute: Callable[[Iterator], Iterator]
) -> Column:
    """Apply `compute` as an iterator Arrow UDF. Its total output length must equal its total input length."""
    # The UDF is deterministic. The flag only stops Catalyst from evaluating it again inside a filter.
    return F.arrow_udf(
        wrap_arrow_task(SparkSession.active(), compute), result_type
    ).asNondeterministic()(column)


def map_texts(
    text: Column | str,
    result_type: str,
    start: Callable[[], Callable],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to one value. `start` runs once per task and returns the function applied to each Arrow slice."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = start()
        for batch in batches:
            yield from (
                transform(batch[row_slice])
                for row_slice in slices(to_utf8_buffers(batch)[1], slice_bytes)
            )

    return map_batches(text_or_empty(text), result_type, compute)


def slices(offsets: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices of total size at most `max_size`. An oversized row gets its own slice, unsplit."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_utf8_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_string_list(values: pa.Array) -> list[str]:
    """Convert to a Python list. Equivalent to `to_pylist`, but several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`, starting at zero and ending at the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: `ids` index into `vocabulary`, and `offsets` delimit the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        ).without_blanks()

    def without_blanks(self) -> "Words":
        blanks = np.flatnonzero(
            (pc.binary_length(self.vocabulary).to_numpy() == 0)[self.ids]
        )
        return Words(
            self.vocabulary,
            np.delete(self.ids, blanks),
            self.offsets - np.searchsorted(blanks, self.offsets),
        )

    def folded(self) -> "Words":
        """Case-fold the words and strip non-alphanumeric characters. Some words may become empty."""
        lowered = pc.replace_substring(
            pc.utf8_lower(pc.ascii_trim(self.vocabulary, string.punctuation)), "ß", "ss"
        )
        needs_cleaning = pc.invert(pc.utf8_is_alnum(lowered))
        cleaned = pc.replace_substring_regex(
            lowered.filter(needs_cleaning), r"[^\pL\pN]+", ""
        )
        return Words(
            pc.replace_with_mask(lowered, needs_cleaning, cleaned),
            self.ids,
            self.offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = to_string_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.ids]


class WordCache:
    """Memoise a function over distinct words, computing only the cache misses.

    Results are reused by later tasks that run in the same process with the same `key`, so `key` must uniquely identify
    the function. When the cache is full, the newer half is evicted, since the older half holds the frequent words.
    """

    def __init__(
        self,
        key: Hashable,
        compute: Callable[[list[str]], Iterable],
        value_type: pa.DataType,
    ):
        self._compute = compute
        self._known = _get_cached_words(key, value_type)

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        words, values = self._known
        if words.nbytes + values.nbytes > MEMO_BYTES:
            words, values = words[: len(words) // 2], values[: len(words) // 2]
        vocabulary, cache_indices = vocabulary.cast(words.type), np.full(
            len(vocabulary) + 1, -1
        )
        cache_indices[
            pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
        ] = np.arange(len(words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(words) + np.arange(len(misses))

        new_words = vocabulary.take(misses)
        values = pa.concat_arrays(
            [values, pa.array(self._compute(to_string_list(new_words)), values.type)]
        )
        self._known[:] = pa.concat_arrays([words, new_words]), values
        return values.take(cache_indices[:-1])


@lru_cache(maxsize=1)
def _get_cached_words(key: Hashable, value_type: pa.DataType) -> list[pa.Array]:
    return [pa.array([], pa.large_string()), pa.array([], value_type)]
