"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). A histogram tracks open context windows by
fill level, and each document is placed to minimise the sum of squared counts. This keeps a range of gap sizes
available, so most windows are filled exactly. Each partition is packed as it is tokenised, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.llm.batches import wrap_arrow_task, slices, text_or_empty, to_utf8_buffers
from tideline.llm.tokenizer import TOKEN_TYPE, ByteTokenizer, read_vocabulary

SEQUENCES_SCHEMA = """sequence_id long, n_tokens long, tokens binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class Piece:
    """A slice of a document's token ids beginning at offset `start`. `doc_tokens` is the full document length."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, start: int, end: int | None = None) -> "Piece":
        return Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    vocabulary_file: str | None = None,
    max_open: int = 4096,
    max_gap: int = 32,
) -> DataFrame:
    """Return one row per sequence of up to `capacity` tokens, with `tokens` (little-endian 32-bit ids) and `pieces`.

    Each document is tokenised and terminated with `end_id`. Long documents fill whole windows first, and the remainder
    is packed like a short document. When a partition ends or `max_open` windows are open, gaps larger than `max_gap`
    are filled by splitting the emptiest windows. Set `max_gap` to `capacity` to split only oversized documents.

    Every token belongs to exactly one piece. A null or empty text produces only `end_id`. Duplicate rows are packed
    separately, a null `doc_id` is preserved, and other columns are ignored. Ties go to the fullest window. Partitions
    are packed in `doc_id` order, so task retries produce the same sequences and sequence ids. Empty input returns no
    rows.
    """
    vocabulary = read_vocabulary(vocabulary_file)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack(
            _tokenise_documents(batches, vocabulary, end_id),
            capacity,
            max_open,
            max_gap,
        )
        rows = map(
            _build_sequence_row, count(TaskContext.get().partitionId() << 32), windows
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(
        wrap_arrow_task(docs.sparkSession, pack_partition), SEQUENCES_SCHEMA
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its source document range, sequence offset and the CRC-32 of its packed tokens."""
    token_bytes = TOKEN_TYPE.itemsize

    def with_checksum(piece):
        ids = F.substring(
            "tokens",
            (piece.offset * token_bytes + 1).cast("int"),
            (piece.length * token_bytes).cast("int"),
        )
        return piece.withField("ids_crc32", F.crc32(ids))

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack(
    documents: Iterable[Piece], capacity: int, max_open: int, max_gap: int
) -> Iterator[list[Piece]]:
    """Pack documents in input order, yielding each window once it is full or flushed."""
    windows = _OpenWindows(capacity)
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            yield from windows.place(document.cut(start, start + capacity))
        if windows.levels.sum() >= max_open:
            yield from windows.drain(max_gap)
    yield from windows.drain(max_gap)


def choose_fill_level(level_counts: np.ndarray, piece_size: int) -> int:
    """Return the fill level where adding a piece minimises the sum of squared `level_counts`; 0 opens a new window.

    Empty and full windows are not counted, so the first and last entries of `level_counts` are always 0.
    """
    source_counts = level_counts[: len(level_counts) - piece_size]
    target_counts = level_counts[piece_size:]
    cost_delta = (1 - 2 * source_counts) + (1 + 2 * target_counts)
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


class _OpenWindows:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        window = []
        if level := choose_fill_level(self.levels, len(piece.ids)):
            window = self._at_level[level].pop()
            self.levels[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self.levels[level] += 1

    def drain(self, max_gap: int) -> Iterator[list[Piece]]:
        sorted_windows = [
            window
            for level in sorted(self._at_level, reverse=True)
            for window in self._at_level[level]
        ]
        self._at_level.clear()
        self.levels[:] = 0
        for window in sorted_windows:
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > max_gap and (source_window := sorted_windows[-1]) is not window:
                piece = source_window.pop()
                if len(piece.ids) > gap:
                    source_window.append(piece.cut(gap))
                elif not source_window:
                    sorted_windows.pop()
                window.append(piece.cut(0, gap))
                gap -= len(window[-1].ids)
            yield window


def _tokenise_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int
) -> Iterator[Piece]:
    encode = ByteTokenizer(vocabulary).encoder()
    end_token = np.array([end_id], TOKEN_TYPE)
    for batch in batches:
        for row_slice in slices(to_utf8_buffers(batch["text"])[1]):
            ids, offsets = encode(batch["text"][row_slice])
            for doc_id, token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(
                    doc_id,
                    len(token_ids) + 1,
                    0,
                    np.concatenate([token_ids, end_token]),
                )


def _build_sequence_row(sequence_id: int, window: list[Piece]) -> dict:
    pieces, offset = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    tokens = b"".join(piece.ids.tobytes() for piece in window)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "tokens": tokens,
        "pieces": pieces,
    }
