"""Convert conversations to token ids and loss masks for supervised fine-tuning.

Each turn is formatted as `<|im_start|>` role `<|im_sep|>` text `<|im_end|>`. Roles and texts are encoded separately,
and special tokens are inserted as reserved ids beyond the vocabulary, so input text can never produce one. Special
token strings within the text are also escaped, so that decoded transcripts are unambiguous.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.llm.batches import (
    from_utf8_buffers,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slices,
    text_or_empty,
    to_utf8_buffers,
)
from tideline.llm.tokenizer import ByteTokenizer, read_vocabulary

SPECIAL_TOKENS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

_DECODED_SCHEMA = "struct<transcript: string, turns: array<struct<role: string, text: string, loss_text: string>>>"
_DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long"""
_DIGESTS_PER_BATCH = 10_000


def escape(text: Column) -> Column:
    r"""Escape the special token prefix: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns_df: DataFrame,
    vocabulary_file: str | None = None,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = True,
    turns_per_row: int = 256,
) -> DataFrame:
    """Tokenise (`conv_id`, `turn`, `role`, `text`) rows into `conv_id`, `part`, `input_ids` and a boolean `loss_mask`.

    The mask covers the text of `trained_roles`, plus their end tokens if `train_on_end` is set. A conversation with
    turns numbered from 0 to below `turns_per_row` produces one row. Longer conversations are split across tasks;
    concatenate their rows in `part` order to reconstruct them.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicate rows are kept as repeated
    turns. Null roles and texts are treated as empty, text is never truncated, rows with a null `conv_id` form one
    conversation, and other columns are ignored. Empty input produces no rows.
    """
    vocabulary = read_vocabulary(vocabulary_file)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteTokenizer(vocabulary)
        encode = tokenizer.encoder()
        for batch in batches:
            byte_offsets = to_utf8_buffers(batch.flatten().field("text"))[1][
                lengths_to_offsets(batch.value_lengths().to_numpy())
            ]
            for row_slice in slices(byte_offsets):
                yield _encode_parts(
                    batch[row_slice],
                    encode,
                    tokenizer.size,
                    trained_roles,
                    train_on_end,
                )

    turn = F.col("turn").cast("long")
    turns_df = turns_df.select(
        "conv_id",
        turn,
        F.coalesce(
            F.call_function("div", turn, F.lit(turns_per_row)), F.lit(2**63 - 1)
        ).alias("block"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    position = (
        F.row_number().over(
            Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
        )
        - 1
    )
    turns_df = turns_df.withColumn("place", position).withColumn(
        "overflow", F.floor(F.col("place") / turns_per_row)
    )
    turn_struct = F.struct(
        "place",
        escape(F.col("role")).alias("role"),
        escape(F.col("text")).alias("text"),
    )
    parts_df = turns_df.groupBy("conv_id", "block", "overflow").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )

    tokens = map_batches(
        F.col("turns"),
        "struct<input_ids: array<int>, loss_mask: array<boolean>>",
        encode_batches,
    )
    parts_df = parts_df.select(
        "conv_id", F.struct("block", "overflow").alias("part"), tokens.alias("tokens")
    )
    return parts_df.select("conv_id", "part", "tokens.*")


def decode_conversations(
    formatted_df: DataFrame, vocabulary_file: str | None = None
) -> DataFrame:
    """Decode token ids and loss masks, adding the `transcript` (with special tokens) and the unescaped `turns`.

    Each turn contains `role`, `text` and `loss_text`, the portion of its text covered by the loss mask.
    """
    vocabulary = read_vocabulary(vocabulary_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = pa.array(
            [*ByteTokenizer(vocabulary).spellings, *map(str.encode, SPECIAL_TOKENS)],
            pa.large_binary(),
        )
        for batch in batches:
            for row_slice in slices(
                lengths_to_offsets(batch.field("input_ids").value_lengths().to_numpy()),
                2**19,
            ):
                yield _decode_parts(batch[row_slice], token_bytes)

    def unescape_turn(turn: Column) -> Column:
        return F.struct(
            *(
                unescape(turn[name]).alias(name)
                for name in ("role", "text", "loss_text")
            )
        )

    decoded_df = formatted_df.withColumn(
        "turns",
        map_batches(
            F.struct("input_ids", "loss_mask"), _DECODED_SCHEMA, decode_batches
        ),
    )
    decoded_df = decoded_df.withColumn("transcript", F.col("turns.transcript"))
    return decoded_df.withColumn("turns", F.transform("turns.turns", unescape_turn))


def transcript_digests(
    formatted_df: DataFrame, vocabulary_file: str | None = None
) -> DataFrame:
    """Compute one digest row per conversation from token ids and masks alone, for auditing against the source.

    `turns_sha256` covers each turn's role and text, both newline-terminated. `loss_sha256` and `loss_chars` cover the
    text selected by the loss mask. SHA-256 is sequential, so a conversation's decoded parts are streamed through a
    single task, one at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    parts_df = decode_conversations(formatted_df, vocabulary_file).select(
        F.col("conv_id").cast("long"),
        "part",
        F.array_join(lines, "").alias("lines"),
        F.array_join("turns.loss_text", "").alias("loss_text"),
        F.size("turns").alias("n_turns"),
        F.length("transcript").alias("formatted_chars"),
        F.size("input_ids").alias("n_tokens"),
    )
    schema = to_arrow_schema(StructType.fromDDL(_DIGESTS_SCHEMA))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, parts)
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sorted_df = (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    return sorted_df.mapInArrow(digest_batches, _DIGESTS_SCHEMA)


def _encode_parts(
    parts: pa.Array,
    encode: Callable,
    first_special_id: int,
    trained_roles: Sequence[str],
    train_on_end: bool,
) -> pa.Array:
    turns = parts.flatten()
    (role_ids, role_offsets), (text_ids, text_offsets) = encode(
        turns.field("role")
    ), encode(turns.field("text"))
    role_sizes = np.diff(role_offsets)
    text_sizes = np.diff(text_offsets)
    special_sizes = np.ones(len(turns), np.int64)
    starts = lengths_to_offsets(
        np.column_stack(
            [special_sizes, role_sizes, special_sizes, text_sizes, special_sizes]
        )
    )
    start_pos, role_pos, sep_pos, text_pos, end_pos = starts[:-1].reshape(-1, 5).T

    ids = np.empty(starts[-1], np.int32)
    ids[start_pos], ids[sep_pos], ids[end_pos] = range(
        first_special_id, first_special_id + len(SPECIAL_TOKENS)
    )
    (
        ids[concat_ranges(role_pos, role_sizes)],
        ids[concat_ranges(text_pos, text_sizes)],
    ) = (role_ids, text_ids)

    is_trained = pc.is_in(
        turns.field("role"), pa.array(trained_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_pos[is_trained]] += 1
    mask_deltas[end_pos[is_trained] + train_on_end] -= 1
    mask = np.cumsum(mask_deltas[:-1]) > 0

    offsets = starts[5 * lengths_to_offsets(parts.value_lengths().to_numpy())]
    return pa.StructArray.from_arrays(
        [to_list_array(ids, offsets), to_list_array(mask, offsets)],
        ["input_ids", "loss_mask"],
    )


def _decode_parts(parts: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = parts.field("input_ids").flatten().to_numpy()
    offsets = lengths_to_offsets(parts.field("input_ids").value_lengths().to_numpy())
    is_special = ids >= len(token_bytes) - len(SPECIAL_TOKENS)
    start_pos, sep_pos, end_pos = np.flatnonzero(is_special).reshape(-1, 3).T

    def decode(positions: np.ndarray, token_offsets: np.ndarray) -> pa.Array:
        data, byte_offsets = to_utf8_buffers(token_bytes.take(ids[positions]))
        return from_utf8_buffers(data, byte_offsets[token_offsets]).cast(pa.string())

    def decode_between(left: np.ndarray, right: np.ndarray) -> pa.Array:
        return decode(
            concat_ranges(left + 1, right - left - 1),
            lengths_to_offsets(right - left - 1),
        )

    loss_pos = np.flatnonzero(
        parts.field("loss_mask").flatten().to_numpy(zero_copy_only=False) & ~is_special
    )
    loss_texts = decode(
        loss_pos, np.searchsorted(loss_pos, np.append(start_pos, len(ids)))
    )
    fields = [
        decode_between(start_pos, sep_pos),
        decode_between(sep_pos, end_pos),
        loss_texts,
    ]
    turns = to_list_array(
        pa.StructArray.from_arrays(fields, ["role", "text", "loss_text"]),
        np.searchsorted(start_pos, offsets),
    )
    return pa.StructArray.from_arrays(
        [decode(np.arange(len(ids)), offsets), turns], ["transcript", "turns"]
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss_text"].encode())
        part["loss_chars"] = len(part["loss_text"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
