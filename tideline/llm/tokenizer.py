"""Byte-level BPE tokenization with a public vocabulary, run once per distinct word instead of once per occurrence."""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tideline.llm.batches import (
    WordCache,
    from_utf8_buffers,
    lengths_to_offsets,
    to_utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

_WHITESPACE = " \t\n\v\f\r"
_IS_WHITESPACE = np.isin(np.arange(256), list(_WHITESPACE.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Every non-ASCII whitespace character has one of these as the second-to-last byte of its UTF-8 encoding.
_IS_PENULTIMATE_WHITESPACE_BYTE = np.isin(
    np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2]
)
_WORDS_PER_CALL = 200

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
UNICODE_TO_BYTE = {
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte): byte
    for byte in range(256)
}


def read_vocabulary(path: str | None = None) -> str:
    """Read and validate a `tokenizers` file, from TOKENIZER_DIR by default.

    Return its JSON content, so executors do not need access to the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    splitter = config["pre_tokenizer"] or {}
    splits_words = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or not splits_words
        or spans_words
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE vocabulary that encodes each word on its own"
        )
    return content


class ByteTokenizer:
    """Produces the same token ids as `tokenizers` with `add_special_tokens=False`. Create one instance per task."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.size = self.library.get_vocab_size()
        self.specials = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation).difference(*self.specials)
        self._may_start_word = _IS_WHITESPACE | np.isin(
            np.arange(256), list(map(ord, punctuation))
        )
        self._vocabulary = vocabulary

    @cached_property
    def spellings(self) -> list[bytes]:
        """The raw bytes of each token, indexed by token id."""
        to_latin1 = str.maketrans(UNICODE_TO_BYTE)
        return [
            (
                token.encode()
                if token in self.specials
                else token.translate(to_latin1).encode("latin-1")
            )
            for token in map(self.library.id_to_token, range(self.size))
        ]

    def encoder(self) -> Callable:
        """Return a function that encodes texts into flat token ids and per-text offsets."""
        return self.per_word(self._encode_words, TOKEN_TYPE)

    def per_word(
        self, compute: Callable[[list[str]], Iterable[bytes]], value_type: np.dtype
    ) -> Callable:
        """Generalize `encoder` to any per-word values that `compute` packs into bytes.

        Results are cached, so they must depend only on the word and the vocabulary.
        """
        cache = WordCache(
            (compute.__qualname__, self._vocabulary), compute, pa.large_binary()
        )

        def process_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = to_utf8_buffers(texts)
            splits = self._word_cuts(data, offsets)
            words = from_utf8_buffers(data, splits).dictionary_encode()
            values, ends = to_utf8_buffers(cache(words.dictionary).take(words.indices))
            return (
                values.view(value_type),
                ends[np.searchsorted(splits, offsets)] // value_type.itemsize,
            )

        return process_batch

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Split where whitespace follows non-whitespace, and where punctuation that appears in no special token follows
        an ASCII letter. No token spans such a split or depends on the text across it.
        """
        candidates = np.flatnonzero(self._may_start_word[data[2:]]) + 2
        prev_bytes = data[candidates - 1]
        after_nonspace = np.where(
            prev_bytes < 0x80,
            prev_bytes > 0x20,
            ~_IS_PENULTIMATE_WHITESPACE_BYTE[data[candidates - 2]],
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[
            candidates[
                _IS_LETTER[prev_bytes]
                | after_nonspace & _IS_WHITESPACE[data[candidates]]
            ]
        ] = is_split[offsets] = True
        return np.flatnonzero(is_split)

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.array([len(token_bytes) for token_bytes in self.spellings])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        batch_mask = [
            word[0] in _WHITESPACE and word[-1].isprintable() and word[-1] != " "
            for word in words
        ]
        batchable = list(compress(words, batch_mask))
        batches = (
            batchable[start : start + _WORDS_PER_CALL]
            for start in range(0, len(batchable), _WORDS_PER_CALL)
        )
        encoded = chain.from_iterable(map(self._encode_run, batches))
        return [
            next(encoded if is_batched else self._encode_run([word]))
            for word, is_batched in zip(words, batch_mask)
        ]

    def _encode_run(self, words: list[str]) -> Iterator[bytes]:
        """Encode the concatenated `words` in one call, then split the ids per word by byte length.

        The words must tokenize independently of each other when concatenated.
        """
        ids = np.array(
            self.library.encode("".join(words), add_special_tokens=False).ids,
            TOKEN_TYPE,
        )
        word_ends = lengths_to_offsets([len(word.encode()) for word in words])
        ends = (
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), word_ends)
            * TOKEN_TYPE.itemsize
        )
        packed = ids.tobytes()
        return (packed[start:end] for start, end in pairwise(ends.tolist()))
