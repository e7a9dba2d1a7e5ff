"""Tokenization and token counting with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallygrid.llm.arrays import concat_text_bytes, slices

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that byte-level BPE applies before merging bytes. Whitespace runs are
# matched 65,536 characters at a time, since a million would overflow the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 4 << 20
_TOKEN_LIST_TYPE = pa.list_(pa.int32())

# No word can contain this separator, since `_find_word_starts` always splits it.
_WORD_END = "~ "


def read_ranks(vocab_path: str | None = None) -> dict[bytes, int]:
    """Read a `.tiktoken` rank file, by default `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    entries = map(bytes.split, path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def token_count(text: Column | str, vocab_path: str | None = None) -> Column:
    """Count all tokens in `text`, or 0 for null. Executors don't need the vocabulary file."""
    ranks = read_ranks(vocab_path)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            ids.value_lengths().cast(pa.int64())
            for ids in _encode_batches(batches, ranks)
        )

    return arrow_udf(count, "long")(make_valid_utf8(text))


def token_ids(
    text: Column | str, vocab_path: str | None = None, suffix_ids: Sequence[int] = ()
) -> Column:
    """Encode all of `text` as token ids and append `suffix_ids`. Null text is treated as empty.

    Executors don't need the vocabulary file.
    """
    ranks = read_ranks(vocab_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, ranks, suffix_ids)
        # The Python worker outlives the task and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()

    return arrow_udf(encode, "array<int>")(make_valid_utf8(text))


def token_ids_with_eot(text: Column | str, vocab_path: str | None = None) -> Column:
    """Return `token_ids` followed by the end-of-text token (the highest vocabulary id plus one)."""
    return token_ids(text, vocab_path, [max(read_ranks(vocab_path).values()) + 1])


class _WordEncoder:
    """Encodes words in batches and caches the first few megabytes of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self._word_end = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_END: self._word_end},
        )
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], _TOKEN_LIST_TYPE)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `words`."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_cache_miss = indices < 0
        new_words = words.filter(is_cache_miss)
        indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        tokens = pa.concat_arrays([self._tokens, self._encode(new_words)])
        if self._words.nbytes + new_words.nbytes <= _CACHE_BYTES:
            self._words, self._tokens = (
                pa.concat_arrays([self._words, new_words]),
                tokens,
            )
        return tokens.take(indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        text = _WORD_END.join([*words.to_numpy(zero_copy_only=False), ""])
        tokens = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        is_separator = tokens == self._word_end
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens[~is_separator])


def _encode_batches(
    batches: Iterator[pa.Array], ranks: dict[bytes, int], suffix_ids: Sequence[int] = ()
) -> Iterator[pa.Array]:
    """Yield the token ids of each text, encoding a few megabytes of texts at a time."""
    encoder = _WordEncoder(ranks)
    for texts in batches:
        yield from (
            _encode_texts(texts[row_slice], encoder, suffix_ids)
            for row_slice in slices(texts, _SLICE_BYTES)
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the offsets where UTF-8 bytes can be split without changing `SPLIT_PATTERN`'s matches.

    These are before a space or line feed that follows non-whitespace, after such a line feed if
    non-whitespace also follows it, and between a lowercase ASCII letter and punctuation such as a
    comma.
    """
    # Conservatively treat any byte that could be part of non-ASCII whitespace as whitespace.
    starts_non_space = (
        (data > ord(" ")) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    )
    ends_non_space = (data > ord(" ")) & (data < 0x80)
    ends_non_space[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_line_feed = data == ord("\n")
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data > ord(" ")) & (data < ord("0"))

    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = ends_non_space[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    is_word_start[1:-1] |= is_word_start[:-2] & is_line_feed[:-1] & starts_non_space[1:]
    is_word_start[1:-1] |= is_lowercase[:-1] & is_punctuation[1:]
    return is_word_start


def _encode_texts(
    texts: pa.Array, encoder: _WordEncoder, suffix_ids: Sequence[int]
) -> pa.Array:
    """Tokenize `texts`, encoding each distinct word only once since no token spans two words."""
    data, offsets = concat_text_bytes(texts)
    boundaries = _find_word_starts(data)
    boundaries[offsets] = boundaries[offsets[1:] - 1] = True
    boundaries = np.flatnonzero(boundaries).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    token_lookup = pa.concat_arrays(
        [encoder(words.dictionary), pa.array([suffix_ids], _TOKEN_LIST_TYPE)]
    )

    # Replace the line feed that separates each text from the next with `suffix_ids`.
    text_starts = np.searchsorted(boundaries, offsets)
    indices = words.indices.to_numpy().copy()
    indices[text_starts[1:] - 1] = len(token_lookup) - 1
    word_tokens = token_lookup.take(indices)
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(text_starts), word_tokens.values
    )
