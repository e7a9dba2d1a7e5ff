"""Multi-pattern search over words.

Based on Wu and Manber, "A fast algorithm for multi-pattern searching" (1994), with words as the
alphabet. A shift table over blocks of words skips positions where no pattern can end. Where the
shift is zero, the hash of the last block selects a bucket of patterns, the first block narrows
it, and the remaining candidates are verified by comparing their words.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tallygrid.llm.arrays import (
    SpanHashes,
    concat_text_bytes,
    concat_ranges,
    slices,
    find_true_runs,
)

_SPACE = ord(" ")
_LANE_WORDS = 128

# Maps A-Z to a-z, and every non-alphanumeric ASCII byte to a space.
_CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()

WordHashes = Callable[[np.ndarray], np.ndarray]


class TokenizedTexts:
    """The case-folded words of a batch of texts, indexed consecutively across the batch.

    `first` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = concat_text_bytes(texts)
        self._folded = data.tobytes().translate(_CASE_FOLD_TABLE)
        data = np.frombuffer(self._folded, np.uint8)
        self._starts, self._ends = find_true_runs(data != _SPACE)
        self._hashes = SpanHashes(data)
        self.first = np.searchsorted(self._starts, offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def phrase(self, start: int, length: int) -> bytes:
        """Return `length` words starting at index `start`, joined by single spaces."""
        return b" ".join(
            self._folded[self._starts[start] : self._ends[start + length - 1]].split()
        )

    def hashes(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the hashes of the words at `word_indices`."""
        return self._hashes.of(self._starts[word_indices], self._ends[word_indices])


class PhraseSearch:
    """Searches for every n-gram of `window` words in `items`, or the whole item if it is shorter.

    The items are stored once, as text, and the tables index into it. Each pattern length has its
    own tables, so that short items don't reduce the shift distances of longer ones.
    """

    def __init__(self, items: pa.Array, window: int):
        texts = []
        hashes = [np.empty(0, np.uint64)]
        counts = [np.empty(0, np.int64)]
        for words in (TokenizedTexts(items[row_slice]) for row_slice in slices(items)):
            texts.append(words.phrase(0, len(words)) + b" " if len(words) else b"")
            hashes.append(words.hashes(np.arange(len(words))))
            counts.append(np.diff(words.first))
        self._text = b"".join(texts)
        hashes = np.concatenate(hashes)
        counts = np.concatenate(counts)
        self._offsets = find_true_runs(np.frombuffer(self._text, np.uint8) != _SPACE)[
            0
        ].astype(np.int32)
        self._first = np.cumsum(counts) - counts

        lengths = np.minimum(counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                self._first[lengths == length], counts[lengths == length] - length + 1
            )
            self._tables.append(_SearchTables(hashes.take, starts, length))

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset[int]]]:
        """Yield (text index, start word, exclusive end word, item indices) for each match.

        Overlapping matches are included.
        """
        match_cache: dict[bytes, frozenset[int]] = {}
        for tables in self._tables:
            for text_index, start, bucket in tables.candidates(words):
                phrase = words.phrase(start, tables.length) + b" "
                if phrase not in match_cache:
                    matches = [
                        pos
                        for pos in bucket
                        if self._text.startswith(phrase, self._offsets[pos])
                    ]
                    item_indices = np.searchsorted(self._first, matches, "right") - 1
                    match_cache[phrase] = frozenset(item_indices.tolist())
                if match_cache[phrase]:
                    start -= int(words.first[text_index])
                    yield text_index, start, start + tables.length, match_cache[phrase]


class _SearchTables:
    """The shift table and hash buckets for the patterns of `length` words at `starts`."""

    def __init__(self, hash_words: WordHashes, starts: np.ndarray, length: int):
        self.length = length
        self._block = 1 if length < 4 else 2
        self._last = length - self._block
        self._mask = (1 << (8 * len(starts) + 4096).bit_length()) - 1
        self._shifts = np.full(self._mask + 1, min(self._last + 1, 255), np.uint8)
        for offset in range(max(0, self._last - 255), self._last + 1):
            self._shifts[self._blocks(hash_words, starts + offset) & self._mask] = (
                self._last - offset
            )

        keys = self._bucket_keys(hash_words, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = starts[order].astype(np.int32)

    def candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, word index, bucket patterns) wherever a pattern may start."""
        starts = self._unskipped(words)
        keys = self._bucket_keys(words.hashes, starts)
        lows, highs = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        text_indices = np.searchsorted(words.first, starts, "right") - 1
        is_candidate = (lows < highs) & (
            starts + self.length <= words.first[text_indices + 1]
        )
        for text_index, start, low, high in (
            np.stack([text_indices, starts, lows, highs]).T[is_candidate].tolist()
        ):
            yield text_index, start, self._patterns[low:high]

    def _unskipped(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start positions where the shift is zero.

        The scan is vectorized, with one cursor per range of `_LANE_WORDS` words.
        """
        n_starts = len(words) - self.length + 1
        cursors = np.arange(0, n_starts, _LANE_WORDS)
        stops = np.minimum(cursors + _LANE_WORDS, n_starts)
        zero_shift_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._blocks(words.hashes, cursors + self._last) & self._mask
            ]
            zero_shift_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(zero_shift_starts)

    def _bucket_keys(self, hash_words: WordHashes, starts: np.ndarray) -> np.ndarray:
        """Pack the last block's hash into the high 32 bits and the first's into the low 32 bits."""
        return (
            self._blocks(hash_words, starts + self._last) << 32
            | self._blocks(hash_words, starts) >> 32
        )

    def _blocks(self, hash_words: WordHashes, starts: np.ndarray) -> np.ndarray:
        return sum(
            hash_words(starts + offset) * 31**offset for offset in range(self._block)
        )
