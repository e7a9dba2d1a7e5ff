"""Vectorised building blocks for the work inside one task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
ROW_BYTES = 64

_HASH_BASE = 0x9E3779B97F4A7C15


def slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Runs of whole texts of about `max_bytes`, so that working memory doesn't follow a batch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    return iter_equal_runs((np.cumsum(sizes) - sizes) // max_bytes)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """The stretches over which `values` doesn't change."""
    cuts = [*find_run_starts(values).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(cuts))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The first index and every index whose value differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the stretches where `mask` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, one after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as ordered spans that neither overlap nor touch."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line feed, and where each one begins.

    Null counts as empty. A last offset marks the end of the whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ended = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(ended) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def build_struct_lists(
    owners: np.ndarray, n_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Lists of structs, given each struct's fields and, in ascending order, its list."""
    offsets = np.searchsorted(owners, np.arange(n_lists + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values: the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ (values >> 31)


class SpanHashes:
    """64-bit polynomial hashes of any spans of a symbol array, in constant time for each."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers[:-1] * symbols, out=self._sums[1:])
        self._aligners = powers[::-1] * np.uint64(
            pow(_HASH_BASE, -len(symbols), 1 << 64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A well-scrambled hash for each half-open span."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._aligners[starts])

    def sliding(self, width: int) -> np.ndarray:
        """A hash for every span of `width` symbols. Only the high bits are well scrambled."""
        return (self._sums[width:] - self._sums[:-width]) * self._aligners[:-width]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each `left` and `right` member. `roots` holds every set's least member."""
    while True:
        left, right = roots[left], roots[right]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above
