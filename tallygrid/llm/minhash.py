"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), using the prune-only variant that verifies the remaining pairs exactly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.arrays import (
    SpanHashes,
    concat_text_bytes,
    mix64,
    concat_ranges,
    find_true_runs,
)

N_HASHES = 160
HASHES_PER_STEP = 32

_VALUE_LEVELS = 256
_IS_WORD_BYTE = bytes(not bytes([code]).isspace() and code != 0 for code in range(256))


def shingles(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes in text order, and the offsets delimiting each text's hashes.

    Words are lower-cased and split on ASCII whitespace or NUL. A text with at least one word but
    fewer than `n_words` produces a single shingle.
    """
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    starts, ends = find_true_runs(
        np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    )
    word_hashes = SpanHashes(data).of(starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    widths = np.minimum(np.diff(word_offsets), n_words)
    counts = np.where(widths > 0, np.diff(word_offsets) - widths + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    hashes = SpanHashes(word_hashes).of(starts, starts + np.repeat(widths, counts))
    return hashes, np.concatenate([[0], np.cumsum(counts)])


def compute_minhashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return `N_HASHES` bit-mixed MinHash values per non-empty set, given the sets' `starts`."""
    values = (hashes >> 32).astype(np.uint32)
    multipliers = mix64(np.arange(1, N_HASHES + 1)).astype(np.uint32) | 1
    return mix64(
        np.stack([np.minimum.reduceat(values * m, starts) for m in multipliers], axis=1)
    )


def choose_band_width(threshold: float, tolerance: float) -> int:
    """Return the widest LSH band whose false negative rate at `threshold` is within `tolerance`."""
    widths = range(1, HASHES_PER_STEP + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (N_HASHES // w) <= tolerance),
        default=1,
    )


def compute_band_keys(minhashes: np.ndarray, width: int) -> np.ndarray:
    """Return an LSH bucket key for each band of `width` values in each row."""
    n_bands = N_HASHES // width
    positional_hashes = mix64(minhashes + np.arange(N_HASHES, dtype=np.uint64))[
        :, : n_bands * width
    ]
    return (
        positional_hashes.reshape(len(minhashes), n_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


class BayesianPruner:
    """Prunes candidate pairs whose Jaccard similarity is almost certainly below `threshold`.

    A signature stores one byte per MinHash value, so for two sets with similarity s, each value
    matches with probability s + (1 - s) / 256. Under a uniform prior on s, the posterior
    probability of s >= `threshold` depends only on the number of matches so far. The minimum match
    count that keeps this probability at or above `tolerance` is therefore precomputed per step.
    """

    def __init__(self, threshold: float, tolerance: float):
        similarity = np.linspace(0, 1, 4001)
        match_prob = similarity + (1 - similarity) / _VALUE_LEVELS
        self.least_agreements = {}
        for n_compared in range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP):
            n_matches = np.arange(n_compared + 1)[:, None]
            likelihood = match_prob**n_matches * (1 - match_prob) ** (
                n_compared - n_matches
            )
            posterior = likelihood[:, similarity >= threshold].sum(
                axis=1
            ) / likelihood.sum(axis=1)
            self.least_agreements[n_compared] = int(np.argmax(posterior >= tolerance))

    def survivors(
        self, signatures: np.ndarray, candidates: np.ndarray, query: np.ndarray
    ) -> np.ndarray:
        """Return the row indices in `candidates` that may be similar to `query`.

        `query` is either a single signature or one signature per candidate.
        """
        n_matches = np.zeros(len(candidates), np.int64)
        for n_compared, min_matches in self.least_agreements.items():
            step = slice(n_compared - HASHES_PER_STEP, n_compared)
            n_matches += (signatures[candidates, step] == query[..., step]).sum(axis=1)
            keep_mask = n_matches >= min_matches
            candidates = candidates[keep_mask]
            n_matches = n_matches[keep_mask]
            query = query[keep_mask] if query.ndim > 1 else query
            if not len(candidates):
                break
        return candidates
