"""Finds maximal repeats using an enhanced suffix array.

Follows the bottom-up traversal of Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays" (2004): a single stack-based scan visits every longest common prefix (LCP)
interval without building the tree.
"""

from collections.abc import Iterator, Sequence


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix."""
    if one == other:
        return len(one)
    length = min(len(one), len(other))
    difference = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int]]:
    """Yield (lcp, start, end) for each internal node of the LCP interval tree, in post-order.

    Each interval is a maximal range of two or more strings that share a prefix of `lcp` bytes.
    """
    open_intervals = [(-1, 0)]
    for end, lcp in enumerate(
        [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1], 1
    ):
        start = end - 1
        while open_intervals[-1][0] > lcp:
            interval_lcp, start = open_intervals.pop()
            yield interval_lcp, start, end
        if open_intervals[-1][0] < lcp:
            open_intervals.append((lcp, start))


def find_maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_length: int
) -> Iterator[tuple[int, int, Sequence[int]]]:
    """Yield (left_len, right_len, indices) for each maximal repeat of at least `min_length` bytes.

    `suffixes` must be sorted, and `left_contexts` holds the bytes preceding each suffix, reversed.
    The repeat starts `left_len` bytes before each suffix in `indices` and ends `right_len` bytes
    into it.

    In a full suffix array, an interval whose suffixes are all preceded by the same byte is skipped,
    because the longer repeat has its own interval. A sparse array may lack that interval, so the
    matches are extended to the left until their preceding bytes differ.
    """
    for right_len, start, end in iter_lcp_intervals(suffixes):
        min_left_len = min_length - right_len
        candidates = [
            i for i in range(start, end) if len(left_contexts[i]) >= min_left_len
        ]
        candidates.sort(key=left_contexts.__getitem__)
        for left_len, lo, hi in iter_lcp_intervals(
            [left_contexts[i] for i in candidates]
        ):
            if left_len >= min_left_len:
                indices = candidates[lo:hi]
                if (
                    common_prefix(suffixes[min(indices)], suffixes[max(indices)])
                    == right_len
                ):
                    yield left_len, right_len, indices
