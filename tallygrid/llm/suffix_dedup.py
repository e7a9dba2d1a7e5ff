"""Exact substring deduplication with a distributed, sparse suffix array.

1. Every window of `min_length` bytes is assigned an anchor (a minimizer): its quarter-length
   substring with the smallest hash. The anchor depends only on the window, so equal windows have
   equal anchors. Consecutive windows that share an anchor form a segment.
2. Anchors are counted across the corpus. An anchor that occurs once cannot be part of a repeat.
3. The suffixes that start at the remaining anchors are truncated to their segments, shuffled by
   anchor and sorted. This gives the suffix array, in independent buckets.
4. A stack-based scan of each bucket's longest-common-prefix (LCP) intervals finds the maximal
   repeats and all their occurrences (`interval_tree`).

Hashes only assign suffixes to buckets; the scan compares bytes. The exception is an anchor with
more than `bucket_rows` occurrences. Its bucket is split into parts, and windows are matched across
the parts by 128-bit digests.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    least,
    make_valid_utf8,
    min_by,
    row_number,
    sqrt,
    struct,
)

from tallygrid.functions.frames import ROWS_BEFORE_CURRENT
from tallygrid.llm import arrays
from tallygrid.llm.interval_tree import find_maximal_repeats
from tallygrid.llm.shards import Columns, Shards, find_row_positions
from tallygrid.llm.tasks import map_groups, salted_join, with_group_totals
from tallygrid.sources.workspace import checkpoint, written

BUCKET_ROWS = 4096

_MAX_RANK = 2**63 - 1
_SUFFIX_ORDER = ["suffix", "left", "rank", "row", "at"]
_SUFFIX_COLUMN_TYPES = {
    "anchor": "long",
    "parts": "int",
    "suffix": "binary",
    "left": "binary",
    "rank": "long",
    "row": "long",
    "at": "int",
    "copies": "int",
}
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"

# (rank, row, at, copies): a suffix starts at byte offset `at`, and its segment occurs `copies`
# times consecutively, as in a long run of one character.
Occurrence = tuple[int, int, int, int]


def remove_repeats(
    docs: DataFrame, min_length: int = 100, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Earlier means in a smaller `doc_id`, or at a lower offset in the same text. Substrings may
    overlap but never span texts. Returns one row per row of `docs`: `doc_id`, `n_bytes`, the
    `removed` spans (`start`, `end` as UTF-8 byte offsets into the input), the `kept` bytes, and
    those bytes decoded as `text`, where a partially removed character becomes U+FFFD.

    Every row is a separate document: null ids sort last, and duplicate ids keep their input order.
    Null text is treated as empty. Other columns are ignored, and empty input gives empty output.
    """
    shards, suffixes_df = _build_suffix_buckets(docs, min_length, bucket_rows)
    output_schema = "row long, start int, end int, rank long, digest binary"
    spans_df = written(
        _scan(
            suffixes_df, partial(_find_duplicate_occurrences, min_length), output_schema
        )
    )
    digest_window = Window.partitionBy("digest").orderBy("rank", "row", "start")
    candidates_df = spans_df.filter("digest IS NOT NULL").withColumn(
        "nth", row_number().over(digest_window)
    )
    duplicates_df = spans_df.filter("digest IS NULL").unionByName(
        candidates_df.filter("nth > 1").drop("nth")
    )
    deduped_df = shards.revisit(
        duplicates_df.select("row", "start", "end"),
        _remove_spans,
        _RESULT_SCHEMA,
        "doc_id",
    )
    return deduped_df.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return one row per repeat occurrence: `group_id`, `length`, `n_occurrences`, `doc_id`, `start`.

    The scan finds repeats that are maximal within their segments. Overlapping repeats with the same
    occurrences are merged here, so a long repeat is one group. A group ends where its copies
    differ, or where a substring that also occurs elsewhere forms its own group. Nulls and duplicate
    ids are handled as in `remove_repeats`.
    """
    shards, suffixes_df = _build_suffix_buckets(docs, min_length, bucket_rows)
    output_schema = "group_id binary, length int, row long, start int"
    repeats_df = _scan(
        suffixes_df, partial(_find_all_occurrences, min_length), output_schema
    )
    repeats_df = checkpoint(
        with_group_totals(repeats_df, "group_id", "row", origin=F.min("start"))
    )
    fragments_df = repeats_df.groupBy("group_id", "origin", "length").agg(
        count("*").alias("n_occurrences"),
        expr("bit_xor(xxhash64(row, start - origin)) AS places"),
    )
    occurrences_df = repeats_df.select("group_id", "row", "start")
    groups_df = _merge_overlapping_repeats(fragments_df.filter("n_occurrences > 1"))
    return (
        salted_join(occurrences_df, groups_df, "group_id", "inner", ["row", "start"])
        .join(shards.rows.select("row", "doc_id"), "row")
        .select("group_id", "length", "n_occurrences", "doc_id", "start")
    )


def _merge_overlapping_repeats(fragments_df: DataFrame) -> DataFrame:
    """Merge overlapping fragments that occur in the same rows at the same relative offsets.

    The fragments in each window partition all lie within one text.
    """
    offset_window = Window.partitionBy("places").orderBy("origin", "length")
    end = col("origin") + col("length")
    after_gap = col("origin") > F.max(end).over(
        offset_window.rowsBetween(*ROWS_BEFORE_CURRENT)
    )
    return (
        fragments_df.withColumn("after_gap", after_gap)
        .withColumn("run", count_if("after_gap").over(offset_window))
        .groupBy("places", "run", "n_occurrences")
        .agg(
            min_by("group_id", struct("origin", "length")).alias("group_id"),
            (F.max(end) - F.min("origin")).alias("length"),
        )
    )


def _build_suffix_buckets(
    docs: DataFrame, min_length: int, bucket_rows: int
) -> tuple[Shards, DataFrame]:
    """Return the sharded corpus and the suffixes that start at its repeated anchors."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    shards = Shards.of(docs, col("text").cast("binary"))
    counts_df = shards.scan(
        partial(_count_anchors, min_length), "anchor long, shard long, n int"
    )
    # Counts are pre-aggregated per shard, which limits skew. Even an anchor that is in every text
    # has about one row per shard, against many thousands for the shard's other anchors.
    total_count = F.sum("n").over(Window.partitionBy("anchor"))
    repeated_df = counts_df.select("anchor", "shard", total_count.alias("n")).filter(
        "n > 1"
    )
    n_parts = ceil(least(col("n") / bucket_rows, sqrt("n")))
    anchors_df = repeated_df.select("shard", "anchor", n_parts.alias("parts"))
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUFFIX_COLUMN_TYPES.items()
    )
    return shards, shards.revisit(
        anchors_df, partial(_extract_suffixes, min_length), output_schema, "doc_id"
    )


def _scan(suffixes_df: DataFrame, process_bucket, output_schema: str) -> DataFrame:
    """Sort each bucket and apply `process_bucket` to it. Part 0 denotes an unsplit bucket."""
    part_id = expr("IF(parts = 1, 0, 1 + pmod(xxhash64(row), parts))")
    buckets_df = suffixes_df.withColumn("part", part_id).drop("parts")
    return map_groups(
        buckets_df, ["anchor", "part"], process_bucket, output_schema, _SUFFIX_ORDER
    )


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Split concatenated texts into segments.

    Returns five arrays: anchor hash, text index, start offset, anchor offset and end offset.
    """
    n_windows = np.maximum(np.diff(offsets) - min_length, 0)
    if not n_windows.any():
        return np.empty((5, 0), np.int64)
    anchor_width = max(1, min_length // 4)
    hashes = arrays.SpanHashes(data).sliding(anchor_width)
    # Pack the position into the low bits so each minimum carries its offset and ties break leftmost.
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = min_length - anchor_width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step

    stops = offsets[:-1] + n_windows
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[arrays.find_run_starts(minima)] = boundaries[offsets] = boundaries[
        stops
    ] = True
    boundaries = np.flatnonzero(boundaries)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_indices]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + min_length - 1
    anchor_offsets = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
    return np.stack(
        [
            hashes[anchor_offsets].view(np.int64),
            text_indices[in_bounds],
            starts,
            anchor_offsets,
            ends,
        ]
    )


def _count_anchors(min_length: int, docs: pa.RecordBatch) -> Iterator[Columns]:
    texts = docs["text"]
    hashes = [
        _compute_segments(*arrays.concat_text_bytes(texts[s]), min_length)[0]
        for s in arrays.slices(texts)
    ]
    anchors, counts = np.unique(np.concatenate(hashes), return_counts=True)
    yield {
        "anchor": anchors,
        "shard": np.full(len(anchors), docs["shard"][0].as_py()),
        "n": counts,
    }


def _extract_suffixes(
    min_length: int, docs: pa.Table, wanted: pa.Table
) -> Iterator[Columns]:
    part_counts = dict(
        zip(wanted["anchor"].to_numpy().tolist(), wanted["parts"].to_numpy().tolist())
    )
    for chunk in (docs[row_slice] for row_slice in arrays.slices(docs["text"])):
        data, offsets = arrays.concat_text_bytes(chunk["text"])
        raw, text_starts = data.tobytes(), offsets.tolist()
        ranks, row_ids = (
            chunk["doc_id"].fill_null(_MAX_RANK).to_pylist(),
            chunk["row"].to_pylist(),
        )
        segments = zip(*map(memoryview, _compute_segments(data, offsets, min_length)))
        repeated = (
            (
                (
                    anchor,
                    part_counts[anchor],
                    raw[offset:end],
                    raw[start:offset][::-1],
                    ranks[i],
                    row_ids[i],
                ),
                offset,
                i,
            )
            for anchor, i, start, offset, end in segments
            if anchor in part_counts
        )
        suffix_rows = []
        for segment, run in groupby(repeated, lambda occurrence: occurrence[0]):
            period = len(segment[2]) + len(segment[3]) - min_length + 1
            tandem_repeats = _group_tandem_repeats(
                (offset - text_starts[i] for _, offset, i in run), period
            )
            suffix_rows += [
                (*segment, offset, copies) for offset, copies in tandem_repeats
            ]
        if suffix_rows:
            yield dict(zip(_SUFFIX_COLUMN_TYPES, zip(*suffix_rows)))


def _group_tandem_repeats(starts: Iterator[int], period: int) -> list[list[int]]:
    """Run-length encode ascending starts that are `period` apart as [start, copies] pairs.

    The first start gets its own run, since that occurrence may be kept.
    """
    runs = []
    for start in starts:
        if len(runs) > 1 and start == runs[-1][0] + runs[-1][1] * period:
            runs[-1][1] += 1
        else:
            runs.append([start, 1])
    return runs


def _build_bucket_entries(
    bucket: list[tuple],
) -> tuple[list[bytes], list[bytes], list[list[Occurrence]]]:
    """Return a bucket's suffixes, left contexts and occurrences.

    Identical segments collapse into two entries: one for the first row and one for the rest.
    """
    suffixes, left_contexts, occurrences = [], [], []
    for row in bucket:
        if len(suffixes) > 1 and row[0] == suffixes[-2] and row[1] == left_contexts[-2]:
            occurrences[-1].append(row[2:])
        else:
            suffixes.append(row[0])
            left_contexts.append(row[1])
            occurrences.append([row[2:]])
    return suffixes, left_contexts, occurrences


def _find_duplicate_occurrences(
    min_length: int, key: tuple, bucket: list[tuple]
) -> Iterator[tuple]:
    """Yield the span of each segment that duplicates an earlier occurrence.

    For a split bucket, also yield the remaining windows with their digests, since these may still
    occur earlier in another part.
    """
    suffixes, left_contexts, occurrences = _build_bucket_entries(bucket)
    # Bit b represents the window that starts b bytes before the suffix.
    duplicate_masks = [0] * len(occurrences)
    for left_length, lcp_length, members in find_maximal_repeats(
        suffixes, left_contexts, min_length
    ):
        mask = (2 << left_length) - (1 << (min_length - lcp_length))
        earliest = min(members, key=occurrences.__getitem__)
        for member in members:
            if member != earliest:
                duplicate_masks[member] |= mask

    for suffix, left_context, entry_occurrences, mask in zip(
        suffixes, left_contexts, occurrences, duplicate_masks
    ):
        period = len(suffix) + len(left_context) - min_length + 1
        if mask:
            max_lookback = mask.bit_length() - 1
            min_lookback = (mask & -mask).bit_length() - 1
            for _, row_id, offset, copies in entry_occurrences:
                end = offset + (copies - 1) * period - min_lookback + min_length
                yield row_id, offset - max_lookback, end, None, None
        if key[1]:
            rank, row_id, offset, _ = entry_occurrences[0]
            for lookback, digest in _hash_windows(suffix, left_context, min_length):
                if not mask >> lookback & 1:
                    yield row_id, offset - lookback, offset - lookback + min_length, rank, digest


def _find_all_occurrences(
    min_length: int, key: tuple, bucket: list[tuple]
) -> Iterator[tuple]:
    suffixes, left_contexts, occurrences = _build_bucket_entries(bucket)
    if key[1]:
        repeats = [
            (lookback, min_length - lookback, [index])
            for index, (suffix, left_context) in enumerate(zip(suffixes, left_contexts))
            for lookback in range(min_length - len(suffix), len(left_context) + 1)
        ]
    else:
        repeats = find_maximal_repeats(suffixes, left_contexts, min_length)
    for left_length, lcp_length, members in repeats:
        repeat = (
            left_contexts[members[0]][:left_length][::-1]
            + suffixes[members[0]][:lcp_length]
        )
        group_id = xxhash.xxh3_128_digest(repeat)
        for member in members:
            period = len(suffixes[member]) + len(left_contexts[member]) - min_length + 1
            for _, row_id, offset, copies in occurrences[member]:
                for copy_index in range(copies):
                    yield group_id, len(
                        repeat
                    ), row_id, offset - left_length + copy_index * period


def _hash_windows(
    suffix: bytes, left_context: bytes, min_length: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (distance before the suffix in bytes, digest) for each window of a segment."""
    segment = left_context[::-1] + suffix
    for start in range(len(segment) - min_length + 1):
        yield len(left_context) - start, xxhash.xxh3_128_digest(
            segment[start : start + min_length]
        )


def _remove_spans(docs: pa.Table, later: pa.Table) -> Iterator[Columns]:
    texts = [text or b"" for text in docs["text"].to_pylist()]
    n_bytes = list(map(len, texts))
    # Pack the document index into the high bits to merge all documents' spans in a single call.
    doc_indices = find_row_positions(docs, later) << 32
    spans = arrays.merge_spans(
        doc_indices + later["start"].to_numpy(), doc_indices + later["end"].to_numpy()
    )
    doc_indices, (starts, ends) = spans[0] >> 32, np.array(spans) & 0xFFFFFFFF
    for run in arrays.iter_equal_runs(doc_indices):
        doc_index = doc_indices[run.start]
        retained_spans = zip([0, *ends[run]], [*starts[run], None])
        texts[doc_index] = b"".join(
            texts[doc_index][start:end] for start, end in retained_spans
        )
    removed_spans = arrays.build_struct_lists(
        doc_indices, len(docs), start=starts, end=ends
    )
    yield {
        "doc_id": docs["doc_id"],
        "n_bytes": n_bytes,
        "kept": texts,
        "removed": removed_spans,
    }
