"""Packing of documents into training sequences of several allowed lengths.

Uses best-fit decreasing, following Kang and Park, "Algorithms for the variable sized bin packing
problem" (2003). Document pieces are hash-partitioned into pools of bounded size, each with a
representative length distribution, and the pools are packed in parallel. `pack_documents` plans the
sequences and shuffles only ids and lengths; `pack_tokens` and `pack_pieces` include the tokens and
shuffle each token once.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallygrid.llm.arrays import build_struct_lists, concat_ranges
from tallygrid.llm.tasks import map_groups
from tallygrid.sources.workspace import checkpoint_with_metrics, written

# Cost of each allowed sequence length: its token count plus a fixed per-sequence overhead.
SEQUENCE_COSTS = {length: length + 64 for length in (512, 1024, 2048, 4096, 8192)}
POOL_PIECES = 20_000
POOL_TOKENS = 8_000_000

# Memory overhead per piece, measured in tokens.
_PIECE_OVERHEAD = 64
_PIECES_PER_CHUNK = 128
_SEQUENCE_SCHEMA = (
    "sequence_id long, tokens array<int>, "
    "pieces array<struct<offset: long, doc_id: long, token_start: long, n_tokens: long>>"
)
_PLACEMENT_SCHEMA = (
    "sequence_id long, sequence_length long, offset long, "
    "doc_id long, token_start long, n_tokens long"
)


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Return a packing plan with one row per document piece.

    Each row places `n_tokens` tokens of `doc_id`, starting at `token_start`, at `offset` in
    sequence `sequence_id`, which is padded to `sequence_length`. `costs` maps each allowed length
    to its cost per sequence. Only documents that exceed the maximum length are split, into
    full-length pieces and a remainder. Every token is placed exactly once.

    Documents with a zero or null token count produce no pieces. All other rows are packed,
    including duplicates and null ids. Ties are broken by id, so the result is independent of input
    partitioning. Other columns are ignored, and empty input produces empty output.
    """
    max_length = _max_sequence_length(costs)
    sizes_df, metrics = checkpoint_with_metrics(
        docs.select(col("doc_id").cast("long"), n_tokens.cast("long").alias("size")),
        pieces=F.sum(ceil(greatest("size", lit(0)) / max_length)),
    )
    pools = (metrics["pieces"] or 0) // pool_pieces + 1
    starts = explode(sequence(lit(0), col("size") - 1, lit(max_length)))
    # Duplicate rows would all hash to one pool, so count them and distribute them round-robin.
    salted_df = (
        sizes_df.filter("size > 0")
        .groupBy("doc_id", "size")
        .count()
        .selectExpr("*", f"explode(sequence(0L, least(count, {pools}) - 1)) AS share")
    )
    first_pool = pmod(xxhash64("doc_id", "token_start", "size"), pools)
    pieces_df = salted_df.withColumn("token_start", starts).select(
        ((first_pool + col("share")) % pools).alias("pool"),
        (-least(col("size") - col("token_start"), lit(max_length))).alias(
            "minus_tokens"
        ),
        isnull("doc_id").alias("unnamed"),
        coalesce("doc_id", lit(0)).alias("doc_id"),
        "token_start",
        expr(f"(count - share - 1) div {pools} + 1 AS copies"),
    )
    pack_pool = partial(_pack_pool, dict(costs), pools)
    return map_groups(
        pieces_df, ["pool"], pack_pool, _PLACEMENT_SCHEMA, pieces_df.columns[1:]
    )


def pack_tokens(
    docs: DataFrame,
    tokens: Column,
    padding: int,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per training sequence, with its `sequence_id`, `tokens` and source `pieces`.

    The `tokens` argument is each document's array of token ids. Documents are split and packed as
    in `pack_documents`, and each sequence is padded to an allowed length with the `padding` token.
    Each piece records its `offset`, `doc_id`, `token_start` and `n_tokens`, which can be used to
    build attention masks. Each task holds about `pool_tokens` tokens.

    Null or empty arrays produce no pieces, and null tokens are replaced with `padding`. Duplicate
    rows and null ids are packed too. The result is independent of input partitioning unless the
    duplicates of one row (same id and tokens) would overflow a pool. Other columns are ignored,
    and empty input produces empty output.
    """
    pieces_df, pools = _assign_pieces_to_pools(
        docs, tokens, _max_sequence_length(costs), pool_tokens
    )
    build_sequences = partial(_build_pool_sequences, dict(costs), pools, padding)
    return pieces_df.groupBy("pool").applyInArrow(
        lambda pool: build_sequences(pool), _SEQUENCE_SCHEMA
    )


def pack_pieces(
    docs: DataFrame,
    tokens: Column,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per packed piece, with the `pack_documents` columns plus `tokens`.

    To rebuild a sequence, concatenate its pieces' tokens in `offset` order and pad to
    `sequence_length`. Padding is left to the consumer, so null tokens stay null. Packing and other
    edge cases are handled as in `pack_tokens`.
    """
    pieces_df, pools = _assign_pieces_to_pools(
        docs, tokens, _max_sequence_length(costs), pool_tokens
    )
    place_pieces = partial(_place_pool_pieces, dict(costs), pools)
    schema = f"{_PLACEMENT_SCHEMA}, tokens array<int>"
    return pieces_df.groupBy("pool").applyInArrow(
        lambda pool: place_pieces(pool), schema
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Return (length, piece indices) for each packed sequence, given `sizes` in descending order.

    Each piece goes to the open sequence with the least remaining capacity that fits it. If none
    fits, a new sequence is opened with the length that has the lowest cost per token, given the
    tokens left to pack. Finally, each sequence is resized to the cheapest length that holds it.
    """
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for index, size in enumerate(sizes):
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            capacity, bin_index = open_bins.pop(best_fit)
        else:
            _, capacity = min(
                (costs[n] / min(n, remaining_tokens), n) for n in costs if n >= size
            )
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(index)
        remaining_tokens -= size
        if capacity > size:
            insort(open_bins, (capacity - size, bin_index))

    token_counts = (
        sum(sizes[index] for index in piece_indices) for piece_indices in bins
    )
    lengths = [
        min((costs[n], n) for n in costs if n >= n_tokens)[1]
        for n_tokens in token_counts
    ]
    return list(zip(lengths, bins))


def _max_sequence_length(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    return max(costs)


def _assign_pieces_to_pools(
    docs: DataFrame, tokens: Column, max_length: int, pool_tokens: int
) -> tuple[DataFrame, int]:
    """Return the document pieces with their tokens and assigned `pool`, and the pool count."""
    encoded_df = docs.select(
        col("doc_id").cast("long"), tokens.cast("array<int>").alias("tokens")
    )
    # Parquet dictionary encoding needs fewer than the four bytes per token that a checkpoint uses.
    encoded_df = written(
        encoded_df.selectExpr(
            "*",
            "size(tokens) AS size",
            "xxhash64(doc_id, tokens) AS digest",
            "monotonically_increasing_id() AS row",
        )
    ).filter("size > 0")
    row_size = col("size") + _PIECE_OVERHEAD
    group_sizes_df = encoded_df.groupBy("digest").agg(
        F.sum(row_size).alias("total"), F.max(row_size).alias("one")
    )
    total_size, max_duplicate_size = group_sizes_df.selectExpr(
        "sum(total)", "max(total - one)"
    ).first()
    pools = (total_size or 0) // pool_tokens + 1
    # Duplicate rows hash to the same pool. If they would overflow it, partition by row id instead.
    partition_key = "row" if (max_duplicate_size or 0) > pool_tokens else "digest"
    # Slicing copies token by token, so skip it for documents that fit in one piece.
    slice_expr = (
        f"IF(size <= {max_length}, tokens, slice(tokens, start + 1, {max_length}))"
    )
    piece_expr = f"struct(bigint(start) AS token_start, {slice_expr} AS tokens)"
    split_expr = (
        f"inline(transform(sequence(0, size - 1, {max_length}), start -> {piece_expr}))"
    )
    pieces_df = encoded_df.selectExpr(
        f"{partition_key} AS key", "doc_id", split_expr
    ).selectExpr(
        "*",
        "bigint(size(tokens)) AS n_tokens",
        f"pmod(xxhash64(key, token_start), {pools}) AS pool",
    )
    return pieces_df, pools


def _pack_pool(
    costs: Mapping[int, float], pools: int, key: tuple, counted: list[tuple]
) -> Iterator[tuple]:
    pieces = [piece for *piece, copies in counted for _ in range(copies)]
    sizes = [-piece[0] for piece in pieces]
    for bin_index, (length, piece_indices) in enumerate(pack_best_fit(sizes, costs)):
        sequence_id = bin_index * pools + key[0]
        offset = 0
        for index in piece_indices:
            _, has_null_id, doc_id, token_start = pieces[index]
            doc_id = None if has_null_id else doc_id
            yield sequence_id, length, offset, doc_id, token_start, sizes[index]
            offset += sizes[index]


def _take_in_chunks(tokens: pa.ChunkedArray, order: Sequence[int]) -> pa.ChunkedArray:
    """Compute `tokens.take(order)` in small chunks to avoid temporary copies of the whole pool."""
    rows = (row for index in order for row in tokens.slice(index, 1).chunks)
    return pa.chunked_array(
        [pa.concat_arrays(batch) for batch in batched(rows, _PIECES_PER_CHUNK)]
    )


def _place_pool_pieces(
    costs: Mapping[int, float], pools: int, pieces: pa.Table
) -> pa.Table:
    tie_breakers = [("key", "ascending"), ("token_start", "ascending")]
    order = pc.sort_indices(pieces, [("n_tokens", "descending"), *tie_breakers])
    lengths, bins = zip(
        *pack_best_fit(pieces["n_tokens"].take(order).to_pylist(), costs)
    )
    order = order.take(np.concatenate(bins))
    tokens = _take_in_chunks(pieces["tokens"], order.to_pylist())
    pieces = pieces.drop_columns("tokens").take(order)
    sizes = pieces["n_tokens"].to_numpy()
    bin_indices = np.repeat(np.arange(len(lengths)), list(map(len, bins)))
    pool_offsets = np.cumsum(sizes) - sizes
    return pa.table(
        {
            "sequence_id": bin_indices * pools + pieces["pool"][0].as_py(),
            "sequence_length": np.array(lengths)[bin_indices],
            "offset": pool_offsets
            - pool_offsets[np.searchsorted(bin_indices, bin_indices)],
            **{name: pieces[name] for name in ("doc_id", "token_start", "n_tokens")},
            "tokens": tokens,
        }
    )


def _build_pool_sequences(
    costs: Mapping[int, float], pools: int, padding: int, pieces: pa.Table
) -> pa.Table:
    pieces = _place_pool_pieces(costs, pools, pieces)
    offsets = pieces["offset"].to_numpy()
    sizes = pieces["n_tokens"].to_numpy()
    is_first_piece = offsets == 0
    bin_indices = np.cumsum(is_first_piece) - 1
    lengths = pieces["sequence_length"].to_numpy()[is_first_piece]

    sequence_offsets = np.cumsum([0, *lengths])
    tokens = np.full(sequence_offsets[-1], padding, np.int32)
    piece_tokens = pc.list_flatten(pieces["tokens"]).fill_null(padding)
    tokens[concat_ranges(sequence_offsets[bin_indices] + offsets, sizes)] = (
        piece_tokens.to_numpy()
    )
    doc_columns = {
        name: pieces[name].combine_chunks() for name in ("doc_id", "token_start")
    }
    return pa.table(
        {
            "sequence_id": pieces["sequence_id"].filter(is_first_piece),
            "tokens": pa.ListArray.from_arrays(
                sequence_offsets.astype(np.int32), tokens
            ),
            "pieces": build_struct_lists(
                bin_indices, len(lengths), offset=offsets, **doc_columns, n_tokens=sizes
            ),
        }
    )
