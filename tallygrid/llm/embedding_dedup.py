"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

Exact duplicates are collapsed into one weighted vector. Each vector is assigned to the cell of its
nearest pivot, large cells are split into blocks, and a cover tree is built for each block.

Cells form an index level above the tree roots: two cells are compared only if their covering radii
allow an edge between them. Trees are shuffled in groups of bounded size (the `grove` column) to
amortise each transfer over many traversals. A task takes two groups, traverses their tree pairs
(`cover_tree`) and emits an edge count and one connected vector for each vector. Individual pairs
are never emitted.

Pruning is effective when the data has low intrinsic dimensionality. No exact method can prune
vectors that are uniformly distributed over many dimensions, so the cost is then quadratic.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from tallygrid.llm.arrays import union_sets
from tallygrid.llm.cover_tree import (
    NODE,
    SLACK,
    CoverTree,
    chord,
    find_similar_node_pairs,
)
from tallygrid.llm.samples import collect_sample, turn
from tallygrid.llm.tasks import salted_join, get_shuffle_partitions, with_group_totals
from tallygrid.operators.components import find_connected_components
from tallygrid.operators.skew import Lookup
from tallygrid.sources.workspace import checkpoint, written

BLOCK_ROWS = 4096
GROVE_BYTES = 32 << 20
MAX_PIVOTS = 1024

_TASKS_PER_CORE = 2
_TREE_BYTES_PER_VECTOR = 64
# The NaN check returns null if an element is null, which filters out that vector as well.
_HAS_DIRECTION = """
    NOT array_contains(embedding, double('nan'))
    AND greatest(array_max(embedding), -array_min(embedding)) NOT IN (0, double('inf'))"""
# Exact duplicates are identified by a 128-bit digest, which is null if a vector has no direction.
_DIGEST = "array(xxhash64(0, embedding), xxhash64(1, reverse(embedding)))"
_TREE = "cell int, block long, ids binary, copies binary, points binary, nodes binary"


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings`.

    Two vectors share an edge if the cosine similarity of their `embedding`s, in double precision,
    is at least `threshold`; every such pair is found. `n_links` is the vector's degree,
    `component_id` is the minimum id in its connected component, and `kept` flags the vector with
    that id. A tree holds about `block_rows` vectors. A task holds two tree groups, each of up to
    `GROVE_BYTES` or a single tree if that is larger. At most `MAX_PIVOTS` vectors are sampled as
    pivots. Pivots and tree groups affect only performance.

    A vector that is null, empty or zero, or has a null or non-finite element, has no edges. Vectors
    of different dimensions never match. Each row is a separate vector regardless of its id:
    repeated rows match like any other duplicates, all rows with the minimum id are `kept`, and a
    null id is kept only if its component has no non-null id. Other columns are ignored, and empty
    input returns no rows.
    """
    df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    has_direction = expr(_HAS_DIRECTION)
    digest = expr(_DIGEST)
    deduped = (
        df.filter(has_direction)
        .groupBy(digest.alias("digest"))
        .agg(
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("least_id"),
            count("*").alias("copies"),
        )
    )
    deduped = written(deduped.withColumn("original", monotonically_increasing_id()))
    edges = _find_similarity_edges(
        deduped.select("original", "embedding", "copies"), threshold, block_rows
    )

    df = df.withColumn("digest", when(has_direction, digest))
    members = df.select("vec_id", "digest", monotonically_increasing_id().alias("row"))
    components = _build_components(deduped, edges)
    return salted_join(
        checkpoint(members), components, "digest", "left", ["row"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "least(least_linked, vec_id) AS component_id",
        "least(least_linked, vec_id) <=> vec_id AS kept",
    )


def _build_components(deduped: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `digest`, `n_links` and the `least_linked` id of vectors with an edge or duplicate."""
    roots = find_connected_components(edges, "original", "root").selectExpr(
        "node", "root", "0L"
    )
    degrees = (
        edges.union(roots)
        .groupBy("original")
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )
    degrees = deduped.join(degrees, "original", "left").selectExpr(
        "digest",
        "least_id",
        "least(root, original) AS root",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    return with_group_totals(
        degrees.filter("n_links > 0"), "root", "digest", least_linked=F.min("least_id")
    )


def _find_similarity_edges(
    vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return (`original`, `root`, `links`): a vector, a connected vector and a partial degree."""
    n_vectors = vectors.count()
    n_pivots = min(MAX_PIVOTS, 4 * n_vectors // (3 * block_rows) + 1)
    sample = collect_sample(
        vectors.select("embedding", turn("embedding", among=n_vectors)), n_pivots
    )
    pivots = _group_pivots_by_dimension([row.embedding for row in sample])

    assign_cell = arrow_udf(
        lambda batch: _assign_nearest_pivot(pivots, batch), "cell int, distance double"
    )
    assigned = checkpoint(
        vectors.withColumn("at", assign_cell("embedding")).select(
            *vectors.columns, "at.*"
        )
    )
    cells = assigned.groupBy("cell").agg(
        F.max("distance").alias("radius"),
        ceil(count("*") / block_rows).alias("blocks"),
        F.max(size("embedding")).alias("length"),
    )
    cells = checkpoint(cells)
    blocks = salted_join(assigned, cells, "cell", "inner", ["original"]).select(
        "cell",
        pmod(xxhash64("original", "cell"), col("blocks")).alias("block"),
        *vectors.columns,
    )
    trees = checkpoint(
        _apply_per_group(blocks, ["cell", "block"], _build_serialised_tree, _TREE)
    )

    near = _compute_cell_adjacency(cells, pivots, threshold)
    group_pairs = _replicate_to_group_pairs(
        trees, _assign_tree_groups(cells, block_rows), near
    )
    find_edges = partial(_find_group_pair_edges, threshold, near)
    schema = "original long, root long, links long"
    return checkpoint(
        _apply_per_group(group_pairs, ["length", "low", "high"], find_edges, schema)
    )


def _apply_per_group(df: DataFrame, keys: list[str], func, schema: str) -> DataFrame:
    """Apply `func` to each group as an Arrow table.

    Groups are small but slow to process, so a fixed partition count stops Spark coalescing them.
    """
    repartitioned = df.repartition(get_shuffle_partitions(df), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its max magnitude to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_normalised_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _l2_normalise(
        pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    )


def _group_pivots_by_dimension(
    pivots: list[list[float]],
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to the cell ids and unit vectors of its pivots."""
    cells_by_dim = defaultdict(list)
    for cell, vector in enumerate(pivots):
        cells_by_dim[len(vector)].append(cell)
    return {
        dim: (np.array(ids), _l2_normalise(np.array([pivots[c] for c in ids])))
        for dim, ids in cells_by_dim.items()
    }


def _assign_nearest_pivot(pivots: dict, embeddings: pa.Array) -> pa.Array:
    """Return each vector's cell and pivot distance. A dimension with no pivots gets one cell."""
    dims = pc.list_value_length(embeddings).to_numpy()
    cells = -dims.astype(np.int32)
    distances = np.zeros(len(dims))
    for dim, (cell_ids, centres) in pivots.items():
        rows = np.flatnonzero(dims == dim)
        for batch in (
            rows[start : start + 1024] for start in range(0, len(rows), 1024)
        ):
            cosines = _to_normalised_matrix(embeddings.take(batch)) @ centres.T
            cells[batch] = cell_ids[cosines.argmax(axis=1)]
            distances[batch] = chord(cosines.max(axis=1))
    return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])


def _compute_cell_adjacency(
    cells: DataFrame, pivots: dict, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of distinct cells whose radii allow an edge."""
    radius_by_cell = dict(cells.filter("cell >= 0").select("cell", "radius").collect())
    near = np.zeros([sum(len(cell_ids) for cell_ids, _ in pivots.values())] * 2, bool)
    for cell_ids, centres in pivots.values():
        radii = np.array(
            [radius_by_cell.get(cell_id, -np.inf) for cell_id in cell_ids.tolist()]
        )
        gaps = chord(centres @ centres.T) - radii[:, None] - radii
        near[np.ix_(cell_ids, cell_ids)] = np.triu(gaps <= chord(threshold) + SLACK, 1)
    return near | near.T


def _assign_tree_groups(cells: DataFrame, block_rows: int) -> DataFrame:
    """Add each cell's first tree index (`first_tree`) and the trees per group (`per_grove`).

    A tree is shuffled once for each group it is compared with, so groups are as large as memory
    allows while still leaving enough group pairs to keep every core busy.
    """
    min_groups = (
        isqrt(2 * _TASKS_PER_CORE * cells.sparkSession.sparkContext.defaultParallelism)
        + 1
    )
    dim_window = Window.partitionBy("length")
    max_trees = floor(
        GROVE_BYTES / block_rows / (8 * col("length") + _TREE_BYTES_PER_VECTOR)
    )
    group_size = least(
        ceil(F.sum("blocks").over(dim_window) / min_groups), greatest(max_trees, lit(1))
    )
    first_tree = F.sum("blocks").over(dim_window.orderBy("cell")) - col("blocks")
    return cells.withColumns({"first_tree": first_tree, "per_grove": group_size})


def _replicate_to_group_pairs(
    trees: DataFrame, cells: DataFrame, near: np.ndarray
) -> DataFrame:
    """Emit each tree and its `grove` once per group pair (`low`, `high`) it may have edges in."""
    cell, neighbour = np.argwhere(near).astype(np.int32).T
    neighbours = cells.sparkSession.createDataFrame(
        pa.table({"cell": cell, "near": neighbour})
    )
    neighbours = neighbours.unionByName(cells.selectExpr("cell", "cell AS near"))
    spans = cells.selectExpr(
        "cell AS near",
        "array(first_tree div per_grove, (first_tree + blocks - 1) div per_grove) AS span",
    )
    # The collected set is bounded: a cell has at most one neighbour per pivot.
    neighbour_spans = (
        neighbours.join(spans, "near")
        .groupBy("cell")
        .agg(collect_set("span").alias("spans"))
    )
    replicated = (
        Lookup.of(cells.join(neighbour_spans, "cell"), "cell")
        .join(trees, "inner", ["block"])
        .selectExpr(
            *trees.columns,
            "length",
            "(first_tree + block) div per_grove AS grove",
            "explode(array_distinct(flatten(transform(spans, s -> sequence(s[0], s[1]))))) AS other",
        )
    )
    return replicated.selectExpr(
        "*", "least(grove, other) AS low", "greatest(grove, other) AS high"
    )


def _build_serialised_tree(block: pa.Table) -> pa.Table:
    block = block.sort_by("original")
    tree, order = CoverTree.of(_to_normalised_matrix(block["embedding"]))
    ids, weights = (block[name].to_numpy()[order] for name in ("original", "copies"))
    payload = {
        "ids": ids,
        "copies": weights,
        "points": tree.points,
        "nodes": tree.nodes,
    }
    keys = {"cell": block["cell"][:1], "block": block["block"][:1]}
    return pa.table(
        keys | {name: [values.tobytes()] for name, values in payload.items()}
    )


def _find_group_pair_edges(
    threshold: float, near: np.ndarray, meeting: pa.Table
) -> pa.Table:
    """Return ids, roots and degrees of vectors matched across two tree groups or within one."""
    trees = meeting.to_pylist()
    ids = np.sort(np.frombuffer(b"".join(tree["ids"] for tree in trees), np.int64))
    roots = np.arange(len(ids))
    degrees = np.zeros(len(ids), np.int64)
    for pair in _iter_tree_pairs(trees, near):
        *endpoints, counts = _find_tree_pair_edges(threshold, pair)
        src, dst = np.searchsorted(ids, endpoints)
        degrees[src] += counts
        union_sets(roots, src, dst)
    matched = np.flatnonzero(degrees)
    return pa.table(
        {
            "original": ids[matched],
            "root": ids[roots[matched]],
            "links": degrees[matched],
        }
    )


def _iter_tree_pairs(trees: list[dict], near: np.ndarray) -> Iterator[list[dict]]:
    """Yield the tree pairs unique to this group pair. A single tree denotes a self-join."""
    is_self_join = trees[0]["low"] == trees[0]["high"]
    if is_self_join:
        yield from ([tree] for tree in trees)
    for left, right in combinations(trees, 2):
        is_candidate = (
            left["cell"] == right["cell"] or near[left["cell"], right["cell"]]
        )
        if is_candidate and (is_self_join or left["grove"] != right["grove"]):
            yield [left, right]


def _find_tree_pair_edges(threshold: float, pair: list[dict]) -> tuple[np.ndarray, ...]:
    """Return ids, roots and degrees of vectors matched across two trees or within one."""
    ids, trees = [], []
    for serialised in pair:
        ids.append(np.frombuffer(serialised["ids"], np.int64))
        points = np.frombuffer(serialised["points"]).reshape(len(ids[-1]), -1)
        trees.append(CoverTree(points, np.frombuffer(serialised["nodes"], NODE)))
    right_offset = len(ids[0]) * (len(trees) - 1)
    ids = np.concatenate(ids)
    weights = np.frombuffer(
        b"".join(serialised["copies"] for serialised in pair), np.int64
    )
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])

    # A node covers a contiguous range of points, so both counters are stored as difference arrays.
    degrees, merge_deltas = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    for left, right in find_similar_node_pairs(trees[0], trees[-1], threshold):
        for nodes, offset, neighbours in (
            (left, 0, right),
            (right, right_offset, left),
        ):
            starts = nodes["start"] + offset
            ends = nodes["end"] + offset
            neighbour_sums = prefix_sums[right_offset - offset :]
            sizes = (
                neighbour_sums[neighbours["end"]] - neighbour_sums[neighbours["start"]]
            )
            np.add.at(degrees, starts, sizes)
            np.add.at(degrees, ends, -sizes)
            np.add.at(merge_deltas, starts, 1)
            np.add.at(merge_deltas, ends - 1, -1)
        union_sets(roots, left["start"], right["start"] + right_offset)
    merge_with_next = np.flatnonzero(np.cumsum(merge_deltas))
    union_sets(roots, merge_with_next, merge_with_next + 1)

    # A self-join counts each edge from both endpoints and matches each point with itself.
    degrees = (
        np.cumsum(degrees[:-1])
        if right_offset
        else np.cumsum(degrees[:-1]) // 2 - weights
    )
    matched = np.flatnonzero(degrees > 0)
    return ids[matched], ids[roots[matched]], degrees[matched]
