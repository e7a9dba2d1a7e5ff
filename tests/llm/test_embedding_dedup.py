from itertools import combinations, product

import numpy as np
import pytest

from tallygrid.llm import cover_tree, embedding_dedup, jobs
from tallygrid.llm.cover_tree import CoverTree, chord, find_similar_node_pairs
from tallygrid.llm.embedding_dedup import cluster_embeddings
from tallygrid.sources.workspace import written
from tests.llm.support import (
    reference_components,
    make_df,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_clusters(rows):
    ids, vectors = zip(*rows)
    vectors = unit(np.array(vectors))
    edges = [
        (ids[i], ids[j]) for i, j in np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1))
    ]
    return [
        (i, degree, cluster_id, i == cluster_id)
        for i, (degree, cluster_id) in reference_components(ids, edges).items()
    ]


def classes(spark, rows, **options):
    embeddings_df = make_df(spark, rows, "vec_id long, embedding array<double>")
    return cluster_embeddings(with_clashing_columns(embeddings_df), **options)


def traversed_pairs(left_vectors, right_vectors, threshold):
    (left_tree, left_order), (right_tree, right_order) = CoverTree.of(
        left_vectors
    ), CoverTree.of(right_vectors)
    return sorted(
        [i, j]
        for left_nodes, right_nodes in find_similar_node_pairs(
            left_tree, right_tree, threshold
        )
        for a, b in zip(left_nodes, right_nodes)
        for i, j in product(
            left_order[a["start"] : a["end"]], right_order[b["start"] : b["end"]]
        )
    )


def test_cover_tree_nesting_covering_and_separation_invariants():
    tree, _ = CoverTree.of(unit(np.random.default_rng(0).normal(size=(500, 3))))
    for node in tree.nodes[tree.nodes["n_children"] > 1]:
        node_points = tree.points[node["start"] : node["end"]]
        children = tree.nodes[node["first_child"] :][: node["n_children"]]
        cover_radius = 2 ** np.floor(np.log2(node["radius"]))
        assert (
            np.linalg.norm(node_points - node_points[0], axis=1).max() <= node["radius"]
        )
        assert (
            node["start"] in children["start"]
            and children["radius"].max() <= cover_radius
        )
        centres = tree.points[children["start"]]
        assert all(
            np.linalg.norm(a - b) > cover_radius for a, b in combinations(centres, 2)
        )


def test_level_assignment_batches_matmuls_and_picks_first_covering_centre():
    matmul_shapes = []

    class MatmulSpy(np.ndarray):
        def __matmul__(self, other):
            matmul_shapes.append(self.shape)
            return np.asarray(self) @ np.asarray(other)

    points = unit(np.random.default_rng(0).normal(size=(1000, 64)))
    points = np.concatenate([points, points[:130]])
    assignments = cover_tree._assign_next_level(points.view(MatmulSpy), 1.5)
    centres = np.unique(assignments)
    covers = points[centres] @ points.T >= 0.5
    assert (
        covers.any(axis=0).all()
        and (centres[covers.argmax(axis=0)] == assignments).all()
    )
    assert len(matmul_shapes) < len(centres) / 20


def test_traversal_stops_at_root_for_tight_and_distant_clusters():
    points = unit(np.random.default_rng(0).normal(1, 0.01, size=(300, 8)))
    tree = CoverTree.of(points)[0]
    opposite_tree = CoverTree.of(-points)[0]
    assert [
        len(left_nodes) for left_nodes, _ in find_similar_node_pairs(tree, tree, 0.9)
    ] == [1]
    assert list(find_similar_node_pairs(tree, opposite_tree, 0.9)) == []


def test_prefilter_prunes_dissimilar_vectors(monkeypatch):
    comparison_counts = []
    monkeypatch.setattr(
        cover_tree,
        "chord",
        lambda cosines: comparison_counts.append(np.size(cosines)) or chord(cosines),
    )
    left_vectors, right_vectors = map(
        unit, np.random.default_rng(0).normal(size=(2, 2000, 64))
    )
    assert traversed_pairs(left_vectors, right_vectors, 0.9) == []
    assert sum(comparison_counts) < len(left_vectors) * len(right_vectors) / 1000


@pytest.mark.parametrize("threshold", [-0.2, 0.5, 0.9, 0.999])
@pytest.mark.parametrize("dimensions, zeros", [(2, 0), (7, 0), (32, 32), (769, 0)])
def test_prefilter_keeps_pairs_just_above_threshold(dimensions, zeros, threshold):
    left_vectors, orthogonal = map(
        unit, np.random.default_rng(2).normal(size=(2, 200, dimensions))
    )
    orthogonal = unit(
        orthogonal
        - left_vectors * (orthogonal * left_vectors).sum(axis=1, keepdims=True)
    )
    cosines = threshold + np.resize([1e-10, -1e-10], (200, 1))
    right_vectors = cosines * left_vectors + np.sqrt(1 - cosines**2) * orthogonal
    left_vectors, right_vectors = (
        np.pad(points, [(0, 0), (zeros, 0)]) for points in (left_vectors, right_vectors)
    )
    expected = np.argwhere(left_vectors @ right_vectors.T >= threshold).tolist()
    assert traversed_pairs(left_vectors, right_vectors, threshold) == expected


@pytest.mark.parametrize("dimensions, block_rows", [(8, 150), (32, 4096)])
def test_clusters_match_brute_force(large_spark, dimensions, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(200, dimensions))
    assignments = np.concatenate([np.zeros(400, int), rng.integers(0, 200, 600)])
    noise = rng.normal(size=(1000, dimensions)) * rng.choice([0, 0.02, 0.35], (1000, 1))
    rows = list(
        zip(rng.permutation(1000).tolist(), (centres[assignments] + noise).tolist())
    )
    assert_same_rows(
        classes(large_spark, rows, block_rows=block_rows), brute_force_clusters(rows)
    )


def test_tree_is_replicated_once_per_candidate_group(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "GROVE_BYTES", 2 * 100 * 128)
    cell_sizes = [(0, 101, 8), (1, 99, 8), (2, 4, 8), (-3, 1, 3)]
    cells_df = make_df(spark, cell_sizes, "cell int, blocks long, length int")
    trees_df = cells_df.selectExpr("cell", "explode(sequence(0L, blocks - 1)) AS block")
    cell_adjacency = np.array([[0, 1, 0], [1, 0, 0], [0, 0, 0]], bool)
    replicated_df = embedding_dedup._replicate_to_group_pairs(
        trees_df, embedding_dedup._assign_tree_groups(cells_df, 100), cell_adjacency
    )
    assert_same_rows(
        replicated_df.groupBy("cell").count(), [(0, 10100), (1, 9900), (2, 8), (-3, 1)]
    )


def test_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [3, None, 0],
        [3, float("nan"), 0],
        [float("inf"), 1, 0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (20, [3, 1, 0])]
    rows += [
        (21, [3, 0, 1]),
        (22, [3, 1]),
        (23, [3e200, 1e200]),
        (24, [3, -1.001, 0]),
        (25, [1]),
    ]
    singletons = [(i, 0, i, True) for i in [*range(12), 24, 25]]
    clustered = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert_same_rows(classes(spark, rows), singletons + clustered)
    assert collect_rows(classes(spark, [])) == []


def test_vectors_are_validated_without_lambdas_and_hashed_once(spark, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        embedding_dedup, "written", lambda df: written_dfs.append(df) or written(df)
    )
    invalid_vectors = [
        [-0.0, 0.0],
        [None, None],
        [1.0, float("-inf")],
        [None, float("nan")],
    ]
    rows = [*enumerate(invalid_vectors * 2), (8, [-5e-324, 0.0]), (9, [-2.0, -0.0])]
    singletons = [(i, 0, i, True) for i in range(8)]
    assert_same_rows(
        classes(spark, rows), [*singletons, (8, 1, 8, True), (9, 1, 8, False)]
    )
    plan = written_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") == 2 and "lambdafunction" not in plan


def test_clusters_rows_with_null_or_duplicate_ids(spark):
    east = [1, 0]
    east_north_east = [1, 0.4]
    north_east = [1, 0.9]
    west = [-1, 0]
    south = [0, -1]
    rows = [
        (5, east),
        (None, east_north_east),
        (3, north_east),
        (5, west),
        (7, west),
        (7, west),
    ]
    rows += [(None, south), (8, [-1, None, 0]), (8, [-1, None, 0])]
    transitive_cluster = [(5, 1, 3, False), (None, 2, 3, False), (3, 1, 3, True)]
    duplicates = [(5, 2, 5, True), (7, 2, 5, False), (7, 2, 5, False)]
    singletons = [(None, 0, None, True), (8, 0, 8, True), (8, 0, 8, True)]
    assert_same_rows(classes(spark, rows), transitive_cluster + duplicates + singletons)


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        jobs.embedding_dedup(spark, sample_dir), brute_force_clusters(rows)
    )
