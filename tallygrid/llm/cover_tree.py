"""Cover trees over unit vectors, with dual-tree search for all pairs above a cosine threshold.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006). Uses chord
distance on the unit sphere, which satisfies the triangle inequality and ranks pairs the same way
as cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallygrid.llm.arrays import iter_equal_runs, concat_ranges

# Tolerance on distance bounds. Exceeds the rounding error of converting a cosine to a chord.
SLACK = 1e-6

# Tolerance for a cosine that is exactly at the threshold but rounds below it.
_ROUNDING = 1e-14
_ROWS_AT_ONCE = 64
# Prefiltering this many points costs about as much as evaluating their node in double precision.
_FEW_POINTS = 16

NODE = np.dtype(
    [
        ("start", "i4"),
        ("end", "i4"),
        ("first_child", "i4"),
        ("n_children", "i4"),
        ("radius", "f8"),
    ]
)


def chord(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree rooted at node 0.

    Each node covers `points[start:end]`, all within `radius` of the first point (its centre).
    Levels are nested: a node shares its centre with one of its children. Child centres are more
    than the next lower power of two apart and cover the other points within that distance, so
    radii halve at each level. A leaf holds one point and lists itself as its only child.
    """

    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation applied to `points`."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        nodes = []
        for start, end in spans:
            if end - start == 1:
                nodes.append((start, end, len(nodes), 1, 0.0))
                continue
            node_points = points[order[start:end]]
            radius = np.linalg.norm(node_points - node_points[0], axis=1).max()
            centres = _assign_next_level(node_points, radius)
            order[start:end] = order[start:end][np.argsort(centres, kind="stable")]
            children = [
                (start + run.start, start + run.stop)
                for run in iter_equal_runs(np.sort(centres))
            ]
            nodes.append((start, end, len(spans), len(children), radius))
            spans += sorted(children, key=lambda span: span[0] - span[1])
        return cls(points[order], np.array(nodes, NODE)), order


def _assign_next_level(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign points to centres at the first level below `radius` that has multiple centres."""
    reach = 2.0 ** np.floor(np.log2(max(radius, SLACK)))
    while reach > SLACK:
        centres = _assign_centres(points, reach)
        if centres.any():
            return centres
        reach /= 2
    return np.arange(len(points))


def _assign_centres(points: np.ndarray, reach: float) -> np.ndarray:
    """Greedily make each unassigned point the centre of all unassigned points within `reach`.

    Candidates are batched into one matrix product to avoid rescanning the points for each centre.
    """
    centres = np.full(len(points), -1)
    for offset in range(0, len(points), _ROWS_AT_ONCE):
        remaining = centres[offset:]
        unassigned = np.flatnonzero(remaining[:_ROWS_AT_ONCE] < 0)
        coverage = points[offset + unassigned] @ points[offset:].T >= 1 - reach**2 / 2
        for index, covered in zip(unassigned.tolist(), coverage):
            if remaining[index] < 0:
                remaining[covered & (remaining < 0)] = remaining[index] = offset + index
    return centres


def find_similar_node_pairs(
    left_tree: CoverTree, right_tree: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all have cosine similarity >= `threshold`.

    Each matching point pair belongs to exactly one node pair. A node pair is pruned if its covering
    radii rule out any match, and accepted if they guarantee that all points match. Otherwise the
    search recurses into the children. Centres are prefiltered in single precision, first using
    their bound vectors and then the full vectors. The prefilter only prunes; matches are decided
    in double precision.
    """
    reach = chord(threshold)
    prefilter_tolerance = (left_tree.points.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )

    def traverse(
        left_nodes: np.ndarray, right_nodes: np.ndarray, pending_pairs: np.ndarray
    ):
        left_children, left_parents = _expand_nodes(left_tree, left_nodes, reach)
        right_children, right_parents = _expand_nodes(right_tree, right_nodes, reach)
        right_f32 = right_tree.points[right_children["start"]].astype(np.float32)
        right_bounds = _compute_bound_vectors(right_f32)
        right_is_leaf = right_children["n_children"] == 1
        right_radii = np.ascontiguousarray(right_children["radius"])
        for offset in range(0, len(left_children), _ROWS_AT_ONCE):
            batch_slice = slice(offset, offset + _ROWS_AT_ONCE)
            left_batch = left_children[batch_slice]
            left_centres = left_tree.points[left_batch["start"]]
            left_f32 = left_centres.astype(np.float32)
            # One pass prunes most right nodes: they are too far even for the largest left radius.
            max_radii = left_batch["radius"].max() + right_radii
            min_cosines = (
                1 - prefilter_tolerance - (max_radii + (reach + SLACK)) ** 2 / 2
            )
            candidates = np.flatnonzero(
                (_compute_bound_vectors(left_f32) @ right_bounds.T).max(axis=0)
                >= min_cosines
            )
            candidates = candidates[
                (left_f32 @ right_f32[candidates].T).max(axis=0)
                >= min_cosines[candidates]
            ]
            if not len(candidates):
                continue

            cosines = (
                left_centres @ right_tree.points[right_children["start"][candidates]].T
            )
            radii = left_batch["radius"][:, None] + right_radii[candidates]
            may_match = cosines >= 1 - (radii + (reach + SLACK)) ** 2 / 2
            may_match &= pending_pairs[left_parents[batch_slice]][
                :, right_parents[candidates]
            ]

            is_leaf_pair = (left_batch["n_children"] == 1)[:, None] & right_is_leaf[
                candidates
            ]
            all_in_range = chord(cosines) + radii <= reach - SLACK
            is_match = may_match & np.where(
                is_leaf_pair, cosines >= threshold - _ROUNDING, all_in_range
            )
            if is_match.any():
                i, j = np.nonzero(is_match)
                yield left_batch[i], right_children[candidates[j]]
            if (unresolved := may_match & ~is_match & ~is_leaf_pair).any():
                i = unresolved.any(axis=1)
                j = unresolved.any(axis=0)
                yield from traverse(
                    left_batch[i], right_children[candidates[j]], unresolved[i][:, j]
                )

    virtual_root = np.array([(0, 0, 0, 1, 0.0)], NODE)
    return traverse(virtual_root, virtual_root, np.ones((1, 1), bool))


def _compute_bound_vectors(points: np.ndarray) -> np.ndarray:
    """Return the first half of each vector, followed by the norm of its second half.

    By the Cauchy-Schwarz inequality, the dot product of two bound vectors is an upper bound on the
    dot product of the original vectors.
    """
    half = points.shape[1] // 2
    tail_norms = np.linalg.norm(points[:, half:], axis=1, keepdims=True)
    return np.concatenate([points[:, :half], tail_norms], axis=1)


def _expand_nodes(
    tree: CoverTree, nodes: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_get_children`, but expand children with a large radius and few points one more level.

    Two large-radius nodes cannot be pruned even if their centres are orthogonal, or accepted even
    if they coincide, so comparing them rarely avoids comparing their children.
    """
    children, parents = _get_children(tree, nodes)
    has_large_radius = 2 * children["radius"] > max(chord(0) - reach, reach)
    should_expand = has_large_radius & (
        children["end"] - children["start"] <= _FEW_POINTS
    )
    if not should_expand.any():
        return children, parents
    grandchildren, child_indices = _get_children(tree, children[should_expand])
    children = np.concatenate([children[~should_expand], grandchildren])
    parents = np.concatenate(
        [parents[~should_expand], parents[should_expand][child_indices]]
    )
    order = np.argsort(-children["radius"], kind="stable")
    return children[order], parents[order]


def _get_children(tree: CoverTree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the children of `nodes` and the index of each child's parent in `nodes`."""
    counts = nodes["n_children"]
    parents = np.repeat(np.arange(len(nodes)), counts)
    return tree.nodes[concat_ranges(nodes["first_child"], counts)], parents
