"""Self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical words are deduplicated to one representative with a duplicate count.
2. MinHash LSH banding assigns the representatives to buckets. Within a bucket, signatures are
   compared incrementally, and a pair is pruned once it is too unlikely to reach the threshold
   (`minhash`).
3. The remaining candidate pairs connect documents into clusters, and only those texts are reread.
4. Within a cluster, every candidate pair is verified on its shingle sets. Each set is shuffled as
   a delta from the cluster's consensus set, which is small for a near-duplicate.

No step emits individual pairs. Large buckets and clusters are split into blocks. A task compares
two blocks at a time and emits only an edge count and one connected document for each document.
Members flagged as `settled` skip comparison with each other, so the cost for a large group of
near-duplicates is linear rather than quadratic. In a bucket, these are the members that pass
pruning against its representative (`leader`). In a cluster, they are close enough to the consensus
that the triangle inequality guarantees every pair of them is similar.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    bit_xor,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    size,
    struct,
    xxhash64,
)

from tallygrid.functions.months import ascending
from tallygrid.llm import arrays, minhash
from tallygrid.llm.shards import Columns, Shards, find_row_positions
from tallygrid.llm.tasks import map_groups, salted_join, with_group_totals
from tallygrid.operators.components import find_connected_components
from tallygrid.sources.workspace import checkpoint, written

BLOCK_ROWS = 1024

_SHINGLES_PER_ROW = 2048
_SKETCH = "row long, doc_id long, digest binary, signature binary, buckets array<long>"
_MEMBER = "row long, cluster long, copies long, signature binary, shingles array<long>"


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    tolerance: float = 1e-5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links` and `kept` for each row of `docs`.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    `threshold`. A shingle is `n_words` lower-cased words. `n_links` is the document's degree,
    including exact duplicates. `class_id` is the minimum `doc_id` in its connected component, and
    `kept` flags that document.

    There are no false positives unless 64-bit shingle hashes collide. The false negative rate is a
    few times `tolerance` for pairs exactly at the threshold, and far lower for more similar pairs.

    Each row is a separate document: repeated rows match like any other duplicates and only the
    first is `kept`, and a null id is kept only if its component has no non-null id. A text that is
    null or has no words has no edges; one with fewer than `n_words` words is a single shingle.
    Other columns are ignored.
    """
    shards = Shards.of(docs, make_valid_utf8("text"))
    clustered = _cluster_linked_documents(
        shards, threshold, n_words, tolerance, block_rows
    )
    return (
        shards.rows.select("row", "doc_id")
        .join(clustered, "row", "left")
        .selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(kept, true) AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    tolerance: float = 1e-5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the rows of `docs` that `cluster_by_jaccard` flags as `kept`, with all columns."""
    metadata = docs.drop("text")
    shards = Shards.of(docs, make_valid_utf8("text"), others=struct(metadata["*"]))
    dropped = _cluster_linked_documents(
        shards, threshold, n_words, tolerance, block_rows
    ).filter("NOT kept")
    schema = shards.rows.select("text", "others").schema.toDDL()
    deduped = shards.revisit(dropped.select("row"), _drop_rows, schema, "others")
    return deduped.select("text", "others.*").to(docs.schema.toNullable())


def _cluster_linked_documents(
    shards: Shards, threshold: float, n_words: int, tolerance: float, block_rows: int
) -> DataFrame:
    """Return `row`, `class_id`, `n_links` and `kept` for documents with at least one edge."""
    if not (0 < threshold <= 1 and n_words >= 1):
        raise ValueError("threshold must lie in (0, 1] and n_words must be positive")
    pruner = minhash.BayesianPruner(threshold, tolerance)
    sketch_batch = partial(
        _compute_sketches, n_words, minhash.choose_band_width(threshold, tolerance)
    )
    sketches = written(shards.scan(sketch_batch, _SKETCH, "doc_id"))
    deduped = sketches.groupBy("digest").agg(
        F.min("row").alias("row"),
        count("*").alias("copies"),
        F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias(
            "first"
        ),
        *(first(column).alias(column) for column in ("signature", "buckets")),
    )
    deduped = written(deduped)

    clusters = _find_candidate_clusters(deduped, pruner, block_rows)
    members = clusters.join(deduped.select("row", "copies", "signature"), "row")
    members = shards.revisit(members, partial(_compute_shingle_sets, n_words), _MEMBER)
    edges = _find_similarity_edges(
        members, pruner, Fraction(threshold).limit_denominator(10**6), block_rows
    )

    roots = find_connected_components(edges, "row", "root").selectExpr(
        "node AS row", "root", "0L AS links"
    )
    degrees = (
        edges.unionByName(roots)
        .groupBy("row")
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    )
    degrees = deduped.join(degrees, "row", "left").selectExpr(
        "digest",
        "first",
        "coalesce(root, row) AS root",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    components = with_group_totals(
        degrees.filter("n_links > 0"), "root", "digest", keeper=F.min("first")
    )
    row_digests = sketches.select("row", "digest")
    return salted_join(row_digests, components, "digest", "inner", ["row"]).selectExpr(
        "row", "keeper.doc_id AS class_id", "n_links", "row = keeper.row AS kept"
    )


def _find_candidate_clusters(
    deduped: DataFrame, pruner: minhash.BayesianPruner, block_rows: int
) -> DataFrame:
    """Return `row` and `cluster` for documents in at least one pair that passes pruning."""
    entries = deduped.select("row", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"), bit_xor(xxhash64("row")).alias("members")
    )
    # Similar pairs share most of their buckets, so deduplicate buckets with identical members.
    distinct_buckets = (
        buckets.filter("n > 1")
        .groupBy("n", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    entries = salted_join(
        entries, distinct_buckets.select("bucket"), "bucket", "inner", ["row"]
    )
    with_signatures = entries.join(deduped.select("row", "signature"), "row")

    representative = F.min(struct(xxhash64("row", "bucket"), "row", "signature"))
    is_candidate = arrow_udf(
        lambda left, right: _compute_candidate_mask(pruner, left, right), "boolean"
    )
    flagged = with_group_totals(
        with_signatures, "bucket", "row", leader=representative
    ).withColumns(
        {
            "settled": is_candidate("signature", "leader.signature"),
            "leader": col("leader.row"),
        }
    )
    flagged = _assign_blocks(flagged, "bucket", "1", block_rows)
    find_edges = partial(_find_candidate_edges, pruner)
    edges = _compare_block_pairs(
        flagged, "bucket", ["signature"], find_edges, "row long, leader long"
    )
    edges = edges.unionByName(flagged.filter("settled").select("row", "leader"))
    roots = find_connected_components(edges, "row", "leader")
    return roots.selectExpr(
        "explode(array(node, root)) AS row", "root AS cluster"
    ).distinct()


def _find_similarity_edges(
    members: DataFrame,
    pruner: minhash.BayesianPruner,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Return (`row`, `root`, `links`): a document, a connected document and a partial degree."""
    a, b, c = (min_by("shingles", xxhash64("row", lit(seed))) for seed in range(3))
    majority_shingles = array_union(
        array_intersect(a, b), array_intersect(c, concat(a, b))
    )
    members = with_group_totals(
        members, "cluster", "row", consensus=majority_shingles
    ).selectExpr(
        "* EXCEPT (shingles, consensus)",
        "size(shingles) AS size",
        "size(consensus) AS consensus_size",
        "array_except(shingles, consensus) || array_except(consensus, shingles) AS difference",
    )
    # `settled`: the Jaccard distance to the consensus is at most half the maximum for an edge.
    delta_size = size("difference").cast("long")
    twice_union = delta_size + col("size") + col("consensus_size")
    max_distance = (1 - threshold) / 2
    is_near_consensus = (
        2 * delta_size * max_distance.denominator
        <= twice_union * max_distance.numerator
    )
    members = _assign_blocks(
        members.withColumn("settled", is_near_consensus),
        "cluster",
        f"1 + size(difference) div {_SHINGLES_PER_ROW}",
        block_rows,
        root=expr("min(IF(settled, row, NULL))"),
        n_settled=expr("sum(IF(settled, copies, 0))"),
    )
    columns = ["signature", "copies", "size", "difference", "block"]
    verify = partial(_verify_candidate_pairs, pruner, threshold)
    verified = _compare_block_pairs(
        members, "cluster", columns, verify, "row long, root long, links long"
    )
    inferred = members.filter("settled").selectExpr(
        "row", "root", "n_settled - copies AS links"
    )
    return checkpoint(verified.unionByName(inferred))


def _assign_blocks(
    members: DataFrame,
    group_col: str,
    weight: str,
    block_rows: int,
    **aggregates: Column,
) -> DataFrame:
    """Assign each member a `block`, counting it as `weight` rows. `settled` blocks come last."""
    with_block_counts = with_group_totals(
        members,
        group_col,
        "row",
        open_blocks=expr(f"ceil(sum(IF(settled, 0, {weight})) / {block_rows})"),
        settled_blocks=expr(f"ceil(sum(IF(settled, {weight}, 0)) / {block_rows})"),
        **aggregates,
    )
    block_expr = """IF(settled, open_blocks + pmod(xxhash64(row), settled_blocks),
                  pmod(xxhash64(row), open_blocks))"""
    return checkpoint(with_block_counts.withColumn("block", expr(block_expr)))


def _compare_block_pairs(
    members: DataFrame, group_col: str, columns: list[str], compare, schema: str
) -> DataFrame:
    """Call `compare` on each non-`settled` block, alone and with every other block in its group."""
    other_blocks = ascending(0, "open_blocks + IF(settled, 0, settled_blocks) - 1")
    block_pairs = members.withColumn("other", explode(other_blocks)).selectExpr(
        group_col,
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "row",
        *columns,
    )
    return map_groups(block_pairs, [group_col, "low", "high"], compare, schema, ["row"])


def _compute_sketches(
    n_words: int, band_width: int, docs: pa.RecordBatch
) -> Iterator[Columns]:
    for chunk in (docs[row_slice] for row_slice in arrays.slices(docs["text"])):
        hashes, offsets = minhash.shingles(chunk["text"], n_words)
        non_empty = np.flatnonzero(np.diff(offsets))
        if len(non_empty):
            starts, ends = offsets[non_empty], offsets[non_empty + 1]
            minhashes = minhash.compute_minhashes(hashes, starts)
            yield {
                "row": chunk["row"].take(non_empty),
                "doc_id": chunk["doc_id"].take(non_empty),
                "digest": [
                    xxhash.xxh3_128_digest(hashes[s:e]) for s, e in zip(starts, ends)
                ],
                "signature": [
                    values.tobytes() for values in minhashes.astype(np.uint8)
                ],
                "buckets": list(minhash.compute_band_keys(minhashes, band_width)),
            }


def _compute_shingle_sets(
    n_words: int, docs: pa.Table, members: pa.Table
) -> Iterator[Columns]:
    texts = docs["text"].take(find_row_positions(docs, members))
    for row_slice in arrays.slices(texts):
        hashes, offsets = minhash.shingles(texts[row_slice], n_words)
        sorted_hashes = map(np.sort, np.split(hashes.view(np.int64), offsets[1:-1]))
        shingle_sets = [
            doc_hashes[arrays.find_run_starts(doc_hashes)]
            for doc_hashes in sorted_hashes
        ]
        yield {
            **dict(zip(members.column_names, members[row_slice].columns)),
            "shingles": shingle_sets,
        }


def _signatures_to_matrix(signatures: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)


def _compute_candidate_mask(
    pruner: minhash.BayesianPruner, left: pa.Array, right: pa.Array
) -> pa.Array:
    left, right = (
        _signatures_to_matrix(side.to_numpy(zero_copy_only=False))
        for side in (left, right)
    )
    pair_indices = np.arange(len(left))
    return pa.array(np.isin(pair_indices, pruner.survivors(left, pair_indices, right)))


def _find_candidate_edges(
    pruner: minhash.BayesianPruner, _: tuple, tile: list[tuple]
) -> Iterator[tuple]:
    """Yield (row, root) edges of a forest connecting candidate pairs, skipping visited rows."""
    rows, signatures = zip(*tile)
    signatures = _signatures_to_matrix(signatures)
    unvisited = np.ones(len(rows), bool)
    for root in range(len(rows)):
        frontier, unvisited[root] = [root] * int(unvisited[root]), False
        while frontier and unvisited.any():
            neighbours = pruner.survivors(
                signatures, np.flatnonzero(unvisited), signatures[frontier.pop()]
            )
            unvisited[neighbours] = False
            frontier += neighbours.tolist()
            yield from ((rows[index], rows[root]) for index in neighbours)


def _verify_candidate_pairs(
    pruner: minhash.BayesianPruner, threshold: Fraction, key: tuple, tile: list[tuple]
) -> Iterator[tuple]:
    """Return (row, root, degree) for documents with a verified edge in the block pair `tile`."""
    _, low, high = key
    rows, signatures, weights, sizes, deltas, blocks = zip(*tile)
    signatures, (weights, sizes, blocks) = _signatures_to_matrix(signatures), np.array(
        [weights, sizes, blocks]
    )
    shingle_sets = _DeltaEncodedSets(deltas)
    roots = np.arange(len(rows))
    degrees = np.zeros(len(rows), np.int64)
    right_indices = np.flatnonzero(blocks == high)
    for left in np.flatnonzero(blocks == low):
        candidates = right_indices[left + 1 :] if low == high else right_indices
        if len(candidates) and len(
            candidates := pruner.survivors(signatures, candidates, signatures[left])
        ):
            # Jaccard similarity, expressed as twice the intersection over twice the union.
            size_sums = sizes[left] + sizes[candidates]
            distances = shingle_sets.distances(left, candidates)
            is_similar = (size_sums - distances) * threshold.denominator >= (
                size_sums + distances
            ) * threshold.numerator
            candidates = candidates[is_similar]
            degrees[left] += weights[candidates].sum()
            degrees[candidates] += weights[left]
            arrays.union_sets(roots, np.full(len(candidates), left), candidates)
    return (
        (rows[index], rows[roots[index]], int(degrees[index]))
        for index in np.flatnonzero(degrees)
    )


class _DeltaEncodedSets:
    """Sets stored as deltas from a common base set.

    The symmetric difference of two sets equals the symmetric difference of their deltas.
    """

    def __init__(self, deltas: tuple[np.ndarray, ...]):
        self._sizes = np.array([len(delta) for delta in deltas])
        self._starts = np.cumsum(self._sizes) - self._sizes
        distinct, self._elements = np.unique(
            np.concatenate(deltas), return_inverse=True
        )
        self._marks = np.zeros(len(distinct), bool)

    def distances(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the size of the symmetric difference between set `index` and each of `others`."""
        delta = self._elements[self._starts[index] :][: self._sizes[index]]
        sizes = self._sizes[others]
        self._marks[delta] = True
        hits = np.flatnonzero(
            self._marks[
                self._elements[arrays.concat_ranges(self._starts[others], sizes)]
            ]
        )
        self._marks[delta] = False
        intersection_sizes = np.diff(np.searchsorted(hits, np.cumsum(sizes)), prepend=0)
        return len(delta) + sizes - 2 * intersection_sizes


def _drop_rows(docs: pa.Table, dropped: pa.Table) -> Iterator[Columns]:
    filtered = docs.filter(
        pc.invert(pc.is_in(docs["row"], dropped["row"].combine_chunks()))
    )
    yield {"text": filtered["text"], "others": filtered["others"]}
