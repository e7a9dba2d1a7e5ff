import random
from itertools import combinations

import numpy as np
import pytest

from tallygrid.llm import jaccard_join, jobs, minhash
from tallygrid.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tallygrid.llm.tasks import map_groups
from tests.llm.support import (
    reference_components,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_clusters(rows):
    shingles_by_doc = {}
    for doc_id, text in rows:
        words = text.lower().split()
        shingles_by_doc[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        }
    docs_by_size = sorted(shingles_by_doc.items(), key=lambda entry: len(entry[1]))
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(docs_by_size, 2)
        if 5 * len(a) >= 4 * len(b) and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return [
        (i, cluster_id, degree, i == cluster_id)
        for i, (degree, cluster_id) in reference_components(
            shingles_by_doc, edges
        ).items()
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
    return " ".join(words)


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(jobs.jaccard_join(spark, sample_dir), brute_force_clusters(rows))


def test_small_blocks_handle_skew_transitive_matches_and_threshold(large_spark):
    rng = random.Random(4)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    texts = [
        apply_random_edits(base_text, rng, rng.randrange(5)) for _ in range(150)
    ] + [base_text.upper()] * 100
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    # 80 and 79 shared shingles out of 100: exactly at the threshold, and just below it.
    texts += [
        generate_text(3, 104),
        generate_text(3, 84),
        generate_text(4, 104),
        generate_text(4, 83),
    ]
    texts += [
        f"{generate_text(5, 60)} {generate_text(seed, 25)}" for seed in range(10, 70)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))[::-1]
    assert_same_rows(
        cluster_by_jaccard(documents(large_spark, rows), block_rows=32),
        brute_force_clusters(rows),
    )


def test_clusters_large_near_duplicate_group_without_pairing_blocks(spark, monkeypatch):
    def map_groups_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    tile_row_counts = []
    base_text = generate_text(1, 120)
    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    rows = [(i, f"{base_text} copy {i}") for i in range(5000)]
    result_df = cluster_by_jaccard(documents(spark, rows), block_rows=32)
    assert_same_rows(result_df, [(i, 0, 4999, i == 0) for i in range(5000)])
    assert tile_row_counts == [0, 0]


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, "a b c"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    rows += [(7, " "), (9, long_text), (8, f"{long_text} more"), (None, "alone")]
    expected = [rows[1], *rows[3:8], *rows[9:]]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, expected)
    )
    assert collect_rows(cluster_by_jaccard(documents(spark, []))) == []


@pytest.mark.parametrize(
    "shared, least, most", [(160, 1, 1), (80, 0, 0), (120, 0, 0.5)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    elements = np.random.default_rng(0).integers(0, 2**64, (2000, 200), np.uint64)
    set_size = 100 + shared // 2
    flattened_sets = np.stack(
        [elements[:, :set_size], elements[:, -set_size:]], axis=1
    ).ravel()
    signatures = minhash.compute_minhashes(
        flattened_sets, np.arange(0, len(flattened_sets), set_size)
    ).astype(np.uint8)
    pruner = minhash.BayesianPruner(0.8, 1e-5)
    candidates = pruner.survivors(signatures, np.arange(1, 4000, 2), signatures[::2])
    assert least <= len(candidates) / 2000 <= most
