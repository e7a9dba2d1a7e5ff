from itertools import pairwise, product

import numpy as np

from tallygrid.llm.crf import ChainCrf, SequenceBatch, split_by_sequence


def make_chains(lengths, token_types, n_types):
    """Build a sequence batch with one distinct feature per token type."""
    return SequenceBatch(
        np.array(lengths), np.array(token_types), n_types, *[np.arange(n_types)] * 2
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(
        *(rng.normal(size=size).astype(np.float32) for size in [(3, 4), (3, 3)])
    )
    batch = make_chains([3, 0, 6, 1, 6], rng.integers(0, 4, 16), 4)
    results = (batch.kinds, crf.marginals(batch), crf.viterbi(batch))
    for token_types, marginals, best_path in zip(
        *(split_by_sequence(batch, result) for result in results)
    ):
        potentials = {
            path: np.exp(
                sum(
                    crf.weights[label, token_type]
                    for label, token_type in zip(path, token_types)
                )
                + sum(crf.transitions[transition] for transition in pairwise(path))
            )
            for path in product(range(3), repeat=len(token_types))
        }
        assert tuple(best_path) == max(potentials, key=potentials.get)
        for pos, label in np.ndindex(marginals.shape):
            expected = sum(
                potential
                for path, potential in potentials.items()
                if path[pos] == label
            ) / sum(potentials.values())
            assert abs(marginals[pos, label] - expected) < 1e-5


def test_training_learns_label_transitions():
    # Labels alternate, and only the first token of each sequence has an informative feature.
    batch = make_chains([5] * 40, [0, 2, 2, 2, 2, 1, 2, 2, 2, 2] * 20, 3)
    labels = np.array([0, 1, 0, 1, 0, 1, 0, 1, 0, 1] * 20)
    crf = ChainCrf.fit(batch, labels, (2, 3), passes=60)
    assert (crf.viterbi(batch) == labels).all()
    assert crf.marginals(batch)[np.arange(200), labels].min() > 0.8
