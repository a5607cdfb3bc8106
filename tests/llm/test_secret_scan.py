"""Tests for the secret scanner's conditional random field (CRF) tagger. All test data is synthetic."""

from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from waitline.llm import crf


def compute_path_score(tags, scores, transitions):
    padded_tags = [crf.OUTSIDE, *tags, crf.OUTSIDE]
    return (
        scores[range(len(tags)), list(tags)].sum()
        + transitions[padded_tags[:-1], padded_tags[1:]].sum()
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    for _ in range(30):
        scores, transitions = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
        best_path = max(
            product(crf.TAGS, repeat=5),
            key=lambda tags: compute_path_score(tags, scores, transitions),
        )
        assert crf.viterbi(scores, transitions) == list(best_path)


def test_decoding_only_candidate_spans_matches_full_viterbi():
    rng, n_skipped = np.random.default_rng(1), 0
    for _ in range(200):
        scores = 3 * rng.normal(size=(40, 3)) + [7, 0, 0]
        transitions = rng.normal(size=(3, 3))
        tags = [None] * 40
        for start, stop in crf.find_candidate_spans(scores, transitions):
            tags[start:stop] = crf.viterbi(scores[start:stop], transitions)
        assert [tag or crf.OUTSIDE for tag in tags] == crf.viterbi(scores, transitions)
        n_skipped += tags.count(None)
    assert n_skipped > 3000


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    batch = [(rng.integers(0, 4, (n, 2)), rng.integers(0, 3, n)) for n in (1, 4)]
    weights = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))

    def compute_loss():
        total = 0
        for features, tags in batch:
            scores = weights[features].sum(axis=1)
            path_scores = [
                compute_path_score(path, scores, transitions)
                for path in product(crf.TAGS, repeat=len(tags))
            ]
            total += np.logaddexp.reduce(path_scores) - compute_path_score(
                tags, scores, transitions
            )
        return total

    for params, gradients in zip(
        (weights, transitions), crf.compute_gradients(batch, weights, transitions)
    ):
        for index in np.ndindex(params.shape):
            loss_before = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )
