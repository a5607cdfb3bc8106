"""A linear-chain conditional random field (CRF) over BIO tags: begin, inside and outside.

The score of a tag sequence is the sum of its tokens' feature weights and its transition weights.
Every sequence is implicitly preceded and followed by an outside tag.
"""

from collections.abc import Iterator, Sequence

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    n_features: int,
    epochs: int = 6,
    batch_size: int = 64,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximum likelihood, using AdaGrad with light L2 regularisation.

    Each sequence is a matrix of feature indices, one row per token, paired with its tags.
    """
    weights = np.zeros((n_features, len(TAGS)))
    transitions = np.zeros((len(TAGS), len(TAGS)))
    squared_grad_sums = [np.full_like(weights, 1.0), np.full_like(transitions, 1.0)]
    by_length = sorted(sequences, key=lambda sequence: len(sequence[1]))
    batches = [
        by_length[start : start + batch_size]
        for start in range(0, len(by_length), batch_size)
    ]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            grads = compute_gradients(batches[batch_index], weights, transitions)
            for params, grad, squared_grad_sum in zip(
                (weights, transitions), grads, squared_grad_sums
            ):
                grad += 0.002 * params
                squared_grad_sum += grad**2
                params -= 0.4 * grad / np.sqrt(squared_grad_sum)
    return weights, transitions


def compute_gradients(
    batch: Sequence[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients (expected minus observed counts) using forward-backward."""
    features, tags = map(np.concatenate, zip(*batch))
    lengths = np.array([len(sequence_tags) for _, sequence_tags in batch])
    # Pad all sequences to the same length, at both ends, with tokens constrained to the outside tag.
    steps = np.arange(lengths.max() + 2)
    is_token = (steps > 0) & (steps <= lengths[:, None])
    observed = np.zeros((*is_token.shape, len(TAGS)))
    observed[..., OUTSIDE] = 1
    potentials = observed.copy()
    scores = weights[features].sum(axis=1)
    potentials[is_token] = np.exp(scores - scores.max(axis=1, keepdims=True))
    observed[is_token] = np.eye(len(TAGS))[tags]

    transition_potentials = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for step in steps[1:]:
        forward[:, step] = _normalise(
            forward[:, step - 1] @ transition_potentials * potentials[:, step]
        )
        backward[:, -1 - step] = _normalise(
            (backward[:, -step] * potentials[:, -step]) @ transition_potentials.T
        )
    left_messages = forward[:, :-1]
    right_messages = (backward * potentials)[:, 1:]
    right_messages = right_messages / (
        left_messages @ transition_potentials * right_messages
    ).sum(axis=-1, keepdims=True)
    expected_transitions = (
        np.einsum("nti,ntj->ij", left_messages, right_messages) * transition_potentials
    )
    observed_transitions = np.einsum("nti,ntj->ij", observed[:, :-1], observed[:, 1:])

    residuals = np.repeat(
        (_normalise(forward * backward) - observed)[is_token], features.shape[1], axis=0
    )
    feature_grads = [
        np.bincount(features.ravel(), residuals[:, tag], len(weights)) for tag in TAGS
    ]
    return np.column_stack(feature_grads), expected_transitions - observed_transitions


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tag sequence, given each token's score for each tag."""
    best_scores = np.where(np.equal(TAGS, OUTSIDE), 0, -np.inf)
    backpointers = []
    for token_scores in scores:
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0).tolist())
        best_scores = path_scores.max(axis=0) + token_scores
    tag = int((best_scores + transitions[:, OUTSIDE]).argmax())
    tags = []
    for prev_tags in reversed(backpointers):
        tags.append(tag)
        tag = prev_tags[tag]
    return tags[::-1]


def find_candidate_spans(
    scores: np.ndarray, transitions: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return the only spans in which :func:`viterbi` can assign a tag other than outside.

    Retagging a span of the best sequence as outside cannot raise its score. A token is therefore outside
    unless it is in a span whose gain, under the most favourable tags and transitions, is at least 0.
    """
    relative_transitions = transitions - transitions[OUTSIDE, OUTSIDE]
    max_inner_transition = relative_transitions[BEGIN:, BEGIN:].max()
    boundary_gain = (
        relative_transitions[OUTSIDE, BEGIN:].max()
        + relative_transitions[BEGIN:, OUTSIDE].max()
        - max_inner_transition
    )
    gains = (
        np.maximum(scores[:, BEGIN], scores[:, INSIDE])
        - scores[:, OUTSIDE]
        + max_inner_transition
    )
    if not len(gains) or gains.max() + max(boundary_gain, 0) < 0:
        return iter(())
    prefix_sums = np.append(0, np.cumsum(gains, dtype=np.float64))
    max_span_gain = (
        np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        - np.minimum.accumulate(prefix_sums[:-1])
        + boundary_gain
    )
    boundaries = np.flatnonzero(
        np.diff(max_span_gain >= 0, prepend=False, append=False)
    ).tolist()
    return zip(boundaries[::2], boundaries[1::2])


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
