"""NumPy routines for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature: its minimum element under each of many permutations.
Two sets agree at a signature position with a probability equal to their Jaccard similarity. Every
tree node samples 1 / threshold positions on average and has one child per value at each position, so
a pair at the threshold shares one node per level in expectation, while less similar pairs share
fewer at each level.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

NUM_PERMUTATIONS = 128
MINHASH_DTYPE = np.dtype("<u2")

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_ROW_BATCH_SIZE = 1024
_MAX_TREES = 1000


@dataclass(frozen=True)
class ChosenPathLSH:
    """LSH scheme that links texts whose word shingles have a Jaccard similarity of at least ``threshold_pct``.

    ``recall`` is the minimum probability of finding a pair that is exactly at the threshold and is
    followed to the last of the ``depths``; it determines the number of trees. More similar pairs, and
    those resolved at an earlier depth, are missed far less often. A node counts as small if at most
    ``node_limit`` of its members are outside its largest group of already linked documents.
    """

    shingle_words: int = 5
    threshold_pct: int = 75
    recall: float = 0.995
    depths: tuple[int, ...] = (4, 6, 8)
    node_limit: int = 512

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A non-empty text shorter than a shingle counts as one."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        width = min(self.shingle_words, len(words))
        shingles = hashes[: len(words) - width + 1].copy()
        for offset in range(1, width):
            shingles *= _GOLDEN_GAMMA
            shingles += hashes[offset : offset + len(shingles)]
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def roots(self) -> np.ndarray:
        """Return the root nodes of enough independent trees to reach the target recall."""
        agreement, pmf = _agreement_distribution(self.threshold_pct / 100)
        min_children, extra_child_prob = divmod(100 / self.threshold_pct, 1)
        collision_prob = np.ones_like(agreement)
        for _ in range(self.depths[-1]):
            miss_prob = 1 - agreement * collision_prob
            collision_prob = 1 - miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        collision_prob[: self.min_agreement] = 0
        for n_trees in range(1, _MAX_TREES):
            if pmf @ (1 - (1 - collision_prob) ** n_trees) >= self.recall:
                return _splitmix64(np.arange(n_trees, dtype=np.uint64))
        raise ValueError(f"A recall of {self.recall} is out of reach.")

    def descend(
        self,
        nodes: np.ndarray,
        row_indices: np.ndarray,
        signatures: np.ndarray,
        levels: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the descendant nodes ``levels`` levels down, and each one's row index in ``signatures``."""
        for _ in range(levels):
            n_children = (100 / self.threshold_pct + (nodes >> 11) / 2.0**53).astype(
                np.intp
            )
            parents = np.repeat(np.arange(len(nodes)), n_children)
            child_indices = (
                np.arange(len(parents)) - (np.cumsum(n_children) - n_children)[parents]
            )
            seeds = _splitmix64(nodes[parents] + child_indices.astype(np.uint64))
            row_indices = row_indices[parents]
            nodes = _splitmix64(
                seeds ^ signatures[row_indices, seeds % NUM_PERMUTATIONS]
            )
        return nodes, row_indices

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching signature positions for a pair to be verified. Uses 2% of the false-negative budget."""
        _, pmf = _agreement_distribution(self.threshold_pct / 100)
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 50))

    def may_link(
        self,
        signature: np.ndarray,
        size: int,
        other_signatures: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the other sets that pass the size and signature filters against the given set."""
        passes_size_filter = 100 * np.minimum(
            size, other_sizes
        ) >= self.threshold_pct * np.maximum(size, other_sizes)
        return passes_size_filter & (
            (other_signatures == signature).sum(axis=1, dtype=np.uint8)
            >= self.min_agreement
        )

    def linked_groups(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Cluster sets by exact Jaccard similarity, labelling each with the smallest index in its component."""
        sizes = np.array([len(members) for members in sets])
        overlap = _pairwise_intersection_sizes(sets, sizes)
        return label_components(
            (overlap > 0)
            & (100 * overlap >= self.threshold_pct * (sizes[:, None] + sizes - overlap))
        )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        new_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]


def compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return a non-empty set's minimum element under each permutation, XOR-folded to 16 bits."""
    elements = (shingles >> 32).astype(np.uint32)[:, None]
    batches = (
        elements[start : start + _ROW_BATCH_SIZE]
        for start in range(0, len(elements), _ROW_BATCH_SIZE)
    )
    min_hashes = np.minimum.reduce(
        [(batch * _PERMUTATIONS).min(axis=0) for batch in batches]
    )
    return (min_hashes ^ min_hashes >> 16).astype(MINHASH_DTYPE)


def unpack_signatures(packed: Sequence[bytes]) -> np.ndarray:
    """Deserialize packed MinHash signatures into a matrix with one row per set."""
    return np.frombuffer(b"".join(packed), MINHASH_DTYPE).reshape(-1, NUM_PERMUTATIONS)


def _pairwise_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets, multiplying incidence matrices of shared elements."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.append(False, elements[1:] == elements[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for first_column in range(0, n_columns, 4096):
        start, stop = np.searchsorted(columns, [first_column, first_column + 4096])
        incidence = np.zeros(
            (len(sets), min(4096, n_columns - first_column)), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] - first_column] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _agreement_distribution(similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each possible fraction of matching signature positions and its binomial probability at this similarity."""
    n_matches = np.arange(NUM_PERMUTATIONS + 1)
    coefficients = np.array([float(math.comb(NUM_PERMUTATIONS, k)) for k in n_matches])
    return n_matches / NUM_PERMUTATIONS, coefficients * similarity**n_matches * (
        1 - similarity
    ) ** (NUM_PERMUTATIONS - n_matches)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = (
    _splitmix64(np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32).astype(np.uint32)
    | 1
)
