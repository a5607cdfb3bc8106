"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and permuted LCP arrays.

A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type* otherwise. An S-type
suffix that follows an L-type suffix is *leftmost S-type* (LMS). Given the order of the LMS suffixes, a
left-to-right scan induces the order of all L-type suffixes, and a right-to-left scan that of all
S-type suffixes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_EMPTY_SLOT = -1
_SMALL_BATCH_THRESHOLD = 96
_MAX_BATCH_SIZE = 1 << 15


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Symbols must be small non-negative integers."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's predecessor in the suffix array and their longest common prefix (LCP) length.

    The predecessor of the first sorted suffix is the empty suffix at the end of the text. Only
    irreducible LCP values, where the two suffixes are preceded by different symbols, require
    comparisons; every other value is the previous one minus one (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    predecessors = np.empty(size, np.intp)
    predecessors[suffix_array] = np.append(size, suffix_array)[:size]
    padded = np.concatenate([symbols, np.full(size + 8, -1, np.int8)])
    pending = np.flatnonzero(
        (np.roll(padded, 1)[:size] != padded[predecessors - 1]) | (predecessors == size)
    )
    match_ends, offset, width = np.arange(size), 0, 8
    while len(pending):
        windows = sliding_window_view(padded[offset:], width)
        mismatches = windows[pending] != windows[predecessors[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        is_resolved = mismatches[np.arange(len(pending)), first_mismatch]
        match_ends[pending[is_resolved]] += offset + first_mismatch[is_resolved]
        pending = pending[~is_resolved]
        offset = offset + width
        width = min(2 * width, size + 8, 8 * size // max(len(pending), 1))
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    initial_order = buckets.induce(lms_positions)
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    all_unique = ranks.max() + 1 == len(ranks)
    return buckets.induce(
        sorted_lms if all_unique else lms_positions[_sort_suffixes(ranks)]
    )


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. In a run of equal symbols, all suffixes take the type of the last."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat((text[:-1] < text[1:])[run_ends], np.diff(run_ends, prepend=-1)), True
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, which extends from one LMS position to the next."""
    starts, lengths = (
        lms_positions[order],
        np.diff(lms_positions, append=lms_positions[-1])[order] + 1,
    )
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    is_new_rank = np.ones(len(order), bool)
    if len(same_length):
        lengths = lengths[same_length]
        offsets = np.cumsum(lengths) - lengths
        positions = np.arange(lengths.sum())
        current, previous = (
            text[np.repeat(starts[indices] - offsets, lengths) + positions]
            for indices in (same_length, same_length - 1)
        )
        is_new_rank[same_length] = np.logical_or.reduceat(current != previous, offsets)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


class _Buckets:
    """Bucket layout of the suffix array: one bucket per symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(text)
        s_type_counts = np.bincount(text, is_s_type).astype(np.intp)
        # NumPy sorts 16-bit keys in linear time.
        self._text = text = text.astype(np.int16 if len(sizes) < 1 << 15 else np.int32)
        self._from_left = np.cumsum(sizes) - sizes
        self._from_right = len(text) - np.cumsum(sizes)
        sub_bucket_sizes = np.column_stack(
            [sizes - s_type_counts, s_type_counts]
        ).ravel()
        self._holds_smaller = np.repeat(
            np.tile([False, True], len(sizes)), sub_bucket_sizes
        )
        self._larger_before = np.roll(np.where(is_s_type, -1, text), 1)
        self._smaller_before = np.roll(np.where(is_s_type, text, -1), 1)
        self._smaller_before[0] = -1

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        reverse_order = np.zeros(len(self._text), np.intp)
        _append_to_buckets(
            reverse_order,
            self._from_right.copy(),
            lms_positions[::-1],
            self._text[lms_positions[::-1]],
        )
        forward_order = np.where(self._holds_smaller, reverse_order[::-1], _EMPTY_SLOT)
        _scan(forward_order, self._from_left.copy(), self._larger_before)
        reverse_order = np.where(self._holds_smaller, _EMPTY_SLOT, forward_order)[
            ::-1
        ].copy()
        reverse_order[-1] = len(self._text) - 1
        _scan(reverse_order, self._from_right.copy(), self._smaller_before)
        return reverse_order[::-1]


def _scan(order: np.ndarray, heads: np.ndarray, preceding_buckets: np.ndarray) -> None:
    """Run one induction pass: for each entry, append the preceding suffix to its bucket if it has one in this pass.

    All entries up to the next empty slot are final, so they are processed as one vectorized batch.
    For small batches, as in a long run of one symbol, a scalar loop is faster.
    """
    order_view = memoryview(order)
    heads_view = memoryview(heads)
    buckets_view = memoryview(preceding_buckets)
    position = 0
    lookahead = 4 * _SMALL_BATCH_THRESHOLD
    while position < len(order):
        batch = order[position : position + lookahead]
        if batch[first_empty := int(batch.argmin())] == _EMPTY_SLOT:
            batch = batch[:first_empty]
        if len(batch) >= _SMALL_BATCH_THRESHOLD:
            buckets = preceding_buckets[batch]
            induced = (buckets >= 0).nonzero()[0]
            _append_to_buckets(order, heads, batch[induced] - 1, buckets[induced])
            position = position + len(batch)
            lookahead = min(4 * len(batch), _MAX_BATCH_SIZE)
            continue
        for suffix in order_view[position : position + _SMALL_BATCH_THRESHOLD]:
            if (bucket := buckets_view[suffix]) >= 0:
                order_view[free_slot := heads_view[bucket]] = suffix - 1
                heads_view[bucket] = free_slot + 1
        position = position + _SMALL_BATCH_THRESHOLD
        lookahead = 16 * _SMALL_BATCH_THRESHOLD


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    sort_order = buckets.argsort(kind="stable")
    buckets, indices = buckets[sort_order].astype(np.intp), np.arange(len(buckets))
    run_starts = indices.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    slots = heads[buckets] + indices - np.maximum.accumulate(run_starts)
    order[slots] = suffixes[sort_order]
    heads[buckets] = slots + 1
