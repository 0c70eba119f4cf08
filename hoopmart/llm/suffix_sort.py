"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004), vectorised over buckets.

Multikey quicksort is fast when suffixes differ early, but rescans long common prefixes at every
level. It therefore stops at a shallow depth, and blind tries sort the groups that are still tied.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hoopmart.llm.arrays import sliding_uint64, offsets_to_segment_ids, run_offsets

SHALLOW_BYTES = 16

_COMPARE_BATCH_SIZE = 2048


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket, then by their first ``depth`` bytes.

    Each suffix must have at least ``depth`` bytes. Returns the suffix array, as indices into
    ``starts``, and a mask of the entries that match an adjacent entry in all ``depth`` bytes.
    """
    order = np.argsort(buckets, kind="stable")
    positions, groups = _find_ties(np.arange(len(order)), buckets[order])
    keys = sliding_uint64(data, ">")
    for offset in range(0, min(SHALLOW_BYTES, depth) - 7, 8):
        suffix_keys = keys[starts + offset].astype(np.uint64)
        positions, groups = _quicksort_level(order, positions, groups, suffix_keys)
    return order, _blind_trie_sort(
        order, positions, groups, sliding_window_view(data, depth), starts
    )


def _find_ties(
    positions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in runs of two or more equal labels, and the run start for each."""
    bounds = run_offsets(labels)
    sizes = np.diff(bounds)
    is_tied = sizes > 1
    return positions[np.repeat(is_tied, sizes)], np.repeat(
        positions[bounds[:-1][is_tied]], sizes[is_tied]
    )


def _sort_by_label(
    order: np.ndarray, positions: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Sort ``order`` at ``positions`` by label, in place, and return the sorted labels."""
    sort_idx = np.argsort(labels, kind="stable")
    order[positions] = order[positions[sort_idx]]
    return labels[sort_idx]


def _quicksort_level(
    order: np.ndarray,
    positions: np.ndarray,
    groups: np.ndarray,
    suffix_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run multikey quicksort at one depth and return the groups that are still tied.

    Each group is partitioned three ways around a pivot. The less-than and greater-than partitions
    are split again at this depth, while the equal partition moves on to the next depth.
    """
    tie_groups = np.arange(len(order))
    while len(positions):
        bounds = run_offsets(groups)
        keys = suffix_keys[order[positions]]
        pivots = keys[(bounds[:-1] + bounds[1:]) // 2][offsets_to_segment_ids(bounds)]
        labels = _sort_by_label(
            order, positions, 4 * groups + (keys >= pivots) + (keys > pivots)
        )
        is_equal = labels & 3 == 1
        tied_positions, group_starts = _find_ties(positions[is_equal], labels[is_equal])
        tie_groups[tied_positions] = group_starts
        positions, groups = _find_ties(positions[~is_equal], labels[~is_equal])
    return _find_ties(np.arange(len(order)), tie_groups)


def _blind_trie_sort(
    order: np.ndarray,
    positions: np.ndarray,
    groups: np.ndarray,
    windows: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Sort each group with a blind trie and return a mask of the positions that share a leaf.

    A blind trie stores only a depth per node and one byte per edge. All tries are built together,
    one path per iteration. The first suffix of a subtree becomes a leaf, and one comparison with it
    gives the depth and byte at which each other suffix branches off that leaf's path. Suffixes on
    the same branch form the next subtree. Left-to-right traversal visits branches with smaller
    bytes (shallowest first), then the leaf, then branches with larger bytes (deepest first).
    """
    depth = windows.shape[1]
    num_ranks = 2 * depth + 1
    shares_leaf = np.zeros(len(order), bool)
    while len(positions):
        suffix_starts = starts[order[positions]]
        leaf_starts = starts[order[groups]]
        branch_depth = _first_difference(windows, suffix_starts, leaf_starts)
        edge = windows[suffix_starts, branch_depth]
        leaf_edge = windows[leaf_starts, branch_depth]
        rank = np.select(
            [edge < leaf_edge, edge > leaf_edge],
            [branch_depth, 2 * depth - branch_depth],
            depth,
        )
        labels = _sort_by_label(
            order, positions, (groups * num_ranks + rank) << 8 | edge
        )
        at_leaf = (labels >> 8) - groups * num_ranks == depth
        shares_leaf[_find_ties(positions[at_leaf], labels[at_leaf])[0]] = True
        positions, groups = _find_ties(positions[~at_leaf], labels[~at_leaf])
    return shares_leaf


def _first_difference(
    windows: np.ndarray, suffix_starts: np.ndarray, leaf_starts: np.ndarray
) -> np.ndarray:
    """Return the offset of the first mismatch for each pair of suffixes, or 0 if they are equal."""
    mismatch_offsets = np.zeros(len(suffix_starts), np.int64)
    non_leaf_idx = np.flatnonzero(suffix_starts != leaf_starts)
    for offset in range(0, len(non_leaf_idx), _COMPARE_BATCH_SIZE):
        batch_idx = non_leaf_idx[offset : offset + _COMPARE_BATCH_SIZE]
        mismatch_offsets[batch_idx] = (
            windows[suffix_starts[batch_idx]] != windows[leaf_starts[batch_idx]]
        ).argmax(axis=1)
    return mismatch_offsets
