"""Bin packing for a bounded set of items, using best-fit decreasing followed by swap-based local search."""

from bisect import bisect_left, insort

import numpy as np


def pack_items(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items into bins and return each item's bin ID. IDs are consecutive and start at 0."""
    bin_ids = improve_by_swaps(sizes, best_fit_decreasing(sizes, capacity), capacity)
    return np.unique(bin_ids, return_inverse=True)[1]


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin they fit in, and return each item's bin ID."""
    bin_ids = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids[item] = bin_id
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth lower bound on the number of bins.

    For any threshold k up to half the capacity, an item that leaves less than k free cannot share a bin with any
    item of size k or more.
    """
    counts = np.bincount(sizes, minlength=capacity + 2)
    suffix_counts = np.cumsum(counts[::-1])[::-1]
    suffix_sums = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
    thresholds = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity - thresholds + 1
    bounds = (
        suffix_counts[large_cutoffs]
        - (suffix_sums[large_cutoffs] - suffix_sums[thresholds]) // capacity
    )
    return int(max(bounds.max(), suffix_counts[capacity // 2 + 1]))


def improve_by_swaps(
    sizes: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Improve a packing by local search, using single-item moves and 1-for-1 or 2-for-1 swaps between underfull bins.

    Every step increases the sum of squared bin loads, which concentrates items in fewer bins.
    The search stops when no improving step remains or the lower bound is reached.
    """
    bin_ids = bin_ids.copy()
    loads = np.bincount(bin_ids, weights=sizes).astype(np.int64)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    # A swap involves two bins and may be found from either one, so rescan all bins after any improvement.
    improved = True
    while improved:
        improved = False
        movable_items = np.flatnonzero(loads[bin_ids] < capacity)
        for current_bin in np.argsort(loads, kind="stable").tolist():
            while 0 < loads[current_bin] < capacity:
                if np.count_nonzero(loads) <= lower_bound:
                    return bin_ids
                if not _apply_best_swap(
                    current_bin, movable_items, sizes, bin_ids, loads, capacity
                ):
                    break
                improved = True
                movable_items = movable_items[loads[bin_ids[movable_items]] < capacity]
    return bin_ids


def _apply_best_swap(
    current_bin: int,
    movable_items: np.ndarray,
    sizes: np.ndarray,
    bin_ids: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> bool:
    """Swap up to two items in ``current_bin`` for at most one from another bin. Return False if no swap improves."""
    in_current_bin = bin_ids[movable_items] == current_bin
    other_items = movable_items[~in_current_bin]
    if not len(other_items):
        return False
    totals, candidates = _enumerate_swap_candidates(
        movable_items[in_current_bin], sizes
    )
    # Each item in another bin gives two possible swaps with that bin: receive the item, or receive nothing.
    other_loads = np.tile(loads[bin_ids[other_items]], 2)
    incoming_sizes = np.concatenate(
        [sizes[other_items], np.zeros(len(other_items), np.int64)]
    )
    # The gain is convex in the load change, so only the smallest and largest feasible candidates need checking.
    smallest = np.searchsorted(
        totals, incoming_sizes - (capacity - loads[current_bin])
    ).clip(max=len(totals) - 1)
    largest = (
        np.searchsorted(totals, incoming_sizes + (capacity - other_loads), side="right")
        - 1
    )
    candidate_indices = np.stack([smallest, largest])
    load_deltas = incoming_sizes - totals[candidate_indices]
    is_feasible = (loads[current_bin] + load_deltas <= capacity) & (
        other_loads - load_deltas <= capacity
    )
    gains = is_feasible * load_deltas * (loads[current_bin] - other_loads + load_deltas)
    best_row, best_swap = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_row, best_swap] <= 0:
        return False
    item = other_items[best_swap % len(other_items)]
    other_bin = bin_ids[item]
    outgoing_items = candidates[candidate_indices[best_row, best_swap]]
    bin_ids[outgoing_items[outgoing_items >= 0]] = other_bin
    if best_swap < len(other_items):
        bin_ids[item] = current_bin
    loads[current_bin] += load_deltas[best_row, best_swap]
    loads[other_bin] -= load_deltas[best_row, best_swap]
    return True


def _enumerate_swap_candidates(
    items: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct total sizes of up to two items, and an item pair for each, padded with -1."""
    items = items[np.argsort(sizes[items], kind="stable")]
    is_redundant = np.zeros(len(items), bool)
    is_redundant[2:] = sizes[items[2:]] == sizes[items[:-2]]
    items = np.concatenate([[-1, -1], items[~is_redundant]])
    indices = np.arange(len(items))
    pairs = items[np.argwhere(indices[:, None] < indices)]
    totals, first_indices = np.unique(
        np.where(pairs < 0, 0, sizes[pairs]).sum(axis=1), return_index=True
    )
    return totals, pairs[first_indices]
