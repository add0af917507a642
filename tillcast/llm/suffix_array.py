"""Suffix array construction, longest common prefix (LCP) arrays and pattern search for one shard."""

from collections.abc import Iterator

import numpy as np

from tillcast.llm.arrays import sliding_uint64, is_run_start


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix of non-negative `symbols`, in lexicographic order.

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes are first ranked by
    as many symbols as fit into a machine word. Each pass then sorts only the groups that are still tied, by the
    rank of the suffix `depth` symbols ahead, which doubles the length of the sorted prefix.
    """
    n = len(symbols)
    position_bits = n.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = max(1, (63 - position_bits) // symbol_bits)
    padded = np.zeros(n + depth, np.int64)
    keys = np.zeros(n, np.int64)
    np.add(symbols, 1, out=padded[:n], dtype=np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]

    suffix_array = np.empty(n, np.int64)
    rank_by_suffix = np.zeros(n + 1, np.int32)
    slots = suffixes = np.arange(n)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, position_bits)
        suffix_array[slots] = suffixes
        is_group_start = is_run_start(keys)
        ranks = np.maximum.accumulate(slots * is_group_start) + 1
        rank_by_suffix[suffixes] = ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[tied] << position_bits | rank_by_suffix.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort (key, position) pairs by key. Packing each into an int64, if it fits, is several times faster than argsort."""
    if int(keys.max()).bit_length() + position_bits > 63:
        by_key = np.argsort(keys)
        return keys[by_key], positions[by_key]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & ((1 << position_bits) - 1)


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix array entry and its predecessor, or 0 for the first entry.

    As in Kasai et al. (2001), suffixes are visited in text order, where dropping the first byte of a match leaves
    a match. A suffix whose predecessor also advances by one byte reuses the previous length minus one, with no
    further comparison. The remaining suffixes are independent, so their comparisons are vectorized.
    """
    n = len(data)
    predecessor = np.full(n, n)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        data[:-1] == data.take(predecessor[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _compute_match_lengths(
        data, irreducible, predecessor[irreducible]
    )
    return (
        np.repeat(match_ends, np.diff(irreducible, append=n))[suffix_array]
        - suffix_array
    )


def _compute_match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data).copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    n_compared = 0
    while len(pairs):
        difference = chunks[left] ^ chunks[right]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        lengths[pairs] = equal_bytes.astype(np.int64) + n_compared
        n_compared += 8
        active = np.flatnonzero(equal_bytes == 8)
        active = active[max_lengths[pairs[active]] > n_compared]
        pairs = pairs[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.minimum(lengths, max_lengths)


def find_matching_ranges(
    symbols: np.ndarray, suffix_array: np.ndarray, pattern: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Binary-search for every suffix of `pattern`, extending matches one symbol at a time.

    Yields `(length, starts, low, high)` for each length at which any suffix still matches: the `length` symbols
    from `pattern[starts[i]]` occur exactly at `suffix_array[low[i]:high[i]]`. Negative pattern symbols match nothing.
    `pattern` must end in a negative sentinel, and `symbols` in a sentinel that does not occur in `pattern`.
    """
    starts = np.flatnonzero(pattern >= 0)
    first_symbols = symbols[suffix_array]
    low, high = (
        np.searchsorted(first_symbols, pattern[starts], side)
        for side in ("left", "right")
    )
    length = 1
    while (found := low < high).any():
        starts, low, high = starts[found], low[found], high[found]
        yield length, starts, low, high
        targets = pattern[starts + length]
        low = _find_lower_bound(symbols[length:], suffix_array, targets, low, high)
        high = _find_lower_bound(symbols[length:], suffix_array, targets + 1, low, high)
        length += 1


def _find_lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below_target = symbols[suffix_array[middle]] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low
