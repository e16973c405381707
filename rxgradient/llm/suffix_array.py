"""Suffix array, longest common prefix (LCP) array and maximal repeat algorithms.

Inputs are integer arrays that end with a unique sentinel symbol.
"""

import numpy as np

from rxgradient.llm.arrays import run_start_mask, duplicate_run_mask

# Target limit on the number of symbols compared in one vectorised step.
_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes still tied.
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    unresolved = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while len(unresolved):
        is_run_start = run_start_mask(keys)
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_run_start
        )
        unresolved = unresolved[duplicate_run_mask(is_run_start)]
        tied = suffix_array[unresolved]
        keys = rank[tied] * len(symbols) + rank[tied + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys, prefix_length = (
            tied[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor.

    Only irreducible pairs (those preceded by different symbols) are compared. Any other LCP is one
    less than that of the previous text position (Kärkkäinen, Manzini and Puglisi, 2009). This
    bounds the work at O(n log n) comparisons, even for a text of one repeated word.
    """
    size = len(symbols)
    positions = np.arange(size)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size - 1, suffix_array[:-1])
    irreducible = symbols[positions - 1] != symbols[predecessor - 1]
    irreducible[[0, suffix_array[0], (suffix_array[0] + 1) % size]] = True

    lcp = np.zeros(size, np.int64)
    active = np.flatnonzero(
        irreducible & (symbols == symbols[predecessor]) & (positions != predecessor)
    )
    match_length = 1
    while len(active):
        offsets = match_length + np.arange(
            max(1, min(match_length, _COMPARISON_BATCH_SIZE // len(active)))
        )
        suffix_symbols = symbols.take(active[:, None] + offsets, mode="clip")
        mismatches = suffix_symbols != symbols.take(
            predecessor[active, None] + offsets, mode="clip"
        )
        done = mismatches.any(axis=1)
        lcp[active[done]] = match_length + mismatches[done].argmax(axis=1)
        active = active[~done]
        match_length = match_length + len(offsets)

    last_irreducible = np.maximum.accumulate(positions * irreducible)
    return (lcp[last_irreducible] - (positions - last_irreducible))[suffix_array]


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer repeat.

    Suffixes that start with the same repeat form an LCP interval of the suffix array. The deepest
    interval containing a suffix gives its longest repeat, which is right-maximal. It is also
    left-maximal unless the suffix at the previous text position lies in a deeper interval.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]
