"""The suffix array of a token stream, shared by the phrase index and the boilerplate search."""

import numpy as np

from podium.llm.arrays import run_start_mask


def sort_suffixes(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of the suffix at each position.

    `symbols` are non-negative integers. With a `depth` of two or more, only that many symbols are
    compared, so suffixes share a rank if and only if they have a common prefix of that length.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    count = len(symbols)
    depth = depth or count
    # Rank 0 is the end-of-stream sentinel, which sorts before every symbol.
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    base = max(count, rank.max()) + 1
    suffix_array = np.arange(count)
    tied = np.arange(count)
    prefix_len = 1
    while len(tied) and prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        starts = suffix_array[tied]
        keys = rank[starts] * base + rank.take(starts + step, mode="clip")
        sort_order = np.argsort(keys)
        starts = starts[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_len += step
    return suffix_array, rank[:count]
