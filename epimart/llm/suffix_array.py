"""Repeated substring detection using a suffix array and longest common prefix (LCP) array."""

import numpy as np

from epimart.llm.words import Runs


def longest_repeats(sequences: Runs) -> Runs:
    """Return the length of the longest repeated substring starting at each position.

    Values must be small non-negative integers. Both occurrences must be in the same sequence and
    may overlap. Suffixes with a common prefix form an interval of the suffix array, so a suffix's
    deepest interval is given by the larger of its LCPs with its two neighbours.
    """
    sequence_indices = sequences.owners()
    n_sequences = len(sequences.sizes())
    # Give each sequence a disjoint alphabet and a sentinel so they can share one suffix array.
    alphabet_size = int(sequences.values.max(initial=0)) + 2
    positions = np.arange(len(sequence_indices)) + sequence_indices
    symbols = np.repeat(np.arange(n_sequences) * alphabet_size, sequences.sizes() + 1)
    symbols[positions] += sequences.values + 1

    suffixes, ranks = suffix_array(symbols)
    lcp = np.pad(common_prefix_lengths(suffixes, ranks), 1)
    return Runs(np.maximum(lcp[:-1], lcp[1:])[ranks[-1][positions]], sequences.bounds)


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. The sequence must end in a unique sentinel.

    Also returns each suffix's rank by its first 1, 2, 4, ... symbols. Each iteration sorts only
    the suffixes that are still tied, a set that shrinks quickly for natural-language text.
    """
    suffixes = np.arange(len(symbols))
    tied, keys = suffixes.copy(), symbols
    rank, ranks = np.zeros(len(symbols), np.int32), []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        starts = suffixes[tied]
        keys = (rank[starts].astype(np.int64) << 32) + rank[starts + 2 ** len(ranks)]
        ranks.append(rank.copy())
    return suffixes, ranks


def common_prefix_lengths(suffixes: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Compute the LCP length of each pair of adjacent suffixes in the suffix array."""
    lengths = np.zeros(len(suffixes) - 1, np.int64)
    matching = np.arange(len(lengths))
    pairs_by_level = []
    for rank in ranks:
        matching = matching[rank[suffixes[matching]] == rank[suffixes[matching + 1]]]
        pairs_by_level.append(matching)
    for level in reversed(range(len(ranks))):
        rank, pairs = ranks[level], pairs_by_level[level]
        left = suffixes[pairs] + lengths[pairs]
        right = suffixes[pairs + 1] + lengths[pairs]
        lengths[pairs] += (rank[left] == rank[right]) * 2**level
    return lengths


def repeat_coverage_mask(repeats: Runs, min_length: int) -> Runs:
    """Return a mask of the positions covered by any repeat of at least ``min_length``."""
    positions = np.arange(len(repeats.values))
    ends = np.where(repeats.values >= min_length, positions + repeats.values, 0)
    return Runs(np.maximum.accumulate(ends) > positions, repeats.bounds)
