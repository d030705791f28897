"""A character 4-gram language model of words.

A symbol is a letter's 16-bit code, or `BREAK` between words. Four symbols are packed into a 64-bit key, with the
most recent in the lowest bits. Each word's history is padded with breaks, so n-grams never cross word boundaries.
"""

import numpy as np

from lotmill.llm.support import ragged
from lotmill.llm.support.hashing import KeyIndex

BREAK = 0
ORDER = 4
SYMBOL_BITS = 16


def last_symbols(keys: np.ndarray, count: int) -> np.ndarray:
    return keys & np.uint64((1 << SYMBOL_BITS * count) - 1)


def ngram_keys(symbols: np.ndarray) -> np.ndarray:
    """Return the packed key of the n-gram ending at each symbol."""
    symbols_u64 = symbols.astype(np.uint64)
    keys = symbols_u64.copy()
    same_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        same_word[lag:] &= symbols[:-lag] != BREAK
        keys[lag:] |= (symbols_u64[:-lag] * same_word[lag:]) << (SYMBOL_BITS * lag)
    return keys


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    runs = ragged.run_offsets(keys[order])
    return keys[order[runs[:-1]]], ragged.sums(counts[order], runs)


class CharacterModel:
    """Character n-gram model with interpolated Witten-Bell smoothing."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._orders = []
        for order in range(1, ORDER + 1):
            ngrams, ngram_counts = _sum_by_key(last_symbols(keys, order), counts)
            history_offsets = ragged.run_offsets(ngrams >> SYMBOL_BITS)
            history_ids = ragged.parent_indices(history_offsets)
            n_successors = np.diff(history_offsets)
            mass = ragged.sums(ngram_counts, history_offsets) + n_successors
            probability = (
                ngram_counts + n_successors[history_ids] * np.exp(-self.costs(ngrams))
            ) / mass[history_ids]
            backoff_costs = np.append(-np.log(n_successors / mass), 0)
            history_index = KeyIndex(ngrams[history_offsets[:-1]] >> SYMBOL_BITS)
            self._orders.append(
                (KeyIndex(ngrams), -np.log(probability), history_index, backoff_costs)
            )

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last symbol given its history."""
        costs = np.zeros(len(keys))
        unmatched = np.arange(len(keys))
        for order in range(len(self._orders), 0, -1):
            ngram_index, ngram_costs, history_index, backoff_costs = self._orders[
                order - 1
            ]
            suffixes = last_symbols(keys[unmatched], order)
            ngram_ids = ngram_index.find(suffixes)
            costs[unmatched[ngram_ids >= 0]] += ngram_costs[ngram_ids[ngram_ids >= 0]]
            unmatched = unmatched[ngram_ids < 0]
            costs[unmatched] += backoff_costs[
                history_index.find(suffixes[ngram_ids < 0] >> SYMBOL_BITS)
            ]
        costs[unmatched] += SYMBOL_BITS * np.log(2)
        return costs
