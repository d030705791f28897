"""Noisy-OR classifier: a single cue can mark a text as toxic, regardless of the text's length.

A cue is a whole word or one of its character 4-grams or 5-grams, so stems generalise to unseen word forms.
"""

from dataclasses import dataclass

import numpy as np

from lotmill.llm.support import ragged
from lotmill.llm.support.hashing import KeyIndex, mix
from lotmill.llm.toxicity.characters import BREAK, SYMBOL_BITS, ngram_keys
from lotmill.llm.toxicity.spans import Reading

# Pseudo-count of non-toxic texts per cue. Penalises rare cues in favour of those that explain many texts.
_PRIOR_STRENGTH = 2.0
_ADVANCE = 0.5
_PRIOR_ODDS_AGAINST_CUE = 1000
_FITTING_STEPS = 300


def features(decoded: Reading) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit key and span index of every candidate cue in the distinct spans."""
    symbols = decoded.symbols
    word_offsets = np.append(0, np.flatnonzero(symbols == BREAK) + 1)
    positions = ragged.local_indices(word_offsets)
    keys4 = ngram_keys(symbols)
    ends4 = np.flatnonzero(positions >= 2)
    ends5 = np.flatnonzero(positions >= 3)
    keys5 = mix(keys4[ends5 - 1]) + symbols[ends5].astype(np.uint64)
    word_keys = ragged.sums(
        mix((positions << SYMBOL_BITS | symbols).view(np.uint64)), word_offsets
    )
    span_ids = ragged.parent_indices(decoded.offsets).astype(np.int32)
    return (
        np.concatenate([keys4[ends4], keys5, word_keys]),
        span_ids[np.concatenate([ends4, ends5, word_offsets[:-1]])],
    )


def find_cues(decoded: Reading, cue_index: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, cue index) pairs for the cues found in each text."""
    keys, span_ids = features(decoded)
    cue_ids = cue_index.find(keys)
    return decoded.occurrences(span_ids[cue_ids >= 0], cue_ids[cue_ids >= 0])


@dataclass(frozen=True)
class CueModel:
    """Noisy-OR parameters: per-cue activation probabilities (`chances`) and the probability with no cue (`leak`)."""

    cues: KeyIndex
    chances: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        keys: np.ndarray,
        doc_freq: np.ndarray,
        toxic_cues: np.ndarray,
        toxic_offsets: np.ndarray,
        n_texts: int,
    ) -> "CueModel":
        """Fit by expectation-maximisation from each cue's document frequency and the cues in each toxic text.

        A few cues can explain away all examples, leaving equally valid cues with no weight. To prevent this, a
        likely cue also receives a pseudo-count: a fraction of an equal share of each toxic text containing it.
        """
        n_toxic = len(toxic_offsets) - 1
        text_ids = ragged.parent_indices(toxic_offsets)

        def sum_by_cue(text_weights: np.ndarray) -> np.ndarray:
            return np.bincount(toxic_cues, text_weights[text_ids], len(keys))

        posterior = _cue_posterior(
            sum_by_cue(np.ones(n_toxic)), doc_freq, (n_toxic + 1) / (n_texts + 2)
        )
        cues_per_text = np.maximum(
            np.bincount(text_ids, posterior[toxic_cues], n_toxic), 1
        )
        pseudo_counts = _ADVANCE * posterior * sum_by_cue(1 / cues_per_text)
        probs, leak = 0.01 * posterior, 0.01
        for _ in range(_FITTING_STEPS):
            inverse_scores = 1 / _noisy_or(text_ids, probs[toxic_cues], leak, n_toxic)
            probs = (probs * sum_by_cue(inverse_scores) + pseudo_counts) / (
                doc_freq + pseudo_counts + _PRIOR_STRENGTH
            )
            leak = (leak * inverse_scores.sum() + 0.1) / (n_texts + _PRIOR_STRENGTH)
        keep_mask = probs > 1e-4
        return cls(KeyIndex(keys[keep_mask]), probs[keep_mask], float(leak))

    def scores(self, decoded: Reading) -> np.ndarray:
        text_ids, cue_ids = find_cues(decoded, self.cues)
        return _noisy_or(
            text_ids, self.chances[cue_ids], self.leak, len(decoded.text_offsets) - 1
        )


def _cue_posterior(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the posterior probability that a feature predicts toxicity with 95% precision rather than at random."""
    log_ratio = toxic_freq * np.log(0.95 / base_rate) + (
        doc_freq - toxic_freq
    ) * np.log(0.05 / (1 - base_rate))
    return 1 / (1 + _PRIOR_ODDS_AGAINST_CUE * np.exp(-np.maximum(log_ratio, 0)))


def _noisy_or(
    text_ids: np.ndarray, probs: np.ndarray, leak: float, n_texts: int
) -> np.ndarray:
    return -np.expm1(np.log1p(-leak) + np.bincount(text_ids, np.log1p(-probs), n_texts))
