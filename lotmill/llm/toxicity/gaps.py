"""Detect whitespace that is more likely to split a word (`stu pid`) than to separate two words.

Decoding across every gap would turn each text into a single lattice and prevent reuse of decoded
spans. A gap is therefore added to a lattice only if the language model strongly prefers the adjacent letters joined,
or if it is next to a homoglyph whose decoding may depend on the other side (`tr4 sh`).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotmill.llm.toxicity.channel import SKIPPED_GAP_COST
from lotmill.llm.toxicity.characters import (
    BREAK,
    ORDER,
    SYMBOL_BITS,
    CharacterModel,
    ngram_keys,
    last_symbols,
)

# A gap is evaluated only if the preceding word ending costs more than this, in nats.
_UNLIKELY_ENDING_COST = 3.0


def find_homoglyph_gaps(span_ids: np.ndarray, raw_spans: pa.Array) -> np.ndarray:
    """Return the positions in `span_ids` whose preceding gap borders a digit or `@` that is next to a letter."""
    ends_with_homoglyph, starts_with_homoglyph = (
        pc.match_substring_regex(raw_spans, pattern).to_numpy(zero_copy_only=False)
        for pattern in (r"\pL[0-9@]$", r"^[0-9@]\pL")
    )
    return (
        np.flatnonzero(
            ends_with_homoglyph[span_ids[:-1]] | starts_with_homoglyph[span_ids[1:]]
        )
        + 1
    )


def find_intraword_gaps(
    span_ids: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the positions in `span_ids` where a span likely continues the previous span's last word.

    Span j decodes to `symbols[offsets[j] : offsets[j + 1]]`, which is either empty or ends with a break.
    """
    has_words = np.diff(offsets) > 0
    ending_keys = np.zeros(len(has_words), np.uint64)
    ending_keys[has_words] = ngram_keys(symbols)[offsets[1:][has_words] - 1]
    ending_costs = model.costs(ending_keys) * has_words

    candidates = np.flatnonzero(
        (ending_costs > _UNLIKELY_ENDING_COST)[span_ids[:-1]] & has_words[span_ids[1:]]
    )
    left_ids = span_ids[candidates]
    starts = offsets[span_ids[candidates + 1]]
    split_costs = ending_costs[left_ids] + _prefix_costs(
        np.zeros(len(left_ids), np.uint64), symbols, starts, model
    )
    merged_costs = _prefix_costs(
        ending_keys[left_ids] >> SYMBOL_BITS, symbols, starts, model
    )
    return candidates[split_costs - merged_costs > SKIPPED_GAP_COST] + 1


def _prefix_costs(
    history: np.ndarray, symbols: np.ndarray, starts: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the cost of each word's prefix given `history`, covering only the symbols whose cost depends on it."""
    costs = np.zeros(len(starts))
    active = np.arange(len(starts))
    for step in range(ORDER - 1):
        symbol = symbols[starts[active] + step]
        keys = (history << SYMBOL_BITS) | symbol.astype(np.uint64)
        costs[active] += model.costs(keys)
        active = active[symbol != BREAK]
        history = last_symbols(keys[symbol != BREAK], ORDER - 1)
    return costs
