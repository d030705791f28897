"""Noisy-channel decoder: candidate symbols for each input character and the most likely decoding of a span.

A character can be a literal, a homoglyph of a letter (`1d10t`), a separator inserted within a
word (`i d i o t`, `i.d.i.o.t`, `id iot`), a repeat of the previous character (`idiooot`) or a word break. These
candidates form a lattice. The Viterbi algorithm finds the path that minimises the sum of channel and
language-model costs, vectorised over all spans in a batch.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from lotmill.llm.support import ragged
from lotmill.llm.support.hashing import mix
from lotmill.llm.toxicity.characters import (
    BREAK,
    ORDER,
    SYMBOL_BITS,
    CharacterModel,
    last_symbols,
)

SKIP = -1
END = 0

# Sentinel for the whitespace between two merged spans. It is a Unicode noncharacter, so input should not contain it.
GAP = "\ufffe"

# Common substitutes for Latin letters: digits, symbols, and Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "α": "a",
    "ο": "o",
}

# Channel costs in nats. Double letters are common, so collapsing one is expensive; longer runs are cheap to collapse.
_LOOK_ALIKE = 4.0
_DIGIT = 4.0
_SIGN = 1.5
_SPACE = 1.0
_SKIPPED_SIGN, _SKIPPED_SPACE = 1.5, 0.5
_UNDOUBLED, _UNSTRETCHED = 8.0, 0.5
_MAX_RUN_LENGTH = 3
SKIPPED_GAP_COST = 10.0

# A lattice has one step per character, so longer spans are decoded in windows.
_WINDOW = 256


@dataclass(frozen=True)
class Alphabet:
    """Lookup table by 16-bit character: letter flag, homoglyph flag (`imitates`), and candidate symbols with costs."""

    is_letter: np.ndarray
    imitates: np.ndarray
    offsets: np.ndarray
    readings: np.ndarray
    costs: np.ndarray


@cache
def alphabet() -> Alphabet:
    characters = list(map(chr, range(1 << SYMBOL_BITS)))
    candidates = list(map(_candidate_symbols, characters))
    symbols, costs = map(
        np.array,
        zip(*(pair for char_candidates in candidates for pair in char_candidates)),
    )
    offsets = ragged.lengths_to_offsets(
        np.array([len(char_candidates) for char_candidates in candidates])
    )
    is_homoglyph = np.array([character in HOMOGLYPHS for character in characters])
    return Alphabet(
        symbols[offsets[:-1]] > 0,
        is_homoglyph,
        offsets,
        symbols.astype(np.int32),
        costs,
    )


def _candidate_symbols(character: str) -> list[tuple[int, float]]:
    substitutions = [
        (ord(letter), _LOOK_ALIKE) for letter in HOMOGLYPHS.get(character, "")
    ]
    if unicodedata.category(character)[0] in "LM":
        return [(ord(character), 0.0), *substitutions]
    if ord(character) == END:
        return [(BREAK, 0.0)]
    if character == GAP:
        return [(BREAK, 0.0), (SKIP, SKIPPED_GAP_COST)]
    if character == " ":
        return [(BREAK, _SPACE), (SKIP, _SKIPPED_SPACE)]
    if character.isdigit():
        return [(BREAK, _DIGIT), *substitutions]
    return [(BREAK, _SIGN), (SKIP, _SKIPPED_SIGN), *substitutions]


def decode_literal(chars: np.ndarray) -> np.ndarray:
    """Keep letters unchanged and map every other character to `BREAK`."""
    return np.where(alphabet().is_letter[chars], chars, BREAK).astype(np.int32)


def decode(chars: np.ndarray, offsets: np.ndarray, model: CharacterModel) -> np.ndarray:
    """Decode each character of the `END`-terminated spans to a letter, `BREAK` or `SKIP`.

    Spans with no letters (such as numbers) and unambiguous spans are decoded literally.
    """
    is_letter = alphabet().is_letter[chars]
    decoded = decode_literal(chars)
    runs = ragged.run_offsets(chars)
    run_position = ragged.local_indices(runs)
    run_length = np.repeat(np.diff(runs), np.diff(runs))
    is_repeat = (run_position > 0) & (chars != END)
    is_interior = (
        (chars != END) & (np.roll(chars, 1) != END) & (np.roll(chars, -1) != END)
    )
    is_ambiguous_char = (
        alphabet().imitates[chars]
        | (is_repeat & is_letter)
        | (is_interior & ~is_letter)
    )
    is_ambiguous_span = (ragged.sums(is_ambiguous_char, offsets) > 0) & (
        ragged.sums(is_letter, offsets) > 0
    )

    is_excess_repeat = is_repeat & (run_position >= _MAX_RUN_LENGTH)
    decoded[is_excess_repeat] = SKIP
    in_lattice = np.repeat(is_ambiguous_span, np.diff(offsets)) & ~is_excess_repeat
    span_position = ragged.local_indices(
        ragged.lengths_to_offsets(ragged.sums(in_lattice, offsets))
    )
    window_offsets = np.append(
        np.flatnonzero(span_position % _WINDOW == 0), len(span_position)
    )
    repeat_costs = np.where(
        is_repeat[in_lattice],
        np.where(run_length[in_lattice] > 2, _UNSTRETCHED, _UNDOUBLED),
        np.inf,
    )
    decoded[in_lattice] = viterbi(
        chars[in_lattice], repeat_costs, window_offsets, model
    )
    return decoded


def viterbi(
    chars: np.ndarray,
    repeat_costs: np.ndarray,
    offsets: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the minimum-cost decoding of each window, keeping only the best path per three-symbol history."""
    lengths = np.diff(offsets)
    window = np.arange(len(lengths))
    history = np.zeros(len(window), np.uint64)
    cost = np.zeros(len(window))
    backpointers = []
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths[window] > step)
        positions = offsets[window[active]] + step
        source, symbol, arc_cost = _build_arcs(
            chars[positions], repeat_costs[positions]
        )
        parent = active[source]

        history = history[parent]
        emitting = np.flatnonzero(
            (symbol > BREAK) | ((symbol == BREAK) & (history != 0))
        )
        keys = (history[emitting] << SYMBOL_BITS) | symbol[emitting].astype(np.uint64)
        cost = cost[parent] + arc_cost
        cost[emitting] += model.costs(keys)
        history[emitting] = last_symbols(keys, ORDER - 1) * (symbol[emitting] != BREAK)

        best = _best_path_per_state(cost, mix(history) + window[parent].view(np.uint64))
        window = window[parent[best]]
        history = history[best]
        cost = cost[best]
        ended = np.flatnonzero(lengths[window] == step + 1)
        backpointers.append(
            (
                window,
                parent[best],
                symbol[best],
                ended[_best_path_per_state(cost[ended], window[ended])],
            )
        )

    decoded = np.empty(len(chars), np.int32)
    paths = np.zeros(0, np.int64)
    for step, (window, parent, symbol, best_final_paths) in reversed(
        list(enumerate(backpointers))
    ):
        paths = np.concatenate([paths, best_final_paths])
        decoded[offsets[window[paths]] + step] = symbol[paths]
        paths = parent[paths]
    return decoded


def _build_arcs(
    chars: np.ndarray, repeat_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lattice arcs for all characters as arrays of character index, output symbol and cost."""
    table = alphabet()
    starts = table.offsets[:-1][chars]
    counts = table.offsets[1:][chars] - starts
    candidates = ragged.concat_ranges(starts, counts)
    repeats = np.flatnonzero(np.isfinite(repeat_costs))
    return (
        np.concatenate([np.repeat(np.arange(len(chars)), counts), repeats]),
        np.concatenate(
            [table.readings[candidates], np.full(len(repeats), SKIP, np.int32)]
        ),
        np.concatenate([table.costs[candidates], repeat_costs[repeats]]),
    )


def _best_path_per_state(cost: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the minimum-cost path for each state, breaking ties by lowest index."""
    order = np.argsort(state)
    runs = ragged.run_offsets(state[order])
    min_cost = np.repeat(np.minimum.reduceat(cost[order], runs[:-1]), np.diff(runs))
    return np.sort(
        np.minimum.reduceat(
            np.where(cost[order] == min_cost, order, len(cost)), runs[:-1]
        )
    )
