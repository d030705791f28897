"""A mapping from words to token ids, stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits zero or more ids. An id is emitted on the earliest arc where it is
common to all words using that arc. The remaining outputs are then often identical, so words share suffixes
as well as prefixes. The automaton is serialized as a flat integer array: all workers on a host memory-map
the same file and traverse it with vectorized lookups.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from lotmill.llm.support import ragged

_END_OF_WORD = 256
_LABELS = 257
_INTEGER = np.dtype("<i8")

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(encodings: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps the given words to their token ids."""
    states = {}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        """Return the state id for `entries`, deduplicating states with equal arcs. Ids are assigned in post-order."""
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            output_prefix = (
                arc_entries[0][1]
                if len(arc_entries) == 1
                else commonprefix([ids for _, ids in arc_entries])
            )
            target = build_state(
                [] if label == _END_OF_WORD else arc_entries,
                depth + 1,
                len(output_prefix),
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(((*word, _END_OF_WORD), tuple(ids)) for word, ids in encodings.items()),
        0,
        0,
    )
    arcs = [
        (state * _LABELS + label, target, ids)
        for state_arcs, state in states.items()
        for label, target, ids in state_arcs
    ]
    sections = (
        [len(states), len(arcs)],
        [key for key, _, _ in arcs],
        [target for _, target, _ in arcs],
        ragged.lengths_to_offsets(np.array([len(ids) for _, _, ids in arcs], np.int64)),
        [token_id for _, _, ids in arcs for token_id in ids],
    )
    return b"".join(np.array(section, _INTEGER).tobytes() for section in sections)


class Lexicon:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _INTEGER, mode="r"))
        self.n_states, self.n_arcs = data[:2].tolist()
        sections = np.split(
            data[2:], [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        )
        self._keys, self._targets, self._output_offsets, self._outputs = sections

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's token ids and a mask of the words found. Unknown words get an empty list."""
        data, offsets = ragged.unpack_strings(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        arc_by_position = np.full(len(labels), -1)

        positions = offsets[:-1] if self.n_arcs else offsets[:0]
        states = np.full(len(positions), self.n_states - 1)
        while len(positions):
            lookup_keys = states * _LABELS + labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, lookup_keys), self.n_arcs - 1)
            matched = self._keys[arcs] == lookup_keys
            arc_by_position[positions[matched]] = arcs[matched]
            active = matched & (labels[positions] != _END_OF_WORD)
            positions = positions[active] + 1
            states = self._targets[arcs[active]]

        found = arc_by_position[offsets[1:] - 1] >= 0
        path_lengths = np.diff(offsets) * found
        path_arcs = arc_by_position[ragged.concat_ranges(offsets[:-1], path_lengths)]
        output_starts = self._output_offsets[path_arcs]
        output_lengths = self._output_offsets[path_arcs + 1] - output_starts
        ids = self._outputs[ragged.concat_ranges(output_starts, output_lengths)].astype(
            np.int32
        )
        return (
            ragged.pack_lists(
                ids,
                ragged.lengths_to_offsets(output_lengths)[
                    ragged.lengths_to_offsets(path_lengths)
                ],
            ),
            found,
        )
