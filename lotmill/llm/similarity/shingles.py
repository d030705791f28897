"""Compute shingle sets for a batch of texts, as 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotmill.llm.support import ragged
from lotmill.llm.support.hashing import hash_spans, mix

_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text, in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of `width`-word shingles after lowercasing ASCII letters.

        A text with fewer than `width` words yields one shingle; a text with no words yields none.
        """
        data, byte_offsets = ragged.unpack_strings(pc.ascii_lower(texts))
        starts, stops = ragged.word_spans(data, byte_offsets)
        n_words = np.diff(np.searchsorted(starts, byte_offsets))

        padded_offsets = ragged.lengths_to_offsets(n_words + width - 1)
        word_hashes = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
        word_hashes[ragged.concat_ranges(padded_offsets[:-1], n_words)] = hash_spans(
            data, starts, stops - starts
        )
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for i in range(width):
            window_hashes *= _WORD_HASH_MULTIPLIER
            window_hashes += word_hashes[i : i + len(window_hashes)]

        counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        values = mix(window_hashes[ragged.concat_ranges(padded_offsets[:-1], counts)])
        offsets = ragged.lengths_to_offsets(counts)
        for shingles in np.split(values, offsets[1:-1]):
            shingles.sort()
        is_first = ragged.run_starts(values)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            values[is_first], ragged.lengths_to_offsets(ragged.sums(is_first, offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit digest per set, as two 64-bit halves. Equal sets have equal digests."""
        return tuple(
            ragged.sums(values, self.offsets).view(np.int64)
            for values in (self.values, mix(self.values))
        )
