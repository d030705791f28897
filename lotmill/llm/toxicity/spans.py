"""Split texts into spans and deduplicate them, so each distinct span in a batch is decoded once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotmill.llm.support import ragged
from lotmill.llm.toxicity import channel, gaps
from lotmill.llm.toxicity.characters import BREAK, SYMBOL_BITS, CharacterModel

_UTF8_CHAR_LENGTHS = np.searchsorted(
    [0, 0xC0, 0xE0, 0xF0], np.arange(256), "right"
).astype(np.uint8)
_ENDS_CLAUSE = np.isin(np.arange(256), list(b".,;:!?"))

# Merging across one gap can reveal another, as in `stu pi d`.
_MERGE_PASSES = 3


@dataclass(frozen=True)
class Reading:
    """A decoded batch of texts, stored as dictionary-encoded spans.

    Text i consists of the spans `spans[text_offsets[i] : text_offsets[i + 1]]`. Distinct span j has the raw text
    `written[j]` and decodes to `symbols[offsets[j] : offsets[j + 1]]`: lowercase words, each followed by one break.
    """

    spans: np.ndarray
    text_offsets: np.ndarray
    written: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, model: CharacterModel | None) -> "Reading":
        """Decode the texts with a language model, or literally if `model` is None."""
        spans, text_offsets = _split_into_spans(texts)
        encoded = pc.dictionary_encode(spans)
        decoded = cls(
            encoded.indices.to_numpy(),
            text_offsets,
            encoded.dictionary,
            *_decode_spans(encoded.dictionary, model)
        )
        for _ in range(0 if model is None else _MERGE_PASSES):
            candidate_gaps = decoded._doubtful_gaps(model)
            if not len(candidate_gaps):
                break
            decoded = decoded._joined_at(candidate_gaps, model)
        return decoded

    def texts(self) -> pa.Array:
        """Return each text as its decoded words, separated by single spaces."""
        words = ragged.from_code_points(
            np.where(self.symbols == BREAK, ord(" "), self.symbols), self.offsets
        )
        data, offsets = ragged.unpack_strings(words.take(self.spans))
        return pc.ascii_rtrim(
            ragged.pack_binary(data, offsets[self.text_offsets]).cast(pa.string()), " "
        )

    def occurrences(
        self, span_ids: np.ndarray, item_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (distinct span index, item index) pairs to sorted, distinct (text index, item index) pairs."""
        order = np.argsort(span_ids, kind="stable")
        counts = np.bincount(span_ids, minlength=len(self.offsets) - 1)
        matches = np.flatnonzero((counts > 0)[self.spans])
        text_spans = ragged.distinct(
            (np.searchsorted(self.text_offsets, matches, "right") - 1) << 32
            | self.spans[matches]
        )
        text_ids = text_spans >> 32
        span_ids = text_spans & 0xFFFFFFFF
        items = item_ids[order][
            ragged.concat_ranges(
                ragged.lengths_to_offsets(counts)[span_ids], counts[span_ids]
            )
        ]
        pairs = ragged.distinct(np.repeat(text_ids, counts[span_ids]) << 32 | items)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _doubtful_gaps(self, model: CharacterModel) -> np.ndarray:
        """Return the positions of spans that may continue the previous word within the same text."""
        intraword = gaps.find_intraword_gaps(
            self.spans, self.symbols, self.offsets, model
        )
        return np.setdiff1d(
            np.append(intraword, gaps.find_homoglyph_gaps(self.spans, self.written)),
            self.text_offsets,
        )

    def _joined_at(self, positions: np.ndarray, model: CharacterModel) -> "Reading":
        """Return a copy with the spans at `positions` merged into their predecessors and each group re-decoded."""
        is_continuation = np.zeros(len(self.spans) + 1, bool)
        is_continuation[positions] = True
        fragments = np.flatnonzero(is_continuation[:-1] | is_continuation[1:])
        group_starts = np.flatnonzero(~is_continuation[fragments])
        groups = ragged.pack_lists(
            self.written.take(self.spans[fragments]),
            np.append(group_starts, len(fragments)),
        )
        merged = pc.binary_join(groups, pa.scalar(channel.GAP, self.written.type))
        symbols, offsets = _decode_spans(merged, model)

        span_ids = self.spans.copy()
        retained_positions = np.flatnonzero(~is_continuation[:-1])
        span_ids[fragments[group_starts]] = len(self.written) + np.arange(len(merged))
        return Reading(
            span_ids[retained_positions],
            np.searchsorted(retained_positions, self.text_offsets),
            pa.concat_arrays([self.written, merged]),
            np.concatenate([self.symbols, symbols]),
            np.concatenate([self.offsets, offsets[1:] + self.offsets[-1]]),
        )


def _decode_spans(
    spans: pa.Array, model: CharacterModel | None
) -> tuple[np.ndarray, np.ndarray]:
    """Decode spans into a flat symbol array and per-span offsets."""
    code_points, offsets = ragged.code_points(
        pc.utf8_lower(pc.utf8_normalize(spans, "NFKC"))
    )
    chars = np.insert(
        np.minimum(code_points, (1 << SYMBOL_BITS) - 1).astype(np.uint16),
        offsets[1:],
        channel.END,
    )
    offsets = offsets + np.arange(len(offsets))

    decoded = (
        channel.decode_literal(chars)
        if model is None
        else channel.decode(chars, offsets, model)
    )
    emitted_positions = np.flatnonzero(decoded != channel.SKIP)
    is_letter = decoded[emitted_positions] != BREAK
    emitted_positions = emitted_positions[is_letter | np.roll(is_letter, 1)]
    return decoded[emitted_positions], np.searchsorted(emitted_positions, offsets)


def _split_into_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, keeping three or more consecutive single-character tokens as one span."""
    data, offsets = ragged.unpack_strings(texts)
    starts, stops = ragged.word_spans(data, offsets)
    is_single_char = (
        stops - starts - _UTF8_CHAR_LENGTHS[data[starts]]
        <= _ENDS_CLAUSE[data[stops - 1]]
    )
    between_single_chars = np.zeros(len(starts) + 1, bool)
    between_single_chars[1:-1] = is_single_char[1:] & is_single_char[:-1]
    between_single_chars[np.searchsorted(starts, offsets)] = False
    merge_mask = between_single_chars & (
        np.roll(between_single_chars, 1) | np.roll(between_single_chars, -1)
    )
    starts = starts[~merge_mask[:-1]]
    stops = stops[~merge_mask[1:]]

    spans_and_gaps = ragged.pack_binary(
        data, np.append(np.column_stack([starts, stops]), len(data))
    )
    spans = spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))
    return spans.view(pa.large_string()), np.searchsorted(starts, offsets)
