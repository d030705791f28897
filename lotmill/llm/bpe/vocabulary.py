"""Byte-level BPE vocabulary for exact encoding of words to token ids and decoding back to text."""

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotmill.llm.support import ragged
from lotmill.llm.support.hashing import KeyIndex

# Words up to this many bytes use the vectorized merge; longer words are merged one at a time with a heap.
SHORT_WORD_BYTES = 48

_REMOVED = -1


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: printable bytes map to themselves, the rest to U+0100 and up."""
    substitutes = count(0x100)
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(substitutes))
        for b in range(0x100)
    ]


def _require_plain_byte_bpe(file: dict) -> None:
    model = file["model"]
    pre_tokenizer = file.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or file.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token.get(option)
            for token in file["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE files are supported: no normaliser, affixes or dropout"
        )


class Vocabulary:
    """BPE vocabulary and merge rules, built from a parsed JSON file in the `tokenizers` library format."""

    def __init__(self, file: dict):
        _require_plain_byte_bpe(file)
        vocab = file["model"]["vocab"]
        byte_chars = _byte_characters()
        self.special_tokens = {
            token["content"]: token["id"] for token in file["added_tokens"]
        }
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in file["model"]["merges"]
        ]
        self._rank_of = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = KeyIndex(np.array(list(self._rank_of), np.uint64))
        self._no_merge = len(merges)
        self._ranks = np.array([*self._rank_of.values(), self._no_merge], np.int32)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            i: t.translate(char_to_byte).encode("latin-1")
            for t, i in vocab.items()
            if t not in self.special_tokens
        }
        id_to_bytes |= {i: token.encode() for token, i in self.special_tokens.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. The lowest-ranked pair merges first; ties go to the leftmost."""
        data, offsets = ragged.unpack_strings(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _REMOVED, np.int32)
        for token, token_id in self.special_tokens.items():
            is_special = pc.equal(
                words, pa.scalar(token.encode(), words.type)
            ).to_numpy(zero_copy_only=False)
            ids[starts[is_special]], lengths[is_special] = token_id, 0

        self._merge_short(self._byte_ids[data], starts, lengths, ids)
        for start, length in zip(
            starts[lengths > SHORT_WORD_BYTES], lengths[lengths > SHORT_WORD_BYTES]
        ):
            ids[start : start + length] = self._merge_long(
                self._byte_ids[data[start : start + length]].tolist()
            )
        token_positions = np.flatnonzero(ids != _REMOVED)
        return ragged.pack_lists(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, offsets = ragged.unpack_lists(id_lists)
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, byte_offsets = ragged.unpack_strings(self._spellings.take(lookup_ids))
        texts = ragged.pack_binary(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).view(np.uint64)
        return self._ranks[self._pairs.find(keys.ravel())].reshape(keys.shape)

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge words of equal symbol count as rows of a matrix. Each merge moves a row to the next narrower matrix."""
        ids, ranks = (np.zeros((0, SHORT_WORD_BYTES), np.int32) for _ in range(2))
        row_starts = np.zeros(0, np.int64)
        for width in range(SHORT_WORD_BYTES, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            new_ids = symbols[new_starts[:, None] + columns]
            new_ranks = np.full_like(new_ids, self._no_merge)
            new_ranks[:, :-1] = self._rank(new_ids[:, :-1], new_ids[:, 1:])
            ids, ranks, row_starts = (
                np.vstack([ids, new_ids]),
                np.vstack([ranks, new_ranks]),
                np.append(row_starts, new_starts),
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_rank != self._no_merge
            out[row_starts[~can_merge, None] + columns] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None] + 1)
            row_starts, merge_pos = row_starts[can_merge], merge_pos[can_merge]
            ids, ranks = (
                matrix[keep_mask].reshape(len(merge_pos), width - 1)
                for matrix in (ids, ranks)
            )
            rows = np.arange(len(merge_pos))
            ids[rows, merge_pos], ranks[rows, merge_pos] = (
                self._merged[min_rank[can_merge]],
                self._no_merge,
            )
            for left in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[row, left[row]] = self._rank(
                    ids[row, left[row]], ids[row, left[row] + 1]
                )

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one word in place in O(n log n). The right symbol of each merged pair is set to `_REMOVED`."""
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def rank_at(pos: int) -> int:
            if pos < 0 or ids[pos] == _REMOVED or next_pos[pos] == len(ids):
                return self._no_merge
            return self._rank_of.get(
                ids[pos] << 32 | ids[next_pos[pos]], self._no_merge
            )

        heap = sorted((rank_at(pos), pos) for pos in range(len(ids)))
        while heap[0][0] != self._no_merge:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), _REMOVED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return ids
