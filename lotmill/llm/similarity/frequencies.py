"""Compute corpus-wide shingle frequencies and distribute them to each block of sets.

One row per shingle would shuffle several times the corpus size. Instead, each block sends one packed
request to each counter (a reducer for one hash range), containing the shingles in that range. Keys take
four bytes each and are pre-aggregated within the block, so a shingle that occurs in every document still
needs only one entry per block. The counter responds with just the totals, in request order.

Truncated hashes can collide. A collision overestimates the frequency equally for all blocks, which makes
pruning slightly less effective but never causes a missed link.
"""

import numpy as np
import pyarrow as pa

from lotmill.llm.support import ragged

REQUEST_SCHEMA = "counter int, block int, keys binary, counts binary"
RESPONSE_SCHEMA = "counter int, block int, size int, totals binary"

_UINT32_MAX = np.iinfo(np.uint32).max


def build_requests(shingles: np.ndarray, block_id: int, n_counters: int) -> pa.Table:
    """Build a block's frequency requests, in `REQUEST_SCHEMA`."""
    sorted_keys = np.sort(_routing_keys(shingles, n_counters))
    run_offsets = ragged.run_offsets(sorted_keys)
    keys = sorted_keys[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    counter_slices = _offsets_to_slices(ragged.run_offsets(keys >> 32))
    return pa.table(
        {
            "counter": pa.array(
                [int(keys[part.start] >> 32) for part in counter_slices], pa.int32()
            ),
            "block": pa.array([block_id] * len(counter_slices), pa.int32()),
            "keys": pa.array(
                [keys[part].astype(np.uint32).tobytes() for part in counter_slices],
                pa.binary(),
            ),
            "counts": pa.array(
                [_compress_counts(counts[part]) for part in counter_slices], pa.binary()
            ),
        }
    )


def answer(questions: pa.Table) -> pa.Table:
    """Sum the counts across a counter's requests and return one `RESPONSE_SCHEMA` row per request."""
    keys = [
        np.frombuffer(message, np.uint32) for message in questions["keys"].to_pylist()
    ]
    sizes = np.array([len(part) for part in keys], np.int32)
    counts = np.concatenate(
        list(map(_decompress_counts, questions["counts"].to_pylist(), sizes.tolist()))
    )
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.minimum(np.bincount(key_indices, counts), _UINT32_MAX)[key_indices]
    messages = pa.array(
        [
            _compress_counts(totals[part])
            for part in _offsets_to_slices(ragged.lengths_to_offsets(sizes))
        ],
        pa.binary(),
    )
    return pa.table(
        {
            "counter": questions["counter"],
            "block": questions["block"],
            "size": sizes,
            "totals": messages,
        }
    )


def read_responses(
    shingles: np.ndarray, responses: pa.Table, n_counters: int
) -> np.ndarray:
    """Return the corpus frequency of each shingle that a block requested."""
    responses = responses.sort_by("counter")
    totals = map(
        _decompress_counts,
        responses["totals"].to_pylist(),
        responses["size"].to_pylist(),
    )
    _, key_indices = np.unique(_routing_keys(shingles, n_counters), return_inverse=True)
    return np.concatenate([np.zeros(0, np.uint32), *totals])[key_indices]


def _routing_keys(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    """Pack the counter id into the upper 32 bits and the truncated shingle hash into the lower 32."""
    return (((shingles >> 32) * np.uint64(n_counters)) >> 32 << 32) | (
        shingles & np.uint64(_UINT32_MAX)
    )


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))


def _compress_counts(counts: np.ndarray) -> bytes:
    """Split counts into byte planes and compress with zstd. Most counts are 1, so the planes compress very well."""
    return pa.compress(
        counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_counts(message: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(message, 4 * size, "zstd"), np.uint8
    ).reshape(4, size)
    return byte_planes.T.flatten().view(np.uint32)
