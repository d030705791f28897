"""Prefix filtering: reduce documents to distinct shingle sets, and each set to its rarest shingles.

Two sets that meet the similarity threshold share at least `subset_size` shingles in their prefixes (the
rarest few shingles of each). Shingles unique to one set make up most of a prefix and can never match, so
they are omitted. A set with too many unique shingles cannot match any other, which prunes most of the
corpus at this stage.

Texts are shuffled once, into evenly sized blocks, and deduplicated both before and after the shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, octet_length

from lotmill.llm.similarity import frequencies
from lotmill.llm.similarity.settings import JoinSettings
from lotmill.llm.similarity.shingles import ShingleSets
from lotmill.llm.support import ragged
from lotmill.llm.support.tasks import iter_text_chunks, ship_package
from lotmill.sources.scratch import materialize

DIGEST_COLUMNS = ["digest_high", "digest_low"]

_MEMBER_SCHEMA = "digest_high bigint, digest_low bigint, n_shingles bigint, doc_id bigint, row_key bigint"
_BLOCK_SCHEMA = f"{_MEMBER_SCHEMA}, block int, text string"
_PROFILE_SCHEMA = f"{_MEMBER_SCHEMA}, set_no bigint, anchor bigint, prefix array<bigint>, shingles array<bigint>"

_ROW_BYTES = 64
_CHUNK_BYTES = 1 << 20
_MAX_CACHED_SETS = 200_000


def profile_sets(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build and materialize shingle set profiles from `doc_id`, `row_key` and non-null `text`.

    The result has two row types, both keyed by `DIGEST_COLUMNS`. Each document has a row with its `doc_id`
    and `row_key`. Each distinct non-empty set has a row with a unique `set_no`. If the set is a match
    candidate, that row also holds its `shingles`, its `prefix` and an `anchor`: a representative shingle
    that is usually the same for similar sets.
    """
    spark = docs.sparkSession
    ship_package(spark)
    total_bytes = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    min_blocks = math.ceil(total_bytes / settings.block_bytes)
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(min_blocks, spark.sparkContext.defaultParallelism),
    )
    n_blocks = n_partitions * math.ceil(min_blocks / n_partitions)

    def build_block_requests(block: pa.Table) -> pa.Table:
        return frequencies.build_requests(
            _build_shingle_sets(block, settings)[1].values,
            block["block"][0].as_py(),
            n_blocks,
        )

    def build_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _profile_block(block, responses, n_blocks, settings)

    assigned = docs.mapInArrow(
        lambda batches: _assign_blocks(batches, n_blocks, settings), _BLOCK_SCHEMA
    )
    row_number = F.row_number().over(
        Window.partitionBy("block", *DIGEST_COLUMNS).orderBy(isnull("text"))
    )
    numbered = assigned.repartitionById(n_partitions, col("block")).withColumn(
        "arrival", row_number
    )
    blocks = (
        numbered.filter(isnull("text") | (col("arrival") == 1))
        .drop("arrival")
        .groupBy("block")
    )

    requests = blocks.applyInArrow(
        build_block_requests, frequencies.REQUEST_SCHEMA
    ).repartitionById(n_partitions, col("counter"))
    responses = requests.groupBy("counter").applyInArrow(
        frequencies.answer, frequencies.RESPONSE_SCHEMA
    )
    cogrouped = blocks.cogroup(
        responses.repartitionById(n_partitions, col("block")).groupBy("block")
    )
    return materialize(cogrouped.applyInArrow(build_profiles, _PROFILE_SCHEMA))


def _assign_blocks(
    batches: Iterator[pa.RecordBatch], n_blocks: int, settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    """Assign block ids, emitting a row without text per document and a row with text per set not in the task's cache."""
    seen_digests = set()
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            sets = ShingleSets.of(texts, settings.shingle_words)
            high, low = sets.digests()
            if len(seen_digests) > _MAX_CACHED_SETS:
                seen_digests.clear()
            is_new = sets.sizes > 0
            for row, digest in enumerate(zip(high.tolist(), low.tolist())):
                is_new[row] &= digest not in seen_digests
                seen_digests.add(digest)

            set_columns = {
                "digest_high": high,
                "digest_low": low,
                "n_shingles": sets.sizes,
            }
            id_columns = {
                name: batch[name][row_slice] for name in ("doc_id", "row_key")
            }
            member_block_ids = (id_columns["row_key"].to_numpy() % n_blocks).astype(
                np.int32
            )
            members = pa.table({**set_columns, **id_columns, "block": member_block_ids})
            text_rows = pa.table(
                {
                    **set_columns,
                    "block": (high % n_blocks).astype(np.int32),
                    "text": texts,
                }
            ).filter(is_new)
            yield from pa.concat_tables(
                [members, text_rows], promote_options="default"
            ).to_batches()


def _build_shingle_sets(
    block: pa.Table, settings: JoinSettings
) -> tuple[pa.Table, ShingleSets]:
    """Return the block's rows with non-null text, in deterministic order, and their shingle sets."""
    text_rows = block.filter(block["text"].is_valid()).sort_by(
        [(name, "ascending") for name in DIGEST_COLUMNS]
    )
    chunks = (
        ShingleSets.of(texts, settings.shingle_words)
        for _, texts in iter_text_chunks(text_rows["text"], _CHUNK_BYTES)
    )
    values = np.concatenate(
        [np.zeros(0, np.uint64), *(chunk.values for chunk in chunks)]
    )
    return text_rows, ShingleSets(
        values, ragged.lengths_to_offsets(text_rows["n_shingles"].to_numpy())
    )


def _profile_block(
    block: pa.Table, responses: pa.Table, n_blocks: int, settings: JoinSettings
) -> pa.Table:
    text_rows, sets = _build_shingle_sets(block, settings)
    frequency = frequencies.read_responses(sets.values, responses, n_blocks)
    max_missing = sets.sizes * (100 - settings.min_percent) // 100
    is_candidate = ragged.sums(frequency == 1, sets.offsets) <= max_missing

    anchors, prefixes, shingles = ([None] * len(text_rows) for _ in range(3))
    for row in np.flatnonzero(is_candidate):
        set_slice = slice(sets.offsets[row], sets.offsets[row + 1])
        shingles[row] = sets.values[set_slice].view(np.int64)
        prefixes[row], anchors[row] = _select_prefix(
            shingles[row], frequency[set_slice], max_missing[row], settings.subset_size
        )

    profiles = {
        **{name: text_rows[name] for name in (*DIGEST_COLUMNS, "n_shingles")},
        "set_no": np.arange(len(text_rows), dtype=np.int64) * n_blocks
        + block["block"][0].as_py(),
        "anchor": pa.array(anchors, pa.int64()),
        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        "shingles": pa.array(shingles, pa.list_(pa.int64())),
    }
    members = block.filter(block["text"].is_null()).drop_columns(["block", "text"])
    return pa.concat_tables([members, pa.table(profiles)], promote_options="default")


def _select_prefix(
    shingles: np.ndarray, frequency: np.ndarray, max_missing: int, subset_size: int
) -> tuple[np.ndarray, int]:
    """Return a set's prefix and anchor, given that a match may lack up to `max_missing` of its shingles.

    All sets are padded with the same sentinel values, so even a single-shingle set has a full subset to match on.
    """
    by_frequency = shingles[np.argsort(frequency, kind="stable")]
    padded = np.concatenate([by_frequency, np.arange(subset_size - 1)])
    return padded[np.count_nonzero(frequency == 1) : max_missing + subset_size], int(
        by_frequency[max_missing:].max()
    )
