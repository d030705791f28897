"""BPE encoding and decoding for text columns.

Spark counts the words in the corpus, and the most frequent are compiled into a size-bounded lexicon. Tasks
run BPE merges only for words missing from the lexicon. It acts as a cache and never changes the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from lotmill.llm.bpe.lexicon import Lexicon, compile_lexicon
from lotmill.llm.bpe.vocabulary import SHORT_WORD_BYTES, Vocabulary
from lotmill.llm.bpe.words import split_words
from lotmill.llm.support import ragged
from lotmill.llm.support.selection import highest
from lotmill.llm.support.tasks import (
    iter_text_chunks,
    share_file,
    ship_package,
    make_text_udf,
    sanitize_text,
)
from lotmill.sources.files import Location

_CHUNK_BYTES = 6 << 20
_CHUNK_TOKENS = 2 << 20


@dataclass(frozen=True)
class Codec:
    """BPE tokenizer whose ids match the `tokenizers` library without added special tokens, truncation or padding.

    Special token strings in the text are encoded as those tokens. Null text is treated as empty. Texts and
    words may be any length. Rows are encoded independently, so duplicates and other columns have no effect.
    """

    vocabulary: Broadcast
    lexicon_file: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codec":
        """Load a codec without a lexicon from a tokenizer JSON file on any file system Spark can access."""
        ship_package(spark)
        vocabulary = Vocabulary(
            Location(spark, path).require("tokenizer file").read_json()
        )
        return cls(spark.sparkContext.broadcast(vocabulary))

    def with_lexicon(self, docs: DataFrame, max_words: int = 100_000) -> "Codec":
        """Return a copy with a lexicon of the most frequent repeated words in `text`. The lexicon may be empty."""
        spark = docs.sparkSession
        vocabulary = self.vocabulary.value
        texts = docs.select(sanitize_text("text").alias("text"))
        word_counts = (
            texts.mapInArrow(self._count_words, "word binary, count bigint")
            .groupBy("word")
            .sum("count")
        )
        repeated_words = word_counts.toDF("word", "count").filter(col("count") > 1)
        top_words = (
            highest(repeated_words, "count", max_words)
            .toArrow()["word"]
            .combine_chunks()
        )

        lexicon_bytes = compile_lexicon(
            dict(zip(top_words.to_pylist(), vocabulary.merge(top_words).to_pylist()))
        )
        lexicon_uri = share_file(spark, "lexicon", ".bin", lexicon_bytes)
        spark.sparkContext.addFile(lexicon_uri)
        return replace(self, lexicon_file=lexicon_uri.rpartition("/")[2])

    def encode(self, text: Column) -> Column:
        return make_text_udf(self._encode, "array<int>", _CHUNK_BYTES)(text)

    def count_tokens(self, text: Column) -> Column:
        """Count the tokens `encode` would produce, without transferring the ids back to the JVM."""
        return make_text_udf(
            lambda texts: self._encode(texts).value_lengths(), "int", _CHUNK_BYTES
        )(text)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens. Null and unknown ids are skipped."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in ragged.chunk_slices(
                    batch.value_lengths().fill_null(0).to_numpy(), _CHUNK_TOKENS
                ):
                    yield self.vocabulary.value.decode(batch[row_slice])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one UDF, returning a struct of `packed_ids` (little-endian uint32) and `decoded`."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            id_lists = self._encode(texts)
            ids, offsets = ragged.unpack_lists(id_lists)
            packed = ragged.pack_binary(
                ids.astype("<u4").view(np.uint8), 4 * offsets
            ).cast(pa.binary())
            return pa.StructArray.from_arrays(
                [packed, self.vocabulary.value.decode(id_lists)],
                ["packed_ids", "decoded"],
            )

        return make_text_udf(
            encode_and_decode, "packed_ids binary, decoded string", _CHUNK_BYTES
        )(text)

    def _count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = [
                pc.value_counts(
                    split_words(texts, self.vocabulary.value.special_tokens)[0]
                )
                for _, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES)
            ]
            counts = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
            short_words = counts.filter(
                pc.less_equal(pc.binary_length(counts["values"]), SHORT_WORD_BYTES)
            )
            totals = short_words.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from pa.table(
                {
                    "word": totals["values"].cast(pa.binary()),
                    "count": totals["counts_sum"],
                }
            ).to_batches()

    def _encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = split_words(texts, self.vocabulary.value.special_tokens)
        dict_encoded = pc.dictionary_encode(words)
        ids, offsets = ragged.unpack_lists(self._encode_words(dict_encoded.dictionary))
        word_indices = dict_encoded.indices.to_numpy()
        lengths = np.diff(offsets)[word_indices]
        return ragged.pack_lists(
            ids[ragged.concat_ranges(offsets[word_indices], lengths)],
            ragged.lengths_to_offsets(lengths)[text_offsets],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self.lexicon_file is None:
            return self.vocabulary.value.merge(words)
        cached_ids, found = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(words)
        merged_ids = self.vocabulary.value.merge(words.filter(~found))
        take_indices = np.where(
            found, np.arange(len(words)), len(words) + np.cumsum(~found) - 1
        )
        return pa.concat_arrays([cached_ids, merged_ids]).take(take_indices)
