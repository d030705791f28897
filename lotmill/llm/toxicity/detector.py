"""Fit the language model and toxicity classifier with Spark, and apply them to columns.

The language model counts character n-grams across all documents, without pruning. The classifier is trained on a
bounded sample of deobfuscated, labelled documents. Both models are broadcast to the executors, so
scoring takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    xxhash64,
)

from lotmill.llm.support import ragged
from lotmill.llm.support.hashing import KeyIndex
from lotmill.llm.support.selection import highest
from lotmill.llm.support.tasks import (
    iter_text_chunks,
    ship_package,
    make_text_udf,
    sanitize_text,
)
from lotmill.llm.toxicity.characters import CharacterModel, ngram_keys
from lotmill.llm.toxicity.cues import CueModel, features, find_cues
from lotmill.llm.toxicity.mapped import MappedCharacterModel
from lotmill.llm.toxicity.spans import Reading
from lotmill.sources.scratch import materialize, checkpoint_and_measure

_CHUNK_BYTES = 4 << 20
_TRAINING_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Toxicity score threshold and training limits.

    A language model with more than `max_broadcast_grams` n-grams is memory-mapped from files instead of held in
    memory, and returns the same costs. The classifier is trained on at most
    `max_examples` labelled documents, sampled by a hash of their id, and uses at most `max_cues` cues.
    """

    threshold: float = 0.3
    max_broadcast_grams: int = 500_000
    max_examples: int = 20_000
    max_cues: int = 10_000


@dataclass(frozen=True)
class Deobfuscator:
    """Restores obfuscated words to their most likely spelling under a language model fitted on the corpus."""

    model: Broadcast

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ToxicitySettings = ToxicitySettings()
    ) -> "Deobfuscator":
        """Fit the language model on the full `text` of every row."""
        ship_package(docs.sparkSession)
        partial = docs.select(sanitize_text("text").alias("text")).mapInArrow(
            _count_ngrams, "gram bigint, count bigint"
        )
        ngram_counts = checkpoint_and_measure(
            partial.groupBy("gram").agg(F.sum("count").alias("count"))
        )
        if ngram_counts.rows > settings.max_broadcast_grams:
            model = MappedCharacterModel(ngram_counts)
        else:
            table = ngram_counts.frame.toArrow()
            model = CharacterModel(
                table["gram"].to_numpy().view(np.uint64), table["count"].to_numpy()
            )
        return cls(docs.sparkSession.sparkContext.broadcast(model))

    def restore(self, text: Column) -> Column:
        """Return the deobfuscated lowercase words, without numbers or punctuation. Null becomes an empty string."""
        model = self.model
        return make_text_udf(
            lambda texts: Reading.of(texts, model.value).texts(), "string", _CHUNK_BYTES
        )(text)


@dataclass(frozen=True)
class ToxicityDetector:
    deobfuscator: Deobfuscator
    classifier: Broadcast
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityDetector":
        """Fit the detector on documents (`doc_id`, `text`) and labels (`doc_id`, `toxic` as 0 or 1).

        Labels with nulls or no matching document are ignored. An id with multiple labels is toxic if any label is,
        and an id with multiple texts uses the lexicographically smallest. Identical texts are deduplicated and
        labelled by majority vote, with ties counted as toxic. With no toxic examples, all scores are low.
        """
        deobfuscator = Deobfuscator.fit(docs, settings)
        sample = _labelled_sample(docs, labels, settings.max_examples)
        examples = materialize(
            sample.withColumn("text", deobfuscator.restore(col("text")))
        )
        classifier = _fit_classifier(examples, settings.max_cues)
        return cls(
            deobfuscator,
            docs.sparkSession.sparkContext.broadcast(classifier),
            settings.threshold,
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic.

        The score uses the full text and is independent of other rows. Null or empty text gets the minimum score.
        """
        model = self.deobfuscator.model
        classifier = self.classifier

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(classifier.value.scores(Reading.of(texts, model.value)))

        return make_text_udf(score_batch, "double", _CHUNK_BYTES)(text)

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return rows whose `text` scores below the threshold, unchanged and with duplicates. Accepts empty input."""
        return docs.filter(self.score(col("text")) < self.threshold)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            decoded = Reading.of(texts, None)
            frequencies = np.repeat(
                np.bincount(decoded.spans), np.diff(decoded.offsets)
            )
            ngrams = pa.table(
                {
                    "gram": ngram_keys(decoded.symbols).view(np.int64),
                    "uses": frequencies,
                }
            )
            counts = ngrams.group_by("gram", use_threads=False).aggregate(
                [("uses", "sum")]
            )
            yield from pa.table(
                {"gram": counts["gram"], "count": counts["uses_sum"]}
            ).to_batches()


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` (`text`, `toxic`) rows. Ids are sampled first, so only their texts are shuffled."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .max("toxic")
    )
    sampled = highest(
        doc_labels.toDF("doc_id", "toxic").withColumn("lot", xxhash64("doc_id")),
        "lot",
        max_examples,
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return deduplicated.groupBy("text").agg((avg("toxic") >= 0.5).alias("toxic"))


def _fit_classifier(examples: DataFrame, max_cues: int) -> CueModel:
    """Select features overrepresented in toxic texts with Spark, then fit the classifier on only those features."""
    n_texts, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    base_rate = (n_toxic + 1) / (n_texts + 2)
    partial = examples.mapInArrow(
        _count_features, "key bigint, texts bigint, toxic bigint"
    )
    feature_counts = partial.groupBy("key").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    precision = col("toxic") / col("texts")
    candidates = feature_counts.filter(
        (col("toxic") > 1) & (precision >= base_rate + (1 - base_rate) / 4)
    )
    best = (
        candidates.orderBy(desc(col("toxic") * log(precision / base_rate)), "key")
        .limit(max_cues)
        .toArrow()
    )
    keys = best["key"].to_numpy().view(np.uint64)
    cue_index = KeyIndex(keys)

    def extract_cues(texts: pa.Array) -> pa.Array:
        text_ids, cue_ids = find_cues(Reading.of(texts, None), cue_index)
        return ragged.pack_lists(
            cue_ids.astype(np.int32),
            np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        )

    cues = make_text_udf(extract_cues, "array<int>", _TRAINING_CHUNK_BYTES)(col("text"))
    toxic_examples = (
        examples.filter("toxic")
        .select(cues.alias("cues"), xxhash64("text").alias("order"))
        .toArrow()
    )
    toxic_cues = toxic_examples.sort_by("order")["cues"].combine_chunks()
    return CueModel.fit(
        keys, best["texts"].to_numpy(), *ragged.unpack_lists(toxic_cues), n_texts
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"], _TRAINING_CHUNK_BYTES):
            decoded = Reading.of(texts, None)
            keys, span_ids = features(decoded)
            keys, inverse = np.unique(keys, return_inverse=True)
            text_ids, feature_ids = decoded.occurrences(span_ids, inverse)
            toxic_feature_ids = feature_ids[
                batch["toxic"][rows].to_numpy(zero_copy_only=False)[text_ids]
            ]
            doc_freq, toxic_freq = (
                np.bincount(ids, minlength=len(keys))
                for ids in (feature_ids, toxic_feature_ids)
            )
            yield pa.record_batch(
                {"key": keys.view(np.int64), "texts": doc_freq, "toxic": toxic_freq}
            )
