"""Jobs that run each corpus operator on a data directory with production settings. See the operators for edge cases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha2,
)

from lotmill.llm import lines, packing, quality, sharding, urls
from lotmill.llm.bpe import Codec
from lotmill.llm.similarity import JoinSettings, link_documents
from lotmill.llm.support.expressions import or_empty
from lotmill.llm.tables import LABELS, PAGES, default_tokenizer, read_documents
from lotmill.llm.toxicity import ToxicityDetector
from lotmill.sources.files import Location
from lotmill.sources.scratch import materialize, new_scratch_location
from lotmill.sources.tables import read_table

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)
SHARD_TREE = sharding.HashTree.regular(regions=2, racks=3, shards=4)
NEAR_DUPLICATE_SETTINGS = JoinSettings(shingle_words=3, min_percent=90)


def plan_training_batches(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's BPE tokens and assign a bucket, batch and slot to each sequence of up to 2048 tokens."""
    codec = Codec.load(spark, tokenizer or default_tokenizer())
    return packing.plan_batches(
        read_documents(spark, data_dir), codec.count_tokens(col("text"))
    )


def group_similar_documents(
    spark: SparkSession, data_dir: str, settings: JoinSettings = NEAR_DUPLICATE_SETTINGS
) -> DataFrame:
    """Cluster near-duplicates, returning each document's `n_shingles`, `component_id` and `n_links`.

    The default threshold is 90% Jaccard similarity over 3-word shingles.
    """
    return link_documents(read_documents(spark, data_dir), settings)


def classify_page_urls(
    spark: SparkSession, data_dir: str, rules: Sequence[urls.UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's reputation.

    The last number in a page's URL path is its document id. The page's outcome is bad if that
    document is labelled toxic or low quality, and unknown if it has no label.
    """
    pages_df = materialize(read_table(spark, data_dir, PAGES).select("page_id", "url"))
    doc_id = regexp_extract(
        urls.extract_path(col("url")), "(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("bigint")
    labelled_df = pages_df.select("url", doc_id.alias("doc_id")).join(
        read_table(spark, data_dir, LABELS), "doc_id"
    )
    outcomes_df = labelled_df.select(
        pages_df.url, ((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    )
    return urls.classify_urls(pages_df, outcomes_df, rules).drop("url")


def strip_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate from `text`: line templates in at least five distinct texts, long passages in at least two."""
    return lines.drop_template_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return true for the 25% of documents whose labels are held out to evaluate the toxicity detector."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def train_toxicity_detector(spark: SparkSession, data_dir: str) -> ToxicityDetector:
    """Fit the detector on the documents and labels in `data_dir`, excluding held-out labels."""
    return ToxicityDetector.fit(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, LABELS).filter(~is_held_out()),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, its `predicted` label, and whether its true label was `held_out`."""
    detector = train_toxicity_detector(spark, data_dir)
    score = detector.score(col("text"))
    return read_documents(spark, data_dir).select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= detector.threshold).cast("int").alias("predicted"),
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree: sharding.HashTree = SHARD_TREE,
) -> DataFrame:
    """Write the documents as shards to a new directory and return the manifest.

    `size` is the text's length in bytes plus 8 for the id, and `text_crc32` is the text's checksum. `law` names
    the sharding strategy and is always `key`: the id determines the `shard`. `grown_shard` is the shard the
    document would be assigned to after adding one more shard.
    """
    output_location = (
        Location(spark, output_dir)
        if output_dir
        else new_scratch_location(spark, "shards")
    )
    written_df = sharding.write_shards(
        read_documents(spark, data_dir), tree, output_location
    )
    last_shard = max(tree.shards, key=lambda shard: shard.number)
    expanded_tree = tree.grown(
        sharding.Shard(last_shard.number + 1, last_shard.region, last_shard.rack)
    )
    text_bytes = or_empty("text").cast("binary")
    return written_df.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.shard_of(col("doc_id")).alias("grown_shard"),
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, `kept` flag, posterior `quality` and rule `votes`."""
    report_df = quality.assess_quality(
        read_documents(spark, data_dir), carry=["doc_id"]
    ).report()
    return report_df.select(
        "doc_id", *quality.METRIC_COLUMNS[:5], "base_failed", "kept", "quality", "votes"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning `n_tokens` and SHA-256 digests of the token ids and decoded text."""
    docs_df = read_documents(spark, data_dir)
    codec = Codec.load(spark, tokenizer or default_tokenizer()).with_lexicon(docs_df)
    return docs_df.select("doc_id", codec.round_trip(col("text")).alias("trip")).select(
        "doc_id",
        (octet_length("trip.packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("trip.packed_ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
