"""From raw documents to tokenized training batches, in five stages.

    spark-submit --py-files lotmill.zip corpus_pipeline.py <data folder> <new output folder>

Each stage takes the session, the previous stage's output, and the data folder. All stages except
the last preserve the input columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotmill import build_session
from lotmill.llm import lines, packing, quality, similarity
from lotmill.llm.bpe import Codec
from lotmill.llm.jobs import train_toxicity_detector
from lotmill.llm.tables import default_tokenizer, read_documents
from lotmill.sources.files import Location
from lotmill.sources.scratch import new_scratch_location


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a weighted vote of the quality rules."""
    return quality.assess_quality(docs).kept()


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents. The detector is trained on `data_dir`, which still contains all labelled documents."""
    return train_toxicity_detector(spark, data_dir).drop_toxic(docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove recurring lines and passages, and drop documents that contain nothing else.

    They are retained in the first text that contains them, so an original survives among near-duplicates.
    Near-duplicates keep the passages they share with that original, so the next stage can detect and drop them.
    """
    tree = lines.TemplateTree(keep_first=True, near_copies=similarity.JoinSettings())
    return lines.filter_template_lines(docs, tree)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% similarity of 5-word shingles."""
    return similarity.drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each `token_ids` sequence a bucket, batch and slot."""
    return packing.pack_tokens(
        docs, Codec.load(spark, default_tokenizer()).encode(col("text"))
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("recurring_lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `data_dir` and return the final stage's output.

    Each stage's output is written to `<output_dir>/<stage>.parquet`, which must not exist, and read back
    for the next stage. `output_dir` defaults to a new directory in the cluster's shared scratch location.
    """
    output = (
        Location(spark, output_dir)
        if output_dir
        else new_scratch_location(spark, "corpus")
    )
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        path = (output / f"{name}.parquet").path
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
