from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

import corpus_pipeline
from lotmill.llm.bpe import Codec
from lotmill.llm.tables import default_tokenizer
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, prose
from tests.support import read_records, rows

FOOTER = "Sent from the made-up test device."


def write_corpus(data_dir, docs, labels):
    texts = [text for _, text in docs]
    document_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(docs), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.array(["mine"] * len(docs), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    pq.write_table(pa.table(document_columns), Path(data_dir, "documents.parquet"))
    label_columns = {
        "doc_id": pa.array(list(labels), pa.int64()),
        "toxic": pa.array(list(labels.values()), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), Path(data_dir, "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path, output_dir):
    # The toxic, low-quality and duplicate documents are synthetic test data.
    clean = [(n, f"{prose(n)}\n{FOOTER}" if n < 6 else prose(n)) for n in range(60)]
    toxic = [
        (n, f"{prose(n)} The {'idiot' if n < 115 else '1d10t'} was in.")
        for n in range(100, 118)
    ]
    low_quality = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(n).upper().replace(" ", "### ") for n in range(8)),
            ],
            200,
        )
    )
    duplicates = [(300, prose(20)), (301, f"{prose(21)} The end."), clean[22]]
    edge_cases = [(None, prose(400)), (401, prose(401, 300))]
    labels = dict.fromkeys(range(60), 0) | dict.fromkeys(range(100, 112), 1)
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, clean + toxic + low_quality + duplicates + edge_cases, labels
        ),
        output_dir,
    )

    expected_by_stage = [
        clean + toxic + duplicates + edge_cases,
        clean + duplicates + edge_cases,
        clean + duplicates + edge_cases,
        clean + edge_cases,
    ]
    for (stage, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        actual = read_records(output_dir, stage)
        assert sorted((record["doc_id"] for record in actual), key=str) == sorted(
            (n for n, _ in expected), key=str
        )
        assert list(actual[0]) == [
            "doc_id",
            "text",
            "lang",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        assert all(
            record["n_chars"] == len(record["text"]) and record["row"] == "mine"
            for record in actual
        )

    decoded_df = packed_df.withColumn(
        "text", Codec.load(spark, default_tokenizer()).decode(col("token_ids"))
    )
    texts = {}
    for doc_id, _, text in rows(decoded_df, "doc_id", "start", "text"):
        texts[doc_id] = texts.get(doc_id, "") + text
    assert texts == {n: prose(n) for n in range(1, 60)} | dict([clean[0], *edge_cases])


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).count() == 0
