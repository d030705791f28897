import hashlib
import json
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lotmill.llm import jobs, tables
from lotmill.llm.bpe import Codec
from lotmill.llm.bpe.lexicon import Lexicon, compile_lexicon
from lotmill.llm.bpe.vocabulary import Vocabulary
from lotmill.llm.bpe.words import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import read_records

TEXT_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    "'t",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\x1c",
    "a",
    "É",
    "7",
    "²",
    "!",
    "😀",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_path():
    return Path(os.environ[tables.TOKENIZER_FOLDER_VARIABLE], tables.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(str(tokenizer_path))


@pytest.fixture(scope="module")
def vocabulary(tokenizer_path):
    return Vocabulary(json.loads(tokenizer_path.read_bytes()))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def build_lexicon(tmp_path, encodings):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(encodings))
    return Lexicon(str(tmp_path / "lexicon"))


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_splitting_and_merging_match_reference_tokenizer(tokenizer, vocabulary, texts):
    words, offsets = split_words(pa.array(texts), vocabulary.special_tokens)
    merged = vocabulary.merge(words)
    actual = [
        merged[start:stop].flatten().to_pylist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_character_classes_match_reference_tokenizer(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    words, _ = split_words(pa.array([text]), [])
    expected = [
        stop - start
        for _, (start, stop) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert np.array_equal([len(word.decode()) for word in words.to_pylist()], expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(tokenizer, vocabulary):
    rng = random.Random(10)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_250, 50_260)])
            for _ in range(n % 9)
        ]
        for n in range(500)
    ]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert vocabulary.decode(pa.array(id_lists)).to_pylist() == expected


def test_lexicon_lookup_finds_exactly_the_compiled_words(tmp_path):
    rng = random.Random(11)
    words = sorted(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(600)}
    )
    encodings = {
        word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[::2]
    }
    ids, is_known = build_lexicon(tmp_path, encodings).look_up(pa.array(words))
    assert ids.to_pylist() == [encodings.get(word, []) for word in words]
    assert is_known.tolist() == [word in encodings for word in words]


def test_lexicon_shares_states_for_common_suffixes(tmp_path):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    lexicon = build_lexicon(
        tmp_path,
        {
            stem + suffix: [stem_id, suffix_id]
            for stem, stem_id in stems.items()
            for suffix, suffix_id in suffixes.items()
        },
    )
    assert (lexicon.n_states, lexicon.n_arcs) == (7, 9)


@pytest.mark.parametrize("known_texts", [0, 20])
def test_column_encoding_matches_reference_tokenizer_and_round_trips(
    spark, tokenizer, tokenizer_path, known_texts
):
    long_word = "".join(random.Random(12).choices("etaoinshr", k=30_000))
    texts = [
        *map(prose, range(30)),
        *EDGE_CASE_TEXTS * 2,
        long_word,
        " " * 999,
        "<|endoftext|>it's<|endoftext|> <|endoftext|>",
    ]
    codec = Codec.load(spark, str(tokenizer_path)).with_lexicon(
        create_documents_df(spark, texts[len(texts) - known_texts :])
    )
    ids = codec.encode(col("text"))
    output_columns = {
        "ids": ids,
        "back": codec.decode(ids),
        "n": codec.count_tokens(col("text")),
    }
    actual = collect_by_id(
        with_conflicting_columns(create_documents_df(spark, texts)).withColumns(
            output_columns
        )
    )
    for doc_id, text in enumerate(texts):
        expected = encode_token_ids(tokenizer, text)
        assert [actual[doc_id][name] for name in output_columns] == [
            expected,
            text or "",
            len(expected),
        ]


def test_rejects_unsupported_tokenizer_config(tokenizer_path):
    with pytest.raises(ValueError):
        Vocabulary(
            json.loads(tokenizer_path.read_bytes())
            | {"normalizer": {"type": "Lowercase"}}
        )


def test_job_token_counts_and_hashes_match_reference_tokenizer(
    spark, tokenizer, small_dir
):
    actual = collect_by_id(jobs.tokenize_documents(spark, small_dir))
    planned_token_counts = dict(
        jobs.plan_training_batches(spark, small_dir)
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    for record in read_records(small_dir, "documents"):
        ids = encode_token_ids(tokenizer, record["text"])
        assert planned_token_counts[record["doc_id"]] == len(ids)
        assert actual[record["doc_id"]] == {
            "doc_id": record["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(record["text"].encode()).hexdigest(),
        }
