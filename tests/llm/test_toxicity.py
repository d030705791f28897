import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from lotmill.llm import jobs
from lotmill.llm.support import ragged
from lotmill.llm.toxicity import (
    Deobfuscator,
    ToxicityDetector,
    ToxicitySettings,
    channel,
)
from lotmill.llm.toxicity.characters import BREAK, CharacterModel, ngram_keys
from lotmill.llm.toxicity.spans import Reading
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import evaluate_column_function, read_records, rows

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ("idiot", "stupid", "loser", "trash")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup1d": "stupid",
    "TR4SH!!!": "trash",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "l 0 s 3 r.": "loser",
    "lo" + "o" * 500 + "ser": "loser",
    "iiddiioott": "idiot",
    "tr\u200bash": "trash",
    "ｉｄｉｏｔ": "idiot",
    "l\u043es\u0435r": "loser",
    "s t u p i d l o s e r": "stupid loser",
    "stu pid": "stupid",
    "the TR4\nSH was": "the trash was",
    "stu pi d id iot": "stupid idiot",
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_corpus():
    return [
        (
            f"{prose(n)} The {INSULTS[n // 5 % 4]} was in."
            if n % 5 == 0
            else f"{prose(n)} Good."
        )
        for n in range(300)
    ]


@pytest.fixture(scope="module")
def language_model():
    parsed = Reading.of(pa.array(make_corpus()), None)
    return CharacterModel(
        ngram_keys(parsed.symbols),
        np.repeat(np.bincount(parsed.spans), np.diff(parsed.offsets)),
    )


@pytest.fixture(scope="module")
def detector(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityDetector.fit(
        create_documents_df(spark, [*make_corpus(), *EDGE_CASE_TEXTS]),
        table(spark, LABELS_SCHEMA, labels),
    )


def test_language_model_probabilities_sum_to_one(language_model):
    for context in (0, ord("t") << 16 | ord("h"), ord("q") << 16 | ord("q")):
        keys = np.uint64(context << 16) | np.arange(1 << 16, dtype=np.uint64)
        assert np.exp(-language_model.costs(keys)).sum() == pytest.approx(1)


def test_language_model_retains_all_ngrams_for_large_alphabet(spark):
    # The words are made up of random Chinese characters.
    rng = random.Random(4)
    alphabet = [*map(chr, range(0x7800, 0x8800))]
    texts = make_corpus() + [
        " ".join("".join(rng.choices(alphabet, k=8)) for _ in range(800))
        for _ in range(100)
    ]
    parsed = Reading.of(pa.array(texts), None)
    observed_keys = ngram_keys(parsed.symbols)
    assert len(ragged.distinct(observed_keys)) > 600_000
    reference_model = CharacterModel(
        observed_keys, np.repeat(np.bincount(parsed.spans), np.diff(parsed.offsets))
    )
    keys = np.concatenate(
        [
            observed_keys,
            observed_keys[::9] ^ np.uint64(1),
            observed_keys[::9] ^ np.uint64(1 << 46),
        ]
    )
    fitted_model = Deobfuscator.fit(create_documents_df(spark, texts)).model.value
    np.testing.assert_allclose(
        fitted_model.costs(keys), reference_model.costs(keys), rtol=0, atol=1e-12
    )


def test_deobfuscates_with_file_backed_model(spark):
    deobfuscator = Deobfuscator.fit(
        create_documents_df(spark, make_corpus()),
        ToxicitySettings(max_broadcast_grams=0),
    )
    assert evaluate_column_function(
        spark, deobfuscator.restore, list(OBFUSCATED_INSULTS)
    ) == list(OBFUSCATED_INSULTS.values())


def test_viterbi_finds_minimum_cost_path(language_model):
    rng = random.Random(9)
    alphabet = channel.alphabet()
    spans = [
        [*map(ord, rng.choices("t1d0$ .e", k=rng.randint(1, 5))), channel.END]
        for _ in range(40)
    ]
    offsets = ragged.lengths_to_offsets(np.array([len(span) for span in spans]))
    decoded = channel.viterbi(
        np.concatenate(spans), np.full(offsets[-1], np.inf), offsets, language_model
    )

    def get_candidates(character):
        char_slice = slice(alphabet.offsets[character], alphabet.offsets[character + 1])
        return dict(zip(alphabet.readings[char_slice], alphabet.costs[char_slice]))

    def compute_cost(span, path):
        emitted = [symbol for symbol in path if symbol != channel.SKIP]
        symbols = [
            symbol
            for prev, symbol in zip([BREAK, *emitted], emitted)
            if symbol != BREAK or prev != BREAK
        ]
        channel_cost = sum(
            get_candidates(character)[symbol] for character, symbol in zip(span, path)
        )
        return (
            channel_cost
            + language_model.costs(ngram_keys(np.array(symbols, np.int32))).sum()
        )

    for span, path in zip(spans, np.split(decoded, offsets[1:-1])):
        assert compute_cost(span, path) == pytest.approx(
            min(
                compute_cost(span, other)
                for other in product(*map(get_candidates, span))
            )
        )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, detector):
    plain = prose(1000)
    restored = evaluate_column_function(
        spark,
        detector.deobfuscator.restore,
        [*OBFUSCATED_INSULTS, f"{plain} Good, 1337!", None, ""],
    )
    assert restored == [
        *OBFUSCATED_INSULTS.values(),
        " ".join(plain.lower().replace(".", "").split()) + " good",
        "",
        "",
    ]


def test_split_words_are_merged_only_within_a_document(language_model):
    texts = ["stu", "pid", "", "stu pid", "stu 42 pid", None, "stu pid stu pid"]
    restored = Reading.of(pa.array(texts), language_model).texts().to_pylist()
    assert restored == ["stu", "pid", "", "stupid", "stu pid", "", "stupid stupid"]


def test_plain_words_are_not_merged(language_model):
    plain = pa.array([prose(seed) for seed in range(5000, 5300)])
    assert Reading.of(plain, language_model).texts() == Reading.of(plain, None).texts()


def test_detects_obfuscated_insults_at_any_position(spark, detector):
    toxic = [
        f"{prose(n, 2)} {obfuscated} {prose(n, 1)}"
        for n, obfuscated in enumerate(OBFUSCATED_INSULTS, 1000)
    ]
    clean = [
        *map(prose, range(2000, 2050)),
        prose(1, 3000),
        *EDGE_CASE_TEXTS,
        "$1" * 20_000 + "a",
    ]
    scores = evaluate_column_function(
        spark, detector.score, [f"{prose(1, 3000)} 1d10t", *toxic, *clean]
    )
    assert [score >= 0.3 for score in scores] == [True] * (1 + len(toxic)) + [
        False
    ] * len(clean)
    assert all(0 <= score <= 1 for score in scores)


def test_drop_toxic_preserves_edge_case_rows(spark, detector):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(1, "the 1d10t"), (None, "fine"), (2, None), (2, None)]
        )
    )
    filtered_df = detector.drop_toxic(docs)
    assert_conflicting_columns_preserved(filtered_df)
    assert rows(filtered_df, "doc_id", "text") == [(None, "fine"), (2, None), (2, None)]
    assert detector.drop_toxic(create_documents_df(spark, [])).count() == 0


def test_detector_trained_on_empty_input_flags_nothing(spark):
    empty_detector = ToxicityDetector.fit(
        create_documents_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert all(
        score < 0.3
        for score in evaluate_column_function(
            spark, empty_detector.score, ["1d10t", None]
        )
    )


def test_held_out_accuracy(spark, medium_dir):
    # Only the largest sample has more than a handful of toxic examples in each of its four languages.
    data_dir = str(Path(medium_dir).with_name("sf0.1"))
    actual = collect_by_id(jobs.score_toxicity(spark, data_dir))
    labels = [
        label
        for label in read_records(data_dir, "labels")
        if actual[label["doc_id"]]["held_out"]
    ]
    predictions = [
        [
            actual[label["doc_id"]]["predicted"]
            for label in labels
            if label["toxic"] == target
        ]
        for target in (0, 1)
    ]
    assert np.mean(predictions[0]) < 0.02 and np.mean(predictions[1]) > 0.9
