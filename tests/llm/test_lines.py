import random

from pyspark.sql.functions import length

from lotmill.llm import jobs
from lotmill.llm.lines import (
    TemplateTree,
    drop_template_lines,
    recurring_templates,
    filter_template_lines,
)
from lotmill.llm.similarity import JoinSettings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    create_documents_df,
    prose,
    random_sentence,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_records, rows

# The log lines and usernames are synthetic test data.
USERS = "ada ben cy dee eli fay gus hal".split()
FOOTER = "All rights reserved."


def make_log_line(index):
    return f"Session opened for {USERS[index % 8]} from 10.0.0.{index} via ssh in zone {USERS[index // 3 % 4]}"


def make_line(n_words, seed=0):
    return random_sentence(random.Random(f"{n_words} {seed}"), n_words)


def find_long_passages(text):
    """Yield (hash, line numbers) for each run of lines totalling over 50 words, ignoring blank lines."""
    lines = [
        (line_no, tuple(split_words(line)))
        for line_no, line in enumerate(text.split("\n"))
        if split_words(line)
    ]
    for start in range(len(lines)):
        key, n_words, line_nos = 0, 0, ()
        for line_no, words in lines[start:]:
            key = hash((key, words))
            n_words = n_words + len(words)
            line_nos = (*line_nos, line_no)
            if n_words > 50:
                yield key, line_nos


def test_templates_replace_variable_fields_with_wildcards(spark):
    texts = [f"{make_log_line(i)}\n{prose(i)}\n{FOOTER}\n{i}" for i in range(24)]
    assert rows(
        recurring_templates(create_documents_df(spark, texts)),
        "template",
        "n_documents",
        "first_doc_id",
    ) == [
        (FOOTER, 24, 0),
        ("Session opened for <*> from <*> via ssh in zone <*>", 24, 0),
    ]


def test_drops_only_recurring_lines(spark, tight_limits):
    noisy = [
        f"{make_log_line(n)}\n{prose(n)}\n\n  All\trights reserved.\r\n{make_log_line(n + 1)}"
        for n in range(6)
    ]
    same_leaf_line = "Session opened with a long speech that nobody there could follow"
    below_threshold = [f"{prose(n)}\nOnly four texts say this." for n in range(10, 14)]
    unchanged = [
        same_leaf_line,
        *below_threshold,
        *[prose(20)] * 9,
        "again\n" * 5000,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        drop_template_lines(create_documents_df(spark, [*noisy, FOOTER, *unchanged]))
    )
    expected = [
        *((f"{prose(n)}\n", 3) for n in range(6)),
        ("", 1),
        *((text, 0) for text in unchanged),
    ]
    assert [
        (actual[n]["text"], actual[n]["n_dropped_lines"]) for n in range(len(actual))
    ] == expected


def test_keep_first_preserves_lines_in_first_document_and_its_duplicates(spark):
    with_footer = [(doc_id, f"{prose(doc_id)}\n{FOOTER}") for doc_id in range(1, 6)]
    edge_cases = [
        (9, with_footer[0][1]),
        with_footer[1],
        (None, f"{prose(7)}\n{FOOTER}"),
        (8, FOOTER),
        (10, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, with_footer + edge_cases)
    ).withColumn("n_chars", length("text").cast("bigint"))
    filtered_df = filter_template_lines(docs, TemplateTree(keep_first=True))
    assert filtered_df.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(filtered_df)
    actual = rows(filtered_df, "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, _, _ in actual] == [None, 1, 2, 2, 3, 4, 5, 9, 10]
    assert [doc_id for doc_id, text, _ in actual if FOOTER in (text or "")] == [1, 9]
    assert all(n_chars == len(text) for _, text, n_chars in actual if text)


def test_drops_long_lines_shared_by_two_documents(spark):
    dropped_pairs = [
        [make_line(51)] * 2,
        [f"{make_line(60)} {user} {len(user)}" for user in ("ada", "cy")],
    ]
    numeric_lines = [
        " ".join(["Readings", *map(str, range(start, start + 60))])
        for start in (0, 100)
    ]
    retained_pairs = [[make_line(50)] * 2, numeric_lines]
    texts = [
        f"{prose(n)}\n{line}"
        for n, line in enumerate(sum(dropped_pairs + retained_pairs, []))
    ] + [make_line(70)] * 3
    actual = rows(
        drop_template_lines(create_documents_df(spark, texts)), "doc_id", "text"
    )
    assert actual == list(enumerate([*map(prose, range(4)), *texts[4:]]))


def test_drops_multiline_passages_shared_by_two_documents(spark, tight_limits):
    passage = [make_line(n) for n in (3, 30, 25, 26, 2)]
    too_short = [make_line(24), make_line(26, 1)]
    bodies = [
        "\n".join(passage),
        " \r\n\n".join(passage),
        "\n".join(passage[::-1]),
        *["\n".join(too_short)] * 2,
    ]
    texts = [f"{prose(n)}\n{body}\n{prose(n + 10)}" for n, body in enumerate(bodies)]
    actual = rows(
        drop_template_lines(create_documents_df(spark, texts)), "doc_id", "text"
    )
    assert actual == list(
        enumerate(
            [f"{prose(0)}\n{prose(10)}", prose(1) + "\n" * 5 + prose(11), *texts[2:]]
        )
    )


def test_keep_first_preserves_passage_only_in_first_document_and_its_near_duplicates(
    spark,
):
    original = f"{prose(1)}\n{make_line(60)}\n{prose(2)}"
    near_duplicates = [original, original, f"{original} The end."]
    docs = create_documents_df(
        spark,
        [*near_duplicates, f"{prose(3)}\n{make_line(60)}", f"{prose(1)}\n{prose(4)}"],
    )
    filtered_df = filter_template_lines(
        docs, TemplateTree(keep_first=True, near_copies=JoinSettings())
    )
    assert rows(filtered_df, "doc_id", "text") == list(
        enumerate([*near_duplicates, prose(3), prose(4)])
    )


def test_handles_empty_input(spark):
    assert drop_template_lines(create_documents_df(spark, [])).count() == 0


def test_job_closely_matches_reference_implementation(spark, medium_dir):
    texts = {
        record["doc_id"]: record["text"]
        for record in read_records(medium_dir, "documents")
    }
    inverted_index, lines_by_leaf = {}, {}
    for text in texts.values():
        for line in text.split("\n"):
            inverted_index.setdefault(line, set()).add(text)
            words = split_words(line)
            lines_by_leaf.setdefault((len(words), *words[:2]), []).append((text, words))
        for key, _ in find_long_passages(text):
            inverted_index.setdefault(key, set()).add(text)

    def has_long_template(text, words):
        candidates = (
            other
            for source_text, other in lines_by_leaf[len(words), *words[:2]]
            if source_text != text
        )
        max_matches = max(
            (sum(a == b for a, b in zip(words, other)) for other in candidates),
            default=0,
        )
        return max_matches > 50 and max_matches >= 0.7 * len(words)

    def strip_duplicate_lines(text):
        duplicated = {
            n
            for key, line_nos in find_long_passages(text)
            if len(inverted_index[key]) > 1
            for n in line_nos
        }
        duplicated |= {
            n
            for n, line in enumerate(text.split("\n"))
            if has_long_template(text, split_words(line))
        }
        return "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if len(inverted_index[line]) < 5 and n not in duplicated
        )

    actual = collect_by_id(jobs.strip_recurring_lines(spark, medium_dir))
    assert not any(
        len(inverted_index[line]) >= 5
        for record in actual.values()
        for line in record["text"].split("\n")
        if line
    )
    expected = {doc_id: strip_duplicate_lines(text) for doc_id, text in texts.items()}
    assert sum(
        actual[doc_id]["text"] == text for doc_id, text in expected.items()
    ) >= 0.99 * len(texts)
