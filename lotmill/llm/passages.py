"""Detect duplicate passages: runs of whole lines that are too long for two texts to share by chance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lotmill.llm.similarity import JoinSettings
from lotmill.llm.support.expressions import ascii_lower, let, words
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.sources.scratch import materialize


def shared_passage_lines(
    lines: DataFrame, text_key: Sequence[str], max_words: int
) -> DataFrame:
    """Return the lines of passages longer than `max_words` words that appear verbatim in different texts.

    Expects `doc_id`, the `text_key` columns, `line_no` and `line`. The output replaces `line` with the passage's
    `first_doc_id` and may list a line more than once. Whitespace is normalised and blank lines are ignored.

    Only the shortest qualifying passages starting or ending at each line are compared, since together they
    cover every longer passage.
    """
    line = col("line")
    needs_cleanup = (
        line.startswith(" ")
        | line.endswith(" ")
        | line.contains("  ")
        | line.rlike(r"[\x09-\x0D]")
    )
    cleaned_line = when(needs_cleanup, array_join(words(line), " ")).otherwise(line)
    non_blank_lines = lines.select(
        "doc_id", *text_key, "line_no", explode(array(cleaned_line)).alias("line")
    ).filter(line != "")
    hashed_lines = non_blank_lines.groupBy(
        *text_key,
        "line_no",
        xxhash64(line).alias("line_hash"),
        (occurrences(line, " ") + 1).alias("n_words")
    ).agg(F.min("doc_id").alias("doc_id"))

    text_window = Window.partitionBy(*text_key)
    with_offsets = hashed_lines.withColumn(
        "stop", F.sum("n_words").over(text_window.orderBy("line_no"))
    )
    with_passages = with_offsets.withColumns(
        {
            "onward": _passage(
                text_window.orderBy(col("stop") - col("n_words")).rangeBetween(
                    0, max_words
                )
            ),
            "backward": _passage(
                text_window.orderBy("stop").rangeBetween(-max_words, 0)
            ),
        }
    )
    candidates = with_passages.select(
        "doc_id", *text_key, inline(array("onward", "backward"))
    )
    passages = materialize(
        candidates.filter(col("n_words") > max_words).drop("n_words")
    )

    passage_stats = passages.groupBy("passage_id").agg(
        array(*(F.min(name) != F.max(name) for name in text_key)).alias("differs"),
        F.min("doc_id").alias("first_doc_id"),
    )
    flagged = passage_stats.select(
        "passage_id", "first_doc_id", array_contains("differs", True).alias("shared")
    )
    hits = join_lookups(
        passages, Lookup.of(flagged.filter("shared"), ["passage_id"])
    ).filter("shared")
    return hits.select(
        "doc_id", *text_key, explode("line_nos").alias("line_no"), "first_doc_id"
    )


def find_duplicates_of_first(
    hits: DataFrame, texts: DataFrame, text_key: Sequence[str], settings: JoinSettings
) -> DataFrame:
    """Return the (`first_doc_id`, text key) pairs in `hits` whose text is an exact or near duplicate of that document.

    `texts` must contain one `text` per key.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(tokens) - settings.shingle_words + 1, lit(1))
        )
        return array_distinct(
            transform(
                starts,
                lambda start: xxhash64(F.slice(tokens, start, settings.shingle_words)),
            )
        )

    pair_columns = ["first_doc_id", *text_key]
    shingle_sets = materialize(
        texts.select(
            *text_key, let(words(ascii_lower(col("text"))), hash_shingles).alias("own")
        )
    )
    first_docs = (
        hits.filter(col("doc_id") == col("first_doc_id"))
        .select(*pair_columns)
        .distinct()
        .join(shingle_sets, list(text_key))
    )
    first_doc_lookup = Lookup.of(
        first_docs.select("first_doc_id", col("own").alias("original")),
        ["first_doc_id"],
    )
    candidate_pairs = (
        hits.select(*pair_columns)
        .distinct()
        .join(shingle_sets, list(text_key))
        .join(first_doc_lookup.join_side(), "first_doc_id")
    )

    def meets_jaccard_threshold(overlap: Column) -> Column:
        return 100 * overlap >= settings.min_percent * (
            size("own") - overlap + size("original")
        )

    return candidate_pairs.filter(
        let(
            size(array_intersect("own", "original")).cast("bigint"),
            meets_jaccard_threshold,
        )
    ).select(*pair_columns)


def occurrences(text: Column, substring: str) -> Column:
    """Count the occurrences of an ASCII `substring` in `text`."""
    return (
        (octet_length(text) - octet_length(replace(text, lit(substring))))
        / len(substring)
    ).cast("int")


def _passage(window: WindowSpec) -> Column:
    return struct(
        xxhash64(collect_list("line_hash").over(window)).alias("passage_id"),
        collect_list("line_no").over(window).alias("line_nos"),
        F.sum("n_words").over(window).alias("n_words"),
    )
