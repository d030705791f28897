"""Remove lines matching templates that recur across documents, such as boilerplate, footers and log output.

Lines are parsed with a fixed-depth tree, based on Drain (He et al., 2017). Tokens containing a digit are
masked, and each line is routed to a leaf by its token count and leading tokens. Drain then compares a leaf's
lines sequentially. This implementation counts token support over the leaf's distinct lines instead, so the
result is independent of line order and duplicates: a token is a variable field if it is much less frequent
at its position than the other tokens in its line.

    Session opened for alice from 10.0.0.7 via ssh  ->  Session opened for <*> from <*> via ssh

Only small leaves are collected in a single task. Everything else uses counts with partial aggregation.

Short lines can match by chance, so they must appear in several distinct texts to count as recurring. Two
texts are enough for a long line or a long passage of short lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    crc32,
    element_at,
    explode,
    forall,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lotmill.llm.passages import (
    find_duplicates_of_first,
    occurrences,
    shared_passage_lines,
)
from lotmill.llm.similarity import JoinSettings
from lotmill.llm.support.expressions import (
    NON_SPACE_PATTERN,
    indexes,
    let,
    row_struct,
    words,
)
from lotmill.operators.lookups import Lookup, join_lookups, semi_join_lookup
from lotmill.sources.scratch import materialize

WILDCARD = "<*>"

# Key each text by two hashes, since a single 64-bit hash would collide across billions of documents.
_TEXT_KEY = ["text_hash", "text_crc"]

# Up to this many lines per leaf, pairwise comparison is cheaper than shuffling the tokens.
_SMALL_LEAF_MAX_LINES = 12


@dataclass(frozen=True)
class TemplateTree:
    """Settings for template extraction and recurrence thresholds.

    The first `depth` tokens select the leaf. `similarity` is the minimum fraction of a line's tokens left unchanged.
    A template recurs if it appears in `min_documents` distinct texts; exact duplicates count once. Two texts are
    enough for a passage: more than `passage_words` words, either constant in one template or repeated verbatim
    in consecutive lines.

    With `keep_first`, the text with the smallest `doc_id` keeps its lines, so no content is lost entirely.
    If `near_copies` is set, near duplicates of that text also keep their passages, because removing them would
    prevent later near-duplicate detection.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    keep_first: bool = False
    passage_words: int = 50
    near_copies: JoinSettings | None = None

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "depth must be at least 1, similarity in (0, 1] and min_documents at least 2"
            )
        if self.passage_words < 0 or (self.near_copies and not self.keep_first):
            raise ValueError(
                "passage_words must not be negative, and near_copies needs keep_first"
            )


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return one row per recurring `template`, with its `n_documents` count and `first_doc_id`."""
    lines = _assign_templates(docs, tree)
    templates = lines.select("template_id", "template").distinct()
    return (
        _find_recurring_templates(lines, tree)
        .join(templates, "template_id")
        .drop("template_id")
    )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove recurring lines from each row's `text` and add their count as `n_dropped_lines`.

    Text is split on line feeds. Blank lines and null or empty texts are preserved. A text containing only
    recurring lines becomes empty. Identical texts get identical results regardless of ID, and duplicate rows
    are preserved. A null `doc_id` never counts as first. `n_chars`, if present, is recomputed for modified texts;
    other columns are unchanged. Empty input returns an empty DataFrame.
    """
    stripped = _strip_lines(docs.drop("n_dropped_lines"), tree)
    return stripped.select(
        "row.*",
        zeroifnull(array_size("dropped")).cast("bigint").alias("n_dropped_lines"),
    )


def filter_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Like `drop_template_lines`, but return only the input columns and drop rows that lost all their words."""
    return (
        _strip_lines(docs, tree)
        .filter(isnull("dropped") | col("row.text").rlike(NON_SPACE_PATTERN))
        .select("row.*")
    )


def _strip_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each cleaned `row` with its `dropped` line numbers (null if none were removed)."""
    lines = _assign_templates(docs, tree).drop("template")
    recurring = join_lookups(
        lines, Lookup.of(_find_recurring_templates(lines, tree), ["template_id"])
    ).filter(isnotnull("n_documents"))
    passages = shared_passage_lines(_lines(docs), _TEXT_KEY, tree.passage_words)
    is_common = (col("n_documents") >= tree.min_documents).alias("common")
    hits = recurring.select(*passages.columns, is_common).unionByName(
        passages.withColumn("common", lit(False))
    )
    if tree.near_copies:
        hits = _exclude_near_duplicate_hits(docs, materialize(hits), tree)
    dropped_lookup = Lookup.of(_collect_dropped_lines(hits, tree), _TEXT_KEY)

    joined = join_lookups(
        docs.select(row_struct(docs).alias("row"), *_text_key()), dropped_lookup
    )
    row, dropped = col("row"), col("dropped")

    def replace_text(new_text: Column) -> Column:
        updated_row = row.withField("text", new_text)
        length_type = dict(docs.dtypes).get("n_chars")
        return (
            updated_row.withField("n_chars", length(new_text).cast(length_type))
            if length_type
            else updated_row
        )

    cleaned_text = let(
        split(row.text, "\n"),
        lambda text_lines: _join_remaining_lines(text_lines, dropped),
    )
    return joined.select(
        when(dropped.isNull(), row)
        .otherwise(let(cleaned_text, replace_text))
        .alias("row"),
        dropped,
    )


def _collect_dropped_lines(hits: DataFrame, tree: TemplateTree) -> DataFrame:
    keep_line = coalesce(
        lit(tree.keep_first) & (col("doc_id") == col("first_doc_id")), lit(False)
    )
    flagged = hits.groupBy(*_TEXT_KEY, "line_no", "first_doc_id").agg(
        bool_or(keep_line).alias("spared")
    )
    return (
        flagged.filter(~col("spared"))
        .groupBy(*_TEXT_KEY)
        .agg(collect_set("line_no").alias("dropped"))
    )


def _exclude_near_duplicate_hits(
    docs: DataFrame, hits: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Exclude passage hits in near duplicates of the passage's first text. The comparison ignores common lines."""
    common_hits = hits.filter("common")
    passage_hits = hits.filter(~col("common"))
    matched_texts = semi_join_lookup(
        docs.select("text", *_text_key()),
        Lookup.of(passage_hits.select(*_TEXT_KEY).distinct(), _TEXT_KEY),
    )
    joined = matched_texts.distinct().join(
        _collect_dropped_lines(common_hits, tree), _TEXT_KEY, "left"
    )
    cleaned_text = let(
        split("text", "\n"),
        lambda text_lines: _join_remaining_lines(text_lines, col("dropped")),
    )
    duplicates = find_duplicates_of_first(
        passage_hits,
        joined.withColumn("text", coalesce(cleaned_text, "text")),
        _TEXT_KEY,
        tree.near_copies,
    )
    duplicate_lookup = Lookup.of(
        duplicates.withColumn("copy", lit(True)), duplicates.columns
    )
    return common_hits.unionByName(
        join_lookups(passage_hits, duplicate_lookup).filter(isnull("copy")).drop("copy")
    )


def _text_key() -> list[Column]:
    return [
        xxhash64("text").alias("text_hash"),
        crc32(col("text").cast("binary")).alias("text_crc"),
    ]


def _join_remaining_lines(lines: Column, dropped: Column) -> Column:
    return array_join(
        transform(array_except(indexes(lines), dropped), lambda i: lines[i]), "\n"
    )


def _find_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    template_stats = lines.groupBy("template_id").agg(
        count_distinct(*_TEXT_KEY).alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("fixed_words").alias("fixed_words"),
    )
    return template_stats.filter(
        col("n_documents") >= _min_document_count(col("fixed_words"), tree)
    ).drop("fixed_words")


def _min_document_count(n_words: Column, tree: TemplateTree) -> Column:
    return when(n_words > tree.passage_words, 2).otherwise(tree.min_documents)


def _lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", "text", *_text_key())
    return keyed.select(
        "doc_id", *_TEXT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _assign_templates(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign a `template` to each line, omitting lines in leaves too small for any template to recur."""
    masked = _lines(docs).select(
        "doc_id",
        *_TEXT_KEY,
        "line_no",
        explode(array(_mask_line(col("line")))).alias("shape"),
    )
    with_word_count = masked.filter(col("shape") != "").withColumn(
        "n_words", occurrences(col("shape"), " ") + 1
    )
    with_leaf = with_word_count.withColumn(
        "leaf", xxhash64("n_words", substring_index("shape", " ", tree.depth))
    )

    leaf_counts = with_leaf.groupBy("leaf", "n_words").count()
    eligible_leaves = leaf_counts.filter(
        col("count") >= _min_document_count(col("n_words"), tree)
    )
    leaf_lookup = Lookup.of(
        eligible_leaves.select(
            "leaf", (col("count") <= _SMALL_LEAF_MAX_LINES).alias("few")
        ),
        ["leaf"],
    )
    eligible_lines = join_lookups(with_leaf, leaf_lookup).filter(isnotnull("few"))
    candidates = materialize(eligible_lines.withColumn("shape_id", xxhash64("shape")))

    fields_lookup = Lookup.of(_find_variable_fields(candidates, tree), ["shape_id"])
    with_fields = join_lookups(candidates, fields_lookup)
    template = let(
        split("shape", " "), lambda tokens: _apply_wildcards(tokens, col("fields"))
    )
    parsed = with_fields.select(
        "doc_id",
        *_TEXT_KEY,
        "line_no",
        "n_words",
        when(isnull("fields"), col("shape")).otherwise(template).alias("template"),
        when(isnull("fields"), col("shape_id"))
        .otherwise(xxhash64(template))
        .alias("template_id"),
    )
    return parsed.withColumn(
        "fixed_words", col("n_words") - occurrences(col("template"), WILDCARD)
    )


def _mask_line(line: Column) -> Column:
    """Normalise whitespace and mask tokens containing a digit, unless every token contains one.

    Most lines need no changes and skip tokenisation.
    """

    def mask_tokens(tokens: Column) -> Column:
        masked_tokens = transform(
            tokens, lambda token: when(token.rlike("[0-9]"), WILDCARD).otherwise(token)
        )
        return when(
            forall(tokens, lambda token: token.rlike("[0-9]")), tokens
        ).otherwise(masked_tokens)

    needs_cleanup = (
        line.startswith(" ")
        | line.endswith(" ")
        | line.contains("  ")
        | line.rlike(r"[0-9\x09-\x0D]")
    )
    return when(
        needs_cleanup, array_join(let(words(line), mask_tokens), " ")
    ).otherwise(line)


def _apply_wildcards(tokens: Column, field_mask: Column) -> Column:
    template_tokens = zip_with(
        tokens,
        split(field_mask, ""),
        lambda token, flag: when(flag == "*", WILDCARD).otherwise(token),
    )
    return array_join(template_tokens, " ")


def _find_variable_fields(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return a `fields` mask for each distinct masked line that has variable fields.

    The mask has one character per token, with `*` marking variable tokens. A token's support is the number
    of distinct lines in the leaf that have it at the same position. A line's support is the highest support
    reached by at least a `similarity` fraction of its tokens. Tokens with at most half of that are variable.
    """
    distinct_lines = materialize(
        lines.select("shape_id", "leaf", "few", "shape").distinct()
    )
    token_supports = _compute_supports_pairwise(
        distinct_lines.filter("few")
    ).unionByName(_compute_supports_by_aggregation(distinct_lines.filter(~col("few"))))
    min_constant_tokens = ceil(
        size("supports") * lit(tree.similarity).cast("decimal(7, 6)")
    ).cast("int")
    line_support = element_at(sort_array("supports", asc=False), min_constant_tokens)

    def flag_variable_tokens(baseline_support: Column) -> Column:
        return transform(
            "supports",
            lambda support: when(support * 2 <= baseline_support, "*").otherwise("-"),
        )

    field_mask = explode(array(array_join(let(line_support, flag_variable_tokens), "")))
    return token_supports.select("shape_id", field_mask.alias("fields")).filter(
        col("fields").contains("*")
    )


def _compute_supports_pairwise(distinct_lines: DataFrame) -> DataFrame:
    """Compute token `supports` pairwise within each leaf. Skip single-line leaves, which have no variable fields."""
    leaves = distinct_lines.groupBy("leaf").agg(
        collect_list(struct("shape_id", "shape")).alias("lines")
    )
    token_arrays = transform("lines.shape", lambda line: split(line, " "))
    multi_line_leaves = leaves.filter(size("lines") > 1).select(
        "lines.shape_id", token_arrays.alias("split")
    )
    lines = multi_line_leaves.select(
        "split", posexplode("shape_id").alias("at", "shape_id")
    )
    tokens = col("split")[col("at")]

    def count_support(token: Column, position: Column) -> Column:
        return size(
            F.filter("split", lambda other_tokens: other_tokens[position] == token)
        ).cast("bigint")

    return lines.select("shape_id", transform(tokens, count_support).alias("supports"))


def _compute_supports_by_aggregation(distinct_lines: DataFrame) -> DataFrame:
    """Compute token `supports` with a distributed aggregation that handles leaves of any size."""
    tokens = distinct_lines.select(
        "shape_id", "leaf", posexplode(split("shape", " ")).alias("position", "token")
    )
    keyed_tokens = tokens.select(
        "shape_id", "position", xxhash64("leaf", "position", "token").alias("cell")
    )
    shared_counts = (
        keyed_tokens.groupBy("cell")
        .agg(count("*").alias("support"))
        .filter(col("support") > 1)
    )

    with_support = join_lookups(
        keyed_tokens, Lookup.of(shared_counts, ["cell"])
    ).fillna({"support": 1})
    ordered_supports = sort_array(collect_list(struct("position", "support"))).support
    return with_support.groupBy("shape_id").agg(ordered_supports.alias("supports"))
