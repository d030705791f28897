"""Format conversations as training text with a loss mask, using only Spark expressions.

A conversation's turns are collected and sorted, consecutive turns with the same role are merged into
one block, and the blocks are concatenated:

    <s><|start|>user<|message|>Hi<|continue|>Anyone there?<|end|><|start|>assistant<|message|>Yes<|end|></s>

Control strings inside a text or role are escaped with a backslash after their first character, and
backslashes are doubled. This prevents turn injection and lets the original turns be parsed back exactly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from lotmill.llm.support.expressions import let, or_empty, group_consecutive
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.operators.ranking import running_totals
from lotmill.sources.scratch import checkpoint_and_measure

# Fixed overhead added to each turn's size, which also bounds the number of turns in a segment.
_TURN_BYTES = 256
_CONVERSATION_KEY = ["id_or_zero", "has_id"]
_SEGMENT_KEY = [*_CONVERSATION_KEY, "segment"]
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of the chat format. `reserved` lists those of other formats, which are also escaped."""

    begin: str = "<s>"
    finish: str = "</s>"
    block_start: str = "<|start|>"
    message: str = "<|message|>"
    next_turn: str = "<|continue|>"
    block_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no other's opener inside it"
            )
        if any(
            sum(other.startswith(control) for other in controls) > 1
            for control in controls
        ):
            raise ValueError("no control string may be the beginning of another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.finish,
            self.block_start,
            self.message,
            self.next_turn,
            self.block_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self.controls:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Returns `conv_id`, `segment`, `whole`, `role_before`, `formatted` and `loss_spans`. Spans have a zero-based
    `start` and a `length` in code points, and cover exactly the escaped texts of the trained roles.

    A conversation of up to `segment_bytes` yields one `whole` row with segment 0. Larger ones are split at turn
    boundaries into segments of roughly that size, so no single task has to collect them. Concatenating the segments
    in order reproduces the unsplit text exactly, so a segment may start mid-block. `role_before` is the role of the
    turn preceding the segment, if any. Span offsets are relative to their segment.

    A null text or role is treated as empty. Null turn numbers sort last; ties are broken by role, then text.
    Duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation. Empty input
    yields empty output.
    """
    keyed_df = turns_df.select(
        zeroifnull("conv_id").alias("id_or_zero"),
        isnotnull("conv_id").alias("has_id"),
        isnull("turn").alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    short_df, long_df = _assign_segments(keyed_df, segment_bytes)
    null_roles = dict.fromkeys(["role_before", "role_after"], lit(None).cast("string"))
    formatted_df = _format_segments(
        _collect_turns(short_df).withColumns(null_roles), template, whole=True
    )
    if long_df is None:
        return formatted_df
    return formatted_df.unionByName(
        _format_segments(
            _collect_turns(long_df).join(_get_adjacent_roles(long_df), _SEGMENT_KEY),
            template,
            whole=False,
        )
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    role_before: Column | None = None,
) -> Column:
    """Parse formatted text back into its original turns, as an array of (`role`, `text`) structs.

    A segment that starts mid-block requires `role_before` and raises an error without it.
    """
    missing_role_error = raise_error(
        lit("a segment that begins inside a block needs its role_before")
    )
    continued_role = coalesce(lit(role_before).cast("string"), missing_role_error)
    with_header = concat(
        _format_header(continued_role, template),
        substr(formatted, lit(len(template.next_turn) + 1)),
    )
    formatted = when(formatted.startswith(template.next_turn), with_header).otherwise(
        formatted
    )

    def parse_block(parts: Column) -> Column:
        body = substring_index(parts[1], template.block_end, 1)
        role = template.unescape(parts[0]).alias("role")
        return transform(
            _split_on_control(body, template.next_turn),
            lambda t: struct(role, template.unescape(t).alias("text")),
        )

    blocks = F.filter(
        _split_on_control(formatted, template.block_start), lambda _, index: index > 0
    )
    return flatten(
        transform(
            blocks,
            lambda block: let(_split_on_control(block, template.message), parse_block),
        )
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: template.unescape(substr(formatted, span.start + 1, span.length)),
    )


def _split_on_control(text: Column, control: str) -> Column:
    return split(text, re.escape(control))


def _assign_segments(
    turns_df: DataFrame, segment_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add `segment` and return the turns of short and long conversations separately (None if none are long)."""
    turn_size = (octet_length("text") + octet_length("role") + _TURN_BYTES).cast(
        "bigint"
    )
    sizes_df = turns_df.groupBy(*_CONVERSATION_KEY).agg(
        F.sum(turn_size).alias("oversize")
    )
    oversized = checkpoint_and_measure(sizes_df.filter(col("oversize") > segment_bytes))
    first_segment = lit(0).cast("bigint")
    if not oversized.rows:
        return turns_df.withColumn("segment", first_segment), None

    flagged_df = join_lookups(
        turns_df, Lookup(oversized.frame, _CONVERSATION_KEY, oversized.size_bytes)
    )
    long_turns = checkpoint_and_measure(
        flagged_df.filter(isnotnull("oversize")).withColumn(
            "repeat", monotonically_increasing_id()
        )
    )
    totals_df = running_totals(
        long_turns, _CONVERSATION_KEY, [*_TURN_ORDER, "repeat"], turn_size
    )
    return (
        flagged_df.filter(isnull("oversize")).withColumn("segment", first_segment),
        totals_df.withColumn("segment", floor(col("weight_before") / segment_bytes)),
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy(*_SEGMENT_KEY).agg(
        collect_list(struct(*_TURN_ORDER)).alias("turns")
    )


def _get_adjacent_roles(turns_df: DataFrame) -> DataFrame:
    """Return the roles of the turns before and after each segment, or null at conversation boundaries."""
    sort_key = struct("unnumbered", "turn", "role")
    boundary_roles_df = turns_df.groupBy(*_SEGMENT_KEY).agg(
        F.min(sort_key).role.alias("first"), F.max(sort_key).role.alias("last")
    )
    window = Window.partitionBy(*_CONVERSATION_KEY).orderBy("segment")
    return boundary_roles_df.select(
        *_SEGMENT_KEY,
        lag("last").over(window).alias("role_before"),
        lead("first").over(window).alias("role_after"),
    )


def _format_segments(
    segments_df: DataFrame, template: ChatTemplate, whole: bool
) -> DataFrame:
    def build_blocks(turn_groups: Column) -> Column:
        def build_block(turns: Column, index: Column) -> Column:
            continues_previous = (index == 0) & (turns[0].role == col("role_before"))
            continues_in_next = (index == size(turn_groups) - 1) & (
                turns[0].role == col("role_after")
            )
            prefix = when(continues_previous, template.next_turn).otherwise(
                _format_header(turns[0].role, template)
            )
            return _format_block(
                turns,
                prefix,
                when(continues_in_next, "").otherwise(template.block_end),
                template,
            )

        return transform(turn_groups, build_block)

    blocks_df = segments_df.withColumn(
        "blocks", let(group_consecutive(sort_array("turns"), "role"), build_blocks)
    )
    bos = when(isnull("role_before"), template.begin).otherwise("")
    eos = when(isnull("role_after"), template.finish).otherwise("")
    text = concat(bos, array_join(col("blocks.text"), ""), eos)
    return blocks_df.select(
        when(col("has_id"), col("id_or_zero")).alias("conv_id"),
        "segment",
        lit(whole).alias("whole"),
        "role_before",
        text.alias("formatted"),
        _loss_spans(col("blocks"), F.length(bos)).alias("loss_spans"),
    )


def _span(start: Column, length: Column) -> Column:
    return struct(start.alias("start"), length.alias("length"))


def _layout_state(position: Column, spans: Column | None = None) -> Column:
    """Build the accumulator holding the current text offset and the spans collected so far."""
    spans = (
        array().cast("array<struct<start: int, length: int>>")
        if spans is None
        else spans
    )
    return struct(position.alias("position"), spans.alias("spans"))


def _format_header(role: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.block_start), template.escape(role), lit(template.message)
    )


def _format_block(
    turns: Column, prefix: Column, suffix: Column, template: ChatTemplate
) -> Column:
    """Merge consecutive turns of one role into a block's `text` and its block-relative loss `spans`."""

    def append_span(acc: Column, text: Column) -> Column:
        spans = array_append(acc.spans, _span(acc.position, F.length(text)))
        return _layout_state(
            acc.position + F.length(text) + len(template.next_turn), spans
        )

    def merge_texts(texts: Column) -> Column:
        text = concat(prefix, array_join(texts, template.next_turn), suffix)
        loss_texts = F.filter(
            texts, lambda _: turns[0].role.isin(*template.trained_roles)
        )
        spans = aggregate(
            loss_texts, _layout_state(F.length(prefix)), append_span
        ).spans
        return struct(text.alias("text"), spans.alias("spans"))

    return let(transform(turns, lambda turn: template.escape(turn.text)), merge_texts)


def _loss_spans(blocks: Column, start_offset: Column) -> Column:
    def append_block_spans(acc: Column, block: Column) -> Column:
        shifted_spans = transform(
            block.spans, lambda span: _span(acc.position + span.start, span.length)
        )
        return _layout_state(
            acc.position + F.length(block.text), concat(acc.spans, shifted_spans)
        )

    return aggregate(blocks, _layout_state(start_offset), append_block_spans).spans
