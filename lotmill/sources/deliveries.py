"""Read delivered CSV files into a DataFrame of numbered lines."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from lotmill.functions.conditions import is_true
from lotmill.functions.delimited import has_odd_quotes, split_fields
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.operators.ranking import running_totals
from lotmill.sources.files import Location
from lotmill.sources.scratch import materialize, checkpoint_and_measure

# Two unbalanced quotes further apart than this are treated as two malformed lines, not one multiline record.
_MAX_RECORD_LINES = 10_000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files at `path` as `file_id`, `source_file` and `size_bytes`, without reading them.

    `file_id` is a hash of the full path, so files with the same name in different directories are distinct, and a
    redelivered file keeps its ID. `source_file` is the path relative to the delivery root.
    """
    root = Location(spark, path).require("CSV delivery")
    files_df = spark.read.format("binaryFile").load(root.path, recursiveFileLookup=True)
    file_uri = col("_metadata.file_path")
    return files_df.select(
        *_file_identity_columns(file_uri, root), col("length").alias("size_bytes")
    )


def read_csv_lines(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    only: Collection[int] | None = None,
) -> DataFrame:
    """Read the files from `list_files` as `file_id`, `line_no`, `row_no` and `line`. Pass `only` to filter by file ID.

    `line_no` is numbered per file and `row_no` across the whole delivery, ordered by path. Large files are
    read in parallel splits, and only the per-split line counts are shuffled. With `multiline`, the lines that a
    quoted field spans are merged into one record, which keeps the `line_no` and `row_no` of its first line.
    """
    root = Location(spark, path).require("CSV delivery")
    text_df = spark.read.text(
        root.path, lineSep="\n" if multiline else None, recursiveFileLookup=True
    )
    if only is not None:
        text_df = text_df.filter(
            f"xxhash64(_metadata.file_path) IN ({', '.join(map(str, only)) or 'NULL'})"
        )
    lines_df = materialize(
        text_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    split_stats = checkpoint_and_measure(
        lines_df.groupBy(*split_keys).agg(
            F.min("position").alias("start"), count("*").alias("lines")
        )
    )
    offsets_df = running_totals(split_stats, [], split_keys, col("lines")).select(
        *split_keys,
        (col("weight_before") - col("start") + 1).alias("shift"),
        F.min("weight_before")
        .over(Window.partitionBy("file_path"))
        .alias("in_earlier_files"),
    )
    row_no = col("position") + col("shift")
    numbered_df = join_lookups(lines_df, Lookup.of(offsets_df, split_keys)).select(
        xxhash64("file_path").alias("file_id"),
        (row_no - col("in_earlier_files")).alias("line_no"),
        row_no.alias("row_no"),
        "line",
    )
    return _merge_multiline_records(numbered_df) if multiline else numbered_df


def _file_identity_columns(file_uri: Column, root: Location) -> list[Column]:
    prefix_depth = root.depth() - root.is_file()
    relative_path = regexp_replace(
        file_uri, f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{prefix_depth}}}/", ""
    )
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return [xxhash64(file_uri).alias("file_id"), decoded_path.alias("source_file")]


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of records with quoted line breaks. All other lines bypass the aggregation."""
    span_rows_df = _find_multiline_spans(lines_df).select(
        "first", explode(sequence("first", "last")).alias("row_no")
    )
    tagged_df = join_lookups(lines_df, Lookup.of(span_rows_df, ["row_no"]))
    merged_df = (
        tagged_df.filter(isnotnull("first"))
        .groupBy("file_id", "first")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min("row_no").alias("row_no"),
            array_join(
                sort_array(collect_list(struct("row_no", "line"))).line, "\n"
            ).alias("line"),
        )
    )
    records_df = tagged_df.filter(isnull("first")).unionByName(merged_df).drop("first")
    return records_df.withColumn("line", regexp_replace("line", r"\r\z", ""))


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` row number of each multiline record.

    Only a line with an odd number of quotes can start or end such a record. It starts one if it ends inside a
    well-formed field and the next such line completes the record without exceeding the header's field count.
    This prevents a truncated line from being merged with the rest of its file.
    """

    def count_fields(*parts: Column) -> Column:
        return array_size(split_fields(concat(*parts)))

    line = regexp_replace("line", r"\r\z", "")
    quote = lit('"')
    header_lookup = Lookup.of(
        lines_df.filter("line_no = 1").select(
            "file_id", count_fields(line).alias("width")
        ),
        ["file_id"],
    )
    odd_quotes_df = join_lookups(
        lines_df.filter(has_odd_quotes(col("line"))), header_lookup
    ).select(
        "file_id",
        "row_no",
        "width",
        count_fields(line, quote).alias("as_first"),
        count_fields(quote, line).alias("as_last"),
    )
    file_window = Window.partitionBy("file_id").orderBy("row_no")
    end_row_no = lead("row_no").over(file_window)
    field_count = col("as_first") + lead("as_last").over(file_window) - 1
    is_valid_span = is_true(
        (field_count <= coalesce("width", field_count))
        & (end_row_no - col("row_no") < _MAX_RECORD_LINES)
    )
    candidates_df = odd_quotes_df.withColumns(
        {
            "last": end_row_no,
            "fits": is_valid_span,
            "place": row_number().over(file_window),
        }
    )
    # In a run of consecutive valid candidates, every second line ends the previous record and cannot start a new one.
    run_offset = zeroifnull(F.max(when(~col("fits"), col("place"))).over(file_window))
    flagged_df = candidates_df.withColumn(
        "begins", col("fits") & ((col("place") - run_offset) % 2 == 1)
    )
    return flagged_df.filter("begins").select(col("row_no").alias("first"), "last")
