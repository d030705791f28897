"""Document fingerprints for finding which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) over the digests of
a text's paragraphs. Each digest is added to three cells. Subtracting two tables cancels any number of
shared paragraphs, and the remaining digests are recovered by peeling pure cells (cells holding a single
digest). If the difference exceeds the table's capacity, both texts are sketched again into a larger table.

All operations are row-level Spark expressions, with no shuffle or Python UDF. Tables store only non-empty
cells, so building and peeling cost O(n log n) for n paragraphs, regardless of table size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lotmill.llm.support.expressions import (
    NON_SPACE_PATTERN,
    let,
    or_empty,
    group_consecutive,
    row_struct,
)

_CELLS_PER_DIGEST = 3
# Each round peels all pure cells at once. Decodable tables need few rounds; the rest are retried at a larger size.
_PEELING_ROUNDS = 24


@dataclass(frozen=True)
class Fingerprinter:
    """Builds and compares document fingerprints.

    A paragraph is any non-blank text between matches of `separator`. A text is treated as a set of
    paragraphs, so order and duplicates are ignored. Null is treated as empty text, with no paragraphs.
    """

    cells: int = 36
    growth: int = 4
    retries: int = 12
    separator: str = "\n"

    def __post_init__(self):
        if (
            self.cells < _CELLS_PER_DIGEST
            or self.cells % _CELLS_PER_DIGEST
            or self.growth < 2
        ):
            raise ValueError(
                f"cells must be a multiple of {_CELLS_PER_DIGEST}, and growth at least 2"
            )

    def digests(self, text: Column) -> Column:
        """Return the distinct `xxhash64` digests of a text's paragraphs."""
        paragraphs = F.filter(
            split(or_empty(text), self.separator),
            lambda paragraph: paragraph.rlike(NON_SPACE_PATTERN),
        )
        return array_distinct(
            transform(paragraphs, lambda paragraph: xxhash64(paragraph))
        )

    def fingerprint(self, digests: Column) -> Column:
        """Build the base-size table and serialize each non-empty cell as `cell:count:digests:checks` in hex."""
        fields = ("cell", "count", "digests", "checks")
        table = _merge_cell_entries(_build_cell_entries(digests, 1, lit(self.cells)))
        return array_join(
            transform(
                table, lambda cell: concat_ws(":", *(F.hex(cell[f]) for f in fields))
            ),
            ",",
        )

    def subtract(self, old: Column, new: Column) -> Column:
        """Diff two stored fingerprints without their texts, returning `removed`, `added`, `decoded` and `cells`.

        If `decoded` is false, the difference is too large for this table size and both lists are incomplete.
        """
        return _peel(
            _merge_cell_entries(
                concat(_parse_fingerprint(old, 1), _parse_fingerprint(new, -1))
            ),
            lit(self.cells),
        )

    def retry_larger(
        self, diff: Column, old_digests: Column, new_digests: Column
    ) -> Column:
        """Retry a diff that failed to decode, using progressively larger tables of the same two versions."""

        def try_decode(num_cells: Column) -> Column:
            return _peel(
                _merge_cell_entries(
                    concat(
                        _build_cell_entries(old_digests, 1, num_cells),
                        _build_cell_entries(new_digests, -1, num_cells),
                    )
                ),
                num_cells,
            )

        table_sizes = lit(
            [self.cells * self.growth ** (retry + 1) for retry in range(self.retries)]
        ).cast("array<bigint>")
        return aggregate(
            table_sizes,
            diff,
            lambda acc, num_cells: when(acc.decoded, acc).otherwise(
                try_decode(num_cells)
            ),
        )


def add_fingerprints(
    docs_df: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text`. Identical texts get identical fingerprints."""
    return docs_df.withColumn(
        "fingerprint", fingerprinter.fingerprint(fingerprinter.digests(col("text")))
    )


def compare_versions(
    docs_df: DataFrame,
    versions: Mapping[str, str],
    fingerprinter: Fingerprinter = Fingerprinter(),
) -> DataFrame:
    """Fingerprint each row's `text` and compare it with other versions in the same row.

    `versions` maps each output column name to the column holding that version's text. In addition to
    `fingerprint`, every row gets one struct per version: its `fingerprint`; the digests `removed` from
    and `added` to `text`; `decoded`; the number of `cells` used; and `likeness`, the Jaccard similarity
    of the two paragraph sets. `likeness` is 1 if neither text has paragraphs, and null if all retries fail.

    Rows are processed independently, so duplicates are preserved. Existing columns with the same name as
    an output column are replaced.
    """
    text_columns = {
        "text": "text",
        **{
            f"version_{index}": column for index, column in enumerate(versions.values())
        },
    }
    digests_df = docs_df.select(
        row_struct(docs_df, without=("fingerprint", *map(str.lower, versions))).alias(
            "row"
        ),
        *(
            fingerprinter.digests(col(column)).alias(f"{prefix}_digests")
            for prefix, column in text_columns.items()
        ),
    )
    fingerprints_df = digests_df.withColumns(
        {
            f"{p}_print": fingerprinter.fingerprint(col(f"{p}_digests"))
            for p in text_columns
        }
    )

    def compare_version(prefix: str) -> Column:
        initial_diff = fingerprinter.subtract(col("text_print"), col(f"{prefix}_print"))
        final_diff = fingerprinter.retry_larger(
            initial_diff, col("text_digests"), col(f"{prefix}_digests")
        )
        return let(
            final_diff,
            lambda diff: _build_comparison(
                diff, col(f"{prefix}_print"), size("text_digests")
            ),
        )

    comparisons = (
        compare_version(f"version_{index}").alias(name)
        for index, name in enumerate(versions)
    )
    return fingerprints_df.select(
        "row.*", col("text_print").alias("fingerprint"), *comparisons
    )


def _build_comparison(diff: Column, fingerprint: Column, old_size: Column) -> Column:
    intersection_size = old_size - size(diff.removed)
    union_size = old_size + size(diff.added)
    similarity = when(
        diff.decoded, coalesce(try_divide(intersection_size, union_size), lit(1.0))
    )
    diff_fields = (
        diff[field].alias(field) for field in ("removed", "added", "decoded", "cells")
    )
    return struct(
        fingerprint.alias("fingerprint"), *diff_fields, similarity.alias("likeness")
    )


def _cell(
    cell_index: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    fields = {
        "cell": cell_index,
        "count": count,
        "digests": digests,
        "checks": checksums,
    }
    return struct(*(value.cast("bigint").alias(name) for name, value in fields.items()))


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _build_cell_entries(digests: Column, sign: int, num_cells: Column) -> Column:
    """Build the cell updates that insert or delete the digests: one per digest in each of three subtables."""
    subtable_size = (num_cells / _CELLS_PER_DIGEST).cast("bigint")

    def build_subtable_entries(subtable: int) -> Column:
        def build_entry(digest: Column) -> Column:
            cell_index = subtable_size * subtable + pmod(
                xxhash64(digest, subtable_size, lit(subtable)), subtable_size
            )
            return _cell(cell_index, lit(sign), digest, _checksum(digest))

        return transform(digests, build_entry)

    return concat(*map(build_subtable_entries, range(_CELLS_PER_DIGEST)))


def _merge_cell_entries(entries: Column) -> Column:
    """Aggregate entries by cell and drop cells whose entries cancel out."""

    def add_entry(acc: Column, entry: Column) -> Column:
        digests = acc.digests.bitwiseXOR(entry.digests)
        checksums = acc.checks.bitwiseXOR(entry.checks)
        return _cell(entry.cell, acc["count"] + entry["count"], digests, checksums)

    empty_cell = _cell(*[lit(0)] * 4)
    cells = transform(
        group_consecutive(sort_array(entries), "cell"),
        lambda group: aggregate(group, empty_cell, add_entry),
    )
    return F.filter(
        cells,
        lambda cell: (cell.checks != 0) | (cell.digests != 0) | (cell["count"] != 0),
    )


def _parse_fingerprint(fingerprint: Column, sign: int) -> Column:
    def parse_cell(fields: Column) -> Column:
        cell_index, count, digests, checksums = (
            conv(fields[i], 16, -10).cast("bigint") for i in range(4)
        )
        return _cell(cell_index, count * sign, digests, checksums)

    serialized_cells = array_remove(split(or_empty(fingerprint), ","), "")
    return transform(
        transform(serialized_cells, lambda text: split(text, ":")), parse_cell
    )


def _peel(table: Column, num_cells: Column) -> Column:
    """Decode the difference of two tables. A cell with a matching checksum is pure: it holds exactly one digest."""

    def build_state(
        remaining: Column, removed: Column, added: Column, stopped: Column
    ) -> Column:
        return struct(
            remaining.alias("rest"),
            removed.alias("removed"),
            added.alias("added"),
            stopped.alias("stopped"),
        )

    def find_pure_digests(remaining: Column, sign: int) -> Column:
        pure_cells = F.filter(
            remaining,
            lambda cell: (cell["count"] == sign)
            & (cell.checks == _checksum(cell.digests)),
        )
        return array_distinct(transform(pure_cells, lambda cell: cell.digests))

    def remove_digests(state: Column, recovered: Column) -> Column:
        remaining = _merge_cell_entries(
            concat(
                state.rest,
                _build_cell_entries(recovered[0], -1, num_cells),
                _build_cell_entries(recovered[1], 1, num_cells),
            )
        )
        next_state = build_state(
            remaining,
            concat(state.removed, recovered[0]),
            concat(state.added, recovered[1]),
            lit(False),
        )
        stopped_state = build_state(state.rest, state.removed, state.added, lit(True))
        return when(size(recovered[0]) + size(recovered[1]) > 0, next_state).otherwise(
            stopped_state
        )

    def peel_once(state: Column, _: Column) -> Column:
        recovered = array(
            find_pure_digests(state.rest, 1), find_pure_digests(state.rest, -1)
        )
        return when(state.stopped, state).otherwise(
            let(recovered, lambda digests: remove_digests(state, digests))
        )

    def finalize(state: Column) -> Column:
        digest_lists = (
            sort_array(state[name]).alias(name) for name in ("removed", "added")
        )
        return struct(
            *digest_lists,
            (size(state.rest) == 0).alias("decoded"),
            num_cells.cast("bigint").alias("cells"),
        )

    empty_array = array().cast("array<bigint>")
    rounds = sequence(lit(1), lit(_PEELING_ROUNDS))
    return aggregate(
        rounds,
        build_state(table, empty_array, empty_array, lit(False)),
        peel_once,
        finalize,
    )
