"""First and second moments of a small set of columns: the sufficient statistics for least squares and correlation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

# Variation below this fraction of a column's raw sum of squares is treated as floating-point error.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Column sums and cross-product sums. Adding the moments of disjoint row sets gives the moments of their union.

    Values are shifted by `origin`, one of the input rows. This avoids catastrophic cancellation when
    the mean is later subtracted from a column that is far from zero, such as the year.
    """

    columns: tuple[str, ...]
    origin: np.ndarray
    count: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.columns,
            self.origin,
            self.count + other.count,
            self.sums + other.sums,
            self.products + other.products,
        )

    @property
    def means(self) -> np.ndarray:
        return self.origin + self.sums / self.count

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: sums of products of deviations from the means."""
        return self.products - np.outer(self.sums, self.sums) / self.count

    @property
    def spreads(self) -> np.ndarray:
        """The square root of each column's sum of squared deviations, or NaN for a constant column."""
        sum_of_squares = np.diag(self.scatter)
        return np.sqrt(
            np.where(
                sum_of_squares > _NOISE_TOLERANCE * np.diag(self.products),
                sum_of_squares,
                np.nan,
            )
        )

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN for constant columns."""
        return np.clip(self.scatter / np.outer(self.spreads, self.spreads), -1, 1)


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[Any, Moments]:
    """Compute moments per value of a low-cardinality key in one aggregation. The columns must not contain nulls."""
    values_df = df.select(
        group_key.alias("_group"), *(col(name).cast("double") for name in columns)
    )
    first_row = values_df.first()
    if first_row is None:
        return {}
    origin = first_row[1:]
    shifted_df = values_df.withColumns(
        {name: col(name) - offset for name, offset in zip(columns, origin)}
    )
    row_indices, col_indices = np.triu_indices(len(columns))
    sums_sql = ", ".join(f"sum({name})" for name in columns)
    products_sql = ", ".join(
        f"sum({columns[i]} * {columns[j]})" for i, j in zip(row_indices, col_indices)
    )
    totals_df = shifted_df.groupBy("_group").agg(
        F.count("*"), expr(f"array({sums_sql})"), expr(f"array({products_sql})")
    )
    moments_by_group = {}
    for key, count, group_sums, upper_triangle in totals_df.collect():
        products = np.empty((len(columns), len(columns)))
        products[row_indices, col_indices] = products[col_indices, row_indices] = (
            upper_triangle
        )
        moments_by_group[key] = Moments(
            tuple(columns), np.array(origin), count, np.array(group_sums), products
        )
    return moments_by_group


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of all rows, or None if the DataFrame is empty."""
    return compute_grouped_moments(df, columns, lit("all")).get("all")
