"""Price outlier detection using IQR bounds (Tukey's fences)."""

from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from lotmill.functions.conditions import is_true

Quartile = TypeVar("Quartile", float, Column)


def iqr_bounds(
    q1: Quartile, q3: Quartile, multiplier: float
) -> tuple[Quartile, Quartile]:
    """Return the lower and upper outlier bounds. Quartiles may be scalars or columns."""
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


@dataclass(frozen=True)
class Fences:
    """Price outlier bounds. With no price data, all fields are None and no value is an outlier."""

    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, q1: float | None, q3: float | None, multiplier: float) -> "Fences":
        if q1 is None or q3 is None:
            return cls()
        lower, upper = iqr_bounds(q1, q3, multiplier)
        return cls(q1, q3, max(0.0, lower), upper)

    def excludes(self, price: Column) -> Column:
        return is_true((price < self.lower) | (price > self.upper))

    def clip(self, price: Column) -> Column:
        return (
            when(price < self.lower, self.lower)
            .when(price > self.upper, self.upper)
            .otherwise(price)
        )

    def bound_columns(self) -> list[Column]:
        return [
            lit(self.lower).cast("double").alias("lower_bound"),
            lit(self.upper).cast("double").alias("upper_bound"),
        ]
