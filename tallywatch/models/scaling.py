"""Column standardisation using statistics fitted on training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnStats:
    """A column's mean and population standard deviation. Both are None if there were no values."""

    mean: float | None
    deviation: float | None
    is_constant: bool


@dataclass(frozen=True)
class Scaler:
    """Centres columns and divides them by their population standard deviation, or by 1 if constant.

    MLlib's ``StandardScaler`` uses the sample standard deviation and maps a constant column to 0,
    which would hide values not seen in training.
    """

    spreads: Mapping[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        return cls.of(columns, df.agg(*cls.summaries(columns)).first())

    @staticmethod
    def summaries(columns: Sequence[str]) -> list[Column]:
        """Return the aggregate expressions whose results :meth:`of` uses to build a scaler."""
        return [
            F.expr(f"array(avg({c}), stddev_pop({c}), min({c}), max({c}))")
            for c in columns
        ]

    @classmethod
    def of(
        cls, columns: Sequence[str], summaries: Sequence[Sequence[float]]
    ) -> "Scaler":
        column_summaries = zip(columns, summaries, strict=True)
        # Floating-point error can give a constant column a nonzero stddev, so compare min and max.
        return cls(
            {
                name: (
                    ColumnStats(mean, stddev, False)
                    if min_value != max_value
                    else ColumnStats(
                        min_value, None if min_value is None else 1.0, True
                    )
                )
                for name, (mean, stddev, min_value, max_value) in column_summaries
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns, preserving column names and order."""
        return self.as_stage().transform(df).select(*df.columns)

    def as_stage(self) -> SQLTransformer:
        """Return the scaler as a built-in pipeline stage, so it is saved and loaded with a model."""
        scaled_exprs = [
            f"({name} - {_double_literal(stats.mean)}) / {_double_literal(stats.deviation)} AS {name}"
            for name, stats in self.spreads.items()
        ]
        other_cols = f"* EXCEPT ({', '.join(self.spreads)})"
        return SQLTransformer(
            statement=f"SELECT {', '.join(scaled_exprs)}, {other_cols} FROM __THIS__"
        )


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"
