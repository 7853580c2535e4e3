"""Column expressions for measurement values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, least, lit


def _finite_sql(value: str) -> str:
    # Spark orders NaN above infinity, so one comparison rejects both.
    return f"CASE WHEN abs({value}) < double('infinity') THEN {value} END"


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column, so that aggregates skip them."""
    return df.selectExpr(
        *(
            f"{_finite_sql(name)} AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def aliased_fields(
    fields_by_alias: Mapping[str, str], within: str | None = None
) -> list[Column]:
    """Return an aliased column for each field, optionally read from the struct `within`."""
    prefix = f"{within}." if within else ""
    return [
        expr(f"{prefix}{field} AS {alias}") for alias, field in fields_by_alias.items()
    ]


def mean_columns(column_names: Iterable[str]) -> list[Column]:
    """Return the mean of each column's non-null values, aliased to the original column name."""
    return [expr(f"avg({name}) AS {name}") for name in column_names]


def unpivot_pollutants(pollutants: Sequence[str], **columns: str) -> Column:
    """Build a generator expression that unpivots columns into one row per pollutant, named in `pollutant`.

    Each of the `columns` is a SQL template with `{}` as the pollutant placeholder, such as `value="{}"`.
    """
    rows = (
        f"'{name}', "
        + ", ".join(template.format(name) for template in columns.values())
        for name in pollutants
    )
    return expr(
        f"stack({len(pollutants)}, {', '.join(rows)}) AS (pollutant, {', '.join(columns)})"
    )


def bounded_exp(log_value: Column | str) -> Column:
    """Exponentiate a log-scale value, capping the input to avoid overflow."""
    return exp(least(log_value, lit(700.0)))


def lower_median(values: str) -> Column:
    """Return the median of an array without nulls, using the lower middle value if its length is even."""
    return expr(f"get(sort_array({values}), CAST((size({values}) - 1) DIV 2 AS INT))")


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation over rows where both columns are non-null; null if either is constant.

    On a constant column, the built-in `corr` aggregate fails in ANSI mode or returns floating-point noise.
    """
    return expr(
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) "
        f"THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) END"
    )
