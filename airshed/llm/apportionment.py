"""Proportional allocation using DataFrame operations. All parties in one allocation are processed in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    try_divide,
    when,
)


def allocate_capped_shares(parties: DataFrame) -> DataFrame:
    """Add `share`: `amount` allocated in proportion to `weight`, with any excess over a party's `cap` redistributed.

    Uses water-filling. With parties sorted by how soon they reach their caps, the remaining amount per unit of weight
    rises until the first party that stays below its cap, then falls. Its maximum is therefore the final level.
    """
    cap_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last())
    preceding_caps = F.sum(when(col("weight") > 0, col("cap"))).over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(Window.partitionBy()) - coalesce(
        preceding_weight, lit(0)
    )
    level = when(
        col("weight") > 0,
        try_divide(col("amount") - coalesce(preceding_caps, lit(0)), remaining_weight),
    )
    share = least(
        col("cap").cast("double"), expr("weight * coalesce(max(level) OVER (), 0)")
    )
    return parties.withColumn("level", level).withColumn("share", share).drop("level")


def allocate_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add `seats`: allocate each group's `house_seats` to the highest Sainte-Laguë quotients `votes` / 1, 3, 5, ...

    Ties are broken by the lowest `party_col`. A party's seat count is its rounded share of a total that differs from
    `house_seats` by at most half the number of parties. Most seats are therefore guaranteed, and only a few quotients
    per party are generated and ranked, regardless of the number of seats.
    """
    group_window = Window.partitionBy(*group_cols)
    share = coalesce(
        try_divide(col("votes"), F.sum("votes").over(group_window)), lit(0.0)
    )
    margin = count("*").over(group_window) / 2
    bounds = {
        "certain": greatest(floor(share * (col("house_seats") - margin)), lit(0)),
        "possible": ceil(share * (col("house_seats") + margin)),
    }
    quotients = (
        parties.withColumns(bounds)
        .withColumn(
            "open_seats", col("house_seats") - F.sum("certain").over(group_window)
        )
        .withColumn("seat", expr("explode(sequence(certain + 1, possible + 1))"))
        .withColumn(
            "place",
            row_number().over(
                group_window.orderBy(expr("votes / (2 * seat - 1)").desc(), party_col)
            ),
        )
    )
    seats = expr("max(certain) + count_if(place <= open_seats AND votes > 0) AS seats")
    return quotients.groupBy(*parties.columns).agg(seats)
