"""Daily pollution index per time zone that is robust to changes in the set of reporting stations.

Within a zone, ln(pm2_5) is fitted with station and date fixed effects. The station effects are eliminated block by
block across the cluster. This leaves one equation per date, so the system's size depends only on the number of
dates, and it is solved exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.operators.components import find_component_roots
from airshed.operators.frames import join_group_aggregates

# Sufficient statistics. Per date pair: `coupling`, the sum of 1 / (days reported) over stations reporting on both.
# Per date: `stations`, the station count; `departure`, their summed deviations from their own means; and `anchor`,
# the date's contribution to the sum of all station means.
_SUM_COLUMN_TYPES = {
    "coupling": "double",
    "stations": "bigint",
    "departure": "double",
    "anchor": "double",
}


def fit_network_levels(
    station_days: DataFrame, stations: DataFrame, block_stations: int = 2_000
) -> DataFrame:
    """Return the number of reporting `stations` and the `level`, exp(date effect), per `timezone` and `date`.

    Station effects average zero within each connected component of stations and dates, so with no missing values
    the level is the date's geometric mean.
    """
    zoned_stations = stations.filter("timezone IS NOT NULL")
    block_counts = zoned_stations.groupBy("timezone").agg(
        expr(f"ceil(count(*) / {block_stations}) AS blocks")
    )
    station_blocks = join_group_aggregates(
        zoned_stations, block_counts, ["timezone"]
    ).selectExpr(
        "station_id", "timezone", "pmod(xxhash64(station_id), blocks) AS block"
    )
    log_values = station_days.filter("pm2_5 > 0").selectExpr(
        "station_id", "unix_date(date) AS day", "ln(pm2_5) AS value"
    )
    sums_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _SUM_COLUMN_TYPES.items()
    )
    return (
        log_values.join(station_blocks, "station_id")
        .groupBy("timezone", "block")
        .applyInArrow(
            _eliminate_stations, f"timezone string, day int, other_day int, {sums_ddl}"
        )
        .groupBy("timezone", "day", "other_day")
        .agg(*(expr(f"sum({name}) AS {name}") for name in _SUM_COLUMN_TYPES))
        .groupBy("timezone")
        .applyInArrow(
            _solve_date_effects,
            "timezone string, date date, stations bigint, level double",
        )
    )


def _eliminate_stations(block: pa.Table) -> pa.Table:
    """Return a block's contribution to the date equations: the upper triangle, with per-date sums on the diagonal."""
    _, station_idx, days_reported = np.unique(
        block["station_id"], return_inverse=True, return_counts=True
    )
    days, day_idx = np.unique(block["day"], return_inverse=True)
    log_values = block["value"].to_numpy()
    station_means = np.bincount(station_idx, log_values) / days_reported
    incidence = np.zeros((len(days_reported), len(days)))
    incidence[station_idx, day_idx] = days_reported[station_idx] ** -0.5
    coupling = np.triu(incidence.T @ incidence)
    row_idx, col_idx = np.nonzero(coupling)

    def place_on_diagonal(per_day: np.ndarray) -> np.ndarray:
        return np.where(row_idx == col_idx, per_day[row_idx], 0)

    return pa.table(
        {
            "timezone": pa.repeat(block["timezone"][0], len(row_idx)),
            "day": days[row_idx],
            "other_day": days[col_idx],
            "coupling": coupling[row_idx, col_idx],
            "stations": place_on_diagonal(np.bincount(day_idx)),
            "departure": place_on_diagonal(
                np.bincount(day_idx, log_values - station_means[station_idx])
            ),
            "anchor": place_on_diagonal(
                np.bincount(day_idx, log_values / days_reported[station_idx])
            ),
        }
    )


def _solve_date_effects(equations: pa.Table) -> pa.Table:
    """Solve for one time zone's daily levels. Groups of dates that share no station are solved independently."""
    days, row_idx = np.unique(equations["day"], return_inverse=True)
    col_idx = np.searchsorted(days, equations["other_day"])
    coupling = np.zeros((len(days), len(days)))
    coupling[row_idx, col_idx] = coupling[col_idx, row_idx] = equations[
        "coupling"
    ].to_numpy()
    station_counts, deviations, anchor = (
        np.bincount(row_idx, equations[name])
        for name in ("stations", "departure", "anchor")
    )
    components = find_component_roots(len(days), np.column_stack([row_idx, col_idx]))
    date_effects = np.empty(len(days))
    for component in np.unique(components):
        members = np.flatnonzero(components == component)
        component_coupling = coupling[np.ix_(members, members)]
        # Station effects average zero iff weights @ date_effects equals the anchor; this makes the system nonsingular.
        weights = np.diag(component_coupling)
        system = (
            np.diag(station_counts[members])
            - component_coupling
            + np.outer(weights, weights) / weights.sum()
        )
        date_effects[members] = np.linalg.solve(
            system,
            deviations[members] + weights * anchor[members].sum() / weights.sum(),
        )
    return pa.table(
        {
            "timezone": pa.repeat(equations["timezone"][0], len(days)),
            "date": pa.array(days).cast(pa.date32()),
            "stations": station_counts.astype(np.int64),
            "level": np.exp(date_effects),
        }
    )
