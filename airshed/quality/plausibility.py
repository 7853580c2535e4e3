"""Detect physically impossible daily air quality and weather values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airshed.schemas import AIR_MEASURES, DAY_KEY

# Maps each rule name to SQL expressions (lower, upper) that must satisfy lower <= upper.
RULES = {
    **{f"negative_{name}": ("0D", name) for name in (*AIR_MEASURES, "precipitation")},
    "pm2_5_above_pm10": ("pm2_5", "pm10"),
    "temp_min_above_temp_max": ("temp_min", "temp_max"),
}


def find_rule_violations(daily_records: DataFrame) -> DataFrame:
    """Return one row per station-day and violated `rule`, with the violation's size in `excess`. Nulls are ignored."""
    stack_args = ", ".join(
        f"'{rule}', {lower} - {upper}" for rule, (lower, upper) in RULES.items()
    )
    rule_results = daily_records.selectExpr(
        *DAY_KEY, "row_id", f"stack({len(RULES)}, {stack_args}) AS (rule, excess)"
    )
    return rule_results.filter("excess > 0")
