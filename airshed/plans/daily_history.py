"""Build the daily history: hourly air quality averaged by local date and joined to daily weather.

There are two entry points. `run_daily_history` reads one pair of raw JSON documents per station, as written by a
backfill. `rebuild_daily_table` reads all parsed documents and deduplicates overlapping days, keeping the latest fetch.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    expr,
    inline,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from airshed.functions.times import parse_date, parse_wall_clock, run_stamp
from airshed.functions.values import mean_columns, null_non_finite
from airshed.operators.frames import with_column_evaluated_once
from airshed.schemas import (
    AIR_MEASURES,
    DAILY_MEASURES,
    DAILY_WEATHER,
    DAILY_WEATHER_FIELDS,
    DAY_KEY,
)
from airshed.sinks.files import (
    repartition_for_write,
    write_clean_records,
    write_outputs,
    write_run_report,
)
from airshed.sources import history
from airshed.sources.documents import (
    newest_files,
    select_latest_files,
    pivot_latest_by_source,
    with_series_document,
)
from airshed.sources.services import HISTORY_SOURCES
from airshed.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

_PARSE_FAILURE_EXPR = """
    CASE WHEN history_weather IS NULL THEN 'missing_weather'
         WHEN history_air IS NULL THEN 'missing_air'
         WHEN weather IS NULL THEN 'bad_json_weather'
         WHEN air IS NULL THEN 'bad_json_air' END"""


@dataclass(frozen=True)
class DailyHistory:
    """Daily records parsed from pairs of air quality and weather history documents.

    `days` has one row per pair and date, with the `air` means, if any, and an array of that date's `weather`. An
    invalid pair has a single row with its `failure` reason.
    """

    days: DataFrame

    @classmethod
    def from_documents(cls, pairs: DataFrame) -> DailyHistory:
        """Parse rows containing a `history_air` and a `history_weather` document, and materialize the result.

        Both documents are already in the same row, so matching their dates needs no join or extra shuffle.
        """
        keys = pairs.drop(*HISTORY_SOURCES).columns
        day_keys = [*keys, "failure", "date"]
        means = (
            _explode_pairs(_parse_pairs(pairs, keys))
            .groupBy(*day_keys, "weather_pos")
            .agg(*mean_columns(DAILY_MEASURES))
        )
        days = means.groupBy(*day_keys).agg(
            expr(
                f"first(struct({', '.join(AIR_MEASURES)})) FILTER (WHERE weather_pos IS NULL) AS air"
            ),
            expr(
                f"collect_list(struct({', '.join(DAILY_WEATHER)})) FILTER (WHERE weather_pos >= 0) AS weather"
            ),
        )
        return cls(materialize(days))

    def joined(self) -> DataFrame:
        """Return the days with both air and weather data. A date listed twice in a weather document yields two rows."""
        return self.days.filter("air IS NOT NULL").select(
            *DAY_KEY, "air.*", inline("weather")
        )

    def failures(self) -> DataFrame:
        """Return the stations with an invalid document pair, each with its `failure` reason."""
        return self.days.filter("failure IS NOT NULL").select("station_id", "failure")

    def stage_counts(self) -> DataFrame:
        """Return one row with the total `weather_days`, `air_days` and `joined_days` across all stations."""
        return self.days.selectExpr(
            "coalesce(sum(size(weather)), 0) AS weather_days",
            "count(air) AS air_days",
            "coalesce(sum(size(weather)) FILTER (WHERE air IS NOT NULL), 0) AS joined_days",
        )


def _parse_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse each pair into `hourly` and `daily` blocks, or set `failure` if either document is missing or invalid."""
    parsed = with_series_document(
        pairs, "air", "history_air.content", "hourly", AIR_MEASURES
    )
    parsed = with_series_document(
        parsed,
        "weather",
        "history_weather.content",
        "daily",
        DAILY_WEATHER_FIELDS.values(),
    )
    failure = coalesce(
        expr(_PARSE_FAILURE_EXPR),
        concat(history.weather_defect(), lit("_weather")),
        concat(history.air_defect(), lit("_air")),
    )
    block_exprs = (
        f"if(failure IS NULL, {block}, NULL) AS {block}"
        for block in ("hourly", "daily")
    )
    validated = parsed.selectExpr("*", "air.hourly", "weather.daily").withColumn(
        "failure", failure
    )
    return validated.selectExpr(*keys, "failure", *block_exprs)


def _explode_pairs(parsed: DataFrame) -> DataFrame:
    """Explode to one dated row per hourly air reading and per `weather_pos`. A failed pair keeps one null-date row."""
    fields = {name: f"hourly.{name}" for name in AIR_MEASURES} | {
        "hour": "hourly.time",
        "day": "daily.time",
    }
    fields |= {name: f"daily.{DAILY_WEATHER_FIELDS[name]}" for name in DAILY_WEATHER}
    pair_columns = parsed.drop("hourly", "daily").columns
    exploded = (
        parsed.selectExpr(
            *pair_columns,
            *(
                f"coalesce({field}, array()) AS {name}"
                for name, field in fields.items()
            ),
        )
        .select(*pair_columns, posexplode_outer(arrays_zip(*fields)))
        .select(*pair_columns, "pos", "col.*")
    )
    positions_expr = "CASE WHEN pos IS NULL THEN array(-1) WHEN day IS NULL THEN array(NULL) ELSE array(NULL, pos) END"
    date = when(isnull("weather_pos"), parse_wall_clock("hour").cast("date")).otherwise(
        parse_date("day")
    )
    dated = with_column_evaluated_once(
        null_non_finite(exploded).selectExpr(
            "*", f"explode({positions_expr}) AS weather_pos"
        ),
        "date",
        date,
    )
    return dated.filter("date IS NOT NULL OR failure IS NOT NULL")


def _get_latest_pairs(files: DataFrame) -> DataFrame:
    """Return each station's latest history documents. Archived chunks sharing a file name are keyed by `start_date`."""
    if "start_date" not in files.columns:
        return newest_files(files, HISTORY_SOURCES)
    chunks = select_latest_files(files, HISTORY_SOURCES, order=["file_name"])
    return pivot_latest_by_source(
        chunks, HISTORY_SOURCES, keys=["station_id", "start_date"]
    )


def run_daily_history(
    files: DataFrame, run_time: datetime, dataset: str, output_dir: str
) -> DataFrame:
    """Build the history from each station's latest raw files, write it to `clean/<dataset>_<stamp>` and return it.

    Stations with a missing or malformed document are reported in `reports/<dataset>_failures_<stamp>`. The day counts
    for each stage are logged and written to `reports/<dataset>_counts_<stamp>`.
    """
    spark = files.sparkSession
    stamp = run_stamp(run_time)
    result = DailyHistory.from_documents(_get_latest_pairs(files))

    def report_counts() -> None:
        counts = result.stage_counts()
        write_run_report(counts, output_dir, f"{dataset}_counts", stamp)
        if logger.isEnabledFor(logging.INFO):
            logger.info("Dataset %s of %s: %s", dataset, stamp, counts.first().asDict())

    run_concurrently(
        spark,
        lambda: write_clean_records(result.joined(), output_dir, dataset, stamp),
        lambda: write_run_report(
            result.failures(), output_dir, f"{dataset}_failures", stamp
        ),
        report_counts,
    )
    return result.joined()


def join_all_documents(
    air_history: DataFrame, weather_history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join air and weather from all backfills and incremental loads, using each side's latest fetch per station-day."""
    air = history.newest_air_days(air_history).withColumnRenamed("doc_id", "air_doc_id")
    weather = history.newest_weather_days(weather_history).withColumnRenamed(
        "doc_id", "weather_doc_id"
    )
    # Both sides are already partitioned by station and date, so the join needs no further shuffle.
    joined = air.join(weather.hint("merge"), DAY_KEY, how)
    return joined.select(*DAY_KEY, "air_doc_id", "weather_doc_id", *DAILY_MEASURES)


def rebuild_daily_table(
    air_history: DataFrame, weather_history: DataFrame, output_dir: str
) -> DataFrame:
    """Write `join_all_documents` as `daily`, beside the list of `unusable_documents`, and return it."""
    daily = join_all_documents(air_history, weather_history)
    invalid_docs = history.unusable_air(air_history).unionByName(
        history.unusable_weather(weather_history)
    )
    return write_outputs(
        output_dir, daily=daily, unusable_documents=repartition_for_write(invalid_docs)
    )["daily"]


def count_days_by_station(
    air_history: DataFrame, weather_history: DataFrame
) -> DataFrame:
    """Count air, weather and matched days per station to show what the daily join drops."""
    air = _explode_dates(
        air_history,
        "hourly",
        history.air_defect(),
        parse_wall_clock("time").cast("date"),
    )
    weather = _explode_dates(
        weather_history, "daily", history.weather_defect(), parse_date("time")
    )
    days = (
        air.selectExpr("*", "true AS is_air")
        .unionByName(weather.selectExpr("*", "false AS is_air"))
        .groupBy(*DAY_KEY)
        .agg(
            expr("date IS NOT NULL AND any(is_air) AS air"),
            expr("date IS NOT NULL AND any(NOT is_air) AS weather"),
            expr("count_if(unusable) AS unusable"),
        )
    )
    return days.groupBy("station_id").agg(
        expr("count_if(air) AS air_days"),
        expr("count_if(weather) AS weather_days"),
        expr("count_if(air AND weather) AS joined_days"),
        expr("count_if(air AND NOT weather) AS air_only_days"),
        expr("count_if(weather AND NOT air) AS weather_only_days"),
        expr("min(date) FILTER (WHERE air AND weather) AS first_joined"),
        expr("max(date) FILTER (WHERE air AND weather) AS last_joined"),
        expr("sum(unusable) AS unusable_docs"),
    )


def _explode_dates(
    documents: DataFrame, block: str, validation_error: Column, date_expr: Column
) -> DataFrame:
    """Explode the time array into dates. An invalid or empty document keeps one null-date row so it is counted."""
    times = documents.withColumn("unusable", validation_error.isNotNull()).selectExpr(
        "station_id",
        "unusable",
        f"explode_outer(if(unusable, NULL, {block}.time)) AS time",
    )
    return times.select("station_id", "unusable", date_expr.alias("date"))
