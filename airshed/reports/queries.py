"""Entry points that run the reports over the tables in a data directory.

Days that were loaded more than once and hours that were polled more than once are deduplicated to their latest values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.reports import attributions, charts, daily, hourly, sketches, weather
from airshed.schemas import PARTICULATES, POLLUTANTS
from airshed.sinks.files import write_output
from airshed.sources.daily import read_station_days
from airshed.sources.polls import air_readings, station_hours
from airshed.sources.tables import read_table, read_tables
from airshed.workspace import materialize, new_run_folder


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the daily table by month and year, per station and for the network.

    `level` identifies which of the four aggregation levels a row belongs to. Means are taken over station-days, never
    over other means, so a station with three days has less weight than one with thirty.
    """
    return daily.summarise_periods(read_station_days(spark, data_dir))


def yearly_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's days above the particulate limits per year, for compliance reports.

    The limits are 50 μg/m³ for pm10 and 25 for pm2_5, and may be exceeded on 35 days a year. `breach_date` is the date
    of the 36th exceedance, and `value_36th`, the 36th highest value, shows how close a station came to a breach.
    """
    return daily.count_limit_exceedances(
        read_station_days(spark, data_dir, PARTICULATES)
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's episodes of two or more consecutive days above the pm10 limit.

    Each episode's peak, minimum temperature and precipitation help distinguish cold, stagnant smog from other causes.
    """
    return daily.find_pollution_episodes(
        read_station_days(spark, data_dir, ["pm10", "temp_min", "precipitation"])
    )


def pollution_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's pollutants with temperature and precipitation at lags of 0 to 2 days.

    The lags capture delayed weather effects, such as rain lowering the next day's pollution.
    """
    return daily.compute_weather_correlations(read_station_days(spark, data_dir))


def most_polluted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest mean pm2_5 in each month.

    A station needs at least 15 days with a value, so that a single outlier day cannot put it in the ranking.
    """
    daily_df = read_station_days(spark, data_dir, ["pm2_5"])
    return daily.rank_stations_by_month(
        daily_df, read_table(spark, data_dir, "stations")
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly pollution with the same days one year earlier.

    Only days with a value in both years are included, so seasonality and missing data are not mistaken for a change.
    """
    return daily.compare_year_over_year(read_station_days(spark, data_dir, POLLUTANTS))


def station_pollution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's pm2_5 trend, in μg/m³ per week.

    The trend is the median slope between weekly medians, which is robust to spikes and gaps. It is not seasonally
    adjusted.
    """
    return daily.compute_weekly_trends(read_station_days(spark, data_dir, ["pm2_5"]))


def ozone_daily_max_8h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily maximum of the rolling eight-hour ozone mean.

    Health guidelines use this metric because a daily mean hides the afternoon ozone peak. A valid window needs at
    least six values, and `windows` counts the valid ones.
    """
    return hourly.compute_ozone_peaks(
        air_readings(read_table(spark, data_dir, "air_current"), ["ozone"])
    )


def air_index_band_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours in each air quality index (AQI) band, from `good` to `extreme`, per station and month.

    Hours without a valid AQI count as `unknown`, so a station's shares always sum to 1.
    """
    return hourly.count_band_hours(read_table(spark, data_dir, "air_history"))


def dominant_pollutant_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pollutant determined a station's AQI, per month.

    The AQI shows severity but not cause. This report distinguishes stations dominated by ozone from those dominated by
    particulates, which need different mitigation measures.
    """
    polls_df = read_table(spark, data_dir, "air_current")
    return hourly.compute_dominant_pollutant_shares(
        air_readings(polls_df, [*POLLUTANTS, "european_aqi"])
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean pollution by local hour, separately for weekdays and weekends.

    Rush-hour peaks that disappear at weekends indicate traffic emissions.
    """
    return hourly.compute_diurnal_profile(
        station_hours(
            read_table(spark, data_dir, "air_current"), hourly.PROFILE_POLLUTANTS
        )
    )


def pollution_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each station's pm2_5 by wind direction.

    A high mean in a sector indicates a source in that direction, and a high `calm` mean indicates a local source. Each
    reading is joined to the wind observation nearest in time.
    """
    poll_dfs = read_tables(spark, data_dir, "air_current", "weather_current")
    return weather.compute_wind_rose(
        weather.join_readings_with_weather(
            *poll_dfs, ["pm2_5"], ["windspeed", "winddirection"]
        )
    )


def pollution_by_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise network-wide pollution by weather condition, such as fog or rain.

    Spikes skew the mean upwards, so the exact median and 95th percentile are reported as well.
    """
    poll_dfs = read_tables(spark, data_dir, "air_current", "weather_current")
    return weather.summarise_by_weather_code(
        weather.join_readings_with_weather(*poll_dfs, POLLUTANTS, ["weathercode"])
    )


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's hourly pollutant percentiles, per UTC day and for `all` days.

    The estimates have a rank error of at most 0.1% and need no sort, so they are cheap enough for a dashboard.
    """
    return sketches.estimate_network_percentiles(
        air_readings(read_table(spark, data_dir, "air_current"), POLLUTANTS)
    )


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and observation counts per arrival day and over the trailing week.

    Distinct counts are not additive, so a small sketch is stored for each day. The weekly counts come from merging
    seven daily sketches instead of scanning a week of polls.
    """
    sketches_df = sketches.build_arrival_sketches(
        read_table(spark, data_dir, "air_current")
    )
    return sketches.estimate_distinct_arrivals(
        write_output(sketches_df, new_run_folder(spark, "arrivals"), "summaries")
    )


def chart_series_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample pm2_5 for charts: write the kept readings and return all readings with a `kept` flag.

    The polyline through the kept readings stays within 5 μg/m³ of all others. Unlike averaging, this preserves peaks.
    """
    flagged_df = materialize(
        charts.simplify_series(
            air_readings(read_table(spark, data_dir, "air_current"), ["pm2_5"])
        )
    )
    write_output(
        flagged_df.filter("kept").drop("kept"),
        new_run_folder(spark, "charts"),
        "thinned_series",
    )
    return flagged_df


def feed_attribution_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the providers that must be credited when feed data is published, with a station count for each."""
    return attributions.summarise_provider_attributions(
        read_table(spark, data_dir, "station_feed")
    )
