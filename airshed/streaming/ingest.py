"""Streaming jobs that ingest documents into tables as they arrive."""

from __future__ import annotations

from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from airshed.functions.times import HOUR, wall_clock_as_utc, parse_wall_clock, utc_date
from airshed.functions.values import null_non_finite, aliased_fields
from airshed.operators.frames import repartition_if_few_splits, union_all
from airshed.operators.latest import latest_per_key
from airshed.plans.daily_history import join_all_documents
from airshed.plans.weather_match import with_nearest_weather
from airshed.schemas import (
    AIR_MEASURES,
    DAILY_MEASURES_DDL,
    DAILY_WEATHER,
    DAY_KEY,
    SNAPSHOT_AIR,
    SNAPSHOT_AIR_FIELDS,
    SNAPSHOT_DDL,
    SNAPSHOT_MEASURES_DDL,
    SNAPSHOT_WEATHER,
)
from airshed.sinks.commits import AppendTable
from airshed.sinks.scope import FULL_SCOPE, Scope
from airshed.sinks.warehouse import WarehouseTable
from airshed.sources.clean_records import (
    RECORD_DDL,
    parse_snapshot_records,
    clear_valid_record_text,
)
from airshed.sources.documents import (
    AIR_DOCUMENT,
    WEATHER_DOCUMENT,
    source_files,
    with_document,
)
from airshed.sources.history import UNUSABLE_DDL, unusable_air, unusable_weather
from airshed.sources.polls import WEATHER_TOLERANCE, air_polls, deduplicate_polls
from airshed.sources.services import CURRENT_SOURCES
from airshed.streaming.job import StreamJob
from airshed.workspace import cached, run_concurrently

LATE_AFTER_SECONDS = 6 * HOUR

_ROUTE = f"""
    CASE WHEN instant IS NULL THEN 'bad_time'
         WHEN delay_seconds < 0 THEN 'future'
         WHEN delay_seconds > {LATE_AFTER_SECONDS} THEN 'late'
         ELSE 'on_time' END"""
_FILE_PROBLEM = "CASE WHEN document IS NULL THEN 'bad_json' WHEN local_time IS NULL THEN 'bad_time' END"
_RECORD_PROBLEM = """
    CASE WHEN problem IS NOT NULL THEN problem
         WHEN array_contains(field_names, 'city') THEN 'other_scale'
         WHEN timestamp IS NULL THEN 'bad_timestamp' END"""


class AirIngest(StreamJob):
    """Deduplicates air documents, appending `on_time` and `late` ones to `readings` and the rest to `quarantine`.

    The `route` is derived from the document's capture delay, so it does not depend on processing time.
    """

    inputs = ("air_current",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "doc_id bigint, station_id bigint, instant timestamp, delay_seconds bigint, route string, "
            "pm25 double, pm10 double, aqi_eu bigint, captured_at timestamp"
        )
        # Duplicates share a capture time, so the redelivery check only needs to scan that day.
        self.readings = self._append_table(
            "readings", schema, day=utc_date("captured_at")
        )
        self.quarantine = self._append_table(
            "quarantine", schema, day=utc_date("captured_at")
        )

    def prepare(self, air_current: DataFrame) -> DataFrame:
        return air_polls(air_current, ["pm2_5", "pm10", "european_aqi"]).selectExpr(
            "doc_id",
            "station_id",
            "instant",
            "pm2_5 AS pm25",
            "pm10",
            "european_aqi AS aqi_eu",
            "captured_at",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        has_valid_time = expr("(instant <= captured_at) IS TRUE")
        run_concurrently(
            self.spark,
            lambda: self._append_unseen(
                self.readings, batch_id, batch.filter(has_valid_time)
            ),
            lambda: self._append_unseen(
                self.quarantine, batch_id, batch.filter(~has_valid_time)
            ),
        )

    def result(self) -> DataFrame:
        return (
            self.readings.read().unionByName(self.quarantine.read()).drop("captured_at")
        )

    @staticmethod
    def _append_unseen(table: AppendTable, batch_id: int, polls: DataFrame) -> None:
        new_polls = deduplicate_polls(polls)
        if not table.is_first(batch_id):
            new_polls = new_polls.join(
                table.read(before=batch_id, scope=table.scope_of(polls)),
                "doc_id",
                "left_anti",
            )
        with_delay = new_polls.selectExpr(
            "*", "unix_seconds(captured_at) - unix_seconds(instant) AS delay_seconds"
        )
        table.commit(batch_id, with_delay.withColumn("route", expr(_ROUTE)))


class IncrementalEtl(StreamJob):
    """Loads each raw air file as a warehouse table row, joined to the station's weather file nearest in time.

    The table is partitioned by `day`. Its name is `table`, or is derived from the folder by default. Rows are written
    immediately, and a partition is overwritten when later files affect it; parsed files are stored in `observations`
    for that purpose. Files that are not a JSON object with a valid time go to `quarantine`.
    """

    inputs = ("raw_files",)

    def __init__(self, spark: SparkSession, folder: str, table: str | None = None):
        super().__init__(spark, folder)
        file_ddl = "file_id bigint, station_id bigint"
        self.observations = self._append_table(
            "observations",
            f"{file_ddl}, source string, {SNAPSHOT_DDL}",
            day=utc_date("timestamp"),
        )
        self.table = WarehouseTable(
            table or f"snapshots_{uuid5(NAMESPACE_URL, folder).hex}",
            f"{folder}/warehouse",
        )
        self.quarantine = self._append_table(
            "quarantine",
            f"{file_ddl}, file_name string, problem string, content string",
        )

    def prepare(self, raw_files: DataFrame) -> DataFrame:
        files = source_files(raw_files, CURRENT_SOURCES)
        parsed = with_document(
            files, "document", "content", f"{AIR_DOCUMENT}, {WEATHER_DOCUMENT}"
        )
        local_time = parse_wall_clock(
            "if(source = 'air', document.current.time, document.current_weather.time)"
        )
        return null_non_finite(
            parsed.withColumn("local_time", local_time).select(
                "file_id",
                "station_id",
                "source",
                "file_name",
                expr(f"{_FILE_PROBLEM} AS problem"),
                expr("if(local_time IS NULL, content, NULL) AS content"),
                wall_clock_as_utc("local_time").alias("timestamp"),
                *aliased_fields(SNAPSHOT_AIR_FIELDS, within="document.current"),
                *(f"document.current_weather.{name}" for name in SNAPSHOT_WEATHER),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda: self.observations.commit(
                    batch_id, batch.filter("problem IS NULL")
                ),
                lambda: self.quarantine.commit(
                    batch_id, batch.filter("problem IS NOT NULL")
                ),
            )
        self.table.replace_days(
            self._snapshots(self._days_changed_by(batch_id)), utc_date("timestamp")
        )

    def result(self) -> DataFrame:
        return (
            self.table.read(self.spark).drop("day")
            if self.table.exists(self.spark)
            else self._snapshots(FULL_SCOPE)
        )

    def _days_changed_by(self, batch_id: int) -> Scope:
        """Return the days that contain the batch's air rows or fall within the join tolerance of its weather rows."""
        if self.observations.is_first(batch_id):
            return FULL_SCOPE
        tolerance_seconds = int(WEATHER_TOLERANCE.total_seconds())
        shift_expr = f"explode(if(source = 'air', array(0), array({-tolerance_seconds}, {tolerance_seconds}))) AS shift"
        bounds = self.observations.changed_by(batch_id).selectExpr("*", shift_expr)
        return Scope.of(
            bounds, utc_date("timestamp_seconds(unix_seconds(timestamp) + shift)")
        ).of_all_stations()

    def _snapshots(self, scope: Scope) -> DataFrame:
        air = self.observations.read(scope=scope).filter("source = 'air'")
        weather = self.observations.read(scope=scope.widened(1, 1)).filter(
            "source = 'weather'"
        )
        matched = with_nearest_weather(
            air.select("file_id", "station_id", "timestamp", *SNAPSHOT_AIR),
            weather.selectExpr(
                "station_id",
                "timestamp",
                "file_id AS weather_file_id",
                *SNAPSHOT_WEATHER,
            ),
            tie_break="weather_file_id",
        )
        return matched.select(
            "file_id",
            "station_id",
            "weather_file_id",
            "timestamp",
            *SNAPSHOT_AIR,
            *SNAPSHOT_WEATHER,
        )


class SnapshotUpsert(StreamJob):
    """Upserts the latest clean-file record per station and time into `snapshots`, counting occurrences in `copies`.

    Malformed records, records without a valid time, and records with a `city` field (which use the feed's scale) go to
    `quarantine`.
    """

    inputs = ("clean_files",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata_ddl = "station_id bigint, timestamp timestamp, file_id bigint, record_no int, copies bigint"
        self.snapshots = self._keyed_table(
            "snapshots",
            f"{metadata_ddl}, {SNAPSHOT_MEASURES_DDL}",
            keys=["station_id", "timestamp"],
            day=utc_date("timestamp"),
        )
        self.quarantine = self._append_table("quarantine", RECORD_DDL)

    def prepare(self, clean_files: DataFrame) -> DataFrame:
        return clean_files

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        validated = parse_snapshot_records(
            repartition_if_few_splits(batch, "file_id")
        ).withColumn("problem", expr(_RECORD_PROBLEM))
        with cached(clear_valid_record_text(validated.drop("field_names"))) as records:
            valid_records = records.filter("problem IS NULL").selectExpr(
                "*", "1L AS copies"
            )
            run_concurrently(
                self.spark,
                lambda: self.snapshots.merge(
                    batch_id, self._last_record(valid_records), self._last_record
                ),
                lambda: self.quarantine.commit(
                    batch_id, records.filter("problem IS NOT NULL")
                ),
            )

    def result(self) -> DataFrame:
        return self.snapshots.read().drop("record_no")

    def _last_record(self, records: DataFrame) -> DataFrame:
        projected = records.select(*self.snapshots.columns)
        total_copies = expr("sum(copies) AS all_copies")
        latest = latest_per_key(
            projected, self.snapshots.keys, ["file_id", "record_no"], total_copies
        )
        return latest.drop("copies").withColumnRenamed("all_copies", "copies")


class HistoryUpsert(StreamJob):
    """Upserts history documents into `daily`. Air and weather each update only their own columns.

    Each source uses its latest document per day, regardless of arrival order. Unusable documents go to `quarantine`.
    """

    inputs = ("air_history", "weather_history")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"station_id bigint, date date, air_doc_id bigint, weather_doc_id bigint, {DAILY_MEASURES_DDL}"
        self.daily = self._keyed_table("daily", schema, keys=DAY_KEY, day=col("date"))
        self.quarantine = self._append_table("quarantine", UNUSABLE_DDL)

    def prepare(self, air_history: DataFrame, weather_history: DataFrame) -> DataFrame:
        common_columns = ("doc_id", "station_id", "captured_at")
        air = air_history.selectExpr(*common_columns, "true AS is_air", "hourly")
        weather = weather_history.selectExpr(
            *common_columns, "false AS is_air", "daily"
        )
        return union_all([air, weather])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            air = batch.filter("is_air")
            weather = batch.filter("NOT is_air")
            run_concurrently(
                self.spark,
                lambda: self.daily.merge(
                    batch_id,
                    join_all_documents(air, weather, "full"),
                    self._newest_sides,
                ),
                lambda: self.quarantine.commit(
                    batch_id, unusable_air(air).unionByName(unusable_weather(weather))
                ),
            )

    def result(self) -> DataFrame:
        return self.daily.read()

    @staticmethod
    def _newest_sides(daily_rows: DataFrame) -> DataFrame:
        """Return the latest air and weather values per station and day. `max_by` skips rows with a null document id."""
        air_aggs = (
            f"max_by({name}, air_doc_id) AS {name}"
            for name in ("air_doc_id", *AIR_MEASURES)
        )
        weather_aggs = (
            f"max_by({name}, weather_doc_id) AS {name}"
            for name in ("weather_doc_id", *DAILY_WEATHER)
        )
        return daily_rows.groupBy(*DAY_KEY).agg(*map(expr, (*air_aggs, *weather_aggs)))
