"""Select each station's latest raw JSON documents and parse them with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, struct, when

from airshed.functions.json_text import (
    CORRUPT_RECORD_FIELD,
    is_json_object,
    json_numbers,
    parse_json,
)
from airshed.functions.names import matches_any_source, extract_source
from airshed.operators.frames import broadcast_if_small, with_column_evaluated_once
from airshed.schemas import (
    CURRENT_AIR_BLOCK,
    CURRENT_WEATHER_BLOCK,
    FEED_POLLUTANTS,
    columns_ddl,
)

# Sources stored as files in the raw zone.
RAW_SOURCES = ("air", "weather", "feed", "history_air", "history_weather")
_MAX_FILTER_NAMES = 1000

AIR_DOCUMENT = f"current {CURRENT_AIR_BLOCK}"
WEATHER_DOCUMENT = f"utc_offset_seconds bigint, current_weather {CURRENT_WEATHER_BLOCK}"
# The city name is read as a variant because a string field would accept any JSON value.
FEED_DOCUMENT = (
    "status string, data struct<aqi bigint, city struct<name variant>, time struct<iso string>, "
    f"iaqi struct<{columns_ddl(FEED_POLLUTANTS, 'struct<v double>')}>>"
)


def source_files(
    files_df: DataFrame, sources: Sequence[str] = RAW_SOURCES
) -> DataFrame:
    """Filter to files named `<source>_*.json` for any of `sources` and add a `source` column."""
    return files_df.filter(matches_any_source("file_name", sources)).withColumn(
        "source", extract_source("file_name", sources)
    )


def pivot_latest_by_source(
    documents_df: DataFrame,
    sources: Sequence[str],
    keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Pivot to one row per key, with a struct per source: its latest `file_name`, `file_id` and `content`, or null.

    The latest file has the greatest name, since stamps sort chronologically. Ties go to the last file written.
    """
    agg_template = (
        "max(struct(file_name, file_id, content)) FILTER (WHERE source = '{0}') AS {0}"
    )
    return documents_df.groupBy(*keys).agg(
        *(expr(agg_template.format(source)) for source in sources)
    )


def select_latest_files(
    files_df: DataFrame,
    sources: Sequence[str],
    order: Sequence[str] = ("file_name", "file_id"),
) -> DataFrame:
    """Return the latest of the `source_files` for each station and source, ranked by `order`.

    Ranking uses only the key and `order` columns, so the content of older files is not shuffled. The selected names,
    of which scheduled runs produce few, are pushed down as a filter to skip that content where the storage allows it.
    """
    candidates_df = source_files(files_df, sources)
    latest_df = candidates_df.groupBy("station_id", "source").agg(
        F.max(struct(*order)).alias("newest")
    )
    latest_keys_df = broadcast_if_small(
        latest_df.select("station_id", "newest.*"), octet_length("file_name") + 32
    )
    hex_names = (
        latest_keys_df.select(F.hex("file_name")).distinct().take(_MAX_FILTER_NAMES + 1)
    )
    if 0 < len(hex_names) <= _MAX_FILTER_NAMES:
        # `isin` would make several JVM calls per name. Hex literals avoid the need to escape the names.
        literals = ", ".join(
            f"CAST(X'{hex_name}' AS STRING)" for (hex_name,) in hex_names
        )
        candidates_df = candidates_df.filter(f"file_name IN ({literals})")
    return candidates_df.join(latest_keys_df, latest_keys_df.columns, "left_semi")


def newest_files(files_df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Apply `pivot_latest_by_source` to every station in the raw zone, including those with no files for `sources`."""
    stations_df = files_df.select("station_id").distinct()
    return pivot_latest_by_source(
        select_latest_files(files_df, sources).unionByName(
            stations_df, allowMissingColumns=True
        ),
        sources,
    )


def with_document(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse `json_col` into `output_col`, which is null unless the input is a JSON object."""
    return with_column_evaluated_once(
        df, output_col, when(is_json_object(json_col), parse_json(json_col, schema))
    )


def with_series_document(
    df: DataFrame, output_col: str, json_col: str, block: str, measures: Iterable[str]
) -> DataFrame:
    """Parse a block of parallel arrays using `with_document`, replacing non-numeric measure values with null."""
    measures = list(measures)

    def build_schema(element_type: str) -> str:
        return f"{block} struct<time array<string>, {columns_ddl(measures, f'array<{element_type}>')}>"

    # One mistyped element invalidates a whole typed array, so reparse those documents with variant elements.
    df = with_document(
        df,
        "_typed",
        json_col,
        f"{build_schema('double')}, {CORRUPT_RECORD_FIELD} string",
    )
    has_type_mismatch = expr(f"_typed.{CORRUPT_RECORD_FIELD} IS NOT NULL")
    df = with_column_evaluated_once(
        df,
        "_loose",
        when(has_type_mismatch, parse_json(json_col, build_schema("variant"))[block]),
    )
    fallback_series = struct(
        "_loose.time",
        *(json_numbers(f"_loose.{field}").alias(field) for field in measures),
    )
    series = when(~has_type_mismatch, col(f"_typed.{block}")).when(
        expr("_loose IS NOT NULL"), fallback_series
    )
    document = when(expr("_typed IS NOT NULL"), struct(series.alias(block)))
    return with_column_evaluated_once(df, output_col, document).drop("_typed", "_loose")
