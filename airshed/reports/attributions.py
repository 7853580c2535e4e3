"""Report on the data providers that must be credited when feed data is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarise_provider_attributions(station_feed_df: DataFrame) -> DataFrame:
    """Count the documents and stations that list each provider, keyed by its exact `name` and `url`."""
    attributions_df = (
        station_feed_df.filter("status = 'ok'")
        .selectExpr("doc_id", "station_id", "captured_at", "inline(data.attributions)")
        .fillna("", ["name", "url"])
        .filter("name != '' OR url != ''")
    )
    per_station_df = attributions_df.groupBy("name", "url", "station_id").agg(
        expr("count(DISTINCT doc_id) AS documents"),
        expr("min(captured_at) AS first_seen"),
        expr("max(captured_at) AS last_seen"),
    )
    return per_station_df.groupBy("name", "url").agg(
        expr("sum(documents) AS documents"),
        expr("count(*) AS stations"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )
