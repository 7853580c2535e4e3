"""Report API reliability and identify requests to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.times import utc_date
from airshed.operators.latest import latest_per_key
from airshed.sources.replies import REQUEST_KEY, classify_replies

_COUNTED_VERDICTS = {
    "timeouts": "timeout",
    "rate_limited": "rate_limited",
    "client_errors": "client_error",
    "server_errors": "server_error",
    "bad_payloads": "bad_json",
    "accepted": "accepted",
}


def find_failed_requests(replies: DataFrame) -> DataFrame:
    """Return the latest attempt and failure reason for each request that never succeeded."""
    attempts = classify_replies(replies).selectExpr(
        *REQUEST_KEY, "reply_id", "captured_at", "status", "verdict AS reason"
    )
    aggregations = expr("count(*) AS attempts"), expr(
        "any(reason = 'accepted') AS answered"
    )
    failed_requests = latest_per_key(
        attempts, REQUEST_KEY, ["reply_id"], *aggregations
    ).filter("NOT answered")
    return failed_requests.select(
        "reply_id", *REQUEST_KEY, "attempts", "captured_at", "status", "reason"
    )


def summarise_reliability_by_day(replies: DataFrame) -> DataFrame:
    """Count attempts by verdict, distinct `requests` and successful requests (`answered`) per source and UTC day."""
    request_counts = (
        classify_replies(replies)
        .withColumn("day", utc_date("captured_at"))
        .groupBy("day", *REQUEST_KEY)
        .agg(
            expr("count(*) AS attempts"),
            *(
                expr(f"count_if(verdict = '{verdict}') AS {name}")
                for name, verdict in _COUNTED_VERDICTS.items()
            ),
        )
    )
    return request_counts.groupBy("source", "day").agg(
        *(expr(f"sum({name}) AS {name}") for name in ("attempts", *_COUNTED_VERDICTS)),
        expr("count(*) AS requests"),
        expr("count_if(accepted > 0) AS answered"),
    )
