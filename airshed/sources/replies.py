"""Classify replies from the remote services, and replay recorded replies in place of network calls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from airshed.functions.json_text import is_json_object
from airshed.operators.frames import with_column_evaluated_once
from airshed.sources.services import CURRENT_SOURCES

REQUEST_KEY = ("station_id", "source", "start_date", "end_date")

# A recorded attempt always has an id, and lacks a status only on timeout. A live attempt with no response has neither.
_HTTP_FAILURE = """
    CASE WHEN status IS NULL AND (reply_id IS NOT NULL OR startswith(error, 'TimeoutError')) THEN 'timeout'
         WHEN status IS NULL THEN if(error IS NULL, 'no_reply', 'connection_error')
         WHEN status = 429 THEN 'rate_limited'
         WHEN status >= 500 THEN 'server_error'
         WHEN status >= 400 THEN 'client_error' END"""


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add a `verdict` column: `accepted`, `bad_json`, `rate_limited`, `server_error` or `client_error`.

    If there was no response, it is `timeout` or `connection_error`, or `no_reply` if no attempt was recorded.
    """
    payload_verdict = when(is_json_object("payload"), "accepted").otherwise("bad_json")
    return with_column_evaluated_once(
        replies, "verdict", coalesce(expr(_HTTP_FAILURE), payload_verdict)
    )


@dataclass(frozen=True)
class RecordedReplies:
    """A fetcher that replays the latest recorded attempt for each request."""

    replies: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        # A request for current conditions has no date range, so it is keyed by the run date, its `start_date`.
        end_date = when(
            col("source").isin(*CURRENT_SOURCES), col("start_date")
        ).otherwise(col("end_date"))
        attempt_key = [*REQUEST_KEY, "reply_id"]
        attempts = self.replies.withColumn("end_date", end_date).select(
            *attempt_key, "status", "error", "payload"
        )
        latest_ids = attempts.groupBy(*REQUEST_KEY).agg(
            F.max("reply_id").alias("reply_id")
        )
        # Shuffle payloads only once. Hint a sort-merge join: they compress so well that their size on disk would
        # wrongly trigger a broadcast.
        joined = requests.join(latest_ids, list(REQUEST_KEY), "left").join(
            attempts.hint("merge"), attempt_key, "left"
        )
        return joined.select(
            *requests.columns, "reply_id", "status", "error", "payload"
        )
