"""Helpers for reading shuffle metrics from executed Spark query plans."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def shuffled_bytes(collected_df: DataFrame) -> int:
    """Return the uncompressed bytes written by all shuffles of a DataFrame that has already been collected."""
    return _sum_shuffle_metric(collected_df, "dataSize")


def count_shuffled_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run `job` and count the shuffled rows across every DataFrame it checkpoints, writes or returns."""
    collected_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def collect_and_track(df: DataFrame) -> DataFrame:
        df.collect()
        collected_dfs.append(df)
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: original_checkpoint(collect_and_track(df)),
        )
        patch.setattr(
            df_class,
            "write",
            property(lambda df: original_write(collect_and_track(df))),
        )
        collect_and_track(job())
    return sum(_sum_shuffle_metric(df, "shuffleRecordsWritten") for df in collected_dfs)


def _sum_shuffle_metric(collected_df: DataFrame, metric: str) -> int:
    def sum_subtree(plan: JavaObject) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if plan.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(n)) for n in range(plan.children().size())
        )

    return sum_subtree(collected_df._jdf.queryExecution().executedPlan())
