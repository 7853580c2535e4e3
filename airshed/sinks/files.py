"""File-based datasets under a job's output folder, on any file system that Spark supports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline

from airshed.functions.values import null_non_finite
from airshed.workspace import glob_paths, run_concurrently

# Writer options that force a `_SUCCESS` marker after a completed write, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_DECIMALS = 10
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "dateFormat": "yyyy-MM-dd'T00:00:00.000'",
}


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance sparse or multi-partition output before writing, colocating rows by `partition_cols`.

    Each task writes its own files, so thousands of tasks would produce many small files. Avoiding that is worth the
    extra shuffle.
    """
    return rows.hint("rebalance", *partition_cols)


def write_output(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new Parquet dataset to `<folder>/<name>` and read it back. Fails if the path already exists."""
    path = f"{folder}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_outputs(folder: str, **outputs: DataFrame) -> dict[str, DataFrame]:
    """Run `write_output` concurrently for several independent datasets."""
    spark = next(iter(outputs.values())).sparkSession
    write_tasks = (
        partial(write_output, df, folder, name) for name, df in outputs.items()
    )
    return dict(zip(outputs, run_concurrently(spark, *write_tasks)))


def report_path(folder: str, name: str, stamp: str) -> str:
    """Return the path of report `name` for the run identified by `stamp`."""
    return f"{folder}/reports/{name}_{stamp}"


def write_run_report(rows: DataFrame, folder: str, name: str, stamp: str) -> None:
    """Write `reports/<name>_<stamp>` as Parquet. A rerun overwrites its report."""
    repartition_for_write(rows).write.mode("overwrite").options(
        **SUCCESS_MARKER_OPTIONS
    ).parquet(report_path(folder, name, stamp))


def has_run_report(spark: SparkSession, folder: str, name: str, stamp: str) -> bool:
    """Return whether a run's report was fully written, based on its `_SUCCESS` marker."""
    return bool(glob_paths(spark, f"{report_path(folder, name, stamp)}/_SUCCESS"))


def write_clean_records(rows: DataFrame, folder: str, dataset: str, stamp: str) -> str:
    """Write `clean/<dataset>_<stamp>` as JSON Lines and return its path. A rerun overwrites it.

    Records have explicit nulls, ISO timestamps with milliseconds, dates as local midnight, and at most ten decimals.
    """
    path = f"{folder}/clean/{dataset}_{stamp}"
    rounded_df = null_non_finite(rows).selectExpr(
        *(
            f"round({name}, {_DECIMALS}) AS {name}" if data_type == "double" else name
            for name, data_type in rows.dtypes
        )
    )
    rounded_df.write.mode("overwrite").options(**_JSON_WRITE_OPTIONS).json(path)
    return path


def read_clean_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a clean dataset with an explicit schema, keeping each raw line as `record`. Fails on malformed lines."""
    parsed_col = from_json("value", schema, {**_JSON_WRITE_OPTIONS, "mode": "FAILFAST"})
    return spark.read.text(path).select(
        inline(array(parsed_col)), expr("value AS record")
    )
