"""Create, read and write tables in the session catalog."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc

from airshed.workspace import ensure_folder, glob_paths


def quote_identifier(name: str) -> str:
    """Quote and escape a column name derived from data for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )


@dataclass(frozen=True)
class WarehouseTable:
    """A catalog table identified by `name`, created on first use.

    Without a `location` it is a managed table. With one, it is an external table that includes any existing files, so
    no data is lost if the catalog does not persist between runs.
    """

    name: str
    location: str | None = None

    @classmethod
    def fresh(cls, folder: str, name: str) -> WarehouseTable:
        """Return a table with a unique catalog name, located at `<folder>/<name>`."""
        return cls(f"{name}_{uuid.uuid4().hex}", f"{folder}/{name}")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists, re-registering it from its files if it is missing from the catalog."""
        if spark.catalog.tableExists(self.name):
            return True
        if self.location is None:
            return False
        partitions = glob_paths(spark, f"{self.location}/*=*")
        if not partitions and not glob_paths(spark, f"{self.location}/part-*"):
            return False
        spark.catalog.createTable(
            self.name,
            ensure_folder(spark, self.location),
            "parquet",
            mergeSchema="true",
        )
        if partitions:
            spark.catalog.recoverPartitions(self.name)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the entire table."""
        return spark.table(self.name)

    def create(
        self,
        spark: SparkSession,
        column_types: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create the table with the given columns if it does not exist."""
        if self.exists(spark):
            return
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({_to_ddl(column_types)}) USING parquet"
        if partition_by:
            statement += f" PARTITIONED BY ({', '.join(partition_by)})"
        if self.location:
            # The catalog would resolve a relative location against its own directory.
            location = ensure_folder(spark, self.location)
            statement += (
                " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
            )
        spark.sql(statement)

    def widen(self, spark: SparkSession, column_types: Mapping[str, str]) -> None:
        """Evolve the schema by adding any missing columns. Existing files are not rewritten."""
        existing_cols = self.read(spark).columns
        if missing_cols := {
            name: data_type
            for name, data_type in column_types.items()
            if name not in existing_cols
        }:
            spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_to_ddl(missing_cols)})")

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name. Missing columns become null; unknown columns raise `ValueError`."""
        spark = df.sparkSession
        input_types = dict(df.dtypes)
        self.create(spark, input_types)
        table_types = dict(self.read(spark).dtypes)
        if unknown_cols := sorted(input_types.keys() - table_types.keys()):
            raise ValueError(f"Table {self.name} has no columns {unknown_cols}.")
        select_exprs = (
            (
                quote_identifier(name)
                if name in input_types
                else f"CAST(NULL AS {data_type})"
            )
            for name, data_type in table_types.items()
        )
        df.selectExpr(*select_exprs).write.insertInto(self.name)

    def append_by_month(self, df: DataFrame, day: Column) -> None:
        """Append `df`. A newly created table is partitioned by the `month` of `day` to allow partition pruning."""
        spark = df.sparkSession
        with_month_df = df.withColumn("month", trunc(day, "month"))
        self.create(spark, dict(with_month_df.dtypes), partition_by=["month"])
        # Rebalancing writes each small month partition as one file and splits large ones.
        self.append(
            with_month_df.hint("rebalance", "month")
            if "month" in self.read(spark).columns
            else df
        )

    def replace_days(self, df: DataFrame, day: Column) -> None:
        """Overwrite the `day` partitions present in `df`. Retrying after a failure does not create duplicates."""
        spark = df.sparkSession
        with_day_df = df.withColumn("day", day)
        self.create(spark, dict(with_day_df.dtypes), partition_by=["day"])
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        if (
            metadata.get("partition_columns") != ["day"]
            or self.read(spark).dtypes != with_day_df.dtypes
        ):
            raise ValueError(
                f"Table {self.name} must have the columns {with_day_df.columns} and be partitioned by day."
            )
        # Only path-based writes can force dynamic partition overwrite regardless of the session configuration.
        writer = with_day_df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(metadata["location"], "overwrite", partitionBy="day")
        spark.catalog.recoverPartitions(self.name)
