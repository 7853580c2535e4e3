"""Helpers for building small input tables. All rows built by the tests, valid or corrupt, are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 3, 27, 12)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from `NOON`."""
    return NOON + timedelta(hours=hours, **timedelta_kwargs)


def arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table.

    The id defaults to the row number, the station to 1, audit timestamps to `NOON`, and other columns to null.
    """
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    default_times = dict.fromkeys(
        ("captured_at", "modified_at", "loaded_at"), NOON.replace(tzinfo=UTC)
    )
    records = [
        {"station_id": 1, **default_times, schema.names[0]: row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_data_folder(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def as_json(document: object) -> str:
    return json.dumps(document, ensure_ascii=False, indent=2)


def read_output_lines(path: Path | str) -> list[str]:
    return [
        line
        for part in sorted(Path(path).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]
