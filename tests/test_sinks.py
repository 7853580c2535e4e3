import json
import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, expr, lit

from airshed.operators.frames import create_small_df
from airshed.sinks.commits import AppendTable, KeyedTable
from airshed.sinks.files import read_clean_records, write_clean_records, write_output
from airshed.sinks.warehouse import WarehouseTable
from airshed.workspace import get_shared_folder
from tests.builders import read_output_lines
from tests.compare import get_physical_plan, collect_rows

SCHEMA = "station_id bigint, date date, value double"
MARCH, APRIL = date(2025, 3, 31), date(2025, 4, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


@pytest.fixture
def keyed(spark, folder):
    return KeyedTable(spark, folder, SCHEMA, ["station_id", "date"], col("date"))


def test_commit_is_idempotent(spark, folder, rows):
    table = AppendTable(spark, folder, SCHEMA)
    assert collect_rows(table.read()) == []
    for commit_number in (0, 0, 10, 2):
        table.commit(commit_number, rows((commit_number, MARCH, 1.0)))
    assert table.commit_numbers() == [0, 2, 10]
    assert collect_rows(table.read(), "station_id") == [(0,), (2,), (10,)]


def test_failed_commit_is_not_visible_to_readers(keyed, rows):
    keyed.commit(0, rows((1, MARCH, 1.0)))
    updates_df = rows((1, MARCH, 2.0), (2, MARCH, 3.0)).repartition(2)
    with pytest.raises(PySparkException):
        keyed.commit(
            1,
            updates_df.withColumn(
                "value", expr("if(value > 2, raise_error('stop'), value)")
            ),
        )
    assert collect_rows(keyed.read()) == [(1, MARCH, 1.0)]
    keyed.commit(1, updates_df)
    assert collect_rows(keyed.read()) == [(1, MARCH, 2.0), (2, MARCH, 3.0)]


def test_upserts_deletes_and_compaction(keyed, rows):
    keyed.commit(0, rows((1, MARCH, 1.0), (2, MARCH, 2.0), (None, APRIL, 3.0)))
    keyed.commit(
        1,
        rows((1, MARCH, None), (None, APRIL, 4.0)),
        withdrawn=rows((1, MARCH, 1.0), (2, MARCH, 2.0)),
    )
    keyed.commit(2, rows())
    keyed.commit(3, rows((2, APRIL, 5.0)))
    for superseded_count in (0, 3):
        assert len(keyed.superseded_folders()) == superseded_count
        assert collect_rows(keyed.read()) == [
            (1, MARCH, None),
            (2, APRIL, 5.0),
            (None, APRIL, 4.0),
        ]
        assert collect_rows(keyed.read(before=3)) == [
            (1, MARCH, None),
            (None, APRIL, 4.0),
        ]
        keyed.compact()


def test_compaction_rewrites_only_changed_month_partitions(spark, keyed, rows, folder):
    may = date(2025, 5, 1)
    keyed.commit(0, rows((1, MARCH, 1.0), (1, APRIL, 2.0), (1, may, 3.0)))
    keyed.commit(1, rows((2, may, 4.0)))
    keyed.commit(2, rows((1, may, 5.0)), withdrawn=rows((1, APRIL, 2.0)))
    keyed.compact()
    keyed.commit(3, rows((1, MARCH, 6.0)))
    keyed.compact()

    (compacted_dir,) = Path(folder).glob("commit=2/attempt=months-*")
    assert [file.parent.name for file in compacted_dir.rglob("*.parquet")] == [
        "month=2025-05-01"
    ]
    reopened = KeyedTable(spark, folder, SCHEMA, keyed.keys, col("date"))
    assert collect_rows(reopened.read(before=3)) == [
        (1, MARCH, 1.0),
        (1, may, 5.0),
        (2, may, 4.0),
    ]
    assert collect_rows(reopened.read()) == [
        (1, MARCH, 6.0),
        (1, may, 5.0),
        (2, may, 4.0),
    ]
    assert collect_rows(
        reopened.read(scope=keyed.scope_of(rows((1, APRIL, None), (2, may, None)))),
        "value",
    ) == [(4.0,)]
    superseded_paths = [
        path.partition("/commit=")[2] for path in reopened.superseded_folders()
    ]
    assert len(superseded_paths) == 5
    assert not any(
        path in file
        for path in superseded_paths
        for file in reopened.read().inputFiles()
    )


def test_table_compacted_to_empty_accepts_new_rows(keyed, rows):
    keyed.commit(0, rows((1, MARCH, 1.0)))
    keyed.commit(1, rows(), withdrawn=rows((1, MARCH, 1.0)))
    keyed.commit(2, rows((2, MARCH, 2.0)))
    keyed.compact()
    assert collect_rows(keyed.read(before=2)) == [] and collect_rows(keyed.read()) == [
        (2, MARCH, 2.0)
    ]


def test_repeated_compaction_keeps_appended_rows_exactly_once(spark, folder, rows):
    table = AppendTable(spark, folder, SCHEMA, col("date"))
    for commit_number, day in enumerate([MARCH, None, APRIL, None, MARCH]):
        table.commit(commit_number, rows((commit_number, day, 1.0)))
        table.compact()
    assert collect_rows(table.read(), "station_id") == [
        (commit_number,) for commit_number in range(5)
    ]


def test_replace_writes_only_changed_rows(keyed, rows):
    keyed.replace(0, rows((1, MARCH, 1.0), (2, MARCH, 2.0), (3, MARCH, None)))
    keyed.replace(1, rows((2, MARCH, 2.5), (3, MARCH, None)))
    assert collect_rows(keyed.read()) == [(2, MARCH, 2.5), (3, MARCH, None)]
    assert (3,) not in collect_rows(keyed.changed_by(1), "station_id")


def test_scoped_read_prunes_by_station_and_day(keyed, rows):
    keyed.commit(0, rows((1, MARCH, 1.0), (1, APRIL, 2.0), (2, APRIL, 3.0)))
    scope = keyed.scope_of(rows((1, APRIL, None)))
    assert collect_rows(keyed.read(scope=scope), "value") == [(2.0,)]
    assert collect_rows(keyed.read(scope=scope.widened(earlier=1)), "value") == [
        (1.0,),
        (2.0,),
    ]
    assert collect_rows(keyed.read(scope=keyed.scope_of(rows()))) == []
    assert "EqualTo(_day,2025-04-01)" in get_physical_plan(keyed.read(scope=scope))


def test_scope_merges_sparse_dates_into_few_covering_ranges(spark, keyed):
    scope = keyed.scope_of(
        spark.range(1000).selectExpr(
            "1 AS station_id", "date_from_unix_date(int(id * id)) AS date"
        )
    )
    assert scope.ranges == ((0, 984**2), *((n**2, n**2) for n in range(985, 1000)))


def test_commit_avoids_small_file_per_task_and_month(spark, keyed, folder):
    df = spark.range(0, 400, numPartitions=10).selectExpr(
        "id AS station_id",
        f"date_add(DATE '{MARCH}', int(id % 2)) AS date",
        "1D AS value",
    )
    keyed.commit(0, df)
    assert (
        len(list(Path(folder).rglob("*.parquet"))) == 2 and keyed.read().count() == 400
    )


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, rows):
    table = WarehouseTable("appended_by_name")
    table.append(rows((1, MARCH, 1.0)))
    table.append(rows((1, MARCH, 1.0)).select("value", "date", "station_id"))
    table.append(rows((2, MARCH, 1.0)).drop("value"))
    with pytest.raises(ValueError, match="extra"):
        table.append(rows((3, MARCH, 1.0)).withColumn("extra", lit(1)))
    assert collect_rows(table.read(spark)) == [
        (1, MARCH, 1.0),
        (1, MARCH, 1.0),
        (2, MARCH, None),
    ]


@pytest.mark.parametrize("partition_by", [[], ["date"]])
def test_reregistering_table_in_catalog_preserves_existing_files(
    spark, folder, rows, partition_by
):
    for station in (1, 2):
        table = WarehouseTable.fresh(f"{folder}/it's here", "days")
        table.create(spark, dict(rows().dtypes), partition_by)
        table.append(rows((station, (MARCH, APRIL)[station - 1], 1.0)))
    assert collect_rows(table.read(spark), "station_id", "date") == [
        (1, MARCH),
        (2, APRIL),
    ]


def test_append_by_month_partitions_only_new_tables(spark, folder, rows):
    new = WarehouseTable.fresh(folder, "new")
    existing = WarehouseTable.fresh(folder, "existing")
    existing.create(spark, dict(rows().dtypes))
    for table in (new, existing):
        table.append_by_month(rows((1, MARCH, 1.0), (1, APRIL, 2.0)), col("date"))
    assert sorted(path.name for path in Path(new.location).glob("month=*")) == [
        "month=2025-03-01",
        "month=2025-04-01",
    ]
    assert (
        collect_rows(new.read(spark).drop("month"))
        == collect_rows(existing.read(spark))
        == [(1, MARCH, 1.0), (1, APRIL, 2.0)]
    )


def test_existing_output_is_not_overwritten(folder, rows):
    written_df = write_output(rows((1, MARCH, 1.0)), folder, "days")
    with pytest.raises(AnalysisException):
        write_output(rows(), folder, "days")
    assert collect_rows(written_df) == [(1, MARCH, 1.0)]


def test_clean_records_have_iso_times_explicit_nulls_and_ten_decimals(spark, folder):
    schema = "time timestamp, date date, third double, missing double, city string"
    values = (datetime(2025, 3, 30, 2, 30), MARCH, 1 / 3, math.nan, "Zürich")
    path = write_clean_records(
        create_small_df(spark, [values], schema), folder, "merged", "2025-04-08_06-00"
    )
    (line,) = read_output_lines(f"{folder}/clean/merged_2025-04-08_06-00")
    assert json.loads(line) == {
        "time": "2025-03-30T02:30:00.000Z",
        "date": "2025-03-31T00:00:00.000",
        "third": 0.3333333333,
        "missing": None,
        "city": "Zürich",
    }
    assert collect_rows(read_clean_records(spark, path, schema)) == [
        (*values[:2], 0.3333333333, None, "Zürich", line)
    ]


def make_session_stub(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.checkpoint.dir": checkpoint_dir},
        chosen=recorded_dirs,
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = make_session_stub("yarn", "hdfs:///shared/")
    assert get_shared_folder(
        cluster_session
    ) == "hdfs:///shared" and cluster_session.chosen == ["hdfs:///shared/"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub("yarn", None))
    local_session = make_session_stub("local[2]", None)
    assert [get_shared_folder(local_session)] == local_session.chosen
