"""Tests for loading clean files. All records, valid or malformed, are synthetic."""

import json
from datetime import datetime

import pytest

from airshed.plans import drift, load, queries
from airshed.schemas import SNAPSHOT_TYPES
from airshed.sinks.warehouse import WarehouseTable
from tests.builders import as_json, table, write_data_folder
from tests.compare import collect_rows, read_parquet_rows

TIME = "2025-02-03T10:00:00.000Z"


def line(**fields):
    return json.dumps({"timestamp": TIME, **fields})


def file_rows(*contents):
    return [{"file_name": "merged.json", "content": content} for content in contents]


def files(spark, *contents):
    return table(spark, "clean_files", file_rows(*contents))


@pytest.fixture
def shapes(folder):
    return {
        shape: WarehouseTable.fresh(folder, shape) for shape in ("snapshot", "feed")
    }


def test_quarantines_invalid_records_and_loads_valid_records(spark, folder):
    invalid_lines = ['{"pm25": ', line(aqi_eu=12.0), line(aqi_eu=2**63), line(PM25=1)]
    invalid_lines += [line(timestamp=None), line(co=float("nan"))]
    files_df = files(
        spark,
        "\n\n".join([line(pm25=1), *invalid_lines, line(pm25=2)]),
        f"[{line()}",
        "",
        None,
    )
    target = WarehouseTable.fresh(folder, "snapshots")
    for _ in range(2):
        load.append_snapshots(files_df, target, folder)
    assert collect_rows(target.read(spark), "record_no", "pm25") == [
        (0, 1.0),
        (0, 1.0),
        (7, 2.0),
        (7, 2.0),
    ]
    reject_reasons = [
        "not_an_object",
        "wrong_type",
        "wrong_type",
        "unknown_field",
        "bad_timestamp",
        "not_an_object",
    ]
    assert set(
        read_parquet_rows(
            spark, f"{folder}/quarantine", "record_no", "record", "problem"
        )
    ) == {
        *zip(range(1, 7), invalid_lines, reject_reasons),
        (None, f"[{line()}", "unreadable_file"),
    }


def test_detect_schema_infers_field_types(spark):
    first = '{"whole": 1, "real": 1, "huge": 9223372036854775808, "flag": true, "mixed": 1, "empty": null, '
    first += '"twice": 1, "twice": []}'
    second = as_json(
        [
            {
                "whole": None,
                "real": 12.0,
                "mixed": "1",
                "nested": {"a": 1},
                "timestamp": TIME,
                "Whole": 1e3,
            }
        ]
    )
    assert collect_rows(drift.detect_schema(files(spark, first, second))) == [
        ("Whole", "double", 1, 0, 1),
        ("empty", "string", 1, 1, 1),
        ("flag", "boolean", 1, 0, 1),
        ("huge", "double", 1, 0, 1),
        ("mixed", "string", 2, 0, 2),
        ("nested", "struct", 1, 0, 1),
        ("real", "double", 2, 0, 2),
        ("timestamp", "string", 1, 0, 1),
        ("twice", "array", 1, 0, 1),
        ("whole", "bigint", 2, 1, 2),
    ]


def test_new_fields_evolve_schema_of_matching_table(spark, tmp_path):
    lines = [
        line(so2=1.5, **{"Dust": 1, "dust": None}),
        line(so2="n/a", **{"a.b `c`": {"x": [1]}, "DUST": 2}),
        "3",
    ]
    data_dir = write_data_folder(
        tmp_path,
        clean_files=file_rows("\n".join(lines), as_json([{"City": None, "aqi": 7}])),
    )
    column_stats = {
        row[:2]: row[2:]
        for row in collect_rows(queries.warehouse_load_new_fields(spark, data_dir))
    }
    base_column_stats = {
        (shape, name): (False, data_type, row_count, 0)
        for shape, row_count in (("snapshot", 2), ("feed", 1))
        for name, data_type in SNAPSHOT_TYPES.items()
    }
    assert column_stats == base_column_stats | {
        ("snapshot", "timestamp"): (False, "timestamp", 2, 2),
        ("snapshot", "so2"): (False, "string", 2, 2),
        ("snapshot", "dust"): (True, "bigint", 2, 1),
        ("snapshot", "a.b `c`"): (True, "string", 2, 1),
        ("feed", "city"): (True, "string", 1, 0),
        ("feed", "aqi"): (True, "bigint", 1, 1),
    }


def test_type_mismatches_in_later_load_are_preserved_in_text_columns(
    spark, folder, shapes
):
    drift.load_with_schema_evolution(
        files(spark, line(pm25=1, aqi_eu=2)), shapes, folder
    )
    second_batch = [
        line(pm25="high", aqi_eu=2.5, note=True),
        line(pm25=3, aqi_eu=4),
        "broken",
    ]
    drift.load_with_schema_evolution(
        files(spark, "\n".join(second_batch)), shapes, folder
    )
    assert collect_rows(
        shapes["snapshot"].read(spark),
        "pm25",
        "pm25__text",
        "aqi_eu",
        "aqi_eu__text",
        "note",
    ) == [
        (1.0, None, 2, None, None),
        (3.0, None, 4, None, None),
        (None, "high", None, "2.5", True),
    ]
    assert shapes["feed"].read(spark).count() == 0
    assert read_parquet_rows(spark, f"{folder}/quarantine", "record") == [("broken",)]


def test_fields_beyond_column_limit_load_into_overflow_column(
    spark, folder, shapes, monkeypatch
):
    monkeypatch.setattr(drift, "MAX_COLUMNS", 16)
    wide_record = {f"k{i}": i or None for i in range(10_001)} | {
        "usual": 1,
        "__origin__": "own",
        "z": None,
    }
    drift.load_with_schema_evolution(
        files(spark, line(**wide_record), line(pm25=3, usual=2)), shapes, folder
    )
    stored_df = shapes["snapshot"].read(spark)
    assert collect_rows(stored_df.selectExpr("usual", "pm25", "__more__.k10000")) == [
        (1, None, "10000"),
        (2, 3.0, None),
    ]
    added_columns_df = drift.describe_tables(spark, shapes).filter(
        "added AND row_count = 2"
    )
    assert dict(
        collect_rows(added_columns_df, "column_name", "filled")
    ) == dict.fromkeys(wide_record, 1) | {"k0": 0, "z": 0, "usual": 2}


def test_duplicate_nested_key_does_not_drop_fields(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, clean_files=file_rows('{"pm25":1,"x":{"a":1,"a":2},"z":"3"}')
    )
    detected_df = queries.clean_schema_detect(spark, data_dir)
    assert collect_rows(detected_df, "field", "data_type") == [
        ("pm25", "bigint"),
        ("x", "struct"),
        ("z", "string"),
    ]
    loaded_df = queries.warehouse_load_new_fields(spark, data_dir).filter("filled = 1")
    assert collect_rows(loaded_df, "column_name") == [("pm25",), ("x",), ("z",)]
    assert collect_rows(queries.scan_ndjson_inferred(spark, data_dir)) == [
        (1, 1, 0, "snapshot", 1, '{"a":2}', "3")
    ]


def test_array_missing_opening_bracket_loads_no_records(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, clean_files=file_rows(f"{line()},{line()}]", f"[{line()}],[]] junk")
    )
    assert collect_rows(queries.warehouse_append_load(spark, data_dir)) == []


def test_staged_lines_preserve_lineage_and_separate_columns_by_shape(spark, tmp_path):
    input_files = file_rows(
        as_json([{"pm25": 1, "city": "Zürich"}, 5]), line(PM25=2.5) + "\r\n\r\n{\n { }"
    )
    staged_df = queries.scan_ndjson_inferred(
        spark, write_data_folder(tmp_path, clean_files=input_files)
    )
    assert staged_df.columns[4:] == [
        "snapshot_pm25",
        "snapshot_timestamp",
        "feed_city",
        "feed_pm25",
    ]
    assert collect_rows(staged_df) == [
        (1, 1, 0, "feed", None, None, "Zürich", 1),
        (1, 2, 0, "snapshot", 2.5, datetime(2025, 2, 3, 10), None, None),
        (1, 2, 2, "snapshot", None, None, None, None),
    ]


def test_append_json_lines_creates_table_then_reuses_its_schema(
    spark, tmp_path, folder
):
    target = WarehouseTable.fresh(folder, "detected")
    for i, record in enumerate([line(pm25=2.5, co=1.5), line(pm25=3, co=None)]):
        path = tmp_path / f"{i}.json"
        path.write_text(record)
        load.append_json_lines(spark, str(path), target)
    assert target.read(spark).dtypes == [
        ("co", "double"),
        ("pm25", "double"),
        ("timestamp", "timestamp"),
    ]
    assert collect_rows(target.read(spark), "pm25", "co") == [(2.5, 1.5), (3.0, None)]
