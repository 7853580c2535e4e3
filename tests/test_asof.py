from datetime import timedelta
from random import Random

import pandas as pd
import pytest

from airshed.operators.asof import asof_join
from airshed.operators.frames import create_small_df
from tests.builders import at
from tests.compare import get_physical_plan, collect_rows

SIX_HOURS = timedelta(hours=6)


def join(spark, left, right, tolerance=SIX_HOURS, direction="nearest"):
    return asof_join(
        create_small_df(spark, left, "id bigint, station bigint, time timestamp"),
        create_small_df(
            spark, right, "seq bigint, station bigint, time timestamp, value double"
        ),
        keys=["station"],
        time="time",
        tie_break="seq",
        tolerance=tolerance,
        direction=direction,
    )


def test_nearest_match_applies_tolerance_and_tie_breaking(spark):
    cases = {
        "nearer wins": ([at(-3), at(1)], 1),
        "earlier wins a tie": ([at(2), at(-2)], 1),
        "tolerance is inclusive ahead": ([at(6)], 0),
        "tolerance is inclusive behind": ([at(-6)], 0),
        "a microsecond too far": (
            [at(6, microseconds=1), at(-6, microseconds=-1)],
            None,
        ),
        "no rows for the station": ([], None),
        "rows without a time": ([None], None),
        "last of equal earlier times": ([at(-1), at(-1)], 1),
        "last of exact matches": ([at(0), at(0)], 1),
        "first of equal later times": ([at(1), at(1)], 0),
    }
    left = [(station, station, at(0)) for station in range(len(cases))]
    right = [
        (seq, station, time, 1.0)
        for station, (times, _) in enumerate(cases.values())
        for seq, time in enumerate(times)
    ]
    actual = [seq for _, seq in collect_rows(join(spark, left, right), "id", "seq")]
    assert dict(zip(cases, actual)) == {name: seq for name, (_, seq) in cases.items()}


def test_preserves_left_rows_and_does_not_fill_nulls_from_farther_rows(spark):
    left = [(1, 1, at(0)), (1, 1, at(0)), (2, 1, None), (3, None, at(0))]
    right = [(1, 1, at(1), None), (2, 1, at(2), 5.0), (3, None, at(0), 6.0)]
    actual = collect_rows(join(spark, left, right), "id", "seq", "value")
    assert actual == [(1, 1, None), (1, 1, None), (2, None, None), (3, None, None)]


@pytest.mark.parametrize(
    ("direction", "hours"),
    [
        ("nearest", 6),
        ("nearest", 0),
        ("nearest", 0.5),
        ("backward", 6),
        ("forward", 50),
    ],
)
def test_matches_pandas_merge_asof(spark, direction, hours):
    rng = Random(7)
    # Centre on the epoch to cover negative timestamps and many time bucket boundaries.
    times = [
        pd.Timestamp(0).to_pydatetime() + timedelta(hours=step / 2)
        for step in range(-1500, 1500)
    ]
    left = [(row_id, rng.randrange(4), rng.choice(times)) for row_id in range(3000)]
    right = [
        (seq, rng.choice([0, 1, 1, 1, 1, 1, 1, 2]), rng.choice(times), 0.0)
        for seq in range(1500)
    ]
    expected = pd.merge_asof(
        pd.DataFrame(left, columns=["id", "station", "time"]).sort_values("time"),
        pd.DataFrame(right, columns=["seq", "station", "time", "value"]).sort_values(
            ["time", "seq"]
        ),
        on="time",
        by="station",
        direction=direction,
        tolerance=pd.Timedelta(hours=hours),
    )
    actual = collect_rows(
        join(spark, left, right, timedelta(hours=hours), direction).fillna(-1),
        "id",
        "seq",
    )
    assert actual == sorted(zip(expected["id"], expected["seq"].fillna(-1)))


def test_rejects_conflicting_column_names(spark):
    df = create_small_df(spark, [], "seq bigint, station bigint, time timestamp")
    with pytest.raises(ValueError, match="seq"):
        asof_join(
            df, df, keys=["station"], time="time", tie_break="seq", tolerance=SIX_HOURS
        )


def test_skewed_join_key_is_split_across_tasks(spark, settings):
    settings(
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_advisoryPartitionSizeInBytes="10k",
    )
    left = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 10 > 0, 1, id % 500) AS station",
        "timestamp_seconds(3600) AS time",
    )
    right = spark.range(500).selectExpr(
        "id AS seq", "id AS station", "timestamp_seconds(0) AS time"
    )
    joined_df = asof_join(
        left, right, keys=["station"], time="time", tie_break="seq", tolerance=SIX_HOURS
    )
    actual = joined_df.toArrow()
    assert len(actual) == 60_000 and actual["seq"] == actual["station"]
    assert "skew=true" in get_physical_plan(joined_df)
