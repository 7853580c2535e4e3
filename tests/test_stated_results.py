"""Check that every query with reference SQL returns the same result as that SQL and has a scalable physical plan."""

import re
from collections import defaultdict

import pytest

from airshed.catalogue import all_queries
from tests.compare import (
    to_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    expected_sql_by_query,
)
from tests.overlap import start_cases

QUERIES = all_queries()
STATEMENTS = expected_sql_by_query()
# A single-partition exchange is allowed only after an aggregate has reduced the row count.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Exchange SinglePartition.*\n(?!.*Aggregate)"
CASE = "airshed.test.case"


@pytest.fixture(scope="module")
def folders(test_data, awkward_data):
    return {"sample": str(test_data / "sf0.01"), "awkward": awkward_data}


@pytest.fixture(scope="module")
def plans_and_result(request, spark, folders):
    """Provide each query's result and, for sample data, the plans of all DataFrames it checkpoints, writes or returns."""
    plans = defaultdict(list)
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df):
        if name := spark.sparkContext.getLocalProperty(CASE):
            plans[name].append(get_physical_plan(df))
        return df

    def run_query(name, data):
        spark.sparkContext.setLocalProperty(CASE, name if data == "sample" else "")
        return plans[name], to_arrow_table(
            record_plan(QUERIES[name](spark, folders[data]))
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        yield from start_cases(request, run_query)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_reference_sql(plans_and_result, folders, name, data):
    plans, result = plans_and_result(name=name, data=data)
    assert re.findall(UNSCALABLE_PLAN_PATTERN, "\n".join(plans)) == []
    assert assert_matches_sql(result, folders[data], STATEMENTS[name]) > 0
