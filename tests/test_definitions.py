"""Check every exact query against its reference SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.plans.catalog import discover_queries
from spokehouse.plans.definitions import list_definition_names
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    write_inputs,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_names()]

# Sort keys for the ordered views. Nulls are treated as the largest value.
SORT_KEYS = {
    "anomaly_rentals": lambda row: -row.anomaly_score,
    "kpi1_anomaly_score": lambda row: -row.zone_anomaly_pct,
    "kpi2_station_availability": lambda row: _none_to_infinity(
        row.station_availability_score
    ),
    "kpi3_rider_engagement": lambda row: -row.region_engagement_pct,
    "kpi4_fleet_health": lambda row: (
        _none_to_infinity(row.is_healthy),
        -_none_to_infinity(row.odometer_km),
    ),
    "kpi5_arr_by_channel": lambda row: -row.arr_by_channel,
}


def _none_to_infinity(value):
    return float("inf") if value is None else float(value)


@pytest.fixture(scope="module")
def answers(request, spark, mixed_inputs):
    """Run the selected queries concurrently, since query planning dominates runtime at this data size."""

    def run_query(name):
        result_df = QUERIES[name](spark, mixed_inputs)
        return result_df, result_df.collect()

    selected_tests = [
        test
        for test in request.session.items
        if test.function is test_query_equals_its_definition
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_query, name)
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_definition(spark, mixed_inputs, answers, name):
    (result_df, rows), expected = answers[name].result(), run_sql_definition(
        mixed_inputs, name
    )

    assert rows
    assert result_df.columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", get_physical_plan(result_df)
    )
    if name in SORT_KEYS:
        assert rows == sorted(rows, key=SORT_KEYS[name])
        assert spark.table(name).columns == result_df.columns


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_rule_catalog",
        "audit_log",
        "dim_bikes",
        "engagement_summary",
        "orphan_checks",
        "revenue_rollup",
        "safe_cast",
    ],
)
def test_query_equals_its_definition_on_empty_tables(spark, tmp_path, name):
    empty_inputs = write_inputs(tmp_path)
    assert_same_rows(
        QUERIES[name](spark, empty_inputs),
        run_sql_definition(empty_inputs, name).fetchall(),
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
