"""Plan checks: native reports stay in the JVM, and filters reach the parquet scans."""

from __future__ import annotations

import pytest

from quarry.plans import carts, flights, stores

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn,pushed", [
    (flights.origin_weekday_delay, "EqualTo(Origin,QPQ)"),
    (flights.route_weekday_delay, "EqualTo(Dest,WWB)"),
    (flights.carrier_day_flight_counts, "In(UniqueCarrier, [Q9,ZA]"),
    (stores.store_week_bins, "EqualTo(Store,Store 1)"),
])
def test_filters_reach_scan(spark, sf01, fn, pushed):
    assert pushed in _plan(fn(spark, sf01))


def test_projection_is_pruned(spark, sf01):
    plan = _plan(flights.monthly_arrival_delay(spark, sf01))
    assert "ReadSchema: struct<Month:int,ArrDelay:string>" in plan


def test_bag_difference_spreads_chunks_with_a_fixed_partition_count(spark, sf01):
    plan = _plan(flights.flight_parts_union_except(spark, sf01))
    assert "REPARTITION_BY_NUM" in plan
    assert "Generate" in plan and "BatchEvalPython" not in plan
