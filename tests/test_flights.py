"""Airline reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from quarry.plans import flights
from tests.oracle import assert_same

NAMES = sorted(n[:-4].lower() for n in dir(flights) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_dir, name):
    assert_same(getattr(flights, name)(spark, data_dir), data_dir, getattr(flights, name.upper() + "_SQL"))


def test_ordered_reports(spark, sf01):
    rows = flights.origin_weekday_delay(spark, sf01).collect()
    delays = [r["AvgArrDelay"] for r in rows if r["AvgArrDelay"] is not None]
    assert delays == sorted(delays, reverse=True)
    days = [r["DayDate"] for r in flights.first_days_daily_delay(spark, sf01).collect()]
    assert days == sorted(days) and (days[-1] - days[0]).days <= 30


def test_region_counts_cover_every_row(spark, data_dir):
    total = spark.read.parquet(f"{data_dir}/flights.parquet").count()
    assert sum(r["flights"] for r in flights.origin_region_counts(spark, data_dir).collect()) == total


def test_union_except_law(spark, data_dir):
    got = flights.flight_parts_union_except(spark, data_dir)
    a = spark.read.parquet(f"{data_dir}/flights.parquet").filter("Month between 1 and 6")
    assert got.exceptAll(a).count() == 0 and a.exceptAll(got).count() == 0


def test_dirty_delays_never_fail(spark):
    from pyspark.sql import functions as F
    from quarry.functions import lenient_double
    # Made-up delay texts of the kinds the airline files hold.
    df = spark.createDataFrame([("NA",), ("",), (" 7",), ("12.0",), ("N/A",), ("-",), (None,), ("-3",)], "d string")
    got = [r[0] for r in df.select(lenient_double("d")).collect()]
    assert got == [None, None, 7.0, 12.0, None, None, None, -3.0]
    zero = spark.createDataFrame([(100, "0"), (100, "NA"), (100, "50")], "Distance int, t string")
    out = [r[0] for r in zero.select(F.try_divide(F.col("Distance").cast("double"), lenient_double("t"))).collect()]
    assert out == [None, None, 2.0]


def test_size_class_thresholds(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(399,), (400,), (999,), (1000,)], "c int")
    got = [r[0] for r in df.select(flights.size_class(F.col("c"), 400, 1000)).collect()]
    assert got == ["Small", "Medium", "Medium", "Large"]


def test_class_label_is_native(spark, sf01):
    plan = flights.route_size_class_delay(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_arrow_udf_agrees_with_native_class(spark):
    from pyspark.sql import functions as F
    from quarry.functions.udfs import size_class_udf
    df = spark.createDataFrame([(c,) for c in (0, 399, 400, 999, 1000, 5000)] + [(None,)], "c bigint")
    got = df.select(size_class_udf(F.col("c")).alias("u"), flights.size_class(F.col("c"), 400, 1000).alias("n"))
    assert all(r["u"] == r["n"] for r in got.collect())
