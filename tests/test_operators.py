"""Properties of the generic operators, checked against brute-force Python on inputs that
Hypothesis builds: ties, NULLs, repeats and hot keys included."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.ordering import global_lag, global_row_position
from quarry.operators.quantiles import boxplot_stats, lower_quantile

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = datetime.datetime(2024, 6, 1)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 400)), st.integers(1, 3)), min_size=1, max_size=60))
def test_global_lag_matches_sorted_order(spark, rows):
    data = [(BASE + datetime.timedelta(minutes=m) if m is not None else None, v) for m, v in rows]
    df = spark.createDataFrame(data, "ts timestamp_ntz, v int").repartition(4)
    got = sorted(((r["ts"], r["lag1"]) for r in
                  global_lag(df, "ts", "lag1", F.date_trunc("hour", "ts")).collect()), key=repr)
    ordered = sorted((t for t, _ in data), key=lambda t: (t is not None, t))
    want = sorted(((t, ordered[i - 1] if i else None) for i, t in enumerate(ordered)), key=repr)
    assert got == want


def test_global_lag_with_one_hot_value(spark):
    hot = [(BASE, i % 3) for i in range(300)] + [(BASE + datetime.timedelta(hours=h), 1) for h in range(1, 5)]
    df = spark.createDataFrame(hot, "ts timestamp_ntz, v int").repartition(6)
    rows = global_lag(df, "ts", "lag1", F.date_trunc("hour", "ts")).collect()
    at_base = [r["lag1"] for r in rows if r["ts"] == BASE]
    assert at_base.count(None) == 1 and at_base.count(BASE) == 299


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=80))
def test_row_positions_match_sorted_order(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    rows = global_row_position(df, "k", buckets=4, salts=3).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, len(keys) + 1))
    by_position = [r["k"] for r in sorted(rows, key=lambda r: r["position"])]
    assert by_position == sorted(keys, key=lambda k: (k is not None, k))


def test_row_positions_with_a_hot_value_and_unique_key(spark):
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = global_row_position(df, "v", row_id="id", salts=8).collect()
    assert sorted(r["position"] for r in got) == list(range(1, 301))
    ordered = [r["v"] for r in sorted(got, key=lambda r: r["position"])]
    assert ordered == sorted(v for _, v in rows)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=50),
       st.sampled_from([0.1, 0.25, 0.5, 0.9, 1.0]))
def test_lower_quantile(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = lower_quantile(df, "v", p).first()[0]
    present = sorted(v for v in values if v is not None)
    want = next((v for v in present if sum(x <= v for x in present) >= p * len(present)), None)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-20, 20)), min_size=1, max_size=80))
def test_boxplot_matches_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r["g"]: r for r in boxplot_stats(df, "g", "v").collect()}
    for g in {g for g, _ in rows}:
        vals = np.array(sorted(v for gg, v in rows if gg == g))
        q1, med, q3 = np.percentile(vals, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        wl, wh = vals[vals >= lo].min(), vals[vals <= hi].max()
        r = got[g]
        assert r["n"] == len(vals)
        assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
        assert (r["whisker_low"], r["whisker_high"]) == (wl, wh)
        assert r["outliers"] == int(((vals < wl) | (vals > wh)).sum())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.text("ab", max_size=2))), max_size=20),
       st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.text("ab", max_size=2))), max_size=20))
def test_except_all_of_union_is_left(spark, a, b):
    schema = "k int, s string"
    da, db = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    got = sorted(map(tuple, da.union(db).exceptAll(db).collect()), key=repr)
    assert got == sorted(a, key=repr)


def test_exact_sum_is_order_free_and_survives_dirty_values(spark):
    from quarry.functions import exact_sum, round_half_up
    cents = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (-0.6,), (None,)], "x double").repartition(3)
    assert cents.agg(exact_sum("x")).first()[0] == 0.0
    dirty = spark.createDataFrame([(1.5,), (float("nan"),), (2.0,)], "x double")
    assert math.isnan(dirty.agg(exact_sum("x")).first()[0])
    huge = spark.createDataFrame([(1e300,), (1.0,)], "x double")
    assert huge.agg(exact_sum("x")).first()[0] == 1e300
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(exact_sum("x")).first()[0] is None
    vals = spark.createDataFrame([(2.675,), (-2.5,), (float("inf"),)], "x double")
    assert [r[0] for r in vals.select(round_half_up("x", 2)).collect()] == [2.68, -2.5, float("inf")]


@SETTINGS
@given(st.dictionaries(st.integers(0, 15), st.one_of(st.none(), st.text("xy", max_size=2)), max_size=12),
       st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.text("xy", max_size=2)), max_size=8))
def test_merge_matches_a_dictionary_update(spark, target, source):
    from quarry.operators.mutations import merge_upsert
    schema = "k int, v string"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    merged = merge_upsert(t, s, "k")
    want = dict(target)
    want.update(source)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(want.items(), key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.text("ab", max_size=1))), max_size=25),
       st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.text("ab", max_size=1))), max_size=25))
def test_spread_except_all_matches_counter(spark, a, b):
    from collections import Counter
    from quarry.operators.sets import except_all
    left = spark.createDataFrame(a, "k int, s string")
    right = spark.createDataFrame(b, "k int, s string")
    got = Counter(map(tuple, except_all(left, right, chunk_rows=2, partitions=3).collect()))
    assert got == Counter(a) - Counter(b)


def test_spread_except_all_with_hot_copies(spark):
    from quarry.operators.sets import except_all
    rows = [(1, "hot")] * 400 + [(i, "cold") for i in range(20)]
    left = spark.createDataFrame(rows, "k int, s string")
    right = spark.createDataFrame([(1, "hot")] * 150 + [(3, "cold")] * 2, "k int, s string")
    spread = except_all(left, right, chunk_rows=40, partitions=8)
    got = spread.collect()
    assert sum(1 for r in got if r["s"] == "hot") == 250
    assert sum(1 for r in got if r["s"] == "cold") == 19
    tasks = spread.filter(F.col("s") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_tiny_values_are_not_cut_from_sums(spark):
    from quarry.functions import exact_sum
    assert spark.range(1000).select(F.lit(4e-11).alias("x")).agg(exact_sum("x")).first()[0] == pytest.approx(4e-8)


def test_only_plain_numbers_are_read(spark):
    from quarry.functions import lenient_double
    texts = ["NaN", "Infinity", "12d", "-", "", None, "1e3", "\u00a0 7\t", "-.5", "12.", "1 2"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(lenient_double("t"))
    assert [r[0] for r in got.collect()] == [None] * 6 + [1000.0, 7.0, -0.5, 12.0, None]


def test_latest_row_with_null_orders_keeps_its_values(spark):
    from quarry.operators.mutations import latest_per_key
    rows = spark.createDataFrame([(1, "a", None), (2, "b", None), (2, "c", 5)], "k int, v string, at int")
    assert {r["k"]: r["v"] for r in latest_per_key(rows, "k", "at").collect()} == {1: "a", 2: "c"}


def test_names_with_dots_are_profiled(spark):
    from quarry.operators.nulls import null_counts
    from quarry.operators.profile import describe_columns
    rows = spark.createDataFrame([(None,), (3,)], "`a.b` int")
    assert null_counts(rows).first()[0] == 1 and describe_columns(rows).first()["count"] == 1


def test_value_at_each_position(spark):
    from quarry.operators.regression import value_at_position
    values = sorted({(i * i * 7919) % 100_003 - 500 for i in range(60)})
    df = spark.createDataFrame([(v,) for v in values], "k long")
    assert [value_at_position(df, "k", p, buckets=4) for p in (1, 17, len(values))] == [values[0], values[16], values[-1]]
    assert value_at_position(df, "k", 0) is None


def test_paths_for_arrow():
    from quarry.sources.files import arrow_location
    assert arrow_location("file:/a b/c%20.csv") == (None, "/a b/c%20.csv") == arrow_location("file:///a b/c%20.csv")
    assert arrow_location("s3a://bucket/a b%.csv") == ("s3://bucket/a%20b%25.csv", "")
    assert arrow_location("dbfs:/x/y") == (None, "/dbfs/x/y")
