"""Store cleaning reports: DuckDB oracles on the data, and the small hand-worked store table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.binning import DegenerateEdges, bucketize_by_spread
from quarry.operators.nulls import columns_with_nulls, keep_at_least_present, null_counts, rows_with_nulls
from quarry.operators.quantiles import lower_quantile
from quarry.plans import stores
from tests.oracle import assert_same, duck_rows

NAMES = sorted(n[:-4].lower() for n in dir(stores) if n.endswith("_SQL") and not n.startswith("_"))

# Made-up rows: a repeated one, one without any value, and gaps in each column.
SMALL = [("North", 2, 100), ("North", 3, 140), ("North", 30, None), ("North", 4, 120), ("South", 5, 60), ("South", 5, 60),
         ("South", None, 90), (None, 1, 10), (None, None, None)]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL, "Store string, WeekInMonth bigint, Revenue bigint")


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, data_dir, name):
    assert_same(getattr(stores, name)(spark, data_dir), data_dir, getattr(stores, name.upper() + "_SQL"))


def test_small_table_nulls(small):
    assert tuple(null_counts(small).first()) == (2, 2, 2)
    assert sorted(r[0] for r in columns_with_nulls(small).collect()) == ["Revenue", "Store", "WeekInMonth"]
    assert rows_with_nulls(small).count() == 4 and rows_with_nulls(small, []).count() == 0
    assert [keep_at_least_present(small, n).count() for n in (2, 3, 4, 0)] == [8, 5, 0, 9]
    assert lower_quantile(small, "Revenue", 0.5).first()[0] == 90


def test_small_table_bins(small):
    binned = bucketize_by_spread(small.filter("Store = 'North'"), "WeekInMonth").collect()
    assert sorted((r["WeekInMonth"], r["Bin"]) for r in binned) == [(2, 0.0), (3, 0.0), (4, 0.0), (30, 2.0)]


def test_degenerate_bins_fail(spark):
    same = spark.createDataFrame([(3,), (3,)], "w bigint")
    with pytest.raises(DegenerateEdges):
        bucketize_by_spread(same, "w")


def test_below_first_edge_is_minus_one(spark):
    df = spark.createDataFrame([(10,), (11,), (12,), (13,), (14,), (1,), (None,)], "w bigint")
    bins = {r["w"]: r["Bin"] for r in bucketize_by_spread(df, "w").collect()}
    assert bins[1] == -1.0 and bins[None] is None and bins[14] in (1.0, 2.0)


def test_small_table_pivot_and_unpivot(spark, small):
    from quarry.operators.reshape import pivot_sum, unpivot_keep_nulls
    wide = pivot_sum(small, "WeekInMonth", "Store", "Revenue", ["North", "South"])
    got = {r[0]: (r[1], r[2]) for r in wide.collect()}
    assert got == {None: (None, 90), 1: (None, None), 2: (100, None), 3: (140, None), 4: (120, None), 5: (None, 120), 30: (None, None)}
    long = unpivot_keep_nulls(wide, ["WeekInMonth"], ["North", "South"], "Store", "Revenue")
    assert long.count() == 14 and long.filter("Revenue is null").count() == 9


def _rank_ok(values, v, p, eps):
    n = len(values)
    return v in values and sum(x < v for x in values) <= (p + eps) * n and sum(x <= v for x in values) >= (p - eps) * n


def test_approx_median_within_rank_error(spark, data_dir):
    values = [r[0] for r in duck_rows(data_dir, "select Revenue from store_weeks where Revenue is not null")]
    v = stores.store_revenue_median_approx(spark, data_dir).first()[0]
    assert _rank_ok(values, v, 0.5, 0.001)


def test_imputed_median_fills_every_gap(spark, data_dir):
    values = [r[0] for r in duck_rows(data_dir, "select Revenue from store_weeks where Store = 'Store 1' "
                                                "and Revenue is not null")]
    m = stores.store_impute_surrogate(spark, data_dir).first()[0]
    assert _rank_ok(values, m, 0.5, 0.001)
    out = stores.store_revenue_impute_median(spark, data_dir)
    assert out.filter("Revenue is null and RevenueD != %r" % m).count() == 0
    assert out.filter("RevenueD is null").count() == 0
    assert out.count() == duck_rows(data_dir, "select count(*) from store_weeks")[0][0]


def test_one_row_per_store_keeps_whole_rows(spark, data_dir):
    got = stores.store_one_row_per_store(spark, data_dir)
    assert got.count() == duck_rows(data_dir, "select count(distinct coalesce(Store, '<null>')) from store_weeks")[0][0]
    inputs = set(duck_rows(data_dir, "select Store, WeekInMonth, Revenue from store_weeks"))
    assert all(tuple(r) in inputs for r in got.collect())


def test_name_report_and_collisions(spark):
    from quarry.functions import checked_names
    df = spark.createDataFrame([("x", 1)], "`Salt & Pepper, ground` string, `Share %` bigint")
    rows = stores.name_report(df).collect()
    assert [(r["by_map"], r["by_regex"]) for r in rows] == [("SaltAndPepper-ground", "SaltPepperground"), ("SharePct", "Share")]
    with pytest.raises(ValueError):
        checked_names(["a b", "ab"], ["ab", "ab"])
    with pytest.raises(ValueError):
        checked_names(["%%"], [""])
