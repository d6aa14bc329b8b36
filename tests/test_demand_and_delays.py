"""Hourly demand, the saved delay model and the product ranking: against DuckDB and by their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import carts, delays, demand
from quarry.session import unique_name
from quarry.sources.saved import SavedTable
from tests.oracle import assert_same, normalise


def test_demand_matches_duckdb(spark, data_dir):
    got = demand.zone_hourly_demand(spark, data_dir)
    assert_same(got, data_dir, demand.ZONE_HOURLY_DEMAND_SQL)
    zones = got.select("LocationID").distinct().count()
    assert got.count() == zones * 1464 and got.where("trips_week_before is null").count() == zones * 168


def test_demand_without_trips(spark, sf01):
    trips, zones = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("trips", "zones"))
    assert demand.hourly_demand(trips.where("false"), zones).count() == 0


def test_delay_model_matches_duckdb(spark, data_dir):
    assert_same(delays.flight_delay_model(spark, data_dir), data_dir, delays.FLIGHT_DELAY_MODEL_SQL, digits=7)


def test_delay_model_equals_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(10, 30, 500), rng.uniform(5, 40, 500), rng.uniform(100, 3000, 500)])
    y = x @ [0.9, 0.4, -0.002] + 3 + rng.normal(0, 5, 500)
    rows = [("AB", *map(float, r), float(t)) for r, t in zip(x, y, strict=True)]
    flights = spark.createDataFrame(rows, "UniqueCarrier string, DepDelay double, TaxiOut double, Distance double, ArrDelay double")
    scored = delays.fit_delay_model(flights).transform(flights)
    direct = np.column_stack([x, np.ones(500)])
    errors = direct @ np.linalg.lstsq(direct, y, rcond=None)[0] - y
    got = delays.prediction_errors(scored).first()
    assert (got.flights, got.rmse, got.base_rmse) == (500, pytest.approx(np.sqrt((errors ** 2).mean())), pytest.approx(y.std()))
    with pytest.raises(ValueError):
        delays.fit_delay_model(flights.where("false"))


def test_sales_ranking_matches_duckdb(spark, data_dir):
    refused = unique_name("unlisted")
    got = carts.product_sales_ranking(spark, data_dir, refused)
    assert_same(got, data_dir, carts.PRODUCT_SALES_RANKING_SQL)
    lines, products = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("cart_lines", "products"))
    unlisted = lines.join(products, "product_id", "left_anti").select("cart_id", "product_id")
    assert normalise(SavedTable(spark, refused).read().select("cart_id", "product_id").collect()) == normalise(unlisted.collect())
    assert got.select(F.explode("ids")).count() == products.select("product_id").distinct().count()


def test_name_variants_are_one_product(spark, tmp_folder):
    # Made-up products: 3, 8 and 9 are one, 5 and 6 have no name, accents make a difference.
    names = [(9, "Fig Jam"), (3, " fig   JAM\t"), (8, "fig jam"), (4, "fíg jam"), (5, None), (6, None), (7, "")]
    lines = [(1, 3), (1, 9), (1, 9), (2, 8), (2, 4), (3, 4), (4, 5), (4, None), (5, 99)]
    spark.createDataFrame(names, "product_id int, product_name string").write.parquet(f"{tmp_folder}/products.parquet")
    spark.createDataFrame(lines, "cart_id bigint, product_id int").write.parquet(f"{tmp_folder}/cart_lines.parquet")
    got = carts.product_sales_ranking(spark, tmp_folder).collect()
    assert sorted((r.product_id, r.ids, r.carts, r.sales_rank) for r in got) == [
        (3, [3, 8, 9], 2, 1), (4, [4], 2, 1), (5, [5], 1, 3), (6, [6], 0, 4), (7, [7], 0, 4)]
    assert {r.product_id: r.product_name for r in got}[3] == names[1][1]
