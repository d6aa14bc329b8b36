"""Catalog jobs: versioned row changes, the roster table's rules, and namespaces."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.mutations import DuplicateMergeKey, delete_rows, merge_upsert, update_rows
from quarry.plans import catalog
from quarry.session import unique_name
from tests.oracle import assert_same


def test_zone_upsert_matches_duckdb(spark, data_dir):
    assert_same(catalog.zone_lookup_upsert(spark, data_dir), data_dir, catalog.ZONE_LOOKUP_UPSERT_SQL)


def test_update_delete_and_merge_in_turn(spark):
    # Made-up zones: one relabelled and then overwritten, one deleted and then inserted again, one left alone.
    zones = spark.createDataFrame([(11, "Harbour", "Pier", "Boat"), (12, "Harbour", None, "Boat"), (20, "Hill", "Mast", "Tram")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    changes = spark.createDataFrame([(12, "Lake", "Jetty", None), (30, "Lake", "Sluice", "Tram")], zones.schema)
    step = update_rows(zones, F.col("Borough") == "Harbour", {"Zone": F.lit("Quay")})
    step = delete_rows(step, F.col("LocationID") == 12)
    assert {tuple(r) for r in merge_upsert(step, changes, "LocationID").collect()} == {
        (11, "Harbour", "Quay", "Boat"), (12, "Lake", "Jetty", None), (20, "Hill", "Mast", "Tram"), (30, "Lake", "Sluice", "Tram")}


def test_merge_keeps_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([(i, f"v{i}") for i in range(20)] + [(None, "n")], "k int, v string")
    source = spark.createDataFrame([(3, None), (25, "new"), (None, "x")], "k int, v string")
    merged = sorted(map(tuple, merge_upsert(target, source, "k").collect()), key=repr)
    assert (3, None) in merged and (25, "new") in merged and (None, "x") in merged and (None, "n") in merged
    no_null = spark.createDataFrame([(3, None), (25, "new")], "k int, v string")
    once = merge_upsert(target, no_null, "k")
    twice = merge_upsert(once, no_null, "k")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_duplicate_source_keys_fail(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "k int, v string")
    with pytest.raises(DuplicateMergeKey):
        merge_upsert(target, source, "k").collect()


def test_roster_load_and_describe(spark, data_dir):
    name = unique_name("roster")
    assert_same(catalog.driver_roster_load(spark, data_dir, name), data_dir, catalog.DRIVER_ROSTER_LOAD_SQL)
    assert_same(catalog.describe_columns_of(spark, name), data_dir, catalog.DRIVER_TABLE_DESCRIBE_SQL)
    refused = spark.table(f"{name}_refused")
    assert refused.filter("taxi_driver_id is not null").count() == 0
    nulls = spark.read.parquet(f"{data_dir}/drivers.parquet").filter("taxi_driver_id is null").count()
    assert refused.count() == nulls


def test_roster_rules(spark):
    name = unique_name("roster")
    catalog.create_table_if_absent(spark, name, catalog.ROSTER_COLUMNS, ["taxi_driver_id"])
    spark.sql(f"INSERT INTO {name} VALUES (1, 'Ada', 'Quill')")
    catalog.create_table_if_absent(spark, name, catalog.ROSTER_COLUMNS, ["taxi_driver_id"])
    assert spark.table(name).count() == 1
    catalog.add_column_at(spark, name, "start_date", "timestamp", "first day of driving", 2)
    assert spark.table(name).columns == ["taxi_driver_id", "start_date", "first_name", "last_name"]
    assert spark.table(name).first()["start_date"] is None
    rows = spark.createDataFrame([(2, None, "Bo", "Marsh"), (None, None, "no", "id")],
                                 "a bigint, b timestamp, c string, d string")
    refused = catalog.append_checked(spark, name, rows)
    assert refused.count() == 1 and spark.table(name).count() == 2
    assert spark.table(name).filter("taxi_driver_id is null").count() == 0


def test_drop_when_asked(spark, sf01):
    name = unique_name("roster")
    rows = catalog.driver_roster_load(spark, sf01, name, drop=True).count()
    assert rows > 0 and not spark.catalog.tableExists(name)


def test_namespace_restored(spark, sf01):
    before = spark.catalog.currentDatabase()
    row = catalog.namespace_bare_read(spark, sf01, "tripdata_test").first()
    assert row["current_namespace"] == "tripdata_test" and row["zone_rows"] == 265
    assert spark.catalog.currentDatabase() == before


def test_namespace_reads_the_rows_of_each_call(spark, sf01, tmp_folder):
    catalog.namespace_bare_read(spark, sf01, "tripdata_twice").collect()
    spark.read.parquet(f"{sf01}/zones.parquet").limit(3).write.parquet(f"{tmp_folder}/zones.parquet")
    assert catalog.namespace_bare_read(spark, tmp_folder, "tripdata_twice").first()["zone_rows"] == 3


def test_namespace_takes_over_a_table_of_that_name(spark, sf01):
    spark.sql("CREATE DATABASE IF NOT EXISTS tripdata_old")
    spark.read.parquet(f"{sf01}/zones.parquet").limit(2).write.saveAsTable("tripdata_old.zones")
    assert catalog.namespace_bare_read(spark, sf01, "tripdata_old").first()["zone_rows"] == 265


def test_started_before_today(spark, data_dir):
    assert_same(catalog.drivers_started_before_today(spark, data_dir), data_dir,
                catalog.DRIVERS_STARTED_BEFORE_TODAY_SQL)
