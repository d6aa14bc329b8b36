"""Saved tables and the jobs that keep them: repeatable runs, failed runs, later sessions."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quarry.plans import lasting
from quarry.session import unique_name
from quarry.sources.saved import SavedTable
from tests.oracle import assert_same


def numbers(df) -> list[int]:
    return sorted(r[0] for r in df.collect())


def failing(df):
    return df.select(F.when(F.col("id") == 3, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).alias("id"))


def test_a_failed_run_leaves_the_table_as_it_was(spark):
    name = unique_name("kept")
    table = SavedTable(spark, name)
    assert not table.exists()
    with pytest.raises(LookupError):
        table.read()
    table.replace(spark.range(3))
    for change in (table.replace, table.append):
        with pytest.raises(Exception, match="broken row"):
            change(failing(spark.range(6)))
        assert numbers(SavedTable(spark.newSession(), name).read()) == [0, 1, 2]
    table.append(spark.range(3, 5))
    assert numbers(table.read()) == [0, 1, 2, 3, 4]


def test_changes_build_on_the_table_itself(spark):
    name = unique_name("grown")
    SavedTable(spark, name).replace(spark.range(4))
    for _ in range(5):
        later = SavedTable(spark.newSession(), name)
        before = later.read()
        later.replace(later.read().select((F.col("id") + 1).alias("id")))
        assert len(numbers(before)) == 4  # a reader keeps what it has opened
    assert numbers(SavedTable(spark, name).read()) == [5, 6, 7, 8]


def test_only_missing_copies_are_added(spark):
    table = SavedTable(spark, unique_name("bag"))
    rows = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    for _ in range(2):
        table.append_missing(rows)
        assert sorted(map(str, numbers(table.read().na.fill(-1)))) == ["-1", "1", "1"]


@pytest.mark.parametrize("job", ["zone_history", "driver_roster_merge_repeats"])
def test_jobs_match_duckdb_and_may_run_again(spark, data_dir, job):
    name = unique_name(job)
    for _ in range(2):
        assert_same(getattr(lasting, job)(spark, data_dir, name), data_dir, getattr(lasting, f"{job.upper()}_SQL"))


def test_trip_files_are_loaded_once(spark, data_dir):
    name = unique_name("trips")
    assert_same(lasting.monthly_trip_load(spark, data_dir, name), data_dir, lasting.MONTHLY_TRIP_LOAD_SQL)
    refused = SavedTable(spark, f"{name}_refused").read().count()
    again = lasting.monthly_trip_load(spark, data_dir, name).collect()
    rows = SavedTable(spark, name).read()
    assert all(r.rows_added == 0 and r.table_rows == rows.count() for r in again)
    assert rows.distinct().count() == rows.count()
    assert sum(r.rows_refused for r in again) == refused == SavedTable(spark, f"{name}_refused").read().count() > 0


def test_versions_follow_each_other(spark, data_dir):
    name = unique_name("zones")
    rows = lasting.zone_history(spark, data_dir, name).collect()
    by_zone = {}
    for r in rows:
        by_zone.setdefault(r.LocationID, []).append((r.valid_from or datetime.datetime.min, r.valid_to))
    for versions in by_zone.values():
        versions.sort(key=lambda v: v[0])
        assert [end for _, end in versions] == [start for start, _ in versions[1:]] + [None]
    refused = SavedTable(spark, f"{name}_refused").read()
    assert refused.where("LocationID is not null").count() == 0 < refused.count()


def test_late_and_repeated_changes(spark):
    day = lambda d: datetime.datetime(2024, 6, d)
    schema = "LocationID int, Borough string, Zone string, service_zone string"
    # Made-up zone: two changes, the later one applied first, and one that changes nothing.
    history = spark.createDataFrame([(1, "Hill", "Mast", None, None, None)], f"{schema}, valid_from timestamp_ntz, valid_to timestamp_ntz")
    for change in ((1, "Hill", None, None, day(3)), (1, "Lake", "Mast", None, day(2)), (1, "Lake", "Mast", None, day(2)), (1, "Hill", None, None, day(4))):
        history = lasting.with_changes(history, spark.createDataFrame([change], f"{schema}, change_ts timestamp_ntz"))
    assert sorted((tuple(r)[1:] for r in history.collect()), key=str) == sorted([
        ("Hill", "Mast", None, None, day(2)), ("Lake", "Mast", None, day(2), day(3)), ("Hill", None, None, day(3), None)], key=str)
