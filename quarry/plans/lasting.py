"""Jobs that keep a table over many sessions: zone history, monthly trip loads and the driver roster.

Every run opens the table by name, works out its new rows and saves them in one step. Running a job again with the same
input changes nothing, and a run that fails leaves the table as it was. Refused rows go to ``<name>_refused``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.catalog import load_roster
from quarry.plans.taxi import PICKUP, TRIP_COLUMNS
from quarry.session import unique_name
from quarry.sources import read_table
from quarry.sources.saved import SavedTable

# --------------------------------------------------------------------------- zone history

ZONE_VALUES = ["Borough", "Zone", "service_zone"]


def with_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history with ``changes`` (the zone's columns and ``change_ts``) in their place.

    A change that repeats the values valid at its time makes no version. Since versions are put in order of time anew,
    changes that are there already, or come late, do no harm.
    """
    versions = history.drop("valid_to").unionByName(changes.withColumnRenamed("change_ts", "valid_from")).distinct()
    in_time = Window.partitionBy("LocationID").orderBy(F.col("valid_from").asc_nulls_first())
    values = F.struct(*ZONE_VALUES)
    changed = versions.withColumn("_repeats", values.eqNullSafe(F.lag(values).over(in_time))).where("not _repeats").drop("_repeats")
    return changed.withColumn("valid_to", F.lead("valid_from").over(in_time))


def apply_zone_changes(spark: SparkSession, name: str, changes: DataFrame) -> None:
    """Apply one batch of dated changes to the saved history ``name``; changes without a zone id are kept apart."""
    history = SavedTable(spark, name)
    SavedTable(spark, f"{name}_refused").append_missing(changes.where("LocationID is null").distinct())
    history.replace(with_changes(history.read(), changes.where("LocationID is not null")))


def zone_history(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Every version of each taxi zone with the time it was valid: one session for each day with changes."""
    name = name or unique_name("zone_history")
    history = SavedTable(spark, name)
    if not history.exists():
        unbounded = [F.lit(None).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")]
        history.replace(read_table(spark, data_dir, "zones").select("LocationID", *ZONE_VALUES, *unbounded).distinct())
    day = F.to_date("change_ts")
    updates = read_table(spark, data_dir, "zone_updates").select("LocationID", *ZONE_VALUES, "change_ts")
    for row in updates.select(day.alias("day")).distinct().orderBy("day").collect():
        session = spark.newSession()
        changes = read_table(session, data_dir, "zone_updates").select(updates.columns).where(day == F.lit(row.day))
        apply_zone_changes(session, name, changes)
    return history.read()


ZONE_HISTORY_SQL = """
with versions as (
    select LocationID, Borough, Zone, service_zone, cast(null as timestamp) as valid_from from zones
    union
    select LocationID, Borough, Zone, service_zone, change_ts from zone_updates where LocationID is not null),
changed as (
    select *, row(Borough, Zone, service_zone) is distinct from
              lag(row(Borough, Zone, service_zone)) over (partition by LocationID order by valid_from nulls first) as new
    from versions)
select LocationID, Borough, Zone, service_zone, valid_from,
       lead(valid_from) over (partition by LocationID order by valid_from nulls first) as valid_to
from changed where new
"""


# --------------------------------------------------------------------------- monthly trip loads

def load_trip_file(spark: SparkSession, name: str, rows: DataFrame, month: str) -> tuple:
    """Add the trips of one monthly file (``month`` as yyyy-mm) that the saved trip table ``name`` lacks.

    Trips picked up neither in that month nor in the one before are refused. Whole rows are compared, NULLs equal, and
    only with saved trips of the same two months, so a load reads a bounded part of the table and writes just what is
    new. Returns the month and its counts: rows read, refused, added and repeated, and the table's rows afterwards.
    """
    trips, refused = SavedTable(spark, name), SavedTable(spark, f"{name}_refused")
    first_day = F.lit(f"{month}-01").cast("date")
    in_time = ((F.col(PICKUP) >= F.add_months(first_day, -1).cast("timestamp_ntz"))
               & (F.col(PICKUP) < F.add_months(first_day, 1).cast("timestamp_ntz")))
    read, bad = rows.agg(F.count(F.lit(1)), F.count_if(~in_time)).first()
    refused.append_missing(rows.where(~in_time).select(*TRIP_COLUMNS, F.lit(month).alias("source_month")))
    accepted = rows.where(in_time).select(*TRIP_COLUMNS)
    new = accepted.subtract(trips.read().where(in_time)) if trips.exists() else accepted.distinct()
    added = trips.append(new).count()
    return month, read, bad, added, read - bad - added, trips.read().count()


def monthly_trip_load(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Load the monthly trip files in order, each in a session of its own, and report what every load did."""
    name = name or unique_name("all_trips")
    months = read_table(spark, data_dir, "trips").select("source_month").distinct().orderBy("source_month").collect()
    report = []
    for month in [row.source_month for row in months]:
        session = spark.newSession()
        rows = read_table(session, data_dir, "trips").where(F.col("source_month") == month)
        report.append(load_trip_file(session, name, rows, month))
    return spark.createDataFrame(report, "source_month string, rows_read bigint, rows_refused bigint, rows_added bigint, "
                                         "rows_repeated bigint, table_rows bigint")


MONTHLY_TRIP_LOAD_SQL = f"""
with files as (
    select *, coalesce(date_trunc('month', {PICKUP}) in (cast(source_month || '-01' as date),
              cast(source_month || '-01' as date) - interval 1 month), false) as accepted from trips),
firsts as (
    select min(source_month) as source_month from files where accepted group by {', '.join(TRIP_COLUMNS)}),
added as (select source_month, count(*) as n from firsts group by source_month)
select source_month, count(*) as rows_read, count(*) filter (where not accepted) as rows_refused, coalesce(any_value(n), 0) as rows_added,
       count(*) filter (where accepted) - coalesce(any_value(n), 0) as rows_repeated,
       cast(sum(coalesce(any_value(n), 0)) over (order by source_month) as bigint) as table_rows
from files left join added using (source_month) group by source_month
"""


# --------------------------------------------------------------------------- driver roster

def merge_roster_repeats(spark: SparkSession, name: str) -> DataFrame:
    """Bring the saved roster ``name`` to one row per driver, with the latest start date of all the driver's rows.

    The row that stays has the last name pair in text order, both names taken from the same row.
    """
    roster = SavedTable(spark, name)
    names = F.max(F.struct("first_name", "last_name"))
    merged = roster.read().groupBy("taxi_driver_id").agg(F.max("start_date").alias("start_date"), names.alias("names"))
    return roster.replace(merged.select("taxi_driver_id", "start_date", "names.first_name", "names.last_name"))


def driver_roster_merge_repeats(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Load and save the driver roster, then open it in a later session and merge the rows of each driver."""
    name = name or unique_name("driver_roster")
    roster = SavedTable(spark, name)
    if not roster.exists():
        loaded = unique_name("taxi_drivers")
        load_roster(spark, data_dir, loaded, quarantine=f"{loaded}_refused")
        roster.replace(spark.table(loaded))
    merge_roster_repeats(spark.newSession(), name)
    return roster.read()


DRIVER_ROSTER_MERGE_REPEATS_SQL = """
with names as (
    select taxi_driver_id, first_name, last_name, row_number() over (
               partition by taxi_driver_id order by first_name desc nulls last, last_name desc nulls last) as place
    from drivers where taxi_driver_id is not null)
select taxi_driver_id, cast(max(start_date) as timestamp) as start_date, any_value(names.first_name), any_value(names.last_name)
from drivers join names using (taxi_driver_id) where place = 1 group by taxi_driver_id
"""
