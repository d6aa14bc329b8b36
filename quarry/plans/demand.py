"""Taxi demand as a regular time series: one row per pickup zone and hour, quiet hours included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.taxi import PICKUP, TRIP_COLUMNS
from quarry.sources import read_table

HOUR = "interval 1 hour"
WEEK = "interval 7 days"


def hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct trips per zone and hour, over all hours of the files' months, beside the same hour a week before.

    Trips are reduced to counts first. Each count then stands in its own hour and in the one a week later, and the empty
    grid of zones and hours is added to them, so a single aggregation fills the gaps and lines up both weeks.
    """
    first, last = trips.agg(F.min("source_month"), F.max("source_month")).first()
    start = F.lit(f"{first}-01" if first else None).cast("timestamp_ntz")
    end = F.add_months(F.lit(f"{last}-01" if last else None).cast("date"), 1).cast("timestamp_ntz")

    hour = F.date_trunc("hour", F.col(PICKUP)).cast("timestamp_ntz")
    counts = (trips.select(*TRIP_COLUMNS).distinct().groupBy(F.col("PULocationID").alias("LocationID"), hour.alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n")).where((F.col("hour_start") >= start) & (F.col("hour_start") < end)))
    none = F.lit(0).cast("long")
    both = F.array(F.struct("hour_start", F.col("n").alias("trips"), none.alias("before")),
                   F.struct((F.col("hour_start") + F.expr(WEEK)).alias("hour_start"), none.alias("trips"), F.col("n").alias("before")))
    placed = counts.select("LocationID", F.explode(both).alias("c")).select("LocationID", "c.*").where(F.col("hour_start") < end)

    ids = zones.select("LocationID").union(trips.select("PULocationID")).distinct()
    hours = F.explode(F.sequence(start, end - F.expr(HOUR), F.expr(HOUR)))
    grid = ids.select("LocationID", hours.alias("hour_start"), none.alias("trips"), none.alias("before"))
    filled = grid.union(placed).groupBy("LocationID", "hour_start").agg(F.sum("trips").alias("trips"), F.sum("before").alias("before"))
    return filled.select("LocationID", "hour_start", "trips",
                         F.when(F.col("hour_start") >= start + F.expr(WEEK), F.col("before")).alias("trips_week_before"))


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips of every pickup zone over both monthly files, beside those of the same hour a week before."""
    return hourly_demand(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))


ZONE_HOURLY_DEMAND_SQL = f"""
with bounds as (select cast(min(source_month) || '-01' as timestamp) as first,
                       cast(max(source_month) || '-01' as timestamp) + interval 1 month as stop from trips),
hours as (select unnest(generate_series(first, stop - interval 1 hour, interval 1 hour)) as hour_start from bounds),
ids as (select LocationID from zones union select PULocationID from trips),
counts as (select PULocationID as id, date_trunc('hour', {PICKUP}) as hour, count(*) as n
           from (select distinct {', '.join(TRIP_COLUMNS)} from trips) group by id, hour)
select LocationID, hour_start, coalesce(c.n, 0) as trips,
       case when hour_start >= first + interval 168 hour then coalesce(b.n, 0) end as trips_week_before
from ids cross join hours cross join bounds
     left join counts c on c.id = LocationID and c.hour = hour_start
     left join counts b on b.id = LocationID and b.hour = hour_start - interval 168 hour
"""
