"""Airline on-time reports over the ``flights`` table and the ``carriers`` list.

``flights`` arrives as a CSV reader with type inference leaves it: time and delay columns that
hold 'NA' stay text. Every delay is read with ``lenient_double`` (white space ignored,
non-numbers become NULL) because ANSI casts raise on dirty text. Airport and carrier parameters
are compared exactly and reach the parquet scan as pushed filters. Origin 'QPQ' holds about a
tenth of the rows; all per-airport aggregates are partial aggregates, so it costs nothing extra.
"""

from __future__ import annotations

import os
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import date_from_parts, lenient_double, round_half_up
from quarry.operators.quantiles import boxplot_stats
from quarry.operators.sets import except_all
from quarry.sources import read_table

# Text columns of the flights table that carry numbers.
NUMERIC_TEXT_COLUMNS = ["DepTime", "ArrTime", "ActualElapsedTime", "AirTime", "ArrDelay",
                        "DepDelay", "TaxiIn", "TaxiOut"]

# Departure airports grouped into regions for labelling.
REGION_RULES = [("Coastal", ["QPQ", "WWB", "IZW"]), ("Lakes", ["SXJ", "PCT", "IRD"])]
# Airports relabelled afterwards, whatever their first label.
REGION_OVERRIDE = ("Plains", ["OYN", "DAN", "SAG"])


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def arr_delay() -> Column:
    """Arrival delay read as a number (non-numbers are NULL)."""
    return lenient_double("ArrDelay")


def with_day_date(flights: DataFrame) -> DataFrame:
    """Add DayDate, the calendar date of the Year, Month and DayofMonth columns."""
    return flights.withColumn("DayDate", date_from_parts("Year", "Month", "DayofMonth"))


# --------------------------------------------------------------------------- chart data

def origin_weekday_flight_counts(spark: SparkSession, data_dir: str,
                                 origins=("QPQ", "WWB", "IZW")) -> DataFrame:
    """Flights per day of week for a few departure airports (chart data)."""
    fl = _flights(spark, data_dir)
    return (fl.filter(F.col("Origin").isin(*origins)).groupBy("Origin", "DayOfWeek")
            .agg(F.count(F.lit(1)).alias("NumberOfFlights")).orderBy("DayOfWeek"))


ORIGIN_WEEKDAY_FLIGHT_COUNTS_SQL = """
select Origin, DayOfWeek, count(*) as NumberOfFlights from flights
where Origin in ('QPQ', 'WWB', 'IZW') group by 1, 2 order by DayOfWeek
"""


def carrier_day_flight_counts(spark: SparkSession, data_dir: str, carriers=("ZA", "Q9")) -> DataFrame:
    """Flights per day of month for a few carriers (chart data)."""
    fl = _flights(spark, data_dir)
    return (fl.filter(F.col("UniqueCarrier").isin(*carriers)).groupBy("UniqueCarrier", "DayofMonth")
            .count().orderBy("DayofMonth"))


CARRIER_DAY_FLIGHT_COUNTS_SQL = """
select UniqueCarrier, DayofMonth, count(*) as count from flights
where UniqueCarrier in ('ZA', 'Q9') group by 1, 2 order by DayofMonth
"""


def weekday_delay_boxplot(spark: SparkSession, data_dir: str, lo: int = -20, hi: int = 20) -> DataFrame:
    """Box-plot statistics of arrival delays (truncated to whole minutes, kept within
    [lo, hi]) per day of week, computed in Spark instead of collecting rows to plot."""
    fl = _flights(spark, data_dir)
    x = arr_delay()
    delays = (fl.select("DayOfWeek", x.alias("_x"))
              .filter((F.col("_x") > lo - 1) & (F.col("_x") < hi + 1))
              .select("DayOfWeek", F.col("_x").try_cast("int").alias("delay")))
    return boxplot_stats(delays, "DayOfWeek", "delay")


WEEKDAY_DELAY_BOXPLOT_SQL = """
with d as (select DayOfWeek, cast(trunc(try_cast(trim(ArrDelay) as double)) as integer) as delay
           from flights where try_cast(trim(ArrDelay) as double) is not null),
f as (select * from d where delay between -20 and 20),
q as (select DayOfWeek, count(*) as n, quantile_cont(delay, 0.25) as q1,
             quantile_cont(delay, 0.5) as median, quantile_cont(delay, 0.75) as q3
      from f group by 1),
w as (select f.DayOfWeek, min(delay) filter (where delay >= q1 - 1.5 * (q3 - q1)) as whisker_low,
             max(delay) filter (where delay <= q3 + 1.5 * (q3 - q1)) as whisker_high
      from f join q using (DayOfWeek) group by 1)
select q.DayOfWeek, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (select count(*) from f where f.DayOfWeek = q.DayOfWeek
          and (f.delay < w.whisker_low or f.delay > w.whisker_high)) as outliers
from q join w using (DayOfWeek)
"""


# --------------------------------------------------------------------------- profiling

def flight_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column in one scan: NULLs, plus text that should be a number and is not."""
    fl = _flights(spark, data_dir)
    aggs = []
    for c in fl.columns:
        missing = lenient_double(c).isNull() if c in NUMERIC_TEXT_COLUMNS else F.col(c).isNull()
        aggs.append(F.count_if(missing).alias(c))
    wide = fl.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = wide.unpivot(["_rows"], fl.columns, "column_name", "missing")
    return long.select("column_name", F.col("missing").cast("long"), F.col("_rows").cast("long").alias("rows"))


def _null_profile_sql() -> str:
    cols = ["Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
            "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
            "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
            "CancellationCode", "Diverted"]
    parts = []
    for c in cols:
        cond = (f"try_cast(trim({c}) as double) is null" if c in NUMERIC_TEXT_COLUMNS else f"{c} is null")
        parts.append(f"select '{c}' as column_name, count(*) filter (where {cond}) as missing, "
                     f"count(*) as rows from flights")
    return "\nunion all\n".join(parts)


FLIGHT_NULL_PROFILE_SQL = _null_profile_sql()


# --------------------------------------------------------------------------- delay means

def _mean_delay_by(fl: DataFrame, key: str, out: str = "avg_arr_delay") -> DataFrame:
    return fl.groupBy(key).agg(F.avg(arr_delay()).alias(out))


def monthly_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per calendar month."""
    return _mean_delay_by(_flights(spark, data_dir), "Month")


MONTHLY_ARRIVAL_DELAY_SQL = """
select Month, avg(try_cast(trim(ArrDelay) as double)) as avg_arr_delay from flights group by 1
"""


def yearly_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per year."""
    return _mean_delay_by(_flights(spark, data_dir), "Year")


YEARLY_ARRIVAL_DELAY_SQL = """
select Year, avg(try_cast(trim(ArrDelay) as double)) as avg_arr_delay from flights group by 1
"""


def origin_weekday_delay(spark: SparkSession, data_dir: str, origin: str = "QPQ") -> DataFrame:
    """Mean arrival delay per day of week for one airport, rounded, worst day first."""
    fl = _flights(spark, data_dir).filter(F.col("Origin") == origin)
    return (fl.groupBy("DayOfWeek").agg(round_half_up(F.avg(arr_delay()), 2).alias("AvgArrDelay"))
            .orderBy(F.col("AvgArrDelay").desc()))


ORIGIN_WEEKDAY_DELAY_SQL = """
select DayOfWeek, cast(round(cast(avg(try_cast(trim(ArrDelay) as double)) as decimal(38,12)), 2) as double)
       as AvgArrDelay
from flights where Origin = 'QPQ' group by 1 order by AvgArrDelay desc
"""


def route_weekday_delay(spark: SparkSession, data_dir: str, origin: str = "QPQ", dest: str = "WWB") -> DataFrame:
    """Mean arrival delay per day of week on one route."""
    fl = _flights(spark, data_dir).filter((F.col("Origin") == origin) & (F.col("Dest") == dest))
    return _mean_delay_by(fl, "DayOfWeek")


ROUTE_WEEKDAY_DELAY_SQL = """
select DayOfWeek, avg(try_cast(trim(ArrDelay) as double)) as avg_arr_delay from flights
where Origin = 'QPQ' and Dest = 'WWB' group by 1
"""


def other_origins_early_week_delay(spark: SparkSession, data_dir: str, origin: str = "QPQ") -> DataFrame:
    """Mean arrival delay on Mondays and Tuesdays for every airport but one."""
    fl = _flights(spark, data_dir)
    fl = fl.filter(F.col("Origin") != origin).filter(F.col("DayOfWeek") < 3)
    return _mean_delay_by(fl, "DayOfWeek")


OTHER_ORIGINS_EARLY_WEEK_DELAY_SQL = """
select DayOfWeek, avg(try_cast(trim(ArrDelay) as double)) as avg_arr_delay from flights
where Origin != 'QPQ' and DayOfWeek < 3 group by 1
"""


def origin_delay_spread(spark: SparkSession, data_dir: str, origin: str = "QPQ") -> DataFrame:
    """Smallest and largest arrival delay and their difference per day of week for one airport."""
    fl = _flights(spark, data_dir).filter(F.col("Origin") == origin)
    d = arr_delay()
    return (fl.groupBy("DayOfWeek").agg(F.min(d).alias("MinDelay"), F.max(d).alias("MaxDelay"))
            .withColumn("Spread", F.col("MaxDelay") - F.col("MinDelay")))


ORIGIN_DELAY_SPREAD_SQL = """
select DayOfWeek, min(try_cast(trim(ArrDelay) as double)) as MinDelay,
       max(try_cast(trim(ArrDelay) as double)) as MaxDelay,
       max(try_cast(trim(ArrDelay) as double)) - min(try_cast(trim(ArrDelay) as double)) as Spread
from flights where Origin = 'QPQ' group by 1
"""


def weekday_name_delay(spark: SparkSession, data_dir: str, origin: str = "QPQ") -> DataFrame:
    """Mean arrival delay per weekday name for one airport, dates built from their parts."""
    fl = with_day_date(_flights(spark, data_dir).filter(F.col("Origin") == origin))
    return (fl.groupBy(F.date_format("DayDate", "E").alias("WeekDay"), F.col("DayOfWeek"))
            .agg(round_half_up(F.avg(arr_delay()), 1).alias("AvgArrDelay")).orderBy("DayOfWeek"))


WEEKDAY_NAME_DELAY_SQL = """
select strftime(make_date(Year, Month, DayofMonth), '%a') as WeekDay, DayOfWeek,
       cast(round(cast(avg(try_cast(trim(ArrDelay) as double)) as decimal(38,12)), 1) as double) as AvgArrDelay
from flights where Origin = 'QPQ' group by 1, 2 order by DayOfWeek
"""


def miles_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance over elapsed minutes; NULL (never an error) for missing, non-numeric or zero times."""
    fl = _flights(spark, data_dir)
    return fl.select("Origin", "Dest", "Distance", "ActualElapsedTime",
                     F.try_divide(F.col("Distance").cast("double"), lenient_double("ActualElapsedTime"))
                     .alias("MilesPerMinute"))


MILES_PER_MINUTE_SQL = """
select Origin, Dest, Distance, ActualElapsedTime,
       case when try_cast(trim(ActualElapsedTime) as double) = 0 then null
            else Distance / try_cast(trim(ActualElapsedTime) as double) end as MilesPerMinute
from flights
"""


# --------------------------------------------------------------------------- first 31 days

def first_days(fl: DataFrame, days: int = 31) -> DataFrame:
    """Rows whose DayDate lies in the first ``days`` days of the whole table.

    The start date is a scalar subquery over the unfiltered table, so no value makes a round
    trip through the driver and no cross join is needed.
    """
    start = fl.select(F.min("DayDate")).scalar()
    return fl.filter(F.col("DayDate").between(start, F.date_add(start, days - 1)))


def _daily_mean(fl: DataFrame, keys: list[str]) -> DataFrame:
    return fl.groupBy(*keys).agg(F.avg(arr_delay()).alias("avg_arr_delay"))


def first_days_daily_delay(spark: SparkSession, data_dir: str, origin: str = "QPQ") -> DataFrame:
    """Daily mean arrival delay for one airport over the first 31 days of the whole table."""
    fl = with_day_date(_flights(spark, data_dir))
    kept = first_days(fl).filter(F.col("Origin") == origin)
    return _daily_mean(kept, ["DayDate"]).orderBy("DayDate")


_WINDOW_CTE = """
with f as (select *, try_cast(Year || '-' || lpad(cast(Month as varchar), 2, '0') || '-'
                               || lpad(cast(DayofMonth as varchar), 2, '0') as date) as DayDate from flights),
     b as (select min(DayDate) as s from f)
"""

FIRST_DAYS_DAILY_DELAY_SQL = _WINDOW_CTE + """
select DayDate, avg(try_cast(trim(ArrDelay) as double)) as avg_arr_delay
from f, b where Origin = 'QPQ' and DayDate between b.s and b.s + interval 30 day
group by 1 order by 1
"""


def listed_origins_daily_delay(spark: SparkSession, data_dir: str, origins=("QPQ", "WWB", "IZW")) -> DataFrame:
    """Daily mean arrival delay over the first 31 days for each listed airport."""
    fl = with_day_date(_flights(spark, data_dir))
    kept = first_days(fl).filter(F.col("Origin").isin(*origins))
    return _daily_mean(kept, ["Origin", "DayDate"]).orderBy("DayDate", "Origin")


LISTED_ORIGINS_DAILY_DELAY_SQL = _WINDOW_CTE + """
select Origin, DayDate, avg(try_cast(trim(ArrDelay) as double)) as avg_arr_delay
from f, b where Origin in ('QPQ', 'WWB', 'IZW') and DayDate between b.s and b.s + interval 30 day
group by 1, 2 order by DayDate, Origin
"""


def dynamic_origins_daily_delay(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """As ``listed_origins_daily_delay`` for the first ``n`` airport codes found in the data.

    The codes are picked by a distributed top-n (at most ``n`` rows, so broadcasting them is
    safe) and applied with a semi join instead of being collected into a literal list.
    """
    fl = with_day_date(_flights(spark, data_dir))
    picked = (fl.select("Origin").filter(F.col("Origin").isNotNull()).distinct()
              .orderBy("Origin").limit(n))
    kept = first_days(fl).join(F.broadcast(picked), "Origin", "left_semi")
    return _daily_mean(kept, ["Origin", "DayDate"]).orderBy("DayDate", "Origin")


DYNAMIC_ORIGINS_DAILY_DELAY_SQL = _WINDOW_CTE + """
, p as (select distinct Origin from flights where Origin is not null order by Origin limit 5)
select Origin, DayDate, avg(try_cast(trim(ArrDelay) as double)) as avg_arr_delay
from f, b where Origin in (select Origin from p) and DayDate between b.s and b.s + interval 30 day
group by 1, 2
"""


# --------------------------------------------------------------------------- labels and classes

def region_label() -> Column:
    """First matching region rule wins, then the override relabels its airports."""
    origin = F.col("Origin")
    label = None
    for name, codes in REGION_RULES:
        label = F.when(origin.isin(*codes), name) if label is None else label.when(origin.isin(*codes), name)
    label = label.otherwise("Other")
    name, codes = REGION_OVERRIDE
    return F.when(origin.isin(*codes), name).otherwise(label)


def origin_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per region label of their departure airport."""
    fl = _flights(spark, data_dir)
    return fl.groupBy(region_label().alias("region")).agg(F.count(F.lit(1)).alias("flights"))


_REGION_CASE = """
case when Origin in ('OYN', 'DAN', 'SAG') then 'Plains'
     when Origin in ('QPQ', 'WWB', 'IZW') then 'Coastal'
     when Origin in ('SXJ', 'PCT', 'IRD') then 'Lakes' else 'Other' end
"""

ORIGIN_REGION_COUNTS_SQL = f"select {_REGION_CASE} as region, count(*) as flights from flights group by 1"


def labelled_route_counts(spark: SparkSession, data_dir: str, region: str = "Coastal") -> DataFrame:
    """Flights per route among flights labelled with one region."""
    fl = _flights(spark, data_dir)
    return (fl.filter(region_label() == region).groupBy("Origin", "Dest")
            .agg(F.count(F.lit(1)).alias("flights")))


LABELLED_ROUTE_COUNTS_SQL = f"""
select Origin, Dest, count(*) as flights from flights where {_REGION_CASE} = 'Coastal' group by 1, 2
"""


def size_class(count: Column, small: int, large: int) -> Column:
    """Small below ``small`` flights, Large from ``large`` on, Medium between; NULL stays NULL."""
    return F.when(count < small, "Small").when(count >= large, "Large").when(count.isNotNull(), "Medium")


def route_size_class_delay(spark: SparkSession, data_dir: str, small: int = 400, large: int = 1000) -> DataFrame:
    """Routes classed by flight count, then the unweighted mean of the route mean delays per
    class. Both steps are native aggregations; the class is a JVM ``CASE``, not a Python UDF."""
    fl = _flights(spark, data_dir)
    routes = fl.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("count"),
                                              F.avg(arr_delay()).alias("AvgDelay"))
    classed = routes.withColumn("Size", size_class(F.col("count"), small, large))
    return classed.groupBy("Size").agg(F.count(F.lit(1)).alias("routes"), F.avg("AvgDelay").alias("avg_delay"))


ROUTE_SIZE_CLASS_DELAY_SQL = """
with r as (select Origin, Dest, count(*) as c, avg(try_cast(trim(ArrDelay) as double)) as d
           from flights group by 1, 2)
select case when c < 400 then 'Small' when c >= 1000 then 'Large' else 'Medium' end as Size,
       count(*) as routes, avg(d) as avg_delay
from r group by 1
"""


# --------------------------------------------------------------------------- set operations

def flight_parts_union_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices A (months 1-6) and B (months 4-12) stacked by position with every copy, then B
    removed as a bag; the result equals A copy for copy. The bag difference counts copies with
    partial aggregation and regenerates a much-repeated row in chunks spread over many tasks."""
    fl = _flights(spark, data_dir)
    a = fl.filter(F.col("Month").between(1, 6))
    b = fl.filter(F.col("Month").between(4, 12))
    return except_all(a.union(b), b)


FLIGHT_PARTS_UNION_EXCEPT_SQL = "select * from flights where Month between 1 and 6"


# --------------------------------------------------------------------------- carrier joins

def carrier_flight_counts(fl: DataFrame, key: str = "Shortname") -> DataFrame:
    """Flights per carrier code, the code named ``key``."""
    return fl.groupBy(F.col("UniqueCarrier").alias(key)).agg(F.count(F.lit(1)).alias("flights"))


def carrier_flights_inner_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed carriers with their flight counts, joined on an expression (both keys kept)."""
    carriers = read_table(spark, data_dir, "carriers")
    counts = carrier_flight_counts(_flights(spark, data_dir), "UniqueCarrier")
    joined = carriers.join(counts, carriers["Shortname"] == counts["UniqueCarrier"])
    return joined.select("Shortname", "Fullname", "City", "State", "UniqueCarrier", "flights")


CARRIER_FLIGHTS_INNER_ON_SQL = """
select c.Shortname, c.Fullname, c.City, c.State, f.UniqueCarrier, f.flights
from carriers c join (select UniqueCarrier, count(*) as flights from flights group by 1) f
  on c.Shortname = f.UniqueCarrier
"""


def _carrier_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    carriers = read_table(spark, data_dir, "carriers")
    counts = carrier_flight_counts(_flights(spark, data_dir))
    return (carriers.join(counts, ["Shortname"], how)
            .select("Shortname", "Fullname", "City", "State", "flights"))


def carrier_flights_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed carriers with their flight counts, joined on the shared code column."""
    return _carrier_join(spark, data_dir, "inner")


def carrier_flights_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight counts of every flying carrier, with details where the carrier is listed."""
    return _carrier_join(spark, data_dir, "right")


def carrier_flights_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed and every flying carrier side by side, gaps where a side is missing."""
    return _carrier_join(spark, data_dir, "full")


_COUNTS = "(select UniqueCarrier as Shortname, count(*) as flights from flights group by 1)"
CARRIER_FLIGHTS_USING_SQL = f"select Shortname, Fullname, City, State, flights from carriers join {_COUNTS} f using (Shortname)"
CARRIER_FLIGHTS_RIGHT_SQL = f"""
select f.Shortname, c.Fullname, c.City, c.State, f.flights from carriers c right join {_COUNTS} f
  on c.Shortname = f.Shortname
"""
CARRIER_FLIGHTS_FULL_SQL = f"""
select coalesce(c.Shortname, f.Shortname) as Shortname, c.Fullname, c.City, c.State, f.flights
from carriers c full join {_COUNTS} f on c.Shortname = f.Shortname
"""


def carrier_frame_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier code and name relabelled by position through the pandas API on Spark, and
    returned as a Spark table without the pandas index. The index is the cheap distributed kind
    (no extra pass to number rows), since it is dropped at the end."""
    os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")  # the pandas API on Spark expects it set
    import pyspark.pandas as ps

    with ps.option_context("compute.default_index_type", "distributed"):
        psdf = read_table(spark, data_dir, "carriers").select("Shortname", "Fullname").pandas_api()
        psdf.columns = ["code", "name"]
        return psdf.to_spark()


CARRIER_FRAME_RELABEL_SQL = "select Shortname as code, Fullname as name from carriers"
