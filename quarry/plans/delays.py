"""A saved model of arrival delay: fitted on earlier flights, loaded by any later session to score new ones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import lenient_double
from quarry.plans.flights import with_day_date
from quarry.session import unique_name
from quarry.sources import read_table

KNOWN_AT_TAKE_OFF = ["DepDelay", "TaxiOut", "Distance"]
LABEL = "ArrDelay"


def timed_flights(flights: DataFrame) -> DataFrame:
    """Each different flight once, its delays and taxi time as numbers; flights that lack one, or a real date, are left out."""
    rows = with_day_date(flights.distinct())
    numbers = [lenient_double(c).alias(c) for c in ("ArrDelay", "DepDelay", "TaxiOut")]
    return rows.select("UniqueCarrier", "DayDate", *numbers, F.col("Distance").cast("double").alias("Distance")).dropna(
        subset=["DayDate", LABEL, *KNOWN_AT_TAKE_OFF])


def fit_delay_model(flights: DataFrame) -> PipelineModel:
    """Least squares of the arrival delay, solved in one pass over the flights.

    Scored rows get ``prediction`` and ``usual_delay``, the mean delay of the flights learned from.
    """
    stages = [VectorAssembler(inputCols=KNOWN_AT_TAKE_OFF, outputCol="features"), LinearRegression(labelCol=LABEL, solver="normal")]
    usual = flights.agg(F.avg(LABEL)).first()[0]
    if usual is None:
        raise ValueError("there are no flights to learn from")
    fitted = Pipeline(stages=stages).fit(flights)
    return PipelineModel([*fitted.stages, SQLTransformer(statement=f"SELECT *, {usual!r}D AS usual_delay FROM __THIS__")])


def prediction_errors(scored: DataFrame) -> DataFrame:
    """Per carrier, the root mean squared error of the predictions and of always predicting the usual delay."""
    rmse = lambda guess: F.sqrt(F.avg((F.col(guess) - F.col(LABEL)) ** 2))
    return scored.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("flights"), rmse("prediction").alias("rmse"),
                                               rmse("usual_delay").alias("base_rmse"))


def flight_delay_model(spark: SparkSession, data_dir: str, cut: str = "2023-10-01", name: str | None = None) -> DataFrame:
    """Fit and save the model on flights before ``cut``, then load it in a later session and report its errors on the others."""
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name or unique_name('delay_model')}"
    earlier = F.col("DayDate") < F.lit(cut).cast("date")
    learned = timed_flights(read_table(spark, data_dir, "flights")).where(earlier).persist(StorageLevel.MEMORY_AND_DISK)  # read several times
    fit_delay_model(learned).write().save(path)
    learned.unpersist()
    later = spark.newSession()
    return prediction_errors(PipelineModel.read().session(later).load(path).transform(
        timed_flights(read_table(later, data_dir, "flights")).where(~earlier)))


#: The least-squares solution for three features by Cramer's rule on their covariances.
FLIGHT_DELAY_MODEL_SQL = r"""
with f as (select distinct * from flights),
n as (select UniqueCarrier, try_cast(Year || '-' || Month || '-' || DayofMonth as date) as day,
             try_cast(trim(ArrDelay) as double) as y, try_cast(trim(DepDelay) as double) as u,
             try_cast(trim(TaxiOut) as double) as v, cast(Distance as double) as w from f),
k as (select * from n where day is not null and y is not null and u is not null and v is not null and w is not null),
c as (select var_pop(u) as uu, var_pop(v) as vv, var_pop(w) as ww, covar_pop(u, v) as uv, covar_pop(u, w) as uw, covar_pop(v, w) as vw,
             covar_pop(u, y) as uy, covar_pop(v, y) as vy, covar_pop(w, y) as wy, avg(u) as mu, avg(v) as mv, avg(w) as mw, avg(y) as my
      from k where day < date '2023-10-01'),
d as (select *, uu * (vv * ww - vw * vw) - uv * (uv * ww - vw * uw) + uw * (uv * vw - vv * uw) as det from c),
b as (select my, mu, mv, mw, (uy * (vv * ww - vw * vw) - uv * (vy * ww - vw * wy) + uw * (vy * vw - vv * wy)) / det as bu,
             (uu * (vy * ww - wy * vw) - uy * (uv * ww - vw * uw) + uw * (uv * wy - vy * uw)) / det as bv,
             (uu * (vv * wy - vw * vy) - uv * (uv * wy - vy * uw) + uy * (uv * vw - vv * uw)) / det as bw from d)
select UniqueCarrier, count(*) as flights, sqrt(avg((my + bu * (u - mu) + bv * (v - mv) + bw * (w - mw) - y) ** 2)) as rmse,
       sqrt(avg((my - y) ** 2)) as base_rmse
from k, b where day >= date '2023-10-01' group by UniqueCarrier
"""
