"""Regression building blocks on MLlib: ordered hold-out split, feature vectors, correlations,
elastic-net fits, scoring and a queryable run log."""

from __future__ import annotations

import uuid

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def value_at_position(df: DataFrame, col: str, position: int, buckets: int = 1024) -> int | None:
    """The value at a 1-based ``position`` of a whole-number column in ascending order, None below 1.

    Rows are counted per value range, then again inside the one range that holds the position, until it is
    a single value: each pass is one aggregation to ``buckets`` rows.
    """
    if position < 1:
        return None
    low, high = df.agg(F.min(col), F.max(col)).first()
    while low < high:
        width = -(-(high - low + 1) // buckets)
        bucket = F.floor((F.col(col) - F.lit(low)) / F.lit(width)).cast("long")
        for row in df.filter(F.col(col).between(low, high)).groupBy(bucket.alias("b")).count().orderBy("b").collect():
            if position <= row["count"]:
                low, high = low + row.b * width, min(high, low + (row.b + 1) * width - 1)
                break
            position -= row["count"]
    return low


def positional_split(df: DataFrame, order_col: str, test_fraction: float, out_col: str = "split") -> DataFrame:
    """Label the first floor(n * test_fraction) rows in ``order_col`` order 'test' and the rest
    'train' (by position, not at random).

    ``order_col`` is a unique whole-number key, so the split is a comparison with the key at the cutoff
    position and no row is moved. NULL keys are 'train'.
    """
    cutoff = value_at_position(df, order_col, int(df.count() * test_fraction))
    return df.withColumn(out_col, F.when(F.col(order_col) <= F.lit(cutoff), "test").otherwise("train"))


def assemble(df: DataFrame, feature_cols: list[str], out_col: str = "features") -> DataFrame:
    """Pack numeric columns, in order, into one MLlib vector column."""
    return VectorAssembler(inputCols=feature_cols, outputCol=out_col).transform(df)


def as_array(col: str):
    """A vector column as a plain array of doubles (portable to any reader)."""
    return vector_to_array(F.col(col)).alias(col)


def feature_correlations(df: DataFrame, feature_cols: list[str], label_col: str) -> DataFrame:
    """Pearson correlation of every feature with the label, all in one aggregation.

    NULL when either column has zero variance (the plain ratio would divide by zero).
    """
    label = F.col(label_col).cast("double")
    aggs = []
    for c in feature_cols:
        x = F.col(c).cast("double")
        ratio = F.try_divide(F.covar_samp(x, label), F.stddev_samp(x) * F.stddev_samp(label))
        guarded = F.when((F.stddev_samp(x) > 0) & (F.stddev_samp(label) > 0), ratio)
        aggs.append(guarded.alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], feature_cols, "feature", "corr")


def fit_elastic_net(train: DataFrame, label_col: str, reg_param: float, elastic_net_param: float,
                    max_iter: int = 1000, tol: float = 1e-12, features_col: str = "features") -> LinearRegressionModel:
    """Elastic-net least squares on standardised features and label (MLlib's objective)."""
    lr = LinearRegression(featuresCol=features_col, labelCol=label_col, maxIter=max_iter, tol=tol,
                          regParam=reg_param, elasticNetParam=elastic_net_param, standardization=True)
    return lr.fit(train)


def fit_settings(train: DataFrame, label_col: str, settings: list[tuple[int, float, float]],
                 tol: float = 1e-6, features_col: str = "features") -> list[LinearRegressionModel]:
    """One elastic-net model per (max_iter, reg_param, elastic_net_param) setting, fitted with a
    single ``fit(train, paramMaps)`` call over the (cached) training rows."""
    lr = LinearRegression(featuresCol=features_col, labelCol=label_col, tol=tol, standardization=True)
    maps = [{lr.maxIter: m, lr.regParam: r, lr.elasticNetParam: a} for m, r, a in settings]
    return lr.fit(train, maps)


def coefficient_table(spark: SparkSession, model: LinearRegressionModel, feature_cols: list[str]) -> DataFrame:
    """One row per term: 'intercept' and each feature with its coefficient."""
    rows = [("intercept", float(model.intercept))]
    rows += [(c, float(v)) for c, v in zip(feature_cols, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, value double")


def corr_squared(scored: DataFrame, pred_col: str = "prediction", label_col: str = "target") -> DataFrame:
    """Square of the Pearson correlation of prediction and label (not 1 - SSE/SST)."""
    p, y = F.col(pred_col), F.col(label_col)
    r = F.when((F.stddev_samp(p) > 0) & (F.stddev_samp(y) > 0),
               F.try_divide(F.covar_samp(p, y), F.stddev_samp(p) * F.stddev_samp(y)))
    return scored.agg((r * r).alias("corr_squared"))


def append_run_log(spark: SparkSession, table: str, step: int, params: dict[str, float],
                   metrics: dict[str, float]) -> str:
    """Append one run (its parameters and metrics, tagged with a fresh run id and the step) to a
    run log table, creating the table on first use. Returns the run id."""
    run_id = uuid.uuid4().hex
    rows = [(run_id, step, "param", k, float(v)) for k, v in params.items()]
    rows += [(run_id, step, "metric", k, float(v)) for k, v in metrics.items()]
    df = spark.createDataFrame(rows, "run_id string, step int, kind string, name string, value double")
    df.write.format("parquet").mode("append").saveAsTable(table)
    return run_id
