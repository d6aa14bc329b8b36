"""Housing value regression over ``housing``: ordered hold-out split, feature vectors,
correlations, an elastic-net fit, its predictions, a three-setting sweep and a run log.

Inputs are persisted once per sweep and released afterwards, since every fit passes over the
training rows many times.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.regression import (append_run_log, as_array, assemble, coefficient_table, corr_squared,
                                         feature_correlations, fit_elastic_net, fit_settings, positional_split)
from quarry.session import unique_name
from quarry.sources import read_table

# Housing features in the order they are packed into the feature vector.
FEATURES = ["crime_rate", "residential_share", "industrial_share", "near_river", "air_quality", "rooms",
            "building_age", "job_distance", "highway_access", "tax_rate", "pupil_ratio", "low_income_share"]
LABEL = "target"
TEST_FRACTION = 0.2


def _housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing")


def housing_holdout_split(spark: SparkSession, data_dir: str, f: float = TEST_FRACTION) -> DataFrame:
    """Label the first fifth of the rows by house id as test and the rest as train."""
    return positional_split(_housing(spark, data_dir), "house_id", f).select("house_id", "split")


HOUSING_HOLDOUT_SPLIT_SQL = """
select house_id, case when row_number() over (order by house_id) <= floor((select count(*) from housing) * 0.2)
                      then 'test' else 'train' end as split
from housing
"""


def housing_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features of each house packed in order into one array, beside the label."""
    vec = assemble(_housing(spark, data_dir), FEATURES)
    return vec.select("house_id", as_array("features"), LABEL)


HOUSING_FEATURE_VECTORS_SQL = f"""
select house_id, [{', '.join(FEATURES)}]::double[] as features, target from housing
"""


def housing_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label."""
    return feature_correlations(_housing(spark, data_dir), FEATURES, LABEL)


HOUSING_FEATURE_CORRELATION_SQL = "\nunion all\n".join(
    f"select '{c}' as feature, corr({c}, target) as corr from housing" for c in FEATURES)


def split_vectors(spark: SparkSession, data_dir: str,
                  f: float = TEST_FRACTION) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows with their feature vectors and split label, persisted for the repeated passes of
    a fit, and the training and test rows drawn from them. Callers release the first one."""
    labelled = positional_split(assemble(_housing(spark, data_dir), FEATURES), "house_id", f)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    train = labelled.filter(F.col("split") == "train")
    test = labelled.filter(F.col("split") == "test")
    return labelled, train, test


def housing_linear_fit(spark: SparkSession, data_dir: str, reg_param: float = 0.1,
                       elastic_net_param: float = 0.5) -> DataFrame:
    """Intercept and coefficients of the converged elastic-net fit on the training rows."""
    labelled, train, _ = split_vectors(spark, data_dir)
    model = fit_elastic_net(train, LABEL, reg_param, elastic_net_param)
    labelled.unpersist()
    return coefficient_table(spark, model, FEATURES)


def housing_predictions(spark: SparkSession, data_dir: str, reg_param: float = 0.1,
                        elastic_net_param: float = 0.5) -> DataFrame:
    """Predictions of the elastic-net fit for the held-out rows."""
    labelled, train, test = split_vectors(spark, data_dir)
    model = fit_elastic_net(train, LABEL, reg_param, elastic_net_param)
    labelled.unpersist()  # scoring reads the test rows once; no need to keep the split cached
    return model.transform(test).select("house_id", LABEL, "prediction")


def run_sweep(spark: SparkSession, data_dir: str, log_table: str, steps: int = 3) -> DataFrame:
    """Paired settings (not a grid): max_iter 10 i, reg_param 0.1 i, mix 0.5 for i = 1..steps.
    Each fit is scored on the test rows by squared correlation and logged to ``log_table``."""
    labelled, train, test = split_vectors(spark, data_dir)
    settings = [(10 * i, round(0.1 * i, 12), 0.5) for i in range(1, steps + 1)]
    models = fit_settings(train, LABEL, settings)
    results = []
    for i, ((max_iter, reg, mix), model) in enumerate(zip(settings, models), start=1):
        score = corr_squared(model.transform(test)).first()["corr_squared"]
        append_run_log(spark, log_table, i, {"maxIter": max_iter, "regParam": reg, "elasticNetParam": mix},
                       {"rsquared": score})
        results.append((i, max_iter, reg, mix, score))
    labelled.unpersist()
    return spark.createDataFrame(
        results, "step int, max_iter int, reg_param double, elastic_net_param double, corr_squared double")


def housing_regression_sweep(spark: SparkSession, data_dir: str, log_table: str | None = None) -> DataFrame:
    """Three paired settings fitted, scored on the test rows and written to a run log."""
    return run_sweep(spark, data_dir, log_table or unique_name("housing_runs"))


def housing_run_log(spark: SparkSession, data_dir: str, log_table: str | None = None) -> DataFrame:
    """Run the sweep into a run log table and read the log back as a table."""
    log_table = log_table or unique_name("housing_runs")
    run_sweep(spark, data_dir, log_table)
    return spark.table(log_table)
