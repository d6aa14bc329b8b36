"""Housing regression: split and correlations against DuckDB, the fit against a direct
NumPy solution of the same elastic-net objective."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import housing
from tests.oracle import assert_same, duck_rows


def test_split_matches_duckdb(spark, data_dir):
    assert_same(housing.housing_holdout_split(spark, data_dir), data_dir, housing.HOUSING_HOLDOUT_SPLIT_SQL)


def test_correlations_match_duckdb(spark, data_dir):
    assert_same(housing.housing_feature_correlation(spark, data_dir), data_dir,
                housing.HOUSING_FEATURE_CORRELATION_SQL, digits=7)


def test_vectors_keep_feature_order(spark, sf01):
    got = {r[0]: (list(r[1]), r[2]) for r in housing.housing_feature_vectors(spark, sf01).collect()}
    want = {r[0]: (list(r[1]), r[2]) for r in duck_rows(sf01, housing.HOUSING_FEATURE_VECTORS_SQL)}
    assert got == want


def elastic_net(x: np.ndarray, y: np.ndarray, lam: float, alpha: float, iters: int = 20000):
    """Coordinate descent on standardised features and label (population deviations)."""
    mx, sx = x.mean(0), x.std(0)
    my, sy = y.mean(), y.std()
    xs, ys = (x - mx) / sx, (y - my) / sy
    n, p = xs.shape
    b = np.zeros(p)
    lam_s = lam / sy
    r = ys - xs @ b
    for _ in range(iters):
        old = b.copy()
        for j in range(p):
            rho = xs[:, j] @ (r + xs[:, j] * b[j]) / n
            new = np.sign(rho) * max(abs(rho) - lam_s * alpha, 0.0) / (1.0 + lam_s * (1 - alpha))
            r += xs[:, j] * (b[j] - new)
            b[j] = new
        if np.max(np.abs(b - old)) < 1e-13:
            break
    coef = b * sy / sx
    return my - coef @ mx, coef


def test_fit_solves_the_objective(spark, sf01):
    rows = duck_rows(sf01, "select " + ", ".join(housing.FEATURES) + ", target from housing order by house_id")
    data = np.array(rows, dtype=float)
    train = data[int(len(data) * 0.2):]
    intercept, coef = elastic_net(train[:, :-1], train[:, -1], 0.1, 0.5)
    got = {r["term"]: r["value"] for r in housing.housing_linear_fit(spark, sf01).collect()}
    assert got["intercept"] == pytest.approx(intercept, rel=1e-4, abs=1e-4)
    for name, c in zip(housing.FEATURES, coef):
        assert got[name] == pytest.approx(c, rel=1e-3, abs=1e-4)
    preds = housing.housing_predictions(spark, sf01).collect()
    test = data[: int(len(data) * 0.2)]
    assert len(preds) == len(test)
    want = sorted(intercept + test[:, :-1] @ coef)
    assert sorted(r["prediction"] for r in preds) == pytest.approx(want, rel=1e-4, abs=1e-3)


def test_sweep_and_run_log(spark, sf01):
    from quarry.session import unique_name
    log = unique_name("runs")
    sweep = housing.housing_regression_sweep(spark, sf01, log).collect()
    assert [(r["step"], r["max_iter"], r["reg_param"]) for r in sweep] == [(1, 10, 0.1), (2, 20, 0.2), (3, 30, 0.3)]
    assert all(0 <= r["corr_squared"] <= 1 for r in sweep)
    logged = spark.table(log).collect()
    assert len(logged) == 12 and len({r["run_id"] for r in logged}) == 3
    metrics = {r["step"]: r["value"] for r in logged if r["kind"] == "metric"}
    assert metrics == {r["step"]: r["corr_squared"] for r in sweep}


def test_constant_columns_give_null_correlation(spark):
    from quarry.operators.regression import feature_correlations
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (1.0, 6.0, 2.0), (1.0, 7.0, 4.0)], "a double, b double, target double")
    got = {r["feature"]: r["corr"] for r in feature_correlations(df, ["a", "b"], "target").collect()}
    assert got["a"] is None and -1 <= got["b"] <= 1


def test_split_of_empty_input(spark):
    from quarry.operators.regression import positional_split
    empty = spark.createDataFrame([], "house_id bigint")
    assert positional_split(empty, "house_id", 0.2).count() == 0


def test_sweep_scores_near_converged_fits(spark, sf01):
    rows = duck_rows(sf01, "select " + ", ".join(housing.FEATURES) + ", target from housing order by house_id")
    data = np.array(rows, dtype=float)
    cut = int(len(data) * 0.2)
    test, train = data[:cut], data[cut:]
    sweep = {r["step"]: r["corr_squared"] for r in housing.housing_regression_sweep(spark, sf01).collect()}
    for step in (1, 2, 3):
        intercept, coef = elastic_net(train[:, :-1], train[:, -1], 0.1 * step, 0.5)
        pred = intercept + test[:, :-1] @ coef
        want = np.corrcoef(pred, test[:, -1])[0, 1] ** 2
        assert sweep[step] == pytest.approx(want, abs=0.02)


def test_jobs_release_their_cache(spark, sf01):
    spark.catalog.clearCache()
    housing.housing_linear_fit(spark, sf01)
    housing.housing_predictions(spark, sf01).collect()
    housing.housing_regression_sweep(spark, sf01)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
