"""Tests comparing the logistic regression jobs with an exact reference solver and with MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from tests.brute_force import datasets
from tests.brute_force.evaluation import GRID
from tests.brute_force.models import ExactLogistic
from tests.comparing import collect_rows
from trendspark.plans import models

ELASTIC_NET = {"penalty": "elasticnet", "alpha": 0.0012, "l1_ratio": 0.4}


def get_candidate_params(row):
    return {name: row[name] for name in ELASTIC_NET}


def pooled_rows(tables, split):
    return [
        row for row in datasets.feature_table(tables) if row["pooled_split"] == split
    ]


def assert_matches_exact_solution(row, train_rows, params):
    exact = ExactLogistic(train_rows, **params)
    assert row["n_train"] == len(train_rows)
    assert row["objective"] == pytest.approx(
        exact.objective([row["intercept"], *row["coefs"]]), abs=1e-12
    )
    assert row["objective"] == pytest.approx(exact.objective(), abs=1e-9)
    assert (
        row["n_selected"]
        == np.count_nonzero(row["coefs"])
        == np.count_nonzero(exact.weights[1:])
    )


def test_pooled_fits_converge_to_exact_minimum(spark, odd):
    fits_by_penalty = {
        row["penalty"]: row
        for row in collect_rows(models.fit_logistic(spark, odd.folder))
    }
    train_rows = pooled_rows(odd, "train")
    assert sorted(fits_by_penalty) == ["elasticnet", "l1", "l2"]
    for penalty, row in fits_by_penalty.items():
        assert_matches_exact_solution(
            row, train_rows, ELASTIC_NET | {"penalty": penalty}
        )

    means, scales = datasets.scaling(train_rows)
    standardized = map(
        Vectors.dense, (datasets.feature_matrix(train_rows) - means) / scales
    )
    examples = [
        (float(train_row["label"] > 0), features)
        for train_row, features in zip(train_rows, standardized)
    ]
    estimator = LogisticRegression(
        regParam=0.0012, elasticNetParam=0.4, standardization=False
    )
    convergence_params = {estimator.tol: 1e-12, estimator.maxIter: 1000}
    mllib_model = estimator.fit(
        spark.createDataFrame(examples, ["label", "features"]).coalesce(1),
        convergence_params,
    )
    np.testing.assert_allclose(
        fits_by_penalty["elasticnet"]["coefs"],
        mllib_model.coefficients.toArray(),
        atol=1e-3,
    )
