"""Test classifiers against an exact solver, individual fits, held-out scores and saved models."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tallyframe.datasets import census
from tallyframe.errors import InputError
from tallyframe.models.importance import compute_column_importance
from tallyframe.operators.cleaning import ColumnRoles
from tallyframe.operators.splitting import stratified_folds
from tests.support import (
    settings,
)

ROLES = ColumnRoles("key", ["colour", "size"], ["score", "hours-a week"], "label")


class ReferenceLogisticRegression:
    """Reference model that replicates the preprocessing in pandas and fits by Newton's method."""

    def __init__(self, train_df, roles, c=1.0):
        self.categories = train_df[[*roles.categorical]]
        self.numbers = train_df[[*roles.numeric]]
        self.x = self.design(train_df)
        self.y = train_df[roles.label].to_numpy()
        self.weights = c * len(self.y) / (2 * np.bincount(self.y)[self.y])
        self.penalised = (self.x.columns != "intercept").astype(float)
        x = self.x.to_numpy()
        self.optimum = np.zeros(self.x.shape[1])
        for _ in range(15):
            p = 1 / (1 + np.exp(-x @ self.optimum))
            gradient = (
                x.T @ (self.weights * (p - self.y)) + self.penalised * self.optimum
            )
            hessian = (x.T * self.weights * p * (1 - p)) @ x + np.diag(self.penalised)
            self.optimum -= np.linalg.solve(hessian, gradient)

    def design(self, df):
        columns = {}
        for name, train_values in self.categories.dropna(axis=1, how="all").items():
            imputed = df[name].fillna(train_values.mode()[0])
            columns |= {
                f"{name}={level}": imputed == level
                for level in sorted(set(train_values.dropna()))
            }
        for name, train_values in self.numbers.dropna(axis=1, how="all").items():
            train_values, imputed = train_values.fillna(train_values.median()), df[
                name
            ].fillna(train_values.median())
            columns[name] = (imputed - train_values.mean()) / (
                train_values.std(ddof=0) or 1
            )
        return pd.DataFrame(columns | {"intercept": 1}).astype(float)

    def objective(self, coefficients):
        margin = self.x.to_numpy() @ coefficients
        loss = self.weights @ (np.logaddexp(0, margin) - self.y * margin)
        return loss + self.penalised @ coefficients**2 / 2

    def probabilities(self, df):
        return 1 / (1 + np.exp(-self.design(df) @ self.optimum))


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def solved_census(spark, request):
    data_dir = request.getfixturevalue(request.param)
    train_df = census.build_feature_table(
        census.RECORDS.read(spark, data_dir)
    ).toPandas()
    return data_dir, ReferenceLogisticRegression(train_df, census.COLUMN_ROLES)


def test_importance_requires_both_classes_and_at_least_two_features(people):
    with pytest.raises(InputError, match="both classes"):
        compute_column_importance(people.filter("label = 0"), ROLES)
    with pytest.raises(InputError, match="but size"):
        compute_column_importance(
            people, replace(ROLES, categorical=["size"], numeric=[])
        )
