"""Tests for large-table training and scoring optimizations, using small synthetic datasets."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.models import (
    training_set,
    validation,
)
from tallywatch.models.training_set import TrainingSet
from tests.builders import make_dataframe, make_transaction


@pytest.fixture(scope="module")
def payments(spark) -> DataFrame:
    """Return 600 distinct payments plus 50 duplicates of one. The fraud rate rises with amount."""
    rows = [
        make_transaction(
            amount=n, oldbalanceorg=n * 37 % 601, isfraud=int(n * 7919 % 1500 < n)
        )
        for n in range(1, 601)
    ]
    return make_dataframe(spark, rows + rows[:1] * 50)


@pytest.fixture
def samples(monkeypatch) -> list[list]:
    """Record the sorted training examples for each tree model fit during the test."""
    recorded_samples = []
    original_quantile_bins = training_set.quantile_bins

    def quantile_bins_spy(features_df, *args):
        recorded_samples.append(sorted(features_df.collect()))
        return original_quantile_bins(features_df, *args)

    monkeypatch.setattr(training_set, "quantile_bins", quantile_bins_spy)
    return recorded_samples


def test_folds_report_correct_sizes_and_omit_account_names(payments):
    folds = validation.Folds(payments, 4)
    for examples in [folds.whole(), *map(folds.without, (1, 2, 3, 4))]:
        assert examples.sizes == TrainingSet(examples.transactions).sizes
    assert "nameorig" not in folds.rows.columns
    assert folds.rows.filter(F.length("namedest") > 1).isEmpty()


def record_fit_depths(monkeypatch, estimator_cls: type) -> list[int]:
    """Patch MLlib's ``estimator_cls`` and return a list that records each fit's ``maxDepth``."""
    depths, original_fit = [], estimator_cls.fit

    def fit_spy(estimator, df):
        depths.append(estimator.getMaxDepth())
        return original_fit(estimator, df)

    monkeypatch.setattr(estimator_cls, "fit", fit_spy)
    return depths
