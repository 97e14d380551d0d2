"""Tests for model evaluation metrics against hand-calculated and brute-force results."""

import random

import numpy as np
import pytest

from tallywatch.operators import calibration, curves, evaluation
from tallywatch.plans import estimates
from tallywatch.plans import evaluation as jobs
from tallywatch.session import settings
from tallywatch.sources.tables import read_table
from tests.brute_force import isotonic_fit, pairwise_auc
from tests.builders import make_dataframe


def scores(spark, fraud_scores: list[float], non_fraud_scores: list[float]):
    rows = [
        {"txn_id": 1, "model_name": "m", "step": 1, "isfraud": label, "score": score}
        for label, class_scores in ((1, fraud_scores), (0, non_fraud_scores))
        for score in class_scores
    ]
    return make_dataframe(spark, rows, "score_log")


def test_quality_metrics_match_hand_calculated_values(spark):
    result = curves.quality(
        scores(spark, [0.9, 0.7, 0.5], [0.7, 0.6, 0.4, 0.2, 0.2, 0.1])
    ).first()
    assert (result.tn, result.fp, result.fn, result.tp) == (4, 2, 1, 2)
    metrics = (
        result.accuracy,
        result.precision_fraud,
        result.recall_fraud,
        result.f1_fraud,
        result.auc,
    )
    assert metrics == pytest.approx((2 / 3, 1 / 2, 2 / 3, 4 / 7, 31 / 36))


def test_sweep_blocks_only_scores_strictly_above_threshold(spark):
    on_threshold = [percent / 100 for percent in range(100)]
    just_above = [float(np.nextafter(score, 1)) for score in on_threshold]
    sweep = evaluation.threshold_sweep(
        scores(spark, just_above, on_threshold)
    ).collect()
    assert sorted((row.threshold_pct, row.tp, row.fp) for row in sweep) == [
        (percent, 100 - percent, 99 - percent) for percent in range(100)
    ]


def test_calibration_matches_isotonic_regression_per_model(
    spark, as_if_large, awkward_dir
):
    points = jobs.score_calibration(spark, awkward_dir).toPandas()
    valid_scores = evaluation.filter_valid_scores(
        read_table(spark, awkward_dir, "score_log")
    ).toPandas()
    assert points.total_rows.sum() == len(valid_scores)
    for model_name, model_scores in valid_scores.groupby("model_name"):
        counts = model_scores.groupby("score").isfraud.agg(["sum", "size"])
        actual = points[points.model_name == model_name].sort_values("score")
        assert actual.score.tolist() == counts.index.tolist()
        assert np.allclose(actual.calibrated, isotonic_fit(*counts.to_numpy().T))


def test_calibration_pools_across_range_partitions_and_merge_levels(spark, as_if_large):
    rng = random.Random(3)
    fraud_scores = [rng.random() ** 0.8 for _ in range(100)]
    scores_df = scores(spark, fraud_scores, [rng.random() for _ in range(200)])
    with settings(spark, {"spark.sql.shuffle.partitions": "70"}):
        actual = calibration.calibrate(scores_df).toPandas().sort_values("score")
    expected = isotonic_fit(actual.fraud_rows.to_numpy(), actual.total_rows.to_numpy())
    assert len(actual) == 300 and np.allclose(actual.calibrated, expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_daily_auc_is_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = evaluation.filter_valid_scores(
        read_table(spark, data_dir, "score_log")
    ).toPandas()
    daily_groups = rows.groupby(["model_name", (rows.step - 1) // 24 + 1])
    actual = estimates.approx_daily_auc(spark, data_dir).collect()
    assert len(actual) == daily_groups.ngroups
    for model_name, day_no, fraud_count, non_fraud_count, auc in actual:
        group = daily_groups.get_group((model_name, day_no))
        assert (fraud_count, fraud_count + non_fraud_count) == (
            group.isfraud.sum(),
            len(group),
        )
        assert auc == pytest.approx(pairwise_auc(group), abs=0.004)


def test_daily_auc_is_exact_when_all_scores_share_a_bin(spark):
    single_bin_df = scores(spark, [0.30000003, 0.30000005], [0.30000001, 0.30000004])
    assert curves.daily_auc(single_bin_df).collect() == [("m", 1, 2, 2, 0.75)]
