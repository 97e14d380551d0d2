"""Tests for sender segmentation and anomaly scoring."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallywatch.models.anomalies import score_anomalies
from tallywatch.models.segments import segment_senders
from tallywatch.plans import investigation
from tallywatch.schema import RAW_COLUMNS
from tallywatch.sources.tables import read_history
from tests.brute_force import pairwise_auc
from tests.builders import make_dataframe, make_transaction
from tests.comparing import assert_same_rows


def test_senders_are_close_to_their_segment_centroid(spark, sample_dir):
    senders = investigation.sender_segments(spark, sample_dir).toPandas()
    log_features = [
        np.log1p(senders.total_txn),
        np.log1p(senders.gross_amount.astype(float)),
    ]
    features = pd.concat([*log_features, senders.risky_share], axis=1)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(senders.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(8))
    assert np.allclose(senders.distance, distances[senders.index, senders.segment])
    assert (distances.argmin(axis=1) == senders.segment).mean() > 0.97
    assert (senders.distance**2).mean() < 1


@pytest.mark.parametrize("names", [[], ["C1"], ["C1", "C2", "", None]])
def test_identical_senders_share_a_segment(spark, names):
    rows = segment_senders(
        make_dataframe(spark, [make_transaction(nameorig=name) for name in names])
    ).collect()
    assert_same_rows(
        rows, [(name, 1, 10, 0.0, 0, 0.0) for name in names if name is not None]
    )


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    scores = investigation.anomaly_scores(spark, sample_dir).toPandas()
    assert pairwise_auc(scores, "anomaly_score") > 0.85
    unlabelled_df = read_history(spark, sample_dir).drop("isfraud", "isflaggedfraud")
    unlabelled_scores = score_anomalies(unlabelled_df).toPandas()
    assert sorted(unlabelled_scores.anomaly_score) == sorted(scores.anomaly_score)


def test_anomaly_scoring_returns_log_inverse_frequency_and_top_signal(spark):
    baseline_df = make_dataframe(spark, [make_transaction()] * 99)
    df = make_dataframe(spark, [make_transaction(), make_transaction(step=4)])
    normal, outlier = score_anomalies(df, baseline_df).orderBy("step").collect()
    assert normal.anomaly_score == 0
    assert (
        outlier.anomaly_score == outlier.top_signal_score == pytest.approx(np.log(100))
    )
    assert outlier.top_signal == "hour_of_day"


def test_every_edge_case_row_gets_an_anomaly_score(spark, awkward_dir):
    scored_df = investigation.anomaly_scores(spark, awkward_dir).where(
        F.col("anomaly_score") >= 0
    )
    history_df = read_history(spark, awkward_dir)
    assert_same_rows(scored_df.select(*RAW_COLUMNS).collect(), history_df.collect())
