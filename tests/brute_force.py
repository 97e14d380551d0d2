"""Brute-force reference implementations for validating the distributed metrics."""

import numpy as np
import pandas as pd


def pairwise_auc(df: pd.DataFrame, score_column: str = "score") -> float | None:
    """Return the fraction of fraud/legitimate pairs where fraud scores higher. Ties count half."""
    fraud_scores = df[score_column][df.isfraud == 1].to_numpy()
    legitimate_scores = df[score_column][df.isfraud == 0].to_numpy()
    if len(fraud_scores) == 0 or len(legitimate_scores) == 0:
        return None
    return float((np.sign(fraud_scores[:, None] - legitimate_scores).mean() + 1) / 2)


def isotonic_fit(fraud_counts: np.ndarray, row_counts: np.ndarray) -> list[float]:
    """Fit an isotonic regression to the fraud rates using the max-min formula."""
    rates = [
        np.cumsum(fraud_counts[start:]) / np.cumsum(row_counts[start:])
        for start in range(len(row_counts))
    ]
    return [
        max(rates[start][point - start :].min() for start in range(point + 1))
        for point in range(len(row_counts))
    ]
