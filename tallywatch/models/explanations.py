"""Feature attributions for alerts raised by the boosted model.

Each split on a transaction's decision path changes the prediction, and that change is attributed
to the split feature (Saabas, 2014). Summed over all trees, the contributions exactly equal the
difference between the transaction's log-odds of fraud and the model's base value.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.outcomes import is_alert
from tallywatch.models.classifiers import FraudModel
from tallywatch.models.trees import Tree, read_trees
from tallywatch.schema import FEATURES
from tallywatch.session import pickle_by_value


def explain_alerts(
    model: FraudModel, transactions: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return alerted transactions with their score and top contributing features.

    ``feature_1`` has the largest ``effect_1`` on the log-odds, and so on. The reported effects,
    ``other_effects`` and ``base_log_odds`` sum to the log-odds of ``score``.
    """
    trees = read_trees(transactions.sparkSession, model.classifier)

    def compute_effects(inputs: pd.DataFrame) -> pd.Series:
        return pd.Series(list(_feature_contributions(trees, inputs.to_numpy())))

    alerts = (
        model.score(transactions).where(is_alert()).withColumn("alert", F.struct("*"))
    )
    effects = F.pandas_udf(pickle_by_value(compute_effects), "array<double>")(
        F.struct(*FEATURES)
    )
    named_effects = F.arrays_zip("effect", F.lit(list(FEATURES)).alias("feature"))
    ranked = F.col("ranked")
    top_feature_cols = [
        ranked[i][field].alias(f"{field}_{i + 1}")
        for i in range(top_n)
        for field in ("feature", "effect")
    ]
    other_effects = sum(
        (ranked[i]["effect"] for i in range(top_n, len(FEATURES))), F.lit(0.0)
    )
    return (
        model.inputs(alerts, "alert")
        .select("alert", effects.alias("effect"))
        .withColumn("ranked", F.sort_array(named_effects, asc=False))
        .select(
            "alert.*",
            *top_feature_cols,
            other_effects.alias("other_effects"),
            F.lit(sum(float(tree.value[0, 0]) for tree in trees)).alias(
                "base_log_odds"
            ),
        )
    )


def _feature_contributions(trees: list[Tree], inputs: np.ndarray) -> np.ndarray:
    """Compute per-row contributions with a vectorised, level-by-level traversal of each tree."""
    contributions = np.zeros(inputs.shape)
    for tree in trees:
        rows = np.arange(len(inputs))
        nodes = np.zeros(len(inputs), dtype=int)
        while (is_internal := tree.left[nodes] >= 0).any():
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            feature = tree.feature[nodes]
            goes_left = inputs[rows, feature] <= tree.threshold[nodes]
            children = np.where(goes_left, tree.left[nodes], tree.right[nodes])
            contributions[rows, feature] += (
                tree.value[children, 0] - tree.value[nodes, 0]
            )
            nodes = children
    return contributions
