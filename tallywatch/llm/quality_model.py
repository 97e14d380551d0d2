"""A text quality classifier trained with positive-unlabelled (PU) learning.

No negative labels are needed. The corpus is modelled as a mixture of positives, which resemble the
trusted documents, and negatives. The class prior is estimated with the best-bin method (Garg et
al., 2021), and the classifier minimises the non-negative PU risk (Kiryo et al., 2017).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import Batches, Ragged, apply_to_texts, map_batches
from tallywatch.llm.corpus import WHITESPACE_CHARS, text_or_empty
from tallywatch.llm.shuffles import materialise
from tallywatch.llm.text_features import FEATURES, extract_features
from tallywatch.sources.folders import frees_scratch

ACCEPTANCE_THRESHOLD = 0.7

# A feature contributes only when its arcsinh-scaled deviation exceeds this (about 3.6 spreads).
_USUAL_RANGE = 2.0
_L2_PENALTY = 0.3
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_SCORE_BINS = 1000

# Computes the gradients of a risk with respect to the logits of the trusted and unlabelled rows.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each feature's deviation from its typical value in trusted text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

        The score depends only on the full text, so identical texts and duplicate rows score the
        same. Null, empty and blank texts score 0. Empty input gives empty output. Other columns
        are preserved, including nulls, unless they clash with the two added columns.
        """
        scored = documents.withColumn("score", self._score_of(documents))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the rows that :meth:`score` predicts as positive, without adding columns."""
        return documents.filter(self._score_of(documents) >= threshold)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept column and each feature's distance above and below its usual range."""
        deviations = np.arcsinh((features - self.centre) / self.spread)
        excess = np.maximum(np.hstack([deviations, -deviations]) - _USUAL_RANGE, 0)
        return np.hstack([np.ones((len(features), 1)), excess])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this sum does not depend on how rows are batched.
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))

    def _score_of(self, documents: DataFrame) -> Column:
        score = apply_to_texts(documents.sparkSession, self._score_texts, "double")
        return F.when(text_or_empty().rlike(f"[^{WHITESPACE_CHARS}]"), score).otherwise(
            0.0
        )

    def _score_texts(self, texts: pa.BinaryArray) -> pa.Array:
        return pa.array(self.probabilities(extract_features(texts)))

    def _binned(self, batches: Batches) -> Batches:
        for batch in batches:
            bins = (
                self.probabilities(_to_feature_matrix(batch["features"])) * _SCORE_BINS
            )
            yield pa.record_batch(
                {"trusted": batch["trusted"], "bin": bins.astype(np.int32)}
            )


@frees_scratch
def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Fit a quality classifier on ``documents``, using the ``trusted`` doc_ids as positives.

    The weights are fitted on hash-based samples of the trusted and unlabelled rows, each capped at
    ``max_examples``. The class prior is estimated over the whole corpus.

    Trusted ids are deduplicated, and null or unknown ones are ignored. Documents are not
    deduplicated, and null text is treated as empty. If there are no trusted documents (e.g. in an
    empty corpus), the returned model accepts every non-blank text.
    """
    features = apply_to_texts(documents.sparkSession, _feature_lists, "array<float>")
    labels = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    features_df = materialise(
        documents.select("doc_id", features.alias("features"))
        .join(labels, "doc_id", "left")
        .select(
            "features",
            F.col("trusted").isNotNull().alias("trusted"),
            F.xxhash64("doc_id", "features").alias("draw"),
        )
        .withColumn("fold", F.pmod("draw", F.lit(2)))
    )
    positives = _sample_examples(features_df.filter("trusted"), max_examples)
    if not positives.num_rows:
        accept_all_weights = np.append(20.0, np.zeros(2 * len(FEATURES)))
        return QualityModel(
            np.zeros(len(FEATURES)), np.ones(len(FEATURES)), accept_all_weights, 1.0
        )
    unlabelled = _sample_examples(features_df, max_examples)

    low, centre, high = np.quantile(
        _to_feature_matrix(positives["features"]), [0.16, 0.5, 0.84], axis=0
    )
    base_model = QualityModel(
        centre, np.maximum((high - low) / 2, 0.02), np.zeros(0), 1.0
    )
    prior = _estimate_class_prior(features_df, base_model, positives, unlabelled)
    weights = _minimise(
        non_negative_pu_gradients(prior), base_model, positives, unlabelled
    )
    return replace(base_model, weights=weights, prior=prior)


def non_negative_pu_gradients(prior: float) -> GradientFn:
    """Return the gradient function for the non-negative PU risk.

    The risk is ``prior * R+(trusted) + max(0, R-(all) - prior * R-(trusted))``, where R+ and R- are
    the mean sigmoid losses against positive and negative labels. The second term estimates the loss
    on negatives. An estimate below zero indicates overfitting, so the step increases it instead.
    """

    def compute_gradients(
        trusted: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_probs = _sigmoid(trusted)
        unlabelled_probs = _sigmoid(unlabelled)
        positive_grad = (
            prior * positive_probs * (1 - positive_probs) / len(positive_probs)
        )
        unlabelled_grad = (
            unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_probs)
        )
        if unlabelled_probs.mean() < prior * positive_probs.mean():
            return positive_grad, -unlabelled_grad
        return -2 * positive_grad, unlabelled_grad

    return compute_gradients


def best_bin_prior(trusted_counts: np.ndarray, all_counts: np.ndarray) -> float:
    """Estimate the class prior from the score histograms of trusted rows and of all rows.

    Above any threshold, the fraction of all rows is at least the prior times the fraction of
    trusted rows. The threshold with the lowest upper bound on that ratio is selected. The estimate
    is then reduced by two standard errors, because overestimating the prior lets low-quality text
    through while slightly underestimating it is harmless.
    """
    n_trusted = trusted_counts.sum()
    n_total = all_counts.sum()
    trusted_tail = np.cumsum(trusted_counts[::-1]) / n_trusted
    all_tail = np.cumsum(all_counts[::-1]) / n_total
    margin = sum(
        math.sqrt(math.log(40) / (2 * n_rows)) for n_rows in (n_trusted, n_total)
    )
    best_index = np.argmin((all_tail + margin) / np.maximum(trusted_tail, 1e-12))
    prior = min(all_tail[best_index] / trusted_tail[best_index], 1.0)
    relative_error = math.sqrt((1 / trusted_tail[best_index] - 1) / n_trusted)
    return float(prior / (1 + 2 * relative_error))


def _estimate_class_prior(
    features_df: DataFrame,
    base_model: QualityModel,
    positives: pa.Table,
    unlabelled: pa.Table,
) -> float:
    """Estimate the class prior, scoring each of two folds with a model fitted on the other."""
    counts = np.zeros((2, _SCORE_BINS + 1))
    for fold in (0, 1):
        train_sets = [
            table.filter(table["fold"].to_numpy() != fold)
            for table in (positives, unlabelled)
        ]
        fold_model = replace(
            base_model, weights=_minimise(_logistic_gradients, base_model, *train_sets)
        )
        holdout = features_df.filter(F.col("fold") == fold).select(
            "trusted", "features"
        )
        binned = map_batches(holdout, fold_model._binned, "trusted boolean, bin int")
        histogram = binned.groupBy("bin").agg(F.count_if("trusted"), F.count("*"))
        for bin_index, *bin_counts in histogram.collect():
            counts[:, bin_index] += bin_counts
    return best_bin_prior(*counts)


def _logistic_gradients(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positive_grad = -_sigmoid(-trusted) / max(len(trusted), 1)
    return positive_grad, _sigmoid(unlabelled) / max(len(unlabelled), 1)


def _minimise(
    gradient_fn: GradientFn,
    base_model: QualityModel,
    positives: pa.Table,
    unlabelled: pa.Table,
) -> np.ndarray:
    """Fit weights with full-batch Adam and an L2 penalty that shrinks with more positive examples."""
    x_positive, x_unlabelled = (
        base_model.inputs(_to_feature_matrix(table["features"]))
        for table in (positives, unlabelled)
    )
    weights, first_moment, second_moment = np.zeros((3, x_positive.shape[1]))
    penalty = np.append(
        0, np.full(len(weights) - 1, _L2_PENALTY / (len(x_positive) + 1))
    )
    for step in range(1, _TRAINING_STEPS + 1):
        positive_grad, unlabelled_grad = gradient_fn(
            x_positive @ weights, x_unlabelled @ weights
        )
        gradient = (
            positive_grad @ x_positive
            + unlabelled_grad @ x_unlabelled
            + penalty * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    return weights


def _sample_examples(features_df: DataFrame, max_examples: int) -> pa.Table:
    """Return up to ``max_examples`` rows with the smallest ``draw``, prefiltering before the sort."""
    fraction = (max_examples + 6 * math.sqrt(max_examples) + 10) / max(
        features_df.count(), 1
    )
    candidates = features_df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
    return (
        candidates.orderBy("draw")
        .limit(max_examples)
        .select("features", "fold")
        .toArrow()
    )


def _feature_lists(texts: pa.BinaryArray) -> pa.ListArray:
    return Ragged(
        extract_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    ).to_arrow()


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(len(features), len(FEATURES))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
