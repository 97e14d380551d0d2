"""Evaluation of training configurations with cross-validation and walk-forward validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallywatch.functions.measures import is_fraud
from tallywatch.models.classifiers import BoostedTrees, Classifier, FraudModel
from tallywatch.models.features import model_input_columns, filter_valid_examples
from tallywatch.models.splitting import (
    SEED,
    training_folds,
    training_fold_sizes,
    ranked_folds,
)
from tallywatch.models.training_set import TrainingSet
from tallywatch.operators import curves
from tallywatch.schema import BOOLEAN, DOUBLE, INTEGER, LONG, RAW_COLUMNS, build_schema
from tallywatch.session import map_concurrently
from tallywatch.sources.folders import frees_scratch, materialize
from tallywatch.sources.tables import create_literal_dataframe

_TRIAL_SCHEMA = build_schema(
    max_depth=INTEGER,
    fraud_weight=INTEGER,
    fold=INTEGER,
    holdout_rows=LONG,
    holdout_fraud=LONG,
    auc=DOUBLE,
    chosen=BOOLEAN,
)
_PERIOD_SCHEMA = build_schema(
    period_no=INTEGER,
    first_step=INTEGER,
    last_step=INTEGER,
    train_rows=LONG,
    test_rows=LONG,
    test_fraud=LONG,
)
_OUTCOME_SCHEMA = build_schema(tp=LONG, fp=LONG, auc=DOUBLE)


class Folds:
    """Stratified folds, ranked, counted and materialised once for all fits sampling with ``seed``.

    The caller is responsible for freeing the scratch storage.
    """

    def __init__(self, transactions: DataFrame, count: int = 3, seed: int = SEED):
        # Sampling with a seed other than the fold seed rehashes rows, which needs all raw columns.
        columns = model_input_columns() if seed == SEED else RAW_COLUMNS
        ranked, self.sizes = ranked_folds(transactions, count, kept=columns)
        self.rows, self.count = materialize(ranked), count

    def whole(self) -> TrainingSet:
        return TrainingSet(self.rows, SEED, self.sizes)

    def without(self, fold: int) -> TrainingSet:
        sizes = training_fold_sizes(self.sizes, fold, self.count)
        return TrainingSet(training_folds(self.rows, fold, self.count), SEED, sizes)


@frees_scratch
def tune_boosting(
    transactions: DataFrame | Folds,
    base: BoostedTrees,
    depths: Sequence[int] = (4, 7),
    fraud_weights: Sequence[int] = (1, 10),
    folds: int = 3,
) -> tuple[BoostedTrees, DataFrame]:
    """Grid-search depth and fraud weight, cross-validating every candidate on the same folds.

    Returns the candidate with the highest mean AUC and a report with one row per candidate and
    fold. Ties go to the lower depth, then the lower weight. A :class:`Folds` input is reused as
    is, so the caller can then fit the best candidate without sorting the examples again.
    """
    has_folds = isinstance(transactions, Folds)
    cv_folds = transactions if has_folds else Folds(transactions, folds, base.seed)
    spark = cv_folds.rows.sparkSession
    examples = cv_folds.rows
    folds = cv_folds.count
    candidates = [
        replace(base, max_depth=depth, fraud_weight=weight)
        for depth, weight in sorted(product(depths, fraud_weights))
    ]
    trials = list(product(range(len(candidates)), range(1, folds + 1)))

    def score_fold(fold: int) -> DataFrame:
        training_set = cv_folds.without(fold)
        models = map_concurrently(
            spark,
            lambda candidate: candidate.fit_on(training_set),
            candidates,
            workers=2,
        )
        # Models in a fold share the same bins, so one scan prepares the inputs for all of them.
        scored = models[0].inputs(
            examples.filter(F.col("fold") == fold), "fold", "isfraud"
        )
        score_cols = [f"score_{i}" for i in range(len(candidates))]
        for model, score_col in zip(models, score_cols, strict=True):
            scored = model.predict(scored, score_col)
        candidate_scores = F.posexplode(F.array(*score_cols)).alias("setting", "score")
        return scored.select("fold", "isfraud", candidate_scores)

    fold_scores = map_concurrently(spark, score_fold, range(1, folds + 1), workers=3)
    scores = reduce(DataFrame.unionByName, fold_scores)
    results = dict.fromkeys(trials, (0, 0, None))
    for candidate_idx, fold, fraud_count, legitimate_count, auc in curves.roc_auc(
        scores, ["setting", "fold"]
    ).collect():
        results[candidate_idx, fold] = (
            fraud_count + legitimate_count,
            fraud_count,
            auc,
        )

    def mean_auc(candidate_idx: int) -> float:
        fold_aucs = [auc for (i, _), (*_, auc) in results.items() if i == candidate_idx]
        return fmean([auc for auc in fold_aucs if auc is not None] or [0.0])

    best_idx = max(range(len(candidates)), key=mean_auc)
    report = [
        (
            candidates[i].max_depth,
            candidates[i].fraud_weight,
            fold,
            *result,
            i == best_idx,
        )
        for (i, fold), result in results.items()
    ]
    return candidates[best_idx], create_literal_dataframe(spark, report, _TRIAL_SCHEMA)


@frees_scratch
def walk_forward(
    transactions: DataFrame, classifier: Classifier, periods: int = 5
) -> DataFrame:
    """Split the data into time periods and test each with a model fitted on all earlier ones.

    ``tp``, ``fp`` and ``auc`` are null for a period whose training or test rows lack a class.
    """
    spark = transactions.sparkSession
    examples = filter_valid_examples(transactions).filter(F.col("step").isNotNull())
    test_periods = _split_into_periods(examples, periods)[1:]
    valid_periods = [
        period
        for period in test_periods
        if 0 < period.train_fraud < period.train_rows
        and 0 < period.test_fraud < period.test_rows
    ]

    def score_period(period: Row) -> DataFrame:
        model = classifier.fit(examples.filter(F.col("step") < period.first_step))
        test_examples = examples.filter(
            F.col("step").between(period.first_step, period.last_step)
        )
        return model.score(test_examples).withColumn(
            "period_no", F.lit(period.period_no)
        )

    outcomes = {
        period.period_no: [None] * len(_OUTCOME_SCHEMA) for period in test_periods
    }
    if valid_periods:
        scores = reduce(
            DataFrame.unionByName, map_concurrently(spark, score_period, valid_periods)
        )
        metrics = curves.quality(scores, ["period_no"]).select(
            "period_no", *_OUTCOME_SCHEMA.names
        )
        outcomes.update(
            {period_no: outcome for period_no, *outcome in metrics.collect()}
        )
    report = [
        [period[name] for name in _PERIOD_SCHEMA.names] + outcomes[period.period_no]
        for period in test_periods
    ]
    return create_literal_dataframe(
        spark, report, build_schema(_PERIOD_SCHEMA, _OUTCOME_SCHEMA)
    )


def _split_into_periods(examples: DataFrame, periods: int) -> list[Row]:
    """Aggregate by hour, then divide the active hours evenly into at most ``periods`` periods."""
    hour_idx = F.row_number().over(Window.orderBy("step")) - 1
    period_no = (
        F.floor(periods * hour_idx / F.count("*").over(Window.partitionBy())) + 1
    )
    training_window = Window.orderBy("period_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        examples.groupBy("step")
        .agg(F.count("*").alias("txn"), F.count_if(is_fraud()).alias("frauds"))
        .withColumn("period_no", period_no)
        .groupBy("period_no")
        .agg(
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            F.sum("txn").alias("test_rows"),
            F.sum("frauds").alias("test_fraud"),
        )
        .withColumn("train_rows", F.sum("test_rows").over(training_window))
        .withColumn("train_fraud", F.sum("test_fraud").over(training_window))
        .orderBy("period_no")
        .collect()
    )
