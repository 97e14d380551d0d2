"""Ranking-based model evaluation: ROC curves, precision-recall curves and related metrics.

All exact metrics build on :func:`operating_points`. Scores can have high cardinality and rows can
be skewed towards one model, so cumulative counts are range-partitioned by score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions import outcomes
from tallywatch.functions.measures import (
    fraud_loss,
    is_fraud,
    is_legitimate,
    sum_amount,
    ratio,
    ratio_or_zero,
    total,
)
from tallywatch.functions.periods import day_no
from tallywatch.operators.evaluation import filter_valid_scores
from tallywatch.operators.joins import lookup_join, materialise_if_large
from tallywatch.operators.running import with_running_totals
from tallywatch.schema import MONEY_TOTAL
from tallywatch.sources.folders import materialize

PER_MODEL = ("model_name",)
RECALL_TARGETS = (80, 90, 94, 99)
ALARM_COSTS = (100, 1_000, 10_000)

_MIN_PROBABILITY = 1e-15
_BINS_PER_LOG_ODDS = 128
_EXACT_COUNT_TYPE = "decimal(19,0)"


def operating_points(
    scores: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return class counts and cumulative counts for each group and distinct score.

    ``fraud_rows`` and ``honest_rows`` count rows at exactly that score, ``tp`` and ``fp`` count rows
    at or above it, and ``all_fraud_rows`` and ``all_honest_rows`` are the group totals.
    ``extra_aggs`` are additional aggregates over the rows with that score.
    """
    counts = _score_counts(scores, group_cols, *extra_aggs)
    points = with_running_totals(
        counts, group_cols, [F.desc("score")], ["fraud_rows", "honest_rows"]
    )
    return points.withColumnsRenamed(
        {"running_fraud_rows": "tp", "running_honest_rows": "fp"}
    )


def roc_auc(scores: DataFrame, group_cols: Sequence[str] = PER_MODEL) -> DataFrame:
    """Compute the exact ROC AUC, or null if a class is missing. Ties get half credit."""
    return (
        operating_points(scores, group_cols)
        .groupBy(*group_cols)
        .agg(*_class_totals(), _auc())
    )


def quality(scores: DataFrame, group_cols: Sequence[str] = PER_MODEL) -> DataFrame:
    """Compute confusion counts, threshold metrics, exact AUC, log loss and missed loss by group."""
    fraud_rows = F.col("fraud_rows")
    legit_rows = F.col("honest_rows")
    is_alert = outcomes.is_alert()

    def neg_log_prob(probability: Column) -> Column:
        return -F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))

    log_loss = fraud_rows * neg_log_prob(F.col("score")) + legit_rows * neg_log_prob(
        1 - F.col("score")
    )
    return (
        operating_points(scores, group_cols, fraud_loss().alias("fraud_loss"))
        .groupBy(*group_cols)
        .agg(
            total(fraud_rows + legit_rows).alias("total_rows"),
            total(F.when(is_alert, fraud_rows)).alias("tp"),
            total(F.when(is_alert, legit_rows)).alias("fp"),
            total(F.when(~is_alert, fraud_rows)).alias("fn"),
            total(F.when(~is_alert, legit_rows)).alias("tn"),
            _auc(),
            ratio(F.sum(log_loss), F.sum(fraud_rows + legit_rows)).alias("log_loss"),
            sum_amount("fraud_loss", where=~is_alert).alias("missed_loss"),
        )
        .select(
            "*",
            outcomes.accuracy(),
            outcomes.precision(),
            outcomes.recall(),
            outcomes.f1(),
        )
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Return all precision-recall and ROC curve points and the average precision for each model."""
    points = operating_points(scores, PER_MODEL).select("*", outcomes.precision())
    weighted_precision_sum = F.sum(F.col("precision_fraud") * F.col("fraud_rows"))
    average_precisions = points.groupBy(*PER_MODEL).agg(
        ratio(weighted_precision_sum, F.sum("fraud_rows")).alias("average_precision")
    )
    return lookup_join(
        points, materialise_if_large(average_precisions), PER_MODEL
    ).select(
        *PER_MODEL,
        "score",
        "tp",
        "fp",
        "precision_fraud",
        ratio_or_zero("tp", "all_fraud_rows").alias("recall_fraud"),
        ratio_or_zero("fp", "all_honest_rows").alias("false_positive_rate"),
        "average_precision",
    )


def cutoffs_for_recall(
    scores: DataFrame, targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Return each model's highest cutoff that meets each target recall percentage."""
    required_tp_x100 = F.col("target_pct") * F.col("all_fraud_rows")
    tp_above_cutoff = F.col("tp") - F.col("fraud_rows")
    return (
        operating_points(scores, PER_MODEL)
        .withColumn("target_pct", F.explode(F.lit(list(targets))))
        .filter(
            (100 * F.col("tp") >= required_tp_x100)
            & (100 * tp_above_cutoff < required_tp_x100)
        )
        .select(
            *PER_MODEL,
            "target_pct",
            F.col("score").alias("cutoff"),
            "tp",
            "fp",
            outcomes.precision(),
            ratio("tp", "all_fraud_rows").alias("recall_fraud"),
        )
    )


def cheapest_cutoffs(
    scores: DataFrame, alarm_costs: Sequence[int] = ALARM_COSTS
) -> DataFrame:
    """Return the cutoff that maximises the net saving for each model and false alarm cost.

    The net saving is the fraud loss prevented by blocking at or above the cutoff, minus the alarm
    cost for each legitimate payment blocked. Ties go to the highest cutoff. Model and cost
    combinations with no positive saving are omitted.
    """
    counts = _score_counts(scores, PER_MODEL, fraud_loss().alias("loss"))
    sum_cols = ["fraud_rows", "honest_rows", "loss"]
    net_saving = F.col("running_loss") - F.col("alarm_cost") * F.col(
        "running_honest_rows"
    )
    candidate = F.struct(
        net_saving.cast(MONEY_TOTAL).alias("net_saving"),
        F.col("score").alias("cutoff"),
        F.col("running_fraud_rows").alias("tp"),
        F.col("running_honest_rows").alias("fp"),
    )
    return (
        with_running_totals(counts, PER_MODEL, [F.desc("score")], sum_cols)
        .filter(F.col("loss") > 0)
        .withColumn("alarm_cost", F.explode(F.lit(list(alarm_costs))))
        .filter(net_saving > 0)
        .groupBy(*PER_MODEL, "alarm_cost")
        .agg(F.max(candidate).alias("best"))
        .select(
            *PER_MODEL,
            "alarm_cost",
            "best.cutoff",
            "best.tp",
            "best.fp",
            "best.net_saving",
        )
    )


def deciles(scores: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift per model and score decile. Tied scores share a decile."""
    row_count = F.col("fraud_rows") + F.col("honest_rows")
    decile = F.expr(
        "10 * (tp + fp - fraud_rows - honest_rows) div (all_fraud_rows + all_honest_rows) + 1"
    )
    model_window = Window.partitionBy(*PER_MODEL)
    total_frauds = F.sum("fraud_rows").over(model_window)
    base_rate = ratio(total_frauds, F.sum("total_rows").over(model_window))
    cumulative_frauds = F.sum("fraud_rows").over(model_window.orderBy("decile"))
    return (
        operating_points(scores, PER_MODEL)
        .groupBy(*PER_MODEL, decile.cast("int").alias("decile"))
        .agg(
            total(row_count).alias("total_rows"),
            total("fraud_rows").alias("fraud_rows"),
            ratio(F.sum(F.col("score") * row_count), F.sum(row_count)).alias(
                "mean_score"
            ),
        )
        .select(
            "*",
            ratio(cumulative_frauds, total_frauds).alias("captured_share"),
            ratio(ratio("fraud_rows", "total_rows"), base_rate).alias("lift"),
        )
    )


def daily_auc(scores: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Estimate each model's daily ROC AUC, with an absolute error of at most ``tolerance``.

    Scores are counted in narrow log-odds bins, which avoids sorting them and preserves resolution
    near 0 and 1. Only pairs in the same bin can be misranked, so their count bounds the error.
    Days whose error bound exceeds the tolerance fall back to the exact computation.
    """
    group_cols = [*PER_MODEL, "day_no"]
    daily_scores = (
        filter_valid_scores(scores)
        .filter(F.col("step").isNotNull())
        .withColumn("day_no", day_no())
    )
    score, epsilon = F.col("score"), F.lit(1e-300)
    log_odds = F.log(F.greatest(score, epsilon)) - F.log(F.greatest(1 - score, epsilon))
    pairs_in_bin = F.col("fraud_rows").cast("double") * F.col("honest_rows")
    ambiguous_pairs = F.when(F.col("mixed"), pairs_in_bin)
    bin_window = Window.partitionBy(*group_cols).orderBy(F.desc("bin"))
    estimates = materialize(
        daily_scores.groupBy(
            *group_cols, F.floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin")
        )
        .agg(*_class_counts(), (F.min(score) < F.max(score)).alias("mixed"))
        .withColumn("tp", F.sum("fraud_rows").over(bin_window))
        .groupBy(*group_cols)
        .agg(
            *_class_totals(),
            _auc(),
            (
                ratio_or_zero(F.sum(ambiguous_pairs) / 2, _total_pair_count())
                > tolerance
            ).alias("loose"),
        )
    )
    within_tolerance = estimates.filter(~F.col("loose")).drop("loose")
    fallback_groups = estimates.filter("loose").select(*group_cols)
    if fallback_groups.isEmpty():
        return within_tolerance
    return within_tolerance.unionByName(
        roc_auc(
            lookup_join(daily_scores, fallback_groups, group_cols, "left_semi"),
            group_cols,
        )
    )


def auc_differences(scores: DataFrame, z_critical: float = 1.96) -> DataFrame:
    """Test each pair of models for a significant AUC difference on the transactions both scored.

    Uses the paired test of DeLong, DeLong and Clarke-Pearson (1988). A transaction's placement value
    is the fraction of the opposite class it is correctly ranked against. It is derived from
    cumulative counts, which avoids cross joining fraudulent and legitimate payments. Duplicate
    scores for a model and transaction are reduced to the highest.
    """
    pair_cols = ["model_a", "model_b"]
    paired_scores = materialize(
        filter_valid_scores(scores)
        .groupBy("txn_id", "model_name")
        .agg(F.max("score").alias("score"), F.max("isfraud").alias("isfraud"))
        .groupBy("txn_id")
        .agg(
            F.collect_list(F.struct("model_name", "score")).alias("scores"),
            F.max("isfraud").alias("isfraud"),
        )
        .select("*", F.inline("scores").alias("model_a", "score_a"))
        .select("*", F.inline("scores").alias("model_b", "score_b"))
        .filter(F.col("model_a") < F.col("model_b"))
        .drop("scores")
    )
    unpivoted = paired_scores.unpivot(
        [*pair_cols, "isfraud"], ["score_a", "score_b"], "side", "score"
    )
    placements = operating_points(unpivoted, [*pair_cols, "side"]).select(
        *pair_cols,
        "side",
        "score",
        F.array(
            ratio(F.col("tp") - F.col("fraud_rows") / 2, "all_fraud_rows"),
            1 - ratio(F.col("fp") - F.col("honest_rows") / 2, "all_honest_rows"),
        ).alias("by_class"),
    )
    joined = paired_scores
    for side in ("score_a", "score_b"):
        side_placements = (
            placements.filter(F.col("side") == side)
            .drop("side")
            .toDF(*pair_cols, side, f"{side}_place")
        )
        joined = lookup_join(joined, side_placements, [*pair_cols, side])

    placement_a, placement_b = (
        F.col(f"score_{side}_place")[F.col("isfraud")] for side in "ab"
    )
    variances = [
        ratio(
            F.var_samp(F.when(is_class, placement_a - placement_b)),
            F.count_if(is_class),
        )
        for is_class in (is_fraud(), is_legitimate())
    ]
    is_significant = F.abs(F.col("auc_a") - F.col("auc_b")) > z_critical * F.col(
        "std_error"
    )
    return (
        joined.groupBy(*pair_cols)
        .agg(
            F.count_if(is_fraud()).alias("fraud_txn"),
            F.count_if(is_legitimate()).alias("honest_txn"),
            F.avg(F.when(is_fraud(), placement_a)).alias("auc_a"),
            F.avg(F.when(is_fraud(), placement_b)).alias("auc_b"),
            F.sqrt(sum(variances)).alias("std_error"),
        )
        .withColumn("significant", F.coalesce(is_significant, F.lit(False)))
    )


def _score_counts(
    scores: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return (
        filter_valid_scores(scores)
        .groupBy(*group_cols, "score")
        .agg(*_class_counts(), *extra_aggs)
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(is_fraud()).alias("fraud_rows"),
        F.count_if(is_legitimate()).alias("honest_rows"),
    ]


def _class_totals() -> list[Column]:
    return [
        total("fraud_rows").alias("fraud_rows"),
        total("honest_rows").alias("honest_rows"),
    ]


def _auc() -> Column:
    """Aggregate operating points into an AUC, counting pairs as decimals to avoid long overflow."""
    doubled_wins_per_legit_row = 2 * F.col("tp") - F.col("fraud_rows")
    doubled_u_statistic = F.sum(
        F.col("honest_rows").cast(_EXACT_COUNT_TYPE) * doubled_wins_per_legit_row
    )
    return ratio(doubled_u_statistic, 2 * _total_pair_count()).alias("auc")


def _total_pair_count() -> Column:
    return F.sum("fraud_rows").cast(_EXACT_COUNT_TYPE) * F.sum("honest_rows")
