"""Payment-blocking controls and their backtests against historical transactions."""

from collections import defaultdict
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import outcomes
from tallywatch.functions.measures import (
    has_valid_label,
    is_fraud,
    is_legitimate,
    sum_amount,
    ratio,
    total,
    integer_digit_count,
)
from tallywatch.functions.periods import day_no
from tallywatch.operators.joins import lookup_join, materialise_if_large
from tallywatch.schema import INTEGER, LONG, MONEY, MONEY_TOTAL, build_schema
from tallywatch.sources.folders import frees_scratch
from tallywatch.sources.tables import create_literal_dataframe

_MAX_AMOUNT_BAND = MONEY.precision - MONEY.scale
_SELECTED_RULES_SCHEMA = build_schema(
    build_schema(pick_no=INTEGER, rule_id=LONG, fraud_hit=LONG, honest_hit=LONG),
    **dict.fromkeys(
        ["loss_stopped", "alarm_cost", "gain", "running_gain"], MONEY_TOTAL
    ),
)


class RuleIndex:
    """Index of type and amount rules, so each transaction is checked only against candidate rules.

    A rule matches a transaction of its ``type`` (null for any) whose amount is at least
    ``min_amount`` and below ``max_amount`` (null for unbounded). A null amount never matches.
    Rules are keyed by type and by each order of magnitude that their amount range overlaps.
    """

    def __init__(self, rules: DataFrame):
        min_band = F.coalesce(integer_digit_count("min_amount"), F.lit(0))
        max_band = F.coalesce(
            integer_digit_count("max_amount"), F.lit(_MAX_AMOUNT_BAND)
        )
        index = materialise_if_large(
            rules.filter(min_band <= max_band)
            .withColumn("band", F.explode(F.sequence(min_band, max_band)))
            .groupBy("type", "band")
            .agg(
                F.collect_list(F.struct("rule_id", "min_amount", "max_amount")).alias(
                    "rules"
                )
            )
        )
        has_type = F.col("type").isNotNull()
        self._for_one_type = index.filter(has_type).withColumnRenamed(
            "rules", "typed_rules"
        )
        self._for_any_type = index.filter(~has_type).select("band", "rules")

    def with_hits(self, transactions: DataFrame) -> DataFrame:
        """Add ``rule_ids``, the possibly empty array of rules that match the transaction."""

        def matches_amount(rule: Column) -> Column:
            amount, unbounded = F.col("amount"), F.lit(True)
            meets_minimum = F.coalesce(amount >= rule["min_amount"], unbounded)
            return meets_minimum & F.coalesce(amount < rule["max_amount"], unbounded)

        enriched = transactions.withColumn("band", integer_digit_count("amount"))
        enriched = lookup_join(enriched, self._for_one_type, ["type", "band"], "left")
        enriched = lookup_join(enriched, self._for_any_type, ["band"], "left")
        candidates = F.flatten(F.array_compact(F.array("typed_rules", "rules")))
        matched_rule_ids = F.filter(candidates, matches_amount)["rule_id"]
        return enriched.select(
            *transactions.columns, matched_rule_ids.alias("rule_ids")
        )


def rule_backtest(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarise the payments each rule would have blocked and the frauds that only it catches."""
    fraud_count = transactions.filter(is_fraud()).count()
    hits = (
        RuleIndex(rules)
        .with_hits(transactions.select("type", "amount", "isfraud"))
        .select(
            F.explode("rule_ids").alias("rule_id"),
            F.size("rule_ids").alias("rules_hit"),
            "amount",
            "isfraud",
        )
    )
    return (
        hits.unionByName(rules.select("rule_id"), allowMissingColumns=True)
        .groupBy("rule_id")
        .agg(
            F.count("rules_hit").alias("hit_txn"),
            F.count_if(is_fraud()).alias("fraud_hit"),
            F.count_if(is_legitimate()).alias("honest_hit"),
            sum_amount(where=is_fraud()).alias("loss_stopped"),
            F.count_if(is_fraud() & (F.col("rules_hit") == 1)).alias("sole_fraud_hit"),
        )
        .withColumn("fraud_recall", ratio("fraud_hit", F.lit(fraud_count)))
    )


@frees_scratch
def select_rules(
    transactions: DataFrame, rules: DataFrame, costs: DataFrame
) -> DataFrame:
    """Greedily select rules by highest marginal gain until no rule has a positive gain.

    Gain is the fraud loss prevented minus the cost of false alarms, over labelled rows not matched
    by an already selected rule. Ties go to the lowest rule ID. A single scan aggregates rows by
    their set of matching rules. The number of such sets is bounded by the rules, not the row count.
    """
    labelled = transactions.filter(has_valid_label()).select(
        "type", "amount", "isfraud"
    )
    uncovered_groups = (
        RuleIndex(rules)
        .with_hits(with_alarm_cost(labelled, costs))
        .groupBy(F.sort_array("rule_ids"))
        .agg(
            F.count_if(is_fraud()),
            F.count_if(is_legitimate()),
            sum_amount(where=is_fraud()),
            sum_amount("alarm_cost", where=is_legitimate()),
        )
        .collect()
    )
    selected_rules, running_gain = [], 0
    while True:
        rule_totals = defaultdict(lambda: [0, 0, 0, 0])
        for rule_ids, *group_totals in uncovered_groups:
            for rule_id in rule_ids:
                rule_totals[rule_id] = list(
                    map(add, rule_totals[rule_id], group_totals)
                )
        gains = {
            rule_id: loss - cost
            for rule_id, (*_, loss, cost) in rule_totals.items()
            if loss > cost
        }
        if not gains:
            return create_literal_dataframe(
                transactions.sparkSession, selected_rules, _SELECTED_RULES_SCHEMA
            )
        best_id = max(sorted(gains), key=gains.get)
        running_gain += gains[best_id]
        selected_rules.append(
            (
                len(selected_rules) + 1,
                best_id,
                *rule_totals[best_id],
                gains[best_id],
                running_gain,
            )
        )
        uncovered_groups = [row for row in uncovered_groups if best_id not in row[0]]


def with_alarm_cost(transactions: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``alarm_cost``: the type's maximum cost, falling back to the null-type cost, then 0."""
    costs_by_type = costs.groupBy("type").agg(F.max("cost").alias("alarm_cost"))
    default_cost = costs.filter(F.col("type").isNull()).agg(F.max("cost")).first()[0]
    joined = lookup_join(transactions, costs_by_type, ["type"], "left")
    return joined.withColumn(
        "alarm_cost", F.coalesce("alarm_cost", F.lit(default_cost or 0).cast(MONEY))
    )


def limit_structuring(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Detect structuring: a sender's payments are each below a limit but reach it in daily total.

    A payment's ``amount_limit`` is the lowest ``min_amount`` among the type-specific and any-type
    rules that apply to it and have no ``max_amount``. Payments at or above the limit are already
    blocked and are excluded, so a rule with neither bound yields no results for the types it covers.
    """
    open_ended_rules = rules.filter(F.col("max_amount").isNull())
    min_limit = F.min(F.coalesce("min_amount", F.lit(0).cast(MONEY))).alias(
        "amount_limit"
    )
    limits = open_ended_rules.groupBy("type").agg(min_limit)
    global_limit = F.lit(
        open_ended_rules.filter(F.col("type").isNull()).agg(min_limit).first()[0]
    )
    payments = transactions.dropna(subset=["nameorig", "step"]).select(
        "nameorig", day_no(), "type", "amount", "isfraud"
    )
    return (
        lookup_join(payments, limits, ["type"], "left")
        .withColumn("amount_limit", F.least("amount_limit", global_limit.cast(MONEY)))
        .filter((F.col("amount") > 0) & (F.col("amount") < F.col("amount_limit")))
        .groupBy("nameorig", "day_no", "type", "amount_limit")
        .agg(
            F.count("*").alias("total_txn"),
            sum_amount().alias("total_amount"),
            F.count_if(is_fraud()).alias("fraud_txn"),
        )
        .filter(F.col("total_amount") >= F.col("amount_limit"))
    )


def fraud_receivers(transactions: DataFrame) -> DataFrame:
    """Build a lookup table of receivers of fraudulent payments and their ``first_fraud`` step."""
    return materialise_if_large(
        transactions.filter(is_fraud() & F.col("namedest").isNotNull())
        .groupBy("namedest")
        .agg(F.min("step").alias("first_fraud"))
    )


def receiver_block_backtest(transactions: DataFrame) -> DataFrame:
    """Report the daily impact of blocklisting each receiver from the hour after its first fraud."""
    timestamped = transactions.filter(F.col("step").isNotNull()).select(
        "step", "namedest", "amount", "isfraud"
    )
    blocklist = fraud_receivers(timestamped)
    screened = lookup_join(timestamped, blocklist, ["namedest"], "left").select(
        day_no(),
        "amount",
        "isfraud",
        (F.col("first_fraud") < F.col("step")).alias("blocked"),
    )
    blocklist_additions = blocklist.select(
        day_no("first_fraud"), F.lit(1).alias("listed")
    )
    blocked_fraud = F.col("blocked") & is_fraud()
    blocked_legit = F.col("blocked") & is_legitimate()
    return (
        screened.unionByName(blocklist_additions, allowMissingColumns=True)
        .groupBy("day_no")
        .agg(
            F.count_if(is_fraud()).alias("fraud_txn"),
            F.count_if(blocked_fraud).alias("blocked_fraud"),
            F.count_if(blocked_legit).alias("blocked_honest"),
            sum_amount(where=blocked_fraud).alias("loss_stopped"),
            sum_amount(where=blocked_legit).alias("honest_amount_stopped"),
            total("listed").alias("new_receivers"),
        )
    )


def upstream_flag_confusion_counts(transactions: DataFrame) -> DataFrame:
    """Return a single row of confusion matrix counts for the upstream system's fraud flag."""
    return transactions.agg(*outcomes.confusion_counts(_is_flagged()))


def upstream_flag_quality(transactions: DataFrame) -> DataFrame:
    """Evaluate the upstream system's fraud flag against the labels for each transaction type."""
    flagged = _is_flagged()
    return (
        transactions.filter(has_valid_label())
        .groupBy("type")
        .agg(
            *outcomes.confusion_counts(flagged),
            sum_amount(where=is_fraud() & ~flagged).alias("missed_loss"),
        )
        .select(
            "type",
            "tp",
            "fp",
            "fn",
            "tn",
            outcomes.precision(),
            outcomes.recall(),
            "missed_loss",
        )
    )


def _is_flagged() -> Column:
    return F.col("isflaggedfraud").eqNullSafe(1)
