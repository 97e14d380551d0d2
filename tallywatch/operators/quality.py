"""Data quality checks on raw inputs, run before cleaning masks any issues."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.measures import is_fraud, ratio, total
from tallywatch.functions.periods import is_late
from tallywatch.operators.merges import review_events
from tallywatch.operators.running import with_running_totals
from tallywatch.schema import (
    BALANCE_COLUMNS,
    INTEGER,
    MONEY,
    MONEY_TOTAL,
    RAW_COLUMNS,
    STRING,
    MAX_STRING_LENGTHS,
    build_schema,
)
from tallywatch.sources.tables import create_literal_dataframe


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each raw column for nulls, exact distinct count, negatives and string anomalies.

    The table is scanned once, and all metrics are derived from counts per column and value.
    """
    null_number = F.lit(None).cast(MONEY)
    null_text = F.lit(None).cast(STRING)
    stack_args = [
        expr
        for position, name in enumerate(RAW_COLUMNS)
        for expr in (
            F.lit(position),
            null_number if name in MAX_STRING_LENGTHS else F.col(name).cast(MONEY),
            F.col(name) if name in MAX_STRING_LENGTHS else null_text,
        )
    ]
    value_counts = (
        raw.select(
            F.stack(F.lit(len(RAW_COLUMNS)), *stack_args).alias(
                "position", "number", "text"
            )
        )
        .groupBy("position", "number", "text")
        .agg(F.count("*").alias("rows"))
    )
    column_positions = create_literal_dataframe(
        raw.sparkSession,
        [(i,) for i in range(len(RAW_COLUMNS))],
        build_schema(position=INTEGER),
    )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("rows")))

    number, text = F.col("number"), F.col("text")
    is_null = number.isNull() & text.isNull()
    is_text = F.col("column_name").isin(*MAX_STRING_LENGTHS)
    is_padded = text.startswith(" ") | text.endswith(" ")
    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .withColumn("column_name", F.get(F.lit(list(RAW_COLUMNS)), "position"))
        .groupBy("column_name")
        .agg(
            total("rows").alias("total_rows"),
            count_rows_where(is_null).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            F.when(~is_text, count_rows_where(number < 0)).alias("negative_rows"),
            F.when(is_text, count_rows_where(is_padded)).alias("padded_rows"),
            F.when(is_text, count_rows_where(text == "")).alias("empty_rows"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def find_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return duplicated transactions and the excess fraud loss that the duplicates add."""
    excess_loss = F.when(
        is_fraud(), F.col("amount") * (F.col("copies") - 1).cast("decimal(19,0)")
    )
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("excess_loss", F.coalesce(excess_loss, F.lit(0)).cast(MONEY_TOTAL))
    )


def balance_reconciliation(raw: DataFrame) -> DataFrame:
    """Count balance changes that do not match the transaction amount, by type and label."""

    def count_mismatches(before_col: str, after_col: str) -> Column:
        return F.count_if(
            F.abs(F.col(after_col) - F.col(before_col)) != F.abs("amount")
        )

    is_emptied = (F.col("oldbalanceorg") > 0) & (F.col("newbalanceorig") == 0)
    has_invalid_balance = reduce(
        or_, [F.col(name).isNull() | (F.col(name) < 0) for name in BALANCE_COLUMNS]
    )
    return raw.groupBy("type", "isfraud").agg(
        F.count("*").alias("total_txn"),
        count_mismatches("oldbalanceorg", "newbalanceorig").alias("sender_mismatch"),
        count_mismatches("oldbalancedest", "newbalancedest").alias("receiver_mismatch"),
        F.count_if(is_emptied).alias("emptied"),
        F.count_if(has_invalid_balance).alias("repaired"),
    )


def feed_health(feed: DataFrame) -> DataFrame:
    """Count redeliveries and late, early or incomplete transactions by send date."""
    checks = {
        "late_txn": is_late(),
        "early_txn": F.col("sent_at") < F.col("occurred_at"),
        "untimed_txn": F.col("occurred_at").isNull(),
        "unlabelled_txn": F.col("isfraud").isNull(),
    }
    return (
        feed.withColumns({"sent_on": F.col("sent_at").cast("date"), **checks})
        .groupBy("txn_id", "sent_on", *checks)
        .agg(F.count("*").alias("deliveries"))
        .groupBy("sent_on")
        .agg(
            F.count("*").alias("total_txn"),
            total(F.col("deliveries") - 1).alias("redeliveries"),
            *[F.count_if(name).alias(name) for name in checks],
        )
    )


def label_maturity(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count final review verdicts and label changes by calendar days since the transaction.

    ``relabelled_share`` is the cumulative fraction of label changes known after that many days.
    ``feed`` must have one row per transaction.
    """
    final_reviews = (
        review_events(reviews).groupBy("txn_id").agg(F.max("review").alias("review"))
    )
    lag_days = F.datediff(
        F.col("review.reviewed_at").cast("date"), F.col("occurred_at").cast("date")
    )
    counts_by_lag = (
        feed.filter(F.col("occurred_at").isNotNull())
        .join(final_reviews, "txn_id")
        .groupBy(lag_days.alias("days"))
        .agg(
            F.count("*").alias("decided_txn"),
            F.count_if(~F.equal_null("review.verdict", "isfraud")).alias(
                "relabelled_txn"
            ),
        )
    )
    cumulative_share = ratio("running_relabelled_txn", "all_relabelled_txn")
    return with_running_totals(counts_by_lag, [], ["days"], ["relabelled_txn"]).select(
        *counts_by_lag.columns, cumulative_share.alias("relabelled_share")
    )
