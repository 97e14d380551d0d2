"""Aggregations for the dashboard's KPI cards, trend lines, rankings and drill-downs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.measures import (
    fraud_loss,
    has_valid_label,
    is_fraud,
    sum_amount,
    ratio,
    total,
    integer_digit_count,
)
from tallywatch.functions.periods import (
    HOURS_PER_DAY,
    day_no,
    step_as_long,
    hour_of_day,
)
from tallywatch.functions.roles import explode_account_roles, is_sender
from tallywatch.operators.joins import lookup_join, materialise_if_large
from tallywatch.operators.running import with_running_totals
from tallywatch.operators.views import TOP_ACCOUNTS
from tallywatch.schema import MONEY_TOTAL, STRING, build_schema
from tallywatch.sources.folders import materialize
from tallywatch.sources.tables import create_literal_dataframe

DRILL_FIELDS = ("type", "nameorig", "namedest")
GRAINS = {
    "day_type": ("day_no", "type"),
    "day": ("day_no",),
    "type": ("type",),
    "all": (),
}


def headline_figures(transactions: DataFrame) -> DataFrame:
    """Return one row of overall transaction and fraud counts, fraud rate, amount and fraud loss."""
    return transactions.agg(
        F.count("*").alias("total_txn"),
        F.count("isfraud").alias("labelled_txn"),
        total("isfraud").alias("fraud_txn"),
        F.avg("isfraud").alias("fraud_rate"),
        sum_amount().alias("total_amount"),
        fraud_loss().alias("fraud_loss"),
    )


def top_receivers(transactions: DataFrame, top_n: int = TOP_ACCOUNTS) -> DataFrame:
    """Return the ``top_n`` receivers by descending fraud loss, with null losses first."""
    return (
        transactions.filter(is_fraud())
        .groupBy("namedest")
        .agg(
            F.count("*").alias("fraud_txn"),
            F.count_distinct("nameorig").alias("senders"),
            F.sum("amount").alias("fraud_loss"),
        )
        .orderBy(F.desc_nulls_first("fraud_loss"), F.asc_nulls_last("namedest"))
        .limit(top_n)
    )


def share_by_type(transactions: DataFrame) -> DataFrame:
    """Compute each transaction type's share of the total fraud count and total fraud loss."""
    totals_by_type = materialize(
        transactions.groupBy("type").agg(
            F.count_if(is_fraud()).alias("fraud_txn"), fraud_loss().alias("fraud_loss")
        )
    )
    total_frauds, total_loss = totals_by_type.agg(
        total("fraud_txn"), sum_amount("fraud_loss")
    ).first()
    return totals_by_type.select(
        "type",
        "fraud_txn",
        ratio("fraud_txn", F.lit(total_frauds)).alias("fraud_share"),
        "fraud_loss",
        ratio("fraud_loss", F.lit(total_loss)).alias("loss_share"),
    )


def by_amount_band(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud metrics by type and amount band ``[band_from, 10 * band_from)``.

    Only labelled transactions with a positive amount count. Amounts below 1 have ``band_from`` 0.
    """
    digits = integer_digit_count("amount")
    band_from = (
        F.when(digits > 0, F.pow(F.lit(10), digits - 1)).otherwise(0).cast("long")
    )
    return (
        transactions.filter(has_valid_label() & (F.col("amount") > 0))
        .groupBy("type", band_from.alias("band_from"))
        .agg(
            F.count("*").alias("labelled_txn"),
            F.count_if(is_fraud()).alias("fraud_txn"),
            F.avg("isfraud").alias("fraud_rate"),
            fraud_loss().alias("fraud_loss"),
        )
    )


def hourly_trend(transactions: DataFrame) -> DataFrame:
    """Compute the rolling 24-hour fraud rate and cumulative fraud loss for each hour.

    The unpartitioned windows process one row per hour: under 9,000 per year at any data volume.
    """
    hour_window = Window.orderBy("hour")
    rolling_window = hour_window.rangeBetween(1 - HOURS_PER_DAY, Window.currentRow)
    labelled_24h = F.sum("labelled_txn").over(rolling_window)
    fraud_24h = F.sum("fraud_txn").over(rolling_window)
    return (
        transactions.filter(F.col("step").isNotNull())
        .groupBy("step")
        .agg(
            F.count("isfraud").alias("labelled_txn"),
            F.count_if(is_fraud()).alias("fraud_txn"),
            fraud_loss().alias("fraud_loss"),
        )
        .withColumn("hour", step_as_long())
        .select(
            "step",
            "fraud_txn",
            labelled_24h.alias("labelled_24h"),
            fraud_24h.alias("fraud_24h"),
            ratio(fraud_24h, labelled_24h).alias("fraud_rate_24h"),
            F.sum("fraud_loss")
            .over(hour_window)
            .cast(MONEY_TOTAL)
            .alias("loss_to_date"),
        )
    )


def daily_cycle(transactions: DataFrame) -> DataFrame:
    """Compute each type's fraud rate by hour of day and its ``lift`` over the type's base rate."""
    type_window = Window.partitionBy("type")
    base_rate = ratio(
        F.sum("fraud_txn").over(type_window), F.sum("labelled_txn").over(type_window)
    )
    return (
        transactions.filter(F.col("step").isNotNull() & F.col("isfraud").isNotNull())
        .groupBy("type", hour_of_day())
        .agg(
            F.count("*").alias("labelled_txn"),
            F.count_if(is_fraud()).alias("fraud_txn"),
        )
        .withColumn("fraud_rate", ratio("fraud_txn", "labelled_txn"))
        .withColumn("lift", ratio("fraud_rate", base_rate))
    )


def filter_totals(transactions: DataFrame) -> DataFrame:
    """Compute KPIs and exact distinct account counts by day and type, including subtotals.

    A cube with two distinct counts would shuffle each transaction twelve times. Instead, each
    account is counted only in its first (day, type) cell per group at each grain. This makes the
    counts additive, so the cube runs over a few pre-aggregated cells rather than the transactions.
    """
    transactions_with_day = transactions.withColumn("day_no", day_no())
    metrics = transactions_with_day.groupBy("day_no", "type").agg(
        F.count("*").alias("total_txn"),
        F.count_if(is_fraud()).alias("fraud_txn"),
        fraud_loss().alias("fraud_loss"),
    )
    cube_cells = metrics.withColumn(
        "grain", F.explode(F.lit(list(GRAINS)))
    ).unionByName(_first_appearances(transactions_with_day), allowMissingColumns=True)

    def grouping_key(column: str) -> Column:
        grains = [grain for grain, columns in GRAINS.items() if column in columns]
        return F.when(F.col("grain").isin(grains), F.col(column)).alias(column)

    grand_total = create_literal_dataframe(
        transactions.sparkSession, [("all",)], build_schema(grain=STRING)
    )
    return (
        cube_cells.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("grain", grouping_key("day_no"), grouping_key("type"))
        .agg(
            total("total_txn").alias("total_txn"),
            total("fraud_txn").alias("fraud_txn"),
            sum_amount("fraud_loss").alias("fraud_loss"),
            total(F.when(is_sender(), F.col("accounts"))).alias("senders"),
            total(F.when(~is_sender(), F.col("accounts"))).alias("receivers"),
        )
    )


def _first_appearances(transactions_with_day: DataFrame) -> DataFrame:
    """Count the ``accounts`` first seen within their group, per role, (day, type) cell and grain.

    An account's window partition has one row per day and type, regardless of its transaction count.
    """
    account_window = Window.partitionBy("role", "account")
    day_window = account_window.orderBy("day_no", "type")
    type_window = account_window.orderBy("type", "day_no")

    def is_group_start(column: str, window: WindowSpec) -> Column:
        is_new_value = ~F.col(column).eqNullSafe(F.lag(column).over(window))
        return (F.row_number().over(window) == 1) | is_new_value

    is_first_by_grain = {
        "day_type": F.lit(True),
        "day": is_group_start("day_no", day_window),
        "type": is_group_start("type", type_window),
        "all": F.row_number().over(day_window) == 1,
    }
    map_args = [
        arg for grain in GRAINS for arg in (F.lit(grain), F.count_if(f"opens_{grain}"))
    ]
    return (
        transactions_with_day.select("day_no", "type", explode_account_roles())
        .filter(F.col("account").isNotNull())
        .distinct()
        .withColumns(
            {
                f"opens_{grain}": is_first
                for grain, is_first in is_first_by_grain.items()
            }
        )
        .groupBy("role", "day_no", "type")
        .agg(F.explode(F.create_map(*map_args)).alias("grain", "accounts"))
    )


def loss_concentration(transactions: DataFrame) -> DataFrame:
    """Rank receivers with a positive fraud loss, largest first, with the cumulative loss share."""
    losses = (
        transactions.filter(is_fraud() & F.col("namedest").isNotNull())
        .groupBy("namedest")
        .agg(F.sum("amount").alias("fraud_loss"), F.lit(1).alias("receivers"))
        .filter(F.col("fraud_loss") > 0)
    )
    ranked = with_running_totals(
        losses, [], [F.desc("fraud_loss"), "namedest"], ["receivers", "fraud_loss"]
    )
    return ranked.select(
        "namedest",
        F.col("running_receivers").alias("loss_rank"),
        "fraud_loss",
        F.col("running_fraud_loss").cast(MONEY_TOTAL).alias("running_loss"),
        ratio("running_fraud_loss", "all_fraud_loss").alias("running_share"),
    )


def drill_through(transactions: DataFrame, selections: DataFrame) -> DataFrame:
    """Filter to any selected type, sender or receiver, without adding or removing duplicates."""
    valid_selections = materialise_if_large(
        selections.filter(F.col("picked_field").isin(*DRILL_FIELDS))
        .select("picked_field", "picked_value")
        .distinct()
    )
    joined = transactions
    for field in DRILL_FIELDS:
        selected_values = valid_selections.filter(
            F.col("picked_field") == field
        ).select(
            F.col("picked_value").alias(field), F.lit(True).alias(f"picked_{field}")
        )
        joined = lookup_join(joined, selected_values, [field], "left")
    is_selected = reduce(or_, [F.col(f"picked_{field}") for field in DRILL_FIELDS])
    return joined.filter(is_selected).select(*transactions.columns)
