"""Account-level behaviour: transaction velocity, outliers and money flows.

The data can be heavily skewed, with one account involved in a large share of all transactions.
Windows partitioned by account therefore run only after its rows are aggregated to one per hour.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.measures import fraud_loss, is_fraud, sum_amount, ratio, total
from tallywatch.functions.periods import HOURS_PER_DAY, step_as_long
from tallywatch.functions.roles import account_pair, explode_account_roles, is_sender
from tallywatch.operators.joins import lookup_join, materialise_if_large
from tallywatch.operators.running import with_running_totals
from tallywatch.schema import MONEY_TOTAL
from tallywatch.sources.folders import frees_scratch, materialize


@frees_scratch
def watch_list(
    transactions: DataFrame, min_txn: int = 10, factor: int = 50
) -> DataFrame:
    """Find senders of at least ``min_txn`` payments with any above ``factor`` times their median.

    Only positive amounts count. The median is exact, using the lower middle value for even counts.
    """
    amount_counts = (
        transactions.filter(F.col("nameorig").isNotNull() & (F.col("amount") > 0))
        .groupBy("nameorig", "amount")
        .agg(F.count("*").alias("txn"))
    )
    twice_running_txn = 2 * F.col("running_txn")
    all_txn = F.col("all_txn")
    is_median = (twice_running_txn >= all_txn) & (
        twice_running_txn - 2 * F.col("txn") < all_txn
    )
    medians = materialise_if_large(
        with_running_totals(amount_counts, ["nameorig"], ["amount"], ["txn"])
        .filter((all_txn >= min_txn) & is_median)
        .select(
            "nameorig",
            all_txn.alias("total_txn"),
            F.col("amount").alias("median_amount"),
        )
    )
    return (
        lookup_join(
            transactions.select("nameorig", "amount", "isfraud"), medians, ["nameorig"]
        )
        .filter(F.col("amount") > factor * F.col("median_amount"))
        .groupBy("nameorig", "total_txn", "median_amount")
        .agg(
            F.count("*").alias("abnormal_txn"),
            sum_amount().alias("abnormal_amount"),
            F.count_if(is_fraud()).alias("abnormal_fraud"),
        )
    )


def velocity(transactions: DataFrame) -> DataFrame:
    """Compute rolling 24-hour count, amount and distinct receivers per sender and active hour.

    Distinct receivers are counted without collecting them into a set. Each payment opens an
    interval that ends when it leaves the window or at the next payment to the same receiver. The
    distinct count is then a running sum of +1 at each interval start and -1 at each end.
    """
    hour = F.col("hour")
    next_payment_hour = F.lead(hour).over(
        Window.partitionBy("nameorig", "namedest").orderBy(hour)
    )
    payments = transactions.dropna(subset=["nameorig", "step"]).withColumn(
        "hour", step_as_long()
    )
    active_interval = F.array(hour, F.least(hour + HOURS_PER_DAY, next_payment_hour))
    receiver_deltas = (
        payments.filter(F.col("namedest").isNotNull())
        .select("nameorig", "namedest", "hour")
        .distinct()
        .select("nameorig", active_interval.alias("stay"))
        .select("nameorig", F.posexplode("stay").alias("leaves", "hour"))
        .select("nameorig", "hour", (1 - 2 * F.col("leaves")).alias("receiver_change"))
    )
    hourly = (
        payments.select("nameorig", "hour", "amount")
        .unionByName(receiver_deltas, allowMissingColumns=True)
        .groupBy("nameorig", "hour")
        .agg(
            F.count_if(F.col("receiver_change").isNull()).alias("step_txn"),
            sum_amount().alias("amount"),
            total("receiver_change").alias("receiver_change"),
        )
    )
    sender_window = Window.partitionBy("nameorig").orderBy(hour)
    window_24h = _trailing_day_window("nameorig")
    return (
        hourly.withColumn("receivers_24h", F.sum("receiver_change").over(sender_window))
        .filter(F.col("step_txn") > 0)
        .select(
            "nameorig",
            hour.cast("int").alias("step"),
            "step_txn",
            F.sum("step_txn").over(window_24h).alias("txn_24h"),
            F.sum("amount").over(window_24h).cast(MONEY_TOTAL).alias("amount_24h"),
            "receivers_24h",
            (hour - F.lag(hour).over(sender_window)).alias("idle_hours"),
        )
    )


def cashout_funding(transactions: DataFrame) -> DataFrame:
    """Find cash-outs whose sender received transfers in the same hour or the preceding 23.

    Transfers and cash-outs are never joined pairwise. Both are aggregated per account and hour, a
    trailing window computes the funding at each hour, and the result is joined to the cash-outs.
    """
    is_transfer = F.col("type") == "TRANSFER"
    is_cashout = F.col("type") == "CASH_OUT"
    movements = (
        transactions.filter((is_transfer | is_cashout) & F.col("step").isNotNull())
        .withColumn(
            "account",
            F.when(is_transfer, F.col("namedest")).otherwise(F.col("nameorig")),
        )
        .withColumn("hour", step_as_long())
        .filter(F.col("account").isNotNull())
    )
    agg_exprs = [
        F.count_if(is_transfer).alias("transfers"),
        F.bool_or(is_cashout).alias("cashes_out"),
    ]
    is_funded_cashout = F.col("cashes_out") & (F.col("transfers_in") > 0)

    window_24h = _trailing_day_window("account")
    last_transfer_hour = F.max(F.when(F.col("transfers") > 0, F.col("hour"))).over(
        window_24h
    )
    funding = materialise_if_large(
        movements.groupBy("account", "hour")
        .agg(*agg_exprs, sum_amount(where=is_transfer).alias("received"))
        .withColumns(
            {
                "transfers_in": F.sum("transfers").over(window_24h),
                "amount_in": F.sum("received").over(window_24h).cast(MONEY_TOTAL),
                "hours_since": (F.col("hour") - last_transfer_hour).cast("int"),
            }
        )
        .filter(is_funded_cashout)
        .select("account", "hour", "transfers_in", "amount_in", "hours_since")
    )
    exact_matches = materialise_if_large(
        movements.filter(F.col("amount").isNotNull())
        .groupBy("account", "amount", "hour")
        .agg(*agg_exprs)
        .withColumn(
            "transfers_in",
            F.sum("transfers").over(_trailing_day_window("account", "amount")),
        )
        .filter(is_funded_cashout)
        .select("account", "hour", "amount", F.lit(True).alias("matched"))
    )

    cashouts = movements.filter(is_cashout).select(
        "account", "hour", "namedest", "amount", "isfraud"
    )
    funded_cashouts = lookup_join(cashouts, funding, ["account", "hour"])
    return lookup_join(
        funded_cashouts, exact_matches, ["account", "hour", "amount"], "left"
    ).select(
        F.col("hour").cast("int").alias("step"),
        F.col("account").alias("nameorig"),
        "namedest",
        "amount",
        "isfraud",
        "transfers_in",
        "amount_in",
        "hours_since",
        F.col("matched").isNotNull().alias("same_amount"),
    )


def new_payee_risk(transactions: DataFrame) -> DataFrame:
    """Compute fraud metrics per transaction type for new versus existing payees.

    A payee is new to a sender throughout the first hour in which that sender pays it.
    """
    first_hour = F.min("step").over(Window.partitionBy("nameorig", "namedest"))
    return (
        transactions.dropna(subset=["nameorig", "namedest", "step"])
        .groupBy("nameorig", "namedest", "step", "type")
        .agg(
            F.count("isfraud").alias("labelled_txn"),
            F.count_if(is_fraud()).alias("fraud_txn"),
            fraud_loss().alias("fraud_loss"),
        )
        .withColumn("new_payee", F.col("step") == first_hour)
        .groupBy("type", "new_payee")
        .agg(
            total("labelled_txn").alias("labelled_txn"),
            total("fraud_txn").alias("fraud_txn"),
            ratio(F.sum("fraud_txn"), F.sum("labelled_txn")).alias("fraud_rate"),
            sum_amount("fraud_loss").alias("fraud_loss"),
        )
    )


@frees_scratch
def common_merchants(
    transactions: DataFrame, hours_before: int = 7 * HOURS_PER_DAY, min_victims: int = 2
) -> DataFrame:
    """Find merchants that several victims paid up to ``hours_before`` hours before their first fraud.

    A large merchant has many victims by chance, so ``z_score`` compares its victim count with the
    count expected from the victim rate among the payers of all merchants.
    """
    with_hour = transactions.dropna(subset=["nameorig", "step"]).withColumn(
        "hour", step_as_long()
    )
    victims = materialise_if_large(
        with_hour.filter(is_fraud())
        .groupBy("nameorig")
        .agg(F.min("hour").alias("first_fraud"), sum_amount().alias("loss"))
    )
    payments = with_hour.filter(F.col("type") == "PAYMENT").select(
        "nameorig", "namedest", "hour"
    )
    is_in_lookback = (F.col("first_fraud") - F.col("hour")).between(1, hours_before)
    merchants = materialize(
        lookup_join(payments.dropna(), victims, ["nameorig"], "left")
        .groupBy("namedest", "nameorig")
        .agg(F.max(F.when(is_in_lookback, F.col("loss"))).alias("loss"))
        .groupBy("namedest")
        .agg(
            F.count("*").alias("payers"),
            F.count("loss").alias("victims"),
            sum_amount("loss").alias("victim_loss"),
        )
    )
    base_rate = (
        merchants.agg(ratio(F.sum("victims"), F.sum("payers"))).first()[0] or 0.0
    )
    expected = F.col("payers") * base_rate
    return merchants.filter(F.col("victims") >= min_victims).withColumns(
        {
            "expected_victims": expected,
            "z_score": ratio(
                F.col("victims") - expected, F.sqrt(expected * (1 - base_rate))
            ),
        }
    )


def flows(transactions: DataFrame) -> DataFrame:
    """Summarise each account's sent and received transactions and distinct counterparties."""
    is_outgoing = is_sender()
    count_filters = {"sent_txn": is_outgoing, "received_txn": ~is_outgoing}
    amount_filters = {
        "sent_amount": is_outgoing,
        "received_amount": ~is_outgoing,
        "fraud_sent": is_outgoing & is_fraud(),
        "fraud_received": ~is_outgoing & is_fraud(),
    }
    counterparties = (
        transactions.filter(F.col("nameorig") != F.col("namedest"))
        .select(*account_pair())
        .distinct()
        .select(explode_account_roles())
        .select("account", F.lit(True).alias("is_contact"))
    )
    return (
        transactions.select("step", "amount", "isfraud", explode_account_roles())
        .filter(F.col("account").isNotNull())
        .unionByName(counterparties, allowMissingColumns=True)
        .groupBy("account")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ],
            *[
                sum_amount(where=condition).alias(name)
                for name, condition in amount_filters.items()
            ],
            F.count_if("is_contact").alias("counterparties"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )


def _trailing_day_window(*partition_cols: str) -> WindowSpec:
    """Return a range window over the current hour and the preceding 23, regardless of gaps."""
    window = Window.partitionBy(*partition_cols).orderBy("hour")
    return window.rangeBetween(1 - HOURS_PER_DAY, Window.currentRow)
