"""SQL fragments shared by the jobs' plain-SQL queries."""

RAW_COLUMNS = """step, type, amount, nameorig, oldbalanceorg, newbalanceorig,
    namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud"""
TYPE_FLAGS = """type = 'CASH_OUT' AS is_cashout, type = 'PAYMENT' AS is_payment,
    type = 'TRANSFER' AS is_transfer, type = 'CASH_IN' AS is_cashin"""

DAY_NO = "(floor((step::BIGINT - 1) / 24) + 1)::INT"
STEP_DAY = "((step % 7 + 7) % 7)::INT"
FRAUD_COUNT = "count(*) FILTER (isfraud = 1)"
NON_FRAUD_COUNT = "count(*) FILTER (isfraud = 0)"
IS_COMPLETE = "amount IS NOT NULL AND type IS NOT NULL AND namedest IS NOT NULL"

DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM transaction_feed)"
HISTORY_AND_FEED = (
    f"(FROM raw_transactions UNION ALL SELECT {RAW_COLUMNS} FROM {DEDUPLICATED_FEED})"
)
LABELLED_EXAMPLES = f"(FROM raw_transactions WHERE {IS_COMPLETE} AND isfraud IN (0, 1))"
LABELLED_SCORES = "(FROM score_log WHERE isfraud IN (0, 1) AND score BETWEEN 0 AND 1)"
LATEST_REVIEWS = """(
    FROM label_reviews WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""


def sum_money(amount: str = "amount", where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(28, 2)"


def share(numerator: str, denominator: str, default: str = "NULL") -> str:
    return (
        f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE, {default})"
    )


FRAUD_LOSS = sum_money(where="isfraud = 1")
PRECISION_AND_RECALL = f"""{share("tp", "tp + fp", "0")} AS precision_fraud,
    {share("tp", "tp + fn", "0")} AS recall_fraud"""


def floored(source: str) -> str:
    return f"""(
    SELECT * REPLACE (greatest(oldbalanceorg, 0) AS oldbalanceorg,
                      greatest(newbalanceorig, 0) AS newbalanceorig,
                      greatest(oldbalancedest, 0) AS oldbalancedest,
                      greatest(newbalancedest, 0) AS newbalancedest)
    FROM {source})"""


def clean_transactions(source: str) -> str:
    return f"""(
    SELECT *,
           (newbalanceorig::DECIMAL(19, 2) - oldbalanceorg)::DECIMAL(19, 2) AS balance_delta,
           {share("balance_delta", "oldbalanceorg", "0")} AS balance_change_ratio,
           namedest[1] IN ('M', 'C') AS is_merchant, {TYPE_FLAGS}
    FROM {floored(source)})"""


def select_features(source: str, passthrough_columns: str) -> str:
    """Build SQL selecting ``passthrough_columns`` and the twelve features from complete rows."""
    return f"""(
    SELECT {passthrough_columns}, amount::DOUBLE AS amount,
           oldbalanceorg::DOUBLE AS oldbalanceorg, newbalanceorig::DOUBLE AS newbalanceorig,
           oldbalancedest::DOUBLE AS oldbalancedest, newbalancedest::DOUBLE AS newbalancedest,
           balance_delta::DOUBLE AS balance_delta, balance_change_ratio,
           is_cashout::DOUBLE AS is_cashout, is_payment::DOUBLE AS is_payment,
           is_transfer::DOUBLE AS is_transfer, is_cashin::DOUBLE AS is_cashin,
           is_merchant::DOUBLE AS is_merchant
    FROM {clean_transactions(source)} WHERE {IS_COMPLETE})"""


def rule_match_condition(txn_alias: str, rule_alias: str) -> str:
    return f"""({rule_alias}.type IS NULL OR {rule_alias}.type = {txn_alias}.type)
    AND {txn_alias}.amount IS NOT NULL
    AND ({rule_alias}.min_amount IS NULL OR {txn_alias}.amount >= {rule_alias}.min_amount)
    AND ({rule_alias}.max_amount IS NULL OR {txn_alias}.amount < {rule_alias}.max_amount)"""


def auc_by(group_columns: str, source: str = LABELLED_SCORES) -> str:
    """Build SQL for class counts and AUC per group, using the Mann-Whitney U statistic."""
    u_statistic = (
        "sum(mid_rank) FILTER (isfraud = 1) - fraud_rows * (fraud_rows + 1) / 2"
    )
    return f"""(
    SELECT {group_columns}, {FRAUD_COUNT} AS fraud_rows, {NON_FRAUD_COUNT} AS honest_rows,
           {share(u_statistic, "fraud_rows * honest_rows")} AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_columns} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_columns}, score) - 1) / 2 AS mid_rank
          FROM {source})
    GROUP BY {group_columns})"""
