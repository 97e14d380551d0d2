"""Jobs that backtest fraud controls against historical transactions."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import controls
from tallywatch.plans import sql_terms as sql
from tallywatch.sources.tables import read_history, read_table


def control_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate type and amount rule against the transaction history."""
    rules = read_table(spark, data_dir, "control_rules")
    return controls.rule_backtest(read_history(spark, data_dir), rules)


CONTROL_RULE_BACKTEST_SQL = f"""
WITH screened AS (
    SELECT *, (SELECT count(*) FROM control_rules r WHERE {sql.rule_match_condition("t", "r")}) AS rules_hit
    FROM raw_transactions t)
SELECT rule_id, count(amount) AS hit_txn, {sql.FRAUD_COUNT} AS fraud_hit, {sql.NON_FRAUD_COUNT} AS honest_hit,
       {sql.FRAUD_LOSS} AS loss_stopped,
       count(*) FILTER (isfraud = 1 AND rules_hit = 1) AS sole_fraud_hit,
       {sql.share(sql.FRAUD_COUNT, f"(SELECT {sql.FRAUD_COUNT} FROM raw_transactions)")} AS fraud_recall
FROM control_rules r LEFT JOIN screened t ON {sql.rule_match_condition("t", "r")} GROUP BY rule_id"""


def control_rule_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select overlapping rules while each saves more than its false positives cost."""
    rules, costs = (
        read_table(spark, data_dir, name) for name in ("control_rules", "alarm_costs")
    )
    return controls.select_rules(read_history(spark, data_dir), rules, costs)


def limit_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: senders whose below-limit payments sum to the limit or more in a day."""
    rules = read_table(spark, data_dir, "control_rules")
    return controls.limit_structuring(read_history(spark, data_dir), rules)


LIMIT_STRUCTURING_SQL = f"""
SELECT nameorig, {sql.DAY_NO} AS day_no, type, amount_limit, count(*) AS total_txn,
       {sql.sum_money()} AS total_amount, {sql.FRAUD_COUNT} AS fraud_txn
FROM (SELECT *, (SELECT min(coalesce(min_amount, 0)) FROM control_rules r
                 WHERE (r.type = t.type OR r.type IS NULL) AND max_amount IS NULL) AS amount_limit
      FROM raw_transactions t)
WHERE nameorig IS NOT NULL AND step IS NOT NULL AND amount > 0 AND amount < amount_limit
GROUP BY 1, 2, 3, 4 HAVING total_amount >= amount_limit"""


def known_receiver_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily savings and cost of blocking each receiver after its first fraud."""
    return controls.receiver_block_backtest(read_history(spark, data_dir))


KNOWN_RECEIVER_BACKTEST_SQL = f"""
WITH screened AS (
    SELECT *, EXISTS (FROM raw_transactions e
                      WHERE e.isfraud = 1 AND e.namedest = t.namedest AND e.step < t.step)
              AS blocked
    FROM raw_transactions t WHERE step IS NOT NULL)
SELECT {sql.DAY_NO} AS day_no, {sql.FRAUD_COUNT} AS fraud_txn,
       count(*) FILTER (blocked AND isfraud = 1) AS blocked_fraud,
       count(*) FILTER (blocked AND isfraud = 0) AS blocked_honest,
       {sql.sum_money(where="blocked AND isfraud = 1")} AS loss_stopped,
       {sql.sum_money(where="blocked AND isfraud = 0")} AS honest_amount_stopped,
       count(DISTINCT namedest) FILTER (isfraud = 1 AND NOT blocked) AS new_receivers
FROM screened GROUP BY 1"""


def upstream_flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the upstream system's fraud flag against the labels, as a baseline for models."""
    return controls.upstream_flag_quality(read_history(spark, data_dir))


UPSTREAM_FLAG_QUALITY_SQL = f"""
SELECT type, count(*) FILTER (isflaggedfraud = 1 AND isfraud = 1) AS tp,
       count(*) FILTER (isflaggedfraud = 1 AND isfraud = 0) AS fp,
       {sql.FRAUD_COUNT} - tp AS fn, {sql.NON_FRAUD_COUNT} - fp AS tn, {sql.PRECISION_AND_RECALL},
       {sql.sum_money(where="isfraud = 1 AND isflaggedfraud IS DISTINCT FROM 1")} AS missed_loss
FROM raw_transactions WHERE isfraud IN (0, 1) GROUP BY type"""
