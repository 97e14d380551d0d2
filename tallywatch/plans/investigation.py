"""Fraud investigation jobs: anomaly detection, fund tracing and account network analysis."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.models import anomalies, segments
from tallywatch.operators import accounts, network
from tallywatch.plans import sql_terms as sql
from tallywatch.sources.tables import read_history

_VALID_TRANSFERS_SQL = """(
    FROM raw_transactions
    WHERE type = 'TRANSFER' AND amount > 0 AND nameorig IS NOT NULL AND namedest IS NOT NULL)"""


def sender_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent senders with payments of more than 50 times their median amount."""
    return accounts.watch_list(read_history(spark, data_dir))


SENDER_WATCH_LIST_SQL = f"""
WITH senders AS (
    SELECT nameorig, count(*) AS total_txn,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM raw_transactions WHERE amount > 0 GROUP BY nameorig)
SELECT nameorig, total_txn, median_amount, count(*) AS abnormal_txn,
       {sql.sum_money()} AS abnormal_amount, {sql.FRAUD_COUNT} AS abnormal_fraud
FROM raw_transactions JOIN senders USING (nameorig)
WHERE total_txn >= 10 AND amount > 50 * median_amount::DECIMAL(28, 2) GROUP BY ALL"""


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour transaction velocity for each sender and active hour."""
    return accounts.velocity(read_history(spark, data_dir))


SENDER_VELOCITY_SQL = f"""
WITH active AS (
    SELECT nameorig, step, count(*) AS step_txn,
           step::BIGINT - lag(step) OVER (PARTITION BY nameorig ORDER BY step) AS idle_hours
    FROM raw_transactions WHERE step IS NOT NULL GROUP BY nameorig, step)
SELECT a.nameorig, a.step, step_txn, count(*) AS txn_24h, {sql.sum_money()} AS amount_24h,
       count(DISTINCT namedest) AS receivers_24h, idle_hours
FROM active a JOIN raw_transactions t
  ON t.nameorig = a.nameorig AND a.step::BIGINT - t.step BETWEEN 0 AND 23
GROUP BY ALL"""


def cashout_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transfers received by each cash-out's sender in the trailing 24 hours."""
    return accounts.cashout_funding(read_history(spark, data_dir))


CASHOUT_FUNDING_SQL = f"""
SELECT c.step, c.nameorig, c.namedest, c.amount, c.isfraud, count(*) AS transfers_in,
       {sql.sum_money("t.amount")} AS amount_in, c.step - max(t.step) AS hours_since,
       coalesce(bool_or(t.amount = c.amount), false) AS same_amount
FROM (SELECT *, row_number() OVER () AS row_no FROM raw_transactions WHERE type = 'CASH_OUT') c
JOIN raw_transactions t
  ON t.type = 'TRANSFER' AND t.namedest = c.nameorig AND c.step::BIGINT - t.step BETWEEN 0 AND 23
GROUP BY row_no, 1, 2, 3, 4, 5"""


def new_payee_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud rates for payments to new and existing payees, by transaction type."""
    return accounts.new_payee_risk(read_history(spark, data_dir))


NEW_PAYEE_RISK_SQL = f"""
SELECT type,
       NOT EXISTS (FROM raw_transactions e
                   WHERE e.nameorig = t.nameorig AND e.namedest = t.namedest AND e.step < t.step)
           AS new_payee,
       count(isfraud) AS labelled_txn, {sql.FRAUD_COUNT} AS fraud_txn,
       {sql.share("fraud_txn", "labelled_txn")} AS fraud_rate, {sql.FRAUD_LOSS} AS fraud_loss
FROM raw_transactions t
WHERE nameorig IS NOT NULL AND namedest IS NOT NULL AND step IS NOT NULL GROUP BY 1, 2"""


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants paid by multiple victims in the week before each victim's first fraud."""
    return accounts.common_merchants(read_history(spark, data_dir))


COMPROMISED_MERCHANTS_SQL = f"""
WITH timed AS (FROM raw_transactions WHERE nameorig IS NOT NULL AND step IS NOT NULL),
defrauded AS (
    SELECT nameorig, min(step)::BIGINT AS first_fraud, {sql.sum_money()} AS loss
    FROM timed WHERE isfraud = 1 GROUP BY 1),
customers AS (
    SELECT namedest, nameorig, loss, bool_or(first_fraud - step BETWEEN 1 AND 168) AS victim
    FROM timed LEFT JOIN defrauded USING (nameorig)
    WHERE type = 'PAYMENT' AND namedest IS NOT NULL GROUP BY ALL),
merchants AS (
    SELECT namedest, count(*) AS payers, count(*) FILTER (victim) AS victims,
           {sql.sum_money("loss", "victim")} AS victim_loss
    FROM customers GROUP BY 1)
SELECT * EXCLUDE (p), payers * p AS expected_victims,
       (victims - expected_victims) / nullif(sqrt(expected_victims * (1 - p)), 0) AS z_score
FROM (SELECT *, sum(victims) OVER () / sum(payers) OVER () AS p FROM merchants)
WHERE victims >= 2"""


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's inflows and outflows to help identify money mules."""
    return accounts.flows(read_history(spark, data_dir))


ACCOUNT_FLOWS_SQL = f"""
SELECT account, count(*) FILTER (sends) AS sent_txn, count(*) FILTER (NOT sends) AS received_txn,
       {sql.sum_money(where="sends")} AS sent_amount, {sql.sum_money(where="NOT sends")} AS received_amount,
       {sql.sum_money(where="sends AND isfraud = 1")} AS fraud_sent,
       {sql.sum_money(where="NOT sends AND isfraud = 1")} AS fraud_received,
       count(DISTINCT other) FILTER (other <> account) AS counterparties,
       min(step) AS first_step, max(step) AS last_step
FROM (SELECT nameorig AS account, namedest AS other, true AS sends, * FROM raw_transactions
      UNION ALL SELECT namedest, nameorig, false, * FROM raw_transactions)
WHERE account IS NOT NULL GROUP BY account"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into fraud rings, the connected components of the fraud transaction graph."""
    return network.fraud_rings(read_history(spark, data_dir))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE
frauds AS (
    FROM raw_transactions WHERE isfraud = 1 AND nameorig IS NOT NULL AND namedest IS NOT NULL),
links(a, b) AS (SELECT nameorig, namedest FROM frauds UNION SELECT namedest, nameorig FROM frauds),
reach(account, origin) AS (
    SELECT a, a FROM links
    UNION SELECT b, origin FROM reach JOIN links ON a = account AND origin < b),
members AS (SELECT account, min(origin) AS ring_id FROM reach GROUP BY account),
rings AS (
    SELECT ring_id, count(*) AS ring_txn, {sql.sum_money()} AS ring_loss
    FROM frauds JOIN members ON account = nameorig GROUP BY ring_id)
SELECT account, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_accounts, ring_txn, ring_loss
FROM members JOIN rings USING (ring_id)"""


def money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every account stolen funds could have reached via transfers, with the earliest step."""
    return network.money_trail(read_history(spark, data_dir))


MONEY_TRAIL_SQL = f"""
WITH RECURSIVE
transfers AS (FROM {_VALID_TRANSFERS_SQL} WHERE step IS NOT NULL),
arrivals(account, since) AS (
    SELECT namedest, step FROM transfers WHERE isfraud = 1
    UNION
    SELECT namedest, step FROM arrivals JOIN transfers ON nameorig = account AND step >= since)
SELECT namedest AS account, min(step) AS first_step, count(*) AS tainted_txn,
       {sql.FRAUD_COUNT} > 0 AS direct
FROM transfers
WHERE isfraud = 1 OR EXISTS (FROM arrivals WHERE account = nameorig AND since <= step)
GROUP BY namedest"""


def account_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account risk using personalized PageRank over transfers, seeded by fraud receivers."""
    return network.risk_spread(read_history(spark, data_dir))


ACCOUNT_RISK_SPREAD_SQL = f"""
WITH RECURSIVE
transfers AS (
    SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY nameorig) AS share FROM {_VALID_TRANSFERS_SQL}),
accounts AS (
    SELECT account, bool_or(seeds) AS is_seed,
           {sql.share("is_seed::INT", "sum(is_seed::INT) OVER ()", "0")} AS seed_share
    FROM (SELECT nameorig AS account, false AS seeds FROM transfers
          UNION ALL SELECT namedest, coalesce(isfraud = 1, false) FROM transfers)
    GROUP BY account),
spread(iteration, account, risk) AS (
    SELECT 0, account, seed_share FROM accounts
    UNION ALL
    SELECT iteration + 1, account,
           coalesce(received, 0) + seed_share * (1 - coalesce(sum(received) OVER (), 0))
    FROM spread JOIN accounts USING (account)
    LEFT JOIN (SELECT namedest, sum(0.85 * risk * share) AS received
               FROM spread JOIN transfers ON nameorig = account GROUP BY namedest)
           ON namedest = account
    WHERE iteration < 20)
SELECT account, is_seed, risk FROM spread JOIN accounts USING (account) WHERE iteration = 20"""


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into eight behavioural segments, with each one's distance from its peers."""
    return segments.segment_senders(read_history(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its type, to detect unlabelled fraud."""
    return anomalies.score_anomalies(read_history(spark, data_dir))
