"""Test reports and analyses against hand-computed results for nulls, ties and window boundaries."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallywatch.models.drift import feature_drift
from tallywatch.operators import (
    accounts,
    controls,
    curves,
    dashboard,
    evaluation,
    quality,
)
from tests.builders import make_dataframe, make_transaction, transfer
from tests.comparing import assert_same_rows

NOON = datetime(2025, 2, 1, 12)


def table(spark, columns: str, *rows: tuple, name: str = "raw_transactions"):
    """Build a DataFrame from the given rows, using defaults for unspecified transaction columns."""
    records = [
        make_transaction(**dict(zip(columns.split(), row, strict=True))) for row in rows
    ]
    return make_dataframe(spark, records, name)


def rules(spark, *rows: tuple):
    rows_with_ids = [(rule_id, *row) for rule_id, row in enumerate(rows, start=1)]
    return table(
        spark,
        "rule_id type min_amount max_amount",
        *rows_with_ids,
        name="control_rules",
    )


@pytest.fixture
def history(spark):
    return table(
        spark,
        "step type amount nameorig namedest isfraud",
        (1, "TRANSFER", 100, "A", "X", 1),
        (1, "TRANSFER", 100, "A", "X", 1),
        (1, "PAYMENT", 40, "A", "Y", None),
        (24, "PAYMENT", 10, "B", "Y", 0),
        (25, "CASH_OUT", 200, None, "W", 1),
        (26, None, None, "C", None, 1),
        (None, "DEBIT", 5, "D", "Z", None),
    )


@pytest.fixture
def scores(spark):
    return table(
        spark,
        "model_name txn_id score amount isfraud",
        ("m", 1, 0.9, 500, 1),
        ("m", 2, 0.9, 20, 0),
        ("m", 3, 0.5, 100, 1),
        ("m", 4, 0.6, 30, 0),
        ("m", 4, 0.1, 30, 0),
        ("m", 5, -1.0, 99, 1),
        ("m", 6, None, 99, 1),
        ("quiet", 7, 0.2, None, 0),
        ("quiet", 8, 0.8, 1, None),
        name="score_log",
    )


def test_headline_figures(history):
    assert dashboard.headline_figures(history).collect() == [(7, 5, 4, 0.8, 455, 400)]


def test_top_receivers_sorts_null_loss_first_and_breaks_ties_by_name(history):
    assert dashboard.top_receivers(history, 2).collect() == [
        (None, 1, 1, None),
        ("W", 1, 0, 200),
    ]


def test_shares_by_type(history):
    assert_same_rows(
        dashboard.share_by_type(history).collect(),
        [
            ("TRANSFER", 2, 0.5, 200, 0.5),
            ("CASH_OUT", 1, 0.25, 200, 0.5),
            (None, 1, 0.25, 0, 0.0),
            ("PAYMENT", 0, 0.0, 0, 0.0),
            ("DEBIT", 0, 0.0, 0, 0.0),
        ],
    )


def test_drill_through_does_not_duplicate_rows_matching_multiple_selections(
    spark, history
):
    filters = [
        ("type", "TRANSFER"),
        ("namedest", "X"),
        ("nameorig", "D"),
        ("nameorig", "D"),
    ]
    filters += [("nameorig", None), ("namedest", "y"), ("step", "24")]
    selections_df = table(
        spark, "picked_field picked_value", *filters, name="drill_selections"
    )
    result_df = dashboard.drill_through(history, selections_df).select(
        "nameorig", "amount"
    )
    assert_same_rows(result_df.collect(), [("A", 100), ("A", 100), ("D", 5)])


def test_filter_totals_distinguishes_null_group_keys_from_subtotals(history):
    totals_df = dashboard.filter_totals(history)
    assert_same_rows(
        totals_df.filter("grain IN ('day', 'all') OR type = 'PAYMENT'").collect(),
        [
            ("all", None, None, 7, 4, 400, 4, 4),
            ("day", 1, None, 4, 2, 200, 2, 2),
            ("day", 2, None, 2, 2, 200, 1, 1),
            ("day", None, None, 1, 0, 0, 1, 1),
            ("type", None, "PAYMENT", 2, 0, 0, 2, 1),
            ("day_type", 1, "PAYMENT", 2, 0, 0, 2, 1),
        ],
    )


def test_classification_report(scores):
    assert_same_rows(
        evaluation.classification_report(scores).collect(),
        [
            ("m", "0", 1 / 2, 1 / 3, 0.4, 3, 0.4),
            ("m", "1", 1 / 3, 1 / 2, 0.4, 2, 0.4),
            ("m", "macro avg", 5 / 12, 5 / 12, 0.4, 5, 0.4),
            ("m", "weighted avg", 13 / 30, 0.4, 0.4, 5, 0.4),
            ("quiet", "0", 1.0, 1.0, 1.0, 1, 1.0),
            ("quiet", "1", 0.0, 0.0, 0.0, 0, 1.0),
            ("quiet", "macro avg", 0.5, 0.5, 0.5, 1, 1.0),
            ("quiet", "weighted avg", 1.0, 1.0, 1.0, 1, 1.0),
        ],
    )


def test_review_queue_uses_max_score_and_breaks_ties_by_id(scores):
    assert_same_rows(
        evaluation.review_queue(scores, 3).drop("amount").collect(),
        [("m", 1, 1, 0.9), ("m", 2, 2, 0.9), ("m", 3, 4, 0.6), ("quiet", 1, 8, 0.8)]
        + [("quiet", 2, 7, 0.2)],
    )


def test_cheapest_cutoffs_breaks_cost_ties_by_highest_cutoff(scores):
    assert_same_rows(
        curves.cheapest_cutoffs(scores, [10, 100, 500]).collect(),
        [("m", 10, 0.5, 2, 2, 580), ("m", 100, 0.9, 1, 1, 400)],
    )


def test_velocity_window_excludes_payments_after_24_hours(spark):
    payments = [
        (1, "X", 1),
        (2, "Y", None),
        (24, "Y", 4),
        (25, None, 8),
        (None, "Z", 16),
    ]
    assert_same_rows(
        accounts.velocity(table(spark, "step namedest amount", *payments)).collect(),
        [
            ("C1", 1, 1, 1, 1, 1, None),
            ("C1", 2, 1, 2, 1, 2, 1),
            ("C1", 24, 1, 3, 5, 2, 22),
            ("C1", 25, 1, 3, 12, 1, 1),
        ],
    )


def test_watch_list_uses_lower_median_and_exclusive_threshold(spark):
    amounts = [1, 2, 2, 3, 20, "20.01", 0, -5, None]
    df = make_dataframe(
        spark, [make_transaction(amount=amount, isfraud=1) for amount in amounts]
    )
    assert accounts.watch_list(df, 6, 10).collect() == [
        ("C1", 6, 2, 1, Decimal("20.01"), 1)
    ]
    assert accounts.watch_list(df, 7, 10).isEmpty()


def test_cashout_funding_window_covers_current_and_previous_23_hours(spark):
    cashouts = [
        make_transaction(type="CASH_OUT", nameorig="M", step=step)
        for step in (4, 5, 28, 29)
    ]
    rows = [transfer("A", "M", 5), transfer("B", "M", 6, amount=None), *cashouts]
    result_df = accounts.cashout_funding(make_dataframe(spark, rows))
    assert_same_rows(
        result_df.select(
            "step", "transfers_in", "amount_in", "hours_since", "same_amount"
        ).collect(),
        [(5, 1, 10, 0, True), (28, 2, 10, 22, True), (29, 1, 0, 23, False)],
    )


def test_payee_is_new_throughout_first_hour(spark):
    df = table(spark, "step isfraud", (3, 1), (3, 0), (4, 0), (5, None), (None, 1))
    assert_same_rows(
        accounts.new_payee_risk(df).collect(),
        [("PAYMENT", True, 2, 1, 0.5, 10), ("PAYMENT", False, 1, 0, 0.0, 0)],
    )


def test_amount_band_lower_bound_is_inclusive(spark):
    rows = [
        ("0.99", 0),
        (1, 0),
        ("9.99", 0),
        (10, 1),
        (99, 0),
        (0, 1),
        (None, 1),
        (50, None),
    ]
    assert_same_rows(
        dashboard.by_amount_band(table(spark, "amount isfraud", *rows))
        .drop("type")
        .collect(),
        [(0, 1, 0, 0.0, 0), (1, 2, 0, 0.0, 0), (10, 2, 1, 0.5, 10)],
    )


def test_structuring_uses_lower_of_type_specific_and_global_limits(spark):
    limit_rules = [(None, 100, None), ("TRANSFER", 50, None), ("CASH_OUT", 500, None)]
    non_limit_rules = [("PAYMENT", 10, 20), ("DEBIT", None, None)]
    payments_df = table(
        spark,
        "type step amount",
        *[
            ("TRANSFER", 1, 25),
            ("TRANSFER", 24, 25),
            ("TRANSFER", 24, 50),
            ("TRANSFER", 25, 49),
        ],
        *[(txn_type, 1, 60) for txn_type in ("CASH_OUT", "PAYMENT", "DEBIT", None)] * 2,
    )
    assert_same_rows(
        controls.limit_structuring(
            payments_df, rules(spark, *limit_rules, *non_limit_rules)
        ).collect(),
        [("C1", 1, "TRANSFER", 50, 2, 50, 0)]
        + [
            ("C1", 1, txn_type, 100, 2, 120, 0)
            for txn_type in ("CASH_OUT", "PAYMENT", None)
        ],
    )


def test_rule_selection_excludes_rows_matched_by_previously_selected_rules(spark):
    candidates_df = rules(
        spark, ("A", None, None), *[(None, 100, None)] * 2, ("B", 1, 100)
    )
    alarm_costs = [("A", 3), ("A", 5), ("B", None), (None, 20), ("a", 999)]
    payments = [("A", 200, 1), ("A", 30, 1), ("A", 10, 0), ("A", 999, None)]
    payments += [("B", 100, 1), ("B", 150, 0), ("B", 20, 1), ("B", 50, 0)]
    assert controls.select_rules(
        table(spark, "type amount isfraud", *payments),
        candidates_df,
        table(spark, "type cost", *alarm_costs, name="alarm_costs"),
    ).collect() == [(1, 2, 2, 1, 300, 20, 280, 280), (2, 1, 1, 1, 30, 5, 25, 305)]


def test_common_merchants_counts_victims_who_paid_1_to_168_hours_before_first_fraud(
    spark,
):
    payments = [("A", 32), ("A", 40), ("B", 199), ("C", 31), ("D", 200)]
    rows = [make_transaction(nameorig=name, step=step) for name, step in payments]
    rows += [
        transfer(name, "thief", step, isfraud=1)
        for name in "ABCD"
        for step in (200, 300)
    ]
    assert accounts.common_merchants(make_dataframe(spark, rows)).collect() == [
        ("M1", 4, 2, 40, 2.0, 0.0)
    ]


def test_auc_differences_uses_only_transactions_scored_by_both_models(spark):
    labels = [1, 1, 0, 0, 1]
    model_scores = {"a": [0.9, 0.8, 0.2, 0.1, 0.0], "b": [0.9, 0.3, 0.5, 0.3]}
    rows = [
        (name, txn, score, labels[txn])
        for name in model_scores
        for txn, score in enumerate(model_scores[name])
    ]
    score_log_df = table(
        spark, "model_name txn_id score isfraud", *rows, name="score_log"
    )
    result_df = curves.auc_differences(score_log_df)
    assert_same_rows(
        result_df.collect(), [("a", "b", 2, 2, 1.0, 0.625, (10 / 64) ** 0.5, False)]
    )


def test_feature_drift_computes_ks_statistic(spark):
    baseline_df = table(spark, "amount", (1,), (2,), (2,), (3,), (None,))
    drift_df = feature_drift(baseline_df, table(spark, "amount", (2,), (4,)))
    metrics_by_feature = {
        feature: tuple(metrics) for feature, *metrics in drift_df.collect()
    }
    assert metrics_by_feature["amount"] == (4, 2, 2.0, 3.0, 0.5)
    assert metrics_by_feature["is_payment"] == (4, 2, 1.0, 1.0, 0.0)


def test_message_is_late_only_when_delay_exceeds_one_hour(spark):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    messages = [
        (1, NOON - hour, 0),
        (1, NOON - hour, 0),
        (2, NOON - hour - microsecond, None),
    ]
    messages += [(3, NOON + microsecond, 1), (4, None, 0)]
    feed_rows = [(*message, NOON) for message in messages]
    feed_df = table(
        spark, "txn_id occurred_at isfraud sent_at", *feed_rows, name="transaction_feed"
    )
    assert quality.feed_health(feed_df).collect() == [
        (date(2025, 2, 1), 4, 1, 1, 1, 1, 1)
    ]


def test_label_maturity_uses_timestamp_of_latest_non_null_verdict(spark):
    payments = [(1, NOON, 0), (2, NOON, None), (3, NOON, 1), (4, None, 0)]
    verdicts = [(1, 1, 1, 0), (2, 1, 3, 0), (3, 1, 3, 1), (4, 2, 0.5, 0), (5, 3, 1, 1)]
    verdicts += [(6, 3, 9, None), (7, 4, 1, 1), (8, 404, 1, 1)]
    reviews = [
        (review_id, txn, NOON + timedelta(days), verdict)
        for review_id, txn, days, verdict in verdicts
    ]
    result_df = quality.label_maturity(
        table(spark, "txn_id occurred_at isfraud", *payments, name="transaction_feed"),
        table(
            spark,
            "review_id txn_id reviewed_at verdict",
            *reviews,
            name="label_reviews",
        ),
    )
    assert_same_rows(result_df.collect(), [(1, 2, 1, 0.5), (3, 1, 1, 1.0)])
