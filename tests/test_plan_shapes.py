"""Physical plan checks for performance problems that would not show up on small inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from tallywatch.operators.cleaning import clean
from tallywatch.plans import (
    controls,
    dashboard,
    evaluation,
    investigation,
    quality,
    reporting,
)
from tallywatch.sources.batch_tables import TotalsTable, UpsertTable


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_executed_plan(reporting.top_fraud_senders(spark, sample_dir))
    assert "EqualTo(isfraud,1)" in plan
    assert "struct<amount:decimal(18,2),nameorig:string,isfraud:int>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("kind", [UpsertTable, TotalsTable])
def test_keyed_table_pushes_key_filter_down_to_file_scan(spark, tmp_path, kind):
    df = spark.range(5).selectExpr("id", "id AS value")
    table = kind(spark, str(tmp_path), df.schema, ["id"])
    for batch in range(2):
        table.write(batch, df)
    assert "GreaterThan(id,3)" in get_executed_plan(table.read().filter("id > 3"))


def test_risk_ranking_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(evaluation.risk_ranking(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        quality.data_quality_profile,
        investigation.account_flows,
        investigation.sender_velocity,
        evaluation.model_agreement,
        evaluation.threshold_sweep,
    ],
)
def test_job_avoids_self_joins(spark, sample_dir, job):
    assert "Join" not in get_executed_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        controls.control_rule_backtest,
        dashboard.drill_through,
        investigation.cashout_funding,
    ],
)
def test_large_lookups_use_equi_joins_with_salted_hot_keys(
    spark, as_if_large, sample_dir, job
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert all("_piece" in join for join in re.findall(r"SortMergeJoin .*", plan))
    assert all("_hot_key" in join for join in re.findall(r"BroadcastHashJoin .*", plan))
