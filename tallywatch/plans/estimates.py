"""Approximate metrics with known error bounds, much cheaper to compute than exact ones."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import curves, sketches
from tallywatch.sources.folders import resolve_output_folder
from tallywatch.sources.tables import read_history, read_table
from tallywatch.sources.warehouse import DEFAULT_NAMESPACE, Warehouse


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Write daily sketches and estimate active senders and receivers per day and trailing week."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir), namespace)
    daily_sketches = sketches.daily_account_sketches(read_history(spark, data_dir))
    return sketches.active_accounts(
        warehouse.replace_table("daily_account_sketches", daily_sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by type and label, to help set amount limits."""
    return sketches.amount_quantiles(read_history(spark, data_dir))


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receivers with about 0.25% or more of all transactions, and their estimated counts."""
    return sketches.heavy_receivers(read_history(spark, data_dir))


def approx_daily_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's daily ROC AUC, to monitor degradation in ranking performance."""
    return curves.daily_auc(read_table(spark, data_dir, "score_log"))
