"""Sender segmentation, for comparing an account's activity with its peer group."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.measures import sum_amount
from tallywatch.models.layout import repartition_for_training
from tallywatch.models.scaling import Scaler
from tallywatch.models.splitting import SEED
from tallywatch.sources.folders import frees_scratch, materialize

RISKY_TYPES = ("TRANSFER", "CASH_OUT")

_SEGMENT_FEATURES = ("activity", "volume", "riskiness")
_SINGLE_TASK_ROWS = 10_000


@frees_scratch
def segment_senders(
    transactions: DataFrame, segments: int = 8, seed: int = SEED
) -> DataFrame:
    """Cluster senders with k-means on transaction frequency, volume and risk.

    The features are log transaction count, log gross amount and the share of risky types, each
    standardised across senders. ``distance`` is the Euclidean distance to the segment's centroid.
    """
    senders = materialize(
        transactions.filter(F.col("nameorig").isNotNull())
        .withColumn("amount", F.abs("amount"))
        .groupBy("nameorig")
        .agg(
            F.count("*").alias("total_txn"),
            sum_amount().alias("gross_amount"),
            (F.count_if(F.col("type").isin(*RISKY_TYPES)) / F.count("*")).alias(
                "risky_share"
            ),
        )
    )
    feature_exprs = [
        F.log1p("total_txn"),
        F.log1p("gross_amount"),
        F.col("risky_share"),
    ]
    sender_features = senders.withColumns(
        dict(zip(_SEGMENT_FEATURES, feature_exprs, strict=True))
    )
    scaler = Scaler.fit(sender_features, _SEGMENT_FEATURES)
    if all(stats.is_constant for stats in scaler.spreads.values()):
        return senders.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    assembler = VectorAssembler(inputCols=_SEGMENT_FEATURES, outputCol="features")
    assembled = assembler.transform(scaler.transform(sender_features))
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(
        repartition_for_training(
            assembled,
            senders.count(),
            _SINGLE_TASK_ROWS,
            ["nameorig"],
            kept=["features"],
        )
    )

    clustered = model.transform(assembled)
    centroids = clustered.groupBy("segment").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in _SEGMENT_FEATURES]
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in _SEGMENT_FEATURES
    )
    # The centroids are safe to broadcast: there is only one row per segment.
    return clustered.join(F.broadcast(centroids), "segment").select(
        *senders.columns, "segment", F.sqrt(squared_distance).alias("distance")
    )
