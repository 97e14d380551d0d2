"""Account graph algorithms: fraud ring detection, stolen fund tracing and risk propagation.

Each iteration is materialized in the shared folder to truncate lineage and survive executor loss,
then released once the next one is written. Joins against the edges use the skew handling in
``joins``, because a hub account may appear in a large share of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.measures import is_fraud, sum_amount, ratio, total
from tallywatch.functions.roles import account_pair, explode_account_roles, is_sender
from tallywatch.operators.joins import PinnedRows, lookup_join, materialise_if_large
from tallywatch.schema import INTEGER, STRING, build_schema
from tallywatch.sources.batch_tables import BUCKET_BYTES, KeyedTable
from tallywatch.sources.folders import (
    frees_scratch,
    materialize,
    release_materialized,
    create_scratch_folder,
)

# The step from which an account's outgoing transfers are tainted, and its previously known value.
_REACHED_SCHEMA = build_schema(nameorig=STRING, since=INTEGER, known_since=INTEGER)


@frees_scratch
def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Return each account involved in a fraudulent transaction, with its fraud ring and ring totals.

    A ring is a connected component of the fraud graph, identified by its minimum account ID.
    """
    fraud_txns = transactions.filter(is_fraud() & _has_both_accounts())
    is_sender_row = is_sender()
    account_totals = (
        fraud_txns.select("amount", explode_account_roles())
        .groupBy("account")
        .agg(
            F.count_if(is_sender_row).alias("txn"),
            sum_amount(where=is_sender_row).alias("loss"),
        )
    )
    members = materialize(
        connected_components(fraud_txns).join(account_totals, "account")
    )
    rings = members.groupBy("component").agg(
        F.min("account").alias("ring_id"),
        F.count("*").alias("ring_accounts"),
        total("txn").alias("ring_txn"),
        sum_amount("loss").alias("ring_loss"),
    )
    accounts = members.select("account", "component")
    return lookup_join(accounts, rings, ["component"]).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``account`` in the ``nameorig``-``namedest`` edges with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each account is mapped to the
    account with the lowest seeded hash among itself and its neighbours, and self-loops are dropped.
    The graph shrinks by a constant factor per iteration, so even a chain needs only a logarithmic
    number of iterations.
    """
    edges = materialize(_to_undirected(edges))
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        mapping = materialize(_lowest_neighbour(edges, seed=len(contractions)))
        contractions.append(mapping)
        contracted_edges = _relabel(
            _relabel(edges, "nameorig", mapping), "namedest", mapping
        )
        remaining_edges = materialize(
            _to_undirected(
                contracted_edges.filter(F.col("nameorig") != F.col("namedest"))
            )
        )
        release_materialized(edges)
        edges = remaining_edges

    labels = contractions.pop()
    for mapping in reversed(contractions):
        labels = _relabel(mapping, "component", materialise_if_large(labels))
    return labels


@frees_scratch
def money_trail(transactions: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return each account that stolen funds could have reached by transfer, and the earliest step.

    A transfer is tainted if it is fraudulent, or if its sender received a tainted transfer at or
    before that step. Each hop expands the frontier of accounts that were newly reached, or reached
    earlier than previously known, until it is empty. Transfers and reached accounts are bucketed
    by account, so a hop reads its frontier's buckets and writes only the next frontier.
    """
    spark = transactions.sparkSession
    key_cols = ["nameorig"]
    edges = (
        _filter_transfers(transactions)
        .filter(F.col("step").isNotNull())
        .select(
            "nameorig",
            "namedest",
            "step",
            F.col("isfraud").eqNullSafe(1).alias("direct"),
        )
    )
    transfers = KeyedTable(
        spark, create_scratch_folder(spark), edges.schema, key_cols, None, bucket_bytes
    )
    reached = KeyedTable(
        spark,
        create_scratch_folder(spark),
        _REACHED_SCHEMA,
        key_cols,
        None,
        bucket_bytes,
    )
    transfers.write(None, edges)

    is_sender_tainted = F.col("step") >= F.col("since")
    tainted = transfers.read().filter("direct")
    while True:
        reached.write(None, _earlier_arrivals(tainted, reached))
        frontier = reached.read_latest()
        if not frontier.inputFiles():
            break
        outgoing = lookup_join(transfers.read_buckets(frontier), frontier, key_cols)
        tainted = outgoing.filter(
            ~F.col("direct") & is_sender_tainted & _is_new_or_earlier("step")
        )
    earliest_arrivals = (
        reached.read().groupBy(*key_cols).agg(F.min("since").alias("since"))
    )
    return (
        lookup_join(transfers.read(), earliest_arrivals, key_cols, "left")
        .filter(F.col("direct") | is_sender_tainted)
        .groupBy(F.col("namedest").alias("account"))
        .agg(
            F.min("step").alias("first_step"),
            F.count("*").alias("tainted_txn"),
            F.bool_or("direct").alias("direct"),
        )
    )


@frees_scratch
def risk_spread(
    transactions: DataFrame, iterations: int = 20, passed_on: float = 0.85
) -> DataFrame:
    """Run personalised PageRank over transfers, seeded at the receivers of fraudulent transfers.

    ``passed_on`` is the damping factor: in each iteration an account propagates that fraction of
    its risk to its receivers, weighted by amount sent. All remaining risk is redistributed evenly
    across the seeds.
    """
    edges = materialize(
        _filter_transfers(transactions)
        .groupBy("nameorig", "namedest")
        .agg(
            F.sum("amount").alias("amount"),
            (F.count_if(is_fraud()) > 0).alias("has_fraud"),
        )
    )
    sender_totals = edges.groupBy("nameorig").agg(F.sum("amount").alias("sent"))
    edge_weights = materialize(
        lookup_join(edges, sender_totals, ["nameorig"]).select(
            "nameorig", "namedest", (passed_on * ratio("amount", "sent")).alias("share")
        )
    )
    seeds = materialize(
        edges.filter("has_fraud").select("namedest").distinct().toDF("account")
    )
    seed_count = seeds.count()

    def distribute_to_seeds(total_risk: float) -> DataFrame:
        return seeds.withColumn("risk", F.lit(total_risk / max(seed_count, 1)))

    # An account's risk is the sum of its rows: one for incoming risk and one for its seed share.
    risk = incoming_risk = distribute_to_seeds(1.0)
    with PinnedRows(edge_weights, ["nameorig"]) as outgoing:
        for _ in range(iterations if seed_count else 0):
            contributions = materialize(
                outgoing.join(risk.toDF("nameorig", "risk"))
                .groupBy(F.col("namedest").alias("account"))
                .agg(F.sum(F.col("risk") * F.col("share")).alias("risk"))
            )
            release_materialized(incoming_risk)
            incoming_risk = contributions
            teleport_mass = 1.0 - (incoming_risk.agg(F.sum("risk")).first()[0] or 0.0)
            risk = incoming_risk.unionByName(distribute_to_seeds(teleport_mass))

    accounts = edges.select("has_fraud", explode_account_roles()).select(
        "account", (F.col("has_fraud") & ~is_sender()).alias("is_seed")
    )
    return (
        accounts.unionByName(risk, allowMissingColumns=True)
        .groupBy("account")
        .agg(
            F.bool_or("is_seed").alias("is_seed"),
            F.coalesce(F.sum("risk"), F.lit(0.0)).alias("risk"),
        )
    )


def _earlier_arrivals(tainted: DataFrame, reached: KeyedTable) -> DataFrame:
    """Return receivers of ``tainted`` transfers that are new or reached earlier than recorded.

    A single aggregation computes both the new and the recorded step, so each hop needs only one
    shuffle, and transfers to a hub account are partially aggregated before it.
    """
    arrivals = tainted.select("namedest", "step").toDF("nameorig", "since")
    known_arrivals = reached.read_buckets(arrivals).select(
        "nameorig", F.col("since").alias("known_since")
    )
    return (
        arrivals.unionByName(known_arrivals, allowMissingColumns=True)
        .groupBy("nameorig")
        .agg(F.min("since").alias("since"), F.min("known_since").alias("known_since"))
        .filter(_is_new_or_earlier("since"))
    )


def _is_new_or_earlier(step_col: str) -> Column:
    return F.col("known_since").isNull() | (F.col(step_col) < F.col("known_since"))


def _filter_transfers(transactions: DataFrame) -> DataFrame:
    is_positive_transfer = (F.col("type") == "TRANSFER") & (F.col("amount") > 0)
    return transactions.filter(is_positive_transfer & _has_both_accounts())


def _has_both_accounts() -> Column:
    return F.col("nameorig").isNotNull() & F.col("namedest").isNotNull()


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.select(*account_pair()).distinct()


def _lowest_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(account_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), account_col).alias("draw"),
            F.col(account_col).alias("holder"),
        )

    return (
        edges.select(
            F.least(sort_key("nameorig"), sort_key("namedest")).alias("ticket"),
            explode_account_roles(),
        )
        .groupBy("account")
        .agg(F.min("ticket")["holder"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each account in ``column`` with its component from ``labels``, if it has one."""
    labelled = lookup_join(df, labels.toDF(column, "label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)
