"""Connected components, each labelled with its smallest node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.shuffles import materialise
from tallywatch.sources.folders import frees_scratch, release_materialized


@frees_scratch
def as_stars(links: DataFrame) -> DataFrame:
    """Convert (``high``, ``low``) edges to a star forest rooted at each component's smallest node.

    Nodes may be of any sortable type, with ``high`` greater than ``low``. Each node's parent is its
    smallest neighbour. Each iteration redirects parent edges to the grandparent and moves all other
    edges to their endpoints' parents (Liu and Tarjan, 2019), halving path lengths.
    """
    links = materialise(links.select("high", "low").distinct())
    while not _is_star_forest(links):
        updated_links = _relink_to_parents(links)
        release_materialized(links)
        links = updated_links
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


@frees_scratch
def _relink_to_parents(links: DataFrame) -> DataFrame:
    parents = materialise(links.groupBy("high").agg(F.min("low").alias("parent")))
    src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("parent_of_low", "low")
    return materialise(
        links.join(parents, "high")
        .join(parents.toDF("low", "parent_of_low"), "low", "left")
        .filter(src != dst)
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
