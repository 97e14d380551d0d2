"""Near-duplicate document detection using SetSketch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.clustering import BLOCK_SHINGLES, cluster_texts
from tallywatch.llm.corpus import NULL_ID_SENTINEL, document_key, join_document_results
from tallywatch.llm.shuffles import materialise, without
from tallywatch.llm.sketches import SetSketch
from tallywatch.sources.folders import frees_scratch


@frees_scratch
def mark_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents and add ``n_shingles``, ``component_id`` and ``kept``.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. Text is split on ASCII whitespace and ASCII-lowercased. A text with
    fewer than ``shingle_words`` words forms one shingle. Candidate pairs must share a band of
    registers and pass a likelihood test over all registers; each match is then verified on the
    full shingle sets. ``component_id`` is the smallest id in the connected component, and ``kept``
    flags that document.

    Null, empty and blank texts have no shingles or matches, so they are kept. Long texts are not
    truncated. Null ids sort last, and a component with only null ids has a null ``component_id``.
    If several texts in a component share the smallest id, one is kept. Duplicate rows get the same
    result. Empty input gives empty output. Other columns are preserved unless they clash with the
    three added columns.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result["n_shingles"],
            "component_id": F.nullif(result["first"]["id"], F.lit(NULL_ID_SENTINEL)),
            "kept": result["first"] == result["document"],
        }

    clusters = _cluster_documents(
        documents, SetSketch(threshold, shingle_words), block_shingles
    )
    return join_document_results(
        documents, materialise(clusters.distinct()), build_columns
    )


@frees_scratch
def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` would keep, without adding columns."""
    clusters = _cluster_documents(
        documents, SetSketch(threshold, shingle_words), BLOCK_SHINGLES
    )
    duplicates = clusters.filter(F.col("first") != F.col("document"))
    return without(documents, materialise(duplicates.select("document").distinct()))


def _cluster_documents(
    documents: DataFrame, sketch: SetSketch, block_shingles: int
) -> DataFrame:
    texts = documents.select(document_key().alias("place"), "text")
    return cluster_texts(texts, sketch, block_shingles).withColumnRenamed(
        "place", "document"
    )
