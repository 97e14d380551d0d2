"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves its input columns, regardless of their names. Nulls, empty and long
texts, ties, duplicate rows and empty tables are handled as described in ``tallywatch.llm``; see
each stage's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm import jobs, word_bpe
from tallywatch.llm.contamination import drop_contaminated
from tallywatch.llm.corpus import read_corpus_table
from tallywatch.llm.line_runs import drop_repeated_lines
from tallywatch.llm.near_duplicates import drop_near_duplicates
from tallywatch.llm.quality_model import fit_quality_model
from tallywatch.llm.shuffles import materialise
from tallywatch.llm.vocabularies import tokenizer_path
from tallywatch.sources.folders import frees_scratch, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts.

    If no document is labelled as good, keep every document with at least one word.
    """
    return fit_quality_model(docs, jobs.trusted_documents(spark, sf_dir)).accepted(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and line sequences of three or more words, and update ``n_chars``.

    A document is dropped if all of its words are removed. Null and empty texts are kept.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, similarity 0.8).

    Texts without words are never treated as duplicates. Identical copies of a retained row are
    also kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


@frees_scratch
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with digests of the ids and of the decoded text.

    A null text produces no tokens.
    """
    tokenizer_file = tokenizer_path(jobs.WORD_TOKENIZER)
    encoded_df = word_bpe.encode(docs, tokenizer_file)
    # Materialise between encoding and decoding so each task needs one Python worker, not two.
    materialised_df = materialise(jobs.digest_ids(encoded_df))
    return jobs.digest_decoded(
        materialised_df.withColumn("token_ids", F.col("ids")), tokenizer_file
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_round_trip", encode),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""

    @frees_scratch
    def run_stage(stage, docs: DataFrame) -> DataFrame:
        return materialise(stage(spark, docs, sf_dir))

    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = run_stage(stage, docs)
        release_materialized(docs)
        docs = output_df
    return docs
