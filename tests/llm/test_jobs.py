"""Tests for the jobs and the pipeline on sample, edge-case and empty tables."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallywatch.llm import jobs, shuffles
from tallywatch.llm.__main__ import main
from tallywatch.llm.corpus import document_key, read_corpus_table
from tests.comparing import assert_same_rows, get_reference_sql
from tests.llm.corpora import (
    collect_results,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

JOBS = [*jobs.JOBS, corpus_pipeline.run]


def write_tables(
    spark, data_dir: Path, rows, positive_ids=(), benchmark_rows=()
) -> str:
    corpus = documents(spark, rows, clashing=True, source=[None] * len(rows))
    labels = documents(spark, [(doc_id, "") for doc_id in positive_ids])
    tables = {
        "documents": corpus.withColumn("n_chars", F.length("text").cast("long")),
        "labels": labels.select("doc_id", F.lit(1).alias("quality")),
        "benchmark": documents(spark, benchmark_rows).toDF("item_id", "text"),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def digests(ids: list[int], decoded: str) -> tuple[int, str, str]:
    contents = (np.array(ids, "<u4").tobytes(), decoded.encode())
    return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir) -> list[tuple[int, str]]:
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    return sorted(documents_df.select("doc_id", "text").collect())


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        result = job(spark, sample_dir)
        expected = conn.sql(get_reference_sql(job))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_token_counts_and_checksums_match_tokenizers(
    spark, sample_dir, sample_texts, byte_ids
):
    encoded = [(doc_id, text, byte_ids(text)) for doc_id, text in sample_texts]
    assert_same_rows(
        jobs.token_counts(spark, sample_dir).collect(),
        [
            (doc_id, len(text.encode()), len(ids), len(ids) > 512)
            for doc_id, text, ids in encoded
        ],
    )
    offsets = accumulate((len(ids) + 1 for *_, ids in encoded), initial=0)
    assert_same_rows(
        jobs.token_output(spark, sample_dir).collect(),
        [
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
            for (doc_id, _, ids), start in zip(encoded, offsets, strict=False)
        ],
    )


def test_bpe_round_trip_returns_each_document_once(
    spark, sample_dir, sample_texts, word_round_trip
):
    assert_same_rows(
        jobs.bpe_round_trip(spark, sample_dir).collect(),
        [(doc_id, *digests(*word_round_trip(text))) for doc_id, text in sample_texts],
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [])
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark.newSession(), data_dir).collect(), JOBS
        )
    assert list(results) == [[]] * len(JOBS)


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.quality_rules, jobs.decontamination]
)
def test_native_job_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch, job
):
    materialize, dfs = shuffles.materialize, []
    monkeypatch.setattr(
        shuffles, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    dfs.append(job(spark, sample_dir))
    for step_df in dfs:
        plan = step_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_cli_writes_result_and_token_files(spark, tmp_path, byte_ids):
    data_dir = write_tables(spark, tmp_path, [(1, "two words")])
    main(["token_output", "--data", data_dir, "--output", data_dir])
    result = spark.read.parquet(f"{data_dir}/token_output/result")
    assert result.select("doc_id", "n_tokens").collect() == [
        (1, len(byte_ids("two words")) + 1)
    ]
    assert len(list(tmp_path.glob("token_output/segments/*.dac"))) == 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    matched_ids = {
        row.id for row in shuffles.bloom_filter_rows(df, keys_df, "id").collect()
    }
    assert matched_ids >= set(range(0, 100_000, 50)) and len(matched_ids) < 2_100


def test_anti_join_shuffles_only_bloom_filter_matches(spark):
    corpus = documents(spark, [(n, "text") for n in range(10)])
    excluded_df = corpus.where("doc_id > 0").select(document_key().alias("document"))
    remaining_df = shuffles.without(corpus, excluded_df)
    plan = remaining_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"strategy=(\w+)", plan) == ["broadcast", "merge", "broadcast"]
    assert remaining_df.collect() == [(0, "text")]


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch, word_round_trip):
    def make_page(seed: int) -> str:
        return "\n".join(
            generate_text((seed, line), 60) for line in range(1 + seed % 5)
        )

    clean_rows = [(n, make_page(n)) for n in range(200)]
    question = generate_text("question", 30)
    low_quality_rows = [(n, make_page(n).replace(" ", " | ")) for n in range(200, 240)]
    overlapping_rows = [
        (300, make_page(4)),
        (301, f"{make_page(2)}\n{generate_text('own', 80)}"),
        (302, replace_words(make_page(1), [30])),
        (303, make_page(0)),
        (304, f"{make_page(304)} {question}"),
        (305, replace_words(make_page(6), [30, 90])),
        (306, replace_words(make_page(5), [30])),
    ]
    rows = [*clean_rows, *low_quality_rows, *overlapping_rows, *make_edge_case_rows()]
    input_dir = write_tables(spark, tmp_path, rows, range(0, 200, 2), [(1, question)])

    inputs = []

    def spy_on_stage(stage):
        def run(session, docs, data_dir):
            assert docs.where(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()
            inputs.append(collect_results(docs.drop("source", "n_chars"), []))
            return stage(session, docs, data_dir)

        return run

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result = corpus_pipeline.run(spark, input_dir)

    remaining_ids = [
        sorted(doc_id for doc_id, _ in docs if doc_id in range(200, 400))
        for docs in inputs
    ]
    assert remaining_ids[1:] == [
        [*range(300, 307)],
        [301, 302, 304, 305, 306],
        [301, 302, 304],
        [301, 302],
    ]
    edited_line = replace_words(generate_text((1, 0), 60), [30])
    assert {*clean_rows, (301, generate_text("own", 80)), (302, edited_line)} <= set(
        inputs[-1]
    )
    assert_same_rows(
        result.drop("token_ids").collect(),
        [(doc_id, *digests(*word_round_trip(text))) for doc_id, text in inputs[-1]],
    )


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "decontamination"])
def test_stage_preserves_edge_case_rows_without_repeated_content(
    spark, sample_dir, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(
        spark, documents(spark, make_edge_case_rows(), clashing=True), sample_dir
    )
    assert_same_rows(collect_results(result, []), make_edge_case_rows())
