"""Tests for the positive-unlabeled (PU) quality classifier and host-level rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.llm import jobs
from tallywatch.llm.corpus import read_corpus_table
from tallywatch.llm.host_rules import MEASURES, BetaPrior, extract_host, judge_by_host
from tallywatch.llm.quality_model import (
    best_bin_prior,
    fit_quality_model,
    non_negative_pu_gradients,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_results,
    documents,
    make_edge_case_rows,
    generate_text,
)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = jobs.quality_classifier(spark, sample_dir)
    labels = read_corpus_table(spark, sample_dir, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == (held_out.score >= 0.7)).all()
    assert held_out.predicted[held_out.quality == 1].mean() > 0.9
    assert held_out.predicted[held_out.quality == 0].mean() < 0.1

    is_held_out = F.col("doc_id").isin(held_out.doc_id.tolist())
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.quality_classifier(spark, str(tmp_path)).collect(), scores.collect()
    )


def test_learns_without_negative_labels_and_scores_edge_case_rows(spark):
    positives = [(n, generate_text(n, 80 + n)) for n in range(300)]
    negatives = [
        (n, generate_text(n, 100).replace(" ", "$$$ ")) for n in range(300, 400)
    ]
    corpus = documents(
        spark, [*positives, *negatives, *make_edge_case_rows()], clashing=True
    )
    labeled_df = documents(spark, [(n, "") for n in [*range(0, 300, 2), 0, None, 777]])
    model = fit_quality_model(corpus, labeled_df, max_examples=140)
    assert model.prior == pytest.approx(0.73, abs=0.08)

    actual = collect_results(model.score(corpus), ["score", "predicted"])
    predictions = {(doc_id, text): predicted for doc_id, text, _, predicted in actual}
    assert len(actual) == corpus.count() and all(0 <= row[2] <= 1 for row in actual)
    assert all(predictions[row] for row in positives) and not any(
        predictions[row] for row in negatives
    )
    assert {score for _, text, score, _ in actual if not (text or "").strip()} == {0}
    assert len({row[1:] for row in actual}) == len({row[1] for row in actual})


def test_accepts_all_non_blank_texts_without_positive_labels(spark):
    corpus = documents(spark, [(1, "word"), (2, " "), (3, None)])
    model = fit_quality_model(corpus, documents(spark, []))
    assert model.accepted(corpus).collect() == [(1, "word")]


def test_estimates_class_prior_from_pure_positive_bins():
    assert (
        best_bin_prior(np.array([0, 5000, 5000]), np.array([4000, 3000, 3000])) == 0.6
    )


def test_negative_risk_triggers_gradient_ascent():
    gradient_fn = non_negative_pu_gradients(0.5)
    assert np.sign(gradient_fn(np.zeros(1), np.zeros(1))).tolist() == [[-1], [1]]
    assert np.sign(gradient_fn(np.full(1, 3.0), np.full(1, -3.0))).tolist() == [
        [1],
        [-1],
    ]


def test_quality_metrics_match_hand_computed_values(spark):
    half_repeated = " ".join(
        f"w{n}" for n in [*range(13), *range(100, 126), *range(13)]
    )
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \n \n": (0, 0, 0, 0, 0, True),
        "é😀 <a>\xa0#": (2, 7, 3, 0, 0, True),
        "a\na\na \nA\na": (5, 5, 0, 2, 0, True),
        "a a a a b": (5, 5, 0, 0, 4, True),
        "a b c x a b c d": (8, 8, 0, 0, 6, True),
        "ha " * 50_000: (50_000, 100_000, 0, 0, 50_000, True),
        half_repeated: (52, 162, 0, 0, 26, False),
        half_repeated.replace("w100 ", ""): (51, 158, 0, 0, 26, True),
    }
    corpus = documents(spark, [(None, text) for text in expected] * 2, clashing=True)
    result = judge_by_host(
        corpus, F.lit(None), carry=["doc_id", "text", "failures", "kept"]
    )
    assert_same_rows(
        result.select("text", *MEASURES, "base_failed").collect(),
        [(text, *values) for text, values in expected.items()] * 2,
    )


def test_drops_low_quality_host_but_keeps_small_host_after_smoothing(
    spark, as_if_large
):
    passes_and_failures = {f"host{n}": (20 - n % 4, n % 4) for n in range(40)}
    passes_and_failures |= {None: (400, 20), "farm": (10, 30), "small": (1, 3)}
    hosts = [
        host for host, counts in passes_and_failures.items() for _ in range(sum(counts))
    ]
    texts = [
        text
        for passes, failures in passes_and_failures.values()
        for text in [generate_text("fine", 60)] * passes + ["too short"] * failures
    ]
    result = judge_by_host(
        documents(spark, list(enumerate(texts)), source=hosts)
    ).toPandas()
    n_kept = result.groupby("host").kept.sum()
    assert (n_kept["farm"], n_kept["small"], n_kept[""], n_kept["host1"]) == (
        0,
        1,
        400,
        19,
    )
    rates = result.groupby("host").host_failure_rate.first()
    assert (
        rates["host0"]
        < result.rule_failed.mean()
        < rates["small"]
        < rates["farm"]
        < 0.75
    )


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 3000)).tolist(), strict=True
    )
    prior = BetaPrior.fit(
        spark.createDataFrame(list(counts), "documents long, failures long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = ["https://WWW.Example.org:8/a?b", "not a url", None]
    result = spark.range(1).select(
        *[extract_host(F.lit(url).cast("string")) for url in urls]
    )
    assert result.first() == ("example.org", None, None)
