"""Tests for stratified splits and folds, feature scaling and class weights."""

from collections import Counter

import pytest

from tallywatch.models.features import (
    ClassSizes,
    balanced_weight,
    filter_valid_examples,
)
from tallywatch.models.scaling import Scaler
from tallywatch.models.splitting import (
    held_out_sizes,
    stratified_folds,
    stratified_split,
)
from tallywatch.session import settings
from tallywatch.sources.tables import read_history
from tests.builders import make_dataframe, make_transaction


def make_labelled_df(spark, non_fraud_count: int, fraud_count: int):
    labels = [0] * non_fraud_count + [1] * fraud_count
    rows = [
        make_transaction(step=i // 2, isfraud=label) for i, label in enumerate(labels)
    ]
    return make_dataframe(spark, rows)


@pytest.mark.parametrize(
    ("honest", "fraud", "held_out"),
    [
        (973, 27, (195, 5)),
        (90, 10, (18, 2)),
        (2, 2, (0, 1)),
        (6, 0, (2, 0)),
        (0, 1, (0, 1)),
        (0, 0, (0, 0)),
    ],
)
def test_holdout_set_has_exact_class_sizes(spark, honest, fraud, held_out):
    test_df = stratified_split(make_labelled_df(spark, honest, fraud)).where(
        "split = 'test'"
    )
    assert ClassSizes.of(test_df) == ClassSizes(*held_out)


def test_duplicate_rows_are_split_proportionally(spark, as_if_large, sample_dir):
    duplicates_df = make_dataframe(
        spark, [make_transaction(namedest="Mflood")] * 25_000
    )
    df = filter_valid_examples(
        read_history(spark, sample_dir).unionByName(duplicates_df)
    )
    split = stratified_split(df).toPandas()
    split["is_test"] = split.split == "test"

    assert len(split) == df.count()
    assert (split.namedest == "Mflood").sum() == 25_000
    test_counts = split.groupby("isfraud").is_test.sum()
    assert ClassSizes(*test_counts) == held_out_sizes(ClassSizes.of(df))
    for key in (split.namedest, split.type, split.step // 250):
        groups = split.groupby(key).is_test.agg(["size", "mean"])
        assert groups[groups["size"] >= 5000]["mean"].between(0.17, 0.23).all()


def test_remainder_rows_of_each_class_go_to_first_folds(spark):
    folds = (
        stratified_folds(make_labelled_df(spark, 11, 4), 3)
        .select("isfraud", "fold")
        .collect()
    )
    assert Counter(folds) == {
        (0, 1): 4,
        (0, 2): 4,
        (0, 3): 3,
        (1, 1): 2,
        (1, 2): 1,
        (1, 3): 1,
    }


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_columns(spark):
    train_df = spark.createDataFrame(
        [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], ["x", "constant"]
    )
    test_df = spark.createDataFrame([("kept", 4.0, 2.1)], ["note", "x", "constant"])
    scaler = Scaler.fit(train_df, train_df.columns)
    assert scaler.transform(test_df).first() == pytest.approx(("kept", 6**0.5, 2.0))
    assert [row.constant for row in scaler.transform(train_df).collect()] == [0.0] * 3


@pytest.mark.parametrize(("fraud", "weights"), [(2, {0: 0.625, 1: 2.5}), (0, {0: 1.0})])
def test_balanced_weights_give_each_class_the_same_total(spark, fraud, weights):
    df = make_labelled_df(spark, 8, fraud)
    assert (
        dict(df.select("isfraud", balanced_weight(ClassSizes.of(df))).collect())
        == weights
    )
