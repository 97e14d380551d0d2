"""Tests for training, saving and inspecting the classifiers.

Tree ensembles use few trees because full-size models take minutes to fit regardless of input size.
``test_end_to_end`` includes a full-size run marked ``slow``.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from tallywatch.models.binning import quantile_bins
from tallywatch.models.features import filter_valid_examples
from tallywatch.models.segments import segment_senders
from tallywatch.schema import RAW_COLUMNS
from tallywatch.session import settings


def test_quantile_bins_are_balanced_and_do_not_split_ties(spark):
    df = spark.range(1000).selectExpr(
        "double(id) AS even", "double(greatest(id, 599)) AS tied"
    )
    binned = PipelineModel(quantile_bins(df, df.columns, 5)).transform(df).toPandas()
    assert binned.groupby("even").size().tolist() == pytest.approx([200] * 5, abs=4)
    assert binned.groupby("tied").size().tolist() == pytest.approx(
        [600, 200, 200], abs=4
    )
