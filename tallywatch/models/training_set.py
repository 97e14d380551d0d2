"""Training examples and the cached statistics shared by all models fitted on them."""

import threading
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.models.binning import quantile_bins
from tallywatch.models.features import ClassSizes, feature_matrix
from tallywatch.models.scaling import Scaler
from tallywatch.models.splitting import sample_ranked, stratified_sample
from tallywatch.schema import FEATURES, NUMERIC_FEATURES
from tallywatch.sources.folders import materialize

Shared = TypeVar("Shared")


@dataclass(frozen=True)
class BinnedExamples:
    """Binned examples for tree models.

    ``cells`` has one row per combination of bins and label, with its row count in ``copies``.
    """

    stages: list[Transformer]
    cells: DataFrame
    sizes: ClassSizes


class TrainingSet:
    """The complete, labelled transactions used for training.

    Each statistic is computed once, even when several fits request it from different threads.
    If the rows have a ``position`` column from a split, ``ranked_by`` is that split's seed.
    Passing known class ``sizes`` saves tree models a scan.
    """

    def __init__(
        self,
        transactions: DataFrame,
        ranked_by: int | None = None,
        sizes: ClassSizes | None = None,
    ):
        self.transactions = transactions
        self.ranked_by = ranked_by
        self.matrix = feature_matrix(transactions)
        self._sizes = sizes
        self._known: dict[Hashable, object] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    @property
    def sizes(self) -> ClassSizes:
        return self._sizes or self._once("summary", self._summarise)[0]

    @property
    def scaler(self) -> Scaler:
        return self._once("summary", self._summarise)[1]

    def binned(self, bins: int, max_examples: int, seed: int) -> BinnedExamples:
        """Bin at most ``max_examples`` examples, reserving up to half for the minority class."""
        return self._once(
            (bins, max_examples, seed), lambda: self._bin(bins, max_examples, seed)
        )

    def _summarise(self) -> tuple[ClassSizes, Scaler]:
        stats_row = self.matrix.agg(
            *ClassSizes.counts(), *Scaler.summaries(FEATURES)
        ).first()
        legitimate_count, fraud_count, *summaries = stats_row
        return ClassSizes(legitimate_count, fraud_count), Scaler.of(FEATURES, summaries)

    def _bin(self, bins: int, max_examples: int, seed: int) -> BinnedExamples:
        sample_sizes = self.sizes.at_most(max_examples)
        matrix = self.matrix
        if sample_sizes != self.sizes:
            matrix = materialize(feature_matrix(self._sample(sample_sizes, seed)))
        stages = quantile_bins(matrix, NUMERIC_FEATURES, bins)
        grouped = PipelineModel(stages).transform(matrix).groupBy(*FEATURES, "isfraud")
        return BinnedExamples(
            stages, materialize(grouped.agg(F.count("*").alias("copies"))), sample_sizes
        )

    def _sample(self, sample_sizes: ClassSizes, seed: int) -> DataFrame:
        if seed == self.ranked_by:
            return sample_ranked(self.transactions, sample_sizes, self.sizes)
        return stratified_sample(self.transactions.drop("position"), sample_sizes, seed)

    def _once(self, name: Hashable, compute: Callable[[], Shared]) -> Shared:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._known:
                self._known[name] = compute()
            return self._known[name]
