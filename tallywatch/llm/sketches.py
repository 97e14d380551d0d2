"""Locality-sensitive sketches of shingle sets: MinHash signatures and SetSketch registers."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

import numpy as np
import xxhash

from tallywatch.llm.batches import Ragged
from tallywatch.llm.shingles import chained


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures (Broder, 1997) with LSH banding.

    Sets are similar if their Jaccard index is at least ``threshold``. Uses the longest, and so most
    selective, bands that fit in ``max_hashes`` hash functions while keeping the false negative rate
    at the threshold within ``miss_rate``. The rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    max_hashes: int = 128
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self._bands_needed(1) > self.max_hashes:
            raise ValueError(f"{self.max_hashes} hashes cannot reach that recall")

    @cached_property
    def band_length(self) -> int:
        length = 1
        while (length + 1) * self._bands_needed(length + 1) <= self.max_hashes:
            length += 1
        return length

    @cached_property
    def bands(self) -> int:
        return self._bands_needed(self.band_length)

    def signatures(self, shingle_sets: Ragged) -> np.ndarray:
        """Compute one signature row per set. An empty set's row is filled with the uint32 maximum."""
        min_hashes = np.full(
            (self.bands * self.band_length, len(shingle_sets)), 2**32 - 1, np.uint32
        )
        non_empty = np.flatnonzero(shingle_sets.sizes)
        if len(non_empty):
            elements = (shingle_sets.values >> np.uint64(32)).astype(np.uint32)
            starts = shingle_sets.bounds[non_empty]
            hashed = np.empty_like(elements)
            for seed, row in enumerate(min_hashes):
                multiplier, offset = divmod(
                    xxhash.xxh3_64_intdigest(b"", seed=seed), 2**32
                )
                np.multiply(elements, np.uint32(multiplier | 1), out=hashed)
                hashed += np.uint32(offset)
                row[non_empty] = np.minimum.reduceat(hashed, starts)
        return np.ascontiguousarray(min_hashes.T)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into one 64-bit LSH bucket key per set and band."""
        banded = signatures.reshape(len(signatures), self.bands, self.band_length)
        band_ids = np.arange(1, self.bands + 1, dtype=np.uint64)
        return reduce(chained, np.moveaxis(banded, 2, 0), band_ids).view(np.int64)

    def prospects(
        self,
        signature: np.ndarray,
        size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of ``candidates`` to verify exactly, best estimated match first."""
        return np.argsort((candidates != signature).sum(axis=1), kind="stable")

    def is_similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether each Jaccard index meets the threshold, using exact integer arithmetic."""
        return intersection_sizes * self._exact_threshold.denominator >= (
            union_sizes * self._exact_threshold.numerator
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _bands_needed(self, band_length: int) -> int:
        collision_prob = self.threshold**band_length
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )


@dataclass(frozen=True)
class SetSketch(MinHash):
    """16-bit registers (Ertl, 2021, "SetSketch: filling the gap between MinHash and HLL").

    Each element draws an exponentially distributed value per register. The register stores the
    smallest draw, truncated to a power of ``BASE``. As in HyperLogLog, registers are merged by
    taking the maximum; as in MinHash, their collision rate approximates the Jaccard index.

    Banding and the likelihood-ratio test in :meth:`prospects` each have a false negative rate of
    at most ``miss_rate`` for a pair at the threshold.
    """

    max_hashes: int = 288
    miss_rate: float = 1e-6

    # The paper's setting for 16-bit registers, which covers sets of up to 10**18 elements.
    BASE = 1.001
    RATE = 20.0

    def signatures(self, shingle_sets: Ragged) -> np.ndarray:
        """Compute one row of registers per set. An empty set's row is all zeros."""
        # The exponential quantile function is monotonic, so it can be applied to each minimum
        # instead of to every element.
        draws = -np.log1p(-(super().signatures(shingle_sets) + 0.5) / 2**32) / self.RATE
        levels = np.floor(1 - np.log(draws) / math.log(self.BASE))
        return np.clip(levels, 0, 2**16 - 1).astype(np.uint16)

    @staticmethod
    def merge(registers: np.ndarray, other_registers: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(registers, other_registers)

    def estimate(
        self,
        registers: np.ndarray,
        size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate a set's Jaccard index with each candidate by joint maximum likelihood.

        Uses both set sizes and the counts of higher, lower and equal registers. Returns the
        estimates and their log-likelihood ratios against the threshold.
        """
        n_registers = len(registers)
        n_higher = (registers > candidates).sum(axis=1)
        n_lower = (registers < candidates).sum(axis=1)
        share = size / (size + candidate_sizes)
        other_share = 1 - share

        def log_likelihood(jaccard: np.ndarray | float) -> np.ndarray:
            exclusive = np.maximum(
                [share - other_share * jaccard, other_share - share * jaccard], 0
            )
            p_higher, p_lower = -np.log1p(exclusive * (1 / self.BASE - 1)) / math.log(
                self.BASE
            )
            probs = np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-300)
            return (
                [n_higher, n_lower, n_registers - n_higher - n_lower] * np.log(probs)
            ).sum(axis=0)

        # With a base this close to 1 the likelihood peaks at the root of a quadratic.
        left = share**2 * (n_registers - n_higher)
        right = other_share**2 * (n_registers - n_lower)
        sqrt_discriminant = np.sqrt(
            (left - right) ** 2 + 4 * n_higher * n_lower * (share * other_share) ** 2
        )
        jaccard = (left + right - sqrt_discriminant) / (
            2 * n_registers * share * other_share
        )
        return jaccard, log_likelihood(jaccard) - log_likelihood(self.threshold)

    def prospects(
        self,
        signature: np.ndarray,
        size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        jaccard, log_likelihood_ratio = self.estimate(
            signature, size, candidates, candidate_sizes
        )
        is_rejected = (jaccard < self.threshold) & (
            log_likelihood_ratio > -math.log(self.miss_rate)
        )
        order = np.argsort(-jaccard, kind="stable")
        return order[~is_rejected[order]]
