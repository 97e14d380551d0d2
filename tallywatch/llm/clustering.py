"""Cluster similar texts as the connected components of verified MinHash LSH candidate pairs.

1. Compute one sketch per text and deduplicate texts with identical shingle sets.
2. Assign sets that match in a band to the same bucket. A bucket's pivot is its most central set.
   Buckets with the same pivot form a neighbourhood, so each set is shuffled to a few tasks instead
   of once per band.
3. Partition each neighbourhood into size-bounded blocks and replicate the pivot to each block. A
   task verifies a block's candidate pairs on the full sets, skips already connected pairs, and
   returns only a spanning forest. This takes linear time for a cluster of near-duplicates.
4. If a multi-block neighbourhood is still disconnected, compare blocks of its unmatched sets (those
   outside its largest component) pairwise with all of its blocks, so no candidate pair is missed.
5. If there are many unmatched sets, e.g. pages that share only a long footer, first use exact
   shingle counts to prune sets that overlap too little with the union of all other components.

Runtime is superlinear only for sets whose similarity to very many others is just below the
threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.batches import (
    Batches,
    Ragged,
    apply_to_texts,
    offsets_from_sizes,
    map_batches,
    iter_slices,
    text_bytes,
    rebatch_by_group,
)
from tallywatch.llm.components import as_stars
from tallywatch.llm.shingles import count_shared_shingles, shingle_sets
from tallywatch.llm.shuffles import (
    bloom_filter_rows,
    find_duplicates_by_key,
    materialise,
)
from tallywatch.llm.sketches import MinHash
from tallywatch.schema import build_schema
from tallywatch.sources.folders import frees_scratch

BLOCK_SHINGLES = 2**19

# Minimum fraction of a block that a set occupies, which bounds the number of sets per block.
_LEAST_SHARE = 1 / 1024

# Up to this many blocks of unmatched sets, comparing directly is cheaper than pruning first.
_FEW_STRAY_BLOCKS = 2


@frees_scratch
def cluster_texts(
    texts: DataFrame,
    sketch: MinHash,
    block_shingles: int = BLOCK_SHINGLES,
    only: Column | None = None,
) -> DataFrame:
    """Cluster (``place``, ``text``) rows, returning ``place``, ``n_shingles`` and ``first``.

    ``place`` is any sortable key that identifies the text, and ``first`` is the smallest key in its
    cluster. A text without words forms a singleton cluster. ``texts`` is scanned twice.
    ``block_shingles`` controls task size and does not affect the result. ``only`` is equivalent to
    filtering ``texts``, but is evaluated in just one of the two scans.
    """
    summary = apply_to_texts(
        texts.sparkSession,
        partial(_summarise, sketch),
        "struct<n_shingles: long, digest: binary, buckets: array<long>>",
    )
    filtered = texts if only is None else texts.filter(only)
    sketched = materialise(
        filtered.select("place", summary.alias("it")).select("place", "it.*")
    )
    sets = materialise(
        sketched.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("buckets").alias("buckets"),
        )
    )
    star_edges = _link_similar_sets(
        _assign_neighbourhoods(sets, block_shingles), texts, sketch
    )
    representatives = materialise(
        _with_component(sets, star_edges)
        .filter((F.col("copies") > 1) | (F.col("component") != F.col("place")))
        .select("digest", "component")
    )
    return sketched.join(representatives, "digest", "left").select(
        "place", "n_shingles", F.coalesce("component", "place").alias("first")
    )


@frees_scratch
def _assign_neighbourhoods(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Return the sets in each ``pivot``'s buckets, with their ``place`` and block ``share``."""
    share = F.least(
        F.greatest(F.col("n_shingles") / block_shingles, F.lit(_LEAST_SHARE)), F.lit(1)
    )
    banded = sets.select(
        "place", share.alias("share"), F.explode("buckets").alias("bucket")
    )
    # Rank by collision count: an original text collides more often than any of its edited copies.
    collisions = F.sum(F.col("occurrences") - 1).over(Window.partitionBy("place"))
    colliding = materialise(
        find_duplicates_by_key(banded, "bucket").withColumn("rank", -collisions)
    )
    pivots = materialise(
        colliding.groupBy("bucket").agg(
            F.min(F.struct("rank", "place"))["place"].alias("pivot")
        )
    )
    return materialise(
        colliding.join(pivots, "bucket").select("pivot", "place", "share").distinct()
    )


@frees_scratch
def _link_similar_sets(
    members: DataFrame, texts: DataFrame, sketch: MinHash
) -> DataFrame:
    """Return the connected components of verified candidate pairs as a star forest."""
    member_texts = materialise(
        bloom_filter_rows(texts, members, "place")
        .select("place", text_bytes().alias("text"))
        .distinct()
    )
    block_counts = members.groupBy("pivot").agg(
        _block_count(F.sum("share")).alias("blocks")
    )
    multi_block = materialise(block_counts.filter(F.col("blocks") > 1))

    sized = members.join(multi_block, "pivot", "left").fillna({"blocks": 1})
    pivot_blocks = F.when(
        F.col("place") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    blocks = sized.withColumn(
        "block", F.explode(pivot_blocks.otherwise(F.array(_block_id("blocks"))))
    )
    tiles = blocks.withColumns({"partner": F.col("block"), "component": F.col("place")})
    star_edges = as_stars(_compare(tiles, member_texts, sketch))
    if multi_block.isEmpty():
        return star_edges

    labelled = materialise(
        _with_component(members.join(multi_block.select("pivot"), "pivot"), star_edges)
    )
    layouts = _plan_block_layouts(labelled)
    pivots_to_prune = layouts.filter(F.col("stray_blocks") > _FEW_STRAY_BLOCKS).select(
        "pivot"
    )
    if not pivots_to_prune.isEmpty():
        isolated = _find_isolated_members(
            labelled.join(pivots_to_prune, "pivot"), member_texts, sketch
        )
        labelled = materialise(labelled.join(isolated, ["pivot", "place"], "left_anti"))
        layouts = _plan_block_layouts(labelled)
    new_edges = materialise(
        _compare(_remaining_block_pairs(labelled, layouts), member_texts, sketch)
    )
    return (
        star_edges
        if new_edges.isEmpty()
        else as_stars(star_edges.unionByName(new_edges))
    )


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Return the largest component (``main``) and block counts of each disconnected neighbourhood.

    ``main_blocks`` counts that component's blocks and ``stray_blocks`` those of the unmatched sets.
    """
    return materialise(
        members.groupBy("pivot", "component")
        .agg(F.sum("share").alias("share"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("share", "component"))["component"].alias("main"),
            _block_count(F.max("share")).alias("main_blocks"),
            _block_count(F.sum("share") - F.max("share")).alias("stray_blocks"),
        )
        .filter(F.col("stray_blocks") > 0)
    )


@frees_scratch
def _find_isolated_members(
    members: DataFrame, texts: DataFrame, sketch: MinHash
) -> DataFrame:
    """Return members that share too few shingles with other components to match any of them."""
    shingle_list = apply_to_texts(
        texts.sparkSession, partial(_shingle_lists, sketch), "array<long>"
    )
    member_texts = members.select("place", "component").distinct().join(texts, "place")
    sets = materialise(
        member_texts.select("place", "component", shingle_list.alias("shingles"))
    )
    shingles = sets.select("place", "component", F.explode("shingles").alias("shingle"))
    component_hash = F.xxhash64("component")
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min(component_hash) < F.max(component_hash)).alias("is_shared")
    )
    link_flags = (
        shingles.join(materialise(shingle_flags.filter("is_shared")), "shingle", "left")
        .groupBy("place")
        .agg(sketch.is_similar(F.count("is_shared"), F.count("*")).alias("could_link"))
    )
    return materialise(
        members.join(link_flags.filter(~F.col("could_link")), "place").select(
            "pivot", "place"
        )
    )


def _remaining_block_pairs(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Pair each block of unmatched sets with every block in its neighbourhood."""
    is_unmatched = F.col("component") != F.col("main")
    unmatched_blocks = F.col("stray_blocks")
    block = F.when(is_unmatched, _block_id("stray_blocks")).otherwise(
        unmatched_blocks + _block_id("main_blocks")
    )
    num_partners = F.when(
        is_unmatched, unmatched_blocks + F.col("main_blocks")
    ).otherwise(unmatched_blocks)
    return members.join(layouts, "pivot").select(
        "pivot",
        "place",
        "component",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_partners - 1)).alias("partner"),
    )


def _compare(tiles: DataFrame, texts: DataFrame, sketch: MinHash) -> DataFrame:
    """Compare the texts in each tile and return edges between matching components.

    A tile pairs a ``block`` with a ``partner`` block, which may be the same block.
    """
    tile_window = Window.partitionBy(
        "pivot", F.least("block", "partner"), F.greatest("block", "partner")
    ).orderBy("component")
    rows = tiles.join(texts, "place").select(
        (F.row_number().over(tile_window) - 1).alias("position"),
        (F.rank().over(tile_window) - 1).alias("leader"),
        F.signum(F.col("block") - F.col("partner")).cast("int").alias("side"),
        "component",
        "text",
    )
    id_type = rows.schema["component"].dataType
    return map_batches(
        rows, partial(_spanning_links, sketch), build_schema(high=id_type, low=id_type)
    )


def _with_component(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    labelled = df.join(star_edges.toDF("place", "component"), "place", "left")
    return labelled.withColumn("component", F.coalesce("component", "place"))


def _block_count(total_share: Column) -> Column:
    return F.ceil(total_share).cast("int")


def _block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "place"), F.col(blocks)).cast("int")


def _summarise(sketch: MinHash, texts: pa.BinaryArray) -> pa.StructArray:
    sets = shingle_sets(texts, sketch.shingle_words)
    keys = sketch.band_keys(sketch.signatures(sets))
    digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
    buckets = Ragged(keys.ravel(), np.arange(len(sets) + 1) * sketch.bands)
    return pa.StructArray.from_arrays(
        [sets.sizes, pa.array(digests, pa.binary()), buckets.to_arrow()],
        ["n_shingles", "digest", "buckets"],
    )


def _shingle_lists(sketch: MinHash, texts: pa.BinaryArray) -> pa.ListArray:
    return shingle_sets(texts, sketch.shingle_words).signed().to_arrow()


def _spanning_links(sketch: MinHash, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches):
        matcher = _SimilarityMatcher(
            sketch, batch["text"].cast(pa.binary()), batch["side"].to_numpy()
        )
        old_roots = batch["leader"].to_numpy() + np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        roots = old_roots.copy()
        for start, stop in pairwise(offsets):
            for row in range(start + 1, stop):
                matcher.connect(row, slice(start, stop), roots)
        merged = np.flatnonzero(
            (old_roots == np.arange(len(old_roots))) & (roots != old_roots)
        )
        components = batch["component"]
        yield pa.record_batch(
            {"high": components.take(merged), "low": components.take(roots[merged])}
        )


class _SimilarityMatcher:
    """Matches texts within tiles using their MinHash signatures and full shingle sets."""

    def __init__(self, sketch: MinHash, texts: pa.BinaryArray, sides: np.ndarray):
        parts = [
            shingle_sets(texts[rows], sketch.shingle_words)
            for rows in iter_slices(texts)
        ]
        self.sketch = sketch
        self.sides = sides
        self.sizes = np.concatenate([part.sizes for part in parts])
        self.sets = Ragged(
            np.concatenate([part.values for part in parts]),
            offsets_from_sizes(self.sizes),
        )
        self.signatures = np.concatenate([sketch.signatures(part) for part in parts])
        self.keys = sketch.band_keys(self.signatures)

    def connect(self, row: int, tile: slice, roots: np.ndarray) -> None:
        """Merge a row's component with those of similar earlier rows in the same tile.

        ``roots`` maps each row to the first row of its component and is updated in place.
        """
        candidates = self._prospects(row, tile, roots)
        batch_size = 1
        tile_roots = roots[tile]
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            shared = count_shared_shingles(self.sets, row, batch)
            similar = self.sketch.is_similar(
                shared, self.sizes[row] + self.sizes[batch] - shared
            )
            if similar.any():
                roots_to_merge = np.append(roots[batch[similar]], roots[row])
                tile_roots[np.isin(tile_roots, roots_to_merge)] = roots_to_merge.min()
                candidates = candidates[roots[candidates] != roots[row]]
            batch_size *= 4

    def _prospects(self, row: int, tile: slice, roots: np.ndarray) -> np.ndarray:
        earlier = slice(tile.start, row)
        size = self.sizes[row]
        sizes = self.sizes[earlier]
        candidates = tile.start + np.flatnonzero(
            (roots[earlier] != roots[row])
            & (self.sides[earlier] == -self.sides[row])
            & self.sketch.is_similar(np.minimum(sizes, size), np.maximum(sizes, size))
            & (self.keys[earlier] == self.keys[row]).any(axis=1)
        )
        if not len(candidates):
            return candidates
        return candidates[
            self.sketch.prospects(
                self.signatures[row],
                size,
                self.signatures[candidates],
                self.sizes[candidates],
            )
        ]
