"""Tests for sketches, connected components and near-duplicate clusters against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallywatch.llm import clustering
from tallywatch.llm.components import as_stars
from tallywatch.llm.near_duplicates import mark_near_duplicates
from tallywatch.llm.shingles import shingle_sets
from tallywatch.llm.sketches import MinHash, SetSketch
from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_cluster_representatives, shingles
from tests.llm.corpora import (
    collect_results,
    documents,
    replace_words,
    sort_distinct_rows,
    make_edge_case_rows,
    generate_text,
)

ADDED_COLUMNS = ("n_shingles", "component_id", "kept")


def make_shingle_sets(*ranges: range):
    return shingle_sets(
        pa.array([" ".join(map(str, values)).encode() for values in ranges]), 1
    )


def brute_force_near_duplicates(rows, threshold: str) -> list[tuple]:
    sorted_rows = sort_distinct_rows(rows)
    indices = find_cluster_representatives([text for _, text in sorted_rows], threshold)
    representatives = {
        row: sorted_rows[index] for row, index in zip(sorted_rows, indices, strict=True)
    }
    return [
        (
            *row,
            len(shingles(row[1])),
            representatives[row][0],
            representatives[row] == row,
        )
        for row in rows
    ]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    original = generate_text("original", 200)
    rows = [
        *make_edge_case_rows(),
        (1, generate_text("edge", 104)),
        (2, generate_text("edge", 89)),
        (3, generate_text("under", 104)),
        (4, generate_text("under", 88)),
        (7, original),
        (6, original.upper().replace(" ", "\n\t")),
        (None, replace_words(original, [50])),
        (10, "Two Words"),
        (11, "two  words"),
        (12, "two words é"),
        (13, "two words É"),
    ]
    result = mark_near_duplicates(documents(spark, rows, clashing=True), 0.85)
    actual = collect_results(result, ADDED_COLUMNS)
    assert_same_rows(actual, brute_force_near_duplicates(rows, "0.85"))
    duplicates = {
        doc_id: component_id
        for doc_id, *_, component_id, is_kept in actual
        if not is_kept
    }
    assert duplicates == {2: 1, 7: 6, None: 6, 11: 10}


def test_splitting_neighborhoods_into_blocks_preserves_components(spark, as_if_large):
    rng = random.Random(3)
    texts = [generate_text("root", 120)]
    for edit_id in range(150):
        positions = rng.sample(range(120), rng.choice([1, 2, 3]))
        texts.append(
            replace_words(rng.choice(texts[:40]), positions, f"edit{edit_id}x")
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    expected = brute_force_near_duplicates(rows, "0.8")
    assert 10 < sum(is_kept for *_, is_kept in expected) < 100
    result = mark_near_duplicates(documents(spark, rows), 0.8, block_shingles=1000)
    assert_same_rows(result.collect(), expected)


@pytest.fixture
def tile_sizes(monkeypatch) -> list[list[int]]:
    """Record the row count per block for the first and second comparison passes."""
    original_compare, sizes = clustering._compare, []

    def compare_spy(tiles, *args):
        sizes.append(
            [row[-1] for row in tiles.groupBy("pivot", "block").count().collect()]
        )
        return original_compare(tiles, *args)

    monkeypatch.setattr(clustering, "_compare", compare_spy)
    return sizes


def test_shared_footer_does_not_trigger_pairwise_comparison(spark, tile_sizes):
    rows = [
        (n, f"{generate_text(n, 12)} {generate_text('footer', 60)}") for n in range(600)
    ]
    result = mark_near_duplicates(documents(spark, rows), 0.85, block_shingles=1500)
    assert result.filter("kept").count() == 600
    pivot_pass_sizes, cross_block_sizes = tile_sizes
    assert sum(pivot_pass_sizes) >= 600 and not cross_block_sizes


def test_large_cluster_is_partitioned_without_pairwise_comparison(spark, tile_sizes):
    rng = random.Random(5)
    original = generate_text("viral", 140)
    # Each copy meets the similarity threshold with the original, but rarely with another copy.
    copies = [
        replace_words(original, rng.sample(range(140), 2), f"copy{n}x")
        for n in range(600)
    ]
    rows = list(enumerate([*copies, *[original] * 300]))
    result = mark_near_duplicates(documents(spark, rows), 0.85, block_shingles=7000)
    assert result.groupBy("component_id").count().collect() == [(0, 900)]
    pivot_pass_sizes, cross_block_sizes = tile_sizes
    assert max(pivot_pass_sizes) < 100 and not cross_block_sizes


def test_keeps_one_row_when_near_duplicates_share_doc_id(spark):
    text = generate_text("tie", 100)
    result = mark_near_duplicates(
        documents(spark, [(1, text), (1, replace_words(text, [9]))])
    )
    assert sorted(result.select("component_id", "kept").collect()) == [
        (1, False),
        (1, True),
    ]


def test_converts_path_and_hub_components_to_star_graphs(spark):
    nodes = random.Random(2).sample(range(40), 40)
    path_edges = [
        (max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)
    ]
    hub_edges = [(200, spoke) for spoke in range(100, 200)]
    stars_df = as_stars(
        spark.createDataFrame(path_edges + hub_edges + hub_edges, "high int, low int")
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_same_rows(stars_df.collect(), expected)


@pytest.mark.parametrize(
    "sketch", [MinHash(0.8), MinHash(0.5), SetSketch(0.85), SetSketch(1.0)]
)
def test_lsh_bands_meet_target_miss_rate(sketch):
    assert sketch.bands * sketch.band_length <= sketch.max_hashes
    assert (
        1 - sketch.threshold**sketch.band_length
    ) ** sketch.bands <= sketch.miss_rate


def test_band_collision_rate_matches_independent_registers():
    sketch = SetSketch(0.85)
    pairs = [
        range(start, start + size)
        for start in range(0, 50_000, 100)
        for size in (100, 85)
    ]
    keys = sketch.band_keys(sketch.signatures(make_shingle_sets(*pairs)))
    collisions = keys[::2] == keys[1::2]
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.85**sketch.band_length, abs=0.015)


def test_merged_signatures_equal_signature_of_union():
    sketch = SetSketch()
    left, right, union, empty = sketch.signatures(
        make_shingle_sets(range(900), range(500, 3000), range(3000), range(0))
    )
    assert np.array_equal(sketch.merge(left, right), union)
    assert np.array_equal(sketch.merge(left, empty), left)


def test_joint_estimate_approximates_jaccard_and_prunes_only_dissimilar_sets():
    sketch = SetSketch(0.85)
    sets = make_shingle_sets(
        range(1000), range(1000), range(850), range(333, 1333), range(5000, 6000)
    )
    query, *candidates = sketch.signatures(sets)
    args = (query, 1000, np.array(candidates), sets.sizes[1:])
    assert sketch.estimate(*args)[0] == pytest.approx([1, 0.85, 0.5, 0], abs=0.08)
    assert sketch.prospects(*args).tolist() == [0, 1]
