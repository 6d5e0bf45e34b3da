"""Test weighted MinHash against exact Jaccard similarity, and clustering against brute force."""

import random
from unittest import mock

import numpy as np
import pytest

from leadlake.llm import frequencies, near_duplicates, weighted_minhash
from leadlake.llm.arrays import counts_to_run_ids
from leadlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from leadlake.llm.weighted_minhash import (
    weighted_overlap,
    sample_seeds,
    weighted_samples,
)
from tests.compare import to_multiset
from tests.llm import plain
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    prose,
    with_conflicting_columns,
)


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def get_cluster_ids(spark, texts, config=SimilarityConfig()):
    clusters_df = find_duplicate_clusters(create_documents_df(spark, texts), config)
    return dict(clusters_df.select("doc_id", "class_id").collect())


@pytest.mark.parametrize("spread", [0.2, 1.0, 3.0])
def test_minhash_collision_rate_matches_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    shingles = np.sort(rng.integers(1 << 64, size=300, dtype=np.uint64))
    left_weights, right_weights = rng.lognormal(0, spread, (2, 300)).astype(np.float32)
    left = (shingles[:280], left_weights[:280])
    right = (shingles, right_weights)
    seeds = sample_seeds(5000, 0)
    exact_jaccard = plain.weighted_jaccard(dict(zip(*left)), dict(zip(*right)))
    assert weighted_overlap(*left, *right) == pytest.approx(
        np.minimum(left_weights, right_weights)[:280].sum()
    )
    collision_rate = np.mean(
        weighted_samples(*left, seeds) == weighted_samples(*right, seeds)
    )
    assert collision_rate == pytest.approx(exact_jaccard, abs=0.025)


@pytest.mark.parametrize("task_links", [20, near_duplicates.TASK_LINKS])
def test_clusters_match_brute_force(spark, monkeypatch, task_links):
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(near_duplicates, "TASK_LINKS", task_links)
    texts = {
        i: apply_random_edits(generate_words(i % 6, 150), i % 7, i) for i in range(90)
    }
    chain_words = generate_words(50, 200)
    texts |= {
        100 + step: " ".join(chain_words[8 * step : 8 * step + 120])
        for step in range(10)
    }
    texts |= {
        200 + i: apply_random_edits(generate_words(60, 20_000), 99, i) for i in range(2)
    }
    texts |= {
        -1: None,
        -2: "",
        -3: " ",
        300: "Two wörds",
        301: "two  WÖRDS",
        302: "two",
    }
    cluster_ids = get_cluster_ids(spark, texts)
    assert cluster_ids == plain.duplicate_classes(texts)
    assert (cluster_ids[109], cluster_ids[201], cluster_ids[301], cluster_ids[-1]) == (
        100,
        200,
        300,
        -2,
    )


def test_finds_duplicates_that_do_not_match_bucket_pivot(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "band_keys", lambda samples, bands: [0])
    monkeypatch.setattr(near_duplicates, "_PIVOT_GROWTH", 5)
    texts = {i: apply_random_edits(generate_words(i % 8, 150), 1, i) for i in range(24)}
    assert get_cluster_ids(spark, texts) == {doc_id: doc_id % 8 for doc_id in texts}


@pytest.fixture
def one_crowded_bucket(monkeypatch):
    monkeypatch.setattr(near_duplicates, "band_keys", lambda samples, bands: [0])
    monkeypatch.setattr(near_duplicates, "_PIVOT_GROWTH", 4)
    monkeypatch.setattr(near_duplicates, "_CROWD", 25)


def test_large_clusters_in_one_bucket_avoid_all_pairs_comparison(
    spark, one_crowded_bucket
):
    texts = {i: f"{prose(9, 170)} {prose(i % 3, 20)} own{i}" for i in range(1500)}
    with mock.patch.object(
        near_duplicates, "_links", wraps=near_duplicates._links
    ) as links_spy:
        assert get_cluster_ids(spark, texts) == {doc_id: doc_id % 3 for doc_id in texts}
    assert sum(call.args[0].count() for call in links_spy.call_args_list) < 10 * len(
        texts
    )


def test_bucket_pruning_preserves_clusters(spark, one_crowded_bucket):
    chain_words = generate_words(50, 400)
    texts = {i: f"{prose(1, 100)} own{i}" for i in range(40)} | {40: prose(1, 100)}
    texts |= {
        -step: " ".join(chain_words[8 * step : 8 * step + 120]) for step in range(1, 31)
    }
    with mock.patch.object(
        near_duplicates, "_peel", wraps=near_duplicates._peel
    ) as peel_spy:
        cluster_ids = get_cluster_ids(spark, texts)
    assert peel_spy.called and set(cluster_ids.values()) == {0, -30}
    assert cluster_ids == plain.duplicate_classes(texts)


def test_variants_near_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "band_keys", lambda samples, bands: [0])
    monkeypatch.setattr(near_duplicates, "_TILE_TEXTS", 70, raising=False)
    texts = {
        i: apply_random_edits(generate_words(1, 60), 1 + i % 3, i) for i in range(400)
    }
    texts |= {-i: f"{texts[i]} more" for i in range(1, 60)}
    with mock.patch.object(
        near_duplicates, "_links", wraps=near_duplicates._links
    ) as links_spy:
        assert get_cluster_ids(spark, texts) == plain.duplicate_classes(texts)
    assert sum(call.args[0].count() for call in links_spy.call_args_list) < 3 * len(
        texts
    )


def test_overlap_upper_bounds_hold_and_are_tight_for_equal_weights(monkeypatch):
    monkeypatch.setattr(weighted_minhash, "_CELLS_AT_ONCE", 200)
    rng = np.random.default_rng(2)
    shingle_sets = [np.unique(rng.zipf(1.3, 60)).astype(np.uint64) for _ in range(90)]
    doc_indices = counts_to_run_ids([len(shingles) for shingles in shingle_sets])
    for spread in (0, 1):
        weights = [
            rng.lognormal(1, spread, len(shingles)).astype(np.float32)
            for shingles in shingle_sets
        ]
        vectors = list(zip(shingle_sets, weights))
        exact = np.array(
            [[weighted_overlap(*a, *b) for b in vectors[40:]] for a in vectors[:40]]
        )
        bounds = weighted_minhash.overlap_bounds(
            np.hstack(shingle_sets), np.hstack(weights), doc_indices, 40
        )
        assert (bounds >= exact).all() and (
            spread or bounds == pytest.approx(exact, rel=1e-5)
        )


def test_shared_boilerplate_is_downweighted(spark):
    texts = {i: f"{prose(0, 200)} {prose(i, 12)}" for i in range(1, 60)}
    assert get_cluster_ids(spark, texts) == {doc_id: doc_id for doc_id in texts}


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = prose(1, 100)
    expected = [(1, text), (4, prose(2, 100)), (5, None), (None, text), (None, None)]
    docs_df = create_documents_df(
        spark, [*expected, (1, text), (2, text), (3, f"{text} more"), (6, "")]
    )
    rows = drop_near_duplicates(with_conflicting_columns(docs_df)).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected)
    assert_conflicting_columns_preserved(rows)


def test_deduplicating_variants_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "band_keys", lambda samples, bands: [0])
    texts = {
        i: apply_random_edits(generate_words(2, 60), 1 + i % 3, i) for i in range(400)
    }
    with mock.patch.object(
        near_duplicates, "_links", wraps=near_duplicates._links
    ) as links_spy:
        rows = drop_near_duplicates(create_documents_df(spark, texts)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        {*plain.duplicate_classes(texts).values()}
    )
    assert sum(call.args[0].count() for call in links_spy.call_args_list) < 3 * len(
        texts
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, {})).collect() == []
