"""Tests for scaled MinHash sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from leadlake.llm.fingerprints import (
    serialize_sketch,
    downsample_sketch,
    containment,
    merge_sketches,
    jaccard_similarity,
    sketch,
)
from tests.llm import plain
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.tables import create_df


def get_shingles(text):
    data = (text or "").encode()
    return set(plain.get_ngrams(data, min(16, len(data)))) if data else set()


def compare_sketches(spark, left, right, *columns, scale=32):
    pair_df = create_df(spark, "left string, right string", [(left, right)])
    return pair_df.select(
        [sketch(side, scale).alias(side) for side in pair_df.columns]
    ).select(*columns)


def test_sketch_at_scale_1_contains_all_shingles(spark):
    texts = [
        None,
        "",
        "short",
        "x" * 16,
        "x" * 999,
        "é😀" * 50,
        *[prose(1, 60_000)] * 2,
        "y" * 15,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    ).coalesce(1)
    rows = docs_df.withColumn("sketch", sketch("text", scale=1)).collect()
    assert [len(row.sketch) for row in rows] == [
        len(get_shingles(text)) for text in texts
    ]
    assert rows[3].sketch == rows[4].sketch and rows[6].sketch == sorted(rows[7].sketch)
    assert_conflicting_columns_preserved(rows)


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    long_text = prose(1, 200_000)
    half_overlapping = long_text[50_000:60_000] + prose(2, 2_000)[:10_000]
    estimates = (
        containment("left", "right"),
        jaccard_similarity("left", "right"),
        F.size("right"),
    )
    containment_score, similarity, sketch_size = compare_sketches(
        spark, half_overlapping, long_text, *estimates
    ).first()
    assert containment_score == pytest.approx(0.5, abs=0.07) and similarity < 0.01
    assert sketch_size == pytest.approx(len(long_text) / 32, rel=0.03)
    assert (
        compare_sketches(spark, long_text[700:1500], long_text, *estimates).first()[0]
        == 1
    )


def test_jaccard_estimate_approximates_exact_similarity(spark):
    left = prose(1, 4000)
    right = f"{prose(1, 3000)} {prose(2, 1000)}"
    exact = len(get_shingles(left) & get_shingles(right)) / len(
        get_shingles(left) | get_shingles(right)
    )
    for scale, tolerance in ((1, 1e-9), (32, 0.05)):
        (estimate,) = compare_sketches(
            spark, left, right, jaccard_similarity("left", "right"), scale=scale
        ).first()
        assert estimate == pytest.approx(exact, abs=tolerance)


def test_merged_and_downsampled_sketch_matches_full_text_sketch(spark):
    text = prose(1, 3000)
    merged = downsample_sketch(merge_sketches("left", "right", scale=4), 32)
    actual = compare_sketches(spark, text[:9015], text[9000:], merged, scale=4).first()[
        0
    ]
    assert actual == compare_sketches(spark, text, None, "left").first()[0] != []


def test_short_and_repetitive_texts_have_distinct_sketches(spark):
    texts = {i: prose(i, 1 + i % 4) * (1 + i % 3 * 99) for i in range(300)}
    sketches_df = create_documents_df(spark, texts).select(
        "doc_id", serialize_sketch(sketch("text"))
    )
    sketches = dict(sketches_df.collect())
    assert len(set(sketches.values()) - {""}) == len(set(texts.values()))
    assert (
        compare_sketches(spark, texts[0], None, serialize_sketch("left")).first()[0]
        == sketches[0]
    )
    assert (
        compare_sketches(
            spark, "yes", "no", jaccard_similarity("left", "right")
        ).first()[0]
        == 0
    )


def test_fallback_min_hash_is_excluded_from_merge_and_containment(spark):
    long_text = prose(1, 3000)
    columns = (
        F.size("left"),
        containment("left", "right"),
        merge_sketches("left", "right") == F.col("right"),
    )
    assert compare_sketches(spark, long_text[:17], long_text, *columns).first() == (
        1,
        None,
        True,
    )


def test_handles_empty_sketches_and_tables(spark):
    columns = (
        containment("left", "right"),
        jaccard_similarity("left", "right"),
        serialize_sketch("left"),
    )
    assert compare_sketches(spark, None, "", *columns).first() == (None, 1, "")
    assert compare_sketches(spark, "", prose(1, 99), *columns).first() == (None, 0, "")
    assert create_documents_df(spark, {}).select(sketch("text")).collect() == []
