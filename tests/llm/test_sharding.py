"""Test histogram-sort sharding against an in-memory sort."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlake.llm.sharding import assign_shards
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def assert_contiguous_slots(rows):
    row_counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    ]
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        expected_slots
    )


def test_sorts_skewed_keys_with_shard_boundaries_within_tolerance(spark):
    texts = {i: f"https://example.org/{'a' * (i % 7)}{i**3}" for i in range(3000)}
    sharded_df = assign_shards(
        create_documents_df(spark, texts), 5, key=F.col("text"), tolerance=0.002
    )
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row.text for row in rows] == sorted(texts.values())
    assert_contiguous_slots(rows)
    target_size = sum(len(text) + 1 for text in texts.values()) / 5
    for shard in range(5):
        start_offset = sum(len(row.text) + 1 for row in rows if row.shard < shard)
        assert abs(start_offset - shard * target_size) <= 0.002 * target_size


def test_balances_duplicate_texts_in_one_shuffle_regardless_of_partitioning(
    spark, capsys
):
    docs_df = create_documents_df(
        spark, {i: prose(i % 3 and i, 9) for i in range(2400)}
    )
    sharded_df = assign_shards(docs_df)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    rows = sharded_df.collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len(row.text) + 1
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 2 * 64
    )
    assert to_multiset(assign_shards(docs_df.repartition(7))) == to_multiset(rows)


def test_single_shard_slots_are_assigned_across_multiple_partitions(spark):
    sharded_df = assign_shards(
        create_documents_df(spark, {i: str(i) for i in range(800)}), shards=1
    )
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < 300


def test_preserves_edge_case_rows_and_extra_columns(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "é😀"),
        (None, None),
        (3, "x" * 2_000_000),
        *[(4, "a")] * 3,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, edge_cases)
    ).withColumn("shard", F.lit("stale"))
    rows = assign_shards(docs_df).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(edge_cases)
    assert all(0 <= row.shard < 16 for row in rows)
    assert_contiguous_slots(rows)
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, {})).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(create_documents_df(spark, {}), shards=0)
