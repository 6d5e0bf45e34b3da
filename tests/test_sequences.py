"""Sliced windows, ranks and medians match reference results, and skewed data is distributed."""

import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlake.operators.copies import COPY_COUNT, COPY_NO, expand_copies
from leadlake.operators.ranking import exact_median, rank_by
from leadlake.operators.sequences import (
    following,
    in_order,
    last_before,
    previous_row,
    sum_before,
)
from tests.compare import to_multiset
from tests.tables import create_df

fast_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
keys = st.sampled_from([None, "", "hot", "hot", "hot", 'q"\\'])
numbers = st.none() | st.integers(-3, 3)
sort_keys = st.tuples(keys, numbers, st.sampled_from([None, "", "a", "B", "😀", "～"]))


@fast_settings
@given(st.dictionaries(sort_keys, numbers, min_size=20, max_size=150))
def test_sliced_windows_match_native_windows(spark, cut_keys, values):
    rows = [(*sort_key, value) for sort_key, value in values.items()]
    df = create_df(spark, "key string, time int, seq string, value int", rows)
    value = F.col("value")
    sliced = (
        in_order(df, "key", ["time", "seq"])
        .with_columns(
            before=previous_row("value"),
            known=last_before(value),
            total=sum_before(value),
        )
        .where(~value.eqNullSafe(0))
        .with_columns(after=following("value"))
    )
    window = Window.partitionBy("key").orderBy("time", "seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    native_df = df.select(
        "*",
        F.lag(F.struct(value)).over(window),
        F.last(value, ignorenulls=True).over(preceding_window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
    ).where(~value.eqNullSafe(0))
    assert to_multiset(sliced.rows()) == to_multiset(
        native_df.select("*", F.lead(F.struct(value)).over(window))
    )


def test_slice_boundaries_from_another_table_give_same_result(spark, cut_keys):
    df = spark.range(0, 300, 7).withColumn("key", F.col("id") % 2)
    unrelated_df = spark.range(100, 200).withColumn("key", F.col("id") % 3)
    with_next = in_order(df, "key", ["id"], like=unrelated_df).with_columns(
        after=following("id")
    )
    expected = {
        start: start + 14 if start + 14 < 300 else None for start in range(0, 300, 7)
    }
    assert dict(with_next.rows().select("id", "after.id").collect()) == expected


def test_max_slice_count_gives_same_result(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    ordered = in_order(
        session.range(200_000).withColumn("key", F.lit("only")), "key", ["id"]
    )
    counts_df = ordered.with_columns(rows_before=sum_before(F.lit(1))).sliced
    max_slice, mismatches = counts_df.agg(
        F.max("_slice"), F.count_if(F.expr("id != rows_before"))
    ).first()
    assert 7_000 < max_slice <= 8_192 and mismatches == 0


@pytest.mark.parametrize("time", ["id", "0", "NULL"])
def test_hot_key_is_sliced_evenly_despite_tied_timestamps(spark, time):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id div 5) AS key",
        f"bigint({time}) AS time",
        "string(id) AS seq",
    )
    sliced_df = in_order(df, "key", ["time", "seq"]).sliced
    max_slice_size = (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 100_000 / 5


@fast_settings
@given(st.lists(st.none() | st.integers(-20, 20), min_size=10, max_size=200))
def test_ranks_match_native_rank_functions(spark, cut_keys, scores):
    df = create_df(spark, "id int, score bigint", enumerate(scores))
    window = Window.orderBy(F.desc("score"))
    total = F.when(F.isnotnull("score"), F.sum("score").over(window))
    native_df = df.select(
        "*", F.rank().over(window), F.dense_rank().over(window), total
    )
    assert to_multiset(rank_by(df, "score", running_total="total")) == to_multiset(
        native_df
    )


@fast_settings
@given(st.lists(st.tuples(keys, numbers), min_size=5, max_size=80))
def test_medians_are_exact(spark, cut_keys, rows):
    groups = {key for key, value in rows if value is not None}
    expected = {
        group: statistics.median(
            value for key, value in rows if key == group and value is not None
        )
        for group in groups
    }
    medians_df = exact_median(
        create_df(spark, "key string, value int", rows), "key", "value", "median"
    )
    assert dict(medians_df.collect()) == expected


def test_copies_are_numbered_across_chunks(spark):
    counts = [-1, 0, 1, 4, 5, 13]
    counts_df = create_df(spark, f"{COPY_COUNT} bigint", [(count,) for count in counts])
    expected = [(count, number) for count in counts for number in range(1, count + 1)]
    assert to_multiset(
        expand_copies(counts_df, chunk=4).select(COPY_COUNT, COPY_NO)
    ) == to_multiset(expected)


def test_large_copy_expansion_is_distributed_across_partitions(spark):
    copies_df = expand_copies(create_df(spark, f"{COPY_COUNT} bigint", [(1_000_000,)]))
    partition_sizes = [
        size for _, size in copies_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 400_000
