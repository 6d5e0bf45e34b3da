"""Tests for source mixing against hand-computed targets and pivotal rounding guarantees."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlake.llm import mixing
from leadlake.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.tables import create_df

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = create_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(0, "", source) for source in ("😀", None, "a", "￿", "B", "a")],
    )
    expected = {"B": 3, "a": 1, "￿": 2, "😀": 3, None: 1}
    assert dict(cyclic_weights(docs_df, [3, 1, 2]).collect()) == expected


def test_meets_capped_targets_with_deep_reduction_tree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    # Sources have 50, 250, 1700 and 100 words; the budget is 3150. The first is capped immediately,
    # the second once that excess is redistributed. The third gets the rest; the fourth has no weight.
    doc_counts = {"a": 10, None: 50, "c": 340, "d": 20}
    rows = [
        (i, "w " * (1 + i % 5 * 2), source)
        for source in doc_counts
        for i in range(doc_counts[source])
    ]
    docs_df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    weights_df = create_df(
        spark, WEIGHT_SCHEMA, [("a", 10), (None, 1), ("c", 3), ("absent", 9)]
    )
    plan = plan_mix(docs_df, weights_df, scale=1.5).collect()
    targets = {"a": 100, None: 500, "c": 2550, "d": 0}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(r.copies * r.size for r in plan if r.source == source) - target)
            <= 9 / 2
        )
    assert len(plan) == len(rows) and {
        row.copies for row in plan if row.source == "c"
    } == {1, 2}
    assert to_multiset(
        plan_mix(docs_df.repartition(5), weights_df, scale=1.5)
    ) == to_multiset(plan)


def test_sampling_rate_is_independent_of_document_size(spark):
    docs_df = create_df(
        spark, SOURCE_DOCUMENT_SCHEMA, [(i, None, "only") for i in range(6000)]
    )
    size = F.when(F.col("doc_id") % 2 == 0, 1000).otherwise(1)
    plan_df = plan_mix(
        docs_df, create_df(spark, WEIGHT_SCHEMA, [("only", 1)]), scale=0.3, size=size
    )
    sampling_rates = dict(plan_df.groupBy("size").avg("copies").collect())
    assert sampling_rates == pytest.approx({1: 0.3, 1000: 0.3}, abs=0.03)


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, "c", "s"), (None, "c", None)]
    rows += [(2, None, "s"), (3, "", "s"), (4, "w " * 300_000, "s")]
    docs_df = with_conflicting_columns(
        create_df(spark, SOURCE_DOCUMENT_SCHEMA, [*rows, (5, " ", "wordless")])
    )
    mixed_rows = apply_mix(
        docs_df, plan_mix(docs_df, cyclic_weights(docs_df, [1]), scale=5)
    ).collect()
    assert Counter(row[:3] for row in mixed_rows) == Counter(rows * 2)
    assert_conflicting_columns_preserved(mixed_rows)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, SOURCE_DOCUMENT_SCHEMA, [])
    assert (
        apply_mix(docs_df, plan_mix(docs_df, cyclic_weights(docs_df, [1]))).collect()
        == []
    )
