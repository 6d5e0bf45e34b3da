"""Evaluate the models on holdout data and check for leakage from future events."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlake.models.breach_risk import build_event_features
from leadlake.models.qualification import predict_qualification
from leadlake.models.segments import segment_customers
from leadlake.queries import estimates, shared_sql
from leadlake.queries.inputs import read_table
from leadlake.schemas import LINE
from tests.compare import assert_matches_sql, to_multiset
from tests.tables import at, create_df

BREACH_LABELS = f"""
    SELECT LeadID, since AS AssignmentStartDate,
        {shared_sql.days("since", "lead(since) OVER (PARTITION BY LeadID ORDER BY since)")} > 2
            AS label
    FROM (SELECT DISTINCT LeadID, since FROM {shared_sql.AGENT_EVENTS})
    QUALIFY since >= '2024-10-01'"""
QUALIFICATION_LABELS = """
    SELECT InvoiceNo AS LeadID, count(*) FILTER (place > 1 AND Quantity > 5) > 0 AS label
    FROM (SELECT *, row_number() OVER (PARTITION BY InvoiceNo
            ORDER BY InvoiceDate, StockCode NULLS FIRST) AS place
        FROM silver_lines WHERE InvoiceDate IS NOT NULL)
    GROUP BY 1 HAVING min(InvoiceDate) >= '2025-06-01'"""
CUSTOMER_METRICS = f"""
    SELECT CustomerID,
        {shared_sql.days("max(InvoiceDate)", "max(max(InvoiceDate)) OVER ()")} AS recency_days,
        count(DISTINCT InvoiceNo) AS leads, {shared_sql.REVENUE} AS revenue
    FROM silver_lines WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL GROUP BY 1"""
parametrize_classifiers = pytest.mark.parametrize(
    "query, labels, least_auc",
    [
        (estimates.sla_breach_risk_model, BREACH_LABELS, 0.70),
        (estimates.lead_qualification_model, QUALIFICATION_LABELS, 0.63),
    ],
    ids=["breach", "qualification"],
)


@parametrize_classifiers
def test_holdout_auc_and_calibration(spark, medium_dir, query, labels, least_auc):
    scores = query(spark, medium_dir)
    assert_matches_sql(scores.drop("probability"), medium_dir, labels)
    labelled_rows = (
        scores.where("label IS NOT NULL").select("label", "probability").collect()
    )
    label, probability = map(np.array, zip(*labelled_rows))
    margins = probability[label][:, None] - probability[~label]
    assert (np.sign(margins).mean() + 1) / 2 >= least_auc
    assert abs(probability.mean() - label.mean()) <= 0.08


@parametrize_classifiers
def test_edge_case_rows_have_valid_probabilities(
    spark, odd_dir, cut_keys, query, labels, least_auc
):
    scores = query(spark, odd_dir)
    assert_matches_sql(scores.drop("probability"), odd_dir, labels)
    assert all(0 <= row.probability <= 1 for row in scores.collect())


def test_breach_features_do_not_leak_future_events(spark, small_dir):
    history = read_table(spark, small_dir, "agent_history")
    before_cutoff = F.expr("AssignmentStartDate < timestamp_ntz'2024-06-01'")
    with_future = (
        build_event_features(history).where(before_cutoff).drop("label", "next_start")
    )
    without_future = build_event_features(history.where(before_cutoff)).drop(
        "label", "next_start"
    )
    assert to_multiset(with_future) == to_multiset(without_future)


def test_qualification_score_depends_only_on_first_line(spark, small_dir):
    blank_fields = (None, None, at("2025-07-01"), None, None, None)
    qualifying_fields = ("x", 99, at("2025-07-02"))
    holdout_rows = [
        ("T1", None, *blank_fields),
        ("T2", None, *blank_fields),
        ("T2", "b", *qualifying_fields, 1.0, 1, "unseen"),
    ]
    lines = read_table(spark, small_dir, "silver_lines").union(
        create_df(spark, LINE, holdout_rows)
    )
    scores = predict_qualification(lines, datetime(2025, 6, 1)).where(
        "LeadID LIKE 'T_'"
    )
    first, second = scores.orderBy("LeadID").collect()
    assert (first.label, second.label) == (False, True)
    assert 0 < first.probability == second.probability < 1


def test_segmentation_converges_with_low_within_cluster_variance(spark, medium_dir):
    customers = estimates.customer_segments(spark, medium_dir)
    assert_matches_sql(customers.drop("segment"), medium_dir, CUSTOMER_METRICS)
    data = np.array(customers.drop("CustomerID").collect(), dtype=float)
    features, segments = np.log1p(data[:, :3].clip(0)), data[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.42 * (features**2).sum()


def test_edge_case_customers_have_valid_segments(spark, odd_dir):
    customers = estimates.customer_segments(spark, odd_dir)
    assert_matches_sql(customers.drop("segment"), odd_dir, CUSTOMER_METRICS)
    assert {row.segment for row in customers.collect()} <= set(range(5))


@pytest.mark.parametrize("quantities", [[1], [3, 3, 3], [3, 3, 80]])
def test_customers_with_identical_features_share_a_segment(spark, quantities):
    rows = [
        ("1", str(i), "", qty, at("2025-01-01"), 1.0, i, "")
        for i, qty in enumerate(quantities)
    ]
    segments = (
        segment_customers(create_df(spark, LINE, rows))
        .select("revenue", "segment")
        .distinct()
    )
    assert (
        segments.count()
        == segments.select("segment").distinct().count()
        == len(set(quantities))
    )
