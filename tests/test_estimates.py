"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest

from leadlake.plans.estimates import estimate_distinct_reach, find_hot_keys
from leadlake.queries import estimates, shared_sql
from tests.compare import run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(result, expected_rows, exact_columns):
    """Assert that the first `exact_columns` columns are equal and the rest are within 5% or 2."""
    actual = {row[:exact_columns]: row[exact_columns:] for row in result.collect()}
    assert actual == {
        row[:exact_columns]: pytest.approx(row[exact_columns:], rel=0.05, abs=2)
        for row in expected_rows
    }


def test_distinct_reach(spark, data_dir):
    exact_sql = f"""
        SELECT ['country_month', 'country', 'month', 'total'][1 + grouping(Country, month_start)],
            Country, month_start, count(*), count(DISTINCT InvoiceNo), count(DISTINCT CustomerID)
        FROM (SELECT *, {shared_sql.MONTH} AS month_start FROM silver_lines)
        GROUP BY CUBE (Country, month_start)"""
    result = estimates.approx_distinct_reach(spark, data_dir)
    assert_counts_close(
        result, run_sql(data_dir, exact_sql).fetchall(), exact_columns=4
    )


def test_distinct_reach_when_cardinality_exceeds_sketch_size(spark):
    lines = spark.range(600_000).selectExpr(
        "string(id div 2) AS InvoiceNo",
        "bigint(NULL) AS CustomerID",
        "string(id % 4) AS Country",
        "timestamp_ntz'2025-01-01' AS InvoiceDate",
    )
    total = estimate_distinct_reach(lines).where("grain = 'total'").first()
    assert (total.approx_leads, total.approx_customers) == (
        pytest.approx(300_000, rel=0.05),
        0,
    )


def test_rolling_active_leads(spark, data_dir):
    exact_sql = """
        WITH lines AS (SELECT InvoiceNo, CAST(InvoiceDate AS DATE) AS day FROM silver_lines)
        SELECT d.day, count(*) FILTER (l.day = d.day),
            count(DISTINCT InvoiceNo) FILTER (l.day > d.day - 7), count(DISTINCT InvoiceNo)
        FROM (SELECT DISTINCT day FROM lines) d JOIN lines l ON l.day BETWEEN d.day - 29 AND d.day
        GROUP BY d.day"""
    result = estimates.approx_rolling_active_leads(spark, data_dir)
    assert_counts_close(
        result, run_sql(data_dir, exact_sql).fetchall(), exact_columns=2
    )


def test_wait_quantiles(spark, data_dir, cut_keys):
    exact_sql = f"""
        SELECT held, list_sort(list({shared_sql.hours_between_sql("since", "next_since")}))
        FROM {shared_sql.steps(shared_sql.AGENT_EVENTS)} GROUP BY held"""
    waits = dict(run_sql(data_dir, exact_sql).fetchall())
    rows = estimates.approx_wait_quantiles(spark, data_dir).collect()
    assert {row.AssignedAgent: row.waits for row in rows} == {
        a: len(w) for a, w in waits.items()
    }
    for agent, count, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert waits[agent][min_rank - 1] <= estimate <= waits[agent][max_rank - 1]


def test_hot_keys(spark, data_dir):
    exact_sql = """
        SELECT name, value, count(*)
        FROM (UNPIVOT bronze_changes ON InvoiceNo, StockCode, CustomerID) GROUP BY ALL"""
    exact_counts = {
        (name, value): count
        for name, value, count in run_sql(data_dir, exact_sql).fetchall()
    }
    [(total,)] = run_sql(data_dir, "SELECT count(*) FROM bronze_changes").fetchall()
    approx_counts = {
        row[:2]: row[2] for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    assert approx_counts.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_hot_keys_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'just hot' WHEN id % 256 = 1 THEN 'just not'"
        " ELSE string(id) END AS key"
    )
    assert find_hot_keys(df, ["key"]).collect() == [
        ("key", "just hot", pytest.approx(5000, abs=1000))
    ]
