"""Approximate reports and model scores. These are tested against bounds, not exact results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadlake.jobs.reports import publish_daily_sketches
from leadlake.models import breach_risk, qualification, segments
from leadlake.plans import estimates
from leadlake.queries.inputs import read_table, create_scratch_lakehouse


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct leads and customers by country and month, with subtotals and a total."""
    return estimates.estimate_distinct_reach(
        read_table(spark, data_dir, "silver_lines")
    )


def approx_rolling_active_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate rolling weekly and monthly active leads."""
    lake = create_scratch_lakehouse(spark)
    publish_daily_sketches(lake, read_table(spark, data_dir, "silver_lines"))
    return estimates.estimate_rolling_active_leads(lake.daily_sketches.read())


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of wait time between events for each agent."""
    return estimates.estimate_wait_quantiles(
        read_table(spark, data_dir, "agent_history")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent invoice, product and customer keys in the Bronze change feed."""
    feed = read_table(spark, data_dir, "bronze_changes")
    return estimates.find_hot_keys(feed, ["InvoiceNo", "StockCode", "CustomerID"])


def sla_breach_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Score each event from ``cutoff`` on with the probability that the next breaches the SLA."""
    return breach_risk.predict_breach_risk(
        read_table(spark, data_dir, "agent_history"), cutoff
    )


def lead_qualification_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Predict the probability of later qualification for leads starting on or after ``cutoff``."""
    return qualification.predict_qualification(
        read_table(spark, data_dir, "silver_lines"), cutoff
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, lead count and revenue (RFM)."""
    return segments.segment_customers(read_table(spark, data_dir, "silver_lines"))
