"""Revenue, engagement and account reports."""

from pyspark.sql import DataFrame, SparkSession

from leadlake.jobs.reports import publish_revenue, publish_status_summary
from leadlake.plans import accounts, engagement, gold, revenue
from leadlake.plans.silver import build_silver_from_feed
from leadlake.queries.inputs import read_table, read_tables, create_scratch_lakehouse
from leadlake.sources.scratch import materialize


def engagement_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leads directly from the raw Bronze change feed and rank them by engagement."""
    events = gold.build_lead_events(
        build_silver_from_feed(read_table(spark, data_dir, "bronze_changes"))
    )
    return engagement.rank_leads_by_engagement(
        materialize(gold.build_current_leads(events), "leads")
    )


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``lead_current`` with an engagement score for each lead."""
    return engagement.with_engagement_score(read_table(spark, data_dir, "lead_current"))


def kpi_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue by country, month and status, with subtotals and a grand total."""
    lake = create_scratch_lakehouse(spark)
    publish_revenue(lake, read_table(spark, data_dir, "silver_lines"))
    return lake.revenue.read()


def kpi_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lead, call and chat counts by current status."""
    lake = create_scratch_lakehouse(spark, data_dir, "lead_current")
    publish_status_summary(lake)
    return lake.status_summary.read()


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per country with rolling 7-day and year-to-date totals."""
    return revenue.revenue_trend(read_table(spark, data_dir, "silver_lines"))


def product_revenue_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue and unit return rate per product."""
    return revenue.compute_product_returns(read_table(spark, data_dir, "silver_lines"))


def lead_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all leads by revenue, with cumulative revenue and deciles."""
    return revenue.rank_leads_by_revenue(read_table(spark, data_dir, "silver_lines"))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly agent scorecard of lead counts, qualification rates and revenue."""
    return revenue.build_agent_scorecard(read_table(spark, data_dir, "silver_lines"))


def customer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by engagement across all their leads."""
    return engagement.rank_customers_by_engagement(
        read_table(spark, data_dir, "silver_lines")
    )


def top_leads_per_agent(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Build call lists of the top ``length`` leads by engagement for each agent and status."""
    return engagement.build_call_lists(
        read_table(spark, data_dir, "lead_current"), length
    )


def engagement_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lead's engagement rank before and after the pending Silver changes."""
    return engagement.compute_rank_movement(
        *read_tables(spark, data_dir, "silver_lines", "silver_changes")
    )


def lead_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group leads into accounts, defined as connected components linked by shared customers."""
    return accounts.group_leads_into_accounts(
        read_table(spark, data_dir, "silver_lines")
    )
