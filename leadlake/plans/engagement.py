"""Engagement reports: scores, rankings, call lists and agent workloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.leads import engagement_score, is_qualified
from leadlake.functions.money import total_revenue
from leadlake.operators.changes import apply_changes
from leadlake.operators.cleaning import drop_null_keys
from leadlake.operators.merge import adjust_totals
from leadlake.operators.ranking import rank_by
from leadlake.plans.gold import EVENT_INPUT_COLUMNS, build_lead_events
from leadlake.schemas import LINE_KEY
from leadlake.sources.scratch import materialize


def with_engagement_score(current: DataFrame) -> DataFrame:
    """Add each lead's ``EngagementScore`` to the current table."""
    score = engagement_score(F.col("TotalCalls"), F.col("TotalChats"))
    return current.select("*", score.alias("EngagementScore"))


def rank_leads_by_engagement(current: DataFrame) -> DataFrame:
    """Build the performance table: every lead with its score, ``rank`` and ``dense_rank``."""
    return rank_by(with_engagement_score(current), "EngagementScore")


def rank_customers_by_engagement(lines: DataFrame) -> DataFrame:
    """Rank customers by engagement across all their leads, including revenue and last activity."""
    events = build_lead_events(drop_null_keys(lines, "CustomerID"))
    customers = events.groupBy("CustomerID").agg(
        F.count_distinct("LeadID").alias("leads"),
        F.count_if(is_qualified()).alias("qualified_events"),
        total_revenue(),
        F.max("InvoiceDate").alias("LastUpdatedAt"),
        engagement_score(F.sum("Calls"), F.sum("Chats")).alias("EngagementScore"),
    )
    return rank_by(materialize(customers, "customers"), "EngagementScore")


def compute_rank_movement(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each lead's score and rank before and after ``feed``; null where it has no lines."""
    before = lines.select(*EVENT_INPUT_COLUMNS)
    snapshots = {"before": before, "after": apply_changes(before, feed, LINE_KEY)}
    tagged_before, tagged_after = (
        df.withColumn("state", F.lit(name)) for name, df in snapshots.items()
    )
    score = engagement_score(F.col("Calls"), F.col("Chats"))
    totals = [
        F.sum(F.when(F.col("state") == name, score)).alias(name) for name in snapshots
    ]
    scores = (
        build_lead_events(tagged_before.unionByName(tagged_after))
        .groupBy("LeadID")
        .agg(*totals)
    )

    ranked = materialize(scores, "lead-scores")
    for name in snapshots:
        ranked = rank_by(ranked, name).select(
            *ranked.columns,
            F.when(F.isnotnull(name), F.col("rank")).alias(f"rank_{name}"),
        )
    return ranked.select(
        "LeadID",
        F.col("before").alias("score_before"),
        "rank_before",
        F.col("after").alias("score_after"),
        "rank_after",
        (F.col("rank_before") - F.col("rank_after")).alias("places_gained"),
    )


def build_call_lists(current: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most engaged leads per agent and status, numbered by ``list_no``.

    Spark pushes the row number filter down as a per-partition top-N before the shuffle, so no task
    receives all of an agent's leads. This applies when ``top_n`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    rank_window = Window.partitionBy("CurrentAgent", "CurrentStatus").orderBy(
        F.desc("EngagementScore"), F.desc_nulls_last("LastUpdatedAt"), "LeadID"
    )
    ranked = with_engagement_score(current).withColumn(
        "list_no", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("list_no") <= top_n).select(
        "CurrentAgent",
        "CurrentStatus",
        "list_no",
        "LeadID",
        "EngagementScore",
        "LastUpdatedAt",
    )


def agent_workload(current: DataFrame) -> DataFrame:
    """Count leads, calls and chats per current agent and status."""
    return current.groupBy("CurrentAgent", "CurrentStatus").agg(
        F.count("*").alias("leads"),
        F.sum("TotalCalls").alias("calls"),
        F.sum("TotalChats").alias("chats"),
    )


def adjust_workload(
    stored: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update an ``agent_workload`` table for the ``removed`` and ``added`` leads."""
    removed_totals = agent_workload(removed)
    added_totals = agent_workload(added)
    return adjust_totals(
        stored, removed_totals, added_totals, ["CurrentAgent", "CurrentStatus"]
    )


def status_summary(current: DataFrame) -> DataFrame:
    """Summarize leads, unassigned leads, calls, chats and share of all leads per current status."""
    summary = current.groupBy("CurrentStatus").agg(
        F.count("*").alias("leads"),
        F.count_if(F.isnull("CurrentAgent")).alias("unassigned"),
        F.sum("TotalCalls").alias("calls"),
        F.sum("TotalChats").alias("chats"),
    )
    return summary.withColumn(
        "lead_share", F.col("leads") / current.agg(F.count("*")).scalar()
    )
