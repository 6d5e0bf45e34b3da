"""Predict the probability that a lead's wait after an event breaches the SLA."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.dates import (
    calendar_day,
    calendar_days_between,
    elapsed_hours,
    timestamp_literal,
)
from leadlake.functions.leads import SLA_DAYS
from leadlake.models.classifier import predict_probability
from leadlake.operators.sequences import following, in_order, previous_row, sum_before
from leadlake.plans.gold import AGENT_SPEC
from leadlake.sources.scratch import materialize

_NUMERIC_FEATURES = ("hour", "breach_share", "usual_wait", "last_wait", "novelty")
_CATEGORICAL_FEATURES = ("weekday",)


def build_event_features(
    agent_history_df: DataFrame, max_days: int = SLA_DAYS
) -> DataFrame:
    """Return one row per distinct lead and start time, with ``label``, ``next_start`` and features.

    To avoid leakage, features use only data available at the event: its weekday and hour, and the
    lead's wait history so far. Averages shrink towards zero for leads with few observed waits, and
    ``novelty`` lets the model fall back on a typical lead's wait times instead.
    """
    starts_df = AGENT_SPEC.dated_events(agent_history_df).select(
        "LeadID", F.col(AGENT_SPEC.start).alias("at")
    )
    wait_metrics = {
        "waits": F.isnotnull("before").cast("int"),
        "breaches": F.zeroifnull(
            (calendar_days_between("before.at", "at") > max_days).cast("int")
        ),
        "log_hours": F.zeroifnull(F.log1p(elapsed_hours("before.at", "at"))),
    }
    events_df = (
        in_order(starts_df.distinct(), "LeadID", ["at"], like=starts_df, chained=True)
        .with_columns(before=previous_row("at"), after=following("at"))
        .with_columns(
            **{name: sum_before(value) for name, value in wait_metrics.items()}
        )
        .rows()
    )
    num_waits, num_breaches, total_log_hours = (
        F.col(name) + value for name, value in wait_metrics.items()
    )
    return events_df.select(
        "LeadID",
        F.col("at").alias(AGENT_SPEC.start),
        F.col("after.at").alias("next_start"),
        (calendar_days_between("at", "after.at") > max_days).alias("label"),
        F.dayofweek(calendar_day("at")).alias("weekday"),
        F.hour("at").alias("hour"),
        (num_breaches / (num_waits + 2)).alias("breach_share"),
        (total_log_hours / (num_waits + 2)).alias("usual_wait"),
        wait_metrics["log_hours"].alias("last_wait"),
        (2 / (num_waits + 2)).alias("novelty"),
    )


def predict_breach_risk(agent_history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on waits that ended before ``cutoff`` and score the events at or after it."""
    events_df = materialize(build_event_features(agent_history_df), "breach-features")
    training_df = events_df.where(F.col("next_start") < timestamp_literal(cutoff))
    scoring_df = events_df.where(F.col(AGENT_SPEC.start) >= timestamp_literal(cutoff))
    scored_df = predict_probability(
        training_df, scoring_df, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    )
    return scored_df.select("LeadID", AGENT_SPEC.start, "label", "probability")
