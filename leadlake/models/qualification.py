"""Predict whether a new lead will qualify later, using only its first event."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.dates import timestamp_literal
from leadlake.functions.leads import is_qualified
from leadlake.functions.ordering import min_struct
from leadlake.models.classifier import predict_probability
from leadlake.operators.cleaning import drop_null_keys
from leadlake.plans.gold import build_lead_events

_NUMERIC_FEATURES = ("units", "price", "no_quantity", "is_return", "is_cancellation")
_CATEGORICAL_FEATURES = ("country",)


def build_lead_features(invoice_lines: DataFrame) -> DataFrame:
    """Return the start time, features and label for each lead.

    Features come from the first dated line. The label is true if any other dated line qualifies.
    """
    first_line = min_struct(
        "InvoiceDate", "StockCode", "Quantity", "UnitPrice", "Country", "Status"
    )
    leads = (
        build_lead_events(drop_null_keys(invoice_lines, "InvoiceDate"))
        .groupBy("LeadID")
        .agg(
            first_line.alias("first"),
            F.count_if(is_qualified()).alias("qualifying_lines"),
        )
        .select("LeadID", "qualifying_lines", "first.*")
    )
    quantity = F.zeroifnull("Quantity")
    price = F.col("UnitPrice")
    return leads.select(
        "LeadID",
        F.col("InvoiceDate").alias("started"),
        (F.col("qualifying_lines") > is_qualified().cast("int")).alias("label"),
        F.log1p(F.abs(quantity.cast("double"))).alias("units"),
        F.when((price > 0) & (price < float("inf")), F.log1p(price))
        .otherwise(0)
        .alias("price"),
        (quantity == 0).alias("no_quantity"),
        (quantity < 0).alias("is_return"),
        F.upper("LeadID").startswith("C").alias("is_cancellation"),
        F.upper(F.trim("Country")).alias("country"),
    )


def predict_qualification(invoice_lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on leads that start before ``cutoff`` and score those that start at or after it."""
    leads = build_lead_features(invoice_lines)
    is_before_cutoff = F.col("started") < timestamp_literal(cutoff)
    train_df = leads.where(is_before_cutoff)
    scoring_df = leads.where(~is_before_cutoff)
    predictions = predict_probability(
        train_df, scoring_df, _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    )
    return predictions.select("LeadID", "label", "probability")
