"""RFM customer segmentation by recency, lead count and revenue."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.dates import calendar_day
from leadlake.functions.money import total_revenue
from leadlake.operators.cleaning import drop_null_keys
from leadlake.sources.scratch import materialize

_RFM_FEATURES = ("recency_days", "leads", "revenue")


def compute_customer_rfm(invoice_lines: DataFrame) -> DataFrame:
    """Compute recency, lead count and revenue for each customer.

    Recency is the number of days from the customer's last invoice to the latest of any customer.
    """
    valid_lines = drop_null_keys(invoice_lines, "CustomerID", "InvoiceDate")
    last_day = F.max(calendar_day("InvoiceDate"))
    customers = valid_lines.groupBy("CustomerID").agg(
        last_day.alias("last_day"),
        F.count_distinct("InvoiceNo").alias("leads"),
        total_revenue(),
    )
    recency = F.datediff(valid_lines.agg(last_day).scalar(), "last_day").alias(
        "recency_days"
    )
    return customers.select("CustomerID", recency, "leads", "revenue")


def segment_customers(
    invoice_lines: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the ``compute_customer_rfm`` output with a zero-based k-means ``segment`` column.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = materialize(compute_customer_rfm(invoice_lines), "customer-measures")
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0)))
        for name in _RFM_FEATURES
    ]
    stats = customers.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))
    scaled_features = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=seed
    )
    return (
        kmeans.fit(features_df.select("features"))
        .transform(features_df)
        .drop("features")
    )
