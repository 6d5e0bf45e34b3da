"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.dates import calendar_day, elapsed_hours, month_start
from leadlake.operators.cleaning import drop_null_keys
from leadlake.operators.history import pair_consecutive_events
from leadlake.plans.gold import AGENT_SPEC

# 2^14 registers give a standard error of 0.8% in 16 KB at most.
_LOG2_REGISTERS = 14
# Frequent-item counts are off by less than 0.03% of the rows when this many values are tracked.
_MAX_ITEMS_TRACKED = 10_000
# Sketches of the input partitions are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of ``column``, hashing first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG2_REGISTERS
    )


def _merged_estimate(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def estimate_distinct_reach(lines: DataFrame) -> DataFrame:
    """Estimate distinct leads and customers by country and month, by country, by month and overall.

    Sketches are built only at the finest grain and merged for the rollups.
    """
    sketches = lines.groupBy(
        "Country", month_start("InvoiceDate").alias("month_start")
    ).agg(
        F.count("*").alias("lines"),
        _distinct_sketch("InvoiceNo").alias("leads"),
        _distinct_sketch("CustomerID").alias("customers"),
    )
    measures = [
        F.zeroifnull(F.sum("lines")).alias("line_count"),
        _merged_estimate("leads").alias("approx_leads"),
        _merged_estimate("customers").alias("approx_customers"),
    ]
    dimensions = ["Country", "month_start"]
    grain = (
        F.when(F.grouping("month_start") == 1, "country")
        .when(F.grouping("Country") == 1, "month")
        .otherwise("country_month")
    )
    grouped = sketches.groupingSets(
        [dimensions, dimensions[:1], dimensions[1:]], *dimensions
    )
    subtotals = grouped.agg(grain.alias("grain"), *measures)
    total = sketches.agg(F.lit("total").alias("grain"), *measures)
    report = subtotals.unionByName(total, allowMissingColumns=True)
    return report.select(
        "grain", *dimensions, "line_count", "approx_leads", "approx_customers"
    )


def build_daily_lead_sketches(lines: DataFrame) -> DataFrame:
    """Build one HLL sketch per day for estimating active leads over any date range."""
    dated = drop_null_keys(lines, "InvoiceDate")
    return dated.groupBy(calendar_day("InvoiceDate").alias("report_date")).agg(
        F.count("*").alias("line_count"), _distinct_sketch("InvoiceNo").alias("leads")
    )


def estimate_rolling_active_leads(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate active leads over each trailing window in ``window_days``, for days with lines."""
    day_offset = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    active_counts = [
        _merged_estimate(F.when(day_offset < days, F.col("leads"))).alias(
            f"active_{days}_days"
        )
        for days in window_days
    ]
    daily = exploded.groupBy(
        F.date_add("report_date", day_offset).alias("report_date")
    ).agg(
        F.max(F.when(day_offset == 0, F.col("line_count"))).alias("line_count"),
        *active_counts,
    )
    return drop_null_keys(daily, "line_count")


def estimate_wait_quantiles(agent_history: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 hours until a lead's next event, per assigned agent."""
    percentiles = (50, 90, 99)
    wait_hours = F.percentile_approx(
        elapsed_hours("from_time", "to_time"),
        [pct / 100 for pct in percentiles],
        10_000,
    )
    agent_waits = (
        pair_consecutive_events(agent_history, AGENT_SPEC)
        .groupBy(F.col("from_value").alias(AGENT_SPEC.value))
        .agg(F.count("*").alias("waits"), wait_hours.alias("hours"))
    )
    percentile_cols = [
        F.get("hours", i).alias(f"p{pct}_hours") for i, pct in enumerate(percentiles)
    ]
    return agent_waits.select(AGENT_SPEC.value, "waits", *percentile_cols)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values of each string column that appear in at least ``min_share`` of the rows.

    The threshold is 10% below ``min_share``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_items = max(_MAX_ITEMS_TRACKED, int(50 / min_share))
    values = drop_null_keys(
        df.unpivot([], list(columns), "column_name", "key_value"), "key_value"
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("key_value"), F.lit(max_items)
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(max_items))
    top_k = F.call_function(
        "approx_top_k_estimate", merged, F.lit(int(1 / threshold) + 1)
    )
    return (
        values.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(top_k.alias("leaders"))
        .select("column_name", F.inline("leaders").alias("key_value", "approx_rows"))
        .where(F.col("approx_rows") >= threshold * df.agg(F.count("*")).scalar())
    )
