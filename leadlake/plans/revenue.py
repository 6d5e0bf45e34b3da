"""Revenue reports over Silver lines. Revenue is net of returns, and null amounts are ignored.

Window functions run over daily or monthly aggregates, so the date range bounds partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import calendar_day, month_start
from leadlake.functions.leads import is_qualified
from leadlake.functions.money import money_sum, total_revenue
from leadlake.operators.cleaning import drop_null_keys
from leadlake.operators.merge import adjust_totals
from leadlake.operators.ranking import rank_by
from leadlake.plans.gold import build_lead_events
from leadlake.schemas import MONEY
from leadlake.sources.scratch import materialize

# The only line columns that daily revenue depends on.
REVENUE_INPUT_COLUMNS = ("Country", "InvoiceDate", "Quantity", "UnitPrice")


def build_revenue_rollup(lines: DataFrame) -> DataFrame:
    """Roll up lines, leads and revenue by country, month and status, including a grand total."""
    dimensions = ["Country", "month_start", "Status"]
    events = build_lead_events(lines).withColumn(
        "month_start", month_start("InvoiceDate")
    )
    per_lead = events.groupBy(*dimensions, "LeadID").agg(
        F.count("*").alias("lines"), total_revenue()
    )
    measures = [
        F.zeroifnull(F.sum("lines")).alias("line_count"),
        F.count_distinct("LeadID").alias("leads"),
        money_sum(F.col("revenue")).alias("revenue"),
    ]
    grain = (
        F.when(F.grouping("month_start") == 1, "country")
        .when(F.grouping("Status") == 1, "month")
        .otherwise("status")
    )
    subtotals = per_lead.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(grain.alias("grain"), *measures)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = per_lead.agg(F.lit("total").alias("grain"), *measures)
    report = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return report.select("grain", *dimensions, "line_count", "leads", "revenue")


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by country and day, keeping null grouping keys."""
    grouped = lines.groupBy("Country", calendar_day("InvoiceDate").alias("report_date"))
    return grouped.agg(F.count("*").alias("line_count"), total_revenue())


def adjust_daily_revenue(
    stored: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update ``daily_revenue`` totals for the ``removed`` and ``added`` lines."""
    removed_totals = daily_revenue(removed)
    added_totals = daily_revenue(added)
    return adjust_totals(
        stored, removed_totals, added_totals, ["Country", "report_date"]
    )


def revenue_trend(lines: DataFrame) -> DataFrame:
    """Compute daily revenue per country with rolling 7-day and year-to-date totals."""
    date_window = Window.orderBy(F.unix_date("report_date"))
    rolling_window = date_window.partitionBy("Country").rangeBetween(-6, 0)
    ytd_window = date_window.partitionBy("Country", F.year("report_date"))
    return daily_revenue(drop_null_keys(lines, "InvoiceDate")).select(
        "Country",
        "report_date",
        "revenue",
        F.sum("revenue").over(rolling_window).alias("revenue_7_days"),
        F.sum("revenue").over(ytd_window).alias("revenue_year_to_date"),
    )


def compute_product_returns(lines: DataFrame) -> DataFrame:
    """Compute each product's most common description, leads, sales, returns and net revenue."""
    quantity = F.col("Quantity").cast("long")
    # Silver is unique on invoice and product, so a product's row count is its distinct lead count.
    per_description = lines.groupBy("StockCode", "Description").agg(
        F.count("*").alias("leads"),
        F.sum(F.greatest(quantity, F.lit(0))).alias("sold"),
        F.sum(F.greatest(-quantity, F.lit(0))).alias("returned"),
        total_revenue(),
    )
    mode_sort_key = F.when(
        F.isnotnull("Description"), F.struct(-F.col("leads"), "Description")
    )
    return per_description.groupBy("StockCode").agg(
        F.min(mode_sort_key)["Description"].alias("usual_description"),
        F.sum("leads").alias("leads"),
        F.sum("sold").alias("units_sold"),
        F.sum("returned").alias("units_returned"),
        F.try_divide(F.sum("returned"), F.sum("sold")).alias("return_rate"),
        money_sum(F.col("revenue")).alias("revenue"),
    )


def rank_leads_by_revenue(lines: DataFrame) -> DataFrame:
    """Rank leads by descending revenue, adding cumulative revenue (ties included) and decile."""
    per_lead = lines.groupBy(F.col("InvoiceNo").alias("LeadID")).agg(total_revenue())
    leads = materialize(per_lead, "lead-revenue")
    zero_based_rank = F.col("rank").cast("long") - 1
    decile = F.floor(zero_based_rank * 10 / leads.agg(F.count("*")).scalar()) + 1
    ranked = rank_by(leads, "revenue", running_total="cumulative_revenue")
    return ranked.withColumn("decile", decile.cast("int"))


def build_agent_scorecard(lines: DataFrame) -> DataFrame:
    """Build monthly agent metrics, including revenue rank and month-over-month change."""
    events = build_lead_events(drop_null_keys(lines, "InvoiceDate"))
    monthly = events.groupBy(
        "AssignedAgent", month_start("InvoiceDate").alias("month_start")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("LeadID").alias("leads"),
        F.avg(is_qualified().cast("int")).alias("qualified_share"),
        total_revenue(),
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("AssignedAgent").orderBy(month_index).rangeBetween(-1, -1)
    )
    revenue_change = F.col("revenue") - F.sum("revenue").over(prev_month_window)
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("revenue"))
    return monthly.withColumns(
        {
            "revenue_change": revenue_change.cast(MONEY),
            "month_rank": F.rank().over(rank_window),
        }
    )
