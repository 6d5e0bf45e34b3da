"""Group leads into accounts based on shared customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.cleaning import drop_null_keys
from leadlake.operators.components import connected_components
from leadlake.sources.scratch import materialize


def group_leads_into_accounts(lines: DataFrame) -> DataFrame:
    """Return each lead with its account ID (the account's minimum ``LeadID``) and account size.

    Each lead is represented in the graph by its minimum ``CustomerID``, linked to its other
    customers. This needs one edge per customer rather than one per pair, and most leads need none.
    """
    lead_customers = lines.select(F.col("InvoiceNo").alias("LeadID"), "CustomerID")
    leads = materialize(
        lead_customers.groupBy("LeadID").agg(F.min("CustomerID").alias("node")), "leads"
    )
    lead_nodes = drop_null_keys(leads, "node")
    links = lead_customers.distinct().join(lead_nodes, "LeadID")
    edges = links.select(F.col("node").alias("a"), F.col("CustomerID").alias("b"))
    components = materialize(connected_components(edges), "customer-groups")

    # A customer missing from the graph shares no lead with others and forms its own component.
    members = lead_nodes.join(components, "node", "left").select(
        "LeadID", F.coalesce("component", "node").alias("component")
    )
    customer_counts = components.groupBy("component").agg(
        F.count("*").alias("account_customers")
    )
    accounts = (
        members.groupBy("component")
        .agg(F.min("LeadID").alias("account_id"), F.count("*").alias("account_leads"))
        .join(customer_counts, "component", "left")
        .fillna({"account_customers": 1})
    )
    grouped_leads = members.join(materialize(accounts, "accounts"), "component").drop(
        "component"
    )
    leads_without_customers = leads.where(F.isnull("node")).select(
        "LeadID",
        F.col("LeadID").alias("account_id"),
        F.lit(1).alias("account_leads"),
        F.lit(0).alias("account_customers"),
    )
    return grouped_leads.unionByName(leads_without_customers)
