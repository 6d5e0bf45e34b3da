"""Test account grouping and connected components against a reference breadth-first search."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadlake.operators.components import connected_components
from leadlake.queries.inputs import read_table
from leadlake.queries.reports import lead_account_groups
from tests.compare import to_multiset


def find_accounts_bfs(edges):
    neighbours = defaultdict(set)
    for lead, customer in edges:
        neighbours[lead].add(lead if customer is None else customer)
        if customer is not None:
            neighbours[customer].add(lead)
    unvisited = set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        leads = [node for node in component if isinstance(node, str)]
        yield from (
            (lead, min(leads), len(leads), len(component) - len(leads))
            for lead in leads
        )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_account_groups_match_breadth_first_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = (
        read_table(spark, data_dir, "silver_lines")
        .select("InvoiceNo", "CustomerID")
        .collect()
    )
    assert to_multiset(lead_account_groups(spark, data_dir)) == to_multiset(
        find_accounts_bfs(edges)
    )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain_df = spark.range(2_000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(2, 1_001).selectExpr("-1L AS a", "-id AS b")
    components = connected_components(chain_df.union(star_df)).groupBy("component")
    stats_df = components.agg(F.min("node"), F.max("node"), F.count("*")).drop(
        "component"
    )
    assert to_multiset(stats_df) == to_multiset(
        [(0, 2_000, 2_001), (-1_000, -1, 1_000)]
    )
