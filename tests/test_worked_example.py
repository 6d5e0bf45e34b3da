"""Check Silver and Gold outputs for eleven raw rows against hand-calculated results."""

from decimal import Decimal

import pytest

from leadlake.operators.history import mark_latest
from leadlake.plans import gold
from leadlake.plans.engagement import rank_leads_by_engagement
from leadlake.plans.revenue import rank_leads_by_revenue
from leadlake.plans.silver import build_silver_from_feed
from leadlake.plans.sla import flag_sla_breaches
from leadlake.queries.inputs import TABLE_SCHEMAS
from leadlake.schemas import AGENT_HISTORY, INSERT, LEAD_CURRENT, STATUS_HISTORY
from tests.compare import to_multiset
from tests.tables import at, create_df

# Version, invoice, product, quantity, time, price and customer.
RAW_ROWS = [
    (0, "L1", "A", "6", "2024-01-01 23:59:00", "2.50", "100"),
    (0, "L1", "B", "5", "2024-01-03 00:01:00", "1.00", "101"),
    (0, "L1", "C", "7.0", "2024-01-06 00:00:00", "4.00", "102.0"),
    (0, "L2", "A", "1", "2024-01-02 10:00:00", "2.50", None),
    (0, "L2", "B", "9", "2024-01-02 10:00:00", "1.00", None),
    (0, "L3", "A", "abc", "junk", "2.50", "-7"),
    (0, "L3", "B", "-2", None, "1.00", "-7"),
    (0, None, "A", "1", "2024-01-01 00:00:00", "2.50", "100"),
    (0, "L4", "A", "2", "2024-01-05 09:00:00", "2.50", "103"),
    (1, "L4", "A", "8", "2024-01-05 09:00:00", "2.50", "103"),
    (1, "L1", "D", "1", "2024-01-02 12:00:00", "3.00", "100"),
]


@pytest.fixture(scope="module")
def silver(spark):
    changes = [
        (invoice, product, "thing", *values, "Avel", INSERT, version, at("2024-02-01"))
        for version, invoice, product, *values in RAW_ROWS
    ]
    return build_silver_from_feed(
        create_df(spark, TABLE_SCHEMAS["bronze_changes"], changes)
    )


def history(silver_df, spec):
    return gold.build_lead_history(
        gold.build_event_intervals(gold.build_lead_events(silver_df)), spec
    )


def test_tables_match_declared_schemas(silver):
    assert (
        gold.build_current_leads(gold.build_lead_events(silver)).schema.toNullable()
        == LEAD_CURRENT
    )
    assert history(silver, gold.STATUS_SPEC).schema.toNullable() == STATUS_HISTORY
    assert history(silver, gold.AGENT_SPEC).schema.toNullable() == AGENT_HISTORY


def test_status_intervals(silver):
    intervals_df = history(silver, gold.STATUS_SPEC).select(
        "LeadID", "EventSeq", "Status", "StatusEndDate"
    )
    assert to_multiset(intervals_df) == to_multiset(
        [
            ("L1", "A", "QUALIFIED", at("2024-01-02 12:00")),
            ("L1", "D", "NEW", at("2024-01-03 00:01")),
            ("L1", "B", "NEW", at("2024-01-06")),
            ("L1", "C", "QUALIFIED", None),
            ("L2", "A", "NEW", at("2024-01-02 10:00")),
            ("L2", "B", "QUALIFIED", None),
            ("L3", "A", "NEW", None),
            ("L3", "B", "NEW", None),
            ("L4", "A", "QUALIFIED", None),
        ]
    )


def test_null_timestamp_events_are_both_active_until_repaired(silver):
    def get_active_keys(df):
        return sorted(
            row.LeadID + row.EventSeq for row in df.where("IsActive").collect()
        )

    history_df = history(silver, gold.STATUS_SPEC)
    assert get_active_keys(history_df) == ["L1C", "L2B", "L3A", "L3B", "L4A"]
    assert get_active_keys(mark_latest(history_df, gold.STATUS_SPEC, ["IsActive"])) == [
        "L1C",
        "L2B",
        "L3B",
        "L4A",
    ]


def test_sla_counts_calendar_days(silver):
    sla_df = flag_sla_breaches(history(silver, gold.AGENT_SPEC)).select(
        "LeadID", "EventSeq", "AssignedAgent", "days_since_last_assign", "SLA_breach"
    )
    assert to_multiset(sla_df) == to_multiset(
        [
            ("L1", "A", "Agent-1", None, None),
            ("L1", "D", "Agent-1", 1, False),
            ("L1", "B", "Agent-2", 1, False),
            ("L1", "C", "Agent-0", 3, True),
            ("L2", "A", None, None, None),
            ("L2", "B", None, 0, False),
            ("L3", "A", "Agent--1", None, None),
            ("L3", "B", "Agent--1", None, None),
            ("L4", "A", "Agent-1", None, None),
        ]
    )


def test_engagement_ranks(silver):
    assert to_multiset(
        rank_leads_by_engagement(
            gold.build_current_leads(gold.build_lead_events(silver))
        )
    ) == to_multiset(
        [
            ("L1", "QUALIFIED", "Agent-0", 4, 4, at("2024-01-06"), 8, 1, 1),
            ("L2", "QUALIFIED", None, 2, 2, at("2024-01-02 10:00"), 4, 2, 2),
            ("L3", "NEW", "Agent--1", 2, 2, None, 4, 2, 2),
            ("L4", "QUALIFIED", "Agent-1", 1, 1, at("2024-01-05 09:00"), 2, 4, 3),
        ]
    )


def test_revenue_is_net_of_returns(silver):
    revenue = dict(rank_leads_by_revenue(silver).select("LeadID", "revenue").collect())
    assert revenue == {"L1": 51, "L2": Decimal("11.5"), "L3": -2, "L4": 20}
