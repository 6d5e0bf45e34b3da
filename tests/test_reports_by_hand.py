"""Check the lifecycle, audit and SLA reports against hand-computed results on a small dataset."""

from datetime import date

import pytest

from leadlake.queries import lifecycle, repairs, sla
from tests.compare import to_multiset
from tests.tables import at, write_tables

NEW = "NEW"
WON = "QUALIFIED"
DECEMBER = date(2024, 12, 1)


def day(day_of_month):
    return at(f"2024-12-{day_of_month:02}")


STATUSES = [
    ("A", NEW, day(1), day(2), False, False, "a"),
    # Duplicate row, with a one-day gap before the next interval.
    *[("A", NEW, day(2), day(4), False, False, "b")] * 2,
    # Still open and flagged as active after the next interval starts.
    ("A", WON, day(5), None, True, True, "c"),
    ("A", NEW, day(6), None, True, True, "d"),
    ("B", NEW, day(20), None, True, True, "a"),
]
AGENTS = [
    ("A", "Agent-0", day(1), day(2), False, "a"),
    ("A", "Agent-1", day(2), day(5), False, "b"),
    ("A", "Agent-0", day(5), day(6), False, "c"),
    ("A", "Agent-0", day(6), None, True, "d"),
    # Ends before it starts, and is not flagged as current.
    ("B", "Agent-0", day(29), day(28), False, "a"),
    ("C", None, day(30), None, True, "a"),
]
# Leads 1 and 3 qualify after 1 and 4 days. Lead 2 is censored after 2 days, lead 4 never
# qualifies, and lead 5 starts qualified.
LINES = [
    ("1", 1, 1),
    ("1", 2, 9),
    ("2", 7, 1),
    ("3", 5, 1),
    ("3", 9, 9),
    ("4", 1, 1),
    ("5", 1, 9),
]

EXPECTED = {
    lifecycle.status_spells: [
        ("A", 1, NEW, day(1), day(5), 3),
        ("A", 2, WON, day(5), day(6), 1),
        ("A", 3, NEW, day(6), None, 1),
        ("B", 1, NEW, day(20), None, 1),
    ],
    lifecycle.lead_timeline: [
        ("A", day(1), day(2), NEW, "Agent-0"),
        ("A", day(2), day(5), NEW, "Agent-1"),
        ("A", day(5), day(6), WON, "Agent-0"),
        ("A", day(6), None, NEW, "Agent-0"),
        ("B", day(20), day(29), NEW, None),
        ("B", day(29), None, NEW, "Agent-0"),
        ("C", day(30), None, None, None),
    ],
    lifecycle.status_transitions: [
        (DECEMBER, NEW, NEW, 1, 1, 24),
        (DECEMBER, NEW, WON, 1, 1, 72),
        (DECEMBER, WON, NEW, 1, 1, 24),
    ],
    lifecycle.agent_handoffs: [
        ("Agent-0", "Agent-1", 1, 1, 24, 1),
        ("Agent-1", "Agent-0", 1, 1, 72, 0),
    ],
    lifecycle.qualification_curve: [
        (DECEMBER, 1, 4, 1, 1 / 4),
        (DECEMBER, 2, 3, 0, 1 / 4),
        (DECEMBER, 4, 2, 1, 5 / 8),
        (DECEMBER, 8, 1, 0, 5 / 8),
    ],
    repairs.history_integrity_audit: [
        ("status", "A", 5, 1, 2, 0, 1, 2),
        ("agent", "B", 1, 0, 0, 1, 0, 0),
    ],
    sla.sla_breach_rates: [
        ("Agent-0", DECEMBER, 2, 0, 0, 0, 1),
        ("Agent-1", DECEMBER, 1, 1, 1, 1, 3),
    ],
    sla.sla_open_overdue: [
        ("A", "Agent-0", day(6), 26, 1),
        ("B", "Agent-0", day(29), 3, 2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    lines = [
        (lead_id, str(day_num), None, qty, day(day_num), None, None, None)
        for lead_id, day_num, qty in LINES
    ]
    rows_by_table = {
        "status_history": STATUSES,
        "agent_history": AGENTS,
        "silver_lines": lines,
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), rows_by_table)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, data_dir, query):
    assert to_multiset(query(spark, data_dir)) == to_multiset(EXPECTED[query])
