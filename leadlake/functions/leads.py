"""Business rules for mapping invoice lines to CRM events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW = "NEW"
QUALIFIED = "QUALIFIED"

# An event qualifies its lead when the quantity exceeds this threshold.
QUALIFYING_QUANTITY = 5
# Number of agents that contacts are distributed across, and the prefix of their names.
AGENT_COUNT = 3
AGENT_PREFIX = "Agent-"
# Maximum number of calendar days until a lead's next assignment.
SLA_DAYS = 2


def classify_status(quantity: Column, threshold: int = QUALIFYING_QUANTITY) -> Column:
    """Return ``QUALIFIED`` if ``quantity`` exceeds ``threshold``, else ``NEW`` (also for null)."""
    return F.when(quantity > threshold, QUALIFIED).otherwise(NEW)


def assign_agent(
    customer: Column, agent_count: int = AGENT_COUNT, prefix: str = AGENT_PREFIX
) -> Column:
    """Return a contact's agent, or null for a null id. Negative ids keep the sign: ``Agent--1``."""
    return F.concat(F.lit(prefix), (customer % agent_count).cast("string"))


def engagement_score(calls: Column, chats: Column) -> Column:
    """Return the equally weighted sum of calls and chats."""
    return calls + chats


def is_qualified() -> Column:
    """Return whether the ``Status`` of a lead event is ``QUALIFIED``."""
    return F.col("Status") == QUALIFIED
