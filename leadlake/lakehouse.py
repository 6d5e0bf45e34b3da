"""Storage layout of the lakehouse under a single root folder."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from leadlake import schemas
from leadlake.operators.history import HistorySpec
from leadlake.plans.gold import AGENT_SPEC, STATUS_SPEC
from leadlake.sources.feeds import ChangeFeed, TrackedTable
from leadlake.sources.folders import Folder
from leadlake.sources.histories import HistoryTable
from leadlake.sources.tables import ProgressMarker, Table


class Lakehouse:
    """The tables, change feeds and progress markers of a deployment. All state is under ``root``.

    ``date_formats`` are fallback Spark datetime patterns that all Silver jobs try on non-ISO dates.
    """

    def __init__(
        self, spark: SparkSession, root: str, date_formats: Sequence[str] = ()
    ):
        self.spark = spark
        self.date_formats = tuple(date_formats)
        self.root = root.rstrip("/")
        bronze, silver, gold = (
            f"{self.root}/{layer}" for layer in ("bronze", "silver", "gold")
        )

        self.bronze = TrackedTable(spark, f"{bronze}/lines", schemas.RAW_LINE)
        self.rejected_files = Table(
            spark, f"{bronze}/rejected_files", schemas.REJECTED_FILE
        )
        self.delivered_lines = ChangeFeed(
            spark, f"{bronze}/delivered", schemas.DELIVERED_LINE
        )
        self.rejected_deliveries = Table(
            spark, f"{bronze}/undelivered", schemas.REJECTED_FILE
        )
        self.landed_exports = Table(
            spark, f"{bronze}/landed_exports", schemas.EXPORTED_LINE
        )
        self.malformed_rows = Table(
            spark, f"{bronze}/malformed_rows", schemas.MALFORMED_LINE, ["export_date"]
        )
        self.restored_bronze = Table(spark, f"{bronze}/restored", schemas.RAW_LINE)
        self.export_marker = ProgressMarker(spark, f"{bronze}/last_export")

        self.silver = TrackedTable(
            spark, f"{silver}/lines", schemas.LINE, schemas.LINE_KEY
        )
        self.silver_mirror = Table(
            spark, f"{silver}/mirror", schemas.LINE, schemas.LINE_KEY
        )
        self.versioned_silver = TrackedTable(
            spark, f"{silver}/versioned", schemas.VERSIONED_LINE, schemas.LINE_KEY
        )
        self.bronze_balance = Table(
            spark, f"{silver}/bronze_balance", schemas.RAW_LINE_COUNTS, schemas.LINE_KEY
        )
        self.distinct_lines = ChangeFeed(
            spark, f"{silver}/distinct_lines", schemas.LATE_LINE
        )
        self.quarantine = Table(spark, f"{silver}/quarantine")
        self.lead_aliases = Table(
            spark, f"{silver}/aliases", schemas.LEAD_ALIAS, ["InvoiceNo"]
        )
        self.reverted_lines = Table(spark, f"{silver}/reverted_lines")
        self.revert_conflicts = Table(spark, f"{silver}/revert_conflicts")
        self.silver_marker = ProgressMarker(spark, f"{silver}/next_bronze_version")

        self.lead_current = Table(
            spark, f"{gold}/lead_current", schemas.LEAD_CURRENT, ["LeadID"]
        )
        self.lead_changes = ChangeFeed(
            spark, f"{gold}/lead_changes", schemas.LEAD_CURRENT
        )
        self.status_history = HistoryTable(
            spark, f"{gold}/status_history", schemas.STATUS_HISTORY, STATUS_SPEC
        )
        self.agent_history = HistoryTable(
            spark, f"{gold}/agent_history", schemas.AGENT_HISTORY, AGENT_SPEC
        )
        self.history_changes = ChangeFeed(
            spark, f"{gold}/history_changes", schemas.HISTORY_ROW
        )
        self.performance = Table(spark, f"{gold}/performance")
        self.performance_changes = ChangeFeed(
            spark, f"{gold}/performance_changes", schemas.PERFORMANCE
        )
        self.kpis = TrackedTable(
            spark, f"{gold}/kpis", schemas.KPI, schemas.KPI_GROUP.names
        )
        self.drifted_leads = Table(spark, f"{gold}/drifted_leads")
        self.sla = Table(spark, f"{gold}/sla")
        self.sla_alerts = TrackedTable(
            spark, f"{gold}/sla_alerts", schemas.SLA_ALERT, ["LeadID", "EventSeq"]
        )
        self.revenue = Table(spark, f"{gold}/revenue")
        self.daily_revenue = Table(spark, f"{gold}/daily_revenue")
        self.status_summary = Table(spark, f"{gold}/status_summary")
        self.agent_workload = Table(spark, f"{gold}/agent_workload")
        self.agent_activity = Table(
            spark, f"{gold}/agent_activity", schemas.AGENT_ACTIVITY
        )
        self.lead_sessions = Table(
            spark, f"{gold}/lead_sessions", schemas.LEAD_SESSION, ["LeadID"]
        )
        self.daily_sketches = Table(spark, f"{gold}/daily_sketches")
        self.gold_marker = ProgressMarker(spark, f"{gold}/next_silver_version")
        self.merge_marker = ProgressMarker(spark, f"{gold}/next_merged_version")

    def stream_folder(self, stream_name: str) -> str:
        """Return the folder for a stream's checkpoint and intermediate tables."""
        return f"{self.root}/streams/{stream_name}"

    def stores(self) -> dict[str, Table | TrackedTable | ChangeFeed]:
        """Return all tables and change feeds, keyed by attribute name."""
        store_types = Table, TrackedTable, ChangeFeed
        return {
            name: store
            for name, store in vars(self).items()
            if isinstance(store, store_types)
        }

    def history(self, spec: HistorySpec) -> HistoryTable:
        """Return the history table for ``spec``."""
        return {STATUS_SPEC: self.status_history, AGENT_SPEC: self.agent_history}[spec]

    def superseded(self) -> list[str]:
        """Return the folders of all superseded table versions, including those of stream tables."""
        tables = list(self.stores().values())
        for stream_name in Folder(self.spark, f"{self.root}/streams").names():
            folder = Folder(self.spark, self.stream_folder(stream_name))
            tables += [Table(self.spark, folder / name) for name in folder.names()]
        return [path for table in tables for path in table.superseded()]
