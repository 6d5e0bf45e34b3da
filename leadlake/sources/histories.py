"""A history table that applies small changes as patches and large ones as a full rewrite."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.operators.history import HistorySpec, mark_latest
from leadlake.operators.merge import Touched, measured
from leadlake.operators.restitching import (
    NEEDS_RESTITCH,
    build_late_event_patch,
    intervals_with_late,
    restitch,
)
from leadlake.sources.layout import in_key_ranges
from leadlake.sources.tables import ProgressMarker, Table

# A bulk update must reach both this event count and this fraction of the stored row count.
BULK_EVENTS = 10_000
_BULK_FRACTION = 1 / 32


class HistoryTable(Table):
    """An interval table that tracks which keys are stitched (events deduplicated and in order).

    Verifying this would cost as much as a full repair. The tracking state is tied to a table
    revision, so it is invalidated by any write that doesn't update it and by any interrupted job.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, spec: HistorySpec
    ):
        super().__init__(spark, path, schema, spec.identity)
        self.spec = spec
        self._all_stitched = ProgressMarker(spark, f"{path}/all_stitched_at")
        key_schema = StructType([schema[spec.key]])
        self._stitched = Table(
            spark, f"{path}/stitched_keys", key_schema, key_schema.names
        )

    def rebuild(self, intervals: DataFrame, ranged: bool = False) -> None:
        """Overwrite with intervals built from deduplicated events and mark all keys as stitched."""
        self.write(intervals, ranged=ranged)
        self._all_stitched.advance(self.revision())

    def is_bulky(self, event_count: int) -> bool:
        """Return whether building a patch for ``event_count`` events costs more than a rewrite."""
        if event_count < BULK_EVENTS or not self.exists():
            return False
        stored_df = self.spark.read.load(self.locations(), "parquet", self.schema)
        return event_count >= _BULK_FRACTION * stored_df.count()

    def rewrite(self, touched: Touched, intervals: DataFrame) -> None:
        """Rewrite the table, replacing ``touched`` keys with range-partitioned ``intervals``."""
        unchanged_df = in_key_ranges(touched.others_of(self.read()), self.keys)
        self.restate(touched, unchanged_df.unionByName(intervals))

    def restate(self, touched: Touched, df: DataFrame) -> None:
        """Overwrite with a range-partitioned ``df`` in which only ``touched`` keys have changed."""
        with self._stitching(touched):
            self.write(df, ranged=True)

    def refresh(self, touched: Touched, events: DataFrame) -> None:
        """Recompute the history of the ``touched`` keys from their complete set of ``events``."""
        with self._stitching(touched) as stored_df, restitch(
            stored_df, events, self.spec
        ) as changes:
            self.patch(changes)

    def absorb(self, late_events: DataFrame) -> None:
        """Merge late-arriving and corrected events. Unverified keys get a one-time full repair."""
        with measured(late_events.select(self.spec.key)) as touched:
            if self.is_bulky(late_events.count()):
                with intervals_with_late(
                    self.read(touched=touched), self.spec, late_events
                ) as intervals:
                    self.rewrite(touched, intervals)
                return
            with self._stitching(touched) as stored_df, build_late_event_patch(
                stored_df, self.spec, late_events
            ) as patch:
                self.patch(patch)

    def reflag(self, flags: Sequence[str]) -> None:
        """Set ``flags`` on the latest row for each key and clear them on all other rows."""
        write_fn = (
            self.rebuild
            if self._all_stitched.value() == self.revision()
            else self.write
        )
        write_fn(mark_latest(self.read(), self.spec, flags))

    def superseded(self, max_position: int | None = None) -> list[str]:
        """List obsolete paths, including old versions of the stitched keys table."""
        return super().superseded(max_position) + self._stitched.superseded()

    @contextmanager
    def _stitching(self, touched: Touched) -> Iterator[DataFrame]:
        """Yield ``touched`` rows with a ``NEEDS_RESTITCH`` flag. The caller must stitch them."""
        stored_df = self.read(touched=touched)
        revision = self.revision()
        if self._all_stitched.value() == revision:
            yield stored_df.withColumn(NEEDS_RESTITCH, F.lit(False))
            self._all_stitched.advance(self.revision())
        elif self._stitched.position() == revision:
            stitched_keys = self._stitched.read(touched=touched).withColumn(
                NEEDS_RESTITCH, F.lit(False)
            )
            yield stored_df.join(
                stitched_keys.distinct(), self.spec.key, "left"
            ).fillna({NEEDS_RESTITCH: True})
            self._stitched.append(
                touched.keys, self.revision(), compact=DataFrame.distinct
            )
        else:
            yield stored_df.withColumn(NEEDS_RESTITCH, F.lit(True))
            self._stitched.write(touched.keys, self.revision())
