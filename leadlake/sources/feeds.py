"""Change data feed storage, and tables that record every write in a change feed."""

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.operators.changes import (
    is_upsert,
    apply_changes,
    as_deletes,
    as_inserts,
    capture_changes,
    prepend_initial_state,
    read_changes,
    replay_feed,
    add_commit_metadata,
    get_latest_changes,
    drop_change_metadata,
)
from leadlake.operators.merge import Touched
from leadlake.schemas import (
    CHANGE,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    INSERT,
    COMMIT_VERSION,
    build_schema,
)
from leadlake.sources.folders import Folder
from leadlake.sources.layout import is_large, needs_compaction, write_in_key_order
from leadlake.sources.streams import stream_files
from leadlake.sources.tables import Table, conform_to_schema, create_empty_df


def _list_versions(folder: Folder) -> list[int]:
    matches = (
        re.fullmatch(rf"{COMMIT_VERSION}=(\d+)", name) for name in folder.names()
    )
    return sorted(int(match[1]) for match in matches if match)


class ChangeFeed:
    """Row-level changes stored as Parquet and partitioned by commit version.

    Each commit is written to a hidden staging folder and then renamed, so batch and streaming
    readers see only complete commits, in order. Published commits are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        row_schema: StructType,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = build_schema(row_schema, CHANGE)
        self.keys = keys
        self._folder = Folder(spark, path)
        self._condensed = Table(spark, self._folder / "_condensed", self.schema, keys)

    def versions(
        self, starting_version: int = 0, ending_version: int | None = None
    ) -> list[int]:
        """List the published, unexpired versions in an inclusive range."""
        start = max(starting_version, self.horizon() + 1)
        available = [
            version for version in _list_versions(self._folder) if version >= start
        ]
        return [
            version
            for version in available
            if ending_version is None or version <= ending_version
        ]

    def locations(
        self, starting_version: int = 0, ending_version: int | None = None
    ) -> list[str]:
        """List the partition paths of the unexpired versions in an inclusive range."""
        versions = self.versions(starting_version, ending_version)
        return [self._folder / f"{COMMIT_VERSION}={version}" for version in versions]

    def horizon(self) -> int:
        """Return the highest expired version, or -1 if none has expired."""
        return self._condensed.position() - 1

    def next_version(self) -> int:
        """Return the highest published version plus 1, or 0 for an empty feed."""
        return max(_list_versions(self._folder) or [self.horizon()]) + 1

    def read(
        self, starting_version: int = 0, ending_version: int | None = None
    ) -> DataFrame:
        """Read the changes in a version range without listing the files of other partitions."""
        if paths := self.locations(starting_version, ending_version):
            reader = self.spark.read.schema(self.schema).option(
                "basePath", self._folder.path
            )
            changes = reader.parquet(*paths).select(self.schema.names)
        else:
            changes = create_empty_df(self.spark, self.schema)
        if starting_version > self.horizon():
            return changes
        return read_changes(
            self._condensed.read(), starting_version, ending_version
        ).union(changes)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the commits after the horizon. Without a file limit, batches never split one."""
        self._folder.create()
        # The streaming schema must match Spark's column order, with the partition column last.
        stream_schema = StructType(
            sorted(self.schema, key=lambda field: field.name == COMMIT_VERSION)
        )
        changes = stream_files(
            self.spark, self._folder.path, stream_schema, files_per_batch
        )
        return changes.select(self.schema.names)

    def commit(
        self,
        changes: DataFrame,
        version: int,
        at: datetime | None = None,
        size: int | None = None,
    ) -> None:
        """Publish rows with a ``_change_type`` as one commit. ``size`` estimates the row count.

        Replaying a published version is a no-op if the changes match, and an error otherwise.
        """
        commit_df = conform_to_schema(
            add_commit_metadata(changes, version, at or datetime.now(UTC)), self.schema
        )
        if version < self.next_version():
            self._require_replay(commit_df, [version])
            return
        staging_name = f".draft-{uuid.uuid4().hex}"
        write_in_key_order(
            commit_df.drop(COMMIT_VERSION),
            self._folder / staging_name,
            self.keys,
            size=size,
        )
        self._folder.rename(staging_name, f"{COMMIT_VERSION}={version}")

    def append(self, commits: DataFrame) -> None:
        """Publish rows that already have all change metadata. Replays behave as in ``commit``."""
        staging_name = f".draft-{uuid.uuid4().hex}"
        commits = conform_to_schema(commits, self.schema)
        staging_dir = Folder(self.spark, self._folder / staging_name)
        staging_dir.create_temporary()
        commits.write.mode("append").partitionBy(COMMIT_VERSION).parquet(
            staging_dir.path
        )
        versions = _list_versions(staging_dir)
        next_version = self.next_version()
        if len(versions) < sum(
            child.startswith(COMMIT_VERSION) for child in staging_dir.names()
        ):
            raise ValueError("some changes have a null or negative version")
        if published := [version for version in versions if version < next_version]:
            self._require_replay(read_changes(commits, 0, next_version - 1), published)
        for version in versions[len(published) :]:
            self._folder.rename(
                f"{staging_name}/{COMMIT_VERSION}={version}",
                f"{COMMIT_VERSION}={version}",
            )

    def expire(self, horizon: int) -> None:
        """Compact the commits up to and including ``horizon`` into one insert or delete per key.

        Each change keeps its version, so a consumer that merges by key can still resume from any
        progress marker. Readers switch over atomically; the old commits are then ``superseded``.
        """
        if not self.keys:
            raise ValueError("only the feed of a keyed table can be condensed")
        horizon = min(horizon, self.next_version() - 1)
        if horizon > self.horizon():
            latest_df = get_latest_changes(self.read(0, horizon), self.keys)
            change_type = F.when(is_upsert(), INSERT).otherwise(DELETE)
            self._condensed.write(
                latest_df.withColumn(CHANGE_TYPE, change_type), position=horizon + 1
            )

    def superseded(self) -> list[str]:
        """List the paths made obsolete by ``expire``, oldest first."""
        horizon = self.horizon()
        expired = [
            version for version in _list_versions(self._folder) if version <= horizon
        ]
        paths = [self._folder / f"{COMMIT_VERSION}={version}" for version in expired]
        return self._condensed.superseded() + paths

    def _require_replay(self, incoming_df: DataFrame, versions: Sequence[int]) -> None:
        stored_df = self.read(versions[0], versions[-1]).where(
            F.col(COMMIT_VERSION).isin(versions)
        )
        conflicts = capture_changes(
            stored_df.drop(COMMIT_TIMESTAMP), incoming_df.drop(COMMIT_TIMESTAMP)
        )
        if (version := conflicts.agg(F.min(COMMIT_VERSION)).first()[0]) is not None:
            raise ValueError(
                f"{self._folder.path} is past version {version}, with other changes"
            )


class TrackedTable:
    """A merge-on-read table with a change feed.

    Reads apply subsequent commits to the latest snapshot, so small changes need only small writes.
    A snapshot becomes visible only once its commit is in the feed; a job that fails in between
    leaves the table and feed unchanged. With ``keys``, an update is recorded as a preimage and a
    postimage; without them, as a delete and an insert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        self.feed = ChangeFeed(spark, f"{path}/changes", schema, keys)
        self._snapshots = Table(spark, f"{path}/rows", schema, keys)
        self.keys = keys

    def exists(self) -> bool:
        """Return whether the table has a commit or an initial snapshot."""
        return self.feed.next_version() > 0 or self._snapshots.exists(max_position=0)

    def read(
        self, version: int | None = None, touched: Touched | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally only ``touched`` keys."""
        version = self.feed.next_version() - 1 if version is None else version
        if 0 <= version < self.feed.horizon():
            raise ValueError(f"version {version} has expired")
        snapshot, position = self._snapshot(version)
        if position > version:
            return snapshot if touched is None else touched.rows_of(snapshot)
        changes = self.feed.read(position, version)
        if touched is None:
            return apply_changes(snapshot, changes, self.keys)
        if len(touched.keys.columns) < len(self.keys):
            # A partial key can match a large number of rows, so avoid shuffling unchanged ones.
            return touched.rows_of(
                apply_changes(snapshot, touched.near(changes), self.keys)
            )
        return replay_feed(
            touched.joined(prepend_initial_state(snapshot, changes)),
            self.keys,
            joined_on=self.keys,
        )

    def with_feed(self, starting_version: int = 0) -> tuple[DataFrame, DataFrame]:
        """Read the table and its feed as of the same version, even during concurrent writes."""
        version = self.feed.next_version() - 1
        return self.read(version), self.feed.read(starting_version, version)

    def overwrite(self, df: DataFrame, at: datetime | None = None) -> None:
        """Replace all rows and record the diff as one commit."""
        if self.exists():
            self._snapshots.write(df, position=self.feed.next_version() + 1)
            self._commit_snapshot(at)
        else:
            self.feed.commit(as_inserts(df), 0, at)

    def reload(self, df: DataFrame, at: datetime | None = None) -> None:
        """Replace all rows without diffing: delete every existing row and insert every new one."""
        version = self.feed.next_version()
        stored_df = self.read()
        if version > 0:
            self._snapshots.write(df, position=version + 1)
            df = self._snapshots.read()
        self.feed.commit(as_deletes(stored_df).unionByName(as_inserts(df)), version, at)

    def replace(
        self, touched: Touched, df: DataFrame, at: datetime | None = None
    ) -> None:
        """Replace the rows for the ``touched`` keys with ``df``, writing only the diff."""
        if not self.exists():
            self.overwrite(df, at)
            return
        self._commit_snapshot()
        incoming_df = conform_to_schema(df, self._snapshots.schema)
        self.commit(
            capture_changes(self.read(touched=touched), incoming_df, self.keys),
            at,
            touched.size,
        )

    def commit(
        self, changes: DataFrame, at: datetime | None = None, size: int | None = None
    ) -> None:
        """Commit ``changes`` and compact if needed. ``size`` estimates their row count."""
        self._commit_snapshot()
        self.feed.commit(changes, self.feed.next_version(), at, size)
        commit_paths = self.feed.locations(self._snapshots.position())
        if needs_compaction(
            self.feed.spark, self._snapshots.locations() + commit_paths
        ):
            self.compact()

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless the table already exists."""
        if not self.exists():
            self._snapshots.write(df, position=0)

    def apply(self, commits: DataFrame) -> None:
        """Apply commits from another feed, preserving their versions and timestamps."""
        self._commit_snapshot()
        # With an empty initial snapshot, the first commit needs no special handling.
        self.start_from(create_empty_df(self.feed.spark, self._snapshots.schema))
        self.feed.append(commits)
        self.compact()

    def compact(self) -> Table:
        """Write the current state as a snapshot so that readers have no commits to merge."""
        self._commit_snapshot()
        version = self.feed.next_version()
        if not self._snapshots.exists() or self._snapshots.position() < version:
            df, estimated_rows = self.read(), None
            if self.keys and is_large(df):
                snapshot, position = self._snapshot(version - 1)
                estimated_rows = snapshot.count() + self.feed.read(position).count()
            self._snapshots.write(df, position=version, size=estimated_rows)
        return self._snapshots

    def superseded(self) -> list[str]:
        """List the paths of obsolete snapshots and commits."""
        return (
            self._snapshots.superseded(self.feed.next_version())
            + self.feed.superseded()
        )

    def _snapshot(self, version: int) -> tuple[DataFrame, int]:
        """Return the latest snapshot as of ``version`` and the first version it doesn't include."""
        max_position = min(version + 1, self.feed.next_version())
        if (
            max_position > 0
            and not self._snapshots.exists(max_position)
            and self.feed.horizon() < 0
        ):
            # The initial load is insert-only, so it isn't stored again as a snapshot.
            return drop_change_metadata(self.feed.read(0, 0)), 1
        return self._snapshots.read(max_position), self._snapshots.position(
            max_position
        )

    def _commit_snapshot(self, at: datetime | None = None) -> None:
        """Publish the diff for a snapshot that is ahead of the feed, if there is one.

        Other writes call this first so their commit isn't mistaken for an interrupted overwrite's.
        """
        version = self.feed.next_version()
        if self._snapshots.position() > version:
            changes = capture_changes(self.read(), self._snapshots.read(), self.keys)
            self.feed.commit(changes, version, at)
