"""A per-stream replica of a keyed table, maintained from its change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadlake.operators.changes import as_initial_state, replay_feed, get_latest_changes
from leadlake.operators.merge import Touched
from leadlake.sources.tables import Table


class Replica:
    """An ``initial`` snapshot, which is never copied, plus a log of changes to its columns.

    Deletes are kept as versioned tombstones. The replica therefore converges to the same state
    even if batches split a commit, arrive out of order or are replayed.
    """

    def __init__(self, path: str, initial: DataFrame, keys: Sequence[str]):
        self._initial = as_initial_state(initial)
        self._changes = Table(
            initial.sparkSession, path, self._initial.schema.toNullable(), keys
        )
        self._keys = keys

    def narrow(self, feed: DataFrame) -> DataFrame:
        """Select the replica's columns from ``feed``, as a micro-batch cannot be pruned later."""
        return feed.select(self._initial.columns)

    def record(self, batch_df: DataFrame) -> None:
        """Store the latest change for each key in ``batch_df``."""
        self._changes.append(self._standing(batch_df), compact=self._standing)

    def rows(self, affected_keys: Touched) -> DataFrame:
        """Return the current rows matching ``affected_keys`` on some or all key columns."""
        return replay_feed(self._known(affected_keys), self._keys)

    def effect(
        self, batch_df: DataFrame, affected_keys: Touched
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows for ``affected_keys`` before and after applying ``batch_df``."""
        state = self._standing(self._known(affected_keys))
        return replay_feed(state, self._keys), replay_feed(
            state.unionByName(batch_df), self._keys
        )

    def _known(self, affected_keys: Touched) -> DataFrame:
        return affected_keys.rows_of(self._initial.unionByName(self._changes.read()))

    def _standing(self, changes: DataFrame) -> DataFrame:
        return get_latest_changes(changes, self._keys)
