"""Parquet tables that can be overwritten while being read, and progress markers.

Overwriting a Parquet directory deletes it before the new rows exist. A ``Table`` instead stores
each write in its own segment directory, and readers use the latest committed snapshot::

    000000-full-0/   _SUCCESS, part-...    superseded
    000001-full-7/   _SUCCESS, part-...    read
    000002-more-8/   _SUCCESS, part-...    read: rows appended to the segment above
    000003-full-9/   part-...              incomplete write, ignored

A keyed table can use ``patch`` segments instead of appends. These hold only the new rows for the
changed keys, so a small change needs only a small write. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.operators.changes import (
    as_deletes,
    as_inserts,
    apply_patches,
    filter_upserts,
)
from leadlake.operators.merge import Touched
from leadlake.schemas import CHANGE_TYPE, LONG, STRING, COMMIT_VERSION, build_schema
from leadlake.sources.folders import Folder
from leadlake.sources.layout import is_large, needs_compaction, write_in_key_order

_SUCCESS_MARKER = "_SUCCESS"
_ADOPTED = "_ADOPTED"
_SEGMENT_NAME_PATTERN = re.compile(r"(\d+)-(full|more|patch)-(\d+)")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``. Raises if a column is missing from ``df``."""
    return df.select(schema.names).to(schema)


class _Segment(NamedTuple):
    number: int
    kind: str
    position: int

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.kind}-{self.position}"


class Table:
    """A Parquet table with atomic writes.

    A write can record a ``position``: the first source version or micro-batch not yet applied.
    It is committed atomically with the rows, so a job that increments stored totals can tell
    after a restart whether it has already applied a batch. Rows are stored sorted by ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self._folder = Folder(spark, path)
        self._finished: set[_Segment] = set()

    def exists(self, max_position: int | None = None) -> bool:
        """Return whether any write has been committed, up to ``max_position`` if given."""
        return bool(self._current(max_position))

    def position(self, max_position: int | None = None) -> int:
        """Return the position of the snapshot that ``read`` returns, or 0 if there is none."""
        segments = self._current(max_position)
        return segments[-1].position if segments else 0

    def is_behind(self, position: int) -> bool:
        """Return whether the table has yet to be written at or beyond ``position``."""
        return not self.exists() or self.position() < position

    def revision(self) -> int:
        """Return a number that increases with every committed write, or 0 before the first."""
        return max((segment.number + 1 for segment in self._current()), default=0)

    def locations(self, max_position: int | None = None) -> list[str]:
        """Return the Parquet directories that make up the table."""
        return [self._location(segment) for segment in self._current(max_position)]

    def read(
        self, max_position: int | None = None, touched: Touched | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally as of ``max_position`` or only ``touched`` keys.

        A table with a declared schema is empty until its first write.
        """
        if not (segments := self._current(max_position)):
            if self.schema is None:
                raise FileNotFoundError(
                    f"no table has been written to {self._folder.path}"
                )
            return create_empty_df(self.spark, self.schema)
        base_paths = [
            self._location(segment) for segment in segments if segment.kind != "patch"
        ]
        df = self.spark.read.load(base_paths, "parquet", self.schema)
        if patch_paths := [
            self._folder / s.name for s in segments if s.kind == "patch"
        ]:
            changes = self.spark.read.load(patch_paths, "parquet", self._patch_schema())
            df = apply_patches(
                df, touched.near(changes) if touched else changes, self.keys
            )
        return touched.rows_of(df) if touched else df

    def write(
        self,
        df: DataFrame,
        position: int | None = None,
        ranged: bool = False,
        size: int | None = None,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Set ``ranged`` if ``df`` is already range-partitioned by key, to avoid a shuffle.
        See ``patch`` for ``size``.
        """
        self._store(df, self._next("full", position), ranged, size)

    def append(
        self,
        df: DataFrame,
        position: int | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df``. When compaction is due, rewrite the whole table through ``compact``."""
        if not needs_compaction(self.spark, self.locations(), appended=True):
            self._store(df, self._next("more", position))
        else:
            existing_df = self.read()
            self.write(
                compact(existing_df.unionByName(df.select(existing_df.columns))),
                position,
            )

    def patch(
        self, changes: DataFrame, position: int | None = None, size: int | None = None
    ) -> None:
        """Replace the rows of each key in ``changes`` with its upserts, without reading other keys.

        ``size`` is the estimated number of changes and makes range partitioning them cheaper.
        """
        if not self.exists():
            self.write(filter_upserts(changes), position)
            return
        segment = self._next("patch", position)
        self._store(
            changes.withColumn(COMMIT_VERSION, F.lit(segment.number)),
            segment,
            size=size,
        )
        if needs_compaction(self.spark, self.locations()):
            self.compact()

    def upsert(self, df: DataFrame, position: int | None = None) -> None:
        """Merge ``df`` as SCD Type 1: replace all rows of matching keys and insert new keys."""
        self.patch(as_inserts(df), position)

    def replace(
        self,
        old: DataFrame,
        new: DataFrame,
        position: int | None = None,
        size: int | None = None,
    ) -> None:
        """Delete the keys in ``old`` and upsert the rows in ``new`` as a single ``patch``."""
        deletes = as_deletes(old.select(*self.keys))
        self.patch(
            as_inserts(new).unionByName(deletes, allowMissingColumns=True),
            position,
            size,
        )

    def is_plain(self) -> bool:
        """Return whether there are no patches, so ``locations`` can be read as plain Parquet."""
        return all(segment.kind != "patch" for segment in self._current())

    def compact(self) -> "Table":
        """Rewrite the table as a single full segment if it has any patches."""
        if not self.is_plain():
            df, size = self.read(), None
            if is_large(df):
                size = self.spark.read.load(
                    self.locations(), "parquet", self.schema
                ).count()
            self.write(df, size=size)
        return self

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as the table contents without copying or modifying it."""
        segment = self._next("full", position=None)
        self._folder.write_note(
            f"{segment.name}/{_ADOPTED}", Folder(self.spark, path).absolute
        )
        self._finish(segment)

    def superseded(self, max_position: int | None = None) -> list[str]:
        """Return the directories older than the snapshot, for a retention policy to expire."""
        current = self._current(max_position)
        return [
            self._folder / s.name for s in self._pieces() if current and s < current[0]
        ]

    def _pieces(self) -> list[_Segment]:
        matches = (
            _SEGMENT_NAME_PATTERN.fullmatch(name) for name in self._folder.names()
        )
        return sorted(_Segment(int(m[1]), m[2], int(m[3])) for m in matches if m)

    def _current(self, max_position: int | None = None) -> list[_Segment]:
        """Return the latest committed full segment and the committed segments after it."""
        segments = []
        for segment in reversed(self._pieces()):
            in_range = max_position is None or segment.position <= max_position
            if in_range and self._is_finished(segment):
                segments.insert(0, segment)
                if segment.kind == "full":
                    break
        return segments

    def _is_finished(self, piece: _Segment) -> bool:
        """Return whether a segment is committed. Commits are final, so cache them to save I/O."""
        if piece not in self._finished and self._folder.has(
            f"{piece.name}/{_SUCCESS_MARKER}"
        ):
            self._finished.add(piece)
        return piece in self._finished

    def _patch_schema(self) -> StructType:
        return build_schema(self.schema, **{CHANGE_TYPE: STRING, COMMIT_VERSION: LONG})

    def _location(self, piece: _Segment) -> str:
        marker = f"{piece.name}/{_ADOPTED}"
        return (
            self._folder.read_note(marker)
            if self._folder.has(marker)
            else self._folder / piece.name
        )

    def _next(self, kind: str, position: int | None) -> _Segment:
        number = max((segment.number + 1 for segment in self._pieces()), default=0)
        return _Segment(number, kind, self.position() if position is None else position)

    def _store(
        self,
        df: DataFrame,
        piece: _Segment,
        ranged: bool = False,
        size: int | None = None,
    ) -> None:
        schema = self._patch_schema() if piece.kind == "patch" else self.schema
        conformed_df = df if schema is None else conform_to_schema(df, schema)
        write_in_key_order(
            conformed_df, self._folder / piece.name, self.keys, ranged, size
        )
        self._finish(piece)

    def _finish(self, piece: _Segment) -> None:
        """Write the success marker if it is missing, as some deployments disable Spark's own."""
        if not self._is_finished(piece):
            self._folder.write_note(f"{piece.name}/{_SUCCESS_MARKER}")


class ProgressMarker:
    """A job's high-water mark: a monotonically increasing number, 0 until first stored.

    Each value is stored as the name of an empty file, so updates are atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def _values(self) -> list[int]:
        return [int(name) for name in self._folder.names() if name.isdecimal()]

    def exists(self) -> bool:
        """Return whether a value has been stored."""
        return bool(self._values())

    def value(self) -> int:
        """Return the highest stored value."""
        return max(self._values(), default=0)

    def advance(self, value: int) -> None:
        """Store ``value`` unless the marker is already at or beyond it."""
        if value > max(self._values(), default=-1):
            self._folder.write_note(str(value))
