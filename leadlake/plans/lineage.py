"""Row-level lineage: trace lines across invoices using a change feed with change IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.changes import filter_upserts
from leadlake.schemas import (
    CHANGE_ID,
    CHANGE_TYPE,
    DELETE,
    INSERT,
    LINE_KEY,
    PREIMAGE,
    COMMIT_VERSION,
)
from leadlake.sources.scratch import materialize


def trace_line_lineage(feed: DataFrame) -> DataFrame:
    """Trace each inserted line to its last known key and count its changes.

    ``outcome`` is ``live``, ``deleted``, or ``lost`` if an update has no postimage. Each upsert
    points to the update that supersedes it. Every iteration joins these paths end to end (pointer
    jumping), so the number of iterations is logarithmic in the chain length.
    """
    paths = materialize(_build_initial_paths(feed), "line-paths")
    while not paths.where(F.isnull("outcome")).isEmpty():
        paths = materialize(_extend_paths(paths), "line-paths")
    return paths.where("is_insert").select(
        F.col("arrival")[CHANGE_ID].alias("insert_id"),
        F.col("first.InvoiceNo").alias("first_invoice"),
        F.col("first.StockCode").alias("first_code"),
        F.col("last.InvoiceNo").alias("last_invoice"),
        F.col("last.StockCode").alias("last_code"),
        "outcome",
        "updates",
        "moves",
        F.size("invoices").cast("long").alias("leads"),
    )


def _build_initial_paths(feed: DataFrame) -> DataFrame:
    """Build one path per upsert, with its outcome or a pointer to the next update in ``ahead``."""
    change_type = F.col(CHANGE_TYPE)
    zero = F.lit(0).cast("long")
    changes = feed.select(
        F.struct(*LINE_KEY).alias("key"), COMMIT_VERSION, CHANGE_ID, change_type
    )
    removal = F.min(
        F.when(
            change_type.isin(DELETE, PREIMAGE),
            F.struct(COMMIT_VERSION, CHANGE_ID, change_type),
        )
    )
    # The window runs over one row per key and commit.
    key_window = Window.partitionBy("key").orderBy(F.desc(COMMIT_VERSION))
    next_removal = F.min(removal).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    removals = changes.groupBy("key", COMMIT_VERSION).agg(next_removal.alias("exit"))
    removal_col = F.col("exit")
    outcome = F.when(removal_col.isNull(), "live").when(
        removal_col[CHANGE_TYPE] == DELETE, "deleted"
    )
    upserts = filter_upserts(changes).distinct().join(removals, ["key", COMMIT_VERSION])
    return upserts.select(
        F.struct(COMMIT_VERSION, CHANGE_ID).alias("arrival"),
        (change_type == INSERT).alias("is_insert"),
        F.col("key").alias("first"),
        F.col("key").alias("last"),
        removal_col.dropFields(CHANGE_TYPE).alias("ahead"),
        outcome.alias("outcome"),
        zero.alias("updates"),
        zero.alias("moves"),
        F.array("key.InvoiceNo").alias("invoices"),
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its next update."""
    update_paths = paths.where(~F.col("is_insert")).select(F.struct("*").alias("rest"))
    next_path = F.col("rest")
    is_unresolved = F.isnull("outcome")
    joined = paths.where(is_unresolved).join(
        update_paths, F.col("ahead") == next_path["arrival"], "left"
    )
    invoice_changed = ~F.col("last.InvoiceNo").eqNullSafe(F.col("rest.first.InvoiceNo"))
    updated_columns = {
        "last": F.coalesce(next_path["last"], "last"),
        "ahead": next_path["ahead"],
        "outcome": F.when(next_path.isNull(), "lost").otherwise(next_path["outcome"]),
        "updates": F.col("updates") + F.zeroifnull(next_path["updates"] + 1),
        "moves": F.col("moves")
        + F.zeroifnull(next_path["moves"] + invoice_changed.cast("long")),
        "invoices": F.coalesce(
            F.array_union("invoices", next_path["invoices"]), "invoices"
        ),
    }
    return paths.where(~is_unresolved).unionByName(
        joined.withColumns(updated_columns).drop("rest")
    )
