"""Mix sources to target weights at document granularity, using pivotal dependent rounding.

A source's target size gives each of its documents a fractional copy count. Rounding these counts
independently would add random error to the total. The pivotal method (Deville and Tillé 1998,
Srinivasan 2001) pairs two fractional counts and randomly transfers mass between them until one is
an integer. This preserves each document's expected copy count and the pair's total size. The
remaining fraction is paired again up a reduction tree, so a source of any size can be distributed
across tasks and still end within half a document of its target.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.frames import join_doc_attributes, row_key, store
from leadlake.llm.words import word_count
from leadlake.operators.sequences import in_order, sum_before

# Approximate number of fractions each reduction tree node rounds. At most one goes to its parent.
FAN_IN = 2048


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = store(docs.select("source").distinct(), "sources")
    indexed = _with_prefix_sums(
        sources, [F.col("source").isNull(), "source"], place=F.lit(1)
    )
    weight = F.lit([float(value) for value in cycle])[F.col("place") % len(cycle)]
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix ``scale`` times the corpus size.

    The total size is allocated to sources in proportion to ``weight``. Each source is capped at
    ``max_copies`` times its own size, and any excess is redistributed to the others. ``size``
    defaults to the word count. The other output columns are ``doc_id``, ``row_key``, ``source``,
    ``size``, ``rows``, ``source_size`` and the source's ``target``. The plan is deterministic for
    a given ``seed`` and input, regardless of partitioning.

    A null source is treated like any other, and sources without a positive weight get no copies.
    Duplicate rows are planned together, counted in ``rows``, and each gets the same copy count.
    A zero-size document (null counts as 0) cannot affect a target, so its count is rounded down.
    """
    size = word_count("text") if size is None else F.zeroifnull(size)
    doc_sizes = docs.select(
        "doc_id", row_key().alias("row_key"), "source", size.alias("size")
    )
    deduped = store(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows")),
        "mix-units",
    )
    total_size = F.col("size") * F.col("rows")
    sources = deduped.groupBy("source").agg(
        F.sum(total_size).alias("source_size"),
        F.ceil(F.count("*") / FAN_IN).alias("nodes"),
    )
    sources = _with_targets(sources, weights, scale, max_copies)

    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(max_copies)
    )
    row_hash = F.xxhash64("row_key", "size", F.lit(seed))
    fractions = _join_by_source(deduped, sources).withColumns(
        {
            "copies": F.floor(rate),
            "mass": (rate - F.floor(rate)) * total_size,
            "capacity": total_size.cast("double"),
            "draw": row_hash,
            "node": F.pmod(row_hash, "nodes"),
        }
    )
    rounded = _round_hierarchically(
        fractions, sources.agg(F.max("nodes")).first()[0] or 1
    )
    # At most one mass per source is still between 0 and its capacity. Round it to the nearer bound.
    copies = F.col("copies") + (2 * F.col("mass") > F.col("capacity")).cast("long")
    return rounded.select(
        *deduped.columns, "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its copy count in ``plan``."""
    copies = plan.where(F.col("copies") > 0).select(
        "doc_id", "row_key", "source", "copies"
    )
    joined, attrs = join_doc_attributes(docs, copies, "inner", also_on=("source",))
    return joined.withColumn(
        attrs, F.explode(F.sequence(F.lit(1), F.col(attrs)["copies"]))
    ).drop(attrs)


def _with_targets(
    sources: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: equal size per unit weight, up to its cap.

    Sources are sorted by the level at which they saturate. Each candidate level assumes that a
    prefix of them is saturated and divides the remaining size among the rest. No candidate
    overestimates the level and the correct prefix gives it exactly, so the maximum is the level.
    """
    totals = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        _join_by_source(sources, totals.where(F.col("weight") > 0)), "mix-sources"
    )
    weight = F.col("weight")
    cap = max_copies * F.col("source_size").cast("double")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    prefix_sums = _with_prefix_sums(
        sources.dropna(subset="weight"),
        [cap / weight, "source"],
        full=cap,
        settled=weight,
    )
    candidate = F.try_divide(
        scale * F.lit(total_size) - F.col("full"), total_weight - F.col("settled")
    )
    level = prefix_sums.agg(F.max(candidate)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(cap, level * F.zeroifnull(weight))
    ).drop("weight")


def _with_prefix_sums(
    df: DataFrame, order: list[Column | str], **terms: Column
) -> DataFrame:
    """Add exclusive prefix sums of ``terms``, distributed since sources may not fit in one task."""
    ordered = in_order(df.withColumn("all", F.lit(0)), "all", order)
    return ordered.with_columns(
        **{name: sum_before(term) for name, term in terms.items()}
    ).rows()


def _join_by_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    lookup = lookup.withColumnRenamed("source", "same_source")
    joined = df.join(lookup, F.col("source").eqNullSafe(F.col("same_source")), "left")
    return joined.drop("same_source")


def _round_hierarchically(fractions: DataFrame, num_nodes: int) -> DataFrame:
    """Round within each source and ``node``, then reduce the remaining fractions level by level."""
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("capacity"))
    rounded_dfs = []
    while True:
        level = fractions.groupBy("source", "node").applyInArrow(
            _pivotal_sample, fractions.schema
        )
        if num_nodes == 1:
            return reduce(DataFrame.unionByName, rounded_dfs, level)
        level = store(level, "mix-level")
        rounded_dfs.append(level.where(~is_fractional))
        fractions = level.where(is_fractional).withColumn(
            "node", F.floor(F.col("node") / FAN_IN)
        )
        num_nodes = -(-num_nodes // FAN_IN)


def _pivotal_sample(node: pa.Table) -> pa.Table:
    """Round masses in pairs until at most one lies strictly between 0 and its capacity."""
    node = node.sort_by("draw")
    mass = node["mass"].to_numpy().copy()
    capacity = node["capacity"].to_numpy()
    rng = np.random.default_rng(node["draw"].to_numpy().view(np.uint64).sum())
    while len(fractional_indices := np.flatnonzero((mass > 0) & (mass < capacity))) > 1:
        left = fractional_indices[:-1:2]
        right = fractional_indices[1::2]
        total = mass[left] + mass[right]
        upper = np.minimum(total, capacity[left])
        lower = np.maximum(total - capacity[right], 0)
        # This probability preserves the expected mass of both elements.
        fill_left = rng.random(len(left)) * (upper - lower) < mass[left] - lower
        receiver = np.where(fill_left, left, right)
        donor = np.where(fill_left, right, left)
        mass[receiver] = np.minimum(total, capacity[receiver])
        mass[donor] = total - mass[receiver]
    return node.set_column(node.column_names.index("mass"), "mass", [mass])
