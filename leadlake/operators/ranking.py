"""Compute ranks and exact medians without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.sequences import in_order, sum_before
from leadlake.sources.scratch import materialize


def rank_by(
    df: DataFrame, score_col: str, running_total: str | None = None
) -> DataFrame:
    """Add ``rank`` and ``dense_rank`` by descending ``score_col``, with null scores last.

    ``running_total`` names an optional output column holding the sum of all scores greater than
    or equal to the row's score. Tied rows get the same ranks and running total.

    Only the distinct scores are sorted. They are materialized first, so Spark knows their size and
    can choose between a broadcast join and a shuffle join. ``df`` is read twice, so it should be
    materialized or cached.
    """
    score = F.col("_level")
    frequency = F.col("_holders")
    histogram = df.groupBy(F.col(score_col).alias("_level")).agg(
        F.count("*").alias("_holders"), F.try_sum(score_col).alias("_level_total")
    )
    prefix_sums = {"rank": sum_before(frequency), "dense_rank": sum_before(F.lit(1))}
    output_exprs = {name: (F.col(name) + 1).cast("int") for name in prefix_sums}
    if running_total:
        prefix_sums[running_total] = sum_before(F.col("_level_total"))
        output_exprs[running_total] = F.col(running_total) + F.col("_level_total")
    # A constant key puts all scores in one sequence, which is split like any hot key if it is large.
    materialized = materialize(histogram.withColumn("_league", F.lit(0)), "scores")
    ordered = in_order(materialized, "_league", [score.isNull(), -score])
    score_ranks = ordered.with_columns(**prefix_sums).rows().withColumns(output_exprs)
    ranked = df.join(
        score_ranks.select(score, *output_exprs),
        F.col(score_col).eqNullSafe(score),
        "left",
    )
    return ranked.drop("_level")


def exact_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Compute the exact median of ``value_col`` per ``key``, ignoring nulls.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` collects a
    whole group in one task, so this uses cumulative counts of the distinct values instead. ``df``
    is read more than once, so it should be materialized or cached.
    """
    non_null_df = df.where(F.col(value_col).isNotNull())
    histogram = non_null_df.groupBy(key, value_col).agg(F.count("*").alias("_holders"))
    ordered = in_order(histogram, key, [value_col], like=non_null_df)
    cumulative_counts = ordered.with_columns(
        _below=sum_before(F.col("_holders"))
    ).rows()
    group_sizes = non_null_df.groupBy(F.col(key).alias("_group")).agg(
        F.count("*").alias("_size")
    )
    count_below = F.col("_below")
    count_at_or_below = F.col("_below") + F.col("_holders")
    is_middle_value = F.col("_size").between(2 * count_below, 2 * count_at_or_below)
    middle_values = cumulative_counts.join(
        group_sizes, F.col(key).eqNullSafe(F.col("_group")) & is_middle_value
    )
    return middle_values.groupBy(key).agg(F.avg(value_col).alias(output_col))
