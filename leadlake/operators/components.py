"""Connected components by local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions"
(2018). Each iteration assigns new pseudo-random priorities and merges every node into the
highest-priority node within two hops. The graph shrinks geometrically, so even a long chain takes a
logarithmic number of iterations. Neighbours are only aggregated, never collected into a list.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``a``, ``b``) to another node.

    ``component`` is the ID of a representative node. Every iteration is written to shared scratch
    space, which truncates the lineage and limits recomputation after executor loss to one iteration.
    """
    mappings = []
    active_edges = _materialize_symmetric_edges(edges)
    for iteration in count():
        mappings.append(
            materialize(
                _find_two_hop_representatives(active_edges, iteration), "merged-nodes"
            )
        )
        active_edges = _materialize_symmetric_edges(
            _relabel(_relabel(active_edges, "a", mappings[-1]), "b", mappings[-1])
        )
        if active_edges.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = _relabel(mappings.pop(), "component", components)
    return components


def _materialize_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges in both directions, excluding self-loops."""
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both_directions = F.inline(F.array(F.struct("a", "b"), reversed_edge))
    return materialize(
        edges.where(F.col("a") != F.col("b")).select(both_directions).distinct(),
        "links",
    )


def _find_two_hop_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def select_representatives(candidates: DataFrame) -> DataFrame:
        representative = F.min_by("b", F.xxhash64("b", F.lit(iteration)))
        return candidates.groupBy(F.col("a").alias("node")).agg(
            representative.alias("component")
        )

    # Add each node as its own candidate. On the second hop it is reachable via its neighbours.
    one_hop_mapping = select_representatives(
        edges.select("a", F.explode(F.array("a", "b")).alias("b"))
    )
    return select_representatives(_relabel(edges, "b", one_hop_mapping))


def _relabel(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its representative in ``mapping``, if any."""
    lookup = mapping.select(
        F.col("node").alias("_from"), F.col("component").alias("_into")
    )
    joined = df.join(lookup, F.col(node_col).eqNullSafe(F.col("_from")), "left")
    return joined.withColumn(node_col, F.coalesce("_into", node_col)).select(df.columns)
