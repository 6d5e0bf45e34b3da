"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Exact duplicates are grouped first. Each distinct text becomes a vector of word shingles in which
boilerplate is down-weighted. Texts whose MinHash signatures agree on a whole band share a bucket,
and are joined by an edge if their exact weighted Jaccard similarity meets the threshold. A cluster
(``class`` in column names) is a connected component of the resulting graph.

Buckets are never expanded into all pairs. Members are first compared with a single hub, then only
across clusters, until every pair has been compared, connected transitively or pruned. Large
clusters that share a bucket are pruned one whole cluster at a time. The remaining texts are
compared in many-to-many tiles, which avoids materializing a row or a vector copy per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadlake.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    counts_to_run_ids,
    ranges,
)
from leadlake.llm.frames import join_doc_attributes, store, with_group_totals
from leadlake.llm.frequencies import find_canonical_docs, map_with_frequencies
from leadlake.llm.weighted_minhash import (
    band_keys,
    weighted_overlap,
    overlap_bounds,
    sample_seeds,
    weighted_samples,
)
from leadlake.llm.words import Bags, Words, build_bags
from leadlake.operators.components import connected_components
from leadlake.session import get_shuffle_partitions

# Factor by which the pivot count grows on each pass over the unresolved buckets.
_PIVOT_GROWTH = 32
# Buckets with more than _CROWD members outside their largest cluster are pruned before the next
# pass. Pruning continues while each step removes at least _MIN_RESOLVED_FRACTION of the members.
_CROWD = 1024
_MIN_RESOLVED_FRACTION = 1 / 16
# Approximate number of edges a task holds in memory.
TASK_LINKS = 1_000_000
# Approximate limits per tile side, by total weight (at least 1 per shingle) and by text count.
_TILE_WEIGHT = 3_000_000
_TILE_TEXTS = 1500
_ROUNDING_TOLERANCE = 1e-6
_COMPARISON_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "overlap": pa.float64(), "union": pa.float64()}
)
_VECTOR_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "weight": pa.float64(),
        "shared": pa.float64(),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A shingle with term frequency tf and document frequency df among n distinct texts has weight
    (1 + ln tf) * (1 + ln((n + k) / (df + k))), where k is ``smoothing`` * n. Without smoothing, a
    text's near duplicates would down-weight the shingles they share and over-weight their edits.

    A pair with similarity s shares no bucket with probability (1 - s ** band_samples) ** bands.
    By default, this false negative rate is 5 in 100,000 at the threshold and much lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    smoothing: float = 0.001
    bands: int = 25
    band_samples: int = 5
    seed: int = 0


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``find_canonical_docs`` columns plus ``class_id``, the cluster's minimum id.

    Text is split on whitespace and lowercased. A text shorter than a shingle counts as one shingle.
    Texts without words match only their exact duplicates, and null is treated as empty.

    The result has one row per id, and rows with a null id are excluded. If several rows share an
    id, only the text with the smallest ``row_key`` is compared.
    """
    canonical = find_canonical_docs(docs)
    vectors = store(_build_vectors(docs, canonical, config), "vectors")
    classes = _cluster_buckets(vectors, config.threshold - _ROUNDING_TOLERANCE)
    labelled = canonical.join(classes, F.col("original_id") == F.col("node"), "left")
    class_id = F.coalesce("component", "original_id").alias("class_id")
    return labelled.select(*canonical.columns, class_id)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged copy of the minimum-id row in each cluster.

    Rows that ``find_duplicate_clusters`` does not compare, such as those with a null id, are kept.
    """
    is_first = F.col("doc_id") == F.col("class_id")
    duplicates = find_duplicate_clusters(docs, config).where(
        ~is_first | (F.col("rows") > 1)
    )
    duplicates = store(
        duplicates.select("doc_id", "row_key", is_first.alias("is_first")), "surplus"
    )
    unique_docs, _ = join_doc_attributes(docs, duplicates, "left_anti")
    if duplicates.where("is_first").isEmpty():
        return unique_docs
    repeated_docs, _ = join_doc_attributes(
        docs, duplicates.where("is_first"), "left_semi"
    )
    return unique_docs.unionAll(repeated_docs.dropDuplicates(["doc_id"]))


def _build_vectors(
    docs: DataFrame, canonical: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build shingle vectors and LSH buckets for distinct texts that could have a near duplicate.

    Texts can overlap only on non-unique shingles, so a text with too much of its weight in unique
    shingles cannot match anything and is skipped before MinHash sampling.
    """
    num_texts = canonical.where(F.col("doc_id") == F.col("original_id")).count()
    seeds = sample_seeds(config.bands * config.band_samples, config.seed)
    width = config.shingle_words
    threshold = config.threshold - _ROUNDING_TOLERANCE
    prior = config.smoothing * num_texts

    def shingle(words: Words) -> Bags:
        hashes = Words(pc.utf8_lower(words.values), words.counts).shingle_hashes(width)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        return build_bags(
            hashes[ranges(words.offsets[:-1], counts)], counts_to_run_ids(counts)
        )

    def vectorize(
        ids: np.ndarray, _: Words, bags: Bags, doc_freqs: np.ndarray
    ) -> pa.Table:
        doc_freqs = doc_freqs[bags.ranks]
        idf = 1 + np.log((num_texts + prior) / (doc_freqs + prior))
        weights = (1 + np.log(bags.counts, dtype=np.float32)) * idf
        total_weight = np.bincount(bags.owners, weights)
        shared_weight = np.bincount(bags.owners, weights * (doc_freqs > 1))
        offsets = counts_to_offsets(np.bincount(bags.owners))
        rows = []
        for idx in np.flatnonzero(shared_weight > threshold * total_weight):
            span = slice(offsets[idx], offsets[idx + 1])
            shingles = bags.keys[bags.ranks[span]]
            buckets = band_keys(
                weighted_samples(shingles, weights[span], seeds), config.bands
            )
            vector = shingles.tobytes(), weights[span].tobytes()
            rows.append(
                (ids[idx], *vector, total_weight[idx], shared_weight[idx], buckets)
            )
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_VECTOR_SCHEMA)))

    return map_with_frequencies(
        docs, canonical, shingle, vectorize, from_arrow_schema(_VECTOR_SCHEMA)
    )


def _cluster_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Map each ``node`` of the similarity graph to its ``component``, the minimum connected id."""
    texts = vectors.select(
        F.explode("buckets").alias("bucket"), "doc_id", "weight", "shared"
    )
    members, compared = _compare_with_hubs(texts, vectors)
    classes = _links_to_clusters(_links(compared, threshold))
    for pass_no in count(1):
        unresolved = _find_unresolved_members(members, classes, _PIVOT_GROWTH**pass_no)
        if unresolved.isEmpty():
            return classes
        compared = _compare_with_pivots(unresolved, vectors, threshold)
        classes = _merge_clusters(classes, _links(compared, threshold))
        members = unresolved.where(~F.col("is_pivot") & ~F.col("is_last_pass"))
        max_outside_largest = members.agg(F.max("outsiders")).first()[0]
        if not max_outside_largest:
            return classes
        if max_outside_largest > _CROWD:
            is_oversized = F.col("outsiders") > _CROWD
            remaining, classes = _peel(
                members.where(is_oversized), classes, vectors, threshold
            )
            members = remaining.unionAll(members.where(~is_oversized))


def _peel(
    members: DataFrame, classes: DataFrame, vectors: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the ``members`` that may still match another cluster, and the updated ``classes``.

    A hub separates its own cluster from the others, but not the others from each other. Each step
    therefore picks a hub from the largest remaining cluster, which costs one comparison per member
    rather than per pair. Any edges found along the way are merged into ``classes``.
    """
    size = members.count()
    while True:
        texts = members.select("bucket", "member.*", "in_largest")
        members, compared = _compare_with_hubs(texts, vectors, "in_largest")
        classes = _merge_clusters(classes, _links(compared, threshold))
        labelled = store(_with_cluster_labels(members, classes), "crowded")
        members = _find_unresolved_members(
            _filter_by_similarity_bound(labelled, threshold), classes, pivots=0
        )
        prev_size, size = size, members.count()
        if not _CROWD < size <= (1 - _MIN_RESOLVED_FRACTION) * prev_size:
            return members, classes


def _filter_by_similarity_bound(labelled: DataFrame, threshold: float) -> DataFrame:
    """Keep members whose similarity upper bound allows a match with another cluster in the bucket.

    The overlap of two members is at most one's ``in_hub`` weight plus the other's ``elsewhere``
    weight. This bound meets the threshold only if their respective margins sum to at least 0.
    """

    def margin(field: str) -> Column:
        return (1 + threshold) * F.col("member")[field] - threshold * F.col(
            "member.weight"
        )

    # Spark also applies the rank limit before the shuffle, so no task receives a whole bucket.
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("margin"), "class")
    )
    margins = F.sort_array(
        F.collect_list(F.struct("margin", "class")), asc=False
    ).alias("leaders")
    first = F.get("leaders", 0)
    second = F.get("leaders", 1)
    best_other_cluster = F.when(first["class"] == F.col("class"), second).otherwise(
        first
    )
    candidates = labelled
    for field, other in permutations(("in_hub", "elsewhere")):
        by_cluster = labelled.groupBy("bucket", "class").agg(
            F.max(margin(other)).alias("margin")
        )
        top_two = by_cluster.withColumn("place", rank).where("place <= 2")
        top_margins = store(top_two.groupBy("bucket").agg(margins), "rivals")
        may_match = margin(field) + best_other_cluster["margin"] >= 0
        candidates = (
            candidates.join(top_margins, "bucket").where(may_match).drop("leaders")
        )
    return candidates.drop("class")


def _compare_with_hubs(
    texts: DataFrame, vectors: DataFrame, *priority_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the non-hub members of each bucket and their comparisons with the bucket's hub.

    The hub is chosen by ``priority_cols``, then by highest fraction of shared weight, since that
    text is the most likely source of the others. Each member records its overlap with the hub as
    ``in_hub`` and the rest of its shared weight as ``elsewhere``.
    """
    hub = F.max_by(
        "doc_id", F.struct(*priority_cols, F.col("shared") / F.col("weight"), "doc_id")
    )
    with_hubs = with_group_totals(
        texts, "bucket", hub.alias("b"), F.count("*").alias("members")
    )
    hub_pairs = store(
        with_hubs.withColumnRenamed("doc_id", "a").where("a != b"), "spokes"
    )
    compared = _compare_pairs(hub_pairs, vectors)
    member = F.struct(
        F.col("a").alias("doc_id"),
        F.col("b").alias("hub"),
        "weight",
        "shared",
        F.col("overlap").alias("in_hub"),
        (F.col("shared") - F.col("overlap")).alias("elsewhere"),
    )
    candidates = hub_pairs.where(F.col("members") > 2).join(compared, ["a", "b"])
    return candidates.select("bucket", member.alias("member")), compared


def _compare_with_pivots(
    unresolved: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Run the comparisons needed to connect each pivot to every matching cluster in its buckets.

    Buckets with the same hub contain mostly the same texts, so they are processed together. Pivots
    are hash-partitioned into tile rows and all members into tile columns. Each task processes one
    tile at a time.
    """
    texts = unresolved.groupBy(
        "member.hub", "member.doc_id", "member.weight", "class"
    ).agg(F.bool_or("is_pivot").alias("is_pivot"))
    load = F.greatest(F.col("weight") / _TILE_WEIGHT, F.lit(1 / _TILE_TEXTS)).cast(
        "decimal(20, 9)"
    )
    loads = F.when(F.col("is_pivot"), load), load
    num_rows, num_cols = (F.ceil(F.sum(axis_load)).cast("long") for axis_load in loads)
    with_grid = with_group_totals(
        texts, "hub", num_rows.alias("rows"), num_cols.alias("columns")
    )
    row_idx, col_idx = (
        F.pmod(F.xxhash64("doc_id"), axis) for axis in ("rows", "columns")
    )

    def assign_tile(row: Column, column: Column, is_pivot: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_pivot).alias("asks")
        )

    def tile_indices(axis: str) -> Column:
        return F.sequence(F.lit(0), F.col(axis) - 1)

    as_member = F.transform(
        tile_indices("rows"), lambda row: assign_tile(row, col_idx, False)
    )
    as_pivot = F.transform(
        tile_indices("columns"), lambda col: assign_tile(row_idx, col, True)
    )
    assignments = F.when(F.col("is_pivot"), F.concat(as_member, as_pivot)).otherwise(
        as_member
    )
    candidates = store(with_grid.where("rows > 0").drop("weight"), "tiled")
    replicated = candidates.join(vectors, "doc_id").select(
        "hub",
        "doc_id",
        "class",
        "shingles",
        "weights",
        "weight",
        "buckets",
        F.inline(assignments),
    )
    keys = "hub", "row", "column"
    # Repartition explicitly: near duplicates compress so well that Spark would otherwise coalesce
    # all tiles into a few partitions.
    tiles = replicated.repartition(
        get_shuffle_partitions(vectors.sparkSession), *keys
    ).groupBy(*keys)

    def compare(tile: pa.Table) -> pa.Table:
        comparisons = list(_compare_tile(tile, threshold))
        return pa.Table.from_struct_array(
            pa.array(comparisons, pa.struct(_COMPARISON_SCHEMA))
        )

    return store(
        tiles.applyInArrow(compare, from_arrow_schema(_COMPARISON_SCHEMA)), "compared"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> Iterator[tuple]:
    """Compare each pivot (flagged by ``asks``) with texts in other clusters that share a bucket.

    Upper bounds are computed for all pairs at once. The exact overlap is computed only for pairs
    that could meet ``threshold``.
    """
    num_pivots = pc.sum(tile["asks"]).as_py()
    if not 0 < num_pivots < len(tile):
        return
    tile = tile.sort_by([("asks", "descending"), ("doc_id", "ascending")])
    ids, totals, labels = (
        tile[name].to_numpy() for name in ("doc_id", "weight", "class")
    )
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
    data, offsets = flatten_bytes(tile["shingles"])
    shingles = data.view(np.uint64)
    weights = flatten_bytes(tile["weights"])[0].view(np.float32)
    offsets = offsets // shingles.itemsize

    def get_vector(idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(offsets[idx], offsets[idx + 1])
        return shingles[span], weights[span]

    bounds = overlap_bounds(
        shingles, weights, counts_to_run_ids(np.diff(offsets)), num_pivots
    )
    may_match = bounds >= threshold * (
        totals[:num_pivots, None] + totals[num_pivots:] - bounds
    )
    for pivot in np.flatnonzero(may_match.any(axis=1)):
        candidates = num_pivots + np.flatnonzero(
            may_match[pivot] & (labels[num_pivots:] != labels[pivot])
        )
        candidates = candidates[(buckets[candidates] == buckets[pivot]).any(axis=1)]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = weighted_overlap(*get_vector(pivot), *get_vector(candidate))
            union = totals[pivot] + totals[candidate] - overlap
            yield ids[pivot], ids[candidate], overlap, union
            if overlap >= threshold * union:
                labels = np.where(labels == labels[candidate], labels[pivot], labels)
                candidates = candidates[labels[candidates] != labels[pivot]]


def _with_cluster_labels(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Label each bucket member with its current cluster in the ``class`` column."""
    doc_id = F.col("member.doc_id")
    return members.join(classes, doc_id == F.col("node"), "left").select(
        "bucket", "member", F.coalesce("component", doc_id).alias("class")
    )


def _find_unresolved_members(
    members: DataFrame, classes: DataFrame, pivots: int
) -> DataFrame:
    """Return the members of buckets that may still contain an edge between two clusters.

    Any such edge has an endpoint outside the bucket's largest cluster, so only those members need
    to be pivots. About ``pivots`` of them are sampled, or all if there are at most that many.
    """
    labelled = _with_cluster_labels(members, classes)
    by_bucket = labelled.groupBy("bucket", "class").count().groupBy("bucket")
    buckets = by_bucket.agg(
        F.max_by("class", F.struct("count", "class")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    is_sampled = (
        F.pmod(F.xxhash64("member.doc_id", F.lit(pivots)), "outsiders") < pivots
    )
    in_largest = F.col("class") == F.col("largest")
    marked = labelled.join(
        store(buckets.where("outsiders > 0"), "mixed-buckets"), "bucket"
    ).select(
        *labelled.columns,
        "outsiders",
        in_largest.alias("in_largest"),
        (~in_largest & is_sampled).alias("is_pivot"),
        (F.col("outsiders") <= pivots).alias("is_last_pass"),
    )
    return store(marked, "unsettled")


def _compare_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact weighted ``overlap`` and ``union`` of each distinct (``a``, ``b``) pair."""

    @F.arrow_udf("double")
    def compute_overlap(*columns: pa.Array) -> pa.Array:
        dtypes = (np.uint64, np.float32) * 2
        rows = ([value.as_buffer() for value in row] for row in zip(*columns))
        return pa.array(
            [weighted_overlap(*map(np.frombuffer, row, dtypes)) for row in rows], "f8"
        )

    pairs = pairs.select("a", "b").distinct()
    for side in ("a", "b"):
        vector = F.struct("shingles", "weights", "weight").alias(f"of_{side}")
        pairs = pairs.join(vectors.select(F.col("doc_id").alias(side), vector), side)
    overlap = compute_overlap(
        "of_a.shingles", "of_a.weights", "of_b.shingles", "of_b.weights"
    )
    union = F.col("of_a.weight") + F.col("of_b.weight") - overlap
    return store(
        pairs.select("a", "b", overlap.alias("overlap"), union.alias("union")),
        "compared",
    )


def _links(compared: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose weighted Jaccard similarity is at least ``threshold``."""
    return compared.where(F.col("overlap") >= threshold * F.col("union")).select(
        "a", "b"
    )


def _merge_clusters(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the cluster assignments in ``classes`` with additional ``edges``."""
    return classes if edges.isEmpty() else _links_to_clusters(edges.unionAll(classes))


def _links_to_clusters(edges: DataFrame) -> DataFrame:
    """Find connected components by contracting edges to stars per partition, then merging them."""
    num_partitions = edges.count() // TASK_LINKS + 1
    stars = store(
        edges.repartition(num_partitions).mapInArrow(
            _contract_to_stars, "a bigint, b bigint"
        ),
        "stars",
    )
    if num_partitions == 1:
        return stars.toDF("node", "component")
    min_node = F.min("node").alias("least")
    components = with_group_totals(connected_components(stars), "component", min_node)
    return store(
        components.select("node", F.col("least").alias("component")), "classes"
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum id in its connected component within this partition."""
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    ids = np.unique(edges)
    edges = np.searchsorted(ids, edges)
    roots = np.arange(len(ids))
    while np.not_equal(*roots[edges]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"a": ids, "b": ids[roots]})
