"""Reports that run the corpus operators on a directory of tables: ``query(spark, data_dir)``.

Each report runs its operator on the full table and returns one row per document or page. Long
values are hashed so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.articles import extract_articles
from leadlake.llm.decontamination import contamination
from leadlake.llm.languages import identify_languages, train_language_model
from leadlake.llm.mixing import cyclic_weights, plan_mix
from leadlake.llm.near_duplicates import find_duplicate_clusters
from leadlake.llm.secret_scan import LEARNED, RULES, find_secrets
from leadlake.llm.sharding import assign_shards, stored_size
from leadlake.llm.substring_dedup import remove_repeats

# Input table schemas. Each table is stored at <data_dir>/<name>.parquet, as a file or directory.
TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SHARDS = 16
# Standard mix: round-robin source weights, size relative to the corpus, and maximum epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_COPIES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the fixed 25% of documents with labels held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Build the mix plan for ``docs`` using the standard settings."""
    return plan_mix(docs, cyclic_weights(docs, MIX_WEIGHTS), MIX_SCALE, MIX_MAX_COPIES)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, checksum and position among 16 shards balanced by bytes."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        stored_size("text").alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard shifts every balanced range, so no assignment is guaranteed in that case.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a hash of rule-based spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.concat_ws(",", spans)

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ],
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(LEARNED)).cast("long").alias(f"n_{LEARNED}"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    single_spaced = F.regexp_replace(
        "kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and flag the one to keep."""
    clusters = find_duplicate_clusters(read_table(spark, data_dir, "documents"))
    keep = F.col("doc_id") == F.col("class_id")
    return clusters.select("doc_id", "class_id", keep.alias("keep"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.size("lang_mixture").alias("n_languages"),
    )


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document adds to the standard mix, and its source's target."""
    sampled_words = (F.col("copies") * F.col("rows") * F.col("size")).alias("taken")
    plan = plan_standard_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
