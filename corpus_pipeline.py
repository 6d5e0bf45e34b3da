"""Build training shards from raw documents using five ``leadlake.llm`` stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

Each stage consumes the output of the previous one. All but the last preserve the ``documents``
schema, so a stage can be persisted, inspected and rerun independently.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm.decontamination import drop_contaminated
from leadlake.llm.frames import store
from leadlake.llm.languages import filter_by_language_score, train_language_model
from leadlake.llm.mixing import apply_mix
from leadlake.llm.near_duplicates import drop_near_duplicates
from leadlake.llm.queries import SHARDS, is_held_out, read_table, plan_standard_mix
from leadlake.llm.sharding import assign_shards
from leadlake.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are not mostly in one of the corpus's labelled languages."""
    return filter_by_language_score(
        docs, train_language_model(docs.where(~is_held_out()))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return apply_mix(docs, plan_standard_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of similar byte size, adding ``shard`` and ``slot``."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet, partitioned by shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    shards = run(build_session("corpus pipeline"), args.tables)
    shards.sortWithinPartitions("shard", "slot").write.parquet(
        args.output, partitionBy="shard"
    )


if __name__ == "__main__":
    main()
