"""Detect benchmark contamination in training documents using the positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.frames import join_doc_attributes, store
from leadlake.llm.inverted_index import (
    build_index,
    tokenize_for_index,
    indexed_documents,
    search,
)
from leadlake.sources.scratch import temporary_folder

WINDOW_WORDS = 10


def extract_benchmark_ngrams(
    benchmark_df: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct word n-grams of each item's ``text`` as ``item_id`` and ``phrase``.

    An item with fewer than ``ngram_size`` words yields one phrase; one with no words yields none.
    """
    tokenized_df = benchmark_df.select(
        "item_id", tokenize_for_index("text").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    exploded_df = tokenized_df.where(F.size("words") > 0).withColumn(
        "start", F.explode(starts)
    )
    phrase = F.concat_ws(" ", F.slice("words", F.col("start"), ngram_size))
    return exploded_df.select("item_id", phrase.alias("phrase")).distinct()


def match_benchmark(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find the benchmark n-gram matches for each document in a materialized index.

    The columns are ``doc_id``, ``row_key``, ``n_words``, ``spans`` (each match's start and
    exclusive end, as word offsets), ``n_hit`` (the number of words covered by any match) and the
    sorted ``item_ids``. A match may contain up to ``slop`` extra words.

    Rows with the same id and text are one document, even if the id is null. Null text has no
    words. Items that share an id are listed once; items with a null id match but are not listed.
    """
    # Materialize the n-grams so Spark sees their true size, many times that of the source items.
    ngrams_df = store(extract_benchmark_ngrams(benchmark_df, ngram_size), "windows")
    matches_df = search(index_df, ngrams_df, slop).join(ngrams_df, "phrase")
    spans_df = matches_df.select(
        "doc_id", "row_key", F.struct("start", "end").alias("span"), "item_id"
    )
    matched_positions = F.transform(
        "spans", lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return (
        indexed_documents(index_df)
        .unionByName(spans_df, allowMissingColumns=True)
        .groupBy("doc_id", "row_key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "n_hit", F.size(F.array_distinct(F.flatten(matched_positions))).cast("long")
        )
    )


def contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Run ``match_benchmark`` against a temporary index built from ``docs_df``."""
    with temporary_folder(docs_df.sparkSession, "index") as folder:
        index_df = build_index(docs_df, f"{folder}/segments")
        return store(
            match_benchmark(index_df, benchmark_df, ngram_size, slop), "contamination"
        )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, leaving the other rows unchanged."""
    contaminated_df = contamination(docs_df, benchmark_df, ngram_size, slop).where(
        F.col("n_hit") > 0
    )
    # Materialize the few matched keys so Spark knows their size and can avoid shuffling the text.
    return join_doc_attributes(
        docs_df, store(contaminated_df.select("doc_id", "row_key"), "hits"), "left_anti"
    )[0]
