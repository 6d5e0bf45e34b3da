"""Substring deduplication: remove passages that already appear in an earlier document."""

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.arrays import text_udf
from leadlake.llm.frames import join_doc_attributes, store, with_derived_columns
from leadlake.llm.frequencies import find_canonical_docs
from leadlake.llm.suffix_trees import find_maximal_repeats
from leadlake.llm.words import WHITE_SPACE, split_words

_WORD_AND_SPACE = re.compile(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*")
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.utf8()}
)


def remove_repeats(
    docs_df: DataFrame, min_words: int = 13, depth: int | None = None
) -> DataFrame:
    """Deduplicate passages across documents, adding ``n_words``, ``n_removed`` and ``kept_text``.

    A word and its trailing whitespace are removed if it is part of ``min_words`` consecutive words
    that also appear in a document with a smaller ``doc_id``. Words are matched exactly against the
    original input. Repeats within a single document are kept. ``depth`` is the maximum suffix tree
    depth, 1.5 times ``min_words`` by default; it does not affect the result.

    All rows are preserved, and a text with nothing removed is unchanged, except that null becomes
    empty. Duplicate rows get identical results. Rows with a null id are neither deduplicated nor
    used as match sources. If different texts share an id, the same applies to all but one of them.
    """
    canonical_df = find_canonical_docs(docs_df)
    repeats_df = find_maximal_repeats(
        docs_df, canonical_df, min_words, depth or min_words * 3 // 2
    )
    spans_df = repeats_df.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    # A later exact duplicate is removed as one span, provided it has at least min_words words.
    full_text_span = F.array(F.array(F.lit(0), F.lit(None)))
    spans_to_remove = F.when(
        F.col("original_id") < F.col("doc_id"), full_text_span
    ).otherwise(F.col("spans"))
    removals_df = canonical_df.join(spans_df, "doc_id", "left").select(
        "doc_id", "row_key", spans_to_remove.alias("spans")
    )
    joined_df, attributes_col = join_doc_attributes(
        docs_df, store(removals_df.dropna(), "cuts")
    )

    def deduplicate_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), split_words(texts).counts, spans.to_pylist())
        results = [
            (
                _remove_spans(text, num_words, doc_spans)
                if doc_spans and num_words >= min_words
                else (num_words, 0, text)
            )
            for text, num_words, doc_spans in rows
        ]
        return pa.array(results, _RESULT_TYPE)

    dedup_udf = text_udf(
        deduplicate_batch, "n_words bigint, n_removed bigint, kept_text string"
    )
    return with_derived_columns(
        joined_df,
        dedup_udf("text", F.col(attributes_col)["spans"]),
        lambda fields: {name: fields[name] for name in _RESULT_TYPE.names},
    ).drop(attributes_col)


def _remove_spans(
    text: str, num_words: int, spans: list[list[int | None]]
) -> tuple[int, int, str]:
    keep_mask = np.ones(num_words, bool)
    for start, end in spans:
        keep_mask[start:end] = False
    kept_text = (
        "".join(compress(_WORD_AND_SPACE.findall(text), keep_mask.tolist()))
        if keep_mask.any()
        else ""
    )
    return num_words, num_words - keep_mask.sum(), kept_text
