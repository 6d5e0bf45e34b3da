"""Test the report queries and the corpus pipeline on the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape

import pytest

import corpus_pipeline
from leadlake.llm import queries, queries_sql
from leadlake.llm.frames import store
from tests.compare import assert_matches_sql, to_multiset
from tests.llm import plain
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.tables import create_df


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    return {
        row.doc_id: row
        for row in queries.read_table(spark, small_dir, "documents").collect()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.contamination_report, queries_sql.CONTAMINATED_WORDS),
        (queries.repeat_report, queries_sql.WORDS_REPEATED_FROM_EARLIER),
    ],
    ids=["contamination", "repeats"],
)
def test_exact_reports_match_reference_sql(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), medium_dir, sql)


def test_manifest_lists_size_and_checksum_of_every_document(spark, small_dir, sample):
    manifest_df = queries.shard_manifest(spark, small_dir).select(
        "doc_id", "size", "text_crc32"
    )
    encoded = {doc_id: row.text.encode() for doc_id, row in sample.items()}
    assert to_multiset(manifest_df) == to_multiset(
        (doc_id, len(x) + 1, zlib.crc32(x)) for doc_id, x in encoded.items()
    )


def test_manifest_is_computed_from_sharded_text(spark, tmp_path, monkeypatch):
    source_rows = [(doc_id, "sent", None, None, None) for doc_id in (1, 2)]
    create_df(spark, queries.TABLES["documents"], source_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    # Simulate text corruption during sharding.
    corrupted_rows = [(1, "arrived", 0, 0), (2, None, 0, 1)]
    sharded_df = create_df(
        spark, "doc_id bigint, text string, shard int, slot bigint", corrupted_rows
    )
    monkeypatch.setattr(
        queries,
        "assign_shards",
        lambda docs_df, _: docs_df.drop("text").join(sharded_df, "doc_id"),
    )
    manifest_df = queries.shard_manifest(spark, str(tmp_path)).select(
        "doc_id", "size", "text_crc32"
    )
    assert to_multiset(manifest_df) == to_multiset(
        [(1, 8, zlib.crc32(b"arrived")), (2, 1, 0)]
    )


def test_secret_report_includes_rule_matches(spark, medium_dir):
    texts = dict(
        row[:2] for row in queries.read_table(spark, medium_dir, "documents").collect()
    )
    rows = queries.secret_report(spark, medium_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 0
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in plain.find_rule_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_language_detection_accuracy_on_holdout_set(spark, small_dir, sample):
    held_out = queries.language_report(spark, small_dir).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in sample if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row.lang_pred == sample[row.doc_id].lang for row in held_out
    ) >= 0.97 * len(held_out)


def test_extracted_text_matches_article_elements(spark, small_dir):
    expected = {}
    for page in queries.read_table(spark, small_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected[page.page_id] = " ".join(
            unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    articles_df = queries.page_articles(spark, small_dir).select("page_id", "text")
    assert dict(articles_df.collect()) == expected


def test_each_pipeline_stage_produces_expected_output(spark, small_dir, sample):
    benchmark_rows = queries.read_table(spark, small_dir, "benchmark").collect()
    longest_text = max((row.text for row in sample.values()), key=len)
    injected_texts = [None, "", "12345", f"{longest_text} and", benchmark_rows[0].text]
    input_rows = [
        *sample.values(),
        sample[0],
        (None, sample[1].text[:99], None, None, None),
    ]
    input_rows += [
        (10**6 + i, text, None, None, None) for i, text in enumerate(injected_texts)
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, queries.TABLES["documents"], input_rows)
    )
    columns, stage_outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, small_dir), name)
        stage_outputs.append(docs_df.collect())
    lang_filtered, deduplicated, decontaminated = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:3]
    )
    mixed, sharded = stage_outputs[3:]

    assert len(sample.keys() - lang_filtered.keys()) <= 1
    assert lang_filtered.keys() - sample.keys() == {None, 10**6 + 3, 10**6 + 4}
    lang_filtered.pop(None)
    assert to_multiset(row[:1] for row in stage_outputs[1]) == to_multiset(
        (doc_id,) for doc_id in {None, *plain.duplicate_classes(lang_filtered).values()}
    )
    contamination = plain.compute_contamination(deduplicated, benchmark_rows)
    assert (
        decontaminated.keys()
        == {doc_id for doc_id in deduplicated if not contamination[doc_id][1]}
        != deduplicated.keys()
    )
    word_counts = [
        sum(len(plain.words(row.text)) for row in rows)
        for rows in (stage_outputs[2], mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.05)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert to_multiset(row[:-2] for row in sharded) == to_multiset(mixed)
    assert {row.shard for row in sharded} == set(range(16))
    assert_conflicting_columns_preserved(sharded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, rows in {"documents": [], "benchmark": [(1, prose(1, 20))]}.items():
        create_df(spark, queries.TABLES[name], rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.collect() == [] and sharded_df.columns[-2:] == ["shard", "slot"]
