"""Tests for the positional index and contamination report against a brute-force scan."""

import pyarrow as pa
import pytest

from leadlake.llm import inverted_index
from leadlake.llm.decontamination import contamination, drop_contaminated
from leadlake.llm.inverted_index import build_index, search
from leadlake.llm.words import split_words
from tests.compare import to_multiset
from tests.llm import plain
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.tables import create_df

ITEM_SCHEMA = "item_id bigint, text string"


def find_occurrences(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            if word == remaining[0] and remaining.pop(0) and not remaining:
                yield start, end
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_over_many_segments(
    spark, tmp_path, monkeypatch, slop
):
    monkeypatch.setattr(inverted_index, "SEGMENT_BYTES", 500)
    monkeypatch.setattr(inverted_index, "PHRASE_BLOCK_BYTES", 200)
    texts = {i: prose(i, i % 50, vocabulary=5) for i in range(100)}
    phrases = {prose(-i, 1 + i % 6, vocabulary=6) for i in range(40)}
    phrases_df = create_df(
        spark,
        "phrase string",
        [(phrase,) for phrase in (*phrases, *phrases, None, "?!")],
    )
    index_df = build_index(create_documents_df(spark, texts), str(tmp_path / "index"))
    assert index_df.count() > 10
    assert to_multiset(
        search(index_df, phrases_df, slop).drop("row_key")
    ) == to_multiset(
        (doc_id, phrase, *span)
        for doc_id, text in texts.items()
        for phrase in phrases
        for span in find_occurrences(text.split(), phrase.split(), slop)
    )


def test_search_does_not_collect_or_broadcast_phrases(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(inverted_index, "PHRASE_BLOCK_BYTES", 200)
    texts = {i: prose(i, 5) for i in range(30)}
    index_df = build_index(create_documents_df(spark, texts), str(tmp_path / "index"))
    phrases_df = create_df(spark, "phrase string", [(text,) for text in texts.values()])
    for cls, method in (
        (type(phrases_df), "toArrow"),
        (type(spark.sparkContext), "broadcast"),
    ):
        monkeypatch.setattr(
            cls, method, lambda *_: pytest.fail("the phrases were gathered")
        )
    matches_df = search(index_df, phrases_df)
    assert to_multiset(matches_df.select("doc_id", "phrase")) == to_multiset(
        texts.items()
    )
    matches_df.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "Union" not in plan


def test_prefilter_prunes_phrases_absent_from_segment():
    text = prose(1, 300, vocabulary=9)
    matching_phrase = " ".join(text.split()[7:17])
    phrases = [matching_phrase, *(prose(i, 10, vocabulary=9) for i in range(2, 2000))]
    batch = pa.record_batch({"doc_id": [1], "row_key": [1], "text": [text]})
    segment = inverted_index._build_segment(batch).to_struct_array()[0]
    (prefilter,) = inverted_index._pack_sieve([pa.record_batch({"phrase": phrases})])
    select_candidates = inverted_index._make_hash_selector(
        prefilter.to_struct_array()[0]
    )
    terms = split_words(pa.repeat(segment["terms"], 1))
    candidates = select_candidates(terms, inverted_index._Postings.of(segment))
    assert [candidate_phrases.to_pylist() for candidate_phrases, _ in candidates] == [
        [matching_phrase]
    ]


def test_hash_collisions_do_not_cause_false_positives(spark, tmp_path, monkeypatch):
    (superset_prefilter,) = inverted_index._pack_sieve(
        [pa.record_batch({"phrase": ["a b", "b c", "c d"]})]
    )
    monkeypatch.setattr(
        inverted_index,
        "_pack_sieve",
        lambda batches: (superset_prefilter for _ in batches),
    )
    index_df = build_index(
        create_documents_df(spark, {1: "a b c d"}), str(tmp_path / "index")
    )
    phrases_df = create_df(spark, "phrase string", [("b c",), ("B, c!",)])
    assert to_multiset(
        search(index_df, phrases_df).select("phrase", "start")
    ) == to_multiset([("b c", 1), ("B, c!", 1)])


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text = prose(1, 30)
    short_text = "Étoile 😀 B_c"
    items = [
        (2, long_text),
        (2, long_text),
        (10, prose(1, 10)),
        (3, short_text),
        (4, None),
        (5, "--"),
    ]
    items.append((None, "anonymous"))
    texts = {
        1: None,
        2: "",
        3: long_text.upper().replace(" ", "!\n"),
        4: prose(1, 9),
        5: long_text[len(prose(1, 9)) :],
        6: f"x {short_text} {short_text}, étoile 😀 b c",
        7: f"{prose(2, 150_000)} {prose(1, 11)}",
        None: "an anonymous row",
    }
    report_df = contamination(
        create_documents_df(spark, texts).coalesce(1),
        create_df(spark, ITEM_SCHEMA, items),
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in report_df.collect()
    }
    assert actual == plain.compute_contamination(texts, items)
    assert actual[3] == (30, 30, [2, 10]) and actual[4] == (9, 0, [])


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [
        (1, "clean"),
        (1, "clean"),
        (None, "clean"),
        (2, None),
        (3, "shares its id"),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, (None, prose(1, 12)), *[(3, prose(1, 10))] * 2]
    )
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, prose(1, 20))])
    actual = drop_contaminated(
        with_conflicting_columns(docs_df), benchmark_df
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(clean_rows)
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_tables_and_null_text(spark):
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, "a")])
    assert contamination(create_documents_df(spark, {}), benchmark_df).collect() == []
    assert (
        contamination(create_documents_df(spark, {1: None}), benchmark_df)
        .first()
        .n_words
        == 0
    )
    assert (
        contamination(
            create_documents_df(spark, {1: "a"}), create_df(spark, ITEM_SCHEMA, [])
        )
        .first()
        .n_hit
        == 0
    )
