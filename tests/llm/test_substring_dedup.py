"""Test substring deduplication against a brute-force sliding-window implementation."""

import random

import pytest

from leadlake.llm import frequencies, suffix_trees
from leadlake.llm.frequencies import find_canonical_docs
from leadlake.llm.substring_dedup import remove_repeats
from leadlake.llm.suffix_trees import find_maximal_repeats
from tests.compare import to_multiset
from tests.llm import plain
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def assert_equals_brute_force(spark, texts, min_words, **options):
    expected = plain.remove_duplicate_spans(texts, min_words)
    rows = remove_repeats(
        create_documents_df(spark, texts), min_words, **options
    ).collect()
    assert {row.doc_id: plain.words(row.kept_text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(plain.words(row.text))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])


def test_edge_case_texts_match_brute_force(spark):
    passage = prose(1, 60)
    texts = {
        -5: None,
        0: "",
        1: " \t\n",
        2: f"{prose(2, 30_000)} {passage}",
        3: f"{passage} {prose(3, 20)} {passage}".replace(" ", " \x0b\r\n"),
        4: prose(1, 12),
        5: prose(1, 12),
        6: prose(1, 13),
        7: prose(1, 13).upper(),
        8: f"{prose(4, 20)} {prose(4, 20)}",
        9: "é😀\xa0x \x00 " * 20,
        10: "y " + "é😀\xa0x \x00 " * 7,
        11: " ".join(["long" * 5_000 + "a"] * 13),
        12: " ".join(["long" * 5_000 + "a"] * 12 + ["long" * 5_000 + "b"]),
        2**62: f"{prose(2, 30_000)} {passage}",
    }
    assert_equals_brute_force(spark, texts, 13)


def test_handles_multiple_blocks_batches_and_skewed_prefixes(spark, monkeypatch):
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(suffix_trees, "PREFIX_SUFFIXES", (25, 25))
    monkeypatch.setattr(suffix_trees, "MIN_WAVE_BYTES", 1)
    rng = random.Random(0)
    shared_suffixes = ["", "", prose(0, 8), "ha " * 30]
    texts = {
        i: f"{prose(i, rng.randrange(30), 6)} {rng.choice(shared_suffixes)}"
        for i in range(150)
    }
    assert_equals_brute_force(spark, texts, 5, depth=9)


def test_long_repeat_is_reported_once_with_its_source(spark):
    long_span = prose(1, 700)
    short_span = prose(2, 15)
    texts = {
        1: f"a b {long_span} c {short_span} d",
        2: f"{short_span} e {long_span} f",
        3: f"g {short_span}",
    }
    docs_df = create_documents_df(spark, texts)
    repeats_df = find_maximal_repeats(
        docs_df, find_canonical_docs(docs_df), min_words=13, depth=19
    )
    assert to_multiset(repeats_df) == to_multiset(
        [(2, 0, 15, 1, 703), (2, 16, 716, 1, 2), (3, 1, 16, 1, 703)]
    )


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    passage = prose(1, 13)
    text_with_repeat = f"first line\n{passage}\nlast  line"
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, text_with_repeat),
        (2, text_with_repeat),
    ]
    result = remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(result)
    actual = to_multiset((row.doc_id, row.kept_text) for row in result)
    assert actual == to_multiset(rows[:3] + [(2, "first line\nlast  line")] * 2)


def test_handles_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, {})).collect() == []


def test_rejects_tree_depth_below_min_words():
    with pytest.raises(ValueError, match="depth"):
        find_maximal_repeats(None, None, min_words=13, depth=12)
