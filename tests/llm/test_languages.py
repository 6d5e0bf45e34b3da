"""Tests for language mixture identification on held-out texts in three synthetic languages."""

import random

import pytest

from leadlake.llm import languages
from leadlake.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.tables import create_df

SYLLABLES = {
    "ka": "ka lo mi an tu re",
    "sz": "szt ör gy an ek re",
    "ya": "да ни ко ст ян",
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(lang, word_count, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in range(1, 9)
    ]
    rows += [(None, "unlabelled"), ("ka", None), ("digits", "12 34")]
    return train_language_model(create_df(spark, LABELLED_SCHEMA, rows))


def test_identifies_languages_and_proportions(spark, model):
    parts = {"ka": generate_text("ka", 700), "sz": generate_text("sz", 300)}
    texts = [
        *parts.values(),
        " ".join(parts.values()),
        f"{parts['ka']} szt {parts['ka']}",
    ]
    rows = identify_languages(
        create_documents_df(spark, dict(enumerate(texts))), model
    ).collect()
    proportions = {
        lang: len(part.encode()) / len(texts[2].encode())
        for lang, part in parts.items()
    }
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in rows] == ["ka", "sz", "ka", "ka"]
    assert rows[0].lang_mixture == rows[3].lang_mixture == {"ka": 1}
    assert rows[2].lang_mixture == pytest.approx(proportions, abs=0.02)
    assert rows[0].lang_score > 0.99 and rows[2].lang_score == pytest.approx(
        proportions["ka"], abs=0.02
    )


def test_edge_case_texts_are_classified_in_full_and_independently(spark, model):
    long_text = f"{generate_text('ka', 20_000)} {generate_text('ya', 80_000)}"
    texts = [None, "", "12 -- 😀", "ÖR", "an", long_text, "an"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    rows = identify_languages(docs_df.coalesce(1), model).collect()
    assert [row[-3:] for row in rows[:3]] == [("und", 0, {})] * 3
    assert (rows[3].lang_pred, rows[5].lang_pred) == ("sz", "ya")
    assert rows[4] == rows[6] and 0 < rows[4].lang_score < 0.9
    assert_conflicting_columns_preserved(rows)


def test_filter_keeps_only_texts_with_a_dominant_language(spark, model):
    equal_parts = [generate_text(lang, 400).encode()[:1200] for lang in SYLLABLES]
    multilingual_text = b" ".join(equal_parts).decode(errors="ignore")
    expected = [
        (1, generate_text("ka", 9)),
        (1, generate_text("ka", 9)),
        (None, generate_text("ya", 50)),
    ]
    docs_df = create_documents_df(
        spark, [*expected, (2, None), (3, "42"), (4, multilingual_text)]
    )
    assert to_multiset(filter_by_language_score(docs_df, model)) == to_multiset(
        expected
    )


def test_mixture_includes_every_language_in_text(spark):
    def generate_from_alphabet(alphabet, seed):
        return "".join(random.Random(seed).choices(f"{alphabet} ", k=3000))

    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu"]
    model = train_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [(a, generate_from_alphabet(a, 0)) for a in alphabets],
        )
    )
    texts = {
        size: " ".join(generate_from_alphabet(a, 1) for a in alphabets[:size])
        for size in range(1, 8)
    }
    for row in identify_languages(
        create_documents_df(spark, texts).coalesce(1), model
    ).collect():
        proportions = dict.fromkeys(alphabets[: row.doc_id], 1 / row.doc_id)
        assert row.lang_mixture == pytest.approx(proportions, abs=0.02)


def test_filter_and_identification_use_same_language_selection(
    spark, model, monkeypatch
):
    original_fn, calls = languages._verdict, []
    monkeypatch.setattr(
        languages,
        "_verdict",
        lambda *args: calls.append(args[2:]) or original_fn(*args),
    )
    docs_df = create_documents_df(
        spark, {1: f"{generate_text('ka', 700)} {generate_text('sz', 300)}"}
    )
    score = identify_languages(docs_df, model).first().lang_score
    assert filter_by_language_score(docs_df, model, score).count() == 1
    assert calls[0] == calls[1]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    docs_df = create_documents_df(spark, {1: "a", 2: "1"})
    assert [
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    ] == ["und"] * 2
    assert filter_by_language_score(docs_df, empty_model).collect() == [(1, "a")]
    assert identify_languages(create_documents_df(spark, {}), model).collect() == []
