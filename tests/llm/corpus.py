"""Small test corpora. All words, texts and credentials are synthetic."""

import random

from tests.tables import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that could collide with an operator's temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "_work_0",
    "_WORK_1",
    "row_key",
    "key",
    "size",
    "rows",
    "copies",
    "spans",
    "a.b",
)


def generate_words(seed, count, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(seed, count, vocabulary=100_000):
    return " ".join(generate_words(seed, count, vocabulary))


def create_documents_df(spark, texts):
    """Create a documents DataFrame from an ``{id: text}`` dict or ``(id, text)`` pairs."""
    return create_df(
        spark, DOCUMENT_SCHEMA, texts.items() if isinstance(texts, dict) else texts
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS
    )
