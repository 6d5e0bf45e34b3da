"""Test detection rules against reference regexes, and learned formats on held-out credentials.

All credentials here are synthetic, either handwritten or produced by a seeded random generator.
"""

import math
import random
import string

import pytest

from leadlake.llm.automata import learn_automaton
from leadlake.llm.secret_scan import LEARNED, find_secrets
from tests.llm import plain
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.tables import create_df

SECRET_FORMATS = {
    "hex": "h" * 20,
    "vendor": "zq_test_" + "*" * 24,
    "guid": "hhhhhhhh-hhhh-hhhh-hhhhhhhh",
}
NON_SECRET_TEXT = "The internationalization of well-known counterrevolutionaries in docs/user_guide.html. "


def generate_secret(kind, seed):
    rng = random.Random(seed)
    alphabets = {"h": "0123456789abcdef", "*": string.ascii_letters + string.digits}
    return "".join(
        rng.choice(alphabets.get(char, char)) for char in SECRET_FORMATS[kind]
    )


@pytest.mark.parametrize("kind", SECRET_FORMATS)
def test_automaton_accepts_unseen_credentials_of_same_format_only(kind):
    automaton = learn_automaton(generate_secret(kind, seed) for seed in range(300))
    for candidate_kind in SECRET_FORMATS:
        scores = [
            automaton.log_likelihood(generate_secret(candidate_kind, seed))
            for seed in range(300, 400)
        ]
        assert sum(score > -150 for score in scores) == (
            100 if candidate_kind == kind else 0
        )


def test_automaton_learns_fixed_prefix():
    score = learn_automaton(
        generate_secret("vendor", seed) for seed in range(200)
    ).log_likelihood
    credential = generate_secret("vendor", 999)
    assert score(credential) == pytest.approx(-24 * math.log2(62), abs=2)
    assert score("ab" + credential[2:]) < score(credential) - 16
    assert score(credential[8:]) == -math.inf


def test_state_merging_learns_repeating_pattern():
    examples = [
        "7-" * count + "7" for count in range(7) for _ in range(2 ** (9 - count))
    ]
    automaton = learn_automaton(examples)
    assert len(automaton.steps) == 2
    assert automaton.log_likelihood("7-" * 30 + "7") == pytest.approx(-31, abs=2)
    assert automaton.log_likelihood("7--7") == -math.inf


def test_rules_match_reference_regexes(spark):
    texts = [None, "", "token=short", "token:token:abcdefg", "😀é PassWD' : \"a+b/c=d"]
    texts += [
        "AKIA" + "X" * 15,
        "xAKIAAKIA" + "7" * 12,
        "a" * 23,
        "A" + "a" * 24 + "pi_key=123456",
    ]
    texts += [f"apikey={'0' * 30} and secret = AKIA{'Z' * 16}", "ſecret=123456"] * 2
    texts += [NON_SECRET_TEXT * 9_000 + "password=" + "f" * 100_000]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    rows = find_secrets(docs_df).collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.text for row in rows] == texts
    for row in rows:
        rule_spans = [finding[:3] for finding in row.secrets if finding.kind != LEARNED]
        assert rule_spans == plain.find_rule_spans(row.text)


def test_learned_formats_detect_credentials_without_keyword(spark):
    texts = {
        seed: f"{NON_SECRET_TEXT * 20} token = '{generate_secret('vendor', seed)}'"
        for seed in range(40)
    }
    texts[100] = f"é {generate_secret('vendor', 100)}. {NON_SECRET_TEXT}"
    texts[101] = f"{generate_secret('guid', 101)} {NON_SECRET_TEXT}"
    examples = [("guid", generate_secret("guid", seed)) for seed in range(60)] + [
        (None, "x"),
        ("y", None),
    ]
    labelled_df = create_df(spark, "label string, credential string", examples)
    rows = find_secrets(create_documents_df(spark, texts), labelled_df).collect()
    learned_findings = [
        (row.doc_id, *f[1:4]) for row in rows for f in row.secrets if f.kind == LEARNED
    ]
    assert learned_findings == [(100, 2, 34, "assign"), (101, 0, 27, "guid")]


def find_learned_secrets(spark, texts, examples):
    labelled_df = create_df(spark, "label string, credential string", examples)
    rows = find_secrets(
        create_documents_df(spark, dict(enumerate(texts))), labelled_df
    ).collect()
    return [
        row.text[f.start : f.end]
        for row in rows
        for f in row.secrets
        if f.kind == LEARNED
    ]


def test_detects_short_credentials_without_keyword(spark):
    pins = [f"QX-{random.Random(seed).randrange(10**4, 10**5)}" for seed in range(61)]
    codes = [f"ZZ_{number}" for number in range(10, 71)]
    texts = [f"{NON_SECRET_TEXT * 20} token={pin}" for pin in pins[1:]]
    texts.append(f"Use {pins[0]} or {codes[0]}. {NON_SECRET_TEXT}")
    assert find_learned_secrets(
        spark, texts, [("code", code) for code in codes[1:]]
    ) == [pins[0], codes[0]]


def test_detects_credentials_in_url_paths(spark):
    keys = [generate_secret("vendor", seed) for seed in range(62)]
    keys_with_slash = [
        f"{generate_secret('hex', seed)}/{generate_secret('guid', seed)}"
        for seed in range(61)
    ]
    examples = [("vendor", key) for key in keys[2:]] + [
        ("slashed", key) for key in keys_with_slash[1:]
    ]
    texts = [NON_SECRET_TEXT * 500, f"é host.example/v1/{keys[0]}/to/{keys[1]}.json"]
    texts.append(f"host/v1/{keys_with_slash[0]}/show")
    assert find_learned_secrets(spark, texts, examples) == [
        keys[0],
        keys[1],
        keys_with_slash[0],
    ]


def test_handles_text_without_secrets_and_empty_input(spark):
    assert (
        find_secrets(create_documents_df(spark, {1: NON_SECRET_TEXT})).first().secrets
        == []
    )
    assert find_secrets(create_documents_df(spark, {})).collect() == []
