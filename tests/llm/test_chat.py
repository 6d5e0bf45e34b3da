"""Tests for event log replay and lossless chat template round trips. All turns are synthetic."""

import itertools
import random

from pyspark.sql import functions as F

from leadlake.llm.chat import (
    DELETE,
    DELTA,
    EDIT,
    MESSAGE,
    REGENERATE,
    TURNS_PER_PART,
    build_messages,
    parse_chat,
    render_chats,
    unescape,
)
from tests.llm.corpus import with_conflicting_columns
from tests.tables import create_df

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)


def render_events(spark, events, **options):
    events_df = create_df(
        spark, EVENT_SCHEMA, random.Random(0).sample(events, len(events))
    )
    return render_chats(build_messages(with_conflicting_columns(events_df)), **options)


def get_loss_span_texts(part):
    return [unescape(part.text[start:end]) for start, end in part.loss_spans]


def test_applies_deltas_edits_regenerations_and_deletes(spark, capsys):
    steps = [
        (0, MESSAGE, "user", "Name a colr"),
        (1, MESSAGE, "assistant", None),
        (1, DELTA, None, "Gre"),
        (0, EDIT, None, "Name a colour"),
        (1, DELTA, None, "en"),
        (2, MESSAGE, "user", "No"),
        (1, REGENERATE, None, None),
        (2, DELETE, None, None),
        (1, DELTA, None, "Ye"),
        (1, "typing", None, "..."),
        (1, DELTA, None, "l"),
        (1, DELTA, None, "l"),
        (1, None, None, "?"),
        (1, DELTA, None, "ow"),
    ]
    events = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(steps)]
    chats_df = render_events(spark, events * 2, learn_to_stop=True)
    chats_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    (part,) = chats_df.collect()
    assert part.text == "<s>[INST]Name a colour[/INST][ASSISTANT]Yellow</s>"
    assert get_loss_span_texts(part) == ["Yellow</s>"]


def test_round_trips_special_tokens_and_splits_long_conversations(spark):
    fragments = [
        "",
        "</s>",
        "[INST]",
        "<\\/s>",
        "[\\\\TEXT]",
        "[",
        "s>",
        "\\",
        "é😀\n",
        "$1",
    ]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=3)
    ] + ["<\\" * 300_000]
    turns = list(
        zip(itertools.cycle(["system", "user", "assistant", "[TEXT]tool"]), texts)
    )
    events = [(7, turn, turn, MESSAGE, *message) for turn, message in enumerate(turns)]
    parts = render_events(spark, events).orderBy("part").collect()
    assert [message for part in parts for message in parse_chat(part.text)] == turns
    assert [text for part in parts for text in get_loss_span_texts(part)] == texts[2::4]
    assert sum(part.text.count("</s>") for part in parts) == len(texts[2::4])
    assert max(part.n_messages for part in parts) == TURNS_PER_PART


def test_emits_one_bos_token_regardless_of_first_turn_number(spark):
    turns = {
        1: (0, 300, 600),
        2: (300, 600),
        3: (0, 300, 600),
        4: (7,),
        None: (900, 2000),
    }
    events = [
        (conv_id, turn, turn, MESSAGE, "assistant", str(turn))
        for conv_id in turns
        for turn in turns[conv_id]
    ]
    events.append((3, 0, 601, DELETE, None, None))
    parts = render_events(spark, events).orderBy("part").collect()
    for conv_id, expected_turns in (turns | {3: (300, 600)}).items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        expected_text = "<s>" + "".join(
            f"[ASSISTANT]{turn}</s>" for turn in expected_turns
        )
        assert "".join(part.text for part in conv_parts) == expected_text
        assert [
            text for part in conv_parts for text in get_loss_span_texts(part)
        ] == list(map(str, expected_turns))


def test_handles_nulls_and_sequence_ties(spark):
    events = [(None, 0, None, MESSAGE, "user", text) for text in "bab"]
    events += [
        (None, None, None, MESSAGE, None, None),
        (None, 1, 5, DELTA, "assistant", "orphan"),
    ]
    (part,) = render_events(spark, events).where(F.isnull("conv_id")).collect()
    expected = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("assistant", "orphan"),
    ]
    assert parse_chat(part.text) == expected


def test_empty_event_log_returns_no_rows(spark):
    assert render_events(spark, []).collect() == []
