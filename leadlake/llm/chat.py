"""Build training text from the event log of a chat service.

The log records events rather than final messages: responses arrive as streamed deltas, users edit
their messages and responses are regenerated. Events are partitioned by conversation, sorted by
sequence number and aggregated into final messages. These are rendered with a chat template that
delimits the turns, along with the spans to include in the training loss.

Each event applies to a single turn, so conversations are processed in parts of consecutive turns,
which spreads even a very long one across many tasks. Aggregation and rendering share one shuffle.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.frames import store

# Event types. MESSAGE starts a new message; the others modify the turn's latest message.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

ASSISTANT = "assistant"
TURNS_PER_PART = 256

# Chat template: the BOS token, the opening and closing markers for each standard role, and the
# markers for any other role (before the role name, before the text and after the text).
BEGIN = "<s>"
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ASSISTANT]", "</s>"),
}
OTHER_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

# Control tokens in message text are escaped with a backslash after their first character. Tokens
# that already have backslashes there get one more, which makes the escaping reversible.
_CONTROLS = [
    BEGIN,
    *(marker for pair in MARKERS.values() for marker in pair),
    *OTHER_MARKERS,
]
_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in _CONTROLS)
_ESCAPABLE = rf"([<\[])(\\*+(?:{_CONTROL_SUFFIXES}))"
_ESCAPED = re.compile(rf"([<\[])\\(\\*+(?:{_CONTROL_SUFFIXES}))")
_CONTROL = re.compile(f"({'|'.join(map(re.escape, _CONTROLS))})")


def turn_to_part(turn: Column | str) -> Column:
    """Return the conversation part number for ``turn``, or 0 if the turn is null or negative."""
    return F.floor(F.greatest(turn, F.lit(0)) / TURNS_PER_PART)


def build_messages(events_df: DataFrame) -> DataFrame:
    """Build messages from events (``conv_id``, ``turn``, ``seq``, ``kind``, ``role``, ``text``).

    ``MESSAGE`` starts a message in its turn and ``DELTA`` appends to it. ``EDIT`` and
    ``REGENERATE`` replace its text. ``DELETE`` removes it unless it is later edited or regenerated.
    The result has ``conv_id``, ``part``, ``turn``, ``message_no``, ``role`` and ``text``.

    Null text and roles become empty, and a null conversation or turn is an ordinary grouping key.
    Identical events with the same ``seq`` are deduplicated. Events with a null ``seq`` sort first,
    and ties are broken by role and text. Events with a null or unknown ``kind`` are ignored.
    """
    kind = F.col("kind")
    turn_keys = ["conv_id", "part", "turn"]
    valid_df = events_df.where(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
    log_df = valid_df.withColumn("part", turn_to_part("turn")).select(
        *turn_keys, "seq", kind, "role", "text"
    )

    event = F.struct("seq", kind != MESSAGE, kind == DELTA, "role", "text", kind)
    turn_window = Window.partitionBy(*turn_keys).orderBy("event")
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_replay = F.col("seq").isNotNull() & F.lag("event").over(turn_window).eqNullSafe(
        F.col("event")
    )
    versioned_df = (
        log_df.repartition("conv_id", "part")
        .withColumn("event", event)
        .withColumn("is_replay", is_replay)
        .where(~F.col("is_replay"))
        .withColumn("message_no", F.count_if(kind == MESSAGE).over(running_window))
        .withColumn("version", F.count_if(kind != DELTA).over(running_window))
        .withColumn(
            "final", F.max("version").over(Window.partitionBy(*turn_keys, "message_no"))
        )
    )
    is_latest_version = F.col("version") == F.col("final")
    latest_events = F.sort_array(
        F.collect_list(F.when(is_latest_version, F.col("event")))
    )
    messages_df = versioned_df.groupBy(*turn_keys, "message_no").agg(
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias(
            "role"
        ),
        F.concat_ws("", latest_events["text"]).alias("text"),
        F.bool_or(is_latest_version & (kind == DELETE)).alias("deleted"),
    )
    return messages_df.where(~F.col("deleted")).drop("deleted").fillna({"role": ""})


def render_chats(messages_df: DataFrame, learn_to_stop: bool = False) -> DataFrame:
    """Apply the chat template to final messages, returning one row per conversation part.

    The result has ``conv_id``, ``part``, ``n_messages``, ``text`` and ``loss_spans``. Concatenating
    the parts in order gives the full conversation. Only very long conversations have multiple
    parts, and only the first part starts with ``BEGIN``.

    Loss spans give the ``start`` and exclusive ``end`` of each assistant message, as code point
    offsets within the part. With ``learn_to_stop`` they also include the closing marker.
    """
    role, body = F.col("role"), F.col("body")
    role_prefix, text_prefix, text_suffix = map(F.lit, OTHER_MARKERS)
    prefix = F.concat(role_prefix, escape(role), text_prefix)
    suffix = text_suffix
    for role_name, markers in MARKERS.items():
        prefix = F.when(role == role_name, markers[0]).otherwise(prefix)
        suffix = F.when(role == role_name, markers[1]).otherwise(suffix)

    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "message_no")
    rendered_df = (
        _with_bos_token(messages_df)
        .withColumn("body", escape("text"))
        .withColumn("rendered", F.concat(prefix, body, suffix))
        .withColumn(
            "end", F.length("begin") + F.sum(F.length("rendered")).over(part_window)
        )
    )
    body_end = F.col("end") - F.length(suffix)
    loss_end = F.col("end") if learn_to_stop else body_end
    span = F.struct((body_end - F.length(body)).alias("start"), loss_end.alias("end"))
    sorted_messages = F.sort_array(F.collect_list(F.struct("end", "rendered")))
    return rendered_df.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_messages"),
        F.concat_ws("", F.first("begin"), sorted_messages["rendered"]).alias("text"),
        F.sort_array(F.collect_list(F.when(role == ASSISTANT, span))).alias(
            "loss_spans"
        ),
    )


def _with_bos_token(messages_df: DataFrame) -> DataFrame:
    """Add a ``begin`` column: ``BEGIN`` in a conversation's first part, otherwise empty.

    The first part is part 0 unless the early turns are missing or deleted. Only conversations
    with a later part are checked for that case.
    """
    part = F.col("part")
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    long_id = F.col("conv_id").alias("long_id")
    first_part = F.lit(0)
    messages_df = messages_df.select(
        "conv_id", "part", "turn", "message_no", "role", "text"
    )
    long_chats_df = store(
        messages_df.where(part > 0).select(long_id).distinct(), "long-chats"
    )
    if not long_chats_df.isEmpty():
        first_parts_df = (
            messages_df.join(long_chats_df, join_condition, "semi")
            .groupBy(long_id)
            .agg(F.min(part).alias("first"))
        )
        late_starts_df = store(first_parts_df.where(F.col("first") > 0), "late-starts")
        if not late_starts_df.isEmpty():
            messages_df = messages_df.join(late_starts_df, join_condition, "left")
            first_part = F.zeroifnull("first")
    return messages_df.withColumn(
        "begin", F.when(part == first_part, BEGIN).otherwise("")
    )


def escape(text: Column | str) -> Column:
    """Escape the chat template's control tokens in ``text``, leaving other text unchanged."""
    return F.regexp_replace(text, _ESCAPABLE, r"$1\\$2")


def unescape(text: str) -> str:
    """Reverse ``escape`` on model output or a span of a rendered part."""
    return _ESCAPED.sub(r"\1\2", text)


def parse_chat(rendered: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation or part into the role and original text of each message."""
    role_by_marker = {prefix: role for role, (prefix, _) in MARKERS.items()}
    segments = _CONTROL.split(rendered)
    return [
        (role_by_marker.get(marker) or unescape(before), unescape(after))
        for before, marker, after in zip(segments[::2], segments[1::2], segments[2::2])
        if marker in role_by_marker or marker == OTHER_MARKERS[1]
    ]
