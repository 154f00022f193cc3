"""Rebuild chats from their event logs and render them as training text.

A chat service logs what happens, not what is left: an answer arrives in small
deltas, users edit messages, answers are generated again.  The log is folded
message by message, whatever the order of its rows, then each conversation's
final messages are rendered in turn.  Everything is a DataFrame expression.

The template marks turns in the style of instruction-tuned models:

    <s>[SYSTEM_PROMPT]rules[/SYSTEM_PROMPT][INST]question[/INST]answer</s>

Other roles read ``[ROLE]name[/ROLE]text</s>``.  A text that itself holds such
a marker gets a backslash after the marker's bracket (one more if it has some),
so no text can pose as a turn, and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_START = "<s>"
# Roles with markers of their own: what opens and closes a turn.
_TURNS = {
    "user": ("[INST]", "[/INST]"),
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "assistant": ("", "</s>"),
}
_ROLE, _ROLE_END, _TURN_END = "[ROLE]", "[/ROLE]", "</s>"
_NAMES = r"/?(?:s>|INST\]|SYSTEM_PROMPT\]|ROLE\])"
_TURN_ENDS = r"</s>|\[/INST\]|\[/SYSTEM_PROMPT\]"


def escape(text: Column) -> Column:
    """Text in which no marker is left."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_NAMES})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_NAMES})", "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: conv_id, message, position, role, text.

    Events have conv_id, message (which one of the conversation), seq (their
    order), kind, role and text.  A ``delta`` appends its text; ``edit`` and
    ``regenerate`` drop what the message said so far and start from their own
    text; any other kind, such as ``start``, says nothing.  A message stands where its
    first event does and has the role that its events name first.

    Rows may come in any order, and repeated ones count once.  A null text adds
    nothing, a null role is empty, a null seq comes first; deltas with equal seq
    follow in the order of their texts, after an edit with the same seq.  Null ids
    form a conversation or message of their own.  Extra columns are ignored; no
    rows give no messages.
    """
    seq = F.coalesce("seq", F.lit(-(1 << 63)))
    said = F.struct(seq.alias("seq"), F.coalesce("text", F.lit("")).alias("text"))
    restarts = F.col("kind").isin("edit", "regenerate")
    later = F.filter(F.array_sort("deltas"), lambda d: F.col("restart").isNull() | (d["seq"] >= F.col("restart.seq")))
    return (events.groupBy("conv_id", "message")
            .agg(F.min(seq).alias("position"),
                 F.min(F.when(F.col("role").isNotNull(), F.struct(seq.alias("seq"), "role")))["role"].alias("role"),
                 F.max(F.when(restarts, said)).alias("restart"),
                 F.collect_set(F.when(F.col("kind") == "delta", said)).alias("deltas"))
            .select("conv_id", "message", "position", F.coalesce("role", F.lit("")).alias("role"),
                    F.concat(F.coalesce("restart.text", F.lit("")),
                             F.array_join(F.transform(later, lambda d: d["text"]), "")).alias("text")))


def format_chats(events: DataFrame) -> DataFrame:
    """One training text for each conversation of an event log (see ``fold_events``).

    Returns conv_id, n_turns, text and loss, the spans of the text that a model
    should learn to write: ``start`` (from 0) and ``length`` in code points of
    each assistant turn, without its markers.
    """
    role = F.col("role")
    opening, closing = F.concat(F.lit(_ROLE), escape(role), F.lit(_ROLE_END)), F.lit(_TURN_END)
    for name, (before, after) in _TURNS.items():
        opening = F.when(role == name, F.lit(before)).otherwise(opening)
        closing = F.when(role == name, F.lit(after)).otherwise(closing)
    turns = (fold_events(events)
             .select("conv_id", "message", "position", "role", opening.alias("opening"), escape(F.col("text")).alias("body"),
                     closing.alias("closing"))
             .withColumn("turn", F.concat("opening", "body", "closing")))
    length = F.length("turn")
    so_far = F.expr("sum(length(turn)) OVER (PARTITION BY conv_id ORDER BY position, message ROWS UNBOUNDED PRECEDING)")
    spans = (turns.withColumn("at", so_far - length + len(_START))
             .withColumn("start", F.col("at") + F.length("opening")))
    loss = F.when(role == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    return (spans.groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("at", "message", "turn"))).alias("turns"),
                 F.array_sort(F.collect_list(loss)).alias("loss"))
            .select("conv_id", "n_turns",
                    F.concat(F.lit(_START), F.array_join(F.transform("turns", lambda t: t["turn"]), "")).alias("text"), "loss"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted chat."""
    pieces = F.split(F.substr(text, F.lit(len(_START) + 1)), _TURN_ENDS, -1)  # the last one is empty

    def turn(piece: Column) -> Column:
        after = lambda opening: F.substr(piece, F.length(opening) + 1)
        named = F.substring_index(piece, _ROLE_END, 1)
        role, said = F.lit("assistant"), piece
        for known in ("user", "system"):
            opening = F.lit(_TURNS[known][0])
            role = F.when(F.startswith(piece, opening), F.lit(known)).otherwise(role)
            said = F.when(F.startswith(piece, opening), after(opening)).otherwise(said)
        other = F.startswith(piece, F.lit(_ROLE))
        role = F.when(other, unescape(F.substr(named, F.lit(len(_ROLE) + 1)))).otherwise(role)
        said = F.when(other, after(F.concat(named, F.lit(_ROLE_END)))).otherwise(said)
        return F.struct(role.alias("role"), unescape(said).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_loss(text: Column, loss: Column) -> Column:
    """The text under the loss spans, as the assistant said it."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
