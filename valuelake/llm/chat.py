"""Format conversations for training, with a loss flag on every piece of text.

A template says how a turn is written, which roles are trained on and which role may
follow which. Control strings that occur inside a text are escaped, so the formatted
text can always be split back into the same turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, roles under the loss, and the turn order as a state machine.

    All markers start with ``<|``. The machine's state is the role of the previous turn
    (``start`` before the first); ``follows`` lists the roles that each state accepts.
    """

    turn: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def accepts(self, state: Column, role: Column) -> Column:
        """Whether a turn of ``role`` may come in ``state``."""
        allowed = [f"{s} {r}" for s, roles in self.follows.items() for r in roles]
        return F.concat_ws(" ", state, role).isin(allowed)


CHATML = ChatTemplate()


def escaped(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more into those that look escaped."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def chat_segments(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per turn: conv_id, position (from 0), in_order, and its ``segments``.

    A segment has ``text`` and ``loss``; only the text of trained roles has loss, not the
    markers around it. Turns are taken by ``turn``, then role and text where it repeats.
    A null role or text counts as empty. An empty or unknown role is never in order.
    Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    plain = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    opening = F.concat(F.lit(template.turn), escaped(F.col("role")), F.lit(template.body))
    pieces = [
        (opening, F.lit(False)),
        (escaped(F.col("text")), F.col("role").isin(*template.trained)),
        (F.lit(template.end), F.lit(False)),
    ]
    return plain.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("position"),
        template.accepts(F.lag("role", 1, "start").over(order), F.col("role")).alias("in_order"),
        F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces)).alias("segments"),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: conv_id, in_order and its ``segments`` in order.

    The formatted text is ``segments.text`` put together. A conversation is in order if
    all its turns are and the last one is of a trained role. Turns with a null conv_id
    form one conversation. A conversation becomes one value, so it has to fit into a row
    (2 GB).
    """
    return (
        chat_segments(turns, template)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "segments"))).alias("turns"),
            (F.min("in_order") & F.max_by(F.col("segments")[1]["loss"], "position")).alias("in_order"),
        )
        .select("conv_id", "in_order", F.flatten("turns.segments").alias("segments"))
    )


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        parts = F.split(piece, rf"\Q{template.body}\E|\Q{template.end}\E", 3)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    pieces = F.split(formatted, rf"\Q{template.turn}\E")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format conversations and report what a reader gets back from the formatted text.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn), loss_chars
    and loss_sha256 (all text under the loss, unescaped), formatted_chars, in_order.
    """
    line = F.transform(
        read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return (
        format_conversations(turns, template)
        .withColumn("formatted", F.array_join("segments.text", ""))
        .withColumns({"lines": line, "loss": F.array_join(trained, "")})
        .select(
            "conv_id",
            F.size("lines").cast("long").alias("n_turns"),
            F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
            "in_order",
        )
    )
