"""Format conversations as training text, with the characters to learn from marked.

A template says how turns are marked, which role may follow which, and which roles' text
counts for the loss.  Each turn becomes three segments: a header, the text and a footer.
Control strings inside texts are escaped by adding one bar (``<|`` becomes ``<||``), so a text
can never open or close a turn, and ``parse`` gets every text back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a conversation is written; the markers must contain ``<|``."""

    start: str = "<|im_start|>"
    middle: str = "\n"
    end: str = "<|im_end|>"
    after: str = "\n"
    learned: tuple[str, ...] = ("assistant",)
    #: The states of the turn-order machine: the role last seen ("" at the start), and what may follow.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )


CHATML = Template()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation: conv_id, n_turns, valid and ``segments``.

    ``segments`` is an array of (text, loss) in order; joined, the texts are the formatted
    conversation.  ``valid`` tells whether the roles follow the template's turn order; others
    are formatted all the same.  ``turns`` needs (conv_id, turn, role, text); other columns are
    ignored.  Turns are taken by ``turn`` (null first), ties by role and text, repeated rows as
    repeated turns.  Null roles and texts count as empty; a null conv_id is a conversation of
    its own.
    """
    role = F.coalesce("role", F.lit(""))
    said = turns.select("conv_id", F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    moves = [f"{a}\n{b}" for a, after in template.follows.items() for b in after]
    allowed = F.array(*[F.lit(m) for m in moves])
    before = lambda i: F.coalesce(F.get("t", i - 1)["role"], F.lit(""))
    valid = F.forall(
        F.transform("t", lambda t, i: F.concat(before(i), F.lit("\n"), t["role"])), lambda m: F.array_contains(allowed, m)
    )

    def segments(t: Column) -> Column:
        header = F.concat(
            F.lit(template.start), F.replace(escape(t["role"]), F.lit("\n"), F.lit("<|n|>")), F.lit(template.middle)
        )
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(header, F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.end + template.after), F.lit(False)),
        )

    return grouped.select(
        "conv_id",
        F.size("t").cast("long").alias("n_turns"),
        valid.alias("valid"),
        F.flatten(F.transform("t", segments)).alias("segments"),
    )


def parse(formatted: Column, template: Template = CHATML) -> Column:
    """Read formatted text back into an array of (role, text)."""
    pieces = F.split(formatted, r"\Q" + template.start + r"\E")
    turns = F.slice(pieces, 2, F.size(pieces))

    def turn(piece: Column) -> Column:
        cut = F.locate(template.middle, piece)
        body = F.substring(piece, cut + len(template.middle), F.char_length(piece))
        text = F.substring(body, F.lit(1), F.char_length(body) - len(template.end + template.after))
        role = F.replace(F.substring(piece, F.lit(1), cut - 1), F.lit("<|n|>"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def summarise_formatted(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """Format conversations and describe each by what reads back from the formatted text.

    Returns conv_id, n_turns, valid, and digests and lengths of all turns, of the text under
    the loss mask and of the formatted text.
    """
    joined = lambda parts: F.array_join(F.transform(parts, lambda s: s["text"]), "")
    written = format_conversations(turns, template).select(
        "conv_id", "valid", joined("segments").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    read = written.select("*", parse(F.col("formatted"), template).alias("t"))
    again = F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("t").cast("long").alias("n_turns"),
        F.sha2(again, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
