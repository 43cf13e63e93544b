"""Conversations as training text, by a declarative template with a loss flag for each segment.

A template names the marks around a turn, the roles that are learned and which
role may follow which. A state machine over the roles checks the order of turns;
conversations out of order are formatted all the same and flagged.

Marks that occur inside a text are escaped, so the output can be read back
without loss. A null text or role is an empty one; turns with equal numbers are
ordered by role and text. Repeated rows are repeated turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, BROKEN = "(begin)", "(broken)"


@dataclass(frozen=True)
class Template:
    """Marks around each turn, learned roles, and the roles that may follow each role."""

    control: str = "<|"  # every mark starts with it, and no escaped text holds it
    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, list[str]] = field(default_factory=lambda: {
        BEGIN: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant"],
    })


def escape(text: Column, template: Template) -> Column:
    for i, x in enumerate(("\\", template.control, "\n")):
        if x != "\n":
            text = F.replace(text, F.lit(x), F.lit(f"\\{i}"))
    return text


def unescape(text: Column, template: Template) -> Column:
    for i, x in reversed(list(enumerate(("\\", template.control, "\n")))):
        text = F.replace(text, F.lit(f"\\{i}"), F.lit(x))
    return text


def in_order(turns: Column, template: Template) -> Column:
    """Whether the roles of ``turns`` follow each other as the template allows, from the first on."""
    allowed = F.create_map(*[x for role, after in template.follows.items()
                             for x in (F.lit(role), F.array(*map(F.lit, after)))])
    step = lambda state, t: F.when(F.array_contains(allowed[state], t["role"]), t["role"]).otherwise(BROKEN)
    return F.aggregate(turns, F.lit(BEGIN), step) != BROKEN


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, in_order, segments, formatted) from rows (conv_id, turn, role, text).

    ``segments`` holds the text between marks and the marks themselves, in order,
    each with ``learned``: whether the loss counts its tokens. ``formatted`` is all of them as one text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    role = lambda t: F.replace(escape(t["role"], template), F.lit("\n"), F.lit("\\2"))
    made = turns.select("conv_id", in_order(F.col("turns"), template).alias("in_order"), F.flatten(F.transform(
        "turns", lambda t: F.array(
            segment(F.concat(F.lit(template.start), role(t), F.lit("\n")), F.lit(False)),
            segment(escape(t["text"], template), t["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False))))).alias("segments"))
    return made.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    parts = F.split(formatted, re.escape(template.end))
    head = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substr(head(p), F.lit(len(template.start) + 1)), template).alias("role"),
        unescape(F.substr(p, F.length(head(p)) + 2), template).alias("text")))


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text that the loss counts, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]),
                                    lambda s: unescape(s["text"], template)), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Per conversation: turns and learned text as read back from its formatted form."""
    made = format_conversations(rows).withColumns({
        "turns": read_back(F.col("formatted")), "learned": learned_text(F.col("segments"))})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
