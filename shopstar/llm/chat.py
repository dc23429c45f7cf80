"""Format conversations as training text, with a loss flag for each segment.

A template declares which role may follow which, how a turn is marked, which
roles are learned, and which strings are control strings. Turns are checked by
a finite-state machine and emitted as segments; texts can't fake a control
string, as each one inside a text is broken by a backslash, reversibly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """`opening` and `closing` surround a turn's text; {role} is its role.

    `follows` gives the states of the turn order: from a role (or "start"), the
    roles that may come next. `learned` are the roles whose texts carry loss.
    `control` are the strings that no text may contain; each starts with one of
    the characters of `first`, which it doesn't have anywhere else.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    first: str = "<["

    def _rest(self) -> str:
        return "|".join(re.escape(c[1:]) for c in self.control)

    def escape(self, text: Column) -> Column:
        """One more backslash after the first character of each control string,
        and of each that already has some there."""
        return F.regexp_replace(text, rf"([{re.escape(self.first)}])(\\*(?:{self._rest()}))", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([{re.escape(self.first)}])\\(\\*(?:{self._rest()}))", "$1$2")


def _segment(text: Column, loss: Column | bool) -> Column:
    return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, n_turns, error_turn, segments (text,
    loss) and formatted, their texts joined.

    `turns` has conv_id, turn, role and text. A conversation is one training
    example, so it has to fit into a row; everything about single turns is done
    before they are gathered. Turns are ordered by turn (null first), equal
    ones by role and text. Null texts and roles count as empty; any role can be
    formatted, as it is URL-encoded. error_turn is the first turn, from 0, that
    may not follow the one before (or n_turns, if the conversation may not end
    there), and null if the order is right.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    before, after = template.opening.split("{role}")
    opening = F.concat(F.lit(before), F.url_encode(role), F.lit(after))
    parts = F.array(
        _segment(opening, False), _segment(template.escape(text), role.isin(*template.learned)),
        _segment(F.lit(template.closing), False))
    gathered = (
        turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), parts.alias("parts")).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, followers in template.follows.items() for b in followers])
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("error"))

    def step(at: Column, turn: Column) -> Column:
        wrong = ~F.array_contains(allowed, F.concat(at["state"], F.lit(">"), turn["role"]))
        return F.struct(
            turn["role"].alias("state"), (at["n"] + 1).alias("n"),
            F.coalesce(at["error"], F.when(wrong, at["n"])).alias("error"))

    end = F.aggregate("turns", start, step)
    segments = F.flatten(F.transform("turns", lambda t: t["parts"]))
    return gathered.select("conv_id", end.alias("end"), segments.alias("segments")).select(
        "conv_id", F.col("end.n").cast("long").alias("n_turns"),
        F.coalesce("end.error", F.when(~F.col("end.state").isin(*template.last), F.col("end.n"))).alias("error_turn"),
        "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    before, after = template.opening.split("{role}")
    turns = F.slice(F.split(formatted, re.escape(before)), 2, 1 << 30)
    role = lambda t: F.url_decode(F.substring_index(t, after, 1))
    text = lambda t: F.substring(
        t, F.length(F.substring_index(t, after, 1)) + len(after) + 1,
        F.length(t) - F.length(F.substring_index(t, after, 1)) - len(after) - len(template.closing))
    return F.transform(turns, lambda t: F.struct(role(t).alias("role"), template.unescape(text(t)).alias("text")))


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Every conversation formatted and read back: digests of its turns and of
    the text that carries loss, to compare with the source."""
    done = format_turns(turns, template)
    listed = F.array_join(F.transform(read_turns(F.col("formatted"), template), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    return done.withColumn("learned", learned).select(
        "conv_id", "n_turns", F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "error_turn")
