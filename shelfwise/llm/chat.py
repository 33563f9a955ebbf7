"""Training conversations from trees of replies.

Every message may have several replies.  Pointer-doubling self-joins, as many
as the logarithm of the deepest thread, find the root, length and total score
of the branch above every leaf.  Branches are ranked by score, and the same
pointers, followed back in halves, list the messages of the chosen ones.  Each
branch becomes one text with a mask of what the model should learn to say.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


@dataclass(frozen=True)
class Template:
    """Control strings around a turn, and others that a text must not hold.

    Each is a ``<`` or ``[`` followed by characters other than these.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    foreign: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned: str = "assistant"

    def _tails(self) -> str:
        strings = (self.start, self.middle, self.end, *self.foreign)
        return "(?=" + "|".join(re.sub(r"(\W)", r"\\\1", s[1:]) for s in strings) + ")"

    def escape(self, text: Column) -> Column:
        """Put a backslash behind the first character of every control string,
        and one more where there are some already."""
        return F.regexp_replace(text, r"([<\[])(\\*+)" + self._tails(), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"([<\[])\\(\\*+)" + self._tails(), "$1$2")


CHAT = Template()


def branches(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The path from a root to each leaf: ``leaf, root, depth, score``.

    ``messages`` has ``id, parent, score``.  A parent that is null or missing
    makes a root; messages below a loop of parents have no root and are left
    out; null scores count as 0.  Also returns, for every power of two, the
    ancestor that many messages up.
    """
    own = messages.select("id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = own.select(F.col("id").alias("parent"), F.lit(True).alias("known")).distinct()
    state = stored(own.join(known, "parent", "left").select(
        "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("id").alias("root"),
        F.lit(1).cast("bigint").alias("depth"), "score"), "pointers")
    leaves = state.select("id").join(state.select(F.col("up").alias("id")), "id", "left_anti")
    steps, left = [], None
    while (now := state.where("up is not null").count()) and now != left:
        left = now
        steps.append(state.select("id", "up"))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"),
                             F.col("depth").alias("more"), F.col("score").alias("add"))
        # Finished messages have no key to join on and stay where they are.
        longer = state.where("up is not null").join(above, "up").select(
            "id", F.col("next").alias("up"), F.col("top").alias("root"),
            (F.col("depth") + F.col("more")).alias("depth"), (F.col("score") + F.col("add")).alias("score"))
        state = stored(longer.unionByName(state.where("up is null")), "pointers")
    ends = state.where("up is null").join(leaves, "id")
    return ends.select(F.col("id").alias("leaf"), "root", "depth", "score"), steps


def members(paths: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """The messages of each path: ``leaf, id, place`` with roots at place 1."""
    rows = paths.select("leaf", F.col("leaf").alias("id"), F.col("depth").alias("place"),
                        F.col("depth").alias("length"))
    for power in range(len(steps) - 1, -1, -1):
        half = 1 << power
        rows = rows.join(steps[power], "id", "left").select("leaf", F.inline(F.expr(f"""
            if(length > {half}, array(struct(id, place, {half}L as length),
                                      struct(up as id, place - {half}L as place, length - {half}L as length)),
               array(struct(id, place, length)))""")))
        rows = stored(rows, "members")
    return rows.select("leaf", "id", "place")


def threads(turns: DataFrame, thread: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Conversations without branches as reply trees for ``conversations``.

    Each row of ``turns`` answers the one before it in its thread; equal and
    null turn numbers are put in order by role and text.  The id of a message
    is its thread and its place there.
    """
    order = Window.partitionBy(thread).orderBy(turn, "role", "text")
    rows = turns.select(F.col(thread).alias("thread"), "role", "text",
                        F.row_number().over(order).alias("place"))
    return rows.select(F.struct("thread", "place").alias("id"), F.when(F.col("place") > 1, F.struct(
        "thread", (F.col("place") - 1).alias("place"))).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversations(messages: DataFrame, best: int | None = None, template: Template = CHAT) -> DataFrame:
    """Format the branches of reply trees, one conversation per row.

    ``messages`` has unique, comparable ``id``; ``parent``; ``role`` and
    ``text`` (null counts as empty); and ``score``.  Branches of a tree are
    ranked by mean score, ties by leaf; ``best`` keeps that many of each tree.
    Returns ``root, leaf, rank, n_turns, formatted, learned``, where
    ``learned`` lists start and length (code points) of the texts to learn.
    No messages give no conversations; other columns are ignored.
    """
    found, steps = branches(messages)
    order = Window.partitionBy("root").orderBy(F.desc(F.col("score") / F.col("depth")), "leaf")
    found = found.withColumn("rank", F.row_number().over(order))
    if best is not None:
        found = found.where(F.col("rank") <= best)
    found = stored(found, "branches")
    clean = lambda name: template.escape(F.coalesce(F.col(name).cast("string"), F.lit("")))
    turns = messages.select(
        "id", F.concat(F.lit(template.start), clean("role"), F.lit(template.middle)).alias("head"),
        clean("text").alias("body"), (F.col("role") == template.learned).alias("learn"))
    turns = members(found, steps).join(turns, "id").withColumn(
        "turn", F.concat("head", "body", F.lit(template.end)))
    before = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    whole = (turns.select("leaf", "place", "turn", "learn", start.alias("start"), F.length("body").alias("length"))
             .groupBy("leaf").agg(F.array_sort(F.collect_list(
                 F.struct("place", "turn", "learn", "start", "length"))).alias("turns")))
    return found.join(whole, "leaf").select(
        "root", "leaf", "rank", F.col("depth").alias("n_turns"),
        F.array_join(F.col("turns.turn"), "").alias("formatted"),
        F.expr("transform(filter(turns, t -> t.learn), t -> struct(t.start, t.length))").alias("learned"))


def read_turns(formatted: str = "formatted", template: Template = CHAT) -> Column:
    """The turns of a formatted conversation: array of ``role, text``."""
    quote = lambda s: re.sub(r"(\W)", r"\\\1", s)
    turns = F.filter(F.split(formatted, quote(template.start)), lambda t, i: i > 0)
    part = lambda turn, i: template.unescape(F.split(turn, quote(template.middle))[i])
    return F.transform(turns, lambda t: F.struct(
        part(t, 0).alias("role"), F.regexp_replace(part(t, 1), quote(template.end) + r"\z", "").alias("text")))


def read_learned(formatted: str = "formatted", learned: str = "learned",
                 template: Template = CHAT) -> Column:
    """The texts under the mask of a formatted conversation, in order."""
    return F.transform(learned, lambda s: template.unescape(
        F.substring(formatted, (s.start + 1).cast("int"), s.length)))
