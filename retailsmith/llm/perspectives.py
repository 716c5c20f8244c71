"""Conversations rendered once for every participant, with that participant as the assistant.

Rotating the perspective turns one dialogue between several speakers into a
training example for each: the chosen speaker's turns are the assistant's and
are learned, the others speak as named users, and narrators (system turns)
stay what they are.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailsmith.llm.arrays import running

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# What opens both marks; in a text or name it gets a space, so that nobody's words can open or close a turn.
MARK, PLAIN = "<|im_", "< |im_"


def _unmarked(text: Column) -> Column:
    return F.replace(text, F.lit(MARK), F.lit(PLAIN))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """(conv_id, speaker, n_turns, n_learned, text, learned) for every speaker of every conversation.

    ``learned`` lists the stretches of ``text`` to train on, as (start, end)
    in code points, end exclusive: the speaker's words and the closing mark.

    Turns are ordered by number, then speaker and text; unnumbered ones come
    last.  Exact repeats of a numbered turn count once; unnumbered ones may be
    said again, so all stay.  A missing speaker is called ``unknown``, a missing
    text is empty, and every turn without a conversation is one of its own.  A
    conversation of narrators alone has no participant and gives no row.  A turn
    mark inside a text or name is written with a space in it (``< |im_start|>``),
    and a line break in a name as a space.
    """
    name = F.translate(_unmarked(F.coalesce(speaker, F.lit("unknown"))), "\r\n", "  ")
    said = F.struct(F.col(turn).isNull().alias("last"), F.col(turn).alias("turn"), name.alias("speaker"),
                    _unmarked(F.coalesce(text, F.lit(""))).alias("text"))
    rows = turns.select(F.col(conversation).alias("conv_id"), said.alias("said"))
    numbered = F.collect_set(F.when(~F.col("said.last"), F.col("said")))
    unnumbered = F.collect_list(F.when(F.col("said.last"), F.col("said")))
    whole = (rows.filter("conv_id IS NOT NULL").groupBy("conv_id")
             .agg(F.array_sort(F.concat(numbered, unnumbered)).alias("turns"))
             .unionByName(rows.filter("conv_id IS NULL").select("conv_id", F.array("said").alias("turns"))))
    told = F.array(*map(F.lit, narrators)) if narrators else F.array().cast("array<string>")
    people = F.array_except(F.array_distinct(F.transform("turns", lambda t: t["speaker"])), told)
    each = whole.select("conv_id", "turns", F.explode(people).alias("speaker"))

    def own(t: Column) -> Column:
        return t["speaker"] == F.col("speaker")

    def head(t: Column) -> Column:
        role = (F.when(own(t), F.lit("assistant")).when(F.array_contains(told, t["speaker"]), t["speaker"])
                .otherwise(F.concat(F.lit("user name="), t["speaker"])))
        return F.concat(F.lit(OPEN), role, F.lit("\n"))

    ends = running(F.transform("turns", lambda t: F.length(head(t)) + F.length(t["text"]) + len(CLOSE)), lambda a, b: a + b)
    learned = F.filter(F.zip_with("turns", ends, lambda t, end: F.when(own(t), F.struct(
        (end - F.length(t["text"]) - len(CLOSE)).alias("start"), end.alias("end")))), lambda span: span.isNotNull())
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(CLOSE))), "")
    return each.select("conv_id", "speaker", F.size("turns").alias("n_turns"), rendered.alias("text"),
                       learned.alias("learned")).select(
        "conv_id", "speaker", "n_turns", F.size("learned").alias("n_learned"), "text", "learned")
