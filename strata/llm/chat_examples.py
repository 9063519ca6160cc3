"""Training examples from conversations: every assistant turn with all turns before it as context.

Turns are written as ``<s>role[/]text</s>``.  Inside roles and texts a backslash follows each ``<``,
``[`` and backslash, so that no text can imitate a control string, and removing it restores the text.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<s>", "[/]", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, n_turns (those in the example), context (formatted, not trained on) and reply
    (escaped; the only trained text, ended by CLOSE).  What follows a conversation's last reply is kept
    as an example with a null reply.  Turns are in order of turn, null first, equal ones by role and
    text; null roles and texts count as empty.  A conversation's turns are held by one task, as its
    longest example is.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit(BODY), escape(t["text"]), F.lit(CLOSE)))
    rows = turns.select("conv_id", "turns", written.alias("written"), F.posexplode("turns").alias("at", "turn"))
    rows = rows.where((F.col("turn.role") == "assistant") | (F.col("at") == F.size("turns") - 1))
    reply = F.when(F.col("turn.role") == "assistant", escape(F.col("turn.text")))
    before = F.array_join(F.slice("written", F.lit(1), F.col("at")), "")
    last = F.when(reply.isNull(), F.element_at("written", F.col("at") + 1)).otherwise(F.concat(F.lit(OPEN + "assistant" + BODY)))
    return rows.select("conv_id", (F.col("at") + 1).cast("long").alias("n_turns"), F.concat(before, last).alias("context"), reply.alias("reply"))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: number and digest of the turns, length and digest of
    the trained text, and the characters written."""
    whole = F.concat("context", F.when(F.col("reply").isNull(), "").otherwise(F.concat("reply", F.lit(CLOSE))))
    per = examples.groupBy("conv_id").agg(
        F.max_by(whole, "n_turns").alias("whole"), F.sum(F.length(whole)).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("n_turns", "reply")))).alias("replies"),
    )
    turns = F.filter(F.split("whole", CLOSE), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(F.substring(t, F.lit(len(OPEN) + 1), F.length(t)), r"\[/\]", 2))
    plain = F.transform(parts, lambda p: F.concat(unescape(F.get(p, F.lit(0))), F.lit("\n"), unescape(F.get(p, F.lit(1))), F.lit("\n")))
    loss = F.array_join(F.transform("replies", lambda r: unescape(r["reply"])), "")
    per = per.select("conv_id", plain.alias("turns"), loss.alias("loss"), "formatted_chars")
    return per.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
