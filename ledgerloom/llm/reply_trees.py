"""Reply trees as training conversations.

Messages point to the message they answer. Self-joins on doubling distances list the path from
the root to every leaf: after ``k`` joins each leaf knows its nearest ``2**k`` ancestors, so a
thread of ``n`` replies takes about ``log2(n)`` joins. The branches of a tree are ranked by score
and each chosen path is formatted as one conversation.

A turn is formatted as ``<s>role`` + line break + text + ``</s>``. Control strings inside roles
and texts get a backslash after their first character, and a backslash is doubled, so the marks
stay unique and every text can be read back. All work is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import stored

OPEN, CLOSE = "<s>", "</s>"
#: First characters of control strings that chat templates and tokenizers treat as marks.
CONTROL = r"<(?=/?s>|\||/?SYS|<SYS)|\[(?=/?(?:INST|SYSTEM_PROMPT|TOOL))"


def escaped(text: Column) -> Column:
    """The text without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    """Drops the backslash before each character that one protects."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escaped_role(role: Column) -> Column:
    """A role on one line: its line breaks are protected too."""
    return F.regexp_replace(escaped(role), "\n", "\\\\\n")


def keyed(messages: DataFrame) -> DataFrame:
    """Holds ``tree`` in a struct, which joins match also when the value inside is NULL."""
    return messages.withColumn("tree", F.struct(F.col("tree").alias("id")))


def threads(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """Plain conversations as reply trees: each turn answers the one before it.

    Turns with the same number stand by role and text, NULL first; repeated rows are turns of
    their own. The turns without a conversation id are one conversation, whose id is NULL.
    """
    order = Window.partitionBy(conversation).orderBy(turn, role, text)
    numbered = turns.select(F.col(conversation).alias("tree"), F.row_number().over(order).alias("place"),
                            F.col(role).alias("role"), F.col(text).alias("text"))
    return numbered.select("tree", F.col("place").cast("bigint").alias("message"), F.when(F.col("place") > 1, F.col("place") - 1).cast("bigint").alias("parent"),
                           "role", "text", F.lit(0.0).alias("score"))


def paths(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, message, distance)`` for every message on the way from each leaf to its root.

    A message whose parent is missing is a root. Messages that answer each other in a circle
    hang on no root and lie on no path. A NULL ``tree`` is a tree like any other.
    """
    known = keyed(messages).select("tree", "message", "parent").where("message is not null").dropDuplicates(["tree", "message"])
    named = known.select("tree", F.col("message").alias("parent"), F.lit(True).alias("there"))
    jumps = stored(known.join(named, ["tree", "parent"], "left")
                        .select("tree", "message", F.when(F.col("there"), F.col("parent")).alias("up")))
    answered = jumps.where("up is not null").select("tree", F.col("up").alias("message")).distinct()
    found = jumps.join(answered, ["tree", "message"], "left_anti").select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("distance"))
    rooted = jumps.where("up is null").select("tree", F.col("message").alias("root"))
    steps = jumps.where("up is not null")
    most = jumps.count()
    reach = 1
    while reach <= most and not steps.isEmpty():
        further = found.join(steps, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"), (F.col("distance") + reach).alias("distance"))
        found = stored(found.union(further))
        after = steps.select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        steps = stored(steps.join(after, ["tree", "up"]).select("tree", "message", F.col("next").alias("up")))
        reach *= 2
    whole = found.join(rooted, (found["tree"] == rooted["tree"]) & (found["message"] == rooted["root"]), "left_semi").select("tree", "leaf")
    return found.join(whole, ["tree", "leaf"], "left_semi").withColumn("tree", F.col("tree.id"))


def conversations(messages: DataFrame, best: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The ``best`` branches of every tree, each formatted as one conversation.

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and ``score``. Branches
    are ranked by their mean score, then by the leaf's number. NULL roles and texts are empty.
    Returns ``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss``, the spans (start and length in
    code points) of the learned role's texts inside ``formatted``.
    """
    empty = F.lit("")
    said = keyed(messages).select("tree", "message", "score", (F.col("role") == learned_role).alias("learned"),
                                  F.concat(F.lit(OPEN), escaped_role(F.coalesce("role", empty)), F.lit("\n")).alias("head"),
                                  escaped(F.coalesce("text", empty)).alias("body"))
    way = keyed(paths(messages))
    scores = (way.join(said.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf")
              .agg(F.coalesce(F.avg("score"), F.lit(0.0)).alias("mean")))
    ranked = scores.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf"))).where(F.col("rank") <= best)
    turns = way.join(ranked.select("tree", "leaf", "rank"), ["tree", "leaf"]).join(said, ["tree", "message"])
    size = F.length("head") + F.length("body") + len(CLOSE)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    turn = F.struct(-F.col("distance"), F.concat("head", "body", F.lit(CLOSE)).alias("text"),
                    F.when(F.col("learned"), F.struct(F.col("at").alias("start"), F.length("body").alias("length"))).alias("span"))
    return (placed.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select(F.col("tree.id").alias("tree"), "leaf", "rank", F.array_join("turns.text", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss")))


def turns_of(formatted: Column | str) -> Column:
    """Reads the ``(role, text)`` turns back from a formatted conversation."""
    parts = F.filter(F.split(formatted, CLOSE, -1), lambda part: part != "")
    role = lambda part: F.regexp_extract(part, r"(?s)^<s>((?:[^\\\n]|\\.)*+)\n", 1)
    return F.transform(parts, lambda part: F.struct(
        unescaped(role(part)).alias("role"), unescaped(F.substring(part, F.length(role(part)) + len(OPEN) + 2, F.length(part))).alias("text")))


def loss_text(formatted: Column | str, loss: Column | str) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain conversations and reads them back: sizes and digests of turns and loss text."""
    found = conversations(threads(turns)).select("tree", "formatted", turns_of(F.col("formatted")).alias("turns"),
                                                 loss_text(F.col("formatted"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(F.col("tree").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))
