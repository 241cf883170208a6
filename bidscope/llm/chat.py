"""Conversations from reply trees, as text with a mask of what to learn.

Messages point to the message they answer. The paths from each root to each
leaf are found by joining the reply links with themselves, doubling the known
distance each time. The paths of a tree are ranked by their messages' scores,
and each chosen path becomes one conversation.

Template, per message: `<|im_start|>` role, line feed, text, `<|im_end|>`, line
feed. Control strings inside a text get a backslash after their `<`, so that
only the template's own marks end a message; `unescaped` takes it away. Roles
are URL-encoded, which leaves plain names as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """`text` without control strings: `<|` becomes `<\\|`, and `<\\|` one backslash longer."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Undoes `escaped`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def branches(messages: DataFrame) -> DataFrame:
    """The path from the root to every leaf: columns tree, leaf, id and `up`, the steps up from the leaf.

    `messages` has columns tree, id (unique in its tree) and parent (null for a
    root). After k joins all ancestors nearer than 2 ** k steps are known, so
    the joins needed follow from the largest tree. A message whose parent is
    missing counts as a root. Messages in a circle, or below one, have no root
    and are left out.
    """
    links = messages.select("tree", "id", "parent")
    known = links.select("tree", F.col("id").alias("parent"), F.lit(True).alias("there"))
    links = links.join(known, ["tree", "parent"], "left").select("tree", "id", F.when(F.col("there"), F.col("parent")).alias("parent"))
    links = stored(links, "reply-links")
    most = links.groupBy("tree").count().agg(F.max("count")).first()[0] or 1

    answered = links.where("parent IS NOT NULL").select("tree", F.col("parent").alias("id")).distinct()
    paths = links.join(answered, ["tree", "id"], "left_anti").select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"))
    hops = links.where("parent IS NOT NULL").select("tree", "id", F.col("parent").alias("above"))
    for k in range(math.ceil(math.log2(most)) if most > 1 else 0):
        higher = paths.join(hops, ["tree", "id"]).select("tree", "leaf", F.col("above").alias("id"), (F.col("up") + 2**k).alias("up"))
        paths = stored(paths.unionByName(higher), "reply-paths")
        next_hops = hops.withColumnsRenamed({"id": "low", "above": "id"}).join(hops, ["tree", "id"]).select("tree", F.col("low").alias("id"), "above")
        hops = stored(next_hops, "reply-hops")
    roots = links.where("parent IS NULL").select("tree", "id")
    rooted = paths.join(roots, ["tree", "id"], "left_semi").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """The `best` paths of every reply tree, each formatted as one conversation.

    `messages` has columns tree, id, parent, role, text and score. Paths of a
    tree are ranked by their mean score, then by their leaf's id; a null score
    counts as 0. The result has columns tree, rank (from 1), leaf, `formatted`
    and `loss_spans`: the places (start, end exclusive, in characters) of the
    assistants' texts in `formatted`.

    Null roles and texts count as empty, and trees with a null name are left
    out. Repeated rows must have ids of their own. A path must fit in one row.
    """
    given = messages.where("tree IS NOT NULL").select(
        "tree", "id", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score")
    )
    paths = branches(given)
    scores = paths.join(given.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    piece = given.select("tree", "id", head.alias("head"), escaped(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learn"))
    rows = paths.join(chosen.select("tree", "leaf", "rank"), ["tree", "leaf"]).join(piece, ["tree", "id"])
    tail = F.lit(END + "\n")
    size = F.length("head") + F.length("body") + F.length(tail)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    rows = rows.withColumn("start", start)
    turn = F.struct((-F.col("up")).alias("at"), F.concat("head", "body", tail).alias("piece"), "learn", "start", (F.col("start") + F.length("body")).alias("end"))
    whole = rows.groupBy("tree", "rank", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "tree",
        "rank",
        "leaf",
        F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"),
    )


def turns_of(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(F.substring(p, len(START) + 1, F.length(p)), "\n", 1)
    text = lambda p: F.substring(p, F.length(role(p)) + len(START) + 2, F.length(p))
    return F.transform(pieces, lambda p: F.struct(F.url_decode(role(p)).alias("role"), unescaped(text(p)).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
