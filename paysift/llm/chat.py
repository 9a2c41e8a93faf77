"""Conversations as training texts, from trees of replies.

Messages point at the message they answer, so a tree holds one conversation per leaf.
Self-joins find each message's path by doubling: every round joins what is known about
the ancestors up to 2**k steps away with itself, so a path of a thousand messages takes
ten rounds. Leaves rank by the summed score of their path, and the best ones of each
tree are formatted.

The template marks each message as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside roles and texts get a backslash after their first character, and
backslashes are doubled, so the text can be read back exactly.

Edge cases: a null text or role counts as an empty one, a null score as 0. A message
whose parent is missing starts a tree of its own. Messages that answer each other in a
circle have no root and are left out. Repeated rows of one message count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.tables import write_once

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
BRANCHES = 1
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|/?SYS>|<SYS>)"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def choose_paths(messages: DataFrame, branches: int = BRANCHES) -> DataFrame:
    """Messages on the best paths: ``tree``, ``leaf``, ``node`` and ``back`` (steps to the leaf).

    ``messages`` has ``tree``, ``node``, ``parent`` (null at a root) and ``score``.
    """
    nodes = messages.groupBy("tree", "node").agg(F.min("parent").alias("parent"), F.max(F.coalesce("score", F.lit(0.0))).alias("score"))
    nodes = write_once(nodes, "messages")
    known = nodes.select("tree", F.col("node").alias("up"), F.lit(True).alias("known"))
    up = nodes.withColumnRenamed("parent", "up").join(known, ["tree", "up"], "left")
    up = up.select("tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), F.col("score").alias("total"))
    rounds = [write_once(up, "ancestors")]
    most = max(1, nodes.count()).bit_length()
    while len(rounds) <= most and not rounds[-1].where("up IS NOT NULL").isEmpty():
        known, last = rounds[-1], rounds[-1]
        known = known.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        open_nodes = last.where("up IS NOT NULL").join(known, ["tree", "up"]).select("tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"))
        rounds.append(write_once(open_nodes.unionByName(last.where("up IS NULL")), "ancestors"))

    answered = nodes.select("tree", F.col("parent").alias("node")).distinct()
    leaves = rounds[-1].where("up IS NULL").join(answered, ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    paths = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
    paths = paths.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("back"))
    for k in range(len(rounds) - 2, -1, -1):  # every distance is one sum of powers of two
        steps = rounds[k].where("up IS NOT NULL").select("tree", "node", "up")
        further = paths.join(steps, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("back") + 2**k).alias("back"))
        paths = write_once(paths.unionByName(further), "paths")
    return paths


def format_conversations(messages: DataFrame, branches: int = BRANCHES) -> DataFrame:
    """One text per chosen path: ``tree``, ``leaf``, ``text`` and ``loss_spans``.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``. The
    spans (``start`` from 0, ``length``, in characters) cover what the assistant says.
    """
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    said = messages.select("tree", "node", F.struct(*said).alias("said")).groupBy("tree", "node").agg(F.min("said").alias("said"))
    turns = choose_paths(messages, branches).join(said, ["tree", "node"])
    head = F.concat(F.lit(START), escape(F.col("said.role")), F.lit(BETWEEN))
    turns = turns.select("tree", "leaf", "back", "said.role", head.alias("head"), escape(F.col("said.text")).alias("body"))
    turns = turns.select("tree", "leaf", F.struct((-F.col("back")).alias("turn"), "role", "head", "body").alias("turn"))
    grouped = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    sizes = F.transform("turns", lambda t: F.length(t.head) + F.length(t.body) + len(END))
    ends = F.aggregate(
        sizes,
        F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")),
        lambda done, n: F.struct((done.end + n).alias("end"), F.array_append(done.starts, done.end).alias("starts")),
    )
    grouped = grouped.withColumn("starts", ends.starts)
    spans = F.zip_with("turns", "starts", lambda t, s: F.struct((s + F.length(t.head)).alias("start"), F.length(t.body).alias("length"), t.role.alias("role")))
    spans = F.transform(F.filter(spans, lambda s: s.role == TRAINED_ROLE), lambda s: F.struct(s.start.alias("start"), s.length.alias("length")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(END))), "")
    return grouped.select("tree", "leaf", text.alias("text"), spans.alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The (``role``, ``text``) pairs of a formatted conversation."""
    parts = F.filter(F.split(text, r"<\|im_end\|>"), lambda x: x != "")
    pairs = F.transform(parts, lambda x: F.split(F.substr(x, F.lit(len(START) + 1)), r"<\|im_sep\|>"))
    return F.transform(pairs, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given turn by turn, and describe what the output holds.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; each turn answers the one
    before it. Turns with the same number follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    messages = turns.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text", F.lit(0.0).alias("score"))
    messages = messages.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))
    made = write_once(format_conversations(write_once(messages, "replies")), "conversations")
    trained = F.transform("loss_spans", lambda s: unescape(F.substr("text", s.start + 1, s.length)))
    made = made.select("tree", read_turns(F.col("text")).alias("turns"), F.array_join(trained, "").alias("trained"), F.length("text").alias("size"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return made.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"),
    )
