"""Chat transcripts from reply trees.

Messages name the message they answer.  Self-joins with doubling reach list
every path from a leaf up to its root: after n joins all ancestors less than
2^n replies away are known, so a thread of a thousand replies takes ten.
Branches are ranked by the mean score of their messages, and each chosen
branch becomes one conversation in a marked-up template.

The template writes a turn as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break.  Control strings inside texts and roles are
escaped: ``<|`` becomes ``<\\|``, and an escaped one gets one backslash more; a
line break in a role becomes ``<|nl|>``.  So reading gives back exactly what was
written.

Defined results: a NULL text or role is empty; a message whose parent does not
exist starts a tree; messages with a NULL tree form one tree, those with a NULL
node are left out; branches with equal scores go by leaf; messages that answer
themselves or each other in a circle are left out, and a reply to one of them
starts a tree.  An empty table gives no conversations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Stands for a line break in a role.
BREAK = "<|nl|>"


def escape(text: Column) -> Column:
    """Make control strings in ``text`` harmless, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def replies_in_order(messages: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Reply trees for linear conversations: every row answers the row before it.

    Rows go by turn (NULL first); rows of one turn by role and text.
    """
    order = Window.partitionBy(tree).orderBy(turn, "role", "text")
    rows = messages.select(F.col(tree).alias("tree"), "role", "text", F.row_number().over(order).alias("node"))
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn(
        "score", F.lit(0.0)
    )


def replies(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The nodes without circles, and for 1, 2, 4, ... replies upwards the node that each reaches.

    No path of a tree is longer than its nodes are many.  Who still gets further
    has been going round, and stands on a circle then.
    """
    most = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    known = nodes.select("tree", F.col("node").alias("parent")).distinct()
    hops = nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")).checkpoint()
    found: list[DataFrame] = []
    while not hops.isEmpty():
        if 1 << len(found) >= most:
            circles = hops.select("tree", F.col("up").alias("node")).distinct()
            return replies(nodes.join(circles, ["tree", "node"], "left_anti").checkpoint())
        found.append(hops)
        upper = hops.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        hops = hops.join(upper, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")).checkpoint()
    return nodes, found


def branches(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: one row per (tree, leaf, node) with ``depth``,
    the number of replies between the node and the leaf.  Trees must not be NULL."""
    nodes, upwards = replies(messages.select("tree", "node", "parent").where("node is not null").checkpoint())
    parents = nodes.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = nodes.join(parents, ["tree", "node"], "left_anti")
    paths = [leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("depth")).checkpoint()]
    for level, hops in enumerate(upwards):
        further = reduce(DataFrame.unionAll, paths).join(hops, ["tree", "node"])
        depth = (F.col("depth") + (1 << level)).alias("depth")
        paths.append(further.select("tree", "leaf", F.col("up").alias("node"), depth).checkpoint())
    return reduce(DataFrame.unionAll, paths)


def format_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Format the best ``per_tree`` branches of every tree (None: all).

    ``messages`` has tree, node, parent, role, text and score.  Returns tree,
    leaf, rank, score, ``formatted`` and ``loss_mask``: the spans of the
    formatted text that hold assistant texts, as (start, length) in characters.
    """
    # Unlike NULLs, structs that hold NULL are equal and meet in joins.
    messages = messages.withColumn("tree", F.struct(F.col("tree").alias("id")))
    contents = messages.select(
        "tree",
        "node",
        "score",
        F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    paths = branches(messages)
    scores = (
        paths.join(contents.select("tree", "node", "score"), ["tree", "node"])
        .groupBy("tree", "leaf")
        .agg(F.avg("score").alias("score"))
    )
    best = Window.partitionBy("tree").orderBy(F.col("score").desc_nulls_last(), "leaf")
    chosen = scores.withColumn("rank", F.row_number().over(best))
    if per_tree is not None:
        chosen = chosen.where(F.col("rank") <= per_tree)
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    turns = (
        paths.join(chosen.drop("score"), ["tree", "leaf"])
        .join(contents.drop("score"), ["tree", "node"])
        .select(
            "tree", "leaf", "depth", (F.col("role") == "assistant").alias("learned"),
            head.alias("head"), "text", F.concat(head, "text", F.lit(END)).alias("turn"),
        )
    )
    downwards = Window.partitionBy("tree", "leaf").orderBy(F.col("depth").desc())
    span = F.struct(
        (F.sum(F.length("turn")).over(downwards) - F.length("turn") + F.length("head")).alias("start"),
        F.length("text").cast("bigint").alias("length"),
    )
    placed = turns.select("tree", "leaf", (-F.col("depth")).alias("place"), "turn", "learned", span.alias("span"))
    texts = placed.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("learned"), F.col("span")))).alias("loss_mask"),
    )
    return texts.join(chosen, ["tree", "leaf"]).select(
        F.col("tree.id").alias("tree"), "leaf", "rank", "score", F.array_join("turns.turn", "").alias("formatted"), "loss_mask"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text, unescaped) and ``loss_text`` read from the output."""
    parts = F.split("formatted", r"<\|im_end\|>\n")
    bodies = F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.substring(p, F.lit(len(START) + 1), F.length(p))
    )
    turns = F.transform(
        bodies,
        lambda b: F.struct(
            unescape(F.replace(F.substring_index(b, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substring(b, F.locate("\n", b) + 1, F.length(b))).alias("text"),
        ),
    )
    learned = F.transform(
        "loss_mask",
        lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))),
    )
    return formatted.withColumn("turns", turns).withColumn("loss_text", F.array_join(learned, ""))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, from the text as read back."""
    turn_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turn_text, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
