"""Conversations out of reply trees, as text with a loss mask.

Every row answers another row or starts a tree.  Self-joins sum the scores on
the way from each row to its root: each round doubles how far up a row has
looked, so a thread of a thousand turns takes ten rounds, and rows that have
met their root leave the loop.  The rows that nothing answers end the branches
of a tree.  Branches are ranked by their sums, and the same joins, run from the
chosen ends, list the rows of each.  Each chosen branch becomes one
conversation.

Turns are marked by control strings.  Where a text holds a control string of
this or another common template, a backslash breaks it; backslashes themselves
are doubled, so texts can be read back unchanged.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .workspace import Workspace

#: Strings that common chat templates give a meaning.
CONTROL_STRINGS = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
LEARNED_ROLE = "assistant"
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for control in CONTROL_STRINGS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _branches(replies: DataFrame, keep: int, work: Workspace) -> DataFrame:
    """(tree, leaf, node, up) of the ``keep`` best branches of each tree, ``up``
    being how many replies below a node its leaf is."""
    nodes = replies.select("tree", "node", "parent", "score")
    named = nodes.select("tree", F.col("node").alias("parent")).distinct()
    rooted = nodes.join(named.withColumn("known", F.lit(True)), ["tree", "parent"], "left")
    sums = work.keep(rooted.select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("top"),
                                   F.col("score").alias("total")))
    largest = replies.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    done, open_ = sums.where("top is null"), sums.where("top is not null")
    jumps = []
    # In round k, ``top`` is 2**k replies up; where a tree has fewer rows, that is a circle
    while 2 ** len(jumps) < largest and not open_.isEmpty():
        jumps.append(open_.select("tree", "node", "top"))
        upper = done.union(open_).select("tree", F.col("node").alias("top"), F.col("top").alias("next"),
                                         F.col("total").alias("earlier"))
        sums = work.keep(open_.join(upper, ["tree", "top"]).select(
            "tree", "node", F.col("next").alias("top"), (F.col("total") + F.col("earlier")).alias("total")))
        done, open_ = done.union(sums.where("top is null")), sums.where("top is not null")

    leaves = done.join(nodes.select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    chosen = work.keep(leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep).select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")))
    # Every distance is one sum of powers of two, so each row above a leaf is reached once
    for k in reversed(range(len(jumps))):
        chosen = chosen.union(work.keep(chosen.join(jumps[k], ["tree", "node"]).select(
            "tree", "leaf", F.col("top").alias("node"), (F.col("up") + 2 ** k).alias("up"))))
    return chosen


def _write(batches):
    """Rows (tree, leaf, turns) to (tree, leaf, formatted, loss)."""
    for batch in batches:
        formatted, loss = [], []
        for turns in batch.column("turns").to_pylist():
            parts, spans, length = [], [], 0
            for turn in turns:
                head, text = f"<|{escape(turn['role'])}|>\n", escape(turn["text"])
                if turn["role"] == LEARNED_ROLE:
                    spans.append({"start": length + len(head), "end": length + len(head) + len(text)})
                parts += [head, text, "<|end|>\n"]
                length += sum(map(len, parts[-3:]))
            formatted.append("".join(parts))
            loss.append(spans)
        yield pa.record_batch({
            "tree": batch.column("tree"), "leaf": batch.column("leaf"), "formatted": pa.array(formatted, pa.string()),
            "loss": pa.array(loss, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})


def format_conversations(replies: DataFrame, tree_col: str = "tree", node_col: str = "node",
                         parent_col: str = "parent", role_col: str = "role", text_col: str = "text",
                         score_col: str | None = None, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each reply tree as formatted conversations.

    Returns ``tree``, ``leaf`` (the branch's last node), ``formatted`` and
    ``loss`` (ranges of characters of ``formatted`` that hold the assistant's
    texts).  Nodes are unique in their tree.  Ties in score go to the smaller
    leaf.  A null or unknown parent makes a node a root.  Null roles and texts
    are empty, null scores are 0, and rows without a node or in a circle of
    replies are in no conversation.  Rows with a null tree are one tree.
    """
    work = Workspace(replies.sparkSession, "chat-format")
    score = F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)) if score_col else F.lit(0.0)
    kept = work.keep(replies.select(
        # Unlike a null, a struct that holds one equals itself
        F.struct(F.col(tree_col).alias("id")).alias("tree"), F.col(node_col).alias("node"), F.col(parent_col).alias("parent"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
        score.alias("score")).where("node is not null"))
    placed = _branches(kept, branches, work).select("tree", "leaf", "node", (-F.col("up")).alias("at"))
    turns = (placed.join(kept.select("tree", "node", "role", "text"), ["tree", "node"]).groupBy("tree", "leaf")
             .agg(F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("turns")))
    types = {f.name: f.dataType.simpleString() for f in turns.schema}
    written = turns.mapInArrow(_write, f"tree {types['tree']}, leaf {types['leaf']}, formatted string, "
                                       "loss array<struct<start:bigint,end:bigint>>")
    return written.select(F.col("tree.id").alias("tree"), "leaf", "formatted", "loss")
