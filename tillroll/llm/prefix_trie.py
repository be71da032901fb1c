"""Prefix trie of conversations, built by bursting: shards hold containers of conversations below the trie's upper nodes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stage

#: Bytes of a turn in a path: the MD5 of role and text, then the text's code points.
TURN = 20
#: Rows from which a container bursts into one container per next turn.
CONTAINER_ROWS = 2_000
#: Ids written into one row; more copies of a conversation take several rows.
IDS_PER_ROW = 1 << 16
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, head binary, at_burst boolean"
)
COLUMNS = [c.split()[0] for c in NODES.split(", ")][:8]
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODES_PER_BATCH = 20_000


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path of every conversation: its turns as TURN bytes each, in order.

    Equal paths mean equal turns. ``turns`` has conv_id, turn, role and text;
    null roles and texts are empty. A null turn comes first; turns of one number
    are ordered by their bytes. ``conversations`` may list further ids, which
    have no turns. Rows without conv_id are left out. Texts are digested before
    any row moves.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    code = F.concat(F.md5(F.concat_ws(":", F.char_length(role), role, text)), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    by_turn = turns.select("conv_id", F.struct("turn", code.alias("code")).alias("turn"))
    if conversations is not None:
        by_turn = by_turn.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return by_turn.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["code"], "")).alias("path"))


def _upto(path, depth):
    return F.substr(path, F.lit(1), (depth * TURN).cast("int"))


def burst(paths: DataFrame, limit: int) -> DataFrame:
    """``paths`` dealt into containers of at most ``limit`` rows, by bursting larger ones into one per next turn.

    Adds ``depth``, that of the trie node that heads the row's container, and
    ``at_burst``, true for conversations that end at a burst node. Each round
    only reads the containers that are too large.
    """
    held = []
    rows = paths.withColumn("depth", F.lit(0).cast("long"))
    while True:
        large = rows.groupBy(_upto("path", F.col("depth")).alias("head"), "depth").agg(F.count("*").alias("n"), F.max(F.octet_length("path")).alias("longest"))
        large = stage(large.where((F.col("n") > limit) & (F.col("longest") > F.col("depth") * TURN)).select("head", "depth"), "burst_nodes")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*held, rows.withColumn("at_burst", F.lit(False))])
        known = large.select("head", F.lit(True).alias("large"))
        marked = stage(rows.withColumn("head", _upto("path", F.col("depth"))).join(known, "head", "left").drop("head"), "containers")
        goes_on = F.col("large").isNotNull() & (F.octet_length("path") > F.col("depth") * TURN)
        held.append(marked.where(~goes_on).withColumn("at_burst", F.col("large").isNotNull()).drop("large"))
        rows = marked.where(goes_on).drop("large").withColumn("depth", F.col("depth") + 1)


class _Node:
    """A node whose conversations are still being read."""

    __slots__ = ("depth", "first", "n", "n_children", "leaves", "saved", "ends", "children")

    def __init__(self, depth: int) -> None:
        self.depth, self.first, self.n, self.n_children, self.leaves, self.saved, self.ends, self.children = depth, None, 0, 0, 0, 0, None, []

    def add(self, first: int, n: int) -> None:
        self.first, self.n = first if self.first is None else min(self.first, first), self.n + n


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the containers in rows sorted by path: path, depth, at_burst, first_id, n, ids.

    Only the nodes of the current path are open. A node is written with its
    parent, when the parent's smallest id is known; until then it waits there,
    which a container's size bounds. The node that heads a container has no
    parent here and is written with its path as ``head``.
    """
    schema = pa.schema([
        *((c, pa.string() if c == "ends_sha256" else pa.int64()) for c in COLUMNS), ("head", pa.binary()), ("at_burst", pa.bool_()),
    ])
    done: list[tuple] = []
    open_: list[_Node] = []
    path, head = b"", None

    def close(until: int) -> None:
        """Close the open nodes deeper than ``until``."""
        while open_ and open_[-1].depth > until:
            node = open_.pop()
            size = int.from_bytes(path[node.depth * TURN - 4 : node.depth * TURN], "big") if node.depth else 0
            node.saved += (node.n - 1) * size
            done.extend((*child[:2], node.first, *child[2:], None, False) for child in node.children)
            own = (node.first, node.depth, node.n, node.n_children, node.leaves or 1, node.saved, node.ends.hexdigest() if node.ends else NO_ENDS)
            if not open_:
                done.append((*own[:2], None, *own[2:], head[0], head[1]))
                continue
            parent = open_[-1]
            parent.add(node.first, node.n)
            parent.n_children, parent.leaves, parent.saved = parent.n_children + 1, parent.leaves + (node.leaves or 1), parent.saved + node.saved
            parent.children.append(own)

    def written() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * len(schema)
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        done.clear()
        return batch

    for batch in batches:
        for new, top, at_burst, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "depth", "at_burst", "first_id", "n", "ids")), strict=True):
            if head != (new[: top * TURN], at_burst):
                close(-1)
                shared, head = top - 1, (new[: top * TURN], at_burst)
            else:
                shared, most = top, min(len(new), len(path)) // TURN
                while shared < most and new[shared * TURN : (shared + 1) * TURN] == path[shared * TURN : (shared + 1) * TURN]:
                    shared += 1
                close(shared)
            path = new
            open_.extend(_Node(depth) for depth in range(shared + 1, len(new) // TURN + 1))
            end = open_[-1]
            end.add(first, n)
            if end.ends is None:
                end.ends = hashlib.sha256()
            else:
                end.ends.update(b",")
            end.ends.update(ids.encode())
        if len(done) >= NODES_PER_BATCH:
            yield written()
    close(-1)
    yield written()


def _burst_nodes(tops: DataFrame) -> DataFrame:
    """The nodes above the containers, summed up from the nodes that head these.

    ``tops`` are those nodes, and conversations that end at a burst node.
    """
    levels = F.sequence(F.lit(0).cast("long"), F.when(F.col("at_burst"), F.col("depth")).otherwise(F.col("depth") - 1))
    below = tops.where("depth > 0 or at_burst").withColumn("level", F.explode(levels))
    child = ~F.col("at_burst") & (F.col("depth") == F.col("level") + 1)
    own_end = F.when(F.col("at_burst") & (F.col("depth") == F.col("level")), F.col("ends_sha256"))
    inner = ~F.col("at_burst")
    nodes = stage(
        below.groupBy(_upto("head", F.col("level")).alias("head"), F.col("level").alias("depth")).agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_if(child).alias("containers"),
            F.sum(F.when(inner, F.col("n_leaves")).otherwise(0)).alias("n_leaves"), F.sum(F.when(inner, F.col("saved_tokens")).otherwise(0)).alias("saved_below"),
            F.coalesce(F.max(own_end), F.lit(NO_ENDS)).alias("ends_sha256"),
        ),
        "upper_nodes",
    )
    size = F.when(F.col("depth") > 0, F.conv(F.hex(F.substr("head", F.octet_length("head") - 3)), 16, 10).cast("long")).otherwise(0)
    own = nodes.select("head", "depth", ((F.col("n_convs") - 1) * size).alias("saved"))
    up = own.withColumn("level", F.explode(F.sequence(F.lit(0).cast("long"), "depth")))
    sums = up.groupBy(_upto("head", F.col("level")).alias("head")).agg(
        F.sum("saved").alias("saved_above"), F.count_if(F.col("depth") == F.col("level") + 1).alias("burst_children")
    )
    return nodes.join(sums, "head").select(
        "head", "conv_id", "depth", "n_convs", (F.col("containers") + F.col("burst_children")).alias("n_children"), "n_leaves",
        (F.col("saved_below") + F.col("saved_above")).alias("saved_tokens"), "ends_sha256",
    )


def prefix_trie(paths: DataFrame, limit: int = CONTAINER_ROWS) -> DataFrame:
    """One row per node of the trie of ``paths`` (conv_id, path), see COLUMNS.

    A node is a sequence of turns with which at least one conversation starts.
    ``conv_id`` is the smallest of its ``n_convs`` conversations and, with
    ``depth``, names the node. ``saved_tokens`` is what its subtree saves if each
    turn is kept once: code points of a node's last text, for all conversations
    but one. ``ends_sha256`` digests the ids that end at the node, in ascending
    order. The root, without turns, holds all conversations; an empty table has
    no root. Repeated rows of one id count each.

    Copies of a conversation are folded first, then containers burst until none
    has more than ``limit`` different ones; what remains is sorted by path and
    read once.
    """
    block = F.floor(F.col("conv_id") / IDS_PER_ROW).alias("block")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    folded = stage(paths.groupBy("path", block).agg(F.min("conv_id").alias("first_id"), F.count("*").alias("n"), ids.alias("ids")), "conversations")
    shards = burst(folded, limit).repartition(_upto("path", F.col("depth")), "at_burst").sortWithinPartitions("path", "block")
    nodes = stage(shards.select("path", "depth", "at_burst", "first_id", "n", "ids").mapInArrow(sweep, NODES), "nodes")
    tops = nodes.where("head is not null")
    upper = stage(_burst_nodes(tops), "burst_tree")
    parents = upper.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    heads = tops.where(~F.col("at_burst")).select(*upper.columns).unionByName(upper)
    above = F.when(F.col("depth") > 0, _upto("head", F.col("depth") - 1))
    linked = heads.withColumn("parent", above).join(parents, "parent", "left")
    return nodes.where("head is null").select(*COLUMNS).unionByName(linked.select(*COLUMNS))
