"""Conversations as a prefix trie, with totals over every subtree.

A node stands for one distinct sequence of first turns (role and text); its members are the
conversations that start with it.  The root is the empty sequence, of which every
conversation is a member, one without turns too.

The parent edges form a forest that is cut where the number of members passes a power of
``CUT``: a piece then has at most ``CUT`` nodes of each depth, so one task can hold it,
however many conversations share a first turn.  Within a piece totals are rolled up by
centroid decomposition: the centroid of a component splits it into parts of at most half
its size, the total below the centroid is added on the way from it to the component's top,
and each part is split again.  A long chain of turns thus costs as little as a bushy tree.
What a piece holds in total is added to the node that it hangs on, and pieces with few
members are settled before those with many.

Null roles and texts are empty strings, null turn numbers come first, and rows without a
``conv_id`` form one conversation, whose id is listed nowhere.  Repeated rows are repeated
turns.  No conversations give no nodes.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.grouping import whole_groups
from adpulse.llm.tables import stored
from adpulse.operators.lookup import lookup_side

CUT = 256
ROOT = sha256(b"").digest()
_STEP = "conv_id long, depth long, node binary, parent binary, chars long, last boolean"
_TOTALS = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_tokens long, top boolean")


def collect_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, from one row for each turn."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node on the way of each conversation.  A node's key is a digest of all
    turns up to it, every role and text preceded by its length."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("chars", pa.int64()), ("last", pa.bool_())])
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, rows = batch.slice(at, 500), []
            for conv_id, turns in zip(part.column("conv_id").to_pylist(), part.column("turns").to_pylist()):
                state, parent = sha256(), ROOT
                rows.append((conv_id, 0, ROOT, None, 0, not turns))
                for depth, turn in enumerate(turns, 1):
                    for value in (turn["role"].encode(), turn["text"].encode()):
                        state.update(b"%d:" % len(value))
                        state.update(value)
                    node = state.digest()
                    rows.append((conv_id, depth, node, parent, len(turn["text"]), depth == len(turns)))
                    parent = node
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
                zip(*rows), schema)], schema=schema)


def subtree_sums(parents: list[int], values: list[list[int]]) -> list[list[int]]:
    """For each node of a forest, ``values`` summed over its subtree, by centroid decomposition.

    ``parents`` holds each node's parent, or -1; parents come before their children."""
    sums = [[0] * len(parents) for _ in values]
    below = [0] * len(parents)
    place = [0] * len(parents)  # the component that a node is in
    components: list[list[int]] = []
    for node, parent in enumerate(parents):
        place[node] = len(components) if parent < 0 else place[parent]
        if parent < 0:
            components.append([])
        components[place[node]].append(node)
    made = len(components)
    while components:
        nodes = components.pop()
        here = place[nodes[0]]
        for node in nodes:
            below[node] = 1
        for node in reversed(nodes):
            if 2 * below[node] >= len(nodes):
                centroid = node
                break
            below[parents[node]] += below[node]
        # Parts: what is above the centroid stays, each child of the centroid starts a new one.
        parts: dict[int, list[int]] = {}
        totals = [value[centroid] for value in values]
        for node in nodes:
            if node == centroid:
                place[node] = -1
                continue
            parent = parents[node]
            if parent == centroid:
                place[node] = made
                made += 1
            elif node != nodes[0]:
                place[node] = place[parent]
            parts.setdefault(place[node], []).append(node)
            if place[node] != here:
                for k, value in enumerate(values):
                    totals[k] += value[node]
        node = centroid
        while True:
            for total, out in zip(totals, sums):
                out[node] += total
            if node == nodes[0]:
                break
            node = parents[node]
        components.extend(parts.values())
    return sums


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in whole_groups(batches):
        columns = {name: piece[name].to_pylist() for name in piece.column_names}
        at = {node: k for k, node in enumerate(columns["node"])}
        parents = [at.get(parent, -1) for parent in columns["parent"]]
        children = columns["hung_tops"]
        for parent in parents:
            if parent >= 0:
                children[parent] += 1
        leaves = [hung + (not n) for hung, n in zip(columns["hung_leaves"], children)]
        saved = [hung + (n - 1) * chars for hung, n, chars in zip(columns["hung_saved"], columns["n_convs"], columns["chars"])]
        leaves, saved = subtree_sums(parents, [leaves, saved])
        conv_ids = columns["conv_id"]
        parent_ids = [conv_ids[p] if p >= 0 else known for p, known in zip(parents, columns["parent_conv_id"])]
        long = pa.int64()
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns["node"], pa.binary()), pa.array(columns["parent"], pa.binary()), pa.array(conv_ids, long),
             pa.array(columns["depth"], long), pa.array(parent_ids, long), pa.array(columns["n_convs"], long),
             pa.array(children, long), pa.array(leaves, long), pa.array(saved, long), pa.array([p < 0 for p in parents])],
            ["node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "top"])


def _pieces(steps: DataFrame) -> DataFrame:
    """The nodes with their members counted, their ``rank`` and a key of their piece, ``task``.

    ``rank`` is how many powers of ``CUT`` the count of members reaches.  It never rises on the
    way down, so a piece starts where a conversation first meets its rank."""
    rank = F.floor(F.log(F.col("n") + 0.5) / F.log(F.lit(float(CUT)))).cast("int")
    busy = stored(steps.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first_id"))
                  .where(F.col("n") >= CUT).select("node", rank.alias("rank"), "first_id"), "trie_busy_nodes")
    ranked = steps.join(lookup_side(busy), "node", "left").withColumn("rank", F.coalesce("rank", F.lit(0)))
    way = Window.partitionBy("conv_id").orderBy("depth")
    piece = Window.partitionBy("conv_id", "rank").orderBy("depth")
    placed = ranked.withColumns({"parent_conv_id": F.lag("first_id").over(way), "task": F.xxhash64(F.first("node").over(piece))})
    return placed.groupBy("node", "parent", "depth", "chars", "rank", "task", "parent_conv_id").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))


def _end_digests(steps: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in order, joined by commas.

    Ids are joined in blocks first; the blocks of a node then pass through one hash state."""
    block = F.shiftright("conv_id", 10).alias("block")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = steps.where(F.col("last") & F.col("conv_id").isNotNull()).groupBy("node", block).agg(
        F.array_join(ids, ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for next_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if next_node != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = next_node, sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(
        digests, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, turns: roles and texts in order).

    ``conv_id`` is the smallest member, ``parent_conv_id`` the parent's (null for the root),
    ``n_leaves`` counts the childless nodes of the subtree, and ``saved_tokens`` sums over it
    what storing shared turns once saves: each node's text for every member but one, in
    characters.  ``ends_sha256`` tells which conversations end at the node."""
    steps = stored(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(_steps, _STEP),
                   "trie_steps")
    nodes = stored(_pieces(steps), "trie_nodes")
    settled, hung = [], None
    for rank in range((nodes.agg(F.max("rank")).first()[0] or 0) + 1):
        piece_rows = nodes.where(F.col("rank") == rank)
        if hung is None:
            piece_rows = piece_rows.select("*", *[F.lit(0).cast("long").alias(c) for c in ("hung_tops", "hung_leaves", "hung_saved")])
        else:
            piece_rows = piece_rows.join(hung, "node", "left").fillna(0, ["hung_tops", "hung_leaves", "hung_saved"])
        settled.append(stored(piece_rows.repartition("task").sortWithinPartitions("task", "depth").mapInArrow(
            _roll_up, _TOTALS), "trie_totals"))
        tops = None
        for part in settled:
            tops = part.where("top") if tops is None else tops.unionByName(part.where("top"))
        hung = tops.groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("hung_tops"), F.sum("n_leaves").alias("hung_leaves"),
            F.sum("saved_tokens").alias("hung_saved"))
    totals = settled[0]
    for part in settled[1:]:
        totals = totals.unionByName(part)
    none = F.lit(sha256(b"").hexdigest())
    return totals.join(_end_digests(steps), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
