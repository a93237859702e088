"""Merkle manifest of a document table, and checks of single records against it.

A record's digest is a leaf.  The leaves of each language, in ascending order of
``doc_id``, are hashed in runs of ``FAN`` until one digest is left, the language's
``subroot``; the subroots in order of their language give the ``root`` in the same way.

Every parent keeps a copy of its hash state as it was before each child.  To check a
record as found today, the state at its place is resumed with the new digest and the
digests to its right only; what lies to the left is already in the state.

Neighbouring nodes are handled in groups of ``FAN ** LEVELS``, so a task holds that many
nodes and one path to the root, however many documents a language has.  Null languages are
one language, first in order; null ids come first; repeated rows are leaves of their own.
An empty table has no root and no rows.  Columns other than the record's are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.grouping import whole_groups
from adpulse.llm.tables import stored

FAN = 8
LEVELS = 3
GROUP = FAN ** LEVELS
RECORD = ["doc_id", "source", "lang", "n_chars", "text"]
_NODE = "tree string, place long, size long, digest string"
_HEAD = "tree string, place long, subroot string, root string, above array<struct<left:string,right:string>>"


def record_digest(**changed: Column) -> Column:
    """Digest of a record's columns, some of them replaced.  Every value is preceded by its
    length in bytes, so that no two records are hashed as the same text."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[field(name) for name in RECORD]), 256)


class Subtree:
    """The parents above a group of neighbouring nodes, with their states before each child."""

    def __init__(self, digests: list[str], size: int):
        self.steps: list[list[tuple]] = []
        while len(self.steps) < LEVELS if size > GROUP else len(digests) > 1:
            step, parents = [], []
            for at in range(0, len(digests), FAN):
                run, state = digests[at:at + FAN], sha256()
                for slot, digest in enumerate(run):
                    step.append((state.copy(), "".join(run[:slot]), "".join(run[slot + 1:])))
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.steps.append(step)
            digests = parents
        self.top = digests[0]

    def path(self, place: int) -> list[tuple]:
        """State, left and right siblings of each step from the node at ``place`` upwards."""
        return [step[place // FAN ** k] for k, step in enumerate(self.steps)]


def _state_after(left: str):
    return sha256(left.encode())


def fold(digest: str, path: list[tuple]) -> str:
    """The top's digest if ``digest`` stood at the lower end of ``path``."""
    for state, _, right in path:
        resumed = state.copy()
        resumed.update((digest + right).encode())
        digest = resumed.hexdigest()
    return digest


def _group(place: Column) -> Column:
    return F.concat(place.cast("string"), F.lit(" "), F.col("tree")).alias("group")


def _in_groups(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("group").sortWithinPartitions("group", "place")


def _number(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree and the tree's ``size``.

    Rows are sorted by ranges and written; a table with a row for each range then says
    where it starts in its tree."""
    placed = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order, "digest")
                    .withColumn("at", F.monotonically_increasing_id()), "manifest_order")
    part = F.shiftright("at", 33).alias("part")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return (placed.withColumn("part", part).join(ranges, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their groups, the tops of those, ... up to one node a tree."""
    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "group"):
            tree, place, size = (group[name][0].as_py() for name in ("tree", "place", "size"))
            yield pa.RecordBatch.from_pydict({
                "tree": [tree], "place": [place // GROUP], "size": [-(-size // GROUP)],
                "digest": [Subtree(group["digest"].to_pylist(), size).top]})

    floors = [nodes]
    while True:
        grouped = floors[-1].select("tree", "place", "size", "digest", _group(F.floor(F.col("place") / GROUP)))
        floors.append(stored(_in_groups(grouped).mapInArrow(tops, _NODE), "manifest_tops"))
        if floors[-1].where("size > 1").isEmpty():
            return floors


def _descend(heads: DataFrame, floor: DataFrame, emit, schema: str) -> DataFrame:
    """``emit(subtree, nodes, head)`` for each group of ``floor`` with the head that stands above it."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "group"):
            head, nodes = group.slice(0, 1).to_pylist()[0], group.slice(1)
            subtree = Subtree(nodes["digest"].to_pylist(), nodes["size"][0].as_py())
            yield from emit(subtree, nodes, head).to_batches()

    first = heads.select(_group(F.col("place")), F.lit(-1).cast("long").alias("place"), "subroot", "root", "above")
    rows = floor.withColumn("group", _group(F.floor(F.col("place") / GROUP))).unionByName(first, allowMissingColumns=True)
    return _in_groups(rows).mapInArrow(settle, schema)


def _new_heads(subtree: Subtree, nodes: pa.Table, head: dict) -> pa.Table:
    above = [[{"left": left, "right": right} for _, left, right in subtree.path(at)] + head["above"]
             for at in range(nodes.num_rows)]
    n = nodes.num_rows
    return pa.table([nodes["tree"], nodes["place"], pa.array([head["subroot"]] * n, pa.string()),
                     pa.array([head["root"]] * n, pa.string()), pa.array(above, pa.list_(pa.struct(
                         [("left", pa.string()), ("right", pa.string())])))],
                    names=["tree", "place", "subroot", "root", "above"])


def _records(subtree: Subtree, nodes: pa.Table, head: dict) -> pa.Table:
    upper = [(_state_after(step["left"]), step["left"], step["right"]) for step in head["above"]]
    upper_siblings = "".join(left + right for _, left, right in upper).encode()
    proofs, folded = [], []
    for at, found in enumerate(nodes["found"].to_pylist()):
        path = subtree.path(at)
        proof = sha256("".join(left + right for _, left, right in path).encode())
        proof.update(upper_siblings)
        proofs.append(proof.hexdigest())
        folded.append(fold(found, path + upper))
    n = nodes.num_rows
    return pa.table({"doc_id": nodes["doc_id"], "leaf": nodes["digest"], "subroot": [head["subroot"]] * n,
                     "root": [head["root"]] * n, "proof_sha256": proofs, "folded_root": folded,
                     "verified": [top == head["root"] for top in folded]})


def check_records(docs: DataFrame, found: Column) -> DataFrame:
    """One row per document: its ``leaf``, ``subroot`` and ``root``, a digest of its siblings on
    the way to the root, and the root that follows when the record's digest is ``found``.

    ``found`` is what ``record_digest`` gives for the record as it is now; ``verified`` says
    whether that still leads to the root."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"),
                                record_digest().alias("digest"), found.alias("found")), "manifest_leaves")
    floors = _climb(_number(leaves, "doc_id"))
    languages = floors[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("lang"))
    language_floors = _climb(stored(_number(languages, "lang"), "manifest_languages"))

    no_steps = F.array().cast("array<struct<left:string,right:string>>").alias("above")
    heads = language_floors[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), no_steps)
    for floor in reversed(language_floors[:-1]):
        heads = _descend(heads, floor, _new_heads, _HEAD)
    heads = heads.drop("tree", "subroot").join(language_floors[0].select("place", "lang", "digest"), "place").select(
        F.col("lang").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "above")
    for floor in reversed(floors[1:-1]):
        heads = _descend(heads, floor, _new_heads, _HEAD)
    return _descend(heads, floors[0], _records, "doc_id long, leaf string, subroot string, root string, "
                    "proof_sha256 string, folded_root string, verified boolean")
