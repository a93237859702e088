"""Passages that repeat across a corpus: the steps shared by the substring operators.

A text is a sequence of units (words or bytes).  A *window* is a fixed number of
units; a window repeats if the same units also start earlier, in a document with a
smaller id or before it in the same document.  Sending every window through a
shuffle would multiply the corpus, so windows travel in runs:

* Each window is named after its *anchor*, the short gram with the lowest hash in
  it.  Equal windows have equal anchors, and neighbouring windows mostly share one;
  those form a run.  An anchor that occurs once settles its whole run.
* Runs that are equal as a whole are settled at once: all but the first repeat.
* Only runs that share an anchor and differ stay *open*.  The operators compare
  their windows, each by its own method.

Tasks exchange packed arrays, a few rows for each slice of text, not a row for each
run.  Documents meet the notes about them in tasks chosen by a hash of their id.

Null texts are empty, null ids come first.  Rows that share an id are taken for the
same document, so repeated rows give equal results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm import hashing
from adpulse.llm.grouping import whole_groups

NO_ID = np.iinfo(np.int64).min
PLACE_BITS = np.uint64(28)  # of a unit in its slice; the other bits order the grams
RUN = [np.uint64, np.uint64, np.int64, np.int32, np.int32]  # anchor, content, document, start, windows
NOTE = [np.int64, np.int32, np.int32, np.uint64]  # document, start, windows, name of the anchor if open, else 0
CROWD = 1 << 16  # open windows of one anchor that one task may compare
GROUP_BYTES = 8 << 20  # of text for each key that packed rows are dealt to
HELD = 1 << 20  # runs or windows that a task gathers before it passes them on
PACKED = "task long, kind int, doc_id long, n long, data binary, body binary"
NAMES = ["task", "kind", "doc_id", "n", "data", "body"]

Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
Part = tuple[pa.Array, np.ndarray, list[np.ndarray]]  # texts of a slice, their ids, the notes about them


def compress(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=1).compress(data, asbytes=True)


def decompress(data: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(data, size, asbytes=True)


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        base = hashing.powers(hashing._BASE, len(values))[:len(values)]
        self.sums = np.append(np.uint64(0), np.cumsum(values * base))
        self.back = hashing.powers(hashing._INVERSE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hashing.mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def all(self, size: int) -> np.ndarray:
        return hashing.mix((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size])


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def find_runs(values: np.ndarray, starts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window (within all values), number of
    windows, hash of the anchor, and hash of the whole content."""
    none = np.empty(0, np.int64)
    if len(values) < window:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    rolling = Rolling(values)
    grams = rolling.all(gram)
    place = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    lowest = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    width, span = window - gram + 1, 1
    while 2 * span <= width:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    if width > span:
        lowest = np.minimum(lowest[:span - width], lowest[width - span:])
    anchors = (lowest & place).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    first = np.flatnonzero(text[:len(anchors)] == text[window - 1:])
    if not len(first):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchors = anchors[first]
    new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (first[1:] != first[:-1] + 1)))
    lengths = np.diff(np.append(new, len(first)))
    first, anchors = first[new], anchors[new]
    content = rolling.of(first, first + lengths + window - 1) + (anchors - first).astype(np.uint64)
    return text[first], first, lengths, grams[anchors], content


def pack(task: np.ndarray, columns: list[np.ndarray], kind: int = 0,
         bodies: Callable[[np.ndarray], bytes] | None = None) -> pa.RecordBatch:
    """Columns dealt out by ``task``, one packed row for each."""
    order = np.argsort(task.astype(np.uint32), kind="stable")
    task = task[order]
    edges = np.flatnonzero(np.append(True, task[1:] != task[:-1])) if len(task) else np.empty(0, np.int64)
    rows = []
    for start, stop in zip(edges.tolist(), [*edges[1:].tolist(), len(task)]):
        part = order[start:stop]
        data = b"".join(column[part].tobytes() for column in columns)
        body = bodies(part) if bodies else b""
        rows.append((int(task[start]), kind, len(body), stop - start, compress(data),
                     compress(body) if body else b""))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], NAMES)


def unpack(rows: pa.Table, types: list) -> list[np.ndarray]:
    """The columns of some packed rows, joined."""
    parts: list[list[np.ndarray]] = [[np.empty(0, t)] for t in types]
    for n, data in zip(rows.column("n").to_pylist(), rows.column("data").to_pylist()):
        at, raw = 0, decompress(data, n * sum(np.dtype(t).itemsize for t in types))
        for part, t in zip(parts, types):
            part.append(np.frombuffer(raw, t, n, at))
            at += n * np.dtype(t).itemsize
    return [np.concatenate(part) for part in parts]


def unpack_bodies(rows: pa.Table) -> np.ndarray:
    """The bodies of some packed rows, joined."""
    return np.frombuffer(b"".join(decompress(body, size) for size, body in zip(
        rows.column("doc_id").to_pylist(), rows.column("body").to_pylist()) if size), np.uint8)


def packed(found: Iterator, pack: Callable[[list], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches as they come; arrays of what was found are packed together, many at a
    time, so that they travel in few rows however many tasks there are."""
    held, size = [], 0
    for part in found:
        if isinstance(part, pa.RecordBatch):
            yield part
            continue
        held.append(part)
        size += len(part[0])
        if size >= HELD:
            yield pack(held)
            held, size = [], 0
    if size:
        yield pack(held)


def joined(found: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The columns of several finds, one after another."""
    return [np.concatenate(column) for column in zip(*found)]


def tasks(docs: DataFrame) -> int:
    """Number of keys that packed rows are dealt to: two for each shuffle partition, and more for
    a large corpus.  The rows of a key are held in memory together, so they must not grow with it."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("binary")))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / GROUP_BYTES))


def _task(values: np.ndarray, n: int) -> np.ndarray:
    return (hashing.mix(values.astype(np.uint64)) % np.uint64(n)).astype(np.int64)


def together(packed: DataFrame) -> DataFrame:
    return packed.repartition("task").sortWithinPartitions("task", "kind")


def anchor_names(anchor: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """Names of anchors, never 0; the last bit tells whether an anchor is crowded."""
    return anchor & ~np.uint64(3) | np.where(crowded, np.uint64(1), np.uint64(2))


def is_crowded(names: np.ndarray) -> np.ndarray:
    return names & np.uint64(1) == 1


def notes_on_repeats(docs: DataFrame, read: Reader, window: int, gram: int, crowd: int = CROWD,
                     n: int | None = None) -> DataFrame:
    """Packed notes, dealt out by document to ``n`` keys: runs that repeat as a whole, and open runs.
    An anchor with over ``crowd`` open windows is marked as crowded."""
    n = n or tasks(docs)

    def by_first(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = joined(found)
        return pack(_task(columns[0], n), columns)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in hashing.slices(batches, size=2 << 20):
            values, starts = read(batch.column("text"))
            text, first, lengths, anchors, contents = find_runs(values, starts, window, gram)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            yield anchors, contents, ids[text], (first - starts[text]).astype(np.int32), lengths.astype(np.int32)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group in whole_groups(batches):
            anchor, content, doc, start, length = unpack(group, RUN)
            order = np.lexsort((start, doc, content, anchor))
            anchor, content, doc, start, length = (x[order] for x in (anchor, content, doc, start, length))
            new_anchor = np.append(True, anchor[1:] != anchor[:-1])
            new = new_anchor | np.append(True, content[1:] != content[:-1])
            head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            again = (doc != doc[head]) | (start != start[head])
            name = np.cumsum(new_anchor) - 1
            open_ = new & (np.bincount(name[new])[name] > 1) if len(new) else new
            crowded = np.bincount(name, length * open_)[name] > crowd
            told = np.flatnonzero(again | open_)
            yield doc[told], start[told], length[told], np.where(again, np.uint64(0), anchor_names(anchor, crowded))[told]

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sent = texts.mapInArrow(lambda batches: packed(runs(batches), by_first), PACKED)
    return together(sent).mapInArrow(lambda batches: packed(settle(batches), by_first), PACKED)


def each(work: Callable[[pa.Array, np.ndarray, list[np.ndarray]], Iterator[pa.RecordBatch]]
         ) -> Callable[[Iterator[Part]], Iterator[pa.RecordBatch]]:
    """Work on a stream of slices that handles each on its own."""
    def run(parts: Iterator[Part]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield from work(*part)
    return run


def with_notes(docs: DataFrame, notes: DataFrame, work: Callable[[Iterator[Part]], Iterator[pa.RecordBatch]],
               schema: str, n: int | None = None) -> DataFrame:
    """``work`` on the stream of slices of the documents, each with the notes about them, which were
    dealt to ``n`` keys; the first column of the notes is then the document's place in the slice."""
    n = n or tasks(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID)
            texts = [t.encode() if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_task(ids.to_numpy(), n)), pa.array(np.ones(len(ids), np.int32)), ids,
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([compress(t) if t else b"" for t in texts], pa.binary()),
                 pa.array([b""] * len(ids), pa.binary())], NAMES)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
        for group in whole_groups(batches):
            is_text = group.column("kind").to_numpy() == 1
            told = unpack(group.filter(pa.array(~is_text)), NOTE)
            order = np.argsort(told[0], kind="stable")
            told = [x[order] for x in told]
            texts = group.filter(pa.array(is_text)).select(["doc_id", "n", "data"])
            sizes = np.cumsum(texts.column("n").to_numpy())
            at = 0
            while at < len(sizes):
                stop = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + (2 << 20), "right")))
                part = texts.slice(at, stop - at)
                ids = part.column("doc_id").to_numpy()
                raw = pa.array([decompress(d, size) if size else b"" for size, d in zip(
                    part.column("n").to_pylist(), part.column("data").to_pylist())], pa.binary())
                low, high = np.searchsorted(told[0], ids), np.searchsorted(told[0], ids, "right")
                rows = stretches(low, high - low)
                yield raw, ids, [np.repeat(np.arange(len(ids)), high - low), *(x[rows] for x in told[1:])]
                at = stop

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return work(parts(batches))

    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(send, PACKED)
    return together(texts.unionByName(notes)).mapInArrow(meet, schema)


def repeat_notes(doc: np.ndarray, start: np.ndarray, n: int, kind: int = 0, name: int = 0) -> pa.RecordBatch:
    """Notes on single windows, joined where they follow each other: repeated ones, or, with a
    ``name``, open ones."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))) if len(doc) else order
    last = np.append(new[1:], len(doc)) - 1 if len(doc) else order
    return pack(_task(doc[new], n), [doc[new], start[new], (start[last] - start[new] + 1).astype(np.int32),
                                     np.full(len(new), name, np.uint64)], kind)


def covered(starts: np.ndarray, notes: list[np.ndarray], window: int) -> np.ndarray:
    """Which units of a slice lie in a repeated window."""
    text, start, length, anchor = notes
    settled = anchor == 0
    begin = starts[text[settled]] + start[settled]
    change = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + length[settled] + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def passed_notes(group: pa.Table) -> tuple[pa.Table, Iterator[pa.RecordBatch]]:
    """The rows of a group without the notes that came with them (kind 1), and these notes, ready to go on."""
    is_note = pa.array(group.column("kind").to_numpy() == 1)
    notes = (batch.set_column(1, "kind", pa.array(np.zeros(len(batch), np.int32)))
             for batch in group.filter(is_note).to_batches())
    return group.filter(pc.invert(is_note)), notes


def written_ids(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)
