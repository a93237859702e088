"""Removing byte strings that repeat, by longest-previous-factor arrays.

Where runs of windows share an anchor but differ, the passages around it meet in one
task.  There the suffixes that begin a window are put in order.  The nearest suffixes on
either side that start earlier in the corpus tell how much of a suffix has occurred before;
its window goes if that is at least ``window`` bytes, so the first copy always stays.

A passage that very many documents share, each with other text around it, would bring
all their windows to one task.  Such windows are first compared within each slice of
text, and the earliest of equal ones goes to a task chosen by a hash of the window.
See ``adpulse.llm.repeats`` for how passages are brought together and for odd inputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import hashing, repeats
from adpulse.llm.grouping import whole_groups
from adpulse.llm.tables import documents, stored

WINDOW, GRAM = 100, 32
PASSAGE = [np.int64, np.int32, np.int32]  # document, start, windows


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, starts = hashing.text_bytes(texts)
    return hashing._LETTERS[data], starts


def _equal_bytes(difference: np.ndarray) -> np.ndarray:
    """How many bytes, from the highest, are zero in non-zero 64-bit values."""
    return 7 - np.searchsorted(np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64), difference, "right")


def suffix_order(data: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order of their first ``depth`` bytes, equal ones in the order given, and how
    many of these bytes each shares with the one before it.  ``data`` must go on for ``depth``
    bytes after each suffix."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    eight = padded
    for shift in (1, 2, 4):
        eight = eight[:-shift] << np.uint64(8 * shift) | eight[shift:]
    order = np.argsort(eight[suffixes], kind="stable")
    suffixes = suffixes[order]
    shared = np.full(len(suffixes), depth)
    shared[:1] = 0
    group, tied, at = np.zeros(len(suffixes), np.int64), np.arange(len(suffixes)), 0
    for next_at in [*range(8, depth - 7, 8), *([depth - 8] if depth % 8 else []), None]:
        heads = eight[suffixes[tied] + at]
        if (heads[1:] < heads[:-1])[group[1:] == group[:-1]].any():
            moved = np.lexsort((heads, group))
            suffixes[tied], heads = suffixes[tied[moved]], heads[moved]
        parted = np.flatnonzero((heads[1:] != heads[:-1]) & (group[1:] == group[:-1])) + 1
        shared[tied[parted]] = at + _equal_bytes(heads[parted] ^ heads[parted - 1])
        same = shared == depth
        tied = np.flatnonzero(same | np.append(same[1:], False))  # only equal beginnings need another look
        if next_at is None or not len(tied):
            break
        group, at = np.cumsum(~same)[tied], next_at
    return suffixes, shared


def _shared_with_smaller(shared: np.ndarray, rank: np.ndarray, least: int) -> np.ndarray:
    """What each suffix shares with the nearest one before it that has a smaller rank.

    Every suffix points to its neighbour and, while that one's rank is not smaller, takes over
    where the neighbour points to.  Ways on which fewer than ``least`` bytes are left end early."""
    nearest, length = np.arange(len(rank)) - 1, shared.copy()
    open_ = np.arange(1, len(rank))
    while len(open_):
        open_ = open_[(length[open_] >= least) & (nearest[open_] >= 0)]
        open_ = open_[rank[nearest[open_]] >= rank[open_]]
        over = nearest[open_]
        length[open_], nearest[open_] = np.minimum(length[open_], length[over]), nearest[over]
    return np.where(nearest >= 0, length, 0)


def previous_factors(shared: np.ndarray, rank: np.ndarray, least: int = 0) -> np.ndarray:
    """The longest-previous-factor array, in suffix order: how many bytes each suffix shares with
    the best suffix of a smaller rank, which is the nearest such one on either side.  Lengths below
    ``least`` are only known to be below it."""
    back = np.append(0, shared[:0:-1]) if len(shared) else shared
    return np.maximum(_shared_with_smaller(shared, rank, least), _shared_with_smaller(back, rank[::-1], least)[::-1])


def repeated_windows(data: np.ndarray, suffixes: np.ndarray, doc: np.ndarray, start: np.ndarray,
                     window: int) -> np.ndarray:
    """Which of the windows of ``data`` that begin at ``suffixes`` repeat another of them.
    ``doc`` and ``start`` tell their places in the corpus; equal places are one."""
    in_corpus = np.lexsort((start, doc))
    same = np.append(False, (np.diff(doc[in_corpus]) == 0) & (np.diff(start[in_corpus]) == 0))[:len(doc)]
    rank = np.empty(len(data), np.int64)
    place = np.empty(len(data), np.int64)
    rank[suffixes[in_corpus]] = np.cumsum(~same)
    place[suffixes] = np.arange(len(suffixes))
    ordered, shared = suffix_order(data, suffixes[in_corpus], window)
    return place[ordered[previous_factors(shared, rank[ordered], window) >= window]]


def _deal(docs: DataFrame, notes: DataFrame, window: int, n: int | None = None) -> DataFrame:
    """The open runs with their bytes (kind 0), dealt out to ``n`` keys so that equal windows meet,
    and notes on windows found to repeat on the way (kind 1)."""
    n = n or repeats.tasks(docs)

    def passages(texts: pa.Array, ids: np.ndarray, told: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        text, start, length, anchor = (x[told[3] != 0] for x in told)
        if not len(text):
            return
        data, starts = hashing.text_bytes(texts)
        begin, crowded = starts[text] + start, repeats.is_crowded(anchor)
        if crowded.any():
            at = np.unique(repeats.stretches(begin[crowded], length[crowded]))
            of = np.searchsorted(starts, at, "right") - 1
            doc, place = ids[of], (at - starts[of]).astype(np.int32)
            again = np.zeros(len(at), bool)
            again[repeated_windows(data, at, doc, place, window)] = True
            yield repeats.repeat_notes(doc[again], place[again], n, kind=1)
            at, doc, place = at[~again], doc[~again], place[~again]
            content = repeats.Rolling(hashing._LETTERS[data]).of(at, at + window)
            yield repeats.pack(repeats._task(content, n), [doc, place, np.ones(len(at), np.int32)], bodies=lambda part: data[
                repeats.stretches(at[part], np.full(len(part), window))].tobytes())
        text, start, length, anchor, begin = (x[~crowded] for x in (text, start, length, anchor, begin))
        yield repeats.pack(repeats._task(anchor, n), [ids[text], start, length], bodies=lambda part: data[
            repeats.stretches(begin[part], length[part] + window - 1)].tobytes())

    return repeats.with_notes(docs, notes, repeats.each(passages), repeats.PACKED, n)


def _compare(docs: DataFrame, notes: DataFrame, window: int, n: int) -> DataFrame:
    """Notes on the windows of open runs that repeat."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple | pa.RecordBatch]:
        for group in whole_groups(batches):
            group, found_before = repeats.passed_notes(group)
            yield from found_before
            doc, start, length = repeats.unpack(group, PASSAGE)
            sizes = length.astype(np.int64) + window - 1
            suffixes = repeats.stretches(np.cumsum(sizes) - sizes, length)
            doc, start = np.repeat(doc, length), repeats.stretches(start.astype(np.int64), length)
            if len(doc):
                found = repeated_windows(repeats.unpack_bodies(group), suffixes, doc, start, window)
                yield doc[found], start[found].astype(np.int32)

    def tell(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return repeats.repeat_notes(*repeats.joined(found), n)

    return repeats.together(_deal(docs, notes, window, n)).mapInArrow(
        lambda batches: repeats.packed(settle(batches), tell), repeats.PACKED)


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, gram: int = GRAM,
                          crowd: int = repeats.CROWD) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the bytes outside every repeated string of ``window`` bytes."""
    n = repeats.tasks(docs)
    notes = stored(repeats.notes_on_repeats(docs, _read, window, gram, crowd, n), "byte_runs")
    repeated = notes.unionByName(_compare(docs, notes, window, n))

    def keep(texts: pa.Array, ids: np.ndarray, told: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        data, starts = hashing.text_bytes(texts)
        gone = repeats.covered(starts, told, window)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = starts[:-1][np.diff(starts) > 0]
        begins[edges] = gone[edges]
        total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[starts])
        kept_starts = starts - np.append(0, np.cumsum(gone))[starts]
        kept = data[~gone].tobytes()
        yield pa.RecordBatch.from_arrays(
            [repeats.written_ids(ids), pa.array(np.diff(starts)), pa.array(total(gone)), pa.array(total(begins)),
             pa.array([kept[a:b] for a, b in zip(kept_starts.tolist(), kept_starts[1:].tolist())], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return repeats.with_notes(docs, repeated, repeats.each(keep),
                              "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", n)


def byte_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes repeat earlier strings, and a digest of the rest."""
    return remove_repeated_bytes(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
