"""Removing word passages that repeat, by doubling the compared length level by level.

A passage of ``window`` words can only repeat if its first 5, 10, ... words do.  It is compared
at the shortest length first; only what occurs more than once goes on to twice that length,
until the full length is reached or no candidate is left.  Equal candidates within a slice of
text are settled there, and only the earliest of them meets those of other slices.
See ``adpulse.llm.repeats`` for the first level and for odd inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import repeats
from adpulse.llm.grouping import whole_groups
from adpulse.llm.hashing import Words
from adpulse.llm.tables import documents, stored

WINDOW, FIRST_LENGTH = 20, 5
CANDIDATE = [np.uint64, np.int64, np.int32, np.uint8]  # content, document, start, whether already known to repeat
OPEN = 2  # name in the notes on windows that go on to the next level


def _read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.hashes, words.starts


def _in_order(content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by content and place, the number of each one's content, and which ones have an equal
    one at an earlier place.  A place that comes twice is one."""
    order = np.lexsort((start, doc, content))
    content, doc, start = content[order], doc[order], start[order]
    new = np.append(True, content[1:] != content[:-1])[:len(order)]
    head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return order, np.cumsum(new) - 1, (doc != doc[head]) | (start != start[head])


def _extend(docs: DataFrame, notes: DataFrame, window: int, length: int, n: int) -> DataFrame:
    """Of the open windows in ``notes``, those whose first ``length`` words occur more than once, as
    open notes for the next level; at the full length, notes on all but the first of equal ones."""
    last = length == window

    def tell(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return repeats.repeat_notes(*repeats.joined(found), n, name=0 if last else OPEN)

    def send(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = repeats.joined(found)
        return repeats.pack(repeats._task(columns[0], n), columns)

    def windows(parts: Iterator[repeats.Part]) -> Iterator[tuple]:
        for texts, ids, told in parts:
            text, start, count, name = (x[told[3] != 0] for x in told)
            if not len(text):
                continue
            values, starts = _read(texts)
            at = repeats.stretches(starts[text] + start, count)
            text = np.repeat(text, count)
            content = repeats.Rolling(values).of(at, at + length)
            doc, start = ids[text], (at - starts[text]).astype(np.int32)
            order, number, again = _in_order(content, doc, start)
            content, doc, start = content[order], doc[order], start[order]
            known = np.bincount(number, again)[number] > 0
            found = again if last else known
            yield repeats.repeat_notes(doc[found], start[found], n, kind=1, name=0 if last else OPEN)
            first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
            yield content[first], doc[first], start[first], known[first].astype(np.uint8)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for group in whole_groups(batches):
            group, found_before = repeats.passed_notes(group)
            yield from found_before
            content, doc, start, known = repeats.unpack(group, CANDIDATE)
            order, number, again = _in_order(content, doc, start)
            found = again if last else (np.bincount(number, again)[number] > 0) & (known[order] == 0)
            yield doc[order][found], start[order][found]

    candidates = repeats.with_notes(docs, notes, lambda parts: repeats.packed(windows(parts), send), repeats.PACKED, n)
    return repeats.together(candidates).mapInArrow(lambda batches: repeats.packed(settle(batches), tell), repeats.PACKED)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept``, the words outside every repeated
    window of ``window`` words, joined by blanks."""
    length, n = min(FIRST_LENGTH, window), repeats.tasks(docs)
    repeated = candidates = stored(repeats.notes_on_repeats(docs, _read, window, length, n=n), "repeated_words")
    while length < window and not candidates.isEmpty():
        length = min(2 * length, window)
        candidates = stored(_extend(docs, candidates, window, length, n), "repeated_words")
    repeated = repeated.unionByName(candidates)

    def keep(texts: pa.Array, ids: np.ndarray, told: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = [text.split() for text in texts.to_pylist()]
        starts = np.append(0, np.cumsum([len(w) for w in words]))
        gone = repeats.covered(starts, told, window)
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), starts[:-1])
        removed[np.diff(starts) == 0] = 0
        kept = [b" ".join(compress(w, (~gone[a:b]).tolist()) if n else w)
                for w, a, b, n in zip(words, starts.tolist(), starts[1:].tolist(), removed.tolist())]
        yield pa.RecordBatch.from_arrays(
            [repeats.written_ids(ids), pa.array(np.diff(starts)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"])

    return repeats.with_notes(docs, repeated, repeats.each(keep), "doc_id long, n_words long, n_removed long, kept string", n)


def word_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier passages, and a digest of the rest."""
    return remove_repeated_words(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
