"""Vectorised 64-bit hashes of the words of Arrow string batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text; a longer text goes alone."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column).fill_null("")).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins, with the end added."""
    texts = pa.concat_arrays([texts.cast(pa.binary()).fill_null(b"")])
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_places(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end in ``data``, and each text's first word, with the end added.
    ``offsets`` say where the texts begin; ``blank`` says of each byte whether it parts words."""
    inside = ~blank[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begins, ends, np.searchsorted(begins, offsets)


class Words:
    """Words of a batch of texts: ``hashes``, and for each text its first word in ``starts``
    (with the end added).  ``begins`` and ``ends`` are byte positions in ``data``."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, offsets = text_bytes(texts)
        self.begins, self.ends, self.starts = word_places(self.data, offsets)
        letters = _LETTERS[_LOWER] if lower else _LETTERS
        sums = np.append(np.uint64(0), np.cumsum(letters[self.data] * powers(_BASE, len(self.data))[:len(self.data)]))
        self.hashes = mix((sums[self.ends] - sums[self.begins]) * powers(_INVERSE, len(self.data) + 1)[self.begins])


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` values, by its first position."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    base = _LETTERS[seed] | np.uint64(1)
    out = hashes[:len(hashes) - size + 1].copy()
    for k in range(1, size):
        out *= base
        out += hashes[k:len(hashes) - size + 1 + k]
    return mix(out)
