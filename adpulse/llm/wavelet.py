"""Token ids of a corpus in wavelet-matrix shards.

Documents are put in ascending order of their id, encoded, closed with an end id
and packed into shards of whole documents.  Each shard is one Parquet file of one
row: the bit planes of a wavelet matrix with counts of ones, and the documents'
ids and lengths.  From that file alone a token can be read at any position, a
symbol counted up to a position, and its k-th occurrence found.

Null and empty texts hold the end id alone.  Null document ids come first;
repeated rows are separate documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.hashing import slices, text_bytes, word_places
from adpulse.llm.tables import documents, stored, tokenizer_file
from adpulse.storage import output_dir

SHARD_IDS = 1 << 21
BLOCK = 512  # positions for each stored count of ones
END_ID = 1
CACHED_WORDS = 1_000_000
SLICE_BYTES = 8 << 20
_WORD_BREAK = np.isin(np.arange(256), [10, 32])


class WaveletMatrix:
    """Sequence of non-negative integers as bit planes, highest bit first; in each
    plane the values with a 0 bit go before those with a 1 bit into the next."""

    def __init__(self, length: int, planes: list[bytes], counts: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, "<u4") for c in counts]
        self.zeros = [length - int(self._ones(level, np.array([length]))[0]) for level in range(len(planes))]

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        planes, counts = [], []
        for bit in range(max(1, int(values.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            # Whole blocks and one more byte, so that a count may stop at the very end.
            plane = np.packbits(ones, bitorder="little")
            plane = np.append(plane, np.zeros(-len(plane) % (BLOCK // 8) + BLOCK // 8, np.uint8))
            in_block = np.bitwise_count(plane.view("<u8")).reshape(-1, BLOCK // 64).sum(1)
            planes.append(plane.tobytes())
            counts.append((np.cumsum(in_block) - in_block).astype("<u4").tobytes())
            values = np.concatenate([values[~ones], values[ones]])
        return cls(len(values), planes, counts)

    def _ones(self, level: int, ends: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        words, block = self.planes[level].view("<u8"), ends // BLOCK
        total = self.counts[level][block].astype(np.int64)
        for k in range(BLOCK // 64):
            at = block * (BLOCK // 64) + k
            rest = np.clip(ends - at * 64, 0, 64)
            mask = np.where(rest == 64, ~np.uint64(0), (np.uint64(1) << (rest % 64).astype(np.uint64)) - np.uint64(1))
            total += np.bitwise_count(words[at] & mask)
        return total

    def _bit(self, level: int, at: np.ndarray) -> np.ndarray:
        return (self.planes[level][at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def access(self, positions) -> np.ndarray:
        """Values at some positions."""
        at, values = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones(level, at)
            values, at = values << 1 | bit, np.where(bit, zeros + ones, at - ones)
        return values

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before position ``end``."""
        start, stop = self._range(value, end)
        return stop - start

    def _range(self, value: int, end: int) -> tuple[int, int]:
        if value < 0 or value >> len(self.planes):
            return 0, 0
        at = np.array([0, end])
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, at)
            at = zeros + ones if value >> (len(self.planes) - 1 - level) & 1 else at - ones
        return int(at[0]), int(at[1])

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``value``, counted from 0; -1 if there is none."""
        start, stop = self._range(value, self.length)
        if not 0 <= k < stop - start:
            return -1
        at = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            at = self._nth(level, at - self.zeros[level] if one else at, one)
        return at

    def _nth(self, level: int, k: int, one: int) -> int:
        """Position of a plane's ``k``-th one, or zero."""
        ones = self.counts[level].astype(np.int64)
        before = ones if one else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, k, "right")) - 1
        part = self.planes[level][block * BLOCK // 8:(block + 1) * BLOCK // 8]
        bits = np.unpackbits(part, bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def values(self) -> np.ndarray:
        """The whole sequence: planes are undone from the lowest bit up."""
        values = np.zeros(self.length, np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").astype(bool)
            back = np.empty_like(values)
            back[~ones], back[ones] = values[:self.zeros[level]], values[self.zeros[level]:]
            back |= ones.astype(np.uint32) << np.uint32(len(self.planes) - 1 - level)
            values = back
        return values


class WordEncoder:
    """Encodes with a tokenizer that drops blanks and ends every word with its own id,
    remembering the ids of words.

    A batch is cut into words as one array; each different word is looked up once, and the
    ids of all words are copied together from one pool.  Plain words are passed to the library
    many at a time; anything else is encoded on its own.  Letters up to U+00FF in a word, and a
    full stop or comma after it, are separate pieces for the tokenizer and in lower case for any
    word, so they share an entry."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = [ids[0] for ids in self._library([".", ","])]
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.starts = self.lengths = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add words whose ids follow each other in ``ids``."""
        self.numbers.update(zip(words, range(len(self.starts), len(self.starts) + len(words))))
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.pool = np.append(self.pool, ids)

    def _copy(self, numbers: np.ndarray, more: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words one after the other, each with room for ``more``, and their lengths."""
        lengths = self.lengths[numbers] + more
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[numbers] - ends + lengths, lengths)
        return self.pool[np.minimum(at, len(self.pool) - 1)], lengths

    def _learn(self, words: list[str]) -> None:
        known, plain, marked, odd = self.numbers, {}, ([], []), []
        for word in words:
            core = word[:-1] if word[-1] in ".," else word
            if core.isalpha() and (core.isascii() or max(core) < "Ā"):
                core = core.lower()
                if core not in known:
                    plain[core] = None
                if word != core:
                    marked[0].append(word)
                    marked[1].append(core)
            else:
                odd.append(word)
        plain = list(plain)
        for at in range(0, len(plain), 20_000):
            part = plain[at:at + 20_000]
            ids = self._library([" ".join(part)])[0]
            ends = np.flatnonzero(self.word_ends[ids]) + 1
            if len(ends) != len(part):
                raise ValueError("the tokenizer does not end each word with its own id")
            self._remember(part, ids, np.diff(ends, prepend=0))
        if marked[0]:
            cores = np.array([known[core] for core in marked[1]])
            mark = np.array([".,".find(word[-1]) for word in marked[0]])
            for kind in (-1, 0, 1):
                chosen = np.flatnonzero(mark == kind)
                ids, lengths = self._copy(cores[chosen], int(kind >= 0))
                if kind >= 0:
                    ids[np.cumsum(lengths) - 1] = self.marks[kind]
                self._remember([marked[0][k] for k in chosen.tolist()], ids, lengths)
        if odd:
            ids = self._library(odd)
            self._remember(odd, np.concatenate(ids), np.array([len(part) for part in ids]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        data, offsets = text_bytes(texts)
        begins, ends, firsts = word_places(data, offsets, _WORD_BREAK)
        sizes = np.append(0, np.cumsum(ends - begins)).astype(np.int32)
        letters = data[~_WORD_BREAK[data]].tobytes()
        words = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(sizes), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        numbers = np.array(list(map(self.numbers.get, different, repeat(-1))), np.int64)
        new = np.flatnonzero(numbers < 0)
        new_words = [different[k] for k in new.tolist()]
        self._learn(new_words)
        numbers[new] = [self.numbers[word] for word in new_words]
        ids, lengths = self._copy(numbers[coded.indices.to_numpy()])
        return ids, np.diff(np.append(0, np.cumsum(lengths))[firsts])


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _shards(tokenizer_path: str, shard_ids: int):
    def shard(doc_ids: list, lengths: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(parts)
        matrix = WaveletMatrix.build(values.astype(np.uint16) if values.max() < 1 << 16 else values)
        row = {"doc_ids": doc_ids, "lengths": lengths, "n_ids": len(values),
               "planes": [p.tobytes() for p in matrix.planes], "counts": [c.tobytes() for c in matrix.counts]}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()),
            ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, lengths, parts, held = [], [], [], 0
        for batch in slices(batches, size=SLICE_BYTES):
            ids, sizes = encoder(tokenizer_path).encode(batch.column("text"))
            ids, sizes = np.insert(ids, np.cumsum(sizes), END_ID), sizes + 1
            ends, batch_ids, start = np.cumsum(sizes), batch.column("doc_id").to_pylist(), 0
            while start < len(ends):
                before = int(ends[start - 1]) if start else 0
                stop = min(int(np.searchsorted(ends, before + shard_ids - held)) + 1, len(ends))
                doc_ids += batch_ids[start:stop]
                lengths += sizes[start:stop].tolist()
                parts.append(ids[before:ends[stop - 1]])
                held, start = held + len(parts[-1]), stop
                if held >= shard_ids:
                    yield shard(doc_ids, lengths, parts)
                    doc_ids, lengths, parts, held = [], [], [], 0
        if parts:
            yield shard(doc_ids, lengths, parts)

    return rows


def write_shards(docs: DataFrame, folder: str, tokenizer_path: str, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write one file for each shard into ``folder``."""
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.length("text"), F.xxhash64("text"))
    (ordered.mapInArrow(_shards(tokenizer_path, shard_ids),
                        "doc_ids array<long>, lengths array<long>, n_ids long, planes array<binary>, counts array<binary>")
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the shards in ``folder``: doc_id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_ids"], row["planes"], row["counts"]).values().tobytes()
                ends = np.cumsum(row["lengths"])
                starts, before = ends - row["lengths"], row["before"]
                for at in range(0, len(ends), 2000):
                    part = slice(at, at + 2000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][part], pa.int64()), pa.array(starts[part] + before),
                         pa.array(row["lengths"][part], pa.int64()),
                         pa.array([ids[4 * a:4 * b] for a, b in zip(starts[part].tolist(), ends[part].tolist())],
                                  pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(folder).withColumn("file", F.col("_metadata.file_path"))
    in_order = Window.orderBy(F.get("doc_ids", F.lit(0)).asc_nulls_first(), "file")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each shard, written first, so that Spark knows its size and need not move the shards.
    starts = stored(shards.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before")), "shard_starts")
    return shards.join(starts, "file").mapInArrow(
        rows, "doc_id long, start long, n_tokens long, ids binary")


def token_store(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie in a newly written store, and their checksum."""
    folder = f"{output_dir(spark, 'token_store')}/shards"
    write_shards(documents(spark, data_dir), folder, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return read_shards(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
