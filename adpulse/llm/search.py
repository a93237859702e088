"""Exact top-k BM25 search with block-max pruning, shard by shard.

The corpus is indexed in shards of some ten million words.  Within a shard,
documents that share common words are neighbours.  A query first adds up the few
postings of its rarer terms.  Frequent terms have a table for each block of ``BLOCK``
documents, with the highest impact that the term has there.  These give a bound for every
block; a query scores the blocks of highest bound, and then only those whose bound reaches
its k-th best score so far.  A block is scored for all queries that need it at once, as a
product of matrices.  Scores use statistics of the whole corpus, so the shards' best
documents merge exactly.

A query is a whole text and every word counts as often as it occurs.  Words are
compared in lower case (A-Z only).  Null, empty and blank texts find nothing and are
never found, and neither are rows without an id.  Equal scores are ranked by
document id; repeated rows are found repeatedly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.hashing import Words, slices
from adpulse.llm.repeats import compress, decompress, stretches
from adpulse.llm.tables import documents, stored

K1, B = 1.2, 0.75
BLOCK = 64
SHARD_BYTES = 48 << 20
QUERY_ROWS = 200
TERM_BLOCKS = 16
#: Share of a shard's documents above which a term is frequent.
FREQUENT = 0.05
#: Most cells for each posting in the table of frequent terms; terms that do not fit are scored like rare ones.
CELLS = 2
FIRST_BLOCKS = 8
#: Scores that a task holds at once: documents of a shard times queries.
SCORES = 4 << 20
INDEX = "shard string, n_docs long, n_words long, doc_ids binary, lengths binary, terms binary, counts binary, docs binary, tfs binary"
FIELDS = {"doc_ids": np.int64, "lengths": np.int64, "terms": np.uint64, "counts": np.int32, "docs": np.int32, "tfs": np.int32}


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of all texts with their text and frequency, in order of text, and the texts' lengths."""
    words = Words(texts, lower=True)
    text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    order = np.lexsort((words.hashes, text))
    term, text = words.hashes[order], text[order]
    new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))) if len(term) else order
    return text[new], term[new], np.diff(np.append(new, len(term))), np.diff(words.starts)


def pack_shard(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """A shard's row from its parts: documents' ids, and text, term and frequency of each posting,
    and the texts' lengths.  Empties ``parts``, so that a task never holds two copies of them."""
    shift = np.cumsum([0, *(len(p[0]) for p in parts)])
    ids, lengths = (np.concatenate([p[k] for p in parts]) for k in (0, 4))
    doc = np.concatenate([p[1] + at for p, at in zip(parts, shift.astype(np.int32))])
    term, tf = (np.concatenate([p[k] for p in parts]) for k in (2, 3))
    parts.clear()
    names, name = np.unique(term, return_inverse=True)
    del term
    name = name.astype(np.int32)
    common = np.flatnonzero((np.bincount(name, minlength=len(names)) * 10 > len(ids))[name])
    kin = np.full(len(ids), len(names))
    np.minimum.at(kin, doc[common], name[common])
    place = np.empty(len(ids), np.int32)
    place[np.lexsort((lengths, kin))] = np.arange(len(ids))
    moved = np.argsort(place)
    order = np.lexsort((place[doc], name))
    columns = [ids[moved], lengths[moved].astype(np.int64), names, np.bincount(name).astype(np.int32),
               place[doc][order], tf[order]]
    return pa.RecordBatch.from_arrays(
        [pa.array([uuid.uuid4().hex]), pa.array([len(ids)]), pa.array([int(lengths.sum())]),
         *(pa.array([_squeeze(c)], pa.binary()) for c in columns)], ["shard", "n_docs", "n_words", *FIELDS])


def build_index(docs: DataFrame) -> DataFrame:
    """One row for each shard: documents' ids and lengths, terms, and postings by term."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches):
            text, term, tf, lengths = _bags(batch.column("text"))
            if len(lengths):  # documents without words count too, wherever they lie
                parts.append((batch.column("doc_id").to_numpy(), text.astype(np.int32), term, tf.astype(np.int32), lengths))
            held += batch.column("text").nbytes
            if held > SHARD_BYTES and parts:
                yield pack_shard(parts)
                held = 0
        if parts:
            yield pack_shard(parts)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, INDEX)


def _squeeze(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "little") + compress(values.tobytes())


def _spread(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(decompress(data[8:], int.from_bytes(data[:8], "little")), kind)


def places(names: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``names`` of the terms found there, and which of ``terms`` they are."""
    at = np.minimum(np.searchsorted(names, terms), len(names) - 1)
    held = np.flatnonzero(names[at] == terms)
    return at[held], held


class Shard:
    """An index shard ready for queries, with impacts for a mean length over the corpus.

    ``table`` has for each block of documents the impacts of the frequent terms on them, and
    ``most`` the highest of each term; ``line`` is a term's row there, -1 for all other terms."""

    def __init__(self, row: dict, mean_length: float = 1.0):
        self.ids, lengths, self.terms, self.counts, self.docs, tfs = (_spread(row[name], t) for name, t in FIELDS.items())
        self.impacts = (K1 * (1 - B + B * lengths / mean_length))[self.docs]
        self.impacts += tfs
        np.divide(tfs * (K1 + 1), self.impacts, out=self.impacts)
        del tfs
        self.firsts = np.cumsum(self.counts) - self.counts
        frequent = np.flatnonzero(self.counts > len(self.ids) * FREQUENT)
        frequent = frequent[np.argsort(-self.counts[frequent], kind="stable")][:CELLS * len(self.docs) // len(self.ids)]
        self.line = np.full(len(self.terms), -1, np.int32)
        self.line[frequent] = np.arange(len(frequent))
        self.table = np.zeros((-(-len(self.ids) // BLOCK), len(frequent), BLOCK))
        for line, term in enumerate(frequent.tolist()):
            postings = slice(self.firsts[term], self.firsts[term] + self.counts[term])
            self.table[self.docs[postings] // BLOCK, line, self.docs[postings] % BLOCK] = self.impacts[postings]
        self.most = self.table.max(axis=2)

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, its terms and their weights: ids and scores of the best ``k`` documents,
        and of any that tie with the last."""
        at_once = max(1, SCORES // len(self.ids))
        for start in range(0, len(queries), at_once):
            yield from self._search(queries[start:start + at_once], k)

    def _search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        scores = np.empty((len(queries), len(self.table), BLOCK))
        weights = np.zeros((len(queries), self.most.shape[1]))
        for query, (terms, weight) in enumerate(queries):
            at, held = places(self.terms, terms)
            line, weight = self.line[at], weight[held]
            weights[query, line[line >= 0]] = weight[line >= 0]
            at, weight = at[line < 0], weight[line < 0]
            postings = stretches(self.firsts[at], self.counts[at])
            scores[query] = np.bincount(self.docs[postings], np.repeat(weight, self.counts[at]) * self.impacts[postings],
                                        scores[query].size).reshape(-1, BLOCK)

        def add_frequent(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)).tolist():
                asking = np.flatnonzero(wanted[:, block])
                scores[asking, block] += weights[asking] @ self.table[block]

        bounds = (scores.max(axis=2) + weights @ self.most.T) * (1 + 1e-9)
        first = np.argsort(-bounds, axis=1)[:, :FIRST_BLOCKS]
        done = np.zeros(bounds.shape, bool)
        np.put_along_axis(done, first, True, axis=1)
        add_frequent(done)
        best = np.take_along_axis(scores, first[:, :, None], axis=1).reshape(len(queries), -1)
        least = np.partition(best, -k, axis=1)[:, -k] * (1 - 1e-9) if best.shape[1] > k else np.zeros(len(queries))
        add_frequent(~done & (bounds >= least[:, None]))
        for score, enough in zip(scores.reshape(len(queries), -1), least):
            found = np.flatnonzero((score >= enough) & (score > 0))
            if len(found) > k:
                found = found[score[found] >= np.partition(score[found], -k)[-k] * (1 - 1e-9)]
            yield self.ids[found], score[found]


def _ask(index: DataFrame, questions: DataFrame, read, answer, schema: str) -> DataFrame:
    """``answer(read(shard row), question)`` for every shard and every question, each a packed
    block of many terms or queries; ``index`` has ``task``, the shards' numbers from 1 on."""
    shards = index.count()
    asked = questions.withColumn("task", F.explode(F.sequence(F.lit(1), F.lit(max(shards, 1)))))
    both = index.withColumn("is_question", F.lit(False)).unionByName(
        asked.withColumn("is_question", F.lit(True)), allowMissingColumns=True)
    shard_fields, asked_fields = index.columns, questions.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shard = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                if not batch.column("is_question")[k].as_py():
                    task = batch.column("task")[k].as_py()
                    shard = read({name: batch.column(name)[k].as_py() for name in shard_fields})
                elif batch.column("task")[k].as_py() == task:
                    yield answer(shard, {name: batch.column(name)[k].values.to_numpy() for name in asked_fields})

    return both.repartition("task").sortWithinPartitions("task", "is_question").mapInArrow(rows, schema)


def _in_blocks(rows: DataFrame, block: Column, **columns: str) -> DataFrame:
    """Rows packed as arrays, a row for each block."""
    packed = rows.groupBy(block.alias("block")).agg(F.collect_list(F.struct(*columns.values())).alias("rows"))
    return packed.select(*[F.col(f"rows.{column}").alias(name) for name, column in columns.items()])


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (query_id, text): query_id, rank,
    doc_id and score."""
    index = stored(build_index(docs), "search_index")
    sizes = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, mean_length = sizes.docs or 0, (sizes.words or 0) / max(sizes.docs or 0, 1)
    index = index.where("n_words > 0")
    numbers = index.select("shard", F.row_number().over(Window.orderBy("shard")).alias("task"))
    index = index.join(numbers, "shard").drop("shard", "n_docs", "n_words")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, term, tf, _ = _bags(batch.column("text"))
            ids = batch.column("query_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[text]), pa.array(term.view(np.int64)), pa.array(tf)],
                                             ["query_id", "term", "tf"])

    def vocabulary(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return _spread(row["terms"], np.uint64), _spread(row["counts"], np.int32)

    def frequencies(shard: tuple[np.ndarray, np.ndarray], question: dict[str, np.ndarray]) -> pa.RecordBatch:
        terms = question["asked"]
        at, held = places(shard[0], terms.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(terms[held]), pa.array(shard[1][at].astype(np.int64))], ["term", "docs"])

    def best(shard: Shard, question: dict[str, np.ndarray]) -> pa.RecordBatch:
        asked, terms, tf, df = (question[name] for name in ("by", "asked", "tf", "df"))
        weights = tf * np.log1p((n_docs - df + 0.5) / (df + 0.5))
        order = np.argsort(asked, kind="stable")
        asked, terms, weights = asked[order], terms[order].view(np.uint64), weights[order]
        edges = np.flatnonzero(np.append(True, asked[1:] != asked[:-1])).tolist()
        bags = [(terms[a:b], weights[a:b]) for a, b in zip(edges, [*edges[1:], len(asked)])]
        found = [(asked[a], *best) for a, best in zip(edges, shard.search(bags, k))]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
             *(pa.array(np.concatenate([f[i] for f in found])) for i in (1, 2))], ["query_id", "doc_id", "score"])

    terms = stored(queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text").mapInArrow(
        bags, "query_id long, term long, tf long"), "query_terms")
    distinct = terms.select("term").distinct()
    known = _ask(index.select("task", "terms", "counts"), _in_blocks(distinct, F.pmod("term", F.lit(TERM_BLOCKS)), asked="term"),
                 vocabulary, frequencies, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    blocks = max(1, terms.select("query_id").distinct().count() // QUERY_ROWS)
    asked = _in_blocks(terms.join(known, "term"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)),
                       by="query_id", asked="term", tf="tf", df="docs")
    found = _ask(index, asked, lambda row: Shard(row, mean_length), best, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches in the corpus for the whole text of every hundredth document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return top_k(docs, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))
