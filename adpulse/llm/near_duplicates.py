"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are linked if their sets of word shingles have a Jaccard similarity of
at least ``similarity``; a group is a connected component of links.

1. Each text is reduced to a digest of its shingle set and a MinHash signature.
   Documents with equal sets form one class, represented by its smallest id.
2. Classes that agree on a band of the signature are compared batch by batch of
   signature values.  A pair is dropped as soon as the posterior probability that
   it is similar enough falls below ``MISS``.  What survives in a band is kept as a
   spanning forest, never as all pairs.
3. The forests' components are small blocks.  In each block, surviving pairs that
   are not connected yet are compared on their full shingle sets.

There are as many bands of 5 values as it takes for a pair at the threshold to meet in
no band with a probability of at most ``NO_BAND``.  Members of large bands and blocks are
first compared with a few of their group, so that copies of one text never all meet.

Texts are compared in lower case (A-Z only).  A text of fewer words than a shingle
is one shingle; null, empty and blank texts have none and are linked with nothing.
Rows without an id are left out of links; rows that share an id count as copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.bitmaps import bitmap, marked
from adpulse.llm.grouping import whole_groups
from adpulse.llm.hashing import Words, mix, slices, window_hashes
from adpulse.llm.tables import documents, stored
from adpulse.operators.graph import connected_components

SHINGLE = 5
BAND_VALUES, BATCH = 5, 24
MISS, NO_BAND = 1e-5, 1e-6
LEADERS, SLICE_ROWS, PART_ROWS = 16, 256, 4000
#: Signatures keep 16 bits of each value.  Unequal values then match once in 65,536, which
#: adds pairs to look at and loses none.
VALUE = np.dtype(np.uint16)


def bands(similarity: float) -> int:
    """Bands needed so that a pair of this similarity is missed by all of them at most at ``NO_BAND``."""
    met = similarity ** BAND_VALUES
    return math.ceil(math.log(NO_BAND) / math.log1p(-met)) if met < 1 else 1


def _factors(n: int) -> np.ndarray:
    """Factor and shift of each of ``n`` signature values."""
    return np.random.default_rng(7).integers(0, 1 << 32, (n, 2), np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of each text, sorted and distinct, one text after another, and each text's first."""
    words = Words(texts, lower=True)
    windows = window_hashes(words.hashes, SHINGLE)
    out, starts = [], [0]
    for start, stop in zip(words.starts.tolist(), words.starts[1:].tolist()):
        if stop - start >= SHINGLE:
            values = np.unique(windows[start:stop - SHINGLE + 1])
        else:
            values = window_hashes(words.hashes[start:stop], stop - start) if stop > start else windows[:0]
        out.append(values)
        starts.append(starts[-1] + len(values))
    return np.concatenate(out) if out else windows[:0], np.array(starts)


def _signatures(shingles: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = starts[:-1][np.diff(starts) > 0]
    out = np.empty((len(starts), len(factors)), VALUE)
    for k, (factor, shift) in enumerate(factors):
        out[:, k] = np.minimum.reduceat(values * factor ^ shift, starts).astype(VALUE)
    return out


def sketch(docs: DataFrame, n_bands: int) -> DataFrame:
    """Per document: ``n_shingles``, the set's digest (``set_a``, ``set_b``) and ``signature``."""
    factors = _factors(n_bands * BAND_VALUES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, starts = shingle_sets(batch.column("text"))
            sizes = np.diff(starts)
            full, digests = sizes > 0, np.zeros((2, len(sizes)), np.uint64)
            signatures: list[bytes | None] = [None] * len(sizes)
            if full.any():
                at = starts[:-1][full]
                digests[0, full] = np.add.reduceat(shingles, at)
                digests[1, full] = np.add.reduceat(mix(shingles), at)
                for k, row in zip(np.flatnonzero(full).tolist(), _signatures(shingles, starts, factors)):
                    signatures[k] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, digests.view(np.int64)),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def least_matches(similarity: float, miss: float, n_values: int) -> list[int]:
    """For each batch of signature values, the matches so far below which a pair is dropped:
    with a uniform prior, the posterior that it reaches ``similarity`` is then under ``miss``."""
    needed = []
    for n in range(BATCH, n_values + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return needed


class _Survivors:
    """Members of one group, joined as links are found, and the pairs worth a look."""

    def __init__(self, group: pa.Table, needed: list[int]):
        self.signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), VALUE).reshape(len(group), -1)
        self.label, self.needed = np.arange(len(group)), needed

    def of(self, i: int) -> np.ndarray:
        """Later members not joined with ``i`` that may be similar to it."""
        others = np.flatnonzero(self.label[i + 1:] != self.label[i]) + i + 1
        matches = np.zeros(len(others), np.int64)
        for k, needed in enumerate(self.needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (self.signatures[others, part] == self.signatures[i, part]).sum(1)
            others, matches = others[matches >= needed], matches[matches >= needed]
        return others

    def join(self, i: int, j: int) -> bool:
        """Join two members; False if they were joined already."""
        if self.label[i] == self.label[j]:
            return False
        self.label[self.label == self.label[j]] = self.label[i]
        return True

    def links(self, leaders: int) -> list[tuple[int, int]]:
        """A spanning forest of the links between the first ``leaders`` members and all others."""
        return [(i, j) for i in range(leaders) for j in self.of(i).tolist() if self.join(i, j)]


class _Verified(_Survivors):
    """As above, with the survivors compared on their full shingle sets."""

    def __init__(self, group: pa.Table, needed: list[int], similarity: float):
        super().__init__(group, needed)
        sets = (shingle_sets(part.column("text")) for part in slices(group.to_batches()))
        held = [x for shingles, starts in sets for x in np.split(shingles, starts[1:-1])]
        names, flat = np.unique(np.concatenate(held), return_inverse=True)
        self.sizes, self.similarity = np.array([len(x) for x in held]), similarity
        self.held, self.mine = np.split(flat, np.cumsum(self.sizes)[:-1]), np.zeros(len(names), bool)

    def of(self, i: int) -> np.ndarray:
        others = super().of(i)
        if not len(others):
            return others
        self.mine[self.held[i]] = True
        starts = np.cumsum(self.sizes[others]) - self.sizes[others]
        common = np.add.reduceat(self.mine[np.concatenate([self.held[j] for j in others])].astype(np.int64), starts)
        self.mine[self.held[i]] = False
        return others[common >= self.similarity * (self.sizes[i] + self.sizes[others] - common) - 1e-9]


def _star_members(large: DataFrame, attach: Callable[[DataFrame], DataFrame],
                  compare: Callable[[pa.Table], _Survivors]) -> DataFrame:
    """Members of large groups compared with the ``LEADERS`` of highest ``rank`` in their group, slice
    by slice: rows with the links found (src, dst), and a row for each member (group, id) with
    ``star``, a leader that those links join it to, if any."""
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("rank"), "id"))
    leaders = large.select("group", "id", place.alias("place")).where(F.col("place") <= LEADERS)
    n_slices = F.ceil(F.col("members") / SLICE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(1)), n_slices).cast("int")
    rows = large.drop("rank").join(leaders, ["group", "id"], "left").withColumn(
        "leads", F.col("place").isNotNull()).withColumn("own", own).drop("place")
    task = lambda k: F.struct(F.xxhash64("group", k).alias("key"), (k == F.col("own")).alias("home"))
    tasks = F.when(F.col("leads"), F.transform(F.sequence(F.lit(0), n_slices - 1), task)).otherwise(F.array(task(F.col("own"))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "key"):
            ids, leaders = part.column("id").to_numpy(), int(np.count_nonzero(part.column("leads")))
            members = compare(part)
            pairs = members.links(leaders)
            star = {int(label): int(ids[k]) for k, label in reversed(list(enumerate(members.label[:leaders])))}
            home = np.flatnonzero(part.column("home"))
            none = [None] * len(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (
                [*part.column("group").take(home).to_pylist(), *none], [*ids[home].tolist(), *none],
                [*(star.get(label) for label in members.label[home].tolist()), *none],
                [*[None] * len(home), *(int(ids[i]) for i, _ in pairs)],
                [*[None] * len(home), *(int(ids[j]) for _, j in pairs)])], ["group", "id", "star", "src", "dst"])

    dealt = attach(rows).withColumn("task", F.explode(tasks)).select("*", "task.*").drop("task", "own", "members")
    return dealt.repartition("key").sortWithinPartitions("key", F.desc("leads"), "id").mapInArrow(
        compared, "group long, id long, star long, src long, dst long")


def links_within(keys: DataFrame, attach: Callable[[DataFrame], DataFrame],
                 compare: Callable[[pa.Table], _Survivors]) -> DataFrame:
    """Links (src, dst) that join all similar members of each group of ``keys`` (group, id, rank,
    and ``members``, the group's size, if it is known).

    ``attach`` adds to each row what ``compare`` needs.  Groups of up to ``SLICE_ROWS`` members
    are compared within one task.  In a larger one, all members first meet the highest ranks.  The
    largest set joined in this way is settled: its members need not meet each other again, only
    the group's remaining ones, which also meet among themselves.  So a group of copies costs
    in proportion to its size.  What is left of it is dealt out in an eighth of the group at a
    time or in ``PART_ROWS``, whichever is less, and a task holds two such parts."""
    sizes = keys.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    sized = keys if "members" in keys.columns else keys.join(sizes, "group")
    stars = stored(_star_members(sized.where(F.col("members") > SLICE_ROWS), attach, compare), "stars")
    per_star = stars.where("group is not null").groupBy("group", "star").agg(F.count(F.lit(1)).alias("n"))
    joined = F.when(F.col("star").isNotNull(), F.struct("n", "star"))
    largest = per_star.groupBy("group").agg(F.sum("n").alias("members"), F.max(joined).alias("most")).select(
        "group", F.coalesce("most.n", F.lit(0)).alias("settled"), F.col("most.star").alias("main"), "members")
    open_groups = largest.where(F.col("settled") < F.col("members"))
    rest = stars.where("group is not null").join(open_groups, "group").select(
        "group", "id", (~F.col("star").eqNullSafe(F.col("main")) | F.isnull("main")).alias("leads"),
        "settled", (F.col("members") - F.col("settled")).alias("open"))
    small = sized.where(F.col("members") <= SLICE_ROWS).select(
        "group", "id", F.lit(True).alias("leads"), F.lit(0).cast("long").alias("settled"), F.col("members").alias("open"))

    most = F.greatest(F.lit(SLICE_ROWS), F.least((F.col("open") + F.col("settled")) / 8, F.lit(PART_ROWS)))
    open_parts, settled_parts = (F.ceil(F.col(n) / most).cast("int") for n in ("open", "settled"))
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.when(F.col("leads"), open_parts).otherwise(settled_parts)).cast("int")
    upto = lambda n: F.slice(F.sequence(F.lit(0), n), F.lit(1), n)
    with_open = F.transform(upto(open_parts), lambda k: F.xxhash64("group", F.least(part, k), F.greatest(part, k)))
    with_settled = F.transform(upto(settled_parts), lambda k: F.xxhash64("group", part, -1 - k))
    tasks = F.when(F.col("leads"), F.array_distinct(F.concat(with_open, with_settled))).otherwise(
        F.transform(upto(open_parts), lambda k: F.xxhash64("group", k, -1 - part)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            ids, leaders = group.column("id").to_pylist(), int(np.count_nonzero(group.column("leads")))
            members = compare(group)
            members.label[leaders:] = leaders
            pairs = members.links(leaders)
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[pair[k]] for pair in pairs], pa.int64()) for k in (0, 1)], ["src", "dst"])

    dealt = attach(small.unionByName(rest)).withColumn("task", F.explode(tasks)).drop("group", "settled", "open")
    found = dealt.repartition("task").sortWithinPartitions("task", F.desc("leads"), "id").mapInArrow(
        compared, "src long, dst long")
    return found.unionByName(stars.where("src is not null").select("src", "dst")).distinct()


def in_bands(classes: DataFrame, n_bands: int) -> DataFrame:
    """A row (group, id) for each class and band of its signature."""
    width = VALUE.itemsize * BAND_VALUES
    band = lambda k: F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width))
    return classes.select("id", F.explode(F.array(*[band(k) for k in range(n_bands)])).alias("group"))


def distinct_groups(keys: DataFrame) -> DataFrame:
    """The rows (group, id, members) of groups with two members or more, one group for each set of
    members: similar texts meet in most bands, and often no others do."""
    keys = keys.repartition("group")
    part = lambda k: F.sum(F.shiftrightunsigned(F.xxhash64("id", F.lit(k)), 28))
    sets = keys.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("first"),
                                     F.max("id").alias("last"), part(3).alias("a"), part(4).alias("b"))
    one = sets.where("members > 1").groupBy("members", "first", "last", "a", "b").agg(F.min("group").alias("group"))
    return keys.join(one.select("group", "members"), "group")


def ranked(keys: DataFrame) -> DataFrame:
    """``keys`` (group, id, members) with ``rank``: how many members all groups of this id have together.
    The text that others are copies of meets the most."""
    return keys.withColumn("rank", F.sum("members").over(Window.partitionBy("id")))


def candidate_links(keys: DataFrame, classes: DataFrame, needed: list[int]) -> DataFrame:
    """Links (src, dst) that join the pairs surviving the comparison in each band."""
    return links_within(keys, lambda rows: rows.join(classes.select("id", "signature"), "id"),
                        lambda group: _Survivors(group, needed))


def verified_links(docs: DataFrame, classes: DataFrame, blocks: DataFrame, needed: list[int],
                   similarity: float) -> DataFrame:
    """Links (src, dst) that join similar classes of each block, checked on full shingle sets."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    place = F.pmod(F.xxhash64("id"), F.lit(8 * blocks.count() + 1))

    def with_texts(rows: DataFrame) -> DataFrame:
        wanted = marked(texts, place, bitmap(rows.select(place.alias("number"))))
        return rows.join(classes.select("id", "signature"), "id").join(wanted, "id")

    return links_within(blocks, with_texts, lambda group: _Verified(group, needed, similarity))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id in its group."""
    n_bands = bands(similarity)
    sketches = stored(sketch(docs, n_bands), "sketches")
    set_key = ["set_a", "set_b", "n_shingles"]
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*set_key).agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")
    needed = least_matches(similarity, MISS, n_bands * BAND_VALUES)
    keys = stored(ranked(distinct_groups(in_bands(classes, n_bands))), "bands")
    candidates = stored(candidate_links(keys, classes, needed), "candidates")
    ends = lambda links: links.select(F.explode(F.array("src", "dst")).alias("id"))
    ranks = keys.groupBy("id").agg(F.first("rank").alias("rank"))
    blocks = stored(connected_components(ends(candidates), candidates).withColumnRenamed("component", "group").join(
        ranks, "id"), "blocks")
    links = stored(verified_links(docs, classes, blocks, needed, similarity), "links")
    groups = connected_components(ends(links), links)
    named = classes.drop("signature").join(groups, "id", "left").select(
        *set_key, F.coalesce("component", "id").alias("component_id"))
    return sketches.drop("signature").join(named, set_key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group at a similarity of 0.85; the smallest id of a group is kept."""
    return near_duplicates(documents(spark, data_dir), 0.85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
