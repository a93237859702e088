"""Text operators against brute force on small made-up documents."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import bitmaps, mixing, near_duplicates, quality, repeated_bytes, repeated_words, repeats, search
from tests.llm.conftest import DOCUMENTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {row[0]: row for row in df.collect()}


def test_quality_measurements(docs, no_docs):
    found = by_id(quality.ledger(docs))
    for doc_id, text in DOCUMENTS:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), doc_id
        assert (row.failed & 1 == 1) == (len(words) < 20)
    assert quality.ledger(no_docs).count() == 0


def test_symbols_are_counted(spark):
    rows = [(1, "#*$%&|<>"), (2, "a#b ** c"), (3, "@!^()"), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("other"))
    assert {i: r.n_symbols for i, r in by_id(quality.ledger(table)).items()} == {1: 8, 2: 3, 3: 0, 4: 0}


def test_targets_follow_weights_and_bounds(spark):
    # Made-up sources; weights 5, 2, 1 repeat in the order of names, the null source last.
    for sizes in ({"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1000, "c": 500, None: 40}, {"B": 7, "a": 900, "é": 900, "z": 0}):
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
        expected, open_, left = {}, set(order), 1.5 * sum(sizes.values())
        while open_:
            share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
            over = {s for s in open_ if share[s] > 2 * sizes[s]}
            expected |= {s: 2.0 * sizes[s] for s in over} if over else share
            left -= sum(2 * sizes[s] for s in over)
            open_ = open_ - over if over else set()
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(expected)


def test_ablation_counts_equal_a_second_pass(docs):
    recorded = quality.ledger(docs)
    for row in quality.ablation(recorded, quality.STANDARD).collect():
        others = quality.Policy("others", 1, tuple(r for r in quality.RULES if r != row.rule))
        kept = recorded.where(quality.passes(quality.STANDARD)).count()
        assert row.kept == kept
        assert row.failing_alone == recorded.where(quality.passes(others)).count() - kept


def repeated(units, window, seen):
    gone = [False] * len(units)
    for i in range(len(units) - window + 1):
        key = tuple(units[i:i + window])
        if key in seen:
            gone[i:i + window] = [True] * window
        seen.add(key)
    return gone


def test_repeated_words_match_brute_force(docs, no_docs):
    found, seen = by_id(repeated_words.remove_repeated_words(docs)), set()
    for doc_id, text in sorted(DOCUMENTS):
        words = WORD.findall(text or "")
        gone = repeated(words, 20, seen)
        assert tuple(found[doc_id]) == (doc_id, len(words), sum(gone), " ".join(
            w for w, g in zip(words, gone) if not g))
    assert repeated_words.remove_repeated_words(no_docs).count() == 0


@pytest.mark.parametrize("crowd", [0, 200, repeats.CROWD])
def test_repeated_bytes_match_brute_force(docs, no_docs, crowd):
    found, seen = by_id(repeated_bytes.remove_repeated_bytes(docs, crowd=crowd)), set()
    for doc_id, text in sorted(DOCUMENTS):
        data = (text or "").encode()
        gone = repeated(data, 100, seen)
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert tuple(found[doc_id]) == (doc_id, len(data), sum(gone), spans, bytes(
            b for b, g in zip(data, gone) if not g))
    assert repeated_bytes.remove_repeated_bytes(no_docs).count() == 0


def test_a_passage_shared_by_many_documents_is_dealt_to_many_tasks(spark):
    shared = " ".join(f"word{i}" for i in range(20))
    rows = [(k, f"{hashlib.sha512(b'a%d' % k).hexdigest()} {shared} {hashlib.sha512(b'b%d' % k).hexdigest()}")
            for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    notes = repeats.notes_on_repeats(table, repeated_bytes._read, 100, 32, crowd=1000)
    sent = repeated_bytes._deal(table, notes, 100).where("kind = 0").groupBy("task").agg(F.sum("doc_id").alias("bytes"))
    sizes = [row.bytes for row in sent.collect()]
    assert len(sizes) == repeats.tasks(table) and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_more_text_is_dealt_to_more_tasks(docs, monkeypatch):
    expected = [by_id(f(docs)) for f in (repeated_bytes.remove_repeated_bytes, repeated_words.remove_repeated_words)]
    few = repeats.tasks(docs)
    size = sum(len((row.text or "").encode()) for row in docs.collect())
    monkeypatch.setattr(repeats, "GROUP_BYTES", size // (3 * few))
    assert repeats.tasks(docs) >= 3 * few
    assert [by_id(f(docs)) for f in (repeated_bytes.remove_repeated_bytes, repeated_words.remove_repeated_words)] == expected


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"w{i}" for i in range(60))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    rows = repeated_words.remove_repeated_words(twice).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [(r.doc_id, r.n_removed) for r in rows] == [(None, 0), (1, 60), (1, 60), (2, 60)]


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_near_duplicates_match_brute_force(docs, no_docs, similarity):
    sets = {}
    for doc_id, text in DOCUMENTS:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both >= similarity * len(sets[a] | sets[b]) - 1e-9:
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_duplicates.near_duplicates(docs, similarity))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_pairs_at_the_threshold_meet_in_a_band(similarity):
    assert (1 - similarity ** near_duplicates.BAND_VALUES) ** near_duplicates.bands(similarity) <= 1e-6


@pytest.mark.parametrize("leaders", [0, 1, 3])
def test_large_groups_are_compared_in_parts_without_losing_links(spark, monkeypatch, leaders):
    for name, value in {"PART_ROWS": 6, "SLICE_ROWS": 4, "LEADERS": leaders}.items():
        monkeypatch.setattr(near_duplicates, name, value)
    words = [f"w{i}" for i in range(300)]
    chain = [" ".join(words[:k * 3] + ["edit"] + words[k * 3 + 1:]) for k in range(40)]
    # Made-up drafts: each differs from the next by 12 words, so that only neighbours are similar.
    drafts = [" ".join([f"new{i}" for i in range(k * 12)] + [f"old{i}" for i in range(k * 12, 240)]) for k in range(20)]
    table = spark.createDataFrame(list(enumerate(chain + drafts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()}
    assert found == {k: 0 if k < 40 else 40 for k in range(60)}


def test_copies_settled_by_leaders_do_not_meet_again(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_ROWS", 10)
    met = spark.sparkContext.accumulator(0)

    class Counted(near_duplicates._Survivors):
        def of(self, i):
            others = super().of(i)
            met.add(len(others))
            return others

    signature = bytes(4 * near_duplicates.BATCH)
    members = spark.range(1000).select(F.lit(7).cast("long").alias("group"), "id", F.col("id").alias("rank"))
    links = near_duplicates.links_within(members, lambda rows: rows.withColumn("signature", F.lit(signature)),
                                         lambda group: Counted(group, [near_duplicates.BATCH])).collect()
    assert {r.src for r in links} | {r.dst for r in links} == set(range(1000))
    assert met.value < 5000  # a thousand equal rows make half a million pairs


def test_large_groups_are_ranked_without_a_second_pass_over_the_bands(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLICE_ROWS", 4)
    passes, in_bands = [], near_duplicates.in_bands
    monkeypatch.setattr(near_duplicates, "in_bands", lambda *given: passes.append(given) or in_bands(*given))
    # Made-up copies of one text, each with another word changed.
    copies = [" ".join("edit" if i == 9 * k else f"w{i}" for i in range(200)) for k in range(20)]
    table = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(table).collect()} == {0}
    assert len(passes) == 1


def test_the_text_that_meets_most_others_leads_each_of_its_bands(spark):
    groups = {1: [5, 1, 2], 2: [5, 3], 3: [5, 4, 6, 7], 4: [1, 2]}
    keys = spark.createDataFrame([(g, i) for g, ids in groups.items() for i in ids], "group long, id long")
    found = near_duplicates.ranked(near_duplicates.distinct_groups(keys)).collect()
    assert {(r["group"], r["id"]): (r["members"], r["rank"]) for r in found} == {
        (g, i): (len(ids), sum(len(other) for other in groups.values() if i in other)) for g, ids in groups.items() for i in ids}


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (5, texts[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts[0], 1), (texts[1], None), (texts[2], 5)]


def test_choosing_one_row_of_each_group_does_not_shuffle_the_texts(spark, capsys):
    table = spark.createDataFrame([(k, f"text {k % 3}") for k in range(9)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_bitmaps_hold_exactly_their_numbers(spark):
    numbers = [0, 7, 8, 32766, 32767, 32768, 65535, 1 << 33, (1 << 33) + 5]
    near = spark.createDataFrame([(n + k,) for n in numbers for k in range(-2, 3) if n + k >= 0], "number long").distinct()
    bits = bitmaps.bitmap(spark.createDataFrame([(n,) for n in numbers], "number long"))
    assert sorted(r.number for r in bitmaps.marked(near, F.col("number"), bits).collect()) == numbers
    assert bitmaps.marked(near, F.col("number"), bitmaps.bitmap(near.limit(0))).count() == 0


def test_bands_with_the_same_members_are_compared_once(spark):
    groups = {1: [1, 2], 2: [1, 2], 3: [1, 2, 3], 4: [4], 5: [1, 4, 3], 6: [3, 2, 1]}
    keys = spark.createDataFrame([(g, i) for g, ids in groups.items() for i in ids], "group long, id long")
    left = {}
    for row in near_duplicates.distinct_groups(keys).collect():
        left.setdefault(row["group"], set()).add(row["id"])
    assert left == {1: {1, 2}, 3: {1, 2, 3}, 5: {1, 3, 4}}


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, f"s{i % 4}" if i % 9 else None, 5 + i % 17) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(table, F.col("size")).cache()
    by_source = mixed.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                           F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    total = sum(r[2] for r in rows)
    assert abs(sum(r.target for r in by_source) - 1.5 * total) < 1e-6 * total
    assert all(abs(r.taken - r.target) < 0.02 * r.target and r.target <= 2 * r.size for r in by_source)
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    again = mixing.mix(table.repartition(7), F.col("size"))
    assert again.exceptAll(mixed).count() == 0
    assert mixing.take(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(table.limit(0), F.col("size")).count() == 0


def test_search_equals_scoring_every_document(docs, no_docs):
    import math
    bags = {i: Counter(WORD.findall(lower(t))) for i, t in DOCUMENTS}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    held = Counter(t for b in bags.values() for t in b)
    found = search.top_k(docs, docs.withColumnRenamed("doc_id", "query_id"), 5).collect()
    for query, asked in bags.items():
        scores = {}
        for doc, bag in bags.items():
            score = sum(n * math.log(1 + (len(bags) - held[t] + 0.5) / (held[t] + 0.5)) * bag[t] * 2.2 / (
                bag[t] + 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)) for t, n in asked.items() if t in bag)
            if score:
                scores[doc] = score
        best = sorted(scores, key=lambda d: (-round(scores[d], 9), d))[:5]
        assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert search.top_k(no_docs, no_docs.withColumnRenamed("doc_id", "query_id")).count() == 0


def test_packing_a_shard_takes_little_memory_for_each_posting():
    docs, each = 4000, 250
    rng = np.random.default_rng(1)
    tracemalloc.start()
    try:
        terms = np.sort(rng.integers(0, 100_000, (docs, each), np.uint64), axis=1).ravel()
        parts = [(np.arange(docs), np.repeat(np.arange(docs, dtype=np.int32), each), terms,
                  np.ones(docs * each, np.int32), np.full(docs, each))]
        del terms
        row = search.pack_shard(parts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert row.column("n_docs")[0].as_py() == docs and not parts
    assert peak < 70 * docs * each


def test_search_reads_few_postings_of_frequent_words(monkeypatch):
    docs, rng = 3000, np.random.default_rng(3)
    tf = rng.poisson(1 / np.arange(1, 2001) ** 0.7, (docs, 2000))
    doc, term = np.nonzero(tf)
    lengths = tf.sum(axis=1)
    row = search.pack_shard([(np.arange(docs), doc.astype(np.int32), term.astype(np.uint64), tf[doc, term].astype(np.int32), lengths)])
    shard = search.Shard(row.to_pylist()[0], lengths.mean())
    weights = np.log1p((docs + 1) / ((tf > 0).sum(axis=0) + 0.5))
    impacts = tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())[:, None])
    asked = [np.flatnonzero(tf[k]) for k in range(0, docs, 100)]
    stretches, read = search.stretches, []
    monkeypatch.setattr(search, "stretches", lambda starts, sizes: read.append(sizes.sum()) or stretches(starts, sizes))
    found = list(shard.search([(terms.astype(np.uint64), weights[terms]) for terms in asked], 10))
    for terms, (ids, scores) in zip(asked, found, strict=True):
        expected = impacts[:, terms] @ weights[terms]
        assert set(ids) == set(np.argsort(-expected)[:10])
        assert np.allclose(scores, expected[ids], rtol=1e-12)
    assert sum(read) < 0.5 * sum((tf[:, terms] > 0).sum() for terms in asked)


def test_search_scores_do_not_depend_on_where_blank_documents_lie(spark):
    table = spark.createDataFrame([(1, "red fish"), (2, "blue fish"), (3, ""), (4, None)], "doc_id long, text string")
    apart = table.where("doc_id < 3").coalesce(1).union(table.where("doc_id > 2").coalesce(1))
    asked = table.where("doc_id = 1").withColumnRenamed("doc_id", "query_id")
    together, split = (sorted(map(tuple, search.top_k(t, asked).collect())) for t in (table.coalesce(1), apart))
    assert len(together) == 2 and together == split


@pytest.mark.parametrize("letters, size", [("a", 60), ("ab", 200), ("abcdefgh", 300)])
def test_longest_previous_factors(letters, size):
    depth = 20
    text = "".join(random.Random(size).choice(letters) for _ in range(size)) + "c" * 15 + "a" * 40
    data = np.frombuffer(text.encode(), np.uint8)
    suffixes = np.arange(len(text) - depth)
    ordered, shared = repeated_bytes.suffix_order(data, suffixes, depth)
    common = lambda a, b: next((k for k in range(depth) if text[a + k] != text[b + k]), depth)
    assert [text[k:k + depth] for k in ordered] == sorted(text[k:k + depth] for k in suffixes)
    assert shared.tolist() == [0] + [common(a, b) for a, b in zip(ordered, ordered[1:])]
    best = {k: max((common(k, j) for j in range(k)), default=0) for k in suffixes.tolist()}
    assert dict(zip(ordered.tolist(), repeated_bytes.previous_factors(shared, ordered).tolist())) == best
    found = repeated_bytes.previous_factors(shared, ordered, depth) >= depth
    assert dict(zip(ordered.tolist(), found.tolist())) == {k: v == depth for k, v in best.items()}
