"""Manifest, conversation trie and exact copies against plain Python versions.

All texts, turns and ids are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.llm import exact_copies, manifest, prefix_trie
from tests.llm import plain

RECORD = "doc_id long, source string, lang string, n_chars long, text string"


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("size, reach", [(0, 1), (1, 1), (3000, 1), (3000, 5), (3000, 3000)])
def test_subtree_sums_of_chains_and_bushes(size, reach):
    pick = random.Random(size + reach)
    parents = [-1 if pick.random() < 0.002 else pick.randrange(max(0, k - reach), k) if k else -1 for k in range(size)]
    values = [[pick.randrange(9) for _ in range(size)] for _ in range(2)]
    expected = [v[:] for v in values]
    for node in reversed(range(size)):
        if parents[node] >= 0:
            for sums in expected:
                sums[parents[node]] += sums[node]
    assert prefix_trie.subtree_sums(parents, values) == expected


def test_trie_of_conversations_that_share_turns(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CUT", 4)  # so that busy nodes go through several passes
    pick = random.Random(5)
    turns = [(conv_id, k, pick.choice(["user", "assistant"]), pick.choice(["hi", "hi", "ümlaut 😀", ""]))
             for conv_id in range(-5, 80) for k in range(pick.choice([1, 2, 6]))]
    turns += [(200, k, "user", "hi") for k in range(150)] + [(None, 1, "user", "hi"), (None, None, None, None)]
    turns += [(201, 0, "user", None), (201, 0, "user", None), (202, 0, "use", "rhi"), (203, None, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    expected = defaultdict(list)
    for conv_id, turn, role, text in turns:
        expected[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    expected = {conv_id: [(r, t) for _, _, r, t in sorted(rows)] for conv_id, rows in expected.items()}
    bare = spark.sql("SELECT 900L AS conv_id, slice(array(named_struct('role', '', 'text', '')), 1, 0) AS turns")
    conversations = prefix_trie.collect_turns(table.withColumn("node", F.lit("other"))).unionByName(bare)
    found = prefix_trie.prefix_trie(conversations.withColumns({"depth": F.lit("x"), "rank": F.lit(None)}))
    assert sorted_rows(found) == plain.trie(expected | {900: []})
    assert prefix_trie.prefix_trie(prefix_trie.collect_turns(table.limit(0))).count() == 0


def test_manifest_proofs_and_changed_records(spark):
    pick = random.Random(6)
    rows = [(k, pick.choice(["a", None]), "en" if k % 9 else pick.choice([None, "", "de", "é"]), k, f"Text {k}")
            for k in range(700)]
    rows += [(None, None, None, None, None), (7, "a", "en", 1, ""), (7, "a", "en", 1, ""), (-1, "a", "zz", 1, "x" * 100_000)]
    docs = spark.createDataFrame(rows, RECORD).repartition(3).withColumns({"tree": F.lit(1), "digest": F.lit("x")})
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.check_records(docs, manifest.record_digest(text=changed))
    expected = plain.manifest(rows, lambda r: r[4].lower() if r[0] is not None and r[0] % 3 == 0 else r[4])
    assert sorted_rows(found) == expected
    one = docs.where("doc_id = -1")
    assert sorted_rows(manifest.check_records(one, manifest.record_digest())) == plain.manifest(rows[-1:], lambda r: r[4])
    assert manifest.check_records(docs.limit(0), manifest.record_digest()).count() == 0


def copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(((doc_id, max(groups[text or ""]), len(groups[text or ""]), doc_id == max(groups[text or ""]))
                   for doc_id, text in rows), key=repr)


@pytest.mark.parametrize("letters", [64, 1])
def test_exact_copies_as_files_arrive(spark, tmp_out, letters):
    """With one letter of the digest, most hits are different texts."""
    digest = lambda text: F.substring(F.sha2(text, 256), 1, letters)
    first = [(k, f"text {k % 40}") for k in range(100)] + [(200, None), (201, ""), (202, " "), (203, "é" * 50_000)]
    later = [(k, f"text {k % 50}") for k in range(-60, 0)] + [(500, "text 3"), (501, "Text 3"), (502, "é" * 50_000)]
    for rows, held in ((first, first), (later, first + later)):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        table.withColumns({"place": F.lit(1), "n": F.lit("x")}).repartition(3).write.mode("append").parquet(f"{tmp_out}/docs")
        found = exact_copies.find_copies(spark, f"{tmp_out}/docs", f"{tmp_out}/state", digest, batch_bytes=1)
        assert sorted_rows(found.drop("digest")) == copies(held)


def test_one_of_several_rows_without_an_id_stays(spark, tmp_out, no_docs):
    rows = [(None, "same"), (None, "same"), (4, "other"), (4, "other")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(2).write.parquet(f"{tmp_out}/docs")
    found = exact_copies.find_copies(spark, f"{tmp_out}/docs", f"{tmp_out}/state").drop("digest")
    assert sorted_rows(found) == [(4, 4, 2, False), (4, 4, 2, True), (None, None, 2, False), (None, None, 2, True)]
    no_docs.write.parquet(f"{tmp_out}/none")
    assert exact_copies.find_copies(spark, f"{tmp_out}/none", f"{tmp_out}/no_state").count() == 0
