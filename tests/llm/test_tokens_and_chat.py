"""Tokenizers against their libraries, and formats against exact round trips."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import chat, personal_data, pieces, wavelet
from tests.llm.conftest import DOCUMENTS

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
#: Made up to reach byte fallback, runs of blanks, merges that overlap and very long words.
ODD_TEXTS = ["", " ", "  two  blanks ", "\n\n x", "a" * 5000, "ab" * 3000, "▁ ▁▁", "<s> </s> <0x41>", "\x00 \r\n 😀é",
             "日本語のテキスト" * 50, "don't we'll <|endoftext|>x", "İstanbul ΑΣ ﬁ ½"]


@needs_tokenizers
def test_pieces_equal_the_library():
    codec = pieces.PieceCodec(os.path.join(FOLDER, "piece_bpe_32k.model"))
    pick = random.Random(1)
    texts = ODD_TEXTS + [t or "" for _, t in DOCUMENTS] + [
        "".join(pick.choice(letters) for _ in range(200)) for letters in ("ab ", "tion er", "the \nin") for _ in range(50)]
    expected = codec.library.encode(texts)
    assert codec.encode(texts) == expected
    assert codec.encode(texts) == expected  # now every cut is known
    assert codec.encode([]) == [] and codec.encode(["", ""]) == [[], []]
    assert [codec.decode(ids) for ids in expected] == [codec.library.decode(ids) for ids in expected]


@needs_tokenizers
def test_token_store_reads_back_what_the_library_encodes(spark, docs, no_docs, tmp_out):
    from tokenizers import Tokenizer
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    rows = DOCUMENTS + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    wavelet.write_shards(table, f"{tmp_out}/shards", path, shard_ids=500)
    found = wavelet.read_shards(spark, f"{tmp_out}/shards").orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(path), 0
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: r[0]), found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [wavelet.END_ID]
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, len(ids), ids)
        at += len(ids)
    wavelet.write_shards(no_docs, f"{tmp_out}/none", path)
    assert wavelet.read_shards(spark, f"{tmp_out}/none").count() == 0


@pytest.mark.parametrize("length, most", [(0, 5), (1, 1), (512, 9), (513, 70000), (3000, 40)])
def test_wavelet_matrix_access_rank_and_select(length, most):
    values = np.random.default_rng(length).integers(0, most, length).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(values)
    assert (matrix.values() == values).all() and (matrix.access(np.arange(length)) == values).all()
    for value in {*values[:10].tolist(), most + 1}:
        places = np.flatnonzero(values == value)
        assert matrix.rank(value, length // 2) == (places < length // 2).sum()
        assert [matrix.select(value, k) for k in range(len(places) + 1)] == [*places.tolist(), -1]


def test_chat_round_trip(spark):
    # Made-up turns that imitate control strings, with missing and repeated values.
    turns = [(1, 0, "user", "<|turn|>x<||next|><|end|>"), (1, 1, "user", "<<|"), (1, 2, "assistant", "|<|end|>\n\n"),
             (1, 3, "assistant", None), (1, 3, "assistant", None), (2, None, None, None), (None, 1, "assi<|stant", "q<"),
             (3, 0, "assistant\nuser\n", "a\nb"), (3, 1, "<|line|>\n", "<|line|>"), (3, 2, "assistant", "é<|"), (3, 3, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    formatted = chat.format_conversations(table)
    found = {r.conv_id: r for r in formatted.withColumn("back", chat.read_turns(F.col("formatted"))).collect()}
    told = {r.conv_id: r for r in chat.formatted_digests(table).collect()}
    for conv in (1, 2, 3, None):
        expected = [(t[2] or "", t[3] or "") for t in turns if t[0] == conv]
        trained = "".join(text for role, text in expected if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(told[conv])[1:] == (len(expected), sha("".join(f"{role}\n{text}\n" for role, text in expected)),
                                         len(trained), sha(trained), len(found[conv].formatted))
        assert [tuple(t) for t in found[conv].back] == expected
        assert "".join(s.text for s in found[conv].segments) == found[conv].formatted
        assert sum(s.loss for s in found[conv].segments) == sum(role == "assistant" for role, _ in expected)
    assert found[1].formatted.count(chat.TURN) == 2
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


#: Made-up personal data and things that only look like it.
PERSONAL = ["ann.lee{k}@mail.example.com", "+1 (98{k}) 555-248{k}", "10.2{k}.3.{k}4", "4539148803436467"]
FILLER = "and so the story goes on for many more words without end"
SPACED_OUT = {"room 12 bob @ mail.example.com": "bob @ mail.example.com", "call +49 30 / 1234567 now": "+49 30 / 1234567",
              "host 192 . 168 . 1 . 1 is up": "192 . 168 . 1 . 1"}
HARMLESS = ["on 2024-01-02 at 12:30", "1,234.56 for 17 items", "version 4.0.1", "order 4539148803436468", "a@b"]


def test_every_short_span_with_a_mark_is_a_candidate():
    for marks in ([0], [12], [3, 5], [0, 8, 16], [2, 13], [2, 14], [1, 30]):
        words = ["7" if k in marks else "word" for k in range(32)]
        text, most = " ".join(words), personal_data.MOST_TOKENS
        found = [(tokens[i][0], tokens[j - 1][1]) for tokens in personal_data.passages(text)
                 for i, j in personal_data.candidates(text, tokens)]
        ends = [m.span() for m in personal_data.TOKEN.finditer(text)]
        assert sorted(found) == [(ends[i][0], ends[j - 1][1]) for i in range(32) for j in range(i + 1, min(i + most, 32) + 1)
                                 if "7" in words[i:j]]


def test_personal_data(spark):
    rows = [(4 * k + i, f"{FILLER} {text.replace('{k}', str(k))} {FILLER} {HARMLESS[k % 5]}")
            for k in range(1, 9) for i, text in enumerate(PERSONAL)]
    table = spark.createDataFrame(rows + [(90, None), (91, "")], "doc_id long, text string")
    model = personal_data.fit_model(table)
    for text, kind in (("call (981) 555-2481 now", "phone"), ("ask bob @ mail.example.com", "email")):
        assert [s[2] for s in personal_data.all_spans(text, model)[1]] == [kind]
    for text, span in SPACED_OUT.items():
        assert span in [text[start:end] for start, end, _ in personal_data.all_spans(text, model)[1]]
    for text in HARMLESS:
        assert personal_data.all_spans(text, model)[1] == []
    found = {r.doc_id: r for r in personal_data.find_personal_data(table, model).collect()}
    assert found[90].spans == found[91].spans == ""
    assert all(set(filter(None, r.base.split(","))) <= set(r.spans.split(",")) for r in found.values())
    assert sum(len(r.base.split(",")) for r in found.values() if r.base) == len(rows)
    hidden = personal_data.redact(table, model)
    assert hidden.where("text rlike 'example|555|4539148803436467'").count() == 0
    assert hidden.where("text rlike '<(email|ip|card|phone)>'").count() == len(rows)
    assert personal_data.fit_model(table.limit(0)).weights == {}


def test_emails_are_those_of_the_plain_pattern():
    pick = random.Random(4)
    texts = ["".join(pick.choice("ab.@@-_ %é1") for _ in range(40)) for _ in range(3000)] + ["a@b.c@d.e", "@a.b", "x@y@z.com"]
    for text in texts:
        assert list(personal_data._emails(text)) == [m.span() for m in personal_data.EMAIL.finditer(text)], text
    start = time.monotonic()
    long = "a" * 1_000_000
    text = f"{long}@ {long}@{long} {long}@x.org"
    assert list(personal_data._emails(text)) == [(text.rindex(" ") + 1, len(text))]
    assert time.monotonic() - start < 5


def test_long_spans_are_candidates_too():
    text = "see " + "x1" * 500 + " now"
    (tokens,) = personal_data.passages(text)
    assert (4, 1004) in [(tokens[i][0], tokens[j - 1][1]) for i, j in personal_data.candidates(text, tokens)]
