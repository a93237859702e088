"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

A text is cut where no piece can reach across (before blanks and line ends), and
every distinct cut is encoded once per batch.  All cuts are merged side by side
in flat arrays: each round looks up the rank of every neighbouring pair, takes
the lowest rank in each cut, merges its occurrences from the left, and closes the
gaps; cuts without a known pair leave.  An occurrence after which a new pair would
come first ends its cut's round, so the result is that of merging one by one.

Null and empty texts have no ids and decode to the empty string.  A text's length
is bounded only by the row size that Spark can hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.hashing import slices
from adpulse.llm.tables import documents, tokenizer_file

BLANK = "▁"
CUT = "\ud800"  # a lone surrogate, which no valid text holds
NONE = np.iinfo(np.int32).max
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
CACHED_CUTS = 200_000


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback, a dummy
    prefix and no text normalisation."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        with open(path, "rb") as file:
            model = proto.ModelProto.FromString(file.read())
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(p.type not in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in model.pieces)):
            raise ValueError("only plain BPE models with a dummy prefix are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.surfaces = [p.piece if p.type == NORMAL else "" for p in model.pieces]
        self.first_byte = next(i for i, p in enumerate(model.pieces) if p.type == BYTE)
        self.size = len(model.pieces)
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.breaks_lines = not any("\n" in p for p in ids)
        # Symbols: a piece's id, or for a character without a piece its code point after all ids.
        self.symbols = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        scores = sorted({model.pieces[i].score for i in ids.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        symbol = lambda s: int(self.symbols[ord(s)]) if len(s) == 1 else ids.get(s)
        pairs = {}
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                left, right = symbol(piece[:k]), symbol(piece[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (ranks[model.pieces[i].score], i)
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k][0] for k in self.pair_keys.tolist()] + [NONE], np.int32)
        self.pair_ids = np.array([pairs[k][1] for k in self.pair_keys.tolist()] + [0], np.int32)
        self.decimals = list(map(str, range(self.size)))
        self.known: dict[str, tuple[str, str]] = {}

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; NONE for pairs that form no piece."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        at[self.pair_keys[np.minimum(at, len(self.pair_keys) - 1)] != keys] = len(self.pair_keys)
        return self.pair_ranks[at], self.pair_ids[at]

    def merge(self, cuts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all cuts after merging, and the index where each cut begins."""
        lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
        chars = np.frombuffer("".join(cuts).encode("utf-32-le"), np.uint32)
        symbols, cut = self.symbols[chars], np.repeat(np.arange(len(cuts)), lengths)
        ranks, merged = self._lookup(symbols, np.append(symbols[1:], 0))
        ranks[np.append(cut[1:] != cut[:-1], True)] = NONE
        state, done = (symbols, cut, ranks, merged), []
        while len(state[0]):
            symbols, cut, ranks, merged = state
            starts = np.flatnonzero(np.append(True, cut[1:] != cut[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(cut))))
            open_ = best != NONE
            done.append((cut[~open_], symbols[~open_]))
            state = tuple(x[open_] for x in state)
            if len(state[0]):
                state = self._merge_lowest(*state, best[open_])
        where, out = (np.concatenate(x) for x in zip(*done)) if done else (cut, symbols)
        order = np.argsort(where, kind="stable")
        return out[order], np.searchsorted(where[order], np.arange(len(cuts)))

    def _merge_lowest(self, symbols, cut, ranks, merged, best):
        """One round: merge the best pair of every cut and renew the ranks beside it."""
        hits = np.flatnonzero(ranks == best)
        run = np.append(True, np.diff(hits) != 1)
        hits = hits[(hits - np.maximum.accumulate(np.where(run, hits, 0))) % 2 == 0]
        # What stands beside each merged pair just after its merge.
        piece, last = merged[hits], len(symbols) - 1
        joined = np.append(False, np.diff(hits) == 2)
        left_at = np.maximum(hits - 1 - joined, 0)
        before = symbols[left_at]
        before[joined] = piece[np.flatnonzero(joined) - 1]
        right_at = np.minimum(hits + 2, last)
        left, left_piece = self._lookup(before, piece)
        left[(hits == 0) | (cut[left_at] != cut[hits])] = NONE
        right, right_piece = self._lookup(piece, symbols[right_at])
        right[(hits + 2 > last) | (cut[right_at] != cut[hits])] = NONE
        stops = np.minimum(left, right) <= best[hits]
        if stops.any():
            passed = np.cumsum(stops) - stops
            first = np.append(True, np.diff(cut[hits]) != 0)
            kept = passed == np.maximum.accumulate(np.where(first, passed, 0))
            hits, piece, left_at, left, left_piece, right, right_piece = (
                x[kept] for x in (hits, piece, left_at, left, left_piece, right, right_piece))
        symbols[hits], ranks[hits], merged[hits] = piece, right, right_piece
        beside = cut[left_at] == cut[hits]
        beside &= hits > 0
        ranks[left_at[beside]], merged[left_at[beside]] = left[beside], left_piece[beside]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        return symbols[keep], cut[keep], ranks[keep], merged[keep]

    def cuts(self, text: str) -> list[str]:
        if not text:
            return []
        if BLANK in text or "  " in text or text[0] == " ":
            return re.findall(f"{BLANK}+[^{BLANK}]*", BLANK + text.replace(" ", BLANK))
        text = text.replace(" ", CUT + BLANK)
        return (BLANK + (text.replace("\n", CUT + "\n") if self.breaks_lines else text)).split(CUT)

    def learn(self, cuts: set[str]) -> None:
        """Encode the cuts that are not known yet: their ids in decimal and their text."""
        if len(self.known) > CACHED_CUTS:
            self.known.clear()
        new = list(cuts - self.known.keys())
        if not new:
            return
        symbols, starts = self.merge(new)
        ends = np.append(starts[1:], len(symbols)).tolist()
        odd = np.flatnonzero((symbols >= self.size) | (symbols < self.first_byte + 256))
        odd = set(np.searchsorted(starts, odd, "right").tolist())
        symbols = symbols.tolist()
        surfaces, decimals = self.surfaces.__getitem__, self.decimals.__getitem__
        for k, (text, start, end) in enumerate(zip(new, starts.tolist(), ends), 1):
            ids = symbols[start:end]
            if k in odd:
                ids = [i for s in ids for i in ([s] if s < self.size else [
                    b + self.first_byte for b in chr(s - self.size).encode()])]
                decoded = self.decode_pieces(ids)
            else:
                decoded = "".join(map(surfaces, ids)).replace(BLANK, " ")
            self.known[text] = ",".join(map(decimals, ids)), decoded

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, as the sentencepiece library gives them."""
        cut = [self.cuts(text) for text in texts]
        self.learn({c for cuts in cut for c in cuts})
        return [[int(i) for c in cuts for i in self.known[c][0].split(",")] for cuts in cut]

    def decode_pieces(self, ids: list[int]) -> str:
        """Text of some ids, with the blank that a leading piece stands for."""
        out, surfaces, low = [], self.surfaces, self.first_byte
        run = bytearray()
        for i in ids:
            if low <= i < low + 256:
                run.append(i - low)
                continue
            if run:
                out.append(run.decode("utf-8", "replace"))
                run.clear()
            out.append(surfaces[i])
        return ("".join(out) + run.decode("utf-8", "replace")).replace(BLANK, " ")

    def decode(self, ids: list[int]) -> str:
        """Text of a whole encoded text: the dummy prefix is taken away."""
        return self.decode_pieces(ids).removeprefix(" ")


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, ``ids`` (decimal, joined by commas), ``n_tokens``
    and ``decoded``, the text that the ids decode to."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(model_path)
        for batch in slices(batches):
            cut = [model.cuts(text or "") for text in batch.column("text").to_pylist()]
            model.learn({c for cuts in cut for c in cuts})
            known = model.known
            ids, decoded = [], []
            for cuts in cut:
                found = [known[c] for c in cuts]
                ids.append(",".join([x[0] for x in found]))
                decoded.append("".join([x[1] for x in found]).removeprefix(" "))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.string()),
                 pa.array([x.count(",") + 1 if x else 0 for x in ids], pa.int64()),
                 pa.array(decoded, pa.string())], ["doc_id", "ids", "n_tokens", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids string, n_tokens long, decoded string")


def encoded_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, digests of its ids and of the text decoded from them."""
    encoded = encode_documents(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
