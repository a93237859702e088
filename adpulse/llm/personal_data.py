"""Personal data in texts: fixed patterns, and a semi-Markov conditional random
field for the forms that the patterns miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers;
what they find always stays.  The random field scores whole candidate spans of up
to ``MOST_TOKENS`` tokens (digit groups, separators, checksums) for every kind, and
a dynamic program picks the best way to cut a passage into spans and other tokens.
It is fitted to the corpus's own pattern matches, to rewritten forms of them (a
phone number without its plus sign, a spaced-out address) and to near misses (a
card number with a wrong check digit), from at most ``SAMPLE_DOCS`` documents.

Null and empty texts have no spans.  Offsets count code points, ends excluded.
Without any match to learn from, only the patterns speak.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.tables import documents

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_NAME, EMAIL_HOST = re.compile(r"[A-Za-z0-9._%+-]*"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"\S+")
MARK = re.compile(r"[0-9@]")

MOST_TOKENS = 7  # an IP address with blanks around its dots
SAMPLE_DOCS = 400
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans that EMAIL matches, found from each at sign outwards: first the host after it, then
    the name before it, so that a long text without an address is read only once."""
    at, free = text.find("@"), 0
    while at >= 0:
        host = EMAIL_HOST.match(text, at + 1)
        name = EMAIL_NAME.match(text[free:at][::-1]).end() if host else 0
        if name:
            yield at - name, host.end()
        free = host.end() if name else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by kind and start."""
    found = [(*span, "email") for span in _emails(text)]
    if MARK.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4
                                                                      for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens (start, end) that cover every span of up to ``MOST_TOKENS`` tokens
    with a digit or an at sign.  No such span reaches into two runs."""
    near, last = MOST_TOKENS - 1, 0
    mark = MARK.search(text)
    while mark:
        start = mark.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        for _ in range(near):
            while start > last and text[start - 1].isspace():
                start -= 1
            while start > last and not text[start - 1].isspace():
                start -= 1
        tokens, marked = [], 0
        for token in TOKEN.finditer(text, start):
            if token.end() > mark.start() and MARK.search(token[0]):
                marked = len(tokens) + 1
            elif marked and len(tokens) - marked >= 2 * near:
                break
            tokens.append(token.span())
        tokens = tokens[:marked + near]
        yield tokens
        last = tokens[-1][1]
        mark = MARK.search(text, last)


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation that a sentence puts around it."""
    while end > start + 1 and text[end - 1] in ".,;:!?\"')]}" and not (text[end - 1] == ")" and "(" in text[start:end]):
        end -= 1
    while start < end - 1 and text[start] in "\"'[{":
        start += 1
    return start, end


def features(span: str) -> list[str]:
    """What the model sees of a whole span."""
    groups = re.findall("[0-9]+", span)
    n = sum(map(len, groups))
    checked = luhn("".join(groups)) if 16 <= n <= 19 else None
    quad = len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)
    address = re.fullmatch(r"[\w.%+-]+\s*@\s*[\w-]+(\.[\w-]+)+", span) is not None
    separators = "".join(sorted(set(re.sub(r"\w", "", span))))[:6]
    letters = bool(re.search(r"[^\W\d_]", span))
    return ["any", f"digits {min(n, 20)}", f"groups {'-'.join(str(len(g)) for g in groups[:6])}",
            f"separators {separators} {letters}", f"letters {letters}", f"address {address}", f"quad {quad} {letters}",
            f"check {checked} {letters}", f"blank ends {span[:1].isalpha()} {span[-1:].isalpha()} {address}"]


def candidates(text: str, tokens: list[tuple[int, int]]) -> dict[tuple[int, int], list[str]]:
    """Features of each span of tokens [i, j) that has a digit or an at sign."""
    found, mark = {}, len(tokens)
    for i in range(len(tokens) - 1, -1, -1):
        mark = i if MARK.search(text, *tokens[i]) else mark
        for j in range(mark + 1, min(i + MOST_TOKENS, len(tokens)) + 1):
            start, end = _trim(text, tokens[i][0], tokens[j - 1][1])
            found[i, j] = features(text[start:end])
    return found


class SpanModel:
    """Scores of whole spans by kind; a token outside every span scores 0."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def scores(self, spans: dict[tuple[int, int], list[str]]) -> dict[tuple[int, int], list[float]]:
        """Scores by kind of each candidate span."""
        return {at: [sum(self.weights.get((kind, f), 0.0) for f in seen) for kind in KINDS] for at, seen in spans.items()}

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        """The best cut of a passage into spans and single other tokens."""
        total, chosen = [0.0], [None]
        scored = self.scores(candidates(text, tokens))
        for j in range(1, len(tokens) + 1):
            total.append(total[j - 1])
            chosen.append(None)
            for i in range(max(0, j - MOST_TOKENS), j):
                for kind, score in zip(KINDS, scored.get((i, j), ())):
                    if total[i] + score > total[j]:
                        total[j], chosen[j] = total[i] + score, (i, kind)
        spans, j = [], len(tokens)
        while j:
            if chosen[j]:
                i, kind = chosen[j]
                spans.append((*_trim(text, tokens[i][0], tokens[j - 1][1]), kind))
                j = i
            else:
                j -= 1
        return spans[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]], passes: int = 12,
            rate: float = 0.5, decay: float = 1e-3) -> "SpanModel":
        """Climb the likelihood of the marked spans (token ranges and kinds) of each passage."""
        weights, squares = defaultdict(float, self.weights), defaultdict(lambda: 1e-6)
        self.weights = weights
        order = random.Random(5)
        examples = [(candidates(text, tokens), len(tokens), marked) for text, tokens, marked in examples]
        for _ in range(passes):
            order.shuffle(examples)
            for spans, n, marked in examples:
                scored = self.scores(spans)
                ahead, behind = [0.0] + [0.0] * n, [0.0] * (n + 1)
                parts = lambda i, j: scored.get((i, j), ())
                for j in range(1, n + 1):
                    ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + s for i in range(max(0, j - MOST_TOKENS), j)
                                                         for s in parts(i, j))])
                for i in range(n - 1, -1, -1):
                    behind[i] = _log_sum([behind[i + 1], *(behind[j] + s for j in range(i + 1, min(n, i + MOST_TOKENS) + 1)
                                                           for s in parts(i, j))])
                change: dict[tuple[str, str], float] = defaultdict(float)
                for (i, j), values in scored.items():
                    for kind, score in zip(KINDS, values):
                        miss = ((i, j, kind) in marked) - math.exp(ahead[i] + score + behind[j] - ahead[n])
                        if abs(miss) > 1e-4:
                            for f in spans[i, j]:
                                change[kind, f] += miss
                for key, step in change.items():
                    step -= decay * weights[key]
                    squares[key] += step * step
                    weights[key] += rate * step / math.sqrt(squares[key])
        self.weights = dict(weights)
        return self


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _variants(kind: str, span: str, pick: random.Random) -> Iterator[tuple[str, bool]]:
    """Other spellings of a match, and whether they still are personal data."""
    if kind == "email":
        yield span.replace("@", " @ "), True
        yield span.split("@")[0] + "@", False
    elif kind == "ip":
        yield span.replace(".", "[.]"), True
        yield span.replace(".", " . "), True
        yield span.replace(".", ".9", 1).replace(".", ".7", 1), False
        yield ".".join(span.split(".")[:pick.choice((2, 3))]), False
    elif kind == "card":
        groups = [span[i:i + 4] for i in range(0, len(span), 4)]
        yield pick.choice((".", "/")).join(groups), True
        yield span[:-1] + str((int(span[-1]) + pick.randint(1, 9)) % 10), False
        yield span[:pick.randint(1, 7)], False
    else:
        local = re.sub(r"^\+[0-9]+[\x20.-]*", "", span)
        yield local, 7 < len(_digits(local)) < 12
        digits = _digits(span)
        yield f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", False


def examples(texts: list[str]) -> list[tuple[str, list[tuple[int, int]], set[tuple[int, int, str]]]]:
    """Passages of some texts with their marked spans, as they are and rewritten."""
    pick, found = random.Random(3), []

    def add(text: str, spans: list[Span]) -> None:
        for tokens in passages(text):
            marked = set()
            for start, end, kind in spans:
                inside = [k for k, (a, b) in enumerate(tokens) if a < end and b > start]
                if inside and len(inside) <= MOST_TOKENS:
                    marked.add((inside[0], inside[-1] + 1, kind))
            if len(tokens) <= 40:
                found.append((text, tokens, marked))

    for text in texts:
        spans = pattern_spans(text)
        for start, end, kind in spans:
            left, right = text[max(0, start - 40):start], text[end:end + 40]
            if MARK.search(left + right):
                continue
            add(left + text[start:end] + right, [(len(left), len(left) + end - start, kind)])
            for other, personal in _variants(kind, text[start:end], pick):
                add(left + other + right, [(len(left), len(left) + len(other), kind)] if personal else [])
        others = [tokens for tokens in passages(text)
                  if not any(start < tokens[-1][1] and end > tokens[0][0] for start, end, _ in spans)]
        for tokens in others[:3]:
            add(text[tokens[0][0]:tokens[:40][-1][1]], [])
    return found


def fit_model(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> SpanModel:
    """A model learned from at most ``sample_docs`` documents with a digit or an at sign,
    picked by a hash of their ids."""
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("doc_id", "text").alias("place"))
    # Tasks send only hashes to find the last one in the sample; then its texts alone are read.
    last = marked.select("place").orderBy("place").limit(sample_docs).agg(F.max("place")).first()[0]
    if last is None:
        return SpanModel()
    sample = marked.where(F.col("place") <= last).limit(sample_docs).collect()
    return SpanModel().fit(examples([row.text for row in sorted(sample, key=lambda row: (row.place, row.text))]))


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and these with the model's further spans, by kind and start."""
    base = pattern_spans(text)
    more = [s for tokens in passages(text) for s in model.best(text, tokens)
            if not any(s[0] < end and s[1] > start for start, end, _ in base)] if model.weights else []
    return base, sorted(base + more, key=lambda s: (KINDS.index(s[2]), s[0]))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, ``base`` and ``spans``, each ``kind:start:end`` joined by commas."""
    def told(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(t.as_py() or "", model) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([told(b) for b, _ in found], pa.string()),
                 pa.array([told(s) for _, s in found], pa.string())], ["doc_id", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base string, spans string")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets."""
    def clean(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for start, end, kind in sorted(all_spans(text, model)[1]):
            if end > at:
                out += [text[at:max(start, at)], f"<{kind}>" if start >= at else ""]
                at = end
        return "".join(out) + text[at:]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(
                [clean(t.as_py()) for t in batch.column("text")], batch.schema.field(at).type))

    return docs.mapInArrow(rows, docs.schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and digest of the pattern spans, and all spans."""
    docs = documents(spark, data_dir)
    found = find_personal_data(docs, fit_model(docs))
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
