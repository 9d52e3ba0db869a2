"""Personal data in texts: fixed patterns plus boosted trees over candidate spans.

Patterns give the certain cases. Wide generators then propose many overlapping
spans: every part of a run of number groups, and addresses spelt out in words.
Gradient-boosted trees score each from its format and context. They learn from
what the patterns accept, and from words right before a span that say what it is
("phone", "mail"). A threshold for each kind, calibrated on what the trees would add to
texts kept out of training, selects what else to redact: phone numbers without a
plus sign, say, or "joe at example dot com".
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.secrets import written
from eventide.llm.tables import checkpointed, documents, per_text

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CONTEXT = {
    "email": re.compile(r"(?i)mail|contact|write|from|to:"), "ip": re.compile(r"(?i)\bip\b|host|addr|server"),
    "card": re.compile(r"(?i)card|visa|account|pay"), "phone": re.compile(r"(?i)phone|call|tel|mobile|fax"),
}
#: Words that name a kind, right before a span of that kind.
CUES = {
    0: re.compile(r"(?i)(?:mail|contact|write)(?:\x20(?:me|us|to|is|address)){0,3}[\x20:=]{0,3}\Z"),
    3: re.compile(r"(?i)(?:phone|call|tel|mobile|fax)(?:\x20(?:me|us|at|on|is|no|number)){0,3}[\x20:.=]{0,3}\Z"),
}
_SPELT = re.compile(
    r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]++(?:\x20at\x20|\x20?[\[({]at[\])}]\x20?)[A-Z0-9-]++"
    r"(?:(?:\x20dot\x20|\x20?[\[({]dot[\])}]\x20?|\.)[A-Z0-9-]++)++")
_DATE = re.compile(r"[0-9]{4}[-.][0-9]{2}[-.][0-9]{2}|[0-9]{2}[-.][0-9]{2}[-.][0-9]{4}")
_MORE = re.compile(r"[\x20().-]{0,3}[0-9]")
_NUMBERS = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,3}[0-9])+")
_GROUP = re.compile(r"[+(]{0,2}[0-9]+")


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    """Only the digits 0-9 of a text."""
    return re.sub(r"[^0-9]", "", text)


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append((start, m.end()))
        free = m.end() if m else at + 1
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns accept, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Overlapping (start, kind, end) proposals: addresses, also spelt out, and parts of number runs up to 19 digits."""
    found = [(a, 0, b) for a, b in emails(text)]
    small = text.lower()
    if any(mark in small for mark in (" dot ", "(at)", "[at]", "{at}", "(dot)", "[dot]", "{dot}")):
        found += [(m.start(), 0, m.end()) for m in _SPELT.finditer(text)]
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        parts = [(m.start(), m.end(), len(m[0].lstrip("+("))) for m in _GROUP.finditer(text, run.start(), run.end())]
        for i, (start, _, _) in enumerate(parts):
            n = 0
            for _, end, digits in parts[i : i + 19]:  # each part has a digit
                n += digits
                if n > 19:
                    break
                found += [(start, 1, end)] if text.count(".", start, end) == 3 else []
                found += [(start, 2, end)] if n >= 13 else []
                found += [(start, 3, end)] if n >= 7 else []
    return found


def named(text: str, start: int, kind: int, end: int) -> bool:
    """Whether the words before a whole address or number say that it is of this kind."""
    if kind not in CUES or not CUES[kind].search(text, max(0, start - 40), start):
        return False
    return kind == 0 or not (_MORE.match(text, end) or end - start > 25 or _DATE.match(text, start))


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of one candidate."""
    span, digits = text[start:end], digits_of(text[start:end])
    parts = re.findall(r"[0-9]+", span)
    before, after = text[max(0, start - 2) : start], text[end : end + 2]
    return [
        *(float(kind == k) for k in range(4)), len(span), len(digits), len(parts), max(map(len, parts), default=0),
        float(span[0] == "+"), span.count("("), span.count("."), span.count("-") + span.count(" "),
        float(bool(digits) and luhn(digits)), float(all(len(p) < 4 and int(p) < 256 for p in parts)),
        float(before[-1:].isalnum()), float(bool(re.search(r"[0-9][\x20.-]?\Z|\+\Z", before))),
        float(after[:1].isalnum()), float(bool(CONTEXT[KINDS[kind]].search(text, max(0, start - 30), start))),
        float("@" in span), float(kind in CUES and bool(CUES[kind].search(text, max(0, start - 40), start))),
        float(bool(_MORE.match(text, end))), float(bool(_DATE.match(span))),
    ]


class Trees:
    """Boosted trees as flat arrays, to score NumPy rows inside tasks."""

    def __init__(self, model):
        self.weights, self.trees = list(model.treeWeights), []
        for tree in model.trees:
            nodes: list[list[float]] = []
            self._flatten(tree._java_obj.rootNode(), nodes)
            self.trees.append(np.array(nodes))

    def _flatten(self, node, nodes: list) -> int:
        at = len(nodes)
        nodes.append([-1, node.prediction(), 0, 0])
        if node.subtreeDepth():
            split = node.split()
            left, right = self._flatten(node.leftChild(), nodes), self._flatten(node.rightChild(), nodes)
            nodes[at] = [split.featureIndex(), split.threshold(), left, right]
        return at

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probability of personal data for each row."""
        margin = np.zeros(len(x))
        for weight, nodes in zip(self.weights, self.trees, strict=True):
            at = np.zeros(len(x), int)
            while (inner := nodes[at, 0] >= 0).any():
                rows, here = np.flatnonzero(inner), at[inner]
                left = x[rows, nodes[here, 0].astype(int)] <= nodes[here, 1]
                at[rows] = np.where(left, nodes[here, 2], nodes[here, 3])
            margin += weight * nodes[at, 1]
        return 1 / (1 + np.exp(-2 * margin))


def fit(docs: DataFrame, most: int = 20_000, precision: float = 0.9) -> tuple[Trees | None, list[float]]:
    """Trees and a threshold for each kind, from (``doc_id``, ``text``).

    Learns from about ``most`` candidates, an equal share for each kind and label as
    far as there are so many, drawn by a hash of document and position. A fifth of the
    texts is kept out of training. A kind's threshold is the lowest score from
    which on at least ``precision`` of what the trees would add to all those texts is
    named by the words before it (2, which no score reaches, if there is none).
    Without both accepted and rejected candidates there is nothing to learn: the
    trees are then None.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("h"))
    held = F.pmod("h", F.lit(5)) == 0

    def labelled(text):
        sure = set(pattern_spans(text))
        return [(c, int(c in sure or named(text, *c))) for c in candidates(text)]

    def rows(texts):
        for text in texts:
            yield ([{"at": c[0], "g": 2 * c[1] + y, "x": features(text, *c), "y": float(y)} for c, y in labelled(text)],)

    found = per_text(docs.where(~held), "c array<struct<at: int, g: int, x: array<double>, y: double>>", rows, "h")
    found = checkpointed(found.select("h", F.explode("c").alias("c")).select("h", "c.*"))
    counts = {r.g: r["count"] for r in found.groupBy("g").count().collect()}  # a row for each kind and label
    share = F.array(*(F.lit(min(1.0, most / 8 / counts.get(g, 1))) for g in range(8)))
    drawn = F.pmod(F.xxhash64("h", "at", "g", "x"), F.lit(1 << 30)) < share[F.col("g")] * (1 << 30)
    sample = checkpointed(found.where(drawn).select("x", "y"))
    if sample.select("y").distinct().count() < 2:
        return None, [2.0] * 4
    train = sample.select(array_to_vector("x").alias("features"), F.col("y").alias("label"))
    trees = Trees(GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(train.coalesce(1)))

    def added(texts):
        for text in texts:
            yield ([{"kind": c[1], "score": int(1000 * score), "y": int(named(text, *c))}
                    for score, c in additions(text, pattern_spans(text), trees, [0.5] * 4)],)

    chosen = per_text(docs.where(held), "c array<struct<kind: int, score: int, y: int>>", added)
    scores = chosen.select(F.explode("c").alias("c")).groupBy("c.kind", "c.score").agg(
        F.count("*").alias("n"), F.sum("c.y").alias("right")).collect()  # at most a row for each kind and thousandth
    limits = []
    for kind in range(4):
        limit, n, right = 2.0, 0, 0
        for r in sorted((r for r in scores if r.kind == kind), key=lambda r: -r.score):
            n, right = n + r.n, right + r.right
            limit = r.score / 1000 if right >= precision * n else limit
        limits.append(limit)
    return trees, limits


def additions(text: str, taken: list[tuple[int, int, int]], trees: Trees, limits: list[float]
              ) -> list[tuple[float, tuple[int, int, int]]]:
    """The best-scored candidates that overlap neither ``taken`` nor each other, with their scores."""
    covered = bytearray(len(text))
    for start, _, end in taken:
        covered[start:end] = b"\1" * (end - start)
    free = [c for c in candidates(text) if covered.find(1, c[0], c[2]) < 0]
    if not free:
        return []
    out = []
    scores = trees(np.array([features(text, *c) for c in free]))
    for score, c in sorted(zip(scores.tolist(), free, strict=True), key=lambda s: (-s[0], s[1][0] - s[1][2], s[1])):
        if score >= limits[c[1]] and covered.find(1, c[0], c[2]) < 0:
            out.append((score, c))
            covered[c[0] : c[2]] = b"\1" * (c[2] - c[0])
    return out


def spans(text: str, trees: Trees | None, limits: list[float]) -> list[tuple[int, int, int]]:
    """Pattern spans, and what the trees add to them."""
    taken = pattern_spans(text)
    return sorted(taken + [c for _, c in additions(text, taken, trees, limits)]) if trees else taken


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by pattern, a digest of pattern spans, and all spans.

    Null and empty texts have none; repeated rows are searched each for itself.
    Positions are code points, ends are exclusive.
    """
    docs = documents(spark, base)
    trees, limits = fit(docs)

    def rows(texts):
        for text in texts:
            sure = pattern_spans(text)
            counts = Counter(k for _, k, _ in sure)
            digest = hashlib.sha256(written(sure, KINDS).encode()).hexdigest()
            yield *(counts[k] for k in range(4)), digest, written(spans(text, trees, limits), KINDS)

    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return per_text(docs, schema, rows, "doc_id")
