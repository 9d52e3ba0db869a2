"""Secrets in texts: fixed patterns plus assignment-aware lexing.

Patterns find credentials by their look. The lexer reads source code and
configuration as name-literal pairs (escaped, joined and multi-line strings, key
blocks and markup included), follows constants from name to name, and scores
each literal by the names it ends up in: ``K = "x7.."; password = K`` marks the
literal although nothing near it says so.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import documents, per_text

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "pass": 0.7, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 1.0, "credentials": 1.0, "auth": 0.6, "bearer": 0.8, "private": 0.6, "key": 0.5,
    "signature": 0.5, "salt": 0.6, "cookie": 0.5, "dsn": 0.5,
}
#: Parts of names whose values only describe or count a secret.
HARMLESS = {"length", "len", "count", "min", "max", "name", "file", "path", "field", "type", "id", "url", "header",
            "policy", "expiry", "ttl", "label", "hint", "public"}
PLACEHOLDER = re.compile(
    r"(?i)change.?me|example|placeholder|your[_-]|dummy|xxxx+|\*\*\*+|^<[^>]*>$|\$\{[^}]*\}?|\$[A-Za-z_]\w*$|%\([^)]*\)?")

# Names are tried only where their run of characters begins, and nothing is given back once read: so time is linear.
_TARGET = re.compile(
    r"""(?<![\w.-])(?:(?![A-Za-z_])[\w.-])*+(?P<name>[A-Za-z_][\w.-]*+)["']?+\]?+[\x20\t]*+"""
    r"""(?::[\x20\t]*+[A-Za-z_][\w.]*+[\x20\t]*+=|:=|=>|={1,3}+|:)[\x20\t]*+(?:\([\x20\t]*+\n?+[\x20\t]*+)?+""")
_STRING = re.compile(
    r"""(?s)[rbfuRBFU]{0,2}(?:"{3}(?P<a>(?:[^"\\]++|\\.|"(?!""))*+)"{3}|'{3}(?P<b>(?:[^'\\]++|\\.|'(?!''))*+)'{3}"""
    r"""|"(?P<c>(?:[^"\\\n]++|\\.)*+)"|'(?P<d>(?:[^'\\\n]++|\\.)*+)'|`(?P<e>[^`]*+)`)""")
_BLOCK = re.compile(r"[|>][-+]?[\x20\t]*+\n(?P<f>(?:[\x20\t]++(?:-----[A-Z\x20]++-----|[^\s:]++)[\x20\t]*+(?:\n|\Z))++)")
_BARE = re.compile(r"""(?:\$\{[\w.-]++\}|[^\s"'`#;,()\[\]{}<])++""")
_CONSTANT = re.compile(r"[A-Za-z_][\w.]*+(?![\w/=-])")
_USED = re.compile(r"\$\{?([A-Za-z_][\w.-]*+)")
_PLUS = re.compile(r"""[\x20\t]*+(?:\\?\n[\x20\t]*+)?+(?:\+|\.\.?|&)\s*+(?=["'`A-Za-z_])""")
_NEXT = re.compile(r"""[\x20\t]*+(?:\\?\n[\x20\t]*+)?+(?=["'])""")
_NAMED = re.compile(r"[\x20\t]*+[:=]")

_TAG = re.compile(r"<([A-Za-z_][\w.:-]*+)([^<>]*+)>([^<]*+)")
_ATTRIBUTE = re.compile(r"""(?<![\w:-])(name|key|id|value)[\x20\t]*+=[\x20\t]*+(?:"([^"]*+)"|'([^']*+)')""")

_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_FRAME = re.compile(r"-----[A-Z\x20]++-----|\\[nr]")

Span = tuple[int, int]


def name_score(name: str) -> float:
    """0 to 1: how likely a variable or setting of this name holds a secret."""
    parts = [p.lower() for p in _PART.findall(name)]
    if any(p in HARMLESS for p in parts):
        return 0.0
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def value_score(value: str) -> float:
    """0 to 1: how random a literal looks (length and entropy; placeholders get 0).

    Lines of a key block count as one value. Words that mark a placeholder must
    make up a tenth of the value: long random text holds some by chance.
    """
    value = "".join(line.strip() for line in _FRAME.sub("", value).split("\n"))
    if len(value) < 8 or " " in value or 10 * sum(len(m[0]) for m in PLACEHOLDER.finditer(value)) >= len(value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(c / len(value) * math.log2(c / len(value)) for c in counts.values())
    return min(1.0, entropy / 3.0) * min(1.0, len(value) / 12)


def _expression(text: str, at: int, known: dict[str, int]) -> tuple[list[Span], list[int], int]:
    """Literals of the value that begins at ``at``, the assignments it refers to, and its end.

    A value is a string, strings and constants joined by an operator or by
    standing next to each other, an indented block, or a bare word.
    """
    if block := _BLOCK.match(text, at):
        return [block.span("f")], [], block.end()
    literals, used, end, beside = [], [], at, False
    while True:
        if found := _STRING.match(text, at):
            if beside and _NAMED.match(text, found.end()):
                break  # the name of the next pair
            literals.append(found.span(found.lastgroup))
            used += [known[n] for n in _USED.findall(found[0]) if n in known]
        elif (found := _CONSTANT.match(text, at)) and found[0] in known:
            used.append(known[found[0]])
        elif not literals and not used and (found := _BARE.match(text, at)):
            called = text[found.end() : found.end() + 1] in ("(", "[") and _CONSTANT.fullmatch(found[0])
            used += [known[n] for n in _USED.findall(found[0]) if n in known]
            return [] if called else [found.span()], used, found.end()
        else:
            break
        end = found.end()
        plus = _PLUS.match(text, end)
        beside = not plus
        follows = plus or (_NEXT.match(text, end) if literals else None)
        if not follows:
            break
        at = follows.end()
    return literals, used, end


def _settings(text: str) -> Iterator[tuple[Span, Span]]:
    """Names and literals in markup: ``<name>literal</name>``, or a tag with a name or key and a value."""
    for tag in _TAG.finditer(text):
        name, span = tag.span(1), tag.span(3)
        for attribute in _ATTRIBUTE.finditer(text, *tag.span(2)):
            if attribute[1] == "value":
                span = attribute.span(attribute.lastindex)
            else:
                name = attribute.span(attribute.lastindex)
        yield name, span


def literal_spans(text: str, least: float = 0.5) -> list[Span]:
    """Spans of literals that reach a sensitive name, directly or through constants.

    Joined literals form one value and one span, from the first to the last.
    """
    known: dict[str, int] = {}
    scores: list[float] = []
    literals: list[list[Span]] = []
    uses: list[list[int]] = []
    at = 0
    while target := _TARGET.search(text, at):
        found, used, at = _expression(text, target.end(), known)
        # A literal with spaces is no secret, but may hold code or settings with pairs of their own.
        at = next((a for a, b in found if " " in text[a:b].strip()), at)
        known[target["name"]] = len(scores)
        scores.append(name_score(target["name"]))
        literals.append(found)
        uses.append(used)
    for i in reversed(range(len(scores))):  # constants are set before they are used
        for j in uses[i]:
            scores[j] = max(scores[j], scores[i])
    names = set()
    if "</" in text or "/>" in text:
        for name, span in _settings(text):
            names.add(name)
            scores.append(name_score(text[slice(*name)]))
            literals.append([span])
    out = set()
    for score, found in zip(scores, literals, strict=True):
        if score and found:
            if score * value_score("".join(text[a:b] for a, b in found)) >= least:
                out.add((found[0][0], found[-1][1]))
            else:
                out.update(s for s in found if score * value_score(text[slice(*s)]) >= least)
    return sorted(out - names)


def spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in order; literals inside a pattern's span aren't repeated."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        found.sort()
        starts, reach = [s for s, _, _ in found], [0, *accumulate((e for _, _, e in found), max)]
        found += [(a, 3, b) for a, b in literal_spans(text) if b > reach[bisect_right(starts, a)]]
    return sorted(found)


def written(found: list[tuple[int, int, int]], kinds: tuple[str, ...]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in found)


def find_secrets(docs: DataFrame, *keep: str) -> DataFrame:
    """Secrets of every text: the columns ``keep``, then ``secrets``, an array of (start, kind, end).

    Positions are code points, the end is exclusive. Null and empty texts have
    none. Repeated rows are searched each for itself.
    """
    schema = "secrets array<struct<start: int, kind: int, end: int>>"

    def rows(texts):
        return [([{"start": a, "kind": k, "end": b} for a, k, b in spans(t)],) for t in texts]

    return per_text(docs, schema, rows, *keep)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``; null texts stay null."""
    columns = docs.columns

    def rows(texts):
        for text in texts:
            out, at = [], 0
            for start, _, end in spans(text):
                if end > at:
                    out += [text[at:start], "[secret]"] if start >= at else []
                    at = end
            yield ("".join([*out, text[at:]]),)

    others = [c for c in columns if c != "text"]
    masked = per_text(docs.withColumn("__null", F.col("text").isNull()), "__masked string", rows, *others, "__null")
    return masked.withColumn("text", F.when(~F.col("__null"), F.col("__masked"))).select(*columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of pattern spans, and all spans."""

    def rows(texts):
        for text in texts:
            found = spans(text)
            fixed = [s for s in found if s[1] < 3]
            counts = Counter(k for _, k, _ in fixed)
            digest = hashlib.sha256(written(fixed, KINDS).encode()).hexdigest()
            yield counts[0], counts[1], counts[2], digest, written(found, KINDS)

    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return per_text(documents(spark, base), schema, rows, "doc_id")
