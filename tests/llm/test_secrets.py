"""Secrets in source code, settings and markup. All credentials are made up for the tests."""

import random
import re

import pytest

from eventide.llm import secrets

KEY = "x7Gh2kLm9QwErT5z"


@pytest.mark.parametrize(("text", "want"), [
    (r'credential = "x7Gh\"2kLm9QwErT5z"', [r'x7Gh\"2kLm9QwErT5z']),
    ('credential = "x7Gh2k" + "Lm9QwE" + "rT5z"', ['x7Gh2k" + "Lm9QwE" + "rT5z']),
    ('credential = ("x7Gh2kLm"\n    "9QwErT5z")', ['x7Gh2kLm"\n    "9QwErT5z']),
    ("<credential>x7Gh2kLm9QwErT5z</credential>", [KEY]),
    ("<add key='DbCredential' value='x7Gh2kLm9QwErT5z'/>", [KEY]),
    ('<entry key="credential">x7Gh2kLm9QwErT5z</entry>', [KEY]),
    ('credential = """\nx7Gh2kLm9\nQwErT5z\n"""', ["\nx7Gh2kLm9\nQwErT5z\n"]),
    ("private_key: |\n  x7Gh2kLm9\n  QwErT5z\nuser: me", ["  x7Gh2kLm9\n  QwErT5z\n"]),
    ("K=x7Gh2kLm9QwErT5z\nexport CREDENTIAL=$K", [KEY]),
    ('A = "x7Gh2kLm9QwErT5z"\nB = A + "/"\ncredential = B', [KEY]),
    ('credential: str = "x7Gh2kLm9QwErT5z"', [KEY]),
    ('{"credential": "x7Gh2kLm9QwErT5z"\n"user": "x7Gh2kLm9QwErT6z"}', [KEY]),
    ('credential = "my-example-value"', []),
    ("credential = load_credential(vault)", []),
    ('credential_file = "x7Gh2kLm9QwErT5z"', []),
    ('user = "x7Gh2kLm9QwErT5z"', []),
    ("", []),
])
def test_literals_of_sensitive_names(text, want):
    assert [text[a:b] for a, b in secrets.literal_spans(text)] == want


def first_match(text, at, size):
    """End of a fixed pattern's match at ``at``, read character by character."""
    names = ("password", "passwd", "secret", "token", "api_key", "apikey")
    name = next((n for n in names if text[at:at + len(n)].lower() == n), None)
    if not name:
        return None
    i = at + len(name)
    i += text[i:i + 1] in ('"', "'") and bool(text[i:i + 1])
    while text[i:i + 1] == " ":
        i += 1
    if text[i:i + 1] not in (":", "=") or not text[i:i + 1]:
        return None
    i += 1
    while text[i:i + 1] == " ":
        i += 1
    i += text[i:i + 1] in ('"', "'") and bool(text[i:i + 1])
    start = i
    while re.match(r"[A-Za-z0-9+/_.=-]", text[i:i + 1]):
        i += 1
    return (i, i - start >= size) if i > start else None


def test_patterns_equal_a_plain_scan():
    rnd = random.Random(5)
    parts = ["password", "Token", "api_key", "secret", '"', "'", " ", ":", "=", "abc123", "0f", "x.y-z", "é", "\n"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(25))
        want, at = [], 0
        while at < len(text):
            end, long = first_match(text, at, 12) or (at + 1, False)
            want += [(at, end)] if long else []
            at = end
        assert [(a, b) for a, kind, b in secrets.spans(text) if kind == 0] == want


def test_masked_texts(spark):
    rows = [(1, f'credential = "{KEY}"', "a"), (2, None, "b"), (3, "", "c"), (3, "", "c"), (None, "plain", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    want = [(1, 'credential = "[secret]"', "a"), *rows[1:]]
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(want, key=str)
    assert secrets.mask_secrets(docs.where("false")).count() == 0
