"""Personal data beyond fixed patterns. All numbers and addresses are made up for the tests."""

import random

import pytest

from eventide.llm import personal


def made_texts(n, seed):
    rnd = random.Random(seed)
    digits = lambda k: "".join(rnd.choice("0123456789") for _ in range(k))
    for i in range(n):
        number = f"{digits(3)} {digits(3)} {digits(4)}"
        yield i, rnd.choice([
            f"For questions phone {number} today.", f"Please call ({digits(3)}) {digits(3)}-{digits(4)} now.",
            f"Order {number} was sent.", f"Part {digits(4)}-{digits(5)} fits.", f"Ring +1 {number} soon.",
            f"You can mail joe{digits(2)} at example dot com for more.", "We met at noon.example here.",
            f"Write to ann{digits(2)}@example.org please."])


@pytest.fixture(scope="module")
def model(spark):
    return personal.fit(spark.createDataFrame([*made_texts(1500, 1), (None, None), (7, "")], "doc_id long, text string"))


def test_finds_what_no_pattern_accepts(model):
    found = lambda text: [(k, text[a:b]) for a, k, b in personal.spans(text, *model)]
    assert found("For questions phone 555 010 4477 today.") == [(3, "555 010 4477")]
    assert found("You can mail joe77 at example dot com for more.") == [(0, "joe77 at example dot com")]
    assert found("Order 555 010 4477 was sent.") == []
    assert found("") == []


def test_additions_are_precise(model):
    right = wrong = 0
    for _, text in made_texts(2000, 2):
        for a, k, b in set(personal.spans(text, *model)) - set(personal.pattern_spans(text)):
            right, wrong = right + personal.named(text, a, k, b), wrong + (not personal.named(text, a, k, b))
    assert right > 500 and right >= 9 * wrong


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "no data here"), (None, None)], "doc_id long, text string")
    for table in (docs, docs.where("false")):
        assert personal.fit(table) == (None, [2.0] * 4)


def test_parts_of_long_number_runs():
    text = " ".join("123456789012345678901")
    assert max(b - a for a, _, b in personal.candidates(text)) == 37  # 19 digits and their gaps
    assert len(personal.candidates("1 " * 50_000)) < 50_000 * 25
