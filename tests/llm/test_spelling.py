"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

import pytest

from eventide.llm.spelling import spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_variants(words, min_length, min_count, ratio):
    known = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    form, rows = {}, {}
    for w, n in known.items():
        near = sorted((-known[v], v) for v in known if one_edit(w, v))
        if near and -near[0][0] >= ratio * n:
            form[w] = near[0][1]
        rows[w] = (len(near), form.get(w), known.get(form.get(w)))
    out = set()
    for w, (n_near, f, form_n) in rows.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, f, root, known[w], n_near, form_n))
    return out


@pytest.mark.parametrize("letters, least", [("ab", 3), ("abé", 7), ("abcdefgh", 4)])
def test_variants_match_a_comparison_of_all_pairs(spark, letters, least):
    rnd = random.Random(least)
    base = ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 12))) for _ in range(150)]
    words = [None, "", *base]
    for w in base:
        words += [w] * rnd.choice([1, 1, 2, 30, 400])
        i = rnd.randrange(len(w))
        words += [w[:i] + w[i + 1 :], w[:i] + rnd.choice(letters) + w[i:], w[:i] + rnd.choice(letters) + w[i + 1 :]] * 2
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), least).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == slow_variants(words, least, 2, 10)


def test_long_words_and_empty_input(spark):
    long = "ab" * 40_000
    words = [long] * 20 + [long + "a"] * 2 + [long[:50_000] + long[50_001:]] * 2
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted((len(r.word), r.n_near, r.form == long) for r in got) == [
        (79_999, 1, True), (80_000, 2, False), (80_001, 1, True)]
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Éa1ÜBÀ-x×y", "k"), (2, None, "k"), (3, "", None)], "doc_id long, text string, word string")
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, "Éa"), (1, "ÜbÀ"), (1, "x×y")]
