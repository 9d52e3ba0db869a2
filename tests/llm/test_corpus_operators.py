"""Corpus operators against brute force, on small texts made up for the tests.

All credentials, addresses and numbers in here are invented.
"""

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import (
    fingerprints, likelihood, mixing, neighbours, personal, quality, repeats, secrets, similar, tokens)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def texts():
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6)))
    base = [" ".join(word() for _ in range(60)) for _ in range(8)]
    near = [" ".join(["Other", *b.split()[1:]]) for b in base[:4]]
    return [*base, *near, base[0], base[1].upper(), "", None, "two words", "two words", "x " * 300, base[2] + " " + base[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_shingles string")


def test_similar_groups_equal_brute_force(docs):
    sets = {}
    for i, t in enumerate(texts()):
        w = WORDS.findall(ascii_lower(t or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert found == {(i, len(s), group[i]) for i, s in sets.items()}


def test_large_families_link_across_blocks(spark, monkeypatch):
    """Near copies in more blocks than one, next to families that share sentences but aren't similar."""
    monkeypatch.setattr(similar, "BLOCK", 4)
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(7))
    shared = [word() for _ in range(40)]
    rows, sets = [], {}
    for family in range(3):
        base = [word() for _ in range(100)] + shared
        for _ in range(30):
            own = list(base)
            for _ in range(rnd.choice((1, 2, 4))):
                own[rnd.randrange(len(own))] = word()
            rows.append((len(rows), " ".join(own)))
    for i, t in rows:
        w = t.split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)}
    group = {i: i for i in sets}
    for _ in range(8):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_settled_families_meet_no_more(spark):
    """A family that is one component already is compared only with sets outside it."""
    index = spark.createDataFrame([(1, n, 0) for n in range(3000)] + [(2, n, 5) for n in (5, 9000)], "token long, node long, hub long")
    parts = spark.createDataFrame([(n, 0) for n in range(3000)], "node long, component long")
    assert similar._open_cells(index.where("token = 1"), parts).count() == 0
    assert {r.node for r in similar._open_cells(index, parts).collect()} == {5, 9000}
    assert similar._hub_cells(index).count() < 3020


def test_one_row_of_each_group_stays(spark):
    a, b, c = texts()[:3]
    rows = [(5, a), (5, a), (None, a), (3, "Other " + a), (None, b), (None, b), (7, c), (7, b[::-1])]
    kept = similar.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(3, "Other " + a), (None, b), (7, c), (7, b[::-1])])


def test_repeats_equal_brute_force(docs):
    seen, want = set(), []
    for i, t in enumerate(texts()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        want.append((i, len(data), sum(gone), bytes(c for c, g in zip(data, gone) if not g)))
    found = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == want


def test_repeated_rows_and_null_ids_are_one_text_each(spark):
    first, second = texts()[:2]
    rows = [(1, first), (1, first), (2, "x " + first), (2, "x " + first), (None, second), (None, second), (None, "short")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, first)] * 2 + [(2, "x ")] * 2 + [(None, second)] * 2 + [(None, "short")]
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in found) == Counter(want)


def test_common_head_takes_no_memory():
    def batches():
        for i in range(200):
            own = np.arange(i * 5000, (i + 1) * 5000)
            columns = {"head": own * 0, "body": own, "doc": own, "version": own, "start": own * 0, "count": own * 0 + 1}
            types = {"start": pa.int32(), "count": pa.int32()}
            yield pa.record_batch({k: pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()})

    tracemalloc.start()
    found = sum(part.num_rows for part in repeats._index(batches()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 1_000_000 and peak < 8 << 20


class PlainAutomaton:
    """The word model as explicit states, arcs and failure arcs, walked one token at a time."""

    def __init__(self, training, strengths):
        self.followers, self.strengths = {(): Counter()}, (None, *strengths)
        for words in training:
            before = ("<end>",)
            for word in words:
                for state in {(), before[-1:], before[-2:]}:
                    self.followers.setdefault(state, Counter())[word] += 1
                before = (*before, word)
        root = self.followers[()]
        self.total = sum(root.values()) + len(root) + 1

    def weight(self, state, word):
        if not state:
            return (self.followers[()][word] + 1) / self.total
        seen, strength = self.followers[state], self.strengths[len(state)]
        share = sum(seen.values()) + strength
        failure = strength / share * self.weight(self.shorter(state), word)
        return seen[word] / share + failure if word in seen else failure

    def shorter(self, state):
        state = state[1:]
        return state if state in self.followers else self.shorter(state)

    def score(self, words):
        state, total = ("<end>",), 0.0
        for word in words:
            total += math.log10(self.weight(state if state in self.followers else self.shorter(state), word))
            state = (*state, word)[-2:]
        return total


def test_likelihood_equals_a_plain_walk(docs):
    rows = likelihood.score(docs.selectExpr("doc_id", "text", "doc_id % 5 <> 0 AS train"), (3.0, 0.5)).collect()
    split = {i: [*WORDS.findall(ascii_lower(t or "")), "<end>"] for i, t in enumerate(texts())}
    counts = Counter(w for i, ws in split.items() if i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    model = PlainAutomaton([ws for i, ws in split.items() if i % 5], (3.0, 0.5))
    assert len(rows) == len(split)
    for r in rows:
        words = split[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(model.score(words))
    for state in model.followers:  # all known words and an unseen one
        assert sum(model.weight(state, w) for w in [*counts, None]) == pytest.approx(1)


def test_neighbours_recall(spark):
    x = np.random.default_rng(1).normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=10).collect()}
    scores = x[::50] @ x.T
    want = {(50 * i, j) for i, row in enumerate(scores) for j in [j for j in np.argsort(-row) if j != 50 * i][:10]}
    assert len(found) == 120 and len(found & want) >= 108


def test_secrets_follow_constants():
    text = 'K = "x7Gh2kLm9QwErT5z"\npassword = K\nname = "x7Gh2kLm9QwErT6z"\napi_key: abcdef123456789'
    assert [text[a:b] for a, _, b in secrets.spans(text)] == ["x7Gh2kLm9QwErT5z", "api_key: abcdef123456789"]


def test_long_secrets_and_names():
    rnd = random.Random(2)  # the keys are random characters made up for the test
    key = "".join(rnd.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz0123456789+/") for _ in range(50_000))
    long, script = "password" + "_of_x" * 40, "echo go; " * 1000
    text = f'K = "{key}"\ncredential = K\n{long} = "q8Gh2kLm9QwErT5z"\nrun = "{script} pwd=\'z9Gh2kLm9QwErT5z\' "'
    found = [text[a:b] for a, _, b in secrets.spans(text)]
    assert found == [key, "q8Gh2kLm9QwErT5z", "z9Gh2kLm9QwErT5z"]
    for part in ("a", "a.", '="', 'a="', "a='", "a=\"b'", "a ", "9", 'a="b c\' d=\''):
        start = time.process_time()
        secrets.literal_spans(part * 200_000)
        assert time.process_time() - start < 20


def test_personal_data_patterns():
    text = "mail a.b@example.com, 10.0.0.1 and 999.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999."
    assert [text[a:b] for a, _, b in personal.pattern_spans(text)] == [
        "a.b@example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"]


def test_tokens_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    encoded = tokens.encode(docs, path, "doc_id")
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    decoded = {r.doc_id: r.decoded for r in tokens.decode(encoded, path, "doc_id").collect()}
    assert decoded == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in want.items()}


def test_quality_learns_junk(spark):
    rows = [(i, "plain words in a row. " * (3 + i % 5) if i % 4 else "$$$ ### !! " * (3 + i % 7)) for i in range(200)]
    df = spark.createDataFrame([*rows, (200, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(150)] + [(3, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(df, labels).collect()}
    assert {i for i in range(200) if i % 4} == kept - {200}


def test_mix_nears_targets(docs):
    rows = mixing.mix(docs, "doc_id", "source", block=4).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, abs=16)


def test_mix_holds_the_words_it_counts(docs):
    words = {i: WORDS.findall(t or "") for i, t in enumerate(texts())}
    taken, slots = Counter(), Counter()
    for r in mixing.mixed_text(docs, block=4).collect():
        found = r.text.split(" ")
        assert any(words[r.doc_id][i:i + len(found)] == found for i in range(len(words[r.doc_id])))
        taken[r.doc_id] += len(found)
        slots[r.shard, r.place] += len(found)
    assert taken == Counter({r.doc_id: r.taken for r in mixing.mix(docs, "doc_id", block=4).collect() if r.taken})
    assert max(slots.values()) == 4


def test_many_sources_mix_alike(docs, monkeypatch):
    """Too many sources to send to every task give the same mix."""
    few = sorted(mixing.mix(docs, "doc_id", block=4).collect())
    monkeypatch.setattr(mixing, "SMALL_TABLE", 0)
    assert sorted(mixing.mix(docs, "doc_id", block=4).collect()) == few


def test_mixed_long_documents_near_targets(spark):
    rows = [(i, f"s{i % 3}", "word " * 400) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = Counter(r.source for r in mixing.mixed_documents(docs).select("source").collect())
    for source, weight in zip(("s0", "s1", "s2"), mixing.WEIGHTS):
        assert found[source] == pytest.approx(900 * weight / 8, rel=0.15)


def test_fingerprints_of_edited_texts(docs):
    all_texts = [t or "" for t in texts()]
    rows = {r.doc_id: r for r in fingerprints.fingerprints(docs).collect()}
    for i, t in enumerate(all_texts):
        edited = t[:len(t) - len(t) // 2] + all_texts[(i + 1) % len(all_texts)][:len(t) // 2]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[12].fingerprint != rows[1].fingerprint


def test_empty_table(docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (similar.similar_groups(none), repeats.remove_repeats(none), fingerprints.fingerprints(none),
                   mixing.mix(none, "doc_id"), tokens.encode(none, path, "doc_id"), secrets.find_secrets(none, "doc_id"),
                   likelihood.score(none.selectExpr("doc_id", "text", "true AS train"))):
        assert result.count() == 0


def test_long_runs_of_numbers_and_pairs_take_linear_time():
    zeros = "0" * 5000
    assert personal.pattern_spans(f"{zeros}1.0.0.{zeros}7") == [(0, 1, 10007)]
    text = 'password = "x7Gh2kLm9QwErT5z"\nsalt = "q8Gh2kLm9QwErT5z"\n' * 3000
    assert Counter(k for _, k, _ in secrets.spans(text)) == {0: 3000, 3: 3000}
    text = "mail a.b@example.com or 10.0.0.1\n" * 5000
    half = type("Trees", (), {"__call__": lambda self, x: np.full(len(x), 0.5)})()
    assert personal.spans(text, half, [0.6] * 4) == personal.pattern_spans(text)


def test_counts_of_words_beyond_32_bits():
    grams = np.array([5, 1 << 40, 1 << 63], np.uint64)
    requests = likelihood._dealt(grams, np.array([1 << 30, 1, 2]), 1000, 7)
    assert requests.num_rows == 2  # only ranges that hold a gram are asked
    _, found, counts = likelihood._sums(pa.concat_tables([requests] * 6))
    assert found.tolist() == grams.tolist() and counts.tolist() == [6 << 30, 6, 12]


def peak(run):
    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_removal_takes_few_bytes_for_each_byte_of_text():
    bounds = np.r_[0, 0, np.arange(1, 1001) * 2000]  # the first text is empty
    start = np.r_[np.arange(0, 2_000_000, 4000), 10]
    (gone, removed, spans), most = peak(lambda: repeats._covered(bounds, start, start + 150))
    assert gone.sum() == removed.sum() == 500 * 150 + 10
    assert removed[:4].tolist() == [0, 160, 0, 150] and spans[:4].tolist() == [0, 1, 0, 1]
    assert most < 8 * bounds[-1]


def test_joining_ids_takes_little_more_than_the_ids():
    counts, ids = np.array([2, 0, 1]), np.array([7, 8, 9], np.int32)
    texts = [np.array([0, 2, 1, 0], np.int32), np.zeros(0, np.int32)] + [np.zeros(500, np.int32)] * 1000
    found, most = peak(lambda: tokens._joined_ids(texts, counts, ids))
    assert found[:3].to_pylist() == [[7, 8, 9, 7, 8], [], [7, 8] * 500]
    assert most < 4 * found.values.nbytes
