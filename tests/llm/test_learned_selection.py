"""Quality scores, resampling and hard negatives against brute force and held-out labels. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spillway.llm import hard_negatives, quality_classifier, resampling
from spillway.llm.tables import share_code

WORDS = "river bank water level rain storm drain pipe outlet flow gauge north south bridge town field sample report value".split()
DOCS = "doc_id long, text string, score string, weight string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def session(spark):
    return share_code(spark)


def junk(rng, n):
    kind = rng.randrange(3)
    words = prose(rng, n).split()
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words)
    return " | ".join(words) if kind == 1 else " ".join(words[:3] * (n // 3))


def test_quality_on_held_out_rows(session):
    rng = random.Random(2)
    good = [i % 5 > 0 for i in range(500)]
    rows = [(i, (prose if g else junk)(rng, rng.randint(10, 150)), "clash", "clash") for i, g in enumerate(good)]
    docs = session.createDataFrame(rows, DOCS)
    labels = session.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i < 350] + [(7, 0), (9, None), (None, 1), (11, 5)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    found = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == good[i] for i in range(350, 500)]) > 0.97
    again = quality_classifier.fit(docs.repartition(7), labels)
    assert np.array_equal(again.weights, model.weights) and again.bias == model.bias
    few = quality_classifier.fit(docs, labels, examples_per_label=40)
    scores = [r.score for r in quality_classifier.score_quality(docs.where("doc_id >= 350"), few).collect()]
    assert abs(np.mean(scores) - 0.8) < 0.1


def test_quality_of_odd_rows(session):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x" * 100_000), (None, "some words"), (None, "some words"), (5, "ß 日本 😀 " * 9)]
    docs = session.createDataFrame([(i, t, "s", "w") for i, t in rows], DOCS)
    nothing = session.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.fit(docs, nothing)
    got = quality_classifier.score_quality(docs, model).collect()
    assert len(got) == len(rows) and {r.score for r in got} == {0.5}
    assert quality_classifier.score_quality(docs.limit(0), model).count() == 0


def test_features_count_repeated_triples():
    data = b"a b c. a b c. a b cX Y"
    text, bucket = quality_classifier.ngram_features(np.frombuffer(data, np.uint8), np.array([0, 19, len(data)]))
    assert ((bucket == quality_classifier.AGAIN) & (text == 0)).sum() == 5  # nine triples, four of them different
    assert (text == 1).sum() == 3  # two words and the pair


def brute_weights(texts, target):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def buckets(text):
        words = word.findall((text or "").translate(lower))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    corpus, wanted = [buckets(t) for t in texts], [b for t in target for b in buckets(t)[1]]
    s, t = np.bincount([b for _, f in corpus for b in f], minlength=10_000).tolist(), np.bincount(wanted, minlength=10_000).tolist()
    total, aim = sum(s), sum(t)
    gain = [math.floor(1000 * math.log((b + 1) * (total + 10_000) / ((a + 1) * (aim + 10_000)))) for a, b in zip(s, t)]
    return [(n, len(f), sum(gain[b] for b in f)) for n, f in corpus]


def test_resampling_equals_brute_force(session):
    rng = random.Random(3)
    texts = [None, "", "--", "One", "Öl 日本 x9 ÄÖ Z q, e-mail", "a" * 70_000, *(prose(rng, rng.randint(1, 90)) for _ in range(200))]
    texts += [texts[-1]] * 30
    target = ["river bank rain storm", None, "drain pipes Gauge. north", "日本 x9"]
    docs = session.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS).repartition(5)
    goal = session.createDataFrame([(t,) for t in target], "text string")
    expected = brute_weights(texts, target)
    noise = [math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32))) for i in range(len(texts))]
    fit = sorted((-(w + e), i) for i, ((n, _, w), e) in enumerate(zip(expected, noise)) if n >= 20)
    ranks = {i: r for r, (_, i) in enumerate(fit[: 30 * len(fit) // 100], 1)}
    got = resampling.draw(resampling.importance_weights(docs, goal), percent=30).collect()
    assert {r.doc_id: (r.n_words, r.n_features, r.weight) for r in got} == dict(enumerate(expected))
    assert {r.doc_id: (r.score, r["rank"]) for r in got} == {i: (w + e, ranks.get(i)) for i, ((_, _, w), e) in enumerate(zip(expected, noise))}
    assert len(ranks) > 40


def test_resampling_of_empty_tables_and_null_ids(session):
    docs = session.createDataFrame([(None, "a b c " * 9, None, None)] * 3 + [(1, None, None, None)], DOCS)
    nothing = docs.limit(0)
    got = resampling.draw(resampling.importance_weights(docs, nothing), percent=70).collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert resampling.draw(resampling.importance_weights(nothing, docs)).count() == 0


def brute_negatives(rows, is_anchor, positives=5, negatives=10):
    clean = [(i, lab, np.floor(256 * np.array(v, float)).astype(int)) for i, lab, v in rows if i is not None and lab is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = set()
    for i, lab, v in clean:
        if is_anchor(i):
            score = sorted((-int(v @ w), j, other) for j, other, w in clean if j != i and len(w) == len(v))
            for p, j, _ in [s for s in score if s[2] == lab][:positives]:
                inside = [s for s in score if s[2] != lab and 30 * -p <= 100 * -s[0] <= 90 * -p]
                out |= {(i, j, n, s[1], -p, -s[0]) for n, s in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [8192, 70])
def test_hard_negatives_equal_brute_force(session, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block // 10)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) / 3
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) / 20).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(40)]  # equal vectors under every label
    rows += [(500, None, rows[1][2]), (501, 1, None), (502, 1, [None] * 8), (503, 1, [math.nan] * 8), (504, 1, [math.inf] * 8), (None, 1, rows[1][2]), (505, 1, [1.0, 2.0]), (510, 1, [1.0, 1.0]), (511, 2, [1.0, 1.0])]
    vectors = session.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, label int, embedding array<double>, score int, rank int")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == brute_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_boxes_outside_the_window_are_not_read():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 6)) * 300
    vectors = np.floor(np.concatenate([c + rng.normal(size=(256, 6)) for c in centres]))
    tree = hard_negatives.BoxTree(vectors)
    scores = tree.vectors @ vectors[0]
    everything = np.ones(len(vectors), bool)
    at, found, read = tree.search(vectors[0], everything, [(-math.inf, math.inf)], 10)
    assert sorted(found)[-10:] == sorted(scores)[-10:] and read < 20
    high = float(np.median(scores))
    _, found, read = tree.search(vectors[0], everything, [(high - 50, high)], 10)
    inside = np.sort(scores[(scores >= high - 50) & (scores <= high)])[-10:]
    assert np.array_equal(np.sort(found[(found >= high - 50) & (found <= high)])[-10:], inside) and read < 40
