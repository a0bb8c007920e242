"""Base scores exactly, model probabilities that add up, and held-out scores no worse than those of a plain model of word pairs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import pitman_yor as py


def words(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


def pair_scores(train, texts, discount=0.75):
    """log10 probability of all `texts` from counts of word pairs, each context falling back to single words."""
    single, pairs = Counter(w for t in train for w in words(t)), Counter(p for t in train for p in zip([None, *words(t)], words(t)))
    context, follow, total = Counter(), Counter(), sum(single.values())
    for (a, _), n in pairs.items():
        context[a] += n
        follow[a] += 1
    out = 0
    for t in texts:
        for a, b in zip([None, *words(t)], words(t)):
            alone = (single[b] + 1) / (total + len(single) + 1)
            out += math.log10((max(pairs[a, b] - discount, 0) + discount * follow[a] * alone) / context[a] if context[a] else alone)
    return out


@pytest.mark.parametrize("size", [py.VOCABULARY, 2000, 0])
def test_scores(spark, size):
    rng = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    follow = {w: rng.choice(vocabulary, 3) for w in vocabulary}

    def text(n):
        out = [str(rng.choice(vocabulary))]
        while len(out) < n:
            out.append(str(rng.choice(follow[out[-1]])))
        return " ".join(out)

    rows = [(i, text(200)) for i in range(300)] + [(900, None), (901, ""), (902, "New words ONLY"), (None, "w1 w2"), (903, "w1 w2"), (903, "w1 w2"), (904, "w3 " * 50_000)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id bigint, text string, score double")
    held = lambda i: i is not None and i % 7 == 2
    got = py.language_model_scores(docs, F.col("doc_id") % 7 == 2, vocabulary=size).collect()
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    total = sum(counts.values())
    want = sorted((str(i), held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), total) for i, t in rows)
    assert sorted((str(r.id), r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in got) == want
    base = {str(i): sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(t)) for i, t in rows}
    assert all(math.isclose(r.base_score, base[str(r.id)], rel_tol=1e-9) for r in got)
    assert all(r.score < 0 for r in got)
    unseen = [r for r in got if r.held_out and r.n_tokens > 100]
    assert len(unseen) > 30
    if size == py.VOCABULARY:
        plain = pair_scores([t for i, t in rows if not held(i)], [t for i, t in rows if held(i) and len(words(t)) > 100])
        assert sum(r.score for r in unseen) > 1.01 * plain
    assert py.language_model_scores(docs.limit(0), F.lit(False)).count() == 0


def test_other_types_of_ids(spark):
    for kind, ids in (("int", [1, None]), ("string", ["a", "b"])):
        docs = spark.createDataFrame([(i, "some words") for i in ids], f"doc_id {kind}, text string")
        assert {r.id for r in py.language_model_scores(docs, F.lit(False)).collect()} == set(ids)


def test_probabilities_of_a_context_add_up():
    rng, size = np.random.default_rng(4), 50
    context, word = rng.integers(0, 3, 3000), rng.integers(1, size, 3000) ** 2 // size
    entries, count = np.unique(context * size + word, return_counts=True)
    corpus = py.Corpus(np.bincount(context, minlength=size))
    row = {"bucket": 0, "entries": py.pack(entries.astype("<u8"), rising=True), "counts": py.pack(count.astype("<i8"))}
    for seed in range(3):
        r = py.Restaurants(row, corpus, seed)
        r.sweep()
        corpus.update(np.bincount(r.context, r.tables, size), np.bincount(r.word, r.tables, size), 3, 1, rng)
        assert math.isclose(corpus.parent.sum(), 1)
        for c in range(3):
            p = corpus.passed(np.full(size, c), np.arange(size)) / (py.STRENGTH + corpus.customers[c])
            p[r.word[r.context == c]] = r.predict()[r.context == c]
            assert math.isclose(p.sum(), 1)


def test_packed_integers_come_back():
    for values in ([], [3], [0, 5, 1 << 63, (1 << 64) - 1], [9, 2, 2, 700]):
        x = np.array(values, "<u8")
        assert all((py.unpack(py.pack(x, rising), "<u8", rising) == x).all() for rising in (False, True))


def test_seating_follows_the_restaurant_rule():
    rng, n, weight, discount = np.random.default_rng(0), 20_000, 0.7, 0.4
    tables = []
    for _ in range(2000):
        t = 1
        for seated in range(1, 40):
            t += rng.random() < weight / (seated - discount * t + weight)
        tables.append(t)
    drawn = py.seat(np.full(n, 40), np.full(n, weight), discount, rng)
    assert abs(drawn.mean() - np.mean(tables)) < 0.1
