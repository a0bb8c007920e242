"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np

from tidemark.llm import search
from tidemark.llm.search import benchmark_neighbours, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def score_all(docs, items, top=10):
    have = [(d, Counter(terms(t))) for d, t in docs]
    have = [(d, c) for d, c in have if c]
    n, length = len(have), sum(c.total() for _, c in have)
    df = Counter(t for _, c in have for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in have:
            m = 10 + 90 * c.total() * n // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if s > 0:
                scores.append((-s, doc is None, doc or 0, doc))
        out += [(item, i + 1, doc, -s) for i, (s, _, _, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def made_up_tables():
    rng = np.random.default_rng(11)
    vocabulary = [f"w{i}" for i in range(80)] + ["The", "été", "x-y", "日本"]
    share = 1 / np.arange(1, len(vocabulary) + 1)
    prose = lambda n: " ".join(rng.choice(vocabulary, n, p=share / share.sum()))
    docs = [(i, prose(int(rng.integers(0, 80)))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)] + [(2000, None), (2001, ""), (None, docs[5][1]), (7, docs[5][1]), (7, docs[5][1]), (2002, prose(30_000)), (2003, "the")]
    items = [(i, prose(int(rng.integers(1, 60)))) for i in range(30)] + [(40, docs[5][1]), (40, "w3 W3 w70"), (None, "the"), (41, None), (42, "?!"), (43, "unheard"), (44, " ".join(vocabulary))]
    return docs, items


def test_matches_scoring_everything(spark, monkeypatch):
    docs, items = made_up_tables()
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id bigint, text string, row int")
    want = score_all(docs, items)
    assert sorted(map(tuple, search_documents(frame, queries).collect()), key=str) == want
    # Small groups of items and small blocks of documents change nothing.
    for name, value in (("TERMS_AT_ONCE", 300), ("DOCS_AT_ONCE", 64), ("SCORED_AT_ONCE", 4)):
        monkeypatch.setattr(search, name, value)
    assert sorted(map(tuple, search_documents(frame, queries).collect()), key=str) == want
    for a, b in ((frame.limit(0), queries), (frame, queries.limit(0)), (frame.where("doc_id = 2000"), queries)):
        assert search_documents(a, b).count() == 0


def test_registered_columns(spark, tmp_path):
    docs, items = [(3, "red fox"), (1, "red fox"), (2, "blue whale")], [(9, "Fox!")]
    for name, rows, schema in (("documents", docs, "doc_id bigint, text string"), ("benchmark", items, "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = benchmark_neighbours(spark, str(tmp_path)).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == score_all(docs, items) and [r.doc_id for r in rows] == [1, 3]
