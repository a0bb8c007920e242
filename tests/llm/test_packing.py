"""Packing loses, repeats and reorders no token, and pads next to nothing."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm.packing import Packer, pack_documents, tokenizer_file
from tidemark.session import read_table


def check(pieces, want, window):
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length > 0 and len(p.ids) == 4 * p.length
        docs[p.id].append((p.start, p.length, p.ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(docs) == set(want)
    for key, parts in docs.items():
        parts.sort()
        assert [s for s, *_ in parts] == [sum(n for _, n, *_ in parts[:i]) for i in range(len(parts))]
        ids = np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist()
        assert ids == want[key] and {p[3] for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total == window or (total < window and total.bit_count() == 1)


def test_every_token_lies_in_one_piece(spark):
    encoder = Tokenizer.from_file(tokenizer_file())
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").repartition(3)
    want = {r.doc_id: [*encoder.encode(r.text, add_special_tokens=False).ids, 2] for r in docs.collect()}
    check(pack_documents(docs, tokenizer_file()).collect(), want, 4096)


def test_odd_rows(spark):
    texts = [None, "", " ", "It's <|endoftext|> 12,5 ǅ é \x1c tail", "word " * 9000, "ΟΔΟΣ x　y\tz"]
    encoder = Tokenizer.from_file(tokenizer_file())
    want = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    check(pack_documents(docs, tokenizer_file(), window=64).collect(), want, 64)
    assert pack_documents(docs.limit(0), tokenizer_file()).count() == 0
    twice = docs.where("doc_id = 3").selectExpr("cast(null as bigint) doc_id", "text")
    assert pack_documents(twice.union(twice), tokenizer_file()).selectExpr("sum(length)").first()[0] == 2 * len(want[3])


def test_a_bounded_stock_of_open_windows():
    rng, packer, out = np.random.default_rng(1), Packer(64, max_open=20), []
    sizes = rng.integers(33, 64, 500)  # no two fit together
    for i, n in enumerate(sizes):
        out += packer.add(i, bytes(4 * int(n)))
        assert packer.level.sum() <= 20
    out += packer.close()
    assert sum(len(p[2]) for w in out for p in w) == 4 * sizes.sum()
    assert sum(sum(len(p[2]) for p in w) != 256 for w in out) <= 6


def test_the_pipeline_ends_with_token_ids(spark):
    encoder = Tokenizer.from_file(tokenizer_file())
    docs = spark.createDataFrame([(1, "Some words to train on."), (2, "Others")], "doc_id bigint, text string")
    want = {r.doc_id: [*encoder.encode(r.text, add_special_tokens=False).ids, 2] for r in docs.collect()}
    check(corpus_pipeline.packing(spark, docs, "").collect(), want, 4096)
