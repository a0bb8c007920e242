"""Shards are even, slots gapless, and equal texts stay together where they fit."""

from collections import Counter, defaultdict

from tidemark.llm.sharding import assign_shards


def check(rows, texts, shards):
    assert sorted(str(r.id) for r in rows) == sorted(str(i) for i, _ in texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots.get(s, [])) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(shards))


def test_even_and_together(spark):
    texts = [(i, f"single {i}") for i in range(1500)] + [(2000 + i, f"copy {i % 60}") for i in range(600)]
    texts += [(3000 + i, "everywhere") for i in range(1000)]  # a third of all rows
    rows = assign_shards(spark.createDataFrame(texts, "doc_id bigint, text string"), shards=24).collect()
    check(rows, texts, 24)
    where, text = defaultdict(Counter), dict(texts)
    for r in rows:
        where[text[r.id]][r.shard] += 1
    # At most one group is cut at each of the 23 borders; the large one fills 8 shards.
    assert sum(len(where[f"copy {i}"]) > 1 for i in range(60)) <= 23
    assert len(where["everywhere"]) <= 24
    together = sum(max(where[f"copy {i}"].values()) for i in range(60))
    assert together >= 500


def test_odd_rows(spark):
    texts = [(1, None), (1, None), (None, "a"), (2, ""), (3, "é" * 100_000)]
    docs = spark.createDataFrame([(*t, "x", 9) for t in texts], "doc_id bigint, text string, group string, shard int")
    rows = assign_shards(docs, shards=3).collect()
    check(rows, texts, 3)
    assert {r.id: r.size for r in rows} == {1: 8, None: 9, 2: 8, 3: 200_008}
    assert assign_shards(docs.limit(0)).count() == 0


def test_groups_are_cut_at_borders_only(spark):
    pairs = [(i, f"pair {i // 2}") for i in range(3600)] + [(5000 + i, f"single {i}") for i in range(400)]
    large = [(i, f"pair {i // 2}") for i in range(1600)] + [(5000 + i, f"single {i}") for i in range(1000)] + [(9000 + i, "everywhere") for i in range(1400)]
    for texts in (pairs, large):
        rows = assign_shards(spark.createDataFrame(texts, "doc_id bigint, text string"), shards=24).collect()
        check(rows, texts, 24)
        where, text = defaultdict(set), dict(texts)
        for r in rows:
            where[text[r.id]].add(r.shard)
        assert sum(len(s) - 1 for s in where.values()) <= 23
        assert len(where["everywhere"]) <= 10  # 8.4 shards of rows
