"""Leaked words and items against a search for every window in every text."""

import re

import numpy as np

from tidemark.llm.decontaminate import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size=10):
    out = []
    for doc, text in docs:
        have, hit, found = words(text), set(), set()
        for item, body in items:
            want = words(body)
            n = min(size, len(want))
            windows = {tuple(want[i : i + n]) for i in range(len(want) - n + 1)} if n else set()
            for i in range(len(have) - n + 1):
                if tuple(have[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(item)
        out.append((str(doc), len(have), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out)


def test_matches_plain_search(spark):
    rng = np.random.default_rng(5)
    prose = lambda n: " ".join(rng.choice(["Ab", "c,", "dé", "9", "Zz-top", "q"], n))
    items = [(i, prose(int(rng.integers(10, 40)))) for i in range(25)] + [(50, "lone Item!"), (51, "x"), (52, None), (53, ""), (None, prose(12)), (1, prose(15))]
    docs = [(i, prose(int(rng.integers(0, 60)))) for i in range(60)]
    docs += [(100 + i, f"{prose(20)} {body or ''} {prose(5)} {body or ''}") for i, (_, body) in enumerate(items)]
    docs += [(200, None), (200, None), (201, "a lone-item here"), (None, items[3][1]), (202, " ".join(f"u{i}" for i in range(50_000)) + " x")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, n_hit int")
    bench = spark.createDataFrame([(*b, "z") for b in items], "item_id bigint, text string, words string")
    got = contamination(frame, bench).collect()
    want = brute(docs, items)
    assert sorted((str(r.id), r.n_words, r.n_hit, sorted(map(str, r["items"] or []))) for r in got) == want
    kept = drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(d for d, _, hit, _ in want if not hit)
    assert drop_contaminated(frame, bench.limit(0)).count() == len(docs)
    assert contamination(frame.limit(0), bench).count() == 0
