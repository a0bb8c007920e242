"""Fingerprints, links and components against a plain all-pairs search."""

import numpy as np

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links


def bits_apart(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


def groups(values, radius):
    """Smallest value reachable from each, by flooding."""
    out = {}
    for v in sorted(values):
        if v not in out:
            todo = [v]
            while todo:
                x = todo.pop()
                if x not in out:
                    out[x] = v
                    todo += [y for y in values if y not in out and bits_apart(x, y) <= radius]
    return out


def test_links_connect_exactly_the_near_values(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**63), 2**63, 40)
    values = {int(c) for c in centres}
    for c in centres[:12]:
        x = int(c)
        for _ in range(25):  # a chain of small steps away from the centre
            x = int(np.int64(np.uint64(x & (2**64 - 1)) ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 3, replace=False)))))
            values.add(x)
    want = groups(values, 4)
    frame = spark.createDataFrame([(v,) for v in values] * 2, "f bigint")
    for tile in (4096, 8):  # whole tiles, and tiles cut by population count
        roots = {r.node: r.root for r in connected_components(near_links(frame, 4, tile)).collect()}
        assert {v: roots.get(v, v) for v in values} == want


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    text = "One two\tTHREE four  five\nsix seven one two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == want
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(b" \n ") == fingerprint(None) == 0


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, long_text), (3, long_text + " more"), (7, None), (2, ""), (9, "lone words stand here alone"), (9, "lone words stand here alone"), (None, "no id at all for this one"), (None, long_text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, fingerprint string")
    got = near_duplicates(docs)
    assert sorted(f"{r.id} {r.component_id}" for r in got.collect()) == ["2 2", "3 3", "5 3", "7 2", "9 9", "9 9", "None 3", "None None"]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "9", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0
