"""Counts against a plain recount, host limits, and odd rows."""

import re

from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.quality import drop_poor_documents, host_limits, judged, measure, measured


@given(st.lists(st.sampled_from(["a", "b", "é#", "c|", " ", "\n", "\t", " ", "\x1c"]), max_size=40).map("".join))
def test_counts(text):
    spans = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(spans[i : i + 3]) for i in range(len(spans) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    dups = sum(x in lines[:i] for i, x in enumerate(lines))
    assert measure(text) == (len(spans), sum(map(len, spans)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated), len(lines))


def prose(i):
    return " ".join(f"word{i}x{k}" for k in range(80))


def test_hosts_set_the_limits(spark):
    some = lambda i: prose(i) + " #" * 10  # 10 symbols on 90 words: over the usual limit, within the wide one
    rows = [(i, prose(i), "good") for i in range(400)] + [(400, some(1), "good"), (401, some(2), "mixed"), (402, prose(9), "bad")]
    rows += [(500 + i, "# " * 90 if i % 3 else prose(i), "bad" if i < 90 else "mixed") for i in range(120)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, n_words int")
    hosts = {r.host: r for r in host_limits(measured(docs)).collect()}
    assert hosts["good"].scale > hosts["bad"].scale and 1 / 401 < hosts["good"].failure_rate < hosts["bad"].failure_rate
    kept = {r.doc_id for r in drop_poor_documents(docs).collect()}
    assert {*range(401), 402} <= kept and 401 not in kept
    assert not any(500 + i in kept for i in range(120) if i % 3)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, prose(1), None), (2, prose(2), "x"), (2, prose(2), "x"), (3, "", "x"), (4, "w" * 3_000_000, "x")], "doc_id bigint, text string, source string")
    assert sorted(str(r.doc_id) for r in drop_poor_documents(docs).collect()) == ["2", "2", "None"]
    assert judged(docs).count() == 6 and drop_poor_documents(docs.limit(0)).count() == 0
    assert drop_poor_documents(docs).schema == docs.schema
