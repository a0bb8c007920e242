"""Fill-in-the-middle texts against a plain version that cuts one text at a time."""

import hashlib
import re

import numpy as np

from tidemark.llm import infill
from tidemark.llm.infill import fill_in_middle, infill_documents, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_docs():
    rng = np.random.default_rng(3)
    words = ["Ab", "é", "日本", "x,", " ", "<", "P>", "\x1c", "a<S", "🙂"]
    gaps = [" ", "\n", "\t ", "\r\n", "  "]
    prose = lambda n: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(n))
    docs = [(i, prose(int(rng.integers(0, 12))).strip(" ") if i % 3 else " " + prose(4)) for i in range(300)]
    docs += [(i, t) for i in range(400, 420) for t in ("a <P> b", "one", "   ", "\n", "x <M", "<S> <M>")]
    return docs + [(500, None), (501, ""), (None, "no id here"), (7, "repeated id"), (7, "repeated id"), (502, prose(60_000)), (503, "word " * 50)]


def test_matches_plain_version_and_restores(spark, monkeypatch):
    docs = made_up_docs()
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, output string")
    made = fill_in_middle(frame).withColumn("restored", restored_text()).collect()
    got = sorted((str(r.id), r.units, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in made)
    assert got == sorted((str(d), *plain_version(d, t), t or "") for d, t in docs)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_small_slices_change_nothing(monkeypatch):
    import pyarrow as pa

    texts = pa.array([t or "" for _, t in made_up_docs()][:300])
    drawn = np.array([infill.draws(str(i), 1) for i in range(len(texts))])
    whole = infill.rearrange(texts, drawn, 100)
    monkeypatch.setattr(infill, "BYTES_AT_ONCE", 50)
    parts = [infill.rearrange(texts.slice(a, b - a), drawn[a:b], 100) for a, b in infill.slices(texts)]
    assert len(parts) > 10
    assert pa.Table.from_batches(parts).to_pydict() == pa.Table.from_batches([whole]).to_pydict()
    assert infill.put_back(whole["output"], whole["form"]).equals(texts)


def test_registered_columns_and_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([(1, "to be or not to be"), (2, None)], "doc_id bigint, text string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in infill_documents(spark, str(tmp_path)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for doc, text in [(1, "to be or not to be"), (2, "")]:
        n, form, prefix, middle, output = plain_version(doc, text)
        assert tuple(rows[doc]) == (doc, n, form, prefix, middle, digest(output), digest(text))
    assert fill_in_middle(frame.limit(0)).count() == 0
