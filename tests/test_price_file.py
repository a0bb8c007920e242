"""One JSON file cut into blocks of any size gives the rows that a plain JSON reader finds."""

import io
import json

import pytest

from tidemark.sources import price_file
from tidemark.sources.price_file import Members, block_members, block_sums, file_members, import_price_file, price_file_ticks

ITEMS = [
    ('★ "Quoted" \\ {Knife}, [1]', {"cat": "knife", "variant": "Worn", "base": "Knife", "rkey": 3, "providers": {"hub": {"1700000000": 1.5, "17x": 2}, "b}": {"1700000001": "7.25", "1700000002": None}}}),
    ("no providers", {"category": "case", "variant": None, "base": 5, "rkey": 1.5}),
    ("same name", {"providers": {"hub": {"1700000000": 2}}, "rkey": "4"}),
    ("same name", {"cat": "glove", "providers": {"hub": {"1700000000": 3}}, "note": "\\\\"}),
    ("ends with a backslash\\", {"providers": {"\\\\\\\"": {"1700000000": 4}}}),
]
EXPECTED = [
    ("knife", ITEMS[0][0], "b}", 1700000001, 7.25, "Worn", "Knife", 3), ("knife", ITEMS[0][0], "hub", 1700000000, 1.5, "Worn", "Knife", 3),
    (None, "same name", "hub", 1700000000, 2.0, None, None, None), ("glove", "same name", "hub", 1700000000, 3.0, None, None, None),
    (None, ITEMS[4][0], "\\\\\\\"", 1700000000, 4.0, None, None, None),
]


def as_file(items, gap=" ", escape=True):
    """A JSON object in which names may repeat."""
    return (gap + "{" + gap + f"{gap},{gap}".join(f"{json.dumps(k, ensure_ascii=escape)}{gap}:{json.dumps(v, ensure_ascii=escape)}" for k, v in items) + gap + "}" + gap).encode()


def cut(data, block):
    """All members, found block by block as the tasks do."""
    file, out, in_text, depth = io.BytesIO(data), [], 0, 0
    for start in range(0, len(data), block):
        end = min(len(data), start + block)
        out += block_members(file, start, end, in_text, depth)
        turns, outside, inside = block_sums(data[start:end], price_file.backslashes_before(file, start))
        depth, in_text = depth + (inside if in_text else outside), in_text ^ turns
    assert (in_text, depth) == (0, 0)
    return out


@pytest.mark.parametrize("gap,escape", [("", True), (" \n", False)])
def test_every_cut_gives_the_same_members(monkeypatch, gap, escape):
    monkeypatch.setattr(price_file, "PIECE", 5)
    data = as_file(ITEMS, gap, escape)
    for block in [*range(1, 70), len(data)]:
        found = cut(data, block)
        assert [next(iter(json.loads("{" + text + "}").items())) for _, _, text in found] == ITEMS
        assert [first for _, first, _ in found] == [True] + [False] * 4
    assert [t.strip() for _, _, t in cut(b" { } ", 2)] == [""]


def test_ticks_and_table(spark, tmp_path):
    path = str(tmp_path / "prices.json")
    (tmp_path / "prices.json").write_bytes(as_file(ITEMS, "\n"))
    seconds = lambda df: sorted(((r[0], r[1], r[2], int(r.ts.timestamp()), *r[4:]) for r in df.collect()), key=str)
    assert seconds(price_file_ticks(spark, path, block=40)) == sorted(EXPECTED, key=str)
    by_category = [("knife", {"K": {"hub": {"1700000000": 1}}}), ("case", 5), ("knife", {"K": {"hub": {"1700000000": 1}}, "L": {"hub": {"1": "x"}}})]
    (tmp_path / "more.json").write_bytes(as_file(by_category))
    (tmp_path / "none.json").write_bytes(b"{}")
    table = str(tmp_path / "table")
    assert seconds(import_price_file(spark, str(tmp_path / "more.json"), table)) == [("knife", "K", "hub", 1700000000, 1.0, None, None, None)] * 2
    assert import_price_file(spark, str(tmp_path / "none.json"), table).count() == 0
    assert spark.read.parquet(table).count() == 2


# Deliberately damaged for the test.
@pytest.mark.parametrize("data", [b"", b'{"a": {"b": 1}', b'{"a": "b}', b'{"a": 1,}', b'{,"a": 1}', b'{"a": 1} x', b'{"a": 1}{"b": 2}', b'[{"a": 1}]', b'{"a": 1 "b": 2}', b'{"a": [1}]}', b'{"a": nul}'])
def test_damaged_files_fail(spark, tmp_path, data):
    (tmp_path / "bad.json").write_bytes(data)
    with pytest.raises(Exception, match="JSON|breaks off|MALFORMED"):
        price_file_ticks(spark, str(tmp_path / "bad.json"), block=4).count()
