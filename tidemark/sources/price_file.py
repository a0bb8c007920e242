"""Import of one large JSON price file, read by many tasks at once.

The file is a single JSON object without line structure, so no task can tell by
itself whether its block starts inside a text or how deep in brackets.  A first
scan therefore sums up every block for both cases: whether quotes leave it in the
other state, and by how much brackets change the depth.  Adding the blocks up in
order gives each one's true start (a few numbers per block reach the driver).
The second scan cuts the file at its top-level members, each by the task in whose
block it begins; from there on the members are parsed like documents.

A top-level member has to fit in a task's memory, the file does not.  A file that
breaks off or is not valid JSON fails the import.  It lies where all workers can
open it: under a mounted path, or an address that pyarrow's file systems know.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import store
from tidemark.sources.docs import price_points

# Task functions travel with the task: workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 16 << 20
PIECE = 1 << 20
QUOTE, BACKSLASH, COMMA, OPEN, CLOSE = b'"\\,{}'
STEP = np.zeros(256, np.int64)
STEP[[OPEN, ord("[")]], STEP[[CLOSE, ord("]")]] = 1, -1
IS_MARK = (STEP != 0) | np.isin(np.arange(256), [QUOTE, COMMA])
TICK_COLUMNS = ["category", "item_name", "marketplace_provider", "ts", "spot_price", "variant", "base", "rkey"]


def marks(piece: np.ndarray, escapes: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of quotes, brackets and commas, without escaped quotes; the number of quotes up to each; trailing backslashes.

    `escapes` is the number of backslashes right before the piece.
    """
    at = np.flatnonzero(IS_MARK[piece])
    slashes = np.flatnonzero(piece == BACKSLASH)
    trailing = 0
    if len(slashes):
        # Backslashes of one run share their place less their number.
        run = slashes - np.arange(len(slashes))
        length = np.arange(len(slashes)) - np.searchsorted(run, run) + 1 + np.where(run == 0, escapes, 0)
        before = np.searchsorted(slashes, at) - 1
        follows = (before >= 0) & (slashes[before] == at - 1)
        at = at[~(follows & (piece[at] == QUOTE) & (length[before] % 2 == 1))]
        trailing = int(length[-1]) if slashes[-1] == len(piece) - 1 else 0
    if escapes % 2 and len(at) and at[0] == 0 and piece[0] == QUOTE:
        at = at[1:]
    return at, np.cumsum(piece[at] == QUOTE), trailing


def backslashes_before(file, start: int) -> int:
    count = 0
    while count < start:
        size = min(PIECE, start - count)
        file.seek(start - count - size)
        data = file.read(size)
        count += size - len(data.rstrip(b"\\"))
        if not data.endswith(b"\\") or data.strip(b"\\"):
            break
    return count


def block_sums(data: bytes, escapes: int) -> tuple[int, int, int]:
    """Whether the block turns the text state over, and its change of depth if it starts outside a text, or inside one."""
    piece = np.frombuffer(data, np.uint8)
    at, quotes, _ = marks(piece, escapes)
    step, inside = STEP[piece[at]], quotes % 2 == 1
    return int(quotes[-1]) % 2 if len(at) else 0, int(step[~inside].sum()), int(step[inside].sum())


class Members:
    """Cuts pieces of the file, given in order, at the top-level members."""

    def __init__(self, in_text: int, depth: int, escapes: int):
        self.in_text, self.depth, self.escapes = in_text, depth, escapes

    def cuts(self, data: bytes) -> list[int]:
        """Places of the bracket that opens the object, of the commas between its members, and of the one that closes it."""
        piece = np.frombuffer(data, np.uint8)
        at, quotes, self.escapes = marks(piece, self.escapes)
        outside = (quotes + self.in_text) % 2 == 0
        step = np.where(outside, STEP[piece[at]], 0)
        depth = self.depth + np.cumsum(step)
        opens, closes = (depth == 1) & (step == 1), (depth == 0) & (step == -1)
        found = at[opens | closes | outside & (depth == 1) & (piece[at] == COMMA)].tolist()
        # Whatever lies before the first bracket or behind the last one has to be white space.
        edges = [0, *at[opens | closes].tolist(), len(data)]
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            if (self.depth == 0) == (i % 2 == 0) and data[a + (i > 0) : b].strip(b" \t\r\n"):
                raise ValueError("there is text outside the object")
        if any(data[p] not in (OPEN, CLOSE) for p in at[opens | closes]) or len(depth) and depth.min() < 0:
            raise ValueError("brackets do not match")
        if len(at):
            self.in_text, self.depth = int(quotes[-1] + self.in_text) % 2, int(depth[-1])
        return found


def block_members(file, start: int, end: int, in_text: int, depth: int) -> Iterator[tuple[int, bool, str]]:
    """(place, is first, text) of the members that begin in a block; the last one is read to its end."""
    scan = Members(in_text, depth, backslashes_before(file, start))
    file.seek(start)
    data, base = file.read(end - start), start
    begun, kept = None, []
    while data:
        last = 0
        for p in scan.cuts(data):
            if begun is not None:
                text = b"".join([*kept, data[last:p]]).decode()
                if not text.strip() and not (begun[1] and data[p] == CLOSE):
                    raise ValueError(f"there is no member at byte {begun[0]}")
                yield *begun, text
            begun, kept, last = None, [], p + 1
            if data[p] != CLOSE and base + p < end:
                begun = (base + p + 1, data[p] == OPEN)
            elif base + p >= end:
                return
        if begun is None and base + len(data) >= end:
            return
        kept.append(data[last:])
        base += len(data)
        data = file.read(PIECE)


def file_members(spark: SparkSession, path: str, block: int = BLOCK) -> DataFrame:
    """(at, first, text) of every top-level member of the JSON object in a file, in no order."""
    files, place = fs.FileSystem.from_uri(path)
    size = files.get_file_info(place).size
    n = -(-size // block)

    def opened(work):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as file:
                for b in batches:
                    for row in b.to_pylist():
                        try:
                            yield from work(file, row, row["id"] * block, min(size, (row["id"] + 1) * block))
                        except ValueError as e:
                            raise ValueError(f"{path} is not a JSON object: {e}") from e
        return run

    def sums(file, row, start, end):
        escapes = backslashes_before(file, start)
        file.seek(start)
        yield pa.RecordBatch.from_pylist([dict(zip(("id", "turns", "outside", "inside"), (row["id"], *block_sums(file.read(end - start), escapes))))])

    def cut(file, row, start, end):
        rows, held = [], 0
        for at, first, text in block_members(file, start, end, row["in_text"], row["depth"]):
            rows.append({"at": at, "first": first, "text": text})
            held += len(text)
            if held > PIECE:
                yield pa.RecordBatch.from_pylist(rows)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    tasks = max(1, n)
    blocks = spark.range(0, n, numPartitions=tasks).mapInArrow(opened(sums), "id bigint, turns bigint, outside bigint, inside bigint")
    starts, in_text, depth = [], 0, 0
    for b in sorted(blocks.collect()):
        starts.append((b.id, in_text, depth))
        depth += b.inside if in_text else b.outside
        in_text ^= b.turns
    if in_text or depth or not n:
        raise ValueError(f"{path} breaks off")
    known = spark.createDataFrame(starts, "id bigint, in_text bigint, depth bigint").repartitionByRange(tasks, "id")
    return known.mapInArrow(opened(cut), "at bigint, first boolean, text string")


def of_type(item: Column, name: str, kind: str, to: str) -> Column:
    """A field of an item, null if it is absent or of another type."""
    value = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", to))


def price_file_ticks(spark: SparkSession, path: str, block: int = BLOCK) -> DataFrame:
    """One row per valid price of a file in either layout, with the item's variant, base and rkey.

    A name that stands several times at top level counts each time.  The layout
    is that of the whole file: item-keyed if any member has providers.  Times
    and prices are read, and bad ones left out, as for documents.
    """
    members = store(file_members(spark, path, block), "price_file_members")
    top = F.parse_json(F.concat(F.lit("{"), F.col("text"), F.lit("}"))).cast("map<string,variant>")
    parsed = members.select("at", "first", top.alias("top")).withColumn("item", F.get(F.map_values("top"), 0))
    has_providers = F.try_variant_get("item", "$.providers", "variant").isNotNull()
    objects, item_keyed = parsed.agg(F.count_if("first"), F.coalesce(F.bool_or(has_providers), F.lit(False))).first()
    if objects != 1:
        raise ValueError(f"{path} holds {objects} JSON objects instead of one")
    about = [of_type(F.col("item"), "variant", "STRING", "string"), of_type(F.col("item"), "base", "STRING", "string"), of_type(F.col("item"), "rkey", "BIGINT", "bigint")]
    none = [F.lit(None).cast(t) for t in ("string", "string", "bigint")]
    source = F.struct(*[c.alias(n) for c, n in zip(about if item_keyed else none, TICK_COLUMNS[-3:])])
    layout = F.lit("item_keyed" if item_keyed else "category_keyed")
    # What identifies a document there is what describes the item here: it stays with every point.
    points = price_points(parsed.select(source.alias("doc_id"), "top", layout.alias("layout")))
    return points.where(F.col("reason").isNull()).select(*TICK_COLUMNS[:5], "doc_id.*")


def import_price_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Add a file's ticks to the Parquet table at `table`; returns this file's rows."""
    ticks = store(price_file_ticks(spark, path), "price_file_ticks")
    ticks.write.mode("append").parquet(table)
    return ticks
