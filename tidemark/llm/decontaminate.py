"""Benchmark passages inside training documents, found by winnowing.

A window is a run of benchmark words long enough to count as leaked.  Of
every window the smallest hash of its short word runs is its fingerprint, and
the same choice over the documents' running windows makes every shared window
produce an equal fingerprint on both sides.  Documents are scanned once: a
bitmap of the benchmark's fingerprints, of fixed size, drops nearly all
document windows on the spot.  The few others are joined on the fingerprint,
confirmed word by word, and merged into the stretch of words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table, store

WINDOW = 10
GRAM = 5
#: The bitmap takes 8 MB, however large the benchmark; a fuller one only lets more windows through to the join.
BITMAP_BITS = 26
CACHED_WORDS = 500_000
#: A-Z become a-z; ASCII characters other than letters and digits separate words, all others belong to them.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def window_prints(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Fingerprint of each run of `size` words: the smallest hash of its runs of GRAM words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    gram = min(GRAM, size)
    grams = np.zeros(len(h) - gram + 1, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[i : i + len(grams)]
    grams ^= grams >> np.uint64(29)
    return sliding_window_view(grams, size - gram + 1).min(axis=1)


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(item, print, size, words): every window of every item; a shorter item is one window."""
    rows = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            rows, prints, sizes, runs = [], [], [], []
            for row, text in enumerate(b.column(1)):
                words = words_of(text.as_py())
                size = min(window, len(words))
                if size:
                    found = window_prints(words, size, hashes).view(np.int64).tolist()
                    rows += [row] * len(found)
                    prints += found
                    sizes += [size] * len(found)
                    runs += [b" ".join(words[i : i + size]) for i in range(len(found))]
            columns = [b.column(0).take(pa.array(rows, pa.int64())), pa.array(prints, pa.int64()), pa.array(sizes, pa.int32()), pa.array(runs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "print", "size", "words"])

    return rows.mapInArrow(run, f"item {rows.schema['item'].dataType.simpleString()}, print bigint, size int, words binary")


def fingerprint_bitmap(windows: DataFrame) -> np.ndarray:
    """Bit set of the windows' fingerprints, as 64-bit words."""
    slot = F.col("print").bitwiseAND((1 << BITMAP_BITS) - 1)
    words = windows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
    filled = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return bitmap.view(np.uint64)


def scan_documents(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, n_words, windows) per document, with the windows whose fingerprint the bitmap has."""
    sizes = [r[0] for r in windows.select("size").distinct().collect()]  # at most WINDOW values
    bitmap = docs.sparkSession.sparkContext.broadcast(fingerprint_bitmap(windows))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = WordHashes(), bitmap.value
        kind = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int32()), ("print", pa.int64()), ("words", pa.binary())]))
        for b in batches:
            counts, found = [], []
            for text in b.column(2):
                words, hits = words_of(text.as_py()), []
                for size in sizes:
                    prints = window_prints(words, size, hashes)
                    slot = prints & np.uint64((1 << BITMAP_BITS) - 1)
                    for i in np.flatnonzero(bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).tolist():
                        hits.append((i, size, int(prints[i : i + 1].view(np.int64)[0]), b" ".join(words[i : i + size])))
                counts.append(len(words))
                found.append([dict(zip(("start", "size", "print", "words"), h)) for h in hits])
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(counts, pa.int64()), pa.array(found, kind)], ["id", "digest", "n_words", "windows"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, digest bigint, n_words bigint, windows array<struct<start:bigint,size:int,print:bigint,words:binary>>")


def covered_words(spans: Column) -> Column:
    """Number of words in the union of (start, end) spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("end"))
    add = lambda a, s: F.struct((a.total + F.greatest(s.end - F.greatest(s.start, a.end), F.lit(0))).alias("total"), F.greatest(a.end, s.end).alias("end"))
    return F.aggregate(F.array_sort(spans), start, add, lambda a: a.total)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """(id, digest, n_words, n_hit, items) per document.

    `n_hit` counts the document's words inside any occurrence of a benchmark
    window; `items` lists the distinct items with such windows, null if none.
    Null and wordless texts have no words and no hits.  Items without an id
    count as hits but are not listed.  Repeated rows are reported each.
    """
    known = store(benchmark_windows(benchmark, item_col, "text", window).distinct(), "benchmark_windows")
    scanned = store(scan_documents(docs, known, id_col, text_col).withColumn("row", F.monotonically_increasing_id()), "document_windows")
    seen = scanned.where(F.size("windows") > 0).select("row", F.inline("windows"))
    hits = store(seen.join(known.select("print", "words").distinct(), ["print", "words"], "left_semi"), "leaked_windows")
    covered = hits.groupBy("row").agg(covered_words(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("n_hit"))
    listed = hits.select("row", "print", "words").distinct().join(known, ["print", "words"]).where(F.col("item").isNotNull())
    items = listed.groupBy("row").agg(F.collect_set("item").alias("items"))
    found = covered.join(items, "row", "left")
    return scanned.select("row", "id", "digest", "n_words").join(found, "row", "left").select("id", "digest", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"), "items")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words stand in benchmark passages and which items they are from."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    names = F.array_sort(F.coalesce(F.col("items").cast("array<string>"), F.array().cast("array<string>")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(names).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, unchanged."""
    bad = store(contamination(docs, benchmark).where("n_hit > 0").select("id", "digest"), "contaminated")
    return docs.join(bad, docs.doc_id.eqNullSafe(bad.id) & (F.xxhash64(docs.text) == bad.digest), "left_anti")
