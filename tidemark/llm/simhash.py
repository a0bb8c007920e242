"""Near-duplicate documents by SimHash fingerprints.

Similar texts share most of their word shingles, and a SimHash fingerprint is
the bitwise majority over the shingles' hashes, so similar texts get
fingerprints that differ in few bits.  All fingerprints within `radius` bits
are found exactly: two 64-bit values that differ in at most r bits agree in
one of r + 1 bit ranges, so fingerprints are laid out in tiles of equal range
value, and each tile is compared with itself by exclusive-or and bit counts.
A range value with more fingerprints than a tile holds is divided by
population count, and tiles whose population counts differ by more than the
radius are never compared.

A tile reports only as many links as it takes to connect its fingerprints,
and equal fingerprints are one entry, so a large group of copies adds rows in
proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import read_table, store

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE = 4096
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 without words.

    A-Z count as lower case and words are split at ASCII white space.  Every
    occurrence of a shingle votes; a text shorter than a shingle is one.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8", len(words) - size + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        octets = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, digest, fingerprint) per row; `digest` tells texts of one id apart."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(2)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(prints.view(np.int64))], ["id", "digest", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, digest bigint, fingerprint bigint")


def tile_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (larger, smaller) that connect all values within `radius` bits of each other."""
    v = np.unique(values).view(np.uint64)
    near = np.empty((len(v), len(v)), bool)
    for i in range(0, len(v), 512):
        near[i : i + 512] = np.bitwise_count(v[i : i + 512, None] ^ v) <= radius
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    v, near = v[linked], near[np.ix_(linked, linked)]
    low = np.arange(len(v))
    while len(v):
        new = np.concatenate([np.where(near[i : i + 512], low, len(v)).min(axis=1) for i in range(0, len(v), 512)])
        if (new == low).all():
            break
        low = new
    moved = low != np.arange(len(v))
    return v[moved].view(np.int64), v[low[moved]].view(np.int64)


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `radius` bits.

    `prints` has one column of 64-bit fingerprints.  At most (radius + 1) *
    2^ceil(64 / (radius + 1)) range values exist, which bounds the list of
    oversized ones that is broadcast.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    value = F.col("fingerprint")
    ranges = [
        F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(value, lo).bitwiseAND((1 << (hi - lo)) - 1).alias("value"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    keyed = prints.toDF("fingerprint").dropna().distinct().select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.inline(F.array(*ranges)))
    bucket = ["part", "value"]
    large = keyed.groupBy(bucket).count().where(F.col("count") > tile).withColumn("cuts", F.ceil(F.col("count") / tile)).drop("count")
    tiles = (
        keyed.join(F.broadcast(large), bucket, "left")
        .withColumn("cut", F.when(F.col("cuts").isNotNull(), F.col("ones") * F.col("cuts") + F.pmod(F.xxhash64("fingerprint"), "cuts")))
        .groupBy(*bucket, "cut")
        .agg(F.collect_list("fingerprint").alias("prints"), F.min("ones").alias("ones"))
    )
    whole = tiles.where(F.col("cut").isNull() & (F.size("prints") > 1)).select("prints")
    cut = tiles.where(F.col("cut").isNotNull())
    other = cut.select(*bucket, F.col("cut").alias("cut2"), F.col("ones").alias("ones2"), F.col("prints").alias("prints2"))
    pairs = (
        cut.join(other, bucket).where((F.col("cut") <= F.col("cut2")) & (F.abs(F.col("ones") - F.col("ones2")) <= radius))
        .select(F.concat("prints", "prints2").alias("prints")).repartition(F.xxhash64("prints"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [tile_links(x.values.to_numpy(), radius) for x in b.column(0)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    return whole.union(pairs).mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(id, digest, fingerprint, component_id, keep_id, keep_digest) per input row.

    A component holds the rows whose fingerprints are linked, directly or
    through others, by at most `radius` differing bits.  `component_id` is its
    smallest id (null if no row of it has one); `keep_id` and `keep_digest`
    name the row that stands for the component.  Null and wordless texts share
    the fingerprint 0.  Repeated rows each get their row of the result.
    """
    prints = store(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    roots = connected_components(near_links(prints.select("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")).alias("first"))
    member = first.join(roots, first.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = member.groupBy("root").agg(F.min("first").alias("keep"))
    labels = member.join(lowest, "root").select("fingerprint", F.col("keep.id").alias("keep_id"), F.col("keep.digest").alias("keep_digest"))
    return store(prints.join(labels, "fingerprint").select("id", "digest", "fingerprint", F.col("keep_id").alias("component_id"), "keep_id", "keep_digest"), "simhash")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near copies: one row stays of each component."""
    keep = near_duplicates(docs).select(F.col("keep_id").alias("id"), F.col("keep_digest").alias("digest")).distinct()
    keyed = docs.withColumn("__digest", F.xxhash64("text"))
    stay = keyed.join(keep, keyed.doc_id.eqNullSafe(keep.id) & (keyed["__digest"] == keep.digest), "left_semi")
    return stay.dropDuplicates(["doc_id", "__digest"]).drop("__digest")
