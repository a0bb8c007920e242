"""Credentials in texts, told from examples by who else has them.

Known forms are found by pattern.  Other long mixes of letters and digits are
only candidates: what they are is decided by the whole corpus.  A string found
with several owners has been copied from documentation or test data; one that
a single owner has looks like that owner's live credential.  Only candidates'
hashes are aggregated, first per owner and then over owners, so a string that
very many documents share costs no more than its rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table, store

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: One of these stands in every match of ASSIGN, in lower case.
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Further candidates: at least 20 characters with both letters and digits, and not of few characters.
OTHER = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ["assign", "access", "hex", "owned"]
MIN_ASSIGNED = 12
#: A value with this many owners is a shared example.
EXAMPLE_OWNERS = 3
MASK = "[secret]"


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the known forms; kinds as numbered in KINDS."""
    found = []
    low = text.encode("utf-8", "replace").lower()
    if any(h in low for h in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    if b"akia" in low:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)])


def other_spans(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Candidates of no known form; `known`, in text order, may cover parts of them, but not all."""
    found, first = [], 0
    for m in OTHER.finditer(text):
        value, start, end = m[0], m.start(), m.end()
        mixed = re.search("[0-9]", value) and re.search("[A-Za-z]", value)
        if mixed and 3 * len(set(value)) >= min(len(value), 60):
            while first < len(known) and known[first][2] <= start:
                first += 1
            covered, at = start, first
            while covered < end and at < len(known) and known[at][0] <= covered:
                covered, at = max(covered, known[at][2]), at + 1
            if covered < end:
                found.append((start, 3, end, value))
    return found


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """(id, digest, owner, found) per document; `found` has start, kind, end and the value's hash."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))
        for b in batches:
            out = []
            for text in b.column(3):
                text = text.as_py() or ""
                known = known_spans(text)
                spans = sorted(known + other_spans(text, known))
                out.append([{"start": s, "kind": k, "end": e, "value": xxhash.xxh64_intdigest(v) - 2**63} for s, k, e, v in spans])
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(out, kind)], ["id", "digest", "owner", "found"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, digest bigint, owner string, found array<struct<start:bigint,kind:int,end:bigint,value:bigint>>")


def ownership(found: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """(value, owners, repositories, is_example) of every candidate value in the corpus.

    A document stands for a repository, equal texts for one.  Documents
    without an owner count as one owner together.
    """
    held = found.select("digest", F.coalesce("owner", F.lit("")).alias("owner"), F.explode("found.value").alias("value")).distinct()
    owners = held.groupBy("value", "owner").count().groupBy("value").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    return owners.withColumn("is_example", F.col("owners") >= example_owners)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """(id, digest, secrets) per document.

    `secrets` has start and end in code points, kind and is_example, in text
    order.  Known forms are always reported, with whether the value is a
    shared example; other candidates only if they are owner-specific.  Null
    and empty texts have none; repeated rows are reported each.
    """
    scanned = store(scan_secrets(docs, id_col, text_col, owner_col).withColumn("row", F.monotonically_increasing_id()), "secrets")
    spans = scanned.select("row", F.inline("found")).join(ownership(scanned), "value").where(~((F.col("kind") == 3) & F.col("is_example")))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1).alias("name")
    listed = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", name, "is_example"))).alias("secrets"))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,name:string,is_example:boolean>>")
    return scanned.join(listed, "row", "left").select("id", "digest", F.coalesce("secrets", empty).alias("secrets"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many secrets of each known form it has, and where all of them are."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    shown = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])))
    known = F.filter("secrets", lambda s: s.kind < 3)
    count = lambda k: F.size(F.filter("secrets", lambda s: s.kind == k)).cast("bigint")
    return found.select(
        F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(shown(known), 256).alias("base_sha256"), shown(F.col("secrets")).alias("spans"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every reported secret replaced by a mask; `n_chars` follows the new text."""
    found = store(find_secrets(docs).where(F.size("secrets") > 0).select(F.col("id").alias("__id"), F.col("digest").alias("__digest"), F.col("secrets").alias("__secrets")).distinct(), "secret_spans")
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__digest")), "left")

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, marks in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for s in marks or []:
                if s["start"] >= at:
                    parts += [text[at : s["start"]], MASK]
                at = max(at, s["end"])
            out.append("".join(parts) + text[at:] if parts else text)
        return pa.array(out, pa.string())

    text = F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(F.arrow_udf(run, "string")("text", "__secrets"))
    masked = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("__secrets").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return masked.select(*docs.columns)
