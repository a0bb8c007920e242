"""Fill-in-the-middle training texts.

A text is cut at two word ends into prefix, middle and suffix, and the middle
moves behind the other two, so that a model learns to write it from both sides.
A whole batch is rearranged at once: difference arrays at the cuts give every
byte its displacement in the output, a cumulative sum spreads them, and one
scatter writes the texts.  Restoring works out the displacements from the marks
in the output and gathers the bytes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
SEED = 42
#: Percentage of texts that are rearranged, and of those that start with the suffix.
RATE, SUFFIX_FIRST = 50, 80
BYTES_AT_ONCE = 4 << 20
FORMS = np.array(["plain", "psm", "spm"], object)
PLAIN, PSM, SPM = range(3)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def draws(key: str, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array without nulls, and where each text starts in them, with the end."""
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, "<i4")[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def as_strings(data: np.ndarray, places: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype("<i4")), pa.py_buffer(data))


def starts_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def displacements(parts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Displacement of each of `size` bytes; `parts` (texts x 3) are starts in byte order, empty parts included."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, parts.ravel(), np.diff(shifts.ravel(), prepend=0))
    return np.cumsum(steps[:size])


def unit_ends(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End of every unit, and how many units lie before each text.

    A unit is a word with the white space before it; white space at the end of a text is one too.
    """
    space = IS_SPACE[data]
    ends = ~space & np.append(space[1:], True)
    ends[places[1:][np.diff(places) > 0] - 1] = True
    found = np.flatnonzero(ends) + 1
    return found, np.searchsorted(found, places, "right")


def rearrange(texts: pa.Array, drawn: np.ndarray, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> pa.RecordBatch:
    """(units, form, prefix_chars, middle_chars, output) for each text and its four drawn numbers."""
    data, places = text_bytes(texts)
    ends, before = unit_ends(data, places)
    start, end, units = places[:-1], places[1:], np.diff(before)
    cuts = np.sort(drawn[:, :2] % (units[:, None] + 1), axis=1)
    # A text without units has no end of its own; its cuts lie at its start.
    ends = np.append(ends, 0)
    first, second = (np.where(k > 0, ends[before[:-1] + k - 1], start) for k in cuts.T)
    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, mark.decode()).to_numpy(zero_copy_only=False)
    plain = (end == start) | marked | (drawn[:, 2] % 100 >= rate)
    form = np.where(plain, PLAIN, np.where(drawn[:, 3] % 100 < suffix_first, SPM, PSM))

    out = starts_of(end - start + np.where(plain, 0, 3 * MARK))
    prefix, suffix = first - start, end - second
    # Where the marks go; the part that follows a mark starts behind it.
    at_prefix = out[:-1] + np.where(form == SPM, MARK + suffix, 0)
    at_suffix = out[:-1] + np.where(form == PSM, MARK + prefix, 0)
    at_middle = out[:-1] + 2 * MARK + prefix + suffix
    targets = np.stack([at_prefix, at_middle, at_suffix], axis=1) + MARK
    parts = np.stack([start, first, second], axis=1)
    shifts = np.where(plain[:, None], (out[:-1] - start)[:, None], targets - parts)
    result = np.empty(out[-1], np.uint8)
    result[np.arange(len(data)) + displacements(parts, shifts, len(data))] = data
    for mark, at in ((PREFIX, at_prefix), (SUFFIX, at_suffix), (MIDDLE, at_middle)):
        result[at[~plain, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)

    chars = starts_of((data & 0xC0) != 0x80)
    columns = {
        "units": pa.array(units), "form": pa.array(FORMS[form], pa.string()),
        "prefix_chars": pa.array(chars[first] - chars[start], mask=plain), "middle_chars": pa.array(chars[second] - chars[first], mask=plain),
        "output": as_strings(result, out),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def put_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that `rearrange` was given, from its outputs and their forms."""
    data, places = text_bytes(outputs)
    plain = pc.equal(forms, "plain").to_numpy(zero_copy_only=False)
    suffix_first = pc.equal(forms, "spm").to_numpy(zero_copy_only=False)[~plain]
    at = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62))
    at = at[np.isin(data[at + 1], [m[1] for m in (PREFIX, SUFFIX, MIDDLE)])]
    owner = np.searchsorted(places, at, "right") - 1
    # A text may end with the first character of what looks like a mark together with the next text.
    marks = at[~plain[owner] & (at + MARK <= places[owner + 1])]
    if len(marks) != 3 * np.count_nonzero(~plain):
        raise ValueError("an output does not hold its three marks")
    one, two, middle = marks.reshape(-1, 3).T
    end = places[1:][~plain]
    # The part behind the first mark ends at the second, that behind the second at the third.
    sizes = np.stack([two - one, middle - two, end - middle], axis=1) - MARK
    at_prefix, at_suffix = np.where(suffix_first, two, one) + MARK, np.where(suffix_first, one, two) + MARK
    prefix = np.where(suffix_first, sizes[:, 1], sizes[:, 0])

    out = starts_of(np.diff(places) - np.where(plain, 0, 3 * MARK))
    parts = np.repeat(out[:-1, None], 3, axis=1)
    sources = np.repeat(places[:-1, None], 3, axis=1)
    parts[~plain, 1] += prefix
    parts[~plain, 2] += prefix + sizes[:, 2]
    sources[~plain] = np.stack([at_prefix, middle + MARK, at_suffix], axis=1)
    size = int(out[-1])
    return as_strings(data[np.arange(size) + displacements(parts, sources - parts, size)], out)


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about BYTES_AT_ONCE of text each; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + BYTES_AT_ONCE
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield start, stop
        start = stop


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: int = RATE, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """(id, units, form, prefix_chars, middle_chars, output) per document.

    `form` is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or
    `plain` for a text left as it is: an empty or null one, one that holds a
    mark itself, and those the rate leaves out.  The cuts follow from the seed
    and the id, so a rerun gives the same texts; repeated ids are cut at the
    same draws, and documents without an id share those of an empty one.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, stop in slices(b.column(2)):
                part = b.slice(start, stop - start)
                drawn = np.array([draws(k, seed) for k in part.column(1).to_pylist()], np.int64)
                done = rearrange(part.column(2), drawn, rate, suffix_first)
                yield pa.RecordBatch.from_arrays([part.column(0), *done.columns], ["id", *done.schema.names])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, units bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of an output of `fill_in_middle`."""

    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        parts = [put_back(outputs.slice(a, b - a), forms.slice(a, b - a)) for a, b in slices(outputs)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(run, "string")(output, form)


def infill_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document was cut, with digests of the training text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, base_dir, "documents"))
    return made.select(
        F.col("id").alias("doc_id"), F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
