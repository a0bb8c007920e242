"""Packing tokenised documents into fixed windows for training.

Each task packs the documents it reads as they come, by the sum-of-squares
rule: a document goes to the fill level that keeps the squared counts of
partly filled windows per level smallest, which keeps many different gaps in
stock and so fills windows exactly most of the time.  Documents longer than a
window are cut into full windows first.  What is still open at the end of a
task is joined and cut anew into full windows; the rest becomes sequences
whose lengths are powers of two, which need no padding.

Nothing is shuffled, and a task holds no more than `MAX_OPEN` open windows.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator
from itertools import islice
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_table

WINDOW = 4096
END_ID = 2
MAX_OPEN = 4096
CACHED_WORDS = 800_000
WORDS_AT_ONCE = 1000
PUNCTUATION = b".,;:!?*%$&#"
CHUNK_BYTES = 8 << 20
FLUSH_BYTES = 16 << 20


class WordTokenizer:
    """Token ids of whole texts, tokenising each distinct word once.

    Valid for tokenizers that drop white space, ignore case, and take a run of
    letters and a run of punctuation apart.  Ids come as little-endian
    unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Tasks share a machine's cores already; the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder, self.words, self.parts = Tokenizer.from_file(path), {}, {}
        self.stop = self.encoder.encode(".", add_special_tokens=False).ids[0]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each of the strings."""
        split = pc.ascii_split_whitespace(texts)
        coded = split.values.dictionary_encode()
        if len(self.words) > CACHED_WORDS:  # keep those that were met first, which are the most common ones
            self.words, self.parts = (dict(islice(d.items(), len(d) // 2)) for d in (self.words, self.parts))
        distinct = coded.dictionary.cast(pa.binary()).to_pylist()
        self.learn([w for w in distinct if w not in self.words])
        ids = pa.array(map(self.words.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(coded.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, "<i8", len(ids) + 1)[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist() if len(ids) else [0] * (len(texts) + 1)
        return [data[a:b].to_pybytes() if b > a else b"" for a, b in zip(ends, ends[1:])]

    def learn(self, words: list[bytes]) -> None:
        """Add words: letters and the punctuation after them are looked up apart, as most words repeat but for that."""
        letters, others, cut = set(), set(), []
        for w in words:
            stem = w.rstrip(PUNCTUATION)
            if stem.decode("utf-8", "replace").isalpha():
                tail, stem = w[len(stem) :], stem.lower()
                letters.add(stem)
                others.add(tail)
                cut.append((w, stem, tail))
            else:
                others.add(w)
                cut.append((w, w, b""))
        self.learn_letters(sorted(letters.difference(self.parts)))
        self.learn_each(others.difference(self.parts))
        self.parts[b""] = b""
        self.words.update((w, self.parts[stem] + self.parts[tail]) for w, stem, tail in cut)

    def learn_each(self, parts: Iterable[bytes]) -> None:
        parts = list(parts)
        for i in range(0, len(parts), WORDS_AT_ONCE):
            some = parts[i : i + WORDS_AT_ONCE]
            found = self.encoder.encode_batch_fast([p.decode("utf-8", "replace") for p in some], add_special_tokens=False)
            self.parts.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(some, found))

    def learn_letters(self, parts: list[bytes]) -> None:
        """Many words in one text cost less; full stops between them, which no word has, show where each ends."""
        for i in range(0, len(parts), WORDS_AT_ONCE):
            some = parts[i : i + WORDS_AT_ONCE]
            found = self.encoder.encode_batch_fast([b" . ".join([*some, b""]).decode()], add_special_tokens=False)[0]
            ids = np.array(found.ids, "<u4")
            stops = np.flatnonzero(ids == self.stop)
            if len(stops) != len(some):
                self.learn_each(some)
                continue
            data, ends = ids.tobytes(), (4 * stops).tolist()
            self.parts.update((p, data[a:b]) for p, a, b in zip(some, [0, *(e + 4 for e in ends)], ends))


def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which outlives the task, unlike the code that came with it."""
    kept = sys.modules.setdefault("_tidemark_tokenizers", ModuleType("_tidemark_tokenizers")).__dict__
    if path not in kept:
        kept[path] = WordTokenizer(path)
    return kept[path]


class Packer:
    """Sum-of-squares packing; a piece is (document, start, ids) with 4 bytes an id."""

    def __init__(self, window: int, max_open: int = MAX_OPEN):
        self.window, self.max_open = window, max_open
        self.level = np.zeros(window + 1, np.int64)  # open windows by fill level; none at 0 and at the full level
        self.open: dict[int, list[list]] = {}

    def add(self, doc, ids: bytes) -> Iterator[list]:
        """Place a document; yields the windows this completes."""
        step = 4 * self.window
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield [(doc, at // 4, ids[at : at + step])]
        size = (len(ids) - whole) // 4
        if size:
            fill = self.best_level(size)
            pieces = self.open[fill].pop() if fill else []
            self.level[fill] -= bool(fill)
            pieces.append((doc, whole // 4, ids[whole:]))
            if fill + size == self.window:
                yield pieces
            else:
                self.level[fill + size] += 1
                self.open.setdefault(fill + size, []).append(pieces)
                if self.level.sum() > self.max_open:
                    yield from self.close(last=False)

    def best_level(self, size: int) -> int:
        """Fill level, 0 for a new window, whose use adds least to the sum of squared counts."""
        last = self.window - size
        change = 2 * (self.level[size:] - self.level[: last + 1]) + 2
        change[-1] -= 1  # a full window leaves the count
        change[self.level[: last + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.level[size] + 1
        return last - int(change[::-1].argmin())

    def close(self, last: bool = True) -> Iterator[list]:
        """Join the open windows and cut them anew; the rest stays open unless `last`."""
        pieces, fill = [], 0
        for doc, start, ids in (p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w):
            while fill + len(ids) // 4 >= self.window:
                cut = 4 * (self.window - fill)
                yield [*pieces, (doc, start, ids[:cut])]
                pieces, fill, start, ids = [], 0, start + cut // 4, ids[cut:]
            if ids:
                pieces.append((doc, start, ids))
                fill += len(ids) // 4
        self.open, self.level[:] = {}, 0
        if not last and fill:
            self.open[fill], self.level[fill] = [pieces], 1
        while last and pieces:
            room, part = 4 << (fill.bit_length() - 1), []
            fill -= room // 4
            while room:
                doc, start, ids = pieces.pop(0)
                part.append((doc, start, ids[:room]))
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room // 4, ids[room:]))
                room -= min(room, len(ids))
            yield part


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: id, start and length (the piece's place in its document's ids),
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset
    (the piece's place in its sequence).  A document's ids are those of its
    whole text and then `end_id`, so a null or empty text is one id long.
    Repeated rows are packed each for itself; a null id stays null.
    Sequences are full, or as long as a power of two.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def documents(tokenizer: WordTokenizer, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            ends = np.cumsum(pc.binary_length(b.column(1)).to_numpy()) // CHUNK_BYTES
            for part in np.split(np.arange(b.num_rows), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    some = b.slice(part[0], len(part))
                    yield from zip(some.column(0).to_pylist(), tokenizer.encode(some.column(1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence, held = Packer(window), TaskContext.get().partitionId() << 33, 0
        out: list[tuple] = []

        def windows() -> Iterator[list]:
            for key, ids in documents(worker_tokenizer(tokenizer_path), batches):
                yield from packer.add((key, len(ids) // 4 + 1), ids + end)
            yield from packer.close()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for pieces in windows():
            offset = 0
            for (key, total), start, ids in pieces:
                out.append((key, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence, held = sequence + 1, held + 4 * offset
            if held > FLUSH_BYTES:
                yield batch()
                out, held = [], 0
        if out:
            yield batch()

    from pyspark.sql.pandas.types import to_arrow_type

    kind = rows.schema["id"].dataType
    id_type = to_arrow_type(kind)
    return rows.mapInArrow(run, f"id {kind.simpleString()}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    return sequence_layout(read_table(spark, base_dir, "documents"))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pieces of packed documents with a checksum in place of their ids."""
    pieces = pack_documents(docs, tokenizer_file())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
