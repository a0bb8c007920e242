"""Language-model scores from a hierarchical Pitman-Yor model of the corpus.

Every word is the context restaurant of the words that follow it; the end of a
text is that of the first word.  All context restaurants share the corpus
restaurant as parent, which has the uniform distribution.  Gibbs sweeps seat
the training tokens anew by the Chinese restaurant rule, given the parent's
probabilities, and the predictive probabilities are averaged over sweeps.

A word's probability in the corpus and the totals of its restaurant are needed
by every task.  They are kept for a vocabulary of the most frequent words, about
a million by default.  The words beyond it are one class: the model predicts the
class, and then the word within it by its own count.

Pairs of words are dealt once into buckets, so that a task has all tokens of its
pairs at hand, and only totals travel between sweeps.  Pairs of two very
frequent words, the only ones that can be common enough to unbalance the
buckets, stay with their document as codes into one table of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.session import read_table, store, work_dir

VOCABULARY = 1 << 20
FREQUENT = 2048
END = 0
#: Marks an entry that stands for a word beyond the vocabulary, not for a pair.
SPELLED = np.uint64(1 << 63)
BUCKET_BYTES = 5_000_000
BLOCK_TOKENS = 500_000
#: Places of the vocabulary whose totals travel in one row.
RANGE = 256
#: A document's row number is that of its block, then its place there; a block has fewer documents than tokens.
BLOCK_BITS = 22
#: How a bucket reports a document's base score, score and known tokens.
SUM_TYPES = ("<f8", "<f4", "<i4")
CACHED_WORDS = 250_000
#: Sweeps that bring the totals up to date, and sweeps over which probabilities are averaged given those totals.
SETTLING = 2
SWEEPS = 4
STRENGTH = 0.1
SEED = 7


class WordIds(dict):
    """64-bit id of a word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = i = xxhash.xxh64_intdigest(word)
        return i


def token_blocks(batches: Iterator[pa.RecordBatch], text_column: int) -> Iterator[tuple]:
    """(rows, ids, lengths): rows of input columns with their documents' tokens on end, each with END last."""
    known, rows, parts, held = WordIds(), [], [], 0
    for b in batches:
        keys = zip(range(b.num_rows), *(c.to_pylist() for i, c in enumerate(b.columns) if i != text_column))
        for key, text in zip(keys, b.column(text_column)):
            words = (text.as_py() or b"").lower().split()
            parts.append(np.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), np.uint64(END)))
            rows.append(key[1:])
            held += len(words) + 1
            if held > BLOCK_TOKENS:
                yield rows, np.concatenate(parts), np.array([len(p) for p in parts])
                rows, parts, held = [], [], 0
    if rows:
        yield rows, np.concatenate(parts), np.array([len(p) for p in parts])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) over `docs` (text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, _ in token_blocks(batches, 0):
            words, counts = np.unique(ids, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return docs.mapInArrow(run, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def pack(values: np.ndarray, rising: bool = False) -> bytes:
    """Integers with their first bytes together, then their second ones, and so on, which compresses well; rising ones as steps."""
    values = np.diff(values, prepend=values.dtype.type(0)) if rising else values
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: str, rising: bool = False) -> np.ndarray:
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if rising else values


class Words:
    """The vocabulary: sorted word ids, their training counts, and which of them are very frequent.

    A word's place is its position in `ids`; the place after the last one is
    that of all words beyond the vocabulary.
    """

    def __init__(self, counts: DataFrame, size: int):
        self.train, self.distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        level = F.floor(F.log2("count") * 16)
        levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
        kept = [r[0] for r, total in zip(levels, np.cumsum([r[1] for r in levels])) if total <= size]
        seen = counts.where(level >= kept[-1] if kept else F.lit(False)).toArrow()
        ids = seen["word"].to_numpy().view(np.uint64)
        order = np.argsort(ids)
        self.ids = ids[order]
        inside = seen["count"].to_numpy()[order]
        self.counts = np.append(inside, self.train - inside.sum())
        self.size = len(self.counts)
        self.frequent = np.sort(np.argsort(-self.counts, kind="stable")[:FREQUENT])
        self.ranks = np.full(self.size, -1, np.int16)
        self.ranks[self.frequent] = np.arange(len(self.frequent))

    def places(self, ids: np.ndarray) -> np.ndarray:
        if not len(self.ids):
            return np.zeros(len(ids), np.int64)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, at, self.size - 1)

    def base(self, count: np.ndarray) -> np.ndarray:
        """log10 probability of single words with one added to each count."""
        return np.log10((count + 1) / (self.train + self.distinct + 1))

    def within_class(self, count: np.ndarray) -> np.ndarray:
        """log10 probability of a word beyond the vocabulary among all of them and one never seen."""
        return np.log10((count + 1) / (self.counts[-1] + self.distinct - len(self.ids) + 1))


def deal_tokens(docs: DataFrame, shared, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Documents with the codes of their very frequent pairs, and the other pairs by bucket.

    `docs` has id, held_out and text; `shared` is the broadcast vocabulary.  A
    pair is context * size + word, a code the same in ranks.  A word beyond the
    vocabulary has a second entry, by its id.
    """
    kind = docs.schema["id"].dataType.simpleString()
    id_type = to_arrow_type(docs.schema["id"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = shared.value, TaskContext.get().partitionId() << 20
        names = ["part", "row", "id", "held_out", "n_tokens", "codes", "bucket", "entries", "documents"]
        types = [pa.int32(), pa.int64(), id_type, pa.bool_(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.binary()]
        for rows, ids, lengths in token_blocks(batches, 2):
            first = block << BLOCK_BITS
            word = words.places(ids)
            context = np.roll(word, 1)  # each text ends with END, so the first word of the next one follows it
            document = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
            left, right = words.ranks[context].astype(np.int64), words.ranks[word]
            common = (left >= 0) & (right >= 0)
            codes = (left * FREQUENT + right)[common].astype("<u4")
            ends = np.searchsorted(document[common], np.arange(len(lengths)), side="right")
            out = [(0, first + i, key, held, int(n), codes[a:b].tobytes(), None, None, None) for i, ((key, held), n, a, b) in enumerate(zip(rows, lengths, [0, *ends], ends))]

            beyond = word == words.size - 1
            entries = np.concatenate([(context * words.size + word)[~common].astype(np.uint64), SPELLED | ids[beyond] >> np.uint64(1)])
            document |= np.array([h for _, h in rows], np.uint32)[document] << np.uint32(31)
            document = np.concatenate([document[~common], document[beyond]])
            bucket = ((entries * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((entries, bucket))
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(part):
                    out.append((1, first, None, None, None, None, int(bucket[part[0]]), pack(entries[part], rising=True), pack(document[part])))
            block += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    path = work_dir(docs.sparkSession, "tokens")
    schema = f"part int, row bigint, id {kind}, held_out boolean, n_tokens bigint, codes binary, bucket int, entries binary, documents binary"
    docs.mapInArrow(run, schema).write.partitionBy("part").option("compression", "zstd").parquet(path)
    tokens = docs.sparkSession.read.schema(schema).parquet(path)
    return tokens.where("part = 0").select("row", "id", "held_out", "n_tokens", "codes"), tokens.where("part = 1").select("row", "bucket", "entries", "documents")


CELLS = "bucket int, entries binary, counts binary"


def bucket_cells(tokens: DataFrame) -> DataFrame:
    """One row per bucket: its distinct entries with their training counts, and each token's document row and entry."""

    def run(key: tuple, group: pa.Table) -> pa.Table:
        join = lambda name, kind, rising: np.concatenate([unpack(x.as_py(), kind, rising) for x in group[name]])
        document = join("documents", "<u4", False)
        row = (document & 0x7FFFFFFF) + np.repeat(group["row"].to_numpy(), [len(x.as_py()) // 4 for x in group["documents"]])
        entries, cell = np.unique(join("entries", "<u8", True), return_inverse=True)
        count = np.bincount(cell, document < 1 << 31, len(entries)).astype("<i8")
        values = [key[0].as_py(), pack(entries, rising=True), pack(count), pack(row.astype("<i8")), pack(cell.astype("<i4"), rising=True)]
        return pa.table([pa.array([v], pa.int32() if i == 0 else pa.binary()) for i, v in enumerate(values)], ["bucket", "entries", "counts", "rows", "cells"])

    return tokens.groupBy("bucket").applyInArrow(run, CELLS + ", rows binary, cells binary")


def frequent_cells(docs: DataFrame, words: Words) -> DataFrame:
    """The pairs of very frequent words, as bucket -1; their number is bounded by the size of their table."""
    frequent, size = words.frequent, words.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENT * FREQUENT, np.int64)
        for b in batches:
            codes = [np.frombuffer(c.as_py(), "<u4") for c in b.column(0)]
            if codes:
                code, n = np.unique(np.concatenate(codes), return_counts=True)
                total[code] += n
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], ["code", "count"])

    def gather(group: pa.Table) -> pa.Table:
        code = group["code"].to_numpy()
        entries = (frequent[code // FREQUENT] * size + frequent[code % FREQUENT]).astype("<u8")
        return pa.table([pa.array([-1], pa.int32()), pa.array([pack(entries, rising=True)], pa.binary()), pa.array([pack(group["count"].to_numpy().astype("<i8"))], pa.binary())], ["bucket", "entries", "counts"])

    counts = docs.where("not held_out").select("codes").mapInArrow(count, "code bigint, count bigint").groupBy("code").agg(F.sum("count").alias("count"))
    return counts.withColumn("bucket", F.lit(-1)).groupBy("bucket").applyInArrow(gather, CELLS)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables that the customers of one dish take, drawn by the Chinese restaurant rule.

    `new` is the weight of a new table.  Customers come one by one, and from
    the 32nd in groups of a sixteenth of those seated.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    left = np.flatnonzero(customers > 1)
    seated = np.ones(len(left))
    while len(left):
        size = np.minimum(np.maximum(seated // 16, 1), customers[left] - seated)
        chance = new[left] / (seated - discount * tables[left] + new[left])
        tables[left] += rng.binomial(size.astype(np.int64), np.clip(chance, 0, 1))
        seated += size
        more = seated < customers[left]
        left, seated = left[more], seated[more]
    return tables


class Corpus:
    """What all context restaurants share: their totals, the discount, and the corpus restaurant's probabilities."""

    def __init__(self, counts: np.ndarray):
        self.customers, self.tables = counts, np.zeros(len(counts))
        self.discount, self.parent = 0.5, np.full(len(counts), 1 / len(counts))

    def update(self, tables: np.ndarray, dishes: np.ndarray, once: float, twice: float, rng: np.random.Generator) -> None:
        """Take over the tables of each context and of each dish, which are the corpus restaurant's customers, and seat those."""
        share = lambda a, b: min(max(a / max(a + 2 * b, 1.0), 0.1), 0.95)
        self.tables, self.discount = tables, share(once, twice)
        discount, seated = share((dishes == 1).sum(), (dishes == 2).sum()), np.minimum(dishes, 1)
        for _ in range(2):
            new = (STRENGTH + discount * seated.sum()) / len(dishes)
            seated = seat(dishes, np.full(len(dishes), new), discount, rng)
        self.parent = (dishes - discount * seated + (STRENGTH + discount * seated.sum()) / len(dishes)) / (STRENGTH + dishes.sum())

    def passed(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Weight with which a context leaves the next word to the corpus restaurant, times the word's probability there."""
        return (STRENGTH + self.discount * self.tables[context]) * self.parent[word]


class Restaurants:
    """The pairs of one bucket, seated given the totals of all restaurants."""

    def __init__(self, row: dict, corpus: Corpus, seed: int):
        entries, count = unpack(row["entries"], "<u8", rising=True), unpack(row["counts"], "<i8")
        self.pairs = np.searchsorted(entries, SPELLED)
        self.context, self.word = np.divmod(entries[: self.pairs].astype(np.int64), len(corpus.parent))
        self.count, self.spelled = count[: self.pairs], count[self.pairs :]
        self.corpus, self.rng = corpus, np.random.default_rng([seed, row["bucket"] + 1])
        self.tables = np.minimum(self.count, 1).astype(np.float64)

    def sweep(self) -> None:
        self.tables = seat(self.count, self.corpus.passed(self.context, self.word), self.corpus.discount, self.rng)

    def predict(self) -> np.ndarray:
        c = self.corpus
        return (self.count - c.discount * self.tables + c.passed(self.context, self.word)) / (STRENGTH + c.customers[self.context])

    def average(self) -> np.ndarray:
        """log10 of each pair's predictive probability, averaged over sweeps."""
        total = np.zeros(len(self.count))
        for _ in range(SWEEPS):
            self.sweep()
            total += self.predict()
        return np.log10(total / SWEEPS)


def one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """The batch's rows, each large, without all of them in memory twice."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def sweep_all(cells: DataFrame, corpus: Corpus, seed: int) -> None:
    """Seat all pairs once, or with seed 0 at one table each, and bring the totals up to date."""
    shared, size = cells.sparkSession.sparkContext.broadcast(corpus), len(corpus.parent)
    ranges = size // RANGE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, ranges * RANGE))
        for b in batches:
            for row in one_by_one(b):
                r = Restaurants(row, shared.value, seed)
                if seed:
                    r.sweep()
                total[0, :size] += np.bincount(r.context, r.tables, size)
                total[1, :size] += np.bincount(r.word, r.tables, size)
                total[:, size] += (r.count == 1).sum(), (r.count == 2).sum()
        parts = total.astype("<i8").reshape(2, ranges, RANGE).swapaxes(0, 1)
        used = np.flatnonzero(parts.any(axis=(1, 2)))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([pack(parts[i].ravel()) for i in used], pa.binary())], ["range", "totals"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(unpack(x.as_py(), "<i8") for x in group["totals"])
        return pa.table([group["range"].combine_chunks()[:1], pa.array([total.tobytes()])], ["range", "totals"])

    schema = "range int, totals binary"
    total = np.zeros((ranges, 2, RANGE))
    for r in cells.mapInArrow(run, schema).groupBy("range").applyInArrow(add, schema).collect():
        total[r["range"]] = np.frombuffer(r["totals"], "<i8").reshape(2, RANGE)
    shared.unpersist()
    tables, dishes = total.swapaxes(0, 1).reshape(2, -1)
    corpus.update(tables[:size], dishes[:size], tables[size], dishes[size], np.random.default_rng(seed))


def language_model_scores(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", vocabulary: int = VOCABULARY) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row of `docs`.

    `held_out` is a boolean column expression; the other rows train the model.
    Scores are log10 probabilities of the whole text and its end; the base
    score is that of single words with one added to each count.  Null and
    empty texts are just an end.  Repeated rows count and are scored each.
    At most `vocabulary` words have a context restaurant of their own; every
    task holds some 30 bytes for each.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    words = Words(store(word_counts(rows.where("not held_out").select("text")), "word_counts"), vocabulary)
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    shared = sc.broadcast(words)

    documents, tokens = deal_tokens(rows, shared, buckets)
    by_bucket = store(bucket_cells(tokens), "word_buckets")
    common = store(frequent_cells(documents, words), "frequent_words")
    corpus = Corpus(words.counts)
    for seed in (0, *range(SEED, SEED + SETTLING)):
        sweep_all(by_bucket.select(common.columns).union(common), corpus, seed)
    model = sc.broadcast(corpus)

    def score_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for b in batches:
            for row in one_by_one(b):
                r = Restaurants(row, model.value, SEED + SETTLING)
                # A word beyond the vocabulary has its base score and count from its own entry, not from its pair.
                inside, count = r.word < words.size - 1, words.counts[r.word]
                scores = (
                    np.append(np.where(inside, words.base(count), 0), words.base(r.spelled)),
                    np.append(r.average(), words.within_class(r.spelled)),
                    np.append(inside, r.spelled > 0),
                )
                cell, (rows, at) = unpack(row["cells"], "<i4", rising=True), np.unique(unpack(row["rows"], "<i8"), return_inverse=True)
                sums = [np.bincount(at, x[cell], len(rows)).astype(kind) for x, kind in zip(scores, SUM_TYPES)]
                block, starts = np.unique(rows >> BLOCK_BITS, return_index=True)
                place = (rows & (1 << BLOCK_BITS) - 1).astype("<i4")
                parts = [[x[a:b].tobytes() for x in (place, *sums)] for a, b in zip(starts, [*starts[1:], len(rows)])]
                yield pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(p, pa.binary()) for p in zip(*parts))], ["block", "place", "base", "score", "known"])

    def add_up(group: pa.Table) -> pa.Table:
        """Each document's sums over all buckets, for one block of documents."""
        join = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in group[name]])
        place, at = np.unique(join("place", "<i4"), return_inverse=True)
        names = ["base", "score", "known"]
        sums = [np.bincount(at, join(c, kind), len(place)) for c, kind in zip(names, SUM_TYPES)]
        return pa.table([pa.array(place.astype(np.int64) + (group["block"][0].as_py() << BLOCK_BITS)), *map(pa.array, sums)], ["row", *names])

    def frequent_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value.ranks.astype(np.int64)
        for b in batches:
            for row in one_by_one(b):
                r = Restaurants(row, model.value, SEED + SETTLING)
                yield pa.RecordBatch.from_arrays([pa.array(ranks[r.context] * FREQUENT + ranks[r.word]), pa.array(r.average())], ["code", "score"])

    # A table of FREQUENT x FREQUENT entries at most; pairs never seen in training follow the corpus restaurant.
    seen = common.mapInArrow(frequent_scores, "code bigint, score double").toArrow()
    top = words.frequent
    table = np.zeros((len(top), FREQUENT), np.float32)
    table[:, : len(top)] = np.log10(corpus.passed(top[:, None], top) / (STRENGTH + corpus.customers[top])[:, None])
    table.ravel()[seen["code"].to_numpy()] = seen["score"].to_numpy()
    inside = top < words.size - 1
    lookup = sc.broadcast((table.ravel(), np.where(inside, words.base(words.counts[top]), 0), inside))

    def score_frequent(codes: pa.Array) -> pa.Array:
        scores, bases, trained = lookup.value
        out = []
        for c in codes:
            c = np.frombuffer(c.as_py(), "<u4")
            word = c % FREQUENT
            out.append((bases[word].sum(), scores[c].sum(dtype=np.float64), int(trained[word].sum())))
        names = ["base", "score", "known"]
        return pa.StructArray.from_arrays([pa.array(x, pa.float64()) for x in (zip(*out) if out else [[]] * 3)], names)

    partial = by_bucket.mapInArrow(score_buckets, "block bigint, place binary, base binary, score binary, known binary").groupBy("block").applyInArrow(add_up, "row bigint, base double, score double, known double")
    own = documents.withColumn("own", F.arrow_udf(score_frequent, "base double, score double, known double").asNondeterministic()("codes")).drop("codes")
    both = lambda c: F.col("own")[c] + F.coalesce(c, F.lit(0.0))
    return own.join(partial, "row", "left").select(
        "id", "held_out", "n_tokens", both("known").cast("bigint").alias("n_known"), F.lit(words.train).cast("bigint").alias("train_tokens"),
        both("base").alias("base_score"), both("score").alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model_scores(read_table(spark, base_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")
