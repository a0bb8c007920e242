"""Ranked lexical search: the best documents of a corpus for each of a set of items.

The score of a document is a sum over the item's terms of a weight, larger for
rarer terms, times a saturating term frequency.  Two scans do the work: the
first counts documents per term, the second ranks.

Each task ranks a block of its documents at a time.  A bitmap per term says
which documents have it; the bitmaps of an item's terms, turned by a quarter,
are each document's mask of matched terms.  Documents of one mask share the
highest score they could reach, so whole masks are taken up from the highest on,
until no other can reach the item's best documents so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import read_table, store

TOP = 10
#: Items are searched in groups with about this many terms; their terms are sent to every task.
TERMS_AT_ONCE = 50_000
DOCS_AT_ONCE = 1 << 14
#: An item's terms times the documents of a block stay below this; it bounds a task's memory for items of very many terms.
CELLS_AT_ONCE = 1 << 27
#: Documents whose scores are worked out before looking again at what the next mask could reach.
SCORED_AT_ONCE = 256
#: A-Z become a-z; ASCII characters other than letters and digits separate terms, all others belong to them.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
DOCUMENTS, LENGTH = -1, -2


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, item, terms) with the distinct terms of every item that has any."""
    rows = items.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("item"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            terms = pa.array([sorted(set(terms_of(t.as_py()))) for t in b.column(2)], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), terms], ["row", "item", "terms"])

    return rows.mapInArrow(run, f"row bigint, item {rows.schema['item'].dataType.simpleString()}, terms array<binary>").where(F.size("terms") > 0)


def count_terms(docs: DataFrame, numbers) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and for each known term the documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = numbers.value, Counter()
        for b in batches:
            for text in b.column(1):
                terms = terms_of(text.as_py())
                if terms:
                    counts[DOCUMENTS] += 1
                    counts[LENGTH] += len(terms)
                    counts.update(known[t] for t in known.keys() & set(terms))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    sums = dict(docs.mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).toPandas().itertuples(index=False))
    return sums.pop(DOCUMENTS, 0), sums.pop(LENGTH, 0), np.array([sums.get(i, 0) for i in range(len(numbers.value))])


class Block:
    """Documents as they come, by the searched terms they have."""

    def __init__(self):
        self.ids, self.terms, self.docs, self.gains = [], [], [], []

    def add(self, doc, terms: list[int], gains: list[int]) -> None:
        self.docs += [len(self.ids)] * len(terms)
        self.terms += terms
        self.gains += gains
        self.ids.append(doc)

    def close(self) -> None:
        """Sort the entries by term, and lay out one bitmap of documents for each term met."""
        terms, docs = np.array(self.terms, np.int64), np.array(self.docs, np.int64)
        order = np.argsort(terms, kind="stable")
        self.docs, self.gains = docs[order], np.array(self.gains, np.int64)[order]
        self.met, self.first = np.unique(terms[order], return_index=True)
        self.last = np.append(self.first[1:], len(terms))
        self.best = np.maximum.reduceat(self.gains, self.first) if len(terms) else self.gains
        width = -(-len(self.ids) // 8)
        bits = np.zeros(len(self.met) * width, np.uint8)
        np.bitwise_or.at(bits, np.repeat(np.arange(len(self.met)), self.last - self.first) * width + self.docs // 8, (128 >> self.docs % 8).astype(np.uint8))
        self.bitmaps = bits.reshape(len(self.met), width)

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; `terms` are places among the terms met."""
        total = np.zeros(len(docs), np.int64)
        for t, weight in zip(terms, weights):
            have = self.docs[self.first[t] : self.last[t]]
            at = np.minimum(np.searchsorted(have, docs), len(have) - 1)
            total += np.where(have[at] == docs, weight * self.gains[self.first[t] + at], 0)
        return total

    def search(self, terms: np.ndarray, weights: np.ndarray, found: list[tuple], top: int) -> list[tuple]:
        """The best `top` of `found` and this block's documents, as (-score, has no id, id), in order."""
        place = np.searchsorted(self.met, terms)
        here = (place < len(self.met)) & (weights > 0)
        here[here] = self.met[place[here]] == terms[here]
        place, weights = place[here], weights[here]
        if not len(place):
            return found
        masks = np.packbits(np.unpackbits(self.bitmaps[place], axis=1, count=len(self.ids)), axis=0).T
        group = np.zeros(len(masks), np.int64)
        for i in range(0, masks.shape[1], 4):  # four bytes of the masks at a time, as one number behind the group so far
            part = sum(masks[:, i + k].astype(np.int64) << 8 * k for k in range(min(4, masks.shape[1] - i)))
            _, one_of, group = np.unique((group << 32) | part, return_index=True, return_inverse=True)
        # Of each distinct mask, the score of a document that has the largest gain for every term.
        bound = np.unpackbits(masks[one_of], axis=1, count=len(place)) @ (weights * self.best[place])
        by_mask = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group))
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        at = 0
        while at < len(order) and (len(found) < top or bound[order[at]] >= -found[-1][0]):
            some, size = [], 0
            while at < len(order) and size < SCORED_AT_ONCE:
                g = order[at]
                some.append(by_mask[ends[g - 1] if g else 0 : ends[g]])
                size, at = size + len(some[-1]), at + 1
            docs = np.sort(np.concatenate(some))
            score = self.scores(docs, place, weights)
            least = -found[-1][0] if len(found) == top else 1
            if len(docs) > top:  # all that tie with the last place stay in, for their ids to decide
                least = max(least, np.partition(score, -top)[-top])
            new = [(-s, self.ids[d] is None, self.ids[d]) for d, s in zip(docs[score >= least].tolist(), score[score >= least].tolist())]
            found = sorted(found + new, key=lambda x: (x[0], x[1], 0 if x[1] else x[2]))[:top]
        return found


def rank_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], top: int) -> DataFrame | None:
    """(row, id, score): every task's best documents for some items; None if no document has a term."""
    context = docs.sparkSession.sparkContext
    numbers: dict[bytes, int] = {}
    wanted = [(row, np.array([numbers.setdefault(t, len(numbers)) for t in terms])) for row, terms in items]
    shared = context.broadcast(numbers)
    n_docs, length, have = count_terms(docs, shared)
    if not n_docs:
        return None
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * have + 1))).astype(np.int64)
    searched = context.broadcast([(row, terms, weights[terms]) for row, terms in wanted])
    docs_at_once = max(64, min(DOCS_AT_ONCE, CELLS_AT_ONCE // max(len(terms) for _, terms in wanted)))
    id_type = docs.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, best, block, kind = shared.value, {}, Block(), pa.null()

        def finish() -> None:
            block.close()
            for row, terms, weight in searched.value:
                best[row] = block.search(terms, weight, best.get(row, []), top)

        for b in batches:
            kind = b.schema.field(0).type
            for doc, text in zip(b.column(0).to_pylist(), b.column(1)):
                terms = terms_of(text.as_py())
                counts = Counter(filter(known.__contains__, terms))
                if counts:
                    m = 10 + 90 * len(terms) * n_docs // length
                    block.add(doc, [known[t] for t in counts], [1_000_000_000 * tf // (1000 * tf + 8 * m) for tf in counts.values()])
                    if len(block.ids) == docs_at_once:
                        finish()
                        block = Block()
        finish()
        rows = [(row, doc, -score) for row, found in best.items() for score, _, doc in found]
        columns = zip(*rows) if rows else ([], [], [])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), kind, pa.int64()))], ["row", "id", "score"])

    return docs.mapInArrow(run, f"row bigint, id {id_type.simpleString()}, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", top: int = TOP) -> DataFrame:
    """(item, rank, id, score): for each item its `top` documents with a score above 0.

    Equal scores are ranked by id, documents without an id last.  Null texts
    have no terms.  Items without terms, or whose terms no document has, get no
    rows; repeated items are ranked each, and so are repeated documents.
    """
    known = store(item_terms(items, item_col, item_text_col), "item_terms")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    groups = 1 + (known.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE
    ranked = None
    for g in range(groups):
        some = known.where(F.pmod(F.xxhash64("row"), F.lit(groups)) == g).select("row", "terms").collect()  # about TERMS_AT_ONCE terms
        found = rank_block(texts, [(r.row, r.terms) for r in some], top) if some else None
        if found is not None:
            ranked = found if ranked is None else ranked.union(found)
    if ranked is None:
        ranked = texts.limit(0).select(F.lit(0).cast("bigint").alias("row"), "id", F.lit(0).cast("bigint").alias("score"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(known.select("row", "item"), "row").select("item", "rank", "id", "score")


def benchmark_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    found = search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
