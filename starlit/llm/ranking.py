"""Ranked lexical search by range maxima over posting lists.

Documents are taken in blocks.  Within a block every term has its posting list:
the documents that hold it, in order, with the impact of each.  A sparse table
answers which document of any stretch of a list has the largest impact.  A
query starts with the whole block as one interval.  The sum of its terms' range
maxima bounds every score within an interval.  The intervals with the largest
bounds are split at the document of largest impact, which is scored exactly,
until no bound reaches the scores already found.

Blocks are searched on their own, and only their best documents are merged.
The queries are a stated set: they are taken in groups of bounded size, each
with one pass over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlit.session import run_dir

#: Bytes that end a term: all of ASCII but letters and digits; capital letters become small ones.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Queries that share a pass over the documents; the size of what each task gets is bounded by it.
GROUP = 5000
#: Postings and documents that are searched at once.
BLOCK_POSTINGS, BLOCK_DOCS = 1_000_000, 8192
#: Intervals that are split at once.
WIDTH = 256


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(FOLD).split()


def find_postings(docs: DataFrame, known: dict[bytes, int], key: str, text: str) -> DataFrame:
    """``doc_id, n, term, tf`` of each document with a term: its number of terms, and how often it has the known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, lengths, found, counts = [], [], [], []
            for i, value in enumerate(batch["text"].to_pylist()):
                if words := terms(value):
                    ids = [t for t in map(known.get, words) if t is not None]
                    term, tf = np.unique(np.array(ids, np.int32), return_counts=True)
                    at.append(i), lengths.append(len(words)), found.append(term), counts.append(tf)
            lists = [pa.array(v, pa.list_(pa.int32())) for v in (found, counts)]
            columns = [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(lengths, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "term", "tf"])

    rows = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, term array<int>, tf array<int>")


class Block:
    """The posting lists of some documents, with a sparse table of range maxima."""

    def __init__(self, docs: list[np.ndarray], tfs: list[np.ndarray], lengths: np.ndarray, weights: np.ndarray):
        sizes = [len(d) for d in docs]
        doc = np.repeat(np.arange(len(docs)), sizes)
        term, tf = np.concatenate(docs).astype(np.int64), np.concatenate(tfs).astype(np.int64)
        order = np.lexsort((doc, term))
        term, doc, tf = term[order], doc[order], tf[order]
        self.size = len(docs)
        self.place = term * self.size + doc  # where a term's posting of a document stands
        self.doc = doc
        self.impact = np.append(weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * lengths[doc])), 0)
        self.best = [np.arange(len(doc))]
        while (step := 2 ** len(self.best)) <= min(len(doc), self.size):
            half = self.best[-1]
            left, right = half[: len(doc) - step + 1], half[step // 2 : len(doc) - step // 2 + 1]
            self.best.append(np.where(self.impact[left] >= self.impact[right], left, right))
        longest = max((len(b) for b in self.best), default=0)
        self.table = np.stack([np.pad(b, (0, longest - len(b))) for b in self.best])

    def maxima(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting with the largest impact in each stretch [first, end); the zero one behind the last if it is empty."""
        level = np.frexp(np.maximum(end - first, 1).astype(float))[1] - 1
        last = np.maximum(end - (1 << level), 0)
        one, other = self.table[level, np.minimum(first, len(self.doc) - 1)], self.table[level, last]
        best = np.where(self.impact[one] >= self.impact[other], one, other)
        return np.where(end > first, best, len(self.doc))

    def search(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best that score at least ``least``; of equal ones the first in the block."""
        base = (query * self.size)[:, None]
        first, end = np.searchsorted(self.place, base), np.searchsorted(self.place, base + self.size)
        top = self.maxima(first, end)
        bound, start = self.impact[top].sum(0), np.zeros(1, np.int64)
        found, scores, edge = np.zeros(0, np.int64), np.zeros(0, np.int64), self.size
        while True:
            # An equal score counts only before the last document of the best so far.
            live = np.flatnonzero((bound > least) | ((bound == least) & (start < edge)))
            if not len(live):
                break
            if len(live) > WIDTH:
                live = live[np.argpartition(-bound[live], WIDTH)]
            now, later = live[:WIDTH], live[WIDTH:]
            # The document of largest impact leaves its interval, which falls in two.
            peak = top[:, now]
            cut = self.doc[peak[self.impact[peak].argmax(0), np.arange(len(now))]]
            middle = np.searchsorted(self.place, base + cut)
            held = self.place[np.minimum(middle, len(self.place) - 1)] == base + cut
            value = (self.impact[np.minimum(middle, len(self.place) - 1)] * held).sum(0)
            found, scores = np.concatenate([found, cut]), np.concatenate([scores, value])
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            if len(found) == k and scores[-1] >= least:
                least, edge = int(scores[-1]), int(found[-1])
            halves = np.concatenate([first[:, now], middle + held], 1), np.concatenate([middle, end[:, now]], 1)
            peaks = self.maxima(*halves)
            first, end = (np.concatenate([old[:, later], new], 1) for old, new in zip((first, end), halves))
            top = np.concatenate([top[:, later], peaks], 1)
            bound = np.concatenate([bound[later], self.impact[peaks].sum(0)])
            start = np.concatenate([start[later], start[now], cut + 1])
        return found[scores >= least], scores[scores >= least]


def search_postings(postings: DataFrame, queries: dict, weights: np.ndarray, docs: int, length: int, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of each block for each query, the overall ones among them."""
    kinds = postings.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, held, size = dict.fromkeys(queries, 1), [], 0

        def results() -> Iterator[pa.RecordBatch]:
            part = pa.Table.from_batches(held)
            # In order of their ids, so that of equal scores the first documents win.
            part = part.take(pc.sort_indices(part["doc_id"], null_placement="at_start")).combine_chunks()
            m = 50 + 50 * part["n"].to_numpy() * docs // length
            lists = [part[c].to_pandas().tolist() for c in ("term", "tf")]
            if not any(map(len, lists[0])):
                return
            block = Block(*lists, m, weights)
            for item, query in queries.items():
                found, scores = block.search(query, k, least[item])
                if len(scores) == k:
                    least[item] = int(scores[-1])
                ids = part["doc_id"].take(pa.array(found)).combine_chunks()
                ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) and ids.num_chunks else ids
                if len(found):
                    columns = [pa.array(np.full(len(found), item, np.int32)), ids, pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                held.append(batch.slice(at, 256))
                size += len(held[-1]["term"].flatten())
                if size >= BLOCK_POSTINGS or 256 * len(held) >= BLOCK_DOCS:
                    yield from results()
                    held, size = [], 0
        if held:
            yield from results()

    return postings.mapInArrow(run, f"item_id int, doc_id {kinds}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score over 0 for each item's text.

    Equal scores go by ascending document id, null first.  Every row is ranked
    on its own, repeated ones too; an item that comes in several rows is
    answered for each.  Null and empty texts have no terms and are neither
    found nor answered; empty tables give an empty result.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(f"`{item}`").alias("item_id"), F.col(f"`{text}`").alias("text"))
    path = run_dir(spark, "queries")
    asked.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    groups = max(1, -(-stored.count() // GROUP))
    parts = []
    for group in range(groups):
        mine = stored.where(F.pmod(F.xxhash64("_row"), F.lit(groups)) == group).orderBy("_row").collect()
        known: dict[bytes, int] = {}
        queries = {
            i: np.array(sorted({known.setdefault(t, len(known)) for t in terms(r.text)}), np.int64) for i, r in enumerate(mine) if terms(r.text)
        }
        if not queries:
            continue
        place = run_dir(spark, "postings")
        find_postings(docs, known, key, text).write.parquet(place)
        postings = spark.read.parquet(place)
        total = postings.agg(F.count("n").alias("docs"), F.sum("n").alias("length")).first()
        if not total.docs:
            continue
        holding = np.zeros(len(known), np.int64)
        for r in postings.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            holding[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        best = search_postings(postings, queries, weights, total.docs, total.length, k)
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(mine)], f"_item int, item_id {stored.schema['item_id'].dataType.simpleString()}")
        parts.append(ranked.withColumnRenamed("item_id", "_item").join(names, "_item").select("item_id", "rank", "doc_id", "score"))
    if not parts:
        kinds = stored.schema["item_id"].dataType.simpleString(), docs.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
