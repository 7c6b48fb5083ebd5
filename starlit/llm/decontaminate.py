"""Benchmark items inside documents, by SimHash of item-sized windows.

Every window that can match an item shares a run of five words with it.  Such
runs say where the item would begin in the document, and a window of the item's
length is taken there.  Windows and items get 64-bit SimHash fingerprints.
Cut into more blocks than bits may differ, two fingerprints within that radius
agree in a block at least, so equal blocks find them all.  What is found is then
verified by the exact similarity of the weighted runs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlit.llm.rows import numbered, packed, words

SHINGLE = 5
#: At a similarity of 0.8, 10 of 64 bits differ on average, and over 20 in 1 of 5,000 cases.
RADIUS = 20
#: Runs of benchmark words that are sent to every task at once; larger benchmarks are searched in blocks.
BLOCK_ROWS = 500_000


def shingle_hashes(said: Column) -> Column:
    """The hash of each run of five words, repeats included; none for fewer words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(said) - SHINGLE), lambda i: F.xxhash64(*[F.get(said, i + k) for k in range(SHINGLE)]))
    return F.when(F.size(said) >= SHINGLE, runs).otherwise(F.array().cast("array<long>"))


def simhash(hashes: Column) -> Column:
    """Bit by bit, what more than half of the hashes have."""
    bit = lambda b: F.when(2 * F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1)) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    whole = F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))
    return F.coalesce(whole, F.lit(0).cast("long"))  # never null, so that no join checks it early


def blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """The fingerprint cut into one block more than ``radius``, each numbered."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(n).alias("n"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits")) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists in which repeats count."""
    times = lambda values, x: F.size(F.filter(values, lambda v: v == x))
    shared = F.aggregate(F.transform(F.array_distinct(a), lambda x: F.least(times(a, x), times(b, x))), F.lit(0), lambda s, n: s + n)
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """``doc_id, item_id, similarity, first_word``: each benchmark item that a document holds, where it fits best.

    ``benchmark`` has ``item_id`` and ``text``.  Letters match in either case.
    Items under five words and null texts match nothing.  Repeated items are
    found each; rows that repeat both key and text come out once.  Either table
    being empty gives an empty result.
    """
    said = lambda value: words(F.lower(value))
    items = benchmark.select("item_id", said(F.col("text")).alias("item")).select("item_id", F.size("item").alias("length"), shingle_hashes(F.col("item")).alias("item_runs")).where(F.col("length") >= SHINGLE)
    runs = items.select("length", F.posexplode_outer("item_runs").alias("at", "run")).distinct()
    rounds = max(1, math.ceil(runs.count() / BLOCK_ROWS))

    document = docs.select(F.col(f"`{key}`").alias("doc_id"), said(F.col(f"`{text}`")).alias("words"))
    # The outer form, as Spark would else work out all runs once more to see whether there are any.
    run = document.select("doc_id", "words", F.posexplode_outer(shingle_hashes(F.col("words"))).alias("place", "doc_run"))
    hits = reduce(
        DataFrame.union,
        [run.join(F.broadcast(runs.where(F.pmod("run", F.lit(rounds)) == k) if rounds > 1 else runs), F.col("doc_run") == F.col("run")) for k in range(rounds)],
    )
    first = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.size("words") - F.col("length")))
    windows = (
        hits.select("doc_id", "length", first.alias("first_word"), "words")
        .select("doc_id", "length", "first_word", F.slice("words", F.col("first_word") + 1, F.col("length")).alias("window"))
        .distinct()
        .select("doc_id", "length", "first_word", shingle_hashes(F.col("window")).alias("runs"))
    )
    block = lambda rows, hashes: rows.withColumn("fingerprint", simhash(F.col(hashes)))
    cut = block(windows, "runs").select("*", F.explode_outer(blocks(F.col("fingerprint"), radius)).alias("block"))
    cut_items = block(items, "item_runs").select(
        "item_id", F.col("length").alias("item_length"), "item_runs", F.col("fingerprint").alias("item_print"), F.explode_outer(blocks(F.col("fingerprint"), radius)).alias("item_block")
    )
    near = cut.join(
        cut_items,
        (F.col("length") == F.col("item_length")) & (F.col("block") == F.col("item_block")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= radius),
    )
    pairs = near.groupBy("doc_id", "item_id", "first_word", "fingerprint").agg(F.first("runs").alias("runs"), F.first("item_runs").alias("item_runs"))
    verified = pairs.select("doc_id", "item_id", "first_word", weighted_similarity(F.col("item_runs"), F.col("runs")).alias("similarity")).where(F.col("similarity") >= similarity)
    best = verified.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("at"))).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", (-F.col("best.at")).alias("first_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows that hold no benchmark item, whatever their keys are."""
    rows = numbered(packed(docs))
    texts = rows.select("nth", F.col("row").getField(text).alias("text"))
    found = benchmark_matches(texts, benchmark, "nth", **options).select(F.col("doc_id").alias("found")).distinct()
    return rows.join(found, F.col("nth") == F.col("found"), "left_anti").select("row.*")
