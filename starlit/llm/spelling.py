"""Spelling variants: words one edit apart, found through pivotal grams.

All pairs of letters (grams) have one order, rare ones first.  A word's first
three grams in this order are its prefix, and two of them that don't overlap,
the rarest such, are its pivots.  One edit spoils at most one pivot.  So of two
words one edit apart, at least one has a whole pivot that is in the other's
prefix, and the edit lies to the left or to the right of it.  The part on the
other side is the same in both words, and so is one half of the part with the
edit.  Words therefore meet where a pivot and a prefix gram agree together with
these letters; what meets is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlit.session import run_dir

#: Gram frequencies are kept for this many groups of grams, so their table has a fixed size.
GROUPS = 1 << 16
#: A form is at least this many times as frequent as its variant.
RATIO = 10


def word_occurrences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word``: every run of Latin letters of every text, A-Z in lower case; null has none."""
    lowered = F.translate(F.col(f"`{text}`"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lowered, F.lit(r"[a-z\u00C0-\u00FF]+"), F.lit(0))
    return docs.select(F.col(f"`{key}`").alias("doc_id"), F.explode(runs).alias("word"))


def count_words(occurrences: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` of the words of at least ``shortest`` characters that occur at least ``least`` times."""
    long_enough = occurrences.where(F.char_length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= least)


def _group(gram: str) -> int:
    return crc32(gram.encode()) % GROUPS


def gram_frequencies(words: DataFrame) -> np.ndarray:
    """How many gram places of all words fall in each group of grams."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, int] = {}
        sums = np.zeros(GROUPS, np.int64)
        for batch in batches:
            for word in batch["word"]:
                for i in range(len(word) - 1):
                    gram = word[i : i + 2]
                    seen[gram] = seen.get(gram, 0) + 1
            if len(seen) > GROUPS:
                np.add.at(sums, [_group(g) for g in seen], list(seen.values()))
                seen = {}
        np.add.at(sums, [_group(g) for g in seen], list(seen.values()))
        used = np.flatnonzero(sums)
        yield pd.DataFrame({"gram": used.astype(np.int32), "n": sums[used]})

    out = np.zeros(GROUPS, np.int64)
    for r in words.select("word").mapInPandas(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        out[r.gram] = r.n
    return out


def pivots_and_prefix(word: str, rank) -> tuple[list[int], list[int]]:
    """Places of the two pivots and of the prefix grams; ``rank`` orders grams, rare ones first.

    The prefix also holds grams equal to its last one.
    """
    ranks = [rank(word[i : i + 2]) for i in range(len(word) - 1)]
    last = sorted(ranks)[min(2, len(ranks) - 1)]
    prefix = [i for i, r in enumerate(ranks) if r <= last]
    # The best gram that ends before place i, and with it the best pair so far.
    best, pair, waiting = None, None, []
    for i in prefix:
        while waiting and waiting[0] <= i - 2:
            ready = waiting.pop(0)
            if best is None or ranks[ready] < ranks[best]:
                best = ready
        if best is not None:
            cost = ranks[best][0] + ranks[i][0]
            if pair is None or cost < pair[0]:
                pair = cost, best, i
        waiting.append(i)
    return (list(pair[1:]) if pair else prefix[:1]), prefix


def meeting_keys(word: str, at: int, pivot: bool) -> set[str]:
    """What a word shares with its neighbours if the gram at ``at`` is whole in both.

    The part with the edit is halved by its length in the word whose pivot the
    gram is; the other word's may be one shorter or longer, so it tries all three.
    """
    keys = set()
    for side, same, rest in (("<", word[: at + 2], word[at + 2 :]), (">", word[at:], word[:at])):
        for length in (len(rest),) if pivot else range(max(0, len(rest) - 1), len(rest) + 2):
            half = length // 2
            if half <= len(rest):
                keys.add(f"{side}{len(same)} {rest[:half]}|{same}|")
            if length - half <= len(rest):
                keys.add(f"{side}{len(same)} |{same}|{rest[len(rest) - length + half :]}")
    return keys


def _keys(words: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``word, pivot, side``: the meeting keys of the pivots and of the prefix grams."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, str]] = {}

        def rank(gram: str) -> tuple[int, str]:
            if gram not in known:
                known[gram] = int(frequencies[_group(gram)]), gram
            return known[gram]

        for batch in batches:
            rows = []
            for word in batch["word"]:
                pivots, prefix = pivots_and_prefix(word, rank)
                for pivot, places in ((True, pivots), (False, prefix)):
                    rows += [(word, pivot, key) for i in places for key in meeting_keys(word, i, pivot)]
            yield pd.DataFrame(rows, columns=["word", "pivot", "side"])

    # Their hashes are enough to meet by, as every pair that meets is checked.
    found = words.select("word").mapInPandas(run, "word string, pivot boolean, side string")
    return found.select("word", "pivot", F.xxhash64("side").alias("side"))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether exactly one inserted, deleted or replaced character makes ``a`` into ``b``."""
    return F.levenshtein(a, b, 1) == 1


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: both directions of every pair of different words that are one edit apart.

    ``word`` holds distinct words of at least four characters; shorter ones
    have too few grams and are refused.
    """
    spark = words.sparkSession
    path = run_dir(spark, "pivots")
    length = F.char_length("word")
    checked = words.select(F.when(length >= 4, F.col("word")).otherwise(F.raise_error(F.lit("near_words needs words of 4 or more characters")).cast("string")).alias("word"))
    _keys(checked, gram_frequencies(words)).write.parquet(path)
    keys = spark.read.parquet(path)
    pivots, prefix = keys.where("pivot").select("side", F.col("word").alias("a")), keys.where("not pivot").select("side", F.col("word").alias("b"))
    a, b = F.col("a"), F.col("b")
    close = (a != b) & (F.abs(F.char_length(a) - F.char_length(b)) <= 1) & one_edit_apart(a, b)
    met = pivots.join(prefix, "side").where(close).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    return met.select(F.explode(F.array(F.struct(a.alias("word"), b.alias("near")), F.struct(b.alias("word"), a.alias("near")))).alias("p")).select("p.*")


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct ``word`` with its number of occurrences ``n``.

    ``form`` is the most frequent word one edit away (ties: first in code-point
    order) if it is at least ``ratio`` times as frequent, else null; ``root`` is
    where following the forms ends, the word itself if it has none.  An empty
    table gives an empty result; other columns are ignored.
    """
    spark = words.sparkSession
    path = run_dir(spark, "variants")
    known = words.select("word", "n")
    near = near_words(known).join(known.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    best = near.groupBy("word").agg(F.count("near").alias("n_near"), first)
    form_n = -F.col("best.order")
    found = known.join(best, "word", "left").withColumn("far", F.coalesce(form_n >= ratio * F.col("n"), F.lit(False)))
    found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("far"), F.col("best.near")).alias("form"), F.when(F.col("far"), form_n).alias("form_n")
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    # Each step is to a word ``ratio`` times as frequent, so no path has over 63 steps; every turn doubles what is followed.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(6):
        roots.write.parquet(f"{path}/roots{turn}")
        roots = spark.read.parquet(f"{path}/roots{turn}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    out = forms.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
