"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts: how often each symbol followed the
last two, the last one, and none.  The probability of a symbol is taken from
the longest context that has seen it; each shorter context costs an escape.  A
text's language is the one whose tree codes it in the fewest bits.

Counts are frozen before scoring, so the code length of a symbol depends on the
two before it only.  All of them are worked out once, into one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _symbols() -> np.ndarray:
    """The symbol of each byte: white space 0, digits 1, other ASCII marks 2, letters in either case, other bytes."""
    of = np.full(256, 2, np.int64)
    of[[9, 10, 11, 12, 13, 32]] = 0
    of[48:58] = 1
    of[65:91] = of[97:123] = np.arange(3, 29)
    of[128:] = np.arange(29, 157)
    return of


SYMBOL, N = _symbols(), 157
#: Bytes that are scored or counted at once.
BLOCK = 1 << 20


def _blocks(text: bytes) -> Iterator[np.ndarray]:
    """The numbers of all runs of three symbols, white space standing before the text."""
    for at in range(0, len(text), BLOCK):
        s = SYMBOL[np.frombuffer((b"  " if at == 0 else text[at - 2 : at]) + text[at : at + BLOCK], np.uint8)]
        yield (s[:-2] * N + s[1:-1]) * N + s[2:]


def count_contexts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, run, n``: how often each language has each run of three symbols, over all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["lang"], batch["text"], strict=True):
                for runs in _blocks(value):
                    if name not in sums:
                        sums[name] = np.zeros(N**3, np.int32)
                    np.add.at(sums[name], runs, 1)
            if len(sums) > 8:
                yield from _told(sums)
                sums = {}
        yield from _told(sums)

    known = docs.where(F.col(f"`{lang}`").isNotNull() & F.col(f"`{text}`").isNotNull())
    rows = known.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").cast("binary").alias("text"))
    return rows.mapInPandas(counted, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _told(sums: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
    for name, counts in sums.items():
        runs = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": name, "run": runs, "n": counts[runs].astype(np.int64)})


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each two, from their counts (axes: second last, last, next).

    A context with ``n`` symbols of ``d`` kinds gives a kind seen ``c`` times
    the probability c / (n + d) and escapes with d / (n + d).
    """
    p = np.full(N, 1 / N)
    for level in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        kinds, total = np.count_nonzero(level, axis=-1, keepdims=True), level.sum(axis=-1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        p = np.where(level > 0, level / np.maximum(total + kinds, 1), escape * p)
    return -np.log2(p).astype(np.float32)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of the labelled texts, and each one's code length for every run of three symbols.

    What reaches the driver is one number per language and run, at most 157
    cubed, however many texts there are.
    """
    found = count_contexts(docs, text, lang).toPandas()
    names = sorted(found["lang"].unique())
    table = np.zeros((N**3, len(names)), np.float32)
    for k, name in enumerate(names):
        own, counts = found[found["lang"] == name], np.zeros(N**3)
        counts[own["run"].to_numpy(np.int64)] = own["n"]
        table[:, k] = code_lengths(counts.reshape(N, N, N)).reshape(-1)
    return names, table


def predict_language(docs: DataFrame, names: list[str], table: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for each document.

    ``score`` is the chance of the language if all were equally likely before.
    A text that is null or without a letter is ``und`` with score 0, and so is
    every text if no language was learned.  Ties go to the first name in
    alphabetical order.  Repeated rows are predicted each; an empty input gives
    an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for texts in batches:
            rows = []
            for value in texts:
                if value is None or not names:
                    rows.append(("und", 0.0))
                    continue
                length = sum(bits[runs].sum(axis=0, dtype=np.float64) for runs in _blocks(value))
                best = int(np.argmin(length))
                rows.append((names[best], float(1 / np.exp2(np.maximum(length[best] - length, -1000)).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    value = F.col(f"`{text}`")
    lettered = F.when(value.rlike(r"\p{L}"), value.cast("binary"))
    return docs.select(F.col(f"`{key}`").alias("doc_id"), predicted(lettered).alias("p")).select("doc_id", "p.*")
