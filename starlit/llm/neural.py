"""A log-bilinear language model of the whole corpus, with exact probabilities for every word.

Words are told apart by symbols: the most frequent words have one each, all
others share one per ending (their last two bytes), and a text ends with a
symbol of its own.  The two symbols before a word, each through its own matrix,
give a vector; its product with a symbol's vector, plus a bias, is that symbol's
score.  A word that shares its symbol has the symbol's probability times its
smoothed share of the symbol's words.

The model is trained on all given texts by noise-contrastive estimation: every
task starts from the same parameters, goes through its texts in numpy, and the
results are averaged by Spark.  Scores are then normalised exactly: the sum
over all symbols is worked out once for each pair of preceding symbols, in
batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlit.llm.rows import words
from starlit.session import run_dir

#: Symbols: the end of a text, the most frequent words, and groups of endings.
WORDS, ENDINGS = 767, 256
SYMBOLS = 1 + WORDS + ENDINGS
SIZE = 32
#: Positions of one training step, noise symbols drawn for it, and the step's size.
STEP, NOISE, RATE = 1024, 64, 0.1
#: Rounds of training and averaging over all texts.
PASSES = 2
END = ""
#: A word with at least this share of all tokens is looked up where texts are read; there can't be more than 1 / SHARE.
SHARE = 2.0**-16
SMOOTH = 0.1
#: Tokens of a text that are worked on at once.
SPAN = 1 << 16


def _ending(tail: np.ndarray) -> np.ndarray:
    """The symbol of an ending, from its last two bytes as one number."""
    return 1 + WORDS + (tail.astype(np.int64) * 40503 >> 4) % ENDINGS


def _tails(found: list[bytes]) -> np.ndarray:
    flat = np.frombuffer(b" " + b" ".join(found), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in found], dtype=np.int64) - 1
    return flat[ends - 1].astype(np.int64) * 256 + flat[ends]


@dataclass
class Vocabulary:
    """Corpus counts of bounded size: frequent words with their numbers, and what each symbol holds."""

    frequent: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray

    def symbols(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Of each token, the end last, its symbol and its number among the frequent words (-1: not one)."""
        found = (text or "").encode().lower().split()
        number = np.fromiter((self.frequent.get(w, -1) for w in found), np.int64, len(found))
        own = (number >= 0) & (number < WORDS)
        return np.append(np.where(own, 1 + number, _ending(_tails(found))), 0), number


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all texts, A-Z in lower case; the end of each text counts as the empty word."""
    return docs.select(F.explode(_tokens(text)).alias("word")).groupBy("word").agg(F.count("word").alias("n"))


def _tokens(text: str):
    lowered = F.translate(F.col(f"`{text}`"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(words(lowered), F.array(F.lit(END)))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """The numbers that scoring needs beside the counts of rare words."""
    whole = counts.agg(F.sum("n").alias("tokens"), F.count("n").alias("distinct")).first()
    tokens, distinct = whole.tokens or 0, whole.distinct
    ends = counts.where(F.col("word") == END).first()
    heavy = counts.where((F.col("word") != END) & (F.col("n") >= max(1, tokens * SHARE))).collect()
    heavy = sorted(((-r.n, r.word.encode()) for r in heavy))
    frequent = {w: i for i, (_, w) in enumerate(heavy)}
    own = set(list(frequent)[:WORDS])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, SYMBOLS), np.int64)
        for batch in batches:
            found = [w.encode() for w in batch["word"]]
            shared = np.fromiter((w not in own for w in found), bool, len(found)) & (batch["word"] != END).to_numpy(bool)
            symbol = _ending(_tails(found))[shared]
            np.add.at(sums[0], symbol, batch["n"].to_numpy()[shared])
            np.add.at(sums[1], symbol, 1)
        yield pd.DataFrame({"symbol": np.arange(SYMBOLS), "tokens": sums[0], "words": sums[1]})

    sums = np.zeros((2, SYMBOLS), np.int64)
    for r in counts.mapInPandas(run, "symbol int, tokens long, words long").groupBy("symbol").agg(F.sum("tokens").alias("t"), F.sum("words").alias("w")).collect():
        sums[:, r.symbol] = r.t, r.w
    sums[0, 0] = ends.n if ends else 0
    sums[0, 1 : 1 + min(WORDS, len(heavy))] = [-n for n, _ in heavy[:WORDS]]
    return Vocabulary(frequent, np.array([-n for n, _ in heavy], np.int64), tokens, distinct, *sums)


@dataclass
class Bilinear:
    """Vectors of preceding and of following symbols, a matrix for each place before a word, and biases."""

    before: np.ndarray
    after: np.ndarray
    near: np.ndarray
    far: np.ndarray
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.before, self.after, self.near, self.far, self.bias]


def _start(share: np.ndarray) -> Bilinear:
    """Small random vectors, and biases that give each symbol its share of the tokens."""
    rng = np.random.default_rng(7)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    eye = np.eye(SIZE, dtype=np.float32)
    return Bilinear(draw(SYMBOLS, SIZE), draw(SYMBOLS, SIZE), eye, eye / 2, np.log(share).astype(np.float32))


class _Trainer:
    """Steps of noise-contrastive estimation with step sizes that shrink by what each parameter has moved."""

    def __init__(self, model: Bilinear, share: np.ndarray, seed: int):
        self.m = Bilinear(*[a.copy() for a in model.parts()])
        self.moved = [np.full(a.shape[:1] if a.ndim == 2 and len(a) == SYMBOLS else a.shape, 1e-2, np.float32) for a in model.parts()]
        self.sums, self.odds = np.cumsum(share), np.log(NOISE * share).astype(np.float32)
        self.rng = np.random.default_rng(seed)

    def _rows(self, part: int, at: np.ndarray, gradient: np.ndarray) -> None:
        """Add the gradients of equal rows up, then move each row once."""
        width = gradient.shape[1]
        cells = (at[:, None] * width + np.arange(width)).ravel()
        total = np.bincount(cells, gradient.ravel(), SYMBOLS * width).astype(np.float32).reshape(SYMBOLS, width)
        if part == 1:  # a bias moves with the vector of its symbol
            total, bias = total[:, :-1], total[:, -1]
            self.moved[4] += bias * bias
            self.m.bias += RATE * bias / np.sqrt(self.moved[4])
        self.moved[part] += np.einsum("ij,ij->i", total, total) / SIZE
        a = self.m.parts()[part]
        a += total * (RATE / np.sqrt(self.moved[part]))[:, None]

    def _whole(self, part: int, gradient: np.ndarray) -> None:
        self.moved[part] += gradient * gradient
        a = self.m.parts()[part]
        a += RATE / 10 * gradient / np.sqrt(self.moved[part])

    def step(self, far: np.ndarray, near: np.ndarray, target: np.ndarray) -> None:
        m = self.m
        noise = np.minimum(np.searchsorted(self.sums, self.rng.random(NOISE) * self.sums[-1]), SYMBOLS - 1)
        one, two = m.before[near], m.before[far]
        context = one @ m.near + two @ m.far
        true, false = m.after[target], m.after[noise]
        up = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", context, true) + m.bias[target] - self.odds[target], -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(context @ false.T + m.bias[noise] - self.odds[noise], -30, 30)))
        pull = up[:, None] * true + down @ false
        after = np.empty((len(up) + NOISE, SIZE + 1), np.float32)
        after[: len(up), :-1], after[: len(up), -1] = up[:, None] * context, up
        after[len(up) :, :-1], after[len(up) :, -1] = down.T @ context, down.sum(0)
        before = np.concatenate([pull @ m.near.T, pull @ m.far.T])
        sides = one.T @ pull, two.T @ pull
        self._rows(1, np.concatenate([target, noise]), after)
        self._rows(0, np.concatenate([near, far]), before)
        self._whole(2, sides[0])
        self._whole(3, sides[1])


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> Bilinear:
    """The model after ``PASSES`` rounds over all texts."""
    share = (vocabulary.symbol_tokens + 1.0) / (vocabulary.symbol_tokens + 1.0).sum()
    model = _start(share)
    rows = docs.select(F.col(f"`{text}`").alias("text"))
    shapes = [a.shape for a in model.parts()]
    length = sum(a.size for a in model.parts())
    for turn in range(PASSES):
        begun = model

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            trainer, seen, waiting, held = None, 0, [], 0
            for batch in batches:
                for value in batch["text"]:
                    trainer = trainer or _Trainer(begun, share, len(value or "") + turn)
                    symbols = np.concatenate([[0, 0], vocabulary.symbols(value)[0]])
                    waiting.append(np.stack([symbols[:-2], symbols[1:-1], symbols[2:]]))
                    held += waiting[-1].shape[1]
                    if held >= 64 * STEP:
                        seen += _steps(trainer, waiting)
                        waiting, held = [], 0
            if waiting:
                seen += _steps(trainer, waiting)
            if seen:
                flat = np.concatenate([a.ravel() for a in trainer.m.parts()]).astype(np.float64) * seen
                parts = np.array_split(flat, 32)
                yield pd.DataFrame({"part": range(32), "total": parts, "seen": seen})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {}
            for batch in batches:
                for part, total, seen in zip(batch["part"], batch["total"], batch["seen"], strict=True):
                    old = sums.get(part, (0.0, 0))
                    sums[part] = old[0] + total, old[1] + seen
            yield pd.DataFrame([(p, t, n) for p, (t, n) in sums.items()], columns=["part", "total", "seen"])

        kinds = "part int, total array<double>, seen long"
        found = {r.part: np.array(r.total) / r.seen for r in rows.mapInPandas(run, kinds).repartition(32, "part").mapInPandas(add, kinds).collect()}
        if found:
            flat = np.concatenate([found[p] for p in range(32)]).astype(np.float32)
            assert len(flat) == length
            model = Bilinear(*[a.reshape(s) for a, s in zip(np.split(flat, np.cumsum([np.prod(s) for s in shapes])[:-1]), shapes)])
    return model


def _steps(trainer: _Trainer, waiting: list[np.ndarray]) -> int:
    """Train on all positions held, in a mixed order; how many they are."""
    runs = np.concatenate(waiting, 1)
    runs = runs[:, trainer.rng.permutation(runs.shape[1])]
    for at in range(0, runs.shape[1], STEP):
        trainer.step(*runs[:, at : at + STEP])
    return runs.shape[1]


def pair_scores(model: Bilinear) -> tuple[np.ndarray, np.ndarray]:
    """What the symbol right before and the one before it each add to every symbol's score; the bias is in the first."""
    return model.before @ model.near @ model.after.T + model.bias, model.before @ model.far @ model.after.T


def normalisers(model: Bilinear) -> np.ndarray:
    """The log of the summed scores of all symbols after each pair (far, near) of symbols."""
    near, far = pair_scores(model)
    out = np.empty((SYMBOLS, SYMBOLS), np.float32)
    for f in range(SYMBOLS):
        score = near + far[f]
        top = score.max(1)
        out[f] = top + np.log(np.exp(score - top[:, None]).sum(1))
    return out


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Bilinear, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of its words' smoothed frequencies alone.  Null and empty texts are one
    end; repeated rows are scored each.
    """
    spark = docs.sparkSession
    # A word unseen in training counts as one more word of its symbol.
    shares = np.log10(vocabulary.symbol_tokens + SMOOTH * (vocabulary.symbol_words + 1))
    shares[: 1 + WORDS] = 0
    logs, own = np.log10(vocabulary.counts + SMOOTH), np.arange(len(vocabulary.counts)) < WORDS
    end_log = float(np.log10(vocabulary.symbol_tokens[0] + SMOOTH))
    whole = float(np.log10(vocabulary.tokens + SMOOTH * (vocabulary.distinct + 1)))
    ready = spark.sparkContext.broadcast((vocabulary, *pair_scores(model), normalisers(model)))
    ends_known = int(vocabulary.symbol_tokens[0] > 0)

    @F.pandas_udf("n_tokens long, n_known long, base double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, near, far, sums = ready.value
        for texts in batches:
            rows = []
            for value in texts:
                symbols, number = vocabulary.symbols(value)
                before = np.concatenate([[0, 0], symbols])
                total = 0.0
                for at in range(0, len(symbols), SPAN):
                    f, n, s = before[at : at + SPAN], before[at + 1 : at + 1 + SPAN], symbols[at : at + SPAN]
                    f, n = f[: len(s)], n[: len(s)]
                    total += float((near[n, s] + far[f, s] - sums[f, n]).sum(dtype=np.float64))
                frequent = number[number >= 0]
                base = logs[frequent].sum() + end_log - len(symbols) * whole
                score = total / np.log(10) - shares[symbols].sum() + logs[frequent[~own[frequent]]].sum()
                rows.append((len(symbols), len(frequent) + ends_known, base, score))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score"])

    # Rows with equal id and text are scored once and handed out as often as they came.
    value = F.col(f"`{text}`")
    keyed = docs.select(F.col(f"`{key}`").alias("doc_id"), F.xxhash64(value).alias("_text"), value.alias("text"))
    read = keyed.select("doc_id", "_text", scored("text").alias("s")).groupBy("doc_id", "_text").agg(F.first("s").alias("s"), F.count("s").alias("copies"))
    limit = max(1, vocabulary.tokens * SHARE)
    heavy = counts.where(F.col("n") >= limit).select("word")
    tokens = keyed.select("doc_id", "_text", F.explode(_tokens("text")).alias("word"))
    rare = tokens.join(F.broadcast(heavy), "word", "left_anti").where(F.col("word") != END)
    known = F.coalesce(F.col("n"), F.lit(0))
    looked_up = rare.join(counts.where(F.col("n") < limit), "word", "left").groupBy("doc_id", "_text").agg(
        F.sum(F.log10(known + SMOOTH)).alias("log"), F.sum((known > 0).cast("long")).alias("known")
    )
    rest = looked_up.select(F.col("doc_id").alias("_doc"), F.col("_text").alias("_other"), "log", "known")
    joined = read.join(rest, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_other")), "left")
    log = F.coalesce(F.col("log") / F.col("copies"), F.lit(0.0))
    return joined.select(
        "doc_id",
        F.col("s.n_tokens").alias("n_tokens"),
        (F.col("s.n_known") + F.coalesce((F.col("known") / F.col("copies")).cast("long"), F.lit(0))).alias("n_known"),
        (F.col("s.base") + log).alias("base_score"),
        (F.col("s.score") + log).alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def learn_and_score(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from ``training`` and score ``docs``; adds ``train_tokens``, the number of tokens learned from."""
    spark = docs.sparkSession
    path = run_dir(spark, "word_counts")
    count_words(training, text).write.parquet(path)
    counts = spark.read.parquet(path)
    vocabulary = learn_vocabulary(counts)
    model = train(training, vocabulary, text)
    return score_texts(docs, counts, vocabulary, model, key, text).withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long"))
