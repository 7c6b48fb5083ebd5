"""Quality rules: repetition, and distance from what the language looks like.

A reference is learned for each language from all its texts: the shares of
seven classes of characters, and those of its most common words.  A document
whose shares are far from its language's, by Jensen-Shannon distance, is
rejected.  Short documents and rare languages are not judged that way, as
their shares say little.

The common words are only part of a text, so one without any of them is at a
distance that depends on the language.  Half of it is allowed, and more in a short
text, whose shares vary by chance.  That variation is smaller for the share of
all common words together, which tells short texts that lack them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlit.llm.rows import packed, unpacked, words
from starlit.session import run_dir

WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Documents with fewer words are not compared with a reference.
COMPARED_WORDS = 50
#: A language needs this many words for a reference, however many other languages have.
LANGUAGE_WORDS = 5_000
COMMON_WORDS = 30
LETTERS = string.ascii_letters[:COMMON_WORDS]
MOST_CLASS_DISTANCE = 0.3
#: What chance adds to the squared distance of a text, times its words: over all common words, and over them as one.
WORD_NOISE = 8
COMMON_NOISE = 3

SYMBOLS = r"[#*$%&|<>]"
SPACES = r"[\x20\x09-\x0D]"
#: Upper-case letters, digits, symbols, other ASCII marks, characters beyond ASCII; white space comes before them, and the rest are lower-case letters.
CLASSES = ("[A-Z]", "[0-9]", SYMBOLS, r"""[!"'()+,\-./:;=?@\[\\\]^_`{}~]""", r"[^\x00-\x7F]")


def _count_classes(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``counts``: its length, its white space, and its characters of each class."""
    # Most of a text is lower-case letters, then spaces: the other classes are counted in what is left without them.
    without = lambda c, chars: F.regexp_replace(c, f"{chars}+", "")
    rare = rows.withColumns({"_length": F.length("text"), "_rare": without("text", "[a-z]")}).drop("text")
    marks = rare.withColumn("_marks", without("_rare", SPACES))
    counts = F.array("_length", F.length("_rare") - F.length("_marks"), *[F.length("_marks") - F.length(without("_marks", c)) for c in CLASSES])
    return marks.withColumn("counts", counts).drop("_length", "_rare", "_marks")


def _class_shares(counts: Column) -> Column:
    """Shares of the classes from the length and the counts of all but the last."""
    length = F.get(counts, F.lit(0))
    listed = F.slice(counts, 2, len(CLASSES) + 1)
    rest = length - F.aggregate(listed, F.lit(0).cast("long"), lambda a, n: a + n)
    return F.transform(F.concat(listed, F.array(rest)), lambda n: n / length)


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``of_lang, classes, common, shares``: a row for each language with enough text; null is a language.

    The rows are written to the shared folder, so that a join with them knows
    their size: few are sent to every task, and many are joined by language.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(f"`{lang}`").alias("of_lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    counts = _count_classes(known.select("of_lang", "text", F.size(words(F.col("text"))).alias("n_words")))
    sums = F.array(*[F.sum(F.get("counts", F.lit(i))) for i in range(len(CLASSES) + 2)])
    totals = counts.groupBy("of_lang").agg(sums.alias("n"), F.sum("n_words").alias("all_n"))
    large = totals.where(F.col("all_n") >= LANGUAGE_WORDS).select("of_lang", "all_n", _class_shares(F.col("n")).alias("classes"))

    said = known.select(F.col("of_lang").alias("named"), F.explode_outer(words(F.col("text"))).alias("word")).groupBy("named", "word").agg(F.count("word").alias("n"))
    top = said.withColumn("rank", F.row_number().over(Window.partitionBy("named").orderBy(F.desc("n"), "word"))).where((F.col("rank") <= COMMON_WORDS) & F.col("word").isNotNull())
    common = top.groupBy("named").agg(F.array_sort(F.collect_list(F.struct("rank", "word", "n"))).alias("top"))
    learned = common.join(large, F.col("of_lang").eqNullSafe(F.col("named"))).select(
        "of_lang", "classes", F.col("top.word").alias("common"), F.transform("top.n", lambda n: n / F.col("all_n")).alias("shares")
    )
    path = run_dir(spark, "references")
    learned.write.parquet(path)
    return spark.read.parquet(path)


def divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two lists of shares, from 0 to 1."""
    term = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def _with_later(hashes: Column, steps: int) -> Column:
    """Each hash combined with the one ``steps`` after it; the last ones have none and go."""
    pairs = F.greatest(F.size(hashes) - steps, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), pairs), F.slice(hashes, F.lit(steps + 1), pairs), lambda a, b: F.xxhash64(a, b))


def _repeated_starts(ranked: Column) -> Column:
    """Where windows start that come twice or more, in order; ``ranked`` has the hash and place of each window, sorted."""
    # Equal windows stand side by side once sorted.
    last = F.size(ranked) - 1
    beside = F.zip_with(F.slice(ranked, F.lit(1), last), F.slice(ranked, F.lit(2), last), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(beside))))


def _covered_words(starts: Column) -> Column:
    """Words in the windows that start at ``starts``."""
    gaps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda s, x: s + x)


def judge_quality(docs: DataFrame, references: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the measures of each document and ``kept``, the verdict.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in runs of eight that come twice or more),
    ``base_failed`` (under 20 words, or over 30 % of them repeated),
    ``class_distance`` and ``word_distance`` (null where not compared).

    A null text has no words and fails.  Repeated rows get equal verdicts, and
    an empty input gives an empty result.  Columns of these names are replaced.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = packed(docs, text=value, lang=F.col(f"`{lang}`")).join(references, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    filled = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = lambda said: F.transform(said, lambda w: F.xxhash64(w))
    split = _count_classes(rows.select("row", "text", "classes", hashes("common").alias("common"), "shares", hashes(words(F.col("text"))).alias("words"), filled.alias("lines")))
    n = F.size("words")
    # Each common word is spelled as one letter, so that counting it is counting a letter.
    letters = F.array(*[F.lit(x) for x in ["", *LETTERS]])
    known = F.array_join(F.transform("words", lambda w: F.get(letters, F.array_position("common", w).cast("int"))), "")
    hashed = split.select(
        "row", "classes", "common", "shares", "counts", n.cast("long").alias("n_words"), F.col("words").alias("windows"), F.when(n >= COMPARED_WORDS, known).alias("known"),
        (F.get("counts", F.lit(0)) - F.get("counts", F.lit(1))).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    for steps in (1, 2, 4):  # hashes of two words, of four, of a window
        hashed = hashed.withColumn("windows", _with_later(F.col("windows"), steps))
    # Each step is a column of its own, as Spark works out an expression anew wherever a function over arrays uses it.
    ranked = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashed = hashed.withColumn("ranked", F.when(F.size("windows") > F.size(F.array_distinct("windows")), ranked)).drop("windows")
    hashed = hashed.withColumn("starts", _repeated_starts(F.col("ranked"))).drop("ranked")
    repeated = F.coalesce(_covered_words(F.col("starts")), F.lit(0))
    own = F.transform("common", lambda c, i: (F.length("known") - F.length(F.replace("known", F.get(letters, i + 1), F.lit("")))) / F.col("n_words"))
    total = lambda shares: F.aggregate(shares, F.lit(0.0), lambda s, x: s + x)
    rest = lambda shares: F.concat(shares, F.array(F.greatest(1 - total(shares), F.lit(0.0))))
    halves = lambda shares: rest(F.array(total(shares)))
    measured = hashed.select(
        "row", "n_words", "word_chars", F.get("counts", F.lit(4)).cast("long").alias("n_symbols"), "n_dup_lines", repeated.cast("long").alias("n_repeat_words"),
        F.when(F.col("known").isNotNull(), F.struct(own.alias("own"), "shares")).alias("said"),
        F.when(F.col("n_words") >= COMPARED_WORDS, divergence(_class_shares(F.col("counts")), F.col("classes"))).alias("class_distance"),
    )
    judged = measured.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance",
        ((F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        divergence(rest(F.col("said.own")), rest(F.col("said.shares"))).alias("word_distance"),
        divergence(halves(F.col("said.own")), halves(F.col("said.shares"))).alias("common_distance"),
        divergence(F.array(F.lit(0.0), F.lit(1.0)), halves(F.col("said.shares"))).alias("without_common"),
    )
    allowed = lambda noise: F.sqrt(F.pow(F.col("without_common") / 2, F.lit(2)) + noise / F.greatest("n_words", F.lit(COMPARED_WORDS)))
    far = (F.col("class_distance") > MOST_CLASS_DISTANCE) | (F.col("word_distance") > allowed(WORD_NOISE)) | (F.col("common_distance") > allowed(COMMON_NOISE))
    return unpacked(
        judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept",
    )
