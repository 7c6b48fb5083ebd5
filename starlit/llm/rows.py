"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlit.session import run_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def packed(rows: DataFrame, **extra: Column) -> DataFrame:
    """All columns of ``rows`` in one struct ``row``, beside ``extra`` columns.

    An operator's own columns can then not clash with those of its input.
    """
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *[c.alias(n) for n, c in extra.items()])


def unpacked(rows: DataFrame, *added: str) -> DataFrame:
    """The columns packed into ``row``, then ``added`` ones, which replace columns of the same name."""
    kept = [c for c in rows.schema["row"].dataType.names if c not in added]
    return rows.select(*[F.col("row").getField(c).alias(c) for c in kept], *added)


def numbered(rows: DataFrame) -> DataFrame:
    """``packed`` rows with a number of its own in each, ``nth``; stored, as it would else change when worked out anew."""
    path = run_dir(rows.sparkSession, "numbered")
    rows.withColumn("nth", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def told_apart(rows: DataFrame, key: str) -> DataFrame:
    """``packed`` rows with a number ``nth`` that makes each ``key`` unique: 0 where all keys are, null ones included.

    Looking for repeated keys reads and moves the keys alone.
    """
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows.withColumn("nth", F.lit(0).cast("long"))
    return numbered(rows)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """For each of an array's whole numbers, its sum with all before it.

    Spark copies a list to append to it, so the sums are made within short
    blocks first and then moved by what comes before each block.
    """
    start = F.array(F.lit(0).cast("long"))
    plain = lambda values: F.aggregate(values, start, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
    size = 64
    cut = lambda values: F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")), lambda k: plain(F.slice(values, k * size + 1, F.lit(size))))
    moved = lambda blocks: bind(
        plain(F.transform(blocks, lambda b: F.element_at(b, -1))),
        lambda before: F.flatten(F.transform(blocks, lambda b, k: F.transform(F.slice(b, F.lit(2), F.lit(size)), lambda x: x + F.get(before, k)))),
    )
    return bind(numbers, lambda values: F.when(F.size(values) > 0, bind(cut(values), moved)).otherwise(F.array().cast("array<long>")))


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def uniform(seed: int, *key: Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and ``key``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) * F.lit(2.0**-53)
