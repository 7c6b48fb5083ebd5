"""Readers for the rating job's inputs, always with a declared schema.

Tables may arrive as Parquet (the default), JSON lines or headered CSV; the
schema is the same in each case.  ``Tables`` binds a folder holding one file
or directory per table name, which is how the jobs in ``starlit.plans`` find
their inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlit.sources.schemas import RATINGS_CSV, TABLE_SCHEMAS


def read_source(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` in format ``fmt`` (parquet, json or csv) with ``schema``."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered ``user_id,business_id[,stars]`` file, read by position.

    A file without the third column gives null ``stars`` (pairs to score).
    Quoted fields are understood; repeated header lines are rows of data for
    Spark's reader, so callers that may meet them use
    ``starlit.sources.rating_lines.parse_rating_lines`` instead.
    """
    return (
        spark.read.schema(RATINGS_CSV)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


@dataclass(frozen=True)
class Tables:
    """A folder of input tables, one ``<name>.<fmt>`` entry per table."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.fmt_of(name)}"

    def fmt_of(self, name: str) -> str:
        """The table's own format; ``text`` stands for ratings as CSV and everything else as JSON lines."""
        if self.fmt != "text":
            return self.fmt
        return "csv" if name in ("train_ratings", "score_pairs") else "json"

    def read(self, name: str) -> DataFrame:
        """The table; CSV and JSON records without ``line_no`` are numbered in the order of their files."""
        schema = TABLE_SCHEMAS[name]
        if self.fmt == "parquet" or "line_no" not in schema.names:
            return read_source(self.spark, self.path(name), schema, self.fmt_of(name))
        from starlit.sources.text_files import read_text

        return read_text(self.spark, self.path(name), schema, self.fmt_of(name))

    def fingerprint(self) -> int:
        """A number that changes when a file of the rating model's tables does."""
        total = 0
        for name in ("train_ratings", "score_pairs", "user_profiles", "business_profiles", "review_records"):
            files = read_source(self.spark, self.path(name), TABLE_SCHEMAS[name], self.fmt_of(name)).select("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
            total = total * 31 + (files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0] or 0)
        return int(total)

    def train_ratings(self) -> DataFrame:
        return self.read("train_ratings")

    def score_pairs(self) -> DataFrame:
        return self.read("score_pairs")

    def user_profiles(self) -> DataFrame:
        return self.read("user_profiles")

    def business_profiles(self) -> DataFrame:
        return self.read("business_profiles")

    def review_records(self) -> DataFrame:
        return self.read("review_records")

    def rating_file_lines(self) -> DataFrame:
        return self.read("rating_file_lines")

    def prior_predictions(self) -> DataFrame:
        return self.read("prior_predictions")
