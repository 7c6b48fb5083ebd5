"""Parsing raw lines of headered rating CSV files.

Spark's CSV reader treats a header repeated in the middle of a file as data
and understands quotes, which rating files written by hand do not follow.
This parser takes the lines as data (``file_name, line_no, value``) and
applies the rating-file rules with column expressions:

1. one trailing carriage return is removed from every line;
2. the first line of each file is its header, and every line equal to it is
   dropped, wherever it occurs;
3. other lines are trimmed and split on every comma (quotes stay in the
   fields); lines with fewer than two fields are dropped;
4. the third field, trimmed, is the rating when it is a finite decimal
   number, else null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlit.functions.columns import DECIMAL_NUMBER, strip_ws


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the CSV files under ``path`` as ``file_name, line_no, value``.

    ``line_no`` grows in file order within each file: the byte offset of the
    line's split times 2**26 plus the line's position within its split (a
    split of up to 128 MiB holds fewer than 2**26 lines).  It is computed at
    the scan, before any shuffle can reorder rows.
    """
    text = spark.read.format("text").load(path)
    position = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.file_block_start") * F.lit(1 << 26) + position).alias("line_no"),
        F.col("value"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, user_id, business_id, stars`` for each kept line."""
    value = F.col("value")
    clean = F.when(value.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        value
    )
    cleaned = lines.select("file_name", "line_no", clean.alias("line"))
    headers = cleaned.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"))
    body = cleaned.join(headers, "file_name").where(F.col("line") != F.col("header"))
    fields = body.select(
        "file_name", "line_no", F.split(strip_ws("line"), ",", -1).alias("f")
    ).where(F.size("f") >= 2)
    third = strip_ws(F.get(F.col("f"), 2))
    number = F.when(third.rlike(DECIMAL_NUMBER), third.try_cast("double"))
    return fields.select(
        "file_name",
        "line_no",
        F.col("f")[0].alias("user_id"),
        F.col("f")[1].alias("business_id"),
        number.alias("stars"),
    )


PARSE_RATING_LINES_SQL = r"""
WITH c AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS line
  FROM rating_file_lines
),
h AS (SELECT file_name, arg_min(line, line_no) AS header FROM c GROUP BY file_name),
f AS (
  SELECT c.file_name, c.line_no,
         string_split(regexp_replace(c.line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), ',') AS f
  FROM c JOIN h USING (file_name)
  WHERE c.line <> h.header
),
g AS (
  SELECT file_name, line_no, f[1] AS user_id, f[2] AS business_id,
         CASE WHEN len(f) >= 3 THEN regexp_replace(f[3], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') END AS s
  FROM f WHERE len(f) >= 2
)
SELECT file_name, line_no, user_id, business_id,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(s AS DOUBLE) END AS stars
FROM g
"""
