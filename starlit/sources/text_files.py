"""Rating CSV and JSON lines as users have them: without line numbers.

The order of the records is data: the last one of a key counts.  It is taken at
the scan, from the file's name, the start of the part of the file that a task
reads, and the record's place in that part, so files of any size can be split
among tasks.  ``line_no`` puts these together in one growing number with gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlit.sources.schemas import TABLE_SCHEMAS

#: Spark's own settings drop white space around fields and read a backslash as an escape.
EXACT_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "emptyValue": ""}
#: Sources by the table that they fill: their name, key, and the columns with the stars and with the nested values.
SOURCES = {
    "train_ratings": ("ratings", ["user_id", "business_id"], "stars", None),
    "user_profiles": ("users", ["user_id"], "average_stars", "friends"),
    "business_profiles": ("businesses", ["business_id"], "stars", "attributes"),
    "review_records": ("reviews", ["user_id"], "stars", None),
}


def read_text(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    """A ``csv`` or ``json`` source in the order of its files, which gives ``line_no`` where the records have none.

    CSV can't hold nested fields; asking for them is an error.
    """
    nested = [f.name for f in schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    if fmt == "csv" and nested:
        raise ValueError(f"CSV cannot hold the nested fields {', '.join(nested)}; give {path} as JSON lines")
    if fmt == "csv":
        schema = T.StructType([f for f in schema if f.name != "line_no"])
    reader = spark.read.schema(schema)
    rows = reader.options(**EXACT_CSV).csv(path) if fmt == "csv" else reader.json(path)
    part = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    # One row for each part of a file, however many records it holds.
    parts = rows.select(*part).distinct()
    numbered = parts.withColumn("_part", F.row_number().over(Window.orderBy("_file", "_start")))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    # So few parts are sent to the records; their number is not known beforehand, and without this the records might be sent to them.
    placed = rows.select("*", *part, within.alias("_place")).join(F.broadcast(numbered), ["_file", "_start"])
    order = F.shiftleft(F.col("_part").cast("long"), 33) + F.col("_place")
    given = [F.col("line_no")] if "line_no" in rows.columns else []
    others = [c for c in rows.columns if c != "line_no"]
    return placed.select(F.coalesce(*given, order).alias("line_no"), *others)


def load_source_files(spark: SparkSession, sources: dict[str, tuple[str, str]], out: str) -> dict[str, DataFrame]:
    """Write one typed table per source to ``out``, its order in ``line_no``.

    ``sources`` gives path and format (csv or json) by table name.
    """
    tables = {}
    for name, (path, fmt) in sources.items():
        read_text(spark, path, TABLE_SCHEMAS[name], fmt).write.mode("overwrite").parquet(f"{out}/{name}")
        tables[name] = spark.read.parquet(f"{out}/{name}")
    return tables


def summarize_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """``source, user_id, business_id, n_records, last_stars, n_nested``: the records of each key, and what the last one says.

    An id that is not in a source's key is the empty text.  ``n_nested`` counts
    the friends of a user or the attributes of a business that have a value.
    """
    out = None
    for name, rows in tables.items():
        source, key, stars, nested = SOURCES[name]
        values = F.lit(None)
        if nested:
            held = F.map_values(nested) if nested == "attributes" else F.col(nested)
            known = F.filter(held, lambda v: v.isNotNull()) if nested == "attributes" else held
            values = F.when(F.col(nested).isNotNull(), F.size(known))
        slim = rows.select(*key, "line_no", F.col(stars).cast("double").alias("last_stars"), values.cast("long").alias("n_nested"))
        last = F.max_by(F.struct("last_stars", "n_nested"), "line_no").alias("last")
        of_key = slim.groupBy(*key).agg(F.count(F.lit(1)).alias("n_records"), last)
        ids = [F.col(c) if c in key else F.lit("").alias(c) for c in ("user_id", "business_id")]
        part = of_key.select(F.lit(source).alias("source"), *ids, "n_records", "last.last_stars", "last.n_nested")
        out = part if out is None else out.union(part)
    return out
