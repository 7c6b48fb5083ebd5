"""From raw documents to shards of training text.

Each stage takes (spark, documents, folder of the other tables) and returns the
documents it leaves.  ``run`` applies them in order, each to what the one before
has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlit.llm.decontaminate import drop_contaminated
from starlit.llm.mixing import mix_sources, tempered_targets
from starlit.llm.quality import judge_quality, learn_references
from starlit.llm.rows import packed
from starlit.llm.sharding import shard_by_bytes
from starlit.llm.simhash import drop_near_duplicates
from starlit.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = judge_quality(packed(docs, text=F.col("text"), lang=F.col("lang")), learn_references(docs))
    # A filter on the verdict alone would be moved down and work out every measure many times.
    return judged.withColumn("_held", F.rand(0)).where(F.col("kept") & (F.col("_held") >= 0)).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mix_sources(packed(docs, source=F.col("source"), doc_id=F.col("doc_id")), tempered_targets(docs)).select("row.*")


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``."""
    return shard_by_bytes(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 8, ["doc_id"])


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each one's result is kept in the shared folder."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for n, (name, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{n}_{name}")
        docs = spark.read.parquet(f"{out}/{n}_{name}")
    return docs
