"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlit.llm import chat, decontaminate, language, mixing, neural, quality, ranking, secrets, sharding, simhash, spelling, warc, wordpiece
from starlit.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of each document, by the pieces of a SentencePiece model."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return wordpiece.token_counts(_table(spark, folder, "documents"), wordpiece.read_pieces(model_file))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal size; a document takes 8 bytes beside its text."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.shard_by_bytes(sized, F.col("size"), ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by kind and position."""
    return secrets.secret_summary(secrets.find_secrets(_table(spark, folder, "documents")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, and tell what reading them gives."""
    path = run_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.capture_summary(warc.assemble_captures(warc.read_records(spark, path)))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of the quality rules for each document."""
    docs = _table(spark, folder, "documents")
    judged = quality.judge_quality(docs.select("doc_id", "text", "lang"), quality.learn_references(docs))
    return judged.drop("text", "lang")


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    names, table = language.learn_languages(docs.where(~held_out))
    predicted = language.predict_language(docs, names, table)
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with small sources repeated and large ones thinned, in a shuffled order."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_targets(docs))


def chat_examples(turns: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold."""
    return chat.conversation_digests(chat.reply_examples(turns))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document holds."""
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a language model learned from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = neural.learn_and_score(docs.select("doc_id", "text"), docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_spellings(occurrences: DataFrame) -> DataFrame:
    """Each word that occurs more than once, with the more frequent spelling that it is a variant of."""
    path = run_dir(occurrences.sparkSession, "words")
    spelling.count_words(occurrences).write.parquet(path)
    return spelling.group_variants(occurrences.sparkSession.read.parquet(path))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
