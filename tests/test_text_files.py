"""Ratings, profiles and reviews as text files without line numbers."""

import json

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from starlit.plans import jobs
from starlit.sources.readers import Tables
from starlit.sources.schemas import TABLE_SCHEMAS
from starlit.sources.text_files import EXACT_CSV, SOURCES, load_source_files, read_text, summarize_sources


def _written(tables, out, parts):
    """The tables as text, each in ``parts`` files in the order of their names."""
    sources = {}
    for name in SOURCES:
        fmt = "csv" if name == "train_ratings" else "json"
        rows = tables.read(name).repartitionByRange(parts, "line_no").sortWithinPartitions("line_no").drop("line_no")
        (rows.write.options(**EXACT_CSV).csv if fmt == "csv" else rows.write.json)(f"{out}/{name}.{fmt}")
        sources[name] = f"{out}/{name}.{fmt}", fmt
    return sources


@pytest.mark.parametrize("folder, parts", [("sf0.001", 1), ("sf0.001", 7), ("odd", 3)])
def test_text_files_say_what_the_numbered_tables_say(spark, data_root, scratch, folder, parts, monkeypatch):
    tables = Tables(spark, f"{data_root}/{folder}")
    expected = {name: tables.read(name) for name in SOURCES}
    if folder == "odd":  # records that share a line number have no order to compare
        expected = {n: t.where("line_no is not null") for n, t in expected.items() if t.select("line_no").distinct().count() == t.count()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # files are read in several parts
    loaded = load_source_files(spark, _written(tables, scratch, parts), f"{scratch}/tables")
    got = rows_of(summarize_sources({n: loaded[n] for n in expected})) if expected else []
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == (rows_of(summarize_sources(expected)) if expected else [])


def test_ids_keep_their_white_space_and_quotes(spark, tmp_path):
    # Made-up ids.
    (tmp_path / "r").mkdir()
    (tmp_path / "r/2.csv").write_text('user_id,business_id,stars\n u , b,2\n"say ""x""",\\b,9\n')
    (tmp_path / "r/1.csv").write_text("user_id,business_id,stars\n u , b,5\n u ,b,\n")
    rows = read_text(spark, str(tmp_path / "r"), TABLE_SCHEMAS["train_ratings"], "csv").orderBy("line_no")
    assert [tuple(r)[1:] for r in rows.collect()] == [(" u ", " b", 5.0), (" u ", "b", None), (" u ", " b", 2.0), ('say "x"', "\\b", 9.0)]
    with pytest.raises(ValueError, match="cannot hold the nested fields friends"):
        read_text(spark, "x", TABLE_SCHEMAS["user_profiles"], "csv")


def test_records_are_not_shuffled_to_be_numbered(spark, tmp_path):
    """However large the files seem to Spark, their few parts go to the records."""
    (tmp_path / "r.csv").write_text("user_id,business_id,stars\nu,b,2\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = read_text(spark, str(tmp_path / "r.csv"), TABLE_SCHEMAS["train_ratings"], "csv")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_jobs_run_on_text_files(spark, tmp_path):
    # Made-up ratings: three users give two places with spaced names the same stars.
    lines = ["user_id,business_id,stars"] + [f"u{i},{b},4" for i in range(3) for b in (" a", "b ")]
    (tmp_path / "train_ratings.csv").write_text("\n".join(lines))
    (tmp_path / "user_profiles.json").write_text("\n".join(json.dumps({"user_id": "u0", "fans": n}) for n in (3, 8)))
    tables = Tables(spark, str(tmp_path), "text")
    assert tables.train_ratings().count() == 6 and tables.user_profiles().agg(F.max_by("fans", "line_no")).first()[0] == 8
    tables.train_ratings().write.parquet(str(tmp_path / "train_ratings.parquet"))
    assert [tuple(r) for r in jobs.similar_items(spark, str(tmp_path)).collect()] == [(" a", "b ", 1.0)]
