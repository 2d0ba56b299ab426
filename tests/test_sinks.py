"""Index writes, bulk export lines and file loads."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from murmur.session import run_folder
from murmur.sinks.index import append_counted, bulk_action, create_index, write_bulk_lines
from murmur.sources.files import read_csv_records, read_jsonl_records


def test_append_counted_reports_rows(spark):
    path = run_folder(spark, "t_index")
    df = spark.range(25).withColumn("x", F.col("id") % 3)
    assert append_counted(df, path) == 25
    assert append_counted(df, path) == 25
    assert spark.read.parquet(path).count() == 50


def test_failed_write_reports_zero(spark):
    # A plain file where the index folder should be makes every attempt fail.
    folder = run_folder(spark, "t_fail")
    spark.createDataFrame([("x",)], "v string").write.text(folder)
    blocker = folder.replace("file:", "")
    import glob

    target = glob.glob(f"{blocker}/part-*")[0]
    assert append_counted(spark.range(3), target, retries=1, backoff_seconds=0) == 0


def test_create_index_once(spark):
    path = run_folder(spark, "t_create")
    like = spark.createDataFrame([(1, "a")], "id bigint, v string")
    create_index(spark, path, like)
    create_index(spark, path, like)
    assert spark.read.parquet(path).count() == 0
    assert spark.read.parquet(path).columns == ["id", "v"]


def test_bulk_lines(spark):
    path = run_folder(spark, "t_bulk")
    df = spark.createDataFrame([(5, "a\nb"), (None, "c")], "id bigint, t string")
    pairs = df.select(bulk_action("main_index").alias("action"), F.to_json(F.struct("id", "t")).alias("document"))
    rows = pairs.collect()
    assert rows[0].action == '{"index":{"_index":"main_index","_id":"5"}}'
    assert rows[1].action == '{"index":{"_index":"main_index"}}'
    write_bulk_lines(pairs, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == 4
    docs = [json.loads(x) for x in lines if not x.startswith('{"index"')]
    assert sorted(d.get("t") for d in docs) == ["a\nb", "c"]


def test_csv_round_trip_with_quotes_and_breaks(spark):
    path = run_folder(spark, "t_csv")
    # Made-up rows with commas, quotes, line breaks, spaces and empty values.
    rows = [(1, 'say "hi", ok', " lead"), (2, "two\nlines", ""), (3, None, "x")]
    df = spark.createDataFrame(rows, "id bigint, text string, lang string")
    (
        df.write.option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    back = sorted(tuple(r) for r in read_csv_records(spark, path).collect())
    assert back == [(1, 'say "hi", ok', " lead"), (2, "two\nlines", None), (3, None, "x")]


def test_jsonl_drops_top_level_id_only(spark):
    path = run_folder(spark, "t_jsonl")
    lines = ['{"_id": "x", "a": 1, "n": {"_id": 2}}', '{"a": 2}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    back = read_jsonl_records(spark, path)
    assert "_id" not in back.columns
    assert sorted((r.a, r.n["_id"] if r.n else None) for r in back.collect()) == [(1, 2), (2, None)]


def test_python_scorer_results(spark):
    from murmur.operators.scorer import TEXT_STATS_SCHEMA, apply_scorer, text_stats_scorer

    df = spark.createDataFrame([(1, "Hello big World!!"), (2, None), (3, "")], "id int, text string")
    rows = {r.id: r.s for r in apply_scorer(df, "text", text_stats_scorer, TEXT_STATS_SCHEMA, "s").collect()}
    assert (rows[1].words, rows[1].exclamations) == (3, 2)
    assert rows[1].capitals_share == 2 / 13
    assert rows[2].words is None and rows[2].capitals_share is None
    assert rows[3].words == 0 and rows[3].capitals_share is None
