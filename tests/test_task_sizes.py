"""Ordered scans take more tasks for more rows, so that what one task sorts stays bounded."""

import os
import re

import pytest
from pyspark.sql import functions as F

from rivulet.plans import orders, outputs, words


@pytest.fixture()
def tables(spark, scratch_dir) -> str:
    """Lines of text and orders made up for these tests."""
    seconds = F.timestamp_seconds(F.col("id"))
    lines = spark.range(1, 1001).select(
        F.col("id").alias("line_id"), seconds.alias("arrived_at"), F.lit("socket").alias("channel"),
        F.concat_ws(" ", F.lit("the"), F.col("id") % 7, F.lit("the"), F.col("id") % 90, F.col("id")).alias("line"),
    )
    lines.write.parquet(f"{scratch_dir}/text_lines.parquet")
    columns = {c: F.lit("x") for c in ("pid", "province", "city", "channel", "product", "client_ip")}
    orders_made = spark.range(1, 3001).select(
        F.col("id").alias("seq"), seconds.alias("arrived_at"), (F.col("id") * 1000).alias("event_ms"),
        F.concat(F.lit("u"), F.col("id") % 50).alias("uid"), F.lit(1).alias("quantity"), F.lit(1.5).alias("money"),
        *[value.alias(name) for name, value in columns.items()],
    )
    orders_made.write.parquet(f"{scratch_dir}/shop_orders.parquet")
    return scratch_dir


@pytest.mark.parametrize("job", [words.fold_seeded_word_count, words.fold_word_label, words.upsert_word_count, words.retract_word_count])
def test_token_scans_are_shared_among_tasks(spark, tables, monkeypatch, job):
    monkeypatch.setattr("rivulet.operators.ordered.TARGET_TASK_ROWS", 200)
    monkeypatch.setattr("rivulet.operators.ordered.bucket_width.__defaults__", (500,))
    tasks = job(spark, tables).groupBy(F.spark_partition_id()).count().collect()
    rows = [row["count"] for row in tasks]
    assert len(rows) > 8 and max(rows) < sum(rows) / 3


@pytest.mark.parametrize("job", [words.upsert_word_count, words.retract_word_count])
def test_totals_of_words_are_shared_among_tasks(spark, tables, monkeypatch, job):
    """Each word's totals are added up in one task; the number of such tasks follows the tokens, not Spark's setting."""
    monkeypatch.setattr("rivulet.operators.ordered.TARGET_TASK_ROWS", 10)
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(_g#\d+, (\d+)\)", plan)]
    assert tasks and min(tasks) == 5000 / 10 // 16 + 1


@pytest.mark.parametrize("job", [words.streaming_running_word_count, outputs.csv_running_count_sink])
def test_streamed_counts_are_shared_among_tasks(spark, tables, monkeypatch, job):
    monkeypatch.setattr("rivulet.operators.ordered.TARGET_TASK_ROWS", 200)
    monkeypatch.setattr("rivulet.operators.ordered.bucket_width.__defaults__", (500,))
    files = job(spark, tables).groupBy(F.input_file_name()).count().collect()
    rows = [row["count"] for row in files]
    assert len(rows) > 8 and max(rows) < sum(rows) / 3


def test_sliding_word_counts_are_shared_among_tasks(spark, tables, monkeypatch):
    """Tasks follow the words, and what is shuffled to them is words, not their copies in 15 windows."""
    monkeypatch.setattr("rivulet.operators.time_windows.TASK_WINDOWS", 1000)
    monkeypatch.setattr("rivulet.plans.words.TASK_WORDS", 500)
    counted = words.socket_window_word_count(spark, tables)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)] == [5000 * 15 / 1000, 5000 / 500]
    rows = [row["count"] for row in counted.groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) > 50 and max(rows) < sum(rows) / 8


def test_sliding_money_is_shared_among_tasks(spark, tables, monkeypatch):
    monkeypatch.setattr("rivulet.operators.ordered.TARGET_TASK_ROWS", 100)
    tasks = orders.sql_hop_window_money(spark, tables).groupBy(F.spark_partition_id()).count().collect()
    rows = [row["count"] for row in tasks]
    assert len(rows) > 8 and max(rows) < sum(rows) / 3


@pytest.mark.parametrize(
    "job",
    [words.fold_word_label, words.upsert_word_count, words.retract_word_count, words.streaming_running_word_count, outputs.csv_running_count_sink],
)
def test_lines_are_shared_among_tasks_before_they_are_cut(spark, tables, scratch_dir, monkeypatch, job):
    monkeypatch.setattr("rivulet.operators.ordered.TARGET_TASK_ROWS", 10)
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    lines.coalesce(1).write.parquet(f"{scratch_dir}/one-file/text_lines.parquet")
    cut, cut_lines = [], words.tokens

    def watched(lines, *args, **kwargs):
        if not lines.isStreaming:
            cut.append([row["count"] for row in lines.groupBy(F.spark_partition_id()).count().collect()])
        return cut_lines(lines, *args, **kwargs)

    monkeypatch.setattr(words, "tokens", watched)
    # A changelog has a second row for every token but the first of each of the 1002 words.
    rows = 2 * 5000 - 1002 if job is words.retract_word_count else 5000
    assert job(spark, f"{scratch_dir}/one-file").count() == rows
    assert cut and all(len(tasks) > 8 and max(tasks) < 200 for tasks in cut)


def test_lateral_split_stores_each_line_about_once(spark, scratch_dir):
    """Lines of 100 words made up for this test, 2.6 MB in one file; their rows repeat 260 MB of text."""
    word = lambda i: F.sha2(F.concat_ws("-", "id", i), 256)
    lines = spark.range(400).select(F.col("id").alias("line_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100)), word), " ").alias("line"))
    lines.coalesce(1).write.parquet(f"{scratch_dir}/text_lines.parquet")
    out = f"{scratch_dir}/out"
    words.lateral_split_words(spark, scratch_dir).write.option("compression", "none").parquet(out)
    assert spark.read.parquet(out).count() == 40_000
    assert sum(entry.stat().st_size for entry in os.scandir(out)) < 10_000_000


def test_lateral_split_sends_the_words_of_many_lines_together(spark, scratch_dir):
    """Arrow would send a batch for every line. Lines made up for this test, with a repeated one and some without words."""
    lines = [(1, "a  b "), (2, None), (3, ""), (4, "   "), (5, " é"), (6, "a  b "), (7, "a\tb")]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{scratch_dir}/text_lines.parquet")
    split = words.lateral_split_words(spark, scratch_dir)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPythonUDTF" in plan and "ArrowEvalPythonUDTF" not in plan
    cut = {1: ["a", "", "b"], 3: [""], 5: ["", "é"], 6: ["a", "", "b"], 7: ["a\tb"]}
    expected = [(i, dict(lines)[i], pos, word) for i, found in cut.items() for pos, word in enumerate(found)]
    assert sorted(map(tuple, split.collect())) == expected
