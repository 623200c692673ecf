"""Tables of several files, strict validation, far-off times, tied rows, dense rules and large numbers, on rows built here."""

import pytest
from pyspark.sql import functions as F
from rivulet.operators.ordered import BUCKET, with_bucket
from rivulet.operators.time_windows import sessions
from rivulet.plans import words
from rivulet.sources.tables import read_table
from rivulet.streaming import runner


@pytest.fixture()
def lines_in_parts(spark, sf_small, scratch_dir):
    read_table(spark, sf_small, "text_lines").repartition(3).write.parquet(f"{scratch_dir}/text_lines.parquet")
    return scratch_dir


@pytest.mark.parametrize("job", [words.continuous_word_count, words.lowercase_word_count, words.resumable_word_count])
def test_streams_read_all_part_files(spark, sf_small, lines_in_parts, job):
    whole, parts = (sorted(job(spark, folder).collect(), key=str) for folder in (sf_small, lines_in_parts))
    assert whole and parts == whole


def test_strict_validation_fails_and_quarantine_keeps_both_outputs(spark, sf_small, scratch_dir):
    with pytest.raises(Exception, match="poison line"):
        words.validate_poison_lines(spark, sf_small, "strict")
    lines = read_table(spark, sf_small, "text_lines")
    good, bad = words.validate_lines_job(lines, f"{scratch_dir}/all")
    assert good.count() + bad.count() == lines.count() and bad.count() > 0
    clean, none = words.validate_lines_job(good, f"{scratch_dir}/clean")
    assert clean.count() == good.count() and none.count() == 0
    assert words.validate_lines_job(good, f"{scratch_dir}/strict", "strict")[0].count() == good.count()


def test_far_off_values_do_not_fill_one_bucket(spark, monkeypatch):
    monkeypatch.setattr("rivulet.operators.ordered.bucket_width.__defaults__", (1000,))
    rows = spark.range(20_000).select(F.when(F.col("id") % 5000 == 0, F.col("id") - 10**9).otherwise(F.col("id")).alias("t"))
    largest = with_bucket(rows, ["t"]).groupBy(BUCKET).count().agg(F.max("count")).first()[0]
    assert largest <= 3000


def test_rows_tied_at_a_session_start_stay_together(spark):
    rows = spark.range(4000).select(F.timestamp_seconds((F.col("id") % 40) * 100).alias("at"), F.lit(1).alias("n")).repartition(7)
    found = sessions(rows, "at", 10, {"total": ("sum", "n")}).collect()
    assert sorted(row["total"] for row in found) == [100] * 40


def _word_counts(spark, base):
    return runner.latest_per_key(spark, f"{base}/changes", ["word"])
