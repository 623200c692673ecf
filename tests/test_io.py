"""Sources and sinks: exact round trips, restarts and replays on rows built here."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from rivulet.plans.outputs import stream_text_lines_job
from rivulet.sinks.files import CSV_OPTIONS, csv_stream, write_text_lines
from rivulet.sources.tables import stream_folder
from rivulet.streaming.runner import latest_per_key, write_batch_changes

ODD_TEXT = ["plain", "", None, "a,b", 'say "hi"', " padded ", "line\nbreak", "\\N literal"]


def derby_url() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:12]};create=true"


def test_text_sink_round_trip_and_refuses_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(["x", None, "", "tail "])], "id int, line string")
    out = os.path.join(scratch_dir, "text")
    write_text_lines(df, "line", out)
    assert sorted(r[0] for r in spark.read.text(out).collect()) == sorted(["x", "null", "", "tail "])
    with pytest.raises(Exception, match="already exists"):
        write_text_lines(df, "line", out)
    assert sorted(r[0] for r in spark.read.text(out).collect()) == sorted(["x", "null", "", "tail "])


def test_csv_stream_round_trip_keeps_nulls_empties_and_quotes(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    rows = [(i, t) for i, t in enumerate(ODD_TEXT)]
    spark.createDataFrame(rows, "id long, word string").write.parquet(inbox)
    stream = stream_folder(spark, inbox, "id long, word string")
    query = csv_stream(stream, os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "ck"))
    assert query.awaitTermination(300)
    back = spark.read.schema("id long, word string").options(**CSV_OPTIONS).option("multiLine", "true").csv(os.path.join(scratch_dir, "csv"))
    assert sorted(tuple(r) for r in back.collect()) == rows
    with pytest.raises(Exception, match="already exists"):
        csv_stream(stream, os.path.join(scratch_dir, "csv"), os.path.join(scratch_dir, "ck2"))


def test_folder_stream_restart_delivers_each_file_once(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "lines")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "a.txt"), "w") as f:
        f.write("one\ntwo\n")
    base = os.path.join(scratch_dir, "job")
    first = sorted(r[0] for r in stream_text_lines_job(spark, inbox, base).collect())
    assert first == ["one", "two"]
    with open(os.path.join(inbox, "b.txt"), "w") as f:
        f.write("three\n\n")
    second = sorted(r[0] for r in stream_text_lines_job(spark, inbox, base).collect())
    assert second == ["", "one", "three", "two"]


def test_replayed_change_batch_does_not_duplicate(spark, scratch_dir):
    out = os.path.join(scratch_dir, "changes")
    first = spark.createDataFrame([("a", 1), ("b", 1)], "word string, n long")
    write_batch_changes(first, 0, out)
    write_batch_changes(spark.createDataFrame([("a", 2)], "word string, n long"), 1, out)
    write_batch_changes(spark.createDataFrame([("a", 2)], "word string, n long"), 1, out)
    write_batch_changes(spark.createDataFrame([(None, 3)], "word string, n long"), 2, out)
    got = sorted((r["word"] or "", r["n"]) for r in latest_per_key(spark, out, ["word"]).collect())
    assert got == [("", 3), ("a", 2), ("b", 1)]
    assert spark.read.parquet(out).filter(F.col("word") == "a").count() == 2


def test_batch_running_count_spans_batches_and_restarts(spark, scratch_dir):
    import random
    import time

    from rivulet.sources.tables import stream_folder as folder_stream
    from rivulet.streaming.stateful import running_count_by_batch

    rng = random.Random(4)
    inbox = os.path.join(scratch_dir, "tokens")
    schema = "line_id long, pos int, word string"
    everything = []

    def land(part: int) -> None:
        rows = [(part * 10 + i, p, rng.choice(["hot", "hot", "hot", "a", "b", ""])) for i in range(10) for p in range(3)]
        everything.extend(rows)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(inbox, f"part={part}"))
        time.sleep(1.1)

    def run() -> list:
        stream = folder_stream(spark, inbox + "/*", schema, max_files_per_trigger=1)
        out = running_count_by_batch(stream, ["word"], ["line_id", "pos"], ["line_id", "pos", "word", "running_count"], os.path.join(scratch_dir, "job"))
        return sorted(tuple(r) for r in spark.read.parquet(out).select("line_id", "pos", "word", "running_count").collect())

    def brute() -> list:
        seen, out = {}, []
        for line_id, pos, word in sorted(everything):
            seen[word] = seen.get(word, 0) + 1
            out.append((line_id, pos, word, seen[word]))
        return sorted(out)

    for part in range(3):
        land(part)
    assert run() == brute()
    land(3)
    assert run() == brute()
    batches = [d for d in os.listdir(os.path.join(scratch_dir, "job", "out")) if d.startswith("_batch=")]
    assert len(batches) == 4
    # The first run wrote snapshots 0-2 and kept 1 and 2; the restart wrote 3.
    snapshots = sorted(d for d in os.listdir(os.path.join(scratch_dir, "job", "state")) if d.startswith("_batch="))
    assert snapshots == ["_batch=1", "_batch=2", "_batch=3"]


def test_state_store_running_count_matches_brute_force(spark, scratch_dir):
    from rivulet.streaming import runner
    from rivulet.streaming.stateful import running_count_stream

    rows = [(i // 3, i % 3, w) for i, w in enumerate(["hot", "a", "hot", "", "hot", "b", "a", "hot", "hot"])]
    inbox = os.path.join(scratch_dir, "tokens")
    schema = "line_id long, pos int, word string"
    spark.createDataFrame(rows, schema).write.parquet(inbox)
    counted = running_count_stream(
        stream_folder(spark, inbox, schema), ["word"], ["line_id", "pos"], ["line_id", "pos", "word", "running_count"],
        "line_id long, pos int, word string, running_count long",
    )
    out = runner.run_append(counted, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    seen, want = {}, []
    for line_id, pos, word in rows:
        seen[word] = seen.get(word, 0) + 1
        want.append((line_id, pos, word, seen[word]))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == sorted(want)
