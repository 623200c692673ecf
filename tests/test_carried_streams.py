"""Streams that carry state between micro-batches: the same result for every cut, restart and repeated batch."""

import datetime as dt
import os
import random

import pytest

from pyspark.sql import functions as F
from rivulet.sources.tables import stream_folder
from rivulet.streaming.carried import all_batches, last_batch
from rivulet.streaming.count_windows import PARTIAL, SUM_WINDOWS, run_buffer, run_expiring_windows, run_window_sums
from rivulet.streaming.load import load_once, stored
from rivulet.streaming.windows import FIGURES, latest_figures, run_event_sums, run_restated_totals

T0 = dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc)
SCHEMA = "seq long, arrived_at timestamp, key_id long, val long"


def rows(count: int = 300) -> list[tuple]:
    """Keyed values made up for the test: a hot key, null values and pauses beyond the time to live."""
    made, at, out = random.Random(5), 0.0, []
    for seq in range(count):
        at += made.choice([0, 0.5, 2, 9])
        out.append((seq, T0 + dt.timedelta(seconds=at), made.choice([7, 7, 7, 1, 2, 3, 4, 5]), made.choice([None, *range(-9, 10)])))
    return out


class Inbox:
    """A folder that gets one file for each part of the rows, in order."""

    def __init__(self, spark, folder: str, schema: str = SCHEMA):
        self.spark, self.folder, self.schema, self.files = spark, folder, schema, 0
        os.makedirs(folder)

    def add(self, part: list[tuple]) -> None:
        import pyarrow.parquet as pq

        path = os.path.join(self.folder, f"part-{self.files:03d}.parquet")
        pq.write_table(self.spark.createDataFrame(part, self.schema).toArrow(), path)
        os.utime(path, (1_700_000_000 + self.files,) * 2)
        self.files += 1

    def stream(self):
        return stream_folder(self.spark, self.folder, self.schema, max_files_per_trigger=1)


def repeat_last_batch(checkpoint: str) -> None:
    """Make a finished job look as if it broke off just before its last batch was recorded."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def run_in_parts(spark, scratch_dir, given, cuts, run, schema=SCHEMA) -> str:
    """Feed ``given`` cut at ``cuts``: the job stops half-way, repeats its last batch and goes on to the end."""
    inbox, base = Inbox(spark, os.path.join(scratch_dir, "inbox"), schema), os.path.join(scratch_dir, "job")
    parts = [given[a:b] for a, b in zip([0, *cuts], [*cuts, len(given)])]
    for at, part in enumerate(parts):
        inbox.add(part)
        if at == len(parts) // 2:
            run(inbox.stream(), base)
            repeat_last_batch(f"{base}/checkpoint")
    run(inbox.stream(), base)
    return base


CUTS = [[], [1, 150, 151, 220]]


@pytest.mark.parametrize("cuts", CUTS)
def test_window_sums(spark, scratch_dir, cuts):
    given, expected, held = rows(), [], {}
    for seq, _, key, val in given:
        number, group = held.setdefault(key, [0, []])
        group.append((seq, val))
        if len(group) == 5:
            known = [v for _, v in group if v is not None]
            expected.append((key, number, seq, sum(known) if known else None))
            held[key] = [number + 1, []]
    base = run_in_parts(spark, scratch_dir, given, cuts, lambda stream, base: run_window_sums(stream, base, 5, buckets=4))
    assert sorted(map(tuple, all_batches(spark, base, "out", SUM_WINDOWS).collect())) == sorted(expected)


@pytest.mark.parametrize("cuts", CUTS)
def test_expiring_windows(spark, scratch_dir, cuts):
    given, expected, held = rows(), [], {}
    for seq, at, key, val in given:
        if val is None:
            continue
        group = held.get(key, [])
        if group and at - group[-1][0] >= dt.timedelta(seconds=30):
            group = []
        group = [*group, (at, val)]
        if len(group) == 3:
            expected.append((key, seq, sum(v for _, v in group)))
            group = []
        held[key] = group
    base = run_in_parts(spark, scratch_dir, given, cuts, lambda stream, base: run_expiring_windows(stream, base, 3, 30))
    assert sorted(map(tuple, all_batches(spark, base, "full", "key_id long, last_seq long, val long").collect())) == sorted(expected)
    # Idle keys are gone from what is carried, also those that never came back.
    alive = {key for key, group in held.items() if group and given[-1][1] - group[-1][0] < dt.timedelta(seconds=30)}
    assert {row["key_id"] for row in last_batch(spark, base, "partial", PARTIAL).collect()} == alive


@pytest.mark.parametrize("cuts", CUTS)
def test_buffer(spark, scratch_dir, cuts):
    given = rows(298)
    base = run_in_parts(spark, scratch_dir, given, [c for c in cuts if c < 298], lambda stream, base: run_buffer(stream, base, 5, ["seq"], ["key_id", "val"]))
    found = {row["batch_no"]: [tuple(item) for item in row["batch"]] for row in all_batches(spark, base, "out", "batch_no long, batch array<struct<key_id: long, val: long>>").collect()}
    assert found == {i: [row[2:] for row in given[5 * i : 5 * i + 5]] for i in range(59)}


@pytest.mark.parametrize("cuts", CUTS)
def test_event_sums(spark, scratch_dir, cuts):
    """The arrival time stands for a device clock here that is up to 20 s late."""
    made = random.Random(9)
    given = [(seq, at - dt.timedelta(seconds=made.choice([0, 0, 1, 3, 20])), key, val) for seq, at, key, val in rows()]
    sums, latest = {}, None
    for _, at, key, val in given:
        ms = int(at.timestamp() * 1000)
        start = ms // 5000 * 5000
        if latest is None or latest - 2000 < start + 4999:
            old = sums.get((key, start))
            sums[key, start] = old if val is None else (old or 0) + val
        latest = max(ms, latest or ms)

    def run(stream, base):
        run_event_sums(stream.withColumn("event_ms", F.unix_millis("arrived_at")), "event_ms", ["seq"], 5000, 2000, ["key_id"], "val", base)

    base = run_in_parts(spark, scratch_dir, given, cuts, run)
    schema = "key_id long, start_ms long, total long"
    closed = [tuple(row) for row in all_batches(spark, base, "closed", schema).collect()]
    still_open = [tuple(row) for row in last_batch(spark, base, "open", schema).collect()]
    assert sorted((key, start) for (key, start) in sums) == sorted(row[:2] for row in closed + still_open)
    assert {row[:2]: row[2] for row in closed + still_open} == sums
    assert all(start + 4999 > latest - 2000 for _, start, _ in still_open) and all(start + 4999 <= latest - 2000 for _, start, _ in closed)


@pytest.mark.parametrize("cuts", CUTS)
def test_restated_totals(spark, scratch_dir, cuts):
    """Windows of 5 s, corrected for 10 s. Rows are up to 40 s late, and some come twice, also on both sides of a cut."""
    made = random.Random(11)
    given = []
    for seq, at, key, val in rows():
        row = (seq, at - dt.timedelta(seconds=made.choice([0, 0, 1, 3, 12, 40])), key, val)
        given += [row] * made.choice([1, 1, 2])
    cuts = cuts and sorted({*cuts, next(i for i in range(100, len(given)) if given[i] == given[i - 1])})
    expected, left_out, latest, seen = {}, [], None, set()
    for seq, at, _, val in given:
        if seq in seen:
            continue
        seen.add(seq)
        ms = int(at.timestamp() * 1000)
        behind = -1 if latest is None else latest - 2000 - (ms // 5000 * 5000 + 4999)
        latest = max(ms, latest or ms)
        if behind >= 10_000:
            left_out.append(seq)
            continue
        first, final = expected.setdefault(ms // 5000 * 5000, ([], []))
        final.append(val)
        if behind < 0:
            first.append(val)
    total = lambda values: sum(known) if (known := [v for v in values if v is not None]) else None

    def run(stream, base):
        run_restated_totals(stream.withColumn("event_ms", F.unix_millis("arrived_at")), "event_ms", ["seq"], 5000, 2000, 10_000, "val", base)

    base = run_in_parts(spark, scratch_dir, given, cuts, run)
    found = {row[0]: tuple(row[1:]) for row in latest_figures(spark, base).collect()}
    assert found == {start: (len(a), total(a), len(b), total(b)) for start, (a, b) in expected.items()}
    assert left_out and sorted(row["seq"] for row in all_batches(spark, base, "too_late", SCHEMA).collect()) == left_out
    revisions = all_batches(spark, base, "figures", FIGURES).groupBy("start_ms").agg(F.count("*"), F.max("revision"), F.countDistinct("first_rows", "first_total"))
    assert all(count == last and kept <= 1 for _, count, last, kept in revisions.collect())


def test_load_stores_each_row_once(spark, scratch_dir):
    """Copies in the same file, in a later one and after a restart; then the whole source is loaded again."""
    given = rows(200)
    again = given[:120] + given[100:110] + given[3:9] + given[120:] + given[:2]
    table = os.path.join(scratch_dir, "table")

    def run(stream, base):
        load_once(stream, table, f"{base}/checkpoint", "seq", F.to_date("arrived_at"), "day", block_keys=50)

    run_in_parts(spark, scratch_dir, again, [60, 125, 140], run)
    expected = [(seq, key, val, at.date()) for seq, at, key, val in given]
    found = lambda: sorted(map(tuple, stored(spark, table).select("seq", "key_id", "val", "day").collect()))
    assert found() == expected
    run(stream_folder(spark, os.path.join(scratch_dir, "inbox"), SCHEMA), os.path.join(scratch_dir, "second"))
    assert found() == expected


def change(offset: int, op: str, id_: int | None, mobile: str | None = None) -> tuple:
    """A database change event made up for the test."""
    row = f'{{"id": {id_}, "mobile": "{mobile}"}}' if id_ is not None else "null"
    before, after = (row, "null") if op == "d" else ("null", row)
    value = f'{{"payload": {{"before": {before}, "after": {after}, "op": "{op}", "ts_ms": {1000 * offset}}}}}'
    return ("users-cdc", id_ % 2 if id_ else 0, offset, None, value, T0)


BUS = "topic string, kafka_partition int, kafka_offset long, msg_key string, msg_value string, ts timestamp"
