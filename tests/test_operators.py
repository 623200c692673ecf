"""Operators on small inputs built here, checked against brute-force Python.

Inputs include the awkward cases: null keys and values, a key that holds most
rows, ties, empty groups and boundary values. Bucket widths are forced small
so the skew-safe paths (many buckets per key) are exercised.
"""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rivulet.functions.text import split_keep_inner
from rivulet.operators import overlap
from rivulet.operators.changelog import retract_changelog, upsert_changelog
from rivulet.operators.count_windows import count_window
from rivulet.operators.merge import first_per_id, shallow_merge
from rivulet.operators.ordered import global_rank, running
from rivulet.operators.parse import parse_delimited
from rivulet.operators.time_windows import sessions, slide, with_watermark_before

EPOCH = dt.datetime(2024, 1, 1)


def keyed_rows(n=400, seed=7):
    """(seq, key, val): key 'hot' holds most rows, some keys and values are null."""
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        key = rng.choice(["hot"] * 6 + ["a", "b", None])
        val = None if rng.random() < 0.1 else rng.randint(-50, 50)
        rows.append((seq, key, val))
    rng.shuffle(rows)
    return rows


def brute_running(rows, inclusive):
    out = {}
    state = {}
    for seq, key, val in sorted(rows):
        s = state.setdefault(key, {"sum": None, "count": 0, "max": None})
        before = dict(s)
        if val is not None:
            s["sum"] = val if s["sum"] is None else s["sum"] + val
            s["max"] = val if s["max"] is None else max(s["max"], val)
        s["count"] += 1
        out[seq] = s.copy() if inclusive else before
    return out


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_matches_brute_force(spark, inclusive):
    rows = keyed_rows()
    df = spark.createDataFrame(rows, "seq long, key string, val int")
    got = running(
        df, {"s": ("sum", "val"), "c": ("count", None), "m": ("max", "val")}, ["seq"], ["key"], inclusive=inclusive, width=7
    ).collect()
    want = brute_running(rows, inclusive)
    assert len(got) == len(rows)
    for r in got:
        w = want[r["seq"]]
        assert (r["s"], r["c"], r["m"]) == (w["sum"], w["count"], w["max"]), r


def test_running_without_keys_spans_buckets(spark):
    rows = [(seq, "x", seq % 3) for seq in range(100)]
    df = spark.createDataFrame(rows, "seq long, key string, val int")
    got = {r["seq"]: r["s"] for r in running(df, {"s": ("sum", "val")}, ["seq"], width=4).collect()}
    total = 0
    for seq in range(100):
        total += seq % 3
        assert got[seq] == total


def test_running_rejects_text_order(spark):
    df = spark.createDataFrame([("a", 1)], "name string, val int")
    with pytest.raises(TypeError):
        running(df, {"s": ("sum", "val")}, ["name"])


def test_global_rank_is_a_permutation_in_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 20), i) for i in range(300)]
    df = spark.createDataFrame(rows, "score int, id int")
    got = global_rank(df, [F.col("score").desc(), F.col("id")], num_partitions=5).collect()
    ranked = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 301))
    assert [(r["score"], r["id"]) for r in ranked] == sorted(rows, key=lambda t: (-t[0], t[1]))


def test_count_window_fires_only_full_windows(spark):
    rows = keyed_rows(250, seed=11)
    df = spark.createDataFrame(rows, "seq long, key string, val int")
    got = count_window(df, 3, ["seq"], [F.sum("val").alias("total"), F.min_by("seq", "seq").alias("first")], ["key"], width=5)
    got = sorted((r["key"] or "", r["window_no"], r["total"], r["first"]) for r in got.collect())
    want = []
    per_key = {}
    for seq, key, val in sorted(rows):
        per_key.setdefault(key, []).append((seq, val))
    for key, items in per_key.items():
        for w in range(len(items) // 3):
            chunk = items[3 * w : 3 * w + 3]
            vals = [v for _, v in chunk if v is not None]
            want.append((key or "", w, sum(vals) if vals else None, chunk[0][0]))
    assert got == sorted(want)


def test_count_window_rejects_empty_size(spark):
    df = spark.createDataFrame([(1, 1)], "seq long, val int")
    with pytest.raises(ValueError):
        count_window(df, 0, ["seq"], [F.sum("val")])


def test_sessions_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        key = rng.choice(["hot", "hot", "hot", "cold", None])
        t = EPOCH + dt.timedelta(seconds=rng.choice([0, 1, 2, 5, 6, 13, 14, 30, 31, 37]) + 60 * rng.randint(0, 3))
        rows.append((key, t, rng.randint(1, 9)))
    df = spark.createDataFrame(rows, "key string, t timestamp, cnt int")
    got = sessions(df, "t", 5, {"total": ("sum", "cnt"), "n": ("count", None)}, ["key"], width=3_000_000)
    got = sorted((r["key"] or "", r["session_start"], r["session_end"], r["total"], r["n"]) for r in got.collect())

    want = []
    per_key = {}
    for key, t, cnt in rows:
        per_key.setdefault(key, []).append((t, cnt))
    for key, items in per_key.items():
        items.sort()
        start, last, total, n = None, None, 0, 0
        for t, cnt in items:
            if last is not None and (t - last).total_seconds() > 5:
                want.append((key or "", start, last + dt.timedelta(seconds=5), total, n))
                start, total, n = None, 0, 0
            start = start or t
            last, total, n = t, total + cnt, n + 1
        want.append((key or "", start, last + dt.timedelta(seconds=5), total, n))
    assert got == sorted(want)


def test_slide_panes_equal_spark_window(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), EPOCH + dt.timedelta(milliseconds=rng.randint(0, 40_000)), rng.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "key string, t timestamp, cnt int")
    got = slide(df, "t", 10, 2, {"total": ("sum", "cnt"), "top": ("max", "cnt")}, ["key"])
    w = F.window("t", "10 seconds", "2 seconds")
    want = df.groupBy("key", w.alias("w")).agg(F.sum("cnt").alias("total"), F.max("cnt").alias("top"))
    want = want.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "top")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_sliding_windows_are_the_same_when_rows_are_shared_by_runs(spark):
    """Rows around both ends of a run of windows, repeated ones, null keys and a null time."""
    times = [EPOCH + dt.timedelta(seconds=s) for s in (0, 0, 1.5, 9, 70, 79.999, 80, 81, 88, 90, 400)] + [None]
    rows = [(key, t, 3) for t in times for key in ("a", "b", None)]
    df = spark.createDataFrame(rows, "key string, t timestamp, cnt long")
    aggs = {"n": ("count", None), "total": ("sum", "cnt")}
    shared, plain = (sorted(map(repr, slide(df, "t", 10, 2, aggs, ["key"], rows=n).collect())) for n in (len(rows), None))
    assert shared == plain and len(plain) == 3 * 30


def test_watermark_before_each_row(spark):
    times = [5, 3, 9, 1, 12, 12, 4]
    rows = [(i, EPOCH + dt.timedelta(seconds=s)) for i, s in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, t timestamp")
    got = {r["seq"]: r["prior_watermark"] for r in with_watermark_before(df, "t", ["seq"], 2.0, width=2).collect()}
    top = None
    for i, s in enumerate(times):
        assert got[i] == (None if top is None else EPOCH + dt.timedelta(seconds=top - 2))
        top = s if top is None else max(top, s)


def test_shallow_merge_last_value_wins(spark):
    records = [
        ("u1", 1, '{"a": 1, "b": "x"}'),
        ("u1", 2, '{"b": null, "c": [1, 2]}'),
        ("u1", 3, "not json"),
        ("u1", 4, '{"a": {"deep": true}}'),
        ("u2", 1, "[1, 2]"),
        ("u2", 2, None),
        (None, 1, '{"k": "v"}'),
    ]
    df = spark.createDataFrame(records, "uid string, ord int, data string")
    got = {r["uid"]: r["merged"] for r in shallow_merge(df, ["uid"], F.col("ord")).select("uid", F.to_json("merged").alias("merged")).collect()}
    assert json.loads(got["u1"]) == {"a": {"deep": True}, "b": None, "c": [1, 2]}
    assert json.loads(got["u2"]) == {}
    assert json.loads(got[None]) == {"k": "v"}


def test_first_per_id_keeps_order_and_null_ids(spark):
    df = spark.sql(
        "SELECT array(named_struct('coupon_id', 3L, 'v', 1), named_struct('coupon_id', 1L, 'v', 2), "
        "named_struct('coupon_id', 3L, 'v', 3), named_struct('coupon_id', CAST(NULL AS BIGINT), 'v', 4), "
        "named_struct('coupon_id', CAST(NULL AS BIGINT), 'v', 5)) AS c"
    )
    got = df.select(first_per_id(F.col("c")).alias("c")).first()["c"]
    assert [(e["coupon_id"], e["v"]) for e in got] == [(3, 1), (1, 2), (None, 4), (None, 5)]


@pytest.mark.parametrize(
    "text,want",
    [
        ("a  b ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("   ", []),
        ("one", ["one"]),
        (None, None),
    ],
)
def test_split_keeps_inner_and_leading_empties(spark, text, want):
    df = spark.createDataFrame([(text,)], "line string")
    assert df.select(split_keep_inner("line").alias("p")).first()["p"] == want


def test_parse_delimited_quarantine_and_strict(spark):
    # Order lines made up for the test, with malformed ones.
    lines = ["1,apple,2.5", "2,pear", "x,plum,1.0", "3,fig, 4.0 ", None, "4,kiwi,abc", "5,lime,1,extra"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id int, line string")
    fields = [("id", "long"), ("name", "string"), ("price", "double")]
    good, bad = parse_delimited(df, fields, keep=("line_id",))
    assert sorted(tuple(r) for r in good.collect()) == [(0, 1, "apple", 2.5), (3, 3, "fig", 4.0), (6, 5, "lime", 1.0)]
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {1: "too_few_fields", 2: "bad_number:id", 4: "null_line", 5: "bad_number:price"}
    strict, none = parse_delimited(df, fields, mode="strict")
    assert none is None
    with pytest.raises(Exception, match="bad record"):
        strict.collect()


def test_parse_delimited_rejects_unknown_mode(spark):
    df = spark.createDataFrame([("1",)], "line string")
    with pytest.raises(ValueError):
        parse_delimited(df, [("id", "long")], mode="lenient")


def test_retract_changelog_replays_to_final_counts(spark):
    occ = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1), (None, 1), (None, 2)], "word string, k long")
    log = retract_changelog(occ, ["word"]).collect()
    state = {}
    for r in sorted(log, key=lambda r: (r["word"] or "", r["change_no"])):
        state[r["word"]] = state.get(r["word"], 0) + (r["count"] if r["is_add"] else -r["count"])
    assert state == {"a": 3, "b": 1, None: 2}
    assert sorted((r["word"] or "", r["change_no"]) for r in log) == [("", 1), ("", 2), ("", 3), ("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1)]
    ups = sorted((r["word"] or "", r["version"], r["count"]) for r in upsert_changelog(occ, ["word"]).collect())
    assert ups == [("", 1, 1), ("", 2, 2), ("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 1)]


def test_unknown_column_is_an_analysis_error(spark):
    df = spark.createDataFrame([(1, 1)], "seq long, val int")
    with pytest.raises(AnalysisException):
        running(df, {"s": ("sum", "missing")}, ["seq"]).collect()


def test_closest_items_equal_brute_force(spark, monkeypatch):
    """Many small tiles, buckets and steps; one holder has every item, and some rows are repeated or hold a null."""
    made = random.Random(3)
    held = [("all", f"i{n}") for n in range(40)] + [(f"h{made.randrange(60)}", f"i{int(made.random() ** 2 * 40)}") for _ in range(500)]
    monkeypatch.setattr(overlap, "TASK_ROWS", 50)
    df = spark.createDataFrame([*held, *held[:30], (None, "i1"), ("h1", None)], "who string, what string")
    found = sorted(map(tuple, overlap.closest_items(df, "who", "what", 7, tile_items=12).collect()))
    holders = {}
    for who, what in held:
        holders.setdefault(what, set()).add(who)
    expected = []
    for a, x in holders.items():
        others = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in holders.items() if a != b and x & y)
        expected += [(a, rank, b, common, -overlapping) for rank, (overlapping, b, common) in enumerate(others[:7], 1)]
    assert found == sorted(expected)
    assert overlap.closest_items(df.limit(0), "who", "what", 7).count() == 0


def test_common_holders_are_counted_in_steps(monkeypatch):
    monkeypatch.setattr(overlap, "STEP_PAIRS", 3)
    x = np.array([[1, 1, 2, 5, 7], [0, 1, 0, 2, 1]])
    y = np.array([[7, 1, 2, 1, 1, 9], [1, 0, 0, 1, 2, 0]])
    expected = np.zeros((3, 3), int)
    for holder, item in x.T:
        for other, second in y.T:
            expected[item, second] += holder == other
    assert (overlap.count_common(*x, *y, (3, 3)) == expected).all()
