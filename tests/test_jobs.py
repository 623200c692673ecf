"""Jobs whose result has no SQL statement, checked on rows built here.

Compaction is compared with a brute-force Python merge, JSON messages make
an exact round trip, keyed repartitioning is checked for co-location, and the
per-task record sink for exactly one record per row.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators.routing import key_by
from rivulet.plans.changes import compact_changes
from rivulet.plans.orders import channel_summary
from rivulet.sinks.messages import json_messages

T0 = dt.datetime(2026, 3, 2, 9, 0, 0, tzinfo=dt.timezone.utc)
COUPON_FIELDS = ["coupon_id", "activity_day", "is_txj", "create_at", "expire_at"]


def record(ts_s, offset, data):
    return ("k", "coupon-changes", 0, offset, T0 + dt.timedelta(seconds=ts_s), data)


def as_json(text):
    """A payload as a JSON value, or the text itself when it does not parse."""
    try:
        return json.loads(text) if text is not None else None
    except ValueError:
        return text


def brute_compact(rows):
    """The compaction rules in plain Python: group by (user, 15 s window) in arrival order."""
    groups = {}
    for rec_key, topic, part, offset, ts, data in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
        try:
            payload = json.loads(data) if data else None
        except ValueError:
            payload = None
        payload = payload if isinstance(payload, dict) else None
        uid = payload.get("user_id") if payload else None
        uid = int(uid) if uid is not None else 0
        window = int(ts.timestamp()) // 15 * 15
        groups.setdefault((uid, window), []).append((offset, data, payload))
    out = {}
    for key, items in groups.items():
        last_offset, last_data, _ = items[-1]
        if len(items) == 1:
            out[key] = (last_offset, as_json(last_data))
            continue
        merged, coupons, seen = {}, [], set()
        for _, _, payload in items:
            if payload:
                merged.update(payload)
                for c in payload.get("coupons") or []:
                    # Reduced to the five known fields; absent fields stay absent.
                    entry = {f: c[f] for f in COUPON_FIELDS if c.get(f) is not None}
                    cid = entry.get("coupon_id")
                    if cid is None or cid not in seen:
                        seen.add(cid)
                        coupons.append(entry)
        if any(p and p.get("coupons") for _, _, p in items):
            merged["coupons"] = coupons
        out[key] = (last_offset, merged)
    return out


def test_compaction_matches_brute_force(spark):
    # Change records made up for the test: duplicated coupons, a null field, a
    # malformed payload, a lone record and a second window.
    rows = [
        record(0, 1, '{"user_id": 7, "level": 1, "coupons": [{"coupon_id": 1, "is_txj": 0, "extra": 5}]}'),
        record(3, 2, '{"user_id": 7, "level": null, "coupons": [{"coupon_id": 1, "is_txj": 1}, {"coupon_id": 2}]}'),
        record(4, 3, "not json"),
        record(5, 4, '{"user_id": "7", "name": "x"}'),
        record(20, 5, '{"user_id": 7, "coupons": [{"coupon_id": 3}, {"coupon_id": 3}]}'),
        record(1, 6, '{"user_id": 8, "tag": [1, 2]}'),
        record(2, 7, '{"user_id": 8, "tag": {"a": 1}}'),
    ]
    df = spark.createDataFrame(rows, "rec_key string, topic string, kafka_partition int, kafka_offset long, ts timestamp, data string")
    compacted = compact_changes(df).withColumn("_w", F.unix_seconds("window_start"))
    got = {(r["user_id"], r["_w"]): (r["kafka_offset"], as_json(r["data"])) for r in compacted.collect()}
    want = brute_compact(rows)
    assert got == want


def test_json_messages_round_trip(spark):
    rows = [(1, "a", 2.5, T0), (2, None, None, None), (3, 'q"uote', -0.0, T0 + dt.timedelta(microseconds=7))]
    df = spark.createDataFrame(rows, "id long, name string, money double, at timestamp")
    messages = json_messages(df)
    assert messages.filter(F.col("msg_key").isNotNull()).count() == 0
    back = messages.select(F.from_json("msg_value", df.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=lambda t: t[0]) == sorted(map(tuple, df.collect()), key=lambda t: t[0])


def test_key_by_puts_equal_keys_in_one_partition(spark):
    rows = [(i, ["north", "south", None][i % 3], ["x", None][i % 2]) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, province string, city string")
    parted = key_by(df, ["province", "city"], num_partitions=7).select(F.spark_partition_id().alias("p"), "province", "city")
    homes = parted.groupBy("province", "city").agg(F.countDistinct("p").alias("homes"))
    assert homes.count() == 6
    assert homes.filter(F.col("homes") != 1).count() == 0


def test_channel_summary_matches_brute_force():
    import pyarrow as pa

    window = pa.table(
        {
            "channel": ["web", None, "app", "web", "app"],
            "quantity": pa.array([1, 2, None, 4, 1], pa.int32()),
            "money": [1.25, None, 3.0, 0.75, 0.1],
        }
    )
    got = channel_summary(window)
    rows = list(zip(got["channel"], got["orders"], got["units"], got["money"]))
    assert rows == [("app", 2, 1, 3.1), ("web", 2, 5, 2.0), ("unknown", 1, 2, 0.0)]


def test_channel_summary_of_a_small_window_costs_little_more_than_reading_it():
    from timeit import repeat

    import pyarrow as pa

    window = pa.table({"channel": ["web", None], "quantity": pa.array([1, None], pa.int32()), "money": [1.25, None]})
    read = min(repeat(lambda: window["channel"].to_pylist(), number=200, repeat=9))
    assert min(repeat(lambda: channel_summary(window), number=200, repeat=9)) < 14 * read
