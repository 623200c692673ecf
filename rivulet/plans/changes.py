"""Jobs over user change records from a topic: windowed compaction, whole-stream
profile merge and coupon de-duplication.

Input is the ``change_records`` table (``rec_key``, ``topic``,
``kafka_partition``, ``kafka_offset``, ``ts``, ``data``). Records are ordered
by ``(ts, kafka_partition, kafka_offset)``; ``data`` is a JSON object with open
keys (see :mod:`rivulet.operators.merge`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.merge import coupons_of, first_per_id, merged_coupons, merged_json, shallow_merge, user_id_of
from rivulet.operators.ordered import running
from rivulet.operators.time_windows import window_start
from rivulet.plans.messages import cdc_events, counts_as_change
from rivulet.session import materialize, work_dir
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import runner


def record_order():
    """Arrival order of change records."""
    return F.struct("ts", "kafka_partition", "kafka_offset")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_records")


def compact_changes(records: DataFrame, size_s: int = 15) -> DataFrame:
    """One compacted record per user and ``size_s`` window of ``ts``.

    A window with one record passes it through unchanged. Otherwise the
    envelope comes from the last record, payloads merge shallowly (last value
    per key wins, explicit nulls included) and, when any record carries coupon
    entries, coupons are concatenated with the first entry per id kept.
    """
    keyed = records.withColumns({"user_id": user_id_of("data"), "window_start": window_start("ts", size_s)})
    groups = ["user_id", "window_start"]
    envelope = keyed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("rec_key", "topic", "kafka_partition", "kafka_offset", "data"), record_order()).alias("_last"),
    )
    merged = shallow_merge(keyed, groups, record_order())
    coupons = merged_coupons(keyed, groups, record_order())
    joined = envelope.join(merged, groups, "left").join(coupons, groups, "left")
    data = F.when(F.col("_n") == 1, F.col("_last.data")).otherwise(merged_json(F.col("merged"), F.col("coupons")))
    return joined.select(
        *groups, "_last.rec_key", "_last.topic", "_last.kafka_partition", "_last.kafka_offset", data.alias("data")
    )


def coupon_change_compaction(spark: SparkSession, folder: str, size_s: int = 15) -> DataFrame:
    """Change messages read as a stream; one compacted message per user and 15 s window.

    Each micro-batch lands in a table; the compaction runs over the landed
    records, so a window that spans micro-batches is compacted as a whole.
    """
    base = work_dir(spark, "coupon_change_compaction")
    landed = runner.run_append(stream_table(spark, folder, "change_records"), f"{base}/records", f"{base}/checkpoint")
    compacted = compact_changes(spark.read.parquet(landed), size_s)
    compacted.write.mode("errorifexists").parquet(f"{base}/compacted")
    return spark.read.parquet(f"{base}/compacted")


def user_profile_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Shallow merge of all payloads of each user over the whole stream, with the record count."""
    records = _records(spark, folder).withColumn("user_id", user_id_of("data"))
    counts = records.groupBy("user_id").agg(F.count(F.lit(1)).alias("records"))
    merged = shallow_merge(records, ["user_id"], record_order())
    return counts.join(merged, "user_id").select("user_id", "records", F.to_json("merged").alias("profile"))


def dedupe_coupons(spark: SparkSession, folder: str) -> DataFrame:
    """Per message with a non-empty coupons array: the array without repeated coupon ids."""
    records = _records(spark, folder).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    with_coupons = records.select("topic", "kafka_partition", "kafka_offset", coupons_of("data").alias("_all"))
    with_coupons = with_coupons.filter(F.size("_all") > 0).withColumn("coupons", first_per_id(F.col("_all")))
    return with_coupons.select(
        "topic", "kafka_partition", "kafka_offset", (F.size("_all") - F.size("coupons")).cast("int").alias("removed"), "coupons"
    )


def coupon_wallet(records: DataFrame) -> DataFrame:
    """Every coupon that each user has received, as its first entry describes it, with when it was first and last seen."""
    entries = records.select(user_id_of("data").alias("user_id"), "ts", "topic", "kafka_partition", "kafka_offset", F.posexplode(coupons_of("data")).alias("_i", "c"))
    first = F.min_by("c", F.struct("ts", "topic", "kafka_partition", "kafka_offset", "_i")).alias("c")
    coupons = entries.where("c.coupon_id is not null").groupBy("user_id", F.col("c.coupon_id").alias("coupon_id")).agg(
        first, F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    return coupons.select(
        "user_id", "coupon_id", "c.activity_day", "c.is_txj", F.timestamp_millis("c.create_at").alias("create_at"),
        F.timestamp_millis("c.expire_at").alias("expire_at"), "first_seen", "last_seen",
    )


def user_coupon_wallet(spark: SparkSession, folder: str) -> DataFrame:
    """The coupons of all users, from the whole stream of change messages."""
    return coupon_wallet(_records(spark, folder))


def coupon_expiry_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Coupons created, expiring and open on each day, and the users who hold open ones.

    A user becomes a holder on the day when their open coupons rise above zero and stops being one when they are back at
    zero, so holders add up from day to day without a list of users.
    """
    day = lambda name: F.date_from_unix_date(F.floor(F.unix_millis(name) / F.lit(86_400_000)).cast("int"))
    dated = coupon_wallet(_records(spark, folder)).where("expire_at >= create_at")
    ends = F.explode(F.array(F.struct(day("create_at").alias("day"), F.lit(1).alias("created"), F.lit(0).alias("expired")),
                             F.struct(day("expire_at").alias("day"), F.lit(0).alias("created"), F.lit(1).alias("expired"))))
    per_user = dated.select("user_id", ends.alias("e")).groupBy("user_id", "e.day").agg(F.sum("e.created").alias("created"), F.sum("e.expired").alias("expired"))
    # A row per user and day here, and one per day below.
    held = F.sum(F.col("created") - F.col("expired")).over(Window.partitionBy("user_id").orderBy("day"))
    change = (held > 0).cast("int") - (held - F.col("created") + F.col("expired") > 0).cast("int")
    days = per_user.withColumn("change", change).groupBy("day").agg(F.sum("created").alias("created"), F.sum("expired").alias("expired"), F.sum("change").alias("change"))
    so_far = Window.orderBy("day")
    return days.select(
        "day", "created", "expired", F.sum(F.col("created") - F.col("expired")).over(so_far).alias("open_coupons"), F.sum("change").over(so_far).alias("holders")
    )


def coupon_changes_with_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each coupon change message with its user's record as it stood when the message arrived.

    Messages and user events stand in one order of time, and a running maximum hands each message the last event before it, so
    no message is joined with a user's whole history, and the messages of a busy user are spread over many tasks.
    """
    messages = _records(spark, folder).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    messages = messages.select(user_id_of("data").alias("user_id"), "ts", F.lit(1).alias("_kind"), F.struct("topic", "kafka_partition", "kafka_offset", "data").alias("m"))
    events = cdc_events(read_table(spark, folder, "bus_messages"), "ts").where(counts_as_change())
    events = events.select(F.col("id").alias("user_id"), "ts", F.lit(0).alias("_kind"), F.struct("kafka_partition", "kafka_offset", "op", "after").alias("e"))
    together = materialize(messages.unionByName(events, allowMissingColumns=True))
    found = running(together, {"_user": ("max", "e")}, ["ts", "_kind"], ["user_id"]).where("_kind = 1")
    state = F.when(F.col("_user").isNull(), "unknown").when(F.col("_user.op") == "d", "deleted").otherwise("known")
    known = lambda name: F.when(F.col("user_state") == "known", F.col(f"_user.after.{name}")).alias(name)
    return found.withColumn("user_state", state).select(
        "m.topic", "m.kafka_partition", "m.kafka_offset", "ts", "user_id", "user_state", known("mobile"), known("uuid"), known("created_at"), "m.data"
    )


# ------------------------------------------------------- SQL of the results

DEDUPE_COUPONS_SQL = (
    "WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, "
    "CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN from_json(json_extract(data, '$.coupons'), "
    "'[{\"coupon_id\":\"BIGINT\",\"activity_day\":\"INTEGER\",\"is_txj\":\"INTEGER\",\"create_at\":\"BIGINT\",\"expire_at\":\"BIGINT\"}]') END AS c "
    "FROM change_records), "
    "k AS (SELECT *, list_filter(c, lambda x, i: x.coupon_id IS NULL OR list_position(list_transform(c, lambda y: y.coupon_id), x.coupon_id) = i) AS kept "
    "FROM m WHERE len(c) > 0) "
    "SELECT topic, kafka_partition, kafka_offset, CAST(len(c) - len(kept) AS INTEGER) AS removed, kept AS coupons FROM k"
)

_PARSED = (
    "SELECT * EXCLUDE (j), CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS j FROM change_records)"
)
_USER = "coalesce(TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT), 0) AS user_id"

_ENTRIES = (
    f"SELECT *, unnest(c) AS x, unnest(range(len(c))) AS i FROM (SELECT ts, topic, kafka_partition, kafka_offset, {_USER}, "
    "from_json(json_extract(j, '$.coupons'), "
    "'[{\"coupon_id\":\"BIGINT\",\"activity_day\":\"INTEGER\",\"is_txj\":\"INTEGER\",\"create_at\":\"BIGINT\",\"expire_at\":\"BIGINT\"}]') AS c "
    f"FROM ({_PARSED}))"
)

USER_COUPON_WALLET_SQL = (
    "SELECT user_id, x.coupon_id AS coupon_id, first(x.activity_day ORDER BY ts, topic, kafka_partition, kafka_offset, i) AS activity_day, "
    "first(x.is_txj ORDER BY ts, topic, kafka_partition, kafka_offset, i) AS is_txj, "
    "make_timestamptz(1000 * first(x.create_at ORDER BY ts, topic, kafka_partition, kafka_offset, i)) AS create_at, "
    "make_timestamptz(1000 * first(x.expire_at ORDER BY ts, topic, kafka_partition, kafka_offset, i)) AS expire_at, "
    f"min(ts) AS first_seen, max(ts) AS last_seen FROM ({_ENTRIES}) WHERE x.coupon_id IS NOT NULL GROUP BY 1, 2"
)

COUPON_EXPIRY_CALENDAR_SQL = (
    f"WITH w AS (SELECT user_id, CAST(create_at AS DATE) AS c, CAST(expire_at AS DATE) AS e FROM ({USER_COUPON_WALLET_SQL}) WHERE expire_at >= create_at), "
    "d AS (SELECT c AS day FROM w UNION SELECT e FROM w) "
    "SELECT day, count(*) FILTER (c = day) AS created, count(*) FILTER (e = day) AS expired, count(*) FILTER (c <= day AND e > day) AS open_coupons, "
    "count(DISTINCT CASE WHEN c <= day AND e > day THEN user_id END) AS holders FROM d, w GROUP BY day"
)

COUPON_CHANGES_WITH_USER_SQL = (
    "WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * EXCLUDE (j), "
    f"{_USER} FROM ({_PARSED})), "
    "e AS (SELECT ts AS since, kafka_partition AS p, kafka_offset AS o, json_extract_string(msg_value, '$.payload.op') AS op, "
    "json_extract(msg_value, '$.payload.after') AS after, "
    "CAST(coalesce(json_extract(msg_value, '$.payload.after.id'), json_extract(msg_value, '$.payload.before.id')) AS BIGINT) AS id "
    "FROM bus_messages WHERE topic = 'users-cdc'), "
    "u AS (SELECT m.topic, m.kafka_partition, m.kafka_offset, arg_max({'op': op, 'after': after}, (p, o)) AS last FROM m JOIN e ON e.id = m.user_id AND since <= ts "
    "WHERE op = 'd' OR (op IN ('c', 'r', 'u') AND json_type(after) = 'OBJECT') GROUP BY ALL), "
    "j AS (SELECT m.*, CASE WHEN last IS NULL THEN 'unknown' WHEN last.op = 'd' THEN 'deleted' ELSE 'known' END AS user_state, "
    "CASE WHEN last.op <> 'd' THEN last.after END AS after FROM m LEFT JOIN u USING (topic, kafka_partition, kafka_offset)) "
    "SELECT topic, kafka_partition, kafka_offset, ts, user_id, user_state, json_extract_string(after, '$.mobile') AS mobile, "
    "json_extract_string(after, '$.uuid') AS uuid, CAST(json_extract(after, '$.created_at') AS BIGINT) AS created_at, data FROM j"
)
