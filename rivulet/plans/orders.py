"""Jobs over the order stream: rolling totals, count windows, event-time
windows with watermarks, SQL over views, user functions, address enrichment
and JSON publishing.

Input is the ``shop_orders`` table. Arrival order is ``(arrived_at, seq)``;
a row delivered twice is an exact copy with the same ``seq``. Money is held
in whole cents, so totals are summed as decimals and only then turned into
doubles: the result does not depend on the order of addition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.ip import register_ip_location
from rivulet.functions.times import epoch_text_from_local, format_epoch_ms
from rivulet.operators.count_windows import count_window
from rivulet.operators.enrich import ip_number, range_lookup
from rivulet.operators.ordered import bucket_width, running
from rivulet.operators.routing import key_by
from rivulet.operators.time_windows import (
    drop_late_tumble,
    event_time,
    plus_seconds,
    slide_kept_windows,
    window_start,
    with_watermark,
    with_watermark_before,
)
from rivulet.operators.user import apply_per_group
from rivulet.session import work_dir
from rivulet.sinks.messages import publish_json
from rivulet.sources.tables import read_table, table_path

ARRIVAL = ["arrived_at", "seq"]
MONEY = "decimal(20,2)"


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def money_sum(col: Column | str = "money") -> Column:
    """Exact total of cent amounts as a double; null when every value is null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.sum(col.cast(MONEY)).cast("double")


def with_event_time(orders: DataFrame) -> DataFrame:
    return orders.withColumn("event_time", event_time("event_ms"))


def kept_rows(orders: DataFrame, size_s: float, delay_s: float) -> DataFrame:
    """Rows not dropped as late from their tumbling window (arrival order, given delay)."""
    timed = with_watermark_before(with_event_time(orders), "event_time", ARRIVAL, delay_s)
    return drop_late_tumble(timed, "event_time", size_s)


# ----------------------------------------------------------- rolling values


def running_money_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling money total per (province, city) in seq order, one row per order."""
    out = running(_orders(spark, folder), {"_run": ("sum", F.col("money").cast(MONEY))}, ["seq"], ["province", "city"])
    return out.select("seq", "province", "city", "money", F.col("_run").cast("double").alias("running_money"))


def fold_item_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """One row: map of pid -> total quantity over the whole stream, and the row count.

    Quantities are summed per product first (partial aggregation), so the
    final single group holds one entry per product, which is the output.
    """
    per_item = _orders(spark, folder).groupBy("pid").agg(
        F.sum("quantity").alias("_q"), F.count(F.lit(1)).alias("_n")
    )
    entry = F.when(F.col("_q").isNotNull(), F.struct(F.col("pid"), F.col("_q").cast("long")))
    return per_item.agg(
        F.map_from_entries(F.collect_list(entry)).alias("histogram"), F.sum("_n").cast("long").alias("rows")
    )


# ------------------------------------------------------------ count windows


def _pair_windows(spark: SparkSession, folder: str, user: Column) -> DataFrame:
    out = count_window(
        _orders(spark, folder), 2, ["seq"], [user.alias("uid"), F.sum("quantity").cast("long").alias("total")], ["province"]
    )
    return out.select("province", "window_no", "uid", "total")


def count_window_first_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per two orders of a province: the first order's user and the total quantity."""
    return _pair_windows(spark, folder, F.min_by("uid", "seq"))


def count_window_last_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per two orders of a province: the last order's user and the total quantity.

    The whole window is available to the function, as in a process-window
    function; here it picks the user of the last row.
    """
    return _pair_windows(spark, folder, F.max_by("uid", "seq"))


# ---------------------------------------------------- watermarks, lateness


def assign_watermark(spark: SparkSession, folder: str, delay_s: float = 2.0) -> DataFrame:
    """Event time of every order and the watermark after it (max event time so far minus delay)."""
    out = with_watermark(with_event_time(_orders(spark, folder)), "event_time", ARRIVAL, delay_s)
    return out.select("seq", "event_time", "watermark")


def late_row_audit(spark: SparkSession, folder: str, size_s: float = 5.0, delay_s: float = 2.0) -> DataFrame:
    """Every order with its 5 s event-time window, the watermark before it and whether it is late."""
    timed = with_watermark_before(with_event_time(_orders(spark, folder)), "event_time", ARRIVAL, delay_s)
    start = window_start("event_time", size_s)
    late = F.col("prior_watermark").isNotNull() & (
        F.unix_micros("prior_watermark") >= F.unix_micros(start) + F.lit(int(size_s * 1_000_000) - 1000)
    )
    return timed.select("seq", start.alias("window_start"), "prior_watermark", late.alias("is_late"))


# -------------------------------------------------------- SQL over views


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """Name the columns of the orders, register a view, query it with SQL."""
    named = _orders(spark, folder).selectExpr("event_ms AS time_ms", "uid", "pid", "money")
    named.createOrReplaceTempView("t_orders")
    return spark.sql("SELECT uid, pid, money FROM t_orders WHERE money IS NOT NULL")


def sql_hop_window_money(spark: SparkSession, folder: str, size_s: int = 10, slide_s: int = 2) -> DataFrame:
    """SQL money total per user over event-time windows of 10 s every 2 s, with the window end.

    A row counts in each of its windows that the watermark before it (delay
    0) has not yet closed. Hardly any two orders share a user and window, so the
    orders themselves are dealt out, among as many tasks as their number asks for.
    """
    orders = with_event_time(_orders(spark, folder))
    width = bucket_width(orders, ARRIVAL[0])
    timed = with_watermark_before(orders, "event_time", ARRIVAL, 0.0, width=width)
    kept = slide_kept_windows(timed, "event_time", size_s, slide_s)
    kept = kept.select("uid", "money", "window_start").repartition(width.tasks, "uid", "window_start")
    kept.createOrReplaceTempView("t_hop_orders")
    return spark.sql(
        f"""
        SELECT uid,
               window_start + INTERVAL {int(size_s)} SECONDS AS window_end,
               CAST(SUM(CAST(money AS {MONEY})) AS DOUBLE) AS total
        FROM t_hop_orders
        GROUP BY uid, window_start
        """
    )


def table_tumble_window_money(spark: SparkSession, folder: str, size_s: int = 10) -> DataFrame:
    """Money per user per 10 s event-time window with start, end and row time (end - 1 ms)."""
    kept = kept_rows(_orders(spark, folder), size_s, 0.0)
    grouped = kept.groupBy("uid", window_start("event_time", size_s).alias("window_start")).agg(money_sum().alias("total"))
    end = plus_seconds("window_start", size_s)
    return grouped.select(
        "uid", "window_start", end.alias("window_end"), plus_seconds(end, -0.001).alias("rowtime"), "total"
    )


def window_collect_orders(spark: SparkSession, folder: str, size_s: int = 10) -> DataFrame:
    """All orders of a user in a 10 s arrival-time window, as a list sorted by seq."""
    orders = _orders(spark, folder)
    grouped = orders.groupBy("uid", window_start("arrived_at", size_s).alias("window_start")).agg(
        F.sort_array(F.collect_list(F.struct("seq", "pid", "money"))).alias("orders")
    )
    return grouped.select(
        "uid", "window_start", plus_seconds("window_start", size_s).alias("window_end"),
        F.size("orders").cast("long").alias("size"), "orders",
    )


def channel_summary(window: pa.Table) -> dict:
    """A user window function: one row per sales channel with orders, units and money, largest first.

    Money is summed in whole cents, so totals are exact. Windows are usually
    a handful of rows, for which a plain loop costs far less than the fixed
    cost of numpy's or Arrow's grouping.
    """
    quantity = window["quantity"].to_numpy().tolist()
    cents = np.rint(window["money"].to_numpy() * 100.0).tolist()
    found: dict[str, list] = {}
    for channel, units, money in zip(window["channel"].to_pylist(), quantity, cents):
        total = found.setdefault("unknown" if channel is None else channel, [0, 0, 0.0])
        total[0] += 1
        # A null arrives as NaN, the one number that differs from itself.
        total[1] += int(units) if units == units else 0
        total[2] += money if money == money else 0.0
    ranked = sorted(found.items(), key=lambda item: (-item[1][2], item[0]))
    return {
        "channel": [channel for channel, _ in ranked],
        "orders": [total[0] for _, total in ranked],
        "units": [total[1] for _, total in ranked],
        "money": [total[2] / 100.0 for _, total in ranked],
    }


def window_apply_user_function(spark: SparkSession, folder: str, size_s: int = 10) -> DataFrame:
    """A user function over all orders of a user and 10 s arrival window, emitting any number of rows.

    The function here, :func:`channel_summary`, summarises the window per
    sales channel. Each call sees one user's orders of one window.
    """
    orders = _orders(spark, folder).withColumn("window_start", window_start("arrived_at", size_s))
    orders = orders.select("uid", "window_start", "channel", "quantity", "money")
    return apply_per_group(
        orders, ["uid", "window_start"], channel_summary,
        "uid string, window_start timestamp, channel string, orders long, units long, money double",
    )


# ------------------------------------------------------------------ misc


def key_by_repartition(spark: SparkSession, folder: str, keys=("province", "city")) -> DataFrame:
    """Hash-partition orders by their keys; every row with its partition id."""
    parted = key_by(_orders(spark, folder).select("seq", "province", "city"), list(keys))
    return parted.select(F.spark_partition_id().alias("partition_id"), "seq", "province", "city")


def timestamp_format(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every order as a timestamp and as 'yyyy-MM-dd HH:mm:ss.SSS' text (UTC)."""
    return _orders(spark, folder).select(
        "seq", event_time("event_ms").alias("event_time"), format_epoch_ms("event_ms").alias("event_text")
    )


def timestamp_to_epoch(raw: DataFrame) -> DataFrame:
    """Read ``raw`` 'yyyyMMddHHmmss' text as UTC+8 local time, add 8 hours, epoch seconds as text."""
    return raw.select("raw", epoch_text_from_local("raw").alias("epoch_text"))


class SeededTotal:
    """A user aggregate: accumulator starts at ``seed``, adds values, merges by adding excess over the seed."""

    def __init__(self, seed: int = 1000):
        self.seed = seed

    def register(self, spark: SparkSession, name: str = "seeded_total") -> None:
        """Register ``<name>_add`` (values -> accumulator) and ``<name>_merge`` (accumulators -> accumulator)."""
        seed = self.seed

        @F.pandas_udf("long")
        def add(values: pd.Series) -> int:
            return int(seed + values.dropna().sum())

        @F.pandas_udf("long")
        def merge(accumulators: pd.Series) -> int:
            return int(seed + (accumulators.dropna() - seed).sum())

        spark.udf.register(f"{name}_add", add)
        spark.udf.register(f"{name}_merge", merge)


def udaf_seeded_total(spark: SparkSession, folder: str, slices: int = 16) -> DataFrame:
    """SQL: 1000 plus the total quantity per province through a registered user aggregate.

    The accumulator is built per (province, slice) and the partial
    accumulators are merged per province, so a province holding most rows is
    still accumulated by many tasks.
    """
    SeededTotal(1000).register(spark)
    _orders(spark, folder).select("province", "quantity", "seq").createOrReplaceTempView("t_orders_qty")
    return spark.sql(
        f"""
        SELECT province, seeded_total_merge(acc) AS total
        FROM (
          SELECT province, pmod(hash(seq), {int(slices)}) AS slice, seeded_total_add(quantity) AS acc
          FROM t_orders_qty
          GROUP BY province, pmod(hash(seq), {int(slices)})
        )
        GROUP BY province
        """
    )


def publish_json_messages(spark: SparkSession, folder: str, topic: str = "orders-out") -> DataFrame:
    """Every order as a JSON message with a null key, published to a topic folder and read back."""
    out = work_dir(spark, "publish_json_messages")
    publish_json(_orders(spark, folder), topic, folder_sink=out)
    return spark.read.parquet(f"{out}/topic={topic}").select("msg_key", "msg_value")


# ------------------------------------------------------- address enrichment


def ip_range_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Province and city of the address rule holding each order's client address."""
    orders = _orders(spark, folder).select("seq", "client_ip").withColumn("ip_num", ip_number("client_ip"))
    rules = read_table(spark, folder, "ip_rules")
    enriched = range_lookup(orders, "ip_num", rules, {"ip_province": "province", "ip_city": "city"})
    return enriched.select("seq", "client_ip", "ip_num", "ip_province", "ip_city")


def ip_location_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """SQL with a registered scalar function ip_location(text) -> (province, city)."""
    register_ip_location(spark, table_path(folder, "ip_rules"))
    _orders(spark, folder).createOrReplaceTempView("orders")
    return spark.sql("SELECT uid, client_ip, ip_location(client_ip) AS location FROM orders")


def province_revenue_by_ip_window(spark: SparkSession, folder: str, size_s: int = 60, delay_s: float = 2.0) -> DataFrame:
    """Orders and revenue per address-derived province per 1-minute event-time window, late rows dropped."""
    # Lateness depends only on arrival and event time, so late rows are dropped before the address join.
    kept = kept_rows(_orders(spark, folder), size_s, delay_s).withColumn("ip_num", ip_number("client_ip"))
    rules = read_table(spark, folder, "ip_rules")
    kept = range_lookup(kept, "ip_num", rules, {"ip_province": "province"})
    return kept.groupBy("ip_province", window_start("event_time", size_s).alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum().alias("revenue")
    )


# ------------------------------------------------------- SQL of the results

_MONEY_SUM = "CAST(sum(CAST(money AS DECIMAL(20,2))) AS DOUBLE)"

RUNNING_MONEY_BY_REGION_SQL = (
    "SELECT seq, province, city, money, CAST(sum(CAST(money AS DECIMAL(20,2))) OVER (PARTITION BY province, city "
    "ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running_money FROM shop_orders"
)

FOLD_ITEM_HISTOGRAM_SQL = (
    "SELECT map_from_entries(list({'k': pid, 'v': q}) FILTER (WHERE q IS NOT NULL)) AS histogram, "
    "CAST(sum(n) AS BIGINT) AS rows FROM (SELECT pid, CAST(sum(quantity) AS BIGINT) AS q, count(*) AS n "
    "FROM shop_orders GROUP BY pid)"
)

_PAIRS = "SELECT *, (row_number() OVER (PARTITION BY province ORDER BY seq) - 1) // 2 AS window_no FROM shop_orders"

COUNT_WINDOW_FIRST_NAME_SQL = (
    "SELECT province, CAST(window_no AS BIGINT) AS window_no, arg_min(uid, seq) AS uid, CAST(sum(quantity) AS BIGINT) AS total "
    f"FROM ({_PAIRS}) GROUP BY province, window_no HAVING count(*) = 2"
)

COUNT_WINDOW_LAST_NAME_SQL = (
    "SELECT province, CAST(window_no AS BIGINT) AS window_no, arg_max(uid, seq) AS uid, CAST(sum(quantity) AS BIGINT) AS total "
    f"FROM ({_PAIRS}) GROUP BY province, window_no HAVING count(*) = 2"
)

_EVENT = "make_timestamptz(event_ms * 1000)"

ASSIGN_WATERMARK_SQL = (
    f"SELECT seq, {_EVENT} AS event_time, max({_EVENT}) OVER (ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) "
    "- INTERVAL 2 SECOND AS watermark FROM shop_orders"
)

_PRIOR = (
    "max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

LATE_ROW_AUDIT_SQL = (
    "SELECT seq, make_timestamptz((event_ms // 5000) * 5000 * 1000) AS window_start, "
    "make_timestamptz((pw - 2000) * 1000) AS prior_watermark, "
    "coalesce(pw - 2000 >= (event_ms // 5000) * 5000 + 4999, false) AS is_late "
    f"FROM (SELECT *, {_PRIOR} AS pw FROM shop_orders)"
)

SQL_OVER_VIEW_SQL = "SELECT uid, pid, money FROM shop_orders WHERE money IS NOT NULL"

SQL_HOP_WINDOW_MONEY_SQL = (
    f"SELECT uid, make_timestamptz((ws + 10000) * 1000) AS window_end, {_MONEY_SUM} AS total FROM ("
    "SELECT uid, money, pw, unnest([s, s - 2000, s - 4000, s - 6000, s - 8000]) AS ws FROM ("
    f"SELECT uid, money, event_ms, (event_ms // 2000) * 2000 AS s, {_PRIOR} AS pw FROM shop_orders)) "
    "WHERE pw IS NULL OR pw < ws + 9999 GROUP BY uid, ws"
)

TABLE_TUMBLE_WINDOW_MONEY_SQL = (
    "SELECT uid, make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 10000) * 1000) AS window_end, "
    f"make_timestamptz((ws + 9999) * 1000) AS rowtime, {_MONEY_SUM} AS total FROM ("
    f"SELECT uid, money, (event_ms // 10000) * 10000 AS ws, {_PRIOR} AS pw FROM shop_orders) "
    "WHERE pw IS NULL OR pw < ws + 9999 GROUP BY uid, ws"
)

WINDOW_COLLECT_ORDERS_SQL = (
    "SELECT uid, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start, "
    "time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS window_end, CAST(count(*) AS BIGINT) AS size, "
    "list({'seq': seq, 'pid': pid, 'money': money} ORDER BY seq) AS orders FROM shop_orders GROUP BY 1, 2, 3"
)

TIMESTAMP_FORMAT_SQL = (
    f"SELECT seq, {_EVENT} AS event_time, strftime({_EVENT}, '%Y-%m-%d %H:%M:%S.%g') AS event_text FROM shop_orders"
)

UDAF_SEEDED_TOTAL_SQL = (
    "SELECT province, CAST(1000 + coalesce(sum(quantity), 0) AS BIGINT) AS total FROM shop_orders GROUP BY province"
)

_IP_NUM = (
    "CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}') "
    "AND list_max(list_transform(string_split(client_ip, '.'), lambda p: CAST(p AS INTEGER))) <= 255 "
    "THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536 "
    "+ CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END"
)

IP_RANGE_LOOKUP_SQL = (
    "SELECT o.seq, o.client_ip, o.ip_num, r.province AS ip_province, r.city AS ip_city "
    f"FROM (SELECT seq, client_ip, {_IP_NUM} AS ip_num FROM shop_orders) o "
    "LEFT JOIN ip_rules r ON o.ip_num BETWEEN r.start_num AND r.end_num"
)

IP_LOCATION_SQL_FUNCTION_SQL = (
    "SELECT o.uid, o.client_ip, CASE WHEN r.start_num IS NULL THEN NULL ELSE {'province': r.province, 'city': r.city} END "
    f"AS location FROM (SELECT uid, client_ip, {_IP_NUM} AS ip_num FROM shop_orders) o "
    "LEFT JOIN ip_rules r ON o.ip_num BETWEEN r.start_num AND r.end_num"
)

PROVINCE_REVENUE_BY_IP_WINDOW_SQL = (
    "SELECT r.province AS ip_province, make_timestamptz(ws * 1000) AS window_start, CAST(count(*) AS BIGINT) AS orders, "
    f"{_MONEY_SUM} AS revenue FROM ("
    f"SELECT money, {_IP_NUM} AS ip_num, (event_ms // 60000) * 60000 AS ws, {_PRIOR} AS pw FROM shop_orders) o "
    "LEFT JOIN ip_rules r ON o.ip_num BETWEEN r.start_num AND r.end_num "
    "WHERE pw IS NULL OR pw - 2000 < ws + 59999 GROUP BY 1, 2"
)
