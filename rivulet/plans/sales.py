"""Jobs that keep and report sales: the order table, best-seller lists, recommendations, and figures by day and minute.

Input is the ``shop_orders`` table. Rows that are equal in ``seq`` are copies of one order. Provinces are
compared without spaces at their ends and in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import trim_spaces
from rivulet.operators.overlap import closest_items
from rivulet.operators.time_windows import event_time
from rivulet.operators.top import top_per_group
from rivulet.plans.orders import ARRIVAL, MONEY, money_sum
from rivulet.session import materialize, work_dir
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.load import load_once, stored
from rivulet.streaming.windows import latest_figures, run_restated_totals

DAY_MS, STEP_MS = 86_400_000, 600_000


def utc_day(epoch_ms: Column | str) -> Column:
    """The UTC date of a time in epoch milliseconds, whatever the session's time zone."""
    epoch_ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(DAY_MS)).cast("int"))


def _sales(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Each order once, with its day and province as reported."""
    orders = read_table(spark, folder, "shop_orders").select("seq", "event_ms", "province", *columns).dropDuplicates(["seq"])
    return orders.withColumns({"sale_day": utc_day("event_ms"), "province": F.lower(trim_spaces("province"))})


def order_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """The order stream loaded into a table by event day, each order once."""
    base = work_dir(spark, "order_stream_load")
    load_once(stream_table(spark, folder, "shop_orders"), f"{base}/orders", f"{base}/checkpoint", "seq", utc_day("event_ms"), "event_day")
    return stored(spark, f"{base}/orders").select(
        "seq", "event_day", event_time("event_ms").alias("event_time"), "arrived_at", "uid", "pid", "province", "city", "channel", "product",
        "quantity", "money", "client_ip",
    )


def daily_top_products_by_province(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n products with the most units sold in each province on each day; ties go to the smaller pid."""
    per_product = _sales(spark, folder, "pid", "product", "quantity", "money").groupBy("sale_day", "province", "pid").agg(
        F.max("product").alias("product"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"), money_sum().alias("revenue")
    )
    top = top_per_group(per_product, ["sale_day", "province"], [F.desc("units"), F.asc("pid")], n)
    return top.select("sale_day", "province", "rank", "pid", "product", "units", "revenue")


def day_so_far_sales(spark: SparkSession, folder: str, step_ms: int = STEP_MS) -> DataFrame:
    """Orders, different buyers, units and revenue per province since midnight, at the end of every ten minutes with an order.

    A buyer counts from the step of their first order of the day there, so buyers add up like the other figures and no
    list of them is kept.
    """
    group = ["sale_day", "province"]
    step = (F.floor(F.col("event_ms") / F.lit(step_ms)) * F.lit(step_ms)).cast("long").alias("step")
    per_buyer = _sales(spark, folder, "uid", "quantity", "money").groupBy(*group, "uid", step).agg(
        F.count("*").alias("orders"), F.sum("quantity").alias("units"), F.sum(F.col("money").cast(MONEY)).alias("revenue")
    )
    per_buyer = materialize(per_buyer)
    firsts = per_buyer.groupBy(*group, "uid").agg(F.min("step").alias("step")).groupBy(*group, "step").agg(F.count("*").alias("buyers"))
    steps = per_buyer.groupBy(*group, "step").agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    # A day has 144 steps, so each of these windows is small.
    so_far = Window.partitionBy(*group).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name)
    return steps.join(firsts, [*group, "step"], "left").select(
        *group, F.timestamp_millis(F.col("step") + F.lit(step_ms)).alias("as_of"), total("orders"), total("buyers"), total("units"),
        F.sum("revenue").over(so_far).cast("double").alias("revenue"),
    )


def minute_revenue_restated(spark: SparkSession, folder: str, size_s: int = 60, delay_s: float = 2.0, lateness_s: int = 3600) -> DataFrame:
    """Orders and revenue per minute as first published, when a 2 s watermark closes it, and as corrected for orders up to an hour late.

    The stream's table ``too_late`` keeps the orders that came later still.
    """
    base = work_dir(spark, "minute_revenue_restated")
    stream = stream_table(spark, folder, "shop_orders").select(*ARRIVAL, "event_ms", "money")
    run_restated_totals(stream, "event_ms", ARRIVAL, size_s * 1000, int(delay_s * 1000), lateness_s * 1000, "money", base)
    return latest_figures(spark, base).select(
        F.timestamp_millis("start_ms").alias("window_start"), F.col("first_rows").alias("first_orders"),
        F.col("first_total").cast("double").alias("first_revenue"), F.col("final_rows").alias("final_orders"),
        F.col("final_total").cast("double").alias("final_revenue"),
    )


def products_bought_together(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n products whose buyers overlap most with each product's own; ties go to the smaller pid."""
    bought = read_table(spark, folder, "shop_orders").where("quantity > 0")
    return closest_items(bought, "uid", "pid", n).toDF("pid", "rank", "other_pid", "common_buyers", "overlap")


# ------------------------------------------------------- SQL of the results

_ONCE = (
    "SELECT DISTINCT ON (seq) *, CAST(make_timestamp(event_ms * 1000) AS DATE) AS sale_day, lower(trim(province, ' ')) AS area FROM shop_orders"
)

ORDER_STREAM_LOAD_SQL = (
    "SELECT DISTINCT ON (seq) seq, CAST(make_timestamp(event_ms * 1000) AS DATE) AS event_day, make_timestamptz(event_ms * 1000) AS event_time, "
    "arrived_at, uid, pid, province, city, channel, product, quantity, money, client_ip FROM shop_orders"
)

DAILY_TOP_PRODUCTS_BY_PROVINCE_SQL = (
    "WITH p AS (SELECT sale_day, area AS province, pid, max(product) AS product, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, "
    f"CAST(sum(CAST(money AS DECIMAL(20,2))) AS DOUBLE) AS revenue FROM ({_ONCE}) GROUP BY ALL), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sale_day, province ORDER BY units DESC, pid) AS INT) AS rank FROM p) "
    "SELECT sale_day, province, rank, pid, product, units, revenue FROM r WHERE rank <= 10"
)

DAY_SO_FAR_SALES_SQL = (
    f"WITH o AS (SELECT *, event_ms // 600000 * 600000 AS step FROM ({_ONCE})), s AS (SELECT DISTINCT sale_day, area, step FROM o) "
    "SELECT s.sale_day, s.area AS province, make_timestamptz((s.step + 600000) * 1000) AS as_of, count(*) AS orders, count(DISTINCT uid) AS buyers, "
    "CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(CAST(money AS DECIMAL(20,2))) AS DOUBLE) AS revenue "
    "FROM s JOIN o ON o.sale_day = s.sale_day AND o.area = s.area AND o.step <= s.step GROUP BY s.sale_day, s.area, s.step"
)

_IN_TIME = "FILTER (mark IS NULL OR mark < start + 59999)"

MINUTE_REVENUE_RESTATED_SQL = (
    "WITH o AS (SELECT DISTINCT ON (seq) seq, arrived_at, event_ms, event_ms // 60000 * 60000 AS start, CAST(money AS DECIMAL(20,2)) AS money "
    "FROM shop_orders), w AS (SELECT *, max(event_ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS mark "
    f"FROM o) SELECT make_timestamptz(start * 1000) AS window_start, count(*) {_IN_TIME} AS first_orders, "
    f"CAST(sum(money) {_IN_TIME} AS DOUBLE) AS first_revenue, count(*) AS final_orders, CAST(sum(money) AS DOUBLE) AS final_revenue "
    "FROM w WHERE mark IS NULL OR mark < start + 59999 + 3600000 GROUP BY start"
)

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    "WITH b AS (SELECT DISTINCT uid, pid FROM shop_orders WHERE quantity > 0), n AS (SELECT pid, count(*) AS buyers FROM b GROUP BY pid), "
    "c AS (SELECT x.pid, y.pid AS other_pid, count(*) AS common_buyers FROM b x JOIN b y ON x.uid = y.uid AND x.pid <> y.pid GROUP BY ALL), "
    "s AS (SELECT c.*, common_buyers / (p.buyers + q.buyers - common_buyers) AS overlap FROM c JOIN n p ON p.pid = c.pid JOIN n q ON q.pid = c.other_pid), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pid ORDER BY overlap DESC, other_pid) AS INT) AS rank FROM s) "
    "SELECT pid, rank, other_pid, common_buyers, overlap FROM r WHERE rank <= 10"
)
