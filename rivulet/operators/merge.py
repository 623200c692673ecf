"""Merging open JSON change records.

Payloads have open keys, so they are parsed to ``map<string, variant>``: a
variant keeps each value's JSON type, an explicit ``null`` stays a value
(and wins a merge), and unknown keys survive. Null, empty and malformed
payloads, and payloads that are not objects, parse to null and add nothing.

A shallow merge keeps, per top-level key, the value of the last record that
has the key. It is computed as a grouped ``max_by`` per (group, key), so
partial merges run before the shuffle and no group's records are collected
in one place; only the merged keys of a group (the output) meet in one row.

Coupon arrays concatenate in record order and keep the first entry per
``coupon_id``, reduced to five known fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUPON_TYPE = "struct<coupon_id: bigint, activity_day: int, is_txj: int, create_at: bigint, expire_at: bigint>"
COUPON_FIELDS = ["coupon_id", "activity_day", "is_txj", "create_at", "expire_at"]


def payload_map(data: Column | str) -> Column:
    """A JSON object payload as ``map<string, variant>``; null when it is not an object."""
    data = F.col(data) if isinstance(data, str) else data
    return F.from_json(data, "map<string,variant>")


def user_id_of(data: Column | str) -> Column:
    """The payload's ``user_id`` as a long (digit strings read as numbers); 0 when missing."""
    data = F.col(data) if isinstance(data, str) else data
    return F.coalesce(F.try_variant_get(F.try_parse_json(data), "$.user_id", "bigint"), F.lit(0).cast("long"))


def coupons_of(data: Column | str) -> Column:
    """The payload's ``coupons`` as an array of the five known fields (null if absent)."""
    data = F.col(data) if isinstance(data, str) else data
    return F.from_json(data, f"struct<coupons: array<{COUPON_TYPE}>>")["coupons"]


def first_per_id(coupons: Column) -> Column:
    """Entries in order, dropping any whose coupon_id appeared earlier; null ids are kept."""
    ids = F.transform(coupons, lambda c: c["coupon_id"])
    return F.filter(coupons, lambda c, i: c["coupon_id"].isNull() | (F.array_position(ids, c["coupon_id"]) == i + 1))


def _by_key(a: Column, b: Column) -> Column:
    return F.when(a["_key"] < b["_key"], -1).when(a["_key"] > b["_key"], 1).otherwise(0)


def shallow_merge(records: DataFrame, groups: Sequence[str], order: Column, data_col: str = "data") -> DataFrame:
    """Per group, the merged payload as ``map<string, variant>`` in column ``merged``.

    Groups whose payloads all add nothing get an empty map.
    """
    groups = list(groups)
    # explode_outer keeps a group whose payloads add nothing as one row with a null key.
    entries = records.select(*groups, order.alias("_ord"), F.explode_outer(payload_map(data_col)).alias("_key", "_val"))
    last = entries.groupBy(*groups, "_key").agg(F.max_by("_val", "_ord").alias("_val"))
    entry = F.when(F.col("_key").isNotNull(), F.struct("_key", "_val"))
    # Keys in sorted order, so the merged JSON text is the same on every run.
    merged = last.groupBy(*groups).agg(F.map_from_entries(F.array_sort(F.collect_list(entry), _by_key)).alias("merged"))
    return merged.withColumn("merged", F.coalesce("merged", F.create_map().cast("map<string,variant>")))


def merged_coupons(records: DataFrame, groups: Sequence[str], order: Column, data_col: str = "data") -> DataFrame:
    """Per group with coupon entries: the concatenated arrays, first entry per coupon_id kept, in order."""
    groups = list(groups)
    items = records.select(*groups, order.alias("_ord"), F.posexplode(coupons_of(data_col)).alias("_i", "_c"))
    items = items.withColumn("_pos", F.struct("_ord", "_i"))
    with_id = items.filter(F.col("_c.coupon_id").isNotNull()).groupBy(*groups, F.col("_c.coupon_id").alias("_id")).agg(
        F.min_by(F.struct("_pos", "_c"), "_pos").alias("_e")
    ).select(*groups, "_e")
    no_id = items.filter(F.col("_c.coupon_id").isNull()).select(*groups, F.struct("_pos", "_c").alias("_e"))
    kept = with_id.unionByName(no_id)
    return kept.groupBy(*groups).agg(
        F.transform(F.sort_array(F.collect_list("_e")), lambda e: e["_c"]).alias("coupons")
    )


def merged_json(merged: Column, coupons: Column) -> Column:
    """JSON text of a merged payload, with ``coupons`` replaced when coupon entries exist."""
    with_coupons = F.map_concat(
        F.map_filter(merged, lambda k, v: k != F.lit("coupons")),
        F.create_map(F.lit("coupons"), F.parse_json(F.to_json(coupons))),
    )
    return F.to_json(F.when(coupons.isNotNull(), with_coupons).otherwise(merged))
