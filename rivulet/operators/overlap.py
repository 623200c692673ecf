"""The items whose holders overlap most with each item's own, without a row for every pair of items of a holder.

Items are dealt into tiles and holders into buckets. A task counts one bucket's common
holders of two tiles in a small table and returns a row for each pair that occurs, so a holder of very many
items costs rows in proportion to the items, and an item that nearly everybody has is spread over all buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.top import top_per_group
from rivulet.session import materialize

#: Items in a tile and rows in a task, on average, and pairs counted in one step.
TILE_ITEMS, TASK_ROWS, STEP_PAIRS = 1024, 200_000, 1 << 21


def count_common(x_holder: np.ndarray, x_item: np.ndarray, y_holder: np.ndarray, y_item: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """A table of the holders that each item of x shares with each item of y; items are numbered from 0."""
    order = np.argsort(y_holder, kind="stable")
    y_holder, y_item = y_holder[order], y_item[order]
    first = np.searchsorted(y_holder, x_holder)
    many = np.searchsorted(y_holder, x_holder, side="right") - first
    total, ends, at = np.zeros(shape[0] * shape[1], np.int64), np.cumsum(many), 0
    while at < len(many):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] - many[at] + STEP_PAIRS, side="right")))
        runs = many[at:end]
        place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        cells = np.repeat(x_item[at:end], runs) * shape[1] + y_item[np.repeat(first[at:end], runs) + place]
        np.add.at(total, cells, 1)
        at = end
    return total.reshape(shape)


def _count_tiles(group: pd.DataFrame) -> pd.DataFrame:
    low, high = group["low"].iloc[0], group["high"].iloc[0]
    group = group.assign(holder=pd.factorize(group["holder"])[0])
    x, y = group[group["tile"] == low], group[group["tile"] == high]
    (x_item, x_names), (y_item, y_names) = (pd.factorize(part["item"], sort=True) for part in (x, y))
    common = count_common(x["holder"].to_numpy(), x_item, y["holder"].to_numpy(), y_item, (len(x_names), len(y_names)))
    if low == high:
        common = np.triu(common, 1)  # items are numbered in order, so every bucket names a pair alike
    a, b = np.nonzero(common)
    holders = group.drop_duplicates("item").set_index("item")["holders"]
    ends = holders.loc[x_names].to_numpy()[a] + holders.loc[y_names].to_numpy()[b]
    return pd.DataFrame({"a": np.asarray(x_names, np.int64)[a], "b": np.asarray(y_names, np.int64)[b], "common": common[a, b], "holders": ends})


def closest_items(held: DataFrame, holder: str, item: str, n: int, tile_items: int = TILE_ITEMS) -> DataFrame:
    """``(item, rank, other, common, overlap)`` for the ``n`` others that overlap most with each item; ties go to the smaller name.

    ``held`` has a row for each ``item`` of each ``holder``; repeated rows count once and rows with a null are ignored.
    ``overlap`` is the number of common holders divided by that of holders of at least one of the two. Items
    without a common holder aren't paired.
    """
    held = materialize(held.select(F.col(holder).alias("holder"), F.col(item).alias("name")).dropna().distinct())
    # Numbers in the order of names break ties like the names, which are only read again for the result.
    items = held.groupBy("name").agg(F.count("*").alias("holders")).orderBy("name")
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    tiles = items.count() // tile_items + 1
    buckets = 2 * held.count() // (tiles * TASK_ROWS) + 1
    tile, bucket = F.pmod(F.xxhash64("item"), F.lit(tiles)), F.pmod(F.xxhash64("holder"), F.lit(buckets))
    rows = held.join(items, "name").select("holder", "item", "holders", tile.alias("tile"), bucket.alias("bucket"))
    rows = rows.withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).withColumns({"low": F.least("tile", "_with"), "high": F.greatest("tile", "_with")})
    pairs = rows.drop("_with").groupBy("bucket", "low", "high").applyInPandas(_count_tiles, "a long, b long, common long, holders long")
    pairs = pairs.groupBy("a", "b").agg(F.sum("common").alias("common"), F.first("holders").alias("holders"))
    directions = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    pairs = pairs.select(directions.alias("_pair"), "common", (F.col("common") / (F.col("holders") - F.col("common"))).alias("overlap")).select("_pair.*", "common", "overlap")
    top = top_per_group(pairs, ["x"], [F.desc("overlap"), F.asc("y")], n)
    named = lambda end, name: items.select(F.col("item").alias(end), F.col("name").alias(name))
    return top.join(named("x", "item"), "x").join(named("y", "other"), "y").select("item", "rank", "other", "common", "overlap")
