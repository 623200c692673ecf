"""Exact top-k search of vectors by integer inner product.

Queries and vectors are dealt over the rows and columns of a grid. Each cell
multiplies its queries with its vectors tile by tile and keeps the best of each
query; the lists of the cells are then merged in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.storage import saved
from rivulet.sources.tables import read_table

TOP = 20
SCALE = 64
QUERIES_PER_CELL, VECTORS_PER_CELL, QUERIES_PER_TILE = 4096, 16_384, 256
#: Lists of a query that one step of the tree merges.
MERGED = 16


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        packed = [np.floor(np.asarray(x, np.float64) * SCALE).tobytes() for x in batch["vector"]]
        yield pd.DataFrame({"vec_id": batch["vec_id"], "packed": packed, "size": [len(x) // 8 for x in packed]})


def best_of_tile(scores: np.ndarray, top: int) -> list[np.ndarray]:
    """For each row of ``scores`` the places of its ``top`` highest finite values; of equal ones the first."""
    width = scores.shape[1]
    if width > top:
        limits = np.partition(scores, width - top, axis=1)[:, width - top]
    else:
        limits = np.full(len(scores), -np.inf)
    chosen = []
    for row, limit in zip(scores, limits):
        above = np.flatnonzero(row > limit)
        ties = np.flatnonzero(row == limit)[: top - len(above)] if limit > -np.inf else above[:0]
        chosen.append(np.concatenate([above, ties]))
    return chosen


def _cell(top: int):
    def run(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("vec_id")
            ids = vectors["vec_id"].to_numpy()
            matrix = np.frombuffer(b"".join(vectors["packed"]), np.float64).reshape(len(ids), -1).T
            for start in range(0, len(queries), QUERIES_PER_TILE):
                tile = queries.iloc[start : start + QUERIES_PER_TILE]
                wanted = tile["vec_id"].to_numpy()
                scores = np.frombuffer(b"".join(tile["packed"]), np.float64).reshape(len(tile), -1) @ matrix
                own = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
                same = np.flatnonzero(ids[own] == wanted)
                scores[same, own[same]] = -np.inf
                for query, row, places in zip(wanted, scores, best_of_tile(scores, top)):
                    parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[places], "score": row[places].astype(np.int64)}))
        found = pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return found.assign(list=key[2])

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` best matches of every vector for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored. Components are scaled by 64 and
    rounded down, and the score is their inner product, exact up to 2**53. All other vectors
    of the same length are candidates; ties go to the smaller id, and a query with fewer candidates gets all. Rows with a null id, a
    null or empty vector, or a component that is null or not finite take no part. Of rows
    with the same id the one with the largest vector counts.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where("vec_id is not null and size(vector) > 0").where(usable).groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query"))
    queries = F.col("is_query")
    packed = rows.where(queries).select("vec_id", "vector").mapInPandas(_packed, "vec_id long, packed binary, size int")
    asked = saved(packed, "search-queries")
    given = saved(rows.select("vec_id", "vector").mapInPandas(_packed, "vec_id long, packed binary, size int"), "search-vectors")
    across, down = given.count() // VECTORS_PER_CELL + 1, asked.count() // QUERIES_PER_CELL + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("size", deal(down).alias("row"), every(across).alias("column"), "vec_id", "packed")
    right = given.select("size", every(down).alias("row"), deal(across).alias("column"), "vec_id", "packed")
    cell = ["size", "row", "column"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(_cell(top), "query_id long, vec_id long, score long, list int")
    best = [F.desc("score"), F.asc("vec_id")]
    while across > 1:
        across = -(-across // MERGED)
        found = found.withColumn("list", F.floor(F.col("list") / MERGED).cast("int"))
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "list").orderBy(*best)))
        found = ranked.where(F.col("rank") <= top).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each whose id is divisible by 20, among all others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
