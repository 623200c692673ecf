"""Benchmark items inside long documents, found by size-partitioned MinHash containment search.

A short item has almost no Jaccard similarity to a long document that quotes
it. Items are therefore partitioned by size, and documents are read in
overlapping windows of a matching size: for every size class, any quoted item
lies whole in one window, of whose shingles it makes up at least a known share.
Each of ``HASHES`` MinHash values of window and item then agrees with at least that
probability. What agrees anywhere is checked by exact containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import limit_batches, saved
from rivulet.llm.words import SHINGLE_WORDS, chunks, mix, shingle_sets, shingles
from rivulet.sources.tables import read_table

CONTAINMENT = 0.75
#: At a containment of 0.75 a window agrees with its item on each value with a probability of at least 0.17; all 64 miss in 1 of 150,000 cases.
HASHES = 64
#: Size classes are powers of two: the largest number of shingles of an item in the class.
SMALLEST, LARGEST = 8, 1 << 20
#: Slots of the filters that tell a task which values occur in the benchmark at all. They only save work.
SLOTS = 1 << 22

_FACTORS = np.random.default_rng(7).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _size_class(count: int) -> int:
    return min(LARGEST, max(SMALLEST, 1 << max(0, count - 1).bit_length()))


def _probe(values: np.ndarray, which: int, size: int) -> np.ndarray:
    """One number for a MinHash value, the hash function it comes from and the size class."""
    return mix(values.astype(np.uint64) | np.uint64(((size.bit_length() << 8) + which) << 32))


def _slots(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(SLOTS - 1)).astype(np.int64)


def _index(length: int):
    """Distinct shingles and MinHash probes of every item that has a shingle of full length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text, found in zip(batch["item_id"], batch["text"], shingle_sets(batch["text"].tolist(), length)):
                if text and len(text.encode().split()) >= length:
                    short = (found >> np.uint64(32)).astype(np.uint32)
                    probes = [_probe((short * f).min(keepdims=True), k, _size_class(len(found)))[0] for k, f in enumerate(_FACTORS)]
                    rows.append((item, len(found), found.view(np.int64), np.array(probes, np.uint64).view(np.int64)))
            yield pd.DataFrame(rows, columns=["item_id", "n_shingles", "shingles", "probes"])

    return run


def _window_hits(found: np.ndarray, classes: list[int], probe_slots: np.ndarray) -> list[tuple[int, int, int]]:
    """Windows ``(start, end, probe)`` of a run of shingles with a MinHash value that the benchmark may have."""
    base = classes[0]
    short = (found >> np.uint64(32)).astype(np.uint32)
    short = np.concatenate([short, np.repeat(short[-1:], -len(short) % base)])
    hits = []
    for which, factor in enumerate(_FACTORS):
        least, size = (short * factor).reshape(-1, base).min(axis=1), base
        for wanted in classes:
            while size < wanted:
                least = np.concatenate([least, least[-1:]]) if len(least) % 2 else least
                least, size = np.minimum(least[::2], least[1::2]), size * 2
            windows = np.minimum(least[:-1], least[1:]) if len(least) > 1 else least
            probes = _probe(windows, which, size)
            at = np.flatnonzero(probe_slots[_slots(probes)])
            if len(at):
                at = at[probe_slots[_slots(probes[at] >> np.uint64(32))]]
            hits += [(i * size, (i + 2) * size, p) for i, p in zip(at.tolist(), probes[at].view(np.int64).tolist())]
    return hits


def _search(length: int, classes: list[int], filters):
    """For documents with a matching window: the probes that matched, and all their shingles that occur in the benchmark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        probe_slots, shingle_slots = filters.value
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for start, end in chunks(texts):
                each = list(shingles(texts[start:end], length))
                ends = np.cumsum([len(x) for x in each])
                if not ends[-1]:
                    continue
                matched: dict[int, set[int]] = {}
                for low, high, probe in _window_hits(np.concatenate(each), classes, probe_slots):
                    for doc in range(np.searchsorted(ends, low, "right"), min(len(each) - 1, np.searchsorted(ends, high - 1, "right")) + 1):
                        matched.setdefault(doc, set()).add(probe)
                rows = []
                for doc, probes in matched.items():
                    known = np.unique(each[doc][shingle_slots[_slots(each[doc])]])
                    if len(known):
                        rows.append((ids[start + doc], list(probes), known.view(np.int64)))
                yield pd.DataFrame(rows, columns=["doc_id", "probes", "shingles"])

    return run


def _filter(items: DataFrame, column: str, shifts: tuple[int, ...]) -> np.ndarray:
    """Which slots the values of an array column fall in; at most ``SLOTS`` numbers reach the driver."""
    filled = np.zeros(SLOTS, bool)
    values = items.select(F.explode(column).alias("v"))
    for shift in shifts:
        slots = values.select(F.shiftrightunsigned("v", shift).bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")).distinct()
        filled[slots.toPandas()["slot"].to_numpy()] = True
    return filled


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, length: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item, containment)`` for every document and item it holds.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; further columns are
    ignored. Items of different texts with the same id are searched each for itself, and the best held one is returned. A document holds an item if at least the share ``containment`` of the item's
    distinct ``length``-word shingles occur in it. Items of fewer words than a shingle
    can't be told from common phrases and are never found; null and empty texts match
    nothing, and rows with null ids are left out. Repeated rows give one result. Texts of any length are searched whole.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    form = "item_id long, n_shingles int, shingles array<long>, probes array<long>"
    index = items.select("item_id", "text").where("item_id is not null").distinct().mapInPandas(_index(length), form)
    index = saved(index.withColumn("item", F.struct("item_id", F.hash("shingles").alias("text"))).dropDuplicates(["item"]), "benchmark-index")
    size = F.greatest(F.lit(SMALLEST), F.least(F.lit(LARGEST), F.pow(2, F.ceil(F.log2("n_shingles")))))
    classes = sorted({int(row[0]) for row in index.select(size).distinct().collect()})
    result = "doc_id long, probes array<long>, shingles array<long>"
    if classes:
        filters = spark.sparkContext.broadcast((_filter(index, "probes", (0, 32)), _filter(index, "shingles", (0,))))
        docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
        found = saved(docs.mapInPandas(_search(length, classes, filters), result), "benchmark-matches")
    else:
        found = spark.createDataFrame([], result)
    probes = index.select("item", F.explode("probes").alias("probe"))
    pairs = found.select("doc_id", F.explode("probes").alias("probe")).join(probes, "probe").select("doc_id", "item").distinct()
    wanted = pairs.join(index.select("item", "n_shingles", F.explode("shingles").alias("shingle")), "item")
    held = found.select("doc_id", F.explode("shingles").alias("shingle")).distinct()
    shared = wanted.join(held, ["doc_id", "shingle"]).groupBy("doc_id", "item").agg(
        F.count("*").alias("n_shared"), F.first("n_shingles").cast("long").alias("n_item")
    )
    shared = shared.withColumn("containment", F.col("n_shared") / F.col("n_item")).where(F.col("containment") >= containment)
    best = shared.groupBy("doc_id", "item.item_id").agg(F.max(F.struct("containment", "n_item", "n_shared")).alias("b"))
    return best.select("doc_id", "item_id", "b.n_shared", "b.n_item", "b.containment")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that quote a benchmark item, with the item and how much of it they hold."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
