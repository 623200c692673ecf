"""Counts in a table of fixed size, added up over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: The table travels in slices, so that many tasks add it up.
SLICES = 64


def _count(size: int, slots: Callable[[pd.DataFrame], Iterator[np.ndarray]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for found in slots(batch):
                total += np.bincount(found, minlength=size)
        if total.any():
            part = TaskContext.get().partitionId() % 32
            yield pd.DataFrame({"slice": range(SLICES), "part": part, "counts": [x.tobytes() for x in np.split(total, SLICES)]})

    return run


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.int64) for x in group["counts"])
    return pd.DataFrame({"slice": [group["slice"].iloc[0]], "part": [0], "counts": [total.tobytes()]})


def summed_counters(df: DataFrame, size: int, slots: Callable[[pd.DataFrame], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each slot below ``size`` (a multiple of 64) occurs in what ``slots`` yields for the batches of ``df``."""
    form = "slice int, part int, counts binary"
    counts = df.mapInPandas(_count(size, slots), form)
    for keys in (["slice", "part"], ["slice"]):
        counts = counts.groupBy(*keys).applyInPandas(_add_up, form)
    total = np.zeros((SLICES, size // SLICES), np.int64)
    for row in counts.collect():
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()
