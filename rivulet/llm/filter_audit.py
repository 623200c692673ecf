"""How text filters interact: what each removes in every order in which they can be applied.

Each document gets a mask with a bit for every filter that it fails. Masks add up:
the documents of a part are 32 counts at most, and all orders follow from those.

One filter drops repeats of an earlier document. A sketch first clears the texts that are surely
unique: two slots of a table are counted for each text's digest, and a text with a slot to itself has no
copy. Tasks count slots before they shuffle them. Only the digests of possible repeats are then grouped
for the smallest id that has each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import limit_batches, saved
from rivulet.sources.tables import read_table

FILTERS = "ABCDE"
REPEATED = FILTERS.index("E")
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
_CAPITALS, _SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Slots of the sketch for each document, and at most; with more documents it clears fewer texts, which costs time but no accuracy.
SLOTS_PER_DOCUMENT, MOST_SLOTS = 16, 1 << 29
#: Slots that one row of the finished sketch covers.
SLICE = 1 << 20
#: Characters that are split into words at once.
PIECE = 1 << 20


def count_words(data: bytes) -> tuple[int, int]:
    """Words in ``data`` and how many are different, split piece by piece."""
    count, distinct, start = 0, set(), 0
    while start < len(data):
        end = min((at for sign in b" \n" if (at := data.find(sign, start + PIECE)) >= 0), default=len(data))
        words = data[start:end].split()
        count += len(words)
        distinct.update(words)
        start = end
    return count, len(distinct)


def text_mask(text: str, data: bytes) -> int:
    """The filters that a text fails by itself, a bit for each: few words, few different words, capitals, signs."""
    words, distinct = count_words(data)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    fails = (
        words < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT_PERCENT * words,
        100 * capitals > MOST_CAPITALS_PERCENT * len(text),
        len(data.translate(None, _SIGNS)) < len(data),
    )
    return sum(failed << bit for bit, failed in enumerate(fails))


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text or "" for text in batch["text"]]
        data = [text.encode() for text in texts]
        found = {"doc_id": batch["doc_id"].astype("Int64"), "part": batch["part"], "mask": list(map(text_mask, texts, data)), "digest": [sha256(x).digest() for x in data]}
        yield pd.DataFrame(found)


def _slots(digests: pd.Series, size: int) -> np.ndarray:
    """Two slots for each digest."""
    return (np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)[:, :2] % np.uint64(size)).astype(np.int64)


def _bits(group: pd.DataFrame) -> pd.DataFrame:
    marks = np.zeros(SLICE, bool)
    marks[group["slot"].to_numpy() % SLICE] = True
    return pd.DataFrame({"slice": [int(group["slice"].iloc[0])], "marks": [np.packbits(marks).tobytes()]})


def possible_repeats(profile: DataFrame):
    """A column function that tells from ``digest`` whether another row of ``profile`` may have the same text; false is certain."""
    size = min(MOST_SLOTS, SLICE << max(0, profile.count() * SLOTS_PER_DOCUMENT // SLICE).bit_length())

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"slot": _slots(batch["digest"], size).ravel()})

    counts = profile.select("digest").mapInPandas(slots, "slot long").groupBy("slot").count()
    single = counts.where("count = 1").select("slot", F.floor(F.col("slot") / SLICE).alias("slice"))
    alone = np.zeros(size // 8, np.uint8)
    for row in single.groupBy("slice").applyInPandas(_bits, "slice long, marks binary").toLocalIterator():
        at = row["slice"] * SLICE // 8
        alone[at : at + SLICE // 8] = np.frombuffer(row["marks"], np.uint8)
    shared = profile.sparkSession.sparkContext.broadcast(alone)

    @F.pandas_udf("boolean")
    def may_repeat(digests: pd.Series) -> pd.Series:
        found = _slots(digests, size)
        return pd.Series(~(shared.value[found >> 3] >> (7 - (found & 7)) & 1).astype(bool).any(axis=1))

    return may_repeat


def with_repeats(profile: DataFrame) -> DataFrame:
    """Add the bit of repeated texts to ``mask`` of every row whose text a smaller ``doc_id`` has."""
    marked = saved(profile.withColumn("possible", possible_repeats(profile)("digest")), "audit-marked")
    possible = marked.where("possible and doc_id is not null").select("doc_id", "digest")
    # Copies are combined within each task, so a text that many rows share stays a few rows.
    firsts = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Joined by id, not by text: a text's many copies are spread over all tasks.
    judged = marked.where("possible and doc_id is not null").join(firsts, ["doc_id", "digest"], "left")
    repeats = judged.withColumn("mask", F.col("mask").bitwiseOR(F.when(F.col("first"), 0).otherwise(1 << REPEATED)))
    columns = ["doc_id", "part", "mask"]
    return repeats.select(columns).unionByName(marked.where("not possible or doc_id is null").select(columns))


def _effects() -> tuple[list[tuple[str, int]], np.ndarray]:
    """Every order and step, and for each which masks are kept, removed, redundant or fail this filter only."""
    masks, steps, rows = np.arange(1 << len(FILTERS)), [], []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            fails, gone = masks >> number & 1 == 1, masks & before > 0
            steps.append(("".join(FILTERS[i] for i in order), step))
            rows.append([~fails & ~gone, fails & ~gone, fails & gone, masks == 1 << number])
            before |= 1 << number
    return steps, np.array(rows, np.int64)


_REPORT = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    steps, effects = _effects()
    orders, numbers = zip(*steps)
    letters = np.array([FILTERS.index(order[step - 1]) for order, step in steps])
    for batch in batches:
        for part, cells in zip(batch["part"], batch["cells"]):
            counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
            for cell in cells:
                counts[:, cell["mask"]] = cell["documents"], cell["good"], cell["toxic"]
            kept, removed, redundant, unique = (effects @ counts[0]).T
            good, toxic = effects[:, 1] @ counts[1], effects[:, 1] @ counts[2]
            shapley = np.array([removed[letters == i].sum() for i in range(len(FILTERS))])[letters]
            values = dict(zip(_REPORT, (kept, removed, redundant, unique, good, toxic, shapley)))
            yield pd.DataFrame({"part": part, "filter_order": orders, "step": numbers, **values})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters do to ``docs(doc_id, text, source)`` in every order: a row per source, order and step.

    The filters drop texts A: of under 50 words, B: of which under 65% of the words are different, C: with over 5% capital
    letters, D: with any of ``#$%&*|``, E: that a document with a smaller id has too, whatever became of that one. Texts are compared
    by their SHA-256. Counted in documents, each step has: ``kept`` after it, ``removed`` by it, ``redundant`` (failing, but gone already),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed, with ``quality`` or ``toxic`` 1 in
    ``labels(doc_id, quality, toxic)``) and ``shapley`` (removed by its filter, summed over all orders).

    A null text is empty and a null source is the part ``''``. Rows with the same id are no copies of each other, and rows without
    one neither are nor have copies. A document with several labels counts if one of them is 1. No documents give no rows; further columns are ignored.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    profile = saved(rows.mapInPandas(_profile, "doc_id long, part string, mask int, digest binary"), "audit-profile")
    one = lambda name: F.coalesce(F.max((F.col(name) == 1).cast("int")), F.lit(0)).alias(name)
    labelled = labels.groupBy("doc_id").agg(one("quality"), one("toxic")).where("quality + toxic > 0")
    known = with_repeats(profile).join(labelled, "doc_id", "left")
    cells = known.groupBy("part", "mask").agg(F.count("*").alias("documents"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells"))  # 32 at most
    return parts.mapInPandas(_report, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in _REPORT))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of five filters on all documents, by source."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
