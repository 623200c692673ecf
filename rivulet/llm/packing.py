"""Packing of tokenized documents into sequences of fixed length.

All that a plan needs is how many pieces there are of each length, a table of at
most one entry per length. Exact-complement hashing works on those counts: for
the gap that a piece leaves, the index of available lengths gives a single
piece, a pair or a triple that fills it exactly, and the combination is
taken as often as its pieces last. What has no exact complement is packed by
best fit. Tasks then look up the place of each piece by its rank among those
of its length; no piece passes through the driver.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.storage import limit_batches, saved
from rivulet.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: The vocabulary for two libraries: the first is several times faster, the second has no limit on runs of blanks.
VOCABULARY, SLOWER_VOCABULARY = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: Tokens that the vocabulary has besides those in its file; text is never split within them.
ADDED_TOKENS = {"<|endoftext|>": 50256}
#: How the tokenizer cuts text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, list] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a file with a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encode(text: str, vocabulary: tuple[dict[bytes, int], str]) -> list[int]:
    """Token ids of a whole text; the encoders are made once per worker."""
    import tiktoken

    ranks, slower = vocabulary
    key = hash(slower)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = [tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)]
    try:
        return _encoders[key][0].encode(text, allowed_special="all")
    except ValueError:  # its pattern gives up on a million blanks in a row
        from tokenizers import Tokenizer

        if len(_encoders[key]) == 1:
            _encoders[key].append(Tokenizer.from_str(slower))
        return _encoders[key][1].encode(text, add_special_tokens=False).ids


def cut(count: int, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``count`` tokens: full ones, but for the first if they don't come out even."""
    first = count % size or size
    return [(0, min(first, count)), *((start, size) for start in range(first, count, size))]


def _pieces(vocabulary, size: int, with_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        counted = [0] * (size + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = _encode(text, vocabulary.value) if text else []
                ids.append(END_ID)
                packed = np.array(ids, "<u4")
                for piece, (start, length) in enumerate(cut(len(ids), size)):
                    own = packed[start : start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), own if with_ids else None, part, counted[length]))
                    counted[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "nth"])

    return run


def _fill(gap: int, left: np.ndarray) -> list[int] | None:
    """Up to three available lengths that add up to ``gap``, the longest first, or None."""
    if left[gap]:
        return [gap]
    for third in [0, *np.flatnonzero(left[: gap // 3 + 1]).tolist()]:
        rest = gap - third
        left[third] -= third > 0
        short = np.arange(max(1, third), rest // 2 + 1)
        fits = (left[short] > 0) & (left[rest - short] > (short * 2 == rest))
        left[third] += third > 0
        if fits.any():
            pair = int(short[np.argmax(fits)])
            return [rest - pair, pair] + [third] * (third > 0)
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of piece lengths and how often to use each; ``counts[n]`` pieces have length ``n``.

    Every combination uses up the pieces of some length, so there are at most
    twice as many as lengths.
    """
    size, left, plan = len(counts) - 1, counts.astype(np.int64), []

    def use(lengths: list[int]) -> None:
        times = min(int(left[n]) // lengths.count(n) for n in set(lengths))
        for n in lengths:
            left[n] -= times
        plan.append((lengths, times))

    for longest in range(size, 0, -1):
        while left[longest]:
            left[longest] -= 1
            others = _fill(size - longest, left) if longest < size else []
            left[longest] += 1
            if others is None:
                break
            use([longest, *others])
    while left.any():
        lengths, gap = [], size
        while len(fitting := np.flatnonzero(left[: gap + 1])):
            best = int(fitting[-1])
            lengths.append(best)
            left[best] -= 1
            gap -= best
        for n in lengths:
            left[n] += 1
        use(lengths)
    return plan


def _slots(plan: list[tuple[list[int], int]], size: int) -> list[tuple[int, int, int, int, int]]:
    """For each place of a combination: which ranks of its length go there, the first one's sequence and the offset."""
    used, sequence, slots = [0] * (size + 1), 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    return slots


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every token of every row of ``docs(doc_id, text)`` in sequences of at most ``size`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and the
    token ids themselves as ``ids`` if ``with_ids``. A document is its ids and an end id; one longer than a sequence is
    cut into full pieces, of which the first may be shorter. Null and empty texts are
    just an end. Repeated rows and null ids are packed like any other; further
    columns are ignored. No rows give no rows. A very long text is encoded whole, in one task. ``vocabulary`` is the folder with the
    files ``byte_bpe_50k.tiktoken`` and ``byte_bpe_50k.json``, by default the one that ``TOKENIZER_DIR`` names; only the driver reads them.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    place = vocabulary or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(place, SLOWER_VOCABULARY), encoding="utf-8") as lines:
        shared = spark.sparkContext.broadcast((read_ranks(os.path.join(place, VOCABULARY)), lines.read()))
    form = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, part int, nth long"
    pieces = docs.select("doc_id", "text").mapInPandas(_pieces(shared, size, with_ids), form)
    pieces = saved(pieces if with_ids else pieces.drop("ids"), "packing-pieces")
    of_part = pieces.groupBy("length", "part").agg(F.count("*").alias("own"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = saved(of_part.withColumn("first", F.coalesce(F.sum("own").over(before), F.lit(0))), "packing-ranks")
    counts = np.zeros(size + 1, np.int64)
    for row in firsts.groupBy("length").agg(F.sum("own").alias("own")).collect():
        counts[row["length"]] = row["own"]
    slots = spark.createDataFrame(_slots(plan_sequences(counts), size), "slot_length long, low long, high long, shift long, offset long")
    ranked = pieces.join(firsts.drop("own"), ["length", "part"]).withColumn("rank", F.col("first") + F.col("nth"))
    # A plan has a few places for each length, however many pieces there are.
    placed = ranked.join(F.broadcast(slots), F.expr("length = slot_length and rank >= low and rank < high"))
    placed = placed.withColumn("sequence_id", F.col("rank") + F.col("shift"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "sequence_id", "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens from all documents."""
    return pack_documents(read_table(spark, folder, "documents"))
