"""Log-probabilities of whole texts under a backoff n-gram model of the corpus.

The model is a weighted automaton. Its states are the histories that the
training texts hold; a known n-gram is an arc with its smoothed probability,
and a failure arc leads from each history to the next shorter one. A text is
one path through it, from the first word to the end mark.

The automaton grows with the corpus, so no task ever holds all of it. Texts are
dealt into parts; each part lists its n-grams once, tasks that own a range of
n-grams add up the counts of all parts and answer with the totals, and each part
walks its texts through just the states and arcs that they can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import limit_batches
from rivulet.llm.words import chunks, mix, word_hashes
from rivulet.sources.tables import read_table

ORDER = 2
#: Share of probability that a known history gives to its own counts; the rest goes down the failure arc.
TRUST = 0.4
#: Added to the count of each word, known or not.
ADDED = 0.1
PART_BYTES, RANGE_ENTRIES = 8 << 20, 2_000_000

_START, _END = np.array([0x1D872B41A3C95E07, 0x6A09E667F3BCC909], np.uint64)
_ONE = np.uint64(1)


def _ngrams(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each length up to ``order``, the hashes of the n-grams that end at each mark of all texts; the marks; where texts start.

    A text is a start mark, its words and an end mark. The start is a history only.
    """
    pieces, lengths = [], []
    for start, end in chunks(texts):
        hashes, bounds = word_hashes(texts[start:end])
        marks = np.empty(len(hashes) + 2 * (end - start), np.uint64)
        counts = np.diff(bounds)
        firsts = bounds[:-1] + 2 * np.arange(end - start)
        inner = np.ones(len(marks), bool)
        inner[firsts] = inner[firsts + counts + 1] = False
        marks[inner], marks[firsts], marks[firsts + counts + 1] = hashes, _START, _END
        pieces.append(marks)
        lengths.append(counts + 2)
    marks = np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)
    lengths = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(marks)) - np.repeat(starts, lengths)
    found = [marks]
    for length in range(2, order + 1):
        longer = np.zeros(len(marks), np.uint64)  # 0: the text has no n-gram of this length here
        longer[1:] = mix(found[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + marks[1:])
        longer[place < length - 1] = 0
        found.append(longer)
    return found, place, starts


def _counted(keys: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with how often they occur in training texts. The lowest bit of a key is not used."""
    marked = np.sort((keys & ~_ONE) | trained.astype(np.uint64))
    if not len(marked):
        return marked, np.zeros(0, np.uint32)
    known = marked & ~_ONE
    starts = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))
    return known[starts], np.add.reduceat(marked & _ONE, starts).astype(np.uint32)


def _ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where the keys of each range start in the sorted ``keys``, and the end."""
    owner = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return np.searchsorted(owner, np.arange(ranges + 1, dtype=np.uint64))


def _shortened(keys: np.ndarray, length: int) -> bytes:
    """Keys as they travel to the owner of their range: 48 more bits for words, 32 for longer n-grams, where a rare mix-up does no harm."""
    if length == 1:
        return keys.view(np.uint16).reshape(-1, 4)[:, :3].tobytes()
    return (keys >> _ONE).astype(np.uint32).tobytes()


def _restored(keys: bytes, length: int) -> np.ndarray:
    if length > 1:
        return np.frombuffer(keys, np.uint32).astype(np.uint64)
    low, middle, high = np.frombuffer(keys, np.uint16).reshape(-1, 3).astype(np.uint64).T
    return low | middle << np.uint64(16) | high << np.uint64(32)


def _packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones and so on: counts are mostly small, so what is left compresses to nothing."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _vocabulary(ranges: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[str | None] = []
        for batch in chain(batches, [None]):
            held += batch["text"].tolist() if batch is not None else []
            if held and (batch is None or sum(map(len, filter(None, held))) > PART_BYTES):
                (marks,), place, _ = _ngrams(held, 1)
                keys, counts = _counted(marks[place > 0], np.ones(np.count_nonzero(place), bool))
                cuts = _ranges(keys, ranges)
                yield pd.DataFrame([(r, _shortened(keys[a:b], 1), int(counts[a:b].sum())) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a], columns=["owner", "keys", "tokens"])
                held = []

    return run


def _distinct(group: pd.DataFrame) -> pd.DataFrame:
    keys = np.unique(np.concatenate([_restored(x, 1) for x in group["keys"]]))
    return pd.DataFrame({"words": [len(keys)], "tokens": [int(group["tokens"].sum())]})


def _ask(order: int, ranges: int):
    """The distinct n-grams of a part, with their counts in its training texts, for the owner of each range."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found, place, starts = _ngrams(group["text"].tolist(), order)
        trained = np.repeat(group["train"].to_numpy(bool), np.diff(np.append(starts, len(place))))
        rows = []
        for length, keys in enumerate(found, 1):
            used = keys != 0
            keys, counts = _counted(keys[used], trained[used])
            cuts = _ranges(keys, ranges)
            rows += [(r, group["part"].iloc[0], length, _shortened(keys[a:b], length), _packed(counts[a:b])) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pd.DataFrame(rows, columns=["owner", "part", "length", "keys", "counts"])

    return run


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """Totals over all parts, sent back to each part in the order in which it asked."""
    rows = []
    for length, asked in group.groupby("length"):
        each = [_restored(x, length) for x in asked["keys"]]
        keys = np.concatenate(each)
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sums = np.add.reduceat(np.concatenate([_unpacked(x, np.uint32) for x in asked["counts"]])[order].astype(np.int64), starts)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(sums, np.diff(np.append(starts, len(keys))))
        for part, total in zip(asked["part"], np.split(totals, np.cumsum([len(x) for x in each])[:-1])):
            rows.append((part, length, group["owner"].iloc[0], _packed(total)))
    return pd.DataFrame(rows, columns=["part", "length", "owner", "totals"])


class Automaton:
    """States, arcs and failure arcs for the n-grams of a part, from the totals it was given; all lookups are by n-gram hash."""

    def __init__(self, found: list[np.ndarray], answers: pd.DataFrame, tokens: int, words: int, trust: float = TRUST):
        self.trust, self.floor = trust, tokens + ADDED * (words + 1)
        self.counts = []
        for length, ngrams in enumerate(found, 1):
            own = answers[answers["length"] == length].sort_values("owner")
            totals = np.concatenate([np.zeros(0, np.int64), *(_unpacked(x, np.int64) for x in own["totals"])])
            self.counts.append((np.unique(ngrams[ngrams != 0] & ~_ONE), totals))

    def count(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        keys, totals = self.counts[length - 1]
        if not len(keys):
            return np.zeros(len(ngrams), np.int64)
        wanted = ngrams & ~_ONE
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, totals[at], 0)

    def walk(self, found: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each mark after its history, and each mark's own count.

        The state before a mark is the longest known history, which the marks before
        it settle, so all steps of all paths are taken together. A state without an
        arc for the mark passes it down its failure arc at a cost of 1 - trust; an
        arc's weight already holds what the shorter histories add to it.
        """
        own = self.count(found[0], 1)
        chance = (own + ADDED) / self.floor
        before = own
        for length in range(2, len(found) + 1):
            counts = self.count(found[length - 1], length)
            history = np.concatenate([[0], before[:-1]])
            history[place < length - 1] = 0
            known = history > 0
            arc = np.divide(counts, history, out=np.zeros(len(counts)), where=known)
            chance = np.where(known, self.trust * arc + (1 - self.trust) * chance, chance)
            before = counts
        return np.log10(chance), own


def _score(order: int, tokens: int, words: int):
    def run(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found, place, starts = _ngrams(group["text"].tolist(), order)
        automaton = Automaton(found, answers, tokens, words)
        weights, own = automaton.walk(found, place)
        real = place > 0
        add = lambda values: np.add.reduceat(np.where(real, values, 0), starts)
        base = np.log10((own + ADDED) / automaton.floor)
        return pd.DataFrame({"doc_id": group["doc_id"], "held_out": ~group["train"], "n_tokens": add(1), "n_known": add(own > 0), "base_score": add(base), "score": add(weights)})

    return run


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every text by the model of the texts marked for training.

    ``docs`` has ``doc_id``, ``text`` and ``train`` (boolean; null: false). Returns a row for each of
    its rows: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the
    words and one end mark; a null or empty text is just an end. ``base_score`` is what
    the words' own frequencies give, ``score`` what the automaton gives, both as log10.
    Without training texts all tokens are unknown. No rows give no rows.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, ranges = size // PART_BYTES + 1, size * order // (6 * RANGE_ENTRIES) + 1
    seen = docs.where("train").select("text").mapInPandas(_vocabulary(ranges), "owner long, keys binary, tokens long")
    totals = seen.groupBy("owner").applyInPandas(_distinct, "words long, tokens long").agg(F.sum("words"), F.sum("tokens")).first()
    words, tokens = totals[0] or 0, totals[1] or 0

    dealt = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))
    asked = dealt.groupBy("part").applyInPandas(_ask(order, ranges), "owner long, part long, length int, keys binary, counts binary")
    answers = asked.groupBy("owner").applyInPandas(_answer, "part long, length int, owner long, totals binary")
    form = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(_score(order, tokens, words), form)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that learns from nine in ten of them, chosen by a checksum of their id."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs.withColumn("train", F.crc32(F.col("doc_id").cast("string")) % 10 != 0))
