"""Quality classifier on random-indexing word vectors.

Every word has a fixed random index vector, the bits of its hash, so no vocabulary is needed for it. A
word's context vector is the mean of the index vectors of the words around it in a sample of
texts. A document is the mean of its words' vectors, and of those of their forms: their capitals,
letters, digits and signs in order, with runs as one. A two-layer network turns that into a
probability, whose temperature is calibrated on texts that the network hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.language_id import fold
from rivulet.llm.samples import sample_per_label
from rivulet.llm.storage import limit_batches, saved
from rivulet.llm.words import chunks, hash_runs, word_hashes
from rivulet.sources.tables import read_table

#: The model is fitted on about so many texts of each label.
SAMPLE = 3000
#: Length of word vectors, words on either side that count as context, and ranges of words that are added up apart.
LENGTH, AROUND, OWNERS = 32, 2, 64
#: Characters whose words are in memory as vectors at once, and tables of sums that wait to be added up.
CHUNK, WAITING = 1 << 16, 16
HIDDEN, ROUNDS, RATE = 24, 600, 0.01
#: From this score a text counts as good.
GOOD = 0.7

_FORM = np.arange(256, dtype=np.uint8)
_FORM[97:123] = _FORM[128:] = ord("a")
_FORM[65:91] = ord("A")
_FORM[48:58] = ord("0")


def index_vectors(hashes: np.ndarray) -> np.ndarray:
    """A vector of -1 and 1 for each hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8)[:, : LENGTH // 8], axis=1).astype(np.int8) * 2 - 1


def word_forms(texts: Sequence[str | None]) -> np.ndarray:
    """A hash of the form of every word of all texts in order."""
    data = np.frombuffer(b" " + b" ".join(text.encode() if text else b"" for text in texts) + b" ", np.uint8)
    forms = _FORM[data]
    new = np.concatenate([[True], forms[1:] != forms[:-1]])
    return hash_runs(forms[new])[0]


def _neighbours(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the sum of the index vectors of the words around it in its text, and how many they are."""
    vectors = np.hstack([index_vectors(hashes), np.ones((len(hashes), 1), np.int8)])
    near = np.zeros_like(vectors)
    for step in range(1, AROUND + 1):
        same = (owner[step:] == owner[:-step])[:, None]
        near[step:] += vectors[:-step] * same
        near[:-step] += vectors[step:] * same
    return near


def _by_word(words: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words, sorted, and their rows of ``sums`` added up."""
    order = np.argsort(words, kind="stable")
    words = words[order]
    starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.zeros(0, np.int64)
    return words[starts], np.add.reduceat(sums[order], starts, axis=0, dtype=np.int32) if len(words) else np.zeros((0, LENGTH + 1), np.int32)


def _merged(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One table for several, each of which has a word once."""
    words = np.unique(np.concatenate([some for some, _ in tables]))
    total = np.zeros((len(words), LENGTH + 1), np.int32)
    for some, sums in tables:
        total[np.searchsorted(words, some)] += sums
    return words, total


def _context_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, found = batch["text"].tolist(), []
        for start, end in chunks(texts, CHUNK):
            hashes, bounds = word_hashes(texts[start:end])
            found.append(_by_word(hashes, _neighbours(hashes, np.repeat(np.arange(end - start), np.diff(bounds)))))
            if len(found) == WAITING:
                found = [_merged(found)]
        if found:
            words, sums = _merged(found)
            cuts = np.searchsorted(words >> np.uint64(58), np.arange(OWNERS + 1, dtype=np.uint64))
            yield pd.DataFrame([(r, words[a:b].tobytes(), sums[a:b].tobytes()) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a], columns=["owner", "words", "sums"])


def _joined(rows: pd.DataFrame, kind: type = np.int32) -> tuple[np.ndarray, np.ndarray]:
    words, sums = np.frombuffer(b"".join(rows["words"]), np.uint64), np.frombuffer(b"".join(rows["sums"]), kind)
    return words, sums.reshape(-1, LENGTH + 1)


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    words, sums = _merged([_joined(group.iloc[[k]]) for k in range(len(group))])
    rare = sums[:, -1] <= 127  # no sum exceeds the number of its vectors
    return pd.DataFrame({
        "owner": group["owner"].iloc[0], "rare": [True, False], "words": [words[rare].tobytes(), words[~rare].tobytes()],
        "sums": [sums[rare].astype(np.int8).tobytes(), sums[~rare].tobytes()],
    })


def learn_contexts(texts: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """All words of the column ``text`` as sorted hashes, and for each the sum of the index vectors around it and their number.

    Rare words, nearly all, have a table of their own with one byte a number, as every Python worker holds both.
    """
    sums = texts.select("text").mapInPandas(_context_sums, "owner int, words binary, sums binary")
    rows = sums.groupBy("owner").applyInPandas(_add_up, "owner int, rare boolean, words binary, sums binary").toPandas().sort_values("owner")
    rare = rows["rare"].astype(bool)
    return [_joined(rows[rare], np.int8), _joined(rows[~rare])]


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows from each bound to the next."""
    total, filled = np.zeros((len(bounds) - 1, values.shape[1]), np.float32), bounds[1:] > bounds[:-1]
    if filled.any():
        total[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0, dtype=np.float32)
    return total


def document_vectors(texts: Sequence[str | None], contexts: list[tuple[np.ndarray, np.ndarray]], learned: bool = False) -> np.ndarray:
    """Per text the means of its words' context and index vectors and of its forms' vectors, its length, repeats of the word before and distinct words.

    If contexts were ``learned`` from these texts, each is seen without what it added to them itself, as a new text would be.
    """
    found = [np.zeros((0, 3 * LENGTH + 3), np.float32)]
    for start, end in chunks(texts, CHUNK):
        hashes, bounds = word_hashes(texts[start:end])
        owner = np.repeat(np.arange(end - start), np.diff(bounds))
        order = np.lexsort((hashes, owner))
        words, texts_of = hashes[order], owner[order]
        firsts = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (texts_of[1:] != texts_of[:-1])])) if len(words) else np.zeros(0, np.int64)
        times = np.diff(np.append(firsts, len(words)))[:, None].astype(np.float32)
        words, cuts = words[firsts], np.searchsorted(firsts, bounds)
        around = np.zeros((len(words), LENGTH + 1), np.int32)
        for known, sums in contexts:
            if len(known):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                around += sums[at] * (known[at] == words)[:, None]
        if learned and len(words):
            around -= np.add.reduceat(_neighbours(hashes, owner)[order], firsts, axis=0, dtype=np.int32)
        means = around[:, :-1] / np.maximum(around[:, -1:], 1).astype(np.float32)
        size = np.maximum(np.diff(bounds), 1)[:, None].astype(np.float32)
        again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])])[: len(hashes), None]
        found.append(np.hstack([
            _totals(means * times, cuts) / size, _totals(index_vectors(words) * times, cuts) / size, _totals(index_vectors(word_forms(texts[start:end])), bounds) / size,
            np.log10(size), _totals(again, bounds) / np.maximum(size - 1, 1), np.diff(cuts)[:, None] / size,
        ]).astype(np.float32))
    return np.vstack(found)


class Model:
    """Network and temperature, learned from document vectors with 0 or 1 as label."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self.average = float(np.average(labels, weights=weights)) if len(inputs) else 0.5
        self.layers = None
        if len(np.unique(labels)) > 1:
            self._fit(inputs, labels.astype(np.float32), weights / weights.mean())

    def _fit(self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Adam on the weighted log loss of four texts in five; the temperature comes from the fifth."""
        random = np.random.default_rng(5)
        aside = random.random(len(inputs)) < 0.2
        self.centre, self.spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        inputs = (inputs - self.centre) / self.spread
        shapes = [(inputs.shape[1], HIDDEN), (HIDDEN,), (HIDDEN,), ()]
        self.layers = [(random.normal(size=shape) / np.sqrt(shape[0] if shape else 1) * (len(shape) > 0)).astype(np.float32) for shape in shapes]
        first = [np.zeros(shape, np.float32) for shape in shapes]
        second = [np.zeros(shape, np.float32) for shape in shapes]
        x, y, w = inputs[~aside], labels[~aside], weights[~aside]
        for turn in range(1, ROUNDS + 1):
            hidden = np.tanh(x @ self.layers[0] + self.layers[1])
            miss = (1 / (1 + np.exp(-(hidden @ self.layers[2] + self.layers[3]))) - y) * w / len(y)
            back = np.outer(miss, self.layers[2]) * (1 - hidden**2)
            steps = [x.T @ back + 1e-4 * self.layers[0], back.sum(axis=0), hidden.T @ miss + 1e-4 * self.layers[2], miss.sum()]
            for k, step in enumerate(steps):
                first[k] = 0.9 * first[k] + 0.1 * step
                second[k] = 0.999 * second[k] + 0.001 * step**2
                self.layers[k] = self.layers[k] - RATE * first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)
        raw, wanted = self._raw(inputs[aside]), np.where(labels[aside] > 0, 1, -1)
        losses = {t: float(np.sum(weights[aside] * np.logaddexp(0, -wanted * raw / t))) for t in np.geomspace(0.5, 8, 25)}
        self.temperature = min(losses, key=losses.get)

    def _raw(self, inputs: np.ndarray) -> np.ndarray:
        return np.tanh(inputs @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Probability that the text of each vector is good; the labels' average if there was only one label or none to learn from."""
        if self.layers is None:
            return np.full(len(inputs), self.average)
        inputs = (inputs - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(self._raw(inputs) / self.temperature, -30, 30)).astype(np.float64))


def quality_of(text: Column, docs: DataFrame, labels: DataFrame) -> Column:
    """The probability that a whole text is good, learned from a sample of ``labels(doc_id, quality)`` of ``docs(doc_id, text)``.

    Null and empty texts are scored as texts without words. Without labels all scores are 0.5.
    """
    limit_batches(docs.sparkSession)
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    # About 3000 rows of either label, so the join never moves the documents.
    chosen = F.broadcast(sample_per_label(known, "doc_id", "quality", SAMPLE))
    sample = saved(docs.select("doc_id", "text").join(chosen, "doc_id"), "quality-sample")
    context = docs.sparkSession.sparkContext
    contexts = context.broadcast(learn_contexts(sample))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = document_vectors(batch["text"].tolist(), contexts.value, learned=True)
            yield batch[["doc_id", "quality", "weight"]].assign(vector=[vector.tobytes() for vector in vectors])

    # Texts are measured whole, where they are; only their vectors come here.
    rows = sample.mapInPandas(measure, "doc_id long, quality int, weight double, vector binary").toPandas().sort_values(["doc_id", "vector"])
    vectors = np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(len(rows), 3 * LENGTH + 3)
    model = context.broadcast(Model(vectors, rows["quality"].to_numpy(), rows["weight"].to_numpy(float)))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.value.predict(document_vectors(batch.tolist(), contexts.value)), dtype="float64")

    return F.pandas_udf(run, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, to_learn: Column) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    Learns from the ``labels`` for which ``to_learn`` (an expression of ``doc_id``) holds. ``score`` is the
    probability of label 1, and ``predicted`` is 1 from 0.7 up. Repeated rows are returned as they come; null ids
    are held out; further columns are ignored. No rows give no rows.
    """
    held_out = ~F.coalesce(to_learn, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), docs, labels.where(to_learn)).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is; a quarter of the labels is held out from learning."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), fold("doc_id") != 2)
