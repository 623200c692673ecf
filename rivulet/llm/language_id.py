"""Language identification with error-correcting output codes.

Every language has a codeword. A binary classifier on character n-grams predicts
each bit, and the language whose codeword fits the predictions at the least loss
wins; bits that were harder to learn count for less. A few wrong bits thus do no harm, and a
second codeword that fits about as well marks a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.samples import sample_per_label
from rivulet.llm.storage import limit_batches
from rivulet.llm.words import chunks
from rivulet.sources.tables import read_table

#: The model is fitted on about so many whole texts of each language.
SAMPLE = 800
#: Slots for n-grams of these lengths in bytes.
SLOTS, LENGTHS = 4096, (2, 3, 4)
ROUNDS, RATE, DECAY = 150, 2.0, 1e-5
#: Below this score, another codeword fits about as well.
CLEAR = 0.6
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def codewords(count: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``count`` classes: every way to part up to 5 of them, else random balanced columns."""
    if count <= 5:
        columns = [[1 - 2 * (number >> place & 1) for place in range(count)] for number in range(2, 2**count, 2)]
        return np.array(columns or [[1]], np.float32).T
    random = np.random.default_rng(count)
    half = np.where(np.arange(count) % 2, 1, -1)
    return np.array([random.permutation(half) for _ in range(int(10 * np.log2(count)))], np.float32).T


def ngram_shares(texts: Sequence[str | None]) -> np.ndarray:
    """Per text, the square roots of its n-grams' shares; only letters count, in lower case."""
    parts = [b" " + text.lower().encode() + b" " if text else b" " for text in texts]
    data = _LETTERS[np.frombuffer(b"".join(parts), np.uint8)]
    data = data.astype(np.uint32)
    cuts = np.cumsum([0] + [len(part) for part in parts])
    result = np.zeros((len(parts), SLOTS), np.float32)
    for length in LENGTHS:
        runs = np.full(max(0, len(data) - length + 1), length, np.uint32)
        for place in range(length):
            runs = runs * np.uint32(0x01000193) ^ data[place : place + len(runs)]
        slots = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS.bit_length() + 1)
        for row, start, end in zip(result, cuts[:-1], cuts[1:] - length + 1):
            if end > start:
                row += np.bincount(slots[start:end], minlength=SLOTS)
    return np.sqrt(result / np.maximum(result.sum(axis=1, keepdims=True), 1))


class Model:
    """Bit classifiers, codewords and the weight of each bit."""

    def __init__(self, shares: np.ndarray, languages: Sequence[str]):
        self.names = sorted(set(languages))
        self.codes = codewords(len(self.names))
        bits = self.codes[[self.names.index(x) for x in languages]] if len(shares) else np.zeros((0, self.codes.shape[1]), np.float32)
        self.weights = np.zeros((SLOTS, bits.shape[1]), np.float32)
        self.shift = np.zeros(bits.shape[1], np.float32)
        self.trust = np.ones(bits.shape[1], np.float32)
        if len(self.names) > 1:
            self._fit(shares, bits)

    def _fit(self, shares: np.ndarray, bits: np.ndarray) -> None:
        """Logistic regression of all bits at once, by gradient descent with momentum."""
        moved, moved_shift = np.zeros_like(self.weights), np.zeros_like(self.shift)
        for _ in range(ROUNDS):
            miss = bits / (1 + np.exp(np.clip(bits * (shares @ self.weights + self.shift), -30, 30)))
            moved = 0.9 * moved + RATE * (shares.T @ miss / len(bits) * 10 - DECAY * self.weights)
            moved_shift = 0.9 * moved_shift + RATE * miss.mean(axis=0)
            self.weights += moved
            self.shift += moved_shift
        right = (bits * (shares @ self.weights + self.shift) > 0).mean(axis=0)
        self.trust = np.maximum(2 * right - 1, 0.01).astype(np.float32)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its share of the fit of all codewords; unknown without a letter."""
        margins = ngram_shares(texts) @ self.weights + self.shift
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.trust
        fits = np.exp(losses.min(axis=1, keepdims=True) - losses)
        scores = 1 / fits.sum(axis=1)
        known = np.array([bool(self.names) and text is not None and any(map(str.isalpha, text)) for text in texts], bool)
        best = losses.argmin(axis=1)
        return [self.names[i] if ok else UNKNOWN for i, ok in zip(best, known)], np.where(known, scores, 0.0)


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        packed = [row.astype(np.float16).tobytes() for start, end in chunks(texts) for row in ngram_shares(texts[start:end])]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "shares": packed})


def language_of(text: Column, examples: DataFrame) -> Column:
    """A column ``(lang_pred, score, ambiguous)`` for whole texts, learned from a sample of ``examples(doc_id, text, lang)``.

    Texts that are null or have no letter are ``und`` with score 0, and so are all if there is nothing to learn from.
    """
    limit_batches(examples.sparkSession)
    sample = sample_per_label(examples.select("doc_id", "text", "lang").where("text is not null"), "doc_id", "lang", SAMPLE)
    # Texts stay in the tasks; the driver gets a few kilobytes for each, whatever its length.
    sample = sample.select("doc_id", "text", "lang").mapInPandas(_shares, "doc_id long, lang string, shares binary").toPandas().sort_values(["doc_id", "shares"])
    shares = np.frombuffer(b"".join(sample["shares"]), np.float16).reshape(-1, SLOTS).astype(np.float32)
    model = examples.sparkSession.sparkContext.broadcast(Model(shares, sample["lang"].tolist()))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            found = [model.value.predict(texts[start:end]) for start, end in chunks(texts)]
            scores = np.concatenate([np.zeros(0), *(scores for _, scores in found)])
            yield pd.DataFrame({"lang_pred": [name for names, _ in found for name in names], "score": scores, "ambiguous": scores < CLEAR})

    return F.pandas_udf(run, "lang_pred string, score double, ambiguous boolean")(text)


def identify_languages(docs: DataFrame, to_learn: Column) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, ambiguous)`` for every row of ``docs(doc_id, text, lang)``.

    Learns from rows for which ``to_learn`` holds and ``lang`` is known; only texts are used to predict.
    Repeated rows are returned as they come; further columns are ignored. No rows give no rows.
    """
    held_out = ~F.coalesce(to_learn, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), docs.where(to_learn)).alias("found"))
    return rows.select("doc_id", "held_out", "found.*")


def fold(key: str) -> Column:
    """A number from 0 to 3 by which rows are set aside for testing."""
    return F.crc32(F.col(key).cast("string")) % 4


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    return identify_languages(read_table(spark, folder, "documents"), fold("doc_id") != 2)
