"""URL filter: explicit rules first, a character language-model ratio for the rest.

Two smoothed variable-order Markov models learn how accepted and rejected
URLs are written. A URL is judged by the difference of its log-likelihoods per
character, against a limit calibrated on URLs that the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.counters import summed_counters
from rivulet.llm.words import mix
from rivulet.sources.tables import read_table

#: Host and path that a URL's must start with, and the verdict. The longest fitting rule wins.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
#: Longest history of a character, slots of the count table, and the weight of the next shorter history.
ORDER, SLOTS, PRIOR = 5, 1 << 20, 2.0
#: Steps in which the limit is sought, from -RANGE to RANGE nats a character.
STEPS, RANGE = 2000, 5.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls. A rule holds for its host and all below it."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda x: len(x[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def _histories(texts: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Slots of the runs of 0 to ``ORDER`` + 1 characters that end at each byte of all texts, and where texts start."""
    parts = [b"\n" * (ORDER + 1) + text.encode() for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    runs, slots = np.zeros(len(data), np.uint64), []
    for length in range(ORDER + 2):
        slots.append((mix(runs + np.uint64(length << 56)) & np.uint64(SLOTS - 1)).astype(np.int64))
        runs = runs | (np.concatenate([np.zeros(length, np.uint64), data[: len(data) - length]]) << np.uint64(8 * length))
    starts = np.cumsum([0] + [len(part) for part in parts])[:-1]
    return slots, starts


def _slots_of(batch: pd.DataFrame) -> Iterator[np.ndarray]:
    slots, starts = _histories(batch["text"].tolist())
    inner = np.ones(len(slots[0]), bool)
    for place in range(ORDER + 1):
        inner[starts + place] = False
    for found in slots:
        yield found[inner]


def log_likelihoods(texts: Sequence[str], counts: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text per character; 0 for an empty one."""
    slots, starts = _histories(texts)
    chance = np.full(len(slots[0]), 1 / 256)
    for longer, shorter in zip(slots[1:], slots[:-1]):
        # The history of a run is the run one shorter that ends one character before.
        history = np.concatenate([[0], counts[shorter][:-1]])
        chance = (counts[longer] + PRIOR * chance) / (history + PRIOR)
    logs = np.log(np.minimum(chance, 1))
    for place in range(ORDER + 1):
        logs[starts + place] = 0
    lengths = np.diff(np.append(starts, len(logs))) - ORDER - 1
    return np.add.reduceat(logs, starts) / np.maximum(lengths, 1)


def _differences(models):
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        accepted, rejected = models.value
        for texts in batches:
            yield pd.Series(log_likelihoods(texts, accepted) - log_likelihoods(texts, rejected) if len(texts) else [], dtype="float64")

    return F.pandas_udf(run, "double")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, difference)`` for every row of ``pages(page_id, url)``.

    ``verdict`` is the longest fitting rule's, else that of the models, which learn from the URLs that
    rules decide: three in four for the counts, the rest for the limit of ``difference``. If rules
    decide only one way or not at all, other URLs are allowed. Null URLs and those without
    ``://`` have an empty host and path and no rule. Repeated rows are returned as they come;
    further columns are ignored.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = longest_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "says": says, "text": F.concat("host", "path")})
    to_learn = F.crc32("text") % 4 != 0
    models = [summed_counters(rows.where(F.col("says") == verdict).where(to_learn).select("text"), SLOTS, _slots_of) for verdict in ("allow", "block")]
    judged = rows.withColumn("difference", _differences(spark.sparkContext.broadcast(models))("text"))
    step = F.floor((F.greatest(F.lit(-RANGE), F.least(F.lit(RANGE), "difference")) + RANGE) / (2 * RANGE) * (STEPS - 1)).cast("int")
    held = judged.where("says is not null").where(~to_learn).groupBy("says", step.alias("step")).count().collect()
    per_step = {verdict: np.zeros(STEPS) for verdict in ("allow", "block")}
    for row in held:
        per_step[row["says"]][row["step"]] = row["count"]
    limit = -np.inf
    if all(counts.any() for counts in per_step.values()):
        shares = {verdict: np.cumsum(counts) / counts.sum() for verdict, counts in per_step.items()}
        apart = shares["block"] - shares["allow"]
        best = np.flatnonzero(apart == apart.max())  # the middle of the steps that part them equally well
        limit = (int(best[len(best) // 2]) + 1) / (STEPS - 1) * 2 * RANGE - RANGE
    modelled = F.when(F.col("difference") >= float(limit), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("says", modelled).alias("verdict"), "difference")


def judged_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs to crawl or keep, by the standing rules and what they imply for other hosts."""
    return judge_urls(read_table(spark, folder, "pages"))
