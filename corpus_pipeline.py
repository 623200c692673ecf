"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, and all but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.contamination import contained_items
from rivulet.llm.language_id import UNKNOWN, language_of
from rivulet.llm.ngram_join import ngram_components
from rivulet.llm.packing import pack_documents
from rivulet.llm.quality import GOOD, quality_of
from rivulet.llm.storage import saved
from rivulet.sources.tables import read_table

KEY = "_row_key"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the table ``labels``."""
    return docs.where(quality_of(F.col("text"), docs, read_table(spark, folder, "labels")) >= GOOD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without a letter or between two languages go."""
    found = language_of(F.col("text"), docs)
    return docs.where((found["lang_pred"] != UNKNOWN) & ~found["ambiguous"])


def with_key(docs: DataFrame) -> DataFrame:
    """Add a key that parts rows with different texts also if they have the same ``doc_id`` or none."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; one without an id only if none has one."""
    keyed = with_key(docs)
    groups = ngram_components(keyed.select(F.col(KEY).alias("doc_id"), "text")).select(F.col("doc_id").alias(KEY), "component_id")
    groups = saved(groups.distinct(), "near-copies")
    shared = groups.where(F.col(KEY) != F.col("component_id")).select("component_id").distinct()
    members = keyed.select(KEY, "doc_id").join(groups.join(shared, "component_id", "left_semi"), KEY)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", KEY)).alias("first"))
    members = saved(members.join(first, "component_id").where(F.col(KEY) != F.col(f"first.{KEY}")).select(KEY).distinct(), "near-copies-dropped")
    kept = keyed.join(members, KEY, "left_anti")
    repeated = saved(kept.groupBy(KEY).count().where("count > 1").select(KEY), "repeated-rows")
    if not repeated.isEmpty():
        once = kept.join(repeated, KEY, "left_semi").dropDuplicates([KEY])
        kept = kept.join(repeated, KEY, "left_anti").unionByName(once)
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't quote an item of the table ``benchmark``."""
    keyed = with_key(docs)
    leaks = contained_items(keyed.select(F.col(KEY).alias("doc_id"), "text"), read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias(KEY))
    return keyed.join(leaks.distinct(), KEY, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of the documents in training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each on the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
