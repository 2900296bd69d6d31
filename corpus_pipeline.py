"""Prepare a document table for language-model training.

``run(spark, folder)`` takes ``documents`` through the stages in turn: toxic
texts go, texts in no clear language go, one document of each group of near
copies stays, documents that hold benchmark items go, and the rest is mixed to
the sources' target weights.  Each stage is stored before the next one reads it,
so a failed run repeats one stage.

A null or empty text is in no clear language, so it goes with these.  Documents
need ``doc_id``, ``text``, ``lang`` and ``source``; all other columns stay as they
are, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, jaccard, language, mixing, queries, toxicity
from salesmart.sources.tables import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The columns that stages read by name.
READ = ("doc_id", "text", "lang", "source")


def apart(stage: Stage) -> Stage:
    """Pass all other columns of the documents under names that no operator uses, and give theirs back afterwards."""

    @wraps(stage)
    def run_apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        hidden = {c if c in READ else f"column {i}": c for i, c in enumerate(docs.columns)}
        found = stage(spark, docs.toDF(*hidden), folder)
        names = [hidden.get(c, c) for c in found.columns]
        # A column that a stage adds yields to one of the documents with its name.
        added = {c: c + "_" * sum(n.rstrip("_") == c for n in hidden.values()) for c in found.columns if c not in hidden}
        return found.toDF(*(added.get(c, n) for c, n in zip(found.columns, names)))

    return run_apart


@apart
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model, learned from ``labels``, does not call toxic."""
    model = queries.toxicity_model(docs, queries.read(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where("NOT toxic").select(docs.columns)


@apart
def drop_unclear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language stands out, and set ``lang`` where it was null."""
    found = language.identify_language(docs, language.learn_dictionaries(docs)).where("reliable")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@apart
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and a single row of it."""
    groups = materialize(jaccard.jaccard_groups(docs), "groups")
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = materialize(groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "groups")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


@apart
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents without a copy of a ``benchmark`` item."""
    return decontaminate.add_leaks(docs, queries.read(spark, folder, "benchmark")).where("size(leaks) = 0").select(docs.columns)


@apart
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets; adds the output shard."""
    sized = materialize(docs.select("doc_id", "source", queries.size_in_words(F.col("text")).alias("size")), "sizes")
    plan = mixing.plan_mix(sized, queries.cycled_weights(sized))
    return mixing.write_order(mixing.take_mix(docs, plan)).select(*docs.columns, "shard")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus of the folder's ``documents``."""
    docs = queries.read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs
