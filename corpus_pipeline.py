"""Prepares a corpus for training, from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; ``folder`` holds the label tables.  All but the last return
the columns of ``docs``.  ``run`` applies them to the folder's documents, with a
written table between any two, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import jobs, mixing, near_duplicates, secrets, toxicity
from civitas.session import new_run_dir
from civitas.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; those without text stay."""
    model = jobs.toxicity_model(spark, jobs.documents(spark, folder), folder)
    return docs.where(toxicity.score(F.col("text"), model)["score"] < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``."""
    jobs.bound_batches(spark)
    return near_duplicates.keep_first(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of every secret; ``n_chars`` follows the text."""
    jobs.bound_batches(spark)
    clean = secrets.redact_secrets(F.col("text"))
    hidden = docs.withColumn("text", clean)
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else hidden


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that good and poor ones get their weights in tokens; none is dropped."""
    measured, rate = jobs.quality_rates(spark, docs, folder)
    return mixing.repeat_rows(docs, rate(measured))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the bytes they decode to."""
    jobs.bound_batches(spark)
    return jobs.tokens_of(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_to_weights),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Every stage's result is a table in a new folder below the shared one; they
    stay there for inspection until the shared folder is cleared.
    """
    docs, target = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
