"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, label)`` of about ``most`` labelled documents, or of all if there are fewer.

    A hash of the id picks them, so a repeated task picks the same.  Rows with
    a NULL id, text or label are left out; an id labelled twice counts once.
    Only the picked labels are broadcast: some ``most`` pairs of numbers.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    every = max(1, round(known.count() / most))
    picked = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(every)) == 0
    known = known.where(picked).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(picked & F.col("text").isNotNull())
    return texts.join(F.broadcast(known), "id")
