"""As-of join: the last value known at each moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_at: str, right_at: str, values: list[str]) -> DataFrame:
    """``left`` with the ``values`` of the latest ``right`` row of its key at or before its moment.

    ``right`` has at most one row per key and moment.  The values are NULL where
    nothing was known yet, or where the left key is NULL.

    No left row meets more than one right row: the distinct moments asked for are
    laid among the known ones, and one ordered pass carries the last value along.
    A key's part of that pass has one row a distinct moment, so with dates it is
    bounded by the calendar, however many left rows share the key.
    """
    known = F.struct(*values)
    asked = left.where(F.col(left_key).isNotNull() & F.col(left_at).isNotNull()).select(
        F.col(left_key).alias("__key"), F.col(left_at).alias("__at")).distinct()
    told = right.select(F.col(right_key).alias("__key"), F.col(right_at).alias("__at"), known.alias("__known"))
    marks = told.withColumn("__asked", F.lit(False)).unionByName(asked.withColumn("__asked", F.lit(True)), allowMissingColumns=True)
    # What became known at the very moment counts.
    so_far = Window.partitionBy("__key").orderBy("__at", "__asked")
    answered = marks.withColumn("__known", F.last("__known", ignorenulls=True).over(so_far)).where("__asked")
    joined = left.join(answered, (F.col(left_key) == F.col("__key")) & (F.col(left_at) == F.col("__at")), "left")
    return joined.select(*left.columns, *(F.col(f"__known.{v}").alias(v) for v in values))
