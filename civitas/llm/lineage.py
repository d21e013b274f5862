"""Cuts a plan where several later steps read the same intermediate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from civitas.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept as files in the shared folder.

    Tasks that are repeated after a lost executor read those files.  Spark
    removes them once the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
