"""A keyed archive kept current from a stream.

Each micro-batch is merged into the stored rows: of all versions of a key, the
greatest counts.  That choice depends on the versions alone, not on the order in
which they arrive, so late edits win, older versions change nothing, and a batch
that is run again after a failure does no harm.  A batch reads and rewrites only
the parts of the archive that its keys belong to, as new files beside the old.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civitas.sources.snapshots import LandedDays
from civitas.streaming.incremental_load import file_stream


def latest_versions(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, which names all other columns; NULL is lowest.

    Combined in each task before the shuffle, however many versions a key has."""
    greatest = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("row"))
    return greatest.select(*(c if c in keys else F.col(f"row.{c}") for c in rows.columns))


def merge_into(archive: LandedDays, rows: DataFrame, key: str, order: list[str]) -> None:
    """Merge new versions into the archive, whose date column must follow from the key alone."""
    touched = rows.select(archive.date_column).distinct()
    days = [r[0] for r in touched.collect()]
    if days:
        versions = archive.read(rows.schema, days).unionByName(rows)
        archive.land(latest_versions(versions, [key, archive.date_column], order), rows.sparkSession.createDataFrame([(d,) for d in days], "day date"))


def start_archive(spark: SparkSession, source_path: str, schema: T.StructType, archive: LandedDays, checkpoint_path: str,
                  transform: Callable[[DataFrame], DataFrame], key: str, order: list[str],
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge all files that are new since the last run, and stop; the checkpoint keeps count of them."""
    stream = transform(file_stream(spark, source_path, schema, max_files_per_trigger))
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(availableNow=True)
    return writer.foreachBatch(lambda rows, _: merge_into(archive, rows, key, order)).start()
