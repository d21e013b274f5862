"""Headed CSV seed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_csv_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None,
                  infer: bool = False) -> DataFrame:
    """Read a headed CSV; listed columns get their declared type (a value
    that does not fit fails the load), the others stay text (or are
    inferred with ``infer``).  Empty cells are NULL."""
    reader = spark.read.option("header", True).option("inferSchema", infer).option("mode", "FAILFAST")
    # Cells may hold line breaks, and quotes written twice.
    reader = reader.option("multiLine", True).option("escape", '"')
    df = reader.csv(path)
    types = column_types or {}
    unknown = set(types) - set(df.columns)
    if unknown:
        raise ValueError(f"type overrides name columns the seed lacks: {sorted(unknown)}")
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                       for c in df.columns])
