"""Sorting and ranked value lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys, ascending) -> DataFrame:
    """Sort by keys; NULLs last in both directions."""
    order = [F.col(k).asc_nulls_last() if asc else F.col(k).desc_nulls_last()
             for k, asc in zip(keys, ascending)]
    return df.orderBy(*order)


def top_column_values(df: DataFrame, column: str, max_records: int | None = None,
                      count_name: str = "n", value_name: str | None = None, order_by: Column | None = None) -> DataFrame:
    """Distinct values of ``column`` by how often they occur, most frequent
    first, ties by value ascending with NULL first, optionally the first
    ``max_records``.  ``order_by`` may be any other aggregate of a value's rows,
    such as ``F.sum("followers")``; ``count_name`` then holds that.  The
    aggregation is combinable; only the final top-k keeps the limit."""
    counted = df.groupBy(column).agg((F.count(F.lit(1)) if order_by is None else order_by).alias(count_name))
    ordered = counted.orderBy(F.col(count_name).desc_nulls_last(), F.col(column).asc_nulls_first())
    if max_records is not None:
        ordered = ordered.limit(max_records)
    if value_name:
        ordered = ordered.withColumnRenamed(column, value_name)
    return ordered


def top_values_of_table(spark, table: str, column: str, max_records: int | None = None,
                        default=None, count_name: str = "n") -> DataFrame:
    """``top_column_values`` of a catalog table; when the table does not
    exist the result is the ``default`` values (with no counts) instead."""
    if spark.catalog.tableExists(table):
        return top_column_values(spark.table(table), column, max_records, count_name)
    rows = [(v, None) for v in (default or [])]
    return spark.createDataFrame(rows, f"`{column}` string, `{count_name}` bigint")
