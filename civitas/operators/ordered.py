"""Order-dependent operators: changes between readings and neighbours in order.

Per-key windows are used where a key's rows are bounded by the calendar
(one reading per entity per collection run).  Ordering a whole table is done
in value buckets so no single task receives every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions._util import col


def counter_deltas(df: DataFrame, key, order_cols, counters: dict[str, str]) -> DataFrame:
    """Add, for each ``total -> change`` pair, the total minus the previous
    row's total within ``key``.  The first row of a key, or a NULL on either
    side, gives NULL; negative changes are kept.  All changes share one sort.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumns({out: col(total) - F.lag(col(total)).over(w)
                           for total, out in counters.items()})


def next_in_key(df: DataFrame, keys, order_cols, column: str, out: str) -> DataFrame:
    """The following row's ``column`` within each key (NULL for the last)."""
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn(out, F.lead(col(column)).over(w))


# Rows that one task orders, about.
RANGE_ROWS = 2_000_000


def previous_of_few(df: DataFrame, value: str, out: str) -> DataFrame:
    """``(value, out)``: every value of a column with the one before it, NULL for the first.

    For columns whose values are bounded, such as distinct days: one row holds them all."""
    ordered = df.where(F.col(value).isNotNull()).agg(F.sort_array(F.collect_list(value)).alias("__all"))
    return ordered.select("__all", F.posexplode("__all").alias("__at", value)).select(value, F.get("__all", F.col("__at") - 1).alias(out))


def previous_in_global_order(df: DataFrame, value: str, out: str, num_buckets: int | None = None,
                             relative_error: float | None = None, descending: bool = False, ties=()) -> DataFrame:
    """Add ``out``: the value of the preceding row when the whole table is
    ordered by ``value`` (ascending, or descending, which yields the next
    value); NULL for the first row.  Rows with a NULL value are dropped: they
    have no place in the order.  Equal values are ordered by ``ties``.

    A window with no partition would sort every row in one task.  Instead the
    value range is cut at approximate quantiles into ``num_buckets`` ranges of
    similar size, each range is ordered in its own task, and the first row of
    a range takes the edge value of the nearest earlier non-empty range from a
    summary with one row per range.  Only the cut points (``num_buckets - 1``
    numbers) reach the driver.

    There are as many ranges as shuffle partitions, and more where these would
    hold over ``RANGE_ROWS`` rows each; the quantiles are a quarter of a range
    exact, so no range outgrows its task.  ``df`` is read several times: store it
    first if it is costly.
    """
    from pyspark.ml.feature import Bucketizer

    spark = df.sparkSession
    if num_buckets is None:
        num_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // RANGE_ROWS))
    num_buckets = max(1, num_buckets)
    if relative_error is None:
        relative_error = 1 / (4 * num_buckets)
    dtype = dict(df.dtypes)[value]
    if dtype == "date":
        order_num = F.unix_date(F.col(value)).cast("double")
    elif dtype.startswith("timestamp"):
        order_num = F.unix_micros(F.col(value)).cast("double")
    else:
        order_num = F.col(value).cast("double")
    if descending:
        order_num = -order_num
    rows = df.where(F.col(value).isNotNull()).withColumn("__num", order_num)
    probs = [i / num_buckets for i in range(1, num_buckets)]
    cuts = rows.approxQuantile("__num", probs, relative_error) if probs else []
    splits = [float("-inf")] + sorted(set(c for c in cuts if c == c)) + [float("inf")]
    if len(splits) < 3:
        # No cut points (an empty or single-valued input): one range.
        bucketed = rows.withColumn("__bucket", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol="__num", outputCol="__bucket",
                              handleInvalid="keep").transform(rows)
    sort_key = F.col(value).desc() if descending else F.col(value).asc()
    in_bucket = bucketed.withColumn(
        "__prev", F.lag(F.col(value)).over(Window.partitionBy("__bucket").orderBy(sort_key, *ties)))
    # One row per non-empty bucket: at most num_buckets rows, safe to broadcast.
    edge = F.min(value) if descending else F.max(value)
    summary = bucketed.groupBy("__bucket").agg(edge.alias("__edge"))
    summary = summary.withColumn(
        "__before", F.lag("__edge").over(Window.orderBy("__bucket"))).select("__bucket", "__before")
    stitched = in_bucket.join(F.broadcast(summary), "__bucket", "left")
    return (stitched.withColumn(out, F.coalesce(F.col("__prev"), F.col("__before")))
            .drop("__num", "__bucket", "__prev", "__before"))
