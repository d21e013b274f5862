"""Data-quality checks.

Each check returns a lazy DataFrame of violations; its row count is the
failure count unless the docstring says otherwise.  ``where`` (a Column or SQL
text) narrows the rows a check looks at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions._util import col
from civitas.operators.ordered import next_in_key, previous_in_global_order, previous_of_few


def _filtered(df: DataFrame, where) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def failure_count(result: DataFrame, column: str | None = None) -> int:
    """Failures of a check: its row count, or the sum of ``column``."""
    if column is None:
        return result.count()
    total = result.agg(F.sum(column)).first()[0]
    return int(total or 0)


def _bound(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.expr(v)
    return F.lit(v)


def check_accepted_range(df: DataFrame, column, min_value=None, max_value=None,
                         inclusive: bool = True, where=None) -> DataFrame:
    """Rows whose value lies outside the bounds (either optional, either may
    be a column or SQL text).  NULL passes."""
    c = col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | ((c < _bound(min_value)) if inclusive else (c <= _bound(min_value)))
    if max_value is not None:
        cond = cond | ((c > _bound(max_value)) if inclusive else (c >= _bound(max_value)))
    return _filtered(df, where).where(cond)


def check_at_least_one(df: DataFrame, column, where=None) -> DataFrame:
    """One row (``non_null_count`` 0) when the column has no non-NULL value."""
    counted = _filtered(df, where).agg(F.count(col(column)).alias("non_null_count"))
    return counted.where(F.col("non_null_count") == 0)


def check_cardinality_equality(a: DataFrame, column_a, b: DataFrame, column_b) -> DataFrame:
    """(value, num) pairs found on one side only; NULL is a value."""
    ca = a.groupBy(col(column_a).alias("value")).agg(F.count(F.lit(1)).alias("num"))
    cb = b.groupBy(col(column_b).alias("value")).agg(F.count(F.lit(1)).alias("num"))
    return ca.subtract(cb).unionByName(cb.subtract(ca))


def _row_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both row counts in one row, from one aggregation over tagged rows."""
    tagged = (a.select(F.lit(1).alias("__a"), F.lit(0).alias("__b"))
              .unionByName(b.select(F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    return tagged.agg(F.coalesce(F.sum("__a"), F.lit(0)).cast("long").alias("count_a"),
                      F.coalesce(F.sum("__b"), F.lit(0)).cast("long").alias("count_b"))


def check_equal_rowcount(a: DataFrame, b: DataFrame) -> DataFrame:
    """Always one row: both counts and ``diff_count``, the failure count."""
    return _row_counts(a, b).withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def check_fewer_rows_than(a: DataFrame, b: DataFrame) -> DataFrame:
    """Always one row; ``row_count_delta`` is the excess of ``a``, 1 when equal,
    else 0, and is the failure count."""
    delta = (F.when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b"))
             .when(F.col("count_a") == F.col("count_b"), F.lit(1)).otherwise(F.lit(0)))
    return _row_counts(a, b).withColumn("row_count_delta", delta.cast("long"))


def check_equality(a: DataFrame, b: DataFrame, compare_columns=None) -> DataFrame:
    """Set difference both ways on ``compare_columns``, tagged ``which_diff``
    ('a_minus_b' or 'b_minus_a'); repeats are ignored, NULLs compare equal."""
    cols = list(compare_columns or a.columns)
    sa, sb = a.select(*cols), b.select(*cols)
    left = sa.subtract(sb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
    right = sb.subtract(sa).select(F.lit("b_minus_a").alias("which_diff"), *cols)
    return left.unionByName(right)


def check_expression_is_true(df: DataFrame, expression, condition=None) -> DataFrame:
    """Rows meeting ``condition`` where ``expression`` is false; NULL passes."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    return _filtered(df, condition).where(~expr)


def check_mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by=(),
                                    gaps: str = "allowed", zero_length_range_allowed: bool = False,
                                    tie_break: bool = True) -> DataFrame:
    """Ranges that overlap the next one in their partition or are malformed.

    Ranges are ordered by the lower bound, ties by the upper bound.  A range
    fails when lower < upper (<= with zero length allowed) does not hold, or
    when upper compared with the next lower breaks the gap rule: 'allowed'
    needs upper <= next, 'not_allowed' upper = next, 'required' upper < next.
    NULL bounds fail.  Without ``partition_by`` the whole table is one order,
    which is ordered in buckets rather than in one task.
    """
    keys = list(partition_by)
    order = [F.col(lower), F.col(upper)] if tie_break else [F.col(lower)]
    if keys:
        ranged = next_in_key(df, keys, order, lower, "next_lower_bound")
        last = F.col("next_lower_bound").isNull()
    else:
        ranged = previous_in_global_order(df, lower, "next_lower_bound", descending=True,
                                          ties=[F.col(upper).desc()] if tie_break else [])
        # Ranges without a lower bound have no place in the order, but they fail.
        unplaced = df.where(F.col(lower).isNull())
        ranged = ranged.unionByName(unplaced.withColumn("next_lower_bound", F.col(lower)))
        last = F.col("next_lower_bound").isNull()
    ok_range = (F.col(lower) <= F.col(upper)) if zero_length_range_allowed else (F.col(lower) < F.col(upper))
    ok_next = {"allowed": F.col(upper) <= F.col("next_lower_bound"),
               "not_allowed": F.col(upper) == F.col("next_lower_bound"),
               "required": F.col(upper) < F.col("next_lower_bound")}[gaps]
    valid = F.coalesce(ok_range, F.lit(False)) & (last | F.coalesce(ok_next, F.lit(False)))
    return ranged.where(~valid)


def check_not_accepted_values(df: DataFrame, column, values) -> DataFrame:
    """Each forbidden value present, with ``n_records``; NULL is never forbidden."""
    c = col(column)
    return (df.where(c.isin(list(values))).groupBy(c.alias(column if isinstance(column, str) else "value"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_accepted_values(df: DataFrame, column, values) -> DataFrame:
    """Each non-NULL value outside the list, with ``n_records``."""
    c = col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias(column if isinstance(column, str) else "value"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_not_constant(df: DataFrame, column, where=None) -> DataFrame:
    """One row (``distinct_count`` 1) when the column holds exactly one
    distinct non-NULL value; an empty table passes."""
    counted = _filtered(df, where).agg(F.count_distinct(col(column)).alias("distinct_count"))
    return counted.where(F.col("distinct_count") == 1)


def check_not_null_proportion(df: DataFrame, column, at_least: float, at_most: float = 1.0,
                              where=None) -> DataFrame:
    """One row with the non-NULL share when it lies outside the inclusive
    bounds; an empty table passes."""
    share = F.try_divide(F.count(col(column)), F.count(F.lit(1))).cast("double")
    counted = _filtered(df, where).agg(share.alias("non_null_proportion"))
    p = F.col("non_null_proportion")
    return counted.where(p.isNotNull() & ((p < at_least) | (p > at_most)))


def check_recency(df: DataFrame, field, datepart: str, interval: int,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """One row (``most_recent``, ``threshold``) when the newest value is older
    than ``as_of`` minus the interval; none when there is no value."""
    now = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), now)
    agg = df.agg(F.max(col(field)).alias("most_recent")).withColumn("threshold", threshold)
    return agg.where(F.col("most_recent") < F.col("threshold"))


def check_relationships_where(child: DataFrame, column, parent: DataFrame, field,
                              from_condition=None, to_condition=None) -> DataFrame:
    """Non-NULL child keys with no parent (both sides filtered); repeats kept."""
    c = _filtered(child, from_condition)
    p = _filtered(parent, to_condition).select(col(field).alias("__parent_key")).distinct()
    c = c.where(col(column).isNotNull())
    return c.join(p, col(column) == F.col("__parent_key"), "left_anti")


def check_sequential_values(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                            previous_name: str = "previous_value", few: bool = False) -> DataFrame:
    """Values that are not the previous value (in the whole table's order)
    plus the step.  The first value passes; repeated values fail.  ``few`` says
    that the values are bounded, as distinct days are, and need no large sort;
    other columns are then left out."""
    ranked = (previous_of_few if few else previous_in_global_order)(df, column, previous_name)
    if datepart is None:
        expected = F.col(previous_name) + F.lit(interval)
    elif datepart.lower() == "day" and dict(df.dtypes)[column] == "date":
        expected = F.date_add(F.col(previous_name), interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col(previous_name))
    return ranked.where(F.col(previous_name).isNotNull() & (F.col(column) != expected))


def check_not_null_where(df: DataFrame, column, where=None) -> DataFrame:
    """Rows holding NULL."""
    return _filtered(df, where).where(col(column).isNull())


def check_unique_where(df: DataFrame, column, where=None) -> DataFrame:
    """Repeated non-NULL values with their counts."""
    c = col(column)
    return (_filtered(df, where).where(c.isNotNull()).groupBy(c)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_unique_combination(df: DataFrame, columns, where=None) -> DataFrame:
    """Repeated combinations (NULLs group together) with their counts."""
    return (_filtered(df, where).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_columns_equal(df: DataFrame, actual, expected, null_safe: bool = False) -> DataFrame:
    """Rows where two columns differ; by default a NULL on either side passes."""
    if null_safe:
        return df.where(~col(actual).eqNullSafe(col(expected)))
    return df.where(col(actual) != col(expected))


def check_not_empty_string(df: DataFrame, column) -> DataFrame:
    """Rows holding ''."""
    return df.where(col(column) == F.lit(""))
