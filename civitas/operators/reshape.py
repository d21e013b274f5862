"""Column-level reshaping: projection by exclusion, flattening, pivots."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions._util import col


def star(df: DataFrame, exclude=(), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns except a case-insensitive exclusion list, renamed
    ``prefix + name + suffix``, in table order."""
    drop = {c.lower() for c in exclude}
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}")
                       for c in df.columns if c.lower() not in drop])


def nullcheck(df: DataFrame, columns=None) -> DataFrame:
    """'' becomes NULL in the given string columns (all of them by default)."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    chosen = set(strings if columns is None else [c for c in columns if c in strings])
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in chosen else F.col(f"`{c}`")
                       for c in df.columns])


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Dots in column names become underscores; a collision is an error."""
    new = [c.replace(".", "_") for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after replacing dots: {new}")
    return df.toDF(*new)


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested structs become leaf columns named ``parent_child``; arrays stay whole."""
    cols: list[Column] = []

    def walk(prefix_path: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(prefix_path + [f.name], f.dataType)
        else:
            ref = F.col(".".join(f"`{p}`" for p in prefix_path))
            cols.append(ref.alias(sep.join(prefix_path)))

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    out = df.select(*cols)
    if len(set(out.columns)) != len(out.columns):
        raise ValueError(f"flattened names collide: {out.columns}")
    return out


def stamp_load_time(df: DataFrame, as_of: dt.datetime, name: str = "scraped_at") -> DataFrame:
    """One load instant for the whole batch."""
    return df.withColumn(name, F.lit(as_of).cast("timestamp"))


def unify_missing(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL, the one missing marker."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    return df.select(*[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in floats else F.col(c)
                       for c in df.columns])


def select_rename(df: DataFrame, columns, mapping: dict[str, str]) -> DataFrame:
    """Keep ``columns`` and rename some of them."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in columns])


def unpivot(df: DataFrame, exclude, remove=(), field_name: str = "field_name",
            value_name: str = "value", cast_to: str = "string", cast_fn=None) -> DataFrame:
    """Wide to long.  ``exclude`` columns stay as ids, ``remove`` columns are
    dropped (both case-insensitive); every other column gives one row per input
    row, NULL values included.  ``cast_fn`` may replace the plain cast."""
    ex = {c.lower() for c in exclude}
    rm = {c.lower() for c in remove}
    ids = [c for c in df.columns if c.lower() in ex]
    values = [c for c in df.columns if c.lower() not in ex and c.lower() not in rm]
    to_text = cast_fn or (lambda c: F.col(c).cast(cast_to))
    prepared = df.select(*ids, *[to_text(c).alias(c) for c in values])
    return prepared.unpivot(ids, values, field_name, value_name)


def pivot(df: DataFrame, group_by, column: str, values, agg: str = "sum", then_value=1, else_value=0,
          prefix: str = "", suffix: str = "", cmp: str = "=", distinct: bool = False, safe_names: bool = False) -> DataFrame:
    """One conditional aggregate per listed value: ``agg(case when column cmp
    value then then_value else else_value end)``.  An absent combination
    yields ``else_value`` aggregated (0 for counts), never NULL.  ``cmp``
    'contains' tests membership in an array column.  ``distinct`` aggregates
    distinct values only; ``then_value`` may be a column, and an ``else_value`` of
    None leaves other rows out of a count.  ``safe_names`` turns each value into
    a column name that needs no quotes."""
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, ">": lambda a, b: a > b,
           "<": lambda a, b: a < b, ">=": lambda a, b: a >= b, "<=": lambda a, b: a <= b,
           "contains": lambda a, b: F.array_contains(a, b)}
    if distinct:
        fn = {"sum": F.sum_distinct, "count": F.count_distinct}.get(agg) or getattr(F, agg)
    else:
        fn = getattr(F, agg)
    name = (lambda v: re.sub(r"[^a-z0-9_]", "", re.sub(r"[ -]+", "_", str(v).lower()))) if safe_names else str
    aggs = [fn(F.when(ops[cmp](col(column), F.lit(v)), then_value if isinstance(then_value, Column) else F.lit(then_value)).otherwise(F.lit(else_value)))
            .alias(f"{prefix}{name(v)}{suffix}") for v in values]
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    return df.groupBy(*keys).agg(*aggs)


# Labels whose flags share one long.
_FLAGS = 62


def distinct_by_label(df: DataFrame, group_by: str, members: str, labels: str, names: dict[str, str], total: str) -> DataFrame:
    """Distinct members of each group, in ``total`` and for each label in a column of its own.

    ``members`` and ``labels`` are arrays, so labels overlap, and a member may turn
    up under several of them in several rows; ``names`` gives the column of every
    label counted.  NULL members count nowhere, but their groups stay.

    A row's labels become bits before its members are unfolded, and a member's bits
    are joined before they are counted.  So there is one row per member and group,
    not one per column, and a large group is counted in many tasks.
    """
    words = [list(names)[i:i + _FLAGS] for i in range(0, len(names), _FLAGS)]

    def bits(word: list[str]) -> Column:
        flags = (F.when(F.array_contains(labels, F.lit(label)), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, label in enumerate(word))
        return reduce(lambda a, b: a.bitwiseOR(b), flags)

    flagged = df.select(group_by, *(bits(word).alias(f"__bits{i}") for i, word in enumerate(words)), F.explode_outer(members).alias("__member"))
    each = flagged.groupBy(group_by, "__member").agg(*(F.bit_or(f"__bits{i}").alias(f"__bits{i}") for i in range(len(words))))
    counts = [F.count_if(F.col("__member").isNotNull() & (F.col(f"__bits{i}").bitwiseAND(F.lit(1 << bit)) != 0)).alias(names[label])
              for i, word in enumerate(words) for bit, label in enumerate(word)]
    return each.groupBy(group_by).agg(F.count("__member").alias(total), *counts)


def group_by_ordinals(df: DataFrame, n: int, *aggs) -> DataFrame:
    """Group by the first ``n`` columns."""
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def coerce_numeric(df: DataFrame, columns, to: str = "bigint", strict: bool = True) -> DataFrame:
    """Cast text columns to numbers.  Strict casts fail the job on bad text
    (the session's ANSI mode); otherwise bad text becomes NULL."""
    cast = (lambda c: F.col(c).cast(to)) if strict else (lambda c: F.col(c).try_cast(to))
    return df.withColumns({c: cast(c) for c in columns})


def filter_threshold(df: DataFrame, column: str, minimum) -> DataFrame:
    """Rows whose value reaches ``minimum``; NULL is dropped."""
    return df.where(F.col(column) >= F.lit(minimum))


def add_audit_columns(df: DataFrame, as_of: dt.datetime, source: str, verified: bool = False) -> DataFrame:
    """Created and updated times, a verified flag and a source label."""
    now = F.lit(as_of).cast("timestamp")
    return df.withColumns({"createdAt": now, "updatedAt": now, "verified": F.lit(verified),
                           "source": F.lit(source)})
