"""Keyed merges: fold readings into current records, upsert into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_non_null_per_key(df: DataFrame, key: str, order_col: str, columns,
                            order_name: str | None = None) -> DataFrame:
    """One row per key; each column takes its value from the row with the
    greatest ``order_col`` among the key's rows where that column is not NULL.

    Each field is a ``max_by`` over an ordering that is NULL where the field
    is NULL, so NULL fields never win.  The result depends only on the set of
    rows: it is order-independent and applying it twice changes nothing.
    """
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c)
            for c in columns]
    aggs.append(F.max(order_col).alias(order_name or order_col))
    return df.groupBy(key).agg(*aggs)


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str, set_columns,
                  insert_values: dict | None = None, update_values: dict | None = None,
                  order: str | None = None) -> DataFrame:
    """Merge ``updates`` into ``target``.

    Known keys get each non-NULL update field set, other fields kept, plus
    ``update_values``; new keys are inserted with ``insert_values`` filling the
    columns updates lack; target rows without an update stay as they are.
    ``updates`` holds at most one row per key, or, with ``order``, several:
    they are folded first so each field takes its latest non-NULL value.
    One full outer join on the key.
    """
    if order is not None:
        fields = [c for c in updates.columns if c not in (key, order)]
        updates = latest_non_null_per_key(updates, key, order, fields).drop(order)
    insert_values = insert_values or {}
    update_values = update_values or {}
    t = target.alias("t")
    u = updates.alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    matched = F.col(f"t.{key}").isNotNull() & F.col(f"u.{key}").isNotNull()
    new = F.col(f"t.{key}").isNull()
    out = []
    for c in target.columns:
        tc = F.col(f"t.`{c}`")
        if c == key:
            value = F.coalesce(tc, F.col(f"u.`{c}`"))
        elif c in set_columns:
            uc = F.col(f"u.`{c}`")
            value = F.when(new, uc if c in updates.columns else F.lit(None)).otherwise(F.coalesce(uc, tc))
        else:
            value = tc
        if c in update_values:
            value = F.when(matched, update_values[c]).otherwise(value)
        if c in insert_values:
            value = F.when(new, insert_values[c]).otherwise(value)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)
