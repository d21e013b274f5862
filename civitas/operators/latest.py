"""Pick one row per key: the latest, the first or the best.

These are aggregations (``max_by`` / ``min_by`` over a struct of the row), not
``row_number`` windows.  An aggregation is combined map-side before the
shuffle, so a key holding a large share of the rows is reduced in every task
instead of being sorted whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions._util import col

_ROW = "__row"
_ORD = "__ord"


def _pick(df: DataFrame, keys, order_cols, how: str) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[col(c).alias(f"o{i}") for i, c in enumerate(order_cols)])
    agg = F.max_by if how == "max" else F.min_by
    picked = (df.select(*keys, F.struct(*others).alias(_ROW), order.alias(_ORD))
              .groupBy(*keys)
              .agg(agg(_ROW, _ORD).alias(_ROW)))
    return picked.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in others]).select(*df.columns)


def latest_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """The row with the greatest ``order_cols`` (compared in order) per key.

    NULL in an order column sorts below every value, so a reading without a
    stamp is older than any stamped one.  Rows whose order ties exactly must
    be copies for the result to be deterministic; add a tie-break column
    otherwise.
    """
    return _pick(df, keys, order_cols, "max")


def first_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """The row with the smallest ``order_cols`` per key (arrival order kept
    explicit: ``dropDuplicates`` would keep an arbitrary row)."""
    return _pick(df, keys, order_cols, "min")


def best_row_per_key(df: DataFrame, key, score, tie_break) -> DataFrame:
    """One row per key: the highest ``score``, ties by the smallest ``tie_break``."""
    ranked = df.withColumn("__neg_score", -col(score))
    out = _pick(ranked, key, ["__neg_score", tie_break], "min")
    return out.drop("__neg_score")


def flag_latest(df: DataFrame, keys, order_col: str, flag: str = "is_latest",
                per_key_window: bool = False) -> DataFrame:
    """Mark rows whose ``order_col`` equals their key's greatest one; exact
    repeats of the latest row are all flagged.

    By default the per-key maximum is an aggregate joined back on the key,
    which stays balanced however many rows one key holds.  When a key's rows
    are known to be bounded, ``per_key_window`` computes it with one window
    instead, reading the input once.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if per_key_window:
        top = F.max(order_col).over(Window.partitionBy(*keys))
        return df.withColumn(flag, F.coalesce(top.isNull() | (F.col(order_col) >= top), F.lit(False)))
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    maxima = df.groupBy(*keys).agg(F.max(order_col).alias("__max")).withColumnsRenamed(renamed)
    joined = df.join(maxima, [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()], "left")
    flag_col = F.coalesce(
        F.col("__max").isNull() | (F.col(order_col) >= F.col("__max")), F.lit(False))
    return joined.select(*[F.col(c) for c in df.columns], flag_col.alias(flag))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row DISTINCT."""
    return df.distinct()


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The set of a column's values, NULL included once."""
    return df.select(column).distinct()
