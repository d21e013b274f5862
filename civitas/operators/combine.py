"""Set operations and schema-tolerant unions."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_batches(frames) -> DataFrame:
    """UNION ALL by column name; absent columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_relations(relations: dict[str, DataFrame], exclude=(), include=(), column_override=None,
                    source_column_name: str = "source_relation", cast_fns=None) -> DataFrame:
    """Union over the column superset with a leading column naming each row's
    relation.  Columns follow first appearance; a column takes the type it has
    in the first relation holding it (``column_override`` may set it), and later
    values are cast to it (``cast_fns[name](column)`` may replace the cast).
    ``include`` and ``exclude`` are case-insensitive and mutually exclusive."""
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    cast_fns = {k.lower(): v for k, v in (cast_fns or {}).items()}
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for df in relations.values():
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc or key in types:
                continue
            order.append(f.name)
            types[key] = override.get(key, f.dataType)
    parts = []
    for name, df in relations.items():
        present = {c.lower(): c for c in df.columns}
        cols = [F.lit(name).alias(source_column_name)]
        for c in order:
            target = types[c.lower()]
            if c.lower() not in present:
                cols.append(F.lit(None).cast(target).alias(c))
                continue
            src = F.col(f"`{present[c.lower()]}`")
            src_type = df.schema[present[c.lower()]].dataType
            if src_type == target:
                cols.append(src.alias(c))
            elif c.lower() in cast_fns:
                cols.append(cast_fns[c.lower()](src, src_type).cast(target).alias(c))
            else:
                cols.append(src.cast(target).alias(c))
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def relations_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                         database: str | None = None) -> dict[str, DataFrame]:
    """Catalog tables and views whose names match a case-insensitive LIKE
    pattern ('%' any text, '_' one character), in name order.  ``database``
    may itself be a pattern, unless a database has just that name; matches are
    then named ``database.table``."""
    def like(name: str, pattern: str) -> bool:
        parts = {"%": ".*", "_": "."}
        return re.fullmatch("".join(parts.get(ch) or re.escape(ch) for ch in pattern.lower()), name.lower(), re.DOTALL) is not None

    def tables_of(db: str | None) -> list[str]:
        tables = spark.catalog.listTables(db) if db else spark.catalog.listTables()
        return sorted(t.name for t in tables if not (db and t.isTemporary) and like(t.name, table_pattern) and not (exclude and like(t.name, exclude)))

    databases = sorted(d.name for d in spark.catalog.listDatabases())
    if database and any(ch in database for ch in "%_") and database not in databases:
        found = [f"{db}.{n}" for db in databases if like(db, database) for n in tables_of(db)]
        return {name: spark.table(name) for name in found}
    return {n: spark.table(n if not database else f"{database}.{n}") for n in tables_of(database)}


def union_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "", database: str | None = None, **kwargs) -> DataFrame:
    """Union every table that ``relations_by_pattern`` finds, over all their columns.

    Each row names its table in lower case; ``kwargs`` go to ``union_relations``."""
    found = relations_by_pattern(spark, table_pattern, exclude, database)
    if not found:
        raise ValueError(f"no table matches {table_pattern!r}" + (f" in {database!r}" if database else ""))
    return union_relations({name.lower(): df for name, df in found.items()}, **kwargs)


def union_by_prefix(spark: SparkSession, prefix: str, exclude: str = "", database: str | None = None,
                    **kwargs) -> DataFrame:
    """Union every catalog table whose name starts with ``prefix``."""
    # A literal prefix match: '_' in a table prefix is not a wildcard.
    rels = {n: df for n, df in relations_by_pattern(spark, "%", exclude, database).items()
            if n.lower().startswith(prefix.lower())}
    if not rels:
        raise ValueError(f"no table starts with {prefix!r}")
    return union_relations(rels, **kwargs)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` not in ``b``, without repeats (NULLs compare equal)."""
    return a.subtract(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in both, without repeats."""
    return a.intersect(b)
