"""Hash columns and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions._util import col


def hash_column(c) -> Column:
    """Lower-case hex MD5 of the value's text; NULL stays NULL."""
    return F.md5(col(c).cast("string"))


def surrogate_key(*cols) -> Column:
    """MD5 of the values' text joined by '-', each NULL taken as ''.

    NULL and '' hash alike and '-' is not escaped; both are part of the key's
    definition, so keys stay comparable with ones built elsewhere.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
