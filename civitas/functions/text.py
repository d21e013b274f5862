"""String expressions: concatenation, cuts, slugs, flags and fallbacks."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitas.functions._util import col


def concat_columns(*cols) -> Column:
    """Concatenation where any NULL part gives NULL."""
    return F.concat(*[col(c) for c in cols])


def text_length(c) -> Column:
    """Number of characters (Unicode code points)."""
    return F.length(col(c))


def text_position(needle: str, c) -> Column:
    """1-based position of the first ``needle`` in ``c``; 0 when absent."""
    return F.locate(needle, col(c))


def text_replace(c, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(col(c), F.lit(old), F.lit(new))


def text_right(c, n) -> Column:
    """Last ``n`` characters; ``n <= 0`` gives ''."""
    return F.right(col(c), n if isinstance(n, Column) else F.lit(n))


def split_part(c, delimiter, part: int) -> Column:
    """1-based part of ``c`` split on a literal delimiter; a missing part is ''."""
    d = delimiter if isinstance(delimiter, Column) else F.lit(delimiter)
    return F.split_part(col(c), d, F.lit(part))


def slugify_labels(c) -> Column:
    """Identifier-safe label: lower case, runs of blanks or '-' become '_',
    then every character outside ``[a-z0-9_]`` is dropped."""
    lowered = F.lower(col(c))
    return F.regexp_replace(F.regexp_replace(lowered, r"[ -]+", "_"), r"[^a-z0-9_]", "")


def _latin_fold_table() -> tuple[str, str]:
    """Precomposed Latin letters and the base letter each decomposes to.

    Built by rule rather than by hand: a code point in the Latin blocks whose
    canonical decomposition is one ASCII letter followed only by combining
    marks maps to that letter, lower-cased.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            if len(parts) < 2:
                continue
            base, marks = parts[0], parts[1:]
            if base.isascii() and base.isalpha() and all(unicodedata.category(m) == "Mn" for m in marks):
                src.append(ch)
                dst.append(base.lower())
    return "".join(src), "".join(dst)


LATIN_FOLD_FROM, LATIN_FOLD_TO = _latin_fold_table()


def fold_latin_accents(c) -> Column:
    """é to e, ñ to n, Å to a: letters with a canonical Latin base lose their marks."""
    return F.translate(col(c), LATIN_FOLD_FROM, LATIN_FOLD_TO)


def slugify_names(c, fallback=None) -> Column:
    """URL slug: lower case, Latin accents folded, each run outside
    ``[a-z0-9]`` becomes '-', edge dashes trimmed.  An empty slug (or a NULL
    name) gives ``fallback`` when one is given, else NULL for NULL input."""
    folded = fold_latin_accents(F.lower(col(c)))
    dashed = F.regexp_replace(folded, r"[^a-z0-9]+", "-")
    slug = F.regexp_replace(dashed, r"^-+|-+$", "")
    if fallback is None:
        return slug
    return F.when(slug.isNull() | (slug == ""), col(fallback)).otherwise(slug)


def coerce_flag(c) -> Column:
    """True only for boolean true or the exact text 'true'; anything else,
    NULL included, is false."""
    return F.coalesce(col(c).cast("string") == F.lit("true"), F.lit(False))


def bool_to_text(c) -> Column:
    """'true', 'false' or NULL."""
    return F.when(col(c), F.lit("true")).when(~col(c), F.lit("false"))


def blank_to_null(c) -> Column:
    """'' becomes NULL; every other value, blanks included, is kept."""
    return F.nullif(col(c), F.lit(""))


def fallback_on_null(primary, fallback) -> Column:
    """First non-NULL of two sources."""
    return F.coalesce(col(primary), col(fallback))


def fallback_on_empty(primary, fallback) -> Column:
    """Falls back only when ``primary`` is ''; NULL stays NULL."""
    return F.when(col(primary) == F.lit(""), col(fallback)).otherwise(col(primary))


def safe_cast(c, data_type: str) -> Column:
    """Cast that gives NULL instead of failing on a value that does not fit."""
    return col(c).try_cast(data_type)
