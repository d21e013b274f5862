"""Personal data in texts: fixed formats, and more of its kind found by context.

Four formats are found by pattern and checked by their own rules.  They also
serve as seeds: the words before an identifier are a pattern, such as "me on".
A pattern that mostly introduces known identifiers adds whatever else it
introduces, of any format, and what is found that way is known in the next
round, so it leads to new patterns where it turns up elsewhere.  All steps are
column expressions and joins of short rows; the texts are read once and never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.lineage import cut

# Possessive repeats keep the matches the same and need no stack on long runs.
# A match can only begin where its first run of characters does, or where the
# match before ended (\G), which spares trying every later place in the run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Shorter numbers are no cards, and most texts have some.
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CONTEXT_KIND = "context"
# What may be an identifier: a run of visible characters with a digit or an @ in it (second group).
# The match begins where the last one ended, so all text before the run is skipped in one go (first group);
# digits are listed one by one because Java tests a list faster than a range.
CANDIDATE = r"\G((?:[^0123456789@]*\s)?+)([^\s0123456789@]*+[0-9@]\S*+)"

ROUNDS = 4
# A pattern is trusted if it introduces identifiers worth about this many known ones, and little else.
LEAST_KNOWN = 3
CONFIDENT = 0.8


def _place(pairs: Column, offset: Column, span: Callable[[Column, Column, Column], Column], fields: str) -> Column:
    """``span(pair, start, end)`` of every match in ``(before, match)`` pairs that follow each other from ``offset``."""

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span(pair, start, end))).alias("spans"))

    none = F.array().cast(f"array<struct<{fields}>>")
    return F.aggregate(pairs, F.struct(offset.alias("at"), none.alias("spans")), place, lambda state: state["spans"])


def _spans(text: Column, pattern: str, kind: str, holds=None, offset: Column | None = None) -> Column:
    """Matches of a pattern as ``array<struct<kind,start,end,match>>``, in code points from ``offset``."""
    fields = "kind:string,start:int,end:int,match:string"
    # There is one more gap than matches.
    pairs = F.filter(F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("before")),
                     lambda pair: pair["match"].isNotNull())
    placed = _place(pairs, F.lit(0) if offset is None else offset, lambda pair, start, end: F.struct(
        F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("match")), fields)
    found = F.when(F.coalesce(text.rlike(pattern), F.lit(False)), placed).otherwise(F.array().cast(f"array<struct<{fields}>>"))
    return found if holds is None else F.filter(found, lambda span: holds(span["match"]))


def candidate_spans(text: Column) -> Column:
    """What may be an identifier as ``array<struct<start,end,match,before>>``, in code points.

    ``before`` is the end of the text since the candidate before, which is shown as ``#``."""
    before, match = (F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(group)) for group in (1, 2))
    return _place(F.arrays_zip(before.alias("before"), match.alias("match")), F.lit(0), lambda pair, start, end: F.struct(
        start.alias("start"), end.alias("end"), pair["match"].alias("match"),
        F.concat(F.when(start > F.length(pair["before"]), "# ").otherwise(""), F.substring(pair["before"], -60, 60)).alias("before")),
        "start:int,end:int,match:string,before:string")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(
        F.regexp_replace(part, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose sum, every second one from the right doubled, ends in 0."""
    digits = _digits(match)
    worth = [F.when(F.length(digits) > place, F.substring(digits, -1 - place, 1).cast("int")).otherwise(0) for place in range(19)]
    total = sum((w if place % 2 == 0 else w * 2 - F.when(w > 4, 9).otherwise(0) for place, w in enumerate(worth)), F.lit(0))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(F.lit(False))


KINDS = ("email", "ip", "card", "phone")


def known_spans(text: Column, candidates: Column) -> Column:
    """Spans of the four fixed formats, by kind and then start.

    Emails and IP addresses have no blanks, so each lies within one of the text's ``candidates``."""

    def within(pattern: str, kind: str, holds=None) -> Column:
        return F.flatten(F.transform(candidates, lambda c: _spans(c["match"], pattern, kind, holds, c["start"])))

    return F.concat(
        within(EMAIL, "email"), within(IP, "ip", _small_parts), _spans(text, CARD, "card", _luhn),
        _spans(text, PHONE, "phone", lambda match: F.length(_digits(match)).between(9, 15)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, known, found)`` of every row: spans of the fixed formats, and those that context adds.

    A NULL or empty text has none.  Offsets count code points, the end is
    exclusive, and added spans never overlap known ones.  Repeated rows each get
    their spans, and count once as evidence.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("place"),
                        text.alias("text"), candidate_spans(text).alias("candidates"))
    known = cut(known.select("id", "place", known_spans(F.col("text"), F.col("candidates")).alias("known"), "candidates"))
    # A run within a known span stands for all of that span.
    owner = F.get(F.filter("known", lambda k: (k["start"] < F.col("span.end")) & (k["end"] > F.col("span.start"))), F.lit(0))["match"]
    span = known.select("place", "known", F.explode("candidates").alias("span")).select("place", "span", owner.alias("owner"))
    before = F.lower(F.regexp_extract("span.before", r"(\S+\s+\S+)\s*$", 1))
    mentions = cut(span.select("place", "span", "owner", before.alias("pattern")).where(before != ""))
    trusted = confident_patterns(mentions.select(
        "pattern", F.coalesce("owner", "span.match").alias("instance"), F.col("owner").isNotNull().alias("seed")))
    added = (mentions.where("owner IS NULL").join(trusted, "pattern", "left_semi")
             .groupBy("place").agg(F.sort_array(F.collect_set(F.struct("span.start", "span.end"))).alias("added")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return known.join(added, "place", "left").select("id", "known", F.coalesce("added", none).alias("found"))


def confident_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns that mostly introduce identifiers, from rows of ``(pattern, instance, seed)``.

    Seeds are worth 1, other instances as much as the best trusted pattern that
    introduces them, and a pattern is worth the mean of its instances.
    """
    edges = mentions.groupBy("pattern", "instance").agg(F.max("seed").cast("double").alias("worth"))
    for done in range(ROUNDS):
        edges = cut(edges)
        patterns = edges.groupBy("pattern").agg(F.avg("worth").alias("trust"), F.sum("worth").alias("known"))
        patterns = patterns.where((F.col("trust") >= CONFIDENT) & (F.col("known") >= CONFIDENT * LEAST_KNOWN))
        if done == ROUNDS - 1:
            return patterns.select("pattern")
        # Only what trusted patterns introduce is looked up, so common words before numbers move no rows.
        found = edges.where("worth < 1").join(patterns, "pattern").groupBy("instance").agg(F.max("trust").alias("found"))
        edges = edges.join(found, "instance", "left").select("pattern", "instance", F.greatest("worth", "found").alias("worth"))
