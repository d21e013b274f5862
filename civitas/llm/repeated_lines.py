"""Drops lines that many documents repeat, such as menus and footers.

The long lines of all documents are hashed, and the hashes are range-partitioned
together with their documents, so that a line found everywhere is spread over
many partitions.  In a partition they are sorted by hash, document (largest id
first) and position, and the first occurrences in each document are streamed
off.  What comes back is no text but one compressed bitmap a document: the runs
of lines to keep.  ``kept_text`` applies it.

Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.lineage import cut

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The documents of a common line learn of it in this many parts, so that no task has to hold all of them.
PARTS = 64

_HASH = ["hash", "check"]


def lines(text: Column) -> Column:
    """The lines of a text; a NULL or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def version(text: Column) -> Column:
    """Tells apart the texts of rows that repeat an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(id, version, n_dropped, kept)`` of the documents that lose lines.

    Lines are equal if they are so without the blanks around them and with A-Z in
    lower case.  Those of at least ``min_chars`` characters found in at least
    ``min_documents`` documents stay only in the largest of the ids that hold them.
    ``kept`` lists the runs of lines that stay, each as ``start`` (from 1) and ``length``.

    Documents without a row here keep all their lines, as do those whose id is
    NULL.  Rows that repeat an id count as one document; ``version`` says which of
    their texts a bitmap is for.  An empty table gives no rows.
    """
    text = F.col(text_column)
    # Blanks and case are settled in the whole text at once; neither moves a line break.
    found = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), version(text).alias("version"), lines(F.translate(text, _UPPER, _LOWER)).alias("lines"))
    found = found.select("id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("place", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    found = found.where(F.char_length(key) >= min_chars).select(
        # Two hashes, as 64 bits alone would make unlike lines equal in a large corpus.
        F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check"), "id", "version", "n_lines", "place")

    placed = found.repartitionByRange("hash", F.col("id").desc()).sortWithinPartitions("hash", "check", F.col("id").desc(), "place")
    held = cut(placed.groupBy(*_HASH, "id", "version", "n_lines").agg(F.collect_list("place").alias("places")))

    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part")
    common = held.select(*_HASH, "id").distinct().groupBy(*_HASH).agg(
        F.count("id").alias("documents"), F.max("id").alias("keeper"), F.collect_set(part).alias("parts"))
    common = common.where(F.col("documents") >= min_documents).select(*_HASH, "keeper", F.explode("parts").alias("part"))

    dropped = held.select("*", part).join(common, [*_HASH, "part"]).where("id != keeper")
    dropped = dropped.groupBy("id", "version", "n_lines").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("dropped"))
    return dropped.select("id", "version", F.size("dropped").alias("n_dropped"), _runs_between(F.col("dropped"), F.col("n_lines")).alias("kept"))


def _runs_between(dropped: Column, n_lines: Column) -> Column:
    """The runs of lines between sorted ``dropped`` places, which count from 0."""
    before, after = F.concat(F.array(F.lit(-1)), dropped), F.concat(dropped, F.array(n_lines))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 2).alias("start"), (b - a - 1).alias("length")))
    return F.filter(runs, lambda run: run["length"] > 0)


def kept_text(text: Column, kept: Column) -> Column:
    """A text without its dropped lines; whole where ``kept`` is NULL."""
    all_lines = lines(text)
    left = F.array_join(F.flatten(F.transform(kept, lambda run: F.slice(all_lines, run["start"], run["length"]))), "\n")
    return F.when(kept.isNull(), F.coalesce(text, F.lit(""))).otherwise(left)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits) -> DataFrame:
    """``(id, n_lines, n_dropped, text)`` of every row of ``docs`` after its repeated lines went.

    ``limits`` are those of ``keep_bitmaps``.
    """
    bitmaps = keep_bitmaps(docs, id_column, text_column, **limits)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("version", version(F.col("text")))
    return rows.join(bitmaps, ["id", "version"], "left").select(
        "id", F.size(lines(F.col("text"))).alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        kept_text(F.col("text"), F.col("kept")).alias("text"))
