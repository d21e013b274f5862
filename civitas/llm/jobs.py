"""Applies the operations of this subpackage to a folder of tables.

Every job takes ``(spark, folder)``, works on all rows of its table and returns
one row per document or per query and rank.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm import (language_models, mixing, near_duplicates, neighbours, personal_data, repeated_lines, secrets, tokens, topk_search,
                         toxicity)
from civitas.llm.labels import labelled_sample
from civitas.llm.lineage import cut
from civitas.tables import read_table


def rank_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


# Texts differ widely in length, so few of them go to a Python worker at once.
BATCH_ROWS = 500


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, after setting the session to small batches for Python workers."""
    bound_batches(spark)
    return read_table(spark, folder, "documents")


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def _spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count_of(kind: str, spans: str = "found") -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans."""
    base = [rule.kind for rule in secrets.BASE_RULES]
    found = documents(spark, folder).select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(_count_of(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(_spans_text(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _spans_text(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    return tokens_of(spark, documents(spark, folder)).drop("token_ids")


def tokens_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token ids of ``docs`` with their count and digests."""
    coder = tokens.BytePairCoder(spark, rank_file())
    ids = docs.select("doc_id", coder.encode(F.col("text")).alias("token_ids"))
    return ids.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                      tokens.ids_digest("token_ids").alias("ids_sha256"),
                      F.sha2(coder.decode(F.col("token_ids")), 256).alias("decoded_sha256"), "token_ids")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document, and the smallest document that its near duplicates lead to."""
    found = near_duplicates.near_duplicates(documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


# Of four parts of the documents, the labels of this one are never learned.
HELD_OUT_PART = 2


def _part(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ChainModel:
    """Trained on labelled documents outside the held-out part."""
    labels = read_table(spark, folder, "labels").where(_part(F.col("doc_id")) != HELD_OUT_PART)
    return toxicity.fit(labelled_sample(docs, labels, "toxic", toxicity.TRAINING_ROWS))


TOXIC_FROM = 0.3


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, and the words that make it so."""
    docs = documents(spark, folder)
    scored = docs.select("doc_id", toxicity.score(F.col("text"), toxicity_model(spark, docs, folder)).alias("found"))
    return scored.select("doc_id", (_part(F.col("doc_id")) == HELD_OUT_PART).alias("held_out"), "found.score",
                         (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.spans")


# Target weights in tokens of the documents labelled good (1) and poor (0).
QUALITY_WEIGHTS = {1: 0.9, 0: 0.1}


def quality_rates(spark: SparkSession, docs: DataFrame, folder: str) -> tuple[Column, Callable[[Column], Column]]:
    """What is measured of each of ``docs``, and the rate of use that follows from it and meets the weights."""
    labelled = labelled_sample(documents(spark, folder), read_table(spark, folder, "labels"), "quality",
                               mixing.TRAINING_ROWS)
    measured = mixing.fit_domains(labelled, list(QUALITY_WEIGHTS)).measure(F.col("text"))
    rates = mixing.fit_rates(cut(docs.select(measured.alias("m")).select("m.*")), list(QUALITY_WEIGHTS.values()))
    return measured, lambda m: mixing.rate(m["chances"], rates)


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that good and poor ones get their weights."""
    docs = documents(spark, folder)
    measured, rate = quality_rates(spark, docs, folder)
    return docs.select("doc_id", measured.alias("m")).select(
        "doc_id", F.col("m.words").cast("long").alias("n_words"), F.col("m.chances")[0].alias("good"), rate(F.col("m")).alias("rate"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed formats, and all spans."""
    found = personal_data.find_personal_data(documents(spark, folder))
    added = F.transform("found", lambda s: F.struct(F.lit(personal_data.CONTEXT_KIND).alias("kind"), s["start"], s["end"]))
    return found.select(
        F.col("id").alias("doc_id"), *(_count_of(kind, "known").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(_spans_text(F.col("known")), 256).alias("base_sha256"),
        F.concat_ws(",", *(F.when(F.size(s) > 0, _spans_text(s)) for s in (F.col("known"), added))).alias("spans"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many it loses as other documents repeat them, and a digest of the rest."""
    left = repeated_lines.drop_repeated_lines(documents(spark, folder))
    return left.select(F.col("id").alias("doc_id"), F.col("n_lines").cast("long").alias("n_lines"),
                       F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, vector)`` of the embeddings that can be searched; of rows that repeat an id, one counts."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return rows.where(F.col("id").isNotNull() & topk_search.usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))


def vector_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest whole-number inner product, for every 50th vector."""
    vectors = cut(_vectors(spark, folder).select("id", topk_search.whole_numbers(F.col("vector")).alias("vector")))
    return topk_search.nearest(vectors, vectors.where("id % 50 = 0"), 5)


def document_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the whole corpus."""
    docs = documents(spark, folder)
    # Labels grow with the corpus, so they are never broadcast, whatever their size.
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct().hint("merge")
    is_good = F.coalesce("good", F.lit(False))
    target, background = language_models.fit(docs.join(good, "doc_id", "left").select("text", is_good.alias("target")))
    scored = docs.select("doc_id", language_models.score(F.col("text"), target, background).alias("m")).join(good, "doc_id", "left")
    losses = scored.select("doc_id", "m.words", F.when(is_good, F.col("m.as_member")).otherwise(F.col("m.as_outsider")).alias("target_loss"),
                           "m.background_loss")
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors by inner product, for every 20th vector."""
    k = 20
    vectors = _vectors(spark, folder).where(F.exists("vector", lambda x: x != 0))
    # Copies share a node; only the smallest k + 1 ids of each can be among anyone's k nearest.
    # Spark applies a limit on ranks before the shuffle too, so a large group of copies never meets in one task.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = vectors.withColumn("place", place).where(F.col("place") <= k + 1)
    nodes = cut(copies.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("copies")))
    home = cut(vectors.where("id % 20 = 0").join(nodes.select("vector", F.col("id").alias("node")), "vector"))
    points = nodes.select("id", "vector")
    asked = home.select(F.col("node").alias("id"), "vector").distinct()
    found = neighbours.greedy_search(neighbours.neighbour_graph(points), points, asked, k)
    hits = found.union(neighbours.own_products(asked)).join(nodes.select("id", "copies"), "id").select(F.col("query_id").alias("node"), "score", F.explode("copies").alias("vec_id"))
    hits = home.select(F.col("id").alias("query_id"), "node").join(hits, "node").where("vec_id != query_id")
    best = hits.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.less")).alias("score"))
