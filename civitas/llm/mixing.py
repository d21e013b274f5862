"""Mixes documents so that each domain gets its target weight in tokens.

Which domain a document belongs to is a matter of degree.  A naive Bayes model
of word endings, counted on labelled documents, gives every document its
probabilities.  Least squares then finds how often each document should be
used, so that the expected tokens of every domain meet their targets and the
corpus changes as little as it can.  Everything runs as column expressions and aggregations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the model is counted on, about; rows of its table.
TRAINING_ROWS = 20_000
BUCKETS = 4096
# So many words say as much about a document as it can say.
TELLING_WORDS = 20
MOST_STEPS = 60
CLOSE_ENOUGH = 1e-3
# Weights that need rates beyond this, as a root mean square, count as out of reach.
MOST_RATE = 1e4
HARDLY_ANY = 1e-6


def _words(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"[ \n\t\r]+")


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring(word, -3, 3)), F.lit(BUCKETS))


@dataclass(frozen=True)
class DomainModel:
    """For each domain its share of labelled documents and the log-likelihood of every bucket of words."""

    shares: dict[object, float]
    likelihoods: dict[object, list[float]]

    def measure(self, text: Column) -> Column:
        """``struct(words, chances)`` of a text: its words and its probability of each domain, in order.

        A NULL or empty text has no words, and the shares of the labelled documents.
        """
        domains = list(self.shares)
        # The last domain is the measure for the others, so its log-odds are 0.
        tables = [",".join(f"{a - b:.5g}" for a, b in zip(self.likelihoods[d], self.likelihoods[domains[-1]])) for d in domains[:-1]]
        tables = [F.split(F.lit(t), ",").cast("array<double>") for t in tables]
        start = F.struct(F.lit(0).alias("words"), *(F.lit(0.0).alias(f"s{i}") for i in range(len(tables))))

        def add(sums: Column, word: Column) -> Column:
            return F.struct((sums["words"] + F.when(word == "", 0).otherwise(1)).alias("words"),
                            *((sums[f"s{i}"] + F.get(t, _bucket(word).cast("int"))).alias(f"s{i}") for i, t in enumerate(tables)))

        def chances(sums: Column) -> Column:
            weight = F.lit(float(TELLING_WORDS)) / (F.lit(TELLING_WORDS) + sums["words"])
            odds = [F.exp(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), math.log(self.shares[d] / self.shares[domains[-1]])
                                                           + weight * sums[f"s{i}"]))) for i, d in enumerate(domains[:-1])]
            odds.append(F.lit(1.0))
            return F.struct(sums["words"].alias("words"),
                            F.transform(F.array(*odds), lambda o: o / sum(odds[1:], odds[0])).alias("chances"))

        return F.aggregate(_words(text), start, add, chances)


def fit_domains(labelled: DataFrame, domains: list) -> DomainModel:
    """Count the endings of words by domain over rows of ``(text, label)``; labels outside ``domains`` are left out."""
    rows = labelled.where(F.col("label").isin(domains))
    counts = (rows.select("label", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy("label", _bucket(F.col("word")).alias("bucket")).count().collect())
    documents = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    total = sum(documents.values())
    found = {d: [0.5] * BUCKETS for d in domains}
    for row in counts:
        found[row["label"]][row["bucket"]] += row["count"]
    return DomainModel({d: (documents.get(d, 0) + 1) / (total + len(domains)) for d in domains},
                       {d: [math.log(n / sum(ns)) for n in ns] for d, ns in found.items()})


def fit_rates(measured: DataFrame, weights: list[float], least: float = 1.0) -> list[float]:
    """The rate of use for each domain; see :func:`rate`.

    ``measured`` has one row of ``(words, chances)`` a document.  Of all rates
    that give every domain its share of the expected tokens, these stay closest
    to 1, and no document is used less than ``least`` times.  With 1, scarce
    domains are repeated instead of others being dropped, and the total grows as
    far as that takes.  With 0 the total stays as it is.

    Where no rates meet the weights, since no document is surely enough of a
    domain, the weights move towards the present shares until some do.  Domains
    with hardly any tokens leave their weights to the others.
    """
    present = _use(measured, np.ones(len(weights)), np.zeros(len(weights)), least).tokens
    wanted = np.where(present > HARDLY_ANY * present.sum(), weights, 0.0)
    if not wanted.sum():
        return [1.0] * len(weights)
    for nearer in np.linspace(0, 1, 11):
        shares = (1 - nearer) * wanted / wanted.sum() + nearer * present / present.sum()
        met = _meet(measured, shares, least)
        if met:
            break
    rates, total = met or (np.ones(len(weights)), present.sum())
    return (rates * (present.sum() / total if least == 0 else 1.0)).tolist()


@dataclass(frozen=True)
class _Use:
    """Expected tokens by domain at some rates, with the value and the curvature of the dual problem there."""

    tokens: np.ndarray
    value: float
    curve: np.ndarray


def _use(measured: DataFrame, rates: np.ndarray, shares: np.ndarray, least: float) -> _Use:
    domains, words, chances = range(len(rates)), F.col("words"), F.col("chances")
    free, used = _mean_rate(chances, rates.tolist()), rate(chances, rates.tolist(), least)
    off = [chances[k] - float(s) for k, s in enumerate(shares)]
    moves = F.when(free > least - 1e-9, words).otherwise(0)
    sums = measured.agg(*(F.sum(words * used * chances[k]).alias(f"t{k}") for k in domains),
                        F.sum(words * ((used - 1) * (used - 1) / 2 + used * (1 - free))).alias("value"),
                        *(F.sum(moves * off[j] * off[k]).alias(f"c{j}_{k}") for j in domains for k in domains)).first()
    sums = np.array([s or 0.0 for s in sums], float)
    return _Use(sums[:len(rates)], float(sums[len(rates)]), sums[len(rates) + 1:].reshape(len(rates), -1))


def _meet(measured: DataFrame, shares: np.ndarray, least: float) -> tuple[np.ndarray, float] | None:
    """The rates closest to 1 that meet the shares, and their total of tokens; None if there are none.

    Newton's method on the dual problem, which has one price a domain.  Its
    value never exceeds half the mean square distance of the rates from 1, so
    it also tells when only absurd rates could meet the shares.
    """
    prices, rates = np.zeros(len(shares)), np.ones(len(shares))
    use = _use(measured, rates, shares, least)
    words = use.tokens.sum()
    for _ in range(MOST_STEPS):
        total = use.tokens.sum()
        gap = use.tokens - shares * total
        if (abs(gap) <= CLOSE_ENOUGH * total * np.maximum(shares, CLOSE_ENOUGH)).all():
            return rates, total
        if use.value > words * MOST_RATE ** 2 / 2:
            return None
        step = np.linalg.solve(use.curve + 1e-12 * words * np.eye(len(shares)), gap)
        for _ in range(MOST_STEPS):
            rates = 1 - (prices + step) + (prices + step) @ shares
            reached = _use(measured, rates, shares, least)
            if reached.value >= use.value + 1e-4 * gap @ step:
                break
            step = step / 4
        prices, use = prices + step, reached
    return None


def _mean_rate(chances: Column, rates: list[float]) -> Column:
    return sum((chances[k] * r for k, r in enumerate(rates)), F.lit(0.0))


def rate(chances: Column, rates: list[float], least: float = 1.0) -> Column:
    """How often to use a document: the mean of its domains' rates by its chances, never below ``least``."""
    return F.greatest(F.lit(float(least)), _mean_rate(chances, rates))


def repeat_rows(docs: DataFrame, rate_of: Column, id_col: str = "doc_id") -> DataFrame:
    """Every row as often as its rate says, on average; the columns stay as they are.

    The fraction of a rate is settled by a hash of the id, so a repeated task
    comes to the same rows.
    """
    chance = F.pmod(F.xxhash64(id_col, F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = F.array_repeat(F.lit(True), F.floor(rate_of + chance).cast("int"))
    return docs.select("*", F.explode(times).alias(_unused(docs))).select(*(F.col(f"`{c}`") for c in docs.columns))


def _unused(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have in any case of letters."""
    return "copy_" + "_" * max(map(len, docs.columns), default=0)
