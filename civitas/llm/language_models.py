"""Scores documents by how much likelier a target model finds them than a background model.

Both are bigram models with the same vocabulary, the same smoothing and the
same table sizes; only the texts they count differ.  A document's score is the
mean difference of the two losses over its words: the lower, the more it reads
like the target.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words and pairs of words are counted in slots of a hash, so the models' size
# doesn't depend on the corpus.
WORD_SLOTS = 1 << 18
PAIR_SLOTS = 1 << 20
PAIR_WEIGHT = 0.5
_KNOWN_WORDS = 1 << 19


class _WordSlots(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        slot = self[word] = zlib.crc32(word) % WORD_SLOTS
        return slot


_slots = _WordSlots()


def slots_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text's words, and of each word with the one before it (the first with itself)."""
    words = text.lower().split()
    slots = np.fromiter(map(_slots.__getitem__, words), np.int64, len(words))
    before = np.concatenate([slots[:1], slots[:-1]])
    return slots, (before * 0x9E3779B1 + slots * 0x85EBCA6B >> 7) % PAIR_SLOTS


def count_slots(texts: DataFrame) -> DataFrame:
    """``(slot, count, in_target)`` over all rows of ``(text, target)``; pairs come after words.

    ``in_target`` counts only the rows where ``target`` is true.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, WORD_SLOTS + PAIR_SLOTS), np.int64)
        for batch in batches:
            for text, chosen in zip(batch.column("text"), batch.column("target").to_pylist()):
                words, pairs = slots_of(text.as_py() or b"")
                for into in totals[:1 + bool(chosen)]:
                    np.add.at(into, words, 1)
                    np.add.at(into, pairs + WORD_SLOTS, 1)
        used = np.flatnonzero(totals[0])
        for at in range(0, len(used), 1 << 17):
            part = used[at:at + (1 << 17)]
            yield pa.record_batch({"slot": pa.array(part.astype(np.int32)), "count": pa.array(totals[0, part]),
                                   "in_target": pa.array(totals[1, part])})

    counted = texts.select(F.col("text").cast("binary").alias("text"), "target").mapInArrow(
        count, "slot int, count long, in_target long")
    return counted.groupBy("slot").agg(F.sum("count").alias("count"), F.sum("in_target").alias("in_target"))


@dataclass(frozen=True)
class BigramModel:
    words: np.ndarray
    pairs: np.ndarray
    size: float
    weight: float = 1.0  # of each count against the smoothing

    def loss(self, words: np.ndarray, pairs: np.ndarray, own: tuple[np.ndarray, np.ndarray] | None) -> float:
        """Mean negative log-likelihood of a text's words, with one count added to each slot of words.

        ``own`` are the text's own counts, if the model counted it.  They are taken
        off first, or the model would know by heart what it should judge.
        """
        alone, after, size = self.words[words], self.pairs[pairs], self.size
        if own is not None:
            alone, after, size = alone - own[0], after - own[1], size - len(words)
        before = np.concatenate([alone[:1], alone[:-1]])
        alone = (self.weight * alone + 1) / (self.weight * size + WORD_SLOTS)
        return float(-np.log(PAIR_WEIGHT * np.minimum(1.0, after / np.maximum(before, 1)) + (1 - PAIR_WEIGHT) * alone).mean())


def fit(texts: DataFrame) -> tuple[BigramModel, BigramModel]:
    """The target and the background model of all rows of ``(text, target)``.

    The background counts every row, the target those where ``target`` is true.
    Background counts are weighed down to the target's size, so that rare words
    are smoothed alike in both.  The driver gets one row a slot at most.
    """
    rows = count_slots(texts).toArrow()
    totals = np.zeros((2, WORD_SLOTS + PAIR_SLOTS), np.float64)
    for into, name in zip(totals, ("in_target", "count")):
        into[rows["slot"].to_numpy()] = rows[name].to_numpy()
    sizes = totals[:, :WORD_SLOTS].sum(1).tolist()
    weights = 1.0, max(sizes[0], 1.0) / max(sizes[1], 1.0)
    target, background = (BigramModel(t[:WORD_SLOTS], t[WORD_SLOTS:], size, weight)
                          for t, size, weight in zip(totals, sizes, weights))
    return target, background


def _own_counts(slots: np.ndarray) -> np.ndarray:
    """How often each of a text's slots turns up in it."""
    _, place, counts = np.unique(slots, return_inverse=True, return_counts=True)
    return counts[place]


def score(text: Column, target: BigramModel, background: BigramModel) -> Column:
    """``struct(words, as_outsider, as_member, background_loss)`` of a text column, the losses as means over its words.

    The target's loss is ``as_member`` for texts that the target model counted,
    ``as_outsider`` for all others; so what the target counted can be joined to
    these few numbers instead of the texts.  The background counts every row.
    NULL texts and texts without words have 0 words and losses of 0.
    """
    models = SparkContext.getOrCreate().broadcast((target, background))
    kinds = {"words": pa.int64(), "as_outsider": pa.float64(), "as_member": pa.float64(), "background_loss": pa.float64()}

    @F.arrow_udf("struct<words:long,as_outsider:double,as_member:double,background_loss:double>")
    def losses(texts: pa.Array) -> pa.Array:
        target, background = models.value
        found = []
        for value in texts.cast(pa.binary()):
            words, pairs = slots_of(value.as_py() or b"")
            own = _own_counts(words), _own_counts(pairs)
            found.append((len(words), target.loss(words, pairs, None), _member_loss(target, words, pairs, own),
                          background.loss(words, pairs, own)) if len(words) else (0, 0.0, 0.0, 0.0))
        sides = zip(*found) if found else ((),) * len(kinds)
        return pa.StructArray.from_arrays([pa.array(side, kind) for side, kind in zip(sides, kinds.values())], list(kinds))

    return losses(text)


def _member_loss(target: BigramModel, words: np.ndarray, pairs: np.ndarray, own: tuple[np.ndarray, np.ndarray]) -> float:
    """The target's loss without the text's own counts; 0 where it can't have counted the text."""
    counted = (target.words[words] >= own[0]).all() and (target.pairs[pairs] >= own[1]).all()
    return target.loss(words, pairs, own) if counted else 0.0
