"""Toxic spans and document scores from a linear-chain conditional random field.

The labels say which documents are toxic, not which words make them so.
Training therefore first looks for stems: beginnings of words that turn up in
many toxic documents and hardly in clean ones, whatever endings they take.  A
chain with two states, fitted to the labelled words, then gives every word of a
text its probability of being toxic in its context.  A document's score comes
from the share of its words that these probabilities add up to, set to a
probability on the labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that training reads, about; both classes keep their shares.
TRAINING_ROWS = 4000
SEQUENCE_WORDS = 48
STEM_LETTERS = range(3, 10)
SPAN_SCORE = 0.5
# Words less likely toxic than this don't count towards a document's share.
DOUBT = 0.05
NO_SHARE = math.log(1e-4)
WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case, so that marks and digits around a word don't hide it."""
    return WORD.findall(text.lower())


@dataclass(frozen=True)
class ChainModel:
    """Scores of the toxic state against the clean one, which scores 0."""

    weights: dict[str, float]  # of words with these stems; all others have the score ``other``
    other: float
    moves: tuple[tuple[float, float], tuple[float, float]]  # from state, to state
    begin: float
    level: tuple[float, float] = (-12.0, 0.0)  # from the share of toxic words to the document's log-odds

    @cached_property
    def telling(self) -> re.Pattern:
        """Finds the beginnings of words that have a stem."""
        stems = "|".join(map(re.escape, sorted(self.weights, reverse=True))) or "(?!)"
        return re.compile(rf"(?<![^\W\d_])(?:{stems})")

    def marginals(self, words: list[str]) -> np.ndarray:
        """Probability of the toxic state at every word, by forward and backward sums."""
        count = len(words)
        odds = np.exp([self.weights.get(stem_of(w, self.weights), self.other) for w in words]).tolist()
        (cc, ct), (tc, tt) = np.exp(self.moves).tolist()
        ahead, behind = [(1.0, 0.0)] * count, [(1.0, 1.0)] * count
        clean, toxic = 1.0, float(np.exp(self.begin)) * odds[0] if count else 0.0
        for at in range(count):
            if at:
                clean, toxic = clean * cc + toxic * tc, (clean * ct + toxic * tt) * odds[at]
            total = clean + toxic
            clean, toxic = clean / total, toxic / total
            ahead[at] = clean, toxic
        clean = toxic = 1.0
        for at in range(count - 1, -1, -1):
            behind[at] = clean, toxic
            clean, toxic = clean * cc + toxic * odds[at] * ct, clean * tc + toxic * odds[at] * tt
            total = clean + toxic
            clean, toxic = clean / total, toxic / total
        both = np.array(ahead).reshape(-1, 2) * np.array(behind).reshape(-1, 2)
        return both[:, 1] / both.sum(1)

    def share(self, chances: np.ndarray, words: int) -> float:
        """Logarithm of the expected share of toxic words, steadied for short texts."""
        return math.log((chances[chances > DOUBT].sum() + 0.02) / (words + 10))

    def score(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """(score, spans of the toxic words in code points)."""
        lower = text.lower()
        if not self.telling.search(lower):  # no word can be toxic, so the length says nothing either
            return self._chance(NO_SHARE), []
        words = WORD.findall(lower)
        chances = self.marginals(words)
        # Letters whose lower case has another length would shift the offsets.
        found = WORD.finditer(lower if len(lower) == len(text) else text)
        return (self._chance(self.share(chances, len(words))),
                [m.span() for m, chance in zip(found, chances) if chance >= SPAN_SCORE])

    def _chance(self, share: float) -> float:
        start, slope = self.level
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, start + slope * share))))


def stem_of(word: str, stems) -> str | None:
    """The beginning of a word that is among ``stems``, if any."""
    return next((word[:n] for n in STEM_LETTERS if word[:n] in stems), None)


def toxic_stems(toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """Beginnings of words that tell toxic texts from clean ones.

    How often a beginning turns up in toxic and in clean texts has to be far
    from chance, given how many beginnings there are to choose from.  They grow
    letter by letter while they are frequent enough.  Of several that continue
    each other, the one that tells best stays.  Toxic texts whose rare words
    agree are copies and count once.
    """
    toxic = [*{min((zlib.crc32(w.encode()) for w in words if len(w) > 5), default=0): words for words in toxic}.values()]
    if not toxic or not clean:
        return []
    share = len(toxic) / (len(toxic) + len(clean))
    needed = math.log(1 + sum(map(len, toxic))) + 3
    found, before = {}, None
    for letters in STEM_LETTERS:
        often = Counter(s for words in toxic for s in {w[:letters] for w in words if len(w) >= letters
                                                       and (before is None or w[:letters - 1] in before)})
        before = {s for s, n in often.items() if n * -math.log(share) >= needed}
        common = Counter(s for words in clean for s in {w[:letters] for w in words} & before)
        for stem in before:
            rate = often[stem] / (often[stem] + common[stem])
            proof = often[stem] * math.log(rate / share)
            proof += common[stem] * math.log((1 - rate) / (1 - share)) if common[stem] else 0
            if rate > min(0.9, 3 * share) and proof >= needed:
                found[stem] = often[stem] - 3 * common[stem] * len(toxic) / len(clean)
    chosen: list[str] = []
    for stem in sorted(found, key=lambda s: (found[s], len(s), s), reverse=True):
        if not any(stem.startswith(other) or other.startswith(stem) for other in chosen):
            chosen.append(stem)
    return chosen


def train(texts: list[str], toxic: list[bool], rounds: int = 150, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Fit the chain to labelled texts by gradient ascent on the likelihood of their words' states.

    Without toxic texts, or without stems that tell them apart, nothing is toxic.
    """
    sets = [set(words_of(t)) for t in texts]
    stems = toxic_stems([s for s, bad in zip(sets, toxic) if bad], [s for s, bad in zip(sets, toxic) if not bad])
    if not stems:
        return ChainModel({}, -12.0, ((0.0, 0.0), (0.0, 0.0)), 0.0)
    names = {w: i + 1 for i, w in enumerate(sorted(stems))}  # 0 is any other word
    rows, states = [], []
    for text, bad in zip(texts, toxic):
        ids = np.array([names.get(stem_of(w, names), 0) for w in words_of(text)], np.int32)
        for at in range(0, len(ids), SEQUENCE_WORDS):
            part = ids[at:at + SEQUENCE_WORDS]
            if len(part) == SEQUENCE_WORDS or at == 0 or part.any():
                rows.append(np.pad(part, (0, SEQUENCE_WORDS - len(part)), constant_values=-1))
                states.append((rows[-1] > 0) & bad)
    ids, truth, repeats = _distinct(np.array(rows), np.array(states))
    theta = np.zeros(len(names) + 1 + 4)  # word scores, then clean-toxic, toxic-clean, toxic-toxic, begin
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, rounds + 1):
        slope = _slope(theta, ids, truth, repeats) / repeats.sum() - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta += rate * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-9)
    ct, tc, tt, begin = theta[-4:].tolist()
    model = ChainModel({w: float(theta[i]) for w, i in names.items()}, float(theta[0]), ((0.0, ct), (tc, tt)), begin)
    shares = [model.share(model.marginals(words), len(words)) if model.telling.search(text.lower()) else NO_SHARE
              for text, words in ((t, words_of(t)) for t in texts)]
    return replace(model, level=_level(np.array(shares), np.array(toxic, float)))


def _level(shares: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the share, by Newton's steps with a slight pull to 0."""
    inputs, theta = np.stack([np.ones_like(shares), shares], 1), np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-inputs @ theta))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2) * 0.05
        theta += np.linalg.solve(curve, inputs.T @ (toxic - chance) - 0.05 * theta)
    return float(theta[0]), float(theta[1])


def _distinct(ids: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences that are alike count once, with their number."""
    both, repeats = np.unique(np.hstack([ids, truth]), axis=0, return_counts=True)
    return both[:, :ids.shape[1]], both[:, ids.shape[1]:].astype(float), repeats.astype(float)


def _slope(theta: np.ndarray, ids: np.ndarray, truth: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood: observed less expected counts of every feature."""
    length, inside = ids.shape[1], ids >= 0
    odds = np.where(inside, np.exp(theta[np.maximum(ids, 0)]), 0.0)
    ct, tc, tt, begin = np.exp(theta[-4:])
    move = np.array([[1.0, ct], [tc, tt]])
    ahead, behind = np.zeros((length, len(ids), 2)), np.ones((length, len(ids), 2))
    ahead[0] = np.stack([np.ones(len(ids)), begin * odds[:, 0]], 1)
    for at in range(length):
        if at:
            step = ahead[at - 1] @ move
            step[:, 1] *= odds[:, at]
            ahead[at] = np.where(inside[:, at, None], step, ahead[at - 1])
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for at in range(length - 2, -1, -1):
        step = behind[at + 1].copy()
        step[:, 1] *= odds[:, at + 1]
        behind[at] = np.where(inside[:, at + 1, None], step @ move.T, 1.0)
        behind[at] /= behind[at].sum(1, keepdims=True)
    both = ahead * behind
    chance = np.where(inside, (both[:, :, 1] / both.sum(2)).T, 0.0)
    slope = np.zeros_like(theta)
    np.add.at(slope, np.maximum(ids, 0).ravel(), (((truth - chance) * inside) * repeats[:, None]).ravel())
    for at in range(1, length):
        pair = ahead[at - 1][:, :, None] * move * (behind[at] * np.stack([np.ones(len(ids)), odds[:, at]], 1))[:, None, :]
        pair *= (inside[:, at] * repeats / pair.sum((1, 2)))[:, None, None]
        was, now, on = truth[:, at - 1], truth[:, at], inside[:, at] * repeats
        slope[-4] += ((1 - was) * now * on).sum() - pair[:, 0, 1].sum()
        slope[-3] += (was * (1 - now) * on).sum() - pair[:, 1, 0].sum()
        slope[-2] += (was * now * on).sum() - pair[:, 1, 1].sum()
    slope[-1] = ((truth[:, 0] - chance[:, 0]) * repeats).sum()
    return slope


def fit(labelled: DataFrame) -> ChainModel:
    """Train on the driver, on a bounded sample of rows ``(text, label)`` with label 1 for toxic texts."""
    rows = labelled.select("text", (F.col("label") == 1).alias("toxic")).orderBy("id").collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score(text: Column, model: ChainModel) -> Column:
    """``struct(score, spans)`` of a text column.

    The score is 0 to 1; NULL texts and texts without words have 0.  The spans
    are the toxic words' code point offsets, the end exclusive.
    """

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def scored(texts: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        found = [model.score(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()),
                                           pa.array([spans for _, spans in found], pa.list_(span))], ["score", "spans"])

    return scored(text)
