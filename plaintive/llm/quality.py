"""Text quality learned from trusted good texts and unlabelled web text.

Only good examples are trusted. The rest is unlabelled and holds good and bad
texts alike, so the usual two-class loss would teach that good web text is
bad. The classifier minimises the non-negative unbiased risk (Kiryo et al.,
2017) instead: the loss of unlabelled texts as bad ones, less the part that
good texts among them cause, never counted below zero. That part needs the
share of good texts among the unlabelled, which is estimated from how both
groups score under a first classifier.

Features describe a text's form and not its words: frequencies of neighbouring
character classes, repeated words and lines, word and line lengths.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import per_value
from .folds import sample_of

#: Classes 0 to 7; each ASCII mark has a class of its own after them.
CLASSES = ("other", "lower", "upper", "digit", "space", "line", "letter", "mark")
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WIDTH = len(CLASSES) + len(MARKS)
CHUNK = 1 << 20

_classes: np.ndarray | None = None


def character_classes() -> np.ndarray:
    """The class of each code point; built once per process."""
    global _classes
    if _classes is None:
        general = {"Ll": 1, "Lu": 2, "Nd": 3, "Zs": 4}
        rest = {"L": 6, "P": 7, "S": 7}
        kinds = (unicodedata.category(chr(i)) for i in range(0x110000))
        table = np.fromiter((general.get(k) or rest.get(k[0], 0) for k in kinds), np.uint8, 0x110000)
        table[[9, 11, 12, 13]] = 4
        table[10] = 5
        table[[ord(c) for c in MARKS]] = np.arange(len(CLASSES), WIDTH)
        _classes = table
    return _classes


def features(text: str | None) -> np.ndarray:
    """The text's form as a vector; an empty or null text gives zeros."""
    pairs = np.zeros(WIDTH * WIDTH)
    text = text or ""
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[max(0, start - 1):start + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = character_classes()[codes].astype(np.int32)
        pairs += np.bincount(kinds[:-1] * WIDTH + kinds[1:], minlength=len(pairs))
    words, lines = text.split(), [x for x in text.split("\n") if x]
    form = np.zeros(8)
    if words:
        n, distinct = len(words), len(set(words))
        form[:] = [1, np.log1p(n) / 10, distinct / n, np.log1p(distinct) / np.log1p(n), len(set(lines)) / max(1, len(lines)),
                   min(len(text) / n, 40) / 10, np.log1p(n / max(1, len(lines))) / 5,
                   sum(a == b for a, b in zip(words, words[1:])) / n]
    return np.concatenate([np.sqrt(pairs / max(1, pairs.sum())), form]).astype(np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -5, 5) @ self.weights + self.bias

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.margin(features(text))))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, delta: float = 0.1) -> float:
    """The share of good texts among the unlabelled, from scores of texts that the scorer hasn't learned from.

    Above any score, unlabelled texts are at least as frequent as their good
    part, so the ratio of the two groups' frequencies bounds the share from above. The
    lowest bound counts, with an allowance for small samples (best-bin estimation).
    """
    cuts = np.unique(good)
    above = lambda x: 1 - np.searchsorted(np.sort(x), cuts) / len(x)
    p, u = above(good), above(unlabelled)
    slack = np.sqrt(np.log(4 / delta) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((u + slack) / np.maximum(p, 1e-9))
    return float(np.clip(u[best] / max(p[best], 1e-9), 0.01, 0.99))


def train(good: np.ndarray, unlabelled: np.ndarray, epochs: int = 60, rate: float = 0.05, decay: float = 1e-3,
          seed: int = 1) -> QualityModel:
    """Fit the classifier by gradient descent on the non-negative risk with the logistic loss."""
    width = WIDTH * WIDTH + 8
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(width, np.float32), np.ones(width, np.float32), np.zeros(width, np.float32), 0.0, 0.5)
    both = np.concatenate([good, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-2
    standard = lambda x: np.clip((x - mean) / scale, -5, 5)
    order = np.random.default_rng(seed)
    good, unlabelled = (standard(x)[order.permutation(len(x))] for x in (good, unlabelled))

    def descend(p: np.ndarray, u: np.ndarray, prior: float | None) -> tuple[np.ndarray, float]:
        """With no prior, plainly separate the two groups."""
        random = np.random.default_rng(seed)
        w = np.zeros(width + 1)
        first, second = np.zeros_like(w), np.zeros_like(w)
        steps = max(1, min(len(p), len(u)) // 64)
        for t in range(1, epochs * steps + 1):
            a, b = p[random.integers(len(p), size=64)], u[random.integers(len(u), size=128)]
            ga, gb = a @ w[:-1] + w[-1], b @ w[:-1] + w[-1]
            share = 1.0 if prior is None else prior
            as_good = -share * sigmoid(-ga) / len(a)
            as_bad = sigmoid(gb) / len(b)
            if prior is None:
                pull_a, pull_b = as_good, as_bad
            else:
                correction = -share * sigmoid(ga) / len(a)
                risk = np.logaddexp(0, gb).mean() - share * np.logaddexp(0, ga).mean()
                # a negative part shows overfitting: step back along it and leave the rest
                pull_a, pull_b = (as_good + correction, as_bad) if risk >= 0 else (-correction, -as_bad)
            grad = np.append(pull_a @ a + pull_b @ b + decay * w[:-1], pull_a.sum() + pull_b.sum())
            first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
            w -= rate * (1 - t / (epochs * steps + 1)) * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        return w[:-1], float(w[-1])

    w, b = descend(good[::2], unlabelled[::2], None)
    apart = lambda x: x[1::2] @ w + b
    prior = estimate_prior(apart(good), apart(unlabelled)) if min(len(good), len(unlabelled)) > 1 else 0.5
    w, b = descend(good, unlabelled, prior)
    return QualityModel(mean, scale, w.astype(np.float32), b, prior)


def fit_quality_model(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      trusted: int = 2000, unlabelled: int = 4000) -> QualityModel:
    """Train on about ``trusted`` good texts (those whose id is in ``trusted_ids``) and ``unlabelled`` of all texts.

    Both bounds are documented limits on what is learned from, chosen by the
    hash of the id; they also bound what reaches the driver. Without trusted texts
    every score is 0.5.
    """
    key = trusted_ids.columns[0]
    good_ids = F.broadcast(sample_of(trusted_ids.select(F.col(key).alias("id")).distinct(), trusted, "id", salt=1)
                           .withColumn("good", F.lit(True)))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    web = sample_of(own, unlabelled, "id", salt=2).withColumn("good", F.lit(False)) if trusted else own
    known = own.join(good_ids, "id")
    vectors = known.unionByName(web).select("id", "good", per_value(
        docs.sparkSession, lambda text: features(text).tobytes(), "binary", F.col("text")).alias("x")).collect()
    vectors.sort(key=lambda r: (r["id"] is None, r["id"]))
    part = lambda good: np.frombuffer(b"".join(r["x"] for r in vectors if r["good"] == good), np.float32).reshape(-1, WIDTH * WIDTH + 8)
    return train(part(True), part(False))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "quality_score") -> DataFrame:
    """Add ``out``, the chance from 0 to 1 that each whole text is good; empty and null texts get one too.

    Every row and other column stays; a column already called ``out`` is replaced.
    """
    return docs.withColumn(out, per_value(docs.sparkSession, model.score, "double", F.col(text_col)))
