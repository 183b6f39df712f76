"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords: runs of 2, 3 and 4
letters, word boundaries included, hashed into a fixed number of rows. A
linear softmax over the average names the language. Embeddings and weights
are trained together by stochastic gradient descent in numpy, on a bounded
sample of labelled rows. Part of the sample is set aside to fit the
temperature that turns scores into probabilities, and the score below which a
prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import per_value
from .folds import share

UNKNOWN = "und"
#: Characters handled at once, so that memory doesn't grow with a text.
CHUNK = 1 << 20
ORDERS = (2, 3, 4)
BOUNDARY = 32

PREDICTION = "struct<lang:string,score:double,accepted:boolean>"

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """Whether each code point is a letter; built once per process."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters


def subword_counts(text: str | None, rows: int) -> np.ndarray | None:
    """How often the text's subwords fall into each of ``rows`` hash rows; None without a letter."""
    if not text:
        return None
    total = np.zeros(rows)
    for start in range(0, len(text), CHUNK):
        part = " " * (start == 0) + text[max(0, start - max(ORDERS) + 1):start + CHUNK].lower() + " " * (start + CHUNK >= len(text))
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letters()[codes], codes, np.uint32(BOUNDARY))
        inside = codes != BOUNDARY
        key, within = codes * np.uint32(0x9E3779B1), None
        for n in range(2, max(ORDERS) + 1):
            key = (key[:-1] ^ codes[n - 1:]) * np.uint32(0x85EBCA6B)
            key ^= key >> np.uint32(15)
            # letters only between the first and the last character, and one letter at least
            within = inside[:-1] | inside[1:] if n == 2 else inside[1:-1] if n == 3 else within[:-1] & inside[2:-1]
            if n in ORDERS:
                total += np.bincount(key[within] % np.uint32(rows), minlength=rows)
    return total if total.any() else None


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, average: np.ndarray) -> np.ndarray:
        logits = (average @ self.embeddings @ self.weights + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> dict:
        counts = subword_counts(text, len(self.embeddings)) if self.languages else None
        if counts is None:
            return {"lang": UNKNOWN, "score": 0.0, "accepted": False}
        chances = self.probabilities((counts / counts.sum()).astype(np.float32))
        best = int(chances.argmax())
        return {"lang": self.languages[best], "score": float(chances[best]), "accepted": bool(chances[best] >= self.least_score)}


def train(samples: list[tuple[str, np.ndarray, np.ndarray]], rows: int, width: int = 16, epochs: int = 12,
          rate: float = 4.0, precision: float = 0.99, seed: int = 1) -> LanguageModel:
    """Fit a model on (language, filled hash rows, their shares) samples; every fifth sample only calibrates it."""
    languages = sorted({x[0] for x in samples})
    random = np.random.default_rng(seed)
    model = LanguageModel(languages, random.normal(0, 0.1, (rows, width)).astype(np.float32),
                          np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32))
    if not samples:
        return model
    model.weights += random.normal(0, 0.1, model.weights.shape).astype(np.float32)
    truth = np.array([languages.index(x[0]) for x in samples])
    apart = random.permutation(len(samples)) % 5 == 4

    def dense(chosen: np.ndarray) -> np.ndarray:
        out = np.zeros((len(chosen), rows), np.float32)
        for at, i in enumerate(chosen):
            out[at, samples[i][1]] = samples[i][2]
        return out

    learn = np.flatnonzero(~apart)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(random.permutation(learn), max(1, len(learn) // 32)):
            x = dense(chosen)
            hidden = x @ model.embeddings
            error = model.probabilities(x)
            error[np.arange(len(chosen)), truth[chosen]] -= 1
            error /= len(chosen)
            back = error @ model.weights.T
            model.weights -= step * hidden.T @ error
            model.bias -= 0.1 * step * error.sum(axis=0)
            model.embeddings -= 10 * step * x.T @ back
    check = np.flatnonzero(apart)
    if len(check):
        _calibrate(model, np.concatenate([dense(part) @ model.embeddings for part in np.array_split(check, len(check) // 32 + 1)]),
                   truth[check], precision)
    return model


def _calibrate(model: LanguageModel, averages: np.ndarray, truth: np.ndarray, precision: float) -> None:
    """Set the temperature of least log loss, then the least score whose predictions reach ``precision``."""
    logits = averages @ model.weights + model.bias

    def chances(temperature: float) -> np.ndarray:
        odds = np.exp((logits - logits.max(axis=1, keepdims=True)) / temperature)
        return odds / odds.sum(axis=1, keepdims=True)

    loss = lambda t: -np.log(chances(t)[np.arange(len(truth)), truth] + 1e-9).mean()
    model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
    scores = chances(model.temperature)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == truth
    order = np.argsort(-best)
    reached = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision
    model.least_score = float(best[order][reached].min()) if reached.any() else 1.0


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 500, rows: int = 1 << 14) -> LanguageModel:
    """Train on about ``per_language`` rows of each language, chosen by the hash of their ids.

    Rows without a language or without letters teach nothing. What reaches the
    driver is bounded: ``rows`` shares at most for each sampled text, whatever
    its length. Without usable rows the model knows no language.
    """
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = usable.groupBy(lang_col).count().collect()

    def shares(text: str) -> dict | None:
        counts = subword_counts(text, rows)
        if counts is None:
            return None
        filled = np.flatnonzero(counts)
        return {"at": filled.astype(np.int32).tolist(), "share": (counts[filled] / counts.sum()).tolist()}

    wanted = F.lit(False)
    for lang, n in sizes:
        wanted = wanted | ((F.col(lang_col) == lang) & (share(id_col) < per_language / n))
    sampled = usable.filter(wanted).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    found = sampled.select("id", "lang", per_value(labelled.sparkSession, shares, "struct<at:array<int>,share:array<float>>",
                                                   F.col("text")).alias("x")).filter("x is not null").collect()
    found.sort(key=lambda r: (r["id"] is None, r["id"], r["lang"]))
    return train([(r["lang"], np.array(r["x"]["at"]), np.array(r["x"]["share"], np.float32)) for r in found], rows)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: the language of each whole text, its probability, and whether that is enough to accept it.

    A null text or one without letters is ``und`` with score 0, not accepted.
    Every row and other column stays; a column already called ``out`` is replaced.
    """
    return docs.withColumn(out, per_value(docs.sparkSession, model.predict, PREDICTION, F.col(text_col)))
