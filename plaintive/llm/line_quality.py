"""Line-level quality: a conditional random field marks content and boilerplate lines.

Each line has a few plain signs (marks, capitals, repeats, end of sentence). A
linear chain over the lines weighs them together with its neighbours' labels, and
Viterbi decoding gives the likeliest labelling of the whole text. A document stays if
enough of its words are in content lines, and if it passes base rules on length
and repeated words.

The field is trained on a bounded sample of texts. No line is labelled by hand:
lines with unmistakable signs are seeds, and all others are free to take
either label while the likelihood of the seeds is raised.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import per_value
from .folds import sample_of

SYMBOLS = "#*$%&|<>"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIGNS = ("always", "marked", "capitals", "repeated", "short", "sentence", "monotonous", "divided")
CONTENT, BOILERPLATE = 0, 1
VERDICT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
           "content_share:double,base_failed:boolean,kept:boolean>")


def line_signs(line: str, words: int, repeated: bool) -> int:
    """The signs of a line with words, as bits in the order of ``SIGNS``."""
    marks = sum(map(line.count, SYMBOLS))
    bits = 1 | (2 * marks >= words) << 1 | (line.isupper() and words > 2) << 2 | repeated << 3 | (words < 4) << 4
    bits |= line.rstrip().endswith((".", "!", "?", ":", ";", "。", "…")) << 5
    if words > 8:
        bits |= (3 * len(set(line.split())) < words) << 6
    return bits | (3 * line.count("|") >= words) << 7


def seed(signs: int) -> int:
    """The labels that a line may take in training: 1 content, 2 boilerplate, 3 either."""
    if signs & 0b11000110:  # marked, capitals, monotonous or divided
        return 2
    return 3 if signs & 0b11000 else 1  # short or repeated lines may be either; nothing speaks against the others


def repeat_words(words: list[str]) -> int:
    """Words within three-word windows that occur at least twice, the first occurrence included."""
    if len(words) < 4:
        return 0
    number: dict[str, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    _, pairs = np.unique(codes[:-2] * len(number) + codes[1:-1], return_inverse=True)
    _, window, counts = np.unique(pairs * len(number) + codes[2:], return_inverse=True, return_counts=True)
    twice = counts[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= twice
    return int(covered.sum())


@dataclass
class LineModel:
    """``state[label, sign]`` and ``change[label, next label]``."""

    state: np.ndarray
    change: np.ndarray

    def __post_init__(self):
        self._scores = [tuple(float(sum(row[i] for i in range(len(SIGNS)) if bits >> i & 1)) for row in self.state)
                        for bits in range(1 << len(SIGNS))]

    def decode(self, signs: list[int]) -> list[int]:
        """The likeliest labels, by Viterbi; ties go to content."""
        (cc, cb), (bc, bb) = self.change.tolist()
        c, b, back = 0.0, 0.0, []
        for i, bits in enumerate(signs):
            own_c, own_b = self._scores[bits]
            if i:
                to_c, to_b = c + cc < b + bc, c + cb < b + bb
                back.append((to_c, to_b))
                c, b = (b + bc if to_c else c + cc), (b + bb if to_b else c + cb)
            c, b = c + own_c, b + own_b
        label = int(b > c)
        labels = [label]
        for came_from in reversed(back):
            label = int(came_from[label])
            labels.append(label)
        return labels[::-1]


def _expectations(state: np.ndarray, change: np.ndarray, signs: np.ndarray, allowed: np.ndarray, there: np.ndarray):
    """Expected sign and change counts over all labellings that ``allowed`` permits, by forward and backward sums."""
    own = np.where(allowed, signs @ state.T, -1e9)
    n, length, _ = own.shape
    ahead, behind = np.zeros_like(own), np.zeros_like(own)
    ahead[:, 0] = own[:, 0]
    for t in range(1, length):
        ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + change[0], ahead[:, t - 1, 1:] + change[1]) + own[:, t]
    for t in range(length - 2, -1, -1):
        onward = behind[:, t + 1] + own[:, t + 1]
        summed = np.logaddexp(onward[:, :1] + change[:, 0], onward[:, 1:] + change[:, 1])
        behind[:, t] = np.where(there[:, t + 1, None], summed, 0)
    total = np.logaddexp(*np.moveaxis(ahead + behind, -1, 0))
    share = np.exp(ahead + behind - total[..., None]) * there[..., None]
    steps = ahead[:, :-1, :, None] + change + (own + behind)[:, 1:, None, :] - total[:, :-1, None, None]
    return np.einsum("ntl,nts->ls", share, signs), (np.exp(np.minimum(steps, 0)) * there[:, 1:, None, None]).sum(axis=(0, 1))


def train(texts: list[list[int]], rounds: int = 200, rate: float = 0.02, decay: float = 0.02) -> LineModel:
    """Raise the likelihood of the seeds' labels by gradient ascent, other lines summed over both labels.

    Much larger steps overshoot, and the weights then depend on the sample.
    """
    state, change = np.zeros((2, len(SIGNS))), np.zeros((2, 2))
    texts = [x for x in texts if x]
    if not texts:  # nothing to learn from: everything is content
        state[CONTENT, 0] = 1
        return LineModel(state, change)
    there = np.arange(max(map(len, texts)))[None, :] < np.array([len(x) for x in texts])[:, None]
    bits = np.zeros(there.shape, np.int64)
    bits[there] = np.concatenate(texts)
    signs = (bits[..., None] >> np.arange(len(SIGNS)) & 1).astype(float)
    free = np.ones((*there.shape, 2), bool)
    seeds = np.vectorize(seed)(bits)
    seeded = np.where(there[..., None], np.stack([seeds & 1 > 0, seeds & 2 > 0], axis=-1), True)
    lines, moment = there.sum(), [np.zeros_like(state), np.zeros_like(change)]
    for _ in range(rounds):
        wanted, now = (_expectations(state, change, signs, allowed, there) for allowed in (seeded, free))
        for i, weights in enumerate((state, change)):
            moment[i] = 0.9 * moment[i] + (wanted[i] - now[i]) / lines * 10 - decay * weights
            weights += rate * moment[i]
    return LineModel(state, change)


def lines_of(text: str) -> tuple[list[int], list[int], int]:
    """Signs and number of words of each line with words, and how many such lines equal an earlier one."""
    seen: set[str] = set()
    signs, sizes, repeats = [], [], 0
    for line in text.split("\n"):
        if words := len(WORD.findall(line)):
            repeated = line in seen
            seen.add(line)
            repeats += repeated
            signs.append(line_signs(line, words, repeated))
            sizes.append(words)
    return signs, sizes, repeats


def judge(text: str | None, model: LineModel, least_content: float = 0.5) -> dict:
    """Counts, base rules and verdict for one whole text; a null text is an empty one and fails."""
    text = text or ""
    words = WORD.findall(text)
    signs, sizes, repeats = lines_of(text)
    again = repeat_words(words)
    content = sum(n for n, label in zip(sizes, model.decode(signs) if signs else []) if label == CONTENT)
    share = content / len(words) if words else 0.0
    failed = len(words) < 50 or 100 * again > 50 * len(words)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": repeats, "n_repeat_words": again, "content_share": share, "base_failed": failed,
            "kept": not failed and share >= least_content}


def stretches(signs: list[int], length: int = 10, most: int = 4) -> list[list[int]]:
    """Up to ``most`` stretches of ``length`` neighbouring lines, evenly spread from the start to the end of a text."""
    n = min(most, -(-len(signs) // length))
    starts = [i * (len(signs) - length) // (n - 1) for i in range(n)] if n > 1 else [0] * n
    return [signs[start:start + length] for start in starts]


def fit_line_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", texts: int = 600, salt: int = 3) -> LineModel:
    """Train on up to four stretches of ten lines from each of about ``texts`` documents, chosen by the hash of their ids and ``salt``."""
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signs = per_value(docs.sparkSession, lambda text: stretches(lines_of(text or "")[0]), "array<array<int>>", F.col("text"))
    found = sample_of(own, texts, "id", salt=salt).select("id", signs.alias("signs")).collect()
    return train([part for r in sorted(found, key=lambda r: (r["id"] is None, r["id"], r["signs"])) for part in r["signs"]])


def judge_documents(docs: DataFrame, model: LineModel, text_col: str = "text", out: str = "verdict") -> DataFrame:
    """Add ``out``, each whole text's counts and verdict. Every row and other column stays; a column already called ``out`` is replaced."""
    return docs.withColumn(out, per_value(docs.sparkSession, lambda text: judge(text, model), VERDICT, F.col(text_col)))
