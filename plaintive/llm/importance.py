"""Importance resampling: draw the documents whose words look most like those of a target collection.

Words and runs of words are hashed into buckets, and each bucket's gain says how much
more often the target uses it than the documents do (Xie et al., 2023). A
document's weight is the mean gain over its features. Noise that depends on the id alone is added
to the weights, so that taking the highest sums is a random draw in proportion to them.

The hash is CRC-32. It is linear in a message's bytes: each byte's part depends only on its value and
on its distance from the end. So a table of these parts gives the hashes of all features of many texts
at once, by XOR over each feature's bytes and a constant for its length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .columns import per_few

#: Lower-cases A to Z; every byte that belongs to no word becomes a space.
BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
SPACE = 0x20
#: Bytes of a feature that the table covers; longer features are folded in blocks of this length.
REACH = 64
#: Bytes that are hashed at once.
BLOCK = 1 << 20
WEIGHT = "struct<n_words:bigint,n_features:bigint,weight:bigint>"

#: ``PARTS[256 * distance + value]``: what a byte at this distance from the end adds to a CRC-32.
PARTS = np.array([zlib.crc32(bytes([value]) + bytes(distance)) ^ zlib.crc32(bytes(distance + 1))
                  for distance in range(REACH) for value in range(256)], np.uint32)
#: The CRC-32 of as many zero bytes.
ZEROS = np.array([zlib.crc32(bytes(length)) for length in range(REACH + 1)], np.uint32)


def _folded(data: np.ndarray) -> int:
    """The CRC-32 of a span longer than the table, block by block: the state so far enters at the next block's first four bytes."""
    state, at = 0, 0
    for end in range(len(data) % REACH or REACH, len(data) + 1, REACH):
        part = data[at:end]
        block = int(np.bitwise_xor.reduce(PARTS[np.arange(len(part) - 1, -1, -1) * 256 + part]))
        for i in range(4 if at else 0):
            block ^= int(PARTS[(REACH - 1 - i) * 256 + (state >> 8 * i & 255)])
        state, at = block, end
    return state ^ zlib.crc32(bytes(len(data)))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``. Spans are not empty, in order and don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    edges = np.column_stack([starts, ends]).ravel() - starts[0]
    data = data[starts[0]:ends[-1]]
    own_end = np.repeat(np.repeat(ends - starts[0], 2)[:-1], np.diff(edges))
    distance = own_end - 1 - np.arange(len(data))
    parts = PARTS[np.clip(distance, 0, REACH - 1) * 256 + data]
    found = np.bitwise_xor.reduceat(parts, edges[:-1])[::2]
    lengths = ends - starts
    found ^= ZEROS[np.minimum(lengths, REACH)]
    for i in np.flatnonzero(lengths > REACH):
        found[i] = _folded(data[edges[2 * i]:edges[2 * i + 1]])
    return found


def features_of(texts: list[bytes | None], longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, features of each text, and the hashes of all features, text by text.

    Features are all runs of 1 to ``longest`` consecutive words, joined by one space; repeats count.
    """
    joined = b"\n".join([text or b"" for text in texts]) + b"\n"
    data = np.frombuffer(joined.translate(BYTES), np.uint8)
    blank = data == SPACE
    inner = np.empty_like(blank)
    inner[0], inner[1:] = False, ~blank[:-1]
    text_ends = np.cumsum([len(text or b"") + 1 for text in texts])
    words = np.diff(np.searchsorted(np.flatnonzero(blank & inner), text_ends), prepend=0)
    data = data[~blank | inner]  # one space after each word
    ends = np.flatnonzero(data == SPACE)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    text_of, hashes, owners = np.repeat(np.arange(len(texts)), words), [], []
    for n in range(1, longest + 1):
        first = np.arange(max(0, len(ends) - n + 1))
        first = first[text_of[first] == text_of[first + n - 1]]
        found = np.zeros(len(first), np.uint32)
        for phase in range(n):  # runs that start n words apart don't overlap
            own = np.flatnonzero(first % n == phase)
            edges = np.searchsorted(ends[first[own] + n - 1], np.arange(BLOCK, len(data) + BLOCK, BLOCK), side="right")
            for low, high in zip(np.concatenate([[0], edges[:-1]]), edges):
                part = first[own[low:high]]
                found[own[low:high]] = span_hashes(data, starts[part], ends[part + n - 1])
        hashes.append(found)
        owners.append(text_of[first])
    order = np.argsort(np.concatenate(owners), kind="stable") if longest > 1 else slice(None)
    return words, np.bincount(np.concatenate(owners), minlength=len(texts)), np.concatenate(hashes)[order]


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes | None]]:
    """Texts in lists of about as many bytes as are hashed at once."""
    few, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            few.append(text.as_py())
            size += len(few[-1] or b"")
            if size >= BLOCK:
                yield few
                few, size = [], 0
    yield few


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends at most one row per bucket."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for few in _few(batches):
            total += np.bincount(features_of(few, longest)[2] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    result = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        result[bucket] = n
    return result


@dataclass
class TargetModel:
    """The gain of each bucket, in thousandths of a natural logarithm, for runs of at most ``longest`` words."""

    gains: np.ndarray
    longest: int = 1

    def weigh(self, texts: list[bytes | None]) -> list[dict]:
        """Words, features and weight of each text: the floored mean gain, 0 without features."""
        words, sizes, hashes = features_of(texts, self.longest)
        sums = np.concatenate([[0], np.cumsum(self.gains[hashes % len(self.gains)])])
        ends = np.cumsum(sizes)
        weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
        return [{"n_words": w, "n_features": n, "weight": x} for w, n, x in zip(words.tolist(), sizes.tolist(), weights.tolist())]


def fit_target_model(docs: DataFrame, target: DataFrame, text_col: str = "text", target_col: str = "text",
                     longest: int = 1, buckets: int = 10_000) -> TargetModel:
    """Compare the features of all target texts with those of all documents; one is added to each count."""
    own, wanted = (bucket_counts(rows, column, longest, buckets).tolist() for rows, column in ((docs, text_col), (target, target_col)))
    all_own, all_wanted = float(sum(own) + buckets), float(sum(wanted) + buckets)
    gains = [math.floor(1000 * math.log((t + 1.0) * all_own / ((s + 1.0) * all_wanted))) for s, t in zip(own, wanted)]
    return TargetModel(np.array(gains, np.int64), longest)


def noise(id_col: Column, seed: int) -> Column:
    """Standard Gumbel noise in thousandths, made from the SHA-256 digest of seed and id; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_documents(docs: DataFrame, model: TargetModel, id_col: str = "doc_id", text_col: str = "text",
                   percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``(id_col, n_features, weight, score, rank)`` for every row; the drawn ones have a rank 1, 2, 3, ...

    Of the documents with at least ``least_words`` words, the given percentage with the highest scores is drawn, ties going to the
    smaller id. A null text has no words. Scores are whole numbers between bounds that the logarithms
    set, and noise spreads them, so a table of counts per score is small and no score holds many rows.
    """
    found = per_few(docs.sparkSession, model.weigh, WEIGHT, F.col(text_col).cast("binary"))
    weighed = docs.select(F.col(id_col).alias("id"), found.alias("x"))
    scored = materialize(weighed.select("id", "x.*", (F.col("x.weight") + noise(F.col("id"), seed)).alias("score")), "weights")
    able = F.col("n_words") >= least_words
    counts = sorted(map(tuple, scored.filter(able).groupBy("score").count().collect()), reverse=True)
    wanted, first, firsts = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if first >= wanted:
            break
        firsts.append((score, first))
        first += n
    own = ["id", "n_features", "weight", "score"]
    heads = docs.sparkSession.createDataFrame(firsts, "score bigint, _first bigint")
    chosen = able & (F.col("score") >= (firsts[-1][0] if firsts else math.inf))
    place = F.col("_first") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = scored.filter(chosen).join(F.broadcast(heads), "score").select(*own, place.alias("rank"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.filter(~chosen).select(*own, F.lit(None).cast("bigint").alias("rank"))).withColumnRenamed("id", id_col)
