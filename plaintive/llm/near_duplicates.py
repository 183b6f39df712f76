"""Near-duplicate documents with order MinHash and banded alignment.

A document is its words in lower case, without punctuation. Each run of five
words, labelled with how often it occurred before, is a k-mer. For every hash
function a document keeps the few k-mers of least hash, in text order
(Marcais et al., 2019). Two documents agree on such a tuple with a chance that
falls with their edit distance and not only with their common content.

Equal documents are merged first. Those that share a tuple form a group. Each is compared with the group's best-known
member, the one that shares most tuples with others: the original, where the rest are its copies. So a group
of n copies gives n candidates and not n squared. Documents that also share a common passage with many unrelated ones stay
unconnected at first. Their groups are split by rare words, which texts that are alike have in common, and the few that still meet are compared in pairs.
Each candidate is verified by aligning the two
word sequences in a band around the diagonal. Verified links are then joined into classes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize
from .columns import per_value

WORD = re.compile(r"\w+")
#: Words in a k-mer.
RUN = 5
SKETCHES = 64
#: K-mers in a tuple.
TUPLE = 2
#: Pairs of rare words by which a group is split.
SPLITS = 16
#: Different word codes that are stored.
CODES = 1 << 16
SKETCH = "struct<digest:binary,words:binary,tuples:array<bigint>>"
#: Largest product of band width, pairs and words that is aligned at once.
CELLS = 1 << 21

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 31, SKETCHES, np.uint32) * np.uint32(2) + np.uint32(1)
LAST = np.uint32(0xFFFFFFFF)
SHIFTS = _random.integers(0, 1 << 32, SKETCHES, np.uint32)


def word_codes(words: bytes) -> np.ndarray:
    """A 32-bit code for each of the words, which single spaces separate; the same in every process."""
    return np.fromiter(map(zlib.crc32, words.split(b" ")), np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def labelled_runs(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of five words and of the number of equal runs before it."""
    runs = np.zeros(max(1, len(codes) - RUN + 1), np.uint64)
    for i in range(min(RUN, len(codes))):
        runs = _mix(runs + codes[i:i + len(runs)])
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.searchsorted(ordered, ordered)
    earlier = np.empty(len(runs), np.uint64)
    earlier[order] = np.arange(len(runs)) - first
    return _mix(runs + earlier * np.uint64(0x9E3779B97F4A7C15))


def tuples_of(codes: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """For each hash function, a hash of the document's least k-mers in text order."""
    runs = labelled_runs(codes)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    keep = min(TUPLE, len(runs))
    least, every = np.zeros((SKETCHES, 0), np.int64), np.arange(SKETCHES)
    for start in range(0, len(runs), block):  # so that memory doesn't grow with a text
        part = short[start:start + block]
        hashes = (part ^ SHIFTS[:, None]) * FACTORS[:, None]
        for _ in range(min(keep, len(part))):
            at = hashes.argmin(axis=1)
            least = np.concatenate([least, at[:, None] + start], axis=1)
            hashes[every, at] = LAST
        if least.shape[1] > keep:
            known = (short[least] ^ SHIFTS[:, None]) * FACTORS[:, None]
            least = np.take_along_axis(least, known.argsort(axis=1, kind="stable")[:, :keep], axis=1)
    least.sort(axis=1)
    out = np.arange(SKETCHES, dtype=np.uint64)
    for i in range(keep):
        out = _mix(out + runs[least[:, i]])
    return out.view(np.int64)


def sketch(text: str | None) -> dict:
    """Digest, word codes and tuples. Texts without words are alike only if they are equal; null is like empty.

    Stored codes have 16 bits: in an alignment, different words look equal once in 65,536 times, which moves no verdict.
    """
    words = WORD.findall((text or "").lower())
    if not words:
        return {"digest": hashlib.md5((text or "").encode("utf-8", "surrogatepass")).digest(), "words": b"", "tuples": []}
    spaced = " ".join(words).encode("utf-8", "surrogatepass")
    codes, digest = word_codes(spaced), hashlib.md5(b"words " + spaced).digest()
    return {"digest": digest, "words": codes.astype(np.uint16).tobytes(), "tuples": tuples_of(codes).tolist()}


def edit_distances(left: list[np.ndarray], right: list[np.ndarray], band: int) -> np.ndarray:
    """The edit distance of each pair, exact where it is at most ``band`` and larger than ``band`` elsewhere.

    All pairs advance together, one word of the left texts at a time; only cells
    at most ``band`` off the diagonal are kept.
    """
    n, m = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    a = np.zeros((len(left), n.max(initial=0) + 1), np.int64)
    b = np.full((len(right), max(n.max(initial=0), m.max(initial=0)) + 2 * band + 2), -1, np.int64)
    for i, (x, y) in enumerate(zip(left, right)):
        a[i, :len(x)] = x
        b[i, band:band + len(y)] = y
    width = np.arange(2 * band + 1)
    far = 1 << 30
    row = np.where(width >= band, width - band, far)[None, :].repeat(len(left), axis=0)
    ends = m - n + band
    inside = (ends >= 0) & (ends <= 2 * band)
    ends = np.clip(ends, 0, 2 * band)
    result = np.where(n == 0, row[np.arange(len(left)), ends], far)
    for i in range(1, n.max(initial=0) + 1):
        change = row + (a[:, i - 1, None] != b[:, i - 1:i + 2 * band])
        change[:, :-1] = np.minimum(change[:, :-1], row[:, 1:] + 1)
        if i <= band:
            change[:, :band - i] = far
            change[:, band - i] = i
        row = np.minimum.accumulate(change - width, axis=1) + width
        done = n == i
        if done.any():
            result[done] = row[done, ends[done]]
    return np.where(inside & (result <= band), result, np.maximum(band + 1, np.abs(n - m)))


def _trimmed(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without the common start and end, which don't change the distance."""
    for _ in range(2):
        k = min(len(x), len(y))
        differ = np.flatnonzero(x[:k] != y[:k])
        k = differ[0] if len(differ) else k
        x, y = x[k:][::-1], y[k:][::-1]
    return x, y


def anchored_distance(x: np.ndarray, y: np.ndarray, band: int) -> int:
    """An upper bound of the edit distance: runs that both texts have near the diagonal are matched in order.

    From one matched run to the next, words are compared one by one, and what is longer in one text is added or dropped.
    """
    if min(len(x), len(y)) < RUN:
        return max(len(x), len(y))
    _, p, q = np.intersect1d(labelled_runs(x), labelled_runs(y), assume_unique=True, return_indices=True)
    order = np.argsort(p)
    p, q = p[order], q[order]
    near = np.abs(p - q) <= band
    p, q = p[near], q[near]
    if not len(p):
        return max(len(x), len(y))
    later = np.minimum.accumulate(q[::-1])[::-1]
    forward = (q == later) & (q == np.maximum.accumulate(q))  # runs that cross no other one
    p, q = (np.concatenate([[0], side[forward & (p > 0) & (q > 0)]]) for side in (p, q))
    long_x, long_y = np.diff(p, append=len(x)), np.diff(q, append=len(y))
    part = np.repeat(np.arange(len(p)), long_x)
    step = np.arange(len(x)) - p[part]
    equal = (step < long_y[part]) & (x == y[np.minimum(q[part] + step, len(y) - 1)])
    return int(np.maximum(long_x, long_y).sum() - equal.sum())


def common_words(x: np.ndarray, y: np.ndarray) -> int:
    """How many words the texts share in any order, each as often as in both."""
    size = 1 + int(max(x.max(initial=0), y.max(initial=0)))
    return int(np.minimum(np.bincount(x, minlength=size), np.bincount(y, minlength=size)).sum())


def similar(left: list[np.ndarray], right: list[np.ndarray], least: float) -> np.ndarray:
    """Whether the edit distance of each pair is at most ``1 - least`` of the longer text.

    Bounds from above and below decide most pairs; only the others are aligned in full.
    """
    allowed = np.array([int((1 - least) * max(len(x), len(y)) + 1e-9) for x, y in zip(left, right)], np.int64)
    result = np.zeros(len(left), bool)
    open_pairs = []
    for i, (x, y) in enumerate(zip(left, right)):
        if anchored_distance(x, y, allowed[i]) <= allowed[i]:
            result[i] = True
        elif max(len(x), len(y)) - common_words(x, y) <= allowed[i]:
            open_pairs.append((i, *_trimmed(x, y)))
    band = 16
    while open_pairs:
        open_pairs.sort(key=lambda p: len(p[1]))
        later, at = [], 0
        while at < len(open_pairs):
            end = at + 1
            while end < len(open_pairs) and (end - at + 1) * (len(open_pairs[end][1]) + 2 * band) <= CELLS and end - at < 512:
                end += 1
            part = open_pairs[at:end]
            for pair, distance in zip(part, edit_distances([p[1] for p in part], [p[2] for p in part], band)):
                if distance <= band or band >= allowed[pair[0]]:
                    result[pair[0]] = distance <= allowed[pair[0]]
                else:
                    later.append(pair)
            at = end
        open_pairs, band = later, band * 4
    return result


def _verified(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs whose word sequences align well enough."""
    @F.arrow_udf("boolean")
    def aligned(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(left), 512):
            codes = [[np.frombuffer(x.as_py(), np.uint16) for x in side[i:i + 512]] for side in (left, right)]
            found.append(similar(*codes, least))
        return pa.array(np.concatenate(found) if found else [], pa.bool_())

    return pairs.withColumn("ok", aligned.asNondeterministic()("words_a", "words_b")).filter("ok").select("a", "b")


def word_counts(texts: DataFrame) -> np.ndarray:
    """In how many texts each word code occurs; each task sends at most one row per code."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES, np.int64)
        for batch in batches:
            for words in batch.column(0):
                total[np.unique(np.frombuffer(words.as_py(), np.uint16))] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["code", "n"])

    result = np.zeros(CODES, np.int64)
    for code, n in texts.select("words").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n")).collect():
        result[code] = n
    return result


def rare_pairs(words: bytes, counts: np.ndarray) -> list[int]:
    """For each of several hash functions, the two words of least hash among the rarer half of a text's words.

    Texts of similarity 0.8 have over half of these words in common and agree on at least one pair in 99 of 100 cases.
    """
    codes = np.unique(np.frombuffer(words, np.uint16)).astype(np.uint64)
    codes = codes[np.argsort(counts[codes], kind="stable")][:len(codes) // 2 + 1]
    hashes = _mix(codes + np.arange(1, SPLITS + 1, dtype=np.uint64)[:, None] * np.uint64(CODES))
    hashes.sort(axis=1)
    return _mix(hashes[:, 0] + hashes[:, min(1, hashes.shape[1] - 1)] * np.uint64(3)).view(np.int64).tolist()


def _links(rows: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """``(a, b)`` that connect the similar ones among texts ``(id, size)`` that share a ``key``."""
    def alike(pairs: DataFrame) -> DataFrame:
        side = lambda name: words.select(F.col("id").alias(name), F.col("words").alias(f"words_{name}"))
        return materialize(_verified(pairs.join(side("a"), "a").join(side("b"), "b"), least), "links")

    near = lambda size, other: F.least(size, other) >= F.greatest(size, other) * least - 1e-6
    known = rows.join(rows.groupBy("key").count(), "key").groupBy("id").agg(F.sum("count").alias("known"))
    known = rows.join(known, "id")
    best = known.groupBy("key").agg(F.max(F.struct("known", "id", "size")).alias("best"))
    pairs = rows.join(best, "key").filter((F.col("id") != F.col("best.id")) & near(F.col("size"), F.col("best.size")))
    compared = materialize(pairs.select(F.least("id", "best.id").alias("a"), F.greatest("id", "best.id").alias("b")).distinct(), "first-candidates")
    links = alike(compared)

    component = F.coalesce("component", "id").alias("component")
    members = materialize(rows.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").select("key", "id", "size", component), "connected-groups")
    apart = members.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low != _high").select("key")
    # Copies share many groups under one best-known member; as one group, they meet less often.
    leaders = best.join(apart, "key", "left_semi").select("key", F.col("best.id").alias("leader"))
    members = materialize(members.join(leaders, "key").select("leader", "id", "size", "component").distinct(), "open-groups")
    texts = materialize(words.join(members.select("id").distinct(), "id", "left_semi"), "open-texts")
    counts = word_counts(texts)
    split = texts.select("id", F.explode(per_value(rows.sparkSession, lambda words: rare_pairs(words, counts), "array<bigint>", F.col("words"))).alias("split"))
    parts = materialize(members.join(split, "id").select(F.xxhash64("leader", "split").alias("part"), "id", "size", "component"), "group-parts")
    apart = parts.groupBy("part").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low != _high").select("part")
    one = parts.join(apart, "part", "left_semi")
    two = one.select("part", F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("component").alias("component_b"))
    pairs = one.join(two, "part").filter((F.col("id") < F.col("b")) & (F.col("component") != F.col("component_b")) & near(F.col("size"), F.col("size_b")))
    pairs = materialize(pairs.select(F.col("id").alias("a"), "b").distinct().join(compared, ["a", "b"], "left_anti"), "last-candidates")
    return links.unionByName(alike(pairs))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """``(id_col, class_id, is_copy, text_hash)`` for each row: the least id of its class, and whether an earlier row has the same words.

    Two documents are linked if their word sequences have an edit similarity of at
    least ``least``; a class holds all that links connect. Null and empty texts
    are equal to each other. Rows without an id form no class and are left out; a repeated id counts as one document
    in each class that its texts belong to; ``text_hash`` (``xxhash64`` of the text) tells its rows apart.
    """
    spark = docs.sparkSession
    sketched = materialize(
        docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                                  per_value(spark, sketch, SKETCH, F.col(text_col)).alias("s"))
        .select("id", "text_hash", "s.*"), "sketches")
    equal = materialize(sketched.groupBy("digest").agg(F.min("id").alias("first")), "equal-texts")
    members = sketched.select("id", "text_hash", "digest").join(equal, "digest").select("id", "text_hash", "first")
    texts = sketched.join(equal.withColumnRenamed("first", "id"), ["digest", "id"], "left_semi").dropDuplicates(["id", "digest"])
    rows = texts.select("id", (F.octet_length("words") / 2).cast("bigint").alias("size"), F.explode("tuples").alias("key"))
    shared = rows.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("key")
    rows = materialize(rows.join(shared, "key", "left_semi"), "groups")
    # Ids in groups are as many as the data make them, so they are never broadcast.
    involved = rows.select("id").distinct().hint("merge")
    words = materialize(texts.select("id", "words").join(involved, "id", "left_semi").dropDuplicates(["id"]), "candidate-words")

    classes = connected_components(_links(rows, words, least))
    return (members.join(classes, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "first").alias("class_id"), (F.col("id") != F.col("first")).alias("is_copy"), "text_hash"))
