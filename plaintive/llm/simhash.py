"""Near-duplicate documents with SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has one bit for each position that is set in over half of the hashes of a
text's word runs, so similar texts differ in few bits. Finding all fingerprints within a
few bits of each other takes an index whose nodes hold the bits that all fingerprints below them share (Tang et al., 2015).

The top of the index is spread over the cluster. The 64 bits are split into two blocks more than bits may
differ, so two linked fingerprints agree on at least two whole blocks, and each pair of blocks makes one masked pattern per
fingerprint. Those with equal patterns form a node. Inside it, fingerprints are sorted by Gray
rank, which keeps neighbours alike in most bits; what neighbours share moves into upper nodes. A search adds up
differences on the way down and leaves out every node, with all below it, that exceeds the limit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.graph import connected_components
from ..session import materialize, ship_package
from .columns import per_value

BITS = 64
EVERY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Children of an index node.
FAN = 16
#: Fingerprints of a node that one task searches; larger nodes are split, and each two of their parts are searched together.
PART = 4096
#: Word runs whose bits are counted at once, and comparisons made at once.
BLOCK = 1 << 16
CELLS = 1 << 20


def fingerprint(text: bytes | None, run: int = 4, seed: int = 42) -> int:
    """The SimHash of all runs of ``run`` words, repeats included, as a signed 64-bit integer; 0 without words.

    Only A to Z are lower-cased, and only ASCII white space separates words. A shorter text is one run.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    ends = starts[min(run, len(words)):] - 1
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[start:end], seed) for start, end in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold what their children share."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        pattern, mask = self.codes, np.full(len(codes), EVERY)
        self.levels = [(pattern, mask)]
        while len(pattern) > FAN:
            cuts = np.arange(0, len(pattern), FAN)
            both, any_set = np.bitwise_and.reduceat(pattern, cuts), np.bitwise_or.reduceat(pattern, cuts)
            shared = np.bitwise_and.reduceat(mask, cuts) & ~(both ^ any_set)
            below = np.repeat(shared, FAN)[:len(pattern)]
            self.levels[-1] = pattern, mask & ~below  # what a parent holds isn't compared again
            pattern, mask = both & shared, shared
            self.levels.append((pattern, mask))

    def linked(self, most: int):
        """Places ``(a, b)``, a < b, of all fingerprints that differ in at most ``most`` bits, in several parts."""
        step = max(1, CELLS // len(self.codes))
        for first in range(0, len(self.codes), step):
            query = np.arange(first, min(first + step, len(self.codes)))
            top = len(self.levels[-1][0])
            query, node = np.repeat(query, top), np.tile(np.arange(top), len(query))
            differ = np.zeros(len(query), np.uint8)
            for level in range(len(self.levels) - 1, -1, -1):
                pattern, mask = self.levels[level]
                differ = differ + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
                near = (differ <= most) & ((node + 1) * FAN ** level - 1 > query)
                query, node, differ = query[near], node[near], differ[near]
                if level:
                    query, differ = np.repeat(query, FAN), np.repeat(differ, FAN)
                    node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                    there = node < len(self.levels[level - 1][0])
                    query, node, differ = query[there], node[there], differ[there]
            yield query, node


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each ``a`` and ``b``; a group's label is its least place."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        root = np.arange(len(labels))
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(root, further := root[root]):
            root = further
        labels = root[labels]


def node_links(codes: np.ndarray, most: int) -> np.ndarray:
    """Rows ``(fingerprint, first of its group)`` that connect all linked ones; at most one per fingerprint."""
    index = GrayIndex(codes)
    labels = np.arange(len(codes))
    for a, b in index.linked(most):
        labels = merged(labels, a, b)
    moved = np.flatnonzero(labels != np.arange(len(codes)))
    return np.column_stack([index.codes[moved], index.codes[labels[moved]]])


def masked_patterns(code: Column, most: int) -> Column:
    """An array of keys, one for each pair of blocks: which pair it is, and the code's bits there."""
    cuts = np.linspace(0, BITS, most + 3).round().astype(int).tolist()
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    pairs = [masks[i] | masks[j] for i, j in combinations(range(len(masks)), 2)]
    signed = [mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in pairs]
    return F.array(*[F.struct(F.lit(i).cast("tinyint").alias("pair"), code.bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(signed)])


def fingerprint_links(codes: DataFrame, most: int) -> DataFrame:
    """``(a, b)`` that connect all distinct fingerprints in column ``code`` that differ in at most ``most`` bits."""
    ship_package(codes.sparkSession)
    nodes = codes.select("code", F.explode(masked_patterns(F.col("code"), most)).alias("node"))
    sizes = materialize(nodes.groupBy("node").count().filter("count > 1"), "index-nodes")
    shared = nodes.join(sizes, "node").withColumn("parts", F.ceil(F.col("count") / PART))
    part = F.pmod(F.xxhash64("code"), F.col("parts"))
    with_each = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))
    dealt = shared.select("node", "code", F.explode(with_each).alias("parts")).repartition("node", "parts")

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        ends, edges = [0], []
        for group in groups:
            found = node_links(group.values.to_numpy().view(np.uint64), most)
            edges.append(found)
            ends.append(ends[-1] + len(found))
        both = np.concatenate([np.zeros((0, 2), np.uint64), *edges]).view(np.int64)
        rows = pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    groups = dealt.groupBy("node", "parts").agg(F.collect_list("code").alias("codes"))
    return groups.select(F.explode(links.asNondeterministic()("codes")).alias("x")).select("x.*").distinct()


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = 4) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row: the fingerprint in 16 hexadecimal digits, and the least id reachable by links.

    Fingerprints that differ in at most ``most`` bits are linked. Null and blank texts have fingerprint zero, which is linked like any other.
    Rows without an id are kept, with the component of their fingerprint.
    """
    spark = docs.sparkSession
    own = materialize(docs.select(F.col(id_col).alias("id"), per_value(spark, fingerprint, "bigint", F.col(text_col).cast("binary")).alias("code")), "fingerprints")
    codes = materialize(own.groupBy("code").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(codes, most)).select(F.col("node").alias("code"), "component")
    placed = codes.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    placed = materialize(placed, "components")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    found = placed.join(least, "component").select("code", "component_id")
    return own.join(found, "code").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
