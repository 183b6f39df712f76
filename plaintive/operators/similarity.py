"""Near-duplicate complaint texts: word shingles, MinHash signatures and LSH banding.

Texts equal but for case are grouped first; only distinct texts get
signatures. Sets that agree on all rows of at least one band become
candidate pairs, and every candidate is verified with the exact Jaccard
similarity, so no reported pair is below the threshold. With ``bands``
bands of ``rows`` rows, a pair of similarity s is a candidate with
probability ``1 - (1 - s**rows)**bands`` (99.8% at s = 0.8 for the
defaults). Everything runs as Spark SQL expressions, aggregations and joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import with_computed
from ..functions.text import fold_case
from ..session import materialize, ship_package
from .graph import components_within_groups


def with_shingles(df: DataFrame, text_col: str, out_col: str = "sh", k: int = 3) -> DataFrame:
    """Add the sorted distinct runs of ``k`` consecutive words (lower case, split on spaces).

    A text of fewer than ``k`` words is one shingle: its whole word
    sequence. The runs come from Spark ML's ``NGram`` transformer, which
    joins the words of a run with one space.
    """
    words = df.withColumn("_words", F.split(fold_case(text_col), " "))
    grams = NGram(n=k, inputCol="_words", outputCol="_grams").transform(words)
    whole = F.array(F.array_join("_words", " "))
    shingles = F.when(F.size("_words") < k, whole).otherwise(F.col("_grams"))
    return grams.withColumn(out_col, F.array_sort(F.array_distinct(shingles))).drop("_words", "_grams")


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def minhash_signatures(sets: DataFrame, n_hashes: int) -> DataFrame:
    """``set_id``, any ``size``, and ``sig``: for each of ``n_hashes`` seeded hashes, the minimum over the set's shingles.

    Each set is hashed where it lies, so that neither shingles nor signatures are moved between tasks.
    """
    ship_package(sets.sparkSession)
    seeds = np.random.default_rng(1).integers(0, 1 << 63, n_hashes, dtype=np.uint64)

    @F.pandas_udf("array<bigint>")
    def signature(hashes: pd.Series) -> pd.Series:
        if hashes.empty:
            return pd.Series([], dtype=object)
        starts = np.cumsum([0, *map(len, hashes[:-1])])
        shingles, least = np.concatenate(hashes.tolist()).astype(np.int64).view(np.uint64), np.empty((len(hashes), n_hashes), np.uint64)
        for i, seed in enumerate(seeds):
            mixed = (shingles ^ seed) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            least[:, i] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
        return pd.Series(list(least.view(np.int64)))

    kept = [c for c in ("set_id", "size") if c in sets.columns]
    # Computed once, however many bands are cut from it.
    return with_computed(sets.select(*kept, F.transform("sh", lambda s: F.xxhash64(s)).alias("_hashes")).select(
        *kept, signature("_hashes").alias("_sig")), "sig", F.col("_sig")).drop("_sig")


def with_sketch(signed: DataFrame, n_hashes: int) -> DataFrame:
    """Add ``low`` and ``high``: the last two bits of each of the first ``n_hashes`` (at most 64) values of ``sig``."""
    bits = lambda bit: F.aggregate(F.slice("sig", 1, n_hashes), F.lit(0).cast("bigint"), lambda all_, s: F.shiftleft(all_, 1).bitwiseOR(
        F.shiftright(s, bit).bitwiseAND(F.lit(1).cast("bigint"))))
    return signed.withColumns({"low": bits(0), "high": bits(1)})


def copy_pairs(members: DataFrame, part: int = 4096) -> DataFrame:
    """All pairs ``(ia, ib)`` of members with the same ``set_id``, of which there are ``copies``.

    Large groups are cut into parts of about ``part`` members, and each two parts are paired on their own, so that one group keeps many tasks busy.
    """
    parts = F.ceil(F.col("copies") / part)
    cut = members.filter("copies > 1").select("set_id", "id", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("part"))
    a = cut.select("set_id", F.col("id").alias("ia"), F.col("part").alias("pa"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("pb"))
    b = cut.select("set_id", F.col("id").alias("ib"), F.explode(F.sequence(F.lit(0).cast("bigint"), "part")).alias("pa"), F.col("part").alias("pb"))
    # Few bytes make very many pairs here, so a fixed number of tasks keeps the small partitions from being merged.
    n, cell = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["set_id", "pa", "pb"]
    return a.repartition(n, *cell).join(b.repartition(n, *cell), cell).filter("pa < pb or ia < ib").select("ia", "ib")


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         k: int = 3, bands: int = 16, rows: int = 5) -> DataFrame:
    """Pairs ``(id_a < id_b)`` of documents with shingle Jaccard similarity at least ``threshold``.

    Document ids must be unique; each qualifying pair is returned once. Texts equal but for case are compared as one.
    Texts that only share phrases meet in ever more buckets as the table grows, so a bucket's rows carry
    a short sketch of the signature, and only pairs whose sketches are close get their texts for the exact comparison.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")).filter("id is not null and _text is not null")
    same = Window.partitionBy("digest")
    numbered = own.select("*", F.unhex(F.sha2(fold_case("_text"), 256)).alias("digest"), F.monotonically_increasing_id().alias("_n"))
    # One member of each group keeps the text.
    members = materialize(numbered.select("id", "_text", "_n", F.min("_n").over(same).alias("set_id"), F.count(F.lit(1)).over(same).alias("copies")).select(
        "id", "set_id", "copies", F.when(F.col("_n") == F.col("set_id"), F.col("_text")).alias("_text")), "texts")
    texts = members.filter("_text is not null").select("set_id", "_text")
    compared = min(64, bands * rows)
    signed = with_sketch(minhash_signatures(with_shingles(texts, "_text", "sh", k).select("set_id", "sh"), bands * rows), compared)
    keys = signed.select("set_id", "low", "high", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))).alias("key"))
    # Most texts are alone in all their buckets, and are not moved again.
    shared = materialize(keys.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("_n > 1").drop("_n"), "shared-bands")
    # Values that differ have the same two bits one time in four. Five standard deviations above the mean lose about one true pair in a million.
    differ = 0.75 * (1 - threshold)
    most = compared * differ + 5 * (compared * differ * (1 - differ)) ** 0.5
    a, b = (shared.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "low", "high")]) for side in "ab")
    apart = F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b")).bitwiseOR(F.col("high_a").bitwiseXOR(F.col("high_b"))))
    close = materialize(a.join(b, "key").filter((F.col("set_id_a") < F.col("set_id_b")) & (apart <= most)).select(
        F.col("set_id_a").alias("sa"), F.col("set_id_b").alias("sb")).distinct(), "close-pairs")
    side = lambda name: texts.select(F.col("set_id").alias(f"s{name}"), F.col("_text").alias(f"text_{name}"))
    both = with_shingles(with_shingles(close.join(side("a"), "sa").join(side("b"), "sb"), "text_a", "sh_a", k), "text_b", "sh_b", k)
    verified = materialize(both.select("sa", "sb", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity")).filter(
        F.col("similarity") >= threshold), "similar-texts")
    ids = lambda name: members.select(F.col("set_id").alias(f"s{name}"), F.col("id").alias(f"i{name}"))
    across = verified.join(ids("a"), "sa").join(ids("b"), "sb").select("ia", "ib", "similarity")
    # Each pair arises once: from one pair of texts, or among the copies of one text.
    pairs = across.unionByName(copy_pairs(members).withColumn("similarity", F.lit(1.0)))
    return pairs.select(F.least("ia", "ib").alias(f"{id_col}_a"), F.greatest("ia", "ib").alias(f"{id_col}_b"),
                        "similarity")


def near_duplicate_clusters(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                            k: int = 3, bands: int = 16, rows: int = 5) -> DataFrame:
    """``(id_col, cluster_id, cluster_size)`` for each document: the least id of its cluster, and how many it holds.

    A cluster is tied together by pairs whose shingle sets have a Jaccard similarity of at
    least ``threshold``; each such pair is verified, so none joins texts that are not
    alike. Texts equal but for case are one node from the start. Sets in one
    band's bucket are compared with a few representatives, and again with others until
    all are connected or no pair is left. Ids must be unique and not
    null, texts not null.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    keyed = own.withColumn("digest", F.unhex(F.sha2(fold_case("_text"), 256)))
    texts = keyed.groupBy("digest").agg(F.min("_text").alias("_text"))
    # Numbers stand for the texts from here on: each is in many buckets, and they are far shorter than ids.
    sets = materialize(with_shingles(texts, "_text", "sh", k).select(
        "digest", F.monotonically_increasing_id().alias("set_id"), F.size("sh").alias("size"),
        F.array_distinct(F.transform("sh", lambda s: F.xxhash64(s))).alias("sh")), "shingles")
    keys = minhash_signatures(sets, bands * rows).select("set_id", "size", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))).alias("key"))
    # Most texts are alone in all their buckets, and are not moved again.
    shared = materialize(keys.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("_n > 1").select(
        "key", F.col("set_id").alias("id"), "size"), "shared-bands")
    compared = materialize(sets.select("set_id", "sh").join(shared.select(F.col("id").alias("set_id")).distinct(), "set_id", "left_semi"), "compared")
    side = lambda name: compared.select(F.col("set_id").alias(name), F.col("sh").alias(f"sh_{name}"))
    alike = lambda pairs: pairs.join(side("a"), "a").join(side("b"), "b").filter(jaccard(F.col("sh_a"), F.col("sh_b")) >= threshold)
    classes = components_within_groups(shared, alike, threshold)
    of_text = sets.select("digest", "set_id").join(classes, F.col("set_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "set_id").alias("_cluster"))
    members = materialize(keyed.select("id", "digest").join(of_text, "digest").select("id", "_cluster"), "clusters")
    clusters = members.groupBy("_cluster").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "_cluster").select(F.col("id").alias(id_col), "cluster_id", "cluster_size")
