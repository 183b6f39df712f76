"""How far apart sources are in their choice of words, language by language.

A count vectorizer turns every document into an exact sparse vector over the terms that enough documents of
its language use. Its terms carry their language, so one pass fits a vocabulary for each language, whatever
their number. Vectors are summed per source and language.

A source's term shares are whole numbers, and so is the distance between two of them, so
results don't depend on how the work was split. Pairs of sources are compared in blocks of terms, each block at the terms that either source uses; all
other terms of the block add the same amount.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package

#: Lower-cases A to Z; every other byte that is no letter becomes a space. All that is beyond ASCII counts as a letter.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
ALL_TERMS = 2 ** 31 - 1
#: Terms that are compared at once.
BLOCK = 1024


def term_share(n: Column, all_n: Column, terms: Column) -> Column:
    """A term's share of all occurrences in billionths, plus one; two occurrences are added to each term's count."""
    wide = lambda x: x.cast("decimal(38,0)")
    return F.call_function("div", wide(n + 2) * F.lit(1_000_000_000), wide(all_n + 2 * terms)) + 1


def distance(p: Column, q: Column) -> Column:
    """The floored triangular distance of two shares."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_distances(uses: list[np.ndarray], shares: list[np.ndarray], rest: list[int], terms: int) -> np.ndarray:
    """Rows ``(i, j, sum of distances)`` for each two sources over a block of ``terms`` terms.

    ``uses`` are the sorted places of the terms that a source uses, ``shares`` its shares there; every other term has the share ``rest``.
    """
    full = [np.full(terms, r, np.int64) for r in rest]
    used = np.zeros((len(rest), terms), bool)
    for i, (at, p) in enumerate(zip(uses, shares)):
        full[i][at], used[i, at] = p, True
    found = []
    for i, j in combinations(range(len(rest)), 2):
        either = np.flatnonzero(used[i] | used[j])
        p, q = full[i][either], full[j][either]
        other = (rest[i] - rest[j]) ** 2 // (rest[i] + rest[j])
        found.append((i, j, int(((p - q) ** 2 // (p + q)).sum()) + other * (terms - len(either))))
    return np.array(found, np.int64).reshape(-1, 3)


def tokens_of(texts: pa.Array, langs: pa.Array, once: bool = False) -> pa.Array:
    """Each text's terms, repeats included unless ``once`` is set, with the text's language and a space before each."""
    data, sizes, ends = [], [np.zeros(1, np.int64)], [0]
    for text, lang in zip(texts, langs):
        terms, head = text.as_py().translate(LETTERS).split(), lang.as_py() + b" "
        if once:
            terms = list(dict.fromkeys(terms))
        if terms:
            data += [head, head.join(terms)]
            sizes.append(np.fromiter(map(len, terms), np.int64, len(terms)) + len(head))
        ends.append(ends[-1] + len(terms))
    offsets, joined = np.cumsum(np.concatenate(sizes)), b"".join(data)
    tokens = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.cast(pa.string()))


def term_counts(docs: DataFrame, text_col: str, lang_col: str, source_col: str, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """``(term_id, block, lang, term)`` of every kept term, and ``(lang, source, term_id, block, n)`` of every source that uses it.

    Terms in at least ``least_docs`` documents of their language are kept, without limit to their number.
    """
    spark = docs.sparkSession
    ship_package(spark)
    filled = lambda name: F.coalesce(name, F.lit(""))
    own = docs.select(filled(lang_col).alias("lang"), filled(source_col).alias("source"), filled(text_col).cast("binary").alias("text"))

    def tokens(once: bool) -> DataFrame:
        @F.arrow_udf("array<string>")
        def named(texts: pa.Array, langs: pa.Array) -> pa.Array:
            return tokens_of(texts, langs, once)

        return own.select("lang", "source", named("text", F.col("lang").cast("binary")).alias("tokens"))

    # A vocabulary can't be empty, so a mark that no text holds is always part of it.
    mark = spark.range(least_docs).select(F.array(F.lit("")).alias("tokens"))
    model = CountVectorizer(inputCol="tokens", outputCol="vector", minDF=least_docs, vocabSize=ALL_TERMS).fit(tokens(once=True).select("tokens").unionByName(mark))
    # Terms are numbered by how common they are; taking turns spreads the common ones over all blocks.
    block = F.pmod("term_id", F.lit(len(model.vocabulary) // BLOCK + 1)).alias("block")
    listed = pa.table({"term_id": pa.array(range(len(model.vocabulary)), pa.int32()), "token": pa.array(model.vocabulary, pa.string())})
    cut = F.length("token") - F.length(F.substring_index("token", " ", -1))
    terms = materialize(spark.createDataFrame(listed).filter("token != ''").select(
        "term_id", block, F.substring("token", F.lit(1), cut - 1).alias("lang"), F.substring_index("token", " ", -1).alias("term")), "terms")
    vector = F.unwrap_udt("vector")
    entries = model.transform(tokens(once=False)).select("lang", "source", F.explode(F.arrays_zip(vector["indices"], vector["values"])).alias("x"))
    counts = entries.groupBy("lang", "source", F.col("x.indices").alias("term_id")).agg(F.sum("x.values").cast("bigint").alias("n"))
    return terms, materialize(counts.select("*", block), "term-counts")


def _pairs(shares: DataFrame, groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for each two sources of a language, both ways."""
    ship_package(shares.sparkSession)
    heads = groups.join(blocks, "lang").select("lang", "block", "source", F.lit(None).cast("int").alias("term_id"), F.col("rest").alias("p"), "terms")
    rows = heads.unionByName(shares.select("lang", "block", "source", "term_id", "p", F.lit(None).cast("bigint").alias("terms")))

    def compare(block: pa.Table) -> pa.Table:
        is_head = block["term_id"].is_null()
        head, entries = block.filter(is_head).sort_by("source"), block.filter(block["term_id"].is_valid())
        sources = head["source"]
        source = pa.compute.index_in(entries["source"], sources).to_numpy()
        _, place = np.unique(entries["term_id"].to_numpy(), return_inverse=True)
        order = np.argsort(source, kind="stable")
        cuts = np.searchsorted(source[order], np.arange(1, len(sources)))
        uses, shares_of = (np.split(x[order], cuts) for x in (place, entries["p"].to_numpy()))
        found = pair_distances(uses, shares_of, head["p"].to_pylist(), head["terms"][0].as_py())
        return pa.table({"lang": pa.repeat(block["lang"][0], len(found)), "source": sources.take(pa.array(found[:, 0])),
                         "item": sources.take(pa.array(found[:, 1])), "value": found[:, 2]})

    half = rows.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value bigint")
    summed = materialize(half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source-pairs")
    return summed.unionByName(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language: ``(lang, source, part, item, value, rank)``.

    Part ``pair`` holds the distance to each other source of the language, summed over all kept terms. Part ``term``
    holds the ``top_terms`` terms that a source uses more than its language does, by distance. Ranks go by falling value, then by item.
    Null texts, languages and sources count as empty ones. A source without kept terms is compared like others.
    """
    terms, counts = term_counts(docs, text_col, lang_col, source_col, least_docs)
    every = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source")).distinct()
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("all_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("all_n"))
    groups = every.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["all_n", "all_terms"])
    share = lambda n: F.when(F.col("all_terms") > 0, term_share(n, F.col("all_n"), F.col("all_terms")))
    groups = materialize(groups.withColumn("rest", share(F.lit(0).cast("bigint"))), "sources")
    shares = materialize(counts.join(groups, ["lang", "source"]).select("lang", "source", "term_id", "block", share(F.col("n")).alias("p")), "term-shares")
    blocks = terms.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("terms"))
    other = groups.select("lang", F.col("source").alias("item"))
    zero = groups.filter("all_terms = 0").select("lang", "source").join(other, "lang").filter("source != item").withColumn("value", F.lit(0).cast("bigint"))
    pairs = _pairs(shares, groups.filter("all_terms > 0"), blocks).unionByName(zero)

    overall = counts.groupBy("lang", "term_id").agg(F.sum("n").alias("n"))
    whole = groups.groupBy("lang").agg(F.sum("all_n").alias("all_n"), F.max("all_terms").alias("all_terms"))
    common = overall.join(whole, "lang").join(terms, ["lang", "term_id"]).select("lang", "term_id", "term", share(F.col("n")).alias("q"))
    marked = shares.join(common, ["lang", "term_id"]).filter("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    own = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", place).withColumn("part", F.lit("pair")).select(*own)
            .unionByName(marked.withColumn("rank", place).filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*own)))
