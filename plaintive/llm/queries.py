"""Queries over the stored tables that apply the training-data operators: ``(spark, base) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from . import (divergence, importance, language, line_quality, mixing, near_duplicates, packing, quality, secrets, sharding, simhash, topk,
               warc)
from .folds import held_out


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, base, "documents")
    model = language.fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from good labels outside the held-out quarter."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    good = read_table(spark, base, "labels").filter((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).select("doc_id")
    model = quality.fit_quality_model(docs.filter(~held_out(F.col("doc_id"))), good)
    scored = quality.score_quality(docs, model, out="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the plain patterns, and all spans, linked parts included."""
    found = secrets.find_secrets(read_table(spark, base, "documents").select("doc_id", "text"), out="s").select("doc_id", "s")
    count = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    plain = secrets.listed(F.col("s"), ("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(plain, 256).alias("base_sha256"),
                        secrets.listed(F.col("s")).alias("spans"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write every stored page to WARC archives, read them back, and list what the records say."""
    manifest = warc.write_archives(read_table(spark, base, "pages"), "page_id", "url", "html")
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
    return warc.read_archives(spark, manifest).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")


def document_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Put every document into one of 40 shards of near-equal bytes, with its place in the shard."""
    text = F.coalesce("text", F.lit(""))
    own = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    stored = materialize(own.withColumn("_slot", sharding.slot_of(F.col("doc_id"), F.col("text_crc32"))), "sizes")
    found = sharding.slot_statistics(stored, "_slot", "size")
    slot_map = sharding.new_map({slot: size for slot, (_, size) in found.items()}, shards)
    return sharding.place_in_shards(stored, slot_map, {slot: n for slot, (n, _) in found.items()}, "_slot", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors of highest quantised inner product for every fiftieth vector, among all others."""
    found = topk.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, "vec_id", "embedding", k=5)
    return found.withColumnRenamed("neighbor_id", "vec_id")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in an order that interleaves sources by the square root of their size."""
    docs = read_table(spark, base, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, "source", ["doc_id"])


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-identical texts that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, base, "documents")).drop("text_hash")


def document_line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether enough of it is content."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    judged = line_quality.judge_documents(docs, line_quality.fit_line_model(docs))
    return judged.select("doc_id", "verdict.*")


def packed_documents(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every document's tokens lie in packed sequences of 4096, with a checksum of each piece. The tokenizer file is by default in TOKENIZER_DIR."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, base, "documents"), file, keep_ids=False).drop("ids")


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Draw a tenth of the documents, those with the benchmark's words being likelier; every document's weight, score and rank."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return importance.draw_documents(docs, importance.fit_target_model(docs, read_table(spark, base, "benchmark")))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint, and the component of similar fingerprints that it belongs to."""
    return simhash.similar_fingerprints(read_table(spark, base, "documents"))


def document_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, base, "documents"))
